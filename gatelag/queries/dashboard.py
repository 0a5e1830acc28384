"""Queries for the dashboard tables. Filter-dependent queries evaluate all saved filters at once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatelag.functions.frames import broadcast_if_small, union_all
from gatelag.operators import reports
from gatelag.plans.cycle import LOAD_RETRIES, Site, run_collect_load_and_report
from gatelag.plans.report import read_report, run_reports
from gatelag.queries import BULK_PERIOD
from gatelag.sources.datasets import read_table, table_path
from gatelag.sources.scratch import Scratch, materialize
from gatelag.sources.store import Table
from gatelag.sources.warehouse import read_warehouse

# Maps each `report` value in the `refresh_dashboard` output to its published table.
REPORT_TABLES_BY_KIND = {
    "pair": "pairs",
    "top": "top_pairs",
    "airport": "by_airport",
    "airline": "by_airline",
    "kpi": "kpis",
    "hour": "by_hour",
}


def _compute_pair_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.pair_stats(reports.reported_totals(read_warehouse(spark, data_dir)))


def _read_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "dashboard_filters")


def pair_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main report: flight count and mean delay per departure airport and airline, most delayed first."""
    return reports.ranked_pairs(_compute_pair_stats(spark, data_dir))


def delay_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reported delay with its departure airport, airline and hour."""
    return reports.delay_detail(read_warehouse(spark, data_dir))


def filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the airport and airline filter options, most delayed first."""
    return reports.filter_options(_compute_pair_stats(spark, data_dir))


def delay_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum and maximum mean delay across airport-airline pairs, before filtering."""
    return reports.delay_bounds(_compute_pair_stats(spark, data_dir))


def search_airlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the airline options that match each filter's search text."""
    return reports.search_airlines(
        _compute_pair_stats(spark, data_dir), _read_filters(spark, data_dir)
    )


def filter_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the airport-airline pairs that match each filter."""
    return reports.filter_pairs(
        _compute_pair_stats(spark, data_dir), _read_filters(spark, data_dir)
    )


def filter_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the individual delay records aggregated in each filter's hourly chart."""
    detail_df = delay_detail(spark, data_dir)
    pairs_df = materialize(_compute_pair_stats(spark, data_dir))
    pair_filters_df = materialize(
        reports.matching_filters_by_pair(
            pairs_df, reports.filter_pairs(pairs_df, _read_filters(spark, data_dir))
        )
    )
    return reports.filter_detail(
        detail_df, broadcast_if_small(pair_filters_df, pair_filters_df)
    ).select("filter_id", *detail_df.columns)


def delay_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four KPIs for each filter."""
    return reports.delay_kpis(
        filter_pairs(spark, data_dir), _read_filters(spark, data_dir)
    )


def delay_by_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flight count and mean delay per departure airport for each filter, ranked by descending delay."""
    return reports.delay_by(filter_pairs(spark, data_dir), "airport")


def delay_by_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flight count and mean delay per airline for each filter, ranked by descending delay."""
    return reports.delay_by(filter_pairs(spark, data_dir), "airline")


def delay_heatmap(
    spark: SparkSession, data_dir: str, matrix_dir: str | None = None
) -> DataFrame:
    """Return the airport-by-airline matrix for each filter in long format, one row per cell.

    Also writes the wide format (see `delay_matrix`) to `matrix_dir`, which must not already exist.
    """
    scratch = Scratch(spark)
    filtered_pairs_df = scratch.keep(filter_pairs(spark, data_dir))
    reports.delay_matrix(filtered_pairs_df).write.parquet(
        str(matrix_dir or scratch.path("matrix"))
    )
    return reports.delay_heatmap(filtered_pairs_df)


def delay_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot mean delays to one row per filter and airport, with one column per airline."""
    return reports.delay_matrix(materialize(filter_pairs(spark, data_dir)))


def top_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most delayed airport-airline pairs for each filter."""
    return reports.top_pairs(filter_pairs(spark, data_dir))


def delay_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean delay per flight by scheduled UTC hour for each filter."""
    hourly_df = materialize(reports.hourly_totals(read_warehouse(spark, data_dir)))
    return reports.delay_by_hour(
        hourly_df,
        reports.filter_pairs(
            reports.pair_stats(hourly_df), _read_filters(spark, data_dir)
        ),
    )


def prediction_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the airline, origin and destination codes available as prediction inputs."""
    return reports.prediction_options(_compute_pair_stats(spark, data_dir))


def refresh_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all reports with the default filter and return the union of the six main reports."""
    store = run_reports(spark, data_dir, Scratch(spark).path("reports"))
    combined_df = union_all(
        store.read(Table(table_name))
        .withColumnsRenamed({"n_flights": "nb_vols", "delay": "avg_delay"})
        .withColumn("report", F.lit(report))
        for report, table_name in REPORT_TABLES_BY_KIND.items()
    )
    return combined_df.select(
        "report", *reports.PAIR_KEY, "dep_hour", "nb_vols", "avg_delay"
    )


def collect_load_and_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline from API responses to reports and compare each pair's statistics before and after."""
    site = Site.under(
        Scratch(spark).path("site"),
        period=BULK_PERIOD,
        raw_seed=data_dir,
        warehouse_seed=data_dir,
    )
    run_collect_load_and_report(
        spark,
        table_path(data_dir, "api_responses"),
        site,
        retries=LOAD_RETRIES.at_once(),
    )
    return reports.compare_pairs(
        _compute_pair_stats(spark, data_dir),
        read_report(spark, site.report_dir, "all_pairs"),
    )
