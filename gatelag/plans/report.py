"""Dashboard refresh job: compute all report tables and publish them in a single commit.

Totals are stored per fact table partition (period). A refresh recomputes only the partitions written since the
previous refresh, which avoids double-counting corrected facts and scanning the full history.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatelag.operators import reports
from gatelag.running import run_concurrently, only_run
from gatelag.sources.store import Store, Table
from gatelag.sources.warehouse import FLIGHT_DELAYS, FLIGHTS, read_warehouse_from_store

PERIOD_TOTALS = Table("period_totals")


def run_reports(
    spark: SparkSession,
    warehouse_dir: str,
    report_dir: str,
    filters: DataFrame | None = None,
) -> Store:
    """Overwrite the reports in `report_dir`. `filters` defaults to a single match-all filter with id 0."""
    warehouse_store = Store(spark, warehouse_dir, seed=warehouse_dir)
    with only_run(spark, report_dir):
        store = Store(spark, report_dir)
        publish_reports(_refresh_hourly_totals(warehouse_store, store), store, filters)
        return store


def read_report(spark: SparkSession, report_dir: str, name: str) -> DataFrame:
    """Read a report table from the latest refresh. See `publish_reports` for the table names."""
    return Store(spark, report_dir).read(Table(name))


def _refresh_hourly_totals(source: Store, store: Store) -> DataFrame:
    """Refresh and roll up `PERIOD_TOTALS`. A plain dataset has no period partitions and is aggregated directly."""
    high_water_marks = store.notes.pop("totalled", {}).get(source.identity, {})
    if not (source.has(FLIGHT_DELAYS) and source.has(FLIGHTS)):
        return reports.hourly_totals(read_warehouse_from_store(source))
    tracked_tables = (FLIGHT_DELAYS, FLIGHTS)
    periods = None
    if all(
        source.only_grew_after(table, high_water_marks.get(table.name, 0))
        for table in tracked_tables
    ):
        # Also recompute partitions with orphaned facts, since the flights they reference may have arrived.
        (orphan_periods,) = (
            store.read(PERIOD_TOTALS)
            .filter(~F.col("is_linked"))
            .agg(F.collect_set("fact_period"))
            .first()
        )
        periods = source.periods_written_after(
            FLIGHT_DELAYS, high_water_marks[FLIGHT_DELAYS.name]
        ) | set(orphan_periods)
    warehouse = read_warehouse_from_store(source, periods)
    totals = reports.period_totals(
        warehouse.flight_delays, warehouse.flights, source.period_of(FLIGHT_DELAYS)
    )
    if periods is not None:
        totals = totals.unionByName(
            store.read(PERIOD_TOTALS).filter(~F.col("fact_period").isin(list(periods)))
        )
    store.notes["totalled"] = {
        source.identity: {
            table.name: source.write_count(table) for table in tracked_tables
        }
    }
    return reports.roll_up_period_totals(
        store.replace(PERIOD_TOTALS, totals), warehouse
    )


def publish_reports(
    hourly_totals: DataFrame, store: Store, filters: DataFrame | None = None
) -> None:
    """Write all report tables from the hourly totals per airport-airline pair, then commit."""
    filters = (
        reports.DashboardFilter().as_table(store.spark) if filters is None else filters
    )
    hourly = store.replace(Table("hourly_totals"), hourly_totals)
    pairs = reports.pair_stats(hourly)
    filtered_pairs = store.replace(Table("pairs"), reports.filter_pairs(pairs, filters))
    report_builders = {
        "all_pairs": partial(reports.ranked_pairs, pairs),
        "filter_options": partial(reports.filter_options, pairs),
        "delay_bounds": partial(reports.delay_bounds, pairs),
        "prediction_options": partial(reports.prediction_options, pairs),
        "matrix": partial(reports.delay_matrix, filtered_pairs),
        "by_hour": partial(reports.delay_by_hour, hourly, filtered_pairs),
        "kpis": partial(reports.delay_kpis, filtered_pairs, filters),
        "by_airport": partial(reports.delay_by, filtered_pairs, "airport"),
        "by_airline": partial(reports.delay_by, filtered_pairs, "airline"),
        "top_pairs": partial(reports.top_pairs, filtered_pairs),
    }

    def write_report(name: str) -> None:
        store.replace(Table(name), report_builders[name]())

    run_concurrently(
        store.spark, [partial(write_report, name) for name in report_builders]
    )
    store.commit()
