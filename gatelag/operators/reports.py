"""Report tables for the dashboard.

A pair is a departure airport and an airline with a non-null name. Facts are aggregated once, by pair or by pair
and hour. All later steps, including rankings, process at most airports times airlines rows per filter, regardless
of the number of facts. Filters are rows of a table (`schemas.DASHBOARD_FILTERS`), and are all applied at once.
"""

from collections import Counter
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gatelag import schemas
from gatelag.functions.columns import to_one_decimal
from gatelag.functions.frames import broadcast_if_small, create_literal_df, union_all
from gatelag.functions.text import label
from gatelag.functions.times import utc_hour
from gatelag.operators import star
from gatelag.schemas import Warehouse

PAIR_KEY = ["airport", "airline"]
TOP_PAIRS = 10

# An unset filter field matches every row. To avoid join skew, rows are salted across these keys and the filter
# is replicated to each one. No salt key is a label or a single character, so none collides with a real join key.
WILDCARD_SALT_KEYS = [f"#{salt}" for salt in range(16)]

# Default prediction options, used when the warehouse has no pairs.
FALLBACK_AIRLINES = ("AF", "BA", "LH")
FALLBACK_AIRPORTS = ("CDG", "JFK", "LHR")


@dataclass(frozen=True)
class DashboardFilter:
    """One set of filter values. Labels are `Name (CODE)`. None matches everything; an empty list matches nothing."""

    filter_id: int = 0
    airport_labels: list[str] | None = None
    airline_labels: list[str] | None = None
    airline_search: str | None = None
    min_delay: float | None = None
    max_delay: float | None = None

    def as_table(self, spark: SparkSession) -> DataFrame:
        return create_literal_df(spark, [astuple(self)], schemas.DASHBOARD_FILTERS)


def _row_number(by: Sequence[str], *order_by: Column | str) -> Column:
    return F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))


def _salted_wildcard_key(*columns: str) -> Column:
    return F.get(
        F.lit(WILDCARD_SALT_KEYS),
        F.pmod(F.hash(*columns), F.lit(len(WILDCARD_SALT_KEYS))),
    )


def _name_aggregates() -> list[Column]:
    return [F.max(f"{role}_name").alias(f"{role}_name") for role in PAIR_KEY]


def delay_detail(warehouse: Warehouse) -> DataFrame:
    """Return each reportable fact with its pair, scheduled UTC hour and total `delay`."""
    facts = warehouse.flight_delays.filter(F.col("total_delay").isNotNull())
    return facts.join(star.get_reportable_flights(warehouse), "flight_id").select(
        "delay_id",
        *PAIR_KEY,
        utc_hour("dep_time_utc").alias("dep_hour"),
        F.col("total_delay").alias("delay"),
    )


def reported_totals(warehouse: Warehouse, **by: Column) -> DataFrame:
    """Aggregate the total delay per reportable flight and `by`, using `star.join_flight_totals`."""
    return star.join_flight_totals(
        warehouse.flight_delays,
        star.get_reportable_flights(warehouse),
        "total_delay",
        **by,
    )


def hourly_totals(warehouse: Warehouse) -> DataFrame:
    """Aggregate by pair and scheduled UTC hour. Every report derives from this, so the facts are scanned once."""
    totals = reported_totals(warehouse, dep_hour=utc_hour("dep_time_utc"))
    return totals.groupBy(*PAIR_KEY, "dep_hour").agg(
        *_name_aggregates(), *star.rollup_aggregates()
    )


def period_totals(facts: DataFrame, flights: DataFrame, period: Column) -> DataFrame:
    """Aggregate by `fact_period`, hour, airport id and airline id.

    Names are excluded, so renaming an airline does not invalidate the totals.
    `is_linked` is false for facts whose flight does not exist.
    """
    per_flight = star.aggregate_by_flight(
        facts, "total_delay", fact_period=period, dep_hour=utc_hour("dep_time_utc")
    )
    flight_keys = broadcast_if_small(
        flights.select(
            "flight_id", "dep_airport_id", "airline_id", F.lit(True).alias("found")
        ),
        flights,
    )
    return (
        per_flight.join(flight_keys, "flight_id", "left")
        .groupBy(
            "fact_period",
            "dep_airport_id",
            "airline_id",
            "dep_hour",
            F.isnotnull("found").alias("is_linked"),
        )
        .agg(*star.rollup_aggregates())
    )


def roll_up_period_totals(totals: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Compute `hourly_totals` from `period_totals` instead of from the facts."""
    totals_by_id = totals.groupBy("dep_airport_id", "airline_id", "dep_hour").agg(
        *star.rollup_aggregates()
    )
    enriched = star.join_dimensions(totals_by_id, warehouse, airline="airline").filter(
        F.col("airline_name").isNotNull()
    )
    return enriched.groupBy(*PAIR_KEY, "dep_hour").agg(
        *_name_aggregates(), *star.rollup_aggregates()
    )


def pair_stats(totals: DataFrame) -> DataFrame:
    """Roll up `reported_totals` or `hourly_totals` to one row per pair: names, labels, `nb_vols` and `avg_delay`."""
    return (
        totals.groupBy(*PAIR_KEY)
        .agg(*_name_aggregates(), *star.rollup_aggregates())
        .select(
            *PAIR_KEY,
            *(f"{role}_name" for role in PAIR_KEY),
            *(label(f"{role}_name", role).alias(f"{role}_label") for role in PAIR_KEY),
            F.col("n").alias("nb_vols"),
            star.mean().alias("avg_delay"),
        )
    )


def ranked_pairs(pairs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add the rank column `place`, starting at 1 for the most delayed pair. Ties are broken by code."""
    return pairs.withColumn("place", _row_number(by, F.desc("avg_delay"), *PAIR_KEY))


def delay_bounds(pairs: DataFrame) -> DataFrame:
    """Return the bounds of the delay range filter: the minimum and maximum mean delay across all pairs."""
    return pairs.agg(
        F.min("avg_delay").alias("min_delay"),
        F.max("avg_delay").alias("max_delay"),
        F.count("*").alias("n_pairs"),
    )


def filter_options(pairs: DataFrame) -> DataFrame:
    """Return the selectable airport and airline labels, ranked by first appearance among the ranked pairs."""
    sort_key = F.struct((-F.col("avg_delay")).alias("negated"), *PAIR_KEY)
    labels = F.create_map(
        F.lit("airport"), "airport_label", F.lit("airline"), "airline_label"
    )
    return (
        pairs.select(
            "avg_delay",
            sort_key.alias("standing"),
            F.explode(labels).alias("kind", "label"),
        )
        .filter(F.col("label").isNotNull())
        .groupBy("kind", "label")
        .agg(
            F.max("avg_delay").alias("worst_delay"), F.min("standing").alias("standing")
        )
        .select(
            "kind",
            "label",
            "worst_delay",
            _row_number(["kind"], "standing").alias("place"),
        )
    )


def search_airlines(pairs: DataFrame, filters: DataFrame) -> DataFrame:
    """Return the airline labels that contain each filter's search text, ignoring case.

    A matching label must contain the search text's first character, so that character is used as the join key.
    """
    labels = pairs.select(F.col("airline_label").alias("label")).distinct()
    label_keys = F.array_union(
        F.split(F.lower("label"), ""), F.array(_salted_wildcard_key("label"))
    )
    search_keys = F.when(F.col("text") == "", F.lit(WILDCARD_SALT_KEYS)).otherwise(
        F.array(F.substring("text", 1, 1))
    )
    searches = filters.select("filter_id", _search_text().alias("text"))
    return (
        labels.withColumn("character", F.explode(label_keys))
        .join(searches.withColumn("character", F.explode(search_keys)), "character")
        .filter(F.lower("label").contains(F.col("text")))
        .select("filter_id", "label")
    )


def _search_text() -> Column:
    return F.lower(F.coalesce("airline_search", F.lit("")))


def filter_pairs(pairs: DataFrame, filters: DataFrame) -> DataFrame:
    """Return the pairs that match each filter. An unnamed airport has no label, so its pairs never match.

    A filter is joined on its selected airport labels, or on all `WILDCARD_SALT_KEYS` if `airport_labels` is null.
    """
    join_keys = F.explode(
        F.coalesce(
            F.array_except("airport_labels", F.lit(WILDCARD_SALT_KEYS)),
            F.lit(WILDCARD_SALT_KEYS),
        )
    )
    keyed_filters = filters.withColumn("text", _search_text()).withColumn(
        "choice", join_keys
    )
    labelled = pairs.filter(F.col("airport_label").isNotNull()).withColumn(
        "searchable", F.lower("airline_label")
    )
    keyed_pairs = labelled.withColumn(
        "choice", F.explode(F.array("airport_label", _salted_wildcard_key(*PAIR_KEY)))
    )
    delay = F.col("avg_delay")
    return (
        keyed_pairs.join(keyed_filters, "choice")
        .filter(
            F.col("airline_labels").isNull()
            | F.array_contains("airline_labels", F.col("airline_label"))
        )
        .filter(F.col("searchable").contains(F.col("text")))
        .filter(
            delay.between(
                F.coalesce("min_delay", delay), F.coalesce("max_delay", delay)
            )
        )
        .select("filter_id", *PAIR_KEY, "nb_vols", "avg_delay")
    )


def delay_kpis(kept: DataFrame, filters: DataFrame) -> DataFrame:
    """Compute the four KPIs for each filter, all 0 if it matches nothing. Pairs are weighted equally."""
    return (
        union_all([kept, filters.select("filter_id")])
        .groupBy("filter_id")
        .agg(
            F.count_distinct("airport").alias("n_airports"),
            F.count_distinct("airline").alias("n_airlines"),
            F.zeroifnull(F.sum("nb_vols")).alias("nb_vols"),
            F.zeroifnull(to_one_decimal(F.avg("avg_delay"))).alias("avg_delay"),
        )
    )


def delay_by(kept: DataFrame, role: str) -> DataFrame:
    """Compute the flight count and unweighted mean of pair means per filter and `role`.

    `role` is 'airport' or 'airline'. The most delayed ranks first.
    """
    return (
        kept.groupBy("filter_id", role)
        .agg(F.sum("nb_vols").alias("nb_vols"), F.avg("avg_delay").alias("avg_delay"))
        .withColumn(
            "place", _row_number(["filter_id"], F.round("avg_delay", 6).desc(), role)
        )
    )


def top_pairs(kept: DataFrame, count: int = TOP_PAIRS) -> DataFrame:
    """Return each filter's most delayed pairs, with no minimum flight count."""
    ranked = ranked_pairs(kept, ["filter_id"]).filter(F.col("place") <= count)
    return ranked.select("filter_id", "place", *PAIR_KEY, "nb_vols", "avg_delay")


def delay_heatmap(kept: DataFrame) -> DataFrame:
    """Return each filter's airport-by-airline matrix as one row per cell, with a null mean for empty cells."""
    rows = (
        kept.groupBy("filter_id", "airport")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("airline", "avg_delay"))).alias(
                "means"
            )
        )
        .withColumn("row_no", _row_number(["filter_id"], "airport"))
    )
    columns = (
        kept.select("filter_id", "airline")
        .distinct()
        .withColumn("col_no", _row_number(["filter_id"], "airline"))
    )
    cell = F.try_element_at("means", F.col("airline")).alias("avg_delay")
    return rows.join(columns, "filter_id").select(
        "filter_id", *PAIR_KEY, "row_no", "col_no", cell
    )


def delay_matrix(kept: DataFrame) -> DataFrame:
    """Pivot mean delays to one row per filter and airport, and one column per airline in ascending order.

    Column names are case-insensitive, so if `QZ` and `qz` both occur, the second is renamed `qz~2`.
    """
    (airlines,) = kept.agg(F.sort_array(F.collect_set("airline"))).first()
    matrix = (
        kept.groupBy("filter_id", "airport")
        .pivot("airline", airlines)
        .agg(F.max("avg_delay"))
    )
    names, name_counts = [], Counter()
    for name in matrix.columns:
        name_counts[name.lower()] += 1
        names.append(
            name
            if name_counts[name.lower()] == 1
            else f"{name}~{name_counts[name.lower()]}"
        )
    return matrix.toDF(*names)


def matching_filters_by_pair(pairs: DataFrame, kept: DataFrame) -> DataFrame:
    """For each pair, collect the `filter_ids` whose results include both its airport and its airline.

    The two are checked independently, so a pair excluded by the delay range can still match.
    """
    airports, airlines = (
        kept.select("filter_id", role).distinct() for role in PAIR_KEY
    )
    airport_matches = pairs.select(*PAIR_KEY).distinct().join(airports, "airport")
    matches = airport_matches.join(airlines, ["filter_id", "airline"], "left_semi")
    return matches.groupBy(*PAIR_KEY).agg(
        F.collect_list("filter_id").alias("filter_ids")
    )


def filter_detail(df: DataFrame, matching_filters: DataFrame) -> DataFrame:
    """Return each row once per matching filter from `matching_filters_by_pair`.

    The explode comes after the join, so the replicated rows are not shuffled.
    """
    return (
        df.join(matching_filters, PAIR_KEY)
        .withColumn("filter_id", F.explode("filter_ids"))
        .drop("filter_ids")
    )


def delay_by_hour(hourly: DataFrame, kept: DataFrame) -> DataFrame:
    """Compute the mean `delay` per filter and hour from `hourly_totals`, averaging over flights rather than pairs."""
    totals = (
        filter_detail(hourly, matching_filters_by_pair(hourly, kept))
        .groupBy("filter_id", "dep_hour")
        .agg(*star.rollup_aggregates())
    )
    return totals.select(
        "filter_id",
        "dep_hour",
        F.col("n").alias("n_flights"),
        star.mean().alias("delay"),
    )


def prediction_options(pairs: DataFrame) -> DataFrame:
    """Return the sorted codes available as prediction inputs. Departure airports are also used as destinations."""

    def collect_codes(role: str, fallback: Sequence[str]) -> Column:
        codes = F.sort_array(F.collect_set(role))
        return F.when(F.count("*") > 0, codes).otherwise(F.lit(list(fallback)))

    code_lists = pairs.agg(
        collect_codes("airline", FALLBACK_AIRLINES).alias("airline"),
        collect_codes("airport", FALLBACK_AIRPORTS).alias("origin"),
        collect_codes("airport", FALLBACK_AIRPORTS).alias("destination"),
    )
    options = code_lists.unpivot([], code_lists.columns, "kind", "codes").select(
        "kind", F.posexplode("codes")
    )
    return options.select(
        "kind", F.col("col").alias("code"), (F.col("pos") + 1).alias("place")
    )


def compare_pairs(before: DataFrame, after: DataFrame) -> DataFrame:
    """Full outer join the pairs of two warehouses. A missing side has 0 flights and a null mean."""

    def suffix_metrics(pairs: DataFrame, suffix: str) -> DataFrame:
        return pairs.select(*PAIR_KEY, "nb_vols", "avg_delay").toDF(
            *PAIR_KEY, f"nb_vols_{suffix}", f"avg_delay_{suffix}"
        )

    joined = suffix_metrics(before, "before").join(
        suffix_metrics(after, "after"), PAIR_KEY, "full"
    )
    counts = [
        F.zeroifnull(name).alias(name) for name in ("nb_vols_before", "nb_vols_after")
    ]
    return joined.select(*PAIR_KEY, *counts, "avg_delay_before", "avg_delay_after")
