"""Delay statistics beyond the dashboard: by route, by flight and over time."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatelag.functions.frames import broadcast_if_small, join_null_safe, union_all
from gatelag.functions.text import is_non_empty
from gatelag.functions.times import DAY, HOUR, MICROS_PER_SECOND, utc_date, utc_month
from gatelag.operators import star
from gatelag.operators.reports import PAIR_KEY, reported_totals
from gatelag.schemas import Warehouse

INBOUND_WINDOW_SECONDS = 3 * HOUR
PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# A percentile rank error of 0.0001, and 2**14 HyperLogLog registers for a standard error below 1%.
PERCENTILE_ACCURACY = 10_000
HLL_LG_CONFIG_K = 14


def _report_metric_columns() -> list[Column]:
    """Return the count, mean and maximum from a row of totals, aliased to their report column names."""
    return [
        F.col("n").alias("n_flights"),
        star.mean().alias("avg_delay"),
        F.col("worst").alias("max_delay"),
    ]


def _aggregate_daily_totals(warehouse: Warehouse, measure: str) -> DataFrame:
    flights = star.flights_with_dimensions(warehouse)
    totals = star.join_flight_totals(
        warehouse.flight_delays, flights, measure, dep_date=utc_date("dep_time_utc")
    )
    return totals.groupBy("airport", "dep_date").agg(*star.rollup_aggregates())


def route_delay_stats(warehouse: Warehouse) -> DataFrame:
    """Compute flight and cancellation counts, delays and minutes recovered in flight per directed route.

    The exact median is computed from each route's counts per distinct delay, which avoids sorting its facts.
    """
    route_key = ["origin", "destination"]
    recovered = F.col("dep_delay").cast("long") - F.col("arr_delay")
    delay_histogram = (
        warehouse.flight_delays.join(
            star.flights_with_dimensions(warehouse, "origin", arrival="destination"),
            "flight_id",
        )
        .groupBy(*route_key, "dep_delay")
        .agg(
            F.count("*").alias("n"),
            F.count("dep_delay").alias("n_dep"),
            F.count_if(F.col("status") == "cancelled").alias("n_cancelled"),
            F.count("arr_delay").alias("n_arr"),
            F.sum("arr_delay").alias("arr_minutes"),
            F.count(recovered).alias("n_both"),
            F.sum(recovered).alias("recovered"),
        )
    )
    route_window = Window.partitionBy(*route_key)
    cumulative = delay_histogram.withColumns(
        {
            "up_to": F.sum("n_dep").over(route_window.orderBy("dep_delay")),
            "half": F.sum("n_dep").over(route_window) / 2,
        }
    )
    is_median_bin = F.col("half").between(
        F.col("up_to") - F.col("n_dep"), F.col("up_to")
    )
    return cumulative.groupBy(*route_key).agg(
        F.sum("n").alias("n_flights"),
        F.sum("n_cancelled").alias("n_cancelled"),
        F.try_divide(F.sum(F.col("dep_delay") * F.col("n")), F.sum("n_dep")).alias(
            "avg_dep_delay"
        ),
        F.try_divide(F.sum("arr_minutes"), F.sum("n_arr")).alias("avg_arr_delay"),
        F.avg(F.when(is_median_bin, F.col("dep_delay"))).alias("median_dep_delay"),
        F.try_divide(F.sum("recovered"), F.sum("n_both")).alias("avg_recovered"),
    )


def daily_delay_trend(warehouse: Warehouse) -> DataFrame:
    """Compute each airport's daily mean delay, its trailing seven-day mean, and the daily mean one week earlier."""
    date_window = Window.partitionBy("airport").orderBy(F.unix_date("dep_date"))
    week_window = date_window.rangeBetween(-6, 0)
    return _aggregate_daily_totals(warehouse, "total_delay").select(
        "airport",
        "dep_date",
        F.col("n").alias("n_flights"),
        star.mean().alias("avg_delay"),
        F.sum("n").over(week_window).alias("n_flights_7d"),
        (F.sum("minutes").over(week_window) / F.sum("n").over(week_window)).alias(
            "avg_delay_7d"
        ),
        F.max(star.mean())
        .over(date_window.rangeBetween(-7, -7))
        .alias("avg_delay_week_ago"),
    )


def monthly_delay_totals(warehouse: Warehouse) -> DataFrame:
    """Compute monthly metrics per pair, with subtotals.

    Includes both the mean per flight and the dashboard's mean of pair means.
    """
    totals = reported_totals(warehouse, dep_month=utc_month("dep_time_utc"))
    pairs = totals.groupBy("dep_month", *PAIR_KEY).agg(*star.rollup_aggregates())
    grains = {
        "pair": PAIR_KEY,
        "airport": ["airport"],
        "airline": ["airline"],
        "all": [],
    }
    grain = F.get(F.lit(list(grains)), F.grouping_id().cast("int"))
    metrics = pairs.groupingSets(
        [["dep_month", *roles] for roles in grains.values()], "dep_month", *PAIR_KEY
    ).agg(
        grain.alias("grain"),
        F.sum("n").alias("n_flights"),
        F.max("worst").alias("max_delay"),
        (F.sum("minutes") / F.sum("n")).alias("avg_per_flight"),
        F.avg(star.mean()).alias("avg_of_pairs"),
    )
    return metrics.select(
        "dep_month",
        "grain",
        *PAIR_KEY,
        "n_flights",
        "max_delay",
        "avg_per_flight",
        "avg_of_pairs",
    )


def worst_flights_per_airport(
    warehouse: Warehouse, count: int = 10, min_flights: int = 5
) -> DataFrame:
    """Return each departure airport's most delayed flight codes, among those flown at least `min_flights` times."""
    flights = star.flights_with_dimensions(warehouse).filter(
        is_non_empty("flight_iata")
    )
    rank_window = Window.partitionBy("airport").orderBy(
        F.desc("avg_delay"), "flight_iata"
    )
    return (
        star.join_flight_totals(warehouse.flight_delays, flights, "total_delay")
        .groupBy("airport", "flight_iata")
        .agg(*star.rollup_aggregates())
        .filter(F.col("n") >= min_flights)
        .select("airport", "flight_iata", *_report_metric_columns())
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= count)
        .select(
            "airport", "place", "flight_iata", "n_flights", "avg_delay", "max_delay"
        )
    )


def disruption_episodes(warehouse: Warehouse) -> DataFrame:
    """Find runs of consecutive days when an airport's mean departure delay was at least 1.5 times its overall mean."""
    airport_window = Window.partitionBy("airport")

    def to_decimal(name: str) -> Column:
        return F.col(name).cast("decimal(38,0)")

    is_disrupted = 2 * to_decimal("minutes") * to_decimal("all_n") >= 3 * to_decimal(
        "all_minutes"
    ) * to_decimal("n")
    return (
        _aggregate_daily_totals(warehouse, "dep_delay")
        .withColumns(
            {
                "all_n": F.sum("n").over(airport_window),
                "all_minutes": F.sum("minutes").over(airport_window),
            }
        )
        .filter((F.col("all_minutes") > 0) & is_disrupted)
        .withColumn(
            "spell",
            F.unix_date("dep_date")
            - F.row_number().over(airport_window.orderBy("dep_date")),
        )
        .groupBy(
            "airport",
            "spell",
            (F.col("all_minutes") / F.col("all_n")).alias("usual_delay"),
        )
        .agg(
            F.min("dep_date").alias("first_day"),
            F.max("dep_date").alias("last_day"),
            F.count("*").cast("int").alias("n_days"),
            *star.rollup_aggregates(),
        )
        .select(
            "airport",
            "first_day",
            "last_day",
            "n_days",
            *_report_metric_columns(),
            "usual_delay",
        )
    )


def inbound_delay_context(warehouse: Warehouse) -> DataFrame:
    """Return each departure with the count and mean delay of arrivals due at its airport in the previous three hours.

    Uses a running sum to avoid a range join. Arrivals are aggregated by timestamp, added just after their scheduled
    time and subtracted three hours later; each departure looks up the sum at its own timestamp. The sum is
    partitioned by airport and day, so arrivals in the last hours of a day are also added to the next day's sum.
    """
    facts = warehouse.flight_delays.join(
        broadcast_if_small(warehouse.flights, warehouse.flights), "flight_id"
    )
    event_time = F.col("at")
    epoch_day = F.expr(
        f"(at - pmod(at, {DAY * MICROS_PER_SECOND})) div {DAY * MICROS_PER_SECOND}"
    )
    departures = facts.filter(F.col("dep_airport_id").isNotNull()).select(
        "delay_id",
        "dep_airport_id",
        "dep_delay",
        F.unix_micros("dep_time_utc").alias("at"),
    )
    arrivals = (
        facts.dropna(subset=["arr_airport_id", "arr_time_utc", "arr_delay"])
        .groupBy(
            F.col("arr_airport_id").alias("dep_airport_id"),
            (F.unix_micros("arr_time_utc") + 1).alias("at"),
        )
        .agg(F.count("*").alias("n"), F.sum("arr_delay").alias("minutes"))
    )
    expires_at = event_time + INBOUND_WINDOW_SECONDS * MICROS_PER_SECOND
    next_midnight = (epoch_day + 1) * (DAY * MICROS_PER_SECOND)
    signed_events = F.array(
        F.struct(event_time.alias("at"), F.lit(1).alias("sign")),
        F.struct(
            F.when(expires_at >= next_midnight, next_midnight).alias("at"),
            F.lit(1).alias("sign"),
        ),
        F.struct(expires_at.alias("at"), F.lit(-1).alias("sign")),
    )
    deltas = (
        arrivals.select("dep_airport_id", "n", "minutes", F.inline(signed_events))
        .filter(event_time.isNotNull())
        .select(
            "dep_airport_id",
            "at",
            *((F.col(name) * F.col("sign")).alias(name) for name in ("n", "minutes")),
        )
    )
    departure_times = (
        departures.select("dep_airport_id", "at")
        .distinct()
        .withColumn("is_reading", F.lit(True))
    )
    running_window = Window.partitionBy("dep_airport_id", epoch_day).orderBy("at")
    inbound = (
        union_all([deltas, departure_times])
        .withColumns(
            {
                name: F.zeroifnull(F.sum(name).over(running_window))
                for name in ("n", "minutes")
            }
        )
        .filter("is_reading")
    )
    return join_null_safe(departures, inbound, ["dep_airport_id", "at"], "left").select(
        "delay_id",
        "dep_airport_id",
        "dep_delay",
        F.col("n").alias("n_inbound"),
        F.try_divide("minutes", "n").alias("avg_inbound_delay"),
    )


def airport_delay_windows(facts: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Compute delay metrics per airport over three-hour windows that slide hourly. `facts` may be a stream."""
    return (
        facts.filter(F.col("total_delay").isNotNull())
        .join(star.flights_with_dimensions(warehouse), "flight_id")
        .groupBy("airport", F.window("dep_time_utc", "3 hours", "1 hour"))
        .agg(
            F.count("*").alias("n"),
            F.sum("total_delay").alias("minutes"),
            F.max("total_delay").alias("worst"),
        )
        .select(
            "airport",
            F.col("window.start").alias("window_start"),
            *_report_metric_columns(),
        )
    )


def approx_delay_percentiles(warehouse: Warehouse) -> DataFrame:
    """Estimate median and tail delays per airport and overall (null airport), using mergeable sketches."""
    quantiles = F.percentile_approx(
        "total_delay", list(PERCENTILES.values()), PERCENTILE_ACCURACY
    )
    return (
        warehouse.flight_delays.filter(F.col("total_delay").isNotNull())
        .join(star.flights_with_dimensions(warehouse), "flight_id")
        .rollup("airport")
        .agg(
            F.count("*").alias("n_flights"),
            *(quantiles[i].alias(name) for i, name in enumerate(PERCENTILES)),
        )
    )


def approx_distinct_flights(warehouse: Warehouse) -> DataFrame:
    """Estimate distinct flight codes per airport and month. Totals merge the HLL sketches to avoid double counting."""
    monthly_counts = warehouse.flight_delays.groupBy(
        "flight_id", utc_month("dep_time_utc").alias("dep_month")
    ).count()
    return (
        monthly_counts.join(
            star.flights_with_dimensions(warehouse).filter(is_non_empty("flight_iata")),
            "flight_id",
        )
        .groupBy("airport", "dep_month")
        .agg(
            F.sum("count").alias("n"),
            F.hll_sketch_agg("flight_iata", HLL_LG_CONFIG_K).alias("codes"),
        )
        .cube("airport", "dep_month")
        .agg(
            F.sum("n").alias("n_facts"),
            F.hll_sketch_estimate(F.hll_union_agg("codes")).alias("n_flight_codes"),
        )
    )
