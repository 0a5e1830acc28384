"""Track the reported history of each departure, which the document merges overwrite.

A departure is keyed by the exact text of `flight_iata` and `dep_time_utc`. Neither may be null or empty.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatelag.functions import json_values as J
from gatelag.functions.columns import evaluate_once
from gatelag.functions.frames import join_skewed, union_all
from gatelag.functions.text import is_non_empty
from gatelag.functions.times import (
    HALF_HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    parse_instant,
    time_bucket_index,
    utc_date,
)
from gatelag.operators import conform
from gatelag.operators import replies as R
from gatelag.operators.documents import EVENT_KEY as DEPARTURE
from gatelag.operators.sequences import group_consecutive_runs

ALERT_MINUTES = 60
MATCH_SECONDS = HALF_HOUR
RECORDS_PER_TILE = 128


def _has_departure_key() -> Column:
    return is_non_empty("flight_iata") & is_non_empty("dep_time_utc")


def sightings(replies: DataFrame) -> DataFrame:
    """Return the flight and delay records that have a departure key, with their `status`."""
    records = R.explode_records(replies, J.build_partial_schema([*DEPARTURE, "status"]))
    return records.select(
        *R.REPLY_KEY, "pos", "feed", "collected_at", "record.*"
    ).filter(_has_departure_key())


def delay_reports(replies: DataFrame) -> DataFrame:
    """Return delay records that have a departure key and a total `delay`, with their `order` and polled `airport`."""
    schema = J.build_partial_schema(
        DEPARTURE, ["total_delay", conform.FALLBACK_FIELDS["total_delay"]]
    )
    reports = R.explode_records(R.filter_by_feeds(replies, "delays"), schema).select(
        *(f"record.{name}" for name in DEPARTURE),
        R.record_order().alias("order"),
        "airport",
        evaluate_once(conform.minutes(F.col("record"), "total_delay")).alias("delay"),
    )
    return reports.filter(_has_departure_key() & F.col("delay").isNotNull())


def delay_revisions(reports: DataFrame) -> DataFrame:
    """Summarise how each departure's delay changed between consecutive reports. Duplicate reports count once.

    Each report starts as its own span. Spans are merged in two stages, within each minute and then across minutes,
    so that no single task has to process all reports of a departure.
    """

    def merge_spans(spans: DataFrame, *group_cols: str) -> DataFrame:
        first_delay = F.col("first_delay")
        previous_delay = F.col("before")
        return (
            spans.withColumn(
                "before",
                F.lag("last_delay").over(
                    Window.partitionBy(*group_cols).orderBy("first")
                ),
            )
            .groupBy(*group_cols)
            .agg(
                F.sum("n_reports").alias("n_reports"),
                F.min_by("first_delay", "first").alias("first_delay"),
                F.max_by("last_delay", "first").alias("last_delay"),
                F.max("max_delay").alias("max_delay"),
                (F.sum("n_raised") + F.count_if(first_delay > previous_delay)).alias(
                    "n_raised"
                ),
                (F.sum("n_lowered") + F.count_if(first_delay < previous_delay)).alias(
                    "n_lowered"
                ),
                F.min("first").alias("first"),
                F.max("last_seen").alias("last_seen"),
            )
        )

    minute_window = Window.partitionBy(*DEPARTURE, "minute").orderBy("first")
    spans = reports.select(
        *DEPARTURE,
        time_bucket_index("order.collected_at", MINUTE).alias("minute"),
        *(
            F.col("delay").alias(name)
            for name in ("first_delay", "last_delay", "max_delay")
        ),
        *(F.lit(0).alias(name) for name in ("n_raised", "n_lowered")),
        F.col("order").alias("first"),
        F.col("order.collected_at").alias("last_seen"),
    ).withColumn(
        "n_reports",
        (~F.col("first").eqNullSafe(F.lag("first").over(minute_window))).cast("int"),
    )
    revisions = merge_spans(merge_spans(spans, *DEPARTURE, "minute"), *DEPARTURE)
    return revisions.withColumn("first", F.col("first.collected_at")).withColumnRenamed(
        "first", "first_seen"
    )


def status_reports(replies: DataFrame) -> DataFrame:
    """Return the distinct `sightings` that have a non-empty status, with their `order`."""
    with_status = sightings(replies).filter(is_non_empty("status"))
    return with_status.select(
        *DEPARTURE, "status", R.record_order().alias("order")
    ).distinct()


def status_history(reports: DataFrame) -> DataFrame:
    """Collapse each departure's `status_reports` into contiguous validity periods (SCD Type 2)."""
    minute = time_bucket_index("order.collected_at", MINUTE)
    return group_consecutive_runs(
        reports, key=DEPARTURE, state="status", order="order", slice_by=minute
    ).select(
        *DEPARTURE,
        F.col("stretch_no").cast("int").alias("version_no"),
        "status",
        F.col("n_rows").alias("n_records"),
        F.col("first.collected_at").alias("valid_from"),
        F.col("following.collected_at").alias("valid_to"),
    )


def alert_states(reports: DataFrame, threshold: int = ALERT_MINUTES) -> DataFrame:
    """Return each departure's `latest` report and, as `raised`, its first report to reach the threshold."""
    report = F.struct("order", "delay", "airport")
    raised = F.when(F.col("delay") >= threshold, report)
    return merge_alert_states(
        reports.select(*DEPARTURE, raised.alias("raised"), report.alias("latest"))
    )


def merge_alert_states(states: DataFrame) -> DataFrame:
    """Merge `alert_states` per departure. Using min and max makes this order-independent and idempotent."""
    return states.groupBy(*DEPARTURE).agg(
        F.min("raised").alias("raised"), F.max("latest").alias("latest")
    )


def delay_alerts(states: DataFrame, threshold: int = ALERT_MINUTES) -> DataFrame:
    """Return one alert per departure that ever met the threshold. It is open if the latest report still meets it."""
    return states.filter(F.col("raised").isNotNull()).select(
        *DEPARTURE,
        "raised.airport",
        F.col("raised.order.collected_at").alias("raised_at"),
        F.col("raised.delay").alias("raised_delay"),
        F.col("latest.delay").alias("latest_delay"),
        (F.col("latest.delay") >= threshold).alias("is_open"),
    )


def match_feeds(delay_sightings: DataFrame, flight_sightings: DataFrame) -> DataFrame:
    """Range-join the `sightings` of the delays feed to those of the flights feed.

    A delay report matches flight records of the same departure from the half hour up to the report. Each flight
    record is replicated to its own half-hour bucket and the next, so only records close in time are compared.
    Skewed buckets are split into tiles to spread the join across tasks. Both inputs are read twice.
    """
    time_bucket = time_bucket_index("collected_at", MATCH_SECONDS)
    record_key = [*R.REPLY_KEY, "pos"]
    pair_key = [*record_key, *(f"seen_{name}" for name in record_key)]
    reports = R.filter_by_feeds(delay_sightings, "delays").withColumn(
        "slot", time_bucket
    )
    flights = R.filter_by_feeds(flight_sightings, "flights").select(
        *DEPARTURE,
        *(
            F.col(name).alias(f"seen_{name}")
            for name in (*record_key, "status", "collected_at")
        ),
        F.explode(F.array(time_bucket, time_bucket + 1)).alias("slot"),
    )
    lag_micros = F.unix_micros("collected_at") - F.unix_micros("seen_collected_at")
    return (
        join_skewed(reports, flights, [*DEPARTURE, "slot"], RECORDS_PER_TILE)
        .filter(lag_micros.between(0, MATCH_SECONDS * MICROS_PER_SECOND))
        .withColumn("lag_seconds", F.floor(lag_micros / MICROS_PER_SECOND))
        .select(
            *pair_key,
            *DEPARTURE,
            "status",
            "seen_status",
            "lag_seconds",
            "collected_at",
        )
    )


def delayed_share_of_traffic(
    flights_raw: DataFrame, delays_raw: DataFrame
) -> DataFrame:
    """Compute the share of flights feed departures also in the delays feed, per polled airport and UTC day."""

    def extract_departures(documents: DataFrame, *columns: Column) -> DataFrame:
        keyed = documents.withColumn(
            "key",
            evaluate_once(
                J.parse_object_fields("doc", J.build_partial_schema(DEPARTURE))
            ),
        )
        return keyed.select("key.*", *columns).filter(_has_departure_key())

    traffic = extract_departures(
        flights_raw, F.struct("doc_id", "airport").alias("flown")
    )
    delayed = extract_departures(delays_raw, F.lit(True).alias("is_delayed"))
    return (
        union_all([traffic, delayed])
        .groupBy(*DEPARTURE)
        .agg(F.min("flown").alias("flown"), F.max("is_delayed").alias("is_delayed"))
        .filter(F.col("flown").isNotNull())
        .withColumn(
            "dep_date", evaluate_once(utc_date(parse_instant(F.col("dep_time_utc"))))
        )
        .filter(F.col("dep_date").isNotNull())
        .groupBy("flown.airport", "dep_date")
        .agg(
            F.count("*").alias("n_departures"),
            F.count_if("is_delayed").alias("n_delayed"),
        )
        .withColumn("delayed_share", F.col("n_delayed") / F.col("n_departures"))
    )
