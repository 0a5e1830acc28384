"""Discover airlines in the feeds and determine which reference documents to fetch next."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatelag.functions import json_values as J
from gatelag.functions.columns import evaluate_once
from gatelag.functions.text import airline_designator
from gatelag.operators import replies as R

REFRESH_PERIOD = timedelta(hours=24)


def spellings() -> Column:
    """Return the raw `airline_iata` of each record in a parsed reply, or '' where it is not a JSON string."""
    records = F.array_compact(
        R.response_items(J.build_partial_schema(values=["airline_iata"]))
    )
    return F.transform(
        records,
        lambda record: F.coalesce(J.string_or_null(record["airline_iata"]), F.lit("")),
    )


def extract_raw_airline_codes(replies: DataFrame) -> DataFrame:
    """Extract the raw airline codes of each flights or delays reply into a `spellings` array."""
    parsed = R.parse_bodies(R.filter_by_feeds(replies, *R.EVENT_FEEDS))
    return parsed.select(
        *R.REPLY_KEY, "feed", "collected_at", spellings().alias("spellings")
    )


def count_airlines(raw_codes: DataFrame) -> DataFrame:
    """Aggregate `extract_raw_airline_codes` by normalised code, with record counts per feed and `first_seen`.

    Records are pre-aggregated by raw code, so normalisation runs once per distinct value instead of once per record.
    """
    raw_counts = (
        raw_codes.withColumn("spelling", F.explode_outer("spellings"))
        .groupBy("spelling")
        .agg(
            F.count_if(F.col("feed") == "flights").alias("n_flight_records"),
            F.count_if(F.col("feed") == "delays").alias("n_delay_records"),
            F.min("collected_at").alias("first_seen"),
        )
    )
    normalised = raw_counts.withColumn(
        "iata_code", evaluate_once(airline_designator("spelling"))
    )
    return merge_airline_counts(normalised.filter(F.col("iata_code").isNotNull()))


def merge_airline_counts(counts: DataFrame) -> DataFrame:
    """Merge `count_airlines` results into one row per code."""
    return counts.groupBy("iata_code").agg(
        F.sum("n_flight_records").alias("n_flight_records"),
        F.sum("n_delay_records").alias("n_delay_records"),
        F.min("first_seen").alias("first_seen"),
    )


def discover_airlines(replies: DataFrame) -> DataFrame:
    """Return the distinct normalised airline codes in the flights and delays feeds, as in `count_airlines`."""
    return count_airlines(R.deduplicate_replies(extract_raw_airline_codes(replies)))


def codes_in_use(digests: DataFrame, known_codes: DataFrame) -> DataFrame:
    """Merge the polled airports and the airlines from `monitoring.reply_digests` into `known_codes`.

    Returns one row per reference `feed` and code, with the time the code was last seen.
    """
    event_digests = R.filter_by_feeds(digests, *R.EVENT_FEEDS)
    airports = event_digests.select(F.lit("airports"), "request_key", "collected_at")
    airlines = event_digests.select(
        F.lit("airlines"), F.explode("airlines"), "collected_at"
    )
    return (
        known_codes.union(airports)
        .union(airlines)
        .groupBy("feed", "iata_code")
        .agg(F.max("seen_at").alias("seen_at"))
    )


def stored_codes(documents: DataFrame) -> DataFrame:
    """Return the distinct `iata_code` strings of reference documents, without normalising them."""
    fields = documents.select(
        evaluate_once(
            J.parse_object_fields("doc", J.build_partial_schema(values=["iata_code"]))
        ).alias("fields")
    )
    return fields.select(
        J.string_or_null(F.col("fields.iata_code")).alias("iata_code")
    ).distinct()


def find_missing_airlines(discovered: DataFrame, airlines_raw: DataFrame) -> DataFrame:
    """Return the distinct codes that have no stored document of any age, numbered by `fetch_order`.

    The unpartitioned window runs in a single task, but over at most one row per two-character code.
    """
    missing = discovered.select("iata_code").join(
        stored_codes(airlines_raw), "iata_code", "left_anti"
    )
    return missing.distinct().withColumn(
        "fetch_order", F.row_number().over(Window.orderBy("iata_code"))
    )


def fetch_queue(
    discovered: DataFrame, airline_replies: DataFrame, airlines_raw: DataFrame
) -> DataFrame:
    """Return discovered airlines with no stored document and no record in the deduplicated `reference_replies`."""
    known_codes = stored_codes(airlines_raw).union(
        R.first_reference_records(airline_replies).select("iata_code")
    )
    attempts = airline_replies.groupBy(F.col("request_key").alias("iata_code")).count()
    return (
        discovered.join(known_codes.distinct(), "iata_code", "left_anti")
        .join(attempts, "iata_code", "left")
        .select(
            "iata_code",
            "first_seen",
            (F.col("n_flight_records") + F.col("n_delay_records")).alias("n_records"),
            F.zeroifnull("count").alias("n_attempts"),
        )
    )


def find_stale_references(
    required_codes: DataFrame,
    documents: DataFrame,
    as_of: datetime | Column,
    period: timedelta = REFRESH_PERIOD,
) -> DataFrame:
    """Return the required codes that have no document collected within `period` of `as_of`, with the `reason`."""
    code = J.parse_object_fields("doc", J.build_partial_schema(["iata_code"]))[
        "iata_code"
    ]
    document_stats = (
        documents.select(evaluate_once(code).alias("iata_code"), "collected_at")
        .groupBy("iata_code")
        .agg(
            F.count("*").alias("n_docs"),
            F.max("collected_at").alias("last_collected_at"),
        )
    )
    reason = (
        F.when(F.col("n_docs").isNull(), "missing")
        .when(F.col("last_collected_at").isNull(), "undated")
        .when(F.col("last_collected_at") < F.lit(as_of - period), "old")
    )
    return (
        required_codes.select("iata_code")
        .distinct()
        .join(document_stats, "iata_code", "left")
        .select("iata_code", reason.alias("reason"), "last_collected_at")
        .filter(F.col("reason").isNotNull())
    )
