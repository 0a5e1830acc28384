"""Queries over the landed API responses and the raw collections."""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatelag.functions import json_values as J
from gatelag.functions.columns import evaluate_once
from gatelag.functions.frames import union_all
from gatelag.operators import departures, discovery, documents, monitoring, quality
from gatelag.operators import replies as R
from gatelag.plans.collect import CODES_TO_FETCH, run_collection
from gatelag.plans.exchange import run_export, run_import
from gatelag.running import run_concurrently
from gatelag.sources.datasets import read_table, table_path
from gatelag.sources.raw import DEFAULT_COLLECTIONS, get_merge_key, scan_collections
from gatelag.sources.scratch import Scratch, materialize
from gatelag.sources.store import Store

STALENESS_DATE = datetime(2025, 12, 28, tzinfo=UTC)


def _read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "api_responses")


def _run_collector(spark: SparkSession, data_dir: str) -> Store:
    return run_collection(
        spark,
        table_path(data_dir, "api_responses"),
        Scratch(spark).path("raw"),
        seed=data_dir,
    )


def _extract_text_columns(map_column: str, *field_names: str) -> list[Column]:
    return [J.as_text(F.col(map_column)[name]).alias(name) for name in field_names]


def _merge_feed_documents(
    spark: SparkSession, data_dir: str, feed: str, records: DataFrame
) -> DataFrame:
    """Return a feed's stored documents merged with `records`, adding `collection`, `stored_id` and parsed `fields`."""
    raw_store = Store(spark, data_dir)
    table = DEFAULT_COLLECTIONS.table(feed)
    merge_key = get_merge_key(feed)
    patches = materialize(documents.build_patches(records, merge_key))
    upserts = documents.compute_upserts(
        patches,
        raw_store.matching(table, patches, merge_key),
        merge_key,
        raw_store.max_id(table),
    )
    merged = documents.merge_documents(raw_store.read(table), materialize(upserts))
    return merged.withColumn("fields", evaluate_once(J.parse_field_map("doc"))).select(
        F.lit(table.name).alias("collection"),
        F.when(F.col("first_record").isNull(), F.col("doc_id")).alias("stored_id"),
        *_extract_text_columns("fields", *merge_key),
        *("airport", "collected_at", "fields"),
        F.when(F.size("fields") > 0, F.col("doc")).otherwise("{}").alias("doc"),
    )


def classify_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each response as successful, empty, an API error or a transport error, and flag quota errors."""
    classified = R.classify_responses(_read_responses(spark, data_dir))
    return R.deduplicate_replies(
        classified.select(
            *R.REPLY_KEY, "feed", "request_key", "outcome", "is_quota", "message"
        )
    )


def cut_at_quota(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the responses the collector accepts, cutting off each reference feed at its first quota error per run."""
    responses = _read_responses(spark, data_dir)
    requests = R.deduplicate_replies(
        responses.select(*R.REPLY_KEY, "feed", "request_key")
    )
    return R.apply_quota_cutoff(
        requests, R.find_quota_cutoffs(R.classify_responses(responses))
    )


def explode_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode responses into one row per flight or delay record, with its airport, source and collection time."""
    event_responses = R.deduplicate_replies(
        R.filter_by_feeds(_read_responses(spark, data_dir), *R.EVENT_FEEDS)
    )
    return R.explode_records(event_responses).select(
        *(*R.REPLY_KEY, "pos", "airport", "source", "collected_at"),
        *_extract_text_columns("record", *documents.EVENT_KEY, "status"),
        F.size("record").alias("n_fields"),
        F.to_json("record").alias("doc"),
    )


def first_reference_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first airport or airline record from each reference response, with its key."""
    records = R.first_reference_records(
        R.deduplicate_replies(R.reference_replies(_read_responses(spark, data_dir)))
    )
    parsed = records.withColumn(
        "fields",
        J.parse_object_fields("doc", J.build_partial_schema(["icao_code", "name"])),
    )
    return parsed.select(*R.REPLY_KEY, "feed", "iata_code", "fields.*", "collected_at")


def merge_raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored flight and delay documents with the landed records upserted by departure."""
    responses = _read_responses(spark, data_dir)
    merge_tasks = [
        partial(
            _merge_feed_documents,
            spark,
            data_dir,
            feed,
            documents.event_records(responses, feed),
        )
        for feed in R.EVENT_FEEDS
    ]
    return union_all(run_concurrently(spark, merge_tasks)).select(
        *("collection", "stored_id", *documents.EVENT_KEY, "airport", "collected_at"),
        *_extract_text_columns("fields", "status"),
        F.size("fields").alias("n_fields"),
        J.count_null_fields(F.col("fields")).alias("n_null_fields"),
        "doc",
    )


def merge_raw_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored airport and airline documents with the landed records upserted by IATA code."""
    first_records = R.first_reference_records(
        R.reference_replies(_read_responses(spark, data_dir))
    )
    merge_tasks = [
        partial(
            _merge_feed_documents,
            spark,
            data_dir,
            feed,
            documents.reference_records(first_records, feed),
        )
        for feed in R.REFERENCE_FEEDS
    ]
    return union_all(run_concurrently(spark, merge_tasks)).select(
        *("collection", "stored_id", "iata_code"),
        *_extract_text_columns("fields", "icao_code", "name"),
        F.size("fields").alias("n_fields"),
        *("collected_at", "doc"),
    )


def collect_raw_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the collector and count the documents written per collection and polled airport."""
    is_new = F.col("first_record").isNotNull()
    return (
        scan_collections(_run_collector(spark, data_dir))
        .groupBy("collection", "airport")
        .agg(
            F.count("*").alias("n_docs"),
            F.count_if(is_new).alias("n_new"),
            F.count_if(~is_new & F.col("last_record").isNotNull()).alias("n_patched"),
            F.sum(F.size(J.parse_field_map("doc"))).alias("n_fields"),
            F.max("collected_at").alias("last_collected_at"),
        )
    )


def codes_to_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the collector and return the airport and airline codes for the poller to fetch next."""
    return _run_collector(spark, data_dir).read(CODES_TO_FETCH)


def discover_airlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct cleaned airline codes in the flights and delays feeds, with record counts per feed."""
    return discovery.discover_airlines(_read_responses(spark, data_dir)).drop(
        "first_seen"
    )


def missing_airlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the discovered airlines that have no stored document, in fetch order."""
    discovered = discovery.count_airlines(
        discovery.extract_raw_airline_codes(_read_responses(spark, data_dir))
    )
    return discovery.find_missing_airlines(
        discovered, read_table(spark, data_dir, "airlines_raw")
    )


def stale_references(
    spark: SparkSession, data_dir: str, as_of: datetime = STALENESS_DATE
) -> DataFrame:
    """Return the watched airports and known airlines whose document is missing or more than a day old."""
    return union_all(
        discovery.find_stale_references(
            read_table(spark, data_dir, codes_table),
            read_table(spark, data_dir, raw_table),
            as_of,
        ).select(F.lit(kind).alias("kind"), "*")
        for kind, codes_table, raw_table in (
            ("airport", "watch_list", "airports_raw"),
            ("airline", "airlines", "airlines_raw"),
        )
    )


def collection_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the record count per request and the running count of airlines discovered in each collector run."""
    event_responses = R.filter_by_feeds(
        _read_responses(spark, data_dir), *R.EVENT_FEEDS
    )
    return monitoring.collection_progress(
        materialize(monitoring.reply_digests(event_responses))
    )


def collection_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests, failures, records, discovered airlines and airlines still to fetch per collector run."""
    response_summaries = materialize(
        monitoring.reply_digests(_read_responses(spark, data_dir))
    )
    return monitoring.collection_run_summary(
        response_summaries, read_table(spark, data_dir, "airlines_raw")
    )


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intervals of consecutive failed polls per airport, with their recovery times."""
    event_responses = R.filter_by_feeds(
        _read_responses(spark, data_dir), *R.EVENT_FEEDS
    )
    return monitoring.feed_outages(
        materialize(monitoring.reply_outcomes(event_responses))
    )


def quota_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count API calls per day and month, quota errors, and reference calls that caching should have avoided."""
    return monitoring.quota_usage(
        materialize(monitoring.reply_outcomes(_read_responses(spark, data_dir)))
    )


def delay_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track changes in each departure's reported delay between polls."""
    return departures.delay_revisions(
        departures.delay_reports(_read_responses(spark, data_dir))
    )


def status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each departure's status history as validity intervals from the flights and delays feeds."""
    return departures.status_history(
        materialize(departures.status_reports(_read_responses(spark, data_dir)))
    )


def delayed_share_of_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each airport's daily departures that appear in the delays feed."""
    return departures.delayed_share_of_traffic(
        read_table(spark, data_dir, "flights_raw"),
        read_table(spark, data_dir, "delays_raw"),
    )


def raw_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each collection's fields, with their JSON types and first-seen times, to detect API schema drift."""
    return quality.raw_field_profile(scan_collections(Store(spark, data_dir)))


def raw_export_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the collections as JSON Lines, re-import the files and return the imported documents."""
    scratch = Scratch(spark)
    run_export(spark, data_dir, scratch.path("export"))
    run_import(spark, scratch.path("export"), scratch.path("imported"))
    imported = scan_collections(Store(spark, scratch.path("imported"))).withColumn(
        "fields", evaluate_once(J.parse_field_map("doc"))
    )
    return imported.select(
        *("collection", "doc_id", "airport", "source", "collected_at"),
        F.size("fields").alias("n_fields"),
        J.count_null_fields(F.col("fields")).alias("n_null_fields"),
        "doc",
    )
