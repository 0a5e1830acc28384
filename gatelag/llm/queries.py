"""Queries that apply each corpus operator to a full dataset table. Each takes `(spark, data_dir)`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatelag.llm import decontamination, mixing, sharding, toxicity, warc
from gatelag.llm.corpus import read_corpus_table
from gatelag.llm.exact_duplicates import find_exact_duplicates
from gatelag.llm.html_extraction import extract_main_text
from gatelag.llm.license_scan import summarise_licenses
from gatelag.llm.near_duplicates import near_duplicates
from gatelag.sources.scratch import Scratch


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's main content as plain text, along with its extraction path."""
    texts = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return texts.select("page_id", "url", "text", n_chars, "path", "by_consensus")


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC files, read them back, and summarise each page's capture.

    Sizes and digests are computed from the payloads read back. Revisit records use the original record's payload.
    """
    scratch = Scratch(spark)
    warc.write_archives(
        read_corpus_table(spark, data_dir, "pages"), scratch.path("archives")
    )
    records = warc.read_records(spark, scratch.path("archives")).select(
        "record_type",
        "record_id",
        "concurrent_to",
        "refers_to",
        F.when(F.col("record_type") == "metadata", F.col("fields")).alias("fields"),
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
    )
    captures = scratch.keep(warc.assemble_captures(scratch.keep(records)))
    record_type = F.col("response.record_type")
    return warc.with_originals(captures).select(
        warc.extract_page_id(F.col("metadata")).alias("page_id"),
        "original.response.payload_bytes",
        "original.response.payload_digest",
        record_type,
        F.when(
            record_type == "revisit", warc.extract_page_id(F.col("original.metadata"))
        ).alias("refers_to"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's declared licenses, comma-separated, and their most restrictive category."""
    summary = summarise_licenses(read_corpus_table(spark, data_dir, "documents"))
    return summary.withColumns(
        {"licenses": F.array_join("licenses", ","), "n_licenses": F.size("licenses")}
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of the 20% holdout set."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    scored = toxicity.score_toxicity(
        docs, toxicity.train_toxicity(docs, labels.filter(~toxicity.is_held_out()))
    )
    return scored.select(
        "doc_id", toxicity.is_held_out().alias("held_out"), "score", "predicted"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using five-word shingles and a Jaccard threshold of 0.75."""
    return near_duplicates(read_corpus_table(spark, data_dir, "documents"))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one kept from its group of exact duplicates, ignoring whitespace."""
    return find_exact_duplicates(read_corpus_table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with different numbers, names and units."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.flag_contamination(docs, benchmark)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled per document with round-robin source weights of 1, 2 and 3, preserving corpus size."""
    plan = mixing.plan_mix(
        read_corpus_table(spark, data_dir, "documents"), mixing.round_robin_weights()
    )
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of eight byte-balanced shards, colocating identical texts.

    Changing the shard count requires a full reassignment, so `grown_shard` is always null.
    """
    assignments = sharding.assign_shards(
        read_corpus_table(spark, data_dir, "documents"), n_shards=8
    )
    strategy = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return assignments.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )
