"""Export and import the raw collections as JSON Lines."""

from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from gatelag.running import run_concurrently
from gatelag.schemas import DOCUMENTS
from gatelag.sources.datasets import scan, table_path
from gatelag.sources.json_lines import from_lines, scan_lines, write_json_lines
from gatelag.sources.raw import DEFAULT_COLLECTIONS, FEEDS, Collections
from gatelag.sources.store import Store


class DuplicateIdError(ValueError):
    """Two documents in an export have the same id, or object ids that collide when truncated to 60 bits."""


def run_export(
    spark: SparkSession,
    raw_dir: str,
    export_dir: str,
    collections: Collections = DEFAULT_COLLECTIONS,
) -> None:
    """Write one JSON Lines directory per collection, all from the same commit."""
    raw_store = Store(spark, raw_dir, seed=raw_dir)

    def export_feed(feed: str) -> None:
        write_json_lines(
            raw_store.read(collections.table(feed)),
            f"{export_dir}/{collections.name(feed)}",
        )

    run_concurrently(spark, [partial(export_feed, feed) for feed in FEEDS])


def run_import(
    spark: SparkSession,
    export_dir: str,
    data_dir: str,
    collections: Collections = DEFAULT_COLLECTIONS,
) -> None:
    """Convert an export into a new dataset that can be loaded or used as a seed.

    Any malformed lines are quarantined in the dataset's `<collection>_unreadable` tables. A collection in which
    two documents map to the same `doc_id` is rejected, because patching one would hide the other.
    """

    def import_collection(name: str) -> None:
        lines = scan_lines(spark, f"{export_dir}/{name}")
        path = table_path(data_dir, name)
        parsed = from_lines(lines)
        is_readable = F.col("doc_id").isNotNull()
        if (
            duplicate := parsed.filter(is_readable)
            .groupBy("doc_id")
            .count()
            .filter("count > 1")
            .first()
        ):
            raise DuplicateIdError(
                f"several documents of {name} have ids that become doc_id {duplicate.doc_id}"
            )
        parsed.filter(is_readable).select(*DOCUMENTS.names).write.parquet(path)
        if scan(spark, path, DOCUMENTS).count() < lines.count():
            parsed.filter(~is_readable).select("line").write.parquet(
                table_path(data_dir, f"{name}_unreadable")
            )

    run_concurrently(
        spark, [partial(import_collection, collections.name(feed)) for feed in FEEDS]
    )
