"""Upsert collected records into schemaless documents.

A record patches the document with the same key field by field: an absent field keeps its value, a null overwrites
it, and a nested object is replaced entirely. Each document tracks which record set each field
(`field_orders`), so late records, duplicates and batch boundaries do not affect the result. A stored field
with no `field_orders` entry is treated as older than any record.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatelag.functions import json_values as J
from gatelag.functions.frames import join_null_safe
from gatelag.operators.replies import explode_records, filter_by_feeds, record_order

EVENT_KEY = ["flight_iata", "dep_time_utc"]
REFERENCE_KEY = ["iata_code"]

# Maximum records per key, one for each distinct set of field names, to merge within a single row.
SMALL_GROUP_MAX_RECORDS = 32

_LINEAGE_COLUMNS = ("airport", "collected_at", "source")
_PATCH_COLUMNS = (
    "doc",
    "field_orders",
    "first_record",
    "last_record",
    *_LINEAGE_COLUMNS,
)


def with_key(documents: DataFrame, key: Sequence[str]) -> DataFrame:
    """Extract the merge key from `doc` into columns, preserving its exact text."""
    parsed = documents.withColumn(
        "_key", J.parse_object_fields("doc", J.build_partial_schema(values=key))
    )
    return parsed.withColumns(
        {name: J.as_text(F.col("_key")[name]) for name in key}
    ).drop("_key")


def event_records(replies: DataFrame, feed: str) -> DataFrame:
    """Return the records of the flights or delays feed, with the key columns for `build_patches`."""
    records = explode_records(filter_by_feeds(replies, feed))
    return records.withColumns(
        {name: J.as_text(F.col("record")[name]) for name in EVENT_KEY}
    )


def reference_records(first_records: DataFrame, feed: str) -> DataFrame:
    """Prepare the `first_reference_records` of the airports or airlines feed for `build_patches`."""
    return filter_by_feeds(first_records, feed).withColumn(
        "record", J.parse_field_map("doc")
    )


def build_patches(
    records: DataFrame,
    key: Sequence[str],
    small_group_max: int = SMALL_GROUP_MAX_RECORDS,
) -> DataFrame:
    """Build one patch per key, equivalent to applying the key's records to an empty document.

    Only keys with many distinct sets of field names are exploded to one row per field. Both paths give the same patch.
    """
    is_small_group = F.count("*").over(Window.partitionBy(*key)) <= small_group_max
    latest = _get_latest_records(records, key).withColumn("is_few", is_small_group)
    return _build_patches_by_record(latest.filter("is_few"), key).unionByName(
        _build_patches_by_field(latest.filter("NOT is_few"), key)
    )


def _build_patches_by_record(records: DataFrame, key: Sequence[str]) -> DataFrame:
    def get_latest_value(name: Column) -> Column:
        with_field = F.filter(
            "records", lambda row: F.map_contains_key(row["record"], name)
        )
        return F.transform(
            with_field,
            lambda row: F.struct(
                row["record"][name].alias("value"), row["order"].alias("order")
            ),
        )[0]

    newest_first = F.array_sort(
        F.collect_list(F.struct("order", "last.*")),
        lambda left, right: (left["order"] < right["order"]).cast("int")
        - (left["order"] > right["order"]).cast("int"),
    )
    grouped = records.groupBy(*key).agg(
        newest_first.alias("records"), F.min("first").alias("first_record")
    )
    names = F.sort_array(
        F.array_distinct(
            F.flatten(F.transform("records", lambda row: F.map_keys(row["record"])))
        )
    )
    fields = grouped.withColumn("names", names).withColumn(
        "fields", F.transform("names", get_latest_value)
    )
    latest_record = F.col("records")[0]
    return fields.select(
        *key,
        F.to_json(F.map_from_arrays("names", "fields.value")).alias("doc"),
        F.map_from_arrays("names", "fields.order").alias("field_orders"),
        "first_record",
        latest_record["order"].alias("last_record"),
        *(latest_record[name].alias(name) for name in ("airport", "source")),
        latest_record["order"]["collected_at"].alias("collected_at"),
    )


def _build_patches_by_field(records: DataFrame, key: Sequence[str]) -> DataFrame:
    def collect_field_map(value_col: str) -> Column:
        return F.map_from_entries(
            F.collect_list(
                F.when(F.col("name").isNotNull(), F.struct("name", value_col))
            )
        )

    # Each key collects only one value per document field.
    patches = (
        _get_latest_field_values(records, key)
        .groupBy(*key)
        .agg(
            F.to_json(collect_field_map("last.value")).alias("doc"),
            collect_field_map("order").alias("field_orders"),
            F.min("first").alias("first_record"),
            F.max("order").alias("last_record"),
            F.max("last.origin").alias("origin"),
        )
    )
    return patches.select("*", "origin.*", "last_record.collected_at").drop("origin")


def _aggregate_latest(df: DataFrame, *group_cols: str) -> DataFrame:
    """Return each group's maximum `order`, the `last` value from that row, and the minimum `first`."""
    return df.groupBy(*group_cols).agg(
        F.max_by("last", "order").alias("last"),
        F.max("order").alias("order"),
        F.min("first").alias("first"),
    )


def _get_latest_records(records: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the latest record per key and set of field names, since it supersedes the earlier ones.

    Partial aggregation runs before the shuffle, so even a hot key or the null key is reduced to
    one row per set of field names.
    """
    projected = records.select(
        *key,
        F.to_json(F.map_keys("record")).alias("names"),
        F.struct("record", "airport", "source").alias("last"),
        record_order().alias("order"),
        record_order().alias("first"),
    )
    return _aggregate_latest(projected, *key, "names")


def _get_latest_field_values(records: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the latest value per key and field `name`.

    A sentinel row with a null name holds the latest record's lineage. It also preserves records that have no fields.
    """
    entries_with_sentinel = F.array_append(F.map_entries("last.record"), None)
    entries = records.withColumn("entry", F.explode(entries_with_sentinel))
    lineage = F.when(
        F.col("entry").isNull(), F.struct("last.airport", "last.source")
    ).alias("origin")
    values = entries.withColumns(
        {"name": F.col("entry.key"), "last": F.struct("entry.value", lineage)}
    )
    return _aggregate_latest(values, *key, "name")


def compute_upserts(
    patches: DataFrame, stored: DataFrame, key: Sequence[str], id_offset: int
) -> DataFrame:
    """Return the documents updated or inserted by the output of `build_patches`. `patches` is read repeatedly.

    A patch updates the stored document with the same key and the lowest `doc_id`. Unmatched patches become new
    documents, with ids above `id_offset` that increase in `first_record` order but are not consecutive.
    """
    non_key_cols = [name for name in stored.columns if name not in key]
    targets = stored.groupBy(*key).agg(
        F.min_by(F.struct(*non_key_cols), "doc_id").alias("target")
    )
    # All records of a batch may fall in one minute, so ids are assigned by range partition, not by time bucket.
    # `first_record` is unique per patch, so a retried task assigns ids in the same order.
    # Only the keys are sorted. The documents are shuffled once, by key, for both joins.
    sorted_keys = patches.select(*key, "first_record").orderBy("first_record")
    new_ids = sorted_keys.select(
        *key, (F.monotonically_increasing_id() + id_offset + 1).alias("doc_id")
    )
    numbered = join_null_safe(patches, new_ids, key).select(
        *key, F.struct("doc_id", *_PATCH_COLUMNS).alias("patch")
    )
    joined = join_null_safe(numbered, targets.select(*key, "target.*"), key, "left")
    return _apply_patches(joined).select(*stored.columns)


def merge_documents(stored: DataFrame, upserts: DataFrame) -> DataFrame:
    """Return the full collection: the output of `compute_upserts` plus the unchanged stored documents."""
    return stored.join(upserts.select("doc_id"), "doc_id", "left_anti").unionByName(
        upserts
    )


def _apply_patches(joined: DataFrame) -> DataFrame:
    """Apply each row's `patch` to its document (all null for inserts) and drop unchanged documents."""
    patch, newer = F.col("patch"), F.col("newer")

    def is_later(order: Column, other: Column) -> Column:
        return order.isNotNull() & (other.isNull() | (order > other))

    def merge_maps(old: Column, new: Column) -> Column:
        return F.map_concat(
            F.map_filter(old, lambda name, _: newer[name].isNull()),
            F.map_filter(new, lambda name, _: newer[name].isNotNull()),
        )

    old_orders = F.col("field_orders")
    newer_orders = F.map_filter(
        patch["field_orders"], lambda name, order: is_later(order, old_orders[name])
    )
    merged_doc = F.to_json(
        merge_maps(J.parse_field_map("doc"), J.parse_field_map(patch["doc"]))
    )
    is_new = F.col("doc_id").isNull()
    is_latest = is_later(patch["last_record"], F.col("last_record"))
    # A document that predates all records has a null `first_record`, which is never filled in.
    is_earliest = is_new | (patch["first_record"] < F.col("first_record"))
    changes = {
        "doc_id": F.coalesce("doc_id", patch["doc_id"]),
        "doc": F.when(is_new, patch["doc"]).otherwise(merged_doc),
        "field_orders": F.coalesce(merge_maps(old_orders, newer), newer),
        "first_record": F.when(is_earliest, patch["first_record"]).otherwise(
            F.col("first_record")
        ),
    }
    for name in ("last_record", *_LINEAGE_COLUMNS):
        changes[name] = F.when(is_latest, patch[name]).otherwise(F.col(name))
    compared = joined.withColumn("newer", newer_orders)
    return compared.filter(is_latest | is_earliest | (F.size(newer) > 0)).withColumns(
        changes
    )
