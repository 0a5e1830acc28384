"""Size-balanced sharding using longest-processing-time (LPT) scheduling (Graham, 1969).

Groups of rows that must be colocated are assigned, largest first, to the least-loaded shard using a min-heap.
A single heap over all groups would run in a single task, so scheduling has two phases:

1. Heavy groups, each larger than 1/1024 of the target shard size, are scheduled together. By definition there
   are fewer than 1024 of them per shard.
2. The remaining groups are hashed into buckets of bounded size (the `lane` column). Each bucket has its own heap,
   initialised with its share of the shard loads from phase 1, so together the buckets balance those loads.
"""

import heapq
import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatelag.llm.corpus import col_or_empty, row_key, temp_column_name
from gatelag.operators.sequences import running_total
from gatelag.sources.scratch import Scratch, materialize

HEAVY_GROUPS_PER_SHARD = 1024
BUCKET_GROUPS_PER_SHARD = 2048
# Slots are numbered in slices of a shard so that no task processes an entire shard or group.
ROWS_PER_SLICE = 500_000
MIN_SLICES = 64


def schedule_longest_first(
    sizes: Sequence[int], loads: Sequence[float], first_shard: int = 0
) -> list[int]:
    """Assign a shard to each of `sizes`, which must be sorted descending. Ties break cyclically from `first_shard`."""
    heap = [
        (load, (shard - first_shard) % len(loads), shard)
        for shard, load in enumerate(loads)
    ]
    heapq.heapify(heap)
    assignments = []
    for size in sizes:
        load, tiebreaker, shard = heap[0]
        heapq.heapreplace(heap, (load + size, tiebreaker, shard))
        assignments.append(shard)
    return assignments


def _schedule_buckets(
    groups: DataFrame, n_buckets: int, loads: Sequence[float]
) -> DataFrame:
    def schedule_bucket(bucket: pa.Table) -> pa.Table:
        bucket = bucket.sort_by([("size", "descending"), ("group", "ascending")])
        shards = schedule_longest_first(
            bucket["size"].to_pylist(),
            [load / n_buckets for load in loads],
            bucket["lane"][0].as_py(),
        )
        return pa.table(
            {
                "group": bucket["group"],
                "size": bucket["size"],
                "shard": pa.array(shards, pa.int32()),
            }
        )

    bucketed = groups.withColumn("lane", F.pmod(F.xxhash64("group"), F.lit(n_buckets)))
    return bucketed.groupBy("lane").applyInArrow(
        schedule_bucket, "group long, size long, shard int"
    )


def _schedule_groups(groups: DataFrame, n_shards: int, scratch: Scratch) -> DataFrame:
    n_groups, total_size = groups.agg(F.count("*"), F.zeroifnull(F.sum("size"))).first()
    n_buckets = max(1, math.ceil(n_groups / (n_shards * BUCKET_GROUPS_PER_SHARD)))
    is_heavy = F.col("size") > total_size // (n_shards * HEAVY_GROUPS_PER_SHARD)
    heavy_groups = scratch.keep(
        _schedule_buckets(groups.filter(is_heavy), 1, [0] * n_shards)
    )
    loads = dict(heavy_groups.groupBy("shard").sum("size").collect())
    light_groups = _schedule_buckets(
        groups.filter(~is_heavy),
        n_buckets,
        [loads.get(shard, 0) for shard in range(n_shards)],
    )
    return heavy_groups.union(light_groups).select("group", "shard")


def _compute_shard_assignments(
    docs: DataFrame, row_id: Column, n_shards: int, together: Column | None
) -> DataFrame:
    """Return `identity`, `size`, `text_crc32`, `shard` and `slot` per row. Texts are read once and never shuffled."""
    if n_shards < 1:
        raise ValueError("n_shards must be positive")
    text = col_or_empty("text")
    doc_stats = docs.select(
        row_id.alias("identity"),
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
        # Hash collisions are harmless: the colliding groups just share a shard.
        F.xxhash64(text if together is None else together).alias("group"),
    )
    with Scratch(docs.sparkSession) as scratch:
        doc_stats = scratch.keep(doc_stats)
        groups = scratch.keep(
            doc_stats.groupBy("group").agg(F.sum("size").alias("size"))
        )
        assignments = materialize(
            doc_stats.join(_schedule_groups(groups, n_shards, scratch), "group")
        )
    n_slices = max(MIN_SLICES, math.ceil(assignments.count() / ROWS_PER_SLICE))
    with_sort_key = assignments.withColumn(
        "turn", F.pmod(F.xxhash64("identity.doc_id", "group"), F.lit(n_slices * 2**32))
    )
    numbered = running_total(
        with_sort_key,
        "slot",
        F.lit(1),
        key=["shard"],
        order=["turn", "identity", "group"],
        slice_by=F.shiftright("turn", 32),
    )
    return numbered.select(
        "identity", "size", "text_crc32", "shard", (F.col("slot") - 1).alias("slot")
    )


def assign_shards(
    docs: DataFrame, n_shards: int = 8, together: Column | None = None
) -> DataFrame:
    """Assign shards and return `doc_id`, `size`, `text_crc32`, `shard` and `slot` for each input row.

    `together` is the grouping key (the text by default): rows with the same key get the same shard. `size` is the
    text's UTF-8 byte length plus one for a separator, and shard sizes are balanced as evenly as the groups allow.
    `slot` is a contiguous zero-based row index within the shard, in a deterministic pseudorandom order.

    Null text is treated as empty, and null `together` values form one group. Rows with a null ID and duplicate rows
    get slots like any other. Groups of equal size are ordered by hash. A group or text larger than the target shard
    size is not split. Other columns are ignored, and empty input returns an empty result.
    """
    return (
        _compute_shard_assignments(docs, F.struct("doc_id"), n_shards, together)
        .select("identity.doc_id", "*")
        .drop("identity")
    )


def shard_documents(
    docs: DataFrame, n_shards: int = 8, together: Column | None = None
) -> DataFrame:
    """Add the `shard` and `slot` columns from `assign_shards` to `docs`, replacing any existing ones.

    Write the result with `partitionBy("shard")` to get one directory per shard.
    """
    join_key = temp_column_name()
    assignments = _compute_shard_assignments(
        docs, row_key(docs), n_shards, together
    ).select(F.col("identity").alias(join_key), "shard", "slot")
    distinct_docs = (
        docs.withColumn(join_key, row_key(docs))
        .drop("shard", "slot")
        .dropDuplicates([join_key])
    )
    return distinct_docs.join(assignments, join_key).drop(join_key)
