"""Near-duplicate detection using min-max hashing (Ji et al., ICDM 2013).

1. Compute each document's signature in one pass: the minimum and maximum shingle hash under each permutation,
   so n permutations yield 2n values. Split the signature into bands and hash each band to an LSH bucket.
2. Deduplicate documents with identical shingle sets, keeping one representative.
3. Compare each bucket member with the bucket's first member, using their full shingle sets. This is linear in
   the bucket size and connects most duplicate clusters regardless of their size.
4. If the remaining bucket members still span multiple components, find the missing edges between them with an
   exact prefix filter (Xiao et al., WWW 2008). Buckets are never capped or expanded into all pairs.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatelag.functions.frames import broadcast_if_small, join_null_safe
from gatelag.llm.components import connected_components, with_component
from gatelag.llm.corpus import (
    WHITE_SPACE,
    col_or_empty,
    row_key,
    temp_column_name,
    exclude_documents,
)
from gatelag.llm.words import Words, batch_texts, shingle_sets
from gatelag.sources.scratch import Scratch, materialize

SHINGLES_PER_STEP = 1024
_NORMALIZATION_TABLE = bytes.maketrans(
    (string.ascii_uppercase + WHITE_SPACE).encode(),
    (string.ascii_lowercase + " " * len(WHITE_SPACE)).encode(),
)


@dataclass(frozen=True)
class MinMaxHash:
    """Shingling and LSH bucketing. With the defaults, 1 in 50,000 pairs at similarity 0.75 shares no bucket."""

    shingle_words: int = 5
    permutations: int = 100
    band_rows: int = 5
    seed: int = 1

    def __post_init__(self):
        if (
            min(self.shingle_words, self.permutations, self.band_rows) < 1
            or self.permutations % self.band_rows
        ):
            raise ValueError(
                "the sizes must be positive, and the permutations must fill whole bands"
            )

    def sets(self, texts: list[bytes]) -> Iterator[np.ndarray]:
        for batch in batch_texts(
            text.translate(_NORMALIZATION_TABLE) for text in texts
        ):
            words = Words(batch)
            yield from shingle_sets(words.hashes(), words.bounds, self.shingle_words)

    def signatures(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return one row per set: all minima, then all maxima. An odd multiplier permutes the odd 32-bit integers."""
        multipliers = (
            np.random.default_rng(self.seed).integers(
                2**32, size=(self.permutations, 1), dtype=np.uint32
            )
            | 1
        )
        minima = np.full((len(sets), self.permutations), 2**32 - 1, np.uint32)
        maxima = np.zeros_like(minima)
        for shingles, min_hashes, max_hashes in zip(sets, minima, maxima):
            odd_hashes = shingles.astype(np.uint32) | 1
            for start in range(0, len(odd_hashes), SHINGLES_PER_STEP):
                permuted = multipliers * odd_hashes[start : start + SHINGLES_PER_STEP]
                np.minimum(min_hashes, permuted.min(axis=1), out=min_hashes)
                np.maximum(max_hashes, permuted.max(axis=1), out=max_hashes)
        return np.hstack([minima, maxima])

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Return a 64-bit key per band. A permutation's min and max never share a band, so rows match independently."""
        shape = (2 * self.permutations // self.band_rows, self.band_rows)
        multipliers = (
            np.random.default_rng(self.seed + 1).integers(
                2**64, size=shape, dtype=np.uint64
            )
            | 1
        )
        return (signatures.reshape(-1, *shape) * multipliers).sum(axis=2)


def _to_int64_list_array(rows) -> pa.Array:
    return pa.array([row.view(np.int64) for row in rows], pa.list_(pa.int64()))


def _compute_signatures(texts: DataFrame, hashing: MinMaxHash) -> DataFrame:
    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(hashing.sets(batch["text"].to_pylist()))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": pa.array(map(len, sets), pa.int64()),
                    "set_hash": pa.array(
                        map(xxhash.xxh3_128_digest, sets), pa.binary()
                    ),
                    "buckets": _to_int64_list_array(
                        hashing.buckets(hashing.signatures(sets))
                    ),
                }
            )

    return texts.mapInArrow(
        hash_batches,
        "doc_id long, n_shingles long, set_hash binary, buckets array<long>",
    )


def _compute_shingles(texts: DataFrame, hashing: MinMaxHash) -> DataFrame:
    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = hashing.sets(batch["text"].to_pylist())
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "shingles": _to_int64_list_array(sets)}
            )

    return texts.mapInArrow(
        shingle_batches, "doc_id long, shingles array<long>"
    ).filter(F.size("shingles") > 0)


def _meets_jaccard_threshold(
    percent: int, overlap: Column, left_size: Column, right_size: Column
) -> Column:
    """Check whether 100 * intersection >= percent * union."""
    return (
        overlap.cast("long") * (100 + percent)
        >= (left_size.cast("long") + right_size) * percent
    )


def _verify_candidate_pairs(
    pairs: DataFrame, sets: DataFrame, percent: int
) -> DataFrame:
    joined = pairs.join(sets.toDF("high", "one"), "high").join(
        sets.toDF("low", "other"), "low"
    )
    is_match = _meets_jaccard_threshold(
        percent,
        F.size(F.array_intersect("one", "other")),
        F.size("one"),
        F.size("other"),
    )
    return joined.filter(is_match).select("high", "low")


def _pair_with_bucket_first(representatives: DataFrame) -> DataFrame:
    """Pair each bucket's smallest ID (`first`) with every other member of that bucket."""
    members = representatives.select("doc_id", F.explode("buckets").alias("bucket"))
    shared_buckets = (
        members.groupBy("bucket")
        .agg(F.min("doc_id").alias("first"), F.count("*").alias("n"))
        .filter("n > 1")
    )
    return join_null_safe(members, shared_buckets.drop("n"), ["bucket"]).filter(
        F.col("doc_id") != F.col("first")
    )


def _filter_cross_component_keys(df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose `key` occurs in more than one component, and add the key's `frequency`."""
    spans_components = (F.min("component_id") != F.max("component_id")).alias("spans")
    keys = (
        df.groupBy(key)
        .agg(spans_components, F.count("*").alias("frequency"))
        .filter("spans")
        .drop("spans")
    )
    return join_null_safe(df, keys, [key])


def _build_prefix_index(sets: DataFrame, percent: int) -> DataFrame:
    """Index each shingle that could be the rarest one a document shares with a match in another component.

    With a document's shingles sorted rarest first, `rest` counts those from the current one onward, so it is an
    upper bound on the intersection size. Shingles confined to one component rank as the rarest. A document with
    enough of them has an empty prefix, which is why a widely quoted passage generates no candidates.
    """
    shingles = sets.select(
        "doc_id",
        "component_id",
        F.size("shingles").cast("long").alias("size"),
        "shingles",
    ).select("doc_id", "component_id", "size", F.explode("shingles").alias("shingle"))
    frequency_window = Window.partitionBy("doc_id").orderBy(
        F.desc("frequency"), "shingle"
    )
    return (
        _filter_cross_component_keys(shingles, "shingle")
        .withColumn("rest", F.row_number().over(frequency_window).cast("long"))
        .filter(F.col("rest") * 100 >= F.col("size") * percent)
        .drop("frequency")
    )


def _find_prefix_candidates(prefixes: DataFrame, percent: int) -> DataFrame:
    """Find cross-component pairs that share a prefix shingle and pass the positional filter.

    Documents with the same component, `size` and `rest` are tested as a group, which is expanded only if it passes.
    """
    group_cols = ["component_id", "size", "rest"]
    rename_map = {name: f"other_{name}" for name in ["doc_id", *group_cols]}
    short_prefixes = prefixes.filter(
        _meets_jaccard_threshold(percent, F.col("rest"), F.col("size"), F.col("size"))
    )
    other_prefixes = short_prefixes.withColumnsRenamed(rename_map)
    group_pairs = (
        join_null_safe(
            prefixes.drop("doc_id").distinct(),
            other_prefixes.drop("other_doc_id").distinct(),
            ["shingle"],
        )
        .filter(
            (F.col("component_id") != F.col("other_component_id"))
            & (F.col("other_size") <= F.col("size"))
        )
        .filter(
            _meets_jaccard_threshold(
                percent,
                F.least("rest", "other_rest"),
                F.col("size"),
                F.col("other_size"),
            )
        )
    )
    pairs = group_pairs.join(prefixes, ["shingle", *group_cols]).join(
        other_prefixes, ["shingle", *map(rename_map.get, group_cols)]
    )
    id_cols = ["doc_id", "other_doc_id"]
    return pairs.select(
        F.greatest(*id_cols).alias("high"), F.least(*id_cols).alias("low")
    ).distinct()


def _cluster_candidates(
    texts: DataFrame,
    bucket_pairs: DataFrame,
    hashing: MinMaxHash,
    percent: int,
    scratch: Scratch,
) -> DataFrame:
    """Return the candidates' connected components as star graphs. Only documents sharing a bucket are re-shingled."""
    pairs = scratch.keep(
        bucket_pairs.select(
            F.col("doc_id").alias("high"), F.col("first").alias("low")
        ).distinct()
    )
    candidate_ids = scratch.keep(
        pairs.select(F.explode(F.array("high", "low")).alias("doc_id")).distinct()
    )
    sets = scratch.keep(
        _compute_shingles(
            texts.join(
                broadcast_if_small(candidate_ids, candidate_ids), "doc_id", "left_semi"
            ),
            hashing,
        )
    )
    components = connected_components(
        scratch.keep(_verify_candidate_pairs(pairs, sets, percent)), scratch
    )

    unresolved = _filter_cross_component_keys(
        with_component(bucket_pairs, components, "doc_id"), "bucket"
    )
    unresolved = unresolved.select("doc_id", "component_id").distinct()
    prefixes = scratch.keep(
        _build_prefix_index(sets.join(unresolved, "doc_id"), percent)
    )
    new_edges = scratch.keep(
        _verify_candidate_pairs(
            _find_prefix_candidates(prefixes, percent), sets, percent
        )
    )
    return (
        components
        if new_edges.isEmpty()
        else connected_components(components.union(new_edges), scratch)
    )


def near_duplicates(
    docs: DataFrame, similarity_percent: int = 75, hashing: MinMaxHash = MinMaxHash()
) -> DataFrame:
    """Cluster near-duplicates and return `doc_id`, `n_shingles`, `component_id` and `kept` for each input row.

    Text is split on ASCII whitespace, and A-Z are lowercased. Two documents are linked if their shingle sets,
    stored as 64-bit hashes, meet the Jaccard similarity threshold. `component_id` is the smallest ID in the
    connected component, and the document with that ID is kept.

    A text shorter than the shingle size yields one shingle. Null or blank texts are never linked. Rows with a
    null ID are never linked either; they are kept and have no component. Rows that share an ID count as linked.
    Texts are never truncated, other columns are ignored, and empty input returns an empty result.
    """
    if not 0 < similarity_percent <= 100:
        raise ValueError("similarity_percent must be from 1 to 100")
    texts = docs.select(
        F.col("doc_id").cast("long"), col_or_empty("text").cast("binary").alias("text")
    )
    is_linkable = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    with Scratch(docs.sparkSession) as scratch:
        signatures = scratch.keep(_compute_signatures(texts, hashing))
        representatives = scratch.keep(
            signatures.filter(is_linkable)
            .groupBy("set_hash")
            .agg(F.min("doc_id").alias("doc_id"), F.first("buckets").alias("buckets"))
        )
        components = _cluster_candidates(
            texts,
            scratch.keep(_pair_with_bucket_first(representatives)),
            hashing,
            similarity_percent,
            scratch,
        )
        component_lookup = with_component(representatives, components, "doc_id").select(
            "set_hash", "component_id"
        )
        component_id = F.when(is_linkable, F.col("component_id")).otherwise(
            F.col("doc_id")
        )
        return materialize(
            signatures.join(component_lookup, "set_hash", "left").select(
                "doc_id",
                "n_shingles",
                component_id.alias("component_id"),
                component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
            )
        )


def _deduplicate_rows(docs: DataFrame, duplicate_ids: DataFrame) -> DataFrame:
    """Drop duplicate rows. Only rows whose ID is in the materialized `duplicate_ids` are shuffled for comparison."""
    if duplicate_ids.isEmpty():
        return docs
    ids = broadcast_if_small(duplicate_ids, duplicate_ids)
    key = temp_column_name()
    unique_docs, candidates = (
        join_null_safe(docs, ids, ["doc_id"], how) for how in ("left_anti", "left_semi")
    )
    return unique_docs.union(
        candidates.withColumn(key, row_key(docs)).dropDuplicates([key]).drop(key)
    )


def drop_near_duplicates(docs: DataFrame, similarity_percent: int = 75) -> DataFrame:
    """Return the distinct rows of `docs` that `near_duplicates` keeps, with all their columns."""
    clusters = near_duplicates(docs, similarity_percent)
    duplicate_ids = materialize(
        clusters.filter("kept")
        .groupBy("doc_id")
        .count()
        .filter("count > 1")
        .drop("count")
    )
    return _deduplicate_rows(
        exclude_documents(docs, clusters.filter(~F.col("kept"))), duplicate_ids
    )
