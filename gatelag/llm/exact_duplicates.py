"""Exact deduplication by content-defined chunking, using only DataFrame functions.

Each text is split into chunks at boundaries determined by its content. The distinct chunks are shuffled once to
detect hash collisions. Each document is then represented by its manifest (`recipe`), the ordered list of its
chunk ids, which is about 2% of its size. Equal manifests guarantee equal texts, and full documents are never
shuffled.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatelag.functions.frames import join_null_safe
from gatelag.llm.corpus import (
    WHITE_SPACE,
    materialize_lookup,
    col_or_empty,
    replicate_rows,
)
from gatelag.sources.scratch import materialize

# A phrase ends at the next sentence or statement terminator, or after 256 characters.
PHRASE_PATTERN = r"(?s)[^.!?;。]{1,255}+.?|."
PHRASES_PER_CHUNK = 16
MAX_CHUNK_LENGTH = 8192


def remove_white_space(text: Column) -> Column:
    return reduce(lambda acc, char: F.replace(acc, F.lit(char)), WHITE_SPACE, text)


def content_defined_chunks(stripped_text: Column) -> Column:
    """Split whitespace-free text at phrase boundaries selected by hash. An edit only shifts nearby boundaries."""
    delimited_phrases = F.transform(
        F.regexp_extract_all(stripped_text, F.lit(PHRASE_PATTERN), 0),
        lambda phrase: F.when(
            F.hash(phrase) % PHRASES_PER_CHUNK == 0, F.concat(phrase, F.lit(" "))
        ).otherwise(phrase),
    )
    return F.regexp_extract_all(
        F.concat_ws("", delimited_phrases), F.lit(f"[^ ]{{1,{MAX_CHUNK_LENGTH}}}+"), 0
    )


def build_chunk_manifests(
    docs: DataFrame, chunk_hash: Callable[[Column], Column] = F.xxhash64
) -> DataFrame:
    """Return the manifest (`recipe`) and row count (`n_rows`) per distinct `doc_id`, `n_chars` and `text_sha256`.

    A manifest is a space-separated list of chunk ids. A chunk's id is its hash, or `=` followed by the chunk
    itself if its hash collides with that of another chunk in the corpus.
    """
    key_cols = ["doc_id", "n_chars", "text_sha256"]
    text = col_or_empty("text")
    chunks = (
        docs.select(
            "doc_id",
            F.length(text).alias("n_chars"),
            remove_white_space(text).alias("dense"),
        )
        .withColumn("text_sha256", F.sha2("dense", 256))
        .select(
            *key_cols,
            F.posexplode_outer(content_defined_chunks(F.col("dense"))).alias(
                "place", "chunk"
            ),
        )
        .withColumn("hash", chunk_hash(F.col("chunk")))
    )
    hash_collisions = (
        chunks.select("hash", "chunk")
        .distinct()
        .groupBy("hash")
        .count()
        .filter("count > 1")
    )
    chunk_id = F.when(F.col("count").isNull(), F.hex("hash")).otherwise(
        F.concat(F.lit("="), "chunk")
    )
    sorted_chunks = F.sort_array(
        F.collect_set(F.struct("place", chunk_id.alias("identifier")))
    )
    return (
        chunks.join(materialize_lookup(hash_collisions), "hash", "left")
        .groupBy(*key_cols)
        .agg(
            F.concat_ws(" ", sorted_chunks["identifier"]).alias("recipe"),
            F.count_if(F.zeroifnull("place") == 0).alias("n_rows"),
        )
    )


def find_exact_duplicates(
    docs: DataFrame, chunk_hash: Callable[[Column], Column] = F.xxhash64
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for every input row.

    Texts are duplicates if they are identical after removing ASCII whitespace; the digest is computed on that form.
    Each group keeps the document with the longest original text, breaking ties by smallest id.

    Null, empty and whitespace-only texts form one group. Null ids sort last in ties. Repeated rows each count towards
    `group_size` and get the same result. Texts are never truncated, extra columns are ignored, and empty input
    gives an empty result.
    """
    manifests = materialize(build_chunk_manifests(docs, chunk_hash))
    sort_key = F.struct(-F.col("n_chars"), F.col("doc_id").isNull(), "doc_id")
    groups = manifests.groupBy("recipe").agg(
        F.min(sort_key)["doc_id"].alias("keep_id"), F.sum("n_rows").alias("group_size")
    )
    is_canonical = F.col("doc_id").eqNullSafe(F.col("keep_id"))
    return replicate_rows(
        join_null_safe(manifests, groups, ["recipe"]), "n_rows"
    ).select(
        "doc_id", "keep_id", "group_size", is_canonical.alias("kept"), "text_sha256"
    )
