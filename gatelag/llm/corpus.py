"""Corpus table loading, and the expressions and joins shared by several operators."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatelag.functions.frames import broadcast_if_small, repartition_small_scan
from gatelag.session import configure
from gatelag.sources.datasets import table_path
from gatelag.sources.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITE_SPACE = " \t\n\x0b\x0c\r"

# Spark's default 64 MB batch would use several times that much memory once decoded in a Python worker.
ARROW_BATCH_BYTES = 4 * 2**20


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read `documents`, `pages`, `labels` or `benchmark`. Small document and page scans are repartitioned."""
    configure(spark).conf.set(
        "spark.sql.execution.arrow.maxBytesPerBatch", ARROW_BATCH_BYTES
    )
    df = spark.read.parquet(table_path(data_dir, table_name))
    partition_key = {"documents": "doc_id", "pages": "page_id"}.get(table_name)
    return repartition_small_scan(df, partition_key) if partition_key else df


def col_or_empty(col_name: str) -> Column:
    return F.coalesce(F.col(col_name), F.lit(""))


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def row_key(docs: DataFrame) -> Column:
    """Build a compact key from the id and a hash of all columns. Duplicate rows get the same key."""
    non_text_cols = F.struct(*(f"`{name}`" for name in docs.columns if name != "text"))
    return F.struct(
        "doc_id",
        F.xxhash64("text", F.col("text").isNull(), F.to_json(non_text_cols)).alias(
            "hash"
        ),
    )


def materialize_lookup(df: DataFrame) -> DataFrame:
    """Materialize a lookup table for a join with texts. It is broadcast if its files are small, otherwise shuffled."""
    materialized = materialize(df)
    return broadcast_if_small(materialized, materialized)


def exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return the rows of `docs` whose `doc_id` is not in `rejected`, preserving all columns."""
    return docs.join(
        materialize_lookup(rejected.select("doc_id")), "doc_id", "left_anti"
    )


def replicate_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row the number of times given in `count_col`, then drop that column."""
    return (
        df.filter(F.col(count_col) > 0)
        .withColumn(count_col, F.explode(F.sequence(F.lit(1), count_col)))
        .drop(count_col)
    )
