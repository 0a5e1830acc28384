"""Test helpers for generating synthetic text and building small DataFrames."""

import random
import string
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENTS = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)
PAGES = pa.schema({"page_id": pa.int64(), "url": pa.string(), "html": pa.string()})
BENCHMARK = pa.schema({"item_id": pa.int64(), "text": pa.string()})
LABELS = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})

CONFLICTING_COLUMN_NAMES = """
    bucket chance component_id copies count digest group hash high host key kept lane n n_rows path predicted recipe
    score shard size slot spans start target ticket tokens toxic unit weight wording
""".split()


def make_df(spark: SparkSession, rows, schema: pa.Schema = DOCUMENTS) -> DataFrame:
    """Create a DataFrame from `rows`, filling omitted trailing values with null."""
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit(f"my {name}") for name in CONFLICTING_COLUMN_NAMES}
    ).withColumns({"a.b": F.lit(1), "tags": F.create_map(F.lit("k"), F.lit("v"))})


def stored(data_dir: str, table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def count_rows_by(df: DataFrame, *columns: str) -> Counter:
    return Counter(map(tuple, df.select(*columns or df.columns).collect()))


def generate_random_words(num_words: int, seed) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(4, 9)))
        for _ in range(num_words)
    ]


def prose(num_words: int, seed) -> str:
    return " ".join(generate_random_words(num_words, seed))


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
