"""Join, union and literal DataFrame helpers shared by the operators."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Spark's minimum input split size. Compressed JSON is worth parallelizing at a much smaller size.
MIN_SPLIT_BYTES = 4 * 2**20
JSON_BYTES_PER_TASK = 128 * 2**10

# Maximum size, in 64-bit words, of the Bloom filter that `prefilter_by_keys` broadcasts, regardless of key count.
SIEVE_WORDS = 2**20
# Prefilter a scan only if it reaches both this size and this multiple of the size of the keys.
SMALLEST_SIFTED_BYTES = 32 * 2**20
SIFTED_PER_KEY_BYTE = 10


def join_null_safe(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti equi-join. The key columns appear once in the result.

    Also use this to join a per-key aggregate back to its input. A plain join would reuse the aggregate's
    shuffle, and adaptive query execution (AQE) can only split a skewed key if each side has its own shuffle.
    """
    right_aliases = {name: f"_right_{name}" for name in key}
    conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def join_skewed(
    left: DataFrame, right: DataFrame, key: Sequence[str], tile_size: int
) -> DataFrame:
    """Perform a salted inner join, splitting hot keys into tiles of about `tile_size` rows from each side.

    AQE detects skew from input size, so it misses keys with few input rows but a very large join output.
    """
    inputs = {"_left": left, "_right": right}
    grouped = union_all(
        df.select(*key, F.lit(1).alias(name)) for name, df in inputs.items()
    ).groupBy(*key)
    salt_counts = grouped.agg(
        *(F.ceil(F.count(name) / tile_size).alias(name) for name in inputs)
    ).filter("_left * _right > 1")
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def add_salt(side: str, other_side: str) -> DataFrame:
        salted = (
            inputs[side]
            .join(salt_counts, list(key), "left")
            .fillna(1, [side, other_side])
        )
        salted = salted.withColumn(
            side, F.pmod(F.xxhash64(*inputs[side].columns), F.col(side))
        )
        replicated = salted.withColumn(
            other_side, F.explode(F.sequence(F.lit(0), F.col(other_side) - 1))
        )
        return replicated.repartition(num_partitions, *key, *inputs)

    return (
        add_salt("_left", "_right")
        .join(add_salt("_right", "_left"), [*key, *inputs])
        .drop(*inputs)
    )


def union_all(parts: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), parts)


def _file_bytes(df: DataFrame) -> int:
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def broadcast_if_small(rows: DataFrame, source: DataFrame) -> DataFrame:
    """Add a join hint to `rows`, the smaller side of a join. It must have no more rows than the scan `source`.

    Uses a broadcast join if the source's files fit within `spark.sql.autoBroadcastJoinThreshold`, and a sort-merge
    join otherwise. Without a hint, Spark estimates a join's size as the product of its inputs, and prefers to
    broadcast the large side if few of its columns are read.
    """
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return rows.hint("broadcast" if _file_bytes(source) <= threshold else "merge")


def _should_prefilter(scan_df: DataFrame, keys_df: DataFrame) -> bool:
    scan_bytes = _file_bytes(scan_df)
    return (
        scan_bytes >= SMALLEST_SIFTED_BYTES
        and scan_bytes >= SIFTED_PER_KEY_BYTE * _file_bytes(keys_df)
    )


def _join_bloom_filter(
    scan_df: DataFrame, keys_df: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    """Join against a broadcast Bloom filter in which each key of `keys_df` sets three bits of a single word."""
    key_hash = F.xxhash64(
        *(F.col(name).try_cast(scan_df.schema[name].dataType) for name in key)
    )
    word_index = F.pmod(F.shiftright(key_hash, 18), F.lit(SIEVE_WORDS))
    bit_positions = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    )
    bit1, bit2, bit3 = (
        F.call_function("shiftleft", F.lit(1).cast("long"), pos)
        for pos in bit_positions
    )
    mask = bit1.bitwiseOR(bit2).bitwiseOR(bit3)
    bloom_filter = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        mask.bitwiseAND(F.col("_bits")) == mask
    )
    return scan_df.join(F.broadcast(bloom_filter), might_contain, how)


def prefilter_by_keys(
    scan_df: DataFrame, keys_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Prefilter a scan to the keys in `keys_df` without shuffling it. Null-safe; may keep false positives.

    A downstream join then shuffles only the remaining rows, even if there are too many keys to broadcast.
    """
    return (
        _join_bloom_filter(scan_df, keys_df, key, "left_semi")
        if _should_prefilter(scan_df, keys_df)
        else scan_df
    )


def anti_join(
    scan_df: DataFrame, excluded_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Perform a left anti join. A large scan is read twice so that only rows that might match are shuffled."""
    keys_df = excluded_df.select(*key)
    if not _should_prefilter(scan_df, keys_df):
        return scan_df.join(keys_df, list(key), "left_anti")
    unmatched, candidates = (
        _join_bloom_filter(scan_df, keys_df, key, how)
        for how in ("left_anti", "left_semi")
    )
    return candidates.join(keys_df, list(key), "left_anti").unionByName(unmatched)


def repartition_small_scan(scan_df: DataFrame, *key: str) -> DataFrame:
    """Repartition a scan by `key` if it has fewer splits than there are cores. Large scans are returned unchanged.

    JSON compresses so well that one small file can hold more text than a single task should parse.
    """
    cores = scan_df.sparkSession.sparkContext.defaultParallelism
    scan_bytes = _file_bytes(scan_df)
    num_partitions = min(cores, scan_bytes // JSON_BYTES_PER_TASK)
    return (
        scan_df.repartition(num_partitions, *key)
        if num_partitions > 1 + scan_bytes // MIN_SPLIT_BYTES
        else scan_df
    )


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: StructType | str
) -> DataFrame:
    """Build a small DataFrame, such as settings or metrics, from literals without starting a Python worker.

    If `rows` is empty, the optimizer detects the empty relation and prunes every join and union with it.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    structs = [
        F.struct(
            *(
                F.lit(value).cast(field.dataType).alias(field.name)
                for value, field in zip(row, schema)
            )
        )
        for row in rows or [[None] * len(schema)]
    ]
    df = spark.range(0, 1, numPartitions=1).select(F.inline(F.array(*structs)))
    return df if rows else df.limit(0)
