"""Skew-resistant, order-dependent calculations.

A window partitioned by key sends all of a key's rows to one task. To avoid that, the rows are split into
consecutive slices, such as minutes. One window runs within each slice, and a second window over one summary
row per slice carries the state between slices.
Keys and slices must not be null. The input is read more than once, so materialize it if it is expensive to compute.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ID_BUCKETS = 16384


def running_total(
    df: DataFrame,
    output_col: str,
    value: Column,
    *,
    key: Sequence[str],
    order: Sequence[str],
    slice_by: Column
) -> DataFrame:
    """Add `output_col`: the cumulative sum of `value` per key, including the current row.

    `slice_by` must be non-decreasing with respect to `order`.
    """
    sliced = df.withColumn("_slice", slice_by)
    prior_slices_window = (
        Window.partitionBy(*key)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    slice_offsets = (
        sliced.groupBy(*key, "_slice")
        .agg(F.sum(value).alias("_total"))
        .select(
            *key,
            "_slice",
            F.zeroifnull(F.sum("_total").over(prior_slices_window)).alias("_carried"),
        )
    )
    running_window = (
        Window.partitionBy(*key, "_slice")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        sliced.join(slice_offsets, [*key, "_slice"])
        .withColumn(output_col, F.col("_carried") + F.sum(value).over(running_window))
        .drop("_slice", "_carried")
    )


def group_consecutive_runs(
    df: DataFrame,
    *,
    key: Sequence[str],
    state: str,
    order: str,
    slice_by: Column,
    sums: Sequence[str] = ()
) -> DataFrame:
    """Return one row per run of a key's consecutive rows with the same non-null `state` (gaps and islands).

    The output has the key, the 1-based run number `stretch_no`, the state, `n_rows`, the total of each column in
    `sums`, and the value of `order` in the run's `first` and `last` row and in the row `following` it.
    """
    sum_aggregates = [F.sum(name).alias(name) for name in sums]
    slice_partition = Window.partitionBy(*key, "_slice")
    row_window = slice_partition.orderBy(order)
    run_window = slice_partition.orderBy("_piece")
    partial_runs = (
        df.withColumn("_slice", slice_by)
        .withColumn("_starts", ~F.col(state).eqNullSafe(F.lag(state).over(row_window)))
        .withColumn(
            "_piece",
            F.count_if("_starts").over(
                row_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .groupBy(*key, "_slice", "_piece", state)
        .agg(
            F.count("*").alias("n_rows"),
            F.min(order).alias("first"),
            F.max(order).alias("last"),
            *sum_aggregates,
        )
    )

    slice_window = Window.partitionBy(*key).orderBy("_slice")
    continues_run = (
        F.col("_opens_with")
        .eqNullSafe(F.lag("_closes_with").over(slice_window))
        .cast("int")
    )
    slice_offsets = (
        partial_runs.groupBy(*key, "_slice")
        .agg(
            F.max("_piece").alias("_pieces"),
            F.min("first").alias("_opens_at"),
            F.min_by(state, "_piece").alias("_opens_with"),
            F.max_by(state, "_piece").alias("_closes_with"),
        )
        .withColumns(
            {
                "_new": F.col("_pieces") - continues_run,
                "_next": F.lead("_opens_at").over(slice_window),
            }
        )
        .select(
            *key,
            "_slice",
            "_next",
            (F.sum("_new").over(slice_window) - F.col("_pieces")).alias("_offset"),
        )
    )
    return (
        partial_runs.join(slice_offsets, [*key, "_slice"])
        .withColumn("following", F.coalesce(F.lead("first").over(run_window), "_next"))
        .groupBy(*key, (F.col("_offset") + F.col("_piece")).alias("stretch_no"), state)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            *sum_aggregates,
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.max_by("following", "_slice").alias("following"),
        )
    )


def assign_surrogate_keys(
    df: DataFrame, id_col: str, key: Sequence[str], id_offset: int
) -> DataFrame:
    """Assign unique ids greater than `id_offset` to rows without one. Ids may have gaps, like a database sequence.

    Keys must be distinct. They are hashed into buckets, and each bucket uses its own residue class modulo
    `ID_BUCKETS`. This makes the ids deterministic across task retries and distributes the work evenly.
    """
    bucketed = df.withColumn("_lane", F.pmod(F.xxhash64(*key), F.lit(ID_BUCKETS)))
    index_in_bucket = (
        F.row_number().over(Window.partitionBy("_lane").orderBy(*key)).cast("long") - 1
    )
    new_id = index_in_bucket * ID_BUCKETS + F.col("_lane") + (id_offset + 1)
    return bucketed.withColumn(
        id_col, F.coalesce(id_col, new_id) if id_col in df.columns else new_id
    ).drop("_lane")
