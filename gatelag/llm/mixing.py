"""Mix sources to target weights using balanced sampling with the cube method (Deville and Tillé, 2004).

A source with a sampling rate of 1.4 contributes each document once, plus a second copy with probability 0.4.
Independent Bernoulli draws would miss the target due to sampling variance. The cube method's flight phase instead
moves the inclusion probabilities to 0 or 1 in a random walk that preserves the expected word and document counts.

Each source is hashed into buckets (the `lane` column) of about a thousand documents, which run the flight phase in
parallel. Each bucket leaves at most two documents undecided, and these are merged into progressively fewer buckets
(Chauvet, 2009). Bucket 0 is deferred to the final round, which runs the flight and landing phases to reach the target.
"""

import math
import random
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatelag.functions.frames import broadcast_if_small, join_null_safe, union_all
from gatelag.llm.corpus import (
    WORD_PATTERN,
    materialize_lookup,
    col_or_empty,
    replicate_rows,
    temp_column_name,
)
from gatelag.operators.sequences import running_total
from gatelag.sources.scratch import Scratch, materialize

DOCUMENTS_PER_BUCKET = 1024
ROUNDING_TOLERANCE = 1e-9
# `monotonically_increasing_id` stores the row number in this many low bits and the partition ID in the upper bits.
ROW_BITS = 33


def named_weights(weights: Mapping[str | None, float]) -> Column:
    """Assign weights by source name. Unlisted sources get a weight of 0."""
    if any(not 0 <= weight < math.inf for weight in weights.values()):
        raise ValueError("weights must be finite and not negative")
    cases = (
        F.when(F.col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    )
    return F.coalesce(*cases, F.lit(0.0))


def round_robin_weights(weights: Sequence[float] = (1, 2, 3)) -> Column:
    """Assign weights round-robin to the sources, ordered by code point with nulls last."""
    return F.get(
        F.lit([float(weight) for weight in weights]),
        (F.col("source_no") % len(weights)).cast("int"),
    )


def _numbered(sources: DataFrame, scratch: Scratch) -> DataFrame:
    """Add a zero-based `source_no` in code point order, nulls last. Each range partition is counted separately."""
    ordered = sources.orderBy(F.asc_nulls_last("source")).withColumn(
        "place", F.monotonically_increasing_id()
    )
    indexed = running_total(
        scratch.keep(ordered),
        "source_no",
        F.lit(1),
        key=[],
        order=["place"],
        slice_by=F.shiftright("place", ROW_BITS),
    )
    return indexed.withColumn("source_no", F.col("source_no") - 1).drop("place")


def _solve_words_per_weight(
    weighted_sources: DataFrame, cap: Column, share: float
) -> float:
    """Solve for words per unit of weight, redistributing the excess of capped sources until no more exceed their cap.

    Each iteration runs one aggregation. Weights are summed as decimals so the result does not depend on row order.
    """
    words_per_weight = 0.0
    while True:
        is_capped = cap < F.col("weight") * words_per_weight
        remaining_words = F.sum("source_size") * share - F.zeroifnull(
            F.sum(F.when(is_capped, cap))
        )
        uncapped_weight = F.sum(
            F.when(~is_capped, F.col("weight").cast("decimal(38,18)"))
        ).cast("double")
        (next_estimate,) = weighted_sources.agg(
            F.try_divide(remaining_words, uncapped_weight)
        ).first()
        if next_estimate is None or next_estimate <= words_per_weight:
            return words_per_weight
        words_per_weight = next_estimate


def compute_source_targets(
    sources: DataFrame, weight: Column, share: float, max_repeats: int
) -> DataFrame:
    """Add a `target` word count proportional to each source's weight, redistributing any excess over its cap.

    Expects one row per source. No single task processes all sources, so this scales to one source per host in a web
    crawl. Null or negative weights are treated as 0.
    """
    cap = F.col("source_size") * max_repeats
    weight = F.greatest(weight.cast("double"), F.lit(0.0))
    with Scratch(sources.sparkSession) as scratch:
        weighted_sources = materialize(
            _numbered(sources, scratch).select(*sources.columns, weight.alias("weight"))
        )
    target = F.least(
        cap, F.col("weight") * _solve_words_per_weight(weighted_sources, cap, share)
    )
    return weighted_sources.withColumn("target", target).drop("weight")


def run_flight_phase(
    probs: Sequence[float],
    sizes: Sequence[int],
    counts: Sequence[int],
    rng: random.Random,
) -> list[float]:
    """Move all but at most two inclusion probabilities to 0 or 1, preserving expectations and both weighted totals.

    Unit i represents `counts[i]` documents of `sizes[i]` words. For three units, the cross product of the two
    constraints spans their null space. Each step moves along it, with a random sign, until a probability hits 0 or 1.
    """
    probs, undecided = list(probs), []
    for unit, prob in enumerate(probs):
        if 0 < prob < 1:
            undecided.append(unit)
        if len(undecided) < 3:
            continue
        a, b, c = (sizes[i] for i in undecided)
        direction = (1, -1, 0) if a == b == c else (b - c, c - a, a - b)
        deltas = [
            (i, component / counts[i])
            for i, component in zip(undecided, direction)
            if component
        ]
        max_forward = min(((delta > 0) - probs[i]) / delta for i, delta in deltas)
        max_backward = min((probs[i] - (delta < 0)) / delta for i, delta in deltas)
        step = (
            max_forward
            if rng.random() * (max_forward + max_backward) < max_backward
            else -max_backward
        )
        for i, delta in deltas:
            new_prob = probs[i] + step * delta
            probs[i] = (
                new_prob
                if ROUNDING_TOLERANCE < new_prob < 1 - ROUNDING_TOLERANCE
                else float(round(new_prob))
            )
        undecided = [i for i in undecided if 0 < probs[i] < 1]
    return probs


def run_landing_phase(
    probs: Sequence[float], word_counts: Sequence[int]
) -> list[float]:
    """Round the remaining probabilities to 0 or 1, relaxing the document count constraint in favor of the word count.

    Rounding a long document can leave a large error, so the selection that most reduces it is greedily flipped until
    no flip helps. This usually affects two or three documents per source.
    """
    word_counts = np.asarray(word_counts)
    selected = np.round(probs)
    residual = float((np.asarray(probs) - selected) @ word_counts)
    while True:
        flip_residuals = residual - (1 - 2 * selected) * word_counts
        best_idx = np.abs(flip_residuals).argmin()
        if abs(flip_residuals[best_idx]) >= abs(residual):
            return selected.tolist()
        selected[best_idx], residual = 1 - selected[best_idx], flip_residuals[best_idx]


def _sample_buckets(units: DataFrame, seed: str, landing: bool = False) -> DataFrame:
    def sample_bucket(bucket: pa.Table) -> pa.Table:
        bucket = bucket.sort_by([("size", "descending"), ("unit", "ascending")])
        sizes = bucket["size"].to_pylist()
        counts = bucket["n_rows"].to_pylist()
        rng = random.Random(seed.encode() + bucket["unit"][0].as_py())
        probs = run_flight_phase(bucket["chance"].to_pylist(), sizes, counts, rng)
        if landing:
            probs = run_landing_phase(probs, np.multiply(sizes, counts))
        return bucket.set_column(
            bucket.column_names.index("chance"),
            bucket.field("chance"),
            pa.array(probs, pa.float64()),
        )

    return units.groupBy("source", "lane").applyInArrow(sample_bucket, units.schema)


def _draw_balanced_sample(
    units: DataFrame, n_buckets: int, lane_size: int, seed: int, scratch: Scratch
) -> DataFrame:
    """Return `units` with every `chance` resolved to 0 or 1. `n_buckets` is the bucket count of the largest source."""
    is_undecided = (F.col("chance") > 0) & (F.col("chance") < 1)
    fan_in = max(2, lane_size // 2)
    decided = [units.filter(~is_undecided)]
    pending = units.filter(is_undecided)
    while n_buckets > 1:
        sampled = scratch.keep(
            _sample_buckets(pending.filter("lane > 0"), f"{seed}/{n_buckets}")
        )
        decided.append(sampled.filter(~is_undecided))
        pending = (
            pending.filter("lane = 0")
            .union(sampled.filter(is_undecided))
            .withColumn("lane", F.expr(f"lane div {fan_in}"))
        )
        n_buckets = math.ceil(n_buckets / fan_in)
    return union_all([*decided, _sample_buckets(pending, str(seed), landing=True)])


def _sampling_unit_key() -> Column:
    """Hash the id, source and text into a key that identifies a document even when ids are null or duplicated."""
    return F.unhex(
        F.md5(F.to_json(F.struct("doc_id", "source", F.xxhash64("text").alias("text"))))
    )


def _build_sampling_plan(
    docs: DataFrame,
    weight: Column,
    share: float,
    max_repeats: int,
    seed: int,
    lane_size: int,
) -> DataFrame:
    if share < 0 or max_repeats < 1:
        raise ValueError("share must not be negative, and max_repeats must be positive")
    word_count = F.regexp_count(col_or_empty("text"), F.lit(WORD_PATTERN)).cast("long")
    doc_sizes = docs.select(
        _sampling_unit_key().alias("unit"), "doc_id", "source", word_count.alias("size")
    )
    with Scratch(docs.sparkSession) as scratch:
        units = scratch.keep(
            doc_sizes.groupBy(*doc_sizes.columns).agg(F.count("*").alias("n_rows"))
        )
        sources = units.groupBy("source").agg(
            F.sum(F.col("size") * F.col("n_rows")).alias("source_size"),
            F.ceil(F.count("*") / lane_size).alias("n_lanes"),
        )
        targets = compute_source_targets(sources, weight, share, max_repeats)
        rate = F.zeroifnull(F.try_divide("target", "source_size"))
        units = join_null_safe(
            units, broadcast_if_small(targets, targets), ["source"]
        ).withColumns(
            {
                "chance": rate - F.floor(rate),
                "lane": F.pmod(F.xxhash64("unit", F.lit(seed)), F.col("n_lanes")),
            }
        )
        sampled = _draw_balanced_sample(
            units,
            targets.agg(F.max("n_lanes")).first()[0] or 1,
            lane_size,
            seed,
            scratch,
        )
        copies = (F.floor(rate) + F.col("chance")).cast("int").alias("copies")
        return materialize(
            sampled.select(
                *doc_sizes.columns, "n_rows", "source_size", "target", copies
            )
        )


def plan_mix(
    docs: DataFrame,
    weight: Column,
    share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
    lane_size: int = DOCUMENTS_PER_BUCKET,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    Returns one row per input row with `doc_id`, `source`, `size`, `source_size`, `target` and `copies`. Sizes are
    counts of words delimited by ASCII whitespace. `weight` is evaluated on one row per source and can reference
    `source`, `source_size` and `source_no`; see `named_weights` and `round_robin_weights`. `share` is the size of the
    mix as a fraction of the corpus word count, and no document appears more than `max_repeats` times. The result is
    deterministic for a given input and seed, regardless of partitioning.

    A null source is treated as its own source. Null text has zero words, and a source with no words contributes
    nothing. Rows with the same id, source and text are all counted but share one sampling decision; the id may be
    null. Ties in size are broken by hash, and documents are never truncated. Other columns are ignored, and empty
    input yields an empty DataFrame.
    """
    return replicate_rows(
        _build_sampling_plan(docs, weight, share, max_repeats, seed, lane_size).drop(
            "unit"
        ),
        "n_rows",
    )


def mix_sources(
    docs: DataFrame,
    weight: Column,
    share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Replicate each row of `docs` by its copy count from `plan_mix`, preserving all columns, including the id."""
    unit_col = temp_column_name()
    copies_col = temp_column_name()
    plan = _build_sampling_plan(
        docs, weight, share, max_repeats, seed, DOCUMENTS_PER_BUCKET
    )
    copy_counts = materialize_lookup(
        plan.filter("copies > 0").select(
            F.col("unit").alias(unit_col), F.col("copies").alias(copies_col)
        )
    )
    return replicate_rows(
        join_null_safe(
            docs.withColumn(unit_col, _sampling_unit_key()), copy_counts, [unit_col]
        ).drop(unit_col),
        copies_col,
    )
