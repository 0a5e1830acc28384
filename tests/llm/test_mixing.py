import random
from collections import Counter

import numpy as np
import pytest

from gatelag import configure
from gatelag.llm import queries
from gatelag.llm.mixing import (
    run_flight_phase,
    run_landing_phase,
    mix_sources,
    named_weights,
    plan_mix,
    round_robin_weights,
    compute_source_targets,
)
from tests.llm.support import make_df, stored, count_rows_by, with_conflicting_columns


def compute_expected_allocation(sizes: dict, weights: dict, total: float) -> dict:
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        scale = (total - sum(capped.values())) / (sum(uncapped.values()) or 1)
        newly_capped = {
            source: 3 * sizes[source]
            for source, weight in uncapped.items()
            if weight * scale > 3 * sizes[source]
        }
        if not newly_capped:
            return capped | {
                source: weight * scale for source, weight in uncapped.items()
            }
        capped |= newly_capped


def test_flight_phase_preserves_totals_and_inclusion_probabilities():
    rng = random.Random(1)
    sizes = [rng.choice([5, 5, rng.randrange(400)]) for _ in range(30)]
    counts = rng.choices([1, 1, 3], k=30)
    probabilities = [rng.random() for _ in sizes]
    samples = np.array(
        [run_flight_phase(probabilities, sizes, counts, rng) for _ in range(2000)]
    )
    for constraint in (np.array(counts), np.multiply(sizes, counts)):
        assert samples @ constraint == pytest.approx(np.dot(probabilities, constraint))
    assert ((samples > 0) & (samples < 1)).sum(axis=1).max() <= 2
    assert samples.mean(axis=0) == pytest.approx(probabilities, abs=0.04)


def test_landing_phase_compensates_for_rounding_a_long_document():
    assert run_landing_phase([0.1, 0, 0, 1, 0], [1000, 70, 30, 500, 0]) == [
        0,
        1,
        1,
        1,
        0,
    ]


@pytest.mark.parametrize("share", [0.2, 1.0, 2.5, 4.0])
def test_allocation_above_caps_is_redistributed(spark, share):
    sizes = {"a": 10, "b": 5000, "c": 300, "d": 0, "e": 900, "unnamed": 50, None: 40}
    weights = {"a": 3, "b": 1, "c": 2, "d": 3, "e": 0.5, None: 1}
    sources = spark.createDataFrame(
        list(sizes.items()), "source string, source_size long"
    )
    targets = dict(
        compute_source_targets(sources, named_weights(weights), share, 3)
        .select("source", "target")
        .collect()
    )
    assert targets == pytest.approx(
        compute_expected_allocation(
            sizes, weights | {"unnamed": 0}, share * sum(sizes.values())
        )
    )


def test_round_robin_weights_follow_sort_order_across_partitions(spark):
    session = configure(spark.newSession())
    rng = random.Random(3)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    names = [*sorted(f"{rng.choice('aZéｚ😀')}{n}" for n in range(3000)), None]
    sizes = {name: int(rng.lognormvariate(5, 3)) for name in names}
    sources = session.createDataFrame(
        rng.sample(list(sizes.items()), len(sizes)), "source string, source_size long"
    )
    targets = dict(
        compute_source_targets(sources, round_robin_weights(), 1.0, 3)
        .select("source", "target")
        .collect()
    )
    weights = {name: n % 3 + 1 for n, name in enumerate(names)}
    assert targets == pytest.approx(
        compute_expected_allocation(sizes, weights, sum(sizes.values()))
    )


def test_every_corpus_source_meets_its_target_size(spark, medium_dir):
    sizes, sampled_sizes = Counter(), Counter()
    for source, text in stored(medium_dir, "documents", "source", "text"):
        sizes[source] += len(text.encode().split())
    targets = compute_expected_allocation(
        sizes,
        {source: n % 3 + 1 for n, source in enumerate(sorted(sizes))},
        sizes.total(),
    )
    for row in queries.source_mix(spark, medium_dir).collect():
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert (
            abs(row.copies - row.target / row.source_size) < 1
            and row.taken <= 3 * row.size
        )
        sampled_sizes[row.source] += row.taken
    assert sampled_sizes == pytest.approx(targets, rel=0.01)


def test_multi_lane_sampling_is_balanced_and_deterministic(spark):
    rng = random.Random(2)
    docs = make_df(
        spark, [(n, "w " * rng.randrange(1, 200), "hot") for n in range(1500)]
    )
    plans = [
        plan_mix(df, round_robin_weights(), share=0.4, lane_size=24)
        for df in (docs, docs.repartition(3))
    ]
    rows = plans[0].collect()
    assert sum(row.size * row.copies for row in rows) == pytest.approx(
        rows[0].target, abs=30
    )
    assert sum(row.copies for row in rows) == pytest.approx(600, abs=3)
    assert count_rows_by(plans[1]) == Counter(map(tuple, rows))


def test_edge_case_rows(spark):
    rows = [
        (1, None, "a"),
        (2, "", "a"),
        (3, "x y", None),
        (3, "x y", None),
        (None, "z", None),
    ]
    docs = with_conflicting_columns(make_df(spark, [*rows, (4, "w " * 300_000, "b")]))
    assert count_rows_by(
        plan_mix(docs, round_robin_weights()), "doc_id", "size", "target", "copies"
    ) == Counter(
        [
            (1, 0, 0, 0),
            (2, 0, 0, 0),
            (3, 2, 15, 3),
            (3, 2, 15, 3),
            (None, 1, 15, 3),
            (4, 300_000, 299_990, 1),
        ]
    )
    mixed = mix_sources(docs, round_robin_weights())
    assert mixed.columns == docs.columns and count_rows_by(mixed, "doc_id") == {
        (3,): 6,
        (None,): 3,
        (4,): 1,
    }


def test_empty_input(spark):
    assert mix_sources(make_df(spark, []), round_robin_weights()).collect() == []
