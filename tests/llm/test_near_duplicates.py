import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gatelag.llm.components import connected_components
from gatelag.llm.near_duplicates import (
    MinMaxHash,
    drop_near_duplicates,
    near_duplicates,
)
from gatelag.sources.scratch import Scratch
from tests.llm.support import (
    make_df,
    generate_random_words,
    get_physical_plan,
    prose,
    count_rows_by,
    with_conflicting_columns,
)


def shingles(text: str | None) -> set:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force_near_duplicates(rows) -> Counter:
    shingle_sets = {doc_id: shingles(text) for doc_id, text in rows}
    components = {doc_id: doc_id for doc_id in shingle_sets}
    for left_id, right_id in combinations(shingle_sets, 2):
        overlap = len(shingle_sets[left_id] & shingle_sets[right_id])
        if overlap and 100 * overlap >= 75 * (
            len(shingle_sets[left_id]) + len(shingle_sets[right_id]) - overlap
        ):
            low, high = sorted((components[left_id], components[right_id]))
            components = {
                doc_id: low if root_id == high else root_id
                for doc_id, root_id in components.items()
            }
    return Counter(
        (doc_id, len(shingle_sets[doc_id]), root_id, root_id == doc_id)
        for doc_id, root_id in components.items()
    )


def apply_random_edits(words: list[str], n_edits: int, rng: random.Random) -> list[str]:
    words = list(words)
    for _ in range(n_edits):
        position = rng.randrange(len(words))
        words[position : position + 1] = generate_random_words(
            rng.randrange(3), rng.random()
        )
    return words


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from([*"aAbéÉ\0\xa0  \t\n\x0b", "x" * 8, "y" * 31])).map(
            "".join
        ),
        max_size=6,
    )
)
def test_hashing_preserves_shingle_intersection_sizes(texts):
    hash_sets = [
        set(hashes.tolist())
        for hashes in MinMaxHash().sets([text.encode() for text in texts])
    ]
    shingle_sets = list(map(shingles, texts))
    assert [len(a & b) for a in hash_sets for b in hash_sets] == [
        len(a & b) for a in shingle_sets for b in shingle_sets
    ]


def test_min_and_max_hashes_each_estimate_jaccard_similarity():
    rng = np.random.default_rng(0)
    hasher = MinMaxHash()
    hashes = rng.integers(2**64, size=(300, 80), dtype=np.uint64)
    matches = hasher.signatures(list(hashes[:, :70])) == hasher.signatures(
        list(hashes[:, 10:])
    )
    assert matches.shape == (300, 2 * hasher.permutations)
    assert [half.mean() for half in np.hsplit(matches, 2)] == pytest.approx(
        [0.75, 0.75], abs=0.01
    )
    assert (
        matches.mean(axis=1).var()
        < 0.65 * matches[:, : hasher.permutations].mean(axis=1).var()
    )


def test_clusters_chains_and_shared_passages_match_brute_force(spark):
    rng = random.Random(1)
    base_words = generate_random_words(80, "base")
    chain_words = generate_random_words(60, "chain")
    texts = [apply_random_edits(base_words, rng.randrange(5), rng) for _ in range(250)]
    for _ in range(40):
        texts.append(chain_words := apply_random_edits(chain_words, 1, rng))
    texts += [
        generate_random_words(40, "quoted")
        + generate_random_words(rng.randrange(1, 30), n)
        for n in range(150)
    ]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), map(" ".join, texts)))
    assert count_rows_by(
        near_duplicates(make_df(spark, rows))
    ) == brute_force_near_duplicates(rows)


def test_finds_pairs_that_do_not_match_first_bucket_member(spark):
    passage = generate_random_words(204, "passage")
    paired_texts = [
        passage + generate_random_words(70, pair_id) + [suffix]
        for pair_id in range(12)
        for suffix in "ab"
    ]
    rows = list(enumerate(map(" ".join, [passage, *paired_texts])))
    two_band_hasher = MinMaxHash(permutations=1, band_rows=1)
    assert count_rows_by(
        near_duplicates(make_df(spark, rows), hashing=two_band_hasher)
    ) == brute_force_near_duplicates(rows)


def test_similarity_threshold_is_exact_and_inclusive(spark):
    at_threshold = generate_random_words(104, "at")
    below_threshold = generate_random_words(104, "below")
    rows = list(
        enumerate(
            map(
                " ".join,
                [
                    at_threshold,
                    at_threshold[:79],
                    below_threshold,
                    below_threshold[:78],
                ],
            )
        )
    )
    result = near_duplicates(make_df(spark, rows))
    assert sorted(count_rows_by(result, "doc_id", "component_id")) == [
        (0, 0),
        (1, 0),
        (2, 2),
        (3, 3),
    ]


def test_edge_case_rows(spark):
    long_text = prose(200_000, "long")
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "A b"),
        (5, "a\tB"),
        (5, "a\tB"),
        (6, "É"),
        (7, "é"),
        (None, "a b"),
    ]
    docs = with_conflicting_columns(
        make_df(
            spark,
            [*rows, (8, long_text), (9, f"{prose(9, 'new')} {long_text}"), (6, "É")],
        )
    )
    assert count_rows_by(near_duplicates(docs)) == Counter(
        [
            (1, 0, 1, True),
            (2, 0, 2, True),
            (3, 0, 3, True),
            (4, 1, 4, True),
            (7, 1, 7, True),
            (None, 1, None, True),
        ]
        + [(5, 1, 4, False), (6, 1, 6, True)] * 2
        + [(8, 199_996, 8, True), (9, 200_005, 8, False)]
    )


def test_deduplication_preserves_columns_and_keeps_one_copy(spark):
    rows = [(1, "a b"), (1, "a b"), (2, "A B"), (3, None), (None, "c"), (None, "d")]
    docs = with_conflicting_columns(make_df(spark, rows))
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert count_rows_by(deduplicated, "doc_id", "text") == Counter(
        [(1, "a b"), (3, None), (None, "c"), (None, "d")]
    )


def test_dropping_few_duplicates_does_not_shuffle_text(spark):
    deduplicated = drop_near_duplicates(
        make_df(spark, [(1, "a b"), (2, "A B"), (3, "c")])
    )
    assert count_rows_by(deduplicated, "doc_id") == Counter([(1,), (3,)])
    assert "hashpartitioning" not in get_physical_plan(deduplicated)


def test_empty_input(spark):
    assert near_duplicates(make_df(spark, [])).collect() == []


def test_long_chain_forms_one_connected_component(spark):
    nodes = random.Random(2).sample(range(100), 100)
    edges = [(max(pair), min(pair)) for pair in zip(nodes, nodes[1:])] + [
        (202, 200),
        (202, 201),
    ]
    with Scratch(spark) as scratch:
        components = connected_components(
            spark.createDataFrame(edges, "high long, low long"), scratch
        )
        assert sorted(count_rows_by(components).elements()) == [
            *((node, 0) for node in range(1, 100)),
            (201, 200),
            (202, 200),
        ]
