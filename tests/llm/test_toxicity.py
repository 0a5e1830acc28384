import random
import zlib
from functools import cache

import numpy as np
import pytest

from gatelag.llm import queries
from gatelag.llm.recurrent import ForwardPass, init_weights
from gatelag.llm.toxicity import (
    SampleLimit,
    drop_toxic,
    load_toxicity_model,
    save_toxicity_model,
    score_toxicity,
    train_toxicity,
)
from gatelag.llm.toxicity_model import (
    NetworkSettings,
    TokenizedTexts,
    ToxicityModel,
    fit,
)
from tests.llm.support import (
    LABELS,
    make_df,
    generate_random_words,
    stored,
    count_rows_by,
    with_conflicting_columns,
)

# The insults are synthetic test data.
INSULTS = [f"grumbl{suffix}" for suffix in ("er", "ing", "ed", "es", "y")]
NEUTRAL_WORDS = generate_random_words(400, "ordinary")
SMALL_NETWORK_SETTINGS = NetworkSettings(window=24, stride=16, steps_per_epoch=40)


def make_text_with_insults(n_insults: int, seed: int, length: int = 60) -> str:
    rng = random.Random(seed)
    words = rng.choices(NEUTRAL_WORDS, k=length)
    position = rng.randrange(length)
    return " ".join(
        words[:position] + rng.choices(INSULTS, k=n_insults) + words[position:]
    )


@cache
def small_model() -> ToxicityModel:
    return fit(
        [make_text_with_insults(2 * (n % 2), n) for n in range(200)],
        [n % 2 for n in range(200)],
        SMALL_NETWORK_SETTINGS,
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: values + rng.normal(0, 0.1, values.shape)
        for name, values in init_weights(3, 4, rng).items()
    }
    inputs = rng.normal(size=(6, 2, 3))
    mask = np.arange(6)[:, None] < [6, 4]
    d_logits = np.array([1.0, -0.5])
    gradients, d_inputs = ForwardPass(weights, inputs, mask, remember=True).backward(
        d_logits
    )
    for values, gradient in [
        (inputs, d_inputs),
        *((weights[name], gradients[name]) for name in weights),
    ]:
        perturbation = rng.normal(0, 1e-6, values.shape)
        baseline = ForwardPass(weights, inputs, mask).logits @ d_logits
        values += perturbation
        delta = ForwardPass(weights, inputs, mask).logits @ d_logits - baseline
        assert delta == pytest.approx((gradient * perturbation).sum(), rel=1e-3)


def test_windows_overlap_and_cover_every_word():
    windows, text_indices = TokenizedTexts(
        [b"a b c d e f g h", b"", b"i j", b"k l m n"]
    ).windows(width=4, stride=3)
    assert windows.tolist() == [
        [0, 1, 2, 3],
        [3, 4, 5, 6],
        [4, 5, 6, 7],
        [8, 9, -1, -1],
        [10, 11, 12, 13],
    ]
    assert text_indices.tolist() == [0, 0, 0, 2, 3]


def test_character_features_generalize_to_unseen_words():
    clean_text = make_text_with_insults(0, 1000)
    scores = small_model().score([clean_text, f"{clean_text} GRUMBLISH, grumblesome!"])
    assert scores[0] < 0.1 and scores[1] > 0.9


def test_save_and_load_preserves_settings_and_scores(spark, tmp_path):
    save_toxicity_model(spark, small_model(), tmp_path / "model")
    loaded = load_toxicity_model(spark, tmp_path / "model")
    eval_texts = [make_text_with_insults(0, 500), make_text_with_insults(2, 501)]
    assert (
        loaded.settings == SMALL_NETWORK_SETTINGS
        and loaded.score(eval_texts).tolist()
        == small_model().score(eval_texts).tolist()
    )


def test_per_class_recall_on_held_out_documents(spark, medium_dir):
    labels = dict(stored(medium_dir, "labels", "doc_id", "toxic"))
    rows = queries.toxicity_scores(spark, medium_dir).collect()
    assert sorted((row.doc_id,) for row in rows) == sorted(
        stored(medium_dir, "documents", "doc_id")
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    for label, min_recall in ((0, 0.95), (1, 0.8)):
        held_out_rows = [
            row for row in rows if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out_rows]) >= min_recall


def test_training_is_unaffected_by_partitioning_and_edge_case_rows(spark):
    rows = [(n, make_text_with_insults(2 * (n % 2), n)) for n in range(200)]
    labels = [(n, n % 2) for n in range(200)]
    baseline_model = train_toxicity(
        make_df(spark, rows),
        make_df(spark, labels, LABELS),
        SampleLimit(documents=60),
        SMALL_NETWORK_SETTINGS,
    )
    edge_case_rows = [*rows, *rows, (300, None), (301, ""), (302, "x"), (None, "y")]
    edge_case_model = train_toxicity(
        with_conflicting_columns(make_df(spark, edge_case_rows)).repartition(3),
        make_df(
            spark, [*labels, (0, 0), (300, 1), (301, 1), (302, None), (None, 1)], LABELS
        ),
        SampleLimit(documents=60),
        SMALL_NETWORK_SETTINGS,
    )
    eval_texts = [make_text_with_insults(0, 500), make_text_with_insults(2, 501)]
    assert (
        baseline_model.score(eval_texts).tolist()
        == edge_case_model.score(eval_texts).tolist()
    )
    assert baseline_model.score(eval_texts).round().tolist() == [0, 1]


def test_edge_case_rows(spark):
    long_text = make_text_with_insults(0, 7, length=200_000)
    toxic_text = make_text_with_insults(2, 8)
    rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, long_text),
        (5, f"{long_text} grumbler grumbling"),
    ]
    docs = with_conflicting_columns(
        make_df(spark, [*rows, (None, toxic_text), (6, toxic_text), (6, toxic_text)])
    )
    scored = score_toxicity(docs, small_model())
    assert count_rows_by(scored.filter("predicted = 1"), "doc_id") == {
        (5,): 1,
        (None,): 1,
        (6,): 2,
    }
    assert count_rows_by(scored.filter("doc_id < 4"), "score") == {(0.0,): 3}
    clean_docs = drop_toxic(docs, small_model())
    assert clean_docs.columns == docs.columns and sorted(
        count_rows_by(clean_docs, "doc_id").elements()
    ) == [(1,), (2,), (3,), (4,)]


@pytest.mark.parametrize("marks", [[], [(1, 0)], [(1, 1)]])
def test_predicts_non_toxic_when_a_label_class_is_missing(spark, marks):
    docs = make_df(spark, [(1, "some words")])
    model = train_toxicity(docs, make_df(spark, marks, LABELS))
    assert count_rows_by(score_toxicity(docs, model)) == {(1, 0.0, 0): 1}
    assert score_toxicity(docs.limit(0), model).collect() == []
