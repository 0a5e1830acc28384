"""NumPy toxicity classifier: tokenization, sliding windows, training and scoring.

Each word is fed to the recurrent network as two concatenated embeddings: its word embedding and its max-pooled
character n-gram embeddings, which generalize to inflections and unseen spellings. Each text is split into
overlapping windows, and its score is the maximum window score. Labels apply to whole texts (multiple-instance
learning), so training alternates between selecting each text's highest-scoring window and fitting those windows.
"""

import io
import json
import string
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from itertools import chain

import numpy as np
import pandas as pd

from gatelag.llm.recurrent import Adam, ForwardPass, Weights, init_weights, sigmoid
from gatelag.llm.words import (
    Words,
    batch_texts,
    concat_ranges,
    splitmix64,
    shingle_sets,
)

NGRAM_BYTE_LENGTHS = range(4, 9)
WINDOWS_PER_PASS = 512
DISCRIMINATIVE_RATIO = 20
MIN_OCCURRENCES = 5
MIN_TEXTS_PER_CATEGORY = 8
_TABLES = ("words", "word_vectors", "grams", "gram_vectors")
_SEPARATORS = (string.whitespace + string.punctuation).encode()
_TO_SPACES = bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS))


@dataclass(frozen=True)
class NetworkSettings:
    """Model and training hyperparameters. `window` and `stride` are in words; `vocabulary` caps each embedding table."""

    window: int = 128
    stride: int = 96
    embedding: int = 6
    hidden: int = 12
    vocabulary: int = 16384
    common_words: int = 256
    epochs: int = 3
    steps_per_epoch: int = 70
    toxic_per_step: int = 20
    clean_per_step: int = 60
    learning_rate: float = 0.02
    embedding_rate: float = 0.5
    input_noise: float = 0.2
    seed: int = 0

    def __post_init__(self):
        if not 0 < self.stride <= self.window:
            raise ValueError(
                "the stride must be from 1 to the window, or words would be skipped"
            )


def plain(text: str | None) -> bytes:
    """Normalize text to lowercase UTF-8, replacing ASCII whitespace and punctuation with spaces."""
    return (text or "").lower().encode().translate(_TO_SPACES)


class TokenizedTexts:
    """Texts normalized by `plain`, stored as a flat array of token IDs (`codes`) into the unique hashes in `words`."""

    def __init__(self, texts: Sequence[bytes]):
        self._words = Words(texts)
        self.bounds = self._words.bounds
        token_ids, self.words = pd.factorize(self._words.hashes(), size_hint=2**16)
        self.codes, unique_positions = token_ids.astype(np.int32), np.empty(
            len(self.words), np.int32
        )
        unique_positions[token_ids] = np.arange(len(token_ids), dtype=np.int32)
        self._words.keep_only(unique_positions)

    def codes_of(self, text: int) -> np.ndarray:
        return self.codes[self.bounds[text] : self.bounds[text + 1]]

    def grams(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each n-gram length, yield the n-gram hashes of the space-padded unique words and their token IDs."""
        starts = self._words.starts - 1
        padded_lengths = self._words.lengths + 2
        for length in NGRAM_BYTE_LENGTHS:
            counts = np.maximum(padded_lengths - length + 1, 0)
            token_ids = np.repeat(
                np.arange(len(padded_lengths), dtype=np.int32), counts
            )
            yield splitmix64(
                self._words.bytes_at(starts[token_ids] + concat_ranges(counts), length)
            ), token_ids

    def windows(self, width: int, stride: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's token IDs, padded with -1, and text index. A text's last window ends at its last word."""
        lengths = np.diff(self.bounds)
        max_offsets = np.maximum(lengths - width, 0)
        counts = np.where(lengths > 0, 1 - max_offsets // -stride, 0)
        text_indices = np.repeat(np.arange(len(lengths)), counts)
        starts = self.bounds[text_indices] + np.minimum(
            concat_ranges(counts) * stride, max_offsets[text_indices]
        )
        padded = np.concatenate([self.codes, np.full(width, -1)], dtype=np.int32)
        token_ids = np.lib.stride_tricks.sliding_window_view(padded, width)[starts]
        token_ids[np.arange(width) >= lengths[text_indices, None]] = -1
        return token_ids, text_indices


class EmbeddingLookup:
    """Maps the unique words of tokenized texts, and their n-grams, to rows in a model's embedding tables."""

    def __init__(self, model: "ToxicityModel", texts: TokenizedTexts):
        self._model = model
        self._word_rows = pd.Index(model.words).get_indexer(texts.words)
        vocabulary, matches = pd.Index(model.grams), []
        for ngrams, token_ids in texts.grams():
            rows = vocabulary.get_indexer(ngrams)
            matches.append((rows[rows >= 0], token_ids[rows >= 0]))
        rows, token_ids = np.hstack(matches)
        sort_order = np.argsort(token_ids, kind="stable")
        self._gram_rows = rows[sort_order]
        self._gram_bounds = np.searchsorted(
            token_ids[sort_order], np.arange(len(texts.words) + 1)
        )

    def _grams_of(self, token_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        counts = self._gram_bounds[token_ids + 1] - self._gram_bounds[token_ids]
        token_positions = np.repeat(np.arange(len(token_ids)), counts)
        return (
            self._gram_rows[
                self._gram_bounds[token_ids][token_positions] + concat_ranges(counts)
            ],
            token_positions,
        )

    def embed(self, token_ids: np.ndarray) -> np.ndarray:
        """Return one embedding per token plus a final zero row for padding. Unknown words share the last word vector."""
        word_embeddings = self._model.word_vectors[self._word_rows[token_ids]]
        ngram_embeddings = np.zeros_like(word_embeddings)
        rows, token_positions = self._grams_of(token_ids)
        np.maximum.at(ngram_embeddings, token_positions, self._model.gram_vectors[rows])
        return np.pad(np.hstack([word_embeddings, ngram_embeddings]), [(0, 1), (0, 0)])

    def adjust(
        self, token_ids: np.ndarray, embeddings: np.ndarray, updates: np.ndarray
    ) -> None:
        """Add `updates` to the embedding table entries that produced `embed(token_ids)`."""
        dim = self._model.settings.embedding
        np.add.at(
            self._model.word_vectors, self._word_rows[token_ids], updates[:-1, :dim]
        )
        rows, token_positions = self._grams_of(token_ids)
        max_mask = self._model.gram_vectors[rows] == embeddings[token_positions, dim:]
        np.add.at(
            self._model.gram_vectors, rows, updates[token_positions, dim:] * max_mask
        )


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """A trained classifier, under 2 MB with the default settings. `words` and `grams` hold the vocabulary hashes."""

    settings: NetworkSettings
    words: np.ndarray
    word_vectors: np.ndarray
    grams: np.ndarray
    gram_vectors: np.ndarray
    weights: Weights

    def to_bytes(self) -> bytes:
        """Serialize as plain arrays and JSON, so that loading a model never executes code."""
        buffer = io.BytesIO()
        tables = {name: getattr(self, name) for name in _TABLES}
        np.savez(
            buffer, settings=json.dumps(asdict(self.settings)), **tables, **self.weights
        )
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, content: bytes) -> "ToxicityModel":
        arrays = dict(np.load(io.BytesIO(content)))
        settings = NetworkSettings(**json.loads(arrays.pop("settings").item()))
        tables = {name: arrays.pop(name) for name in _TABLES}
        return cls(settings, **tables, weights=arrays)

    def window_logits(self, embeddings: np.ndarray, windows: np.ndarray) -> np.ndarray:
        logits = np.empty(len(windows))
        for start in range(0, len(windows), WINDOWS_PER_PASS):
            token_ids = windows[start : start + WINDOWS_PER_PASS].T
            logits[start : start + WINDOWS_PER_PASS] = ForwardPass(
                self.weights, embeddings.take(token_ids, 0), token_ids >= 0
            ).logits
        return logits

    def score(self, texts: Sequence[str | None]) -> np.ndarray:
        """Return each text's maximum toxicity probability across its windows. A text without words scores 0."""
        scores = [np.empty(0)]
        for batch in batch_texts(map(plain, texts)):
            tokenized = TokenizedTexts(batch)
            windows, text_indices = tokenized.windows(
                self.settings.window, self.settings.stride
            )
            embeddings = EmbeddingLookup(self, tokenized).embed(
                np.arange(len(tokenized.words))
            )
            max_logits = np.full(len(batch), -np.inf)
            np.maximum.at(
                max_logits, text_indices, self.window_logits(embeddings, windows)
            )
            scores.append(sigmoid(max_logits))
        return np.concatenate(scores)


def _limit_near_duplicates(texts: list[bytes], is_toxic: np.ndarray) -> list[int]:
    """Return the indices of texts with words, deduplicated by label and minimum shingle hash.

    Otherwise every word in a group of near-duplicates would appear discriminative.
    """
    shingle_batches = (
        shingle_sets(words.hashes(), words.bounds, 5)
        for words in map(Words, batch_texts(texts))
    )
    first_indices = {}
    for index, shingles in enumerate(chain.from_iterable(shingle_batches)):
        if len(shingles):
            first_indices.setdefault((is_toxic[index], shingles[0]), index)
    return list(first_indices.values())


def _document_frequencies(
    texts: TokenizedTexts, text_indices: np.ndarray
) -> np.ndarray:
    counts = np.zeros(len(texts.words))
    for index in text_indices:
        counts[texts.codes_of(index)] += 1
    return counts


class _Features:
    """Candidate features (words, or n-grams of one length) and their toxicity scores, stored in `evidence`.

    Occurrence i is feature `hashes[i]` in word `token_ids[i]`. Features rare in toxic texts are dropped up front.
    """

    def __init__(
        self,
        hashes: np.ndarray,
        token_ids: np.ndarray,
        clean_freqs: np.ndarray,
        toxic_freqs: np.ndarray,
    ):
        feature_ids, unique_hashes = pd.factorize(hashes)
        eligible = (
            np.bincount(feature_ids, toxic_freqs[token_ids], len(unique_hashes))
            >= MIN_OCCURRENCES
        )
        mask = eligible[feature_ids]
        self._codes = (np.cumsum(eligible, dtype=np.int32) - 1)[feature_ids[mask]]
        self._owners = token_ids[mask]
        self._n_tested = len(unique_hashes)
        self._per_word = np.bincount(token_ids, minlength=len(clean_freqs))
        self.hashes = unique_hashes[eligible]
        self.evidence = np.zeros(eligible.sum(), np.float32)
        self._in_clean = self._count(clean_freqs)

    def _count(self, doc_freqs: np.ndarray) -> tuple[np.ndarray, float]:
        return (
            np.bincount(self._codes, doc_freqs[self._owners], len(self.hashes)),
            doc_freqs @ self._per_word + 1,
        )

    def weigh(self, toxic_freqs: np.ndarray, max_evidence: np.ndarray) -> None:
        """Update the maximum toxic-to-clean log rate ratio per feature (`evidence`) and per word (`max_evidence`).

        To correct for multiple comparisons, the likelihood ratio must exceed the number of features tested. Small
        effects are ignored even when significant, because they reflect the language or topic of the texts.
        """
        (clean_counts, clean_total), (toxic_counts, toxic_total) = class_counts = (
            self._in_clean,
            self._count(toxic_freqs),
        )
        pooled_rate = np.maximum(clean_counts + toxic_counts, 1) / (
            clean_total + toxic_total
        )
        log_likelihood_ratio = sum(
            counts * np.log(np.maximum(counts, 1) / (pooled_rate * total))
            for counts, total in class_counts
        )
        rate_ratio = toxic_counts / toxic_total / ((clean_counts + 1) / clean_total)
        is_discriminative = (
            (log_likelihood_ratio > np.log1p(self._n_tested))
            & (rate_ratio > DISCRIMINATIVE_RATIO)
            & (toxic_counts >= MIN_OCCURRENCES)
        )
        self.evidence[is_discriminative] = np.maximum(
            self.evidence[is_discriminative], np.log(rate_ratio[is_discriminative])
        )
        np.maximum.at(max_evidence, self._owners, self.evidence[self._codes])


def _init_embedding_table(
    features: list[_Features], common_hashes: np.ndarray, settings: NetworkSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Select the common and most discriminative features, and initialize their embeddings from `evidence` alone.

    This initialization needs only a few dozen toxic texts. With a random one, the network would overfit them.
    """
    hashes = np.concatenate([f.hashes for f in features])
    evidence = np.concatenate([f.evidence for f in features])
    priority = np.where(np.isin(hashes, common_hashes), np.inf, evidence)
    selected = np.argsort(-priority, kind="stable")[
        : min(settings.vocabulary, np.count_nonzero(priority))
    ]
    vectors = np.zeros((len(selected) + 1, settings.embedding), np.float32)
    vectors[:-1, 0] = evidence[selected] / 2
    return hashes[selected], vectors


def _init_model(
    texts: TokenizedTexts,
    is_toxic: np.ndarray,
    settings: NetworkSettings,
    rng: np.random.Generator,
) -> ToxicityModel:
    """Select the vocabularies and initialize the model.

    Features are repeatedly rescored on the lower-scoring half of the toxic texts to detect rare categories of abuse.
    """
    remaining, max_evidence = np.flatnonzero(is_toxic), np.zeros(
        len(texts.words), np.float32
    )
    clean_freqs, toxic_freqs = _document_frequencies(
        texts, np.flatnonzero(~is_toxic)
    ), _document_frequencies(texts, remaining)
    word_features = _Features(
        texts.words, np.arange(len(texts.words)), clean_freqs, toxic_freqs
    )
    ngram_features = [
        _Features(*occurrences, clean_freqs, toxic_freqs)
        for occurrences in texts.grams()
    ]
    while True:
        for features in (word_features, *ngram_features):
            features.weigh(toxic_freqs, max_evidence)
        if len(remaining) < 2 * MIN_TEXTS_PER_CATEGORY:
            break
        mean_evidence = [
            max_evidence[texts.codes_of(index)].mean() for index in remaining
        ]
        remaining = remaining[
            np.argsort(mean_evidence, kind="stable")[: len(remaining) // 2]
        ]
        toxic_freqs = _document_frequencies(texts, remaining)
    common_hashes = texts.words[
        np.argsort(-clean_freqs, kind="stable")[: settings.common_words]
    ]
    weights = init_weights(2 * settings.embedding, settings.hidden, rng)
    return ToxicityModel(
        settings,
        *_init_embedding_table([word_features], common_hashes, settings),
        *_init_embedding_table(ngram_features, common_hashes[:0], settings),
        weights
    )


class _Trainer:
    def __init__(
        self, model: ToxicityModel, lookup: EmbeddingLookup, rng: np.random.Generator
    ):
        self._model = model
        self._lookup = lookup
        self._rng = rng
        self._adam = Adam(model.weights)

    def step(self, windows: np.ndarray, is_toxic: np.ndarray, pace: float) -> None:
        """Take one gradient step on the cross-entropy loss of a batch of windows. `pace` scales the learning rates.

        Embeddings are trained with plain SGD and input noise, so only consistently useful features gain weight.
        """
        settings = self._model.settings
        mask = windows.T >= 0
        token_ids = np.unique(windows[windows >= 0])
        rows = np.where(mask, np.searchsorted(token_ids, windows.T), -1)
        embeddings = self._lookup.embed(token_ids)
        inputs = embeddings[rows]
        inputs += settings.input_noise * self._rng.standard_normal(
            inputs.shape, np.float32
        )
        forward = ForwardPass(self._model.weights, inputs, mask, remember=True)
        gradients, d_inputs = forward.backward(
            (sigmoid(forward.logits) - is_toxic) / len(windows)
        )
        self._adam.step(gradients, settings.learning_rate * pace)
        d_embeddings = np.zeros_like(embeddings)
        np.add.at(d_embeddings, rows, d_inputs)
        self._lookup.adjust(
            token_ids, embeddings, -settings.embedding_rate * pace * d_embeddings
        )


def fit(
    texts: Sequence[str | None], is_toxic: Sequence[bool], settings: NetworkSettings
) -> ToxicityModel:
    """Train a classifier on in-memory texts. If either class has no examples, the model scores every text as 0."""
    rng, texts, is_toxic = (
        np.random.default_rng(settings.seed),
        list(map(plain, texts)),
        np.asarray(is_toxic, bool),
    )
    deduped_indices = _limit_near_duplicates(texts, is_toxic)
    tokenized = TokenizedTexts([texts[index] for index in deduped_indices])
    is_toxic = is_toxic[deduped_indices]
    model = _init_model(tokenized, is_toxic, settings, rng)
    if is_toxic.all() or not is_toxic.any():
        model.weights["offset"][:] = -np.inf
        return model

    lookup = EmbeddingLookup(model, tokenized)
    trainer = _Trainer(model, lookup, rng)
    windows, text_indices = tokenized.windows(settings.window, settings.stride)
    strata = (np.flatnonzero(is_toxic), settings.toxic_per_step), (
        np.flatnonzero(~is_toxic),
        settings.clean_per_step,
    )
    for epoch in range(settings.epochs):
        embeddings = lookup.embed(np.arange(len(tokenized.words)))
        evidence = embeddings[:, 0] + embeddings[:, settings.embedding]
        window_scores = (
            model.window_logits(embeddings, windows)
            if epoch
            else np.square(evidence)[windows].sum(axis=1)
        )
        top_windows = windows[
            pd.Series(window_scores).groupby(text_indices).idxmax().to_numpy()
        ]
        for _ in range(settings.steps_per_epoch):
            batch_indices = np.concatenate(
                [rng.choice(indices, count) for indices, count in strata]
            )
            trainer.step(
                top_windows[batch_indices],
                is_toxic[batch_indices],
                pace=1 - epoch / settings.epochs,
            )
    return model
