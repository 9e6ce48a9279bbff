"""A recurrent toxicity classifier that scores each text as the maximum over its overlapping windows.

Each word is represented as the sum of its own embedding and its character n-gram embeddings, so inflected and misspelt
insults are recognised. Labels apply to whole texts, so training uses multiple-instance learning: each round trains on
the highest-scoring window of each text.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from keyfan.arguments import require_positive_int
from keyfan.llm.model_files import load_arrays, save_arrays
from keyfan.llm.recurrent import Adam, ForwardPass, Weights, init_weights, sigmoid
from keyfan.llm.training import LABELS, TrainingSample
from keyfan.llm.words import (
    HashSet,
    TokenizedTexts,
    expand_ranges,
    normalise,
    apply_text_udf,
    prefix_sums,
)

_CHARACTER_NGRAMS = (4, 7)
_MIN_RATE_RATIO = 5
_WINDOWS_PER_PASS = 512
_WINDOWS_PER_STEP = 64


@dataclass(frozen=True)
class ToxicitySettings:
    """Architecture and training hyperparameters.

    Windows are ``window_words`` words long and start every ``stride`` words. Embeddings are learnt for the
    ``common_words`` most frequent words, which provide context, and for up to ``max_markers`` markers: words and
    n-grams associated with toxic texts with a log-likelihood ratio of at least ``min_evidence``. Other features would
    only cause overfitting. The two limits also bound the size of the model, which is broadcast.
    """

    window_words: int = 32
    stride: int = 24
    dimensions: int = 8
    units: int = 8
    common_words: int = 64
    max_markers: int = 50_000
    min_evidence: float = 10.0
    rounds: int = 3
    steps_per_round: int = 200
    learning_rate: float = 0.02
    embedding_decay: float = 0.003
    dropout: float = 0.3
    seed: int = 0

    def __post_init__(self):
        for name in (
            "window_words",
            "stride",
            "dimensions",
            "units",
            "max_markers",
            "rounds",
            "steps_per_round",
        ):
            require_positive_int(name, getattr(self, name))
        if self.stride >= self.window_words:
            raise ValueError(
                "the stride must be shorter than a window, so that windows overlap"
            )


@dataclass(frozen=True)
class ToxicityModel:
    """A trained classifier: the words and character n-grams that have embeddings, and the network weights."""

    settings: ToxicitySettings
    features: HashSet
    weights: Weights

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ToxicityModel:
        arrays = load_arrays(spark, path, "toxicity")
        settings = json.loads(arrays.pop("settings").item())
        features = arrays.pop("features")
        return cls(ToxicitySettings(**settings), HashSet(features), arrays)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new file so that later runs can reproduce its scores."""
        settings = np.array(json.dumps(asdict(self.settings)))
        save_arrays(
            spark,
            path,
            "toxicity",
            {"settings": settings, "features": self.features.hashes, **self.weights},
        )

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's highest window ``score``, that window's word offset, and the number of windows."""
        windows = _Windows(
            TokenizedTexts.of(normalise(texts)), self.features, self.settings
        )
        logits = windows.logits(self.weights)
        top_windows = windows.highest_per_text(logits)
        values = [
            sigmoid(logits[top_windows].astype(np.float64)),
            windows.offsets[top_windows],
            windows.counts,
        ]
        return pa.StructArray.from_arrays(
            values, ["score", "worst_window_start", "n_windows"]
        )


def fit_toxicity_model(
    sample: TrainingSample, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Jointly train the embeddings and the network. Training is deterministic for a given sample and settings.

    An empty sample produces a model that always predicts 0.5.
    """
    rng = np.random.default_rng(settings.seed)
    words = TokenizedTexts.of(normalise(sample.texts))
    features, feature_scores = _select_features(words, sample.labels, settings)
    weights = init_weights(settings.dimensions, settings.units, rng)
    # Initialise all markers with the same embedding so that learning generalises to rare ones.
    weights["embeddings"] = np.outer(
        feature_scores > 0, rng.normal(0, 0.2, settings.dimensions)
    ).astype(np.float32)
    weights["bias"] += np.diff(np.log(sample.population + 1))
    windows = _Windows(words, features, settings)
    optimiser = Adam(weights)
    logit_offset = np.diff(sample.log_rates())
    labels = sample.labels.astype(np.float32)

    # The network is untrained in the first round, so rank windows by their feature scores instead.
    initial_scores = windows.embed(feature_scores[:, None])[
        windows.word_ids(slice(None))
    ].sum(axis=(0, 2))
    num_steps = settings.rounds * settings.steps_per_round if len(labels) else 0
    for step in range(num_steps):
        if step % settings.steps_per_round == 0:
            top_windows = windows.highest_per_text(
                windows.logits(weights) if step else initial_scores
            )
        text_indices = rng.integers(len(labels), size=_WINDOWS_PER_STEP)
        # Every window of a non-toxic text is a negative example, so use a random one half of the time.
        use_random_window = (labels[text_indices] == 0) & (
            rng.random(len(text_indices)) < 0.5
        )
        batch_windows = np.where(
            use_random_window,
            windows.firsts[text_indices] + rng.integers(windows.counts[text_indices]),
            top_windows[text_indices],
        )
        gradients = windows.gradients(
            weights, batch_windows, labels[text_indices], logit_offset, rng
        )
        gradients["embeddings"] += settings.embedding_decay * weights["embeddings"]
        optimiser.step(gradients, settings.learning_rate * (1 - step / num_steps))
    return ToxicityModel(settings, features, weights)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, *, text_column: str = "text"
) -> DataFrame:
    """Add ``score`` (the probability of label 1), ``worst_window_start`` (a word offset) and ``n_windows``.

    These columns depend only on the text and overwrite existing columns of the same name. Every window is scored
    regardless of text length, and ties go to the earliest window. A null, empty or blank text is treated as one empty
    window. Duplicate rows are each scored, and empty input returns an empty result. No shuffle is required.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return_type = "struct<score: double, worst_window_start: bigint, n_windows: bigint>"
    scored_df = docs.withColumn(
        "score",
        apply_text_udf(
            docs,
            text_column,
            lambda texts: broadcast_model.value.predict(texts),
            return_type,
        ),
    )
    return scored_df.withColumns(
        {
            name: scored_df["score"][name]
            for name in scored_df.schema["score"].dataType.names
        }
    )


class _Windows:
    """Sliding windows over a batch of texts. Each text's last window is padded with the id ``len(vocabulary)``."""

    def __init__(
        self, words: TokenizedTexts, features: HashSet, settings: ToxicitySettings
    ):
        self._words, self._settings = words, settings
        self._ids = np.append(words.ids, len(words.vocabulary))
        self.counts = (
            -(-np.maximum(words.counts - settings.window_words, 0) // settings.stride)
            + 1
        )
        self.firsts = prefix_sums(self.counts)[:-1]
        self._texts, window_positions = expand_ranges(
            np.zeros_like(self.counts), self.counts
        )
        self.offsets = window_positions * settings.stride
        self._features = _WordFeatures(words, features)

    def word_ids(self, window_indices: np.ndarray | slice) -> np.ndarray:
        """Return the word ids of the given windows, with shape (step, window)."""
        text_indices = self._texts[window_indices]
        positions = (
            self._words.bounds[text_indices]
            + self.offsets[window_indices]
            + np.arange(self._settings.window_words)[:, None]
        )
        return self._ids[
            np.where(positions < self._words.bounds[text_indices + 1], positions, -1)
        ]

    def embed(self, embeddings: np.ndarray) -> np.ndarray:
        """Return the vector of each vocabulary word and of the padding token."""
        vocab_size = len(self._words.vocabulary) + 1
        word_ids, feature_ids = self._features.of(np.arange(vocab_size))
        return _sum_by_group(word_ids, embeddings[feature_ids], vocab_size)

    def logits(self, weights: Weights) -> np.ndarray:
        vectors = self.embed(weights["embeddings"])
        logits = np.empty(len(self.offsets), np.float32)
        for start in range(0, len(logits), _WINDOWS_PER_PASS):
            batch = slice(start, start + _WINDOWS_PER_PASS)
            logits[batch] = ForwardPass(
                weights, vectors.take(self.word_ids(batch), axis=0)
            ).logits
        return logits

    def highest_per_text(self, scores: np.ndarray) -> np.ndarray:
        return np.lexsort([-scores, self._texts])[self.firsts]

    def gradients(
        self,
        weights: Weights,
        window_indices: np.ndarray,
        labels: np.ndarray,
        logit_offset: np.ndarray,
        rng: np.random.Generator,
    ) -> Weights:
        """Compute the gradients of the mean logistic loss over the given windows, with feature dropout."""
        word_ids = self.word_ids(window_indices)
        keep_prob = 1 - self._settings.dropout
        positions, feature_ids = self._features.of(word_ids.ravel())
        keep_mask = rng.random(len(feature_ids)) < keep_prob
        positions = positions[keep_mask]
        feature_ids = feature_ids[keep_mask]
        forward_pass = ForwardPass(
            weights,
            _sum_by_group(
                positions, weights["embeddings"][feature_ids] / keep_prob, word_ids.size
            ).reshape(*word_ids.shape, -1),
        )
        gradients, d_inputs = forward_pass.gradients(
            (sigmoid(forward_pass.logits + logit_offset) - labels) / len(labels)
        )
        d_embeddings = _sum_by_group(
            feature_ids,
            d_inputs.reshape(word_ids.size, -1)[positions] / keep_prob,
            len(weights["embeddings"]),
        )
        return {**gradients, "embeddings": d_embeddings}


class _WordFeatures:
    """A sparse mapping from each vocabulary word to its whole-word and character n-gram entries in ``features``."""

    def __init__(self, words: TokenizedTexts, features: HashSet):
        word_ids, feature_ids = map(
            np.concatenate, zip(*_iter_feature_occurrences(words, features))
        )
        self._rows = feature_ids[np.argsort(word_ids, kind="stable")]
        self._sizes = np.bincount(word_ids, minlength=len(words.vocabulary) + 1)
        self._starts = prefix_sums(self._sizes)

    def of(self, word_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the features of the given words as parallel arrays of positions in ``word_ids`` and feature ids."""
        positions, entry_indices = expand_ranges(
            self._starts[word_ids], self._sizes[word_ids]
        )
        return positions, self._rows[entry_indices]


def _iter_feature_hashes(
    words: TokenizedTexts,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of (word ids, hashes) for the vocabulary's words and character n-grams."""
    yield np.arange(len(words.vocabulary)), words.hashes
    yield from words.subwords(*_CHARACTER_NGRAMS)


def _iter_feature_occurrences(
    words: TokenizedTexts, features: HashSet
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of (word ids, feature ids) for the occurrences of ``features`` in the vocabulary."""
    for word_ids, hashes in _iter_feature_hashes(words):
        positions, feature_ids = features.find(hashes)
        yield word_ids[positions], feature_ids


def _select_features(
    words: TokenizedTexts, labels: np.ndarray, settings: ToxicitySettings
) -> tuple[HashSet, np.ndarray]:
    """Select the features to embed, and score each one's association with toxic texts."""
    doc_freqs = np.zeros((2, len(words.vocabulary)))
    for label, text_word_ids in zip(labels, np.split(words.ids, words.bounds[1:-1])):
        doc_freqs[label, text_word_ids] += 1
    exposure = (doc_freqs.sum(axis=1, keepdims=True) + 1) / (doc_freqs.sum() + 2)

    # A feature can only be associated with toxic texts if some word containing it is.
    is_toxic_word = _evidence(doc_freqs, exposure) > 0
    candidates = HashSet(
        np.concatenate(
            [
                hashes[is_toxic_word[word_ids]]
                for word_ids, hashes in _iter_feature_hashes(words)
            ]
        )
    )
    counts = np.zeros((2, len(candidates)))
    for word_ids, feature_ids in _iter_feature_occurrences(words, candidates):
        for label in LABELS:
            np.add.at(counts[label], feature_ids, doc_freqs[label, word_ids])
    scores = _evidence(counts, exposure)

    top_candidates = np.argsort(-scores, kind="stable")[: settings.max_markers]
    marker_ids = top_candidates[scores[top_candidates] >= settings.min_evidence]
    common_word_ids = np.argsort(-doc_freqs.sum(axis=0), kind="stable")[
        : settings.common_words
    ]
    features = HashSet(
        np.concatenate([candidates.hashes[marker_ids], words.hashes[common_word_ids]])
    )
    return features, np.bincount(
        features.find(candidates.hashes[marker_ids])[1],
        scores[marker_ids],
        len(features),
    )


def _evidence(counts: np.ndarray, exposure: np.ndarray) -> np.ndarray:
    """Return the log-likelihood ratio of per-label rates to a pooled rate, or 0 unless the toxic rate is far higher."""
    rates = counts / exposure
    log_ratio = (counts * np.log(np.maximum(rates, 1) / counts.sum(axis=0))).sum(axis=0)
    return np.where(rates[1] >= _MIN_RATE_RATIO * rates[0], log_ratio, 0)


def _sum_by_group(
    group_ids: np.ndarray, vectors: np.ndarray, num_groups: int
) -> np.ndarray:
    return np.stack(
        [np.bincount(group_ids, values, num_groups) for values in vectors.T], axis=1
    ).astype(vectors.dtype)
