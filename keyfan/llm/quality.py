"""A text quality classifier based on averaged subword embeddings (Joulin, Grave, Bojanowski and Mikolov, 2017).

Each word contributes three hashed embeddings: the word itself, the mean of its character n-grams, and the bigram ending
at that word. These are averaged over the text and passed to a softmax layer. Case and punctuation are preserved because
they help identify low-quality text.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from keyfan.arguments import require_positive_int
from keyfan.llm.model_files import load_arrays, save_arrays
from keyfan.llm.training import LABELS, TrainingSample
from keyfan.llm.words import TokenizedTexts, ngram_hashes, apply_text_udf

_CHARACTER_NGRAMS = (2, 4)
_MAX_EMBEDDING_VALUES = 1 << 24

# All repeated-word bigrams share this embedding row, so repetition is learned once rather than per word.
_REPEATED_WORD_ROW = 0
# Each step fully updates the output layer but only fractionally updates each embedding, so that layer uses a lower rate.
_DENSE_LEARNING_RATE = 0.02


@dataclass(frozen=True)
class QualityModel:
    """One embedding per hash bucket, plus the weights and bias of the softmax layer."""

    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> QualityModel:
        return cls(**load_arrays(spark, path, "quality"))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new file so later runs can reproduce its scores."""
        save_arrays(
            spark,
            path,
            "quality",
            {"embeddings": self.embeddings, "output": self.output, "bias": self.bias},
        )

    def predict(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text."""
        tokens = TokenizedTexts.of(texts)
        word_ids, feature_ids, weights = _word_features(tokens, len(self.embeddings))
        token_logits = np.bincount(
            word_ids, self._evidence[feature_ids] * weights, len(tokens.vocabulary)
        )[tokens.ids]
        end_positions, feature_ids = _bigram_features(tokens, len(self.embeddings))
        token_logits = token_logits + np.bincount(
            end_positions, self._evidence[feature_ids], len(token_logits)
        )
        mean_logits = np.bincount(
            tokens.text_numbers(), token_logits, len(texts)
        ) / np.maximum(tokens.counts, 1)
        return 0.5 + 0.5 * np.tanh((mean_logits + self.bias[1] - self.bias[0]) / 2)

    @cached_property
    def _evidence(self) -> np.ndarray:
        """Log odds of label 1 per embedding row. The output layer is linear, so it can be applied before averaging."""
        return (self.embeddings @ (self.output[1] - self.output[0])).astype(np.float64)


def fit_quality_model(
    sample: TrainingSample,
    *,
    buckets: int = 1 << 18,
    dimensions: int = 8,
    steps: int = 8000,
    learning_rate: float = 2.0,
    seed: int = 0,
) -> QualityModel:
    """Train with stochastic gradient descent, using one text per step and linear learning rate decay to zero.

    Training is deterministic for a given sample and seed. An empty sample produces a model that always predicts 0.5.
    """
    if (
        require_positive_int("buckets", buckets)
        * require_positive_int("dimensions", dimensions)
        > _MAX_EMBEDDING_VALUES
    ):
        raise ValueError(
            f"the model is broadcast, so buckets times dimensions may not exceed {_MAX_EMBEDDING_VALUES}"
        )
    rng = np.random.default_rng(seed)
    embeddings = np.zeros((buckets, dimensions), np.float32)
    output_weights = rng.normal(
        0, dimensions**-0.5, (len(LABELS), dimensions)
    ).astype(np.float32)
    bias = np.log(sample.population + 1).astype(np.float32)
    log_sampling_rates = sample.log_rates()
    examples = [
        (*_bag_of_features(sample.texts[i : i + 1], buckets), label)
        for i, label in enumerate(sample.labels)
    ]
    order = rng.permutation(
        np.resize(np.arange(len(examples)), steps if examples else 0)
    )
    for step, example_index in enumerate(order):
        feature_ids, feature_weights, label = examples[example_index]
        vectors = embeddings.take(feature_ids, axis=0)
        pooled = feature_weights @ vectors
        error = _softmax(output_weights @ pooled + bias + log_sampling_rates)
        error[label] -= 1
        error *= learning_rate * (1 - step / steps)
        embeddings[feature_ids] = vectors - np.outer(
            feature_weights, error @ output_weights
        )
        output_weights -= _DENSE_LEARNING_RATE * np.outer(error, pooled)
        bias -= _DENSE_LEARNING_RATE * error
    return QualityModel(embeddings, output_weights, bias)


def score_quality(
    docs: DataFrame, model: QualityModel, *, text_column: str = "text"
) -> DataFrame:
    """Add or overwrite the ``score`` column with the probability of label 1, computed from the text alone.

    Texts are never truncated. Null, empty and blank texts have no features and are scored from the model's bias.
    Identical texts get identical scores, and empty input produces empty output. No shuffle is required.
    """
    return docs.withColumn("score", _score(docs, model, text_column))


def drop_low_quality(
    docs: DataFrame,
    model: QualityModel,
    min_score: float = 0.7,
    *,
    text_column: str = "text",
) -> DataFrame:
    """Return the unchanged rows whose :func:`score_quality` score is at least ``min_score``."""
    return docs.filter(_score(docs, model, text_column) >= min_score)


def _score(docs: DataFrame, model: QualityModel, text_column: str) -> Column:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return apply_text_udf(
        docs, text_column, lambda texts: broadcast_model.value.predict(texts), "double"
    )


def _word_features(
    tokens: TokenizedTexts, buckets: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the word id, embedding row index and within-word weight of each vocabulary feature."""
    vocab_size = len(tokens.vocabulary)
    word_ids, hashes = map(np.concatenate, zip(*tokens.subwords(*_CHARACTER_NGRAMS)))
    weights = np.concatenate(
        [
            np.ones(vocab_size),
            (1 / np.bincount(word_ids, minlength=vocab_size))[word_ids],
        ]
    )
    return (
        np.concatenate([np.arange(vocab_size), word_ids]),
        _rows(np.concatenate([tokens.hashes, hashes]), buckets),
        weights,
    )


def _bigram_features(
    tokens: TokenizedTexts, buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the second word's position and the embedding row index for each bigram within a text."""
    feature_ids = _rows(ngram_hashes(tokens.hashes[tokens.ids], 2), buckets)
    feature_ids[np.diff(tokens.ids) == 0] = _REPEATED_WORD_ROW
    within_text = np.diff(tokens.text_numbers()) == 0
    return np.flatnonzero(within_text) + 1, feature_ids[within_text]


def _bag_of_features(text: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a single text's distinct embedding row indices and their mean-pooling weights."""
    tokens = TokenizedTexts.of(text)
    word_ids, word_feature_ids, word_feature_weights = _word_features(tokens, buckets)
    _, bigram_feature_ids = _bigram_features(tokens, buckets)
    feature_ids, inverse = np.unique(
        np.concatenate([word_feature_ids, bigram_feature_ids]), return_inverse=True
    )
    weights = np.concatenate(
        [
            word_feature_weights * np.bincount(tokens.ids)[word_ids],
            np.ones(len(bigram_feature_ids)),
        ]
    )
    return feature_ids.astype(np.int32), (
        np.bincount(inverse, weights) / max(len(tokens.ids), 1)
    ).astype(np.float32)


def _rows(hashes: np.ndarray, buckets: int) -> np.ndarray:
    return (hashes % np.uint64(buckets)).view(np.int64)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max())
    return exp_logits / exp_logits.sum()
