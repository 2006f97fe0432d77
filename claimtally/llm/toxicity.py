"""Score toxicity with a linear softmax classifier over a bag of subword embeddings (Joulin et al., 2016).

A text's embedding is the mean of its character n-gram embeddings. A misspelling not seen in training still shares
most of its n-grams with the intended word, so it has a similar effect on the score.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import cycle, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    length,
    lit,
    struct,
    xxhash64,
)

from claimtally.llm.batches import map_texts, text_bytes, iter_text_slices
from claimtally.llm.char_ngrams import SparseCounts, CharNgrams
from claimtally.llm.columns import with_struct_fields
from claimtally.llm.fitting import sample_per_label
from claimtally.operators.lineage import materialize_as_table

_EPSILON = 1e-8


@dataclass(frozen=True)
class TrainingSettings:
    """Training hyperparameters. The sample is capped at ``sample_rows`` distinct texts and ``sample_bytes`` per label.

    Each of the ``steps`` is an Adagrad update of both layers on ``batch_rows`` texts. ``shrinkage`` is a group lasso
    penalty on the embeddings. It keeps the many uninformative n-grams at zero so they cannot outweigh informative ones.
    """

    sample_rows: int = 5000
    sample_bytes: int = 16 * 1024 * 1024
    subwords: CharNgrams = CharNgrams(lengths=(3, 4, 5), bits=18, categories="LMN")
    dimensions: int = 8
    steps: int = 300
    batch_rows: int = 128
    vector_rate: float = 5.0
    softmax_rate: float = 0.1
    bias_rate: float = 0.5
    shrinkage: float = 5e-6
    seed: int = 0


@dataclass
class ToxicityModel:
    """An embedding matrix (``vectors``) with one row per hashed subword, and a softmax layer over labels 0 and 1."""

    subwords: CharNgrams
    vectors: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def embed(self, bags: SparseCounts) -> np.ndarray:
        """Return the mean subword embedding of each text, or a zero vector for a text without subwords."""
        return bags.times(_term_frequencies(bags), self.vectors)

    def probabilities(self, embeddings: np.ndarray) -> np.ndarray:
        """Return the softmax probabilities, with one column per label."""
        logits = (embeddings @ self.weights + self.bias).astype(np.float64)
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> ToxicityModel:
    """Train a model on the documents whose ``doc_id`` has a ``toxic`` value of 0 or 1 in ``labels``.

    Other labels are ignored, and a document with both counts as toxic. If either class has no examples,
    the model predicts a constant: the fraction of toxic examples, or 0 if there are none.

    The sample limits downsample the majority class more than the minority class. Each class is weighted by the
    inverse of its sampling rate, so scores stay calibrated regardless of corpus size.
    """
    doc_labels = (
        labels.select(col("doc_id").cast("long"), col("toxic").cast("int"))
        .filter(col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    # Sample the ids first. They are few enough to broadcast, so no text outside the sample is shuffled.
    sampled_ids = materialize_as_table(
        sample_per_label(
            doc_labels, settings.sample_rows, settings.sample_bytes, lit(0)
        )
    )
    examples = materialize_as_table(
        docs.select("doc_id", text_bytes().alias("text"))
        .join(broadcast(sampled_ids), "doc_id")
        .drop("doc_id")
    )
    sample = sample_per_label(
        examples, settings.sample_rows, settings.sample_bytes, length("text")
    ).toArrow()

    # Duplicate texts count as one example, so deduplication does not lower a label's sampling rate.
    distinct_examples = examples.select("label", xxhash64("text")).distinct()
    sample_counts = np.bincount(sample["label"].to_numpy(), minlength=2)
    sampling_rates = (
        _label_counts(sampled_ids)
        * sample_counts
        / np.maximum(_label_counts(doc_labels) * _label_counts(distinct_examples), 1)
    )
    return _train(
        sample.sort_by([("text", "ascending"), ("label", "ascending")]),
        sampling_rates,
        settings,
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Add ``score``, the probability of label 1, and ``predicted``: 1 if the score is at least ``threshold``, else 0.

    Text that is null, empty or without letters and digits has no features and scores 0.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts: list[bytes]) -> pa.Array:
        model: ToxicityModel = broadcast_model.value
        bags = model.subwords.bags(texts)
        return pa.array(
            model.probabilities(model.embed(bags))[:, 1] * (np.diff(bags.bounds) > 0)
        )

    scored = with_struct_fields(
        docs, struct(map_texts(docs.sparkSession, score_batch, "double").alias("score"))
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _label_counts(df: DataFrame) -> np.ndarray:
    return np.array(
        df.agg(*(count_if(col("label") == label) for label in (0, 1))).first(),
        np.float64,
    )


def _term_frequencies(bags: SparseCounts) -> np.ndarray:
    return bags.counts / bags.spread(bags.totals(bags.counts).astype(np.float32))


def _train(
    sample: pa.Table, sampling_rates: np.ndarray, settings: TrainingSettings
) -> ToxicityModel:
    rng = np.random.default_rng(settings.seed)
    label_counts = np.bincount(sample["label"].to_numpy(), minlength=2)
    model = ToxicityModel(
        settings.subwords,
        vectors=np.zeros(
            (1 << settings.subwords.bits, settings.dimensions), np.float32
        ),
        weights=rng.standard_normal((settings.dimensions, 2), np.float32),
        bias=np.zeros(2, np.float32),
    )
    if not label_counts.all():
        model.bias[1 - label_counts.argmax()] = -np.inf
        return model

    batches = []
    for indices in np.array_split(
        rng.permutation(len(sample)), -(-len(sample) // settings.batch_rows)
    ):
        batch = sample.take(indices)
        chunks = iter_text_slices(batch["text"].combine_chunks())
        batches.append(
            (
                [settings.subwords.bags(chunk) for chunk in chunks],
                batch["label"].to_numpy(),
            )
        )
    optimizer = _Adagrad(
        model,
        settings,
        label_weights=len(sample)
        / (label_counts / sampling_rates).sum()
        / sampling_rates,
    )
    for chunks, labels in islice(cycle(batches), settings.steps):
        optimizer.step(chunks, labels)
    return model


class _Adagrad:
    """Minimizes the weighted mean cross-entropy over both layers, with one learning rate per subword embedding."""

    def __init__(
        self,
        model: ToxicityModel,
        settings: TrainingSettings,
        label_weights: np.ndarray,
    ):
        self._model = model
        self._training = settings
        self._label_weights = label_weights
        self._vector_squares = np.zeros(len(model.vectors), np.float32)
        self._weight_squares = np.zeros_like(model.weights)
        self._bias_squares = np.zeros_like(model.bias)

    def step(self, chunks: Sequence[SparseCounts], labels: np.ndarray) -> None:
        model = self._model
        embeddings = [model.embed(bags) for bags in chunks]
        errors = (model.probabilities(np.vstack(embeddings)) - np.eye(2)[labels]) / len(
            labels
        )
        errors *= self._label_weights[labels, None]

        # The errors of the two labels sum to zero, so all embedding gradients are multiples of one vector.
        chunk_errors = np.split(
            errors[:, 1], np.cumsum([len(chunk) for chunk in embeddings])
        )
        gradient_scales = sum(
            np.bincount(
                bags.features,
                _term_frequencies(bags) * bags.spread(error),
                len(model.vectors),
            )
            for bags, error in zip(chunks, chunk_errors)
        )
        active_rows = np.flatnonzero(gradient_scales)
        self._move_vectors(
            active_rows,
            np.outer(
                gradient_scales[active_rows].astype(np.float32),
                model.weights[:, 1] - model.weights[:, 0],
            ),
        )
        self._move(
            model.weights,
            self._weight_squares,
            np.vstack(embeddings).T @ errors,
            self._training.softmax_rate,
        )
        self._move(
            model.bias, self._bias_squares, errors.sum(axis=0), self._training.bias_rate
        )

    def _move_vectors(self, rows: np.ndarray, gradients: np.ndarray) -> None:
        self._vector_squares[rows] += np.square(gradients).mean(axis=1)
        learning_rates = self._training.vector_rate / (
            np.sqrt(self._vector_squares[rows, None]) + _EPSILON
        )
        updated = self._model.vectors[rows] - learning_rates * gradients
        shrink_factors = 1 - learning_rates * self._training.shrinkage / (
            np.linalg.norm(updated, axis=1, keepdims=True) + _EPSILON
        )
        self._model.vectors[rows] = updated * np.maximum(shrink_factors, 0)

    @staticmethod
    def _move(
        params: np.ndarray,
        accumulator: np.ndarray,
        gradient: np.ndarray,
        learning_rate: float,
    ) -> None:
        accumulator += np.square(gradient)
        params -= learning_rate * gradient / (np.sqrt(accumulator) + _EPSILON)
