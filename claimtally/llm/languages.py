"""Nearest-centroid language identification on character n-gram TF-IDF vectors, with several centroids per language."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, length, lit, struct, when

from claimtally.llm.batches import (
    add_library_to_worker_path,
    flatten_lists,
    map_texts,
    struct_array,
    text_bytes,
    iter_text_slices,
)
from claimtally.llm.char_ngrams import SparseCounts, CharNgrams
from claimtally.llm.columns import text_or_empty, with_struct_fields
from claimtally.llm.fitting import sample_per_label

UNDETERMINED = "und"

_NGRAMS = CharNgrams(lengths=(1, 2, 3, 4), bits=16, categories="LM")
_FEATURES = 1 << _NGRAMS.bits
_CLUSTER_ITERATIONS = 5


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model with one ``centroids`` column and one cosine similarity threshold per entry of ``languages``."""

    idf: np.ndarray
    languages: list[str]
    centroids: np.ndarray
    least_cosines: np.ndarray


def fit_languages(
    training_df: DataFrame,
    *,
    centroids_per_language: int = 4,
    rejected_share: float = 0.01,
    sample_rows: int = 2000,
    sample_bytes: int = 16 * 1024 * 1024,
) -> LanguageModel:
    """Fit a model on the rows with a non-null ``lang`` and at least one letter in ``text``.

    Document frequencies are computed over all of these rows. Each language is clustered in a single task, using
    a sample capped at ``sample_rows`` distinct texts and ``sample_bytes``. Its rejection threshold is the
    ``rejected_share`` quantile of the sample's cosine similarities.
    """
    add_library_to_worker_path(training_df.sparkSession)
    examples = training_df.filter(isnotnull("lang") & _has_letter()).select(
        col("lang").cast("string").alias("label"), text_bytes().alias("text")
    )
    idf = _inverse_document_frequencies(examples.select("text"))

    def fit_centroids(sample: pa.Table) -> pa.Table:
        texts = sample["text"].combine_chunks().sort()
        centroids, similarities = _spherical_k_means(texts, idf, centroids_per_language)
        return pa.table(
            {
                "language": [sample["label"][0].as_py()] * len(centroids),
                "centroid": list(centroids),
                "least_cosine": [
                    float(np.quantile(similarities, rejected_share, method="lower"))
                ]
                * len(centroids),
            }
        )

    centroid_table = (
        sample_per_label(examples, sample_rows, sample_bytes, length("text"))
        .groupBy("label")
        .applyInArrow(
            fit_centroids, "language string, centroid array<float>, least_cosine double"
        )
        .toArrow()
        .sort_by("language")
    )
    centroids = (
        flatten_lists(centroid_table["centroid"]).reshape(-1, _FEATURES).T.copy()
    )
    return LanguageModel(
        idf,
        centroid_table["language"].to_pylist(),
        centroids,
        centroid_table["least_cosine"].to_numpy(),
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` (the nearest centroid's language), ``score`` (the cosine similarity) and ``rejected``.

    A text is rejected if its score is below the language's threshold, as expected for an unknown language.
    Ties are broken by language in code point order. Null texts, texts without letters, and all texts scored
    with an empty model are labelled ``und``, given a score of 0 and rejected.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def classify(texts: list[bytes]) -> pa.StructArray:
        model: LanguageModel = broadcast_model.value
        ngram_counts = _NGRAMS.bags(texts)
        similarities = ngram_counts.times(
            _unit_tf_idf(ngram_counts, model.idf), model.centroids
        )
        nearest_indices = similarities.argmax(axis=1)
        scores = similarities.max(axis=1).astype(np.float64)
        return struct_array(
            lang_pred=pa.array(model.languages).take(nearest_indices),
            score=scores.clip(0, 1),
            rejected=scores < model.least_cosines[nearest_indices],
        )

    result = struct(
        lit(UNDETERMINED).alias("lang_pred"),
        lit(0.0).alias("score"),
        lit(True).alias("rejected"),
    )
    if model.languages:
        prediction = map_texts(
            docs.sparkSession,
            classify,
            "lang_pred string, score double, rejected boolean",
        )
        result = when(_has_letter(), prediction).otherwise(result)
    return with_struct_fields(docs, result)


def _has_letter() -> Column:
    return text_or_empty().rlike(r"\p{L}")


def _inverse_document_frequencies(texts: DataFrame) -> np.ndarray:
    """Compute smoothed IDF weights from per-partition count vectors, whose last entry is the document count."""

    def count_document_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_FEATURES + 1, np.int64)
        for text_slice in (
            text_slice
            for batch in batches
            for text_slice in iter_text_slices(batch.column(0))
        ):
            counts[:-1] += np.bincount(
                _NGRAMS.bags(text_slice).features, minlength=_FEATURES
            )
            counts[-1] += len(text_slice)
        yield pa.record_batch(
            {"feature": np.flatnonzero(counts), "texts": counts[counts > 0]}
        )

    totals = (
        texts.mapInArrow(count_document_frequencies, "feature long, texts long")
        .groupBy("feature")
        .sum("texts")
        .toArrow()
    )
    counts = np.zeros(_FEATURES + 1)
    counts[totals[0].to_numpy()] = totals[1].to_numpy()
    return (1 + np.log((1 + counts[-1]) / (1 + counts[:-1]))).astype(np.float32)


def _unit_tf_idf(ngram_counts: SparseCounts, idf: np.ndarray) -> np.ndarray:
    weights = (1 + np.log(ngram_counts.counts)) * idf.take(ngram_counts.features)
    return weights / ngram_counts.spread(
        np.sqrt(ngram_counts.totals(np.square(weights))).astype(np.float32)
    )


def _spherical_k_means(
    texts: pa.Array, idf: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``k`` unit-norm centroids as rows, and each text's highest leave-one-out cosine similarity."""
    batches = [
        (counts, _unit_tf_idf(counts, idf))
        for counts in map(_NGRAMS.bags, iter_text_slices(texts))
    ]
    rng = np.random.default_rng(0)
    similarities = [rng.random((len(counts.bounds) - 1, k)) for counts, _ in batches]
    for _ in range(_CLUSTER_ITERATIONS):
        _, labels = np.unique(
            np.vstack(similarities).argmax(axis=1), return_inverse=True
        )
        sums = np.zeros((labels.max() + 1, _FEATURES))
        for (counts, weights), batch_labels in zip(
            batches, np.split(labels, np.cumsum([len(batch) for batch in similarities]))
        ):
            sums += np.bincount(
                counts.spread(batch_labels * _FEATURES) + counts.features,
                weights,
                sums.size,
            ).reshape(sums.shape)
        norms = np.maximum(np.linalg.norm(sums, axis=1), 1)
        centroids = np.ascontiguousarray(sums.T / norms, np.float32)
        similarities = [counts.times(weights, centroids) for counts, weights in batches]

    # Leave-one-out correction: a training text contributes to its own centroid, so it scores higher than unseen text.
    loo_similarities = np.vstack(similarities)
    assigned_index = (np.arange(len(labels)), labels)
    assigned_norms = norms[labels]
    dot_products = loo_similarities[assigned_index] * assigned_norms
    loo_similarities[assigned_index] = (dot_products - 1) / np.sqrt(
        np.maximum(assigned_norms**2 - 2 * dot_products + 1, 1)
    )
    return centroids.T, loo_similarities.max(axis=1)
