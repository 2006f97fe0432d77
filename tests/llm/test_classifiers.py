"""Tests for the language and toxicity classifiers. The languages and insults defined here are synthetic."""

import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from claimtally.llm import char_ngrams, queries
from claimtally.llm.char_ngrams import CharNgrams
from claimtally.llm.fitting import MAX_LABELS, sample_per_label
from claimtally.llm.languages import fit_languages, identify_languages
from claimtally.llm.toxicity import TrainingSettings, fit_toxicity, score_toxicity
from tests.llm.corpus import (
    documents,
    make_random_words,
    make_edge_case_documents,
    make_random_text,
    sample_rows,
    write_corpus,
)
from tests.support import assert_same_rows, make_df, rows_of, sample_dir

INSULTS = ["zorkwhacker", "quaxjawed", "vyxwombat"]


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


@pytest.mark.parametrize("window", [1, 7, 1000])
def test_bags_count_ngrams_within_word_boundaries(monkeypatch, window):
    monkeypatch.setattr(char_ngrams, "_CHARS_AT_ONCE", window)
    texts = ["", "a", "Ab ab, ÉÉé!", "12 ...", "banana  bandana\n", "中文 x"]
    bags = CharNgrams((1, 2, 3, 5), 24, "L").bags([text.encode() for text in texts])
    for row, text in enumerate(texts):
        words = [f" {word} " for word in re.findall(r"[^\W\d]+", text.lower())]
        ngram_counts = Counter(
            w[i : i + n]
            for w in words
            for n in (1, 2, 3, 5)
            for i in range(len(w) - n + 1)
        )
        del ngram_counts[" "]
        assert sorted(bags.counts[bags.bounds[row] : bags.bounds[row + 1]]) == sorted(
            ngram_counts.values()
        )


def test_sampling_is_capped_per_label_and_deterministic(spark):
    df = spark.range(20_000).select(
        (col("id") % 5000).alias("value"), (col("id") < 7).cast("int").alias("label")
    )
    sample = rows_of(sample_per_label(df, 100, 10**9, lit(1)))
    assert Counter(label for _, label in set(sample)) == {0: 100, 1: 7}
    assert_same_rows(
        rows_of(sample_per_label(df.repartition(7), 100, 10**9, lit(1))), sample
    )
    assert sample_per_label(df, 100, 25, lit(10)).count() == 6
    with pytest.raises(ValueError, match=str(MAX_LABELS)):
        sample_per_label(df.select(col("value").alias("label")), 100, 100, lit(1))


def test_language_id_handles_multiple_scripts_unknown_language_and_no_letters(spark):
    rng = random.Random(9)
    scripts = [
        ("two", "abdegikl"),
        ("two", "абвгдежз"),
        ("one", "abmnopst"),
        (None, "uvwxyz"),
    ]
    examples = [
        (make_random_text(rng, 60, alphabet), lang)
        for lang, alphabet in scripts
        for _ in range(60)
    ] + [(None, "none")]
    model = fit_languages(make_df(spark, "text string, lang string", examples))
    assert set(model.languages) == {"one", "two"} and model.languages.count("two") > 1

    texts = [
        *(make_random_text(rng, 200, alphabet) for _, alphabet in scripts),
        None,
        "",
        "12 + 3.5 \U0001f600 \u0301",
    ]
    actual = (
        identify_languages(documents(spark, list(enumerate(texts))), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.lang_pred, row.rejected) for row in actual[:3]] == [
        ("two", False),
        ("two", False),
        ("one", False),
    ]
    assert actual[3].rejected and actual[3].lang_pred in model.languages
    assert [(row.lang_pred, row.score, row.rejected) for row in actual[4:]] == [
        ("und", 0, True)
    ] * 3


def test_language_id_handles_ties_and_empty_training_set(spark):
    docs = documents(spark, [(1, "same words")])
    tied_examples = make_df(
        spark, "text string, lang string", [("same words", "b"), ("same words", "a")]
    )
    assert (
        identify_languages(docs, fit_languages(tied_examples)).first().lang_pred == "a"
    )
    assert (
        identify_languages(docs, fit_languages(tied_examples.limit(0)))
        .first()
        .lang_pred
        == "und"
    )


def test_held_out_language_accuracy(spark):
    labels = {row["doc_id"]: row["lang"] for row in sample_rows("documents")}
    actual = queries.language_predictions(spark, sample_dir("sf0.01")).collect()
    assert len(actual) == len(labels) and all(
        row.held_out == is_held_out(row.doc_id) for row in actual
    )
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in actual if row.held_out])
        >= 0.97
    )
    assert np.mean([row.rejected for row in actual if row.held_out]) <= 0.08


def test_toxicity_model_generalizes_to_unseen_misspellings(spark):
    rng = random.Random(10)

    def make_text_with(*words: str) -> str:
        return " ".join(
            [*make_random_words(rng, 20), *words, *make_random_words(rng, 20)]
        )

    train_rows = [
        (index, make_text_with(*rng.choices(INSULTS, k=index % 2 * 2)))
        for index in range(600)
    ]
    labels = make_df(
        spark,
        "doc_id long, toxic int",
        [(n, n % 2) for n in range(600)] + [(0, None), (None, 1)],
    )
    model = fit_toxicity(
        documents(spark, train_rows), labels, TrainingSettings(steps=100)
    )
    misspelled_texts = [
        make_text_with("z0rkwhacker", "Quaxxjawed"),
        make_text_with("vyxwombats", "ZORKWHAKER"),
    ]
    test_rows = [
        *enumerate([*misspelled_texts, make_text_with(), make_text_with()]),
        *make_edge_case_documents(),
    ]
    scored = score_toxicity(documents(spark, test_rows), model).collect()
    assert len(scored) == len(test_rows) and {
        row.doc_id for row in scored if row.predicted
    } == {0, 1}
    assert all(row.score == 0 for row in scored if not (row.text or "").strip())


@pytest.mark.parametrize(
    ("given", "score"), [([], 0.0), ([(1, 0)], 0.0), ([(1, 0), (1, 1)], 1.0)]
)
def test_toxicity_score_is_constant_with_fewer_than_two_classes(spark, given, score):
    docs = documents(spark, [(1, "some words"), (2, "other words")])
    model = fit_toxicity(docs, make_df(spark, "doc_id long, toxic int", given))
    assert rows_of(score_toxicity(docs, model).select("score")) == [(score,)] * 2


@pytest.mark.parametrize(
    "bounds", [{}, {"sample_rows": 200}, {"sample_rows": 600, "sample_bytes": 200 * 22}]
)
def test_sample_limits_do_not_bias_toxicity_scores(spark, bounds):
    """The texts differ only in punctuation, which the model ignores, so each score must match the toxic base rate."""
    docs = documents(
        spark,
        [
            (n, f"same words {n:011b}".translate(str.maketrans("01", ".,")))
            for n in range(2000)
        ],
    )
    labels = make_df(
        spark, "doc_id long, toxic int", [(n, int(n % 10 == 0)) for n in range(2000)]
    )
    scored = score_toxicity(
        docs, fit_toxicity(docs, labels, TrainingSettings(**bounds))
    ).first()
    assert (scored.score, scored.predicted) == (pytest.approx(0.1, abs=0.03), 0)


def test_held_out_toxicity_precision_and_recall(spark):
    labels = {row["doc_id"]: row["toxic"] for row in sample_rows("labels", "sf0.1")}
    actual = queries.toxicity_scores(spark, sample_dir("sf0.1")).collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in actual
    )
    confusion_matrix = Counter(
        (row.predicted, labels[row.doc_id])
        for row in actual
        if row.held_out and row.doc_id in labels
    )
    assert confusion_matrix[1, 1] >= 0.85 * (
        confusion_matrix[1, 1] + confusion_matrix[0, 1]
    )
    assert confusion_matrix[1, 1] >= 0.85 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )


@pytest.mark.parametrize(
    "query", [queries.language_predictions, queries.toxicity_scores]
)
def test_no_leakage_from_held_out_labels_or_sources(spark, tmp_path, query):
    docs = [
        {
            **row,
            "source": "other",
            "lang": "xx" if is_held_out(row["doc_id"]) else row["lang"],
        }
        for row in reversed(sample_rows("documents", "sf0.001"))
    ]
    labels = [
        {**row, "toxic": row["toxic"] ^ is_held_out(row["doc_id"])}
        for row in sample_rows("labels", "sf0.001")
    ]
    actual = query(spark, write_corpus(tmp_path, documents=docs, labels=labels))
    assert_same_rows(rows_of(actual), rows_of(query(spark, sample_dir("sf0.001"))))
