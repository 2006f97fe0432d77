import random
import re

import pytest

from claimtally.llm import licenses, queries
from claimtally.llm.license_notices import STANDARD_NOTICES, Notice
from claimtally.llm.licenses import scan_licenses
from tests.llm.corpus import (
    ascii_lower,
    documents,
    make_edge_case_documents,
    sample_rows,
    write_corpus,
)
from tests.support import assert_same_rows, rows_of, sample_dir

LICENSE_PHRASES = {
    "mit": "under the mit license",
    "apache-2": "apache license version 2",
    "cc-by-nc": "cc by nc",
}
BASE_COLUMNS = ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels"]


def reference_license_scan(doc_id: int | None, text: str | None) -> tuple:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
    matches = [
        (pos, label)
        for label, phrase in LICENSE_PHRASES.items()
        for pos in range(len(words))
        if words[pos : pos + len(phrase.split())] == phrase.split()
    ]
    starts = [pos for pos, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        doc_id,
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def run_license_scan(spark, *texts: str) -> list:
    return (
        scan_licenses(documents(spark, list(enumerate(texts))))
        .orderBy("doc_id")
        .collect()
    )


def test_exact_phrase_positions_match_brute_force(spark, as_if_large, tmp_path):
    rng = random.Random(5)
    fragments = [
        "under the",
        "MIT",
        "License",
        "the mit license",
        "Apache License,",
        "version 2.0",
        "CC BY-NC",
    ]
    fragments += ["cc", "é", "MİT"]
    rows = [
        (index, rng.choice(" \n_").join(rng.choices(fragments, k=index % 25)))
        for index in range(200)
    ]
    rows += [
        *make_edge_case_documents(),
        *rows[20:24],
        (None, "cc by nc"),
        (20, "CC BY NC " * 3000),
    ]
    data_dir = write_corpus(
        tmp_path, documents=[{"doc_id": doc_id, "text": text} for doc_id, text in rows]
    )
    result_df = queries.license_labels(spark, data_dir)
    assert_same_rows(
        rows_of(result_df.select(*BASE_COLUMNS)),
        [reference_license_scan(*row) for row in rows],
    )
    for row in result_df.collect():
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert 0 <= row.score <= 1 and (row.score > 0) == bool(row.labels)


@pytest.mark.parametrize("broadcast", [True, False])
def test_every_standard_notice_matches_exactly(
    spark, as_if_large, monkeypatch, broadcast
):
    if not broadcast:
        monkeypatch.setattr(licenses, "_BROADCAST_NOTICE_CHARS", 0)
    for index, row in enumerate(
        run_license_scan(
            spark, *(f"Two words. {notice.text} More." for notice in STANDARD_NOTICES)
        )
    ):
        assert [
            (m.first_word, m.exact, m.score) for m in row.matches if m.notice == index
        ] == [(2, True, 1.0)]
        assert row.labels == [STANDARD_NOTICES[index].label]


def test_notice_with_inserted_and_deleted_words_matches_as_one_span(spark):
    (row,) = run_license_scan(
        spark,
        "Intro. Permission is hereby granted, entirely free of charge, to any person obtaining a copy of this software "
        'and associated files (the "Software"), to deal in the Software without restriction. Outro.',
    )
    (match,) = row.matches
    assert (match.label, match.exact, match.first_word, match.last_word) == (
        "mit",
        False,
        1,
        29,
    )
    assert match.score == pytest.approx(28 / 29)


def test_scattered_fragments_and_related_licenses_do_not_match(spark):
    filler = " la" * 30
    scattered, other_version = run_license_scan(
        spark,
        f"Redistribution and use in source and binary forms{filler} with or without modification, are permitted"
        f"{filler} provided that the following conditions are met",
        "GNU General Public License as published by the Free Software Foundation, either version 1",
    )
    assert scattered.labels == other_version.labels == []


def test_rejects_notice_shorter_than_window(spark):
    with pytest.raises(ValueError, match="needs 3 words"):
        scan_licenses(
            documents(spark, [(1, "some more words")]), [Notice("short", "two words")]
        )


def test_sample_documents(spark):
    rows = sample_rows("documents")
    result_df = queries.license_labels(spark, sample_dir("sf0.01"))
    assert_same_rows(
        rows_of(result_df.select(*BASE_COLUMNS)),
        [reference_license_scan(row["doc_id"], row["text"]) for row in rows],
    )
    gpl3_ids = {
        row["doc_id"]
        for row in rows
        if "GNU General Public License, version 3" in row["text"]
    }
    assert gpl3_ids and gpl3_ids <= {
        row.doc_id for row in result_df.filter("labels LIKE '%gpl-3%'").collect()
    }
