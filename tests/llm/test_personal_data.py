"""Tests for PII detection and masking. All addresses, numbers and keys are synthetic."""

import hashlib
import random
import re

from claimtally.llm import queries
from claimtally.llm.personal_data import (
    BootstrapSettings,
    find_personal_data,
    mask_personal_data,
)
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    sample_rows,
    write_corpus,
)
from tests.support import assert_same_rows, rows_of, sample_dir


def extract_digits(value: str) -> list[int]:
    return [int(char) for char in value if char.isdigit()]


def passes_luhn(value: str) -> bool:
    return (
        sum(
            sum(divmod(digit * (1 + pos % 2), 10))
            for pos, digit in enumerate(extract_digits(value)[::-1])
        )
        % 10
        == 0
    )


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 14 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_pii_scan(doc_id: int | None, text: str | None) -> tuple:
    text_to_scan = text if text and re.search("[0-9@]", text) else ""
    spans = sorted(
        (match.start(), rank, kind, match.end())
        for rank, (kind, (pattern, is_valid)) in enumerate(PII_RULES.items())
        for match in re.finditer(pattern, text_to_scan)
        if is_valid(match[0])
    )
    serialized_spans = ",".join(
        f"{kind}:{start}:{end}" for start, _, kind, end in spans
    )
    counts = (sum(span[2] == kind for span in spans) for kind in PII_RULES)
    return doc_id, *counts, hashlib.sha256(serialized_spans.encode()).hexdigest()


def detect_identifiers(
    spark, texts: list[str], bootstrap: BootstrapSettings = BootstrapSettings()
) -> set[str]:
    rows = find_personal_data(
        documents(spark, list(enumerate(texts))), bootstrap
    ).collect()
    return {
        row.text[span.start : span.end]
        for row in rows
        for span in row.spans
        if span.kind == "identifier"
    }


def test_seed_spans_match_brute_force(spark, as_if_large, tmp_path):
    rng = random.Random(6)
    fragments = [
        *"@.+-_( )\né\U0001f600",
        *[
            "ab",
            "0",
            "255",
            "256",
            "007",
            "1.2.3.4",
            "x@y.z",
            " and ",
            "4111 1111 1111 1111",
            "4111111111111112",
        ],
        *["+1 (555) 010-0199", "+30569309025904", "30569309025904@example.com"],
    ]
    rows = [
        (index, "".join(rng.choices(fragments, k=index % 40))) for index in range(600)
    ]
    rows += [
        *make_edge_case_documents(),
        *rows[30:35],
        (None, "a@b.c_d@e.f"),
        (30, "1.2.3.4.5.6.7.8 0000255.0.0.0"),
    ]
    data_dir = write_corpus(
        tmp_path, documents=[{"doc_id": doc_id, "text": text} for doc_id, text in rows]
    )
    result_df = queries.personal_data_spans(spark, data_dir)
    assert_same_rows(
        rows_of(result_df.drop("spans")), [reference_pii_scan(*row) for row in rows]
    )
    for row in result_df.collect():
        seed_spans = ",".join(
            span for span in row.spans.split(",") if not span.startswith("identifier")
        )
        assert hashlib.sha256(seed_spans.encode()).hexdigest() == row.base_sha256


def test_masking_handles_long_character_runs_and_many_spans(spark):
    texts = [
        "7" * 300_000,
        "1 " * 150_000,
        "a" * 300_000 + " @",
        "a@" + "b." * 100_000 + "c",
        "é 10.0.0.1, " * 20_000,
    ]
    masked_df = mask_personal_data(documents(spark, list(enumerate(texts)))).orderBy(
        "doc_id"
    )
    assert [row.text for row in masked_df.collect()] == [
        *texts[:3],
        "[EMAIL]",
        "é [IP], " * 20_000,
    ]


def test_bootstrapping_iteratively_learns_identifiers_and_patterns_from_seeds(
    spark, as_if_large
):
    local_numbers = [f"555-01{index:02}" for index in range(30)]
    texts = [
        *(f"Please ring me on +1 555 010 {index:04} today" for index in range(200)),
        *(f"Do ring me on {number} tonight" for number in local_numbers),
        *(f"Pager: {number}" for number in local_numbers),
        "Pager: PG-77-XQ-1",
        *(f"We shipped order ZX-{index:05} early" for index in range(40)),
        "We shipped order +1 555 010 0001 early",
    ]
    assert detect_identifiers(spark, texts, BootstrapSettings(iterations=1)) == set(
        local_numbers
    )
    assert detect_identifiers(spark, texts) == {*local_numbers, "PG-77-XQ-1"}


def test_duplicate_seeds_do_not_increase_pattern_support(spark):
    assert (
        detect_identifiers(
            spark, ["write to ann@example.com"] * 300 + ["write to Room-101-B"]
        )
        == set()
    )


def test_masking_covers_overlapping_spans_and_preserves_other_text(spark):
    cases = [
        ("é\U0001f600 ann@example.com, 10.0.0.1!", "é\U0001f600 [EMAIL], [IP]!"),
        ("4111111111111111@example.com", "[EMAIL]"),
        ("4111 1111 1111 1111@example.com é", "[CARD][EMAIL] é"),
        ("call +30569309025904.", "call [PHONE]."),
        ("256.1.1.1 and 4111111111111112", "256.1.1.1 and 4111111111111112"),
    ]
    rows = [(index, text) for index, (text, _) in enumerate(cases)]
    masked_df = mask_personal_data(
        documents(spark, [*rows, *rows, *make_edge_case_documents()])
    )
    expected = [(index, text) for index, (_, text) in enumerate(cases)]
    assert_same_rows(
        rows_of(masked_df), [*expected, *expected, *make_edge_case_documents()]
    )


def test_invalid_utf8_does_not_shift_mask_offsets(spark):
    # The text deliberately starts with invalid UTF-8 bytes.
    docs = spark.sql(
        "SELECT 1L AS doc_id, cast(X'FFE280FF' AS string) || ' ann@example.com!' AS text"
    )
    assert mask_personal_data(docs).first().text.lstrip("\ufffd") == " [EMAIL]!"


def test_sample_documents(spark):
    result_df = queries.personal_data_spans(spark, sample_dir("sf0.01")).drop("spans")
    assert_same_rows(
        rows_of(result_df),
        [
            reference_pii_scan(row["doc_id"], row["text"])
            for row in sample_rows("documents")
        ],
    )
