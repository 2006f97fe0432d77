import random
import re

import pytest

from claimtally.llm import queries
from claimtally.llm.hashing import HASH_BASE, TokenizedTexts, mix64
from claimtally.llm.passages import SpanRule, remove_repeated_passages
from tests.llm.corpus import (
    ascii_lower,
    documents,
    make_random_words,
    make_edge_case_documents,
    make_random_text,
    sample_rows,
    split_words,
)
from tests.support import assert_same_rows, rows_of, sample_dir


def split_sentences(text: str) -> list[str]:
    """Split text into sentences, preserving each sentence's trailing whitespace."""
    sentences = [""]
    for word, whitespace in re.findall(r"([^\x20\x09-\x0D]+)([\x20\x09-\x0D]*)", text):
        sentences[-1] += word + whitespace
        if "\n" in whitespace or re.search(r"""[.!?]["')\]]?\Z""", word):
            sentences.append("")
    return [sentence for sentence in sentences if sentence]


def split_long_sentence(sentence: str, rule: SpanRule) -> list[str]:
    """Split a sentence into content-defined chunks if it exceeds ``rule.longest_sentence`` words."""
    words = re.findall(r"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*", sentence)
    if len(words) <= rule.longest_sentence:
        return [sentence]
    hashes = TokenizedTexts([ascii_lower(sentence).encode()]).hashes
    bigram_hashes = mix64(hashes[:-1] * HASH_BASE + hashes[1:]).tolist()
    boundaries = {
        min(range(start, start + 10), key=lambda pos: (bigram_hashes[pos], -pos))
        for start in range(len(bigram_hashes) - 9)
    }
    chunks = words[:1]
    for bigram_index, word in enumerate(words[1:]):
        chunks[-1] += word
        if bigram_index in boundaries:
            chunks.append("")
    return [chunk for chunk in chunks if chunk]


def reference_duplicate_passages(
    rows: list[tuple], rule: SpanRule, longest_run: int
) -> list[tuple]:
    """Remove duplicate passages by comparing all runs of up to ``longest_run`` sentences in document ID order."""
    first_seen, cleaned = {}, []
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        sentences = [
            chunk
            for sentence in split_sentences(text or "")
            for chunk in split_long_sentence(sentence, rule)
        ]
        normalized = [
            " ".join(split_words(ascii_lower(sentence))) for sentence in sentences
        ]
        seen_in_doc, duplicate_indices = set(), set()
        for start in range(len(normalized)):
            word_count = 0
            for end in range(start + 1, min(start + longest_run, len(normalized)) + 1):
                word_count += normalized[end - 1].count(" ") + 1
                if word_count >= rule.enough_words or (
                    word_count >= rule.min_words and end - start >= rule.sentences
                ):
                    run = tuple(normalized[start:end])
                    if (
                        first_seen.setdefault(run, doc_id) != doc_id
                        or run in seen_in_doc
                    ):
                        duplicate_indices.update(range(start, end))
                    seen_in_doc.add(run)
        leading_whitespace = (text or "")[: len(text or "") - sum(map(len, sentences))]
        retained_text = "".join(
            sentence
            for index, sentence in enumerate(sentences)
            if index not in duplicate_indices
        )
        cleaned.append(
            (doc_id, None if text is None else leading_whitespace + retained_text)
        )
    return cleaned


@pytest.mark.parametrize(
    "rule",
    [SpanRule(3, 6, 12), SpanRule(2, 1, 1000), SpanRule(3, 6, 12, 7), SpanRule()],
)
def test_passage_removal_matches_brute_force(spark, as_if_large, rule):
    rng = random.Random(3)
    pool = [
        " ".join(make_random_words(rng, count)) + rng.choice([".", "!", '?"'])
        for count in (1, 1, 2, 3, 5, 8, 14, 45)
    ]
    texts = [
        "".join(
            rng.choice("  \n") + sentence for sentence in rng.choices(pool, k=n % 12)
        )
        for n in range(150)
    ]
    rows = [
        (rng.choice([index, index, index, 7, None]), text)
        for index, text in enumerate(texts)
    ]
    rows += make_edge_case_documents()
    cleaned_df = remove_repeated_passages(documents(spark, rows), rule)
    assert_same_rows(
        rows_of(cleaned_df.select("doc_id", "text")),
        reference_duplicate_passages(rows, rule, longest_run=12),
    )


def test_frequent_passage_is_kept_only_in_first_document(spark, as_if_large):
    rng = random.Random(4)
    passage = make_random_text(rng, 60)
    footer = "Share this. Log in. Contact us."
    contexts = [
        (make_random_text(rng, 20), make_random_text(rng, 20)) for _ in range(400)
    ]
    rows = [
        (index, f"{before} {passage}\n{after}\n{footer}")
        for index, (before, after) in enumerate(contexts)
    ]
    expected = [
        (index, f"{a} {b}\n{footer}", len(passage.encode()) + 1)
        for index, (a, b) in enumerate(contexts)
    ]
    cleaned_df = remove_repeated_passages(documents(spark, rows)).select(
        "doc_id", "text", "removed_bytes"
    )
    assert_same_rows(rows_of(cleaned_df), [(*rows[0], 0), *expected[1:]])


def test_detects_duplicate_passages_without_punctuation(spark):
    rng = random.Random(5)
    passages = [make_random_words(rng, 120) for _ in range(20)]
    rows = [
        (
            index,
            " ".join(
                make_random_words(rng, 30 + index)
                + passage
                + make_random_words(rng, 40)
            ),
        )
        for index, passage in enumerate(passages * 2)
    ]
    cleaned = dict(
        remove_repeated_passages(documents(spark, rows))
        .select("doc_id", "text")
        .collect()
    )
    assert all(cleaned[index] == text for index, text in rows[:20])
    for index, text in rows[20:]:
        before = text.split()
        after = cleaned[index].split()
        assert len(before) - len(after) > 70
        assert (
            after[: 30 + index] == before[: 30 + index] and after[-40:] == before[-40:]
        )


@pytest.mark.parametrize("length", [51, 55, 60])
def test_detects_all_duplicate_passages_over_fifty_words_without_punctuation(
    spark, length
):
    rng = random.Random(length)
    passages = [make_random_words(rng, length) for _ in range(300)]
    contexts = [
        (
            make_random_words(rng, rng.randrange(40)),
            make_random_words(rng, rng.randrange(40)),
        )
        for _ in range(600)
    ]
    rows = [
        (index, " ".join(before + passages[index % 300] + after))
        for index, (before, after) in enumerate(contexts)
    ]
    cleaned = dict(
        remove_repeated_passages(documents(spark, rows))
        .select("doc_id", "text")
        .collect()
    )
    assert all(cleaned[index] == text for index, text in rows[:300])
    for index, passage in enumerate(passages, 300):
        before, after = contexts[index]
        allowed_remainders = [
            passage[:head] + passage[length - tail :]
            for head in range(12)
            for tail in range(10)
        ]
        assert cleaned[index].split() in [
            before + remainder + after for remainder in allowed_remainders
        ]


@pytest.mark.parametrize("period", [1, 2, 3])
def test_detects_all_duplicate_passages_in_periodic_text(spark, period):
    rng = random.Random(period)
    runs = [make_random_words(rng, period) * 85 for _ in range(50)]
    texts = [run[:length] for length in (51, 85) for run in runs]
    rows = [
        (index, " ".join(make_random_words(rng, index % 7) + text))
        for index, text in enumerate(texts)
    ]
    cleaned = dict(
        remove_repeated_passages(documents(spark, rows))
        .select("doc_id", "text")
        .collect()
    )
    assert all(
        len(text.split()) - len(cleaned[index].split()) >= 85 - 20
        for index, text in rows[50:]
    )
    assert all(
        set(cleaned[index].split()) == set(text.split()) for index, text in rows[:50]
    )


def test_sample_documents(spark):
    rows = [(row["doc_id"], row["text"]) for row in sample_rows("documents", "sf0.001")]
    cleaned_df = queries.deduplicated_passages(spark, sample_dir("sf0.001"))
    assert_same_rows(
        rows_of(cleaned_df.select("doc_id", "text")),
        reference_duplicate_passages(rows, SpanRule(), longest_run=40),
    )
