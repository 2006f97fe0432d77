import random
from collections import Counter

from claimtally.llm import queries
from claimtally.llm.quality import QualityRules, drop_low_quality, judge_quality
from tests.llm.corpus import (
    assert_matches_sql,
    documents,
    make_random_words,
    make_edge_case_documents,
    make_random_text,
    sample_rows,
    split_words,
)
from tests.support import assert_same_rows, rows_of, sample_dir

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
COVERAGE_COLUMNS = [
    "line_coverage",
    "coverage_3",
    "coverage_5",
    "coverage_7",
    "coverage_10",
]


def reference_quality_metrics(text: str | None) -> tuple:
    words = split_words(text)
    word_chars = sum(map(len, words))

    def find_repeated_ngram_positions(length: int) -> set[int]:
        ngrams = [
            tuple(words[pos : pos + length]) for pos in range(len(words) - length + 1)
        ]
        counts = Counter(ngrams)
        return {
            pos + offset
            for pos, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(length)
        }

    line_counts = Counter(
        line for line in (text or "").split("\n") if split_words(line)
    )
    dup_line_chars = sum(
        (count - 1) * sum(map(len, split_words(line)))
        for line, count in line_counts.items()
    )
    n_repeat_words = len(find_repeated_ngram_positions(3))
    return (
        len(words),
        word_chars,
        sum(char in "#*$%&|<>" for char in text or ""),
        line_counts.total() - len(line_counts),
        n_repeat_words,
        len(words) < 50 or 100 * n_repeat_words > 50 * len(words),
        dup_line_chars / max(word_chars, 1),
        *(
            sum(len(words[pos]) for pos in find_repeated_ngram_positions(length))
            / max(word_chars, 1)
            for length in (3, 5, 7, 10)
        ),
    )


def test_metrics_match_brute_force(spark):
    rng = random.Random(1)
    fragments = [
        "a",
        "b",
        "é",
        "A",
        "#",
        "abcdefgh",
        "abcdefghi",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\t",
    ]
    rows = [
        (
            index,
            "".join(rng.choices(fragments, k=rng.randrange(400))) * rng.choice([1, 2]),
        )
        for index in range(200)
    ]
    rows += make_edge_case_documents()
    result_df = judge_quality(documents(spark, rows)).select(
        "doc_id", *METRIC_COLUMNS, *COVERAGE_COLUMNS
    )
    assert_same_rows(
        rows_of(result_df),
        [(doc_id, *reference_quality_metrics(text)) for doc_id, text in rows],
    )


def test_each_rule_rejects_text_that_violates_it(spark):
    rng = random.Random(2)
    passage = make_random_text(rng, 45)
    cases = [
        (make_random_text(rng, 50), []),
        (make_random_text(rng, 49), ["n_words"]),
        (" | ".join(make_random_words(rng, 60)), ["n_symbols"]),
        (
            "\nclick-this-link here\n".join(
                make_random_text(rng, 6) for _ in range(12)
            ),
            ["line_coverage"],
        ),
        (
            f"{passage} {make_random_text(rng, 102)} {passage}",
            ["coverage_5", "coverage_7", "coverage_10"],
        ),
    ]
    result_df = judge_quality(
        documents(spark, [(index, text) for index, (text, _) in enumerate(cases)])
    )
    assert rows_of(result_df.orderBy("doc_id").select("failed_rules", "kept")) == [
        (failed_rules, not failed_rules) for _, failed_rules in cases
    ]


def test_text_exactly_at_threshold_passes(spark):
    rules = QualityRules(min_words=1, max_ngram_coverage={})
    rows = [(1, "a b c d e f a b c g h i"), (2, "a b c d e f a b c g h")]
    assert rows_of(drop_low_quality(documents(spark, rows), rules)) == rows[:1]


def test_sample_metrics_match_sql_and_high_quality_documents_are_kept(spark):
    result_df = queries.quality_verdicts(spark, sample_dir("sf0.01"))
    assert_matches_sql(result_df, sample_dir("sf0.01"), "quality_verdicts")
    high_quality_ids = {
        row["doc_id"] for row in sample_rows("labels") if row["quality"] == 1
    }
    kept_flags = [
        row.kept
        for row in result_df.filter("NOT base_failed").collect()
        if row.doc_id in high_quality_ids
    ]
    assert sum(kept_flags) >= 0.99 * len(kept_flags)
