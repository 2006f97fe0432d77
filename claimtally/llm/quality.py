"""Quality filters based on repetition coverage: the fraction of a text in repeated n-grams and duplicate lines.

The metrics follow the repetition filters of Rae et al. (2021). Texts are scored independently, with no shuffle.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, col, size, struct, when

from claimtally.llm.batches import map_texts, struct_array
from claimtally.llm.columns import with_struct_fields
from claimtally.llm.hashing import (
    LINE_FEED,
    TokenizedTexts,
    flag_duplicates,
    rolling_hashes,
)

_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_REPEAT_WINDOW = 3
_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a text must meet to be kept. All thresholds are inclusive.

    ``max_ngram_coverage`` maps an n-gram length in words to the maximum fraction of word characters allowed in
    repeated n-grams of that length. Short n-grams repeat by chance, so their thresholds are higher.
    """

    min_words: int = 50
    max_repeat_word_percent: int = 50
    max_ngram_coverage: Mapping[int, float] = field(
        default_factory=lambda: {3: 0.50, 5: 0.45, 7: 0.42, 10: 0.40}
    )
    max_line_coverage: float = 0.20
    max_symbols_per_word: float = 0.25


def judge_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Add quality metrics and rule results for each text. Words are delimited by ASCII whitespace.

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (any of ``#*$%&|<>``).
    - ``n_dup_lines``: non-blank duplicates of an earlier line; ``line_coverage``: their fraction of ``word_chars``.
    - ``n_repeat_words``: words in a repeated trigram, including its first occurrence.
    - ``coverage_<n>``: the fraction of ``word_chars`` in repeated n-grams. Overlaps count once.
    - ``base_failed``: whether the text has too few words or too many repeated words.
    - ``failed_rules``: the metrics that violate their thresholds; ``kept``: whether all rules passed.

    A null or blank text scores zero on every metric and fails the minimum word count.
    """
    lengths = sorted({_REPEAT_WINDOW, *rules.max_ngram_coverage})
    coverage_cols = ["line_coverage", *(f"coverage_{length}" for length in lengths)]
    schema = ", ".join(
        [
            *(f"{name} long" for name in _COUNT_COLUMNS),
            *(f"{name} double" for name in coverage_cols),
        ]
    )
    metrics_df = with_struct_fields(
        docs,
        map_texts(
            docs.sparkSession, partial(_compute_text_metrics, lengths=lengths), schema
        ),
    )

    n_words = col("n_words")
    violations = {
        "n_words": n_words < rules.min_words,
        "n_repeat_words": 100 * col("n_repeat_words")
        > rules.max_repeat_word_percent * n_words,
        "n_symbols": col("n_symbols") > rules.max_symbols_per_word * n_words,
        "line_coverage": col("line_coverage") > rules.max_line_coverage,
        **{
            f"coverage_{n}": col(f"coverage_{n}") > limit
            for n, limit in rules.max_ngram_coverage.items()
        },
    }
    failed_rules = array_compact(
        array(*(when(is_violated, name) for name, is_violated in violations.items()))
    )
    base_failed = violations["n_words"] | violations["n_repeat_words"]
    return metrics_df.withColumns(
        {
            "base_failed": base_failed,
            "failed_rules": failed_rules,
            "kept": size(failed_rules) == 0,
        }
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass :func:`judge_quality`, with their columns unchanged."""
    quality_df = judge_quality(docs.select("text", struct("*").alias("row")), rules)
    return quality_df.filter("kept").select("row.*")


def _compute_text_metrics(texts: list[bytes], lengths: Sequence[int]) -> pa.StructArray:
    words = TokenizedTexts(texts)
    continuation_offsets = np.flatnonzero(words.data & 0xC0 == 0x80)
    continuation_word_ids = (
        np.searchsorted(words.starts, continuation_offsets, "right") - 1
    )
    word_lengths = (
        words.ends
        - words.starts
        - np.bincount(continuation_word_ids, minlength=len(words.starts))
    )
    word_chars = words.per_text(words.owners, word_lengths)

    def compute_coverage(mask: np.ndarray) -> np.ndarray:
        return words.per_text(words.owners[mask], word_lengths[mask]) / np.maximum(
            word_chars, 1
        )

    symbol_offsets = np.flatnonzero(_IS_SYMBOL[words.data])
    duplicate_line_text_ids, in_duplicate_line = _find_duplicate_lines(words)
    ngram_masks = _flag_words_in_repeated_ngrams(words, lengths)
    return struct_array(
        n_words=words.counts,
        word_chars=word_chars,
        n_symbols=np.diff(np.searchsorted(symbol_offsets, words.text_starts)),
        n_dup_lines=words.per_text(duplicate_line_text_ids),
        n_repeat_words=words.per_text(words.owners[ngram_masks[_REPEAT_WINDOW]]),
        line_coverage=compute_coverage(in_duplicate_line),
        **{
            f"coverage_{length}": compute_coverage(mask)
            for length, mask in ngram_masks.items()
        },
    )


def _find_duplicate_lines(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index of each line that duplicates an earlier one, and a mask of the words in those lines."""
    line_ends = np.flatnonzero(words.data == LINE_FEED)
    line_starts = np.append(0, line_ends + 1)[:-1]
    first_words = np.searchsorted(words.starts, line_starts)
    word_counts = np.diff(first_words, append=len(words.starts))
    has_words = word_counts > 0
    text_ids = words.owners[first_words[has_words]]
    is_duplicate, _ = flag_duplicates(
        words.hash_ranges(line_starts[has_words], line_ends[has_words]), text_ids
    )
    return text_ids[is_duplicate], np.repeat(is_duplicate, word_counts[has_words])


def _flag_words_in_repeated_ngrams(
    words: TokenizedTexts, lengths: Sequence[int]
) -> dict[int, np.ndarray]:
    remaining = words.remaining()
    starts = np.arange(len(remaining))
    masks = {}
    for length, hashes in rolling_hashes(words.hashes, lengths):
        # An n-gram can only repeat if its prefix repeats.
        starts = starts[remaining[starts] >= length]
        starts = starts[
            np.logical_or(*flag_duplicates(hashes[starts], words.owners[starts]))
        ]
        masks[length] = np.zeros(len(remaining), bool)
        for offset in range(length):
            masks[length][starts + offset] = True
    return masks
