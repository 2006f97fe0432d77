"""Deduplicate passages by hashing sliding windows of sentences."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_set,
    get,
    inline,
    lit,
    sort_array,
    struct,
    xxhash64,
    zip_with,
)

from claimtally.llm.batches import list_array, map_texts, struct_array
from claimtally.llm.columns import (
    document_key,
    replace_byte_ranges,
    text_or_empty,
    with_struct_fields,
)
from claimtally.llm.hashing import (
    HASH_BASE,
    LINE_FEED,
    TokenizedTexts,
    flag_duplicates,
    hash_runs,
    run_starts,
    mix64,
)
from claimtally.llm.text_joins import join_findings
from claimtally.operators.joins import salted_join
from claimtally.operators.lineage import materialize_as_table

_IS_SENTENCE_TERMINATOR = np.isin(np.arange(256), list(b".!?"))
_IS_CLOSING_PUNCTUATION = np.isin(np.arange(256), list(b"\"')]"))
_INVERSE_HASH_BASE = np.uint64(pow(int(HASH_BASE), -1, 1 << 64))
_MAX_ID = (1 << 63) - 1
_PAIRS_PER_WINDOW = 10


@dataclass(frozen=True)
class SpanRule:
    """Length thresholds for treating a repeated span of sentences as a duplicate rather than a coincidence.

    A span qualifies with at least ``sentences`` sentences and ``min_words`` words, which excludes common phrases.
    A span of ``enough_words`` words qualifies regardless of sentence count. The default is roughly the number of
    words in the complete sentences of a 50-word passage that starts and ends mid-sentence.

    Unpunctuated text, such as a transcript, would form one sentence that matches nothing. Sentences longer than
    ``longest_sentence`` words are therefore chunked by winnowing (Schleimer et al., 2003): in each window of ten
    word bigrams, the one with the minimum hash ends a chunk. Copies of a passage get the same chunk boundaries
    regardless of context, except for at most 20 words at the two ends, so any shared sequence of
    ``enough_words`` + 20 words contains a complete qualifying span.
    """

    sentences: int = 3
    min_words: int = 20
    enough_words: int = 30
    longest_sentence: int = 50


def remove_repeated_passages(docs: DataFrame, rule: SpanRule = SpanRule()) -> DataFrame:
    """Remove spans of sentences from ``text`` that satisfy ``rule`` and occurred earlier. No rows are dropped.

    "Earlier" means in a document with a smaller id, or at a previous position in the same text. Null ids sort last.
    Rows with the same id are not deduplicated against each other, so duplicate rows stay identical. A sentence ends
    at a line break or at a word ending in ``.``, ``!`` or ``?``, optionally followed by one closing quote or bracket.
    It is removed with its trailing whitespace. Spans are compared by a 64-bit hash that ignores spacing and ASCII case.

    Adds ``removed``, the removed UTF-8 byte ranges of the original text, and ``removed_bytes``, their total length.
    Texts with nothing to remove, including null texts, are unchanged.
    """
    span_array = map_texts(
        docs.sparkSession,
        partial(_extract_spans, rule=rule),
        "array<struct<span: long, from_byte: int, to_byte: int, again: boolean>>",
    )
    spans = materialize_as_table(
        docs.select(
            "doc_id", xxhash64(text_or_empty()).alias("text_hash"), inline(span_array)
        )
    )
    ranges_to_remove = (
        _find_duplicate_spans(spans)
        .groupBy(document_key(col("text_hash")).alias("document"))
        .agg(sort_array(collect_set(struct("from_byte", "to_byte"))).alias("spans"))
        .select("document", _merged(col("spans")).alias("removed"))
    )
    removed = coalesce("removed", array())
    result = struct(
        replace_byte_ranges(col("text"), col("removed"), lambda _: lit("")).alias(
            "text"
        ),
        removed.alias("removed"),
        aggregate(
            removed, lit(0), lambda acc, span: acc + span.to_byte - span.from_byte
        ).alias("removed_bytes"),
    )
    return with_struct_fields(
        join_findings(docs, document_key(), ranges_to_remove), result
    )


def _find_duplicate_spans(spans: DataFrame) -> DataFrame:
    sort_key = coalesce(col("doc_id").cast("long"), lit(_MAX_ID))
    first_occurrences = spans.filter(~col("again"))
    shared_spans = (
        first_occurrences.groupBy("span")
        .agg(F.min(sort_key).alias("first_id"), F.max(sort_key).alias("last_id"))
        .filter(col("first_id") < col("last_id"))
    )
    cross_doc_duplicates = salted_join(
        first_occurrences, shared_spans, ["span"], spread_by=["doc_id"]
    ).filter(sort_key > col("first_id"))
    return cross_doc_duplicates.select(*spans.columns).unionByName(
        spans.filter("again")
    )


def _merged(spans: Column) -> Column:
    """Merge overlapping or adjacent ranges. Spans are never strictly nested, so sorting by start also sorts by end."""
    start_spans = F.filter(
        spans,
        lambda span, i: coalesce(get(spans, i - 1).to_byte < span.from_byte, lit(True)),
    )
    end_spans = F.filter(
        spans,
        lambda span, i: coalesce(get(spans, i + 1).from_byte > span.to_byte, lit(True)),
    )
    return zip_with(
        start_spans,
        end_spans,
        lambda a, b: struct(a.from_byte.alias("from_byte"), b.to_byte.alias("to_byte")),
    )


def _extract_spans(texts: list[bytes], rule: SpanRule) -> pa.ListArray:
    words = TokenizedTexts([text.lower() for text in texts])
    bounds = _sentence_bounds(words, rule.longest_sentence)
    sentence_text_indices = words.owners[bounds[:-1]]
    starts, ends = _find_minimal_spans(bounds, rule)
    in_same_text = sentence_text_indices[starts] == sentence_text_indices[ends - 1]
    starts = starts[in_same_text]
    ends = ends[in_same_text]
    text_indices = sentence_text_indices[starts]

    sentence_hashes = hash_runs(words.hashes, np.diff(bounds))
    prefix_sums = np.append(
        np.uint64(0),
        np.cumsum(
            sentence_hashes * np.cumprod(np.full(len(sentence_hashes), HASH_BASE))
        ),
    )
    span_hashes = mix64(
        (prefix_sums[ends] - prefix_sums[starts])
        * np.cumprod(np.full(len(sentence_hashes), _INVERSE_HASH_BASE))[starts]
    )

    sentence_starts = np.append(words.starts, len(words.data))[bounds]
    text_start = words.text_starts[text_indices]
    text_end = words.text_starts[text_indices + 1] - 1
    spans = struct_array(
        span=span_hashes.view(np.int64),
        from_byte=(sentence_starts[starts] - text_start).astype(np.int32),
        to_byte=(np.minimum(sentence_starts[ends], text_end) - text_start).astype(
            np.int32
        ),
        again=flag_duplicates(span_hashes, text_indices)[0],
    )
    return list_array(spans, words.per_text(text_indices))


def _sentence_bounds(words: TokenizedTexts, max_words: int) -> np.ndarray:
    """Return the index of each sentence's first word, followed by the total word count."""
    last_byte = words.data[words.ends - 1]
    second_last_byte = words.data[words.ends - 2]
    is_start = np.append(
        True,
        _IS_SENTENCE_TERMINATOR[last_byte]
        | (
            _IS_CLOSING_PUNCTUATION[last_byte]
            & _IS_SENTENCE_TERMINATOR[second_last_byte]
        ),
    )
    is_start[np.searchsorted(words.starts, np.flatnonzero(words.data == LINE_FEED))] = (
        True
    )
    lengths = np.diff(np.flatnonzero(is_start))
    candidate_indices = np.flatnonzero(
        np.repeat(lengths > max_words, lengths) & ~is_start[:-1]
    )
    is_start[_find_chunk_boundaries(words.hashes, candidate_indices) + 1] = True
    return np.flatnonzero(is_start)


def _find_chunk_boundaries(
    word_hashes: np.ndarray, candidate_indices: np.ndarray
) -> np.ndarray:
    """Return the indices of the words that end a chunk, selected by winnowing.

    ``candidate_indices`` covers all but the first word of each overlong sentence. Ties go to the rightmost hash,
    so a run of one repeated word is chunked the same way wherever it starts.
    """
    if len(candidate_indices) < _PAIRS_PER_WINDOW:
        return candidate_indices[:0]
    bigram_hashes = mix64(
        word_hashes[candidate_indices - 1] * HASH_BASE + word_hashes[candidate_indices]
    )
    offsets_from_right = sliding_window_view(bigram_hashes, _PAIRS_PER_WINDOW)[
        :, ::-1
    ].argmin(axis=1)
    left = candidate_indices[: len(offsets_from_right)]
    right = candidate_indices[-len(offsets_from_right) :]
    in_same_sentence = right - left < _PAIRS_PER_WINDOW
    return (right - offsets_from_right)[in_same_sentence]


def _find_minimal_spans(
    bounds: np.ndarray, rule: SpanRule
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shortest qualifying span starting at each sentence and the shortest ending at it, in sorted order.

    These spans cover every longer span, so comparing them finds the same duplicates as comparing all spans.
    """
    index = np.arange(len(bounds))
    ends = np.maximum(
        index + rule.sentences, np.searchsorted(bounds, bounds + rule.min_words)
    )
    ends = np.minimum(ends, np.searchsorted(bounds, bounds + rule.enough_words))
    starts = np.minimum(
        index - rule.sentences,
        np.searchsorted(bounds, bounds - rule.min_words, "right") - 1,
    )
    starts = np.maximum(
        starts, np.searchsorted(bounds, bounds - rule.enough_words, "right") - 1
    )
    forward_keys = index * len(bounds) + ends
    backward_keys = starts * len(bounds) + index
    span_keys = np.sort(
        np.append(forward_keys[ends < len(bounds)], backward_keys[starts >= 0])
    )
    return np.divmod(span_keys[run_starts(span_keys)], len(bounds))
