"""Detect license notices in texts by diagonal voting, using only DataFrame operations.

Each word trigram in a text is hashed and joined to the notice trigrams. A hit votes for its diagonal: its
position in the text minus its offset in the notice. An exact match puts all votes on one diagonal. Insertions
and deletions shift later votes to a nearby diagonal, so nearby diagonals are merged before a span is verified.
"""

import re
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_max,
    array_min,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    explode,
    flatten,
    greatest,
    lag,
    least,
    lit,
    posexplode,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from claimtally.llm.columns import with_lookup_columns, document_key, text_or_empty
from claimtally.llm.license_notices import STANDARD_NOTICES, Notice
from claimtally.operators.joins import salted_join

GRAM_WORDS = 3

# List separators individually so the JVM compiles them to a lookup table. Ranges would be tested sequentially.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
_WORD = f"[^{_SEPARATORS}]+"
_BROADCAST_NOTICE_CHARS = 1_000_000


def scan_licenses(
    docs: DataFrame,
    notices: Sequence[Notice] = STANDARD_NOTICES,
    *,
    min_score: float = 0.7,
    max_shift: int = 4,
) -> DataFrame:
    """Add ``n_words``, license ``matches``, their sorted distinct ``labels`` and their highest ``score`` to each row.

    Words are runs of ASCII letters, digits and non-ASCII characters, compared ignoring ASCII case. Each match has
    the zero-based ``first_word`` and ``last_word`` of its span, the ``notice`` index, the ``label``, an ``exact``
    flag and a ``score``: the matched word count divided by the length of the span or the notice, whichever is
    longer. Each exact occurrence is reported separately, even if it overlaps another. Other diagonals are merged
    when at most ``max_shift`` words apart, and must reach ``min_score`` and contain the notice's keywords.

    Null or empty texts have no words, no matches and a score of 0. Each notice needs at least ``GRAM_WORDS`` words.
    """
    if (
        min((len(re.findall(_WORD, notice.text)) for notice in notices), default=0)
        < GRAM_WORDS
    ):
        raise ValueError(f"There must be notices, and each needs {GRAM_WORDS} words")
    templates = _build_templates(docs.sparkSession, notices)
    can_broadcast = (
        sum(len(notice.text) for notice in notices) <= _BROADCAST_NOTICE_CHARS
    )

    def join_notices(df: DataFrame, lookup_df: DataFrame, join_key: str) -> DataFrame:
        if can_broadcast:
            return df.join(broadcast(lookup_df), join_key)
        return salted_join(df, lookup_df, [join_key], spread_by=["document"])

    text_ngrams = _explode_ngrams(
        docs.select(
            document_key().alias("document"), _tokenize(text_or_empty()).alias("words")
        )
    )
    notice_ngrams = _explode_ngrams(
        templates.select("notice", "words")
    ).withColumnsRenamed({"at": "offset", "gram": "wanted"})
    diagonals = _group_hits_by_diagonal(
        join_notices(text_ngrams, notice_ngrams, "gram_hash")
    )
    spans = _merge_adjacent_diagonals(
        join_notices(diagonals, templates.drop("words"), "notice"), max_shift
    )
    matches_by_doc = (
        _filter_valid_matches(spans, min_score)
        .groupBy("document")
        .agg(sort_array(collect_list("match")).alias("matches"))
    )

    docs_with_counts = docs.withColumn(
        "n_words", regexp_count(text_or_empty(), lit(_WORD)).cast("long")
    )
    matches = coalesce("matches", array())
    return with_lookup_columns(
        docs_with_counts, document_key(), matches_by_doc
    ).withColumns(
        {
            "matches": matches,
            "labels": sort_array(array_distinct(matches["label"])),
            "score": coalesce(array_max(matches["score"]), lit(0.0)),
        }
    )


def _tokenize(text: Column) -> Column:
    return regexp_extract_all(
        translate(text, string.ascii_uppercase, string.ascii_lowercase), lit(_WORD), 0
    )


def _build_templates(spark: SparkSession, notices: Sequence[Notice]) -> DataFrame:
    """Return one row per notice, with its words and keyword offsets."""
    notice_array = lit(
        [[notice.label, notice.text, notice.key_words] for notice in notices]
    )
    label, text, key_words = (col("fields")[index] for index in range(3))
    words = _tokenize(text)
    key_offsets = transform(
        _tokenize(key_words), lambda word: (array_position(words, word) - 1).cast("int")
    )
    return (
        spark.range(1, numPartitions=1)
        .select(posexplode(notice_array).alias("notice", "fields"))
        .select(
            "notice",
            label.alias("label"),
            words.alias("words"),
            key_offsets.alias("key_offsets"),
        )
        .withColumn("length", size("words"))
    )


def _explode_ngrams(df: DataFrame) -> DataFrame:
    """Explode ``words`` into one row per n-gram, with its position (``at``), text (``gram``) and ``gram_hash``."""
    words = col("words")
    starts = when(size(words) >= GRAM_WORDS, sequence(lit(0), size(words) - GRAM_WORDS))
    ngram = [words[col("at") + offset] for offset in range(GRAM_WORDS)]
    exploded_df = df.withColumn("at", explode(starts))
    return exploded_df.withColumns(
        {"gram_hash": xxhash64(*ngram), "gram": concat_ws(" ", *ngram)}
    ).drop("words")


def _group_hits_by_diagonal(hits: DataFrame) -> DataFrame:
    """Collect the matching notice ``offsets`` for each diagonal, ignoring hash collisions."""
    matched_offset = when(col("gram") == col("wanted"), col("offset"))
    diagonal = (col("at") - col("offset")).alias("diagonal")
    return hits.groupBy("document", "notice", diagonal).agg(
        collect_set(matched_offset).alias("offsets")
    )


def _merge_adjacent_diagonals(diagonals: DataFrame, max_shift: int) -> DataFrame:
    """Return one row per merged span, with its hit positions in the notice (``offsets``) and text (``places``)."""
    diagonal = col("diagonal")
    window = Window.partitionBy("document", "notice", "exact").orderBy(diagonal)
    continues_span = ~col("exact") & (
        diagonal - lag(diagonal).over(window) <= max_shift
    )
    return (
        diagonals.withColumn("exact", size("offsets") == col("length") - GRAM_WORDS + 1)
        .repartition("document")
        .withColumn("opens", when(continues_span, 0).otherwise(1))
        .withColumn("span", F.sum("opens").over(window))
        .groupBy(
            "document", "notice", "exact", "span", "label", "length", "key_offsets"
        )
        .agg(
            flatten(collect_list("offsets")).alias("offsets"),
            flatten(
                collect_list(transform("offsets", lambda offset: offset + diagonal))
            ).alias("places"),
        )
    )


def _filter_valid_matches(spans: DataFrame, min_score: float) -> DataFrame:
    def covered_positions(starts_col: str) -> Column:
        return array_distinct(
            flatten(
                transform(
                    starts_col, lambda start: sequence(start, start + GRAM_WORDS - 1)
                )
            )
        )

    first_word = array_min("places").cast("long")
    last_word = array_max("places").cast("long") + GRAM_WORDS - 1
    score = least(
        size(covered_positions("offsets")), size(covered_positions("places"))
    ) / greatest("length", last_word - first_word + 1)
    has_key_words = size(array_except("key_offsets", covered_positions("offsets"))) == 0
    span_bounds = first_word.alias("first_word"), last_word.alias("last_word")
    match = struct(*span_bounds, "notice", "label", "exact", score.alias("score"))
    return spans.filter(col("exact") | (has_key_words & (score >= min_score))).select(
        "document", match.alias("match")
    )
