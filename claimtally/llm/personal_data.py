"""Detect and mask personal data (PII) using only DataFrame operations.

Values with a known format, such as email addresses, serve as seeds, and their surrounding words become lexical
patterns. Patterns and the identifiers they match are then scored iteratively, following Brin (1998) and Pantel
and Pennacchiotti (2006). This bootstrapping finds identifiers in formats that no rule covers.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    forall,
    isnull,
    left,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    reverse,
    right,
    size,
    sort_array,
    split,
    struct,
    transform,
    upper,
    when,
    xxhash64,
)

from claimtally.llm.columns import (
    document_key,
    evaluate_once,
    replace_byte_ranges,
    text_or_empty,
)
from claimtally.llm.text_joins import join_findings
from claimtally.operators.frames import unique_column_name
from claimtally.operators.joins import salted_join
from claimtally.operators.lineage import materialize_as_table


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ipv4_address(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: octet.rlike("^0*+(?:1?[0-9]?[0-9]?|2[0-4][0-9]|25[0-5])$"),
    )


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        return evaluate_once(
            digit.cast("int") * (1 + index % 2),
            lambda term: when(term > 9, term - 9).otherwise(term),
        )

    terms = transform(reverse(regexp_extract_all(value, lit("[0-9]"), 0)), luhn_term)
    passes_luhn = aggregate(terms, lit(0), lambda acc, term: acc + term) % 10 == 0
    return length(_extract_digits(value)).between(14, 19) & passes_luhn


def _is_phone_number(value: Column) -> Column:
    return length(_extract_digits(value)).between(10, 15)


@dataclass(frozen=True)
class _PiiType:
    name: str
    pattern: str
    is_valid: Callable[[Column], Column] = Column.isNotNull


# Possessive quantifiers and lookbehinds keep matching linear and avoid stack overflows on arbitrarily long runs.
_SEED_PII_TYPES = (
    _PiiType(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    _PiiType("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _is_ipv4_address),
    _PiiType("card", r"[0-9](?:[\x20-]?[0-9])++", _is_card_number),
    _PiiType("phone", r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone_number),
)
# Candidate identifiers: ASCII letters and digits joined by single separators, with at least one digit or at sign.
_CANDIDATE_PII_TYPE = _PiiType(
    "identifier",
    r"(?<![\p{L}0-9])(?<![A-Za-z0-9][._+/@-])(?:[A-Za-z]++[._+/-]?+)*+(?:[0-9]|@[A-Za-z0-9])(?:[._+/@-]?[A-Za-z0-9])*+",
    lambda value: length(value) >= 7,
)
_PII_TYPES = (*_SEED_PII_TYPES, _CANDIDATE_PII_TYPE)

SEED_PII_TYPE_NAMES = tuple(pii_type.name for pii_type in _SEED_PII_TYPES)

_CONTEXT_CHARS = 48
_WORD = r"\p{L}++"
_SEPARATOR = r"[^\p{L}\p{N}\n]{1,4}+"


@dataclass(frozen=True)
class BootstrapSettings:
    """Confidence settings for pattern bootstrapping.

    A pattern's confidence is the total confidence of the distinct values it matches, divided by their count plus
    the smoothing term ``doubt``. Seeds have confidence 1. Any other value takes the confidence of its best pattern
    if that is at least ``min_confidence``, and 0 otherwise. Each iteration expands one hop further from the seeds.
    """

    iterations: int = 3
    min_confidence: float = 0.6
    doubt: float = 2.0


def find_personal_data(
    docs: DataFrame, bootstrap: BootstrapSettings = BootstrapSettings()
) -> DataFrame:
    """Add a ``spans`` array of ``kind``, ``start``, ``end`` (in code points, end exclusive) and ``confidence``.

    The seed types are ``email``; ``ip``, with octets up to 255; ``card``, 14 to 19 digits that pass the Luhn
    check; and ``phone``, a plus sign and 10 to 15 digits. Each type uses its leftmost non-overlapping matches,
    and substrings of a match that fails validation are not retried. Values found by bootstrapping have the type
    ``identifier``. Spans are sorted by start and then by type, and spans of different seed types may overlap.

    Null or empty texts have no spans. Duplicate texts add no evidence, since each value is counted once.
    """
    doc_spans = _collect_spans_by_document(
        _detect_spans(docs, bootstrap), "kind", "start", "end", "confidence"
    )
    return join_findings(docs, document_key(), doc_spans).withColumn(
        "spans", coalesce("spans", array())
    )


def mask_personal_data(
    docs: DataFrame, bootstrap: BootstrapSettings = BootstrapSettings()
) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder such as ``[EMAIL]``, skipping nested spans.

    Other columns and texts without spans, including null texts, are unchanged.
    """
    spans_col = unique_column_name("_cuts", docs)
    doc_spans = _collect_spans_by_document(
        _detect_spans(docs, bootstrap).filter(~col("nested")),
        "kind",
        "from_byte",
        "to_byte",
    )
    # Offsets refer to the text as decoded for regex matching, where invalid UTF-8 bytes become U+FFFD.
    text = when(isnull(spans_col), col("text")).otherwise(
        regexp_extract("text", "(?s).*+", 0)
    )
    masked_text = replace_byte_ranges(
        text, col(spans_col), lambda span: concat(lit("["), upper(span.kind), lit("]"))
    )
    docs_with_spans = join_findings(
        docs, document_key(), doc_spans.withColumnRenamed("spans", spans_col)
    )
    return docs_with_spans.withColumn("text", masked_text).drop(spans_col)


def _collect_spans_by_document(spans: DataFrame, *fields: str) -> DataFrame:
    sorted_spans = sort_array(
        collect_list(struct("start", "rank", struct(*fields).alias("span")))
    )
    return spans.groupBy("document").agg(sorted_spans["span"].alias("spans"))


def _detect_spans(docs: DataFrame, bootstrap: BootstrapSettings) -> DataFrame:
    mentions = materialize_as_table(_extract_mentions(docs))
    seeds = mentions.filter("seed").withColumn("confidence", lit(1.0))
    identifiers = _discover_identifiers(mentions, bootstrap)
    return seeds.unionByName(
        salted_join(
            mentions.filter(~col("seed")),
            identifiers,
            ["value"],
            spread_by=["document"],
        )
    )


def _extract_mentions(docs: DataFrame) -> DataFrame:
    """Return seeds and candidates that overlap no seed, with their offsets, context patterns and value hashes."""
    running_window = (
        Window.partitionBy("document", "rank")
        .orderBy("index")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    matches = (
        _find_matches(docs)
        .distinct()
        .repartition("document")
        .withColumn("end", F.sum("chars_on").over(running_window))
        .withColumn("to_byte", F.sum("bytes_on").over(running_window).cast("int"))
        .filter("valid")
        .withColumns(
            {
                "start": col("end") - col("chars"),
                "from_byte": col("to_byte") - col("bytes"),
            }
        )
        .withColumn("seed", col("kind") != _CANDIDATE_PII_TYPE.name)
    )
    start = col("start")
    end = col("end")
    is_seed = col("seed")
    preceding_window = Window.partitionBy("document").rowsBetween(
        Window.unboundedPreceding, -1
    )
    prev_seed_end = F.max(when(is_seed, end)).over(
        preceding_window.orderBy(start, "rank")
    )
    next_seed_start = F.min(when(is_seed, start)).over(
        preceding_window.orderBy(start.desc(), desc("rank"))
    )
    return (
        matches.withColumns(
            {
                "covered_to": coalesce(prev_seed_end, lit(0)),
                "next_seed": coalesce(next_seed_start, end),
            }
        )
        .filter(is_seed | ((col("covered_to") <= start) & (end <= col("next_seed"))))
        .withColumn("nested", end <= col("covered_to"))
        .select(
            "document",
            "rank",
            "kind",
            is_seed,
            start,
            end,
            "from_byte",
            "to_byte",
            "nested",
            "value",
            "patterns",
        )
    )


def _find_matches(docs: DataFrame) -> DataFrame:
    """Return all regex matches of each PII type, with gap and match lengths whose running sum gives the offsets."""
    text = text_or_empty()
    search_results = array(
        *(
            struct(
                regexp_extract_all(text, lit(pii_type.pattern), 0).alias("matches"),
                split(text, pii_type.pattern).alias("gaps"),
            )
            for pii_type in _PII_TYPES
        )
    )
    rank = col("rank")
    match = col("match")
    index = col("index")
    before, after = col("before"), col("after")
    matches = col("search.matches")
    gaps = col("search.gaps")
    matches_with_context = arrays_zip(
        matches.alias("match"),
        F.slice(gaps, 1, size(matches)).alias("before"),
        F.slice(gaps, 2, size(matches)).alias("after"),
    )
    is_valid = coalesce(
        *(
            when(rank == i, pii_type.is_valid(match))
            for i, pii_type in enumerate(_PII_TYPES)
        )
    )
    return (
        docs.filter(text.rlike("[0-9@]"))
        .select(
            document_key().alias("document"),
            posexplode(search_results).alias("rank", "search"),
        )
        .select(
            "document", rank, posexplode(matches_with_context).alias("index", "found")
        )
        .select("document", rank, index, "found.*")
        .withColumn("valid", is_valid)
        .select(
            "document",
            rank,
            index,
            "valid",
            lit([pii_type.name for pii_type in _PII_TYPES])[rank].alias("kind"),
            xxhash64(match).alias("value"),
            length(match).alias("chars"),
            octet_length(match).alias("bytes"),
            (length(before) + length(match)).alias("chars_on"),
            (octet_length(before) + octet_length(match)).alias("bytes_on"),
            when(col("valid"), _context_patterns(before, after)).alias("patterns"),
        )
    )


def _context_patterns(before: Column, after: Column) -> Column:
    """Build patterns from the previous word, the previous two words and both adjacent words, with 0 for the value."""
    left_context = lower(right(before, lit(_CONTEXT_CHARS)))
    right_context = lower(left(after, lit(_CONTEXT_CHARS)))
    prev_word = regexp_substr(left_context, lit(rf"{_WORD}{_SEPARATOR}\z"))
    prev_bigram = regexp_substr(
        left_context, lit(rf"{_WORD}{_SEPARATOR}{_WORD}{_SEPARATOR}\z")
    )
    next_word = regexp_substr(right_context, lit(rf"\A{_SEPARATOR}{_WORD}"))
    slot = lit("0")
    return array_compact(
        array(
            concat(prev_word, slot),
            concat(prev_bigram, slot),
            concat(prev_word, slot, next_word),
        )
    )


def _discover_identifiers(
    mentions: DataFrame, bootstrap: BootstrapSettings
) -> DataFrame:
    """Return the ``value`` and ``confidence`` of each candidate matched by a pattern meeting ``min_confidence``."""
    edges = materialize_as_table(
        mentions.select(
            explode("patterns").alias("pattern"), "value", "seed"
        ).distinct()
    )
    seed_edges = edges.filter("seed").withColumn("confidence", lit(1.0))
    candidate_edges = edges.filter(~col("seed"))
    identifiers = seed_edges.select("value", "confidence").limit(0)
    # Decimal sums are order-independent, which keeps results deterministic for patterns at the threshold.
    total_confidence = F.sum(col("confidence").cast("decimal(7,6)")).cast("double")
    for _ in range(bootstrap.iterations):
        trusted_patterns = (
            seed_edges.unionByName(
                salted_join(
                    candidate_edges,
                    identifiers,
                    ["value"],
                    "left",
                    spread_by=["pattern"],
                )
            )
            .groupBy("pattern")
            .agg(
                (total_confidence / (count("*") + bootstrap.doubt)).alias("confidence")
            )
            .filter(col("confidence") >= bootstrap.min_confidence)
        )
        matched_edges = salted_join(
            candidate_edges, trusted_patterns, ["pattern"], spread_by=["value"]
        )
        identifiers = materialize_as_table(
            matched_edges.groupBy("value").agg(F.max("confidence").alias("confidence"))
        )
    return identifiers
