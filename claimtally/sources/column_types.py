"""Infer the types of string columns from all their values.

Spark's built-in CSV schema inference is lossy: it reads the code ``007`` as 7, ``12,50`` as 1250 and ``NaN`` as a
number. Here a type is inferred only if every value exactly matches that type's format. Numbers that
exceed the maximum decimal precision remain strings.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    octet_length,
    struct,
    substring_index,
    when,
)

from claimtally.functions.dates import parse_date, parse_time
from claimtally.functions.money import PLAIN_DECIMAL
from claimtally.functions.text import blank_to_null, quoted
from claimtally.operators.lineage import Materializer, store_and_summarize

_ZERO_PADDED_PATTERN = r"\A0[0-9]++\z"
_BIGINT_DIGITS = 18
_DECIMAL_DIGITS = 38
_DATE_BYTES = len("YYYY-MM-DD")
_TIME_BYTES = len("YYYY-MM-DDTHH:MM:SSZ")
_SAMPLE_ROWS = 1000

# Format categories for non-empty values.
_INTEGER, _FRACTION, _DATE, _TIME, _TEXT = range(5)


def infer_column_types(df: DataFrame, summaries: dict | None = None) -> dict[str, str]:
    """Infer the Spark type name for each column of an all-string DataFrame in a single pass.

    No rows are read if precomputed column ``summaries`` are provided.
    """
    if summaries is None:
        summaries = df.agg(_summarize_columns(df)).first()[0].asDict(recursive=True)
    return {
        name: _resolve_type_name(**summaries[name]) if name in summaries else "string"
        for name in df.columns
    }


def cast_to_inferred_types(
    df: DataFrame, store: Materializer | None = None
) -> DataFrame:
    """Cast each column of an all-string DataFrame to its inferred type, without losing any non-empty value.

    With ``store``, types are inferred while the input is materialized, and the result reads from that copy.
    """
    df, summaries = (
        store_and_summarize(df, store, _summarize_columns(df)) if store else (df, None)
    )
    types = infer_column_types(df, summaries)
    return df.select(
        *(
            blank_to_null(col(quoted(name))).cast(types[name]).alias(name)
            for name in types
        )
    )


def _summarize_columns(df: DataFrame) -> Column:
    return struct(
        *(
            _summarize_column(col(quoted(name))).alias(name)
            for name in _find_candidate_columns(df)
        )
    )


def _find_candidate_columns(df: DataFrame) -> list[str]:
    """Return the columns with no text value in the first rows. A single text value forces the string type."""
    sample_rows = df.select(
        *(_classify_value(col(quoted(name))) for name in df.columns)
    ).head(_SAMPLE_ROWS)
    return [
        name
        for index, name in enumerate(df.columns)
        if all(row[index] != _TEXT for row in sample_rows)
    ]


def _summarize_column(value: Column) -> Column:
    # Digit counts matter only for numeric columns, which are ASCII, and bytes are cheaper to count than characters.
    whole_digits = octet_length(substring_index(value, ".", 1))
    return struct(
        collect_set(_classify_value(value)).alias("forms"),
        F.max(whole_digits).alias("whole_digits"),
        F.max(octet_length(value) - whole_digits - 1).alias("scale"),
    )


def _classify_value(value: Column) -> Column:
    numeric_format = (
        when(value.contains("."), _FRACTION)
        .when(value.rlike(_ZERO_PADDED_PATTERN), _TEXT)
        .otherwise(_INTEGER)
    )
    return (
        when(value.rlike(PLAIN_DECIMAL), numeric_format)
        .when(
            (octet_length(value) == _DATE_BYTES) & parse_date(value).isNotNull(), _DATE
        )
        .when(
            (octet_length(value) == _TIME_BYTES) & parse_time(value).isNotNull(), _TIME
        )
        .when(value != "", _TEXT)
    )


def _resolve_type_name(forms: list[int], whole_digits: int, scale: int) -> str:
    if forms == [_DATE]:
        return "date"
    if forms == [_TIME]:
        return "timestamp_ltz"
    if not forms or set(forms) - {_INTEGER, _FRACTION}:
        return "string"
    if forms == [_INTEGER] and whole_digits <= _BIGINT_DIGITS:
        return "bigint"
    scale = max(scale, 0)
    precision = whole_digits + scale
    return f"decimal({precision},{scale})" if precision <= _DECIMAL_DIGITS else "string"
