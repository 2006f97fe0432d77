"""Column expressions and joins shared by the corpus operators. All run in the JVM, without Python UDFs."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    coalesce,
    col,
    concat,
    element_at,
    explode,
    get,
    greatest,
    isnull,
    length,
    lit,
    regexp_count,
    shiftrightunsigned,
    substring,
    transform,
    when,
    xxhash64,
)

from claimtally.operators.frames import unique_column_name
from claimtally.operators.joins import lookup_join

_WORD = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def word_count(text: Column) -> Column:
    """Count words delimited by ASCII whitespace."""
    return regexp_count(text, lit(_WORD)).cast("long")


def document_key(text_hash: Column | None = None) -> Column:
    """Build a composite key that distinguishes documents with null or duplicate ids. Keys sort by id, nulls last."""
    return F.struct(
        isnull("doc_id").alias("no_id"),
        col("doc_id").cast("long").alias("doc_id"),
        (xxhash64(text_or_empty()) if text_hash is None else text_hash).alias(
            "text_hash"
        ),
    )


def deterministic_uniform(*columns: Column | str) -> Column:
    """Hash the columns to a uniform value in [0, 1) that is stable across retries and reruns."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(1 << 53)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once however often an array function references it."""
    return transform(array(value), lambda x: func(x))[0]


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing existing columns with the same names.

    Passing the struct through a generator (``explode``) stops Spark from re-evaluating it for each reference.
    """
    temp_col = unique_column_name("_fields", df)
    exploded = df.withColumn(temp_col, explode(array(struct)))
    fields = exploded.schema[temp_col].dataType.names
    return exploded.withColumns({field: col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def with_lookup_columns(
    df: DataFrame, key: Column, lookup: DataFrame, *, spread_by: str = "doc_id"
) -> DataFrame:
    """Left-join ``lookup`` by matching its first column to ``key``, adding its other columns (null if unmatched).

    The lookup is broadcast if its measured size is small. Otherwise a shuffle join is used, with hot keys salted.
    """
    join_key = unique_column_name("_key", df, lookup)
    lookup_key, *value_cols = lookup.columns
    keyed = df.withColumn(join_key, key).drop(*value_cols)
    joined = lookup_join(
        keyed,
        lookup.withColumnRenamed(lookup_key, join_key),
        [join_key],
        "left",
        spread_by=[spread_by],
    )
    return joined.drop(join_key)


def replace_byte_ranges(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace byte ranges of a text in linear time. If there are no spans, the text is unchanged.

    ``spans`` is an array of structs with UTF-8 offsets ``from_byte`` and ``to_byte``, both in ascending order.
    """

    def rebuild_text(utf8_bytes: Column) -> Column:
        def decode_range(start: Column, end: Column) -> Column:
            return substring(utf8_bytes, start + 1, greatest(end - start, lit(0))).cast(
                "string"
            )

        def build_segment(span: Column, index: Column) -> Column:
            previous_end = coalesce(get(spans, index - 1)["to_byte"], lit(0))
            return concat(
                decode_range(previous_end, span["from_byte"]), replacement(span)
            )

        suffix = decode_range(element_at(spans, -1)["to_byte"], length(utf8_bytes))
        return concat(array_join(transform(spans, build_segment), ""), suffix)

    return when(
        array_size(spans) > 0, evaluate_once(text.cast("binary"), rebuild_text)
    ).otherwise(text)
