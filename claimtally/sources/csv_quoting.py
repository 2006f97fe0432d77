"""Validate CSV quoting. Spark's reader does not: an unclosed quote silently consumes the rest of the input.

A field that starts with a quote must end with one, immediately before a comma or the end of the record, and any
embedded quotes must be doubled. In an unquoted field, such as ``5" tube``, quotes are literal characters.
A record's first field must be quoted if it starts with a carriage return.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    count_if,
    every,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    when,
)

from claimtally.sources.schema import ExportError

_QUOTED_CONTENT_PATTERN = r'[^"]*+(?:""[^"]*+)*+'
_FIELD_PATTERN = rf'(?>"{_QUOTED_CONTENT_PATTERN}"|(?!")[^,]*+)'
_CLOSED_TAIL_PATTERN = rf"(?:,{_FIELD_PATTERN})*+\r?\z"
_OPEN_TAIL_PATTERN = rf'(?:,{_FIELD_PATTERN})*+,"{_QUOTED_CONTENT_PATTERN}\z'


def validate_quoting(spark: SparkSession, path: str, multiline: bool) -> bool:
    """Raise an ``ExportError`` naming the file if any quoting at ``path`` is malformed.

    Lines with no quote or leading carriage return are filtered out during the scan.
    Returns whether any record ends in a quoted field whose last character is a carriage return.
    """
    line = col("value")
    has_leading_cr = line.startswith("\r") & (line != "\r")
    line_states = (
        spark.read.text(path, lineSep="\n")
        .filter(line.contains('"') | has_leading_cr)
        .select(
            col("_metadata.file_path").alias("file"),
            col("_metadata.file_block_start").alias("block"),
            monotonically_increasing_id().alias("line"),
            when(~has_leading_cr, _ends_inside_quotes(concat(lit(","), line))).alias(
                "if_closed"
            ),
            _ends_inside_quotes(concat(lit(',"'), line)).alias("if_open"),
            (line.endswith('\r"') | line.endswith('\r"\r')).alias("ends_in_return"),
        )
    )
    # Aggregate by block first, so that no single task has to process all the lines of a large file.
    final_states = (
        _merge_quote_states(
            _merge_quote_states(line_states, ["file", "block"], "line"),
            ["file"],
            "block",
        )
        if multiline
        else line_states
    )
    malformed_file, unclosed_quote_file, has_quoted_trailing_cr = final_states.agg(
        F.min(when(col("if_closed").isNull(), col("file"))),
        F.min(when(col("if_closed") == 1, col("file"))),
        bool_or("ends_in_return"),
    ).first()
    if malformed_file:
        raise ExportError(f"{malformed_file} has a quote missing or out of place")
    if unclosed_quote_file:
        raise ExportError(
            f"{unclosed_quote_file} has a quote left open at the end of {'the file' if multiline else 'a line'}"
        )
    return bool(has_quoted_trailing_cr)


def _ends_inside_quotes(fields: Column) -> Column:
    """Return 1 if comma-prefixed text ends inside quotes, 0 if it ends outside them, and null if it is malformed."""
    return when(fields.rlike(rf"\A{_CLOSED_TAIL_PATTERN}"), 0).when(
        fields.rlike(rf"\A{_OPEN_TAIL_PATTERN}"), 1
    )


def _merge_quote_states(
    segments: DataFrame, keys: list[str], order_by: str
) -> DataFrame:
    """Merge the quote states of consecutive text segments into one row per ``keys`` group.

    ``if_closed`` and ``if_open`` hold a segment's end state (see :func:`_ends_inside_quotes`) when it starts outside
    or inside quotes, respectively. A segment preserves the state, toggles it, or resets it to a fixed value. The state
    therefore follows from the last reset (or the initial state if there is none) and the number of toggles since.
    """
    preceding = (
        Window.partitionBy(*keys)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    depends_on_start = coalesce(col("if_closed") != col("if_open"), lit(False))
    toggles = col("flips")
    last_reset = last(
        when(~depends_on_start, coalesce("if_closed", "if_open") - toggles),
        ignorenulls=True,
    ).over(preceding)

    def compute_end_state(initial_state: int) -> Column:
        starts_in_quotes = (coalesce("settled", lit(initial_state)) + toggles) % 2 == 1
        end_state = when(starts_in_quotes, col("if_open")).otherwise(col("if_closed"))
        return when(every(end_state.isNotNull()), max_by(end_state, order_by))

    return (
        segments.withColumn(
            "flips",
            count_if(depends_on_start & (col("if_closed") == 1)).over(preceding),
        )
        .withColumn("settled", last_reset)
        .groupBy(*keys)
        .agg(
            compute_end_state(0).alias("if_closed"),
            compute_end_state(1).alias("if_open"),
            bool_or("ends_in_return").alias("ends_in_return"),
        )
    )
