"""Read a claims export: a directory with one ``<table>.csv`` for each of five tables.

A ``<table>.csv`` is a UTF-8 file with a header, or a directory of such files that all have the same header.
Records end in LF or CRLF, and blank lines between them are skipped.
"""

import csv
import posixpath
from collections.abc import Iterable, Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, left, length, when

from claimtally.functions.text import blank_to_null, clean_column_name, quoted
from claimtally.operators.lineage import Materializer, materialize_as_table
from claimtally.operators.parallel import run_in_parallel
from claimtally.sources.column_types import cast_to_inferred_types
from claimtally.sources.csv_quoting import validate_quoting
from claimtally.sources.files import glob, find_largest_file
from claimtally.sources.schema import (
    EXPORT_TABLES,
    REQUIRED_COLUMNS,
    ExportError,
    build_string_schema,
)
from claimtally.sources.tables import ClaimsTables

_RAW_RECORD = "raw record"


def read_text_csv(
    spark: SparkSession, path: str, multiline: bool = True, keep_blanks: bool = False
) -> DataFrame:
    """Read a CSV with a header, normalizing column names and keeping every value as an unmodified string.

    Malformed quoting is rejected eagerly. A row with the wrong field count fails the job, even if the query does not
    read its columns. Both errors name the file. Empty fields are null, or empty strings with ``keep_blanks``.

    Each file is parsed by one task, so a large table should be a directory of files. If no field contains a line
    break, pass ``multiline=False`` to make the files splittable.
    """
    if not glob(spark, path):
        raise ExportError(f"{path} is missing")
    largest_file = find_largest_file(spark, path)
    if largest_file is None:
        raise ExportError(f"{path} has no header")
    header, header_text = _read_header(spark, largest_file.path)
    names = _normalize_column_names(header, source=path)
    has_quoted_trailing_cr = validate_quoting(spark, path, multiline)

    # Split records on LF. With CRLF as the separator, the parser would also rewrite line breaks inside quotes.
    # A blank line in a CRLF file then becomes a lone CR, which is skipped as a comment.
    options = dict(
        header=True,
        escape='"',
        lineSep="\n",
        comment="\r",
        multiLine=multiline,
        columnPruning=False,
    )
    header_suffix = (
        "\r"
        if header_text.endswith("\r\n") and not header_text.endswith('"\r\n')
        else ""
    )
    raw_schema = build_string_schema([*header[:-1], header[-1] + header_suffix])
    df = (
        spark.read.options(**options)
        .csv(path, raw_schema, enforceSchema=False, mode="FAILFAST")
        .toDF(*names)
    )
    last_col = col(quoted(names[-1]))
    has_line_ending = last_col.endswith("\r")
    if has_quoted_trailing_cr:
        # Only the raw record shows whether a trailing CR was quoted. The parser keeps it for rows with a missing
        # column, so validate field counts against the real schema first, then reread with one extra column.
        df.count()
        padded_schema = build_string_schema([*names, "no such column", _RAW_RECORD])
        df = spark.read.options(**options).csv(
            path, padded_schema, columnNameOfCorruptRecord=_RAW_RECORD
        )
        has_line_ending &= ~col(_RAW_RECORD).rlike(r'\r"\r?\n?\z')
    stripped_col = when(
        has_line_ending, blank_to_null(left(last_col, length(last_col) - 1))
    ).otherwise(last_col)
    df = df.select(*map(quoted, names[:-1]), stripped_col.alias(names[-1]))
    return df.fillna("") if keep_blanks else df


def read_inferred_csv(
    spark: SparkSession, path: str, multiline: bool = True
) -> DataFrame:
    """Like :func:`read_text_csv`, but infer column types from all values."""
    return _materialize_with_inferred_types(read_text_csv(spark, path, multiline))


def normalize_headers(df: DataFrame) -> DataFrame:
    """Replace each non-word character in the column names with an underscore. The resulting names must be unique."""
    return df.toDF(*_normalize_column_names(df.columns, source="The table"))


def load_dataset(
    spark: SparkSession,
    export_dir: str,
    infer: bool = False,
    table_names: Iterable[str] = EXPORT_TABLES,
    multiline: bool = True,
    store: Materializer = materialize_as_table,
) -> ClaimsTables:
    """Load the given tables from an export, with lowercase column names.

    File existence, quoting and required columns are validated for every table before any is parsed.
    With ``infer``, ``store`` materializes the parsed strings, and the returned tables read from that copy.
    """
    raw_dfs = run_in_parallel(
        spark,
        table_names,
        lambda name: _read_export_table(spark, export_dir, name, multiline),
    )
    tables = (
        run_in_parallel(
            spark,
            raw_dfs,
            lambda name: _materialize_with_inferred_types(raw_dfs[name], store),
        )
        if infer
        else raw_dfs
    )
    return ClaimsTables(tables.__getitem__)


def _materialize_with_inferred_types(
    raw_df: DataFrame, store: Materializer = materialize_as_table
) -> DataFrame:
    """Parse the files once, materializing them as Parquet and inferring column types in the same pass."""
    return cast_to_inferred_types(raw_df, store)


def _read_export_table(
    spark: SparkSession, export_dir: str, name: str, multiline: bool
) -> DataFrame:
    path = posixpath.join(export_dir, f"{name}.csv")
    df = read_text_csv(spark, path, multiline)
    columns = [column.lower() for column in df.columns]
    missing = [
        column for column in REQUIRED_COLUMNS.get(name, ()) if column not in columns
    ]
    if missing:
        raise ExportError(f"{path} lacks the required columns {', '.join(missing)}")
    return df.toDF(*columns)


def _read_header(spark: SparkSession, file: str) -> tuple[list[str], str]:
    """Return the original header fields (Spark would rename duplicates) and the raw header with its line ending."""
    text_df = spark.read.text(file, lineSep="\n")
    lines = []

    def iter_lines() -> Iterator[str]:
        while batch := [
            row.value + "\n" for row in text_df.head(4 * len(lines) + 1)[len(lines) :]
        ]:
            lines.extend(batch)
            yield from batch

    reader = csv.reader(iter_lines(), strict=True)
    try:
        header = next(reader, None)
    except csv.Error as error:
        raise ExportError(f"{file} has a broken header: {error}") from error
    if not header:
        raise ExportError(f"{file} has no header")
    return header, "".join(lines[: reader.line_num])


def _normalize_column_names(raw_names: Sequence[str], source: str) -> list[str]:
    seen: dict[str, str] = {}
    names = [clean_column_name(raw_name) for raw_name in raw_names]
    for raw_name, name in zip(raw_names, names):
        if not name:
            raise ExportError(f"{source} has a column without a name")
        if name.lower() in seen:
            raise ExportError(
                f"{source} has the clashing columns {seen[name.lower()]!r} and {raw_name!r}"
            )
        seen[name.lower()] = raw_name
    return names
