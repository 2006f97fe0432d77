"""Validate and combine CSV files from many small senders.

``export_files`` holds one whole file per row: ``file_id``, the ``export_id`` of its directory, ``file_name``
and ``body``. Column order, header spelling, quoting and line endings vary by sender, so each file is parsed
using its own header. Files are validated in the tasks that read them. File bodies are shuffled only to join
with the validation results of their exports, when those are too large to broadcast.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_position,
    array_size,
    bool_and,
    col,
    collect_list,
    concat,
    count,
    element_at,
    explode,
    lit,
    lower,
    map_from_arrays,
    max_by,
    posexplode,
    size,
    sort_array,
    struct,
    substring_index,
    transform,
    when,
)

from claimtally.functions.csv_text import (
    first_record,
    has_field_count,
    split_fields,
    split_records,
)
from claimtally.functions.text import blank_to_null, clean_name
from claimtally.operators.joins import broadcast_if_small, lookup_join
from claimtally.sources.schema import EXPORT_TABLES, REQUIRED_COLUMNS

_STATUS_OK = "ok"


def parse_header_fields(export_files: DataFrame) -> DataFrame:
    """Return one row per header field of each file, with its sanitized column name and a name collision flag."""
    column_name = clean_name(col("raw_name"))
    name_count = count("*").over(Window.partitionBy("file_id", lower(column_name)))
    fields = posexplode(split_fields(col("header"))).alias("index", "raw_name")
    headers = export_files.withColumn("header", first_record(col("body")))
    return headers.select("file_id", fields).select(
        "file_id",
        (col("index") + 1).cast("bigint").alias("position"),
        "raw_name",
        column_name.alias("column_name"),
        (name_count > 1).alias("clashes"),
    )


def inspect_files(
    export_files: DataFrame, table_names: Sequence[str] = EXPORT_TABLES
) -> DataFrame:
    """Return the files of the given tables with their lowercase ``columns`` and validation ``status``.

    The status is the first match among ``empty_file``, ``name_clash``, ``missing_column``, ``bad_row``
    and ``ok``. Malformed quoting, including in the header, is reported as ``bad_row``.
    """
    body, columns = col("body"), col("columns")
    required = _required_columns(col("table_name"))
    status = (
        when(body == "", "empty_file")
        .when(size(array_distinct(columns)) < size(columns), "name_clash")
        .when(size(array_except(required, columns)) > 0, "missing_column")
        .when(has_field_count(body, array_size(columns)), _STATUS_OK)
        .otherwise("bad_row")
    )
    return (
        export_files.filter(
            col("file_name").isin([f"{name}.csv" for name in table_names])
        )
        .withColumn("table_name", substring_index("file_name", ".", 1))
        .withColumn("header", first_record(body))
        .withColumn(
            "columns",
            transform(
                split_fields(col("header")), lambda name: lower(clean_name(name))
            ),
        )
        .withColumn("status", status)
        .drop("header")
    )


def validate_exports(export_files: DataFrame) -> DataFrame:
    """Return the status of each export's five expected files, and whether the export is ``loadable``."""
    return validate_exports_with_metadata(export_files).drop("file_id", "columns")


def validate_exports_with_metadata(export_files: DataFrame) -> DataFrame:
    """Return the :func:`validate_exports` result plus the ``file_id`` and ``columns`` needed to load each file.

    If an export has duplicate file names, the file with the highest id is used.
    """
    exports = export_files.select("export_id").distinct()
    expected = exports.withColumn("table_name", explode(lit(list(EXPORT_TABLES))))
    row_count = when(
        col("status") == _STATUS_OK, size(split_records(col("body"))) - 1
    ).cast("bigint")
    file_statuses = (
        inspect_files(export_files)
        .select(
            "export_id",
            "table_name",
            "file_id",
            "columns",
            "status",
            row_count.alias("row_count"),
        )
        .groupBy("export_id", "table_name")
        .agg(
            *(
                max_by(name, "file_id").alias(name)
                for name in ("file_id", "columns", "status", "row_count")
            )
        )
    )
    return (
        expected.join(file_statuses, ["export_id", "table_name"], "left")
        .fillna({"status": "missing_file"})
        .withColumn(
            "loadable",
            bool_and(col("status") == _STATUS_OK).over(Window.partitionBy("export_id")),
        )
    )


def parse_accepted_records(
    inspected: DataFrame, table_name: str, *passthrough_columns: str
) -> DataFrame:
    """Parse the required columns from one table's valid files, numbering the records within each file.

    The file-level ``passthrough_columns`` come first in each output row.
    """
    fields = col("fields")
    columns = col("columns")
    values = [
        blank_to_null(
            element_at(fields, array_position(columns, name).cast("int"))
        ).alias(name)
        for name in REQUIRED_COLUMNS[table_name]
    ]
    return (
        inspected.filter(
            (col("table_name") == table_name) & (col("status") == _STATUS_OK)
        )
        .select(
            *passthrough_columns,
            "file_id",
            "columns",
            posexplode(split_records(col("body"))).alias("row_no", "record"),
        )
        .filter(col("row_no") > 0)
        # Repartition so that the records of a large file are parsed and written in parallel.
        .repartition("file_id", "row_no")
        .withColumn("fields", split_fields(col("record")))
        .select(*passthrough_columns, "file_id", col("row_no").cast("bigint"), *values)
    )


def get_rejected_files(inspected: DataFrame) -> DataFrame:
    """Return the invalid files with their full contents and the rejection ``reason`` to report to the sender."""
    return inspected.filter(col("status") != _STATUS_OK).select(
        "file_id", "export_id", "file_name", col("status").alias("reason"), "body"
    )


def parse_loadable_records(
    export_files: DataFrame, validation_results: DataFrame, table_name: str
) -> DataFrame:
    """Parse one table, with ``export_id``, from exports that :func:`validate_exports_with_metadata` marked loadable."""
    loadable = validation_results.filter(
        col("loadable") & (col("table_name") == table_name)
    ).drop("export_id")
    files = export_files.filter(col("file_name") == f"{table_name}.csv").join(
        broadcast_if_small(loadable), "file_id"
    )
    return parse_accepted_records(files, table_name, "export_id")


def rejected_exports(
    export_files: DataFrame, validation_results: DataFrame
) -> DataFrame:
    """Return every file of each non-loadable export, with its full contents and the export's ``faulty_files``."""
    error = struct(
        concat("table_name", lit(".csv")).alias("file_name"),
        col("status").alias("reason"),
    )
    invalid_files = validation_results.filter(col("status") != _STATUS_OK)
    export_errors = invalid_files.groupBy("export_id").agg(
        sort_array(collect_list(error)).alias("faulty_files")
    )
    return lookup_join(
        export_files, export_errors, ["export_id"], spread_by=["file_id"]
    )


def _required_columns(table_name: Column) -> Column:
    columns = array(*(lit(list(names)) for names in REQUIRED_COLUMNS.values()))
    return map_from_arrays(lit(list(REQUIRED_COLUMNS)), columns)[table_name]
