"""Read and write reports as dashboard CSV: a header, sorted rows, and numbers in plain decimal notation."""

import posixpath
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    call_function,
    col,
    lit,
    monotonically_increasing_id,
    when,
)
from pyspark.sql.types import FractionalType

from claimtally.functions.text import quoted
from claimtally.operators.lineage import new_checkpoint_path
from claimtally.operators.ordered import running_sum, with_window_measures
from claimtally.operators.parallel import run_in_parallel
from claimtally.sources.files import copy_file, glob, is_directory, rename

# At least one decimal place, no further trailing zeros, and no scientific notation: 16302592.0, 3.25.
_NUMBER_FORMAT = "0.0" + "#" * 30


def report_path(out_dir: str, name: str) -> str:
    """Return a report's path: a directory of part files, or a single file if the report is published."""
    return posixpath.join(out_dir, f"{name}.csv")


def write_csv(
    df: DataFrame, out_dir: str, name: str, compression: str | None = None
) -> None:
    """Overwrite ``<name>.csv`` with one UTF-8 file per partition, each with a header. Strings are written verbatim."""
    df.write.csv(
        report_path(out_dir, name),
        mode="overwrite",
        compression=compression,
        header=True,
        escape='"',
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def write_report_csv(
    report: DataFrame, out_dir: str, name: str, single_file: bool = False
) -> None:
    """Write a sorted report so that reading its part files in name order preserves the row order.

    File names are deterministic (``part-000000.csv`` onward), so that a dashboard can reference them.
    Use ``single_file`` only for a report that stays small regardless of input size.
    """
    fractional_cols = [
        field.name
        for field in report.schema
        if isinstance(field.dataType, FractionalType)
    ]
    formatted = report.withColumns(
        {
            column: _format_plain_number(col(quoted(column)))
            for column in fractional_cols
        }
    )
    write_csv(formatted.coalesce(1) if single_file else formatted, out_dir, name)
    part_files = glob(
        report.sparkSession, posixpath.join(report_path(out_dir, name), "part-*")
    )
    for index, path in enumerate(sorted(part_files, key=len)):
        rename(
            report.sparkSession,
            path,
            posixpath.join(posixpath.dirname(path), f"part-{index:06d}.csv"),
        )


def publish_report_files(reports: Mapping[str, DataFrame], out_dir: str) -> None:
    """Publish small sorted reports as single ``<name>.csv`` files, leaving the rest of ``out_dir`` untouched.

    Reports are staged in the shared checkpoint directory, so no existing file is overwritten unless all succeed.
    """
    spark = next(iter(reports.values())).sparkSession
    for name in reports:
        if is_directory(spark, report_path(out_dir, name)):
            raise IsADirectoryError(
                f"{report_path(out_dir, name)} is a folder; publish somewhere else"
            )
    staging_dir = new_checkpoint_path(spark, "dashboard")
    run_in_parallel(
        spark,
        reports,
        lambda name: write_report_csv(
            reports[name], staging_dir, name, single_file=True
        ),
    )
    for name in reports:
        (part_file,) = glob(
            spark, posixpath.join(report_path(staging_dir, name), "part-*")
        )
        copy_file(spark, part_file, report_path(out_dir, name))


def read_published_fields(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """Read a published file and unpivot it to ``file_name``, 1-based ``row_no``, ``column_name`` and ``value``."""
    report = read_report_csv(spark, out_dir, name).coalesce(1)
    numbered = report.withColumns(
        {"file_name": lit(f"{name}.csv"), "row_no": monotonically_increasing_id() + 1}
    )
    return numbered.unpivot(["file_name", "row_no"], None, "column_name", "value")


def read_report_csv(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """Read a report CSV with all columns as strings."""
    return spark.read.csv(
        report_path(out_dir, name),
        header=True,
        escape='"',
        multiLine=True,
        lineSep="\n",
    )


def read_numbered_report(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """Like :func:`read_report_csv`, but add ``row_no``, ordered by file name and then position within the file."""
    report = read_report_csv(spark, out_dir, name)
    with_position = report.withColumns(
        {"_file": col("_metadata.file_name"), "_record": monotonically_increasing_id()}
    )
    numbered = with_window_measures(
        with_position, [], ["_file", "_record"], row_no=running_sum(lit(1))
    )
    return numbered.select("row_no", *report.columns)


def _format_plain_number(number: Column) -> Column:
    without_negative_zero = when(number == 0, 0).otherwise(number)
    return call_function("format_number", without_negative_zero, lit(_NUMBER_FORMAT))
