"""Tests that the CSV reader either returns exactly what was written or raises an error."""

import csv
import gzip
import random
from unittest import mock

import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from claimtally.operators.lineage import materialize_as_table, store_and_summarize
from claimtally.sources import column_types
from claimtally.sources.column_types import cast_to_inferred_types
from claimtally.sources.csv_files import (
    load_dataset,
    normalize_headers,
    read_inferred_csv,
    read_text_csv,
)
from claimtally.sources.csv_quoting import validate_quoting
from claimtally.sources.schema import ExportError
from tests.small_export import write_export
from tests.support import assert_same_rows, make_df, rows_of, settings

SMALL_PARTITION_CONF = {"spark.sql.files.maxPartitionBytes": "700"}

# Synthetic edge-case values.
VALUES = [
    "plain",
    " padded ",
    "007",
    "NaN",
    "NULL",
    "#hash",
    "a,b",
    '"',
    'say "hi"',
    "back\\",
    '\\"',
    "\t",
    "\n",
    "one\ntwo",
    "dos\r\nline",
    "lone\rreturn",
    'looks,like\n"a",record\nof,its own\n',
    "ñ€\U0001f600",
    "many\n" * 300,
    "long " * 9000,
    None,
]


@pytest.fixture(params=[{}, SMALL_PARTITION_CONF], ids=["whole files", "blocks"])
def read(request, spark):
    """Yield a CSV reader with default or tiny splits, so quote validation also sees fields spanning many splits."""
    with settings(spark, request.param):
        yield lambda path, **options: read_text_csv(spark, str(path), **options)


def write(path, rows, **dialect):
    with open(path, "w", newline="", encoding="utf-8") as file:
        csv.writer(file, **dialect).writerows(rows)
    return path


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_round_trip_preserves_values(read, tmp_path, line_end, quoting):
    rng = random.Random(3)
    rows = [(value, "x", value) for value in VALUES]
    rows += [tuple(rng.choices(VALUES[:-3], k=3)) for _ in range(300)]
    header = ("A b", "c.d", "fee ($)")
    df = read(
        write(
            tmp_path / "t.csv",
            [header, *rows],
            lineterminator=line_end,
            quoting=quoting,
        )
    )
    assert df.columns == ["A_b", "c_d", "fee____"]
    assert_same_rows(rows_of(df), rows)


def test_reads_directory_as_single_table(read, tmp_path):
    (tmp_path / "a.csv").write_bytes('﻿id,"two\nlines"\n1,x\n'.encode())
    (tmp_path / "b.csv").write_bytes(b'id,"two\nlines"\nid,"two\nlines"\n2,y')
    (tmp_path / "c.csv").write_bytes(b'id,"two\nlines"\n')
    (tmp_path / "d.csv.gz").write_bytes(gzip.compress(b'id,"two\nlines"\n3,z\n'))
    (tmp_path / "_SUCCESS").write_bytes(b"")
    assert_same_rows(
        rows_of(read(tmp_path)),
        [("1", "x"), ("id", "two\nlines"), ("2", "y"), ("3", "z")],
    )


def test_rejects_files_with_mismatched_headers(read, tmp_path):
    write(tmp_path / "a.csv", [("id", "name"), ("1", "the longer file")])
    write(tmp_path / "b.csv", [("name", "id"), ("x", "2")])
    with pytest.raises(Exception, match="b.csv"):
        read(tmp_path).collect()


@pytest.mark.parametrize("record", ["1,2", "1,2,3,4", '1,"cut off'])
def test_malformed_row_fails_regardless_of_column_pruning(read, tmp_path, record):
    path = tmp_path / "ledger.csv"
    path.write_text(f"a,b,c\n1,2,3\n{record}\n")
    for action in (lambda df: df.select("a").collect(), lambda df: df.count()):
        with pytest.raises(Exception, match="ledger.csv"):
            action(read(path))


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_preserves_quoted_carriage_return_at_end_of_record(read, tmp_path, line_end):
    rows = [
        ("x", value)
        for value in [
            *VALUES,
            "ends\r",
            "\r",
            'quote"\r',
            "\r\n\r",
            "long " * 300_000 + "\r",
        ]
        * 2
    ]
    fields = (
        (
            value
            if value and value.isalnum()
            else '"' + (value or "").replace('"', '""') + '"'
        )
        for _, value in rows
    )
    (tmp_path / "t.csv").write_bytes(
        line_end.join(["a,b", *(f"x,{field}" for field in fields)]).encode()
    )
    assert_same_rows(rows_of(read(tmp_path / "t.csv")), rows)


@pytest.mark.parametrize("multiline", [True, False])
@pytest.mark.parametrize(
    ("text", "rows"),
    [
        ("a,b,c\n1,2,3\n\n4,5,6\n\n", [("1", "2", "3"), ("4", "5", "6")]),
        ("a,b,c\r\n1,2,3\r\n\r\n4,5,\r\n\r\n", [("1", "2", "3"), ("4", "5", None)]),
        ('a,b,c\n1,5" tube,3\n4,"5",6"\n', [("1", '5" tube', "3"), ("4", "5", '6"')]),
        ("a,b,c\n1,2,12.50\r\n", [("1", "2", "12.50")]),
        ('a,b,c\r\n1,2,"x\r"\r\n4,5,y\r\n', [("1", "2", "x\r"), ("4", "5", "y")]),
    ],
)
def test_handles_blank_lines_literal_quotes_and_mixed_line_endings(
    read, tmp_path, multiline, text, rows
):
    (tmp_path / "t.csv").write_bytes(text.encode())
    df = read(tmp_path / "t.csv", multiline=multiline)
    assert (rows_of(df), df.count()) == (rows, len(rows))


# Deliberately malformed records.
@pytest.mark.parametrize("multiline", [True, False])
@pytest.mark.parametrize(
    "broken", ['1,2,"open', '1,"x"y,3', '1,2,"open\n1,2,"sound"', '1,5" tube,"open""']
)
def test_malformed_quoting_raises_instead_of_dropping_rows(
    read, tmp_path, multiline, broken
):
    (tmp_path / "sound.csv").write_text('a,b,c\n"1",2,3\n')
    (tmp_path / "ledger.csv").write_text(f"a,b,c\n{broken}\n" + "4,5,6\n" * 1000)
    with pytest.raises(ExportError, match="ledger.csv has a quote"):
        read(tmp_path, multiline=multiline)


def max_window_partition_size(plan, spark) -> int:
    """Return the row count of the largest window partition in a logical plan."""
    children = [plan.children().apply(index) for index in range(plan.children().size())]
    sizes = [max_window_partition_size(child, spark) for child in children]
    if plan.nodeName() == "Window":
        df = DataFrame(
            spark._jvm.org.apache.spark.sql.classic.Dataset.ofRows(
                spark._jsparkSession, *children
            ),
            spark,
        )
        keys = [
            plan.partitionSpec().apply(index).name()
            for index in range(plan.partitionSpec().size())
        ]
        sizes += [group["count"] for group in df.groupBy(*keys).count().collect()]
    return max(sizes, default=0)


def test_large_file_quoting_is_validated_per_split(spark, tmp_path):
    path = write(
        tmp_path / "t.csv", [("a", "b"), *[("x,y", 'one\n"two"\nthree')] * 1000]
    )
    df_class = type(spark.range(0))
    with settings(spark, SMALL_PARTITION_CONF):
        with mock.patch.object(
            df_class, "collect", autospec=True, side_effect=df_class.collect
        ) as collect_spy:
            assert not validate_quoting(spark, str(path), multiline=True)
        assert (
            0
            < max_window_partition_size(
                collect_spy.call_args.args[0]._jdf.queryExecution().analyzed(), spark
            )
            < 100
        )


def test_rejects_embedded_newline_when_multiline_is_disabled(read, tmp_path):
    with pytest.raises(ExportError, match="end of a line"):
        read(write(tmp_path / "t.csv", [("a", "b"), ("x", "1\n2,3")]), multiline=False)


def test_reads_multiline_header(read, tmp_path):
    df = read(write(tmp_path / "t.csv", [("a\n" * 100, "b"), ("1", "2")]))
    assert (df.columns, rows_of(df)) == (["a_" * 100, "b"], [("1", "2")])


@pytest.mark.parametrize(
    ("header", "message"),
    [
        ("a b,A-B", "'a b' and 'A-B'"),
        ("id,id", "clashing"),
        ("id,", "without a name"),
        ('id,"name', "broken header"),
    ],
)
def test_rejects_invalid_headers(spark, tmp_path, header, message):
    (tmp_path / "t.csv").write_text(f"{header}\n1,2\n")
    with pytest.raises(ExportError, match=message):
        read_text_csv(spark, str(tmp_path / "t.csv"))


def test_keep_blanks_preserves_empty_strings_in_single_line_mode(spark, tmp_path):
    path = write(tmp_path / "t.csv", [("a", "b"), ("", "x,y"), ("z", "")])
    df = read_text_csv(spark, str(path), multiline=False, keep_blanks=True)
    assert_same_rows(rows_of(df), [("", "x,y"), ("z", "")])


def test_normalize_headers_preserves_case_and_unicode_letters(spark):
    assert normalize_headers(
        make_df(spark, "`A B` int, `año` int", [(1, 2)])
    ).columns == ["A_B", "año"]


def test_infers_type_only_when_all_values_match(spark, tmp_path):
    columns = {
        "whole": (["-12", "7", ""], "bigint"),
        "money": (["12.5", "-0.125", "3"], "decimal(5,3)"),
        "huge": (["9" * 25, "1", "2"], "decimal(25,0)"),
        "too_long": (["9" * 39, "1", "2"], "string"),
        "day": (["2020-02-29", "", "1961-01-01"], "date"),
        "time": (["2020-02-29T23:00:00Z", "", ""], "timestamp"),
        "code": (["007", "7", "8"], "string"),
        "comma": (["12,50", "1", "2"], "string"),
        "not_a_number": (["NaN", "1.5", "2"], "string"),
        "bad_day": (["2021-02-29", "2021-02-28", ""], "string"),
        "mixed": (["2020-02-29", "2020-02-29T23:00:00Z", ""], "string"),
        "blank": (["", "", ""], "string"),
    }
    path = write(
        tmp_path / "t.csv", [columns, *zip(*(values for values, _ in columns.values()))]
    )
    df = read_inferred_csv(spark, str(path))
    assert df.dtypes == [(name, data_type) for name, (_, data_type) in columns.items()]
    assert [values.count(None) for values in zip(*rows_of(df))] == [
        v.count("") for v, _ in columns.values()
    ]


def test_empty_table_keeps_string_types(spark):
    assert cast_to_inferred_types(make_df(spark, "a string", [])).dtypes == [
        ("a", "string")
    ]


def test_type_inference_does_not_scan_materialized_table(spark, tmp_path):
    def materialize_unreadable(df):
        return materialize_as_table(df).filter(
            "raise_error('the parsed copy was read') IS NULL"
        )

    tables = load_dataset(
        spark,
        write_export(tmp_path / "export"),
        infer=True,
        store=materialize_unreadable,
    )
    assert {("start", "timestamp"), ("total_claim_cost", "decimal(6,2)")} < set(
        tables.encounters.dtypes
    )


@pytest.mark.parametrize(
    "store", [materialize_as_table, lambda df: df], ids=["eager", "lazy"]
)
@pytest.mark.parametrize(
    ("rows", "types"),
    [
        ([], ["string", "string"]),
        ([(None, "")] * 3, ["string", "string"]),
        ([("007", "plain")] * 2 + [("", None)], ["string", "string"]),
        ([("1", "2020-02-29")] * 20 + [(None, "")], ["bigint", "date"]),
        ([("1", "2020-02-29")] * 20 + [("-0.125", "N/A")], ["decimal(5,3)", "string"]),
    ],
)
def test_materialization_preserves_inferred_types_and_values(spark, store, rows, types):
    raw_df = make_df(spark, "`a.ñ` string, cls string", rows).repartition(5)
    typed_df = cast_to_inferred_types(raw_df, store)
    assert typed_df.dtypes == list(zip(raw_df.columns, types))
    assert_same_rows(rows_of(typed_df), rows_of(cast_to_inferred_types(raw_df)))


def test_full_inference_pass_skips_columns_starting_with_text(spark):
    raw_df = make_df(
        spark, "note string, amount string", [("plain", "1"), ("2", "2.5")]
    )
    with mock.patch.object(
        column_types, "store_and_summarize", side_effect=store_and_summarize
    ) as summarize_spy:
        typed_df = cast_to_inferred_types(raw_df, materialize_as_table)
    assert typed_df.dtypes == [("note", "string"), ("amount", "decimal(2,1)")]
    input_df, _, summary_expr = summarize_spy.call_args.args
    assert input_df.agg(summary_expr).schema[0].dataType.names == ["amount"]


def test_type_inference_considers_last_row(spark, tmp_path):
    header = ("text", "fraction", "day", "late", "whole")
    rows = [("1", "1", "2020-02-29", "", "1")] * 5000 + [
        ("N/A", "10.25", "2021-02-29", "7", "")
    ]
    df = read_inferred_csv(spark, str(write(tmp_path / "t.csv", [header, *rows])))
    assert df.dtypes == list(
        zip(header, ["string", "decimal(4,2)", "string", "bigint", "bigint"])
    )
    assert_same_rows(
        rows_of(df),
        [("1", 1, "2020-02-29", None, 1)] * 5000
        + [("N/A", 10.25, "2021-02-29", 7, None)],
    )


def test_model_fit_and_transform_work_after_type_inference(spark, tmp_path):
    df = read_inferred_csv(
        spark, str(write(tmp_path / "t.csv", [("x", "label"), (1, 2), (2, 4), (3, 6)]))
    )
    features_df = VectorAssembler(inputCols=["x"], outputCol="features").transform(df)
    predictions_df = LinearRegression().fit(features_df).transform(features_df)
    assert_same_rows(
        rows_of(predictions_df.select("x", "prediction")), [(1, 2), (2, 4), (3, 6)]
    )
