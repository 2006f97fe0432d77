import pytest
from pyspark.sql.functions import col

from claimtally.llm.text_joins import join_findings, split_by_bloom_filter
from tests.support import LARGE_DATA_CONF, assert_same_rows, make_df, rows_of, settings


@pytest.mark.parametrize(("max_blocks", "most_passed"), [(100, 20_400), (1, 60_000)])
def test_bloom_filter_has_no_false_negatives_even_when_undersized(
    spark, max_blocks, most_passed
):
    df = spark.range(100_000)
    candidates_df, unmatched_df = split_by_bloom_filter(
        df, df.filter("id % 5 = 0"), "id", max_blocks
    )
    assert unmatched_df.filter("id % 5 = 0").isEmpty()
    assert candidates_df.count() == 100_000 - unmatched_df.count() <= most_passed


@pytest.mark.parametrize("plans", [{}, LARGE_DATA_CONF], ids=["broadcast", "screened"])
@pytest.mark.parametrize(
    "found", [{}, {7: "hot", 12: "once", 999: "unknown"}], ids=["nothing", "some"]
)
def test_findings_join_to_exactly_the_matching_rows(spark, plans, found):
    ids = [*range(300), *[7] * 300, None, None]
    docs = make_df(
        spark,
        "doc_id long, _key int, note int, _block int, _bitmap int",
        [(n, 1, 0, 2, 3) for n in ids],
    )
    findings = make_df(spark, "id long, note string", list(found.items()))
    expected = [(n, 1, 2, 3, found.get(n)) for n in ids]
    with settings(spark, plans):
        assert_same_rows(
            rows_of(join_findings(docs, col("doc_id"), findings)), expected
        )
        matched_df = join_findings(docs, col("doc_id"), findings, only_found=True)
        assert_same_rows(rows_of(matched_df), [row for row in expected if row[-1]])
