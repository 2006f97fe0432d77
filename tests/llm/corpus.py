"""Small synthetic test corpora and pure-Python reference text helpers."""

import random
import re
import string
from collections.abc import Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from claimtally import plain_sql
from tests.support import assert_same_rows, make_df, rows_of, sample_dir

Document = tuple[int | None, str | None]

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SCHEMAS = {
    "documents": {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    },
    "labels": {"doc_id": "int64", "quality": "int32", "toxic": "int32"},
    "embeddings": {
        "vec_id": "int64",
        "embedding": pa.list_(pa.float32()),
        "label": "int32",
    },
}


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER)


def make_random_words(
    rng: random.Random, num_words: int, alphabet: str = "abcdefghilmnoprstué"
) -> list[str]:
    return [
        "".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(num_words)
    ]


def make_random_text(
    rng: random.Random, num_words: int, alphabet: str = "abcdefghilmnoprstué"
) -> str:
    """Generate random text with about eight words per sentence."""
    words = make_random_words(rng, num_words, alphabet)
    return (
        " ".join(word + "." * (rng.random() < 0.125) for word in words).rstrip(".")
        + "."
    )


def make_edge_case_documents() -> list[Document]:
    """Generate null, empty, blank and very long texts; null, negative and duplicate IDs; and duplicate rows."""
    rng = random.Random(11)
    duplicate_text = make_random_text(rng, 80)
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c"),
        (9004, "one"),
        (9005, "x" * 300_000),
        (9006, make_random_text(rng, 60_000)),
        (9007, "\x00 a\u00a0b \U0001f600\U0001f600 \u212a İ \u2028 中文 \x1c"),
        (9008, duplicate_text),
        (9008, duplicate_text),
        (9009, make_random_text(rng, 70)),
        (9009, make_random_text(rng, 75)),
        (None, make_random_text(rng, 90)),
        (None, None),
        (-5, make_random_text(rng, 60)),
    ]


def documents(spark: SparkSession, rows: Sequence[Document]) -> DataFrame:
    return make_df(spark, "doc_id long, text string", rows).repartition(3)


def sample_rows(table: str, scale: str = "sf0.01") -> list[dict]:
    return pq.read_table(Path(sample_dir(scale), f"{table}.parquet")).to_pylist()


def write_corpus(data_dir: Path, **tables: Sequence[dict]) -> str:
    """Write the corpus as Parquet and return its directory. Omitted tables are empty and omitted columns are null."""
    for name, columns in _SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), pa.schema(columns)),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def assert_matches_sql(result: DataFrame, data_dir: str, query_name: str) -> None:
    with duckdb.connect() as connection:
        connection.read_parquet(str(Path(data_dir, "documents.parquet"))).create_view(
            "documents"
        )
        expected = connection.sql(plain_sql.load_sql_files(["llm"])[query_name])
        assert result.columns == expected.columns
        assert_same_rows(rows_of(result), expected.fetchall())


def compute_component_ids(
    ids: Sequence[int | None], edges: Sequence[tuple[int, int]]
) -> list[int | None]:
    """Return the minimum ID in each row's connected component. ``edges`` are pairs of row indices."""
    components = [{row} for row in range(len(ids))]
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            for row in merged:
                components[row] = merged
    return [
        min((ids[row] for row in component if ids[row] is not None), default=None)
        for component in components
    ]
