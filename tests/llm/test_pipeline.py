"""Tests for the corpus pipeline and behavior shared by all operators. All personal data is synthetic."""

import hashlib
import os
import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from claimtally.catalog import get_topic_queries
from claimtally.llm import (
    byte_pairs,
    languages,
    licenses,
    mixing,
    passages,
    personal_data,
    quality,
    queries,
    toxicity,
)
from claimtally.llm.near_duplicates import NearDuplicates
from claimtally.llm.similar_vectors import group_similar_vectors
from claimtally.operators.lineage import materialize_as_table
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    make_random_text,
    write_corpus,
)
from tests.support import make_df

pytestmark = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no vocabularies"
)

CLASHING_NAMES = [
    *(
        "_key",
        "_salt",
        "_fields",
        "_cuts",
        "row",
        "document",
        "key",
        "node",
        "label",
        "col",
        "a.b",
        "rank",
    ),
    *(
        "SIZE",
        "copies",
        "target",
        "score",
        "kept",
        "spans",
        "matches",
        "n_words",
        "removed",
        "token_ids",
        "n_links",
    ),
]
ROW_PRESERVING_TRANSFORMS = {
    "plan_mix": lambda docs: mixing.plan_mix(docs, mixing.cyclic_weights([1])),
    "mix_sources": lambda docs: mixing.mix_sources(docs, mixing.cyclic_weights([1])),
    "judge_quality": quality.judge_quality,
    "drop_low_quality": quality.drop_low_quality,
    "encode": lambda docs: byte_pairs.encode(
        docs, byte_pairs.Vocabulary.read(queries.VOCABULARY_FILE)
    ),
    "remove_repeated_passages": passages.remove_repeated_passages,
    "scan_licenses": licenses.scan_licenses,
    "deduplicated": lambda docs: NearDuplicates(docs).deduplicated(),
    "group_similar_vectors": group_similar_vectors,
    "identify_languages": lambda docs: languages.identify_languages(
        docs, languages.fit_languages(docs)
    ),
    "find_personal_data": personal_data.find_personal_data,
    "mask_personal_data": personal_data.mask_personal_data,
    "score_toxicity": lambda docs: toxicity.score_toxicity(
        docs, toxicity.fit_toxicity(docs, docs, toxicity.TrainingSettings(steps=2))
    ),
}


@pytest.mark.parametrize("name", ROW_PRESERVING_TRANSFORMS)
def test_extra_columns_are_preserved_or_overwritten_by_output_columns(spark, name):
    rng = random.Random(12)
    schema = "doc_id long, vec_id long, toxic int, text string, embedding array<float>, lang string, source string"
    base_df = make_df(
        spark,
        schema,
        [
            (n, n, n % 2, make_random_text(rng, 60), [1.0, float(n)], "en", "web")
            for n in range(3)
        ],
    )
    result_df = ROW_PRESERVING_TRANSFORMS[name](
        base_df.withColumns({extra: lit("extra") for extra in CLASHING_NAMES})
    )
    names = [column.lower() for column in result_df.columns]
    assert len(set(names)) == len(names) and {
        extra.lower() for extra in CLASHING_NAMES
    } <= set(names)
    rows = result_df.collect()
    assert len(rows) == 3
    for column, dtype in result_df.dtypes:
        assert (
            column not in CLASHING_NAMES
            or dtype != "string"
            or all(row[column] == "extra" for row in rows)
        )


@pytest.mark.parametrize(
    "query", [*get_topic_queries("llm").values(), corpus_pipeline.run]
)
def test_empty_tables_give_empty_results(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []


@pytest.mark.parametrize("query", get_topic_queries("llm").values())
def test_each_all_null_row_produces_an_output_row(spark, tmp_path, query):
    null_rows = [{}, {}]
    assert (
        len(
            query(
                spark,
                write_corpus(
                    tmp_path,
                    documents=null_rows,
                    labels=null_rows,
                    embeddings=null_rows,
                ),
            ).collect()
        )
        == 2
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_every_stage_handles_edge_case_documents(spark, name, stage):
    null_columns = {
        **dict.fromkeys(["lang", "source"], lit(None).cast("string")),
        "n_chars": lit(None).cast("long"),
    }
    docs = documents(spark, make_edge_case_documents()).withColumns(
        {**null_columns, "kept": lit("extra")}
    )
    assert len(stage(spark, docs, "unused").collect()) == {
        "quality_rules": 7,
        "near_duplicates": 13,
    }.get(name, 14)


def test_each_stage_produces_expected_output(spark, tmp_path):
    rng = random.Random(13)
    texts = [make_random_text(rng, 100) for _ in range(60)]
    texts[0] += " Write to ann@example.com today."
    texts += ["too short", "again and " * 50, texts[1], texts[2] + " A postscript."]
    rows = [
        {"doc_id": n, "text": text, "lang": "en", "source": "ab"[n >= 10]}
        for n, text in enumerate(texts)
    ]
    data_dir = write_corpus(tmp_path, documents=rows)

    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    results = []
    input_dtypes = docs.dtypes
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize_as_table(stage(spark, docs, data_dir))
        assert docs.dtypes == input_dtypes
        results.append(docs.orderBy("doc_id").collect())
    filtered, deduplicated, masked, mixed = results
    assert [row.doc_id for row in filtered] == [*range(60), 62, 63]
    assert [row.doc_id for row in deduplicated] == list(range(60))
    assert [row.text for row in masked] == [
        texts[0].replace("ann@example.com", "[EMAIL]"),
        *texts[1:60],
    ]
    assert all(row.n_chars == len(row.text) for row in masked)
    copies = Counter(row.doc_id for row in mixed)
    assert {copies[n] for n in range(10)} == {3} and {
        copies[n] for n in range(10, 60)
    } == {0, 1}

    encoded = corpus_pipeline.run(spark, data_dir).orderBy("doc_id").collect()
    assert [row.decoded_sha256 for row in encoded] == [
        hashlib.sha256(row.text.encode()).hexdigest() for row in mixed
    ]
    assert all(row.n_tokens == len(row.token_ids) > 0 for row in encoded)
