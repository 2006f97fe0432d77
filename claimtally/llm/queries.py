"""Queries that run the corpus operators with production settings on the full tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    sort_array,
    transform,
)

from claimtally.llm import (
    byte_pairs,
    languages,
    licenses,
    mixing,
    passages,
    personal_data,
    quality,
    toxicity,
)
from claimtally.llm.license_notices import BASE_PHRASES, STANDARD_NOTICES
from claimtally.llm.near_duplicates import NearDuplicates
from claimtally.llm.similar_vectors import group_similar_vectors
from claimtally.sources.tables import open_tables

SOURCE_WEIGHTS = (5, 2, 1)
VOCABULARY_FILE = "byte_bpe_50k.tiktoken"


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count sampled from each document for a corpus-sized mix with source weights 5, 2, 1."""
    plan = mixing.plan_mix(
        _load_documents(spark, data_dir), mixing.cyclic_weights(SOURCE_WEIGHTS)
    )
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "rate",
        "copies",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the quality rules."""
    quality_df = quality.judge_quality(
        _load_documents(spark, data_dir).select("doc_id", "text")
    ).drop("text")
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    reordered_df = quality_df.select(
        *leading_cols,
        *(name for name in quality_df.columns if name not in leading_cols),
    )
    return reordered_df.withColumn("failed_rules", array_join("failed_rules", ","))


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token IDs and decoded bytes."""
    vocabulary = byte_pairs.Vocabulary.read(VOCABULARY_FILE, tokenizer_dir)
    encoded_df = byte_pairs.round_trip(
        _load_documents(spark, data_dir), vocabulary, keep_ids=False
    )
    return encoded_df.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without previously seen passages, with counts of passages and bytes removed."""
    deduplicated_df = passages.remove_repeated_passages(
        _load_documents(spark, data_dir)
    )
    return deduplicated_df.select(
        "doc_id",
        size("removed").cast("long").alias("n_removed"),
        "removed_bytes",
        "text",
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses declared in each document and the positions of exact base phrase matches."""
    base_notice_ids = [STANDARD_NOTICES.index(phrase) for phrase in BASE_PHRASES]
    base_matches = F.filter(
        "matches", lambda match: match.exact & match.notice.isin(base_notice_ids)
    )
    return licenses.scan_licenses(_load_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size(base_matches).cast("long").alias("n_base"),
        array_min(base_matches["first_word"]).alias("first_word"),
        array_max(base_matches["first_word"]).alias("last_word"),
        array_join(sort_array(array_distinct(base_matches["label"])), ",").alias(
            "base_labels"
        ),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, linking texts at 75% Jaccard similarity of five-word shingles."""
    return NearDuplicates(_load_documents(spark, data_dir)).components()


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count and component at cosine 0.95, and whether it is the representative."""
    grouped_df = group_similar_vectors(open_tables(spark, data_dir)["embeddings"])
    return grouped_df.select("vec_id", "n_links", "component_id", "kept")


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = _load_documents(spark, data_dir).withColumn("held_out", _is_held_out())
    model = languages.fit_languages(docs.filter(~col("held_out")))
    return languages.identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score", "rejected"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out the labels of a quarter of the documents from training."""
    docs = _load_documents(spark, data_dir).withColumn("held_out", _is_held_out())
    model = toxicity.fit_toxicity(
        docs, open_tables(spark, data_dir)["labels"].filter(~_is_held_out())
    )
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", "held_out", "score", "predicted"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII as ``kind:start:end`` spans, with counts and a digest for the seed types."""

    def filter_spans(*pii_types: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*pii_types))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return personal_data.find_personal_data(_load_documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in personal_data.SEED_PII_TYPE_NAMES
        ),
        sha2(format_spans(filter_spans(*personal_data.SEED_PII_TYPE_NAMES)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("spans")).alias("spans"),
    )


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_tables(spark, data_dir)["documents"]


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
