"""Turn raw documents into training tokens: filter, deduplicate, mask, mix and encode.

Each stage takes a session, the previous stage's output, and the data directory. Its result is written as Parquet
to the shared checkpoint directory, so losing an executor forces at most part of one stage to be recomputed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from claimtally.llm import byte_pairs, mixing, personal_data, quality
from claimtally.llm.near_duplicates import NearDuplicates
from claimtally.llm.queries import SOURCE_WEIGHTS, VOCABULARY_FILE
from claimtally.operators.lineage import materialize_as_table
from claimtally.sources.tables import open_tables


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass the quality rules."""
    return quality.drop_low_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each cluster of exact and near duplicates."""
    return NearDuplicates(docs).deduplicated()


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``."""
    return personal_data.mask_personal_data(docs).withColumn(
        "n_chars", length("text").cast("long")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, up to three copies each. Copies keep the original ID."""
    return mixing.mix_sources(docs, mixing.cyclic_weights(SOURCE_WEIGHTS))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as token IDs, with SHA-256 digests of the IDs and the decoded text."""
    encoded = byte_pairs.round_trip(docs, byte_pairs.Vocabulary.read(VOCABULARY_FILE))
    return encoded.select(
        "doc_id",
        "lang",
        "source",
        "n_tokens",
        "token_ids",
        "ids_sha256",
        "decoded_sha256",
    )


STAGES = [
    ("quality_rules", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", mask_personal_data),
    ("source_mix", mix_sources),
    ("byte_pair_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table of a data directory."""
    docs = open_tables(spark, sf_dir)["documents"]
    for _, stage in STAGES:
        docs = materialize_as_table(stage(spark, docs, sf_dir))
    return docs
