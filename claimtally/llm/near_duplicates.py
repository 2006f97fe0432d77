"""Exact near-duplicate detection on word shingles.

Each text is represented by its set of word shingles. Words are split on ASCII whitespace, and shingles are compared
by 64-bit hash, ignoring ASCII case. A text shorter than the shingle size forms a single shingle. Null or blank texts
have an empty set and match nothing. Identical sets are deduplicated before the similarity join.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    isnull,
    least,
    monotonically_increasing_id,
    struct,
    to_json,
)

from claimtally.llm.columns import with_lookup_columns, document_key, with_struct_fields
from claimtally.llm.components import propagate_component_min
from claimtally.llm.set_join import SetSimilarityJoin
from claimtally.llm.shingles import (
    SimilaritySettings,
    filter_candidate_sets,
    set_elements,
    set_summary,
)
from claimtally.llm.text_joins import join_findings
from claimtally.operators.joins import lookup_join
from claimtally.operators.lineage import materialize_as_table


class NearDuplicates:
    """The near-duplicate graph of a corpus. ``boundary`` is passed to :class:`SetSimilarityJoin`."""

    def __init__(
        self,
        docs: DataFrame,
        similarity: SimilaritySettings = SimilaritySettings(),
        *,
        boundary: int | None = None
    ):
        spark = docs.sparkSession
        texts = docs.select(document_key().alias("document"), "text")
        self._docs = docs
        self._members = materialize_as_table(
            with_struct_fields(texts, set_summary(spark, similarity)).drop("text")
        )
        self._classes = materialize_as_table(
            self._members.filter(col("size") > 0)
            .groupBy("fingerprint", "size", "screened")
            .agg(F.min("document").alias("first"), count("*").alias("rows"))
            .withColumn("node", monotonically_increasing_id())
        )
        candidates = filter_candidate_sets(docs, self._classes, similarity).select(
            "first", "node"
        )
        candidate_texts = join_findings(
            texts, col("document"), candidates, only_found=True, spread_by="document"
        )
        representatives = candidate_texts.dropDuplicates(["node"])
        shingle_sets = materialize_as_table(
            representatives.select(
                "node", set_elements(spark, similarity).alias("elements")
            )
        )
        self._join = SetSimilarityJoin(shingle_sets, similarity.percent, boundary)

    def classes(self) -> DataFrame:
        """Return each row's ``doc_id`` and ``class_id``, the minimum id among documents with the same shingle set."""
        return self._labelled(self._classes.filter(col("rows") > 1)).select(
            "document.doc_id", col("first.doc_id").alias("class_id")
        )

    def links(self) -> DataFrame:
        """Return all similar pairs of :meth:`classes`: ``class_id``, ``other_class_id``, ``intersection``, ``union``.

        A group of n distinct near-duplicates has up to n (n - 1) / 2 pairs. :meth:`components` avoids enumerating them.
        """
        pairs = self._join.pairs()
        for node_col, doc_col in (("node", "a"), ("other", "b")):
            class_ids = self._classes.select(
                col("node").alias(node_col), col("first").alias(doc_col)
            )
            pairs = lookup_join(
                pairs, class_ids, [node_col], spread_by=["node", "other"]
            )
        min_id = least("a", "b")["doc_id"]
        max_id = greatest("a", "b")["doc_id"]
        return pairs.select(
            min_id.alias("class_id"),
            max_id.alias("other_class_id"),
            "intersection",
            "union",
        )

    def components(self) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the minimum id in its connected component.

        Null ids are ignored, so ``component_id`` is null only if every id in the component is null.
        """
        return self._with_first_of_component().select(
            "document.doc_id",
            col("size").alias("n_shingles"),
            col("first.doc_id").alias("component_id"),
        )

    def deduplicated(self) -> DataFrame:
        """Return the row with the minimum id in each connected component, with its columns unchanged.

        Ties are broken deterministically by content. Rows with the same id and text count as one document.
        """
        duplicates = (
            self._with_first_of_component()
            .groupBy("document", (col("document") == col("first")).alias("stays"))
            .count()
            .filter(~col("stays") | (col("count") > 1))
            .drop("count")
        )
        keyed_df = self._docs.select(
            document_key().alias("document"), struct("*").alias("row")
        )
        flagged_df = join_findings(
            keyed_df, col("document"), duplicates, spread_by="document"
        )
        row_number = F.row_number().over(
            Window.partitionBy("document").orderBy(to_json("row"))
        )
        representatives = (
            flagged_df.filter("stays")
            .withColumn("place", row_number)
            .filter(col("place") == 1)
        )
        return (
            flagged_df.filter(isnull("stays"))
            .select("row.*")
            .union(representatives.select("row.*"))
        )

    def _with_first_of_component(self) -> DataFrame:
        classes = propagate_component_min(
            self._classes, self._join.components(), "first"
        )
        return self._labelled(
            classes.filter((col("rows") > 1) | isnotnull("component"))
        )

    def _labelled(self, classes: DataFrame) -> DataFrame:
        """Label each document with its class representative (``first``), or itself if its class is not listed."""
        representatives = classes.select("fingerprint", "first")
        labelled_df = with_lookup_columns(
            self._members, col("fingerprint"), representatives, spread_by="document"
        )
        return labelled_df.withColumn("first", coalesce("first", "document"))
