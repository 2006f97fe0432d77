"""Iterative graph algorithms on edge lists."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    posexplode,
    when,
)

from claimtally.functions.money import coalesce_zero, sum_or_zero
from claimtally.operators.joins import make_lookup_joiner, salted_join
from claimtally.operators.lineage import materialize, materialize_as_table


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the minimum node of its ``component``, omitting the minimum nodes themselves.

    The two columns of ``edges`` are the endpoints of each undirected edge. Uses the alternating large-star
    and small-star algorithm (Kiveris et al., 2014). A chain of n nodes takes about log n iterations, and no
    iteration increases the number of edges.
    """
    current_edges = materialize_as_table(_canonicalize_edges(edges))
    while not _is_star_forest(current_edges):
        current_edges = materialize_as_table(
            _small_star(materialize_as_table(_large_star(current_edges)))
        )
    return current_edges.withColumnRenamed("neighbour", "component")


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Orient edges from the larger ``node`` to the smaller ``neighbour``, dropping duplicates and self-loops."""
    endpoint_cols = edges.columns
    oriented_edges = edges.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("neighbour")
    )
    return oriented_edges.filter(col("node") != col("neighbour")).distinct()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("neighbour").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace the smaller endpoint of each edge with that endpoint's minimum neighbour, if it has a smaller one."""
    next_hops = _min_neighbours(edges).withColumnRenamed("node", "neighbour")
    joined = salted_join(edges, next_hops, ["neighbour"], "left", spread_by=["node"])
    return joined.select("node", coalesce("least", "neighbour").alias("neighbour"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    joined = salted_join(
        edges, _min_neighbours(edges), ["node"], spread_by=["neighbour"]
    )
    member = when(col("neighbour") == col("least"), col("node")).otherwise(
        col("neighbour")
    )
    return _canonicalize_edges(joined.select(member.alias("member"), "least"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        posexplode(array("node", "neighbour")).alias("side", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.min("side").alias("side"), count("*").alias("links")
    )
    return degrees.filter((col("side") == 0) & (col("links") > 1)).isEmpty()


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute weighted PageRank, returning ``node``, ``weight_in``, ``weight_out`` and ``score``. Scores sum to 1.

    ``edges`` has ``source``, ``target`` and ``weight``; a self-loop of weight 0 declares an isolated node.
    The score of a dangling node (no outgoing weight) is distributed evenly across all nodes.
    """
    edges = materialize(edges)
    nodes = materialize(_node_weights(edges))
    node_count = max(nodes.count(), 1)

    out_edges = edges.withColumnRenamed("source", "node").filter(col("weight") > 0)
    transitions = make_lookup_joiner(out_edges, nodes, ["node"], spread_by=["target"])(
        nodes
    ).select("node", "target", (col("weight") / col("weight_out")).alias("share"))
    # Zero-share self-loops carry each node and its weights into the next iteration without a join. Partitioning
    # the transitions by target lets each iteration aggregate locally and shuffle only one row per node.
    self_loops = nodes.withColumns({"target": col("node"), "share": lit(0.0)})
    transitions = materialize(
        transitions.unionByName(self_loops, allowMissingColumns=True).repartition(
            "target"
        )
    )

    scores = nodes.withColumn("score", lit(1 / node_count))
    join_scores = make_lookup_joiner(
        transitions, scores, ["node"], spread_by=["target"]
    )
    for _ in range(iterations):
        dangling_mass = (
            scores.filter(col("weight_out") == 0).agg(F.sum("score")).scalar()
        )
        contributions = (
            join_scores(scores.select("node", "score"))
            .groupBy(col("target").alias("node"))
            .agg(
                F.max("weight_in").alias("weight_in"),
                F.max("weight_out").alias("weight_out"),
                F.sum(col("score") * col("share")).alias("score"),
            )
        )
        incoming_score = col("score") + coalesce_zero(dangling_mass) / node_count
        scores = materialize(
            contributions.withColumn(
                "score", (1 - damping) / node_count + damping * incoming_score
            )
        )
    return scores


def _node_weights(edges: DataFrame) -> DataFrame:
    endpoints = edges.unpivot("weight", ["source", "target"], "side", "node")
    return endpoints.groupBy("node").agg(
        sum_or_zero(when(col("side") == "target", col("weight"))).alias("weight_in"),
        sum_or_zero(when(col("side") == "source", col("weight"))).alias("weight_out"),
    )
