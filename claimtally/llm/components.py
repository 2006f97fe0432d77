"""Connected components for graphs made up of many small, dense clusters."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, isnull

from claimtally.llm.batches import add_library_to_worker_path
from claimtally.operators.graphs import connected_components
from claimtally.operators.joins import salted_join
from claimtally.operators.lineage import materialize_as_table

_LINKS_PER_TASK = 1_000_000


def find_component_roots(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Return the smallest node in each node's connected component, for nodes 0 to ``num_nodes`` - 1."""
    roots = np.arange(num_nodes)
    while (roots_differ := roots[src] != roots[dst]).any():
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def find_link_components(
    links: DataFrame, links_per_task: int = _LINKS_PER_TASK
) -> DataFrame:
    """Label each ``node`` with its ``component``, identified by the component's smallest node.

    ``links`` must be a materialized edge list with two long columns. Each task first contracts its partition
    into star graphs, which avoids most of the distributed iterations.
    """
    add_library_to_worker_path(links.sparkSession)
    partitioned_links = links.repartition(links.count() // links_per_task + 1)
    components = connected_components(
        partitioned_links.mapInArrow(_contract_links, "node long, root long")
    )
    roots = components.select(F.col("component").alias("node"), "component").distinct()
    return materialize_as_table(components.unionByName(roots).hint("rebalance"))


def propagate_component_min(
    nodes: DataFrame, components: DataFrame, value_col: str
) -> DataFrame:
    """Replace ``value_col`` in a materialized node table with its minimum over each node's component."""
    labeled_nodes = materialize_as_table(
        nodes.join(components, "node", "left").hint("rebalance")
    )
    linked_nodes = labeled_nodes.filter(isnotnull("component"))
    component_mins = linked_nodes.groupBy("component").agg(
        F.min(value_col).alias(value_col)
    )
    updated_nodes = salted_join(
        linked_nodes.drop(value_col), component_mins, ["component"], spread_by=["node"]
    )
    return updated_nodes.unionByName(labeled_nodes.filter(isnull("component")))


def _contract_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    endpoints = np.hstack(
        [
            np.empty((2, 0), np.int64),
            *([col.to_numpy() for col in batch.columns] for batch in batches),
        ]
    )
    nodes, indexes = np.unique(endpoints, return_inverse=True)
    roots = find_component_roots(*indexes.reshape(endpoints.shape), len(nodes))
    yield pa.record_batch({"node": nodes, "root": nodes[roots]})
