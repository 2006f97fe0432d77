"""Group near-duplicate embeddings: query a product-quantized index with every vector, then verify by exact cosine.

Queries are routed to the inverted lists they probe. Each list is split into *tiles* with a bounded number of members
and queries, so a skewed list is spread across many tasks. A tile emits a link count and a component root per vector
rather than the matching pairs.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    exists,
    explode,
    forall,
    greatest,
    lit,
    mode,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from claimtally.llm.batches import add_library_to_worker_path, flatten_lists, list_array
from claimtally.llm.columns import with_lookup_columns
from claimtally.llm.components import (
    find_component_roots,
    propagate_component_min,
    find_link_components,
)
from claimtally.llm.fitting import sample_per_label
from claimtally.llm.quantizer import IndexSettings, Quantizer
from claimtally.operators.joins import lookup_join
from claimtally.operators.lineage import materialize_as_table

_VECTORS_PER_BATCH = 256


def group_similar_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.95,
    settings: IndexSettings = IndexSettings(),
    *,
    tile_rows: int = 1024,
) -> DataFrame:
    """Add ``n_links``, ``component_id`` and ``kept`` to rows with a ``vec_id`` and an ``embedding``.

    Two rows are linked if the approximate search finds the pair and their double-precision cosine similarity is at
    least ``min_cosine``. ``n_links`` counts the other rows linked directly; identical vectors, including those of
    duplicate rows, are always linked. ``component_id`` is the minimum non-null id in the connected component, and
    ``kept`` is true when it equals the row's own id.

    Only vectors of the same dimension are compared. Vectors that are null, empty or all zero, or that contain a
    null or non-finite value, are never linked.
    """
    add_library_to_worker_path(vectors.sparkSession)
    distinct_vectors = materialize_as_table(
        vectors.filter(_is_valid_embedding())
        .groupBy("embedding", _fingerprint().alias("fingerprint"))
        .agg(
            F.min(col("vec_id").cast("long")).alias("component_id"),
            count("*").alias("copies"),
        )
        .withColumn("node", monotonically_increasing_id())
    )
    quantizer = vectors.sparkSession.sparkContext.broadcast(
        _fit_quantizer(distinct_vectors, min_cosine, settings)
    )

    def search(tile: pa.Table) -> pa.Table:
        return _search_tile(tile, quantizer.value, min_cosine)

    tile_results = materialize_as_table(
        _assign_tiles(
            materialize_as_table(_build_index(distinct_vectors, quantizer)), tile_rows
        )
        .groupBy("list", size("embedding"), "member_block", "query_block")
        .applyInArrow(search, "node long, links long, root long")
    )
    link_counts = distinct_vectors.join(
        tile_results.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
    )
    n_links = (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links")
    linked_nodes = link_counts.select(
        "node", "fingerprint", n_links, "component_id"
    ).filter(col("n_links") > 0)
    components = propagate_component_min(
        linked_nodes,
        find_link_components(tile_results.select("node", "root")),
        "component_id",
    )

    lookup = components.select("fingerprint", "n_links", "component_id")
    component_id = coalesce("component_id", col("vec_id").cast("long"))
    return with_lookup_columns(
        vectors, _fingerprint(), lookup, spread_by="vec_id"
    ).withColumns(
        {
            "n_links": coalesce("n_links", lit(0)),
            "component_id": component_id,
            "kept": coalesce(component_id == col("vec_id"), lit(False)),
        }
    )


def _is_valid_embedding() -> Column:
    all_finite = forall("embedding", lambda x: F.abs(x) < float("inf"))
    return coalesce(all_finite & exists("embedding", lambda x: x != 0), lit(False))


def _fingerprint() -> Column:
    # xxhash64 skips null elements, so without the flag an invalid vector could collide with a shorter, valid one.
    hashes = (xxhash64(lit(half), "embedding").alias(half) for half in ("high", "low"))
    return struct(*hashes, _is_valid_embedding().alias("usable"))


def _fit_quantizer(
    distinct_vectors: DataFrame, min_cosine: float, settings: IndexSettings
) -> Quantizer:
    """Fit the quantizer on vectors of the most common dimension, or on a placeholder point if the input is empty."""
    dim = size("embedding")
    vector_count, most_common_dim = distinct_vectors.agg(
        count("*"), mode(dim, deterministic=True)
    ).first()
    training_vectors = distinct_vectors.filter(dim == most_common_dim).select(
        "embedding", lit(0).alias("label")
    )
    sample = sample_per_label(
        training_vectors, settings.sample_rows, settings.sample_bytes, 8 * dim
    ).toArrow()
    points = (
        _normalize_embeddings(sample["embedding"]) if vector_count else np.ones((1, 1))
    )
    return Quantizer(
        np.unique(points, axis=0), max(vector_count, 1), min_cosine, settings
    )


def _normalize_embeddings(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    vectors = flatten_lists(embeddings).astype(np.float64).reshape(len(embeddings), -1)
    # Scaling by a power of two is exact and prevents overflow or underflow when computing the norm.
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _build_index(distinct_vectors: DataFrame, quantizer: Broadcast) -> DataFrame:
    """Return each vector with its ``home`` list, PQ ``codes``, quantization ``error`` and the lists it ``probes``."""
    df = distinct_vectors.select("node", "copies", "embedding")
    schema = f"{df.schema.toDDL()}, home long, codes array<tinyint>, error float, probes array<long>"
    return df.mapInArrow(partial(_index_batches, quantizer=quantizer), schema)


def _index_batches(
    batches: Iterator[pa.RecordBatch], quantizer: Broadcast
) -> Iterator[pa.RecordBatch]:
    model: Quantizer = quantizer.value
    for batch in batches:
        dims = pc.list_value_length(batch["embedding"])
        for dim in pc.unique(dims):
            same_dim_rows = batch.filter(pc.equal(dims, dim))
            for start in range(0, len(same_dim_rows), _VECTORS_PER_BATCH):
                rows = same_dim_rows.slice(start, _VECTORS_PER_BATCH)
                points = model.points(_normalize_embeddings(rows["embedding"]))
                list_ids = model.home_lists(points)
                codes, errors = model.encode(points, list_ids)
                packed_codes = list_array(
                    codes.view(np.int8).ravel(), np.full(len(codes), codes.shape[1])
                )
                index_columns = {
                    "home": list_ids,
                    "codes": packed_codes,
                    "error": errors,
                    "probes": list_array(*model.probes(points)),
                }
                yield pa.record_batch(
                    {**dict(zip(rows.column_names, rows.columns)), **index_columns}
                )


def _assign_tiles(index: DataFrame, tile_rows: int) -> DataFrame:
    """Replicate each vector across its tiles, as a member of its home list and as a query of the lists it probes."""
    members = index.withColumns({"list": col("home"), "is_member": lit(True)})
    queries = index.select(
        "node", "copies", "embedding", "home", explode("probes").alias("list")
    )
    entries = members.unionByName(
        queries.withColumn("is_member", lit(False)), allowMissingColumns=True
    )
    is_member = col("is_member")
    oversized_lists = (
        entries.groupBy("list")
        .agg(
            count_if(is_member).alias("members"), count_if(~is_member).alias("queries")
        )
        .filter(greatest("members", "queries") > tile_rows)
    )

    def explode_block_ids(count_col: str, is_own_side: Column) -> Column:
        num_blocks = greatest(ceil(col(count_col) / tile_rows), lit(1))
        hashed_block = array(pmod(xxhash64("node"), num_blocks))
        return explode(
            when(is_own_side, hashed_block).otherwise(sequence(lit(0), num_blocks - 1))
        )

    return (
        lookup_join(entries, oversized_lists, ["list"], "left", spread_by=["node"])
        .withColumn("member_block", explode_block_ids("members", is_member))
        .withColumn("query_block", explode_block_ids("queries", ~is_member))
        .drop("members", "queries")
    )


def _search_tile(tile: pa.Table, quantizer: Quantizer, min_cosine: float) -> pa.Table:
    """Return the linked row count (``links``) and tile-local component ``root`` of each vector matched in the tile."""
    is_member = tile["is_member"].to_numpy()
    members = np.flatnonzero(is_member)
    queries = np.flatnonzero(~is_member)
    nodes, local_ids = np.unique(tile["node"].to_numpy(), return_inverse=True)
    vectors = _normalize_embeddings(tile["embedding"])
    copies = tile["copies"].to_numpy()

    is_candidate = np.zeros((len(queries), len(members)), bool)
    if is_candidate.size:
        member_rows = tile.take(members)
        codes = (
            flatten_lists(member_rows["codes"]).view(np.uint8).reshape(len(members), -1)
        )
        list_id = tile["list"][0].as_py()
        errors = member_rows["error"].to_numpy()
        is_candidate = quantizer.shortlist(
            quantizer.points(vectors[queries]), list_id, codes, errors
        )
        # If two vectors probe each other's lists, count the pair only in the tile where the smaller id is the query.
        is_mutual = _probe_mask(tile["home"].to_numpy()[queries], member_rows["probes"])
        is_candidate &= (local_ids[queries, None] < local_ids[members]) | (
            ~is_mutual & (local_ids[queries, None] > local_ids[members])
        )

    query_mask = is_candidate.any(axis=1)
    member_mask = is_candidate.any(axis=0)
    queries = queries[query_mask]
    members = members[member_mask]
    rows, columns = np.nonzero(
        is_candidate[query_mask][:, member_mask]
        & (vectors[queries] @ vectors[members].T >= min_cosine)
    )
    src, dst = queries[rows], members[columns]
    link_counts = np.bincount(
        local_ids[np.append(src, dst)], copies[np.append(dst, src)], len(nodes)
    )
    roots = find_component_roots(local_ids[src], local_ids[dst], len(nodes))
    return pa.table(
        {"node": nodes, "links": link_counts.astype(np.int64), "root": nodes[roots]}
    ).filter(link_counts > 0)


def _probe_mask(list_ids: np.ndarray, probes: pa.ChunkedArray) -> np.ndarray:
    """Return a boolean matrix marking which ``list_ids`` (rows) appear in each member's ``probes`` (columns)."""
    unique_ids, inverse = np.unique(list_ids, return_inverse=True)
    probed_ids = flatten_lists(probes)
    members = np.repeat(np.arange(len(probes)), pc.list_value_length(probes))
    is_requested = np.isin(probed_ids, unique_ids)
    mask = np.zeros((len(unique_ids), len(probes)), bool)
    mask[
        np.searchsorted(unique_ids, probed_ids[is_requested]), members[is_requested]
    ] = True
    return mask[inverse]
