"""Connected components of a graph represented as an edge list."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlake.sources.folders import Staging, materialize

EDGES_PER_CHUNK = 1_000_000


def connected_components(
    edges_df: DataFrame, edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Map each `node` in the bigint edges `(a, b)` to a representative of its `component`, ignoring self-loops.

    The graph is contracted until no edges remain. Each task finds local components in bounded chunks of edges,
    and every node merges into the minimum-hash node that any task connected it to. Reseeding the hash on each
    pass eliminates a constant fraction of the nodes, so even a chain spread across partitions takes O(log n)
    passes. The edges of a high-degree node stay distributed across tasks.
    """
    with Staging(edges_df.sparkSession) as staging:
        edges_df = edges_df.filter("a <> b")
        mappings = []
        while not edges_df.isEmpty():
            mapping_df = staging.keep(
                _find_representatives(edges_df, len(mappings), edges_per_chunk)
            )
            contracted_df = _relabel(
                _relabel(edges_df, "a", mapping_df), "b", mapping_df
            ).filter("a <> b")
            edges_df = staging.keep(
                contracted_df.selectExpr(
                    "least(a, b) AS a", "greatest(a, b) AS b"
                ).distinct()
            )
            mappings.append(mapping_df)

        components_df = edges_df.selectExpr("a AS node", "b AS component").limit(0)
        for mapping_df in reversed(mappings):
            components_df = _relabel(mapping_df, "component", components_df)
        return materialize(components_df)


def _find_representatives(
    edges_df: DataFrame, seed: int, edges_per_chunk: int
) -> DataFrame:
    def find_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_chunks(batches, edges_per_chunk):
            yield _find_local_representatives(chunk)

    hashed_df = edges_df.hint("rebalance", "b").selectExpr(
        "a", "b", f"xxhash64({seed}, a)", f"xxhash64({seed}, b)"
    )
    candidates_df = hashed_df.mapInArrow(find_candidates, "node BIGINT, leader BIGINT")
    return candidates_df.groupBy("node").agg(
        F.expr(f"min_by(leader, xxhash64({seed}, leader)) AS component")
    )


def _iter_chunks(
    batches: Iterator[pa.RecordBatch], chunk_size: int
) -> Iterator[pa.Table]:
    buffer = None
    for batch in batches:
        buffer = pa.Table.from_batches(
            [*(buffer.to_batches() if buffer else ()), batch]
        )
        while len(buffer) >= chunk_size:
            yield buffer[:chunk_size]
            buffer = buffer[chunk_size:]
    if buffer:
        yield buffer


def _find_local_representatives(chunk: pa.Table) -> pa.RecordBatch:
    """Map each node to the minimum-hash node of its connected component within this chunk of edges."""
    a, b, hash_a, hash_b = (column.to_numpy() for column in chunk.columns)
    nodes, first_indices, endpoints = np.unique(
        np.concatenate([a, b]), return_index=True, return_inverse=True
    )
    hash_order = np.argsort(np.concatenate([hash_a, hash_b])[first_indices])
    nodes = nodes[hash_order]
    endpoints = np.argsort(hash_order)[endpoints].reshape(2, -1)
    parent = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while (parent != parent[parent]).any():
            parent = parent[parent]
        endpoints = parent[endpoints]
    return pa.record_batch({"node": nodes, "leader": nodes[parent]})


def _relabel(df: DataFrame, column: str, mapping_df: DataFrame) -> DataFrame:
    """Replace each node in `column` with its component from `mapping_df`, leaving unmatched nodes unchanged."""
    lookup_df = mapping_df.selectExpr(f"node AS {column}", "component AS _label")
    return (
        df.join(lookup_df, column, "left")
        .withColumn(column, F.coalesce("_label", column))
        .drop("_label")
    )
