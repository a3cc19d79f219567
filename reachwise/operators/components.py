"""Connected components of a graph with integer nodes, given as edges ``(a, b)``."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from reachwise.scratch import stage
from reachwise.settings import get_limits

EDGES_SCHEMA = "a bigint, b bigint"


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with a representative node of its ``component``, ignoring self-loops.

    Each iteration contracts every node into its minimum-rank neighbour under a new random ranking,
    which shrinks any graph by a constant factor. Neighbours are selected by partial aggregation, so
    high-degree nodes are safe. Once at most ``task_rows`` edges remain, one task resolves them.
    """
    task_rows = get_limits(edges.sparkSession).task_rows
    edges, mappings = _deduplicate_edges(edges), []
    while edges.count() > task_rows:
        mappings.append(
            stage(_min_rank_neighbours(edges, seed=len(mappings)), "merges")
        )
        for endpoint, other_endpoint in ("ab", "ba"):
            joined = edges.join(
                mappings[-1].withColumnRenamed("node", endpoint), endpoint
            )
            edges = joined.select(col("target").alias(endpoint), other_endpoint)
        edges = _deduplicate_edges(edges)
    resolved = edges.repartition(1).mapInArrow(
        _resolve_components_locally, "node bigint, component bigint"
    )
    labels = stage(resolved, "components")
    for mapping in reversed(mappings):
        labelled = mapping.join(
            labels.withColumnRenamed("node", "target"), "target", "left"
        )
        component = coalesce("component", "target").alias("component")
        labels = stage(labelled.select("node", component), "components")
    return labels


def spanning_edges(a: np.ndarray, b: np.ndarray) -> pa.Table:
    """Return at most one edge per node, preserving the connected components of the input."""
    nodes, roots = _find_component_roots(a, b)
    return pa.table({"a": roots[nodes != roots], "b": nodes[nodes != roots]})


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return stage(ordered.where(col("a") != col("b")).distinct(), "edges")


def _min_rank_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    ranks = [struct(xxhash64(lit(seed), name), col(name).alias("id")) for name in "ab"]
    endpoints = edges.select(
        explode(array("a", "b")).alias("node"), least(*ranks).alias("first")
    )
    return endpoints.groupBy("node").agg(F.min("first")["id"].alias("target"))


def _resolve_components_locally(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if edge_batches := list(batches):
        edges = pa.Table.from_batches(edge_batches)
        nodes, roots = _find_component_roots(
            edges["a"].to_numpy(), edges["b"].to_numpy()
        )
        yield pa.record_batch({"node": nodes, "component": roots})


def _find_component_roots(
    a: np.ndarray, b: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    nodes, endpoints = np.unique(np.concatenate([a, b]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return nodes, nodes[parent]
