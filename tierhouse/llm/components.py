"""Connected components of an undirected graph with integer node ids."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, min_by, when, xxhash64

from tierhouse.llm.arrays import Batches
from tierhouse.llm.scratch import ScratchSpace
from tierhouse.operators.skew import Lookup, join_lookups, join_lookup


def connected_components(
    edges: DataFrame, scratch: ScratchSpace, max_edges_per_task: int = 500_000
) -> DataFrame:
    """Return ``id`` and ``component`` (the smallest reachable id) for each node of the edges ``a``, ``b``.

    Joins repeatedly contract the graph, merging each node into a nearby hub, until at most
    ``max_edges_per_task`` edges remain. A star of any size collapses in one iteration, and a path
    shrinks by a constant factor. A single task then runs union-find on the remaining edges.
    """
    edges = scratch.table(_to_undirected_edges(edges, "a", "b"))
    hub_mappings = []
    while edges.count() > max_edges_per_task:
        hubs = scratch.table(_assign_hubs(edges, scratch, seed=len(hub_mappings)))
        lookups = [
            Lookup(hubs.toDF(endpoint, f"hub_{endpoint}"), [endpoint], "inner")
            for endpoint in "ab"
        ]
        edges = scratch.table(
            _to_undirected_edges(join_lookups(edges, lookups), "hub_a", "hub_b")
        )
        hub_mappings.append(hubs)
    labels = scratch.table(
        edges.coalesce(1).mapInArrow(_union_find_partition, "id long, component long")
    )
    for hubs in reversed(hub_mappings):
        labeled_hubs = join_lookup(hubs, labels.toDF("hub", "component"), ["hub"])
        labels = scratch.table(
            labeled_hubs.selectExpr("id", "coalesce(component, hub) AS component")
        )
    if not hub_mappings:
        return labels
    min_ids = scratch.table(
        labels.groupBy("component").agg(F.min("id").alias("smallest"))
    )
    return join_lookup(labels, min_ids, ["component"]).selectExpr(
        "id", "smallest AS component"
    )


def find_roots(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Run union-find on the edges ``src``, ``dst`` and return the smallest index in each node's component."""
    parent = np.arange(num_nodes)
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        is_unmerged = parent[src] != parent[dst]
        src = parent[src[is_unmerged]]
        dst = parent[dst[is_unmerged]]
    return parent


def _to_undirected_edges(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    canonical_edges = edges.select(
        least(src_col, dst_col).alias("a"), greatest(src_col, dst_col).alias("b")
    )
    return canonical_edges.filter("a < b").distinct()


def _assign_hubs(edges: DataFrame, scratch: ScratchSpace, seed: int) -> DataFrame:
    """Map each node to its parent (its lowest-hash neighbour) or grandparent, whichever hashes lower."""

    def node_hash(column: str) -> Column:
        return xxhash64(column, lit(seed))

    symmetric_edges = edges.selectExpr("stack(2, a, b, b, a) AS (id, other)")
    parents = scratch.table(
        symmetric_edges.groupBy("id").agg(
            min_by("other", node_hash("other")).alias("to")
        )
    )
    hub = when(node_hash("to") < node_hash("beyond"), col("to")).otherwise(
        col("beyond")
    )
    return join_lookup(parents, parents.toDF("to", "beyond"), ["to"], "inner").select(
        "id", hub.alias("hub")
    )


def _union_find_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        edges = pa.concat_batches(batches)
        ids, endpoints = np.unique(
            [edges["a"].to_numpy(), edges["b"].to_numpy()], return_inverse=True
        )
        yield pa.record_batch(
            {
                "id": ids,
                "component": ids[find_roots(len(ids), *endpoints.reshape(2, -1))],
            }
        )
