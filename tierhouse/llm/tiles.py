"""Pairwise comparison within arbitrarily large groups, using tiles of bounded size.

Each group is split into chunks, and a tile holds one or two chunks. Tasks compare members within a
tile and return at most one row per member, so the pairs themselves are never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, max_by, when, xxhash64

from tierhouse.llm.arrays import Batches, rebatch_by_key
from tierhouse.llm.components import find_roots
from tierhouse.llm.scratch import ScratchSpace
from tierhouse.operators.frames import get_shuffle_partitions
from tierhouse.operators.skew import join_lookup

# Takes complete tiles and their offsets; returns the row indices of matching pairs in each tile.
Matcher = Callable[
    [pa.RecordBatch, np.ndarray], Iterable[tuple[np.ndarray, np.ndarray]]
]
# Takes member ids; returns their parts as ``id``, ``group`` (part key) and ``share`` (weight).
# Two members can match only if the weights of their shared parts sum to at least 1 for each.
PartExtractor = Callable[[DataFrame], DataFrame]

_TILE_KEYS = ("group", "low", "high")
_NUM_ANCHORS = 8
# With at most this many unsettled chunks, tiling a group costs a small multiple of its size.
_FEW_CHUNKS = 4


def deal_tiles(members: DataFrame, capacity: int, scratch: ScratchSpace) -> DataFrame:
    """Assign members to tiles so that each pair within a group is compared once.

    ``members`` must have ``group``, ``id``, ``cost`` and ``settled``. Pairs of settled members are
    skipped, so the work is linear for a group with few unsettled members. Returns ``group``,
    ``id``, the member's ``chunk``, and the tile's ``low`` and ``high`` chunks. Each chunk has a
    total cost of about ``capacity``.
    """

    def count_chunks(predicate: str) -> Column:
        return expr(
            f"least(ceil(sum(if({predicate}, cost, 0)) / {capacity}), count_if({predicate}))"
        )

    chunk_counts = members.groupBy("group").agg(
        count_chunks("NOT settled").alias("n_open"),
        count_chunks("settled").alias("n_settled"),
    )
    members_with_counts = join_lookup(
        members, scratch.table(chunk_counts.filter("n_open > 0")), ["group"], "inner"
    )
    return members_with_counts.selectExpr(
        "group",
        "id",
        "if(settled, n_open + pmod(xxhash64(id), n_settled), pmod(xxhash64(id), n_open)) AS chunk",
        "explode(sequence(0, n_open + if(settled, 0, n_settled) - 1)) AS other",
    ).selectExpr(
        "group",
        "id",
        "chunk",
        "least(chunk, other) AS low",
        "greatest(chunk, other) AS high",
    )


def map_tiles(
    tiled_df: DataFrame,
    func: Callable[[pa.RecordBatch, np.ndarray], pa.RecordBatch],
    schema: str,
    sort_columns: tuple[str, ...] = (),
) -> DataFrame:
    """Apply ``func`` to batches of complete tiles and their offsets.

    Rows within each tile are sorted by ``sort_columns``.
    """

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        return (
            func(tiles, bounds)
            for tiles, bounds in rebatch_by_key(batches, *_TILE_KEYS)
        )

    # Comparisons are expensive relative to the data size, so AQE must not coalesce partitions.
    partitioned_df = tiled_df.repartition(get_shuffle_partitions(tiled_df), *_TILE_KEYS)
    return partitioned_df.sortWithinPartitions(*_TILE_KEYS, *sort_columns).mapInArrow(
        process_partition, schema
    )


def link_groups(
    members: DataFrame,
    payloads: DataFrame,
    match: Matcher,
    capacity: int,
    scratch: ScratchSpace,
    parts: PartExtractor | None = None,
) -> DataFrame:
    """Return edges (``a``, ``b``) with the same connected components as all in-group matches.

    ``members`` must have ``group``, ``id`` and ``cost``; ``payloads`` must have ``id`` and the
    columns that ``match`` reads. The first pass compares members within each chunk, together with
    a few anchors from the group. Members connected to the best-connected anchor are marked as
    settled, and only the others are compared with the rest of the group. A very large group of
    duplicates therefore takes one linear pass. If many members remain unsettled, those that cannot
    match on frequent ``parts`` alone are regrouped by their rare parts.
    """

    def find_tile_edges(tiles: pa.RecordBatch, bounds: np.ndarray) -> pa.RecordBatch:
        pairs = np.hstack([np.empty((2, 0), np.int64), *match(tiles, bounds)])
        ids = tiles["id"].to_numpy()
        root_ids = ids[find_roots(len(ids), *pairs)]
        return pa.record_batch(
            {"group": tiles["group"], "a": root_ids, "b": ids}
        ).filter(root_ids != ids)

    def build_spanning_forest(tiled_df: DataFrame, *sort_columns: str) -> DataFrame:
        return map_tiles(
            tiled_df.join(payloads, "id"),
            find_tile_edges,
            "group long, a long, b long",
            sort_columns,
        )

    # Anchors are replicated to every chunk, so splitting a few expensive members saves no work.
    n_chunks_sql = f"ceil(least(sum(cost) / {capacity}, count(*) / {_NUM_ANCHORS}))"
    group_stats = scratch.table(
        members.groupBy("group")
        .agg(expr("count(*) AS size"), expr(f"{n_chunks_sql} AS n_chunks"))
        .filter("size > 1")
    )
    members = scratch.table(join_lookup(members, group_stats, ["group"], "inner"))
    own_chunk_sql = "array(pmod(xxhash64(id), n_chunks))"
    all_chunks_sql = "sequence(0, n_chunks - 1)"
    chunks = (
        members.withColumn(
            "ordinary", expr(f"pmod(xxhash64(id, group), size) >= {_NUM_ANCHORS}")
        )
        .withColumn(
            "low", expr(f"explode(if(ordinary, {own_chunk_sql}, {all_chunks_sql}))")
        )
        .selectExpr("group", "id", "ordinary", "low", "low AS high")
    )
    edges = build_spanning_forest(chunks, "ordinary", "id")
    large_groups = scratch.table(group_stats.filter("n_chunks > 1").select("group"))
    if not large_groups.count():
        return edges
    edges = scratch.table(edges)
    large_group_members = members.filter("n_chunks > 1")
    large_group_edges = join_lookup(edges, large_groups, ["group"], "semi")
    large_group_members = scratch.table(
        _flag_largest_component(large_group_members, large_group_edges, scratch)
    )
    unsettled_costs = (
        large_group_members.filter("NOT settled")
        .groupBy("group")
        .agg(F.sum("cost").alias("backlog"))
    )
    skewed_groups = unsettled_costs.filter(col("backlog") > _FEW_CHUNKS * capacity)
    if parts and skewed_groups.count():
        skewed_members = scratch.table(
            join_lookup(
                large_group_members, scratch.table(skewed_groups), ["group"], "semi"
            )
        )
        costs = skewed_members.groupBy("id").agg(F.max("cost").alias("cost"))
        rare_part_ids, regrouped = _group_by_rare_parts(
            parts(costs.select("id")), capacity, scratch
        )
        regrouped = scratch.table(regrouped.join(costs, "id"))
        edges = edges.union(link_groups(regrouped, payloads, match, capacity, scratch))
        resolved_members = skewed_members.join(rare_part_ids, "id", "semi")
        large_group_members = scratch.table(
            large_group_members.join(resolved_members, ["group", "id"], "anti")
        )
    return edges.union(
        build_spanning_forest(deal_tiles(large_group_members, capacity, scratch), "id")
    )


def _flag_largest_component(
    members: DataFrame, edges: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Flag each group's largest set of members that share a root in ``edges`` as ``settled``."""
    root_counts = edges.groupBy("group", "a").count()
    top_roots = scratch.table(
        root_counts.groupBy("group").agg(max_by("a", "count").alias("a"))
    )
    settled_members = (
        join_lookup(edges, top_roots, ["group", "a"], "semi")
        .selectExpr("group", "explode(array(a, b)) AS id", "true AS settled")
        .distinct()
    )
    return members.join(settled_members, ["group", "id"], "left").fillna(
        {"settled": False}
    )


def _group_by_rare_parts(
    parts: DataFrame, capacity: int, scratch: ScratchSpace
) -> tuple[DataFrame, DataFrame]:
    """Return the ids that need a shared rare part to match, and the groups keyed by rare parts.

    A part is rare if it occurs in at most ``capacity`` members. Parts with identical member sets
    are deduplicated into one group.
    """
    parts = scratch.table(parts)
    member_set_hash = F.sum(xxhash64("id").cast("decimal(20)")).alias("holders")
    shared_parts = (
        parts.groupBy("group")
        .agg(count("*").alias("size"), member_set_hash)
        .filter("size > 1")
    )
    shared_parts = scratch.table(shared_parts)
    is_frequent = col("size") > capacity
    rare_parts = (
        shared_parts.filter(~is_frequent)
        .groupBy("holders")
        .agg(F.min("group").alias("group"))
    )
    rare_part_ids = (
        join_lookup(parts, shared_parts.filter(is_frequent), ["group"])
        .groupBy("id")
        .agg(F.sum(when(is_frequent, col("share")).otherwise(0)).alias("common"))
        .filter("common < 1 - 1e-9")
    )
    return rare_part_ids, parts.join(rare_parts, "group", "semi").select("group", "id")
