"""Near-duplicate embedding detection using a sorted-neighbourhood search on random projections."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, expr, lit
from pyspark.sql.types import LongType, StructField, StructType

from tierhouse.functions.logic import alias_columns
from tierhouse.llm.arrays import Batches, find_run_offsets
from tierhouse.llm.components import connected_components, find_roots
from tierhouse.llm.scratch import ScratchSpace, freeing_shuffles, materialize_shared
from tierhouse.llm.tiles import deal_tiles, map_tiles
from tierhouse.operators.frames import union_all
from tierhouse.operators.skew import join_lookup

_SORT_COLUMNS = ("pass_no", "space", "key", "id")
_ROWS_PER_MATMUL = 128
# Content hash shared by exact duplicates. Null for invalid vectors, which never match.
_DIGEST_SQL = """
    CASE WHEN id IS NOT NULL AND space IS NOT NULL
          AND forall(embedding, x -> abs(x) < double('inf')) AND exists(embedding, x -> x <> 0)
    THEN concat(hex(xxhash64(space, embedding)), ' ', hex(xxhash64(embedding, space))) END
"""
# L2-normalize a valid vector. Unlike a sum of squares, hypot avoids overflow and underflow.
_UNIT_VECTOR_SQL = """
    aggregate(embedding, 0D, (n, x) -> hypot(n, x), n -> transform(embedding, x -> x / n))
"""


@dataclass(frozen=True)
class SearchConfig:
    """Search settings. Vectors match when their cosine similarity is at least ``threshold``.

    Each of the ``passes`` sorts by a new 64-bit random projection signature and compares every
    vector with the next ``window`` vectors. A pair with similarity 0.98 differs in one bit in 16,
    so among n uniformly distributed vectors a pass finds it with probability
    0.936 ** log2(n / window). With 16 passes, recall is 99.99% for a million vectors with the same
    label and 97% for a billion. At most ``passes_at_once`` copies of the vectors are on disk at a
    time.
    """

    threshold: float = 0.98
    passes: int = 16
    window: int = 64
    passes_at_once: int = 4
    seed: int = 0


def cluster_duplicate_vectors(
    embeddings: DataFrame,
    search: SearchConfig = SearchConfig(),
    chunk_members: int = 1024,
) -> DataFrame:
    """Cluster near-duplicate embeddings into connected components.

    Returns one row per ``vec_id`` with ``n_links``, ``component_id`` (the smallest id in the
    component) and ``kept``.

    Each ``embedding`` is compared, in double precision, only with those of the same ``label`` and
    dimension. Exact duplicates are collapsed first, then the search passes find the components.
    Because a dense cluster can exceed any window, edges within each component are then counted
    exactly, in chunks of about ``chunk_members`` vectors.

    A vector is invalid and never matches if its id or label is null, or if it is null, empty, all
    zeros or contains a null or non-finite element. Rows that share an id are deduplicated to one
    valid row, chosen by content hash. Extra columns are ignored. Empty input gives empty output.
    """
    hashed_df = embeddings.selectExpr(
        "CAST(vec_id AS BIGINT) AS id",
        "concat(size(embedding), ' ', CAST(label AS STRING)) AS space",
        "embedding",
    ).withColumn("digest", expr(_DIGEST_SQL))
    with ScratchSpace(embeddings.sparkSession, "projections") as scratch:
        id_digests = scratch.table(
            hashed_df.groupBy("id").agg(F.min("digest").alias("digest"))
        )
        canonical_ids = id_digests.groupBy("digest").agg(
            *alias_columns(id="min(id)", copies="count(*)")
        )
        join_keys = ["id", "digest"]
        vectors = scratch.table(
            hashed_df.join(canonical_ids, join_keys).dropDuplicates(join_keys)
        )
        edges = find_neighbour_edges(
            vectors.select("id", "space", "embedding"), search, scratch
        )
        components = connected_components(edges, scratch)
        match_counts = _count_partners(
            vectors, components, search.threshold, chunk_members, scratch
        )
        digest_results = (
            vectors.join(components, "id", "left")
            .join(match_counts, "id", "left")
            .selectExpr(
                "digest",
                "copies - 1 + coalesce(partners, 0) AS n_links",
                "coalesce(component, id) AS component",
            )
        )
        result = join_lookup(
            id_digests, scratch.table(digest_results), ["digest"]
        ).selectExpr(
            "id AS vec_id",
            "coalesce(n_links, 0) AS n_links",
            "coalesce(component, id) AS component_id",
        )
        return materialize_shared(result, "vectors").withColumn(
            "kept", expr("vec_id <=> component_id")
        )


def find_neighbour_edges(
    vectors: DataFrame, search: SearchConfig, scratch: ScratchSpace
) -> DataFrame:
    """Return edges (``a``, ``b``) spanning the matching pairs found in the windows of all passes.

    ``vectors`` must have ``id``, ``space`` and a valid ``embedding``. Rows are range-partitioned
    evenly, regardless of space. The boundary rows of each partition, at most two windows, are
    rescanned together to find pairs that cross partition boundaries.
    """
    keyed_schema = StructType(
        [
            *vectors.schema,
            *(StructField(name, LongType()) for name in ("pass_no", "key")),
        ]
    )
    scan_schema = StructType(
        [*keyed_schema, StructField("root", LongType())]
    ).toNullable()

    def scan_partitions(df: DataFrame) -> DataFrame:
        return df.sortWithinPartitions(*_SORT_COLUMNS).mapInArrow(
            partial(_scan_sorted_range, search), scan_schema
        )

    scan_results = []
    for passes in batched(range(search.passes), search.passes_at_once):
        projected = vectors.mapInArrow(
            partial(_compute_projection_keys, search.seed, passes), keyed_schema
        )
        with freeing_shuffles(vectors.sparkSession):
            scan_results.append(
                scratch.table(
                    scan_partitions(projected.repartitionByRange(*_SORT_COLUMNS))
                )
            )
    scan_results = union_all(scan_results)
    boundary_results = scan_partitions(
        scan_results.filter("root IS NULL").drop("root").repartition("pass_no")
    )
    return (
        scan_results.union(boundary_results)
        .filter("root IS NOT NULL")
        .selectExpr("root AS a", "id AS b")
    )


def mark_cores(
    vectors: DataFrame, threshold: float, scratch: ScratchSpace
) -> DataFrame:
    """Return ``group``, ``id``, ``copies`` and ``settled``, which flags vectors in a group's core.

    The core contains the vectors within half the threshold angle of the group's mean direction, so
    they all match each other. The centroid is used because noisy duplicates are much closer to
    their mean than to one another.
    """

    def build_dot_sql(left: str, right: str) -> str:
        products_sql = f"zip_with({left}, {right}, (x, y) -> double(x) * y)"
        return f"aggregate({products_sql}, 0D, (total, term) -> total + term)"

    core_threshold = math.cos(math.acos(threshold) / 2) + 1e-9
    norm_product_sql = f"sqrt({build_dot_sql('direction', 'direction')} * {build_dot_sql('centre', 'centre')})"
    in_core_sql = f"try_divide({build_dot_sql('direction', 'centre')}, {norm_product_sql}) >= {core_threshold}D"
    unit_vectors = vectors.selectExpr(
        "group", "id", "copies", f"{_UNIT_VECTOR_SQL} AS direction"
    )
    centroids = scratch.table(
        unit_vectors.selectExpr("group", "posexplode(direction) AS (axis, part)")
        .groupBy("group", "axis")
        .agg(avg("part").alias("part"))
        .groupBy("group")
        .agg(expr("sort_array(collect_list(struct(axis, part))).part AS centre"))
    )
    return join_lookup(unit_vectors, centroids, ["group"], "inner").selectExpr(
        "group", "id", "copies", f"coalesce({in_core_sql}, false) AS settled"
    )


def _normalize_embeddings(embeddings: pa.Array) -> np.ndarray:
    """L2-normalize same-dimension vectors into matrix rows, scaling first to avoid overflow."""
    matrix = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _compute_projection_keys(
    seed: int, passes: tuple[int, ...], batches: Batches
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        dims = batch["embedding"].value_lengths().to_numpy()
        for dim in np.unique(dims):
            rows = batch.filter(dims == dim)
            unit_vectors = _normalize_embeddings(rows["embedding"])
            for pass_no in passes:
                hyperplanes = np.random.default_rng([seed, pass_no]).standard_normal(
                    (dim, 64)
                )
                keys = (
                    np.packbits(unit_vectors @ hyperplanes > 0)
                    .view(">i8")
                    .astype(np.int64)
                )
                pass_numbers = pa.array(np.full(len(keys), pass_no))
                yield rows.append_column("pass_no", pass_numbers).append_column(
                    "key", pa.array(keys)
                )


def _scan_sorted_range(
    search: SearchConfig, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Yield edges (``id``, ``root``), plus the partition's boundary rows with a null ``root``."""

    def mark_boundary_rows(rows: pa.RecordBatch) -> pa.RecordBatch:
        return rows.append_column("root", pa.nulls(rows.num_rows, pa.int64()))

    tail, rows_seen = None, 0
    for batch in batches:
        yield mark_boundary_rows(batch[: max(0, search.window - rows_seen)])
        rows = batch if tail is None else pa.concat_batches([tail, batch])
        ids = rows["id"].to_numpy()
        pairs = np.hstack([np.empty((2, 0), np.int64), *_window_pairs(search, rows)])
        root_ids = ids[find_roots(len(ids), *pairs)]
        is_non_root = root_ids != ids
        null_columns = {
            field.name: pa.nulls(is_non_root.sum(), field.type) for field in rows.schema
        }
        yield pa.record_batch(
            null_columns | {"id": ids[is_non_root], "root": root_ids[is_non_root]}
        )
        tail = rows[-search.window :]
        rows_seen = rows_seen + batch.num_rows
    if rows_seen > search.window:
        yield mark_boundary_rows(tail[-(rows_seen - search.window) :])


def _window_pairs(
    search: SearchConfig, rows: pa.RecordBatch
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    space_codes = rows["space"].dictionary_encode().indices.to_numpy()
    for run_start, run_end in pairwise(
        find_run_offsets(rows["pass_no"].to_numpy(), space_codes).tolist()
    ):
        for start in range(run_start, run_end - 1, _ROWS_PER_MATMUL):
            end = min(run_end, start + _ROWS_PER_MATMUL + search.window)
            unit_vectors = _normalize_embeddings(rows["embedding"][start:end])
            left, right = np.nonzero(
                unit_vectors[:_ROWS_PER_MATMUL] @ unit_vectors.T >= search.threshold
            )
            in_window = (left < right) & (right <= left + search.window)
            yield left[in_window] + start, right[in_window] + start


def _count_partners(
    vectors: DataFrame,
    components: DataFrame,
    threshold: float,
    capacity: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Count the other vectors that each vector matches in its component, weighted by ``copies``.

    Returns ``id`` and ``partners``. Pairs within a component's core always match, so they are
    counted without being compared.
    """
    clustered = scratch.table(vectors.join(components.toDF("id", "group"), "id"))
    members = scratch.table(
        mark_cores(clustered, threshold, scratch).withColumn("cost", lit(1))
    )
    core_members = members.filter("settled")
    core_sizes = scratch.table(
        core_members.groupBy("group").agg(F.sum("copies").alias("size"))
    )
    core_counts = join_lookup(core_members, core_sizes, ["group"], "inner").selectExpr(
        "id", "size - copies AS partners"
    )
    tiles = deal_tiles(members, capacity, scratch).join(
        clustered.select("id", "copies", "embedding"), "id"
    )
    tile_counts = map_tiles(
        tiles, partial(_count_tile_partners, threshold), "id long, partners long"
    )
    return (
        core_counts.union(tile_counts)
        .groupBy("id")
        .agg(F.sum("partners").alias("partners"))
    )


def _count_tile_partners(
    threshold: float, tiles: pa.RecordBatch, bounds: np.ndarray
) -> pa.RecordBatch:
    chunk, low, high, copies = (
        tiles[name].to_numpy() for name in ("chunk", "low", "high", "copies")
    )
    match_counts = np.zeros(tiles.num_rows, np.int64)
    for start, end in pairwise(bounds.tolist()):
        unit_vectors = _normalize_embeddings(tiles["embedding"][start:end])
        left, right = (
            np.flatnonzero(chunk[start:end] == side[start]) for side in (low, high)
        )
        is_match = unit_vectors[left] @ unit_vectors[right].T >= threshold
        if low[start] == high[start]:
            is_match = np.triu(is_match, 1)
        match_counts[start + left] += is_match @ copies[start + right]
        match_counts[start + right] += copies[start + left] @ is_match
    return pa.record_batch({"id": tiles["id"], "partners": match_counts})
