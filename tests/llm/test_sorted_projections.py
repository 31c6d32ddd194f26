"""Test near-duplicate embedding detection against a brute-force pairwise comparison."""

import math

import numpy as np
import pytest

from tests.llm.support import (
    create_df_with_conflicting_columns,
    save_tables,
    reference_connected_components,
)
from tests.support.compare import assert_same_rows
from tests.support.tables import create_df
from tierhouse.llm.queries import embedding_duplicates
from tierhouse.llm.scratch import ScratchSpace
from tierhouse.llm.sorted_projections import (
    SearchConfig,
    cluster_duplicate_vectors,
    mark_cores,
    find_neighbour_edges,
)

pytestmark = pytest.mark.side_by_side
EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, label int"
FAST_SEARCH_CONFIG = SearchConfig(passes=4)


def vector_at_cosine(rng, vector, cosine):
    """Return a random unit vector with exactly the given cosine similarity to ``vector``."""
    unit = vector / np.linalg.norm(vector)
    orthogonal = rng.standard_normal(len(vector))
    orthogonal -= (orthogonal @ unit) * unit
    return cosine * unit + math.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal
    )


def brute_force_duplicates(rows):
    ids, vectors, labels = map(np.array, zip(*rows))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    component = reference_connected_components(ids, ids[np.argwhere(adjacency)])
    return [
        (i, n - 1, component[i], component[i] == i)
        for i, n in zip(ids, adjacency.sum(axis=1))
    ]


def test_classifies_pairs_near_threshold_among_unrelated_vectors(spark, tmp_path):
    rng = np.random.default_rng(0)
    vectors = list(rng.standard_normal((3000, 32)))
    vectors += [
        vector_at_cosine(rng, v, 0.9801 if n % 2 else 0.9799)
        for n, v in enumerate(vectors[:400])
    ]
    rows = [(n, list(vector), 1) for n, vector in enumerate(vectors)]
    data_dir = save_tables(
        tmp_path,
        embeddings=create_df_with_conflicting_columns(spark, rows, EMBEDDINGS_SCHEMA),
    )
    result_df = embedding_duplicates(spark, data_dir)
    assert result_df.filter("NOT kept").count() == 200
    assert_same_rows(result_df, brute_force_duplicates(rows))


def test_counts_all_edges_in_clusters_larger_than_window_and_tile(spark):
    rng = np.random.default_rng(1)
    centre = rng.standard_normal(16)
    chain = [rng.standard_normal(16)]
    for _ in range(20):
        chain.append(vector_at_cosine(rng, chain[-1], 0.985))
    dense_cluster = [
        vector_at_cosine(rng, centre, cosine) for cosine in rng.uniform(0.984, 1, 300)
    ]
    vectors = [
        centre,
        *dense_cluster,
        *chain,
        *[dense_cluster[0]] * 150,
        *[chain[3]] * 2,
    ]
    rows = [(n, list(vector), 0) for n, vector in enumerate(vectors)] + [
        (999, list(centre), 1)
    ]
    result_df = cluster_duplicate_vectors(
        create_df_with_conflicting_columns(spark, rows, EMBEDDINGS_SCHEMA),
        SearchConfig(passes=8),
        chunk_members=40,
    )
    assert_same_rows(result_df, brute_force_duplicates(rows))


def test_noisy_copies_skip_pairwise_comparison_when_original_is_absent(spark):
    rng = np.random.default_rng(2)
    original = rng.standard_normal(64)
    copies = [
        vector_at_cosine(rng, original, 0.996) * 10.0**power
        for power in range(-300, 300, 3)
    ]
    vectors = [*copies, vector_at_cosine(rng, original, 0.99)]
    rows = [(0, n, 1, vector.tolist()) for n, vector in enumerate(vectors)]
    cluster_df = create_df(
        spark, "group long, id long, copies long, embedding array<double>", rows
    )
    with ScratchSpace(spark, "test") as scratch:
        non_core_df = (
            mark_cores(cluster_df, 0.98, scratch).filter("NOT settled").select("id")
        )
        assert_same_rows(non_core_df, [(len(copies),)])


def test_windows_span_range_partition_boundaries(spark):
    rows = [(n, "space", [n + 1.0, 0.0]) for n in range(200)]
    vectors_df = create_df(
        spark, "id long, space string, embedding array<double>", rows
    )
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    with ScratchSpace(session, "test") as scratch:
        vectors_df = session.createDataFrame(vectors_df.toArrow())
        edges = find_neighbour_edges(
            vectors_df, SearchConfig(passes=1, window=1), scratch
        ).collect()
    assert set(reference_connected_components(range(200), edges).values()) == {0}


def test_invalid_or_incomparable_vectors_have_no_neighbours(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    singletons = [
        *((vector, 1) for vector in invalid_vectors),
        *[([1.0, 1.0], None)] * 2,
        ([1.0] * 3, 1),
    ]
    rows = [(n, *row) for n, row in enumerate(singletons, 10)]
    rows += [
        (1, [1e300, 1e300], 1),
        *[(2, [1e-300, 1e-300], 1)] * 3,
        (None, [1.0, 1.0], 1),
    ]
    expected = [(1, 1, 1, True), (2, 1, 1, False), (None, 0, None, True)]
    expected += [(n, 0, n, True) for n in range(10, 10 + len(singletons))]
    assert_same_rows(
        cluster_duplicate_vectors(
            create_df_with_conflicting_columns(spark, rows, EMBEDDINGS_SCHEMA),
            FAST_SEARCH_CONFIG,
        ),
        expected,
    )


def test_empty_input_returns_no_rows(spark):
    assert cluster_duplicate_vectors(
        create_df_with_conflicting_columns(spark, [], EMBEDDINGS_SCHEMA),
        FAST_SEARCH_CONFIG,
    ).isEmpty()
