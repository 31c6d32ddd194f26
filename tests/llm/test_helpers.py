"""Tests for word splitting, array utilities, connected components, tiling and scratch tables."""

import random
from collections import Counter
from itertools import combinations
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import reference_connected_components
from tests.support.tables import create_df
from tierhouse.llm.arrays import (
    compress_ints,
    iter_text_blocks,
    decompress_ints,
    rebatch_by_key,
)
from tierhouse.llm.components import connected_components
from tierhouse.llm.scratch import ScratchSpace
from tierhouse.llm.tiles import deal_tiles, link_groups
from tierhouse.llm.words import split_words

HYPOTHESIS_SETTINGS = settings(deadline=None, database=None)


@HYPOTHESIS_SETTINGS
@given(st.lists(st.none() | st.text("ab \t\n\0é\u00a0😀", max_size=40), min_size=1))
def test_split_words_matches_bytes_split_with_one_hash_per_distinct_word(texts):
    expected = [
        [word.decode() for word in (text or "").encode().split()] for text in texts
    ]
    actual = split_words(pa.array(["skipped", *texts], pa.string())[1:])
    words = actual.spellings().to_pylist()
    assert words == sum(expected, []) and list(actual.counts) == list(
        map(len, expected)
    )
    assert len(set(zip(words, actual.hashes()))) == len(set(words))
    assert len(set(actual.hashes())) == len(set(words))


@HYPOTHESIS_SETTINGS
@given(st.lists(st.integers(0, 2**64 - 1) | st.just(7), min_size=1))
def test_integer_compression_is_lossless(values):
    assert (
        decompress_ints(compress_ints(np.array(values, np.uint64)), np.uint64).tolist()
        == values
    )


def test_text_blocks_are_bounded_without_splitting_texts():
    texts = ["x" * 30, None, "y" * 500, "z", "z"]
    blocks = iter_text_blocks([pa.record_batch({"text": texts})], size=100, row_size=10)
    assert [block["text"].to_pylist() for block in blocks] == [texts[:3], texts[3:]]


def test_rebatch_by_key_merges_groups_spanning_batches():
    batches = [
        pa.record_batch({"key": keys}) for keys in ([1, 1], [1, 2], [2], [2, 3, 4])
    ]
    rebatched = [
        (batch["key"].to_pylist(), list(bounds))
        for batch, bounds in rebatch_by_key(batches, "key")
    ]
    assert rebatched == [([1, 1, 1], [0, 3]), ([2, 2, 2, 3], [0, 3, 4]), ([4], [0, 1])]


@pytest.mark.side_by_side
@pytest.mark.parametrize("links_per_task", [30, 10_000])
def test_connected_components_handles_chain_star_and_degenerate_edges(
    spark, links_per_task
):
    chain = random.Random(0).sample(range(-100, 100), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((900, node) for node in range(300, 800)),
        (2**62, 1000),
    ] * 2
    edges_df = create_df(spark, "a long, b long", [*edges, (5000, 5000), (None, 6000)])
    with ScratchSpace(spark, "test") as scratch:
        actual = dict(connected_components(edges_df, scratch, links_per_task).collect())
    assert actual == reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )


@pytest.mark.side_by_side
def test_bounded_tiles_cover_each_unresolved_pair_exactly_once(spark):
    members = spark.range(300).selectExpr(
        "0L AS group", "id", "1 AS cost", "id >= 60 AS settled"
    )
    with ScratchSpace(spark, "test") as scratch:
        assignments = deal_tiles(members, 20, scratch).collect()
    tiles = {}
    for row in sorted(assignments, key=lambda row: row.id):
        tiles.setdefault((row.low, row.high), []).append(row)
    pair_counts = Counter(
        (a.id, b.id)
        for (low, high), rows in tiles.items()
        for a, b in combinations(rows, 2)
        if low == high or a.chunk != b.chunk
    )
    assert pair_counts == Counter(
        (a, b) for a, b in combinations(range(300), 2) if a < 60
    )
    assert max(map(len, tiles.values())) < 70


@pytest.mark.side_by_side
def test_link_groups_scales_linearly_for_large_duplicate_group(spark):
    rows_compared = spark.sparkContext.accumulator(0)

    def match_all(tiles, bounds):
        rows_compared.add(tiles.num_rows)
        yield np.repeat(bounds[:-1], np.diff(bounds)), np.arange(tiles.num_rows)

    ids = spark.range(3000)
    members = ids.selectExpr("7L AS group", "id", "1 AS cost")
    with ScratchSpace(spark, "test") as scratch:
        edges = link_groups(members, ids, match_all, 100, scratch).collect()
    assert set(
        reference_connected_components(
            range(3000), [(row.a, row.b) for row in edges]
        ).values()
    ) == {0}
    assert rows_compared.value < 2 * 3000


@pytest.mark.side_by_side
def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_exit(spark):
    with ScratchSpace(spark, "test") as scratch:
        file = Path(urlparse(scratch.table(spark.range(1)).inputFiles()[0]).path)
        assert (
            file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            and file.exists()
        )
    assert not file.exists()
