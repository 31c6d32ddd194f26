"""Plans for tables too large to broadcast: results are unchanged and hot keys span partitions."""

import inspect
import random
from datetime import datetime, timedelta
from functools import partial

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from tests.support.compare import assert_same_rows, to_multiset
from tests.support.exports import generate_edge_case_tables, write_export
from tests.support.jobs import assert_matches_reference_sql
from tests.support.shop import with_read_counter
from tests.support.tables import create_df, march_datetime
from tierhouse.functions.clock import OPEN_END
from tierhouse.operators.intervals import (
    find_overlapping_versions,
    repair_intervals,
    lookup_versions_as_of,
    with_neighbour_bounds,
)
from tierhouse.operators.keys import with_dense_keys, with_surrogate_keys
from tierhouse.operators.skew import (
    Lookup,
    join_lookups,
    join_lookup,
    prefilter_by_keys,
    repeat_rows,
)
from tierhouse.queries.catalog import JOBS
from tierhouse.schemas import SALES, STORE_HISTORY
from tierhouse.session import in_parallel

pytestmark = pytest.mark.usefixtures("at_scale")
# An even share of the eight shuffle partitions is 0.125; a hot key has a third of the rows or more.
MAX_PARTITION_SHARE = 0.25


def largest_partition_share(df):
    sizes = to_multiset(
        df.select(spark_partition_id(), F.hash(*df.columns)).toArrow().select([0])
    )
    return max(sizes.values()) / sizes.total()


def explain_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


@pytest.fixture
def skewed(spark):
    """A DataFrame in which a third of the rows have key 7 and a third have a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN int(id % 500) END AS key"
    return spark.range(9000, numPartitions=8).selectExpr("id", key_expr)


@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_salted_lookup_matches_plain_join(spark, skewed, how, null_safe):
    lookup_df = spark.range(300).selectExpr("nullif(id, 0) AS key", "id * 2 AS value")
    condition = (
        skewed.key.eqNullSafe(lookup_df.key)
        if null_safe
        else skewed.key == lookup_df.key
    )
    expected = skewed.join(lookup_df, condition, how).drop(lookup_df.key)
    assert_same_rows(join_lookup(skewed, lookup_df, ["key"], how, null_safe), expected)


@pytest.mark.parametrize(
    "columns", [["id", "key"], ["key"]], ids=["distinct rows", "copies"]
)
def test_lookup_spreads_hot_and_null_keys_across_partitions(spark, skewed, columns):
    lookup_df = spark.range(300).selectExpr("id AS key", "id * 2 AS value")
    df = skewed.select(*columns)
    assert largest_partition_share(df.join(lookup_df, "key", "left")) > 1 / 3
    assert (
        largest_partition_share(join_lookup(df, lookup_df, ["key"]))
        < MAX_PARTITION_SHARE
    )


def test_single_scan_detects_late_hot_key_for_multiple_joins(spark):
    tail_skewed_df = spark.range(200_000, numPartitions=2).selectExpr(
        "id", "if(id > 140000, 7, id) AS key"
    )
    df, read_counter = with_read_counter(tail_skewed_df)
    lookups = [Lookup(spark.range(9).toDF(name), [name]) for name in ("id", "key")]
    joined_df = join_lookups(df, lookups)
    assert (
        read_counter.value == 200_000
        and largest_partition_share(joined_df) < MAX_PARTITION_SHARE
    )


def test_lookup_spreads_key_skewed_on_both_sides(spark, skewed):
    lookup_df = spark.range(400).selectExpr(
        "if(id % 3 = 0, 7, id) AS key", "id AS value"
    )
    df = skewed.filter("id < 900")
    joined_df = join_lookups(df, [Lookup(lookup_df, ["key"], "inner", fans_out=True)])
    assert_same_rows(joined_df, df.join(lookup_df, "key").select(*joined_df.columns))
    assert largest_partition_share(joined_df) < MAX_PARTITION_SHARE


def test_prefilter_broadcasts_small_batch(spark, configure, capsys):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1k"})
    large_df, batch_df = (
        spark.range(n).selectExpr("nullif(id, 0) AS id") for n in (100_000, 3)
    )
    filtered_df = prefilter_by_keys(large_df, batch_df, ["id"])
    assert "BroadcastHashJoin" in explain_plan(filtered_df, capsys)
    assert_same_rows(filtered_df, zip([None, 1, 2]))


def test_repeat_rows_spreads_copies_across_partitions(spark):
    counts_df = create_df(spark, "n int", zip([400_001, 1, 0, -1, None]))
    repeated_df = repeat_rows(counts_df, col("n"))
    assert_same_rows(repeated_df.groupBy("n").count(), [(400_001, 400_001), (1, 1)])
    assert largest_partition_share(repeated_df) < MAX_PARTITION_SHARE


def test_dense_keys_match_global_rank(spark, capsys):
    keyed_df = with_dense_keys(
        spark.range(5000).selectExpr("-id AS id"), ["id"], after=40
    )
    assert "SinglePartition" not in explain_plan(keyed_df, capsys)
    assert_same_rows(keyed_df, enumerate(range(-4999, 1), start=41))


def test_surrogate_keys_are_unique_and_independent_of_partitioning(skewed, configure):
    keyed_rows = to_multiset(with_surrogate_keys(skewed, after=10**12))
    assert len({key for key, *_ in keyed_rows if key > 10**12}) == 9000
    assert (
        largest_partition_share(with_surrogate_keys(skewed, after=0))
        < MAX_PARTITION_SHARE
    )
    configure({"spark.sql.shuffle.partitions": "3"})
    assert (
        to_multiset(with_surrogate_keys(skewed.repartition(5), after=10**12))
        == keyed_rows
    )


@pytest.fixture
def piled_up():
    """SCD2 versions, half of them for one store, including long, empty and inverted intervals."""
    rng, rows = random.Random(0), []
    for key in range(1200):
        start = march_datetime(1) + timedelta(hours=rng.randrange(6000))
        end = start + timedelta(hours=2000 if key == 10 else rng.randrange(-1, 6))
        store = "hot" if key % 2 == 0 else rng.choice([None, *map(str, range(20))])
        rows.append((key, store, "name", start, end, "False"))
    return rows


def test_overlap_detection_on_hot_key_matches_pairwise_comparison(spark, piled_up):
    history_df = create_df(spark, STORE_HISTORY.table.schema, piled_up)
    expected = {
        a[0]
        for a in piled_up
        for b in piled_up
        if a is not b and a[1] and a[1] == b[1] and max(a[3], b[3]) < min(a[4], b[4])
    }
    assert_same_rows(
        find_overlapping_versions(history_df, ["store_id"]).select("surrogate_key"),
        zip(expected),
    )
    assert (
        largest_partition_share(with_neighbour_bounds(history_df, ["store_id"]))
        < MAX_PARTITION_SHARE
    )


def test_as_of_lookup_matches_brute_force_search(spark):
    rng = random.Random(0)
    epoch = datetime(1970, 1, 1)
    rows = []
    for key in range(900):
        start = epoch + timedelta(hours=6 * rng.randrange(-4000, 4000))
        end = start + timedelta(
            hours=6 * rng.randrange(-1, rng.choice([4, 4, 40, 400]))
        )
        store = rng.choice(["hot", "hot", "S1", None])
        rows.append(
            (key, store, "name", start, OPEN_END if key % 300 == 0 else end, "True")
        )
    noons = [epoch + timedelta(days=n, hours=12) for n in range(-1100, 1100)]
    lookup_keys = [
        (store, noon) for store in ("hot", "S1", "S2", None) for noon in noons
    ]
    expected = [
        (store, noon.date(), max(valid_versions)[1])
        for store, noon in lookup_keys
        if store is not None
        if (
            valid_versions := [
                (r[3], r[0]) for r in rows if r[1] == store and r[3] <= noon < r[4]
            ]
        )
    ]
    days_df = create_df(
        spark,
        "store_id string, day date",
        [(s, noon.date()) for s, noon in lookup_keys] * 2,
    )
    history_df = create_df(spark, STORE_HISTORY.table.schema, rows)
    assert_same_rows(
        lookup_versions_as_of(days_df, history_df, "store_id", "day", 12, []), expected
    )


def test_interval_repair_preserves_coverage_without_overlaps(spark, piled_up):
    def list_covered_hours(rows):
        hour = timedelta(hours=1)
        intervals = [
            (store, start, (end - start) // hour) for _, store, _, start, end, _ in rows
        ]
        return [
            (s, start + n * hour)
            for s, start, hours in intervals
            if s
            for n in range(hours)
        ]

    history_df = create_df(spark, STORE_HISTORY.table.schema, piled_up)
    repaired_rows = (
        repair_intervals(history_df, ["store_id"]).drop("repaired").collect()
    )
    assert sorted(list_covered_hours(repaired_rows)) == sorted(
        set(list_covered_hours(piled_up))
    )


def test_compacts_overlapping_versions_of_hot_key(spark, piled_up, tmp_path):
    job_name = "dimension_version_compaction"
    export = write_export(tmp_path, {"stores_scd": piled_up})
    assert_matches_reference_sql(JOBS[job_name](spark, export), job_name, export)


@pytest.fixture(scope="module")
def crowded(tmp_path_factory):
    """An export with many sales over few ids and keys, so that every key is hot."""
    return write_export(
        tmp_path_factory.mktemp("crowded"), generate_edge_case_tables(sales=1500)
    )


def test_read_only_jobs_avoid_broadcast_and_cross_joins(spark, odd, capsys):
    read_only_jobs = [
        job for job in JOBS.values() if "into" not in inspect.signature(job).parameters
    ]
    for job, result in zip(
        read_only_jobs,
        in_parallel(spark, [partial(j, spark, odd) for j in read_only_jobs]),
    ):
        plan = explain_plan(result, capsys)
        assert "Broadcast" not in plan and "Cartesian" not in plan, job.__name__
