"""Tests that compare the operators with brute-force implementations on skewed data."""

import itertools
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from playlake.operators import graphs, numbering, ranking
from playlake.operators.joins import HotKeys, join_lookup, join_many_to_many
from playlake.operators.sizing import fits_broadcast
from playlake.sources.scratch import materialize
from tests.builders import HOUR, bag, make_df


def largest_partition_share(df) -> float:
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which a third of the rows are duplicates with key 0 and a third have a null key."""
    key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 3 == 1, F.col("id") % 500)
    return spark.range(60_000, numPartitions=16).select(key.alias("key"))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, skewed, no_broadcast, how):
    lookup_df = make_df(
        spark,
        [(0, "a"), (0, "b"), (4, "c"), (None, "d"), (999, "e")],
        "key long, name string",
    )
    assert bag(join_lookup(skewed, lookup_df, ["key"], how)) == bag(
        skewed.join(lookup_df, "key", how)
    )


def test_hot_and_null_keys_are_spread_across_partitions(
    spark, skewed, no_broadcast, settings
):
    lookup_df = spark.range(500).toDF("key")
    with settings(
        {"spark.sql.shuffle.partitions": "32", "spark.sql.adaptive.enabled": "false"}
    ):
        assert largest_partition_share(skewed.join(lookup_df, "key", "left")) > 0.3
        assert (
            largest_partition_share(join_lookup(skewed, lookup_df, ["key"], "left"))
            < 0.2
        )


def test_hot_keys_are_computed_once_and_reused_across_joins(
    spark, skewed, no_broadcast
):
    df = skewed.withColumn("other", F.lit("same"))
    hot_keys = HotKeys(df, ["key"], ["other"])
    lookup_df = make_df(spark, [(0, "same")], "key long, other string")
    assert len(hot_keys.pieces(["key"])) == 2
    get_job_ids = spark.sparkContext.statusTracker().getJobIdsForGroup
    job_ids_before = get_job_ids()
    joined_df = df
    for key in ("key", "other"):
        joined_df = join_lookup(
            joined_df, lookup_df.select(key), [key], keys_from=hot_keys
        )
    assert (
        get_job_ids() == job_ids_before
        and joined_df.count() == df.where("key = 0").count()
    )


@pytest.mark.parametrize(
    "n_hit_plays, n_hit_records", [(250, 5000), (1, 100_000), (40_000, 3)]
)
def test_many_to_many_join_handles_skew_on_either_side(
    spark, no_broadcast, settings, n_hit_plays, n_hit_records
):
    def make_titles_df(n_rows: int, n_hits: int):
        title = F.when(F.col("id") < n_hits, "hit").when(
            F.col("id") % 50 > 0, (F.col("id") % 20_000).cast("string")
        )
        return spark.range(n_rows, numPartitions=1).withColumn("song", title)

    plays_df = make_titles_df(100_000, n_hit_plays)
    catalog_df = make_titles_df(n_hit_records + 20_000, n_hit_records).toDF(
        "record", "song"
    )
    checksum_aggs = F.count("*"), F.sum(F.hash("id", "record").cast("long"))
    with settings({"spark.sql.shuffle.partitions": "32"}):
        joined_df = join_many_to_many(plays_df, catalog_df, ["song"], spread_by=["id"])
        assert largest_partition_share(joined_df) < 0.15
        assert (
            joined_df.agg(*checksum_aggs).first()
            == plays_df.join(catalog_df, "song").agg(*checksum_aggs).first()
        )


def test_fits_broadcast_respects_threshold(spark, settings):
    assert fits_broadcast(spark.range(1000))
    assert not fits_broadcast(spark.range(10**9))
    with settings({"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        assert fits_broadcast(spark.range(100)) and not fits_broadcast(
            spark.range(1000)
        )


@pytest.mark.parametrize("n", [3, 1500])
def test_top_per_group(spark, n):
    df = spark.range(6000, numPartitions=4).select(
        "id", F.when(F.col("id") % 3 > 0, "big").alias("key")
    )
    ids_by_key = {
        "big": [i for i in range(6000) if i % 3],
        None: list(range(0, 6000, 3)),
    }
    expected = {
        (i, key, rank + 1)
        for key in ids_by_key
        for rank, i in enumerate(ids_by_key[key][::-1][:n])
    }
    assert set(bag(ranking.top_per_group(df, ["key"], [F.desc("id")], n))) == expected


def test_sort_evenly_balances_partitions_and_preserves_order(skewed, settings):
    with settings({"spark.sql.adaptive.enabled": "false"}):
        sorted_df = numbering.sort_evenly(skewed, ["key"])
        assert largest_partition_share(sorted_df) < 0.25
        keys = [-1 if row.key is None else row.key for row in sorted_df.collect()]
    assert keys == sorted(keys)


@pytest.mark.parametrize("n_partitions", [1, 7])
def test_consecutive_ids_follow_sort_order_regardless_of_partitioning(
    skewed, settings, n_partitions
):
    with settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_rows = sorted(
            numbering.with_consecutive_ids(
                skewed.repartition(n_partitions), "id", ["key"]
            ).collect()
        )
    assert [row.id for row in numbered_rows] == list(range(60_000))
    keys = [-1 if row.key is None else row.key for row in numbered_rows]
    assert keys == sorted(keys)


def test_running_totals_accumulate_across_chunks(spark):
    df = spark.range(200).select("id", (F.col("id") % 7 - 3).alias("value"))
    totals_df = numbering.with_running_total(
        df, "value", "total", ["id"], chunk=F.floor(F.col("id") / 16)
    )
    assert [row.total for row in sorted(totals_df.collect())] == list(
        itertools.accumulate(i % 7 - 3 for i in range(200))
    )


def test_explode_range_emits_all_values_across_blocks(spark):
    ranges_df = make_df(
        spark, [("a", 3, 25), ("b", 5, 5)], "name string, first long, last long"
    )
    expected = Counter([("a", i) for i in range(3, 26)] + [("b", 5)])
    assert (
        bag(numbering.explode_range(ranges_df, "first", "last", "i", block_size=4))
        == expected
    )


@pytest.fixture(scope="module")
def timeline():
    """Return distinct (key, ts, value) rows that include timestamp ties, single-row hours and empty hours."""
    rng = random.Random(1)
    timestamps = [
        hour * HOUR + offset
        for hour in (0, 1, 2, 7, 8, 30)
        for offset in (0, 1, 500, HOUR - 1)
    ]
    return sorted(
        {
            (rng.choice("aaabcdefgh"), rng.choice(timestamps), rng.choice("xxxyz"))
            for _ in range(160)
        }
    )


@pytest.fixture(scope="module")
def groups():
    rng = random.Random(2)
    return {
        group: sorted(rng.sample(range(40), size))
        for group, size in enumerate([40, 38, 30, 22, 22, 15] + [5, 1, 7] * 12)
    }


def members(spark, groups):
    return make_df(
        spark,
        [(group, item) for group in groups for item in groups[group]],
        "g long, item long",
    )


def count_all_pairs(groups) -> Counter:
    return Counter(
        pair for items in groups.values() for pair in itertools.combinations(items, 2)
    )


def test_connected_components_on_chain_star_and_cycle_graphs(spark):
    chain = random.Random(3).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *[(1500, leaf) for leaf in range(1000, 1100)],
        (7000, 7001),
        (7001, 7002),
        (7002, 7000),
    ]
    components_df = graphs.connected_components(
        make_df(spark, [*edges, (9000, 9000)], "a long, b long")
    )
    expected_roots = {
        **dict.fromkeys(range(1, 200), 0),
        **dict.fromkeys([*range(1001, 1100), 1500], 1000),
        7001: 7000,
        7002: 7000,
    }
    assert bag(components_df) == Counter(expected_roots.items())


def test_page_rank_matches_closed_form_solution(spark):
    rng, n_nodes = random.Random(4), 40
    weights = Counter(
        (rng.choice([0, rng.randrange(30)]), rng.choice([1, rng.randrange(34)]))
        for _ in range(150)
    )
    # Cover a closed cycle, dangling nodes and isolated nodes, which converge slowly or are easy to mishandle.
    weights.update({(35, 36): 1, (36, 35): 1, (2, 35): 3})
    adjacency = np.zeros((n_nodes, n_nodes))
    for (source, target), weight in weights.items():
        adjacency[source, target] = weight
    adjacency[adjacency.sum(axis=1) == 0] = 1
    expected = np.linalg.solve(
        np.eye(n_nodes) - 0.85 * (adjacency / adjacency.sum(axis=1, keepdims=True)).T,
        np.full(n_nodes, 0.15 / n_nodes),
    )

    edges_df = make_df(
        spark,
        [(*edge, weight) for edge, weight in weights.items()],
        "source long, target long, weight long",
    )
    scores = dict(
        graphs.page_rank(
            spark.range(n_nodes).toDF("node"), edges_df, edges_per_share=4
        ).collect()
    )
    np.testing.assert_allclose(
        [scores[node] for node in range(n_nodes)], expected, rtol=1e-3
    )
    assert sum(scores.values()) == pytest.approx(1)


def test_checkpoints_from_earlier_iterations_are_deleted(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    checkpoints_before = set(checkpoint_dir.glob("*/links-*"))
    graphs.connected_components(
        spark.range(200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    )
    assert len(set(checkpoint_dir.glob("*/links-*")) - checkpoints_before) == 1
