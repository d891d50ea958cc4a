"""Tests for Bloom filter joins, using plain joins as the reference."""

import pytest
from pyspark.sql import functions as F

from playlake.operators import membership
from playlake.operators.membership import FILTER_BYTES_CONF, join_sparse, likely_matches
from tests.builders import bag, make_df


@pytest.fixture
def tiny_filter(spark):
    spark.conf.set(FILTER_BYTES_CONF, "4096")
    yield
    spark.conf.unset(FILTER_BYTES_CONF)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_bloom_filter_join_matches_plain_join(spark, no_broadcast, how):
    key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 3 == 1, F.col("id") - 3000)
    df = spark.range(6000).select(
        F.col("id").alias("a.b"), key.alias("key"), F.lit("x").alias("kind")
    )
    lookup_rows = [
        (0, "x", 1),
        (0, "x", 2),
        (4, "x", 3),
        (7, "y", 4),
        (None, "x", 5),
        (-2999, "x", 6),
    ]
    lookup_df = make_df(spark, lookup_rows, "key long, kind string, value long")
    for right_df in (lookup_df, lookup_df.limit(0)):
        assert bag(join_sparse(df, right_df, ["key", "kind"], how)) == bag(
            df.join(right_df, ["key", "kind"], how)
        )


def test_nearly_all_unmatched_rows_bypass_the_join(spark, no_broadcast, monkeypatch):
    input_counts = []
    original_join = membership.join_lookup
    monkeypatch.setattr(
        membership,
        "join_lookup",
        lambda df, *args: input_counts.append(df.count()) or original_join(df, *args),
    )
    assert (
        join_sparse(
            spark.range(200_000), spark.range(0, 200_000, 10), ["id"], "left_anti"
        ).count()
        == 180_000
    )
    assert 20_000 <= input_counts[0] < 20_000 + 0.01 * 180_000


def test_over_capacity_filter_respects_size_limit_without_false_negatives(
    spark, no_broadcast, tiny_filter, monkeypatch
):
    filter_sizes = []
    original_pages = membership._pages
    monkeypatch.setattr(
        membership,
        "_pages",
        lambda masks, n_words: filter_sizes.append(8 * n_words)
        or original_pages(masks, n_words),
    )
    lookup_df = spark.range(0, 100_000, 10)
    candidates_df = likely_matches(spark.range(100_000), lookup_df, ["id"])
    assert (
        filter_sizes == [4096]
        and lookup_df.exceptAll(candidates_df).isEmpty()
        and candidates_df.count() < 40_000
    )


def test_rejects_mismatched_join_key_types(spark, no_broadcast):
    with pytest.raises(TypeError):
        likely_matches(
            spark.range(3), spark.range(3).select(F.col("id").cast("int")), ["id"]
        )
