"""Tests for shuffle volume when neither side of a join is small enough to broadcast."""

from collections import Counter

from pyspark.sql import functions as F
from playlake.operators import graphs
from playlake.sources.lake import Table
from tests.builders import bag, catalog, events, make_df

N_ROWS = 1000


def test_page_rank_shuffles_numeric_ids_instead_of_strings(
    spark, monkeypatch, no_broadcast
):
    original_walk, seen_dtypes = graphs._walk, set()

    def spy_walk(scores_df, transitions_df):
        seen_dtypes.update(
            dtype for _, dtype in scores_df.dtypes + transitions_df.dtypes
        )
        return original_walk(scores_df, transitions_df)

    monkeypatch.setattr(graphs, "_walk", spy_walk)
    edges_df = make_df(
        spark,
        [("a", "b", 1), ("b", "a", 1)],
        "source string, target string, weight long",
    )
    scores_df = graphs.page_rank(
        make_df(spark, [("a",), ("b",)], "node string"), edges_df
    )
    assert bag(scores_df.select("node", F.round("score", 6))) == Counter(
        [("a", 0.5), ("b", 0.5)]
    )
    assert seen_dtypes and "string" not in seen_dtypes
