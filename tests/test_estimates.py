"""Check that sketches, samples and the song walk match exact results within their error bounds."""

import bisect
import itertools
import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from playlake.analytics import estimates, listeners, queries
from playlake.definitions import common_terms
from tests.builders import DAY, MONDAY_MS, bag, events, make_df, make_play
from tests.comparing import run_in_duckdb


@pytest.fixture(params=["delivered", "awkward"])
def data_dir(request, delivered, awkward_dir):
    return delivered("sf0.1") if request.param == "delivered" else awkward_dir


def run_exact_query(sql: str, data_dir: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in run_in_duckdb(f"{common_terms()} {sql}", data_dir).to_pylist()
    ]


def test_listeners_by_period(spark, data_dir):
    counts_sql = """count(*) AS n, count(DISTINCT user_id) AS d FROM plays
                 WHERE user_id IS NOT NULL AND ts IS NOT NULL GROUP BY ALL"""
    grain_queries = [
        f"SELECT '{grain}', date_trunc('{grain}', play_date)::DATE, {counts_sql}"
        for grain in ("day", "week", "month")
    ]
    expected = {
        row[:2]: row[2:]
        for row in run_exact_query(
            " UNION ALL ".join([*grain_queries, f"SELECT 'all', NULL, {counts_sql}"]),
            data_dir,
        )
    }
    actual = queries.approx_listeners_by_period(spark, data_dir).collect()
    assert len(actual) == len(expected)
    for grain, start, n_plays, n_listeners in actual:
        assert n_plays == expected[grain, start][0]
        assert n_listeners == pytest.approx(expected[grain, start][1], rel=0.05, abs=2)


def test_daily_sketch_size_is_bounded_for_a_million_listeners(spark):
    plays_df = spark.range(10**6).select(
        F.col("id").cast("string").alias("userId"),
        (MONDAY_MS + F.col("id") % 2 * DAY).alias("ts"),
    )
    sketches_df = estimates.daily_listener_sketches(plays_df)
    assert all(len(row.listeners) < 20_000 for row in sketches_df.collect())
    assert estimates.listeners_by_period(sketches_df).where(
        "grain = 'all'"
    ).first().n_listeners == pytest.approx(10**6, rel=0.03)


def assert_heavy_hitters(actual_df, exact_counts: dict) -> None:
    monthly_totals = Counter()
    for key, n in exact_counts.items():
        monthly_totals[key[:2]] += n
    reported = {tuple(row[:4]): row for row in actual_df.collect()}
    assert {
        key for key, n in exact_counts.items() if n >= 0.005 * monthly_totals[key[:2]]
    } <= set(reported)
    for key, row in reported.items():
        assert row.month_plays == monthly_totals[key[:2]]
        assert (
            exact_counts[key]
            >= 0.0025 * row.month_plays
            >= abs(row.est_plays - exact_counts[key])
        )


def test_heavy_hitter_songs(spark, data_dir):
    sql = """SELECT year(instant), month(instant), artist, song, count(*) FROM plays
                   WHERE ts IS NOT NULL AND artist IS NOT NULL AND song IS NOT NULL GROUP BY ALL"""
    assert_heavy_hitters(
        queries.approx_heavy_songs(spark, data_dir),
        {row[:4]: row[4] for row in run_exact_query(sql, data_dir)},
    )


def test_finds_heavy_hitters_despite_long_tail_of_single_plays(spark):
    song = (
        F.when(F.col("id") < 2000, "early")
        .when(F.col("id") < 2990, "too rare")
        .otherwise(F.col("id").cast("string"))
    )
    plays_df = spark.range(400_000, numPartitions=3).select(
        F.lit(MONDAY_MS).alias("ts"), F.lit("1:2").alias("artist"), song.alias("song")
    )
    [row] = estimates.approx_frequent_songs(plays_df).collect()
    assert (row.artist, row.song) == (
        "1:2",
        "early",
    ) and row.est_plays == pytest.approx(2000, abs=1000)


def test_session_quantiles(spark, data_dir):
    sql = """SELECT date_trunc('week', min(play_date))::DATE, max(ts) - min(ts) AS duration FROM logged
                   WHERE user_id IS NOT NULL AND sessionId IS NOT NULL AND ts IS NOT NULL
                   GROUP BY user_id, sessionId ORDER BY duration"""
    durations_by_week = defaultdict(list)
    for week, duration in run_exact_query(sql, data_dir):
        durations_by_week[week].append(duration)
    actual = queries.approx_session_quantiles(spark, data_dir).collect()
    assert {row.week_start: row.n_sessions for row in actual} == {
        week: len(durations_by_week[week]) for week in durations_by_week
    }
    for week, n, *quantiles in actual:
        for q, value in zip([0.5, 0.9, 0.99], quantiles):
            assert value in durations_by_week[week]
            assert bisect.bisect_left(durations_by_week[week], value) <= (q + 0.005) * n
            assert (
                bisect.bisect_right(durations_by_week[week], value) >= (q - 0.005) * n
            )


def test_audience_overlap(spark, data_dir):
    audiences = run_exact_query(
        "SELECT artist, list(DISTINCT user_id) FROM plays WHERE user_id IS NOT NULL GROUP BY ALL",
        data_dir,
    )
    audiences = {
        artist: set(users)
        for artist, users in audiences
        if artist is not None and len(users) >= 10
    }
    exact_jaccard = {}
    for a, b in itertools.combinations(sorted(audiences), 2):
        n_shared = len(audiences[a] & audiences[b])
        exact_jaccard[a, b] = n_shared / (
            len(audiences[a]) + len(audiences[b]) - n_shared
        )

    actual = queries.approx_audience_overlap(spark, data_dir).collect()
    actual_pairs = {(row.artist_a, row.artist_b) for row in actual}
    expected_pairs = {pair for pair, overlap in exact_jaccard.items() if overlap >= 0.4}
    assert (
        len(actual_pairs) == len(actual)
        and expected_pairs
        and len(expected_pairs & actual_pairs) >= 0.98 * len(expected_pairs)
    )
    for a, b, n_a, n_b, overlap in actual:
        assert (n_a, n_b) == (len(audiences[a]), len(audiences[b]))
        assert exact_jaccard[a, b] >= 0.2 and overlap == pytest.approx(
            exact_jaccard[a, b], abs=0.05
        )


def test_users_who_play_every_artist_do_not_inflate_candidate_pairs(spark, delivered):
    sql = "SELECT DISTINCT artist, user_id FROM plays WHERE user_id IS NOT NULL AND artist IS NOT NULL"
    artist_users = run_exact_query(sql, delivered("sf0.1"))
    audiences = defaultdict(lambda: {f"wide-{n}" for n in range(5)})
    for artist, user in artist_users:
        audiences[artist].add(user)
    audiences = {
        artist: users for artist, users in sorted(audiences.items()) if len(users) >= 10
    }
    pairs = itertools.combinations(audiences.items(), 2)
    expected_pairs = {
        (a, b) for (a, x), (b, y) in pairs if 7 * len(x & y) >= 2 * (len(x) + len(y))
    }

    rows = [
        (artist, user, len(users))
        for artist, users in audiences.items()
        for user in users
    ]
    audiences_df = make_df(spark, rows, "artist string, userId string, n long")
    assert estimates.overlap_candidates(
        audiences_df, 0.4, 10
    ).count() <= 0.02 * math.comb(len(audiences), 2)
    actual = estimates.audience_overlap(audiences_df).collect()
    assert expected_pairs <= {row[:2] for row in actual}
    assert all(
        len(audiences[a] & audiences[b]) >= 0.2 * len(audiences[a] | audiences[b])
        for a, b, *_ in actual
    )


def test_estimates_overlap_of_audiences_too_large_for_exact_comparison(spark):
    user_id_ranges = {"a": (0, 30_000), "b": (10_000, 40_000), "c": (36_000, 66_000)}
    audience_dfs = [
        spark.range(*id_range).select(
            F.lit(artist).alias("artist"), F.col("id").cast("string").alias("userId")
        )
        for artist, id_range in user_id_ranges.items()
    ]
    [row] = estimates.audience_overlap(
        audience_dfs[0].union(audience_dfs[1]).union(audience_dfs[2])
    ).collect()
    assert row[:4] == ("a", "b", 30_000, 30_000) and row.overlap == pytest.approx(
        0.5, abs=0.05
    )


def test_sample_keeps_full_history_for_about_ten_percent_of_listeners(spark, data_dir):
    sql = """SELECT user_id, count(*), count(*) FILTER (page = 'NextSong') FROM logged
                   WHERE user_id IS NOT NULL GROUP BY ALL"""
    population = Counter(run_exact_query(sql, data_dir))
    sample = bag(queries.sample_listeners(spark, data_dir))
    assert sample <= population
    assert abs(len(sample) - 0.1 * len(population)) <= 1 + 1.2 * math.sqrt(
        len(population)
    )


def test_sample_depends_only_on_user_id_rate_and_seed(spark):
    events_df = events(
        spark,
        [make_play(userId=str(n)) for n in range(1000)]
        + [make_play(userId=""), make_play(userId=None)],
    )

    def sample_ids(df, rate, seed):
        return {
            row.userId for row in listeners.sample_listeners(df, rate, seed).collect()
        }

    assert (
        sample_ids(events_df, 0.1, 0)
        == sample_ids(events_df.union(events_df).repartition(5), 0.1, 0)
        != sample_ids(events_df, 0.1, 1)
    )
    assert (
        set()
        == sample_ids(events_df, 0, 0)
        < sample_ids(events_df, 0.1, 0)
        < sample_ids(events_df, 0.3, 0)
        < sample_ids(events_df, 1, 0)
    )
    assert len(sample_ids(events_df, 1, 0)) == 1000
