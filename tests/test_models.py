"""Tests for model quality on held-out data and for data leakage."""

import datetime
import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from playlake.functions import clock
from playlake.models import propensity, queries, release_years, segments
from playlake.sources import landing
from tests.builders import (
    DAY,
    HOUR,
    MINUTE,
    MONDAY_MS,
    bag,
    catalog,
    events,
    make_play,
    record,
)


@pytest.fixture(scope="module")
def planted(spark):
    """Return synthetic events and a catalog with five clusters of six artists, each artist having three songs.

    Artist and song IDs are prefixed with their cluster. One extra hit song is played across all clusters.
    """
    rng = random.Random(0)
    songs = [
        (f"{cluster}-{artist}", f"{cluster}-{artist}-{n}")
        for cluster in range(5)
        for artist in range(6)
        for n in range(3)
    ]
    plays = [
        make_play(userId=None),
        make_play(ts=None),
        make_play(artist=None),
        make_play(sessionId=None),
    ]
    for session in range(300):
        cluster_songs = [song for song in songs if song[0].startswith(str(session % 5))]
        for position in range(8):
            artist, title = rng.choices(
                [("hit", "hit"), rng.choice(songs), rng.choice(cluster_songs)],
                [20, 5, 75],
            )[0]
            plays.append(
                make_play(
                    userId=str(session % 150),
                    sessionId=session,
                    ts=MONDAY_MS + position * 20 * MINUTE,
                    artist=artist,
                    song=title,
                )
            )
    records = [
        record(song_id=title, title=title, artist_id=artist, artist_name=artist)
        for artist, title in [*songs, ("hit", "hit")]
    ]
    return events(spark, plays), catalog(spark, records)


def test_segments_converge_with_low_within_cluster_variance(spark, delivered):
    plays_pdf = (
        landing.plays(spark, delivered("sf0.01"))
        .where("userId != '' AND ts IS NOT NULL")
        .select("userId", "ts")
        .toPandas()
    )
    counts = pd.crosstab(plays_pdf.userId, plays_pdf.ts // HOUR % 24 // 4)
    vectors = counts.div(counts.sum(axis=1), axis=0)[counts.sum(axis=1) >= 10]
    segments_pdf = (
        queries.listener_segments(spark, delivered("sf0.01"))
        .toPandas()
        .set_index("user_id")
    )
    assert sorted(segments_pdf.index) == sorted(vectors.index) and set(
        segments_pdf.segment
    ) == {0, 1, 2, 3}

    segments_pdf = segments_pdf.loc[vectors.index]
    distances = np.linalg.norm(
        vectors.to_numpy()[:, None]
        - vectors.groupby(segments_pdf.segment).mean().to_numpy(),
        axis=2,
    )
    np.testing.assert_allclose(
        segments_pdf.distance,
        distances[np.arange(len(segments_pdf)), segments_pdf.segment],
    )
    assert np.mean(distances.argmin(axis=1) == segments_pdf.segment) >= 0.98
    assert (segments_pdf.distance**2).sum() <= 0.55 * (
        (vectors - vectors.mean()) ** 2
    ).to_numpy().sum()


def test_handles_fewer_listeners_than_segments(spark):
    assert bag(
        segments.segment_listeners(
            events(spark, [make_play()] * 10 + [make_play(userId="2")] * 9)
        )
    ) == Counter([("1", 10, 0, 0.0)])


@pytest.mark.parametrize(
    "query, least_auc", [(queries.predict_churn, 0.67), (queries.predict_upgrade, 0.62)]
)
@pytest.mark.parametrize(
    "cutoff", [queries.PREDICTION_CUTOFF, datetime.date(2020, 12, 14)]
)
def test_propensity_scores_meet_minimum_auc(spark, delivered, query, least_auc, cutoff):
    _, labels, scores = (
        column
        for _, column in query(spark, delivered("sf0.1"), cutoff).toPandas().items()
    )
    n_positive = labels.sum()
    n_negative = (~labels).sum()
    assert scores.between(0, 1).all()
    assert (scores.rank()[labels].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * n_negative
    ) >= least_auc


@pytest.mark.parametrize("scores", [propensity.churn_scores, propensity.upgrade_scores])
def test_events_at_or_after_cutoff_do_not_leak_into_scores(spark, delivered, scores):
    events_df = landing.events(spark, delivered("sf0.01"))
    cutoff = queries.PREDICTION_CUTOFF
    pre_cutoff_df = events_df.where(F.col("ts") < clock.midnight_ms(cutoff))
    full_scores, pre_cutoff_scores = (
        dict(scores(df, cutoff).select("user_id", "score").collect())
        for df in (events_df, pre_cutoff_df)
    )
    assert full_scores == pytest.approx(pre_cutoff_scores, abs=1e-9)


def test_time_windows_are_start_inclusive_and_end_exclusive(spark):
    cutoff_ms = clock.midnight_ms(queries.PREDICTION_CUTOFF)
    offsets = {
        "a": [-28 * DAY, 0],
        "b": [-1, 28 * DAY],
        "c": [-28 * DAY - 1],
        "d": [0],
        "e": [-1, 28 * DAY - 1],
    }
    event_log = [
        make_play(userId=user, ts=cutoff_ms + t, level="paid" if t >= 0 else "free")
        for user in offsets
        for t in offsets[user]
    ]
    event_log = events(
        spark,
        [
            *event_log,
            make_play(userId="e", ts=cutoff_ms - 5, page="Home", level="paid"),
        ],
    )
    churn_df, upgrade_df = (
        score_fn(event_log, queries.PREDICTION_CUTOFF)
        for score_fn in (propensity.churn_scores, propensity.upgrade_scores)
    )
    assert bag(churn_df, "user_id", "churned") == Counter(
        [("a", False), ("b", True), ("e", False)]
    )
    assert bag(upgrade_df, "user_id", "upgraded") == Counter(
        [("a", True), ("b", False)]
    )


def test_release_year_mae_is_at_most_half_of_median_baseline(spark, delivered):
    estimates_pdf = queries.estimate_release_year(spark, delivered("sf0.01")).toPandas()
    holdout_pdf = estimates_pdf.dropna(subset="known_year")
    median = (
        landing.catalog(spark, delivered("sf0.01"))
        .where("year > 0")
        .agg(F.median("year"))
        .first()[0]
    )
    assert len(holdout_pdf) >= 50 and estimates_pdf.estimate.notna().all()
    assert (holdout_pdf.estimate - holdout_pdf.known_year).abs().mean() <= 0.5 * (
        median - holdout_pdf.known_year
    ).abs().mean()


def test_release_year_falls_back_from_artist_id_to_name_to_global_median(spark):
    training_rows = [
        ("A1", "Ana", 1990),
        ("A1", "Ana", 1992),
        ("A2", "Bo", 2010),
        ("", "Cy", 2020),
        ("A3", "Di", 2021),
    ]
    records = [
        record(song_id=f"K{n}", artist_id=artist_id, artist_name=name, year=year)
        for n, (artist_id, name, year) in enumerate(training_rows)
    ]
    records += [
        record(song_id="held", artist_id="A1", year=1900),
        record(song_id="name", artist_id=None, artist_name="Bo", year=0),
        record(song_id="none", artist_id="", artist_name=None, year=None),
    ]
    estimates_df = release_years.estimate_years(
        catalog(spark, records), F.col("song_id") == "held"
    )
    assert bag(estimates_df) == Counter(
        [("held", 1900, 1991.0), ("name", None, 2010.0), ("none", None, 2010.0)]
    )
