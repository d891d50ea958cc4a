"""Tests for the fact and dimension rules of the three schema layouts, using small hand-checkable inputs."""

from collections import Counter

import pytest

from playlake.sources import landing
from playlake.star import dimensions, facts
from tests.builders import (
    MONDAY_MS,
    bag,
    catalog,
    events,
    make_play,
    record,
    utc_from_millis,
)


def test_distinct_users_keeps_all_levels_and_users_keeps_latest(spark):
    plays_df = events(
        spark,
        [
            make_play(level="paid", ts=MONDAY_MS + 1),
            make_play(level="free"),
            make_play(level="free", ts=None),
        ],
    )
    assert bag(dimensions.distinct_users(plays_df), "level") == Counter(
        [("free",), ("paid",)]
    )
    assert bag(dimensions.users(plays_df), "level") == Counter([("paid",)])


@pytest.mark.parametrize(
    "builder, kept",
    [
        (dimensions.distinct_users, {""}),
        (dimensions.users_by_key, {"", None}),
        (dimensions.users, set()),
    ],
)
def test_null_and_empty_key_handling_per_layout(spark, builder, kept):
    assert {
        row[0]
        for row in builder(
            events(spark, [make_play(userId=""), make_play(userId=None)])
        ).collect()
    } == kept


def test_deduplication_takes_all_columns_from_one_record(spark):
    catalog_df = catalog(
        spark,
        [
            record(title="B", year=1990),
            record(title="A", year=None),
            record(title=None, year=1980),
        ],
    )
    assert bag(dimensions.songs(catalog_df), "title", "year") == Counter([("A", None)])


def test_only_star_schema_avoids_join_fan_out(spark):
    plays_df = events(spark, [make_play()])
    catalog_df = catalog(
        spark,
        [
            record(),
            record(),
            record(song_id="S2", artist_name="Bo"),
            record(song_id=""),
        ],
    )
    assert facts.songplays_on_title(plays_df, catalog_df).count() == 4
    assert facts.songplays_on_artist_and_title(plays_df, catalog_df).count() == 3
    assert bag(facts.songplays(plays_df, catalog_df), "song_id") == Counter([("S1",)])


def test_join_requires_exact_match_and_can_keep_unmatched_plays(spark):
    plays_df = events(
        spark, [make_play(song="rain"), make_play(song=None), make_play(artist=None)]
    )
    catalog_df = catalog(
        spark, [record(), record(title=None), record(artist_name=None)]
    )
    assert facts.songplays(plays_df, catalog_df).count() == 0
    assert bag(
        facts.songplays(plays_df, catalog_df, keep_unmatched=True), "song_id"
    ) == Counter({(None,): 3})


def test_plays_in_same_second_share_one_time_dimension_row(spark):
    plays_df = events(
        spark, [make_play(ts=MONDAY_MS + 700), make_play(ts=MONDAY_MS + 900)]
    )
    assert bag(dimensions.time(plays_df), "start_time") == Counter(
        [(utc_from_millis(MONDAY_MS),)]
    )
    assert bag(
        facts.songplays(plays_df, catalog(spark, [record()])), "start_time"
    ) == Counter({(utc_from_millis(MONDAY_MS),): 2})


def test_every_foreign_key_matches_exactly_one_dimension_row(spark, awkward_dir):
    plays_df, catalog_df = landing.load_plays_and_catalog(spark, awkward_dir)
    fact_rows = facts.songplays(plays_df, catalog_df).collect()
    for dimension_df in (
        dimensions.songs(catalog_df),
        dimensions.artists(catalog_df),
        dimensions.users(plays_df),
        dimensions.time(plays_df),
    ):
        key = dimension_df.columns[0]
        rows_per_key = Counter(row[key] for row in dimension_df.collect())
        assert set(rows_per_key.values()) == {1} and None not in rows_per_key
        assert {row[key] for row in fact_rows} - {None} <= set(rows_per_key)
