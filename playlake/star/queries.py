"""Queries that build the star schema tables in memory from the landing tables in `data_dir`."""

from pyspark.sql import DataFrame, SparkSession

from playlake.functions.events import SESSION_KEYS
from playlake.operators.numbering import sort_evenly, with_unique_ids
from playlake.sources import landing
from playlake.sources.lake import run_sql
from playlake.star import dimensions, facts, previews

LISTENING_ZONE = "America/Los_Angeles"

# Aggregate plays per user before the join to avoid data skew from shared accounts.
PLAYS_BY_LEVEL_SQL = """
SELECT users.gender, users.level AS current_level, played.level AS play_level,
       sum(played.n) AS n_plays, count(*) AS n_listeners
FROM (SELECT user_id, level, count(*) AS n FROM songplays GROUP BY user_id, level) AS played
JOIN users USING (user_id)
GROUP BY users.gender, users.level, played.level
"""


def star_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the song dimension, deterministically deduplicated to one row per song id."""
    return dimensions.songs(landing.catalog(spark, data_dir))


def star_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the artist dimension, deterministically deduplicated to one row per artist id."""
    return dimensions.artists(landing.catalog(spark, data_dir))


def star_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the user dimension, with each user's attributes as of their latest play."""
    return dimensions.users(landing.plays(spark, data_dir))


def star_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the time dimension, with calendar attributes for every second in which a play starts."""
    return dimensions.time(landing.plays(spark, data_dir))


def star_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the songplays fact table with consecutive, deterministic ids."""
    return facts.with_songplay_ids(
        facts.songplays(*landing.load_plays_and_catalog(spark, data_dir))
    )


def songplays_keep_unmatched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table with one row per play, including plays with no catalog match."""
    return with_unique_ids(
        facts.songplays(
            *landing.load_plays_and_catalog(spark, data_dir), keep_unmatched=True
        ),
        facts.SONGPLAY_ID_COLUMN,
    )


def songplays_wide_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a denormalized table of plays with song, artist, user and time attributes, for analysis without joins."""
    return facts.denormalize_songplays(*landing.load_plays_and_catalog(spark, data_dir))


def song_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD type 2 song history across all catalog loads, with each version's validity range."""
    return dimensions.build_song_history(
        landing.catalog(spark, data_dir), landing.catalog_updates(spark, data_dir)
    )


def songs_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct song records sorted by id. An id with conflicting records appears more than once."""
    return sort_evenly(
        dimensions.distinct_songs(landing.catalog(spark, data_dir)), ["song_id"]
    )


def songs_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per song id, including null and empty ids."""
    return dimensions.songs_by_key(landing.catalog(spark, data_dir))


def artists_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct artist records with a non-null id, sorted by id."""
    return sort_evenly(
        dimensions.distinct_artists(landing.catalog(spark, data_dir)), ["artist_id"]
    )


def artists_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per artist id, including null and empty ids."""
    return dimensions.artists_by_key(landing.catalog(spark, data_dir))


def users_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct user records from the plays, sorted by id. A subscription level change adds a second row."""
    return sort_evenly(
        dimensions.distinct_users(landing.plays(spark, data_dir)), ["userId"]
    )


def users_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per user id in the plays, including null and empty ids."""
    return dimensions.users_by_key(landing.plays(spark, data_dir))


def time_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per UTC second with a play, sorted by its string key."""
    return sort_evenly(
        dimensions.distinct_times(landing.plays(spark, data_dir)), ["start_time"]
    )


def time_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per UTC second with a play, keyed by string and without the `weekday` column."""
    return dimensions.time_by_key(landing.plays(spark, data_dir))


def time_table_in_zone(
    spark: SparkSession, data_dir: str, timezone: str = LISTENING_ZONE
) -> DataFrame:
    """Build the string-keyed time table in the local time of `timezone`."""
    return dimensions.distinct_times(landing.plays(spark, data_dir), timezone)


def songplays_artist_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a fact table with consecutive ids and one row per artist and title match, sorted by user and session."""
    fact_df = facts.songplays_on_artist_and_title(
        *landing.load_plays_and_catalog(spark, data_dir)
    )
    return sort_evenly(facts.with_songplay_ids(fact_df), SESSION_KEYS)


def songplays_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a fact table with consecutive ids and one row per title match between a play and a catalog record."""
    return facts.with_songplay_ids(
        facts.songplays_on_title(*landing.load_plays_and_catalog(spark, data_dir))
    )


def preview_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first few keys of each dimension, for inspection before anything is written."""
    return previews.preview_dimension_keys(
        *landing.load_plays_and_catalog(spark, data_dir)
    )


def sql_over_lake_views(
    spark: SparkSession, data_dir: str, statement: str = PLAYS_BY_LEVEL_SQL
) -> DataFrame:
    """Run SQL against the five star schema tables. The default counts plays by gender, current level and play level."""
    plays, catalog = landing.load_plays_and_catalog(spark, data_dir)
    tables = {
        "songplays": with_unique_ids(
            facts.songplays(plays, catalog), facts.SONGPLAY_ID_COLUMN
        ),
        "users": dimensions.users(plays),
        "songs": dimensions.songs(catalog),
        "artists": dimensions.artists(catalog),
        "time": dimensions.time(plays),
    }
    return run_sql(spark, tables, statement)
