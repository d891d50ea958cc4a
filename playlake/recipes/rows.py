"""Recipes for selecting, joining, deduplicating, sorting and numbering rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.functions import clock
from playlake.functions.events import LOGGED_SONG_KEYS, SESSION_KEYS
from playlake.functions.ordering import latest_first, asc_nulls_last
from playlake.operators.numbering import sort_evenly, with_consecutive_ids
from playlake.operators.ranking import first_per_key
from playlake.sources import landing
from playlake.star import dimensions, facts, matching, previews

_PLAY_COLUMNS = [*SESSION_KEYS, "ts", *LOGGED_SONG_KEYS]


def song_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the song columns of each catalog record; the other columns are pruned from the scan."""
    return landing.catalog(spark, data_dir).select(*dimensions.SONG_COLUMNS)


def listener_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the user columns of each play and rename them to match the star schema."""
    return (
        landing.plays(spark, data_dir)
        .select(*dimensions.USER_COLUMNS)
        .toDF(*dimensions.USER_OUTPUT_COLUMNS)
    )


def play_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each play's start and expected end time in epoch milliseconds, using SQL expressions."""
    return landing.plays(spark, data_dir).selectExpr(
        *SESSION_KEYS, "ts AS start_time", "ts + length * 1000 AS end_time"
    )


def plays_with_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a derived column with each play's delivery delay in days."""
    plays = landing.plays(spark, data_dir).select(*_PLAY_COLUMNS, "file_day")
    return plays.withColumn("days_late", F.datediff("file_day", clock.date("ts")))


def plays_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter events to those whose page is exactly `NextSong`."""
    return landing.plays(spark, data_dir)


def records_with_artist_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop song records with a null artist id; empty strings are kept."""
    return landing.catalog(spark, data_dir).dropna(subset=["artist_id"])


def pairs_on_artist_and_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join on exact artist and title; null keys never match and duplicate records cause fan-out."""
    plays, catalog = landing.load_plays_and_catalog(spark, data_dir)
    joined = matching.join_on_artist_and_title(plays, catalog, "song_id", "artist_id")
    return joined.select(*_PLAY_COLUMNS, "song_id", "artist_id")


def pairs_on_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join on title only, which also matches other artists' songs with the same title."""
    plays, catalog = landing.load_plays_and_catalog(spark, data_dir)
    return matching.join_on_title(plays, catalog, "song_id", "artist_id").select(
        *_PLAY_COLUMNS, "song_id", "artist_id"
    )


def distinct_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact duplicates from the catalog; nulls compare as equal."""
    return landing.catalog(spark, data_dir).distinct()


def distinct_listening_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate on a derived column to get the distinct play dates of each user id."""
    return (
        landing.plays(spark, data_dir)
        .select("userId", clock.date("ts").alias("play_date"))
        .distinct()
    )


def last_play_per_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest play per session, breaking ties deterministically; null is treated as a key value."""
    plays = landing.plays(spark, data_dir)
    return first_per_key(plays, SESSION_KEYS, latest_first(LOGGED_SONG_KEYS)).select(
        *_PLAY_COLUMNS
    )


def songs_in_id_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort songs globally by a string key, nulls first."""
    return sort_evenly(
        dimensions.distinct_songs(landing.catalog(spark, data_dir)), ["song_id"]
    )


def songplays_in_session_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort songplays globally by user id as a string, then by session id as a number."""
    return sort_evenly(
        facts.songplays_on_artist_and_title(
            *landing.load_plays_and_catalog(spark, data_dir)
        ),
        SESSION_KEYS,
    )


def first_songs(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Preview `n` rows of the song dimension."""
    return previews.preview_rows(dimensions.songs(landing.catalog(spark, data_dir)), n)


def numbered_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive surrogate keys to plays in timestamp order."""
    columns = ["ts", *SESSION_KEYS, *LOGGED_SONG_KEYS]
    return with_consecutive_ids(
        landing.plays(spark, data_dir).select(*columns),
        "play_id",
        asc_nulls_last(*columns),
    )
