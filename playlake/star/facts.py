"""Builders for the three variants of the songplays fact table. They return rows without `songplay_id`.

Cheap unique ids are assigned at write time; use `with_songplay_ids` for consecutive, deterministic ones.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.functions import clock
from playlake.functions.events import LOGGED_SONG_KEYS, listener_id
from playlake.functions.ordering import asc_nulls_last
from playlake.operators.joins import HotKeys, join_lookup
from playlake.operators.numbering import with_consecutive_ids
from playlake.sources.scratch import materialize
from playlake.star import dimensions
from playlake.star.matching import (
    match_plays,
    join_on_artist_and_title,
    join_on_title,
    build_song_lookup,
)

SONGPLAY_ID_COLUMN = "songplay_id"
MONTH_PARTITION_COLUMNS = ["year", "month"]
# Log columns required to build the fact table.
PLAY_FIELDS = [
    *LOGGED_SONG_KEYS,
    "ts",
    "userId",
    "level",
    "sessionId",
    "location",
    "userAgent",
]


def select_fact_columns(matched_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the fact columns, then `extra_columns`, from plays that already have `song_id` and `artist_id`."""
    return matched_df.select(
        clock.truncate_to_second("ts").alias("start_time"),
        listener_id().alias("user_id"),
        "level",
        "song_id",
        "artist_id",
        F.col("sessionId").alias("session_id"),
        "location",
        F.col("userAgent").alias("user_agent"),
        *clock.year_and_month("ts"),
        *extra_columns,
    )


def songplays(
    plays: DataFrame, catalog: DataFrame, keep_unmatched: bool = False
) -> DataFrame:
    """Return one row per matched play, with foreign keys to all four dimensions.

    With `keep_unmatched`, every play is kept and the logged `artist` and `song` are included to identify it.
    """
    matched_df = match_plays(plays, catalog, keep_unmatched)
    return (
        select_fact_columns(matched_df, *LOGGED_SONG_KEYS)
        if keep_unmatched
        else select_fact_columns(matched_df)
    )


def songplays_on_artist_and_title(plays: DataFrame, catalog: DataFrame) -> DataFrame:
    """Join plays to every catalog record with the same artist and title, with millisecond times and artist location."""
    return join_on_artist_and_title(
        plays, catalog, "song_id", "artist_id", "artist_location"
    ).select(
        clock.to_timestamp("ts").alias("start_time"),
        "userId",
        "level",
        "song_id",
        "artist_id",
        "sessionId",
        "artist_location",
        "userAgent",
    )


def songplays_on_title(plays: DataFrame, catalog: DataFrame) -> DataFrame:
    """Join plays to every catalog record with the same title. `year` is the release year, `month` the play month."""
    return join_on_title(plays, catalog, "song_id", "artist_id", "year").select(
        F.col("ts").alias("start_time"),
        F.col("userId").alias("user_id"),
        "level",
        "song_id",
        "artist_id",
        F.col("sessionId").alias("session_id"),
        "location",
        F.col("userAgent").alias("user_agent"),
        "year",
        F.month(clock.date("ts")).alias("month"),
    )


def with_songplay_ids(fact_df: DataFrame) -> DataFrame:
    """Add a consecutive `songplay_id` from 0, ordering by all columns so that only identical rows can swap ids."""
    return with_consecutive_ids(
        fact_df, SONGPLAY_ID_COLUMN, asc_nulls_last(*fact_df.columns)
    )


def denormalize_songplays(plays: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the fact table with attributes from all four dimensions. A null foreign key yields null attributes."""
    songs_df = dimensions.songs(catalog).select(
        "song_id", "title", F.col("year").alias("release_year"), "duration"
    )
    artists_df = dimensions.artists(catalog).select(
        "artist_id", F.col("name").alias("artist_name")
    )
    users_df = dimensions.users(plays).select(
        "user_id", "gender", F.col("level").alias("current_level")
    )

    # Join songs and artists to the song lookup rather than to the plays, so the plays are shuffled at most twice.
    enriched_lookup_df = join_lookup(
        join_lookup(build_song_lookup(catalog), songs_df, ["song_id"]),
        artists_df,
        ["artist_id"],
        "left",
    )
    projected_plays_df = plays.select(
        *LOGGED_SONG_KEYS, "ts", listener_id().alias("user_id"), "level"
    )
    hot_keys = HotKeys(projected_plays_df, LOGGED_SONG_KEYS, ["user_id"])
    matched_df = join_lookup(
        projected_plays_df,
        materialize(enriched_lookup_df, "songs"),
        LOGGED_SONG_KEYS,
        keys_from=hot_keys,
    )
    wide_df = join_lookup(matched_df, users_df, ["user_id"], "left", keys_from=hot_keys)

    # Time attributes can be derived from the timestamp, so computing them inline avoids the largest join.
    calendar_exprs = clock.calendar_columns(clock.truncate_to_second("ts"))
    return wide_df.select(
        clock.truncate_to_second("ts").alias("start_time"),
        calendar_exprs["hour"].alias("hour"),
        calendar_exprs["weekday"].alias("weekday"),
        "user_id",
        "gender",
        "current_level",
        "level",
        "song_id",
        "title",
        "release_year",
        "duration",
        "artist_id",
        "artist_name",
    )
