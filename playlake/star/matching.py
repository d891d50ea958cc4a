"""Joins between plays and the song catalog. The log has only artist name and title, and both must match exactly."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake.functions.events import LOGGED_SONG_KEYS, empty_to_null, present
from playlake.functions.ordering import asc_nulls_last
from playlake.operators.joins import join_lookup, join_many_to_many
from playlake.operators.ranking import first_per_key


def rename_to_log_columns(catalog: DataFrame) -> DataFrame:
    """Rename the catalog's artist name and title columns to match the log's join keys."""
    return catalog.withColumnsRenamed({"artist_name": "artist", "title": "song"})


def get_matchable_songs(catalog: DataFrame) -> DataFrame:
    """Return the catalog records that have a song id, with the join keys renamed to match the log."""
    return rename_to_log_columns(catalog.where(present("song_id")))


def build_song_lookup(catalog: DataFrame, *priority_columns: str) -> DataFrame:
    """Build a lookup table with one (`song_id`, `artist_id`) per (`artist`, `song`).

    Among duplicates, keep the first record ordered by `priority_columns`, which are also returned, and then by ids.
    """
    sort_columns = [*priority_columns, "song_id", "artist_id"]
    candidates_df = (
        get_matchable_songs(catalog)
        .dropna(subset=LOGGED_SONG_KEYS)
        .select(*LOGGED_SONG_KEYS, *sort_columns)
    )
    deduplicated_df = first_per_key(
        candidates_df, LOGGED_SONG_KEYS, asc_nulls_last(*sort_columns)
    )
    return deduplicated_df.withColumn("artist_id", empty_to_null("artist_id"))


def match_plays(
    plays: DataFrame,
    catalog: DataFrame,
    keep_unmatched: bool = False,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Add `song_id` and `artist_id` by joining on `artist` and `song`. The join never fans out."""
    return join_lookup(
        plays,
        build_song_lookup(catalog),
        LOGGED_SONG_KEYS,
        "left" if keep_unmatched else "inner",
        keys_from,
    )


def count_matched_plays(
    plays: DataFrame, catalog: DataFrame, *group_by: Column | str
) -> DataFrame:
    """Count plays (`n_plays`) per logged song and `group_by`, adding `song_id` and `artist_id`. Drops unmatched songs.

    Aggregating first shrinks the join and avoids key skew, as long as `group_by` has low cardinality (e.g. week).
    """
    counts_df = plays.groupBy(*LOGGED_SONG_KEYS, *group_by).agg(
        F.count("*").alias("n_plays")
    )
    return counts_df.join(build_song_lookup(catalog), LOGGED_SONG_KEYS)


def join_on_artist_and_title(
    plays: DataFrame, catalog: DataFrame, *catalog_columns: str
) -> DataFrame:
    """Join plays to raw catalog records on artist and title. Duplicate records fan out a play into multiple rows."""
    return join_many_to_many(
        plays,
        rename_to_log_columns(catalog).select(*LOGGED_SONG_KEYS, *catalog_columns),
        LOGGED_SONG_KEYS,
        spread_by=["ts"],
    )


def join_on_title(
    plays: DataFrame, catalog: DataFrame, *catalog_columns: str
) -> DataFrame:
    """Join plays to raw catalog records on title only, returning one row per match regardless of artist."""
    return join_many_to_many(
        plays,
        rename_to_log_columns(catalog).select("song", *catalog_columns),
        ["song"],
        spread_by=["ts"],
    )
