"""Builders for the four dimension tables, each in three variants.

- `songs`, `artists`, `users` and `time` have one row per valid key, so every fact key joins to exactly one row.
- `*_by_key` are also deduplicated by key, but keep the source column names and any null or empty keys.
- `distinct_*` drop only exact duplicates, so a key with conflicting records appears more than once.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlake.functions import clock
from playlake.functions.events import present
from playlake.functions.ordering import latest_first, asc_nulls_last
from playlake.operators.ranking import first_per_key

# Source columns of each dimension: the key, followed by the attributes in tie-breaking order.
SONG_COLUMNS = ["song_id", "title", "artist_id", "year", "duration"]
ARTIST_COLUMNS = [
    "artist_id",
    "artist_name",
    "artist_location",
    "artist_latitude",
    "artist_longitude",
]
USER_COLUMNS = ["userId", "firstName", "lastName", "gender", "level"]

ARTIST_OUTPUT_COLUMNS = ["artist_id", "name", "location", "latitude", "longitude"]
USER_OUTPUT_COLUMNS = ["user_id", "first_name", "last_name", "gender", "level"]


def _deduplicate_by_key(catalog: DataFrame, columns: list[str]) -> DataFrame:
    key, *attributes = columns
    return first_per_key(catalog.select(*columns), [key], asc_nulls_last(*attributes))


def distinct_songs(catalog: DataFrame) -> DataFrame:
    return catalog.select(*SONG_COLUMNS).distinct()


def songs_by_key(catalog: DataFrame) -> DataFrame:
    return _deduplicate_by_key(catalog, SONG_COLUMNS)


def songs(catalog: DataFrame) -> DataFrame:
    """Return one row per song id, keeping the record that sorts first. A year of 0 means unknown and is preserved."""
    return songs_by_key(catalog.where(present("song_id")))


def build_song_history(catalog: DataFrame, updates: DataFrame) -> DataFrame:
    """Build a type 2 slowly changing dimension (SCD) of songs for point-in-time reporting.

    `valid_from` is null for versions from the initial load; `valid_to` is exclusive and null for the current version.
    Unchanged redeliveries create no new version. Records are deduplicated by song and day before windowing.
    """
    key, *attributes = SONG_COLUMNS
    records_df = catalog.unionByName(updates, allowMissingColumns=True).where(
        present(key)
    )
    dated_df = records_df.select(*SONG_COLUMNS, F.col("file_day").alias("valid_from"))
    daily_df = first_per_key(dated_df, [key, "valid_from"], asc_nulls_last(*attributes))
    song_window = Window.partitionBy(key).orderBy("valid_from")
    tracked_values = F.struct(*attributes)
    changes_df = daily_df.withColumn(
        "changed", ~tracked_values.eqNullSafe(F.lag(tracked_values).over(song_window))
    ).where("changed")
    version = F.row_number().over(song_window).alias("version")
    valid_to = F.lead("valid_from").over(song_window)
    return changes_df.select(
        key, version, *attributes, "valid_from", valid_to.alias("valid_to")
    )


def distinct_artists(catalog: DataFrame) -> DataFrame:
    return (
        catalog.where(F.col("artist_id").isNotNull()).select(*ARTIST_COLUMNS).distinct()
    )


def artists_by_key(catalog: DataFrame) -> DataFrame:
    return _deduplicate_by_key(catalog, ARTIST_COLUMNS)


def artists(catalog: DataFrame) -> DataFrame:
    """Return one row per artist id, keeping the record that sorts first."""
    return artists_by_key(catalog.where(present("artist_id"))).toDF(
        *ARTIST_OUTPUT_COLUMNS
    )


def distinct_users(plays: DataFrame) -> DataFrame:
    return plays.where(F.col("userId").isNotNull()).select(*USER_COLUMNS).distinct()


def users_by_key(plays: DataFrame) -> DataFrame:
    key, *attributes = USER_COLUMNS
    versions_df = plays.select(*USER_COLUMNS, "ts", "itemInSession")
    return first_per_key(versions_df, [key], latest_first(attributes)).select(
        *USER_COLUMNS
    )


def users(plays: DataFrame) -> DataFrame:
    """Return one row per user, with the name and subscription level from their latest play."""
    return users_by_key(plays.where(present("userId"))).toDF(*USER_OUTPUT_COLUMNS)


def _build_time_rows(plays: DataFrame, timezone: str) -> DataFrame:
    # Derive the calendar columns after the distinct, so that only one value per row is shuffled.
    start_times_df = plays.select(
        clock.to_local_time(clock.truncate_to_second("ts"), timezone).alias(
            "start_time"
        )
    ).distinct()
    return start_times_df.withColumns(clock.calendar_columns("start_time"))


def distinct_times(plays: DataFrame, timezone: str = "UTC") -> DataFrame:
    """Return one row per local play start time in `timezone`, keyed by string. Null timestamps yield a row of nulls.

    When daylight saving time ends, two instants with the same local time share a row.
    """
    return _build_time_rows(plays, timezone).withColumn(
        "start_time", clock.format_timestamp(F.col("start_time"))
    )


def time_by_key(plays: DataFrame) -> DataFrame:
    return distinct_times(plays).drop("weekday")


def time(plays: DataFrame) -> DataFrame:
    """Return one row per UTC second in which a play starts, keyed by the same timestamp as the fact table."""
    return _build_time_rows(plays.where(F.col("ts").isNotNull()), "UTC")
