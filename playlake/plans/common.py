"""Helpers shared by the three lake layouts: input loading, songs table partitioning and row count reporting."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.operators.stacking import union_with_label
from playlake.sources import json_files
from playlake.sources.lake import Lake, Table
from playlake.sources.scratch import materialize
from playlake.star.dimensions import USER_COLUMNS
from playlake.star.facts import PLAY_FIELDS

SONG_FOLDER = "song-data"
LOG_FOLDER = "log-data"
SONG_PARTITION_COLUMNS = ("year", "artist_id")


def load_catalog(
    spark: SparkSession, root: str, pattern: str | None = None
) -> DataFrame:
    """Load and materialize the song records, so they are parsed only once for all downstream tables."""
    return materialize(
        json_files.read_songs(spark, root, pattern).drop("num_songs"), "catalog"
    )


def load_plays(spark: SparkSession, root: str, pattern: str | None = None) -> DataFrame:
    """Load and materialize the play events, so they are parsed only once for all downstream tables."""
    fields = list(dict.fromkeys([*PLAY_FIELDS, *USER_COLUMNS, "itemInSession"]))
    return materialize(
        json_files.parse_plays(json_files.read_lines(spark, root, pattern), fields),
        "plays",
    )


def build_songs_table(
    songs: DataFrame, partition_by: Sequence[str] = SONG_PARTITION_COLUMNS
) -> Table:
    """Define the songs table, partitioned by year and artist by default. Large catalogs may need fewer partitions."""
    return Table(
        "songs",
        songs,
        partition_by=partition_by,
        many_folders="artist_id" in partition_by,
    )


def count_table_rows(lake: Lake, period_cols: Mapping[str, Sequence[str]]) -> DataFrame:
    """Return `n_rows` per stored table, grouped by whichever of `year` and `month` `period_cols` lists for it."""

    def read_periods(table: str) -> DataFrame:
        year, month = (
            F.col(column) if column in period_cols[table] else F.lit(None)
            for column in ("year", "month")
        )
        return lake.read(table, period_cols[table]).select(
            year.cast("long").alias("year"), month.cast("int").alias("month")
        )

    combined = union_with_label(
        {table: read_periods(table) for table in period_cols}, "table_name"
    )
    return combined.groupBy(*combined.columns).agg(F.count("*").alias("n_rows"))
