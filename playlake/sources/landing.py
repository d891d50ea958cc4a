"""Readers for the landing-zone Parquet tables, each stored at `<data_dir>/<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from playlake import schemas
from playlake.functions.events import is_play
from playlake.sources.storage import join


def _read(
    spark: SparkSession, data_dir: str, table_name: str, schema: StructType
) -> DataFrame:
    return spark.read.schema(schema).parquet(join(data_dir, f"{table_name}.parquet"))


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all activity log events, including redelivered duplicates."""
    return _read(spark, data_dir, "activity_log", schemas.DELIVERED_EVENT_SCHEMA)


def plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the song play events from the activity log."""
    return events(spark, data_dir).where(is_play())


def catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the initial load of the song catalog. The table has no unique key."""
    return _read(spark, data_dir, "song_catalog", schemas.SONG_SCHEMA)


def load_plays_and_catalog(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return plays(spark, data_dir), catalog(spark, data_dir)


def catalog_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the incremental catalog updates: new songs, corrections and redelivered records."""
    return _read(spark, data_dir, "catalog_updates", schemas.DELIVERED_SONG_SCHEMA)


def log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive of raw log files, one row per line."""
    return _read(spark, data_dir, "log_lines", schemas.LOG_LINE_SCHEMA)


def song_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive of raw song files, one row per file."""
    return _read(spark, data_dir, "song_files", schemas.SONG_FILE_SCHEMA)
