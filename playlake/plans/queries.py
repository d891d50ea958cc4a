"""Entry points that run each batch job from the landing tables in `data_dir` into a scratch lake and return its output.

For jobs that read JSON, the archived files are restored first.
"""

import datetime
import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.operators.stacking import union_with_label
from playlake.plans import exports, ingest
from playlake.plans.common import LOG_FOLDER, SONG_FOLDER, build_songs_table
from playlake.schemas import SONG_SCHEMA
from playlake.sources import archive, landing
from playlake.sources.lake import create_scratch_lake
from playlake.sources.scratch import materialize, new_scratch_path
from playlake.sources.storage import Storage, join
from playlake.star import dimensions

N_BATCHES = 3
FIRST_SHARD = "song-data/A/A/A/*.json"
RETENTION_START_DATE = datetime.date(2020, 12, 1)
# The last delivery date (inclusive) ingested by each run of the live lake.
RUN_END_DATES = [
    datetime.date(2020, 11, 30),
    datetime.date(2020, 12, 31),
    datetime.date.max,
]
ERASED_ID_SUFFIX = "7"


def restore_song_archive(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> str:
    """Restore the song archive into `folder` (a new scratch folder by default) and return its path."""
    folder = folder or new_scratch_path(spark, SONG_FOLDER)
    archive.restore_bundled(landing.song_files(spark, data_dir), "body", folder)
    return folder


def restore_log_archive(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> str:
    """Restore the log archive into `folder` (a new scratch folder by default) and return its path."""
    folder = folder or new_scratch_path(spark, LOG_FOLDER)
    archive.restore_bundled(landing.log_lines(spark, data_dir), "line", folder)
    return folder


def _prepare_song_input(spark: SparkSession, data_dir: str) -> str:
    root = new_scratch_path(spark, "input")
    restore_song_archive(spark, data_dir, join(root, SONG_FOLDER))
    return root


def _prepare_star_input(spark: SparkSession, data_dir: str) -> str:
    root = _prepare_song_input(spark, data_dir)
    restore_log_archive(spark, data_dir, join(root, LOG_FOLDER))
    return root


def _prepare_cloud_input(spark: SparkSession, data_dir: str) -> str:
    root = _prepare_song_input(spark, data_dir)
    Storage(spark, root).make_folder(join(root, LOG_FOLDER))
    # Keep the archived log paths relative to the root, because the job selects files by path.
    return restore_log_archive(spark, data_dir, root)


def ingest_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the log files and return the stored events followed by the quarantined lines."""
    folder = new_scratch_path(spark, LOG_FOLDER)
    archive.restore_log_files(landing.log_lines(spark, data_dir), folder)
    lake = ingest.ingest_logs(spark, folder, new_scratch_path(spark, "lake"))
    return lake.read("events").unionByName(
        lake.read("bad_lines"), allowMissingColumns=True
    )


def validate_song_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the song files and return each file's verdict and record, whether valid or quarantined."""
    folder = new_scratch_path(spark, SONG_FOLDER)
    archive.restore_song_files(landing.song_files(spark, data_dir), folder)
    lake = ingest.validate_songs(spark, folder, new_scratch_path(spark, "lake"))
    valid_records = lake.read("song_records").select(
        "path", F.lit("ok").alias("verdict"), *SONG_SCHEMA.names
    )
    return valid_records.unionByName(lake.read("bad_song_files").drop("body"))


def scan_catalog_shard(
    spark: SparkSession, data_dir: str, pattern: str = FIRST_SHARD
) -> DataFrame:
    """Return the records of one catalog shard, restoring only the archived files under the glob pattern's prefix."""
    root = new_scratch_path(spark, "input")
    candidate_files = landing.song_files(spark, data_dir).where(
        F.col("path").startswith(pattern.partition("*")[0])
    )
    archive.restore_song_files(candidate_files, root)
    return ingest.scan_songs(spark, root, pattern)


def users_sorted_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all user versions sorted by id, and return them with each id's first row position."""
    return exports.export_users(
        landing.plays(spark, data_dir), create_scratch_lake(spark)
    )


def songplays_sorted_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the matched plays sorted by user and session, and return the session index."""
    return exports.export_songplays(
        *landing.load_plays_and_catalog(spark, data_dir), create_scratch_lake(spark)
    )
