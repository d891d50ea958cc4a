"""Ingestion of raw JSON into typed tables, quarantining invalid records instead of failing the job."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.functions.events import present
from playlake.functions.text import is_blank
from playlake.schemas import EVENT_SCHEMA, SONG_SCHEMA
from playlake.sources import json_files
from playlake.sources.lake import Lake, Table
from playlake.sources.scratch import materialize

# Fields required to match and partition a song, validated in this order.
REQUIRED_SONG_FIELDS = ["song_id", "artist_id", "title", "artist_name"]


def ingest_logs(spark: SparkSession, log_dir: str, output_root: str) -> Lake:
    """Write each non-blank line, with its source path, to either `events` or the `bad_lines` quarantine table."""
    lines = json_files.read_lines(spark, log_dir).where(~is_blank(F.col("text")))
    bad_line = F.when(~F.col("parsed"), F.col("text")).alias("bad_line")
    validated = materialize(
        json_files.parse(lines, EVENT_SCHEMA).select(
            "path", *EVENT_SCHEMA.names, bad_line
        ),
        "lines",
    )
    return Lake(spark, output_root).write(
        Table("events", validated.where(F.col("bad_line").isNull()).drop("bad_line")),
        Table(
            "bad_lines",
            validated.where(F.col("bad_line").isNotNull()).select("path", "bad_line"),
        ),
    )


def _song_validation_verdict() -> Column:
    verdict = F.when(is_blank(F.col("text")), "blank").when(
        ~F.col("parsed"), "unparsable"
    )
    for field in REQUIRED_SONG_FIELDS:
        verdict = verdict.when(~present(field), f"no_{field}")
    return verdict.otherwise("ok")


def validate_songs(spark: SparkSession, song_dir: str, output_root: str) -> Lake:
    """Validate each file independently, writing it to `song_records` or, with its raw body, to `bad_song_files`."""
    is_valid = F.col("verdict") == "ok"
    files = json_files.parse(
        json_files.read_bodies(spark, song_dir), SONG_SCHEMA
    ).withColumn("verdict", _song_validation_verdict())
    validated = materialize(
        files.select(
            "path",
            "verdict",
            *SONG_SCHEMA.names,
            F.when(~is_valid, F.col("text")).alias("body"),
        ),
        "files",
    )
    return Lake(spark, output_root).write(
        Table("song_records", validated.where(is_valid).drop("verdict", "body")),
        Table("bad_song_files", validated.where(~is_valid)),
    )


def scan_songs(spark: SparkSession, root: str, pattern: str) -> DataFrame:
    """Return the well-formed song records, with their paths, from files under `root` that match `pattern`."""
    records = json_files.parse(json_files.read_lines(spark, root, pattern), SONG_SCHEMA)
    return records.where("parsed").select("path", *SONG_SCHEMA.names)
