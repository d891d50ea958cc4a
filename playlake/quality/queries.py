"""Data quality checks that run on the landing tables in `data_dir`."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.functions.events import empty_to_null
from playlake.operators.stacking import union_with_label
from playlake.quality import audits, identities, reconciliation, sources, stored
from playlake.schemas import EVENT_SCHEMA, SONG_SCHEMA
from playlake.sources import landing
from playlake.sources.lake import Lake
from playlake.sources.scratch import new_scratch_path

# The last delivery date included in the old build, and the first one included in the new build.
OLD_BUILD_ENDS = datetime.date(2020, 12, 31)
NEW_BUILD_STARTS = datetime.date(2020, 11, 1)


def infer_json_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the fields in the raw JSON of both sources to detect drift from the declared schemas."""
    lines = landing.log_lines(spark, data_dir).select(F.col("line").alias("text"))
    bodies = landing.song_files(spark, data_dir).select(F.col("body").alias("text"))
    return union_with_label(
        {
            "log": sources.infer_fields(lines, EVENT_SCHEMA),
            "song": sources.infer_fields(bodies, SONG_SCHEMA),
        },
        "source",
    )


def source_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every field of both sources: nulls, empty strings, zeros, distinct values and maximum length."""
    log_profile = sources.profile_fields(
        landing.events(spark, data_dir), EVENT_SCHEMA.names
    )
    return union_with_label(
        {
            "log": log_profile,
            "song": sources.profile_fields(
                landing.catalog(spark, data_dir), SONG_SCHEMA.names
            ),
        },
        "source",
    )


def catalog_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids and fields that have conflicting values across catalog records."""
    return sources.find_key_conflicts(landing.catalog(spark, data_dir))


def log_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new, duplicate, late-arriving and null-timestamp events in each daily delivery."""
    return sources.build_delivery_report(landing.events(spark, data_dir))


def session_sequence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sessions with gaps in their item numbers, which indicate missing events."""
    return sources.find_sequence_gaps(landing.events(spark, data_dir))


def lake_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how duplicate keys in dimensions built with `distinct` affect joins with the fact table."""
    return audits.audit_dimension_keys(*landing.load_plays_and_catalog(spark, data_dir))


def catalog_match_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure daily row loss and fan-out when joining on artist and title, or on title only."""
    return audits.compute_match_rates(*landing.load_plays_and_catalog(spark, data_dir))


def artist_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group artist ids connected by shared names, across all catalog deliveries."""
    updates = landing.catalog_updates(spark, data_dir).drop("file_day")
    return identities.group_artist_ids(
        landing.catalog(spark, data_dir).unionByName(updates)
    )
