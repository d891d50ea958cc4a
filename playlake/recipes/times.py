"""Recipes that return each play's `ts` with one timestamp format or calendar unit of the time dimension, in UTC."""

from pyspark.sql import Column, DataFrame, SparkSession

from playlake.functions import clock
from playlake.sources import landing


def _select_ts_with_columns(
    spark: SparkSession, data_dir: str, **columns: Column
) -> DataFrame:
    return landing.plays(spark, data_dir).select("ts").withColumns(columns)


def _extract_calendar_unit(spark: SparkSession, data_dir: str, unit: str) -> DataFrame:
    return _select_ts_with_columns(
        spark,
        data_dir,
        **{unit: clock.calendar_columns(clock.to_timestamp("ts"))[unit]}
    )


def play_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert epoch milliseconds to a timestamp, preserving millisecond precision."""
    return _select_ts_with_columns(spark, data_dir, start_time=clock.to_timestamp("ts"))


def play_times_as_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format epoch milliseconds as a timestamp string, truncated to the second."""
    return _select_ts_with_columns(
        spark,
        data_dir,
        start_time=clock.format_timestamp(clock.truncate_to_second("ts")),
    )


def play_times_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse a string key back to a timestamp, as needed to join a string-keyed time dimension to the fact table."""
    return play_times_as_text(spark, data_dir).withColumn(
        "start_time", clock.parse_timestamp("start_time")
    )


def play_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the hour, from 0 to 23."""
    return _extract_calendar_unit(spark, data_dir, "hour")


def play_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the day of the month."""
    return _extract_calendar_unit(spark, data_dir, "day")


def play_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the ISO week, from 1 to 53."""
    return _extract_calendar_unit(spark, data_dir, "week")


def play_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the month, from 1 to 12."""
    return _extract_calendar_unit(spark, data_dir, "month")


def play_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the calendar year, which can differ from the ISO week-based year around New Year."""
    return _extract_calendar_unit(spark, data_dir, "year")


def play_weekdays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the day of the week, from 1 (Sunday) to 7 (Saturday)."""
    return _extract_calendar_unit(spark, data_dir, "weekday")
