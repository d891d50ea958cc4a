"""Week-ahead forecasts of hourly plays per listener location.

A forecast is a location's recent level times a weekly seasonal profile. Plays are bursty, so most locations have too
few to estimate their own seasonality. Each starts from the global profile and is adjusted by hour of day and then by
hour of week, with `PRIOR_PLAYS` as a pseudo-count that shrinks the adjustments towards 1. Everything is computed from
counts aggregated to one row per location and hour.
"""

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlake.functions import clock
from playlake.functions.events import present
from playlake.sources.scratch import materialize

HOURS_PER_WEEK = 168
HISTORY_WEEKS, RECENT_WEEKS = 8, 4
# Half-life of the exponential decay used to weight past weeks in the level estimate.
HALF_LIFE_WEEKS = 3
PRIOR_PLAYS = 150


def forecast_plays_by_hour(plays: DataFrame, cutoff: datetime.date) -> DataFrame:
    """Return actual `n_plays` and the `forecast` per `location` and `hour_start` for the week from `cutoff` (UTC).

    Every location with a play in the four weeks before the cutoff gets a row for all 168 hours. The forecast uses only
    plays before the cutoff. Plays with a missing timestamp or location are ignored, and duplicates are counted.
    """
    cutoff_ms = clock.midnight_ms(cutoff)
    in_range = (F.col("ts") >= cutoff_ms - HISTORY_WEEKS * clock.WEEK_MS) & (
        F.col("ts") < cutoff_ms + clock.WEEK_MS
    )
    offset_ms = F.col("ts") - cutoff_ms
    counts = plays.where(present("location") & in_range).groupBy(
        "location",
        clock.period_number(offset_ms, clock.WEEK_MS).alias("week"),
        F.pmod(
            clock.period_number(offset_ms, clock.HOUR_MS), F.lit(HOURS_PER_WEEK)
        ).alias("hour"),
    )
    counts = materialize(counts.agg(F.count("*").alias("n")), "hours")
    history = counts.where(F.col("week") < 0)
    is_past = F.col("week") < 0
    location_counts = counts.groupBy("location", "hour").agg(
        F.sum(F.when(is_past, F.col("n"))).alias("n_before"),
        F.sum(F.when(~is_past, F.col("n"))).alias("n_plays"),
    )
    global_counts = history.groupBy("hour").agg(F.sum("n").alias("n_everywhere"))
    hourly_grid = (
        _estimate_weekly_levels(history)
        .withColumn(
            "hour",
            F.explode(F.sequence(F.lit(0), F.lit(HOURS_PER_WEEK - 1).cast("long"))),
        )
        .join(location_counts, ["location", "hour"], "left")
        .join(F.broadcast(global_counts), "hour", "left")
        .fillna(0, ["n_before", "n_plays", "n_everywhere"])
    )
    location_window = Window.partitionBy("location")
    hour_of_day_window = Window.partitionBy("location", F.col("hour") % 24)
    expected = F.col("expected")
    n_before = F.col("n_before")

    def allocate_by_weight(total: Column, weight: Column) -> Column:
        return total * (weight / F.sum(weight).over(location_window))

    def smoothed_ratio(observed_plays: Column, expected_plays: Column) -> Column:
        return (observed_plays + PRIOR_PLAYS) / (expected_plays + PRIOR_PLAYS)

    hour_of_day_factor = smoothed_ratio(
        F.sum(n_before).over(hour_of_day_window),
        F.sum(expected).over(hour_of_day_window),
    )
    seasonal_profile = (
        hourly_grid.withColumn(
            "expected",
            allocate_by_weight(
                F.sum(n_before).over(location_window), F.col("n_everywhere") + 1
            ),
        )
        .withColumn("expected", expected * hour_of_day_factor)
        .withColumn("expected", expected * smoothed_ratio(n_before, expected))
    )
    return seasonal_profile.select(
        "location",
        clock.to_timestamp(cutoff_ms + F.col("hour") * clock.HOUR_MS).alias(
            "hour_start"
        ),
        "n_plays",
        allocate_by_weight(F.col("level"), expected).alias("forecast"),
    )


def _estimate_weekly_levels(history: DataFrame) -> DataFrame:
    """Return each recently active location's exponentially weighted mean weekly plays since the first week of data."""
    first_week = history.agg(F.min("week")).first()[0] or -1
    total_weight = sum(2 ** (week / HALF_LIFE_WEEKS) for week in range(first_week, 0))
    level = (
        F.sum(F.col("n") * F.pow(2.0, F.col("week") / HALF_LIFE_WEEKS)) / total_weight
    )
    location_levels = history.groupBy("location").agg(
        level.alias("level"), F.max("week").alias("latest")
    )
    return location_levels.where(F.col("latest") >= -RECENT_WEEKS).drop("latest")
