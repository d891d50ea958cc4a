"""Analytics queries that run on the landing tables in `data_dir`."""

from pyspark.sql import DataFrame, SparkSession

from playlake.analytics import (
    catalog,
    charts,
    estimates,
    listeners,
    royalties,
    subscribers,
    usage,
)
from playlake.sources import landing
from playlake.sources.lake import Table, create_scratch_lake


def top_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 most played songs with their listener counts."""
    return charts.top_songs(*landing.load_plays_and_catalog(spark, data_dir))


def weekly_song_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 songs per week with their previous rank and weeks on the chart."""
    return charts.weekly_chart(*landing.load_plays_and_catalog(spark, data_dir))


def top_artists_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 artists per month with their listener counts and share of plays."""
    return charts.top_artists_by_month(*landing.load_plays_and_catalog(spark, data_dir))


def top_songs_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 songs per listener location with their lift over the overall play share."""
    return charts.top_songs_by_location(
        *landing.load_plays_and_catalog(spark, data_dir)
    )


def plays_by_release_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate plays by release decade and subscription level."""
    return catalog.plays_by_decade(*landing.load_plays_and_catalog(spark, data_dir))


def artist_map_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count artists and their plays per 5-degree latitude/longitude grid cell."""
    return catalog.plays_by_grid_cell(*landing.load_plays_and_catalog(spark, data_dir))


def catalog_long_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of plays across the catalog's popularity percentiles."""
    return catalog.plays_by_popularity_percentile(
        *landing.load_plays_and_catalog(spark, data_dir)
    )


def credited_artist_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays per performer, splitting joint credits."""
    return catalog.plays_by_performer(landing.plays(spark, data_dir))


def listening_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate plays by weekday, hour and subscription level."""
    return usage.by_weekday_and_hour(landing.plays(spark, data_dir))


def plays_by_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate plays by device platform and subscription level."""
    return usage.by_platform(landing.plays(spark, data_dir))


def plays_calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up exact dashboard totals by day, month, year and all time."""
    return usage.calendar_rollup(*landing.load_plays_and_catalog(spark, data_dir))


def peak_concurrent_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent plays per day, for capacity planning."""
    return usage.peak_concurrency(landing.plays(spark, data_dir))


def active_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily, 7-day and 28-day active listeners, and new listeners per day."""
    return listeners.count_active_listeners(landing.plays(spark, data_dir))


def listener_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of activity metrics per listener."""
    return listeners.build_listener_profiles(landing.plays(spark, data_dir))


def user_level_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listener's subscription level history as validity periods."""
    return listeners.level_history(landing.plays(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly retention for each registration cohort."""
    return listeners.cohort_retention(landing.events(spark, data_dir))


def upgrade_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listeners at each funnel step (free play, upgrade page, paid play), with mean time to convert."""
    return listeners.upgrade_funnel(landing.events(spark, data_dir))


def sample_listeners(
    spark: SparkSession, data_dir: str, rate: float = 0.1, seed: int = 0
) -> DataFrame:
    """Write all events for a deterministic sample of listeners, then count events and plays per listener."""
    sample_table = Table(
        "sampled_log",
        listeners.sample_listeners(landing.events(spark, data_dir), rate, seed),
    )
    return listeners.activity_counts(
        create_scratch_lake(spark).write(sample_table).read(sample_table.name)
    )


def approx_listeners_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one HLL sketch per day, then estimate distinct listeners per period from the stored sketches."""
    sketch_table = Table(
        "daily_listeners",
        estimates.daily_listener_sketches(landing.plays(spark, data_dir)),
    )
    return estimates.listeners_by_period(
        create_scratch_lake(spark).write(sketch_table).read(sketch_table.name)
    )


def approx_heavy_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find songs with at least 0.5% of a month's plays using a frequent-items sketch."""
    return estimates.approx_frequent_songs(landing.plays(spark, data_dir))


def approx_session_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 session duration per week."""
    return estimates.session_quantiles(landing.events(spark, data_dir))


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of artists with similar audiences using theta sketches."""
    return estimates.audience_overlap(landing.plays(spark, data_dir))


def royalty_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly royalties per artist under the pro-rata and user-centric models."""
    return royalties.compute_statements(
        *landing.load_plays_and_catalog(spark, data_dir)
    )


def subscriber_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the weekly change in paying subscribers into new, reactivated, downgraded and lapsed."""
    return subscribers.build_weekly_ledger(landing.events(spark, data_dir))
