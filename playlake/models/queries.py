"""Entry points that train and apply each model on the landing tables in `data_dir`."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.functions import clock
from playlake.models import forecasts, propensity, release_years, segments
from playlake.sources import landing

# Each cutoff leaves enough later log data to evaluate the model on.
RECOMMENDATION_CUTOFF = datetime.date(2021, 1, 4)
FORECAST_CUTOFF = datetime.date(2021, 1, 4)
PREDICTION_CUTOFF = datetime.date(2020, 12, 21)
HELD_OUT_ID_SUFFIXES = ["0", "1"]


def listener_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster listeners into four segments by the time of day of their plays."""
    return segments.segment_listeners(landing.plays(spark, data_dir))


def predict_churn(
    spark: SparkSession, data_dir: str, cutoff: datetime.date = PREDICTION_CUTOFF
) -> DataFrame:
    """Return each active listener's probability of no plays in the next four weeks, with the actual outcome."""
    return propensity.churn_scores(landing.events(spark, data_dir), cutoff)


def predict_upgrade(
    spark: SparkSession, data_dir: str, cutoff: datetime.date = PREDICTION_CUTOFF
) -> DataFrame:
    """Return each free-tier listener's probability of upgrading within four weeks, with the actual outcome."""
    return propensity.upgrade_scores(landing.events(spark, data_dir), cutoff)


def estimate_release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate release years for songs that lack one, and for a holdout set used to measure accuracy."""
    is_held_out = F.right("song_id", F.lit(1)).isin(HELD_OUT_ID_SUFFIXES)
    return release_years.estimate_years(landing.catalog(spark, data_dir), is_held_out)


def forecast_hourly_plays(
    spark: SparkSession, data_dir: str, cutoff: datetime.date = FORECAST_CUTOFF
) -> DataFrame:
    """Return forecast and actual plays per listener area and hour for the week starting at the cutoff."""
    return forecasts.forecast_plays_by_hour(landing.plays(spark, data_dir), cutoff)
