"""Queries that backfill each streaming job in a scratch directory from the source tables in `data_dir`."""

from pyspark.sql import DataFrame, SparkSession

from playlake.sources import landing
from playlake.sources.scratch import new_scratch_path
from playlake.streaming import listeners

N_DELIVERIES = 3
