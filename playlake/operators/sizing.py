"""Partition counts and size estimates from session config and plan statistics, without running a job."""

import re

from pyspark.sql import DataFrame

_BYTE_UNITS = ["", "k", "m", "g", "t", "p"]


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def fits_broadcast(df: DataFrame) -> bool:
    """Whether Spark's estimate of the rows' size is within `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", threshold.strip().lower()
    ).groups()
    estimated_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return estimated_bytes <= int(number) * 1024 ** _BYTE_UNITS.index(unit)
