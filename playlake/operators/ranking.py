"""Top-N per group and deduplication by key.

Spark also applies a `row_number` filter before the shuffle, so each map task emits at most `n` rows per
group, regardless of the group's size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlake.operators.sizing import get_shuffle_partitions


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top `n` rows of each group, with a 1-based rank in `place`. Null keys form their own groups."""

    def take_top_n(candidates: DataFrame, *group_cols: str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*group_cols).orderBy(*order_by)
        )
        return candidates.withColumn("place", row_number).where(F.col("place") <= n)

    if n > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        # Spark only pushes the limit down for small n, so first take a partial top-N within each salt bucket.
        salt = F.pmod(F.spark_partition_id(), F.lit(get_shuffle_partitions(df)))
        df = take_top_n(df.withColumn("_share", salt), *keys, "_share").drop(
            "_share", "place"
        )
    return take_top_n(df, *keys)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by `keys`, keeping the first row by `order_by`. Unlike `dropDuplicates`, this is deterministic."""
    return top_per_group(df, keys, order_by, 1).drop("place")
