"""Row-level reconciliation of two stored builds of the star schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.operators.numbering import explode_range
from playlake.operators.stacking import union_with_label
from playlake.plans.star_lake import KEYS
from playlake.sources.lake import Lake, Table
from playlake.star import facts


def diff_rows(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the multiset symmetric difference of two DataFrames, labeling each row with its `side`.

    The comparison is null-safe. Duplicates are aggregated map-side, so many copies are shuffled as a single row.
    """
    signed = old_df.withColumn("_sign", F.lit(-1)).unionByName(
        new_df.withColumn("_sign", F.lit(1))
    )
    net_counts = (
        signed.groupBy(*old_df.columns)
        .agg(F.sum("_sign").alias("_n"))
        .where(F.col("_n") != 0)
    )
    side = F.when(F.col("_n") < 0, "old").otherwise("new").alias("side")
    copy_ranges = net_counts.select(
        side, *old_df.columns, F.lit(1).alias("_first"), F.abs("_n").alias("_last")
    )
    return explode_range(copy_ranges, "_first", "_last", "_copy").drop("_copy")


def reconcile(
    spark: SparkSession, old_root: str, new_root: str, output_root: str
) -> Lake:
    """Write the `diff_rows` result for each table of two builds under `output_root`. Neither build is modified.

    Each diff is named after its table. Surrogate keys differ between builds, so they are neither compared nor
    written. Row order and partition layout are ignored.
    """
    old_lake, new_lake, diff_lake = (
        Lake(spark, root) for root in (old_root, new_root, output_root)
    )
    if diff_lake.storage.uri(output_root) in {
        lake.storage.uri(lake.root) for lake in (old_lake, new_lake)
    }:
        raise ValueError("the differences would replace one of the lakes")
    diffs = {
        name: diff_rows(
            old_lake.read(name).drop(facts.SONGPLAY_ID_COLUMN),
            new_lake.read(name).drop(facts.SONGPLAY_ID_COLUMN),
        )
        for name in KEYS
    }
    return diff_lake.write(
        *(
            Table(name, union_with_label({name: df}, "table_name"))
            for name, df in diffs.items()
        )
    )


def summary(diff_lake: Lake) -> DataFrame:
    """Return `n_only_old` and `n_only_new` per `table_name` and `id`. For times and plays, `id` is the date."""

    def read_diff_ids(name: str) -> DataFrame:
        df = diff_lake.read(name)
        key = (
            F.col("start_time").cast("date")
            if "start_time" in df.columns
            else F.col(KEYS[name])
        )
        return df.select(key.cast("string").alias("id"), "side")

    grouped = union_with_label(
        {name: read_diff_ids(name) for name in KEYS}, "table_name"
    ).groupBy("table_name", "id")
    return grouped.agg(
        *(
            F.count_if(F.col("side") == side).alias(f"n_only_{side}")
            for side in ("old", "new")
        )
    )
