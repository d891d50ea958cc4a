"""Checks on stored lake tables, to run before releasing them to analysts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake.operators.stacking import union_with_label
from playlake.plans.star_lake import KEYS
from playlake.sources.lake import Lake

# Below this size, opening a file costs about as much as reading it.
SMALL_FILE_BYTES = 4 * 2**20


def check_referential_integrity(lake: Lake) -> DataFrame:
    """For each dimension, count the fact rows with a null, orphaned or ambiguous foreign key, and the unused keys.

    A valid lake has no orphaned or ambiguous facts. Keys are counted on both sides to avoid a join.
    """
    fact = lake.read("songplays")

    def check_dimension(name: str) -> DataFrame:
        key = KEYS[name]
        unioned = fact.select(key, F.lit(True).alias("is_fact")).union(
            lake.read(name).select(key, F.lit(False))
        )
        key_counts = unioned.groupBy(key).agg(
            F.count_if("is_fact").alias("n"),
            F.count_if(~F.col("is_fact")).alias("size"),
        )

        def count_facts(condition: Column) -> Column:
            return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))

        has_key = F.col(key).isNotNull()
        return key_counts.agg(
            count_facts(~has_key).alias("n_facts_keyless"),
            count_facts(has_key & (F.col("size") == 0)).alias("n_facts_orphaned"),
            count_facts(has_key & (F.col("size") > 1)).alias("n_facts_ambiguous"),
            F.count_if(F.col("n") == 0).alias("n_keys_unused"),
        )

    return union_with_label(
        {name: check_dimension(name) for name in KEYS if name != "songplays"},
        "dimension",
    )


def build_file_report(lake: Lake) -> DataFrame:
    """Count partitions, files, rows and bytes per table to find compaction candidates. Empty files are excluded."""
    file_cols = [F.col("file_path").alias("path"), F.col("file_size").alias("size")]
    file_stats = union_with_label(
        {
            name: lake.read_with_files(name).groupBy(*file_cols).count()
            for name in lake.names()
        },
        "table_name",
    )
    return file_stats.groupBy("table_name").agg(
        F.count_distinct(F.regexp_replace("path", "[^/]*$", "")).alias("n_folders"),
        F.count("*").alias("n_files"),
        F.count_if(F.col("size") < SMALL_FILE_BYTES).alias("n_small_files"),
        F.sum("count").alias("n_rows"),
        F.sum("size").alias("n_bytes"),
    )
