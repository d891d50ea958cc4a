"""Global sorting, row ids and running totals that avoid moving all rows into a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlake.operators.sizing import get_shuffle_partitions
from playlake.sources.scratch import materialize


def sort_evenly(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Sort globally, letting a hot key span partitions where a plain `orderBy` would keep it in one."""
    return (
        df.withColumn("_origin", F.spark_partition_id())
        .orderBy(*order_by, "_origin")
        .drop("_origin")
    )


def repartition_by_key_range(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Range-partition by `keys` with similar row counts, using the full shuffle partition count even for small data."""
    with_origin = df.withColumn("_origin", F.spark_partition_id())
    return with_origin.repartitionByRange(
        get_shuffle_partitions(df), *keys, "_origin"
    ).drop("_origin")


def with_unique_ids(df: DataFrame, id_col: str, first_id: int = 0) -> DataFrame:
    """Prepend a column of unique, non-consecutive ids from `first_id` up, without a shuffle.

    The ids depend on the partitioning, so call this right before a write, after the last shuffle.
    """
    return df.select((F.monotonically_increasing_id() + first_id).alias(id_col), "*")


def with_consecutive_ids(
    df: DataFrame, id_col: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Prepend a column of deterministic, consecutive ids from 0 in the given order.

    Rows are numbered within each sorted partition, then offset by the total row count of the preceding partitions.
    """
    numbered = sort_evenly(df, order_by).withColumns(
        {"_slice": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}
    )
    # Sort range boundaries come from sampling, so materialize to give both passes below the same partitioning.
    materialized = materialize(numbered, "sorted")
    partition_stats = materialized.groupBy("_slice").agg(
        F.count("*").alias("n"), F.min("_row").alias("first_row")
    )
    n_preceding_rows = F.sum("n").over(Window.orderBy("_slice")) - F.col("n")
    offsets = partition_stats.select(
        "_slice", (n_preceding_rows - F.col("first_row")).alias("_shift")
    )
    return materialized.join(F.broadcast(offsets), "_slice").select(
        (F.col("_row") + F.col("_shift")).alias(id_col), *df.columns
    )


def with_running_total(
    df: DataFrame,
    value_col: str,
    output_col: str,
    order_by: Sequence[Column | str],
    chunk: Column,
) -> DataFrame:
    """Add the cumulative sum of `value_col`, including the current row, as `output_col`.

    `chunk` must be non-null and non-decreasing along `order_by`, e.g. a timestamp's hour or a sorted table's file name.
    Each chunk is summed independently, and only the chunk totals are moved to a single partition.
    """
    chunked = df.withColumn("_chunk", chunk)
    totals = chunked.groupBy("_chunk").agg(F.sum(value_col).alias("total"))
    offsets = totals.select(
        "_chunk",
        (F.sum("total").over(Window.orderBy("_chunk")) - F.col("total")).alias(
            "_before"
        ),
    )
    chunk_window = (
        Window.partitionBy("_chunk")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    partial_sums = chunked.withColumn(
        output_col, F.sum(value_col).over(chunk_window)
    ).join(offsets, "_chunk")
    return partial_sums.withColumn(
        output_col, F.col(output_col) + F.col("_before")
    ).drop("_chunk", "_before")


def explode_range(
    df: DataFrame,
    start_col: str,
    end_col: str,
    output_col: str,
    block_size: int = 10_000,
) -> DataFrame:
    """Replace `start_col` and `end_col` with a row per integer in that inclusive range, parallelizing long ranges."""
    blocks = df.withColumn(
        start_col, F.explode(F.sequence(start_col, end_col, F.lit(block_size)))
    )
    repartitioned = blocks.repartition(get_shuffle_partitions(df), *blocks.columns)
    block_values = F.sequence(
        F.col(start_col), F.least(F.col(end_col), F.col(start_col) + block_size - 1)
    )
    return repartitioned.withColumn(output_col, F.explode(block_values)).drop(
        start_col, end_col
    )
