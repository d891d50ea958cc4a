"""Skew joins for inputs whose larger side may be dominated by a few hot keys, such as a hit song or shared account."""

import functools
import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake.operators.sizing import fits_broadcast, get_shuffle_partitions

# Sampling only affects how rows are distributed across tasks; every row is still joined.
_HOT_KEY_SAMPLE_FRACTION = 0.01
# Splits are hash-partitioned, so make them this many times smaller than a partition to even out collisions.
_SPLITS_PER_PARTITION = 4


class HotKeys:
    """Detects keys that are too frequent in `rows` for a single task, for one or more lists of key columns.

    Hot keys are computed in one pass on first use and cached for later joins. They can't outnumber the target
    split count, so the partition count bounds how much is collected and broadcast.
    """

    def __init__(self, rows: DataFrame, *key_lists: Sequence[str]):
        self._rows = rows
        self._key_lists = [list(keys) for keys in key_lists]

    @functools.cached_property
    def _counts(self) -> list:
        hashes = F.array(*(F.xxhash64(*keys) for keys in self._key_lists))
        sample = self._rows.select(hashes.alias("hashes")).sample(
            _HOT_KEY_SAMPLE_FRACTION, seed=0
        )
        counts = (
            sample.select(F.posexplode("hashes"))
            .groupingSets([["pos", "col"], ["pos"]], "pos", "col")
            .count()
        )
        return (
            counts.orderBy(F.desc("count"))
            .limit(len(self._key_lists) * (_target_split_count(self._rows) + 1))
            .collect()
        )

    def pieces(self, keys: Sequence[str]) -> dict[int, int]:
        """Map the hash of each hot value of `keys` to its number of salt buckets."""
        key_list_index = self._key_lists.index(list(keys))
        n_splits = _target_split_count(self._rows)
        counts = {
            key_hash: n for pos, key_hash, n in self._counts if pos == key_list_index
        }
        total = counts.pop(None, 0)
        return {
            key_hash: math.ceil(n * n_splits / total)
            for key_hash, n in counts.items()
            if n * n_splits > total
        }


def _target_split_count(rows: DataFrame) -> int:
    return _SPLITS_PER_PARTITION * get_shuffle_partitions(rows)


def _with_salt_counts(
    df: DataFrame, keys: list[str], hashes: Sequence[int], **salt_counts: Sequence[int]
) -> DataFrame:
    """Add a salt bucket count column per `salt_counts` entry, defaulting to 1 for keys not in `hashes`."""
    hot_keys_df = df.sparkSession.createDataFrame(
        pa.table({"_hash": hashes, **salt_counts})
    )
    joined = df.withColumn("_hash", F.xxhash64(*keys)).join(
        F.broadcast(hot_keys_df), "_hash", "left"
    )
    return joined.withColumns(
        {name: F.coalesce(name, F.lit(1)).cast("int") for name in salt_counts}
    ).drop("_hash")


def _assign_salt(salt_count_col: str, spread_by: Sequence[str] = ()) -> Column:
    # Unlike a row hash, the partition id also spreads exact duplicates; unlike rand(), it is stable across retries.
    return F.pmod(
        (
            F.hash(F.spark_partition_id(), *spread_by)
            if spread_by
            else F.spark_partition_id()
        ),
        F.col(salt_count_col),
    )


def _explode_salts(salt_count_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(salt_count_col) - 1))


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    keys_from: DataFrame | HotKeys | None = None,
) -> DataFrame:
    """Join `rows` to a `lookup` with few rows per key, without sending a hot key to a single task.

    A small enough lookup is broadcast. Otherwise the hot keys of `rows`, including null, are salted across
    several tasks and only their lookup rows are replicated. Adaptive query execution (AQE) is not enough here: it
    skips skew handling when the other side was just aggregated by the join key, as lookups usually are.

    If `rows` is expensive to compute twice, pass as `keys_from` a cheaper DataFrame with the same hot keys, or a
    `HotKeys` instance shared by several joins.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would repeat the copied lookup rows")
    keys = list(keys)
    if fits_broadcast(lookup):
        return rows.join(F.broadcast(lookup), keys, how)
    if not isinstance(keys_from, HotKeys):
        keys_from = HotKeys(rows if keys_from is None else keys_from, keys)
    salt_counts = keys_from.pieces(keys)
    if not salt_counts:
        return rows.join(lookup, keys, how)
    salted_rows, replicated_lookup = (
        _with_salt_counts(df, keys, list(salt_counts), _ways=list(salt_counts.values()))
        .withColumn("_salt", salt)
        .drop("_ways")
        for df, salt in [
            (rows, _assign_salt("_ways")),
            (lookup, _explode_salts("_ways")),
        ]
    )
    return salted_rows.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")


def join_many_to_many(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], spread_by: Sequence[str]
) -> DataFrame:
    """Inner join two DataFrames that may both be skewed, where a key's output size is the product of its counts.

    Each hot key is salted over a 2D grid. Records in `rows` are hashed to a grid row using `spread_by` and replicated
    across the grid columns; those in `other` do the reverse. The grid's shape is chosen to minimize replication.
    """
    keys = list(keys)
    if fits_broadcast(other):
        return rows.join(F.broadcast(other), keys)
    grids = _plan_salt_grids(rows, other, keys)
    if not grids:
        return rows.join(other, keys)
    hashes, n_grid_rows, n_grid_cols = zip(*grids)

    def add_grid_salts(df: DataFrame, row_salt: Column, col_salt: Column) -> DataFrame:
        with_counts = _with_salt_counts(
            df, keys, hashes, _lines=n_grid_rows, _columns=n_grid_cols
        )
        return (
            with_counts.withColumn("_line", row_salt)
            .withColumn("_column", col_salt)
            .drop("_lines", "_columns")
        )

    left = add_grid_salts(
        rows, _assign_salt("_lines", spread_by), _explode_salts("_columns")
    )
    right = add_grid_salts(
        other, _explode_salts("_lines"), _assign_salt("_columns", other.columns)
    )
    # A fixed partition count stops AQE from coalescing partitions that are small before the join but large after it.
    salted_keys = [*keys, "_line", "_column"]
    left, right = (
        df.repartition(get_shuffle_partitions(rows), *salted_keys)
        for df in (left, right)
    )
    return left.join(right, salted_keys).drop("_line", "_column")


def _plan_salt_grids(
    rows: DataFrame, other: DataFrame, keys: list[str]
) -> list[tuple[int, int, int]]:
    """Return (key hash, grid rows, grid columns) for each key whose join input plus output exceeds one split.

    The target split count bounds the number of such keys.
    """
    hashed_sides = [
        df.dropna(subset=keys).select(
            F.xxhash64(*keys).alias("hash"), F.lit(df is rows).alias("is_row")
        )
        for df in (rows, other)
    ]
    counts = (
        hashed_sides[0]
        .union(hashed_sides[1])
        .groupBy("hash")
        .agg(
            F.count_if("is_row").alias("n_rows"),
            F.count_if(~F.col("is_row")).alias("n_records"),
        )
    )
    cost = (
        F.col("n_rows").cast("double") * F.col("n_records")
        + F.col("n_rows")
        + F.col("n_records")
    )
    key_costs = counts.rollup("hash").agg(
        F.sum(cost).alias("weight"), F.sum("n_rows"), F.sum("n_records")
    )
    n_splits = _target_split_count(rows)
    top_keys = {
        key_hash: stats
        for key_hash, *stats in key_costs.orderBy(F.desc("weight"))
        .limit(n_splits + 1)
        .collect()
    }
    total_cost, grids = top_keys.pop(None, [0])[0], []
    for key_hash, (cost, n_left, n_right) in top_keys.items():
        if (n_cells := math.ceil(cost * n_splits / total_cost)) > 1:
            n_grid_rows = min(
                max(round(math.sqrt(n_cells * (n_left + 1) / (n_right + 1))), 1),
                n_cells,
            )
            grids.append((key_hash, n_grid_rows, math.ceil(n_cells / n_grid_rows)))
    return grids
