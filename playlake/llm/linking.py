"""Pairwise comparison within groups of any size, using bounded tasks and without materializing a row per pair."""

import functools
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake.llm import arrays
from playlake.operators.joins import join_lookup
from playlake.operators.sizing import get_shuffle_partitions
from playlake.sources.scratch import materialize_large, release

TILE_KEYS = ["group", "low", "high"]

# Takes a batch and its tile boundaries; returns, for each row, the index of the first row in its connected component.
ConnectFn = Callable[[pa.RecordBatch, np.ndarray], np.ndarray]


def assign_block(n_blocks: Column) -> Column:
    """Hash the member's `id` to a block number in [0, `n_blocks`)."""
    return F.pmod(F.xxhash64("id"), n_blocks)


def replicate_to_tiles(members: DataFrame, n_partners: Column) -> DataFrame:
    """Copy each member to every tile (`low`, `high`) that pairs its `block` with one of the first `n_partners`."""
    replicated = members.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), n_partners - 1))
    )
    tile_cols = {
        "low": F.least("block", "partner"),
        "high": F.greatest("block", "partner"),
    }
    return replicated.withColumns(tile_cols).drop("partner")


def by_tile(rows: DataFrame, *order: str) -> DataFrame:
    """Repartition by tile and sort each tile's rows by the `order` columns, then by `id`."""
    return rows.repartition(
        get_shuffle_partitions(rows), *TILE_KEYS
    ).sortWithinPartitions(*TILE_KEYS, *order, "id")


def find_spanning_links(
    members: DataFrame,
    contents: DataFrame,
    connect: ConnectFn,
    capacity: int,
    skew_handler: Callable[[DataFrame], DataFrame] | None = None,
    pivot_by: str = "id",
) -> DataFrame:
    """Return links (`a`, `b`) with the same connected components as an all-pairs comparison within each group.

    `members` has columns (`group`, `id`, `weight`), and `contents` has the columns `connect` needs for each `id`.

    Each group is split into blocks with a total weight of about `capacity`, and its pivot, the first member by
    `pivot_by`, is replicated to every block. Members connected to the pivot within their block need not be compared
    with each other, so a huge group of near-duplicates takes linear time. Only the remaining members, flagged `open`,
    are compared against all other blocks, one tile (pair of blocks) at a time.

    This is also linear as long as the open members fit in one block. Groups that exceed this are considered skewed and
    are passed to `skew_handler` if one is given. It receives the members (`group`, `id`, `weight`, `pivot`, `open`) of
    all skewed groups and returns materialized links.
    """
    pivot = (
        F.min("id") if pivot_by == "id" else F.min_by("id", F.struct(pivot_by, "id"))
    )
    sizes = members.groupBy("group").agg(
        F.count("*").alias("n"),
        _n_blocks(F.col("weight"), capacity).alias("n_blocks"),
        pivot.alias("pivot"),
    )
    sizes = materialize_large(sizes.where(F.col("n") > 1).drop("n"), "groups")
    with_pivot = materialize_large(join_lookup(members, sizes, ["group"]), "members")
    is_non_pivot = F.col("id") != F.col("pivot")
    n_blocks = F.col("n_blocks")
    blocks = F.when(is_non_pivot, F.array(assign_block(n_blocks))).otherwise(
        F.sequence(F.lit(0), n_blocks - 1)
    )
    diagonal = with_pivot.select(
        "group", "id", is_non_pivot.alias("follows"), F.explode(blocks).alias("low")
    )
    matches = _compare(diagonal.withColumn("high", F.col("low")), contents, connect)
    links = [_to_links(matches)]
    if not sizes.where(F.col("n_blocks") > 1).isEmpty():
        links += _find_remaining_links(
            with_pivot, matches, contents, connect, capacity, skew_handler
        )
    release(sizes, with_pivot)
    return functools.reduce(DataFrame.unionByName, links)


def _to_links(matches: DataFrame) -> DataFrame:
    return matches.select(F.col("id").alias("a"), F.col("root").alias("b"))


def _n_blocks(weight: Column, capacity: int) -> Column:
    """Aggregate non-null weights into a block count. Weights are capped because a member needs at most one block."""
    return F.ceil(
        F.sum(F.when(weight > capacity, capacity).otherwise(weight)) / capacity
    )


def _find_remaining_links(
    members: DataFrame,
    matches: DataFrame,
    contents: DataFrame,
    connect: ConnectFn,
    capacity: int,
    skew_handler: Callable[[DataFrame], DataFrame] | None,
) -> Iterator[DataFrame]:
    connected = matches.select(
        "group", "id", F.col("root").alias("pivot"), F.lit(True).alias("reached")
    ).distinct()
    flagged = members.where(F.col("n_blocks") > 1).join(
        connected, ["group", "id", "pivot"], "left"
    )
    is_open = F.col("reached").isNull() & (F.col("id") != F.col("pivot"))
    flagged = materialize_large(
        flagged.select("group", "id", "weight", "pivot", is_open.alias("open")),
        "members",
    )
    sizes = flagged.groupBy("group").agg(
        _n_blocks(F.when(F.col("open"), F.col("weight")), capacity).alias("n_open"),
        _n_blocks(F.when(~F.col("open"), F.col("weight")), capacity).alias("n_settled"),
    )
    sizes = materialize_large(sizes.where(F.col("n_open") > 0), "groups")
    is_skewed = (F.col("n_open") > 1) & F.lit(skew_handler is not None)
    n_skewed, n_regular = sizes.agg(
        F.count_if(is_skewed), F.count_if(~is_skewed)
    ).first()
    if n_skewed:
        yield skew_handler(
            join_lookup(flagged, sizes.where(is_skewed), ["group"], "left_semi")
        )
    if n_regular:
        n_open = F.col("n_open")
        n_settled = F.col("n_settled")
        block = F.when(F.col("open"), assign_block(n_open)).otherwise(
            n_open + assign_block(n_settled)
        )
        with_block = join_lookup(
            flagged, sizes.where(~is_skewed), ["group"]
        ).withColumn("block", block)
        tiles = replicate_to_tiles(
            with_block, n_open + F.when(F.col("open"), n_settled).otherwise(0)
        )
        tiles = tiles.where(F.col("low") < F.col("high")).select(
            *TILE_KEYS, "id", F.lit(True).alias("follows")
        )
        yield _to_links(_compare(tiles, contents, connect))
    release(flagged, sizes)


def _compare(tiles: DataFrame, contents: DataFrame, connect: ConnectFn) -> DataFrame:
    """Return (`group`, `id`, `root`) for the members connected within each tile.

    A component's root is the pivot if it contains it, and otherwise its lowest id.
    """
    matches = by_tile(tiles.join(contents, "id"), "follows").mapInArrow(
        functools.partial(_find_roots, connect=connect),
        "group long, id long, root long",
    )
    return materialize_large(matches, "links")


def _find_roots(
    batches: Iterable[pa.RecordBatch], connect: ConnectFn
) -> Iterator[pa.RecordBatch]:
    for batch, bounds in arrays.rebatch_by_group(batches, TILE_KEYS):
        ids = batch["id"].to_numpy()
        roots = ids[connect(batch, bounds)]
        yield pa.record_batch(
            {"group": batch["group"], "id": ids, "root": roots}
        ).filter(pa.array(roots != ids))
