"""Size-balanced sharding by range partitioning on sampled splitters. Rows are processed only by DataFrame functions.

Documents are ordered by text hash, then id hash. A size-weighted sample gives quantile boundaries for many more ranges
than there are shards. The ranges are then measured exactly, and any oversized range is resampled and subdivided.
Consecutive ranges form a shard, and row numbers are only ever computed within a single range.
"""

import bisect
import itertools
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlake.llm.columns import unique_column_name
from playlake.operators.numbering import with_consecutive_ids
from playlake.operators.sizing import get_shuffle_partitions
from playlake.sources.scratch import materialize, release

_SAMPLES_PER_RANGE = 16
# A range is oversized if it exceeds this multiple of the target range size.
_OVERSIZE_FACTOR = 2
_INT64_MIN = -(2**63)

Key = tuple[int, int]


def size(text: Column) -> Column:
    """Return a document's size for balancing: its UTF-8 byte length plus one."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    ranges_per_shard: int = 128,
    bytes_per_range: int = 1 << 30,
) -> DataFrame:
    """Add a zero-based `shard` and `slot`, the gapless position in the shard. Columns with those names are replaced.

    A shard's size differs from the mean by at most about twice the target range size, unless single documents nearly
    fill one. Identical texts stay in one shard unless no shard has room for their group. Each shard has
    `ranges_per_shard` ranges, or more if they would exceed `bytes_per_range`. For a given shard count, the result
    depends only on those two settings and the ids and texts.

    A null or empty text has size 1, long texts are never split, and a null id is treated like any other id. Rows with
    the same id and text get consecutive slots, across several shards if they overflow a range. With fewer documents
    than shards, some shards stay empty, and empty input gives an empty result. All other columns are preserved,
    whatever their names.
    """
    if min(n_shards, ranges_per_shard, bytes_per_range) < 1:
        raise ValueError(
            "there must be at least one shard, one range per shard and one byte per range"
        )
    group_col, member_col, range_col = (
        unique_column_name(docs, name) for name in ("group", "member", "range")
    )
    keyed = docs.withColumns(
        {group_col: F.xxhash64("text"), member_col: F.xxhash64("doc_id")}
    )
    n_ranges = n_shards * ranges_per_shard
    splitters, ranges = _compute_key_ranges(
        keyed, group_col, member_col, n_ranges, bytes_per_range
    )
    target_bytes = min(
        sum(n_bytes for n_bytes, _ in ranges) / n_ranges, bytes_per_range
    )
    # A range that is still oversized holds a single hot key, so its rows need unique keys before it can be split.
    skewed = [
        i
        for i, (n_bytes, n_rows) in enumerate(ranges)
        if n_rows > 1 and n_bytes > _OVERSIZE_FACTOR * math.ceil(target_bytes)
    ]
    if skewed:
        keyed = _disambiguate_repeated_keys(
            keyed,
            _range_index(splitters, group_col, member_col).isin(skewed),
            group_col,
            member_col,
        )
        splitters, ranges = _compute_key_ranges(
            keyed, group_col, member_col, n_ranges, bytes_per_range
        )
    shards, slot_offsets = _assign_ranges_to_shards(
        splitters, ranges, n_shards, _OVERSIZE_FACTOR * target_bytes
    )

    with_range = keyed.withColumn(
        range_col, _range_index(splitters, group_col, member_col)
    )
    position = (
        F.row_number().over(
            Window.partitionBy(range_col).orderBy(group_col, member_col, "doc_id")
        )
        - 1
    )
    shard_columns = {
        "shard": F.get(_long_array_literal(shards), range_col).cast("int"),
        "slot": F.get(_long_array_literal(slot_offsets), range_col) + position,
    }
    return with_range.withColumns(shard_columns).drop(group_col, member_col, range_col)


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the output of `assign_shards` to a new `path`, partitioned by shard, with files in slot order."""
    partitioned = sharded.repartitionByRange(
        get_shuffle_partitions(sharded), "shard", "slot"
    )
    partitioned.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(path)


def _compute_key_ranges(
    keyed: DataFrame, group_col: str, member_col: str, n_ranges: int, max_bytes: int
) -> tuple[list[Key], list[tuple[int, int]]]:
    """Run `_compute_balanced_ranges` on the rows' keys and sizes, materialized so the texts are read only once."""
    columns = {
        "group": F.col(group_col),
        "member": F.col(member_col),
        "size": size(F.col("text")),
    }
    key_sizes = materialize(
        keyed.select(*(expr.alias(name) for name, expr in columns.items())), "keys"
    )
    result = _compute_balanced_ranges(key_sizes, n_ranges, max_bytes)
    release(key_sizes)
    return result


def _disambiguate_repeated_keys(
    keyed: DataFrame, is_duplicate: Column, group_col: str, member_col: str
) -> DataFrame:
    """Replace `member_col` with consecutive ids in the rows that match `is_duplicate`."""
    duplicates = keyed.where(is_duplicate).select(
        F.struct(group_col, member_col).alias("key"), F.struct("*").alias("row")
    )
    numbered = with_consecutive_ids(duplicates, "n", ["key"])
    rekeyed = numbered.select(
        F.col("row").withField(member_col, F.col("n")).alias("row")
    )
    return keyed.where(~is_duplicate).union(rekeyed.select("row.*"))


def _compute_balanced_ranges(
    key_sizes: DataFrame, n_ranges: int, max_bytes: float = math.inf
) -> tuple[list[Key], list[tuple[int, int]]]:
    """Return each range's start key and its (bytes, rows). Driver memory use is bounded by the number of ranges."""
    target_bytes = min(
        math.ceil((key_sizes.agg(F.sum("size")).first()[0] or 1) / n_ranges), max_bytes
    )
    splitters, rows_to_split, keep_groups = [(_INT64_MIN, _INT64_MIN)], key_sizes, True
    for attempt in itertools.count():
        sampled = _sample_splitters(rows_to_split, target_bytes, attempt)
        splitters = sorted(
            {
                *splitters,
                *(
                    ((group, _INT64_MIN) for group, _ in sampled)
                    if keep_groups
                    else sampled
                ),
            }
        )
        with_range = key_sizes.withColumn(
            "range", _range_index(splitters, "group", "member")
        )
        key = F.struct("group", "member")
        stats_df = with_range.groupBy("range").agg(
            F.sum("size").alias("bytes"),
            F.count("*").alias("rows"),
            F.min(key).alias("first"),
            F.max(key).alias("last"),
        )
        stats = {row["range"]: row for row in stats_df.collect()}
        oversized = [
            row
            for row in stats.values()
            if row.bytes > _OVERSIZE_FACTOR * target_bytes and row.first != row.last
        ]
        if not oversized:
            return splitters, [
                (stats[i].bytes, stats[i].rows) if i in stats else (0, 0)
                for i in range(len(splitters))
            ]
        # Split between groups first, and within a group only once no oversized range spans several groups.
        multi_group = [row for row in oversized if row.first.group != row.last.group]
        keep_groups, oversized = bool(multi_group), multi_group or oversized
        # Splitting off a range's endpoints guarantees progress even if one document is larger than all the rest.
        for row in oversized:
            endpoints = (
                [(row.first.group + 1, _INT64_MIN), (row.last.group, _INT64_MIN)]
                if multi_group
                else [tuple(row.last)]
            )
            splitters += endpoints
        rows_to_split = with_range.where(
            F.col("range").isin([row["range"] for row in oversized])
        )


def _sample_splitters(
    key_sizes: DataFrame, target_bytes: float, seed: int
) -> list[Key]:
    """Sample keys that split the rows into ranges of about `target_bytes` each.

    Rows are sampled with probability proportional to size, so each sample represents the same number of bytes. A row
    larger than that is always sampled and is weighted by its own size.
    """
    bytes_per_sample = target_bytes / _SAMPLES_PER_RANGE
    uniform = F.shiftrightunsigned(
        F.xxhash64("group", "member", F.lit(seed)), 11
    ) / float(1 << 53)
    sampled_by_key = key_sizes.where(
        uniform * bytes_per_sample < F.col("size")
    ).groupBy("group", "member")
    sample = sorted(
        sampled_by_key.agg(F.greatest(F.sum("size"), F.lit(bytes_per_sample))).collect()
    )
    splitters, range_bytes = [], 0
    for group, member, weight in sample:
        if range_bytes and range_bytes + weight > target_bytes:
            splitters.append((group, member))
            range_bytes = 0
        range_bytes += weight
    return splitters


def _range_index(splitters: Sequence[Key], group_col: str, member_col: str) -> Column:
    """Return the index of the last splitter at or below each row's key, using a binary search with one step per bit."""
    groups, members = (_long_array_literal(values) for values in zip(*splitters))

    def search_step(index: Column, bit: Column) -> Column:
        probe = index + bit
        in_group = (F.get(groups, probe) == F.col(group_col)) & (
            F.get(members, probe) <= F.col(member_col)
        )
        return F.when(
            (F.get(groups, probe) < F.col(group_col)) | in_group, probe
        ).otherwise(index)

    bits = [F.lit(1 << bit) for bit in reversed(range(len(splitters).bit_length()))]
    return F.aggregate(F.array(*bits), F.lit(0), search_step)


def _long_array_literal(values: Sequence[int]) -> Column:
    """Build a constant array that is a single node in the query plan, regardless of its length."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<long>")


def _water_fill_level(loads: Sequence[int], total: int) -> float:
    """Return the load the least-loaded shards reach when filled evenly until all loads sum to `total`."""
    remaining = total - sum(loads)
    return min(
        (remaining + prefix_sum) / n
        for n, prefix_sum in enumerate(itertools.accumulate(sorted(loads)), 1)
    )


def _assign_ranges_to_shards(
    splitters: Sequence[Key],
    ranges: Sequence[tuple[int, int]],
    n_shards: int,
    max_bytes: float,
) -> tuple[list[int], list[int]]:
    """Return the shard of each (bytes, rows) range and its row offset within that shard.

    Anything larger than `max_bytes` is either a single huge document or a group split into a run of ranges. These are
    assigned first, in descending size, each to the least-loaded shard, though a group is kept together only if it fits
    there. The remaining ranges then fill the shards in order, each to the same level.
    """

    def total_bytes(run: Sequence[int]) -> int:
        return sum(ranges[i][0] for i in run)

    run_starts = [i for i, (_, member) in enumerate(splitters) if member == _INT64_MIN]
    runs = itertools.starmap(range, itertools.pairwise([*run_starts, len(ranges)]))
    pending = sorted(
        (run for run in runs if total_bytes(run) > max_bytes), key=total_bytes
    )
    shard_by_range, loads, total = {}, [0] * n_shards, total_bytes(range(len(ranges)))
    while pending:
        run, least_loaded = pending.pop(), loads.index(min(loads))
        if (
            len(run) == 1
            or loads[least_loaded] + total_bytes(run)
            <= _water_fill_level(loads, total) + max_bytes
        ):
            shard_by_range |= dict.fromkeys(run, least_loaded)
            loads[least_loaded] += total_bytes(run)
        else:
            pending = sorted(
                [*pending, *([i] for i in run if total_bytes([i]) > max_bytes)],
                key=total_bytes,
            )
    fill_level = _water_fill_level(loads, total)
    shard_ends = list(itertools.accumulate(max(fill_level - load, 0) for load in loads))

    slot_offsets = []
    row_counts = [0] * n_shards
    byte_offset = 0
    for i, (n_bytes, n_rows) in enumerate(ranges):
        if i not in shard_by_range:
            shard_by_range[i] = min(
                bisect.bisect_right(shard_ends, byte_offset + n_bytes / 2), n_shards - 1
            )
            byte_offset += n_bytes
        slot_offsets.append(row_counts[shard_by_range[i]])
        row_counts[shard_by_range[i]] += n_rows
    return [shard_by_range[i] for i in range(len(ranges))], slot_offsets
