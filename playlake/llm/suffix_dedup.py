"""Exact substring deduplication, using a radix sort of suffixes limited to the window length.

A *window* is the first `window` bytes of a suffix. An MSD radix sort to that depth groups identical windows, and a
window is repeated if and only if its group has at least two members.

Shuffling one row per byte is infeasible, so suffixes are first bucketed by their *anchor* (minimizer), the substring of
the window with the lowest hash. Identical windows have identical anchors, and adjacent windows usually share one, so a
*run* of around a hundred suffixes is shuffled as a single row. If a run is the only one in its bucket, its bytes are
never shuffled. Hashes are used only for bucketing: equality is always checked on the bytes.

A skewed (`crowded`) bucket, such as one for a licence text, is not sorted in a single task. Its runs are deduplicated,
then rebucketed by a longer anchor, and finally by the whole window.
"""

import functools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.llm import arrays
from playlake.operators.joins import join_lookup
from playlake.operators.sizing import get_shuffle_partitions
from playlake.sources.scratch import materialize_large, release

# Anchor length in each pass, as a fraction of the window.
_ANCHOR_SHARES = (0.32, 0.92)
# Anchors are computed in blocks of 2 ** _BLOCK_BITS suffixes.
_BLOCK_BITS = 16
_SUFFIXES_PER_SORT = 1 << 18
_DIGIT_BYTES = 8
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Documents are keyed by id and a hash of id and text, so that rows with null or duplicate ids don't collide.
_DOCUMENT_KEYS = ["id", "version"]
_PASSAGE_KEYS = [*_DOCUMENT_KEYS, "origin"]
_SPANS_SCHEMA = "array<struct<start: long, end: long>>"


def remove_repeats(
    docs: DataFrame, window: int = 400, runs_per_bucket: int = 2000
) -> DataFrame:
    """Remove from each `text` every byte covered by a substring of `window` bytes that also occurs elsewhere.

    Returns, for each row, `doc_id`, `n_bytes`, `spans` (the maximal removed byte ranges, end exclusive) and `kept` (the
    remaining bytes; a span boundary may split a character). All occurrences are removed, within or across documents,
    and they may overlap. `runs_per_bucket` limits how much one task sorts at once and does not affect the result.

    A null text is treated as empty. Texts shorter than the window are unchanged. Rows with a null or duplicate id are
    treated like any other document, so a duplicate row counts as a repeat. Other columns are ignored, and empty input
    gives an empty result.
    """
    if window < 1:
        raise ValueError("the window must hold at least one byte")
    keyed = docs.select(
        "doc_id",
        F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("id"),
        F.xxhash64("doc_id", "text").alias("version"),
        F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("bytes"),
    )
    votes = _compute_repeat_votes(
        keyed.withColumns({"origin": F.lit(0).cast("long"), "copies": F.lit(1)}),
        window,
        runs_per_bucket,
    )
    doc_votes = votes.groupBy(*_DOCUMENT_KEYS).agg(
        F.collect_list(F.struct("start", "n_windows", "vote")).alias("votes")
    )
    with_votes = keyed.join(
        doc_votes.hint("shuffle_hash"), _DOCUMENT_KEYS, "left"
    ).select("doc_id", "bytes", "votes")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return with_votes.mapInArrow(
        functools.partial(_remove_spans, window=window),
        f"doc_id {id_type}, n_bytes long, spans {_SPANS_SCHEMA}, kept binary",
    )


def _compute_repeat_votes(
    passages: DataFrame, window: int, runs_per_bucket: int
) -> DataFrame:
    """Return window ranges with a `vote` of 1 or -1. A window is repeated if the sum of its votes is positive.

    Every run in a skewed bucket is provisionally marked as repeated. If it has no exact duplicate, the vote is
    retracted and the next pass decides. This avoids having to join a pass's results back to all copies of a run.
    """
    votes = []
    for anchor_fraction in _ANCHOR_SHARES:
        runs = _find_shared_runs(
            passages, window, max(1, int(anchor_fraction * window)), runs_per_bucket
        )
        release(passages)
        votes.append(
            materialize_large(
                _find_repeats_in_buckets(runs.where(~F.col("crowded")), window), "votes"
            )
        )
        skewed_runs = runs.where("crowded")
        if skewed_runs.isEmpty():
            release(runs)
            break
        passages = materialize_large(_deduplicate_passages(skewed_runs), "passages")
        votes.append(
            materialize_large(
                _provisional_votes(skewed_runs, passages, window), "votes"
            )
        )
        release(runs)
    else:
        offset = F.explode(F.sequence(F.lit(0), F.length("bytes") - window))
        windows = passages.withColumn("shift", offset).withColumns(
            {
                "origin": F.col("origin") + F.col("shift"),
                "bytes": F.substring("bytes", F.col("shift") + 1, window),
            }
        )
        votes.append(
            materialize_large(
                _provisional_votes(passages, _deduplicate_passages(windows), window),
                "votes",
            )
        )
        release(passages)
    return functools.reduce(DataFrame.unionByName, votes)


def _find_shared_runs(
    passages: DataFrame, window: int, anchor: int, runs_per_bucket: int
) -> DataFrame:
    """Return the runs that share a `bucket` as passages, with `crowded` flagging skewed buckets."""
    eligible = passages.where(F.length("bytes") >= window).select(
        *_PASSAGE_KEYS, "copies", "bytes"
    )
    runs = eligible.mapInArrow(
        functools.partial(_extract_anchored_runs, window=window, anchor=anchor),
        "id long, version long, origin long, bucket long, shift int, n_windows int, weight int",
    )
    runs = materialize_large(runs, "runs")
    sizes = (
        runs.groupBy("bucket")
        .agg(F.sum("weight").alias("size"))
        .where(F.col("size") > 1)
    )
    buckets = materialize_large(
        sizes.select("bucket", (F.col("size") > runs_per_bucket).alias("crowded")),
        "buckets",
    )
    runs_by_passage = (
        join_lookup(runs, buckets, ["bucket"])
        .groupBy(*_PASSAGE_KEYS)
        .agg(
            F.collect_set(F.struct("bucket", "shift", "n_windows", "crowded")).alias(
                "runs"
            )
        )
    )
    runs_by_passage = materialize_large(runs_by_passage, "wanted")
    release(runs, buckets)
    shared_runs = eligible.join(
        runs_by_passage.hint("shuffle_hash"), _PASSAGE_KEYS
    ).mapInArrow(
        functools.partial(_slice_runs, window=window),
        "id long, version long, origin long, copies int, bucket long, crowded boolean, bytes binary",
    )
    shared_runs = materialize_large(shared_runs, "shared")
    release(runs_by_passage)
    return shared_runs


def _deduplicate_passages(passages: DataFrame) -> DataFrame:
    """Return one passage per distinct byte string, with its total `copies` capped at 2."""
    deduped = passages.groupBy("bytes").agg(
        F.min(F.struct(*_PASSAGE_KEYS)).alias("first"), F.sum("copies").alias("n")
    )
    return deduped.select(
        "first.*", F.least("n", F.lit(2)).cast("int").alias("copies"), "bytes"
    )


def _provisional_votes(
    passages: DataFrame, deduped: DataFrame, window: int
) -> DataFrame:
    """Vote 1 for all windows in `passages`, and -1 for those in `deduped` passages that have no duplicate."""

    def to_votes(df: DataFrame, vote: int) -> DataFrame:
        n_windows = (F.length("bytes") - window + 1).alias("n_windows")
        return df.select(
            *_DOCUMENT_KEYS,
            F.col("origin").alias("start"),
            n_windows,
            F.lit(vote).alias("vote"),
        )

    return to_votes(passages, 1).unionByName(
        to_votes(deduped.where(F.col("copies") == 1), -1)
    )


def _find_repeats_in_buckets(runs: DataFrame, window: int) -> DataFrame:
    partitioned = (
        runs.drop("crowded")
        .repartition(get_shuffle_partitions(runs), "bucket")
        .sortWithinPartitions("bucket")
    )
    return partitioned.mapInArrow(
        functools.partial(_find_repeated_windows, window=window),
        "id long, version long, start long, n_windows int, vote int",
    )


def _sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes at each position as a little-endian uint64, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(_DIGIT_BYTES, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def _find_minimizers(
    data: np.ndarray, window: int, anchor: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the position of each window's leftmost minimum-hash anchor, and the hashes of all anchors."""
    covered = _DIGIT_BYTES if anchor >= _DIGIT_BYTES else 1
    hashes = (_sliding_uint64(data) if covered > 1 else data.astype(np.uint64))[
        : len(data) - covered + 1
    ] * _HASH_MULTIPLIER
    hashes ^= hashes >> np.uint64(29)
    while covered < anchor:
        step = min(covered, anchor - covered)
        hashes = (
            hashes[:-step] * (_HASH_MULTIPLIER + np.uint64(2 * covered)) + hashes[step:]
        )
        covered += step
    position_mask = np.uint64((1 << len(data).bit_length()) - 1)
    minima = (hashes & ~position_mask) | np.arange(len(hashes), dtype=np.uint64)
    covered, n_candidates = 1, window - anchor + 1
    while covered < n_candidates:
        step = min(covered, n_candidates - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered += step
    return (minima & position_mask).view(np.int64), hashes


def _extract_anchored_runs(
    batches: Iterable[pa.RecordBatch], window: int, anchor: int
) -> Iterator[pa.RecordBatch]:
    """Yield the runs of each passage. A run that may contain a repeat on its own gets a `weight` of 2."""
    for chunk in arrays.pieces(batches, "bytes"):
        data, bounds = arrays.to_byte_buffer(chunk["bytes"])
        block_runs = [
            _extract_block_runs(data, bounds, block_start, window, anchor)
            for block_start in range(0, len(data) - window + 1, 1 << _BLOCK_BITS)
        ]
        row, start, n_windows, bucket, is_periodic = map(
            np.concatenate, zip(*block_runs)
        )
        yield pa.record_batch(
            {name: chunk[name].take(row) for name in _PASSAGE_KEYS}
            | {
                "bucket": bucket.view(np.int64),
                "shift": (start - bounds[row]).astype(np.int32),
                "n_windows": n_windows.astype(np.int32),
                "weight": np.maximum(
                    chunk["copies"].to_numpy()[row], 1 + is_periodic
                ).astype(np.int32),
            }
        )


def _extract_block_runs(
    data: np.ndarray, bounds: np.ndarray, block_start: int, window: int, anchor: int
) -> tuple:
    # Positions replace the low hash bits, so pad every block to the same length to drop the same number of bits.
    block = np.zeros((1 << _BLOCK_BITS) + window - 1, np.uint8)
    unpadded = data[block_start : block_start + len(block)]
    block[: len(unpadded)] = unpadded
    positions, hashes = _find_minimizers(block, window, anchor)
    position_changes = arrays.run_starts(positions)
    hash_changes = position_changes[
        arrays.run_starts(hashes[positions[position_changes]])
    ]
    passage_edges = np.concatenate([bounds, bounds[1:] - window + 1]) - block_start
    starts = np.union1d(
        hash_changes,
        passage_edges[(passage_edges > 0) & (passage_edges < len(positions))],
    )
    # Only periodic text keeps the same anchor for longer than a window. Split such spans into window-length runs.
    n_parts = -(-np.diff(starts, append=len(positions)) // window)
    starts = np.repeat(starts, n_parts) + window * arrays.concat_ranges(
        np.zeros_like(n_parts), n_parts
    )
    lengths = np.diff(starts, append=len(positions))
    row = np.minimum(
        np.searchsorted(bounds, block_start + starts, "right") - 1, len(bounds) - 2
    )
    in_bounds = block_start + starts + window <= bounds[row + 1]
    row = row[in_bounds]
    starts = starts[in_bounds]
    lengths = lengths[in_bounds]
    is_periodic = positions[starts] != positions[starts + lengths - 1]
    return row, block_start + starts, lengths, hashes[positions[starts]], is_periodic


def _slice_runs(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Explode each passage's `runs` into separate passages. SQL's `substring` would copy a long text once per run."""
    for chunk in arrays.pieces(batches, "bytes"):
        data, bounds = arrays.to_byte_buffer(chunk["bytes"])
        row = chunk["runs"].value_parent_indices().to_numpy()
        bucket, offset, n_windows, is_skewed = chunk["runs"].flatten().flatten()
        starts = bounds[row] + offset.to_numpy()
        # Arrow never releases a memoryview it has converted, so slice the runs from a copy to avoid a leak.
        ends, raw_bytes = starts + n_windows.to_numpy() + window - 1, data.tobytes()
        for run_slice in arrays.slice_by_weight(ends - starts, arrays.CHUNK_BYTES):
            run_bytes = [
                raw_bytes[start:end]
                for start, end in zip(
                    starts[run_slice].tolist(), ends[run_slice].tolist()
                )
            ]
            yield pa.record_batch(
                {name: chunk[name].take(row[run_slice]) for name in _DOCUMENT_KEYS}
                | {
                    "origin": chunk["origin"].to_numpy()[row[run_slice]]
                    + offset[run_slice].to_numpy(),
                    "copies": chunk["copies"].take(row[run_slice]),
                    "bucket": bucket[run_slice],
                    "crowded": is_skewed[run_slice],
                    "bytes": pa.array(run_bytes, pa.binary()),
                }
            )


def find_repeated_suffixes(
    data: np.ndarray, suffixes: np.ndarray, groups: np.ndarray, depth: int
) -> np.ndarray:
    """Return the suffixes whose first `depth` bytes match another in their group. `groups` must be sorted ascending.

    Each pass sorts the groups by their next digit and splits them where it changes. Singleton groups are dropped from
    later passes, and groups whose members all have the same digit are not re-sorted.
    """
    digits = _sliding_uint64(data)
    same_as_prev = np.zeros(len(groups), bool)
    same_as_prev[1:] = groups[1:] == groups[:-1]
    for offset in range(0, depth, _DIGIT_BYTES):
        digit = digits[offset:][suffixes]
        if depth - offset < _DIGIT_BYTES:
            digit &= np.uint64((1 << 8 * (depth - offset)) - 1)
        mismatches = np.flatnonzero(same_as_prev[1:] & (digit[1:] != digit[:-1]))
        if len(mismatches):
            groups = np.cumsum(~same_as_prev)
            needs_sort = np.zeros(groups[-1] + 1, bool)
            needs_sort[groups[mismatches]] = True
            to_sort = np.flatnonzero(needs_sort[groups])
            order = to_sort[np.lexsort((digit[to_sort].byteswap(), groups[to_sort]))]
            suffixes[to_sort], digit[to_sort] = suffixes[order], digit[order]
            same_as_prev[1:] &= digit[1:] == digit[:-1]
        if len(mismatches) or not offset:
            has_match = same_as_prev | np.roll(same_as_prev, -1)
            suffixes = suffixes[has_match]
            same_as_prev = same_as_prev[has_match]
    return suffixes


def _find_repeated_windows(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield a vote of 1 for each range of windows that are repeated within their bucket."""
    for batch, bucket_bounds in arrays.rebatch_by_group(batches, ["bucket"]):
        encoded = batch["bytes"].dictionary_encode()
        data, bounds = arrays.to_byte_buffer(encoded.dictionary)
        codes = encoded.indices.to_numpy()
        n_windows = np.diff(bounds) - window + 1
        # Identical runs are sorted only once. They share a bucket, so the distinct runs are also in bucket order.
        bucket = np.empty(len(n_windows), np.int64)
        bucket[codes] = arrays.owners(bucket_bounds)
        has_duplicate = np.bincount(codes, batch["copies"].to_numpy()) > 1
        is_repeated = np.zeros(len(data) + 1, np.int8)
        is_repeated[
            arrays.concat_ranges(bounds[:-1][has_duplicate], n_windows[has_duplicate])
        ] = 1

        to_sort = np.flatnonzero(np.bincount(bucket, ~has_duplicate)[bucket] > 0)
        bucket_starts = np.r_[arrays.run_starts(bucket[to_sort]), len(to_sort)]
        for bucket_slice in arrays.slice_by_weight(
            np.diff(np.r_[0, np.cumsum(n_windows[to_sort])][bucket_starts]),
            _SUFFIXES_PER_SORT,
        ):
            runs = to_sort[
                bucket_starts[bucket_slice.start] : bucket_starts[bucket_slice.stop]
            ]
            low, high = bounds[runs[0]], bounds[runs[-1] + 1]
            suffixes = arrays.concat_ranges(bounds[runs] - low, n_windows[runs])
            groups = np.repeat(bucket[runs], n_windows[runs])
            is_repeated[
                low + find_repeated_suffixes(data[low:high], suffixes, groups, window)
            ] = 1

        transitions = np.diff(is_repeated, prepend=np.int8(0))
        starts = np.union1d(
            np.flatnonzero(transitions == 1), bounds[:-1][is_repeated[bounds[:-1]] == 1]
        )
        ends = np.union1d(
            np.flatnonzero(transitions == -1),
            bounds[1:][is_repeated[bounds[1:] - 1] == 1],
        )
        range_offsets = np.searchsorted(starts, bounds)
        n_ranges = np.diff(range_offsets)[codes]
        row, range_ids = np.repeat(
            np.arange(len(batch)), n_ranges
        ), arrays.concat_ranges(range_offsets[codes], n_ranges)
        yield pa.record_batch(
            {name: batch[name].take(row) for name in _DOCUMENT_KEYS}
            | {
                "start": batch["origin"].to_numpy()[row]
                + starts[range_ids]
                - bounds[codes[row]],
                "n_windows": (ends - starts)[range_ids].astype(np.int32),
                "vote": np.ones(len(row), np.int32),
            }
        )


def _compute_removal_spans(
    votes: pa.StructArray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    start, n_windows, vote = (field.to_numpy() for field in votes.flatten())
    endpoints, inverse = np.unique(np.r_[start, start + n_windows], return_inverse=True)
    repeated = np.flatnonzero(np.cumsum(np.bincount(inverse, np.r_[vote, -vote])) > 0)
    return arrays.merge_spans(endpoints[repeated], endpoints[repeated + 1] + window - 1)


def _remove_spans(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    spans_type = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
    for chunk in arrays.pieces(batches, "bytes"):
        texts = chunk["bytes"].to_pylist()
        n_bytes = np.fromiter(map(len, texts), np.int64)
        spans = [[] for _ in texts]
        for row in np.flatnonzero(
            chunk["votes"].is_valid().to_numpy(zero_copy_only=False)
        ):
            starts, ends = (
                offsets.tolist()
                for offsets in _compute_removal_spans(
                    chunk["votes"][row].values, window
                )
            )
            spans[row] = list(zip(starts, ends))
            texts[row] = b"".join(
                texts[row][a:b] for a, b in zip([0, *ends], [*starts, None])
            )
        yield pa.record_batch(
            [
                chunk["doc_id"],
                pa.array(n_bytes),
                pa.array(spans, spans_type),
                pa.array(texts, pa.binary()),
            ],
            names=["doc_id", "n_bytes", "spans", "kept"],
        )
