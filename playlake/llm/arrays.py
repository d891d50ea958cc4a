"""NumPy and Arrow helpers for processing record batches in bounded-size chunks on executors."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Approximate bytes of text processed at a time, chosen so that the derived arrays fit in the CPU cache.
CHUNK_BYTES = 1 << 21


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and each text's start offset, followed by the total length. Nulls count as empty."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose total weight, excluding the last element, is less than `limit`."""
    if len(weights):
        boundaries = [
            *run_starts((np.cumsum(weights) - weights) // limit).tolist(),
            len(weights),
        ]
        yield from map(slice, boundaries, boundaries[1:])


def text_slices(texts: pa.Array) -> Iterator[slice]:
    """Return slices of about `CHUNK_BYTES`. Texts are never split, so a long text produces a larger slice."""
    return slice_by_weight(
        pc.fill_null(pc.binary_length(texts), 0).to_numpy().astype(np.int64),
        CHUNK_BYTES,
    )


def pieces(batches: Iterable[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks using the `text_slices` of `column`."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in text_slices(batch[column])
    )


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch input sorted by numeric `keys` so that no group spans two batches. Yield each with its group offsets."""
    pending = None
    for batch in batches:
        pending = batch if pending is None else pa.concat_batches([pending, batch])
        starts = run_starts(*(pending[key].to_numpy() for key in keys))
        if len(starts) > 1:
            yield pending[: starts[-1]], starts
            pending = pending[starts[-1] :]
    if pending is not None and len(pending):
        yield pending, np.array([0, len(pending)])


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_start)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges given by `starts` and `lengths`."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def owners(offsets: np.ndarray) -> np.ndarray:
    """Map each position below the last offset to the index of the interval that contains it."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans."""
    if not len(starts):
        return starts, ends
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_new_span = np.r_[True, starts[1:] > max_ends[:-1]]
    return starts[is_new_span], max_ends[np.r_[is_new_span[1:], True]]


def combine_hashes(hashes: np.ndarray, next_hashes: np.ndarray) -> np.ndarray:
    """Extend each 64-bit sequence hash with the hash of the next element."""
    return hashes * np.uint64(0x9E3779B97F4A7C15) + next_hashes


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mix of unsigned 64-bit values."""
    mixed = values >> np.uint64(30)
    mixed ^= values
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def union_sets(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union each pair (a, b) in the union-find array `roots` and return the smallest member of each element's set."""
    roots = roots.copy()
    while (unmerged := roots[a] != roots[b]).any():
        a, b = a[unmerged], b[unmerged]
        np.minimum.at(
            roots, np.maximum(roots[a], roots[b]), np.minimum(roots[a], roots[b])
        )
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def argsort_runs(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the stable argsort of `hashes` and the start of each run of equal hashes in sorted order."""
    # Sorting values is several times faster than argsort, so pack the indices into the low bits.
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    packed = hashes & ~index_mask
    packed |= np.arange(len(hashes), dtype=np.uint64)
    packed.sort()
    packed &= index_mask
    order = packed.view(np.int64)
    sorted_hashes = hashes[order]
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        order = order[np.argsort(sorted_hashes, kind="stable")]
        sorted_hashes = hashes[order]
    return order, run_starts(sorted_hashes)


def factorise(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first index of each distinct hash, in hash order, and a dense integer code for every element."""
    (order, starts), codes = argsort_runs(hashes), np.zeros(len(hashes), np.int64)
    codes[starts[1:]] = 1
    codes[order] = np.cumsum(codes)
    return order[starts], codes


def find_sorted(
    sorted_keys: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Look up `hashes` in the sorted, distinct `sorted_keys` and return the indices of the matches in each."""
    # Bin by the high bits. Most bins hold at most one key, which avoids a binary search.
    bits = min(len(sorted_keys).bit_length() + 5, len(hashes).bit_length() + 1)
    key_bins, bins = (
        (values >> np.uint64(64 - bits)).view(np.int64)
        for values in (sorted_keys, hashes)
    )
    bin_sizes = np.bincount(key_bins, minlength=1 << bits)
    candidates = np.flatnonzero((bin_sizes > 0)[bins])
    hashes, bins = hashes[candidates], bins[candidates]
    key_indices = (np.cumsum(bin_sizes) - 1)[bins]
    collisions = np.flatnonzero((bin_sizes > 1)[bins])
    key_indices[collisions] = (
        np.searchsorted(sorted_keys, hashes[collisions], "right") - 1
    )
    found = sorted_keys[key_indices] == hashes
    return candidates[found], key_indices[found]


def group_indices_by_value(values: np.ndarray) -> list[np.ndarray]:
    """Return the indices of each distinct value, in ascending value order. Values must be small non-negative integers."""
    # Downcast because NumPy uses radix sort for narrow integer types.
    downcast = values.astype(np.min_scalar_type(values.max(initial=0)))
    order = np.argsort(downcast, kind="stable")
    return np.split(order, run_starts(downcast[order]))[1:]
