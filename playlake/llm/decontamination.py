"""Detect benchmark passages in documents using a prefix-filtered containment join (Xiao et al., 2008).

Each window of consecutive words in a benchmark item is a set of shingles, and a document matches if it contains all of
them at the same relative positions. With shingles ordered by corpus frequency, full containment needs a prefix of only
one token: the window's rarest shingle. The first pass counts the benchmark's shingles across all documents. The second
joins the documents to the prefix tokens, prunes candidates with length and position filters, and verifies the rest
word by word.

The benchmark is split into blocks with a bounded word count, which are sent to the tasks one at a time.
"""

import functools
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake.llm import arrays
from playlake.llm.columns import lower_ascii, unique_column_name
from playlake.llm.words import PUNCTUATION_TABLE, split_words
from playlake.sources.scratch import materialize, release

_SHINGLE_WORDS = 3
# Bits per word ID. IDs start at 1 in each block, and a shingle packs into a 64-bit integer without collisions.
_WORD_BITS = 21
_FILTER_BITS = 22
_CANDIDATES_PER_CHECK = 1 << 20
_WINDOWS_PER_CHUNK = 1000
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_OVERLAP_SCHEMA = "struct<n_words: long, n_hit: long, spans: array<struct<start: long, end: long>>, items: array<string>>"


def _encode_shingles(word_ids: np.ndarray, size: int) -> np.ndarray:
    """Pack the `size` word IDs starting at each position into a single integer."""
    padded = np.r_[word_ids, np.zeros(size, np.int64)]
    return sum(padded[k : k + len(word_ids)] << (_WORD_BITS * k) for k in range(size))


class _BenchmarkBlock:
    """Benchmark chunks (`item_id`, `text`) encoded as word IDs, with each window's start, length and chunk index."""

    def __init__(self, chunks: pa.Table, window: int):
        words = split_words(chunks["text"].combine_chunks())
        if len(words.vocabulary) >> _WORD_BITS:
            raise ValueError(
                "a block has too many different words; lower words_per_block"
            )
        self.numbers = {
            word: word_id for word_id, word in enumerate(words.vocabulary, 1)
        }
        self.words = words.codes.astype(np.int64) + 1
        self.item_ids = chunks["item_id"].to_pylist()
        n_windows = np.maximum(words.counts - window + 1, 1)
        self.starts = arrays.concat_ranges(words.bounds[:-1], n_windows)
        self.piece = np.repeat(np.arange(len(chunks)), n_windows)
        self.lengths = np.minimum(words.counts, window)[self.piece]

    def shingles_by_offset(self) -> Iterator[np.ndarray]:
        """Yield every window's shingle at each offset, repeating the last shingle once a window is exhausted.

        A window shorter than `_SHINGLE_WORDS` is a single shingle.
        """
        shingles = _encode_shingles(self.words, _SHINGLE_WORDS)
        sizes = np.minimum(self.lengths, _SHINGLE_WORDS)
        for offset in range((self.lengths - sizes).max(initial=0) + 1):
            positions = self.starts + np.minimum(offset, self.lengths - sizes)
            yield shingles[positions] & (
                np.iinfo(np.int64).max >> (_WORD_BITS * (_SHINGLE_WORDS - sizes))
            )


class _ShingleLookup:
    """Search texts for sorted, distinct shingles. A single-hash Bloom filter rejects most non-matches early."""

    def __init__(self, tokens: np.ndarray, word_to_id: dict[bytes, int]):
        self.tokens, self.numbers = tokens, word_to_id
        self.sizes = np.unique(
            sum(tokens >> (_WORD_BITS * k) > 0 for k in range(_SHINGLE_WORDS))
        ).tolist()

    @functools.cached_property
    def _may_hold(self) -> np.ndarray:
        bloom_filter = np.zeros(1 << _FILTER_BITS, bool)
        bloom_filter[self._slots(self.tokens)] = True
        return bloom_filter

    @staticmethod
    def _slots(tokens: np.ndarray) -> np.ndarray:
        return (
            arrays.combine_hashes(tokens.view(np.uint64), 0)
            >> np.uint64(64 - _FILTER_BITS)
        ).view(np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the word IDs (0 for out-of-vocabulary words) and the text boundaries."""
        words = split_words(texts, PUNCTUATION_TABLE)
        word_ids = np.fromiter(
            (self.numbers.get(word, 0) for word in words.vocabulary),
            np.int64,
            len(words.vocabulary),
        )
        return word_ids[words.codes], words.bounds

    def find(self, word_ids: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the start positions of matches in `word_ids` and the indices of the matching tokens."""
        for size in self.sizes:
            shingles = _encode_shingles(word_ids, size)
            positions = np.flatnonzero(self._may_hold[self._slots(shingles)])
            positions = positions[shingles[positions] >> (_WORD_BITS * (size - 1)) > 0]
            token_idx = np.minimum(
                np.searchsorted(self.tokens, shingles[positions]), len(self.tokens) - 1
            )
            is_match = self.tokens[token_idx] == shingles[positions]
            yield positions[is_match], token_idx[is_match]

    def count(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(self.tokens), np.int64)
        for batch in arrays.pieces(batches, "text"):
            for _, token_idx in self.find(self.encode(batch["text"])[0]):
                np.add.at(counts, token_idx, 1)
        seen = np.flatnonzero(counts)
        yield pa.record_batch({"token": seen, "n": counts[seen]})


class _PrefixIndex:
    """Inverted index of a block's windows, keyed by rarest shingle according to the corpus `frequencies`."""

    def __init__(
        self, block: _BenchmarkBlock, shingles: np.ndarray, frequencies: np.ndarray
    ):
        self.block = block
        self.offsets = np.zeros_like(block.starts)
        prefix = np.zeros_like(block.starts)
        min_frequency = np.full(len(prefix), np.iinfo(np.int64).max)
        for offset, tokens in enumerate(block.shingles_by_offset()):
            frequency = frequencies[np.searchsorted(shingles, tokens)]
            is_rarer = frequency < min_frequency
            self.offsets[is_rarer], prefix[is_rarer], min_frequency[is_rarer] = (
                offset,
                tokens[is_rarer],
                frequency[is_rarer],
            )
        # Skip windows containing a shingle that is absent from the corpus, since they cannot match.
        candidates = np.flatnonzero(min_frequency > 0)
        self.postings = candidates[np.argsort(prefix[candidates], kind="stable")]
        group_starts = arrays.run_starts(prefix[self.postings])
        self.prefixes = _ShingleLookup(
            prefix[self.postings[group_starts]], block.numbers
        )
        self.first_posting, self.n_postings = group_starts, np.diff(
            group_starts, append=len(self.postings)
        )

    def occurrences(
        self, word_ids: np.ndarray, bounds: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the text index, start position and window index of every match, in batches each sorted by text index."""
        block = self.block
        for positions, token_idx in self.prefixes.find(word_ids):
            n_candidates = self.n_postings[token_idx]
            for batch in arrays.slice_by_weight(n_candidates, _CANDIDATES_PER_CHECK):
                window_idx = self.postings[
                    arrays.concat_ranges(
                        self.first_posting[token_idx[batch]], n_candidates[batch]
                    )
                ]
                position = np.repeat(positions[batch], n_candidates[batch])
                text_idx = np.searchsorted(bounds, position, "right") - 1
                start = position - self.offsets[window_idx]
                length = block.lengths[window_idx]
                long_enough = bounds[text_idx + 1] - bounds[text_idx] >= length
                in_bounds = (start >= bounds[text_idx]) & (
                    start + length <= bounds[text_idx + 1]
                )
                matches = np.flatnonzero(long_enough & in_bounds)
                for k in range(length.max()):
                    offset = np.minimum(k, length[matches] - 1)
                    matches = matches[
                        block.words[block.starts[window_idx[matches]] + offset]
                        == word_ids[start[matches] + offset]
                    ]
                yield text_idx[matches], start[matches], window_idx[matches]

    def match(self, texts: pa.Array, prior_overlaps: list[dict | None]) -> list[dict]:
        """Return each text's overlap with this block, merged with `prior_overlaps` from earlier blocks."""
        word_ids, bounds = self.prefixes.encode(texts)
        spans = [
            [(span["start"], span["end"]) for span in prior["spans"]] if prior else []
            for prior in prior_overlaps
        ]
        items = [set(prior["items"] if prior else ()) for prior in prior_overlaps]
        for text_idx, start, window_idx in self.occurrences(word_ids, bounds):
            group_starts = arrays.run_starts(text_idx).tolist()
            for group in map(slice, group_starts, [*group_starts[1:], None]):
                row = text_idx[group.start]
                starts = start[group] - bounds[row]
                spans[row] += _merge_spans(
                    starts, starts + self.block.lengths[window_idx[group]]
                )
                items[row].update(
                    self.block.item_ids[chunk]
                    for chunk in np.unique(self.block.piece[window_idx[group]])
                )
        spans = [
            row_spans and _merge_spans(*np.array(row_spans).T) for row_spans in spans
        ]
        return [
            {
                "n_words": n,
                "n_hit": sum(end - start for start, end in row_spans),
                "spans": row_spans,
                "items": sorted(ids - {None}),
            }
            for n, row_spans, ids in zip(np.diff(bounds).tolist(), spans, items)
        ]

    def overlap(self, text: Column, prior_overlap: Column) -> Column:
        @F.arrow_udf(_OVERLAP_SCHEMA)
        def benchmark_overlap(texts: pa.Array, prior_overlaps: pa.Array) -> pa.Array:
            results = (
                self.match(texts[rows], prior_overlaps[rows].to_pylist())
                for rows in arrays.text_slices(texts)
            )
            return pa.array(
                [overlap for batch in results for overlap in batch], prior_overlaps.type
            )

        return benchmark_overlap(text.cast("binary"), prior_overlap)


def _merge_spans(starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    return list(
        zip(*(endpoints.tolist() for endpoints in arrays.merge_spans(starts, ends)))
    )


def _chunk_benchmark(benchmark: DataFrame, window: int) -> DataFrame:
    """Deduplicate benchmark items and split long ones into overlapping chunks, with each window in exactly one chunk."""
    words = F.regexp_extract_all(lower_ascii(F.col("text")), F.lit(_WORD_PATTERN), 0)
    items = benchmark.select(
        F.col("item_id").cast("string"), words.alias("words")
    ).where(F.size("words") > 0)
    starts = F.sequence(
        F.lit(1),
        F.greatest(F.size("words") - window + 1, F.lit(1)),
        F.lit(_WINDOWS_PER_CHUNK),
    )
    chunk_words = F.explode(
        F.transform(
            starts,
            lambda start: F.slice("words", start, _WINDOWS_PER_CHUNK + window - 1),
        )
    )
    chunks = items.select("item_id", chunk_words.alias("words"))
    return chunks.select(
        "item_id", F.array_join("words", " ").alias("text"), F.size("words").alias("n")
    ).distinct()


def _build_prefix_index(
    docs: DataFrame, chunks: DataFrame, window: int
) -> _PrefixIndex:
    block = _BenchmarkBlock(
        chunks.select("item_id", F.col("text").cast("binary")).toArrow(), window
    )
    shingles = functools.reduce(
        np.union1d, block.shingles_by_offset(), np.zeros(0, np.int64)
    )
    texts = docs.select(F.col("text").cast("binary"))
    counts = texts.mapInArrow(
        _ShingleLookup(shingles, block.numbers).count, "token long, n long"
    )
    totals = counts.groupBy("token").agg(F.sum("n").alias("n")).toArrow()
    frequencies = np.zeros(len(shingles), np.int64)
    frequencies[totals["token"].to_numpy()] = totals["n"].to_numpy()
    return _PrefixIndex(block, shingles, frequencies)


def with_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    name: str = "overlap",
    window: int = 13,
    words_per_block: int = 1_000_000,
) -> DataFrame:
    """Add a struct column `name` to `docs` describing each `text`'s overlap with `benchmark` (`item_id`, `text`).

    The fields are `n_words`, `n_hit` (words covered by a matching window), `spans` (merged ranges of those words, end
    exclusive) and `items` (distinct IDs of the matching items, as sorted strings). A window is `window` consecutive
    words of an item, or the whole item if it is shorter. Words are runs of ASCII letters, digits and non-ASCII
    characters, with A-Z lowercased. `words_per_block` limits the data sent to each task and does not affect the result.
    If the benchmark fits in one block, the documents are not shuffled.

    Null and empty texts have no words in either input. Items with a null ID count toward `n_hit` and `spans` but are
    omitted from `items`; duplicate items count once. Long texts and items are not truncated. Rows are evaluated
    independently of their IDs, and duplicate rows are preserved. An empty benchmark produces no matches, and empty
    `docs` produce an empty result. An existing column `name` is replaced, and all other columns are preserved.
    """
    if window < 1 or words_per_block < 1:
        raise ValueError("a window and a block must hold at least one word")
    chunks = materialize(_chunk_benchmark(benchmark, window), "benchmark")
    n_blocks = math.ceil((chunks.agg(F.sum("n")).first()[0] or 1) / words_per_block)
    block_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))
    indexes = (
        _build_prefix_index(docs, chunks.where(block_id == i), window)
        for i in range(n_blocks)
    )

    # Materialize the matches for all but the last block, keyed by text digest, so only one join is needed.
    text = F.col("text")
    prior_overlap = F.lit(None).cast(_OVERLAP_SCHEMA)
    digest = F.sha2(F.col("text").cast("binary"), 256)
    match_dfs = []
    for _ in range(n_blocks - 1):
        overlaps = docs.select(
            digest.alias("digest"),
            next(indexes).overlap(text, prior_overlap).alias("found"),
        )
        match_dfs.append(
            materialize(overlaps.where(F.col("found.n_hit") > 0).distinct(), "hits")
        )
    join_key = unique_column_name(docs, "digest")
    prior_col = unique_column_name(docs, "found")
    if match_dfs:
        agg_exprs = [
            F.flatten(F.collect_list(f"found.{field}")) for field in ("spans", "items")
        ]
        merged = functools.reduce(DataFrame.unionByName, match_dfs).groupBy(
            F.col("digest").alias(join_key)
        )
        merged = materialize(
            merged.agg(
                F.struct(F.lit(0), F.lit(0), *agg_exprs)
                .cast(_OVERLAP_SCHEMA)
                .alias(prior_col)
            ),
            "hits",
        )
        joined = docs.join(merged, digest == F.col(join_key), "left")
        prior_overlap = F.col(prior_col)
    else:
        joined = docs
    result = joined.withColumn(name, next(indexes).overlap(text, prior_overlap))
    release(chunks, *match_dfs)
    return result.drop(*{join_key, prior_col} - {name})


def is_contaminated(overlap: Column, percent: int = 5) -> Column:
    """Return whether the overlap covers at least one word and at least `percent` percent of the document's words."""
    return (overlap["n_hit"] > 0) & (
        100 * overlap["n_hit"] >= percent * overlap["n_words"]
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, percent: int = 5
) -> DataFrame:
    """Filter out contaminated rows, preserving all input columns."""
    overlap_col = unique_column_name(docs, "overlap")
    return (
        with_overlap(docs, benchmark, overlap_col, window)
        .where(~is_contaminated(F.col(overlap_col), percent))
        .drop(overlap_col)
    )
