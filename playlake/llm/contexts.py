"""Extract n-gram contexts from a corpus and partition them into buckets for an n-gram model.

Tokens are partitioned by the last word of their context, so a context and all its extensions land in the same task. To
handle skew, high-frequency contexts (and always the empty context) are *shared* across buckets: their tokens are
partitioned by the next older word, falling back to token position. This bounds the bucket size regardless of how common
a word or phrase is.

Words are represented by 64-bit hashes, and the most frequent ones by compact IDs to reduce shuffle size. The frequent
words and shared contexts are chosen from a sample, which affects only the partitioning, not the results.
"""

import functools
import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.llm import arrays
from playlake.llm.parcels import UINT16_MAX
from playlake.llm.words import hash_words
from playlake.operators.membership import join_sparse
from playlake.sources.scratch import materialize_large, release

_END, _START, _FIRST_WORD = 0, 1, 2
# A context is shared if its token count exceeds tokens_per_bucket divided by this value.
_CONTEXTS_PER_BUCKET = 3
# Shared contexts are sent to every task, so keep only this many of the most frequent.
_MAX_SHARED_CONTEXTS = 1 << 20
_POSITION_BITS = 18
_BYTES_PER_TOKEN = 6
_SAMPLES_PER_BUCKET = 24


@dataclass(frozen=True)
class Vocabulary:
    """Hash table from word hashes to compact IDs, indexed by the high bits. Collisions keep the most frequent word."""

    hashes: np.ndarray
    numbers: np.ndarray

    @classmethod
    def of(cls, hashes_by_frequency: np.ndarray) -> "Vocabulary":
        hashes, word_ids = (
            np.zeros(1 << _POSITION_BITS, dtype) for dtype in (np.uint64, np.uint16)
        )
        slots, ranks = np.unique(
            hashes_by_frequency >> np.uint64(64 - _POSITION_BITS), return_index=True
        )
        hashes[slots], word_ids[slots] = hashes_by_frequency[ranks], ranks + _FIRST_WORD
        return cls(hashes, word_ids)

    def shortened(self, hashes: np.ndarray) -> np.ndarray:
        slots = (hashes >> np.uint64(64 - _POSITION_BITS)).view(np.int64)
        return np.where(self.hashes[slots] == hashes, self.numbers[slots], hashes)

    def n_grams(
        self, texts: pa.Array, order: int
    ) -> tuple[list[np.ndarray], np.ndarray]:
        """Return the n-gram columns (the token, then its preceding words, nearest first) and each token's text index."""
        hashes, bounds = hash_words(texts)
        columns = [
            np.insert(self.shortened(np.maximum(hashes, UINT16_MAX)), bounds[1:], _END)
        ]
        bounds += np.arange(len(bounds))
        for _ in range(order - 1):
            columns.append(np.roll(columns[-1], 1))
            columns[-1][bounds[:-1]] = _START
        return columns, arrays.owners(bounds)


def context_keys(history: Sequence[np.ndarray], n_tokens: int) -> list[np.ndarray]:
    """Hash each token's preceding words into 64-bit context keys, one array per context length starting at zero."""
    keys = [np.ones(n_tokens, np.uint64)]
    for words in history:
        keys.append(arrays.mix64(arrays.combine_hashes(keys[-1], words)))
    return keys


@dataclass(frozen=True)
class ContextLayout:
    """Partitioning plan for the shared contexts, sorted by `keys`.

    For each context, `depths` holds its length in words, `paths` the keys of its shorter contexts, `n_tokens` its
    estimated token count, and `ways` the number of splits for its tokens.
    """

    vocabulary: Vocabulary
    n_buckets: int
    keys: np.ndarray
    depths: np.ndarray
    paths: np.ndarray
    n_tokens: np.ndarray
    ways: np.ndarray

    def parents(self) -> np.ndarray:
        """Return the index of each shared context's parent (oldest word dropped), or -1 for the empty context."""
        parent_keys = self.paths[self.depths - 1, np.arange(len(self.keys))]
        return np.where(self.depths > 0, np.searchsorted(self.keys, parent_keys), -1)

    def longest_shared(self, keys: Sequence[np.ndarray]) -> np.ndarray:
        """Return the index of each token's longest shared context, given the tokens' `context_keys`."""
        longest_idx = np.full(len(keys[0]), self.depths.argmin())
        token_idx = np.arange(len(keys[0]))
        for depth_keys in keys[1 : self.depths.max() + 1]:
            matched, context_idx = arrays.find_sorted(self.keys, depth_keys[token_idx])
            token_idx = token_idx[matched]
            longest_idx[token_idx] = context_idx
        return longest_idx

    def shortest_own(
        self, keys: Sequence[np.ndarray], shared: np.ndarray, fallback: np.ndarray
    ) -> np.ndarray:
        """Return the key of each token's context one word longer than its `longest_shared`, or `fallback` if none."""
        depths = self.depths[shared]
        for depth, extended_keys in enumerate(keys[1:]):
            fallback = np.where(depths == depth, extended_keys, fallback)
        return fallback

    def buckets(self, keys: Sequence[np.ndarray], positions: np.ndarray) -> np.ndarray:
        """Return each token's bucket. Tokens whose contexts are all shared are salted with `positions`."""
        shared = self.longest_shared(keys)
        salt = self.shortest_own(keys, shared, positions)
        return (
            (self.keys[shared] >> np.uint64(1)) + salt % self.ways[shared]
        ) % np.uint64(self.n_buckets)


def plan_layout(texts: DataFrame, order: int, tokens_per_bucket: int) -> ContextLayout:
    """Plan the bucket layout for `texts` (`id`, binary `text`). Data collected to the driver has a fixed size limit."""
    history_cols = [f"word{n}" for n in range(1, max(order, 2))]
    sample = _sample_by_size(
        texts, _BYTES_PER_TOKEN * tokens_per_bucket / _SAMPLES_PER_BUCKET
    )
    schema = ", ".join(
        ["depth long", *(f"{name} long" for name in history_cols), "n double"]
    )
    counts = sample.mapInArrow(
        functools.partial(_count_contexts, names=history_cols), schema
    )
    counts = materialize_large(
        counts.groupBy("depth", *history_cols).agg(F.sum("n").alias("n")), "contexts"
    )
    # A context is at least as frequent as its extensions, so it sorts before them.
    by_frequency = [F.desc("n"), "depth", *history_cols]
    top_words = counts.where(
        (F.col("depth") == 1) & (F.col("word1") != _START)
    ).orderBy(*by_frequency)
    top_words = top_words.limit(UINT16_MAX - _FIRST_WORD).select("word1").toArrow()
    skew_threshold = tokens_per_bucket / _CONTEXTS_PER_BUCKET
    shared = counts.where(
        (F.col("depth") < order) & (F.col("n") > skew_threshold)
    ).orderBy(*by_frequency)
    shared = shared.limit(_MAX_SHARED_CONTEXTS).toArrow()
    total_tokens = counts.where(F.col("depth") == 1).agg(F.sum("n")).first()[0] or 1
    release(sample, counts)

    vocabulary = Vocabulary.of(top_words["word1"].to_numpy().view(np.uint64))
    depths = np.r_[0, shared["depth"].to_numpy()]
    n_tokens = np.r_[total_tokens, shared["n"].to_numpy()]
    history = [
        vocabulary.shortened(np.r_[0, shared[name].to_numpy()].view(np.uint64))
        for name in history_cols[: order - 1]
    ]
    paths = np.array(context_keys(history, len(depths)))
    n_buckets = math.ceil(total_tokens / tokens_per_bucket)
    keys = paths[depths, np.arange(len(depths))]
    n_splits = np.r_[n_buckets, np.ceil(n_tokens[1:] / skew_threshold)]
    idx = np.argsort(keys)
    return ContextLayout(
        vocabulary,
        n_buckets,
        keys[idx],
        depths[idx],
        paths[:, idx],
        n_tokens[idx],
        n_splits[idx].astype(np.uint64),
    )


def _sample_by_size(texts: DataFrame, bytes_per_sample: float) -> DataFrame:
    """Sample texts in proportion to size, duplicates included. `weight` is the number of texts each row represents."""
    hashed = texts.select(F.xxhash64("id", "text").alias("print"), "text")
    size = F.sum(F.coalesce(F.length("text"), F.lit(0)) + _BYTES_PER_TOKEN)
    rates = hashed.groupBy("print").agg(
        F.ceil(bytes_per_sample / size).alias("odds"), F.count("*").alias("copies")
    )
    sampled_keys = rates.where(F.pmod("print", "odds") == 0).select(
        "print", (F.col("odds") * F.col("copies")).alias("weight")
    )
    sampled_keys = materialize_large(sampled_keys, "drawn")
    sample = materialize_large(
        join_sparse(hashed, sampled_keys, ["print"])
        .distinct()
        .select("text", "weight"),
        "sample",
    )
    release(sampled_keys)
    return sample


def _count_contexts(
    batches: Iterable[pa.RecordBatch], names: list[str]
) -> Iterator[pa.RecordBatch]:
    empty_vocabulary = Vocabulary.of(np.zeros(0, np.uint64))
    for batch in arrays.pieces(batches, "text"):
        (_, *history), text_idx = empty_vocabulary.n_grams(
            batch["text"], len(names) + 1
        )
        weights = batch["weight"].to_numpy()[text_idx]
        for depth, keys in enumerate(context_keys(history, len(text_idx))[1:], 1):
            unique_idx, codes = arrays.factorise(keys)
            words = {
                name: history[n][unique_idx].view(np.int64) * (n < depth)
                for n, name in enumerate(names)
            }
            yield pa.record_batch(
                {
                    "depth": np.full(len(unique_idx), depth),
                    **words,
                    "n": np.bincount(codes, weights),
                }
            )
