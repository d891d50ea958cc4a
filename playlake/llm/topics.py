"""Topic clustering of unlabelled documents with spherical k-means on hashed TF-IDF vectors (Dhillon and Modha, 2001).

Each text is read once and encoded as a bag of hashed words with their counts. Document frequencies and k-means updates
are sums over all bags, for which each task emits one fixed-size partial aggregate. A bounded sample is used only to
initialize the centroids.
"""

import functools
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.llm import arrays
from playlake.llm.words import PUNCTUATION_TABLE, hash_words
from playlake.sources.scratch import materialize, release

_FEATURE_BITS = 13
N_FEATURES = 1 << _FEATURE_BITS
# Each bag entry is 16 bits: the feature index in the high bits and floor(log2(count)) in the low bits.
_COUNT_BITS = 16 - _FEATURE_BITS
_N_STARTS, _STEPS_PER_START = 8, 12
_SAME_DIRECTION_COSINE = 0.9999


def bags(texts: pa.Array) -> pa.Array:
    """Encode each full text as a binary bag of words, split on ASCII punctuation and whitespace. Nulls give empty bags."""
    hashes, word_offsets = hash_words(texts, PUNCTUATION_TABLE)
    keys = np.sort(
        arrays.owners(word_offsets) << _FEATURE_BITS
        | (hashes >> np.uint64(64 - _FEATURE_BITS)).view(np.int64)
    )
    starts = arrays.run_starts(keys)
    log_counts = np.minimum(
        np.frexp(np.diff(starts, append=len(keys)))[1] - 1, (1 << _COUNT_BITS) - 1
    )
    entries = (keys[starts] << _COUNT_BITS | log_counts).astype("<u2")
    byte_offsets = 2 * np.searchsorted(
        keys[starts], np.arange(len(word_offsets)) << _FEATURE_BITS
    ).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(texts),
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(entries)],
    )


class _Vectors(NamedTuple):
    """Sparse unit vectors in CSR layout: the entries of row `i` span `bounds[i]:bounds[i + 1]`."""

    features: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, bags: pa.Array, idf: np.ndarray) -> "_Vectors":
        data, offsets = arrays.to_byte_buffer(bags)
        entries = data.view("<u2")
        rows = arrays.owners(offsets // 2)
        features = (entries >> _COUNT_BITS).astype(np.int64)
        values = (1 + (entries & (1 << _COUNT_BITS) - 1)) * idf[features]
        return cls(
            features,
            (values / np.sqrt(np.bincount(rows, values**2))[rows]).astype(np.float32),
            offsets // 2,
        )

    def dense(self) -> np.ndarray:
        matrix = np.zeros((len(self.bounds) - 1, N_FEATURES), np.float32)
        matrix[arrays.owners(self.bounds), self.features] = self.values
        return matrix

    def nearest(self, centroids: np.ndarray) -> np.ndarray:
        """Return the index of each row's nearest centroid, or -1 for an empty row. Ties go to the lowest index."""
        labels = np.full(len(self.bounds) - 1, -1)
        is_nonempty = np.diff(self.bounds) > 0
        if len(centroids) and is_nonempty.any():
            row_starts = self.bounds[:-1][is_nonempty]
            cosines = [
                np.add.reduceat(centroid.take(self.features) * self.values, row_starts)
                for centroid in centroids
            ]
            labels[is_nonempty] = np.argmax(cosines, axis=0)
        return labels


@dataclass(frozen=True)
class TopicModel:
    """A fitted model with the IDF of each feature (`rarity`) and a unit-length centroid per topic (`centres`)."""

    rarity: np.ndarray
    centres: np.ndarray

    def of(self, bags: pa.Array) -> pa.Array:
        """Predict the topic index of each bag, or null for a text without words."""
        labels = _Vectors.of(bags, self.rarity).nearest(self.centres)
        return pa.array(labels, mask=labels < 0)

    def _sums(self, bags: pa.Array) -> np.ndarray:
        vectors = _Vectors.of(bags, self.rarity)
        flat_indices = (
            np.repeat(vectors.nearest(self.centres), np.diff(vectors.bounds))
            * N_FEATURES
            + vectors.features
        )
        # Quantize to integers so the sums are deterministic regardless of aggregation order.
        return np.bincount(
            flat_indices, np.round(vectors.values * 2**16), self.centres.size
        )


def fit(
    docs: DataFrame,
    n_topics: int = 8,
    n_steps: int = 2,
    sample_size: int = 1500,
    seed: int = 0,
) -> TopicModel:
    """Fit at most `n_topics` topics to the `text` column of `docs`, using `n_steps` k-means iterations over all rows.

    Centroids are initialized from the best of several clusterings of at most `sample_size` distinct bags. The model has
    fewer topics if the vectors have fewer distinct directions, and none if the input has no words. The result is
    independent of row order.
    """
    if n_topics < 1:
        raise ValueError("there must be at least one topic")
    bags_df = docs.select(F.col("text").cast("binary")).mapInArrow(
        _encode_bags_of_words, "bag binary"
    )
    nonempty_df = materialize(bags_df.where(F.length("bag") > 0), "bags")
    model = _fit_topic_model(nonempty_df, n_topics, n_steps, sample_size, seed)
    release(nonempty_df)
    return model


def _encode_bags_of_words(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    return (
        pa.record_batch({"bag": bags(chunk["text"])})
        for chunk in arrays.pieces(batches, "text")
    )


def _fit_topic_model(
    bags_df: DataFrame, n_topics: int, n_steps: int, sample_size: int, seed: int
) -> TopicModel:
    *doc_freqs, n_bags = _sum_statistics(
        bags_df, _count_document_frequencies, N_FEATURES + 1
    )
    idf = np.log((n_bags + 1) / (np.array(doc_freqs) + 0.5))
    if not n_bags:
        return TopicModel(idf, np.zeros((0, N_FEATURES), np.float32))
    bag_hash = F.xxhash64("bag", F.lit(seed))
    sample_df = (
        bags_df.where(F.pmod(bag_hash, F.lit(int(n_bags))) < 2 * sample_size)
        .distinct()
        .orderBy(bag_hash)
        .limit(sample_size)
    )
    # With only a few heavily duplicated bags, the hash filter may drop every row, so fall back to the unfiltered bags.
    sample = (
        sample_df.toArrow()
        or bags_df.distinct().orderBy(bag_hash).limit(sample_size).toArrow()
    )
    vectors = _Vectors.of(sample["bag"].combine_chunks(), idf).dense()
    model = TopicModel(
        idf,
        _l2_normalize(_init_centroids(vectors, n_topics, np.random.default_rng(seed))),
    )
    for _ in range(n_steps):
        model = TopicModel(
            idf,
            _l2_normalize(
                _sum_statistics(bags_df, model._sums, model.centres.size).reshape(
                    -1, N_FEATURES
                )
            ),
        )
    return model


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors[vectors.any(axis=1)]
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


def _count_document_frequencies(bags: pa.Array) -> np.ndarray:
    return np.r_[
        np.bincount(
            arrays.to_byte_buffer(bags)[0].view("<u2") >> _COUNT_BITS,
            minlength=N_FEATURES,
        ),
        len(bags),
    ]


def _sum_statistics(
    bags_df: DataFrame, figures: Callable[[pa.Array], np.ndarray], size: int
) -> np.ndarray:
    """Apply `figures` to each batch of bags and sum the resulting statistics vectors of length `size`."""
    partials_df = bags_df.mapInArrow(
        functools.partial(_sum_partition_statistics, figures=figures, size=size),
        "cell long, value double",
    )
    sums = partials_df.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    total = np.zeros(size)
    total[sums["cell"].to_numpy()] = sums["value"].to_numpy()
    return total


def _sum_partition_statistics(
    batches: Iterable[pa.RecordBatch], figures: Callable, size: int
) -> Iterator[pa.RecordBatch]:
    total = sum(
        (figures(chunk["bag"]) for chunk in arrays.pieces(batches, "bag")),
        np.zeros(size),
    )
    yield pa.record_batch({"cell": np.flatnonzero(total), "value": total[total != 0]})


def _init_centroids(
    vectors: np.ndarray, n_topics: int, rng: np.random.Generator
) -> np.ndarray:
    """Return unnormalized centroids from the best of several greedy k-means++ runs on the cosine similarity matrix."""
    cosines, runs = vectors @ vectors.T, []
    for _ in range(_N_STARTS):
        seed_indices = [rng.integers(len(cosines))]
        while (
            len(seed_indices) < n_topics
            and cosines[seed_indices].max(axis=0).min() < _SAME_DIRECTION_COSINE
        ):
            distances = 1 - cosines[seed_indices].max(axis=0).astype(float).clip(max=1)
            candidates = rng.choice(len(distances), 8, p=distances / distances.sum())
            seed_indices.append(
                candidates[
                    np.minimum(1 - cosines[candidates], distances).sum(axis=1).argmin()
                ]
            )
        similarities = cosines[seed_indices]
        for _ in range(_STEPS_PER_START):
            membership = (
                similarities.argmax(axis=0) == np.arange(len(seed_indices))[:, None]
            ).astype(np.float32)
            dot_products = membership @ cosines
            norms = np.sqrt((dot_products * membership).sum(axis=1, keepdims=True))
            similarities = dot_products / np.maximum(norms, 1e-9)
        runs.append((norms.sum(), membership))
    return max(runs, key=lambda run: run[0])[1] @ vectors
