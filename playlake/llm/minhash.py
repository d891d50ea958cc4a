"""Near-duplicate document detection with b-bit MinHash (Li and König, 2010).

1. Convert each text to a set of word shingles and compute its MinHash values. Bands of these values are the LSH bucket
   keys. The lowest bits of all values are packed into a signature of a few dozen bytes.
2. Deduplicate identical shingle sets, using the lowest id as the representative.
3. Within each bucket, estimate pairwise similarity by counting matching bits, corrected for the chance collisions
   caused by using so few bits. Documents connected by a high enough estimate form a candidate cluster.
4. Fetch the texts of clustered documents only, and verify the links within each cluster on the full shingle sets.
5. To avoid an all-pairs comparison, first split any large cluster of similar but unlinked texts, such as pages that
   share boilerplate, using an exact bound on its rarest shingles (`rare_shingles`).
"""

import functools
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.llm import arrays
from playlake.llm.linking import find_spanning_links
from playlake.llm.rare_shingles import candidate_groups
from playlake.llm.words import split_words
from playlake.operators.graphs import connected_components
from playlake.operators.joins import join_lookup
from playlake.operators.membership import join_sparse, likely_matches
from playlake.operators.ranking import first_per_key
from playlake.sources.scratch import materialize_large, release

# Block size is measured in shingles, and each text counts as at least this many.
_SHINGLES_PER_MEMBER = 1000
_COLUMNS_PER_PRODUCT = 1024


@dataclass(frozen=True)
class MinHash:
    """Similarity threshold and search parameters for near-duplicate detection.

    Two texts are linked if the Jaccard similarity of their `shingle_words`-word shingle sets is at least `percent`.
    For a pair exactly at the threshold, banding and estimation each have a false negative rate of at most `miss`.
    `block_size` limits how many documents a task compares at once, and `bands_per_pass` limits how many bands are
    shuffled at once. Neither affects recall.
    """

    shingle_words: int = 5
    percent: int = 80
    n_hashes: int = 256
    bits: int = 2
    miss: float = 1e-5
    block_size: int = 512
    seed: int = 0
    bands_per_pass: int = 16

    def __post_init__(self):
        if self.bits not in (1, 2, 4, 8) or self.n_hashes * self.bits % 64:
            raise ValueError(
                "signatures must fill whole 64-bit words with fields of 1, 2, 4 or 8 bits"
            )
        if not 0 < self.percent <= 100 or self.shingle_words < 1:
            raise ValueError(
                "the threshold must be a positive percentage, and a shingle at least one word"
            )

    @property
    def band_rows(self) -> int:
        """The largest number of rows per band that keeps the false negative rate at the threshold within `miss`."""
        n, similarity = self.n_hashes, self.percent / 100
        return max(
            (
                r
                for r in range(1, n + 1)
                if (1 - similarity**r) ** (n // r) <= self.miss
            ),
            default=1,
        )

    @property
    def lowest_estimate(self) -> float:
        """The estimate cutoff that a pair at the threshold falls below with probability at most `miss`."""
        n = self.n_hashes
        p_match = 1 - (1 - self.percent / 100) * (1 - 2.0**-self.bits)
        cdf = np.cumsum(
            [
                math.comb(n, k) * p_match**k * (1 - p_match) ** (n - k)
                for k in range(n + 1)
            ]
        )
        return float(self._corrected(np.searchsorted(cdf, self.miss, "right")))

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes. A text with too few words is one shingle."""
        words = split_words(texts)
        hashes = np.concatenate(
            [words.hashes(), np.zeros(self.shingle_words, np.uint64)]
        )
        n_words = len(words.codes)
        words_left = np.repeat(words.bounds[1:], words.counts) - np.arange(n_words)
        shingles = np.zeros(n_words, np.uint64)
        for shift in range(self.shingle_words):
            shingles = arrays.combine_hashes(
                shingles, hashes[shift : shift + n_words] * (words_left > shift)
            )
        shingles = arrays.mix64(shingles)
        n_shingles = np.maximum(words.counts - self.shingle_words + 1, words.counts > 0)
        sorted_shingles = (
            np.sort(shingles[start : start + n])
            for start, n in zip(words.bounds, n_shingles)
        )
        return [values[arrays.run_starts(values)] for values in sorted_shingles]

    def minima(self, sets: list[np.ndarray]) -> np.ndarray:
        """Compute MinHash values, with one row per nonempty set and one column per hash function.

        The values are rehashed so that their low bits are uniformly distributed.
        """
        values = np.concatenate(sets).astype(np.uint32) | np.uint32(1)
        starts = np.cumsum([0, *map(len, sets[:-1])])
        multipliers = np.random.default_rng(self.seed).integers(
            0, 1 << 32, self.n_hashes, np.uint32
        ) | np.uint32(1)
        min_hashes = np.empty((self.n_hashes, len(sets)), np.uint32)
        permuted = np.empty_like(values)
        for row, multiplier in zip(min_hashes, multipliers):
            np.minimum.reduceat(
                np.multiply(values, multiplier, out=permuted), starts, out=row
            )
        return arrays.mix64(
            min_hashes.T + (np.arange(self.n_hashes, dtype=np.uint64) << np.uint64(32))
        )

    def signatures(self, min_hashes: np.ndarray) -> np.ndarray:
        """Pack the low bits of the MinHash values into 64-bit words."""
        fields = (min_hashes & np.uint64((1 << self.bits) - 1)).reshape(
            len(min_hashes), -1, 64 // self.bits
        )
        return np.bitwise_or.reduce(
            fields << np.arange(0, 64, self.bits, dtype=np.uint64), axis=2
        )

    def bands(self, min_hashes: np.ndarray) -> np.ndarray:
        rows = self.band_rows
        return (
            min_hashes[:, : self.n_hashes // rows * rows]
            .reshape(len(min_hashes), -1, rows)
            .sum(axis=2)
        )

    def estimate(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate the Jaccard similarity for each pair of signatures."""
        mismatches = left ^ right
        for shift in (1, 2, 4)[: self.bits.bit_length() - 1]:
            mismatches |= mismatches >> np.uint64(shift)
        mismatches &= np.uint64((2**64 - 1) // (2**self.bits - 1))
        return self._corrected(
            self.n_hashes - np.bitwise_count(mismatches).sum(axis=1, dtype=np.int64)
        )

    def _corrected(self, n_matches: np.ndarray) -> np.ndarray:
        p_collision = 2.0**-self.bits
        return (n_matches / self.n_hashes - p_collision) / (1 - p_collision)

    def sketch(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in arrays.pieces(batches, "text"):
            sets = self.shingle_sets(chunk["text"])
            sizes = np.fromiter(map(len, sets), np.int64)
            min_hashes = self.minima(
                [values if len(values) else np.zeros(1, np.uint64) for values in sets]
            )
            digests = [
                xxhash.xxh3_128_digest(values.tobytes()) if len(values) else None
                for values in sets
            ]
            yield pa.record_batch(
                {
                    "id": chunk["id"],
                    "n_shingles": sizes,
                    "digest": pa.array(digests, pa.binary()),
                    "signature": arrays.to_list_array(
                        self.signatures(min_hashes).view(np.int64)
                    ),
                    "bands": arrays.to_list_array(
                        self.bands(min_hashes).view(np.int64)
                    ),
                }
            )

    def with_shingles(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for chunk in arrays.pieces(batches, "text"):
            sets = [
                values.view(np.int64) for values in self.shingle_sets(chunk["text"])
            ]
            yield chunk.drop_columns("text").append_column(
                "shingles", pa.array(sets, pa.list_(pa.int64()))
            )

    def connect_by_estimate(
        self, batch: pa.RecordBatch, bounds: np.ndarray
    ) -> np.ndarray:
        """Return each row's union-find root after linking rows within each tile by estimated similarity.

        Vectorized across tiles: rows are compared at increasing offsets, skipping pairs that are already connected.
        """
        signatures = (
            batch["signature"]
            .flatten()
            .to_numpy()
            .view(np.uint64)
            .reshape(len(batch), -1)
        )
        tile_end = np.repeat(bounds[1:], np.diff(bounds))
        cutoff = self.lowest_estimate
        roots = np.arange(len(batch))
        active = np.arange(len(batch))
        for offset in range(1, np.diff(bounds).max()):
            active = active[active + offset < tile_end[active]]
            left = active[roots[active] != roots[active + offset]]
            left = left[
                self.estimate(signatures[left], signatures[left + offset]) >= cutoff
            ]
            if len(left):
                roots = arrays.union_sets(roots, left, left + offset)
        return roots

    def connect_exactly(self, batch: pa.RecordBatch, bounds: np.ndarray) -> np.ndarray:
        roots = np.arange(len(batch))
        for start, end in zip(bounds[:-1], bounds[1:]):
            texts = batch["text"][start:end]
            sets = [
                values
                for chunk in arrays.text_slices(texts)
                for values in self.shingle_sets(texts[chunk])
            ]
            sizes = np.fromiter(map(len, sets), np.int64)
            overlap = _intersection_sizes(sets)
            linked = (
                100 * overlap >= self.percent * (sizes[:, None] + sizes - overlap)
            ) & (overlap > 0)
            roots[start:end] = start + arrays.union_sets(
                np.arange(len(sets)), *np.nonzero(np.triu(linked, 1))
            )
        return roots


def _intersection_sizes(sets: list[np.ndarray]) -> np.ndarray:
    """Compute pairwise intersection sizes from set-shingle incidence matrices. Only off-diagonal entries are valid."""
    values = np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    set_ids = np.repeat(np.arange(len(sets)), [len(values) for values in sets])[order]
    doc_freq = np.diff(arrays.run_starts(values[order]), append=len(values))
    overlap = np.full(
        (len(sets), len(sets)), np.count_nonzero(doc_freq == len(sets)), np.int64
    )
    partly_shared = (doc_freq > 1) & (doc_freq < len(sets))
    set_ids = set_ids[np.repeat(partly_shared, doc_freq)]
    bounds = np.r_[0, np.cumsum(doc_freq[partly_shared])]
    for start in range(0, len(bounds) - 1, _COLUMNS_PER_PRODUCT):
        chunk_bounds = bounds[start : start + _COLUMNS_PER_PRODUCT + 1]
        incidence = np.zeros((len(sets), len(chunk_bounds) - 1), np.float32)
        incidence[
            set_ids[chunk_bounds[0] : chunk_bounds[-1]], arrays.owners(chunk_bounds)
        ] = 1
        overlap += (incidence @ incidence.T).astype(np.int64)
    return overlap


def near_duplicates(docs: DataFrame, config: MinHash = MinHash()) -> DataFrame:
    """Assign each document to a connected component of near duplicates.

    Returns `doc_id`, `n_shingles`, `component_id` (the lowest id in the component) and `kept` (whether the row has that
    id) for each input row.

    Texts are split on ASCII whitespace, with A-Z lowercased, and are never truncated. Null texts and texts without
    words are never linked. Rows with a null id are never linked either, and are kept. Links do not distinguish between
    rows that share an id, and duplicate rows are compared once. Other columns are ignored, and empty input produces an
    empty result.
    """
    texts = docs.select(
        F.col("doc_id").cast("long").alias("id"),
        F.col("text").cast("binary").alias("text"),
    )
    sketches = texts.mapInArrow(
        config.sketch,
        "id long, n_shingles long, digest binary, signature array<long>, bands array<long>",
    )
    # Rows with a null digest are excluded from linking.
    digest = F.when(F.col("id").isNotNull(), F.col("digest"))
    sketches = materialize_large(sketches.withColumn("digest", digest), "sketches")
    groups = (
        sketches.dropna(subset="digest")
        .groupBy("digest")
        .agg(F.min("id").alias("first"), F.count("*").alias("n"))
    )
    duplicates = materialize_large(groups.where(F.col("n") > 1).drop("n"), "copies")
    columns = {"copied": F.col("first").isNotNull(), "first": F.coalesce("first", "id")}
    tagged = materialize_large(
        join_lookup(sketches, duplicates, ["digest"], "left").withColumns(columns),
        "sketches",
    )
    release(sketches, duplicates)
    representatives = tagged.where(
        F.col("digest").isNotNull() & (F.col("id") == F.col("first"))
    )
    # The representative of a duplicate group may itself appear more than once with the same id.
    deduplicated = materialize_large(
        representatives.where("copied").distinct(), "sketches"
    )
    unique_sketches = representatives.where(~F.col("copied")).union(deduplicated)

    roots = connected_components(
        _find_verified_links(texts, unique_sketches, config)
    ).withColumnRenamed("node", "first")
    release(deduplicated)
    component = F.coalesce("root", "first")
    return join_lookup(
        tagged.select("id", "n_shingles", "first"), roots, ["first"], "left"
    ).select(
        F.col("id").alias("doc_id"),
        "n_shingles",
        component.alias("component_id"),
        F.col("id").eqNullSafe(component).alias("kept"),
    )


def _find_shared_buckets(sketches: DataFrame, config: MinHash) -> Iterator[DataFrame]:
    """Yield the members (`group`, `id`) of shared LSH buckets, a few bands at a time, with rare false positives."""
    for start in range(
        1, config.n_hashes // config.band_rows + 1, config.bands_per_pass
    ):
        members = sketches.select(
            F.explode(F.slice("bands", start, config.bands_per_pass)).alias("group"),
            "id",
        )
        shared_buckets = (
            members.groupBy("group").count().where(F.col("count") > 1).select("group")
        )
        shared_buckets = materialize_large(shared_buckets, "buckets")
        yield materialize_large(
            likely_matches(members, shared_buckets, ["group"]), "members"
        )
        release(shared_buckets)


def _find_candidate_clusters(sketches: DataFrame, config: MinHash) -> DataFrame:
    """Return (`group`, `id`) for documents connected by estimated similarity or by sharing an oversized bucket."""

    def link_to_pivot(oversized_groups: DataFrame) -> DataFrame:
        return materialize_large(
            oversized_groups.select(F.col("id").alias("a"), F.col("pivot").alias("b")),
            "links",
        )

    passes = list(_find_shared_buckets(sketches, config))
    members = functools.reduce(DataFrame.unionByName, passes).withColumn(
        "weight", F.lit(1)
    )
    signatures = sketches.select("id", "signature").distinct()
    links = find_spanning_links(
        members,
        signatures,
        config.connect_by_estimate,
        config.block_size,
        link_to_pivot,
    )
    release(*passes)
    clusters = connected_components(links).select(
        F.col("root").alias("group"), F.explode(F.array("node", "root")).alias("id")
    )
    return materialize_large(clusters.distinct(), "clusters")


def _find_verified_links(
    texts: DataFrame, sketches: DataFrame, config: MinHash
) -> DataFrame:
    clusters = _find_candidate_clusters(sketches, config)
    candidates = materialize_large(
        join_sparse(texts.dropna(subset="id"), clusters, ["id"]).distinct(), "texts"
    )
    release(clusters)
    contents = candidates.drop("group")
    capacity = config.block_size * _SHINGLES_PER_MEMBER

    def link_by_rare_shingles(oversized_groups: DataFrame) -> DataFrame:
        members = (
            oversized_groups.select("group", "id", "open")
            .distinct()
            .join(contents, "id")
        )
        sets = members.select(
            "group", "id", "open", F.xxhash64("id", "text").alias("holder"), "text"
        ).mapInArrow(
            config.with_shingles,
            "group long, id long, open boolean, holder long, shingles array<long>",
        )
        groups = candidate_groups(sets, config.percent)
        weighted = groups.withColumn(
            "weight", F.greatest("size", F.lit(_SHINGLES_PER_MEMBER))
        )
        # Pivot by size: among texts that share a passage, the shortest is the most similar to all the others.
        links = find_spanning_links(
            weighted, contents, config.connect_exactly, capacity, pivot_by="size"
        )
        release(groups)
        return links

    # Estimate the shingle count from the text length: a word takes at least two bytes and typically six.
    weight = F.greatest(F.length("text") / 6, F.lit(_SHINGLES_PER_MEMBER)).alias(
        "weight"
    )
    members = candidates.select("group", "id", weight)
    links = find_spanning_links(
        members, contents, config.connect_exactly, capacity, link_by_rare_shingles
    )
    release(candidates)
    return links


def drop_near_duplicates(docs: DataFrame, config: MinHash = MinHash()) -> DataFrame:
    """Return the rows that `near_duplicates` keeps, preserving all input columns regardless of their names.

    Rows that share an id, identical or not, are deterministically deduplicated to one. Nearly all retained rows are
    cleared by a membership filter on the dropped and duplicated ids, and those rows are never shuffled.
    """
    ids = (
        near_duplicates(docs, config)
        .dropna(subset="doc_id")
        .groupBy(F.col("doc_id").alias("id"))
    )
    ids = ids.agg(F.bool_or("kept").alias("kept"), F.count("*").alias("n_rows"))
    duplicate_ids = materialize_large(
        ids.where(~F.col("kept") | (F.col("n_rows") > 1)).drop("n_rows"), "losing"
    )
    rows = docs.select(
        F.col("doc_id").cast("long").alias("id"), F.struct("*").alias("row")
    )
    result = join_sparse(rows, duplicate_ids.select("id"), ["id"], "left_anti")
    if not duplicate_ids.where("kept").isEmpty():
        same_id_rows = join_sparse(
            rows, duplicate_ids.where("kept").select("id"), ["id"], "left_semi"
        )
        # Any deterministic tie-breaker works within an id, and hashing the JSON supports every column type.
        result = result.union(
            first_per_key(same_id_rows, ["id"], [F.xxhash64(F.to_json("row"))])
        )
    return result.select("row.*")
