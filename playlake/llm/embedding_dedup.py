"""Near-duplicate vector detection using a forest of random-projection spill trees (Dasgupta and Freund, 2008).

Each tree node projects its vectors onto a random direction and splits them near the median. Vectors close to the split
go to both children. Vectors in the same leaf are compared exactly, and linked pairs are merged into connected components.

Pairs are never materialized as rows. A pair that shares several leaves is counted only in the lowest-numbered one, so
each leaf emits just per-vector link counts and local components. Exact duplicates are collapsed into one row up front.

Trees cannot split a large cluster of near duplicates, which causes skew. Such a cluster is covered by a *core*, a ball
small enough that any two vectors in it are linked. Links within a core are counted without pairwise comparison, and in
the leaves its members are only matched against vectors outside that core.

Each vector is replicated to many leaves, and the replication factor grows with the table. To limit shuffle size, a
prefilter stage sends only an int8-quantised code and its angular error. Only the candidates that may have a link are
then shuffled at full precision. Both stages run in passes, each of which shuffles only a small multiple of the table
size and then frees that data.
"""

import functools
import itertools
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.llm import arrays
from playlake.llm.linking import TILE_KEYS, assign_block, by_tile, replicate_to_tiles
from playlake.operators.graphs import connected_components
from playlake.operators.joins import join_lookup
from playlake.operators.membership import likely_matches
from playlake.sources.scratch import materialize_large, release

_N_DIRECTIONS = 256
# Size limit for the sample and projection matrices, so high-dimensional vectors get fewer samples and directions.
_MAX_MATRIX_ELEMENTS = 1 << 23
# Root ids start here, and the children of node n are 2n and 2n + 1, so node ids are unique across trees.
_FIRST_ROOT_ID = 1 << 12
_N_PILOT_TREES = 4
_MIN_MATRIX_ROWS = 16
_NO_CORE = -1
# Approximate cost of shuffling one vector to a leaf, measured in pairwise comparisons.
_COST_PER_COPY = 200
# Shuffle overhead per replicated row, excluding the vector's components.
_BYTES_PER_COPY = 24
_ROWS_PER_BATCH = 2048
# Leaf ids are much smaller than quantised codes, so leaf sizes can be counted for this many passes at once.
_PASSES_PER_COUNT = 6
_FINGERPRINT_COLUMNS = ["print", "check"]


@dataclass(frozen=True)
class Forest:
    """A spill-tree forest. Nodes fitted on the sample split at their entry in `splits`, others at their direction's median."""

    directions: np.ndarray
    medians: np.ndarray
    margins: np.ndarray
    nodes: np.ndarray
    splits: np.ndarray
    n_trees: int
    depth: int

    @classmethod
    def grow(
        cls, sample: np.ndarray, n_trees: int, depth: int, spill: float, seed: int
    ) -> "Forest":
        n_directions = _cap_row_count(_N_DIRECTIONS, sample.shape[1])
        directions = np.random.default_rng(seed).normal(
            size=(sample.shape[1], n_directions)
        )
        projected = sample @ directions
        margins = spill * projected.std(axis=0)
        splits = {0: 0.0}
        frontier = [
            (_FIRST_ROOT_ID + tree, np.arange(len(sample))) for tree in range(n_trees)
        ]
        for _ in range(depth):
            level, frontier = [
                (node, rows) for node, rows in frontier if len(rows) >= _MIN_MATRIX_ROWS
            ], []
            direction_indices = _direction_index(
                np.array([node for node, _ in level], np.int64), n_directions
            )
            for (node, rows), direction in zip(level, direction_indices):
                values = projected[rows, direction]
                splits[node] = _choose_split_point(values, margins[direction])
                frontier += [
                    (2 * node, rows[values <= splits[node]]),
                    (2 * node + 1, rows[values > splits[node]]),
                ]
        nodes, split_points = map(np.array, zip(*sorted(splits.items())))
        return cls(
            directions,
            np.median(projected, axis=0),
            margins,
            nodes,
            split_points,
            n_trees,
            depth,
        )

    @property
    def all_leaves(self) -> range:
        return range(
            _FIRST_ROOT_ID << self.depth, (_FIRST_ROOT_ID + self.n_trees) << self.depth
        )

    def _rules(self, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the direction index and split point of each node."""
        direction = _direction_index(nodes, len(self.medians))
        split = self.medians[direction]
        in_range = np.flatnonzero(nodes <= self.nodes[-1])
        positions = np.searchsorted(self.nodes, nodes[in_range])
        split[in_range] = np.where(
            self.nodes[positions] == nodes[in_range],
            self.splits[positions],
            split[in_range],
        )
        return direction, split

    def descend(
        self, unit_vectors: np.ndarray, wanted: range | None = None
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield row indices and their node ids for each level, following only branches that lead to `wanted` leaves."""
        wanted = wanted or self.all_leaves
        projected = unit_vectors @ self.directions
        roots = np.arange(wanted[0] >> self.depth, (wanted[-1] >> self.depth) + 1)
        rows, nodes = np.repeat(np.arange(len(unit_vectors)), len(roots)), np.tile(
            roots, len(unit_vectors)
        )
        for levels_below in reversed(range(self.depth)):
            first, last = wanted[0] >> levels_below + 1, wanted[-1] >> levels_below + 1
            if last - first < len(nodes):
                direction, split = (
                    values[nodes - first]
                    for values in self._rules(np.arange(first, last + 1))
                )
            else:
                direction, split = self._rules(nodes)
            offset = projected.take(rows * len(self.medians) + direction) - split
            margin = self.margins[direction]
            left = np.flatnonzero(
                (offset <= margin) & (2 * nodes >= wanted[0] >> levels_below)
            )
            right = np.flatnonzero(
                (offset > -margin) & (2 * nodes + 1 <= wanted[-1] >> levels_below)
            )
            rows, nodes = (
                np.r_[rows[left], rows[right]],
                np.r_[2 * nodes[left], 2 * nodes[right] + 1],
            )
            yield rows, nodes

    def leaves(
        self, unit_vectors: np.ndarray, wanted: range | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        *_, leaf_level = self.descend(unit_vectors, wanted)
        return leaf_level

    def passes(self, sample: np.ndarray, copies_per_pass: float) -> list[range]:
        """Split the leaves into ranges that each get about `copies_per_pass` copies per vector, estimated from `sample`."""
        sample = sample[:_ROWS_PER_BATCH]
        leaf_ids = np.sort(self.leaves(sample)[1])
        rows_per_pass = copies_per_pass * len(sample)
        n_passes = max(1, math.ceil(len(leaf_ids) / rows_per_pass))
        cut_points = {
            *leaf_ids[np.arange(1, n_passes) * len(leaf_ids) // n_passes].tolist()
        }
        bounds = sorted(cut_points | {self.all_leaves.start, self.all_leaves.stop})
        return list(itertools.starmap(range, itertools.pairwise(bounds)))


def _direction_index(nodes: np.ndarray, n_directions: int) -> np.ndarray:
    return (arrays.mix64(nodes.view(np.uint64)) % np.uint64(n_directions)).view(
        np.int64
    )


def _cap_row_count(n_requested: int, width: int) -> int:
    return min(n_requested, max(_MAX_MATRIX_ELEMENTS // width, _MIN_MATRIX_ROWS))


def _choose_split_point(values: np.ndarray, margin: float) -> float:
    """Return the median, or a nearby point if a dense cluster there would spill to both children at every level."""
    candidates = np.median(values) + margin * np.array([0, -2, 2, -4, 4])
    offsets = values[:, None] - candidates
    cost = (np.abs(offsets) <= margin).mean(axis=0) + 0.5 * np.abs(
        (offsets > 0).mean(axis=0) - 0.5
    )
    return candidates[cost.argmin()]


def plan_forest(
    sample: np.ndarray,
    n_vectors: int,
    threshold: float,
    recall: float,
    spill: float,
    seed: int,
) -> Forest:
    """Fit the cheapest forest that reaches `recall` for pairs at the threshold, for `n_vectors` distributed like `sample`.

    Each sampled vector is paired with a synthetic neighbour at that cosine similarity. A few pilot trees estimate, for
    every depth, the probability that such a pair shares a node and the cost of a tree in copies and comparisons.
    """
    if n_vectors <= _COST_PER_COPY:
        # Small inputs are cheapest to compare in one leaf, and their own median might split the only pair at every node.
        stump = Forest.grow(sample[:1], 1, 1, spill, seed)
        return replace(stump, medians=np.full_like(stump.medians, np.inf))
    orthogonal = np.random.default_rng(seed + 1).normal(size=sample.shape)
    orthogonal -= sample * np.sum(orthogonal * sample, axis=1, keepdims=True)
    orthogonal /= np.maximum(np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-300)
    neighbours = threshold * sample + math.sqrt(1 - threshold**2) * orthogonal
    pilot = Forest.grow(
        sample, _N_PILOT_TREES, max(1, (n_vectors // 32).bit_length()), spill, seed
    )
    plans = []
    for depth, (sample_level, neighbour_level) in enumerate(
        zip(pilot.descend(sample), pilot.descend(neighbours)), 1
    ):
        collisions = np.intersect1d(
            *(
                nodes * len(sample) + rows
                for rows, nodes in (sample_level, neighbour_level)
            )
        )
        n_collisions = len(
            np.unique(
                (collisions // len(sample) >> depth) * len(sample)
                + collisions % len(sample)
            )
        )
        collision_prob = (n_collisions + 1) / (_N_PILOT_TREES * len(sample) + 2)
        n_trees = math.ceil(math.log(1 - recall) / math.log(1 - collision_prob))
        node_sizes = np.unique(sample_level[1], return_counts=True)[1]
        cost = _COST_PER_COPY * node_sizes.sum() + np.sum(
            node_sizes * (node_sizes - 1.0)
        ) * n_vectors / len(sample)
        plans.append((n_trees > _FIRST_ROOT_ID, n_trees * cost, n_trees, depth))
    *_, n_trees, depth = min(plans)
    return Forest.grow(sample, n_trees, depth, spill, seed)


@dataclass(frozen=True)
class Cores:
    """Balls around `centres` with an angular radius just under half the threshold angle. `reach` is that radius's cosine."""

    centres: np.ndarray
    reach: float

    @classmethod
    def find(cls, sample: np.ndarray, threshold: float) -> "Cores":
        """Place a core at the centroid of each dense cluster in the sample, densest first."""
        chunks = np.array_split(sample, math.ceil(len(sample) / 256))
        n_neighbours = np.concatenate(
            [
                np.count_nonzero(chunk @ sample.T >= threshold, axis=1)
                for chunk in chunks
            ]
        )
        centres = []
        unassigned = np.ones(len(sample), bool)
        for row in np.argsort(-n_neighbours, kind="stable")[
            : np.count_nonzero(n_neighbours >= _MIN_MATRIX_ROWS)
        ]:
            if (
                unassigned[row]
                and (
                    in_cluster := unassigned & (sample @ sample[row] >= threshold)
                ).sum()
                >= _MIN_MATRIX_ROWS
            ):
                centres.append(sample[in_cluster].mean(axis=0))
                unassigned &= ~in_cluster
        centres = np.reshape(centres, (-1, sample.shape[1]))
        norms = np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-300)
        return cls(centres / norms, math.sqrt((1 + threshold) / 2) + 1e-9)

    def of(self, unit_vectors: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each vector's core id, or `_NO_CORE`. Vectors of different lengths never share a core."""
        if not len(self.centres):
            return np.full(len(unit_vectors), _NO_CORE)
        in_core = unit_vectors @ self.centres.T >= self.reach
        return np.where(
            in_core.any(axis=1), in_core.argmax(axis=1) << 32 | lengths, _NO_CORE
        )

    def members(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches):
            core_ids = self.of(
                *_to_unit_vectors(batch["vector"], self.centres.shape[1])
            )
            yield batch.drop_columns("vector").append_column(
                "core", pa.array(core_ids)
            ).filter(pa.array(core_ids != _NO_CORE))


def _split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch[start : start + _ROWS_PER_BATCH]
        for batch in batches
        for start in range(0, len(batch), _ROWS_PER_BATCH)
    )


def _scale_and_pad(vectors: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Convert valid vectors to a zero-padded float64 matrix, and return it with their original lengths.

    Each vector is scaled by a power of two, which prevents overflow when squaring and adds no rounding error.
    """
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), width))
    matrix[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy()
    return (
        np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1]),
        lengths,
    )


def _to_unit_vectors(vectors: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    matrix, lengths = _scale_and_pad(vectors, width)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True), lengths


def quantise(unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the int8 code of each unit vector and an upper bound on its angular quantisation error."""
    codes = np.round(
        unit_vectors * (127 / np.abs(unit_vectors).max(axis=1, keepdims=True))
    )
    chord_lengths = np.linalg.norm(
        unit_vectors - codes / np.linalg.norm(codes, axis=1, keepdims=True), axis=1
    )
    return codes.astype(np.int8), (2 * np.arcsin(chord_lengths / 2) + 1e-6).astype(
        np.float32
    )


def _route_to_leaves(
    batches: Iterable[pa.RecordBatch],
    forest: Forest,
    cores: Cores,
    wanted: range,
    carried: list[str],
) -> Iterator[pa.RecordBatch]:
    for batch in _split_batches(batches):
        unit_vectors, lengths = _to_unit_vectors(
            batch["vector"], len(forest.directions)
        )
        rows, leaves = forest.leaves(unit_vectors, wanted)
        assignments = {"group": leaves, "core": cores.of(unit_vectors, lengths)[rows]}
        if "code" in carried:
            codes, angular_errors = quantise(unit_vectors)
            packed = pa.Array.from_buffers(
                pa.binary(unit_vectors.shape[1]),
                len(unit_vectors),
                [None, pa.py_buffer(codes)],
            )
            batch = batch.append_column("code", packed.cast(pa.binary())).append_column(
                "slack", pa.array(angular_errors)
            )
        yield pa.record_batch(
            assignments | {name: batch[name].take(rows) for name in carried}
        )


def _prefilter_candidates(
    batches: Iterable[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    """Yield the ids that may have a link in their tile, using a triangle-inequality bound on the quantised codes."""
    for batch, bounds in arrays.rebatch_by_group(batches, TILE_KEYS):
        unit_codes = (
            arrays.to_byte_buffer(batch["code"])[0]
            .view(np.int8)
            .reshape(len(batch), -1)
            .astype(np.float32)
        )
        unit_codes /= np.sqrt(np.einsum("ij,ij->i", unit_codes, unit_codes))[:, None]
        errors = batch["slack"].to_numpy()
        core_ids = batch["core"].to_numpy()
        max_cosine = np.empty(len(batch))
        for start, end, has_core in zip(
            bounds[:-1],
            bounds[1:],
            np.maximum.reduceat(core_ids, bounds[:-1]) != _NO_CORE,
        ):
            tile = slice(start, end)
            cosines = unit_codes[tile] @ unit_codes[tile].T.copy()
            np.fill_diagonal(cosines, -2)
            if has_core:
                cosines[
                    (core_ids[tile, None] == core_ids[tile])
                    & (core_ids[tile] != _NO_CORE)
                ] = -2
            max_cosine[tile] = cosines.max(axis=0)
        max_angle = (
            math.acos(threshold)
            + errors
            + np.repeat(np.maximum.reduceat(errors, bounds[:-1]), np.diff(bounds))
        )
        tolerance = (unit_codes.shape[1] + 8) * 2 * np.finfo(np.float32).eps
        yield batch.select(["id"]).filter(
            pa.array(max_cosine >= np.cos(np.minimum(max_angle, math.pi)) - tolerance)
        )


def _find_similar_pairs(
    batch: pa.RecordBatch, bounds: np.ndarray, width: int, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each tile that owns similar pairs, yield the rows involved and their upper-triangular adjacency matrix."""
    low_block, high_block, block_ids, core_ids = (
        batch[name].to_numpy() for name in ("low", "high", "block", "core")
    )
    matrix, lengths = _scale_and_pad(batch["vector"], width)
    squared_norms = np.square(matrix).sum(axis=1)
    for start, end in itertools.pairwise(bounds.tolist()):
        tile = slice(start, end)
        cosines = (
            matrix[tile]
            @ matrix[tile].T
            / np.sqrt(np.outer(squared_norms[tile], squared_norms[tile]))
        )
        is_similar = np.triu(cosines >= threshold, 1) & (
            lengths[tile, None] == lengths[tile]
        )
        is_similar &= (core_ids[tile, None] != core_ids[tile]) | (
            core_ids[tile] == _NO_CORE
        )
        if low_block[start] != high_block[start]:
            is_similar &= block_ids[tile, None] != block_ids[tile]
        rows = np.flatnonzero(is_similar.any(axis=0) | is_similar.any(axis=1))
        if len(rows):
            yield start + rows, is_similar[np.ix_(rows, rows)]


def _shares_earlier_leaf(
    unit_vectors: np.ndarray,
    leaf_ids: np.ndarray,
    tiles: list[np.ndarray],
    forest: Forest,
) -> Iterator[np.ndarray]:
    """For each tile, yield a mask of the row pairs that also share a leaf with a lower id than the current one.

    Tiles are batched because traversing the forest takes nearly as long for two vectors as for a hundred.
    """
    sizes = np.fromiter(map(len, tiles), np.int64)
    for chunk in arrays.slice_by_weight(sizes, _ROWS_PER_BATCH):
        members = np.concatenate(tiles[chunk])
        bounds = np.r_[0, np.cumsum(sizes[chunk])]
        rows, leaves = forest.leaves(
            unit_vectors[members],
            range(forest.all_leaves.start, leaf_ids[members].max() + 1),
        )
        earlier = np.flatnonzero(leaves < leaf_ids[members][rows])
        earlier = earlier[np.argsort(rows[earlier])]
        for start, size, indices in zip(
            bounds,
            sizes[chunk],
            np.split(earlier, np.searchsorted(rows[earlier], bounds[1:])),
        ):
            yield _shared_leaf_mask(size, rows[indices] - start, leaves[indices])


def _shared_leaf_mask(n_rows: int, rows: np.ndarray, leaves: np.ndarray) -> np.ndarray:
    _, leaf_index, counts = np.unique(leaves, return_inverse=True, return_counts=True)
    is_shared = counts[leaf_index] > 1
    incidence = np.zeros((n_rows, np.count_nonzero(counts > 1)), np.float32)
    incidence[rows[is_shared], np.cumsum(counts > 1)[leaf_index[is_shared]] - 1] = 1
    return incidence @ incidence.T > 0


def _compare(
    batches: Iterable[pa.RecordBatch], forest: Forest, threshold: float
) -> Iterator[pa.RecordBatch]:
    """Yield each linked vector's link count and lowest connected id, using only the links that its tile owns."""
    for batch, bounds in arrays.rebatch_by_group(batches, TILE_KEYS):
        unit_vectors, _ = _to_unit_vectors(batch["vector"], len(forest.directions))
        leaf_ids = batch["group"].to_numpy()
        copies = batch["copies"].to_numpy()
        n_links = np.zeros(len(batch), np.int64)
        roots = np.arange(len(batch))
        tiles = list(
            _find_similar_pairs(batch, bounds, unit_vectors.shape[1], threshold)
        )
        for (rows, is_similar), seen in zip(
            tiles,
            _shares_earlier_leaf(
                unit_vectors, leaf_ids, [rows for rows, _ in tiles], forest
            ),
        ):
            if (is_linked := is_similar & ~seen).any():
                n_links[rows] = (is_linked | is_linked.T) @ copies[rows]
                roots[rows] = rows[
                    arrays.union_sets(np.arange(len(rows)), *np.nonzero(is_linked))
                ]
        columns = {
            "id": batch["id"],
            "print": batch["print"],
            "root": batch["id"].take(roots),
            "n_links": n_links,
        }
        yield pa.record_batch(columns).filter(pa.array(n_links > 0))


def near_duplicates(
    embeddings: DataFrame,
    threshold: float = 0.95,
    recall: float = 0.999,
    spill: float = 0.1,
    n_sampled: int = 10_000,
    block_size: int = 1000,
    copies_per_pass: float = 2,
    seed: int = 0,
) -> DataFrame:
    """Return `vec_id`, `n_links`, `component_id` and `kept` for each row of `embeddings` (`vec_id`, `embedding`).

    A candidate pair is linked if its cosine similarity, in double precision, is at least `threshold`. The forest is
    fitted on at most `n_sampled` vectors so that a pair exactly at the threshold is found with probability `recall`, and
    more similar pairs with higher probability. `spill` is the split margin in standard deviations. A leaf with more than
    `block_size` vectors is split into tiles and still compared exhaustively. `component_id` is the lowest id in the
    row's connected component, and `kept` is true if that is the row's own id. `copies_per_pass` is the shuffle size per
    pass as a multiple of the table size. Higher values use more disk and fewer passes without changing the result.

    Rows are never linked if the id is null, or if the vector is null, empty, all zeros, or has a null or non-finite
    component. Vectors of different lengths are never linked, and a very long vector does not increase the cost of the
    others. The threshold is inclusive, and duplicate rows are linked to each other. Other columns are ignored, and
    empty input gives an empty result.
    """
    if not (-1 <= threshold <= 1 and 0 < recall < 1):
        raise ValueError(
            "the threshold must be a cosine, and the recall lie between 0 and 1"
        )
    if copies_per_pass <= 0:
        raise ValueError("a pass must carry some copies")
    vector = F.col("embedding")
    is_valid = F.forall(vector, lambda x: F.abs(x) < math.inf) & F.exists(
        vector, lambda x: x != 0
    )
    fingerprints = {
        name: F.xxhash64(F.lit(name), vector, F.size(vector))
        for name in _FINGERPRINT_COLUMNS
    }
    fingerprinted = embeddings.select(
        F.col("vec_id").cast("long"),
        vector.alias("vector"),
        *(
            F.when(is_valid & F.col("vec_id").isNotNull(), value).alias(name)
            for name, value in fingerprints.items()
        ),
    )
    deduplicated = (
        fingerprinted.where(F.col("print").isNotNull())
        .groupBy(*_FINGERPRINT_COLUMNS)
        .agg(
            F.min("vec_id").alias("id"),
            F.count("*").alias("copies"),
            F.first("vector").alias("vector"),
        )
    )
    deduplicated = materialize_large(deduplicated, "vectors")
    link_dfs = [
        deduplicated.select(
            "id", "print", F.col("id").alias("root"), F.col("copies").alias("n_links")
        ).limit(0)
    ]
    for min_length, width, n_vectors in _length_classes(deduplicated):
        vectors = deduplicated.where(F.size("vector").between(min_length, width))
        sample = _sample_vectors(
            vectors, n_vectors, width, _cap_row_count(n_sampled, width)
        )
        forest = plan_forest(sample, n_vectors, threshold, recall, spill, seed)
        cores = Cores.find(sample, threshold)
        code_size_ratio = (_BYTES_PER_COPY + width) / (_BYTES_PER_COPY + 4 * width)
        passes = forest.passes(sample, copies_per_pass / code_size_ratio)
        candidates = _find_candidates(
            vectors, forest, cores, passes, threshold, block_size
        )
        if n_candidates := candidates.count():
            passes = forest.passes(sample, copies_per_pass * n_vectors / n_candidates)
            link_dfs += _links(candidates, forest, cores, passes, threshold, block_size)
        release(candidates)
        if len(cores.centres):
            link_dfs.append(_link_core_members(vectors, cores))
    links = functools.reduce(DataFrame.unionByName, link_dfs)
    roots = connected_components(
        links.select(F.col("id").alias("a"), F.col("root").alias("b"))
    )
    link_counts = links.groupBy("id", "print").agg(F.sum("n_links").alias("n_links"))
    matches = deduplicated.join(link_counts, ["id", "print"], "left").join(
        roots.withColumnRenamed("node", "id"), "id", "left"
    )
    n_links = F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1
    matches = matches.select(
        *_FINGERPRINT_COLUMNS,
        n_links.alias("n_links"),
        F.coalesce("root", "id").alias("root"),
    )
    matches = materialize_large(matches.where(F.col("n_links") > 0), "verdicts")
    release(deduplicated, roots, *link_dfs)
    component_id = F.coalesce("root", "vec_id")
    return join_lookup(
        fingerprinted.drop("vector"), matches, _FINGERPRINT_COLUMNS, "left"
    ).select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        F.col("vec_id").eqNullSafe(component_id).alias("kept"),
    )


def _length_classes(deduplicated: DataFrame) -> list[tuple[int, int, int]]:
    """Bucket vector lengths by powers of two and return each bucket's minimum length, maximum length and vector count.

    Each bucket gets its own forest. Lengths with only one vector are skipped, as there is nothing to compare.
    """
    length_counts = (
        deduplicated.groupBy(F.size("vector").alias("length"))
        .count()
        .where(F.col("count") > 1)
    )
    buckets = length_counts.groupBy(F.length(F.bin("length"))).agg(
        F.min("length"), F.max("length"), F.sum("count")
    )
    return sorted(tuple(row[1:]) for row in buckets.collect())


def _sample_vectors(
    deduplicated: DataFrame, n_vectors: int, width: int, n_sampled: int
) -> np.ndarray:
    sampled = (
        deduplicated.where(F.pmod("check", F.lit(n_vectors)) < 2 * n_sampled)
        .orderBy(*_FINGERPRINT_COLUMNS)
        .limit(n_sampled)
    )
    return _to_unit_vectors(
        sampled.select("vector").toArrow()["vector"].combine_chunks(), width
    )[0]


def _link_core_members(deduplicated: DataFrame, cores: Cores) -> DataFrame:
    """Return the link count and root of each core member, treating all members of a core as linked to each other."""
    members = deduplicated.select("id", "print", "copies", "vector").mapInArrow(
        cores.members, "id long, print long, copies long, core long"
    )
    members = materialize_large(members, "cores")
    core_stats = members.groupBy("core").agg(
        F.min("id").alias("root"), F.sum("copies").alias("n_rows")
    )
    core_stats = materialize_large(core_stats, "sizes")
    n_links = (F.col("n_rows") - F.col("copies")).alias("n_links")
    links = materialize_large(
        join_lookup(members, core_stats, ["core"]).select(
            "id", "print", "root", n_links
        ),
        "links",
    )
    release(members, core_stats)
    return links


def _find_oversized_leaves(assignments: DataFrame, block_size: int) -> DataFrame:
    """Return leaves over `block_size`, with their largest core (`main`) and block counts for that core and the rest."""
    core_size = F.when(F.col("core") != _NO_CORE, F.struct("count", "core"))
    leaf_sizes = assignments.groupBy("group", "core").count().groupBy("group")
    leaf_sizes = leaf_sizes.agg(
        F.sum("count").alias("n"), F.max(core_size).alias("main")
    ).where(F.col("n") > block_size)
    n_main = F.coalesce("main.count", F.lit(0))
    return leaf_sizes.select(
        "group",
        F.col("main.core").alias("main"),
        F.ceil(n_main / block_size).alias("n_main"),
        F.ceil((F.col("n") - n_main) / block_size).alias("n_other"),
    )


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Assign leaf members, already joined with the output of `_find_oversized_leaves`, to tiles.

    The blocks of a leaf's main core are numbered last and are never paired with each other.
    """
    is_main = F.col("core") == F.col("main")
    n_main = F.col("n_main")
    n_other = F.col("n_other")
    block = F.when(is_main, n_other + assign_block(n_main)).otherwise(
        assign_block(n_other)
    )
    with_blocks = (
        members.fillna({"n_main": 0, "n_other": 1})
        .where(n_other > 0)
        .withColumn("block", block)
    )
    return replicate_to_tiles(
        with_blocks, n_other + F.when(is_main, 0).otherwise(n_main)
    ).drop("main", "n_main", "n_other")


def _build_tiles_by_pass(
    vectors: DataFrame,
    forest: Forest,
    cores: Cores,
    passes: list[range],
    block_size: int,
    carried: list[str],
) -> Iterator[DataFrame]:
    """Yield each pass's rows grouped by tile. Routing once just to count avoids shuffling the `carried` columns twice."""
    column_types = dict(vectors.dtypes) | {
        "group": "long",
        "core": "long",
        "code": "binary",
        "slack": "float",
    }

    def route_vectors(leaves: range, columns: list[str]) -> DataFrame:
        route_fn = functools.partial(
            _route_to_leaves, forest=forest, cores=cores, wanted=leaves, carried=columns
        )
        input_df = vectors.select(
            *(name for name in vectors.columns if name in [*columns, "vector"])
        )
        return input_df.mapInArrow(
            route_fn,
            ", ".join(
                f"{name} {column_types[name]}" for name in ["group", "core", *columns]
            ),
        )

    for start in range(0, len(passes), _PASSES_PER_COUNT):
        chunk = passes[start : start + _PASSES_PER_COUNT]
        oversized = materialize_large(
            _find_oversized_leaves(
                route_vectors(range(chunk[0].start, chunk[-1].stop), []), block_size
            ),
            "sizes",
        )
        for leaves in chunk:
            members = join_lookup(
                route_vectors(leaves, carried),
                oversized,
                ["group"],
                "left",
                keys_from=route_vectors(leaves, []),
            )
            yield by_tile(_assign_tiles(members))
        release(oversized)


def _find_candidates(
    vectors: DataFrame,
    forest: Forest,
    cores: Cores,
    passes: list[range],
    threshold: float,
    block_size: int,
) -> DataFrame:
    """Return a materialized table of all vectors with a link in one of their leaves, plus a few false positives."""
    prefilter = functools.partial(_prefilter_candidates, threshold=threshold)
    tiles_by_pass = _build_tiles_by_pass(
        vectors, forest, cores, passes, block_size, ["id", "code", "slack"]
    )
    id_dfs = [
        materialize_large(tiles.mapInArrow(prefilter, "id long"), "suspects")
        for tiles in tiles_by_pass
    ]
    candidate_ids = materialize_large(
        functools.reduce(DataFrame.union, id_dfs).distinct(), "suspects"
    )
    candidates = materialize_large(
        likely_matches(vectors, candidate_ids, ["id"]), "vectors"
    )
    release(candidate_ids, *id_dfs)
    return candidates


def _links(
    vectors: DataFrame,
    forest: Forest,
    cores: Cores,
    passes: list[range],
    threshold: float,
    block_size: int,
) -> list[DataFrame]:
    """Run `_compare` and return one materialized result per pass."""
    compare = functools.partial(_compare, forest=forest, threshold=threshold)
    tiles_by_pass = _build_tiles_by_pass(
        vectors, forest, cores, passes, block_size, ["id", "print", "copies", "vector"]
    )
    schema = "id long, print long, root long, n_links long"
    return [
        materialize_large(tiles.mapInArrow(compare, schema), "links")
        for tiles in tiles_by_pass
    ]
