import math

import numpy as np
import pytest

from playlake.llm import embedding_dedup, queries, tables
from tests.llm.corpora import brute_force_components, with_conflicting_columns


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vectors_at_cosine(rng, vectors: np.ndarray, cosine: float) -> np.ndarray:
    vectors, noise = l2_normalize(vectors), rng.normal(size=vectors.shape)
    return cosine * vectors + math.sqrt(1 - cosine**2) * l2_normalize(
        noise - vectors * np.sum(noise * vectors, axis=1, keepdims=True)
    )


def brute_force_dedup(vectors: np.ndarray) -> list[tuple]:
    adjacency = l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.95
    np.fill_diagonal(adjacency, False)
    roots = brute_force_components(
        range(len(vectors)), np.argwhere(np.triu(adjacency)).tolist()
    )
    return [
        (i, n_links, roots[i], roots[i] == i)
        for i, n_links in enumerate(adjacency.sum(axis=1).tolist())
    ]


def make_embeddings_df(spark, vectors: list, ids=None):
    records = list(zip(range(len(vectors)) if ids is None else ids, vectors))
    return with_conflicting_columns(
        spark.createDataFrame(records, "vec_id long, embedding array<double>")
    )


def rows(df) -> list[tuple]:
    return [tuple(row) for row in df.orderBy("vec_id", "n_links").collect()]


@pytest.mark.parametrize(
    "limits", [{}, {"block_size": 40}, {"copies_per_pass": math.inf}]
)
def test_counts_each_link_once_regardless_of_leaf_splitting(
    spark, no_broadcast, limits
):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(1500, 32))
    chain = [base[:1]]
    for _ in range(10):
        chain.append(make_vectors_at_cosine(rng, chain[-1], 0.97))
    dense = make_vectors_at_cosine(rng, base[[1] * 400], 0.999)
    near_threshold = [
        make_vectors_at_cosine(rng, base[10:60], 0.96),
        make_vectors_at_cosine(rng, base[60:110], 0.9499),
    ]
    duplicates = [dense[:30], base[[2] * 500], 7 * base[3:5]]
    vectors = rng.permutation(
        np.concatenate([base, *chain, dense, *duplicates, *near_threshold])
    )
    actual_df = embedding_dedup.near_duplicates(
        make_embeddings_df(spark, vectors.tolist()), **limits
    )
    assert rows(actual_df) == brute_force_dedup(vectors)


@pytest.mark.parametrize("n_clusters", [None, 50])
def test_recall_at_threshold_holds_for_100_000_vectors(n_clusters):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(100_000, 64))
    if n_clusters:
        vectors += (
            1
            + 2
            * rng.normal(size=(n_clusters, 64))[
                rng.integers(n_clusters, size=len(vectors))
            ]
        )
    vectors = l2_normalize(vectors)
    forest = embedding_dedup.plan_forest(
        vectors[:10_000], len(vectors), 0.95, recall=0.99, spill=0.1, seed=0
    )
    query_leaves, neighbor_leaves = (
        {*zip(*forest.leaves(side))}
        for side in (
            vectors[-2000:],
            make_vectors_at_cosine(rng, vectors[-2000:], 0.95),
        )
    )
    assert len({row for row, _ in query_leaves & neighbor_leaves}) >= 0.98 * 2000
    leaf_sizes = np.unique(forest.leaves(vectors[:30_000])[1], return_counts=True)[1]
    assert np.sum(leaf_sizes * (leaf_sizes - 1)) < 0.05 * 30_000**2


@pytest.mark.parametrize("copies_per_pass", [0.5, 2])
def test_passes_partition_leaves_with_bounded_replication(copies_per_pass):
    vectors = l2_normalize(np.random.default_rng(4).normal(size=(6000, 64)))
    forest = embedding_dedup.Forest.grow(vectors[:3000], 7, 10, spill=0.1, seed=0)
    passes = forest.passes(vectors[:3000], copies_per_pass)
    assignments_by_pass = [
        list(zip(*forest.leaves(vectors[3000:], leaves))) for leaves in passes
    ]
    assert sorted(
        pair for assignments in assignments_by_pass for pair in assignments
    ) == sorted(zip(*forest.leaves(vectors[3000:])))
    assert max(map(len, assignments_by_pass)) < 1.2 * copies_per_pass * 3000


def test_dense_cluster_does_not_spill_at_every_tree_level():
    rng = np.random.default_rng(3)
    dense = make_vectors_at_cosine(rng, np.ones((1000, 64)), 0.9995)
    forest = embedding_dedup.Forest.grow(
        np.r_[dense, l2_normalize(rng.normal(size=(2000, 64)))],
        4,
        12,
        spill=0.1,
        seed=0,
    )
    assert len(forest.leaves(dense)[0]) < 3 * 4 * len(dense)


def test_large_near_duplicate_cluster_scales_linearly(spark, monkeypatch):
    rng = np.random.default_rng(5)
    dense = make_vectors_at_cosine(rng, np.ones((3000, 32)), 0.995)
    neighbor = make_vectors_at_cosine(rng, np.ones((1, 32)), 0.98)
    vectors = np.concatenate([dense, neighbor, rng.normal(size=(200, 32))])
    shuffled_counts = []
    original_by_tile = embedding_dedup.by_tile
    monkeypatch.setattr(
        embedding_dedup,
        "by_tile",
        lambda tiles_df: shuffled_counts.append(tiles_df.count())
        or original_by_tile(tiles_df),
    )
    actual = rows(
        embedding_dedup.near_duplicates(
            make_embeddings_df(spark, vectors.tolist()), recall=0.9, block_size=20
        )
    )
    assert all(n_links >= 2999 and root == 0 for _, n_links, root, _ in actual[:3000])
    assert actual[3000][1:3] == (
        sum(n_links - 2999 for _, n_links, _, _ in actual[:3000]),
        0,
    )
    # An all-pairs comparison within the cluster would replicate each member to 150 tiles in every tree.
    assert sum(shuffled_counts) < 30 * len(vectors)


def test_counts_only_similar_pairs_sharing_leaf_or_core_exactly_once(
    spark, monkeypatch
):
    rng = np.random.default_rng(6)
    vectors = np.concatenate(
        [
            make_vectors_at_cosine(rng, np.ones((150, 32)), cosine)
            for cosine in (0.995, 0.985, 0.96)
        ]
    )
    padded = np.c_[vectors, np.zeros(450)]
    captured_args = []
    original_links = embedding_dedup._links
    monkeypatch.setattr(
        embedding_dedup,
        "_links",
        lambda *args: captured_args.append(args[1:3]) or original_links(*args),
    )
    actual = rows(
        embedding_dedup.near_duplicates(
            make_embeddings_df(spark, vectors.tolist() + padded[:20].tolist()),
            block_size=40,
        )
    )

    forest, cores = captured_args[0]
    (members, leaves), core_ids = forest.leaves(padded), cores.of(
        padded, np.full(450, 32)
    )
    is_candidate = (core_ids[:, None] == core_ids) & (core_ids >= 0)
    for leaf in np.unique(leaves):
        is_candidate[np.ix_(members[leaves == leaf], members[leaves == leaf])] = True
    is_similar = (padded @ padded.T >= 0.95) & ~np.eye(450, dtype=bool)
    assert 100 < np.count_nonzero(core_ids >= 0) < 400
    assert [row[1] for row in actual[:450]] == (is_candidate & is_similar).sum(
        axis=1
    ).tolist()
    assert [row[1:3] for row in actual[450:]] == [(19, 450)] * 20


@pytest.mark.parametrize("width", [2, 64, 3000])
def test_quantisation_error_is_within_reported_bound(width):
    vectors = l2_normalize(np.random.default_rng(7).standard_cauchy((500, width)))
    codes, error_bounds = embedding_dedup.quantise(vectors)
    assert (
        np.sum(vectors * l2_normalize(codes.astype(float)), axis=1)
        >= np.cos(error_bounds.astype(float))
    ).all()


def test_quantisation_keeps_threshold_pairs_and_shuffles_few_full_vectors(
    spark, monkeypatch
):
    rng = np.random.default_rng(8)
    base = rng.normal(size=(3000, 64))
    above = make_vectors_at_cosine(rng, base[:50], 0.95 + 1e-9)
    below = make_vectors_at_cosine(rng, base[50:100], 0.95 - 1e-9)
    vectors = np.concatenate([base, above, below])
    full_vector_counts = []
    original_links = embedding_dedup._links
    monkeypatch.setattr(
        embedding_dedup,
        "_links",
        lambda *args: full_vector_counts.append(args[0].count())
        or original_links(*args),
    )
    actual_df = embedding_dedup.near_duplicates(
        make_embeddings_df(spark, vectors.tolist()),
        recall=0.99999,
        copies_per_pass=math.inf,
    )
    assert rows(actual_df) == brute_force_dedup(vectors) and full_vector_counts == [200]


def test_threshold_is_inclusive_and_high_dimensional_vectors_do_not_pad_others(
    spark, monkeypatch
):
    widths = []
    original_plan_forest = embedding_dedup.plan_forest
    monkeypatch.setattr(
        embedding_dedup,
        "plan_forest",
        lambda *args: widths.append(args[0].shape[1]) or original_plan_forest(*args),
    )
    # The first two vectors have a cosine similarity of 19 / 20, exactly the threshold.
    vectors = [
        [1.0, 0.0, 0.0, 0.0, 0.0],
        [19.0, 6.0, 1.0, 1.0, 1.0],
        [1.0] * 100_000,
        [1.0] * 5000,
        [2.0] * 5000,
    ]
    actual = rows(
        embedding_dedup.near_duplicates(
            make_embeddings_df(spark, vectors), copies_per_pass=math.inf
        )
    )
    assert [row[1:3] for row in actual] == [
        (1, 0),
        (1, 0),
        (0, 2),
        (1, 3),
        (1, 3),
    ] and widths == [5, 5000]


def test_invalid_vectors_have_no_links(spark):
    invalid = [None, [], [0.0, 0.0], [1.0, None], [1.0, math.nan], [1.0, math.inf]] * 2
    valid = [
        [1.0, 1.0],
        [1e300, 1e300],
        [1e-300, 1e-300],
        [1.0, 1.0, 0.0],
        [-1.0, -1.0],
    ]
    actual = rows(
        embedding_dedup.near_duplicates(make_embeddings_df(spark, invalid + valid))
    )
    assert actual == [
        (i, 2, 12, i == 12) if 12 <= i <= 14 else (i, 0, i, True) for i in range(17)
    ]
    assert rows(
        embedding_dedup.near_duplicates(make_embeddings_df(spark, invalid[:3]))
    ) == [(i, 0, i, True) for i in range(3)]


def test_handles_null_ids_duplicate_rows_and_empty_input(spark):
    actual_df = embedding_dedup.near_duplicates(
        make_embeddings_df(spark, [[1.0, 2.0]] * 4, [None, 5, 5, 6])
    )
    assert rows(actual_df) == [
        (None, 0, None, True),
        (5, 2, 5, True),
        (5, 2, 5, True),
        (6, 2, 5, False),
    ]
    assert rows(embedding_dedup.near_duplicates(make_embeddings_df(spark, []))) == []


def test_query_matches_brute_force(spark, delivered):
    data_dir = delivered("sf0.1")
    vectors = np.array(
        [
            row.embedding
            for row in tables.read(spark, data_dir, "embeddings")
            .orderBy("vec_id")
            .collect()
        ]
    )
    assert rows(queries.near_duplicate_vectors(spark, data_dir)) == brute_force_dedup(
        vectors
    )
