import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from playlake.llm import linking, minhash, queries
from playlake.llm.minhash import MinHash
from playlake.llm.rare_shingles import candidate_groups
from playlake.operators import membership
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    brute_force_components,
    random_text,
    with_conflicting_columns,
)


def shingles(text: str | None, n: int) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(
        zip(*(words[k:] for k in range(n)))
        if len(words) >= n
        else [tuple(words)] * bool(words)
    )


def brute_force_dedup(texts: list, config: MinHash) -> list[tuple]:
    shingle_sets = [shingles(text, config.shingle_words) for text in texts]
    edges = [
        (i, j)
        for (i, a), (j, b) in itertools.combinations(enumerate(shingle_sets), 2)
        if a & b and 100 * len(a & b) >= config.percent * len(a | b)
    ]
    roots = brute_force_components(range(len(texts)), edges)
    return [
        (i, len(shingle_sets[i]), roots[i], roots[i] == i) for i in range(len(texts))
    ]


def rows(df) -> list[tuple]:
    return [tuple(row) for row in df.orderBy("doc_id", "n_shingles").collect()]


def make_near_duplicate_texts(seed: int) -> list:
    rng = random.Random(seed)
    base = random_text(rng, 200)
    boilerplate = random_text(rng, 150)
    edit_chain = [random_text(rng, 300)]
    for _ in range(12):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 4))
    long_text = random_text(rng, 60_000)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "two\twords ",
        *(random_text(rng, 100) for _ in range(20)),
        *(
            apply_random_edits(rng, base, n_edits)
            for n_edits in [0, 0, *range(1, 9)] * 6
        ),
        *(
            f"{boilerplate} {random_text(rng, rng.randrange(10, 40))}"
            for _ in range(40)
        ),
        *edit_chain,
        long_text,
        apply_random_edits(rng, long_text, 500),
        long_text[: len(long_text) // 2] + random_text(rng, 30_000),
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "scheme", [MinHash(), MinHash(3, 85, block_size=8), MinHash(3, 85, bits=1)]
)
def test_matches_brute_force_regardless_of_group_splitting(spark, no_broadcast, scheme):
    texts = make_near_duplicate_texts(scheme.percent)
    docs = with_conflicting_columns(documents(spark, texts))
    assert rows(minhash.near_duplicates(docs, scheme)) == brute_force_dedup(
        texts, scheme
    )


def test_large_near_duplicate_cluster_avoids_pairwise_block_comparison(
    spark, monkeypatch
):
    rng = random.Random(2)
    original_compare = linking._compare
    row_counts = []

    def compare_spy(tiles_df, *args):
        row_counts.append(tiles_df.count())
        return original_compare(tiles_df, *args)

    monkeypatch.setattr(linking, "_compare", compare_spy)
    base = random_text(rng, 300)
    config = MinHash(block_size=20)
    result_df = minhash.near_duplicates(
        documents(spark, [apply_random_edits(rng, base, 1) for _ in range(2000)]),
        config,
    )
    assert result_df.where("kept").count() == 1
    assert sum(row_counts) < 1.2 * 2000 * (config.n_hashes // config.band_rows + 1)


def make_boilerplate_texts(
    rng: random.Random, n_texts: int, n_unique_words: int
) -> list[str]:
    boilerplate = random_text(rng, 200, vocabulary=10**6)
    return [
        f"{boilerplate} {random_text(rng, n_unique_words, vocabulary=10**6)}"
        for _ in range(n_texts)
    ]


def test_comparisons_scale_linearly_with_shared_boilerplate(spark, monkeypatch):
    original_compare = linking._compare
    row_counts = []
    config = MinHash(3, 85, block_size=20, bands_per_pass=64)
    monkeypatch.setattr(
        linking,
        "_compare",
        lambda *args: row_counts[-1].append(args[0].count()) or original_compare(*args),
    )
    for n_texts in (150, 450):
        rng = random.Random(5)
        # Two groups with Jaccard similarities of 0.78 and 0.64, each with a few true near-duplicates.
        texts = make_boilerplate_texts(rng, n_texts, 28) + make_boilerplate_texts(
            rng, n_texts, 55
        )
        texts += [apply_random_edits(rng, text, 2) for text in texts[::50]]
        row_counts.append([])
        assert rows(
            minhash.near_duplicates(documents(spark, texts), config)
        ) == brute_force_dedup(texts, config)
    assert sum(row_counts[1]) <= 4 * sum(row_counts[0])
    # After one comparison against the pivot, only texts that have a near-duplicate are shuffled again.
    assert row_counts[1][-1] <= 4 * 900 // 50


def test_rare_shingle_filter_has_no_false_negatives(spark, no_broadcast):
    rng = random.Random(6)
    common_shingles = list(range(40))
    shingle_sets = [
        rng.sample(common_shingles, rng.randint(35, 40))
        + rng.sample(range(40, 900), rng.randint(0, 9))
        for _ in range(300)
    ]
    table = [(7, i, True, values) for i, values in enumerate(shingle_sets)]
    table = spark.createDataFrame(
        table, "group long, id long, open boolean, shingles array<long>"
    )
    groups_df = candidate_groups(table.withColumn("holder", F.xxhash64("id")), 85)
    members = groups_df.groupBy("group").agg(F.collect_set("id")).collect()
    candidate_pairs = {
        pair for _, ids in members for pair in itertools.combinations(sorted(ids), 2)
    }
    all_pairs = itertools.combinations(enumerate(map(set, shingle_sets)), 2)
    similar_pairs = {
        (i, j) for (i, a), (j, b) in all_pairs if 100 * len(a & b) >= 85 * len(a | b)
    }
    assert (
        100 < len(similar_pairs)
        and similar_pairs <= candidate_pairs
        and len(candidate_pairs) < 0.7 * 300 * 299 / 2
    )


def test_most_texts_are_never_shuffled(spark, no_broadcast, monkeypatch):
    row_counts = []
    original_join = membership.join_lookup
    monkeypatch.setattr(
        membership,
        "join_lookup",
        lambda df, *args: row_counts.append(df.count()) or original_join(df, *args),
    )
    rng = random.Random(7)
    texts = [random_text(rng, 100) for _ in range(2000)]
    docs = documents(
        spark,
        [
            *texts,
            *texts[:50],
            *(apply_random_edits(rng, text, 1) for text in texts[50:100]),
        ],
    )
    assert sorted(
        row.doc_id for row in minhash.drop_near_duplicates(docs).collect()
    ) == list(range(2000))
    # One join for the 100 texts to compare, and one for the 100 to drop.
    assert len(row_counts) == 2 and all(100 <= n < 125 for n in row_counts)


def test_duplicate_rows_with_same_id_are_compared_once(
    spark, no_broadcast, monkeypatch
):
    rng = random.Random(3)
    original_compare = linking._compare
    row_counts = []
    monkeypatch.setattr(
        linking,
        "_compare",
        lambda *args: row_counts.append(args[0].count()) or original_compare(*args),
    )
    base, config = random_text(rng, 300), MinHash()
    texts = [*[base] * 2000, apply_random_edits(rng, base, 1), random_text(rng, 300)]
    ids = [*[1] * 2000, 2, 3]
    deduped_df = minhash.drop_near_duplicates(documents(spark, texts, ids), config)
    assert sorted(map(tuple, deduped_df.collect())) == [(1, base), (3, texts[-1])]
    assert sum(row_counts) <= 2 * (config.n_hashes // config.band_rows + 1)


def test_similarity_threshold_is_inclusive(spark):
    def make_text(prefix: str, n_shingles: int) -> str:
        return " ".join(f"{prefix}{i}" for i in range(n_shingles + 2))

    docs = documents(
        spark,
        [
            make_text("a", 100),
            make_text("a", 85),
            make_text("b", 100),
            make_text("b", 84),
        ],
    )
    assert [row[2] for row in rows(minhash.near_duplicates(docs, MinHash(3, 85)))] == [
        0,
        0,
        2,
        3,
    ]


@pytest.mark.parametrize("bits", [1, 2, 4, 8])
def test_jaccard_estimates_are_corrected_for_hash_collisions(bits):
    config = MinHash(shingle_words=1, bits=bits)
    for n_shared in (0, 100, 180):
        pairs = [(range(200), range(200 - n_shared, 400 - n_shared))] * 100
        texts = [
            " ".join(f"{n}-{i}" for i in words)
            for n, pair in enumerate(pairs)
            for words in pair
        ]
        signatures = config.signatures(
            config.minima(config.shingle_sets(pa.array(texts)))
        )
        assert signatures.nbytes == len(texts) * config.n_hashes * bits // 8
        estimate = np.mean(config.estimate(signatures[::2], signatures[1::2]))
        assert estimate == pytest.approx(n_shared / (400 - n_shared), abs=0.02)


def test_dedup_keeps_one_row_per_cluster_and_id_and_all_null_id_rows(spark):
    a, b = (random_text(random.Random(n), 50) for n in (1, 2))
    docs = with_conflicting_columns(
        documents(spark, [a, a, a, b, b, a, None, None], [3, 3, 4, 5, 5, None, 6, 7])
    )
    deduped_df = minhash.drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert [row.doc_id for row in deduped_df.orderBy("doc_id").collect()] == [
        None,
        3,
        5,
        6,
        7,
    ]


def test_empty_input_returns_no_rows(spark):
    assert rows(minhash.near_duplicates(documents(spark, []))) == []


def test_query_matches_brute_force(spark, delivered):
    data_dir = delivered("sf0.01")
    texts = [
        row.text
        for row in spark.read.parquet(f"{data_dir}/documents.parquet")
        .orderBy("doc_id")
        .collect()
    ]
    assert rows(queries.near_duplicate_documents(spark, data_dir)) == brute_force_dedup(
        texts, MinHash(3, 85)
    )
