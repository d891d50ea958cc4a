import functools
import itertools
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from playlake.llm import (
    buckets,
    contexts,
    lm_scoring,
    parcels,
    queries,
    restaurants,
    tables,
)
from playlake.llm.lm_scoring import PitmanYor
from tests.comparing import assert_tables_equal
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    run_reference_sql,
    documents,
    random_text,
    with_conflicting_columns,
)


def generate_markov_texts(seed: int, n_texts: int, vocab_size: int = 12) -> list[str]:
    """Generate synthetic texts from a noisy second-order Markov chain."""
    rng, texts = random.Random(seed), []
    for _ in range(n_texts):
        words = [0, 0]
        for _ in range(rng.randint(5, 25)):
            likely_word = (3 * words[-1] + words[-2] ** 2 + 1) % vocab_size
            words.append(
                likely_word if rng.random() < 0.7 else rng.randrange(vocab_size)
            )
        texts.append(" ".join(f"w{word}" for word in words[2:]))
    return texts


def scores(spark, train_texts: list, test_texts: list, model: PitmanYor) -> np.ndarray:
    scored_df = lm_scoring.score_documents(
        documents(spark, train_texts + test_texts),
        F.col("doc_id") < len(train_texts),
        model,
    )
    return np.array(
        [row.score for row in scored_df.orderBy("doc_id").collect()][len(train_texts) :]
    )


class ReferenceFranchiseSampler:
    """Reference Gibbs sampler for the Chinese restaurant franchise that reseats one customer at a time."""

    def __init__(self, texts: list[str], model: PitmanYor):
        self.model = model
        self.rng = random.Random(0)
        self.tables = defaultdict(lambda: defaultdict(list))
        self.tokens = [token for text in texts for token in self.n_grams(text)]
        self.uniform = 1 / (len({word for _, word in self.tokens}) + 1)
        for token in self.tokens:
            self.seat(*token)

    def n_grams(self, text: str) -> list:
        n = self.model.order - 1
        words = ["<start>"] * n + text.split() + ["<end>"]
        return [(tuple(words[i - n : i]), words[i]) for i in range(n, len(words))]

    def weights(self, context: tuple, word: str) -> list[float]:
        """Return the seating weights of the word's existing tables, followed by the weight of a new table."""
        discount = self.model.discounts[len(context)]
        tables_by_word = self.tables[context]
        parent_prob = self.chance(context[1:], word) if context else self.uniform
        new_table_weight = self.model.concentration + discount * sum(
            map(len, tables_by_word.values())
        )
        return [size - discount for size in tables_by_word[word]] + [
            new_table_weight * parent_prob
        ]

    def chance(self, context: tuple, word: str) -> float:
        n_customers = sum(map(sum, self.tables[context].values()))
        return sum(self.weights(context, word)) / (
            self.model.concentration + n_customers
        )

    def seat(self, context: tuple, word: str) -> None:
        sizes = self.tables[context][word]
        [table] = self.rng.choices(range(len(sizes) + 1), self.weights(context, word))
        if table == len(sizes):
            sizes.append(0)
            if context:
                self.seat(context[1:], word)
        sizes[table] += 1

    def unseat(self, context: tuple, word: str) -> None:
        sizes = self.tables[context][word]
        [table] = self.rng.choices(range(len(sizes)), sizes)
        sizes[table] -= 1
        if not sizes[table]:
            del sizes[table]
            if context:
                self.unseat(context[1:], word)

    def scores(self, texts: list[str]) -> np.ndarray:
        samples = []
        for _ in range(215):
            for token in self.tokens:
                self.unseat(*token)
                self.seat(*token)
            samples.append(
                [
                    [self.chance(*token) for token in self.n_grams(text)]
                    for text in texts
                ]
            )
        return np.array(
            [np.log10(np.mean(probs, axis=0)).sum() for probs in zip(*samples[15:])]
        )


@pytest.fixture(scope="module")
def textbook():
    """Return training texts, test texts, and the test scores from a long chain of the reference sampler."""
    train_texts = generate_markov_texts(1, 100)
    test_texts = [*generate_markov_texts(2, 20), "w1 unheard w2"]
    return (
        train_texts,
        test_texts,
        ReferenceFranchiseSampler(train_texts, PitmanYor((0.5, 0.6, 0.7), 2.0)).scores(
            test_texts
        ),
    )


@pytest.mark.parametrize("tokens_per_bucket, n_exchanges", [(1 << 20, 2), (150, 4)])
def test_scores_match_reference_sampler_regardless_of_bucketing(
    spark, textbook, tokens_per_bucket, n_exchanges
):
    sampler_options = {"n_exchanges": n_exchanges, "n_burn_in": 15, "n_samples": 25}
    model = PitmanYor(
        (0.5, 0.6, 0.7), 2.0, **sampler_options, tokens_per_bucket=tokens_per_bucket
    )
    train_texts, test_texts, expected = textbook
    actual = scores(spark, train_texts, test_texts, model)
    assert actual == pytest.approx(
        expected, rel=0.03
    ) and actual.sum() == pytest.approx(expected.sum(), rel=0.005)


@pytest.mark.parametrize("tokens_per_bucket", [1 << 20, 100])
def test_next_token_probabilities_sum_to_one(spark, tokens_per_bucket):
    """Under a bigram model, P("a b") = P("a") * P(b | a) * P(end | b) / P(end | a)."""
    words = [f"w{n}" for n in range(5)] + ["unheard"]
    texts = [*words, *(f"{a} {b}" for a in words for b in words), ""]
    model = PitmanYor((0.6, 0.8), n_exchanges=1, tokens_per_bucket=tokens_per_bucket)
    probs = 10 ** scores(spark, generate_markov_texts(3, 30, 5), texts, model)
    transitions = probs[6:-1].reshape(6, 6) / probs[:6, None]
    assert probs[-1] + probs[:6] @ np.linalg.solve(
        np.eye(6) - transitions, np.ones(6)
    ) == pytest.approx(1, abs=1e-5)


def test_higher_order_improves_held_out_likelihood(spark):
    train_texts = generate_markov_texts(4, 400)
    test_texts = generate_markov_texts(5, 50)
    totals = [
        scores(
            spark, train_texts, test_texts, PitmanYor((0.7,) * order, n_exchanges=1)
        ).sum()
        for order in (1, 3)
    ]
    assert totals[1] > 0.7 * totals[0]


def test_stirling_numbers_match_enumerated_seating_weights():
    weights = Counter()
    for seating in itertools.product(*map(range, range(1, 7))):
        if all(
            table <= max(seating[:i], default=-1) + 1 for i, table in enumerate(seating)
        ):
            sizes = Counter(seating).values()
            weights[len(sizes)] += math.prod(
                n - 0.3 for size in sizes for n in range(1, size)
            )
    assert np.exp(restaurants.log_stirling(0.3, 6)[6]) == pytest.approx(
        [weights[t] for t in range(7)]
    )


@pytest.mark.parametrize("discount", [0.3, 0.9])
def test_sampled_table_counts_match_exact_distribution_for_small_and_large_counts(
    discount,
):
    log_stirling = restaurants.log_stirling(discount, 2000)
    prior = restaurants.PitmanYorPrior(discount, 1.0)
    for n_customers, rate in itertools.product(
        [2, 5, 256, 257, 2000], [1e-6, 0.5, 30, 900, 1e7]
    ):
        table_counts = np.arange(2001)
        log_weights = log_stirling[n_customers] + table_counts * math.log(rate)
        probs = np.exp(log_weights - np.logaddexp.reduce(log_weights))
        mean = probs @ table_counts
        std = math.sqrt(probs @ (table_counts - mean) ** 2)
        samples = prior.draw_tables(
            np.full(4000, float(n_customers)),
            np.full(4000, rate),
            np.random.default_rng(0),
        )
        assert 1 <= samples.min() and samples.max() <= n_customers
        assert samples.mean() == pytest.approx(
            mean, abs=0.01 + std * (0.06 if n_customers <= 256 else 0.5)
        )
        assert samples.std() == pytest.approx(std, rel=0.12, abs=0.4)


def test_frequent_phrase_does_not_skew_bucket_sizes(spark):
    rng = random.Random(6)
    texts = [f"{random_text(rng, 100)} {'again ' * 30}" for _ in range(1500)] + [
        "the same text " * 10
    ] * 2000
    df = documents(spark, texts).selectExpr(
        "doc_id AS id", "1 AS flags", "binary(text) AS text"
    )
    sampler = lm_scoring._Sampler.start(
        PitmanYor(), contexts.plan_layout(df, order=3, tokens_per_bucket=6000)
    )
    partition_tokens = functools.partial(
        sampler.deal_tokens, wanted=range(sampler.layout.n_buckets)
    )
    parcels_df = df.mapInArrow(partition_tokens, parcels.PARCEL_SCHEMA)
    sizes = [
        payload["tokens"].shape[1]
        for _, payload in parcels.unpack_by_address(
            parcels_df.orderBy("address").toArrow().to_batches()
        )
    ]
    assert sum(sizes) == 1500 * 131 + 2000 * 31 and max(sizes) < 3 * 6000


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(
            st.integers(0, 70_000),
            st.integers(0, 2**64 - 1),
            st.integers(65_533, 65_537),
        )
    )
)
def test_packed_records_round_trip(records):
    addresses, *columns = np.array(records, np.uint64).reshape(-1, 3).T
    unpacked = parcels.unpack_by_address([parcels.pack("test", addresses, columns)])
    actual = [
        (address, *record)
        for address, payload in unpacked
        for record in payload["test"].T.tolist()
    ]
    assert sorted(actual) == sorted(records)


@settings(deadline=None)
@given(
    st.lists(
        st.lists(
            st.integers(0, 300) | st.integers(0, 70_000) | st.integers(0, 2**64 - 1)
        ),
        min_size=1,
    )
)
def test_packed_arrays_round_trip_regardless_of_row_order(values):
    packed = parcels.pack_arrays(
        7, [np.array(numbers, np.uint64) for numbers in values]
    )
    [(address, payload)] = parcels.unpack_by_address(
        [packed.take(np.arange(len(values))[::-1])]
    )
    assert (
        address,
        [array.view(np.uint64).tolist() for array in payload[parcels.ARRAYS_LABEL]],
    ) == (7, values)


def test_serialized_bucket_preserves_token_grouping_by_ngram_context_and_document(
    monkeypatch,
):
    monkeypatch.setattr(buckets, "_TOKENS_AT_ONCE", 200)
    rng = np.random.default_rng(0)
    root = np.ones(1, np.uint64)
    layout = contexts.ContextLayout(
        None, 1, root, np.zeros(1, np.int64), None, None, root
    )
    ids, flags = np.repeat([[5, -3, 2**62, 0, 0], [1, 0, 1, 2, 1]], 200, axis=1).view(
        np.uint64
    )
    ngrams = rng.integers(0, 12, (3, 1000), np.uint64)
    original = buckets.Bucket.of(np.array([ids, flags, *ngrams]), layout)
    [(_, payload)] = parcels.unpack_by_address(
        [original.packed_tokens(0), original.packed_slots(0, original.n_learned)]
    )
    bucket = buckets.Bucket.unpacked(payload, 3)
    assert (np.repeat(bucket.ids, bucket.n_tokens) == ids).all() and len(
        bucket.menus
    ) > 1

    group_ids = np.zeros((3, 1000), np.int64)
    for part_index, (token_indices, is_train, slots, menu) in enumerate(bucket.parts()):
        franchise = restaurants.Franchise(
            PitmanYor().priors(), menu, is_train, np.zeros(len(slots))
        )
        deepest_level = franchise.levels[-1]
        restaurant = deepest_level.restaurant[menu.dish - deepest_level.dishes.start]
        group_ids[:, token_indices] = 10_000 * part_index + np.array(
            [menu.dish, franchise.parent[menu.dish], restaurant]
        )
        assert (
            bucket.words[slots[franchise.above()]] == ngrams[0, token_indices]
        ).all() and (is_train == flags[token_indices] % 2).all()
    for groups, words in zip(group_ids, [ngrams, ngrams[:2], ngrams[1:]]):
        assert (
            len(set(zip(groups, *words))) == len(set(groups)) == len(set(zip(*words)))
        )


def test_scores_are_independent_of_fan_out_and_pass_count(spark, monkeypatch):
    train_texts = generate_markov_texts(8, 100)
    test_texts = generate_markov_texts(9, 10)
    baseline = scores(
        spark,
        train_texts,
        test_texts,
        PitmanYor(n_exchanges=1, tokens_per_bucket=150, n_passes=1),
    )
    monkeypatch.setattr(parcels, "_FAN_OUT", 3)
    assert (
        scores(
            spark,
            train_texts,
            test_texts,
            PitmanYor(n_exchanges=1, tokens_per_bucket=150),
        )
        == baseline
    ).all()


def test_edge_case_rows_match_reference_sql_regardless_of_partitioning(
    spark, no_broadcast, tmp_path
):
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "ONE\vtwo\x1cwords ",
        random_text(random.Random(7), 500_000),
    ]
    docs = with_conflicting_columns(
        documents(spark, texts, [None, None, *range(-3, 4), *range(9), 2**63 - 1, 20])
    )
    results = []
    for n_files in (1, 5):
        docs.repartition(n_files).write.parquet(
            str(tmp_path / str(n_files) / "documents.parquet")
        )
        results.append(
            queries.language_model_scores(spark, str(tmp_path / str(n_files))).toArrow()
        )
    assert_tables_equal(*results)
    assert_tables_equal(
        results[0].drop_columns(["score", "perplexity"]),
        run_reference_sql("add_one_scores", documents=docs),
    )
    assert all(-math.inf < score < 0 for score in results[0]["score"].to_pylist())


def test_handles_empty_training_set_and_empty_input(spark):
    docs = documents(spark, ["some words"])
    model = PitmanYor(n_exchanges=1)
    assert lm_scoring.score_documents(
        docs, F.lit(None).cast("boolean"), model
    ).collect() == [(0, 3, 0, 0, 0, 0, 1)]
    assert lm_scoring.score_documents(docs.limit(0), F.lit(True), model).collect() == []


def test_query_matches_reference_sql_and_beats_unigram_baseline_on_held_out_documents(
    spark, delivered
):
    data_dir = delivered("sf0.01")
    scored_df = queries.language_model_scores(spark, data_dir)
    expected = run_reference_sql(
        "add_one_scores", documents=tables.read(spark, data_dir, "documents")
    )
    assert_tables_equal(scored_df.drop("score", "perplexity").toArrow(), expected)
    score, base_score = (
        scored_df.where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    )
    assert score > base_score
