import itertools
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from playlake.llm import mixing, queries, raking
from playlake.llm.mixing import OTHER
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
)

TARGETS = {"source": {"a": 1, "b": 1}, "lang": {"en": 0.7, "de": 0.3}}


def counts(spark, rows: list):
    return spark.createDataFrame(rows, "source string, lang string, n_tokens long")


def chances(spark, mixture, cells) -> dict:
    cells_df = counts(spark, [(*cell, 0) for cell in cells])
    probs_df = mixture.chances(cells_df, {name: F.col(name) for name in TARGETS})
    return {(row.source, row.lang): prob for row, prob in probs_df.collect()}


def shares(probs: dict, token_counts: dict, dimension: int) -> dict:
    expected_tokens = Counter()
    for cell, n in token_counts.items():
        expected_tokens[cell[dimension]] += probs[cell] * n
    return {value: n / expected_tokens.total() for value, n in expected_tokens.items()}


def test_raking_matches_marginals_and_preserves_odds_ratio(spark):
    token_counts = {
        ("a", "en"): 9000,
        ("a", "de"): 500,
        ("b", "en"): 1000,
        ("b", "de"): 800,
    }
    mixture = mixing.calibrate(
        counts(spark, [(*cell, n) for cell, n in token_counts.items()]),
        TARGETS,
        n_tokens=500,
    )
    assert mixture.n_tokens == pytest.approx(500, rel=1e-3) and mixture.error < 1e-3
    probs = chances(spark, mixture, token_counts)
    assert shares(probs, token_counts, 0) == pytest.approx(
        {"a": 0.5, "b": 0.5}, abs=1e-3
    )
    assert shares(probs, token_counts, 1) == pytest.approx(TARGETS["lang"], abs=1e-3)
    assert probs["a", "en"] * probs["b", "de"] == pytest.approx(
        probs["a", "de"] * probs["b", "en"]
    )


def test_token_budget_defaults_to_maximum_feasible(spark):
    token_counts = {
        ("a", "en"): 9000,
        ("a", "de"): 500,
        ("b", "en"): 1000,
        ("b", "de"): 800,
    }
    mixture = mixing.calibrate(
        counts(spark, [(*cell, n) for cell, n in token_counts.items()]), TARGETS
    )
    assert mixture.n_tokens == pytest.approx(3600, rel=0.01) and mixture.error < 1e-3
    assert max(chances(spark, mixture, token_counts).values()) == 1


def test_probabilities_match_reference_iterative_proportional_fitting(spark):
    rng = np.random.default_rng(0)
    dimensions = ["source", "lang", "topic"]
    token_counts = rng.integers(100, 9000, (5, 4, 3)) * (rng.random((5, 4, 3)) < 0.8)
    target_shares = [rng.dirichlet(np.full(n, 5)) for n in token_counts.shape]
    fitted = token_counts.astype(float)
    for _, axis in itertools.product(range(200), range(3)):
        other_axes = tuple({0, 1, 2} - {axis})
        fitted *= np.expand_dims(
            5000 * target_shares[axis] / fitted.sum(axis=other_axes), other_axes
        )
    cells = [(*map(str, cell), int(n)) for cell, n in np.ndenumerate(token_counts)]
    counts_df = spark.createDataFrame(cells, [*dimensions, "n_tokens"])
    targets = {
        name: {str(value): float(w) for value, w in enumerate(weights)}
        for name, weights in zip(dimensions, target_shares)
    }
    probs_df = mixing.calibrate(counts_df, targets, n_tokens=5000).chances(
        counts_df, {name: F.col(name) for name in dimensions}
    )
    sampled_tokens = [
        row.n_tokens * prob for row, prob in probs_df.orderBy("row").collect()
    ]
    assert sampled_tokens == pytest.approx(fitted.ravel(), rel=1e-3)


def test_infeasible_explicit_targets_raise(spark):
    counts_df = counts(spark, [("a", "en", 100), ("b", "de", 100)])
    with pytest.raises(raking.InfeasibleTargets, match="contradict"):
        mixing.calibrate(counts_df, TARGETS)
    with pytest.raises(raking.InfeasibleTargets, match="200 tokens at most"):
        mixing.calibrate(counts_df, {"source": TARGETS["source"]}, n_tokens=300)


def test_single_source_languages_do_not_starve_other_documents_in_that_source(spark):
    token_counts = {("web", "en"): 1600, ("books", "en"): 200} | {
        ("wiki", lang): 100 for lang in ("en", "de", "fr", "es")
    }
    rows = [
        (i, "word", *cell) for i, cell in enumerate(Counter(token_counts).elements())
    ]
    docs = spark.createDataFrame(
        rows, "doc_id long, text string, source string, lang string"
    )
    sample_df, mixture = mixing.compute_mixture_sample(docs, F.struct("source", "lang"))
    result = sample_df.collect()
    probs = {tuple(row.row): row.probability for row in result}
    assert mixture.error <= 1e-4 and probs["wiki", "en"] >= mixture.min_chance > 0.05
    assert sum(row.kept for row in result if row.row == ("wiki", "en")) >= 3
    sqrt_counts = {"web": 40, "books": 200**0.5, "wiki": 20}
    target_shares = {
        source: weight / sum(sqrt_counts.values())
        for source, weight in sqrt_counts.items()
    }
    assert shares(probs, token_counts, 0) == pytest.approx(target_shares, 1e-3)
    report = {
        row.value: row for row in mixture.report().where("dimension = 'lang'").collect()
    }
    assert {lang: row.reached for lang, row in report.items()} == pytest.approx(
        shares(probs, token_counts, 1), 1e-3
    )
    assert (
        report["de"].present
        < report["de"].reached
        < report["de"].asked
        == pytest.approx(10 / (30 + 1900**0.5))
    )


@pytest.mark.parametrize("seed", range(3))
def test_adjusted_targets_are_met_on_sparse_tables(spark, seed):
    rng = random.Random(seed)
    dimensions = ["source", "lang", "topic"]
    cells = {
        (f"s{rng.randrange(12)}", f"l{n % 5}", f"t{n}")
        for n in rng.choices(range(9), k=25)
    }
    counts_df = spark.createDataFrame(
        [(*c, int(rng.lognormvariate(8, 2)) + 1) for c in sorted(cells)],
        [*dimensions, "n_tokens"],
    )
    mixture = mixing.calibrate(
        counts_df, mixing.tempered_targets(counts_df, dimensions), adjust=True
    )
    result = mixture.chances(
        counts_df, {name: F.col(name) for name in dimensions}
    ).collect()
    assert (
        mixture.error < 1e-3
        and min(prob for _, prob in result) >= mixture.min_chance > 0
    )
    assert sum(row.n_tokens * prob for row, prob in result) == pytest.approx(
        mixture.n_tokens, rel=1e-3
    )


def test_synthetic_topics_are_recovered_and_sampled_to_targets(spark):
    rng = random.Random(1)
    true_topics = [
        topic
        for topic, n in enumerate([900, 400, 300, 200, 100, 100])
        for _ in range(n)
    ]
    # Synthetic texts: three quarters of the words come from a vocabulary shared by all topics.
    docs = documents(
        spark,
        [
            f"{random_text(rng, 90, 500)} {random_text(rng, 30, 150).replace('w', f't{n}x')}"
            for n in true_topics
        ],
    )
    docs = docs.withColumns({"source": F.col("doc_id") % 20 == 0, "lang": F.lit("en")})
    result = (
        mixing.compute_mixture_sample(docs, F.col("doc_id"), n_topics=6)[0]
        .orderBy("row")
        .toPandas()
    )
    top_pairs = Counter(zip(true_topics, result.topic)).most_common(6)
    assert len({predicted for (_, predicted), _ in top_pairs}) == 6 and sum(
        n for _, n in top_pairs
    ) >= 0.99 * len(true_topics)
    expected = result.probability.groupby(result.topic).sum()
    sqrt_counts = result.groupby("topic").size() ** 0.5
    assert expected.sum() == pytest.approx(100 + (100 * 1900) ** 0.5, rel=1e-3)
    assert np.allclose(
        expected / expected.sum(), sqrt_counts / sqrt_counts.sum(), atol=1e-3
    )


def test_explicit_topic_column_is_used_unchanged(spark):
    subject_col = F.when(F.col("doc_id") < 10, "(other)").when(
        F.col("doc_id") < 30, "art"
    )
    docs = documents(spark, ["word"] * 70).withColumns(
        {"source": F.lit("a"), "lang": F.lit("en"), "subject": subject_col}
    )
    targets = {"topic": {"(other)": 1, "art": 1, OTHER: 1}}
    sample_df = mixing.compute_mixture_sample(
        docs, F.col("doc_id"), targets, topic=F.col("subject")
    )[0]
    assert dict(sample_df.select("topic", "probability").collect()) == pytest.approx(
        {"(other)": 1, "art": 0.5, None: 0.25}
    )


def test_values_without_target_are_grouped_as_other(spark):
    counts_df = counts(spark, [("a", "en", 100), (None, "en", 40), ("c", "en", 60)])
    only_a_mixture = mixing.calibrate(counts_df, {"source": {"a": 1, "absent": 1}})
    cells = [(source, "en") for source in ("a", None, "c", "absent")]
    assert list(chances(spark, only_a_mixture, cells).values()) == [1, 0, 0, 0]
    assert mixing.calibrate(
        counts_df, {"source": {"a": 1, OTHER: 1}}
    ).n_tokens == pytest.approx(200)
    weights = dict(
        mixing.tempered_targets(counts_df, ["source"])["source"]
        .select("value", "weight")
        .collect()
    )
    scale = 0.8 / (100**0.5 + 60**0.5)
    assert weights == pytest.approx(
        {"a": scale * 100**0.5, "c": scale * 60**0.5, OTHER: 0.2}
    )


def test_supports_high_cardinality_targets(spark):
    weights = dict.fromkeys(map(str, range(2000)), 1)
    counts_df = counts(spark, [(value, value, 10 + int(value)) for value in weights])
    assert mixing.calibrate(
        counts_df, {"source": weights, "lang": weights}
    ).n_tokens == pytest.approx(20_000)


def compute_sampling_probabilities(spark, cells: list) -> dict:
    """Return the default mixture's sampling probabilities, using one document per (source, lang, word count)."""
    rows = [
        (i, "lengthy " * n, source, lang) for i, (source, lang, n) in enumerate(cells)
    ]
    docs = spark.createDataFrame(
        rows, "doc_id long, text string, source string, lang string"
    )
    return {
        tuple(row.row): row.probability
        for row in mixing.compute_mixture_sample(docs, F.struct("source", "lang"))[
            0
        ].collect()
    }


def test_high_cardinality_sources_get_individual_targets(spark):
    sizes = 100_000 // np.arange(1, 501)
    probs = compute_sampling_probabilities(
        spark, [(f"s{i}", "en", int(n)) for i, n in enumerate(sizes)]
    )
    cutoff_size = sizes[::-1][sizes[::-1].cumsum() > 0.01 * sizes.sum()][0]
    assert [probs[f"s{i}", "en"] for i in range(500)] == pytest.approx(
        np.minimum(cutoff_size / sizes, 1) ** 0.5, rel=1e-3
    )


@pytest.mark.parametrize("lang", ["en", "xx"])
def test_tiny_source_is_fully_retained_without_shrinking_mixture(spark, lang):
    probs = compute_sampling_probabilities(
        spark, [("a", "en", 40_000), ("b", "en", 10_000), ("stray", lang, 1)]
    )
    assert probs == pytest.approx(
        {("a", "en"): 0.5, ("b", "en"): 1, ("stray", lang): 1}, rel=1e-3
    )


@pytest.mark.parametrize(
    "names, n_tokens", [(["source"], None), (["source", "lang"], 60_000)]
)
def test_distributed_raking_matches_in_memory(spark, no_broadcast, names, n_tokens):
    token_counts = {
        (f"s{i}", lang): n // i + i % 7
        for i in range(1, 301)
        for lang, n in [("en", 90_000), ("de", 30_000)]
    }
    token_counts |= {(None, "en"): 9000, (None, "de"): 4000, ("stray", "de"): 1}
    counts_df = counts(spark, [(*cell, n) for cell, n in token_counts.items()])
    targets = mixing.tempered_targets(counts_df, names)
    in_memory, distributed = (
        mixing.calibrate(counts_df, targets, n_tokens, cells_in_memory=n)
        for n in (len(token_counts), 0)
    )
    assert distributed.error < 1e-3 and distributed.n_tokens == pytest.approx(
        in_memory.n_tokens
    )
    probs = chances(spark, distributed, token_counts)
    assert (
        probs == pytest.approx(chances(spark, in_memory, token_counts))
        and probs["stray", "de"] == 1
    )
    assert shares(probs, token_counts, 0)[None] == pytest.approx(
        13_000 / sum(token_counts.values()), rel=1e-3
    )


def test_sample_matches_target_shares(spark, delivered):
    result = queries.source_mixture(spark, delivered("sf0.1")).toPandas()
    assert result.kept.mean() > 0.5
    assert len(result) == 10_000 and result.kept.mean() == pytest.approx(
        result.probability.mean(), abs=0.02
    )
    for dimension in ("source", "lang", "topic"):
        sqrt_counts = result.groupby(dimension).n_tokens.sum() ** 0.5
        expected = (
            (result.n_tokens * result.probability).groupby(result[dimension]).sum()
        )
        sampled = result[result.kept].groupby(dimension).n_tokens.sum()
        # Topics are nested within languages in this dataset, so the topic targets have to be relaxed.
        target = expected if dimension == "topic" else sqrt_counts
        assert np.allclose(expected / expected.sum(), target / target.sum(), atol=1e-3)
        assert np.allclose(sampled / sampled.sum(), target / target.sum(), atol=0.04)
    assert (
        result.groupby(["topic", "lang"]).n_tokens.sum().groupby("topic").max().sum()
        > 0.9 * result.n_tokens.sum()
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    texts = [*EDGE_CASE_TEXTS * 2, "lengthy wording " * 300_000]
    docs = documents(spark, texts, [None, *range(8)] * 2 + [9])
    docs = with_conflicting_columns(docs).withColumns(
        {
            "source": F.lit(None).cast("string"),
            "lang": F.lit("en"),
            "topic": F.lit(1),
            "probability": F.lit("x"),
        }
    )
    token_counts = docs.select(mixing.profile_text(F.col("text"))["n_tokens"]).collect()
    assert [row[0] for row in token_counts] == [
        len((text or "").encode().split()) for text in texts
    ]
    sample_df = mixing.sample_mixture(docs, {"lang": {"en": 1}})
    assert sample_df.columns == docs.columns and sample_df.count() == len(texts)
    id_counts = Counter(
        row.doc_id for row in mixing.sample_mixture(docs).where("doc_id < 9").collect()
    )
    assert set(id_counts.values()) == {2}
    assert (
        mixing.sample_mixture(docs.limit(0)).count()
        == mixing.sample_mixture(docs.where("text = ''")).count()
        == 0
    )


def test_distributed_relaxed_iterations_match_in_memory(spark, monkeypatch):
    monkeypatch.setattr(raking, "_SWEEPS", 2)
    cells = [("a", "en"), ("b", "en"), ("b", "de")]
    counts_df = counts(spark, [(*cell, n) for cell, n in zip(cells, [900, 100, 300])])
    targets = {"source": {"a": 4, "b": 1}, "lang": {"en": 1, "de": 1}}
    with pytest.warns(UserWarning, match="raking stopped"):
        mixtures = [
            mixing.calibrate(counts_df, targets, cells_in_memory=n, adjust=True)
            for n in (3, 0)
        ]
    assert chances(spark, mixtures[1], cells) == pytest.approx(
        chances(spark, mixtures[0], cells)
    )
