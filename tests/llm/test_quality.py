import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from playlake.llm import quality, queries, tables
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
)


def labels(spark, rows: list):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def scores(docs_df, model) -> list[float]:
    return [
        row[0] for row in docs_df.select(quality.score(model, F.col("text"))).collect()
    ]


@pytest.fixture(scope="module")
def examples(spark):
    rng = random.Random(3)
    texts = [random_text(rng, rng.randrange(50, 300)) for _ in range(80)]
    texts[::4] = [text.replace(" ", "$$$ ") for text in texts[::4]]
    return documents(spark, texts), [(i, int(i % 4 > 0)) for i in range(80)]


def test_classifies_held_out_documents_with_high_recall(spark, delivered):
    data_dir = delivered("sf0.1")
    result = (
        queries.quality_scores(spark, data_dir)
        .join(tables.read(spark, data_dir, "labels"), "doc_id")
        .toPandas()
    )
    assert (
        result.score.between(0, 1).all()
        and (result.predicted == (result.score >= 0.5)).all()
    )
    recall = (
        (result.predicted == result.quality)[result.held_out]
        .groupby(result.quality)
        .mean()
    )
    assert recall[1] >= 0.995 and recall[0] >= 0.95


def test_held_out_labels_do_not_leak_into_training(spark, delivered, tmp_path):
    data_dir = delivered("sf0.01")
    tables.read(spark, data_dir, "documents").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    flipped = F.when(
        tables.is_held_out(F.col("doc_id")), 1 - F.col("quality")
    ).otherwise(F.col("quality"))
    tables.read(spark, data_dir, "labels").withColumn("quality", flipped).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    before, after = (
        queries.quality_scores(spark, str(d)).orderBy("doc_id").toPandas()
        for d in (data_dir, tmp_path)
    )
    assert np.allclose(before.score, after.score)


def test_scores_match_posterior_of_two_gaussians():
    rng = np.random.default_rng(0)
    classes = [
        rng.normal(0, 1, (300, 3)) @ rng.normal(0, 1, (3, 3)) + shift
        for shift in (0, 1)
    ]
    with_intercept = [np.c_[np.ones(300), rows] for rows in classes]
    model = quality.Discriminant.from_moments(
        np.array([rows.T @ rows for rows in with_intercept]), pooling=0, ridge=1e-12
    )
    points = rng.normal(0.5, 0.3, (20, 3))

    def compute_density(rows):
        covariance = np.cov(rows.T, bias=True)
        centered = points - rows.mean(axis=0)
        distances = np.sum(centered @ np.linalg.inv(covariance) * centered, axis=1)
        return np.exp(-0.5 * distances) / np.linalg.det(covariance) ** 0.5

    negative_density, positive_density = map(compute_density, classes)
    assert np.allclose(
        model.probabilities(points),
        positive_density / (positive_density + negative_density),
    )


def compute_reference_features(text: str | None) -> list[float]:
    data = (text or "").encode()
    words = data.lower().split()
    n = len(words) + 30
    four_grams = list(zip(words, words[1:], words[2:], words[3:]))
    byte_ratios = [
        sum(byte in byte_class for byte in data) / (len(data) + 180)
        for byte_class in quality._BYTE_KINDS.values()
    ]
    counts = [
        sum(len(word) <= 3 for word in words) + 9,
        sum(len(word) >= 20 for word in words),
        sum(a == b for a, b in zip(words, words[1:])),
        len(words) - len(set(words)),
        len(four_grams) - len(set(four_grams)),
    ]
    return [
        *np.sqrt(byte_ratios),
        np.log(n),
        np.log((sum(map(len, words)) + 150) / n),
        *np.sqrt(np.array(counts) / n),
    ]


def test_features_match_reference_implementation(spark, delivered):
    texts = [
        row.text
        for row in tables.read(spark, delivered("sf0.001"), "documents").collect()
    ] + EDGE_CASE_TEXTS
    assert np.allclose(
        quality.statistics(pa.array(texts)),
        [compute_reference_features(text) for text in texts],
    )


def test_covariances_shrink_toward_pooled_covariance_and_diagonal_variances():
    rng = np.random.default_rng(1)
    classes = [
        rng.normal(0, 1, (n, 3)) @ rng.normal(0, 1, (3, 3)) + shift
        for n, shift in ((100, 0), (300, 1))
    ]
    with_intercept = [np.c_[np.ones(len(rows)), rows] for rows in classes]
    model = quality.Discriminant.from_moments(
        np.array([rows.T @ rows for rows in with_intercept]), pooling=0.4, ridge=0.2
    )
    class_covariances = [np.cov(rows.T, bias=True) for rows in classes]
    pooled = 0.25 * class_covariances[0] + 0.75 * class_covariances[1]
    variances = np.diag(np.concatenate(classes).var(axis=0))
    for covariance, whitener in zip(class_covariances, model.whiteners):
        expected = 0.8 * (0.6 * covariance + 0.4 * pooled) + 0.2 * variances
        assert np.allclose(np.linalg.inv(whitener.T @ whitener), expected)


def test_fit_computes_features_only_for_labelled_documents(
    spark, examples, no_broadcast, monkeypatch
):
    (docs_df, label_rows), prefiltered_dfs, original_prefilter = (
        examples,
        [],
        quality.likely_matches,
    )
    monkeypatch.setattr(
        quality,
        "likely_matches",
        lambda *args: prefiltered_dfs.append(original_prefilter(*args))
        or prefiltered_dfs[-1],
    )
    int_id_df = docs_df.withColumn("doc_id", F.col("doc_id").cast("int"))
    model = quality.fit(int_id_df, labels(spark, [*label_rows[:20], (2**40, 1)]))
    assert prefiltered_dfs[0].count() == 20
    assert np.allclose(
        model.means,
        quality.fit(docs_df.where("doc_id < 20"), labels(spark, label_rows)).means,
    )


def test_features_cover_full_text_and_are_independent_of_batch():
    clean_text = random_text(random.Random(1), 400_000)
    texts = [*EDGE_CASE_TEXTS, "one", clean_text, clean_text + " $" * 50]
    batch_features = quality.statistics(pa.array(texts))
    assert np.array_equal(
        batch_features,
        [quality.statistics(pa.array([text], pa.string()))[0] for text in texts],
    )
    assert np.array_equal(batch_features[0], batch_features[1]) and not np.array_equal(
        batch_features[-1], batch_features[-2]
    )


def test_handles_duplicate_or_invalid_labels_and_edge_case_texts(spark, examples):
    docs_df, label_rows = examples
    model = quality.fit(docs_df, labels(spark, label_rows))
    noisy_model = quality.fit(
        with_conflicting_columns(docs_df),
        labels(spark, [*label_rows, *label_rows[:9], (None, 1), (3, None), (4, 7)]),
    )
    edge_case_df = documents(spark, EDGE_CASE_TEXTS, [None] * len(EDGE_CASE_TEXTS))
    assert all(0 <= score <= 1 for score in scores(edge_case_df, model))
    assert scores(edge_case_df, noisy_model) == pytest.approx(
        scores(edge_case_df, model)
    )


def test_filter_keeps_high_quality_rows_and_preserves_columns(spark, examples):
    docs_df, label_rows = examples
    duplicated_df = with_conflicting_columns(docs_df.unionAll(docs_df))
    filtered_df = quality.filter_by_score(
        duplicated_df, quality.fit(docs_df, labels(spark, label_rows[:60]))
    )
    assert filtered_df.columns == duplicated_df.columns
    assert sorted(row.doc_id for row in filtered_df.collect()) == sorted(
        i for i, label in label_rows * 2 if label
    )


def test_falls_back_to_priors_when_a_class_is_missing(spark, examples):
    docs_df, _ = examples
    assert set(scores(docs_df, quality.fit(docs_df, labels(spark, [])))) == {0.5}
    assert min(scores(docs_df, quality.fit(docs_df, labels(spark, [(1, 1)])))) > 0.5
    assert (
        scores(docs_df.limit(0), quality.fit(docs_df.limit(0), labels(spark, [(1, 1)])))
        == []
    )
