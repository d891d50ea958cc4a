import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from playlake.llm import tables
from playlake.llm.minhash import MinHash
from tests.llm import test_decontamination, test_minhash
from tests.llm.corpora import EDGE_CASE_TEXTS, random_text, with_conflicting_columns

STAGES = dict(corpus_pipeline.STAGES)
DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def kept(spark, delivered, tmp_path_factory) -> dict[str, list]:
    """Return the input rows and each stage's output rows, passing data between stages through Parquet."""
    data_dir = delivered("sf0.01")
    output_dir = tmp_path_factory.mktemp("stages")
    docs = tables.read(spark, data_dir, "documents")
    rows_by_stage = {"input": docs.orderBy("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, data_dir).write.parquet(str(output_dir / name))
        docs = spark.read.parquet(str(output_dir / name))
        rows_by_stage[name] = docs.orderBy("doc_id").collect()
    return rows_by_stage


def test_each_stage_returns_subset_of_its_input(kept):
    *filtered, sharded = kept.values()
    assert all(
        set(after) < set(before) for before, after in zip(filtered, filtered[1:])
    )
    assert [row[:5] for row in sharded] == [tuple(row) for row in filtered[-1]]
    assert len({(row.shard, row.slot) for row in sharded}) == len(sharded)


def test_quality_filter_keeps_high_quality_and_drops_low_quality_documents(
    spark, delivered, kept
):
    labels = tables.read(spark, delivered("sf0.01"), "labels").collect()
    retained_ids = {row.doc_id for row in kept["quality"]}
    confusion = Counter((row.quality, row.doc_id in retained_ids) for row in labels)
    assert (
        confusion[1, False] <= 0.01 * confusion[1, True]
        and confusion[0, True] <= 0.1 * confusion[0, False]
    )


def test_dedup_keeps_one_document_per_cluster(kept):
    expected = test_minhash.brute_force_dedup(
        [row.text for row in kept["quality"]], MinHash(shingle_words=5, percent=80)
    )
    assert kept["near_duplicates"] == [
        row for row, (*_, is_retained) in zip(kept["quality"], expected) if is_retained
    ]


def test_decontamination_drops_exactly_the_contaminated_documents(
    spark, delivered, kept
):
    rows = kept["near_duplicates"]
    benchmark_items = tables.read(spark, delivered("sf0.01"), "benchmark").collect()
    expected = test_decontamination.brute_force_contamination(
        [row.text for row in rows], benchmark_items
    )
    assert kept["decontamination"] == [
        row
        for row, (n, matches, _) in zip(rows, expected)
        if not matches or 20 * len(matches) < n
    ]


def test_run_applies_all_stages(spark, delivered, kept):
    assert (
        corpus_pipeline.run(spark, delivered("sf0.01")).orderBy("doc_id").collect()
        == kept["sharding"]
    )


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_edge_case_rows_extra_columns_and_empty_input(
    spark, delivered, no_broadcast, name
):
    long_text = random_text(random.Random(1), 400_000)
    rows = [
        (i, text, "en", None, None)
        for i, text in enumerate([*EDGE_CASE_TEXTS, long_text, long_text])
    ] * 2
    rows += [
        (None,) * 5,
        (None, "no id", None, "web", 5),
        (1, "an id used twice", "de", "web", -1),
    ]
    extra_columns = {
        "shard": F.lit("old"),
        "score": F.create_map(F.lit(1), F.lit(2)),
        "a.b": F.lit(0),
        "N_Tokens": F.lit("x"),
    }
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA)
    ).withColumns(extra_columns)

    result_df = STAGES[name](spark, docs, delivered("sf0.001"))
    assert result_df.columns == docs.columns + ["slot"] * (name == "sharding")
    row_counts = Counter(row[:5] for row in result_df.collect())
    assert row_counts <= Counter(rows) and row_counts
    if name in ("decontamination", "sharding"):
        assert row_counts == Counter(rows)
    assert STAGES[name](spark, docs.limit(0), delivered("sf0.001")).collect() == []
