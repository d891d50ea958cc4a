import random
import zlib

import pytest
from pyspark.sql import functions as F

from playlake.llm import queries, sharding
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, with_conflicting_columns


def assign_and_collect_shards(docs_df, n_shards: int = 4, **kwargs):
    sharded_df = sharding.assign_shards(docs_df, n_shards, **kwargs)
    result = sharded_df.withColumn("size", sharding.size(F.col("text"))).toPandas()
    assert (
        len(result) == docs_df.count() and result.shard.between(0, n_shards - 1).all()
    )
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in result.groupby("shard").slot
    )
    return result


def compute_shard_imbalance(assignments) -> float:
    sizes = assignments.groupby("shard")["size"].sum()
    return (sizes / sizes.mean() - 1).abs().max()


@pytest.fixture(scope="module")
def uneven(spark):
    rng = random.Random(5)
    texts = [f"{i} " + "x" * int(rng.lognormvariate(4, 1)) for i in range(9000)]
    return documents(spark, [*texts, *texts[:500], *["the same text " * 7] * 4500])


def test_balances_bytes_and_splits_only_oversized_groups(uneven):
    result = assign_and_collect_shards(uneven)
    assert compute_shard_imbalance(result) < 0.02
    n_shards = result.groupby("text").shard.nunique()
    assert list(n_shards[n_shards > 1].index) == ["the same text " * 7]


def test_multi_range_groups_are_not_split_and_balance_matches_cumulative_sum_baseline(
    spark,
):
    texts = (
        [f"{i:099}" for i in range(19_000)]
        + [f"group {i:093}" for i in range(100)] * 100
        + ["x" * 99] * 1500
    )
    result = assign_and_collect_shards(documents(spark, texts), 16)
    assert (result.groupby("text").shard.nunique() == 1).all()
    groups = (
        result.groupby("text")["size"].sum().sample(frac=1, random_state=0).to_frame()
    )
    baseline = groups.assign(
        shard=(groups["size"].cumsum() - groups["size"] / 2)
        * 16
        // groups["size"].sum()
    )
    assert compute_shard_imbalance(result) <= min(
        compute_shard_imbalance(baseline), 0.02
    )


def test_splits_groups_only_when_no_shard_has_capacity(spark):
    result = assign_and_collect_shards(
        documents(spark, [f"group {i}" for i in range(5)] * 2000)
    )
    assert compute_shard_imbalance(result) < 0.02 and sorted(
        result.groupby("text").shard.nunique()
    ) == [1, 1, 1, 1, 4]


def test_result_is_independent_of_shuffle_partition_count(uneven, settings):
    expected = assign_and_collect_shards(uneven).sort_values(
        "doc_id", ignore_index=True
    )
    with settings({"spark.sql.shuffle.partitions": "2000"}):
        assert expected.equals(
            assign_and_collect_shards(uneven).sort_values("doc_id", ignore_index=True)
        )


def test_large_documents_do_not_skew_shards(spark):
    texts = [f"{i:0100}" for i in range(3000)] + [str(i) * 40_000 for i in range(3)]
    assert (
        compute_shard_imbalance(assign_and_collect_shards(documents(spark, texts)))
        < 0.02
    )
    result = assign_and_collect_shards(documents(spark, [*texts, "x" * 900_000]))
    assert (
        sorted(result.groupby("shard").size())[0] == 1
        and compute_shard_imbalance(result[result.doc_id < len(texts)]) < 0.02
    )


@pytest.mark.parametrize("doc_id", [7, None])
def test_heavily_duplicated_row_is_spread_across_shards(spark, doc_id):
    texts = [f"{i:0100}" for i in range(4000)] + ["x" * 100] * 2000
    ids = [*range(10, 4010), *[doc_id] * 2000]
    docs_df = with_conflicting_columns(documents(spark, texts, ids))
    first, second = (
        assign_and_collect_shards(df, 8).sort_values(
            ["shard", "slot"], ignore_index=True
        )
        for df in (docs_df, docs_df.repartition(5))
    )
    assert compute_shard_imbalance(first) < 0.02 and first.equals(second)
    assert sorted(first.text) == sorted(texts) and list(first.columns) == [
        *docs_df.columns,
        "shard",
        "slot",
        "size",
    ]
    slots = first[first.text == "x" * 100].groupby("shard").slot
    assert slots.ngroups >= 3 and (slots.max() - slots.min() + 1 == slots.size()).all()


def test_oversized_ranges_are_subdivided(spark, uneven):
    sizes_df = uneven.select(
        F.xxhash64("text").alias("group"),
        F.xxhash64("doc_id").alias("member"),
        F.length("text").alias("size"),
    )
    splitters, ranges = sharding._compute_balanced_ranges(sizes_df, 64)
    assert splitters == sorted(set(splitters))
    assert (
        max(n_bytes for n_bytes, _ in ranges)
        <= 2 * sum(n_bytes for n_bytes, _ in ranges) / 64
    )


def test_result_is_independent_of_input_partitioning(uneven):
    first, second = (
        assign_and_collect_shards(df).sort_values("doc_id", ignore_index=True)
        for df in (uneven, uneven.repartition(5))
    )
    assert first.equals(second)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    texts = [*EDGE_CASE_TEXTS * 3, "x" * 3_000_000]
    docs_df = with_conflicting_columns(
        documents(spark, texts, [None, 1, 1] * 9 + [2])
    ).withColumn("shard", F.lit("old"))
    result = assign_and_collect_shards(docs_df, 16)
    assert list(result.columns) == [*docs_df.columns, "slot", "size"] and set(
        result["range"]
    ) == {"range"}
    assert assign_and_collect_shards(documents(spark, [])).empty


def test_shards_are_written_in_slot_order(spark, uneven, tmp_path):
    sharding.write_shards(sharding.assign_shards(uneven, 3), str(tmp_path / "shards"))
    for shard in range(3):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        slots = [
            row.slot
            for file in files
            for row in spark.read.parquet(str(file)).collect()
        ]
        assert slots == list(range(len(slots))) and slots


def test_query_balances_shards_without_python_udfs(spark, delivered):
    data_dir = delivered("sf0.1")
    shards_df = queries.document_shards(spark, data_dir)
    assert not any(
        name in shards_df._jdf.queryExecution().executedPlan().toString()
        for name in ("Python", "Arrow")
    )
    result = shards_df.join(
        spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id"
    ).toPandas()
    assert compute_shard_imbalance(result) < 0.02 and result.shard.nunique() == 16
    assert list(result.text_crc32) == [
        zlib.crc32(text.encode()) for text in result.text
    ]
    assert list(result["size"]) == [len(text.encode()) + 1 for text in result.text]
