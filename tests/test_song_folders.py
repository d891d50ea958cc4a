"""Tests for reading and writing songs partitioned by artist.

Tasks handle the partition directories directly, because Spark's writer is slow with so many of them.
"""

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from playlake.plans.common import count_table_rows, build_songs_table
from playlake.sources.lake import Lake
from playlake.sources.storage import Storage
from playlake.star import dimensions
from tests.builders import bag, catalog, record

N_SONGS = 210


@pytest.fixture
def songs(spark):
    return dimensions.songs(
        catalog(
            spark, [record(song_id=f"S{n}", artist_id=f"A{n}") for n in range(N_SONGS)]
        )
    )


@pytest.fixture
def lake(spark, tmp_path, songs):
    """Return a lake with enough song partition directories that tasks read them directly."""
    return Lake(spark, str(tmp_path)).write(build_songs_table(songs))


@pytest.fixture
def decoded(songs, monkeypatch):
    """Record the output columns of each mapInArrow scan of small partition directories."""
    original_map_in_arrow = type(songs).mapInArrow
    scans = []

    def spy_map_in_arrow(df, func, schema):
        mapped_df = original_map_in_arrow(df, func, schema)
        if "_values" in mapped_df.columns:
            scans.append(set(mapped_df.columns))
        return mapped_df

    monkeypatch.setattr(type(songs), "mapInArrow", spy_map_in_arrow)
    return scans


def test_read_partition_count_is_a_multiple_of_core_count(spark, lake, settings):
    n_cores = spark.sparkContext.defaultParallelism
    for n_partitions, n_waves in [(1, 1), (n_cores + 1, 2)]:
        with settings({"spark.sql.shuffle.partitions": n_partitions}):
            assert lake.read("songs").rdd.getNumPartitions() == n_waves * n_cores


def test_write_evaluates_songs_only_once(spark, tmp_path, songs):
    n_evaluations = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def count_evaluations(value):
        n_evaluations.add(1)
        return value

    Lake(spark, str(tmp_path)).write(
        build_songs_table(songs.withColumn("artist_id", count_evaluations("artist_id")))
    )
    assert n_evaluations.value == N_SONGS


@pytest.mark.parametrize(
    ("periods", "year"), [([], None), (["year"], record()["year"])]
)
def test_row_count_decodes_no_data_columns(lake, songs, decoded, periods, year):
    assert bag(count_table_rows(lake, {"songs": periods})) == Counter(
        [("songs", year, None, N_SONGS)]
    )
    assert [scan & set(songs.columns) for scan in decoded] == [set()]


def fail_on_store_operation(monkeypatch, operation: str) -> None:
    """Patch the filesystem used by tasks to raise PermissionError on the given operation."""
    original_opener = Storage.opener

    class FailingFileSystem:
        def __init__(self, fs):
            self.store = fs

        def __getattr__(self, name):
            if name == operation:
                raise PermissionError(name)
            return getattr(self.store, name)

    def failing_opener(storage, path):
        fs, base_path = original_opener(storage, path)()
        return lambda: (FailingFileSystem(fs), base_path)

    monkeypatch.setattr(Storage, "opener", failing_opener)


def test_overwrite_does_not_list_new_partition_directories(lake, songs, monkeypatch):
    fail_on_store_operation(monkeypatch, "get_file_info")
    subset_df = songs.where("song_id < 'S2'")
    assert bag(lake.write(build_songs_table(subset_df)).read("songs")) == bag(subset_df)


def test_only_large_files_use_random_access_reads(lake, songs, monkeypatch):
    with monkeypatch.context() as patch:
        fail_on_store_operation(patch, "open_input_file")
        assert bag(lake.read("songs")) == bag(songs)
    long_title = F.array_join(
        F.transform(
            F.sequence(F.lit(0), F.lit(5000)), lambda n: F.md5(n.cast("string"))
        ),
        "",
    )
    updated_df = songs.withColumn(
        "title", F.when(F.col("song_id") == "S0", long_title).otherwise(F.col("title"))
    )
    assert bag(lake.write(build_songs_table(updated_df)).read("songs")) == bag(
        updated_df
    )


def test_file_path_column_is_included_only_when_requested(lake, songs, decoded):
    assert bag(lake.read("songs")) == bag(songs)
    assert len(bag(lake.read_with_files("songs"), "file_path")) == N_SONGS
    assert ["_path" in scan for scan in decoded] == [False, True]


def test_parquet_statistics_are_written_only_for_files_with_many_rows(
    spark, tmp_path, songs
):
    two_artists_df = songs.withColumn(
        "artist_id", (F.col("song_id") == "S0").cast("string")
    )
    lake = Lake(spark, str(tmp_path)).write(build_songs_table(two_artists_df))
    footers = map(pq.read_metadata, Path(lake.path("songs")).rglob("part-*.parquet"))
    has_stats_by_row_count = {
        footer.num_rows: footer.row_group(0).column(0).is_stats_set
        for footer in footers
    }
    assert has_stats_by_row_count == {1: False, N_SONGS - 1: True}
