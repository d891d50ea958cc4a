"""Distributed listing and reading of directory trees with very many small files.

Spark's built-in scans list all files on one machine and skip empty files. Here, tasks access storage through PyArrow.
"""

import functools

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.operators.sizing import get_shuffle_partitions
from playlake.sources.scratch import materialize
from playlake.sources.storage import Storage

_FILES_PER_BATCH = 1000


def list_files_recursively(spark: SparkSession, root: str) -> DataFrame:
    """List files under `root` breadth-first, as relative paths in a `file` column. Hidden entries are skipped."""
    fs_factory = Storage(spark, root).opener(root)

    def list_entries(batches):
        from pyarrow.fs import FileSelector, FileType

        fs, base_path = fs_factory()
        for batch in batches:
            entries = [
                (f"{directory}/{entry.base_name}", entry.type == FileType.Directory)
                for directory in batch["path"].to_pylist()
                for entry in fs.get_file_info(FileSelector(base_path + directory))
                if not entry.base_name.startswith(("_", "."))
            ]
            if entries:
                yield pa.record_batch(
                    list(map(list, zip(*entries))), names=["path", "is_folder"]
                )

    dirs_df = spark.range(1, numPartitions=1).select(F.lit("").alias("path"))
    level_dfs = []
    while not dirs_df.isEmpty():
        entries_df = _repartition_paths(dirs_df, "path").mapInArrow(
            list_entries, "path string, is_folder boolean"
        )
        level_dfs.append(materialize(entries_df, "files"))
        dirs_df = level_dfs[-1].where("is_folder").select("path")
    files_df = functools.reduce(DataFrame.union, level_dfs).where(~F.col("is_folder"))
    return files_df.select(F.substr("path", F.lit(2)).alias("file"))


def read(spark: SparkSession, root: str) -> DataFrame:
    """Read each file from `list_files_recursively` as (`file`, `bytes`), decompressing based on its extension."""
    fs_factory = Storage(spark, root).opener(root)

    def read_files(batches):
        fs, base_path = fs_factory()

        def read_file(relative_path: str) -> bytes:
            with fs.open_input_stream(f"{base_path}/{relative_path}") as stream:
                return stream.read()

        for batch in batches:
            for offset in range(0, len(batch), _FILES_PER_BATCH):
                paths = batch["file"][offset : offset + _FILES_PER_BATCH]
                yield pa.record_batch(
                    {
                        "file": paths,
                        "bytes": pa.array(
                            map(read_file, paths.to_pylist()), pa.binary()
                        ),
                    }
                )

    return _repartition_paths(list_files_recursively(spark, root), "file").mapInArrow(
        read_files, "file string, bytes binary"
    )


def _repartition_paths(names: DataFrame, column: str) -> DataFrame:
    return names.repartition(get_shuffle_partitions(names), column)
