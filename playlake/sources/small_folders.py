"""Distributed reads and writes for Parquet tables with very many small partitions.

Spark's built-in writer spends milliseconds on each partition directory and commits them serially on the driver. Its
reader lists them all on the driver and infers partition values in quadratic time. Here, Spark distributes directories
across tasks, which access them through PyArrow. The layout is Hive-style, like Spark's, so any Parquet reader works.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playlake.operators.sizing import get_shuffle_partitions
from playlake.sources.scratch import materialize, release
from playlake.sources.storage import Storage

# Placeholder used in directory names for a null or empty partition value.
HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Partitions with more rows are split across tasks, each of which writes a file.
ROWS_PER_FILE = 100_000
_ESCAPED_CHARS_PATTERN = r"""[\x00-\x1f"#%'*/:=?\\\x7f{\[\]^]"""
_SUPPORTED_SCHEMES = ("file", "s3", "s3a", "s3n")
_ROWS_PER_BATCH = 2000
# Up to this many rows per file, dictionary encoding and column statistics cost more than they save.
_SMALL_ROW_COUNT = 100
# Files up to this size are fetched in a single request, instead of one for the footer and one per column.
_SMALL_FILE_BYTES = 1 << 16


def supports_direct_access(storage: Storage, path: str) -> bool:
    """Return whether tasks can access the path through PyArrow, without Hadoop."""
    return storage.uri(path).partition(":")[0] in _SUPPORTED_SCHEMES


@dataclass(frozen=True)
class SmallPartitionStore:
    """Reads and writes the partitions of the table at `path`. Data files are named `part-<number>-<tag>.parquet`."""

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: Sequence[str]
    tag: str

    def write(
        self, df: DataFrame, rows_per_file: int = ROWS_PER_FILE, is_new: bool = False
    ) -> int:
        """Overwrite only the partitions present in `df` and return the number of files written.

        File names are deterministic and each file is written atomically, so a task or the whole call can be retried.
        Set `is_new` for a new table to skip checking its partitions for stale files.
        """
        data_columns = self._stored.names
        partition_columns = list(self.partition_by)
        staged_df = materialize(
            df.select(
                F.array(*map(_format_partition_value, partition_columns)).alias(
                    "_values"
                ),
                *data_columns,
            ),
            "filed",
        )
        file_counts_df = staged_df.groupBy("_values").agg(
            F.ceil(F.count("*") / rows_per_file).alias("_n_files")
        )
        with_counts_df = staged_df.join(
            F.broadcast(file_counts_df.where(F.col("_n_files") > 1)), "_values", "left"
        ).fillna(1, ["_n_files"])
        bucketed_df = with_counts_df.withColumn(
            "_number", F.pmod(F.xxhash64(*data_columns), F.col("_n_files"))
        )
        sorted_df = _repartition_by_keys(
            bucketed_df, "_values", "_number"
        ).sortWithinPartitions("_values", "_number")
        fs_factory = self._opener()
        write_file = self._putter()
        arrow_schema = to_arrow_schema(self._stored)
        tag = self.tag
        escape_pattern = _ESCAPED_CHARS_PATTERN

        def write_files(batches):
            import itertools
            import re

            from pyarrow.fs import FileSelector

            def split_by_file(batch):
                data = batch.select(data_columns).cast(arrow_schema)
                keys = zip(
                    *(
                        batch[name].to_pylist()
                        for name in ("_values", "_number", "_n_files")
                    )
                )
                offset = 0
                for key, group in itertools.groupby(keys):
                    n_rows = sum(1 for _ in group)
                    yield key, data.slice(offset, n_rows)
                    offset += n_rows

            def format_partition_dir(column: str, value: str) -> str:
                parts = (
                    re.sub(escape_pattern, lambda match: f"%{ord(match[0]):02X}", part)
                    for part in (column, value)
                )
                return "=".join(parts)

            (fs, base_path), n_written = fs_factory(), 0
            keyed_slices = itertools.chain.from_iterable(map(split_by_file, batches))
            for (partition_values, file_index, n_files), slices in itertools.groupby(
                keyed_slices, lambda item: item[0]
            ):
                partition_dir = "/".join(
                    [
                        base_path,
                        *map(format_partition_dir, partition_columns, partition_values),
                    ]
                )
                fs.create_dir(partition_dir)
                if file_index == 0 and not is_new:
                    expected_names = {
                        f"part-{i:05d}-{tag}.parquet" for i in range(n_files)
                    }
                    for entry in fs.get_file_info(FileSelector(partition_dir)):
                        if (
                            entry.base_name.startswith("part-")
                            and entry.base_name not in expected_names
                        ):
                            write_file(fs, entry.path, [])
                write_file(
                    fs,
                    f"{partition_dir}/part-{file_index:05d}-{tag}.parquet",
                    (data for _, data in slices),
                )
                n_written += 1
            yield pa.record_batch({"n": [n_written]})

        n_written = (
            sorted_df.mapInArrow(write_files, "n long").agg(F.sum("n")).first()[0] or 0
        )
        release(staged_df)
        return n_written

    def write_nothing(self, partitions_df: DataFrame) -> None:
        """Truncate the partitions in the `folder` column, given as URI-encoded paths relative to the table."""
        fs_factory = self._opener()
        write_file = self._putter()

        def truncate_files(batches):
            from urllib.parse import unquote

            from pyarrow.fs import FileSelector

            fs, base_path = fs_factory()
            for batch in batches:
                for partition_dir in batch["folder"].to_pylist():
                    for entry in fs.get_file_info(
                        FileSelector(f"{base_path}/{unquote(partition_dir)}")
                    ):
                        if entry.base_name.startswith("part-"):
                            write_file(fs, entry.path, [])
            yield from ()

        _repartition_by_keys(partitions_df, "folder").mapInArrow(
            truncate_files, "n long"
        ).write.format("noop").mode("append").save()

    def read(
        self, columns: Sequence[str] | None = None, with_file_metadata: bool = True
    ) -> DataFrame:
        """Read the table. Partition directories are listed again on every action.

        Spark can't push column pruning down to the tasks, so they decode every column unless `columns` is given.
        `with_file_metadata` adds a `_metadata` struct with each row's `file_path` and `file_size`.
        """
        columns = self.schema.names if columns is None else columns
        read_schema = StructType(
            [field for field in self._stored if field.name in columns]
        )
        metadata_schema = StructType.fromDDL(
            "_values array<string>"
            + (", _path string, _size long" if with_file_metadata else "")
        )
        fs_factory = self._opener()
        arrow_schema = to_arrow_schema(read_schema)
        depth = len(self.partition_by)
        rows_per_batch = _ROWS_PER_BATCH
        small_file_bytes = _SMALL_FILE_BYTES

        def list_entries(fs, base_path: str, batches):
            from pyarrow.fs import FileSelector

            for batch in batches:
                for directory in batch["folder"].to_pylist():
                    for entry in fs.get_file_info(FileSelector(base_path + directory)):
                        if not entry.base_name.startswith(("_", ".")):
                            yield directory, entry

        def list_subdirs(batches):
            import itertools

            entries = list_entries(*fs_factory(), batches)
            while chunk := list(itertools.islice(entries, rows_per_batch)):
                subdirs = [
                    f"{directory}/{entry.base_name}"
                    for directory, entry in chunk
                    if not entry.is_file
                ]
                yield pa.record_batch({"folder": pa.array(subdirs, pa.string())})

        def read_files(batches):
            from urllib.parse import quote, unquote

            import numpy as np
            import pyarrow.parquet as pq

            def concat_with_metadata(data_batches: list, batch_metadata: list):
                arrays = dict(
                    zip(
                        arrow_schema.names,
                        pa.Table.from_batches(data_batches)
                        .cast(arrow_schema)
                        .combine_chunks()
                        .columns,
                    )
                )
                batch_indices = np.repeat(
                    np.arange(len(data_batches)), [len(batch) for batch in data_batches]
                )
                for name, values in zip(metadata_schema.names, zip(*batch_metadata)):
                    arrays[name] = pa.array(values).take(batch_indices)
                return pa.table(arrays).to_batches()

            def open_file(fs, entry):
                if entry.size > small_file_bytes:
                    return fs.open_input_file(entry.path)
                with fs.open_input_stream(entry.path, compression=None) as stream:
                    return pa.BufferReader(stream.read())

            (fs, base_path), data_batches, batch_metadata, n_rows = (
                fs_factory(),
                [],
                [],
                0,
            )
            for directory, entry in list_entries(fs, base_path, batches):
                partition_values = [
                    unquote(segment.partition("=")[2])
                    for segment in directory.split("/")[-depth:]
                ]
                file_metadata = (
                    (partition_values, quote(entry.path, safe="/="), entry.size)
                    if with_file_metadata
                    else (partition_values,)
                )
                with open_file(fs, entry) as source:
                    for batch in (
                        pq.ParquetFile(source)
                        .read(arrow_schema.names, use_threads=False)
                        .to_batches()
                    ):
                        data_batches.append(batch)
                        batch_metadata.append(file_metadata)
                        n_rows += len(batch)
                if n_rows >= rows_per_batch:
                    yield from concat_with_metadata(data_batches, batch_metadata)
                    data_batches, batch_metadata, n_rows = [], [], 0
            if n_rows:
                yield from concat_with_metadata(data_batches, batch_metadata)

        dirs_df = self.spark.range(1, numPartitions=1).select(F.lit("").alias("folder"))
        for _ in self.partition_by:
            dirs_df = _repartition_by_keys(
                dirs_df.mapInArrow(list_subdirs, "folder string"), "folder"
            )
        df = dirs_df.mapInArrow(
            read_files, StructType([*read_schema, *metadata_schema])
        )
        partition_exprs = {
            column: F.nullif(
                F.col("_values")[level], F.lit(HIVE_DEFAULT_PARTITION)
            ).cast(self.schema[column].dataType)
            for level, column in enumerate(self.partition_by)
        }
        metadata = F.struct(
            F.col("_path").alias("file_path"), F.col("_size").alias("file_size")
        )
        return df.withColumns(partition_exprs).select(
            *columns, *([metadata.alias("_metadata")] if with_file_metadata else [])
        )

    @property
    def _stored(self) -> StructType:
        """The schema of the data files, which excludes the partition columns."""
        return StructType(
            [
                field
                for field in self.schema.toNullable()
                if field.name not in self.partition_by
            ]
        )

    def _opener(self):
        return Storage(self.spark, self.path).opener(self.path)

    def _putter(self):
        """Return a task-side file writer. It uses a hidden temp file so readers never see a partial write."""
        arrow_schema = to_arrow_schema(self._stored)
        small_row_count = _SMALL_ROW_COUNT

        def write_file(fs, file_path: str, batches) -> None:
            import uuid

            import pyarrow.parquet as pq

            table = pa.Table.from_batches(batches, arrow_schema)
            is_large = len(table) > small_row_count
            temp_path = f"{file_path.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
            with fs.open_output_stream(
                temp_path, compression=None, buffer_size=1 << 16
            ) as stream:
                pq.write_table(
                    table,
                    stream,
                    store_schema=False,
                    use_dictionary=is_large,
                    write_statistics=is_large,
                )
            fs.move(temp_path, file_path)

        return write_file


def _format_partition_value(column: str) -> Column:
    return F.coalesce(
        F.nullif(F.col(column).cast("string"), F.lit("")), F.lit(HIVE_DEFAULT_PARTITION)
    )


def _repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by `keys` into a fixed partition count, since cost depends on directory count, not data size.

    Tasks take about equally long, so the count is rounded up to a multiple of the cores to fill the last wave.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(
        math.ceil(get_shuffle_partitions(df) / n_cores) * n_cores, *keys
    )
