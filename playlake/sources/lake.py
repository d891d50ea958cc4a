"""A data lake of Parquet tables at `<root>/<name>.parquet`, each fully overwritten by a run."""

import uuid
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from playlake.operators.numbering import (
    sort_evenly,
    repartition_by_key_range,
    with_unique_ids,
)
from playlake.sources.scratch import new_scratch_path
from playlake.sources.small_folders import SmallPartitionStore, supports_direct_access
from playlake.sources.storage import Storage, join

# Written last, so it acts as the table's commit marker. It stores the schema because directory names don't preserve
# the types and positions of partition columns, and an empty table has no data file to read a schema from.
_TABLE_METADATA_FILE = "_table.json"
# Above this file count, a table written directly by tasks is also read directly by tasks. The marker file records this.
_FILES_PER_SCAN = 200
_SCATTERED_MARKER_FILE = "_scattered.json"


def cluster_by_partition(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance by the partition columns to reduce the file count, while splitting large partitions across tasks."""
    return df.hint("rebalance", *partition_by)


@dataclass(frozen=True)
class Table:
    """A DataFrame and its storage layout."""

    name: str
    rows: DataFrame
    partition_by: Sequence[str] = ()
    # Global sort order of the rows when the files are read in name order.
    sort_by: Sequence[str] = ()
    # Name of a unique id column to add as the first column.
    id_column: str | None = None
    # Set when there are so many partitions that creating directories, rather than writing data, is the bottleneck.
    many_folders: bool = False

    def arranged(self) -> DataFrame:
        """Return the rows, partitioned to match the output file layout."""
        df = self.rows
        if self.sort_by:
            df = sort_evenly(df, self.sort_by)
        elif self.many_folders:
            df = repartition_by_key_range(df, self.partition_by)
        elif self.partition_by:
            df = cluster_by_partition(df, self.partition_by)
        return with_unique_ids(df, self.id_column) if self.id_column else df


class Lake:
    """Reads and writes the tables under `root`, which can be a path or any Hadoop-compatible URI."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.storage = Storage(spark, root)

    def path(self, name: str) -> str:
        return join(self.root, f"{name}.parquet")

    def names(self) -> list[str]:
        dir_names = self.storage.names_in(self.root)
        return [
            dir_name.removesuffix(".parquet")
            for dir_name in dir_names
            if dir_name.endswith(".parquet")
        ]

    def is_finished(self, name: str) -> bool:
        return self.storage.exists(join(self.path(name), _TABLE_METADATA_FILE))

    def is_written_by(self, name: str, run_id: str | None) -> bool:
        return (
            run_id is not None
            and self.is_finished(name)
            and self._receipt(name)["run_id"] == run_id
        )

    def write(self, *tables: Table, run_id: str | None = None) -> "Lake":
        """Overwrite each table, removing stale partitions and partial output from interrupted writes.

        Tables already committed with the same `run_id` are skipped, so a restart writes only the remaining ones.
        Writes run concurrently so that one table's commit doesn't leave the cluster idle.
        """

        @inheritable_thread_target(self.spark)
        def write_table(table: Table) -> None:
            if not self.is_written_by(table.name, run_id):
                self._replace(table, run_id)

        with ThreadPoolExecutor(len(tables)) as pool:
            list(pool.map(write_table, tables))
        return self

    def _replace(self, table: Table, run_id: str | None) -> None:
        path = self.path(table.name)
        has_no_sort_or_id = not table.sort_by and not table.id_column
        use_direct_write = (
            table.many_folders
            and has_no_sort_or_id
            and supports_direct_access(self.storage, path)
        )
        # Spark's writer always overwrites the table. For a direct write, it creates an empty table that tasks populate.
        df = table.rows.limit(0) if use_direct_write else table.arranged()
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
        if use_direct_write:
            writer = writer.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
            )
        writer.partitionBy(*table.partition_by).parquet(path)
        metadata = {"run_id": run_id, "schema": df.schema.jsonValue()}
        if use_direct_write:
            layout = {"partition_by": list(table.partition_by), "tag": uuid.uuid4().hex}
            metadata["small_folders"] = layout
            if (
                SmallPartitionStore(self.spark, path, df.schema, **layout).write(
                    table.rows, is_new=True
                )
                > _FILES_PER_SCAN
            ):
                self.storage.publish_json(join(path, _SCATTERED_MARKER_FILE), {})
            self.storage.publish_json(join(path, "_SUCCESS"), {})
        self.storage.publish_json(join(path, _TABLE_METADATA_FILE), metadata)

    def write_folders(self, name: str, df: DataFrame) -> None:
        """Overwrite the partitions present in `df`, in a table that has `small_folders`. This is idempotent."""
        marker_path = join(self.path(name), _SCATTERED_MARKER_FILE)
        exceeds_file_threshold = self.small_folders(name).write(df) > _FILES_PER_SCAN
        if not self.storage.exists(marker_path) and (
            exceeds_file_threshold
            or len(self.read(name).inputFiles()) > _FILES_PER_SCAN
        ):
            self.storage.publish_json(marker_path, {})

    def _receipt(self, name: str) -> dict:
        if not self.is_finished(name):
            raise FileNotFoundError(
                f"{self.path(name)} is missing or was never finished"
            )
        return self.storage.read_json(join(self.path(name), _TABLE_METADATA_FILE))

    def small_folders(self, name: str) -> SmallPartitionStore | None:
        """Return the table's partition store if tasks wrote it directly and can still access it, otherwise None."""
        metadata = self._receipt(name)
        if (layout := metadata.get("small_folders")) and supports_direct_access(
            self.storage, self.path(name)
        ):
            return SmallPartitionStore(
                self.spark,
                self.path(name),
                StructType.fromJson(metadata["schema"]),
                **layout,
            )
        return None

    def read(self, name: str, columns: Sequence[str] | None = None) -> DataFrame:
        """Read a table with its original column order and types. Empty strings in partition columns are read as null.

        With many small partitions, passing `columns` is cheaper than selecting them later. A count needs no columns.
        """
        df, column_names = self._scan(name, columns, with_files=False)
        return df.select(*column_names)

    def read_with_files(self, name: str) -> DataFrame:
        """Like `read`, but append the URI-encoded `file_path` and the `file_size` of each row's source file."""
        df, column_names = self._scan(name, None, with_files=True)
        return df.select(*column_names, "_metadata.file_path", "_metadata.file_size")

    def _scan(
        self, name: str, columns: Sequence[str] | None, with_files: bool
    ) -> tuple[DataFrame, list[str]]:
        schema = StructType.fromJson(self._receipt(name)["schema"])
        column_names = schema.names if columns is None else list(columns)
        if self.storage.exists(join(self.path(name), _SCATTERED_MARKER_FILE)) and (
            partition_store := self.small_folders(name)
        ):
            return partition_store.read(column_names, with_files), column_names
        return self.spark.read.schema(schema).parquet(self.path(name)), column_names

    def sql(self, statement: str) -> DataFrame:
        """Run a SQL statement that references the lake's tables by name."""
        return run_sql(
            self.spark, {name: self.read(name) for name in self.names()}, statement
        )


def run_sql(
    spark: SparkSession, tables: Mapping[str, DataFrame], statement: str
) -> DataFrame:
    """Register each table as a temporary view under its name, then run the SQL statement."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(statement)


def create_scratch_lake(spark: SparkSession) -> Lake:
    """Create an empty lake in the shared scratch directory, which exists for the lifetime of the application."""
    return Lake(spark, new_scratch_path(spark, "lake"))
