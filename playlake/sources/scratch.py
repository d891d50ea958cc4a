"""Working space for intermediate results, in the shared folder named by `spark.checkpoint.dir`."""

import contextlib
import functools
import re
import tempfile
import threading
import uuid
import weakref
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from playlake.sources.storage import Storage, join

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_materialized_paths: weakref.WeakKeyDictionary[DataFrame, str] = (
    weakref.WeakKeyDictionary()
)
# Per session with shuffle cleanup enabled: the number of threads using it, and the original config value to restore.
_shuffle_cleanup_state: dict[SparkSession, tuple[int, str]] = {}
_shuffle_cleanup_lock = threading.Lock()


def get_shared_dir(spark: SparkSession) -> str:
    """Return a directory accessible to all executors. Falls back to the temp directory in local mode only."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONF, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise ValueError(
            f"set {CHECKPOINT_DIR_CONF} to a folder that all executors share"
        )
    return f"file://{tempfile.gettempdir()}"


@functools.cache
def _get_run_dir(spark: SparkSession, parent: str) -> str:
    return Storage(spark, parent).make_temporary_folder(parent, "playlake")


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique URI under this application's scratch directory, which is deleted on exit."""
    return join(
        _get_run_dir(spark, get_shared_dir(spark)), f"{name}-{uuid.uuid4().hex[:12]}"
    )


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write `df` to Parquet in the scratch directory and return a DataFrame that reads it back.

    This truncates the lineage and tolerates executor loss. Downstream steps also get column pruning and
    accurate size statistics for join planning.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, name)
    df.write.parquet(path)
    materialized_df = spark.read.schema(df.schema).parquet(path)
    _materialized_paths[materialized_df] = path
    return materialized_df


def materialize_large(df: DataFrame, name: str) -> DataFrame:
    """Like `materialize`, but delete the shuffle files immediately instead of at the next garbage collection."""
    with _shuffle_cleanup_enabled(df.sparkSession):
        return materialize(df, name)


@contextlib.contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup. The config is session-wide, so only the last thread to exit restores it."""
    with _shuffle_cleanup_lock:
        n_threads, original_value = _shuffle_cleanup_state.get(spark) or (
            0,
            spark.conf.get(_SHUFFLE_CLEANUP_CONF),
        )
        _shuffle_cleanup_state[spark] = n_threads + 1, original_value
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        with _shuffle_cleanup_lock:
            n_threads, original_value = _shuffle_cleanup_state.pop(spark)
            if n_threads > 1:
                _shuffle_cleanup_state[spark] = n_threads - 1, original_value
            else:
                spark.conf.set(_SHUFFLE_CLEANUP_CONF, original_value)


def release(*dfs: DataFrame) -> None:
    """Delete the files backing `materialize` results, which must not be read again. Other DataFrames are ignored."""
    for df in dfs:
        if path := _materialized_paths.pop(df, None):
            Storage(df.sparkSession, path).remove(path)
