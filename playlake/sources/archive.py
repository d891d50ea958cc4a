"""Restore raw JSON files from archive tables to directories that the jobs can read.

Any path can be restored, and the readers report the original archived path; see `staged_names`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.operators.sizing import get_shuffle_partitions
from playlake.sources.lake import cluster_by_partition
from playlake.sources.staged_names import to_staged_path
from playlake.sources.storage import Storage

LINES_PER_FILE = 200_000


def restore_bundled(archive: DataFrame, text_col: str, root: str) -> None:
    """Restore each directory, compacting its records into a few JSON Lines files per file extension.

    This avoids the small files problem on read: only large directories are split across tasks.
    Directory depth and extensions are preserved, so glob patterns select the same records; only file names are lost.
    """
    records = archive.select(
        F.regexp_extract("path", r"(?s)^(.*/)?", 1).alias("folder"),
        F.regexp_extract("path", r"(\.[^./]*)?\z", 1).alias("ending"),
        F.concat(text_col, F.lit("\n")).alias("text"),
    )
    sorted_records = cluster_by_partition(
        records, ["folder", "ending"]
    ).sortWithinPartitions("folder", "ending")
    bundle_path = F.concat(
        "folder", F.lit("bundle-"), F.spark_partition_id().cast("string"), "ending"
    )
    _write_files(
        sorted_records.select(
            bundle_path.alias("path"), F.lit(0).alias("piece"), "text"
        ),
        root,
    )


def restore_log_files(
    log_lines: DataFrame, root: str, lines_per_file: int = LINES_PER_FILE
) -> None:
    """Restore each log file under its original name, splitting large files into chunks to avoid straggler tasks."""
    chunk_index = F.greatest(
        F.floor((F.col("line_no") - 1) / lines_per_file), F.lit(0)
    ).alias("piece")
    lines = log_lines.select(
        "path", chunk_index, "line_no", F.concat("line", F.lit("\n")).alias("text")
    )
    repartitioned = lines.repartition(get_shuffle_partitions(lines), "path", "piece")
    _write_files(repartitioned.sortWithinPartitions("path", "piece", "line_no"), root)


def restore_song_files(song_files: DataFrame, root: str) -> None:
    """Restore each song file under its original name."""
    files = song_files.select(
        "path", F.lit(0).alias("piece"), F.col("body").alias("text")
    )
    _write_files(files.repartition(get_shuffle_partitions(files), "path"), root)


def _write_files(df: DataFrame, root: str) -> None:
    """Write consecutive rows with the same `path` and `piece` to one file. Spark's writers can't set file names."""
    storage = Storage(df.sparkSession, root)
    storage.make_folder(root)
    open_filesystem = storage.opener(root)

    def write_partition(batches):
        import itertools
        import posixpath
        import uuid

        import numpy as np
        import pyarrow as pa
        import pyarrow.compute as pc

        def split_by_file(batch):
            """Return a (file name, data) pair per file in the batch, where data is a slice of the `text` buffer."""
            file_runs = pc.run_end_encode(batch["file"])
            text = batch["text"].cast(pa.large_binary())
            _, offsets, data = text.buffers()
            bounds = np.frombuffer(offsets, np.int64)[text.offset :][
                np.r_[0, file_runs.run_ends]
            ].tolist()
            return zip(
                file_runs.values.to_pylist(),
                (
                    data[start:end] if end > start else b""
                    for start, end in itertools.pairwise(bounds)
                ),
            )

        fs, base_path = open_filesystem()
        for name, slices in itertools.groupby(
            itertools.chain.from_iterable(map(split_by_file, batches)),
            lambda file_slice: file_slice[0],
        ):
            # Write to a hidden temp file so readers never see partial output from failed or speculative task attempts.
            target_path = f"{base_path}/{name}"
            temp_path = f"{posixpath.dirname(target_path)}/.draft-{uuid.uuid4().hex}"
            fs.create_dir(posixpath.dirname(target_path))
            with fs.open_output_stream(temp_path) as stream:
                for _, data in slices:
                    stream.write(data)
            fs.move(temp_path, target_path)
        yield from ()

    files = df.select(
        to_staged_path(F.col("path"), F.col("piece")).alias("file"), "text"
    )
    files.mapInArrow(write_partition, "file string").write.format("noop").mode(
        "append"
    ).save()
