"""Readers for the corpus Parquet tables, each stored at `<data_dir>/<name>.parquet`.

- `documents`: `doc_id`, `text`, `lang`, `source`, `n_chars`
- `labels`: `doc_id`, `quality` (0 or 1), for a subset of documents
- `benchmark`: `item_id`, `text`
- `pages`: `page_id`, `url`, `html`
- `embeddings`: `vec_id`, `embedding`
- `conversations`: `conv_id`, `turn`, `role`, `text`
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.sources.storage import join


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(join(data_dir, f"{name}.parquet"))


def id_checksum(row_id: Column) -> Column:
    """Return the unsigned CRC-32 of the id's decimal string, so that any tool can reproduce a split."""
    return F.crc32(row_id.cast("string").cast("binary"))


def is_held_out(doc_id: Column) -> Column:
    """Return whether the id is in the holdout set, the third of ids reserved for evaluation and never trained on."""
    return id_checksum(doc_id) % 3 == 1


def load_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(spark, data_dir, "labels").where(~is_held_out(F.col("doc_id")))
