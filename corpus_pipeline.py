"""Five-stage pipeline that turns a table of documents into training shards.

Each stage takes the previous stage's output, plus `sf_dir` to locate the labels and the benchmark. All but the last
preserve the input schema, including extra columns of any name. Every stage processes texts without truncation,
accepts nulls in any column, and returns an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from playlake.llm import decontamination, minhash, mixing, quality, sharding, tables
from playlake.llm.queries import N_SHARDS
from playlake.sources.scratch import materialize_large, release


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled rows of `docs` and drop the rows it rejects.

    Rows are scored independently, with null text treated as empty. A probability of exactly 0.5 passes, so all rows
    are kept if none is labelled.
    """
    return quality.filter_by_score(
        docs, quality.fit(docs, tables.load_training_labels(spark, sf_dir))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster, using five-word shingles and a similarity threshold of 0.8.

    Rows with no words or no id are never matched and are kept. Rows that share an id are deduplicated to one.
    """
    return minhash.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows in which at least 5% of the words are covered by 13-grams from the benchmark.

    Rows with no words are kept. Each row is evaluated independently, including duplicates.
    """
    return decontamination.drop_contaminated(
        docs, tables.read(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw the largest sample whose source, language and topic shares follow the square roots of the input shares.

    Topics are learned from the texts. If the targets conflict, topic targets are relaxed first and language targets
    second, and every row retains a minimum sampling probability. A group too small to meet its target is kept in full.
    Null sources and languages keep their input share. Rows with the same id and text get the same random draw, and an
    empty text has the same sampling probability as comparable rows.
    """
    return mixing.sample_mixture(docs)


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a `shard` and a `slot`, overwriting any existing columns with those names.

    Null or empty text counts as one byte, and duplicate rows get consecutive slots.
    """
    return sharding.assign_shards(docs, N_SHARDS)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages and return the sharded documents, materializing each stage's output as Parquet."""
    docs = tables.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        previous_docs = docs
        docs = materialize_large(stage(spark, docs, sf_dir), name)
        release(previous_docs)
    return docs
