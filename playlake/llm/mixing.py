"""Sample a corpus to target shares of source, language and topic using iterative proportional fitting (raking).

Token counts are aggregated per cell, a combination of one value from each dimension. Raking fits one factor per value
so that the expected token counts match all marginals at once. A cell's sampling probability is the product of its
factors, capped at 1. Documents are then sampled by hash, so reruns are deterministic.
"""

import warnings
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.llm import arrays, raking, topics
from playlake.llm.raking import OTHER
from playlake.llm.topics import bags
from playlake.llm.words import count_words
from playlake.operators.joins import HotKeys, join_lookup
from playlake.operators.stacking import union_with_label
from playlake.sources.scratch import materialize, release

# Warn if a mixture misses its targets by more than this, even after they were adjusted.
_ERROR_WARNING_THRESHOLD = 0.01

# Target weights per dimension: a mapping, or a DataFrame of `value`, `weight` and `scarce` with one row per value.
Targets = Mapping[str, Mapping[str, float] | DataFrame]


def profile_text(text: Column, model: topics.TopicModel | None = None) -> Column:
    """Return a struct of the full text's `n_tokens` (split on ASCII whitespace) and its `topic` according to `model`."""

    def profile_chunk(texts: pa.Array) -> pa.Array:
        topic = model.of(bags(texts)) if model else pa.nulls(len(texts), pa.int64())
        return pa.StructArray.from_arrays(
            [count_words(texts), topic], ["n_tokens", "topic"]
        )

    @F.arrow_udf("struct<n_tokens: long, topic: long>")
    def text_profile(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [profile_chunk(texts[s]) for s in arrays.text_slices(texts)]
            or [profile_chunk(texts)]
        )

    return text_profile(text.cast("binary"))


def token_counts(
    docs: DataFrame, dimensions: Mapping[str, Column], n_tokens: Column
) -> DataFrame:
    """Sum the positive `n_tokens` for each combination of dimension values, which are cast to strings."""
    cells = docs.groupBy(
        *(value.cast("string").alias(name) for name, value in dimensions.items())
    )
    return materialize(
        cells.agg(F.sum(F.greatest(n_tokens, F.lit(0))).alias("n_tokens")), "cells"
    )


def tempered_targets(
    counts: DataFrame,
    dimensions: Sequence[str],
    power: float = 0.5,
    scarce_share: float = 0.01,
) -> Targets:
    """Compute targets proportional to each value's current share raised to `power`, which downweights large values.

    The smallest values of a dimension, which together hold at most `scarce_share` of its tokens, are marked `scarce`.
    A scarce value with too few tokens for its target is kept in full, so that rare values don't shrink the whole
    mixture. Null is treated as `OTHER`, which keeps its current share.
    """
    targets = {}
    for name in dimensions:
        sums = counts.groupBy(_dimension_value(F.col(name)).alias("value")).agg(
            F.sum("n_tokens").alias("n")
        )
        n, is_named = F.col("n"), F.col("value") != OTHER
        sums = sums.where(n > 0)
        named_tokens = F.when(is_named, n)
        cutoff = F.percentile(named_tokens, scarce_share, F.ceil(n))
        total, n_named, scale, cutoff = sums.agg(
            F.sum(n), F.sum(named_tokens), F.sum(named_tokens**power), cutoff
        ).first()
        weight = F.when(
            is_named, n**power * (n_named / scale if scale else 0.0)
        ).otherwise(n) / (total or 1)
        table = sums.select(
            "value",
            weight.alias("weight"),
            (is_named & (n < (cutoff or 0))).alias("scarce"),
        )
        targets[name] = materialize(table, "targets")
    return targets


def _dimension_value(value: Column) -> Column:
    return F.coalesce(value.cast("string"), F.lit(OTHER))


@dataclass(frozen=True)
class Mixture:
    """A calibrated sampling mixture.

    `margins` holds the `raking.RakingResult` table for each dimension, `n_tokens` is the expected number of sampled
    tokens, and `min_chance` is the minimum sampling probability of any cell. `error` is the largest relative
    difference between an expected share and its target, after any target adjustment.
    """

    margins: Mapping[str, DataFrame]
    n_tokens: float
    min_chance: float
    error: float

    def report(self) -> DataFrame:
        """Return the `present`, `asked` and `reached` shares per `dimension` and `value` (null for `OTHER`)."""
        if not self.margins:
            raise ValueError("the mixture is empty")
        total_supply = next(iter(self.margins.values())).agg(F.sum("supply")).first()[0]
        return (
            union_with_label(dict(self.margins), "dimension")
            .dropna(subset="supply")
            .select(
                "dimension",
                F.nullif("value", F.lit(OTHER)).alias("value"),
                (F.col("supply") / total_supply).alias("present"),
                (F.col("asked") / self.n_tokens).alias("asked"),
                (F.col("kept") / self.n_tokens).alias("reached"),
            )
        )

    def chances(self, df: DataFrame, dimensions: Mapping[str, Column]) -> DataFrame:
        """Return each row of `df` as a struct `row` with its sampling `probability`, which is 0 for excluded values."""
        row = F.struct("*").alias("row")
        if not self.n_tokens:
            return df.select(row, F.lit(0.0).alias("probability"))
        keys = {f"value{i}": name for i, name in enumerate(self.margins)}
        df = df.select(
            row,
            *(
                _dimension_value(dimensions[name]).alias(key)
                for key, name in keys.items()
            ),
        )
        hot_keys = HotKeys(df, *([key] for key in keys))
        log_prob = F.lit(0.0)
        for key, factors in zip(keys, self.margins.values()):
            lookup = factors.select(
                F.col("value").alias(key), F.col("log_factor").alias(f"log_{key}")
            )
            df = join_lookup(df, lookup, [key], "left", hot_keys)
            other_log_factor = (
                factors.where(F.col("value") == OTHER)
                .agg(F.max("log_factor"))
                .first()[0]
            )
            log_prob += F.coalesce(
                f"log_{key}",
                F.lit(-np.inf if other_log_factor is None else other_log_factor),
            )
        probability = F.greatest(
            F.exp(F.least(log_prob, F.lit(0.0))), F.lit(self.min_chance)
        )
        return df.select(
            "row",
            F.when(log_prob > -np.inf, probability).otherwise(0.0).alias("probability"),
        )


def calibrate(
    counts: DataFrame,
    targets: Targets,
    n_tokens: float | None = None,
    cells_in_memory: int = raking.MAX_CELLS_IN_MEMORY,
    adjust: bool = False,
) -> Mixture:
    """Rake `token_counts` to `targets`, which give a weight per value for each dimension, of any cardinality.

    Values without a target, including null, are treated as `OTHER`, which is dropped unless it has a weight. Values
    without tokens are also dropped, and the remaining weights are normalized to sum to 1. Sampling is without
    replacement, and the mixture holds `n_tokens`, or by default as many as the targets allow. `cells_in_memory` only
    controls where the computation runs.

    Conflicting targets raise `raking.InfeasibleTargets` unless `adjust` is set. In that case the mixture is as large as
    each dimension alone allows, and each dimension's targets are relaxed as little as possible in favor of earlier
    dimensions. Adjustment never drops a cell: each keeps a probability of at least `Mixture.min_chance`. Use
    `Mixture.report` to compare the achieved shares with the targets.
    """
    tables = [_target_table(counts.sparkSession, shares) for shares in targets.values()]
    if not tables or not all(
        table.where(F.col("weight") < 0).isEmpty() for table in tables
    ):
        raise ValueError("there must be targets, and none may be negative")
    if n_tokens is not None and n_tokens <= 0:
        raise ValueError("the mixture must hold some tokens")
    cells = _cells(counts, list(targets), tables)
    if cells.isEmpty():
        release(cells)
        return Mixture({}, 0.0, 0.0, 0.0)
    result = raking.fit(cells, len(tables), n_tokens, adjust, cells_in_memory)
    if result.error > _ERROR_WARNING_THRESHOLD:
        warnings.warn(
            f"raking stopped {result.error:.1%} away from a target; see Mixture.report",
            stacklevel=2,
        )
    margins = {}
    for name, table, raked in zip(targets, tables, result.margins):
        raked = (
            table.select("value")
            .join(raked, "value", "left")
            .fillna({"log_factor": -np.inf})
        )
        factors = raked.select("value", "supply", "asked", "kept", "log_factor")
        margins[name] = materialize(factors.hint("rebalance"), "factors")
    release(cells, *result.margins)
    return Mixture(margins, result.n_tokens, result.min_chance, result.error)


def _target_table(
    spark: SparkSession, shares: Mapping[str, float] | DataFrame
) -> DataFrame:
    if isinstance(shares, DataFrame):
        return shares
    columns = {
        "value": pa.array(list(shares), pa.string()),
        "weight": pa.array(list(shares.values()), pa.float64()),
    }
    return spark.createDataFrame(pa.table(columns)).withColumn("scarce", F.lit(False))


def _cells(
    counts: DataFrame, names: Sequence[str], tables: Sequence[DataFrame]
) -> DataFrame:
    """Return the cells that have tokens and a positive weight in every dimension, in the schema `raking` expects."""
    keys = [f"value{i}" for i in range(len(names))]
    margins = [f"margin{i}" for i in range(len(names))]
    cells = counts.select(
        "n_tokens",
        *(_dimension_value(F.col(name)).alias(key) for name, key in zip(names, keys)),
    )
    hot_keys = HotKeys(cells, *([key] for key in keys))
    for key, margin, table in zip(keys, margins, tables):
        target = F.struct(
            "value", F.col("weight").cast("double").alias("weight"), "scarce"
        ).alias(margin)
        cells = join_lookup(
            cells,
            table.select(F.col("value").alias(key), target),
            [key],
            "left",
            hot_keys,
        )
        other_weight = (
            table.where(F.col("value") == OTHER).agg(F.max("weight")).first()[0] or 0
        )
        other = F.struct(
            F.lit(OTHER).alias("value"),
            F.lit(float(other_weight)).alias("weight"),
            F.lit(False).alias("scarce"),
        )
        cells = cells.withColumn(margin, F.coalesce(margin, other)).where(
            F.col(margin)["weight"] > 0
        )
    cells = cells.groupBy(*margins).agg(
        F.sum("n_tokens").cast("double").alias("tokens")
    )
    return materialize(cells.where(F.col("tokens") > 0), "cells")


def draw(key: Sequence[Column], seed: int = 0) -> Column:
    """Hash `key` to a uniform value in [0, 1). A row is sampled if this value is below its sampling probability."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *key), 11) / float(1 << 53)


def compute_mixture_sample(
    docs: DataFrame,
    row: Column,
    targets: Targets | None = None,
    seed: int = 0,
    topic: Column | None = None,
    n_topics: int = 8,
    scarce_share: float = 0.01,
) -> tuple[DataFrame, Mixture]:
    """Return each document's `row`, `n_tokens`, `topic`, `probability` and `kept`, along with the fitted mixture.

    If no `topic` column is given, `n_topics` topics are learned from the texts and numbered from 0. `targets` may cover
    any of `source`, `lang` and `topic`; conflicting targets raise an error. The default is `tempered_targets` with
    `scarce_share` for all three, adjusted on conflict: topic targets are relaxed first, then language targets, and no
    document's probability falls below `raking.MIN_SHARE` of the lowest sampling rate requested for any source, language
    or topic.

    A null source, language or topic is treated as `OTHER`. A null or empty text has no tokens and gets its cell's
    probability, and long texts are never truncated. Rows with the same `doc_id` and `text` get the same random draw,
    even if the id is null. Other columns have no effect, regardless of their names. If the input is empty or has no
    tokens, nothing is kept. The rows are never materialized, and are shuffled only if a dimension has too many values
    to broadcast.
    """
    draw_col = draw([F.col("doc_id"), F.col("text")], seed).alias("draw")
    profile = profile_text(
        F.col("text"), topics.fit(docs, n_topics, seed=seed) if topic is None else None
    )
    topic_col = (
        (profile["topic"] if topic is None else topic).cast("string").alias("topic")
    )
    rows = docs.select(
        row.alias("row"),
        "source",
        "lang",
        topic_col,
        profile["n_tokens"].alias("n_tokens"),
        draw_col,
    )
    dimensions = {name: F.col(name) for name in ("source", "lang", "topic")}
    counts = token_counts(rows, dimensions, F.col("n_tokens"))
    if targets:
        mixture = calibrate(counts, targets)
    else:
        # The size of a learned topic is partly random, so don't let any of them limit the mixture size.
        topic_targets = tempered_targets(
            counts, ["topic"], scarce_share=1.0 if topic is None else scarce_share
        )
        source_lang_targets = tempered_targets(
            counts, ["source", "lang"], scarce_share=scarce_share
        )
        mixture = calibrate(
            counts, {**source_lang_targets, **topic_targets}, adjust=True
        )
    probabilities = mixture.chances(rows, dimensions)
    is_sampled = (F.col("row.draw") < F.col("probability")).alias("kept")
    return (
        probabilities.select(
            "row.row", "row.n_tokens", "row.topic", "probability", is_sampled
        ),
        mixture,
    )


def sample_mixture(
    docs: DataFrame, targets: Targets | None = None, **kwargs
) -> DataFrame:
    """Return the rows sampled by `compute_mixture_sample`, preserving all input columns."""
    return (
        compute_mixture_sample(docs, F.struct("*"), targets, **kwargs)[0]
        .where("kept")
        .select("row.*")
    )
