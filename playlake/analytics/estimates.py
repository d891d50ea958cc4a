"""Approximate aggregations using sketches: mergeable, bounded-size summaries with a small, known error."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlake.analytics.sessions import timed_in_session
from playlake.functions import clock
from playlake.functions.events import LOGGED_SONG_KEYS, SESSION_KEYS, present
from playlake.operators.joins import HotKeys, join_lookup
from playlake.operators.pairs import pairs_in_groups
from playlake.operators.sizing import get_shuffle_partitions
from playlake.sources.scratch import materialize
from playlake.star.facts import MONTH_PARTITION_COLUMNS

# HyperLogLog with 2**14 registers: 8 KB per day for a standard error of 0.8%.
LISTENER_SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
QUANTILE_ACCURACY = 2000
# Theta sketches are exact for audiences of up to 2**12 listeners, with about 1% error above that.
AUDIENCE_SKETCH_BITS = 12
# Relative tolerance: a pair is still reported if its estimate is this far below the overlap threshold.
SKETCH_ALLOWANCE = 0.1


def daily_listener_sketches(plays: DataFrame) -> DataFrame:
    """Return one row per day with the exact `n_plays` and an HLL sketch of `listeners`, intended to be persisted."""
    valid_plays = plays.where(present("userId") & F.col("ts").isNotNull())
    return valid_plays.groupBy(clock.date("ts").alias("play_date")).agg(
        F.count("*").alias("n_plays"),
        F.hll_sketch_agg("userId", LISTENER_SKETCH_BITS).alias("listeners"),
    )


def listeners_by_period(daily_sketches: DataFrame) -> DataFrame:
    """Roll up the daily sketches into plays and estimated distinct listeners per day, week, month and overall."""
    period_starts = {
        "day": F.col("play_date"),
        "week": F.trunc("play_date", "week"),
        "month": F.trunc("play_date", "month"),
        "all": F.lit(None).cast("date"),
    }
    periods = [
        F.struct(F.lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in period_starts.items()
    ]
    return (
        daily_sketches.select(F.inline(F.array(*periods)), "n_plays", "listeners")
        .groupBy("grain", "period_start")
        .agg(
            F.sum("n_plays").alias("n_plays"),
            F.hll_sketch_estimate(F.hll_union_agg("listeners")).alias("n_listeners"),
        )
    )


def approx_frequent_songs(plays: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return every logged song with at least `min_share` of a month's plays, and none with less than half of that.

    Uses a frequent-items sketch instead of an exact count per song. For any input order, its error is at most
    3.5 / (items tracked) of the month's plays. The sketch is sized to keep that within a tenth of `min_share`.
    """
    n_tracked = math.ceil(35 / min_share)
    n_reported = math.ceil(2 / min_share)
    items = plays.dropna(subset=["ts", *LOGGED_SONG_KEYS]).select(
        *clock.year_and_month("ts"),
        # Merge sketches in two stages so that no task receives one from every input partition.
        F.pmod(F.spark_partition_id(), F.lit(get_shuffle_partitions(plays))).alias(
            "branch"
        ),
        # Length-prefix the artist so the key can be split back into artist and song, whatever they contain.
        F.concat(
            F.length("artist").cast("string"), F.lit(":"), *LOGGED_SONG_KEYS
        ).alias("item"),
    )
    partial_sketches = items.groupBy(*MONTH_PARTITION_COLUMNS, "branch").agg(
        F.count("*").alias("n"),
        F.expr(f"approx_top_k_accumulate(item, {n_tracked})").alias("sketch"),
    )
    monthly_top_k = partial_sketches.groupBy(*MONTH_PARTITION_COLUMNS).agg(
        F.sum("n").alias("month_plays"),
        F.expr(
            f"approx_top_k_estimate(approx_top_k_combine(sketch, {n_tracked}), {n_reported})"
        ).alias("top"),
    )
    heavy_hitters = monthly_top_k.select(
        *MONTH_PARTITION_COLUMNS, "month_plays", F.inline("top")
    ).where(F.col("count") >= 0.75 * min_share * F.col("month_plays"))
    length_prefix = F.substring_index("item", ":", 1)
    artist_start = F.length(length_prefix) + 2
    artist_length = length_prefix.cast("int")
    return heavy_hitters.select(
        *MONTH_PARTITION_COLUMNS,
        F.substr("item", artist_start, artist_length).alias("artist"),
        F.substr("item", artist_start + artist_length).alias("song"),
        F.col("count").alias("est_plays"),
        "month_plays",
    )


def session_quantiles(events: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 session duration in milliseconds, grouped by session start week."""
    quantiles = {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99}
    sessions = (
        timed_in_session(events)
        .groupBy(*SESSION_KEYS)
        .agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
    )
    weekly_stats = sessions.groupBy(clock.week_start("first").alias("week_start")).agg(
        F.count("*").alias("n_sessions"),
        F.percentile_approx(
            F.col("last") - F.col("first"), list(quantiles.values()), QUANTILE_ACCURACY
        ).alias("found"),
    )
    return weekly_stats.select(
        "week_start",
        "n_sessions",
        *[F.col("found")[i].alias(name) for i, name in enumerate(quantiles)],
    )


def audience_overlap(
    plays: DataFrame, min_overlap: float = 0.4, min_listeners: int = 10
) -> DataFrame:
    """Return all pairs of logged artists whose audiences have a Jaccard similarity of at least `min_overlap`.

    Only pairs from `overlap_candidates` are compared, using theta sketches of their audiences. Pairs slightly
    below the threshold may also be returned.
    """
    artist_listeners = (
        plays.where(present("userId") & F.col("artist").isNotNull())
        .select("artist", "userId")
        .distinct()
    )
    artist_listeners = materialize(artist_listeners, "audiences")
    sketch = F.theta_sketch_agg("userId", AUDIENCE_SKETCH_BITS).alias("sketch")
    audiences = (
        artist_listeners.groupBy("artist")
        .agg(F.count("*").alias("n"), sketch)
        .where(F.col("n") >= min_listeners)
    )
    audiences = materialize(audiences, "audience-sketches")
    with_audience_size = join_lookup(
        artist_listeners, audiences.drop("sketch"), ["artist"]
    )
    candidates = materialize(
        overlap_candidates(
            materialize(with_audience_size, "audiences"), min_overlap, min_listeners
        ),
        "candidates",
    )

    with_sketches = candidates
    hot_keys = HotKeys(candidates, ["artist_a"], ["artist_b"])
    for side in "ab":
        sketches = audiences.drop("n").toDF(f"artist_{side}", f"sketch_{side}")
        with_sketches = join_lookup(
            with_sketches, sketches, [f"artist_{side}"], keys_from=hot_keys
        )
    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection("sketch_a", "sketch_b")
    )
    union_size = F.theta_sketch_estimate(
        F.theta_union("sketch_a", "sketch_b", AUDIENCE_SKETCH_BITS)
    )
    scored_pairs = with_sketches.select(
        "artist_a",
        "artist_b",
        "n_a",
        "n_b",
        F.least(intersection_size / union_size, F.lit(1.0)).alias("overlap"),
    )
    return scored_pairs.where(F.col("overlap") >= (1 - SKETCH_ALLOWANCE) * min_overlap)


def overlap_candidates(
    artist_listeners: DataFrame, min_overlap: float, min_listeners: int
) -> DataFrame:
    """Return (`artist_a`, `artist_b`, `n_a`, `n_b`) for every pair that could reach `min_overlap`.

    Takes (`artist`, `userId`, `n`) rows and applies a prefix filter (Chaudhuri, Ganti and Kaushik, 2006), ordering
    listeners by degree (`width`), the number of artists they play. Each artist's prefix excludes as many of its
    highest-degree listeners as cannot reach the threshold on their own. Accounts that play everything therefore
    generate no candidates, however many there are, unless they actually make two audiences similar.
    """
    if not 0 < min_overlap <= 1:
        raise ValueError("the overlap must be above 0 and at most 1")

    def min_intersection(n_a: Column, n_b: Column) -> Column:
        return F.ceil(min_overlap / (1 + min_overlap) * (n_a + n_b) - 1e-9)

    listener_degrees = artist_listeners.groupBy("userId").agg(
        F.count("*").alias("width")
    )
    with_degree = materialize(
        join_lookup(artist_listeners, listener_degrees, ["userId"]), "widths"
    )
    # Window partitions stay small: one row per degree, and n input rows have at most about sqrt(2n) distinct degrees.
    running_count = F.sum("count").over(
        Window.partitionBy("artist").orderBy(F.desc("width"))
    )
    suffix_sizes = (
        with_degree.groupBy("artist", "n", "width")
        .count()
        .withColumn("n_aside", running_count)
    )
    is_prunable = F.col("n_aside") < min_intersection(
        F.col("n"), F.greatest(F.lit(min_listeners), min_overlap * F.col("n"))
    )
    cutoffs = (
        suffix_sizes.where(is_prunable)
        .groupBy("artist")
        .agg(F.min("width").alias("cut"), F.max("n_aside").alias("n_aside"))
    )
    cutoff = F.coalesce("cut", F.lit(2**63 - 1))
    item = F.struct(
        "artist",
        "n",
        cutoff.alias("cut"),
        F.coalesce("n_aside", F.lit(0)).alias("n_aside"),
    )
    prefixes = join_lookup(with_degree, cutoffs, ["artist"], "left").where(
        F.col("width") < cutoff
    )
    prefixes = materialize(prefixes.select("userId", item.alias("item")), "prefixes")

    n_a, n_b = F.col("a.n"), F.col("b.n")
    size_filtered_pairs = pairs_in_groups(prefixes, ["userId"]).where(
        F.least(n_a, n_b) >= min_intersection(n_a, n_b)
    )
    # Any other shared listener must be in the suffix of the artist with the lower cutoff.
    max_suffix_matches = F.when(
        F.col("a.cut") <= F.col("b.cut"), F.col("a.n_aside")
    ).otherwise(F.col("b.n_aside"))
    candidates = (
        size_filtered_pairs.groupBy("a", "b")
        .count()
        .where(F.col("count") + max_suffix_matches >= min_intersection(n_a, n_b))
    )
    return candidates.select("a.artist", "b.artist", n_a, n_b).toDF(
        "artist_a", "artist_b", "n_a", "n_b"
    )
