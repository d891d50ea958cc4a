"""Prefix filtering of Jaccard similarity candidates, based on shingle document frequency within each group.

Texts dominated by one shared passage all look like candidates to a sketch, though few of them are true matches. Here
each group's shingles are ordered from rarest to most common. In both sets of a pair, the suffix that starts at their
first shared shingle is at least as long as their overlap (Xiao et al., 2008). A pair can therefore reach the threshold
only if their prefixes share a shingle, which rules out any text with enough unique shingles. The bound is exact, so
there are no false negatives.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlake.operators.graphs import connected_components
from playlake.operators.joins import join_lookup
from playlake.operators.membership import join_sparse
from playlake.sources.scratch import materialize_large, release

# Up to this document frequency, a shingle's posting list is its own candidate group. Larger overlapping groups are
# merged, because each member of a large near-duplicate cluster would otherwise be emitted once per prefix shingle.
_MAX_RARE_DOC_FREQ = 16


def candidate_groups(sets: DataFrame, threshold_pct: int) -> DataFrame:
    """Return smaller groups (`group`, `id`, `size`) that still cover every pair that may reach the threshold.

    `sets` has (`group`, `id`, `open`, `shingles`) and a `holder` key that distinguishes sets with the same id. Pairs in
    which neither set is `open` are already known to be connected and may be omitted.
    """
    sets = materialize_large(
        sets.withColumn("size", F.size("shingles").cast("long")), "sets"
    )
    postings = _explode_prefix_tokens(sets, threshold_pct)
    release(sets)
    token_stats = postings.groupBy("token").agg(
        F.count("*").alias("n"),
        F.bool_or("open").alias("wanted"),
        F.min("id").alias("lowest"),
        F.bit_xor("holder").alias("team"),
    )
    token_stats = materialize_large(
        token_stats.where((F.col("n") > 1) & F.col("wanted")), "teams"
    )
    # Shingles with identical posting lists get the same `team` fingerprint, so their groups are deduplicated.
    members = (
        join_lookup(postings, token_stats, ["token"])
        .select("team", "n", "lowest", "id", "size")
        .distinct()
    )
    members = materialize_large(members, "places")
    release(postings, token_stats)
    rare = members.where(F.col("n") <= _MAX_RARE_DOC_FREQ)
    frequent = members.where(F.col("n") > _MAX_RARE_DOC_FREQ)
    roots = connected_components(
        frequent.select(F.col("id").alias("a"), F.col("lowest").alias("b"))
    )
    merged = (
        frequent.select("id", "size")
        .distinct()
        .join(roots.withColumnRenamed("node", "id"), "id", "left")
    )
    groups = rare.select("team", "id", "size").union(
        merged.select(F.coalesce("root", "id"), "id", "size")
    )
    groups = materialize_large(groups.toDF("group", "id", "size"), "groups")
    release(members, roots)
    return groups


def _explode_prefix_tokens(sets: DataFrame, threshold_pct: int) -> DataFrame:
    """Return one row per set and prefix shingle (`token`) that could be the first it shares with a matching set."""
    tokens = sets.withColumn("shingle", F.explode("shingles"))
    tokens = tokens.select(
        F.xxhash64("group", "shingle").alias("token"), "id", "open", "holder", "size"
    )
    doc_freqs = materialize_large(
        tokens.groupBy("token").count().where(F.col("count") > 1), "counts"
    )
    size, suffix_len = F.col("size"), F.col("n_left")
    frequency_rank = F.row_number().over(
        Window.partitionBy("id", "holder").orderBy(F.desc("count"), "token")
    )
    ranked = join_sparse(tokens, doc_freqs, ["token"]).withColumn(
        "n_left", frequency_rank.cast("long")
    )
    prefixes = materialize_large(
        ranked.where(100 * suffix_len >= threshold_pct * size).drop("count"), "prefixes"
    )

    def can_match(other_size: Column) -> Column:
        return (100 + threshold_pct) * suffix_len >= threshold_pct * (size + other_size)

    # Positional filter: the smaller set of a pair needs a suffix long enough to match a set of its own size, and the
    # larger set needs one long enough to match the smallest set that passes that check.
    min_sizes = materialize_large(
        prefixes.where(can_match(size))
        .groupBy("token")
        .agg(F.min(size).alias("least")),
        "sizes",
    )
    postings = join_lookup(prefixes, min_sizes, ["token"]).where(
        (size >= F.col("least")) & can_match(F.col("least"))
    )
    postings = materialize_large(postings.drop("least", "n_left"), "holders")
    release(doc_freqs, prefixes, min_sizes)
    return postings
