"""URL filtering with allow/block rules and host-level link analysis, using only native DataFrame functions.

Pages that match a rule take its verdict. Hosts whose pages are mostly allowed by rules become trusted seeds, and those
whose pages are mostly blocked become blocked seeds. Trust propagates from trusted seeds along links as personalised
PageRank (TrustRank; Gyöngyi et al., 2004). Distrust propagates from blocked seeds along reversed links, so a host is
penalized for linking to a blocked host but not for being linked from one (Anti-TrustRank; Krishnan and Raj, 2006). The
remaining pages are classified by their host's two scores.
"""

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake.llm.columns import lower_ascii
from playlake.operators.graphs import EDGES_PER_PARTITION
from playlake.operators.joins import join_lookup
from playlake.operators.sizing import get_shuffle_partitions
from playlake.sources.scratch import materialize, materialize_large, release

RULE_SCHEMA = "verdict string, host string, path string"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_LINK_HOST_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s<>]+)"""
)
# Trust and distrust are propagated together, with a separate node per host for each.
_NODE_KEYS = ["host", "trusted"]
# Propagation steps to run in a single query before materializing the result and checking convergence.
_STEPS_PER_ROUND = 6


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first `://` up to `/`, `?` or `#`. Empty if there is no `://`."""
    return lower_ascii(
        F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH_PATTERN, 1)
    )


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to `?` or `#`."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH_PATTERN, 2)


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Return the distinct (`source`, `target`) edges of the host link graph, excluding self-links."""
    targets = F.array_distinct(
        F.regexp_extract_all("html", F.lit(_LINK_HOST_PATTERN), 1)
    )
    links = pages.select(
        extract_host(F.col("url")).alias("source"), F.explode(targets).alias("target")
    )
    links = links.withColumn("target", lower_ascii(F.col("target")))
    return links.where(
        (F.col("source") != "") & (F.col("source") != F.col("target"))
    ).distinct()


def apply_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the longest matching `rule` and its `verdict` to `urls` (`page_id`, `host`, `path`), or nulls if none match.

    A rule matches URLs on its host or any subdomain whose path starts with the rule's path. Ties are broken by the
    longer host, then in favour of `block`. Rules are joined to the distinct hosts first, so this scales to millions of
    rules.
    """
    rules = rules.select(
        "verdict",
        lower_ascii(F.col("host")).alias("domain"),
        F.coalesce("path", F.lit("")).alias("prefix"),
    ).where(F.col("verdict").isin("allow", "block") & (F.col("domain") != ""))
    max_labels = rules.agg(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 1
    host_suffixes = F.array_distinct(
        F.array(*(F.substring_index("host", ".", -n) for n in range(1, max_labels + 1)))
    )
    rule = F.concat("domain", "prefix")
    precedence = (
        F.length(rule).alias("length"),
        F.length("domain").alias("host_length"),
        "verdict",
    )
    sortable_rule = F.struct(*precedence, "prefix", rule.alias("rule"))
    hosts = materialize(urls.select("host").distinct(), "hosts")
    rules_by_host = (
        join_lookup(
            hosts.withColumn("domain", F.explode(host_suffixes)), rules, ["domain"]
        )
        .groupBy("host")
        .agg(F.sort_array(F.collect_set(sortable_rule), asc=False).alias("rules"))
    )
    rules_by_host = materialize(rules_by_host, "rules")
    release(hosts)
    best_match = F.get(
        F.filter("rules", lambda rule: F.col("path").startswith(rule["prefix"])), 0
    )
    urls_with_rules = join_lookup(urls, rules_by_host, ["host"], "left").withColumn(
        "best", best_match
    )
    return urls_with_rules.select(*urls.columns, "best.rule", "best.verdict")


def propagate_trust(
    links: DataFrame,
    seeds: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-3,
    edges_per_share: int = EDGES_PER_PARTITION,
) -> DataFrame:
    """Compute (`host`, `trust`, `distrust`) for the `seeds` (`host`, `trusted`) and every host reachable from them.

    Each seed starts with one unit of mass, so scores don't shrink as the graph grows. A host retains `1 - damping` of
    its incoming mass and splits the rest evenly, over its outlinks for trust and over its inlinks for distrust.

    Edges are partitioned once and cached. To limit skew, the edges of high-degree hosts are salted into buckets of
    about `edges_per_share`. The state holds each host's accumulated mass (`arrived`) and residual mass (`left`), and
    only the latest round is retained. Iteration stops once the total residual is at most `tolerance`, which also bounds
    the error of every score.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError(
            "the damping must be at least 0 and below 1, and the tolerance positive"
        )
    directions = F.array(
        F.struct(
            F.col("source").alias("host"),
            F.lit(True).alias("trusted"),
            F.col("target").alias("next"),
        ),
        F.struct(
            F.col("target").alias("host"),
            F.lit(False).alias("trusted"),
            F.col("source").alias("next"),
        ),
    )
    edges = materialize_large(links.select(F.inline(directions)), "edges")
    n_salt_buckets = (
        F.ceil(F.count("*") / edges_per_share).cast("int").alias("n_shares")
    )
    degrees = edges.groupBy(*_NODE_KEYS).agg(
        (damping / F.count("*")).alias("chance"), n_salt_buckets
    )
    degrees = materialize_large(degrees, "degrees")
    salt = F.pmod(F.hash("next"), F.col("n_shares")).alias("share")
    transitions = join_lookup(edges, degrees, _NODE_KEYS).select(
        *_NODE_KEYS, salt, "next", "chance"
    )
    transitions = transitions.repartition(
        get_shuffle_partitions(links), *_NODE_KEYS, "share"
    ).sortWithinPartitions(*_NODE_KEYS, "share")
    transitions.persist()
    hubs = degrees.where(F.col("n_shares") > 1).select(*_NODE_KEYS, "n_shares")
    try:
        initial_state = (
            seeds.select(*_NODE_KEYS)
            .distinct()
            .withColumns({"arrived": F.lit(0.0), "left": F.lit(1.0)})
        )
        state = checkpoint = materialize(initial_state, "walk")
        total_residual = state.count()
        while total_residual > tolerance:
            prev_checkpoint, checkpoint = checkpoint, materialize_large(
                _pushed(state, transitions, hubs), "walk"
            )
            release(prev_checkpoint)
            state, total_residual = _extrapolate_scores(checkpoint)
    finally:
        transitions.unpersist()

    def sum_score(condition: Column) -> Column:
        return (1 - damping) * F.greatest(
            F.sum(F.when(condition, F.col("arrived") + F.col("left"))), F.lit(0.0)
        )

    scores = state.groupBy("host").agg(
        sum_score(F.col("trusted")).alias("trust"),
        sum_score(~F.col("trusted")).alias("distrust"),
    )
    scores = materialize(scores, "scores")
    release(edges, degrees, checkpoint)
    return scores


def _pushed(state: DataFrame, moves: DataFrame, hubs: DataFrame) -> DataFrame:
    """Run all but the last step of a round, adding `spent`: the amount the last step would subtract from `left`."""

    def union_and_sum(*dfs: DataFrame) -> DataFrame:
        unioned = functools.reduce(
            lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs
        )
        return unioned.groupBy(*_NODE_KEYS).agg(
            *(F.sum(name).alias(name) for name in unioned.columns[len(_NODE_KEYS) :])
        )

    def propagate(masses: DataFrame) -> DataFrame:
        salt = F.explode(
            F.sequence(
                F.lit(0), F.coalesce(F.col("n_shares").cast("int"), F.lit(1)) - 1
            )
        ).alias("share")
        mass_cols = [
            name for name in ("total", "left", "onward") if name in masses.columns
        ]
        joined = moves.join(
            masses.dropna("all", subset=mass_cols).select(
                *_NODE_KEYS, *mass_cols, salt
            ),
            [*_NODE_KEYS, "share"],
        )
        contributions = (
            (F.col(name) * F.col("chance")).alias(name) for name in mass_cols
        )
        return joined.select(F.col("next").alias("host"), "trusted", *contributions)

    def select_residual_as(*aliases: str) -> DataFrame:
        return state.select(
            *_NODE_KEYS, *(F.col("left").alias(name) for name in aliases)
        )

    # Spark would recompute a step that is referenced twice in the plan. To avoid that, `onward` starts one step ahead
    # of `left`, and the running `total` is computed as the initial residual plus the propagated previous total.
    masses = union_and_sum(
        select_residual_as("total", "left"),
        hubs,
        propagate(union_and_sum(select_residual_as("onward"), hubs)),
    )
    for _ in range(_STEPS_PER_ROUND - 2):
        masses = union_and_sum(select_residual_as("total"), hubs, propagate(masses))
    sums = union_and_sum(
        state.withColumnRenamed("left", "total"), propagate(masses)
    ).fillna(0.0)
    accumulated = F.col("arrived") + F.col("total") - F.col("left")
    return sums.withColumns(
        {"arrived": accumulated, "spent": F.col("left") - F.col("onward")}
    )


def _extrapolate_scores(pushed_state: DataFrame) -> tuple[DataFrame, float]:
    """Apply the last step of a round with extrapolation, and return the new state and the L1 norm of its residual.

    Propagation is linear, so a step can be scaled by any factor: the exact scores are still the accumulated mass plus
    the future contribution of the residual, which may now be negative. Once the residual only decays without changing
    its distribution, a single scaled step replaces all remaining ones. The step size is fitted by least squares and
    used only where it leaves a smaller residual than a unit step.
    """
    residual, delta = F.col("left"), F.col("spent")
    step_sizes_df = pushed_state.groupBy("trusted").agg(
        F.try_divide(F.sum(residual * delta), F.sum(delta * delta)).alias("times")
    )

    def lookup_by_direction(values: dict) -> Column:
        return F.when(F.col("trusted"), values.get(True, 1.0)).otherwise(
            values.get(False, 1.0)
        )

    step_sizes = dict(step_sizes_df.fillna(1.0).collect())
    norm_exprs = (
        F.sum(F.abs(residual - step_size * delta))
        for step_size in (lookup_by_direction(step_sizes), 1.0)
    )
    norm_rows = pushed_state.groupBy("trusted").agg(*norm_exprs).collect()
    step_size = lookup_by_direction(
        {
            trusted: step_sizes[trusted]
            for trusted, scaled, unscaled in norm_rows
            if scaled < unscaled
        }
    )
    state = pushed_state.select(
        *_NODE_KEYS,
        F.col("arrived") + step_size * residual,
        residual - step_size * delta
    )
    return state.toDF(*_NODE_KEYS, "arrived", "left"), sum(
        min(norms) for _, *norms in norm_rows
    )


def classify_pages(
    pages: DataFrame,
    rules: DataFrame,
    threshold: float = 0.02,
    damping: float = 0.85,
    tolerance: float = 1e-3,
) -> DataFrame:
    """Classify `pages` (`page_id`, `url`, `html`) as allowed or blocked.

    Returns `page_id`, `host`, `path`, `rule`, `verdict`, `trust` and `distrust`. `rules` follows `RULE_SCHEMA`, with a
    verdict of `allow` or `block`. A page with no matching rule is blocked if its host's distrust is at least
    `threshold` and greater than its trust. With the default damping, a seed scores at least 0.15, and a host that is
    the only one linking to a blocked seed receives 0.13 from it.

    A null or malformed URL gets an empty host and path and is allowed. Null or empty HTML has no links, and long URLs
    and pages are not truncated. Every row is classified, including duplicates and rows with a null id. Ties between
    rules are broken as in `apply_rules`. Extra columns and rules with no host or an unknown verdict are ignored. Empty
    input gives an empty result.
    """
    url = F.col("url")
    urls = materialize(
        pages.select(
            "page_id", extract_host(url).alias("host"), extract_path(url).alias("path")
        ),
        "urls",
    )
    urls_with_rules = materialize(apply_rules(urls, rules), "ruled")
    release(urls)
    verdict_rates = urls_with_rules.groupBy("host").agg(
        *(
            F.avg(F.col("verdict").eqNullSafe(verdict).cast("int")).alias(verdict)
            for verdict in ("allow", "block")
        )
    )
    seeds = verdict_rates.where(F.greatest("allow", "block") > 0.5).withColumn(
        "trusted", F.col("allow") > 0.5
    )
    scores = propagate_trust(extract_host_links(pages), seeds, damping, tolerance)
    scored = join_lookup(urls_with_rules, scores, ["host"], "left").fillna(
        0.0, ["trust", "distrust"]
    )
    is_distrusted = (F.col("distrust") >= threshold) & (
        F.col("distrust") > F.col("trust")
    )
    verdict = F.coalesce("verdict", F.when(is_distrusted, "block").otherwise("allow"))
    return scored.select(
        "page_id", "host", "path", "rule", verdict.alias("verdict"), "trust", "distrust"
    )
