"""Iterative graph algorithms on edge tables. Each round is materialized, so executor loss costs at most one round."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.operators.joins import join_lookup
from playlake.operators.numbering import with_unique_ids
from playlake.operators.sizing import get_shuffle_partitions
from playlake.sources.scratch import materialize, release

# A node whose out-degree exceeds this has its edges salted across tasks.
EDGES_PER_PARTITION = 100_000
# PageRank iterations that run as one query before the result is materialized and checked for convergence.
_STEPS_PER_ROUND = 5


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (`node`, `root`) for each non-root node of the undirected edges (`a`, `b`).

    The root is the smallest node in its component. Alternates the large-star and small-star steps of Kiveris et al.
    (2014), which need a logarithmic number of rounds even for long chains and never collect a node's adjacency list.
    """
    parent_edges = edges.where(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
    )
    parent_edges = materialize(parent_edges.distinct(), "links")
    while not _is_star_forest(parent_edges):
        large_star_edges = materialize(_large_star(parent_edges), "links")
        release(parent_edges)
        parent_edges = materialize(_small_star(large_star_edges), "links")
        release(large_star_edges)
    return parent_edges


def _min_root_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, itself included."""
    with_min_root = join_lookup(
        edges,
        _min_root_per_node(edges).withColumnRenamed("node", "root"),
        ["root"],
        "left",
    )
    return with_min_root.select(
        "node", F.coalesce("lowest", "root").alias("root")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its smallest neighbour."""
    with_min_root = join_lookup(edges, _min_root_per_node(edges), ["node"])
    node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return with_min_root.select(
        node.alias("node"), F.col("lowest").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node is either a root or a leaf attached to exactly one root."""
    endpoints = edges.select("node", F.lit(1).alias("up")).unionByName(
        edges.select(F.col("root").alias("node"), F.lit(0).alias("up"))
    )
    degrees = endpoints.groupBy("node").agg(
        F.sum("up").alias("n_roots"), F.count("*").alias("n_links")
    )
    return degrees.where((F.col("n_roots") > 0) & (F.col("n_links") > 1)).isEmpty()


def to_undirected(edges: DataFrame) -> DataFrame:
    """Convert edges (`source`, `target`, `weight`) to symmetric (`node`, `other`, `weight`), dropping self-loops."""
    directions = [
        F.struct(F.col(src).alias("node"), F.col(dst).alias("other"))
        for src, dst in [("source", "target"), ("target", "source")]
    ]
    symmetric_edges = edges.where(F.col("source") != F.col("target")).select(
        F.inline(F.array(*directions)), "weight"
    )
    return materialize(
        symmetric_edges.groupBy("node", "other").agg(F.sum("weight").alias("weight")),
        "edges",
    )


def page_rank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-3,
    edges_per_share: int = EDGES_PER_PARTITION,
) -> DataFrame:
    """Compute weighted PageRank as (`node`, `score`), with each stationary probability within a relative `tolerance`.

    With probability `damping` the random walk follows one of the distinct edges (`source`, `target`, `weight`) in
    proportion to its weight; otherwise, or at a dangling node, it teleports to any of the distinct `nodes`.
    """
    # Each iteration shuffles a contribution for nearly every edge, so use numeric ids, far smaller than most names.
    node_ids = materialize(with_unique_ids(nodes.select("node"), "number"), "nodes")
    indexed_edges = edges
    for endpoint in ("source", "target"):
        indexed_edges = join_lookup(
            indexed_edges,
            node_ids.toDF("number", endpoint),
            [endpoint],
            keys_from=edges,
        )
        indexed_edges = indexed_edges.drop(endpoint).withColumnRenamed(
            "number", endpoint
        )
    indexed_edges = materialize(indexed_edges, "edges")
    scores = _run_page_rank(
        node_ids.select(F.col("number").alias("node")),
        indexed_edges,
        damping,
        tolerance,
        edges_per_share,
    )
    release(indexed_edges)
    return (
        scores.withColumnRenamed("node", "number")
        .join(node_ids, "number")
        .select("node", "score")
    )


def _run_page_rank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float,
    tolerance: float,
    edges_per_share: int,
) -> DataFrame:
    out_stats = edges.groupBy("source").agg(
        F.sum("weight").alias("out_weight"),
        F.ceil(F.count("*") / edges_per_share).cast("int").alias("n_shares"),
    )
    salted_edges = join_lookup(edges, out_stats, ["source"]).select(
        F.col("source").alias("node"),
        F.pmod(F.hash("target"), F.col("n_shares")).alias("share"),
        "target",
        (damping * F.col("weight") / F.col("out_weight")).alias("chance"),
    )
    # Partition and sort the edges by the join key once, so each iteration shuffles only the scores.
    moves = salted_edges.repartition(
        get_shuffle_partitions(edges), "node", "share"
    ).sortWithinPartitions("node", "share")
    moves.persist()
    initial_state = nodes.join(
        out_stats.withColumnRenamed("source", "node"), "node", "left"
    ).select("node", "n_shares")
    try:
        # Scores are unnormalized: every iteration adds 1 to each node, so iterations need no global sum.
        # A round propagates the previous scores and adds a constant `gain`, the result of one round from zero scores.
        first_round = _walk(
            materialize(initial_state, "ranks").withColumns(
                {"score": F.lit(0.0), "gain": F.lit(0.0)}
            ),
            moves,
        )
        scores = materialize(first_round.withColumn("gain", F.col("score")), "ranks")
        while True:
            n_nodes, total_mass, non_dangling_mass, max_residual = scores.agg(
                F.count("*"),
                F.sum("score"),
                F.sum(F.when(F.col("n_shares") > 0, F.col("score")).otherwise(0.0)),
                F.max(F.abs(F.col("score") - F.col("before")) / F.col("gain")),
            ).first()
            # The fixed point is the gain propagated through all later rounds, and the error is the last delta propagated
            # the same way, so their ratio bounds every node's relative error. Normalization can double that error.
            if not n_nodes or max_residual <= tolerance / (2 + tolerance):
                return scores.select(
                    "node", (F.col("score") / F.lit(total_mass)).alias("score")
                )
            # At the fixed point, the mass lost equals the mass added. Rescaling to that balance speeds up convergence.
            rescaled = scores.withColumn(
                "score",
                F.col("score") * (n_nodes / (total_mass - damping * non_dangling_mass)),
            )
            previous_scores, scores = scores, materialize(
                _walk(rescaled, moves), "ranks"
            )
            release(previous_scores)
    finally:
        moves.unpersist()


def _walk(scores: DataFrame, moves: DataFrame) -> DataFrame:
    """Run one round of PageRank iterations, keeping the input scores in the `before` column."""
    base_scores = scores.select(
        "node",
        "n_shares",
        "gain",
        F.col("score").alias("before"),
        F.lit(1.0).alias("score"),
    )
    for _ in range(_STEPS_PER_ROUND):
        salt = F.explode(F.sequence(F.lit(0), F.col("n_shares") - 1)).alias("share")
        contributions = moves.join(
            scores.select("node", "score", salt), ["node", "share"]
        ).select(
            F.col("target").alias("node"),
            (F.col("score") * F.col("chance")).alias("score"),
        )
        scores = (
            base_scores.unionByName(contributions, allowMissingColumns=True)
            .groupBy("node")
            .agg(
                *[F.max(name).alias(name) for name in ("n_shares", "gain", "before")],
                F.sum("score").alias("score"),
            )
        )
    return scores
