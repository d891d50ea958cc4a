"""Build a trie of shared conversation prefixes to measure what a prefix cache would save.

A conversation may be *rebuilt* from the head of a base conversation followed by its own later turns, as when a dialogue
is forked. The rebuilt text is never materialized. Each turn is stored once under a numeric `ref`, and a sequence of
turns is identified by a polynomial rolling hash. These hashes form a monoid: the hash of a head followed by a suffix is
computed from the two hashes and the head's length. Prefixes with the same depth and hash form a node.

Hashes only produce candidate nodes, which are verified by comparing the last turn of each member. If those turns are
equal, so are the hashes of the preceding prefixes, and by induction the whole prefixes are equal. On a hash collision
the build is retried with a wider hash, so the trie is exact.
"""

import hashlib
import itertools
import random
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from playlake.llm import arrays
from playlake.operators.joins import join_lookup
from playlake.operators.membership import join_sparse
from playlake.operators.numbering import explode_range, with_consecutive_ids
from playlake.operators.sizing import get_shuffle_partitions
from playlake.sources.scratch import materialize_large, release

# Small enough that the product of two residues fits in a long.
_PRIME = 2**31 - 1
_PREFIX_KEYS = ["depth", "print"]
NODE_KEYS = ["conv_id", "depth"]
# Member ids that differ only in this many low bits are concatenated into one string before hashing.
_ID_BITS_PER_ROW = 12


@dataclass(frozen=True)
class RollingHash:
    """Polynomial hash stored as an array. Each lane is the sum of `turn_hash * base ** position` modulo `_PRIME`."""

    n_lanes: int

    def of_turn(self, role: Column, text: Column) -> Column:
        hashes = (
            F.xxhash64(F.lit(lane), F.octet_length(role), role, text)
            for lane in range(self.n_lanes)
        )
        return F.array(*(F.pmod(value, F.lit(_PRIME)) for value in hashes))

    def lanes(self, hash_col: Column) -> list[Column]:
        return [hash_col[lane] for lane in range(self.n_lanes)]

    def delayed(self, hash_col: Column, offset: str) -> list[Column]:
        """Return the lanes of a hash shifted by `offset` turns, given as a SQL expression."""
        return [
            value * _base_power(lane, offset) % _PRIME
            for lane, value in enumerate(self.lanes(hash_col))
        ]

    def joined(self, head: Column, n_head: str, suffix: Column) -> Column:
        """Return the hash of a head of `n_head` turns followed by a suffix (the monoid operation)."""
        return F.array(
            *(
                (a + b) % _PRIME
                for a, b in zip(self.lanes(head), self.delayed(suffix, n_head))
            )
        )

    def head_of(self, combined: Column, n_head: str, suffix: Column) -> Column:
        """Recover the head's hash by removing the suffix. This is the inverse of `joined`."""
        return F.array(
            *(
                (a - b + _PRIME) % _PRIME
                for a, b in zip(self.lanes(combined), self.delayed(suffix, n_head))
            )
        )


def _base_power(lane: int, exponent: str) -> Column:
    """Raise the lane's base to `exponent` modulo `_PRIME`, using one precomputed factor per hexadecimal digit."""
    base = random.Random(lane).randrange(2, _PRIME - 1)
    product = "1L"
    for shift in range(0, _PRIME.bit_length(), 4):
        factors = ", ".join(
            f"{pow(base, digit << shift, _PRIME)}L" for digit in range(16)
        )
        product += f" * get(array({factors}), int(shiftright(pmod({exponent}, {_PRIME - 1}), {shift}) & 15)) % {_PRIME}"
    return F.expr(product)


@dataclass(frozen=True)
class Trie:
    """Prefix trie whose nodes are keyed by `NODE_KEYS`: the smallest member's `conv_id` and the depth.

    - `nodes` also has `parent_conv_id`, `n_convs`, `n_children`, `n_leaves` (leaves in the subtree, including the node
      itself), `saved_tokens` (the subtree sum of each node's last turn length in code points times `n_convs - 1`) and
      the `ref` of the last turn. The root has neither a parent nor a turn.
    - `ends` maps each conversation (`member`) to its terminal node.
    - `turns` holds the `role` and `text` of each `ref`.
    """

    nodes: DataFrame
    ends: DataFrame
    turns: DataFrame


def build_trie(
    conversations: DataFrame,
    base: Column | None = None,
    n_head: Column | None = None,
    n_lanes: int = 4,
    turns_per_window: int = 1000,
) -> Trie:
    """Build a trie from (`conv_id`, `turn`, `role`, `text`) rows. Turns are equal if their role and text match.

    `base` and `n_head` are expressions over `conv_id`. A conversation is rebuilt as the first `n_head` original turns
    of its base (all if it has fewer, none if it is missing), followed by its own turns after the first `n_head`. By
    default, and where `n_head` is null or negative, it is unchanged. `n_lanes` is the initial hash width, and
    `turns_per_window` limits how many turns of one conversation a task buffers; neither affects the result.

    Turns are ordered by `turn` with nulls first, then by role and text. Duplicate rows are kept. A null role or text is
    treated as empty, and long texts are not truncated. Rows with a null `conv_id` are dropped and other columns are
    ignored. An empty input produces no nodes, not even a root.
    """
    if n_lanes < 1 or turns_per_window < 1:
        raise ValueError("a fingerprint needs a lane, and a window a turn")
    turns = _materialize_turns(conversations)
    specs = _build_conversation_specs(
        turns,
        F.col("conv_id") if base is None else base,
        F.lit(0) if n_head is None else n_head,
    )
    for lane_count in itertools.count(n_lanes):
        prefixes = _build_prefixes(
            turns, specs, RollingHash(lane_count), turns_per_window
        )
        groups = _build_candidate_nodes(prefixes, RollingHash(lane_count))
        if _are_verified(groups, prefixes, turns):
            break
        release(prefixes, groups)
    nodes = _aggregate_subtrees(groups, prefixes, turns_per_window)
    terminals = prefixes.where(F.col("n_after") == 0).select(
        *_PREFIX_KEYS, F.col("conv_id").alias("member")
    )
    ends = join_lookup(
        terminals, groups.select(*_PREFIX_KEYS, "conv_id"), _PREFIX_KEYS
    ).select("member", *NODE_KEYS)
    ends = materialize_large(ends, "ends")
    release(specs, prefixes, groups)
    return Trie(nodes, ends, turns.select("ref", "role", "text"))


def _materialize_turns(conversations: DataFrame) -> DataFrame:
    """Number the turns with one global sort, so each conversation is a range of refs that can span many tasks."""
    content_cols = [
        F.coalesce(F.col(name), F.lit("")).alias(name) for name in ("role", "text")
    ]
    key_hash = F.xxhash64("conv_id", "turn").alias("place")
    rows = conversations.select(
        F.col("conv_id").cast("long"), "turn", key_hash, *content_cols
    ).dropna(subset="conv_id")
    ties = materialize_large(
        rows.groupBy("place").count().where(F.col("count") > 1), "ties"
    )
    # A global sort samples its keys to the driver, so include the text only where it is needed to break a tie.
    tie_break = F.when(F.col("count").isNotNull(), F.struct("role", "text"))
    turns = with_consecutive_ids(
        join_sparse(rows, ties, ["place"], "left"),
        "ref",
        ["conv_id", "turn", tie_break],
    )
    release(ties)
    return turns


def _build_conversation_specs(
    turns: DataFrame, base: Column, n_head: Column
) -> DataFrame:
    """Return each conversation's `first_ref`, `base_ref`, `n_skipped`, `n_borrowed` and rebuilt `length`."""
    spans = turns.groupBy("conv_id").agg(
        F.min("ref").alias("first_ref"), F.count("*").alias("n")
    )
    spans = materialize_large(spans, "spans")
    with_base = spans.withColumns(
        {
            "base": base.cast("long"),
            "n_skipped": F.greatest(n_head.cast("long"), F.lit(0)),
        }
    )
    n_borrowed = F.least("n_skipped", F.coalesce("n_lent", F.lit(0)))
    specs = join_lookup(
        with_base, spans.toDF("base", "base_ref", "n_lent"), ["base"], "left"
    ).select(
        "conv_id",
        "first_ref",
        "base_ref",
        "n_skipped",
        n_borrowed.alias("n_borrowed"),
        (n_borrowed + F.greatest(F.col("n") - F.col("n_skipped"), F.lit(0))).alias(
            "length"
        ),
    )
    specs = materialize_large(specs, "recipes")
    release(spans)
    return specs


def _running_sums(
    df: DataFrame, position_col: str, values: Sequence[Column], window_size: int
) -> DataFrame:
    """Materialize `df` with `sums`, each value's running sum per conversation, ordered by `position_col`."""
    keys = ["conv_id", "stretch"]
    indices = range(len(values))
    df = df.withColumns(
        {
            "stretch": F.floor(F.col(position_col) / window_size),
            "sums": F.array(*values),
        }
    )

    def sum_over(window: WindowSpec) -> Column:
        return F.array(*(F.sum(F.col("sums")[i]).over(window) for i in indices))

    chunk_sums = sum_over(Window.partitionBy(*keys).orderBy(position_col))
    partial_sums = materialize_large(df.withColumn("sums", chunk_sums), "sums")
    # Only the last row of a full chunk carries a total into the next chunk.
    offsets = partial_sums.where(
        F.col(position_col) % window_size == window_size - 1
    ).select(
        "conv_id",
        (F.col("stretch") + 1).alias("next"),
        sum_over(Window.partitionBy("conv_id").orderBy("stretch")).alias("carried"),
    )
    offsets = materialize_large(offsets.withColumnRenamed("next", "stretch"), "sums")
    if offsets.isEmpty():
        release(offsets)
        return partial_sums
    totals = F.array(
        *(F.col("sums")[i] + F.coalesce(F.col("carried")[i], F.lit(0)) for i in indices)
    )
    result = materialize_large(
        join_sparse(partial_sums, offsets, keys, "left").withColumn("sums", totals),
        "sums",
    )
    release(partial_sums, offsets)
    return result


def _build_prefixes(
    turns: DataFrame, specs: DataFrame, hasher: RollingHash, window_size: int
) -> DataFrame:
    """Return every prefix of every rebuilt conversation with its `depth`, hash (`print`) and remaining turns (`n_after`).

    `ref`, `last` and `n_chars` are the id, hash and length of the prefix's last turn.
    """
    turn_hash = hasher.of_turn(F.col("role"), F.col("text")).alias("last")
    hashed = turns.select(
        "conv_id", "ref", turn_hash, F.length("text").cast("long").alias("n_chars")
    )
    positioned = join_lookup(hashed, specs, ["conv_id"]).withColumn(
        "position", F.col("ref") - F.col("first_ref")
    )
    is_suffix = F.col("position") >= F.col("n_skipped")
    # Compute two running hashes per turn: from the start (for use as a base) and from the end of the skipped head.
    terms = hasher.delayed(F.col("last"), "position")
    terms += [
        F.when(is_suffix, term).otherwise(0)
        for term in hasher.delayed(F.col("last"), "position - n_skipped")
    ]
    running_hashes = _running_sums(positioned, "position", terms, window_size)
    residues = [F.col("sums")[i] % _PRIME for i in range(len(terms))]
    base_hash = F.array(*residues[: hasher.n_lanes])
    suffix_hash = F.array(*residues[hasher.n_lanes :])

    head_ranges = specs.where(F.col("n_borrowed") > 0).select(
        "conv_id",
        "length",
        "n_borrowed",
        "base_ref",
        (F.col("base_ref") + F.col("n_borrowed") - 1).alias("last_ref"),
    )
    base_prefixes = running_hashes.select(
        "ref",
        "last",
        "n_chars",
        (F.col("position") + 1).alias("depth"),
        base_hash.alias("print"),
    )
    heads = join_lookup(
        explode_range(head_ranges, "base_ref", "last_ref", "ref"),
        base_prefixes,
        ["ref"],
    )
    heads = materialize_large(heads, "heads")
    head_hashes = heads.where(F.col("depth") == F.col("n_borrowed")).select(
        "conv_id", F.col("print").alias("head")
    )
    empty_hash = F.array_repeat(F.lit(0).cast("long"), hasher.n_lanes)
    suffixes = join_lookup(
        running_hashes.where(is_suffix), head_hashes, ["conv_id"], "left"
    ).withColumns(
        {
            "depth": F.col("n_borrowed") + F.col("position") - F.col("n_skipped") + 1,
            "print": hasher.joined(
                F.coalesce("head", empty_hash), "n_borrowed", suffix_hash
            ),
        }
    )
    roots = specs.withColumns({"depth": F.lit(0).cast("long"), "print": empty_hash})
    rows = heads.unionByName(suffixes, allowMissingColumns=True).unionByName(
        roots, allowMissingColumns=True
    )
    n_after = (F.col("length") - F.col("depth")).alias("n_after")
    prefixes = materialize_large(
        rows.select("conv_id", *_PREFIX_KEYS, n_after, "ref", "last", "n_chars"),
        "prefixes",
    )
    release(running_hashes, heads)
    return prefixes


def _build_candidate_nodes(prefixes: DataFrame, hasher: RollingHash) -> DataFrame:
    """Group prefixes by depth and hash into candidate nodes, each with the hash of its `parent`."""
    groups = prefixes.groupBy(*_PREFIX_KEYS).agg(
        F.min("conv_id").alias("conv_id"),
        F.count("*").alias("n_convs"),
        (F.max("n_after") == 0).alias("is_leaf"),
        (F.min("ref") != F.max("ref")).alias("in_doubt"),
        *(F.min(name).alias(name) for name in ("ref", "last", "n_chars")),
    )
    parent_hash = hasher.head_of(F.col("print"), "depth - 1", F.col("last"))
    return materialize_large(
        groups.withColumn("parent", parent_hash).drop("last"), "groups"
    )


def _are_verified(groups: DataFrame, prefixes: DataFrame, turns: DataFrame) -> bool:
    """Check that each group's members have equal last turns. Texts are fetched only where their refs differ."""
    members = join_sparse(
        prefixes,
        groups.where("in_doubt").select(*_PREFIX_KEYS),
        _PREFIX_KEYS,
        "left_semi",
    )
    refs = materialize_large(members.select("ref", *_PREFIX_KEYS).distinct(), "refs")
    turn = F.struct("role", "text")
    compared = (
        join_sparse(turns, refs, ["ref"])
        .groupBy(*_PREFIX_KEYS)
        .agg((F.min(turn) == F.max(turn)).alias("equal"))
    )
    verified = compared.where(~F.col("equal")).isEmpty()
    release(refs)
    return verified


def _aggregate_subtrees(
    groups: DataFrame, prefixes: DataFrame, window_size: int
) -> DataFrame:
    """Compute subtree totals without iterating over the levels of the trie.

    Each node is attributed to its smallest member. A subtree then consists of the nodes attributed to its root's
    members from that depth on, so its totals follow from a reverse running sum along each conversation.
    """
    saved = (F.col("n_convs") - 1) * F.col("n_chars")
    node_metrics = groups.select(
        *NODE_KEYS, F.col("is_leaf").cast("long").alias("leaf"), saved.alias("saved")
    )
    attributed = (
        prefixes.select("conv_id", *_PREFIX_KEYS, "n_after")
        .join(node_metrics, NODE_KEYS, "left")
        .fillna(0, ["leaf", "saved"])
    )
    suffix_sums = _running_sums(
        attributed, "n_after", [F.col("leaf"), F.col("saved")], window_size
    )
    parent_keys = [(F.col("depth") - 1).alias("depth"), F.col("parent").alias("print")]
    children = groups.where(F.col("depth") > 0).select(
        *parent_keys, F.lit(1).alias("child")
    )
    totals = (
        suffix_sums.select(*_PREFIX_KEYS, "sums")
        .unionByName(children, allowMissingColumns=True)
        .groupBy(*_PREFIX_KEYS)
        .agg(
            F.count("child").alias("n_children"),
            F.sum(F.col("sums")[0]).alias("n_leaves"),
            F.sum(F.col("sums")[1]).alias("saved_tokens"),
        )
    )
    parents = groups.select(F.col("depth") + 1, "print", "conv_id").toDF(
        "depth", "parent", "parent_conv_id"
    )
    nodes = join_lookup(groups, parents, ["depth", "parent"], "left").join(
        totals, _PREFIX_KEYS
    )
    output_cols = [
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
        "ref",
    ]
    nodes = materialize_large(nodes.select(*NODE_KEYS, *output_cols), "nodes")
    release(suffix_sums)
    return nodes


def end_digests(ends: DataFrame) -> DataFrame:
    """Compute `ends_sha256` for each node in `Trie.ends`: the SHA-256 of its sorted, comma-separated member ids.

    Nearby ids are concatenated into chunks in parallel. SHA-256 is sequential, so each node's chunks are streamed
    through a single task, which holds only a few in memory at a time.
    """
    buckets = ends.groupBy(
        *NODE_KEYS, F.shiftright("member", _ID_BITS_PER_ROW).alias("stretch")
    )
    id_chunks = buckets.agg(
        F.array_join(
            F.sort_array(F.collect_list("member")).cast("array<string>"), ","
        ).alias("ids")
    )
    sorted_chunks = id_chunks.repartition(
        get_shuffle_partitions(ends), *NODE_KEYS
    ).sortWithinPartitions(*NODE_KEYS, "stretch")
    return sorted_chunks.select(*NODE_KEYS, "ids").mapInArrow(
        _digest_batches, "conv_id long, depth long, ends_sha256 string"
    )


def _digest_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def compute_digest(id_chunks: Iterable[str]) -> str:
        hasher = hashlib.sha256()
        for i, chunk in enumerate(id_chunks):
            hasher.update(f"{',' if i else ''}{chunk}".encode())
        return hasher.hexdigest()

    rows = (
        row
        for batch in arrays.pieces(batches, "ids")
        for row in zip(*(c.to_pylist() for c in batch.columns))
    )
    digests = (
        (*key, compute_digest(row[2] for row in group))
        for key, group in itertools.groupby(rows, lambda row: row[:2])
    )
    while output_rows := list(itertools.islice(digests, 10_000)):
        yield pa.record_batch(
            dict(zip([*NODE_KEYS, "ends_sha256"], map(list, zip(*output_rows))))
        )
