"""Compare the prefix trie with a brute-force reference built from full conversations. All conversations are synthetic."""

import hashlib
import random
import zlib
from collections import defaultdict

from pyspark.sql import functions as F

from playlake.llm import prefix_trie, queries, tables
from tests.comparing import assert_tables_equal
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    run_reference_sql,
    with_conflicting_columns,
)


def conversations(spark, rows: list):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    )


def compute_expected_nodes(
    rows: list, get_base_id=lambda c: c, get_head_length=lambda c: 0
) -> dict:
    """Return the expected trie node statistics, keyed by prefix."""
    originals = defaultdict(list)
    members = defaultdict(list)
    sort_keys = [
        (c, turn is not None, turn or 0, role or "", text or "")
        for c, turn, role, text in rows
        if c is not None
    ]
    for c, *_, role, text in sorted(sort_keys):
        originals[c].append((role, text))
    rebuilt = {
        c: (
            *originals.get(get_base_id(c), [])[: get_head_length(c)],
            *own_turns[get_head_length(c) :],
        )
        for c, own_turns in originals.items()
    }
    for c, turns in rebuilt.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(c)
    parents = [prefix[:-1] for prefix in members if prefix]
    nodes = {}
    internal_nodes = set(parents)
    for prefix, ids in members.items():
        subtree = [node for node in members if node[: len(prefix)] == prefix]
        nodes[prefix] = (
            ids[0],
            len(prefix),
            members[prefix[:-1]][0] if prefix else None,
            len(ids),
            parents.count(prefix),
            sum(node not in internal_nodes for node in subtree),
            sum(
                (len(members[node]) - 1) * len(node[-1][1]) for node in subtree if node
            ),
            hashlib.sha256(
                ",".join(str(c) for c in ids if rebuilt[c] == prefix).encode()
            ).hexdigest(),
        )
    return nodes


def generate_branching_conversations(seed: int, ids: list) -> list:
    """Generate conversations from so few distinct turns that many share a prefix without copying it from a base."""
    rng = random.Random(seed)
    messages = [
        ("user", "hi"),
        ("user", "né 😀"),
        ("us", "erhi"),
        (None, "hi"),
        ("", "hi"),
    ]
    return [
        (c, rng.choice([None, n, n, n]), *rng.choice(messages))
        for c in ids
        for n in range(rng.randint(1, 6))
    ]


def collect_node_stats(trie) -> set:
    return set(map(tuple, trie.nodes.drop("ref").collect()))


def test_query_matches_brute_force_and_reference_sql_on_edge_cases(
    spark, no_broadcast, tmp_path
):
    rows = generate_branching_conversations(
        1, [*range(60), *range(101, 130), *range(-110, -95), *range(9000, 9020)]
    )
    rows += [*rows[:20], (None, 0, "user", "hi")]
    rows += [
        (200 + n % 3, n // 3, None, text) for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [(c, 9, "user", "long " * 400_000) for c in range(200, 204)]
    conversations_df = conversations(spark, rows)
    conversations_df.write.parquet(str(tmp_path / "conversations.parquet"))
    actual = queries.shared_prefixes(spark, str(tmp_path)).toArrow()
    expected = compute_expected_nodes(
        rows, lambda c: int(c / 100) * 100, lambda c: zlib.crc32(str(c).encode()) % 6
    )
    assert sorted(
        (tuple(row.values()) for row in actual.to_pylist()), key=str
    ) == sorted(expected.values(), key=str)
    assert_tables_equal(
        actual, run_reference_sql("shared_prefixes", conversations=conversations_df)
    )


def test_query_matches_reference_sql(spark, delivered):
    data_dir = delivered("sf0.1")
    expected = run_reference_sql(
        "shared_prefixes", conversations=tables.read(spark, data_dir, "conversations")
    )
    assert_tables_equal(queries.shared_prefixes(spark, data_dir).toArrow(), expected)


def test_long_conversations_aggregate_across_windows_and_nodes_join_to_turns(spark):
    rows = [
        (c, turn, "user", f"turn {turn if turn < 10 * c else -c}")
        for c in range(1, 6)
        for turn in range(60)
    ]
    trie = prefix_trie.build_trie(
        conversations(spark, rows), F.lit(5), F.col("conv_id") * 11, turns_per_window=7
    )
    expected = compute_expected_nodes(rows, lambda c: 5, lambda c: c * 11)
    assert collect_node_stats(trie) == {node[:-1] for node in expected.values()}
    node_turns = (
        trie.nodes.join(trie.turns, "ref")
        .select("conv_id", "depth", "role", "text")
        .collect()
    )
    assert set(map(tuple, node_turns)) == {
        (*node[:2], *prefix[-1]) for prefix, node in expected.items() if prefix
    }


def test_detects_and_recovers_from_hash_collisions(spark, monkeypatch):
    outcomes = []
    original_verify = prefix_trie._are_verified
    monkeypatch.setattr(prefix_trie, "_PRIME", 251)
    monkeypatch.setattr(
        prefix_trie,
        "_are_verified",
        lambda *args: outcomes.append(original_verify(*args)) or outcomes[-1],
    )
    rows = generate_branching_conversations(2, range(50))
    actual = collect_node_stats(
        prefix_trie.build_trie(conversations(spark, rows), n_lanes=1)
    )
    assert not outcomes[0] and actual == {
        node[:-1] for node in compute_expected_nodes(rows).values()
    }


def test_rolling_hashes_form_a_monoid(spark):
    hasher = prefix_trie.RollingHash(2)
    hashes_df = spark.range(1).select(
        *(hasher.of_turn(F.lit("user"), F.lit(name)).alias(name) for name in "abc")
    )
    a, b, c = map(F.col, "abc")
    pairs_df = hashes_df.withColumns(
        {"ab": hasher.joined(a, "5000000000", b), "bc": hasher.joined(b, "77", c)}
    )
    left = hasher.joined(F.col("ab"), "5000000077", c)
    right = hasher.joined(a, "5000000000", F.col("bc"))
    assert all(
        pairs_df.select(
            left == right, hasher.head_of(F.col("ab"), "5000000000", b) == a
        ).first()
    )


def test_end_digest_hashes_members_of_large_node_in_order(spark):
    ends_df = spark.range(-30_000, 60_000, 3).selectExpr(
        "id AS member", "1L AS conv_id", "2L AS depth"
    )
    expected = hashlib.sha256(
        ",".join(map(str, range(-30_000, 60_000, 3))).encode()
    ).hexdigest()
    assert prefix_trie.end_digests(ends_df).collect() == [(1, 2, expected)]


def test_empty_table_has_no_nodes_and_empty_conversations_have_only_root(spark):
    assert collect_node_stats(prefix_trie.build_trie(conversations(spark, []))) == set()
    trie = prefix_trie.build_trie(
        conversations(spark, [(7, 0, "user", "hi")]), F.lit(None), F.lit(3)
    )
    assert collect_node_stats(trie) == {
        (7, 0, None, 1, 0, 1, 0)
    } and trie.ends.collect() == [(7, 7, 0)]
