import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from playlake.llm import queries, suffix_dedup
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    random_text,
    with_conflicting_columns,
)


def deduplicate_brute_force(texts: list, window: int) -> list[tuple[list, bytes]]:
    """Return the removed spans and the remaining bytes for each text."""
    texts = [(text or "").encode() for text in texts]
    counts = Counter(
        text[i : i + window] for text in texts for i in range(len(text) - window + 1)
    )
    results = []
    for text in texts:
        is_duplicate = np.zeros(len(text), bool)
        for i in range(len(text) - window + 1):
            if counts[text[i : i + window]] > 1:
                is_duplicate[i : i + window] = True
        boundaries = np.flatnonzero(
            np.diff(is_duplicate, prepend=False, append=False)
        ).tolist()
        results.append(
            (
                list(zip(boundaries[::2], boundaries[1::2])),
                np.frombuffer(text, np.uint8)[~is_duplicate].tobytes(),
            )
        )
    return results


def found(docs_df, **kwargs) -> list[tuple[list, bytes]]:
    rows = (
        suffix_dedup.remove_repeats(docs_df, **kwargs)
        .orderBy("doc_id", "n_bytes")
        .collect()
    )
    return [([tuple(span) for span in row.spans], bytes(row.kept)) for row in rows]


def generate_texts_with_duplicates(seed: int) -> list:
    rng = random.Random(seed)
    shared_text = random_text(rng, 110)
    long_text = random_text(rng, 30_000)
    return [
        *EDGE_CASE_TEXTS,
        *(random_text(rng, 200) for _ in range(10)),
        *(
            f"{random_text(rng, 20)} {shared_text} {random_text(rng, 20)}"
            for _ in range(12)
        ),
        *(
            apply_random_edits(rng, shared_text + " " + long_text[:2000], 3)
            for _ in range(8)
        ),
        *[random_text(rng, 150)] * 5,
        long_text,
        long_text[70_000:70_399]
        + "|"
        + long_text[90_000:90_400]
        + "|"
        + long_text[130_800:131_300],
        "é" * 150 + "-" + "é" * 300,
        "".join(rng.choice("ab") for _ in range(3000)),
    ]


@pytest.mark.parametrize(
    "window, runs_per_bucket", [(400, 2000), (400, 3), (21, 4), (5, 50)]
)
def test_matches_brute_force_across_bucket_sizes(
    spark, no_broadcast, window, runs_per_bucket
):
    texts = generate_texts_with_duplicates(window)
    docs_df = with_conflicting_columns(documents(spark, texts))
    assert found(
        docs_df, window=window, runs_per_bucket=runs_per_bucket
    ) == deduplicate_brute_force(texts, window)


def test_matches_do_not_cross_document_boundaries(spark):
    text = random_text(random.Random(1), 200)
    assert [
        spans
        for spans, _ in found(documents(spark, [text[:300], text[300:600], text[:600]]))
    ] == [[], [], []]


def test_rows_with_null_or_duplicate_ids_are_separate_documents(spark):
    a, b, c = (random_text(random.Random(n), n) for n in (100, 120, 140))
    ids = [None, None, 1, 1, 2, 2]
    texts = [a, b, a, c, c + "!", c + "!"]
    assert found(documents(spark, texts, ids)) == deduplicate_brute_force(texts, 400)


def test_removes_long_periodic_text_as_one_span(spark):
    assert found(documents(spark, ["ab" * 2_000_000 + "c"])) == [
        ([(0, 4_000_000)], b"c")
    ]


def test_deduplicates_very_long_near_identical_texts(spark):
    text = (
        np.random.default_rng(0)
        .integers(97, 123, 20_000_000, np.uint8)
        .tobytes()
        .decode()
    )
    assert found(documents(spark, [f"<{text}>", text])) == [
        ([(1, 20_000_001)], b"<>"),
        ([(0, 20_000_000)], b""),
    ]


def test_empty_table_returns_no_rows(spark):
    assert found(documents(spark, [])) == []


def test_suffix_sort_compares_only_up_to_depth():
    data = np.frombuffer(b"abcdefghijkX-abcdefghijkY-", np.uint8)
    for depth, expected in [(11, {0, 13}), (12, set())]:
        suffixes = np.arange(len(data) - depth + 1)
        assert (
            set(
                suffix_dedup.find_repeated_suffixes(
                    data, suffixes, np.zeros_like(suffixes), depth
                )
            )
            == expected
        )


def test_query_returns_deduplicated_text_and_digest(spark, delivered):
    data_dir = delivered("sf0.001")
    texts = [
        row.text
        for row in spark.read.parquet(f"{data_dir}/documents.parquet")
        .orderBy("doc_id")
        .collect()
    ]
    expected = [
        (
            len(text.encode()),
            len(text.encode()) - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        + (bool(spans), remaining.decode(errors="replace"))
        for text, (spans, remaining) in zip(texts, deduplicate_brute_force(texts, 400))
    ]
    assert [
        tuple(row)[1:]
        for row in queries.repeated_passages(spark, data_dir)
        .orderBy("doc_id")
        .collect()
    ] == expected
