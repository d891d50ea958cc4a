import hashlib
import random
import re

import pytest

from playlake.llm import decontamination, queries
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    random_text,
    with_conflicting_columns,
)


def words_of(text: str | None) -> tuple:
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def brute_force_contamination(
    texts: list, items: list, window: int = 13
) -> list[tuple]:
    """Return each text's word count, matched word positions and matched benchmark item IDs."""
    ids_by_ngram = {}
    for item_id, text in items:
        words = words_of(text)
        for i in range(max(len(words) - window + 1, 1) if words else 0):
            ids_by_ngram.setdefault(words[i : i + window], set()).add(item_id)
    results = []
    for words in map(words_of, texts):
        hit_positions, matched_ids = set(), set()
        for length in {len(ngram) for ngram in ids_by_ngram}:
            for i in range(len(words) - length + 1):
                if words[i : i + length] in ids_by_ngram:
                    hit_positions.update(range(i, i + length))
                    matched_ids |= ids_by_ngram[words[i : i + length]]
        results.append(
            (len(words), hit_positions, sorted(map(str, matched_ids - {None})))
        )
    return results


def benchmark(spark, items: list):
    return spark.createDataFrame(items, "item_id long, text string")


def make_contaminated_corpus() -> tuple[list, list]:
    rng = random.Random(7)
    first_item = random_text(rng, 30, 40)
    second_item = random_text(rng, 13, 40)
    long_item = random_text(rng, 2500)
    items = [
        (9, first_item),
        (10, first_item),
        (9, first_item),
        (2, second_item),
        (3, "Rare!"),
        (4, "two, words"),
        (5, "w1 w2 w3 w4"),
    ]
    items += [
        (6, None),
        (7, "..."),
        (None, "no id at all"),
        (8, "again " * 20),
        (11, long_item),
        (12, "ÜNÏ çödé"),
    ]
    first_item_words = first_item.split()
    texts = [
        *EDGE_CASE_TEXTS,
        *(random_text(rng, 300, 6) for _ in range(5)),
        f"{random_text(rng, 200, 40)} {first_item.upper().replace(' ', ', ')} {second_item}",
        " ".join(first_item_words[:12]),
        " ".join(first_item_words[12:]),
        apply_random_edits(rng, first_item, 1),
        "a RARE thing with no id at all",
        "rarely two",
        "words",
        "Ünï çödé, ÜnÏ çödé",
        " ".join(long_item.split()[990:1030]),
        f"{random_text(rng, 300_000)} {second_item}",
    ]
    return texts, items


@pytest.mark.parametrize(
    "window, words_per_block", [(13, 1_000_000), (13, 900), (2, 1_000_000)]
)
def test_overlap_matches_brute_force_regardless_of_block_size(
    spark, window, words_per_block
):
    texts, items = make_contaminated_corpus()
    docs_df = with_conflicting_columns(documents(spark, texts))
    result_df = decontamination.with_overlap(
        docs_df, benchmark(spark, items), "overlap", window, words_per_block
    )
    assert result_df.columns == docs_df.columns
    overlaps = [row.overlap for row in result_df.orderBy("doc_id").collect()]
    positions = [
        {i for start, end in overlap.spans for i in range(start, end)}
        for overlap in overlaps
    ]
    assert [
        (overlap.n_words, hits, overlap["items"])
        for overlap, hits in zip(overlaps, positions)
    ] == brute_force_contamination(texts, items, window)
    assert [overlap.n_hit for overlap in overlaps] == [len(hits) for hits in positions]


def test_five_percent_overlap_threshold_is_applied_per_row(spark):
    item = random_text(random.Random(1), 13)
    texts = [f"{item}{' x' * 247}", f"{item}{' x' * 248}", None, item, "clean", "clean"]
    docs_df = with_conflicting_columns(
        documents(spark, texts, [1, 1, 2, None, None, None])
    )
    clean_df = decontamination.drop_contaminated(docs_df, benchmark(spark, [(1, item)]))
    assert clean_df.columns == docs_df.columns
    assert [row.text for row in clean_df.collect()] == [
        texts[1],
        None,
        "clean",
        "clean",
    ]


def test_handles_empty_tables(spark):
    docs_df = documents(spark, EDGE_CASE_TEXTS)
    assert decontamination.drop_contaminated(
        docs_df, benchmark(spark, [])
    ).count() == len(EDGE_CASE_TEXTS)
    assert (
        decontamination.drop_contaminated(
            documents(spark, []), benchmark(spark, [(1, "a b")])
        ).count()
        == 0
    )


def test_query_matches_brute_force(spark, delivered):
    data_dir = delivered("sf0.01")
    texts = [
        row.text
        for row in spark.read.parquet(f"{data_dir}/documents.parquet")
        .orderBy("doc_id")
        .collect()
    ]
    expected = [
        (
            n_words,
            len(hits),
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            20 * len(hits) >= n_words and bool(hits),
        )
        for n_words, hits, ids in brute_force_contamination(
            texts, spark.read.parquet(f"{data_dir}/benchmark.parquet").collect()
        )
    ]
    assert any(row[-1] for row in expected)
    assert [
        tuple(row)[1:]
        for row in queries.benchmark_overlap(spark, data_dir)
        .orderBy("doc_id")
        .collect()
    ] == expected
