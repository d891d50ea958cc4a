"""BM25 top-k retrieval for many queries at once, indexing the queries instead of the corpus.

One pass over the corpus computes the document frequency of each query term. An inverted index from terms to query
items is then broadcast, and each task streams its documents' term frequencies through it, keeping a top-k heap per
item. Only the heaps are shuffled and merged; documents are never shuffled or indexed. Scores are integers, so they
don't depend on summation order.
"""

import functools
import heapq
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.llm import arrays
from playlake.llm.words import PUNCTUATION_TABLE, TokenizedTexts, split_words
from playlake.operators.joins import join_lookup
from playlake.operators.membership import likely_matches
from playlake.operators.ranking import top_per_group
from playlake.sources.scratch import materialize, release

# Sentinel term for the corpus-wide totals. Real terms are never empty, so it cannot collide with one.
_ANY_TERM = b""
# Limit on the postings and score matrix cells held in memory at once. A single document may exceed it.
_MAX_CELLS_PER_BATCH = 1 << 19


@dataclass(frozen=True)
class Bm25:
    """Fixed-point BM25 scoring, with k1 in tenths and b in percent."""

    k1_tenths: int = 12
    b_percent: int = 25

    def __post_init__(self):
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError("k1 may not be negative, and b must be a percentage")

    @staticmethod
    def weight(doc_freq: int, n_docs: int) -> int:
        """Return a term's inverse document frequency (IDF), in thousandths."""
        return math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freq + 1)))

    def lengths(
        self, doc_lengths: np.ndarray, n_docs: int, total_terms: int
    ) -> np.ndarray:
        """Return each document's length norm in percent. Uses Python integers to avoid overflow in the product."""
        b = self.b_percent
        return np.array(
            [100 - b + b * n * n_docs // total_terms for n in doc_lengths.tolist()],
            np.int64,
        )

    def saturation(
        self, term_freqs: np.ndarray, length_norms: np.ndarray
    ) -> np.ndarray:
        """Return the term frequency saturation factor, in millionths."""
        return 10**9 * term_freqs // (1000 * term_freqs + self.k1_tenths * length_norms)


def _term_counts(
    words: TokenizedTexts, term_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (text index, term id, count) arrays sorted by text.

    `term_ids` maps each vocabulary entry to a term id. Words mapped to -1 are skipped.
    """
    terms = term_ids[words.codes]
    pairs = np.sort((arrays.owners(words.bounds) << 32 | terms)[terms >= 0])
    starts = arrays.run_starts(pairs)
    return (
        pairs[starts] >> 32,
        pairs[starts] & 0xFFFFFFFF,
        np.diff(starts, append=len(pairs)),
    )


def _count_item_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in arrays.pieces(batches, "text"):
        words = split_words(chunk["text"], PUNCTUATION_TABLE)
        rows, terms, counts = _term_counts(words, np.arange(len(words.vocabulary)))
        vocabulary = pa.array(words.vocabulary, pa.binary())
        yield pa.record_batch(
            {
                "item_id": chunk["item_id"].take(rows),
                "term": vocabulary.take(terms),
                "n": counts,
            }
        )


def _count_corpus_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in arrays.pieces(batches, "text"):
        words = split_words(chunk["text"], PUNCTUATION_TABLE)
        size = len(words.vocabulary)
        doc_freqs = np.bincount(_term_counts(words, np.arange(size))[1], minlength=size)
        yield pa.record_batch(
            {
                "term": pa.array([*words.vocabulary, _ANY_TERM], pa.binary()),
                "n_holders": np.r_[doc_freqs, np.count_nonzero(words.counts)],
                "n": np.r_[np.bincount(words.codes, minlength=size), len(words.codes)],
            }
        )


@dataclass(frozen=True)
class _Index:
    """Inverted index of the query items. Term `t` has postings `bounds[t]:bounds[t + 1]` of `items` and `weights`."""

    item_ids: pa.Array
    terms: dict[bytes, int]
    bounds: np.ndarray
    items: np.ndarray
    weights: np.ndarray
    n_docs: int
    n_terms: int

    @classmethod
    def of(cls, postings: pa.Table, n_docs: int, n_terms: int) -> "_Index":
        postings = postings.sort_by("term")
        items, terms = (
            postings[name].combine_chunks().dictionary_encode("encode")
            for name in ("item_id", "term")
        )
        codes = terms.indices.to_numpy()
        starts = arrays.run_starts(codes)
        idf = np.array(
            [
                Bm25.weight(n, n_docs)
                for n in postings["n_holders"].take(starts).to_pylist()
            ],
            np.int64,
        )
        term_ids = {
            term: term_id for term_id, term in enumerate(terms.dictionary.to_pylist())
        }
        posting_lists = (
            np.r_[starts, len(codes)],
            items.indices.to_numpy(),
            idf[codes] * postings["n"].to_numpy(),
        )
        return cls(items.dictionary, term_ids, *posting_lists, n_docs, n_terms)

    def scores(
        self, texts: pa.Array, formula: Bm25
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Score `texts` in chunks, yielding each chunk's slice and a score matrix with one column per item."""
        words = split_words(texts, PUNCTUATION_TABLE)
        n_items = len(self.item_ids)
        term_ids = np.array(
            [self.terms.get(word, -1) for word in words.vocabulary], np.int64
        )
        rows, terms, counts = _term_counts(words, term_ids)
        tf_weights = formula.saturation(
            counts, formula.lengths(words.counts, self.n_docs, self.n_terms)[rows]
        )
        n_postings = np.diff(self.bounds)[terms]
        costs = np.bincount(rows, n_postings, len(texts)).astype(np.int64) + n_items
        for doc_slice in arrays.slice_by_weight(costs, _MAX_CELLS_PER_BATCH):
            hits = slice(*np.searchsorted(rows, [doc_slice.start, doc_slice.stop]))
            postings = arrays.concat_ranges(self.bounds[terms[hits]], n_postings[hits])
            cells = (
                np.repeat((rows[hits] - doc_slice.start) * n_items, n_postings[hits])
                + self.items[postings]
            )
            scores = np.zeros((doc_slice.stop - doc_slice.start) * n_items, np.int64)
            np.add.at(
                scores,
                cells,
                np.repeat(tf_weights[hits], n_postings[hits]) * self.weights[postings],
            )
            yield doc_slice, scores.reshape(-1, n_items)


class _TopKHeaps:
    """Min-heaps of each item's top `size` documents, stored as (score, ~doc_id) so the lowest ranked is the root."""

    def __init__(self, n_items: int, size: int):
        self._heaps = [[] for _ in range(n_items)]
        self._size = size
        # Per-item (score, tiebreaker) threshold for entering the heap. Until the heap is full, any positive score passes.
        self._bars = np.tile(np.array([0, np.iinfo(np.int64).max]), (n_items, 1))

    def offer(self, doc_ids: np.ndarray, scores: np.ndarray) -> None:
        threshold, tiebreaker = self._bars.T
        is_candidate = (scores > threshold) | (
            (scores == threshold) & (~doc_ids[:, None] > tiebreaker)
        )
        rows, items = np.nonzero(is_candidate)
        for item, *entry in zip(
            items.tolist(), scores[rows, items].tolist(), (~doc_ids[rows]).tolist()
        ):
            heap = self._heaps[item]
            (heapq.heappush if len(heap) < self._size else heapq.heappushpop)(
                heap, entry
            )
        for item in np.unique(items).tolist():
            if len(self._heaps[item]) == self._size:
                self._bars[item] = self._heaps[item][0]

    def contents(self, item_ids: pa.Array) -> pa.RecordBatch:
        scores, tiebreakers = (
            np.array([entry for heap in self._heaps for entry in heap], np.int64)
            .reshape(-1, 2)
            .T
        )
        items = np.repeat(
            np.arange(len(self._heaps)), [len(heap) for heap in self._heaps]
        )
        return pa.record_batch(
            {"item_id": item_ids.take(items), "doc_id": ~tiebreakers, "score": scores}
        )


def _top_k_per_partition(
    batches: Iterable[pa.RecordBatch], shared: Broadcast, formula: Bm25, n_best: int
) -> Iterator[pa.RecordBatch]:
    """Yield each item's top `n_best` documents within one partition.

    The index is broadcast as a plain dict of fields so that executors can deserialize it without this library.
    """
    index = _Index(**shared.value)
    heaps = _TopKHeaps(len(index.item_ids), n_best)
    for chunk in arrays.pieces(batches, "text"):
        for doc_slice, scores in index.scores(chunk["text"], formula):
            heaps.offer(chunk["doc_id"].to_numpy()[doc_slice], scores)
    yield heaps.contents(index.item_ids)


def search(
    docs: DataFrame,
    items: DataFrame,
    n_best: int = 20,
    formula: Bm25 = Bm25(),
    postings_per_block: int = 500_000,
) -> DataFrame:
    """Return (`item_id`, `rank`, `doc_id`, `score`) for each item's top `n_best` documents with a positive score.

    Text is split on non-alphanumeric ASCII characters, and A-Z is lowercased. Repeated query terms count once per
    occurrence, and ties are broken by ascending `doc_id`. The number of items is unbounded: they are indexed in blocks
    of about `postings_per_block` (item, term) pairs, and each block costs one scan of the documents.

    Null or empty texts have no terms, and long texts are not truncated. `docs` is not deduplicated, so a duplicate row
    takes its own rank. Documents with a null id contribute to the corpus statistics but aren't ranked. Rows of `items`
    with the same `item_id`, including null, form one item, and duplicate rows count once. Other columns are ignored.
    The result is empty if either input is empty.
    """
    if n_best < 1 or postings_per_block < 1:
        raise ValueError(
            "there must be room for at least one result per item and one posting per block"
        )
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    postings, n_docs, n_terms = _build_postings(texts, items)
    schema = f"item_id {items.schema['item_id'].dataType.simpleString()}, doc_id long, score long"
    n_blocks = math.ceil(postings.count() / postings_per_block)
    hits = [docs.sparkSession.createDataFrame([], schema)]
    for block in range(n_blocks):
        block_postings = postings.where(
            F.pmod(F.xxhash64("item_id"), F.lit(n_blocks)) == block
        ).toArrow()
        if block_postings.num_rows:
            index_bc = docs.sparkSession.sparkContext.broadcast(
                vars(_Index.of(block_postings, n_docs, n_terms))
            )
            top_k_fn = functools.partial(
                _top_k_per_partition, shared=index_bc, formula=formula, n_best=n_best
            )
            hits.append(
                materialize(
                    texts.dropna(subset="doc_id").mapInArrow(top_k_fn, schema), "heaps"
                )
            )
            index_bc.unpersist()
    release(postings)
    merged = top_per_group(
        functools.reduce(DataFrame.union, hits),
        ["item_id"],
        [F.desc("score"), "doc_id"],
        n_best,
    )
    return merged.select("item_id", F.col("place").alias("rank"), "doc_id", "score")


def _build_postings(texts: DataFrame, items: DataFrame) -> tuple[DataFrame, int, int]:
    """Return the postings of query terms found in the corpus, and the corpus's document and token counts.

    Postings are (`term`, `item_id`, `n`, `n_holders`), where `n_holders` is the term's document frequency.
    """
    queries = items.select("item_id", F.col("text").cast("binary")).distinct()
    terms = queries.mapInArrow(
        _count_item_terms, f"item_id {queries.dtypes[0][1]}, term binary, n long"
    )
    terms = materialize(
        terms.groupBy("item_id", "term").agg(F.sum("n").alias("n")), "terms"
    )
    vocab = materialize(
        terms.select(
            F.explode(F.array("term", F.lit(_ANY_TERM))).alias("term")
        ).distinct(),
        "terms",
    )
    partial_counts = texts.select("text").mapInArrow(
        _count_corpus_terms, "term binary, n_holders long, n long"
    )
    stats = likely_matches(partial_counts, vocab, ["term"]).groupBy("term")
    stats = materialize(
        stats.agg(F.sum("n_holders").alias("n_holders"), F.sum("n").alias("n")),
        "frequencies",
    )
    _, n_docs, n_terms = stats.where(F.col("term") == _ANY_TERM).first() or (None, 0, 0)
    postings = materialize(join_lookup(terms, stats.drop("n"), ["term"]), "postings")
    release(terms, vocab, stats)
    return postings, n_docs, n_terms
