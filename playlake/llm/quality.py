"""Score document quality with regularised quadratic discriminant analysis (Friedman, 1989) on full-text statistics.

Each class is modelled as a Gaussian over the transformed statistics. Its covariance is shrunk towards the pooled
covariance and then towards a multiple of the identity, which keeps it invertible when a statistic is constant within a
class. A fitted model stores the inverse Cholesky factors, so scoring a document is one small matrix product per class.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake.llm import arrays
from playlake.llm.words import split_words
from playlake.operators.membership import likely_matches
from playlake.sources.scratch import materialize, release

# Byte categories whose share of a text is a feature. Lower-case letters and non-ASCII characters have no category.
_BYTE_KINDS = {
    "capitals": bytes(range(ord("A"), ord("Z") + 1)),
    "digits": b"0123456789",
    "stops": b".?",
    "commas": b",;:",
    "exclamations": b"!",
    "separators": b"|\\/<>[]{}=_~^`",
    "symbols": b"#$%&*+@",
    "line_breaks": b"\n",
}
STATISTICS = [
    *_BYTE_KINDS,
    "words",
    "word_length",
    "short_words",
    "long_words",
    "doubled_words",
    "repeated_words",
    "repeated_phrases",
]
_SHORT_WORD, _LONG_WORD, _PHRASE_WORDS = 3, 20, 4
# Additive smoothing: every text gets a pseudo-count of typical words, so short texts don't produce extreme ratios.
_PLAIN_WORDS = 30
_PLAIN_LENGTH = 5
_PLAIN_SHORT_SHARE = 0.3
_KIND_OF_BYTE = bytes(
    next(
        (
            kind
            for kind, members in enumerate(_BYTE_KINDS.values(), 1)
            if byte in members
        ),
        0,
    )
    for byte in range(256)
)


def statistics(texts: pa.Array) -> np.ndarray:
    """Return one row of `STATISTICS` per text, using square roots of ratios and logs of sizes to be closer to Gaussian."""
    chunks = [
        _compute_statistics(texts[text_slice])
        for text_slice in arrays.text_slices(texts)
    ]
    return np.concatenate([np.zeros((0, len(STATISTICS))), *chunks])


def _compute_statistics(texts: pa.Array) -> np.ndarray:
    data, offsets = arrays.to_byte_buffer(texts)
    kinds = np.frombuffer(data.tobytes().translate(_KIND_OF_BYTE), np.uint8)
    positions = np.flatnonzero(kinds)
    bins = (
        arrays.owners(np.searchsorted(positions, offsets)) * len(_BYTE_KINDS)
        + kinds[positions]
        - 1
    )
    kind_counts = np.bincount(bins, minlength=len(texts) * len(_BYTE_KINDS)).reshape(
        len(texts), -1
    )

    words = split_words(texts)
    text_indices = arrays.owners(words.bounds)
    lengths = words.lengths()
    n_words = words.counts + _PLAIN_WORDS
    repeats_previous = np.ones(len(text_indices), bool)
    repeats_previous[arrays.run_starts(words.codes, text_indices)] = False

    def smoothed_mean(values: np.ndarray, prior: float) -> np.ndarray:
        return (
            np.bincount(text_indices, values, len(texts)) + prior * _PLAIN_WORDS
        ) / n_words

    return np.column_stack(
        [
            np.sqrt(
                kind_counts
                / (np.diff(offsets) + _PLAIN_WORDS * (_PLAIN_LENGTH + 1))[:, None]
            ),
            np.log(n_words),
            np.log(smoothed_mean(lengths, _PLAIN_LENGTH)),
            np.sqrt(smoothed_mean(lengths <= _SHORT_WORD, _PLAIN_SHORT_SHARE)),
            np.sqrt(smoothed_mean(lengths >= _LONG_WORD, 0)),
            np.sqrt(smoothed_mean(repeats_previous, 0)),
            np.sqrt(
                _count_repeated_ngrams(words.codes, text_indices, 1, len(texts))
                / n_words
            ),
            np.sqrt(
                _count_repeated_ngrams(
                    words.hashes(), text_indices, _PHRASE_WORDS, len(texts)
                )
                / n_words
            ),
        ]
    )


def _count_repeated_ngrams(
    words: np.ndarray, text_indices: np.ndarray, n: int, n_texts: int
) -> np.ndarray:
    """Count, per text, the word n-grams that already occurred earlier in that text."""
    n_starts = max(len(words) - n + 1, 0)
    ngram_hashes = np.zeros(n_starts, np.uint64)
    for shift in range(n):
        ngram_hashes = arrays.combine_hashes(
            ngram_hashes, words[shift : shift + n_starts].astype(np.uint64)
        )
    hash_bits = np.uint64(40)
    keys = text_indices[:n_starts].astype(np.uint64) << hash_bits | ngram_hashes & (
        (np.uint64(1) << hash_bits) - np.uint64(1)
    )
    keys = np.sort(keys[text_indices[:n_starts] == text_indices[n - 1 :]])
    return np.bincount(
        (keys[1:][keys[1:] == keys[:-1]] >> hash_bits).astype(np.int64),
        minlength=n_texts,
    )


@dataclass(frozen=True)
class Discriminant:
    """Parameters for labels 0 and 1: the mean, the inverse Cholesky factor, and `log(prior / sqrt(det(covariance)))`."""

    means: np.ndarray
    whiteners: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_moments(
        cls, moments: np.ndarray, pooling: float, ridge: float
    ) -> "Discriminant":
        """Fit from `moments[label]`, the summed outer products of (1, statistics). Use only priors if a label is missing."""
        counts = moments[:, 0, 0]
        n_features = moments.shape[1] - 1
        log_priors = np.log((counts + 1) / (counts.sum() + 2))
        if not counts.all():
            return cls(
                np.zeros((2, n_features)),
                np.zeros((2, n_features, n_features)),
                log_priors,
            )
        means = moments[:, 0, 1:] / counts[:, None]
        class_covs = (
            moments[:, 1:, 1:] / counts[:, None, None]
            - means[:, :, None] * means[:, None, :]
        )
        pooled_cov = np.average(class_covs, axis=0, weights=counts)
        # The identity target assumes unit-variance features, so scale it by the variances over all labelled documents.
        variances = (
            np.diag(pooled_cov)
            + np.prod(counts / counts.sum()) * (means[1] - means[0]) ** 2
        )
        shrunk_covs = (1 - ridge) * (
            (1 - pooling) * class_covs + pooling * pooled_cov
        ) + ridge * np.diag(np.maximum(variances, 1e-3))
        factors = np.linalg.cholesky(shrunk_covs)
        half_log_dets = np.log(np.diagonal(factors, axis1=1, axis2=2)).sum(axis=1)
        return cls(means, np.linalg.inv(factors), log_priors - half_log_dets)

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of statistics."""
        negative_score, positive_score = (
            offset - 0.5 * np.square((features - mean) @ whitener.T).sum(axis=1)
            for mean, whitener, offset in zip(self.means, self.whiteners, self.offsets)
        )
        return np.exp(-np.logaddexp(0, negative_score - positive_score))


def fit(
    docs: DataFrame, labels: DataFrame, pooling: float = 0.5, ridge: float = 0.1
) -> Discriminant:
    """Train on every document whose `doc_id` has a `quality` of 0 or 1 in `labels`. Features use only the text.

    `pooling` and `ridge`, between 0 and 1, are the weights of the pooled covariance and of the identity. Each task
    reduces its rows to two small matrices, so no sampling is needed. Text is never shuffled, and nearly all unlabelled
    documents are filtered out before feature extraction. Null ids and other labels are ignored, duplicate labels count
    once, and an id with both labels counts for both classes.
    """
    if not (0 <= pooling <= 1 and 0 < ridge <= 1):
        raise ValueError("pooling must lie in [0, 1] and ridge in (0, 1]")
    dim = len(STATISTICS) + 1

    @F.arrow_udf("array<double>")
    def extract_features(texts: pa.Array) -> pa.Array:
        return arrays.to_list_array(statistics(texts))

    def accumulate_moments(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, dim, dim))
        for batch in batches:
            features = batch["statistics"].flatten().to_numpy().reshape(-1, dim - 1)
            rows = np.column_stack([np.ones(len(batch)), features])
            for label in (0, 1):
                class_rows = rows[batch["quality"].to_numpy() == label]
                sums[label] += class_rows.T @ class_rows
        yield pa.record_batch({"cell": np.arange(sums.size), "value": sums.ravel()})

    valid_labels = labels.select(
        F.col("doc_id").try_cast(docs.schema["doc_id"].dataType),
        F.col("quality").cast("int"),
    )
    valid_labels = materialize(
        valid_labels.where(F.col("quality").isin(0, 1)).dropna().distinct(), "labels"
    )
    candidates = likely_matches(docs.select("doc_id", "text"), valid_labels, ["doc_id"])
    examples = candidates.select(
        "doc_id", extract_features(F.col("text").cast("binary")).alias("statistics")
    )
    # Materialize the examples so that each task needs only one Python worker.
    examples = materialize(
        examples.join(valid_labels, "doc_id").select("quality", "statistics"),
        "examples",
    )
    sums = examples.mapInArrow(accumulate_moments, "cell long, value double")
    moments = np.zeros(2 * dim * dim)
    for cell, value in sums.groupBy("cell").agg(F.sum("value")).collect():
        moments[cell] = value
    release(valid_labels, examples)
    return Discriminant.from_moments(moments.reshape(2, dim, dim), pooling, ridge)


def score(model: Discriminant, text: Column) -> Column:
    """Return the probability that a text is high quality. Null is scored as empty, and long texts are not truncated."""

    @F.arrow_udf("double")
    def quality_score(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(statistics(texts)))

    return quality_score(text.cast("binary"))


def filter_by_score(
    docs: DataFrame, model: Discriminant, threshold: float = 0.5
) -> DataFrame:
    """Return the rows whose `text` scores at least `threshold`, preserving all columns regardless of their names.

    Rows are scored independently, so duplicates are kept or dropped together. An empty input gives an empty result.
    """
    return docs.where(score(model, F.col("text")) >= threshold)
