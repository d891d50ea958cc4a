"""Document log probability and perplexity under a hierarchical Pitman-Yor n-gram model (Teh, 2006).

The model uses the Chinese restaurant representation, with one restaurant per context in the corpus, and is never
collected on a single node. Sampling alternates between two blocks, each with the other held fixed:

1. A *bucket* holds the tokens of a subset of contexts and all their descendant restaurants (see `contexts`). It
   resamples their seating and sends their tables as customers to the restaurants shared between buckets: the root and
   very frequent contexts.
2. A *shard* holds the dishes for a subset of words across all shared restaurants. It resamples their seating and
   replies to each bucket with the mean seating of the requested dishes. Only the totals of the shared restaurants are
   collected to the driver.

Tokens are shuffled into buckets only once; later iterations read the materialized buckets (see `buckets`).
After the last exchange, the buckets sample once more and average each token's predictive probability over the samples.
The partial scores, one small record per document and bucket (so at most one per token), are summed by document id.
"""

import functools
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake.llm import arrays
from playlake.llm.buckets import LEARNED, NO_ID, SLOTS, Bucket
from playlake.llm.contexts import ContextLayout, context_keys, plan_layout
from playlake.llm.parcels import (
    PARCEL_SCHEMA,
    unpack_to_rows,
    delivered,
    initial_span,
    unpack_by_address,
    pack,
)
from playlake.llm.restaurants import Franchise, PitmanYorPrior, build_dish_index
from playlake.sources.scratch import materialize_large, release

# A bucket sends one request per distinct dish, so it has several times fewer requests than tokens.
_BUCKETS_PER_SHARD = 3
# Log probabilities are quantized to integer multiples of this unit for the shuffle.
_LOG_UNIT = -(2.0**-36)
_SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)


@dataclass(frozen=True)
class PitmanYor:
    """Model hyperparameters and sampler settings.

    `discounts` has one entry per context length, starting at zero, so three entries define a trigram model. Sampling a
    block runs `n_burn_in` sweeps, followed by `n_samples` more wherever its seatings are averaged. `tokens_per_bucket`
    bounds the memory used by a task; it affects the order of random draws but not the model. Tokens are shuffled in
    `n_passes` passes; more passes use less disk at the cost of more scans, and give the same result.
    """

    discounts: tuple[float, ...] = (0.7, 0.8, 0.9)
    concentration: float = 10.0
    n_exchanges: int = 2
    n_burn_in: int = 2
    n_samples: int = 4
    tokens_per_bucket: int = 1 << 20
    n_passes: int = 2
    seed: int = 0

    def __post_init__(self):
        if (
            not self.discounts
            or not all(0 < d < 1 for d in self.discounts)
            or self.concentration <= 0
        ):
            raise ValueError(
                "discounts must lie between 0 and 1, and the concentration be positive"
            )
        if (
            min(
                self.n_exchanges,
                self.n_burn_in,
                self.n_samples,
                self.tokens_per_bucket,
                self.n_passes,
            )
            < 1
        ):
            raise ValueError(
                "exchanges, sweeps, passes and tokens per bucket must each be at least one"
            )

    @property
    def order(self) -> int:
        return len(self.discounts)

    def priors(self) -> list[PitmanYorPrior]:
        return [
            PitmanYorPrior(discount, self.concentration) for discount in self.discounts
        ]


@dataclass(frozen=True)
class _Sampler:
    """Global sampler state shared by all tasks after `exchanges` iterations.

    Holds the `customers` and `tables` counts of each shared restaurant, and the training token count and vocabulary
    size.
    """

    model: PitmanYor
    layout: ContextLayout
    customers: np.ndarray
    tables: np.ndarray
    n_tokens: int = 0
    n_words: int = 0
    exchanges: int = 0

    @classmethod
    def start(cls, model: PitmanYor, layout: ContextLayout) -> "_Sampler":
        """Create the initial state, setting each shared restaurant's table count to its prior expectation."""
        d = np.array(model.discounts)[layout.depths]
        theta = model.concentration
        return cls(
            model,
            layout,
            layout.n_tokens,
            theta / d * ((1 + layout.n_tokens / theta) ** d - 1),
        )

    @property
    def n_shards(self) -> int:
        return math.ceil(self.layout.n_buckets / _BUCKETS_PER_SHARD)

    @property
    def bucket_span(self) -> int:
        return initial_span(self.layout.n_buckets)

    @property
    def shard_span(self) -> int:
        return initial_span(self.n_shards)

    def to_shards(
        self, label: str, keys: np.ndarray, columns: list[np.ndarray]
    ) -> pa.RecordBatch:
        return pack(
            label,
            arrays.mix64(keys) % np.uint64(self.n_shards),
            columns,
            self.shard_span,
        )

    def deal_tokens(
        self, batches: Iterable[pa.RecordBatch], wanted: range
    ) -> Iterator[pa.RecordBatch]:
        for chunk in arrays.pieces(batches, "text"):
            (words, *history), text_idx = self.layout.vocabulary.n_grams(
                chunk["text"], self.model.order
            )
            ids, flags = (
                chunk[name].to_numpy().astype(np.uint64)[text_idx]
                for name in ("id", "flags")
            )
            positions = np.arange(len(text_idx)) - arrays.run_starts(text_idx)[text_idx]
            position_hashes = arrays.combine_hashes(ids, positions.view(np.uint64))
            buckets = self.layout.buckets(
                context_keys(history, len(words)), position_hashes
            )
            selected = np.flatnonzero(
                (wanted.start <= buckets) & (buckets < wanted.stop)
            )
            columns = [column[selected] for column in (ids, flags, words, *history)]
            yield pack("tokens", buckets[selected], columns, self.bucket_span)

    def passes(self, n_passes: int) -> list[range]:
        """Split the bucket ids into at most `n_passes` ranges, aligned to span boundaries."""
        bucket_ids = range(self.layout.n_buckets)
        span = self.bucket_span
        per_pass = span * math.ceil(len(bucket_ids) / span / n_passes)
        return [
            bucket_ids[start : start + per_pass] for start in bucket_ids[::per_pass]
        ]

    def fill_buckets(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for bucket_id, messages in unpack_by_address(batches):
            bucket = Bucket.of(messages.pop("tokens"), self.layout)
            yield bucket.packed_tokens(bucket_id)
            yield _BucketSampler(self, bucket_id, bucket, None).slots()

    def revisit_buckets(
        self, batches: Iterable[pa.RecordBatch], to_score: bool
    ) -> Iterator[pa.RecordBatch]:
        for bucket_id, messages in unpack_by_address(batches):
            sampler = _BucketSampler(
                self,
                bucket_id,
                Bucket.unpacked(messages, self.model.order),
                messages["replies"],
            )
            yield sampler.scores() if to_score else sampler.slots()

    def send_requests(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Route each bucket's slots to the shards, partitioned by word."""
        for bucket_id, messages in unpack_by_address(batches):
            words, *slot_columns = messages[SLOTS]
            columns = [
                words,
                np.full_like(words, bucket_id),
                np.arange(len(words)),
                *slot_columns,
            ]
            yield self.to_shards("requests", words, columns)

    def seat_shards(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for shard_id, messages in unpack_by_address(batches):
            rng = np.random.default_rng([self.model.seed, self.exchanges, 1, shard_id])
            yield from self._seat_shard(messages.pop("requests"), rng)

    def _seat_shard(
        self, requests: np.ndarray, rng: np.random.Generator
    ) -> Iterator[pa.RecordBatch]:
        model, layout = self.model, self.layout
        words, (bucket, slot, shared, n_train, n_customers) = requests[0], requests[
            1:
        ].view(np.int64)
        paths = layout.paths[:, shared]
        depths = layout.depths[shared]
        dish_index, contexts = build_dish_index(
            paths, arrays.mix64(words), 0, depths, np.zeros_like(shared)
        )
        parent = np.concatenate([[0], *dish_index.parents])
        ancestors = [dish_index.dish]
        while len(ancestors) <= layout.depths.max():
            ancestors.append(parent[ancestors[-1]])
        # A word is identified by its dish in the root restaurant, whose base distribution is uniform over words.
        word_idx = np.array(ancestors)[depths, np.arange(len(words))]
        counts = np.bincount(word_idx, n_train).astype(np.int64)
        uniform = np.array([1 / (self.n_shards * np.count_nonzero(counts) + 1)])
        franchise = Franchise(model.priors(), dish_index, n_customers, uniform)
        restaurants = [
            np.searchsorted(layout.keys, keys) for keys in contexts if len(keys)
        ]
        for level, indices in zip(franchise.levels, restaurants):
            level.other_customers = (1 - 1 / self.n_shards) * self.customers[indices]
            level.other_tables = (1 - 1 / self.n_shards) * self.tables[indices]

        customers, tables, discounted = np.zeros((3, len(franchise.parent)))
        for sweep in range(model.n_burn_in + model.n_samples):
            franchise.sweep(rng)
            if sweep >= model.n_burn_in:
                customers, tables = (
                    customers + franchise.customers,
                    tables + franchise.tables,
                )
        for level in franchise.levels:
            discounted[level.dishes] = (customers - level.prior.discount * tables)[
                level.dishes
            ] / model.n_samples
        bits = discounted.astype(np.float32).view(np.uint32)
        replies = [slot, counts[word_idx], *(bits[dishes] for dishes in ancestors)]
        yield pack("replies", bucket, replies, self.bucket_span)

        indices = np.concatenate(restaurants)
        sums = [
            np.concatenate([level.totals(values) for level in franchise.levels])
            for values in (customers, tables)
        ]
        root_totals = np.outer(
            [counts.sum(), np.count_nonzero(counts)], layout.depths[indices] == 0
        )
        yield pack("totals", np.zeros_like(indices), [indices, *sums, *root_totals])

    def after_exchange(self, responses: DataFrame) -> "_Sampler":
        """Return a copy updated with the totals reported by the shards."""
        names = ["restaurant", "customers", "tables", "n_tokens", "n_words"]
        rows = unpack_to_rows(responses.where(F.col("label") == "totals"), names)
        totals = (
            rows.groupBy("restaurant")
            .agg(*(F.sum(name).alias(name) for name in names[1:]))
            .toArrow()
        )
        sums = np.zeros((4, len(self.layout.keys)), np.int64)
        sums[:, totals["restaurant"].to_numpy()] = [
            totals[name].to_numpy() for name in names[1:]
        ]
        (customers, tables), (n_tokens, n_words) = (
            sums[:2] / self.model.n_samples,
            sums[2:].sum(axis=1).tolist(),
        )
        updates = {
            "customers": customers,
            "tables": tables,
            "n_tokens": n_tokens,
            "n_words": n_words,
        }
        return replace(self, **updates, exchanges=self.exchanges + 1)

    def shared_chances(
        self, restaurant: np.ndarray, discounted_counts: np.ndarray
    ) -> np.ndarray:
        """Return the predictive probabilities of dishes in shared restaurants.

        `discounted_counts` has one row for the dishes' own restaurants, then one per ancestor level.
        """
        d = np.array(self.model.discounts)[self.layout.depths]
        theta = self.model.concentration
        # The last entry is a sentinel for the root's parent. It adds no probability and has a backoff weight of 1.
        normalizer = np.r_[1 / (theta + self.customers), 0]
        backoff = np.r_[(theta + d * self.tables) / (theta + self.customers), 1]
        parents = np.r_[self.layout.parents(), -1]
        probs = 0.0
        remaining_mass = 1.0
        for weights in discounted_counts:
            probs = probs + remaining_mass * normalizer[restaurant] * weights
            remaining_mass = remaining_mass * backoff[restaurant]
            restaurant = parents[restaurant]
        return probs + remaining_mass / (self.n_words + 1)


class _BucketSampler:
    """Samples one bucket given the shards' `replies` for its slots. `replies` is None on the first iteration."""

    def __init__(
        self,
        sampler: _Sampler,
        bucket_id: int,
        bucket: Bucket,
        replies: np.ndarray | None,
    ):
        self._sampler = sampler
        self._number = bucket_id
        self._bucket = bucket
        self._rng = np.random.default_rng(
            [sampler.model.seed, sampler.exchanges, 0, bucket_id]
        )
        if replies is None:
            self._chances = bucket.n_learned / (
                np.bincount(bucket.shared, bucket.n_learned)[bucket.shared] + 1
            )
        else:
            by_slot = np.empty_like(replies)
            by_slot[:, replies[0]] = replies
            self._word_counts = by_slot[1]
            self._chances = sampler.shared_chances(
                bucket.shared, by_slot[2:].astype(np.uint32).view(np.float32)
            )

    def _swept(
        self, n_sweeps: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, Franchise]]:
        """Yield (tokens, slots, franchise) for each independent part of the bucket after `n_sweeps` sweeps."""
        priors = self._sampler.model.priors()
        for token_idx, is_train, slots, dish_index in self._bucket.parts():
            franchise = Franchise(priors, dish_index, is_train, self._chances[slots])
            for _ in range(n_sweeps):
                franchise.sweep(self._rng)
            yield token_idx, slots, franchise

    def slots(self) -> pa.RecordBatch:
        """Return the bucket's slots, with customer counts averaged over the second half of the burn-in."""
        n_sweeps = self._sampler.model.n_burn_in
        customers = np.zeros(len(self._chances))
        n_averaged = math.ceil(n_sweeps / 2)
        for _, slots, franchise in self._swept(n_sweeps - n_averaged):
            for _ in range(n_averaged):
                franchise.sweep(self._rng)
                customers[slots] += franchise.customers[: len(slots)]
        return self._bucket.packed_slots(self._number, np.round(customers / n_averaged))

    def scores(self) -> pa.RecordBatch:
        """Return partial token counts and scores per document for this bucket."""
        sampler, bucket = self._sampler, self._bucket
        probs = np.empty(len(bucket.part))
        slot = np.empty(len(bucket.part), np.int64)
        for token_idx, slots, franchise in self._swept(sampler.model.n_burn_in):
            total = 0.0
            for _ in range(sampler.model.n_samples):
                franchise.sweep(self._rng)
                total += franchise.predictive()
            probs[token_idx], slot[token_idx] = (
                total / sampler.model.n_samples,
                slots[franchise.above()],
            )
        base_probs = (self._word_counts + 1) / (sampler.n_tokens + sampler.n_words + 1)
        base_score, score = (
            np.round(np.maximum(np.log10(values) / _LOG_UNIT, 0))
            for values in (base_probs, probs)
        )
        starts = np.cumsum(bucket.n_tokens) - bucket.n_tokens
        sums = [
            np.add.reduceat(values, starts)
            for values in ((self._word_counts > 0)[slot], base_score[slot], score)
        ]
        return sampler.to_shards(
            "scores",
            bucket.ids,
            [bucket.ids, bucket.flags & NO_ID, bucket.n_tokens, *sums],
        )


def _sum_by_document(
    ids: np.ndarray, null_flags: np.ndarray, figures: Iterable[np.ndarray]
) -> list[np.ndarray]:
    """Group by document and return the id, the null-id flag and the sum of each column in `figures`."""
    unique_idx, doc_codes = arrays.factorise(arrays.mix64(ids) ^ null_flags)
    return [
        ids[unique_idx],
        null_flags[unique_idx],
        *(np.bincount(doc_codes, values) for values in figures),
    ]


def _aggregate_scores(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, msgs in unpack_by_address(batches):
        ids, nulls, n_tokens, n_known, base_score, score = _sum_by_document(
            *msgs["scores"][:2], msgs["scores"][2:]
        )
        yield pa.record_batch(
            {
                "doc_id": pa.array(ids.view(np.int64), mask=nulls > 0),
                "n_tokens": n_tokens.astype(np.int64),
                "n_known": n_known.astype(np.int64),
                "base_score": base_score * _LOG_UNIT,
                "score": score * _LOG_UNIT,
            }
        )


def _init_buckets(texts: DataFrame, sampler: _Sampler) -> list[DataFrame]:
    """Materialize the buckets, one DataFrame per pass, with slot customer counts from an initial seating."""
    bucket_dfs = []
    for bucket_range in sampler.passes(sampler.model.n_passes):
        tokens = texts.mapInArrow(
            functools.partial(sampler.deal_tokens, wanted=bucket_range), PARCEL_SCHEMA
        )
        shuffled = delivered([tokens], sampler.bucket_span, len(bucket_range))
        bucket_dfs.append(
            materialize_large(
                shuffled.mapInArrow(sampler.fill_buckets, PARCEL_SCHEMA), "buckets"
            )
        )
    return bucket_dfs


def _resample_buckets(
    buckets: list[DataFrame], sampler: _Sampler, responses: DataFrame, to_score: bool
) -> list[DataFrame]:
    """Resample the buckets given the shards' `responses`, and materialize the new slots, or scores if `to_score`.

    Releases `responses`. Uses twice as many passes, since the buckets now take up disk and a pass scans no text.
    """
    span = sampler.bucket_span
    map_fn = functools.partial(sampler.revisit_buckets, to_score=to_score)
    outputs = []
    for bucket_ids in sampler.passes(2 * sampler.model.n_passes):
        is_reply = (F.col("label") == "replies") & (F.col("address") * span).between(
            bucket_ids[0], bucket_ids[-1]
        )
        pass_buckets = [
            df.where(F.col("address").between(bucket_ids[0], bucket_ids[-1]))
            for df in buckets
        ]
        shuffled = delivered(
            [responses.where(is_reply)], span, len(bucket_ids), direct=pass_buckets
        )
        outputs.append(
            materialize_large(shuffled.mapInArrow(map_fn, PARCEL_SCHEMA), "parcels")
        )
    release(responses)
    return outputs


def _resample_shards(
    slots: list[DataFrame], sampler: _Sampler
) -> tuple[_Sampler, DataFrame]:
    """Resample the shards given the buckets' `slots`. Return the updated sampler and the materialized responses."""
    slots_df = functools.reduce(DataFrame.union, slots).where(F.col("label") == SLOTS)
    df = delivered(
        [slots_df.mapInArrow(sampler.send_requests, PARCEL_SCHEMA)],
        sampler.shard_span,
        sampler.n_shards,
    )
    responses = materialize_large(
        df.mapInArrow(sampler.seat_shards, PARCEL_SCHEMA), "answers"
    )
    return sampler.after_exchange(responses), responses


def score_documents(
    docs: DataFrame, learn_from: Column, model: PitmanYor = PitmanYor()
) -> DataFrame:
    """Fit the model on the rows where `learn_from` is true, and score every document with it.

    Text is split on ASCII whitespace, A-Z is lowercased, and an end-of-text token is appended. The base distribution is
    uniform over the training vocabulary plus one out-of-vocabulary token. The result has one row per `doc_id` with
    `n_tokens`, `n_known` (tokens seen in training), `train_tokens`, `base_score` (log10 probability under an add-one
    smoothed unigram baseline), `score` (log10 probability under the model) and `perplexity`. Scores of training
    documents are optimistically biased, so compare them only with each other. Results don't depend on how the input is
    partitioned.

    A null or empty text has only the end-of-text token, and long texts are not truncated. All rows with the same id,
    including duplicates, count toward one document; rows with a null id likewise form one document. A null `learn_from`
    is treated as false, and all scores are 0 if there are no training rows. Other columns are ignored, and an empty
    input gives an empty result. `docs` is scanned several times and must return the same rows each time.
    """
    flags = F.when(learn_from, LEARNED).otherwise(0) + F.when(
        F.col("doc_id").isNull(), NO_ID
    ).otherwise(0)
    texts = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("id"),
        flags.alias("flags"),
        F.col("text").cast("binary").alias("text"),
    )
    sampler = _Sampler.start(
        model, plan_layout(texts, model.order, model.tokens_per_bucket)
    )
    buckets = _init_buckets(texts, sampler)
    sampler, responses = _resample_shards(buckets, sampler)
    for _ in range(1, model.n_exchanges):
        slots = _resample_buckets(buckets, sampler, responses, to_score=False)
        sampler, responses = _resample_shards(slots, sampler)
        release(*slots)

    partials = _resample_buckets(buckets, sampler, responses, to_score=True)
    release(*buckets)
    scores = delivered(partials, sampler.shard_span, sampler.n_shards).mapInArrow(
        _aggregate_scores, _SCORES_SCHEMA
    )
    scores = materialize_large(scores, "scores")
    release(*partials)
    return scores.select(
        "doc_id",
        "n_tokens",
        "n_known",
        F.lit(sampler.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        F.pow(10.0, -F.col("score") / F.col("n_tokens")).alias("perplexity"),
    )
