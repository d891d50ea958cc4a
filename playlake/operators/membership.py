"""Bloom filter joins for low match rates, which avoid shuffling unmatched rows that often carry long text columns.

A Bloom filter on the lookup's keys rules out most rows before the join. The filter is blocked (Putze et al., 2007):
all bits of a key are in one 64-bit word, so building it takes one aggregation and probing it one array access. It uses
two bytes per key, regardless of key or row size, up to the session limit set by `FILTER_BYTES_CONF`.
Keys beyond that capacity only send more false positives to the exact join; they never change the result.
"""

import functools
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake.operators.joins import join_lookup
from playlake.operators.sizing import fits_broadcast
from playlake.sources.scratch import materialize

FILTER_BYTES_CONF = "spark.playlake.keyFilterBytes"
_DEFAULT_FILTER_BYTES = 1 << 26
_BITS_PER_KEY = 16
# The filter is stored as a table with one row per page of 64-bit words.
_WORDS_PER_PAGE = 256


def join_sparse(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like `join_lookup`, but prefilter `rows` so that only candidate matches are shuffled.

    `lookup` is scanned several times, so it should be materialized. A left or anti join scans `rows` twice.
    """
    if fits_broadcast(lookup):
        return join_lookup(rows, lookup, keys, how)
    candidates, unmatched = _split_by_bloom_filter(rows, lookup, keys)
    joined = join_lookup(candidates, lookup.hint("shuffle_hash"), keys, how)
    return (
        joined
        if how in ("inner", "left_semi")
        else joined.unionByName(unmatched, allowMissingColumns=True)
    )


def likely_matches(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose `keys` may be in `lookup`, without shuffling `rows`.

    There are no false negatives, and the false positive rate is under 1% while the filter is within capacity.
    """
    if fits_broadcast(lookup):
        return join_lookup(rows, lookup.select(*keys), keys, "left_semi")
    return _split_by_bloom_filter(rows, lookup, keys)[0]


def split_by_match(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into the `likely_matches` and all remaining rows."""
    if fits_broadcast(lookup):
        return tuple(
            join_lookup(rows, lookup.select(*keys), keys, how)
            for how in ("left_semi", "left_anti")
        )
    return _split_by_bloom_filter(rows, lookup, keys)


def _split_by_bloom_filter(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into possible matches and definite non-matches."""
    if rows.select(*keys).dtypes != lookup.select(*keys).dtypes:
        raise TypeError(
            "the keys must have the same types on both sides, or equal values would hash differently"
        )
    n_keys = max(lookup.count(), 1)
    max_pages = int(
        rows.sparkSession.conf.get(FILTER_BYTES_CONF, str(_DEFAULT_FILTER_BYTES))
    ) // (8 * _WORDS_PER_PAGE)
    n_words = _WORDS_PER_PAGE * max(
        1, min(math.ceil(n_keys * _BITS_PER_KEY / 64 / _WORDS_PER_PAGE), max_pages)
    )
    word_index = F.pmod(F.xxhash64(F.lit("word"), *keys), F.lit(n_words))
    mask = _bloom_mask(keys, n_bits=min(max(round(32 * n_words / n_keys), 1), 6))

    pages = _pages(lookup.select(word_index.alias("word"), mask.alias("bits")), n_words)
    with_page = rows.join(
        F.broadcast(pages), F.floor(word_index / _WORDS_PER_PAGE) == F.col("_page")
    )
    might_match = (
        F.get("_words", (word_index % _WORDS_PER_PAGE).cast("int")).bitwiseAND(mask)
        == mask
    )
    return with_page.where(might_match).drop(*pages.columns), with_page.where(
        ~might_match
    ).drop(*pages.columns)


def _bloom_mask(keys: Sequence[str], n_bits: int) -> Column:
    """Build a 64-bit mask with up to `n_bits` bits set, each positioned by six bits of the key's hash."""
    bit_offsets = (
        F.shiftright(F.xxhash64(F.lit("bits"), *keys), 6 * i).bitwiseAND(63)
        for i in range(n_bits)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("long"), offset.cast("int"))
        for offset in bit_offsets
    )
    return functools.reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)


def _pages(masks: DataFrame, n_words: int) -> DataFrame:
    """Build the filter as (`_page`, `_words`) rows covering all `n_words` words, with unused words set to zero."""
    zero_words = masks.sparkSession.range(n_words).select(
        F.col("id").alias("word"), F.lit(0).cast("long").alias("bits")
    )
    words = masks.union(zero_words).groupBy("word").agg(F.bit_or("bits").alias("bits"))
    sorted_words = F.sort_array(F.collect_list(F.struct("word", "bits")))["bits"].alias(
        "_words"
    )
    return materialize(
        words.groupBy(F.floor(F.col("word") / _WORDS_PER_PAGE).alias("_page")).agg(
            sorted_words
        ),
        "filter",
    )
