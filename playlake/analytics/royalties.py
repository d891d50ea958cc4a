"""Allocation of monthly subscription revenue to artists, exact to the cent."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake.functions import clock
from playlake.functions.events import LOGGED_SONG_KEYS, fingerprint, is_paid, present
from playlake.operators.joins import join_lookup
from playlake.operators.numbering import with_consecutive_ids
from playlake.operators.ranking import top_per_group
from playlake.sources.scratch import materialize
from playlake.star.facts import MONTH_PARTITION_COLUMNS
from playlake.star.matching import match_plays

_ARTIST_MONTH_KEYS = [*MONTH_PARTITION_COLUMNS, "artist_id"]


def compute_statements(
    plays: DataFrame, catalog: DataFrame, fee_cents: int = 1000
) -> DataFrame:
    """Return paid `n_plays`, `pooled_cents` and `listener_cents` per UTC month and artist.

    Each listener with a paid play in a month contributes one fee. `pooled_cents` (pro rata) splits all fees across all
    plays. `listener_cents` (user-centric) splits each fee across that listener's own plays, so heavy listeners don't
    affect how other listeners' fees are allocated. Both sum to the month's total fees. Events are deduplicated, and
    unmatched plays are attributed to a null artist.
    """
    paid_plays = plays.where(is_paid() & present("userId") & F.col("ts").isNotNull())
    deduped_plays = paid_plays.select(
        fingerprint(), "userId", *LOGGED_SONG_KEYS, *clock.year_and_month("ts")
    ).distinct()
    matched = match_plays(
        deduped_plays, catalog, keep_unmatched=True, keys_from=paid_plays
    )
    user_artist_counts = materialize(
        matched.groupBy(*_ARTIST_MONTH_KEYS, "userId").agg(
            F.count("*").alias("n_plays")
        ),
        "heard",
    )

    user_totals = user_artist_counts.groupBy(*MONTH_PARTITION_COLUMNS, "userId").agg(
        F.sum("n_plays").alias("all_plays")
    )
    user_totals = materialize(
        user_totals.withColumn("money", F.lit(fee_cents).cast("long")), "accounts"
    )
    monthly_totals = user_totals.groupBy(*MONTH_PARTITION_COLUMNS).agg(
        F.sum("all_plays").alias("all_plays"), F.sum("money").alias("money")
    )
    artist_counts = user_artist_counts.groupBy(*_ARTIST_MONTH_KEYS).agg(
        F.sum("n_plays").alias("n_plays")
    )

    user_centric = _allocate_user_centric(
        _floor_to_cents(
            user_artist_counts, user_totals, [*MONTH_PARTITION_COLUMNS, "userId"]
        ),
        fee_cents,
    )
    allocations = _allocate_pro_rata(
        _floor_to_cents(artist_counts, monthly_totals, MONTH_PARTITION_COLUMNS)
    ).unionByName(user_centric, allowMissingColumns=True)
    metric_cols = ["n_plays", "pooled_cents", "listener_cents"]
    return allocations.groupBy(*_ARTIST_MONTH_KEYS).agg(
        *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in metric_cols]
    )


def _floor_to_cents(
    shares: DataFrame, totals: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add each share's floored `cents`, its `remainder`, and the unallocated cents in its group (`over`)."""
    # Use decimals because cents * plays can overflow a 64-bit integer.
    numerator = F.col("money").cast("decimal(19)") * F.col("n_plays").cast(
        "decimal(18)"
    )
    divmod_cols = {
        "cents": F.call_function("div", numerator, F.col("all_plays")),
        "remainder": (numerator % F.col("all_plays")).cast("long"),
    }
    floored_shares = materialize(
        join_lookup(shares, totals, keys).withColumns(divmod_cols), "shares"
    )
    leftover_cents = floored_shares.groupBy(*keys).agg(
        (F.max("money") - F.sum("cents")).alias("over")
    )
    return join_lookup(floored_shares, leftover_cents, keys)


def _largest_remainder_order() -> list[Column]:
    """Return the sort order for allocating leftover cents: largest remainder first, then lowest artist id."""
    return [F.desc("remainder"), F.asc_nulls_last("artist_id")]


def _allocate_user_centric(shares: DataFrame, fee_cents: int) -> DataFrame:
    """Allocate each listener's leftover cents. There are at most `fee_cents`, so only that many shares are ranked."""
    top_remainders = top_per_group(
        shares.where(F.col("over") > 0),
        [*MONTH_PARTITION_COLUMNS, "userId"],
        _largest_remainder_order(),
        fee_cents,
    )
    extra_cents = top_remainders.where(F.col("place") <= F.col("over")).withColumn(
        "cents", F.lit(1)
    )
    return shares.unionByName(extra_cents.drop("place")).select(
        *_ARTIST_MONTH_KEYS, F.col("cents").alias("listener_cents")
    )


def _allocate_pro_rata(shares: DataFrame) -> DataFrame:
    """Allocate each month's leftover cents. A month has one share per artist, so ranking uses a distributed sort."""
    ranked = with_consecutive_ids(
        shares, "rank", [*MONTH_PARTITION_COLUMNS, *_largest_remainder_order()]
    )
    min_ranks = ranked.groupBy(*MONTH_PARTITION_COLUMNS).agg(
        F.min("rank").alias("first")
    )
    extra_cent = (F.col("rank") - F.col("first") < F.col("over")).cast("long")
    pooled_cents = (F.col("cents") + extra_cent).alias("pooled_cents")
    return join_lookup(ranked, min_ranks, MONTH_PARTITION_COLUMNS).select(
        *_ARTIST_MONTH_KEYS, "n_plays", pooled_cents
    )
