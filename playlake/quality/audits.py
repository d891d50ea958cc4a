"""Audit row loss and fan-out in joins on duplicate keys. Metrics come from key counts, without running the full joins."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake.functions import clock
from playlake.functions.events import LOGGED_SONG_KEYS
from playlake.operators.joins import join_lookup
from playlake.operators.stacking import union_with_label
from playlake.sources.scratch import materialize
from playlake.star import dimensions
from playlake.star.matching import rename_to_log_columns


def _count_by(df: DataFrame, count_col: str, *group_cols: Column | str) -> DataFrame:
    return df.groupBy(*group_cols).agg(F.count("*").alias(count_col))


def _sum_or_zero(value: Column, condition: Column | None = None) -> Column:
    return F.coalesce(
        F.sum(value if condition is None else F.when(condition, value)), F.lit(0)
    )


def compute_match_rates(plays: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count matched plays and join output rows per day, for joins on artist and title and on title only."""
    records = rename_to_log_columns(catalog)
    daily_plays = _count_by(
        plays, "n", clock.date("ts").alias("play_date"), *LOGGED_SONG_KEYS
    )
    artist_title_matches = daily_plays.join(
        _count_by(records, "n_both", *LOGGED_SONG_KEYS), LOGGED_SONG_KEYS, "left"
    )
    match_counts = join_lookup(
        artist_title_matches,
        _count_by(records, "n_title", "song"),
        ["song"],
        "left",
        keys_from=plays,
    )
    play_count = F.col("n")
    daily_stats = match_counts.groupBy("play_date").agg(
        F.sum(play_count).alias("n_plays"),
        _sum_or_zero(play_count, F.col("n_both") > 0).alias("n_matched_both"),
        _sum_or_zero(play_count * F.col("n_both")).alias("n_rows_both"),
        _sum_or_zero(play_count, F.col("n_title") > 0).alias("n_matched_title"),
        _sum_or_zero(play_count * F.col("n_title")).alias("n_rows_title"),
    )
    return daily_stats.withColumn(
        "match_rate", F.col("n_matched_both") / F.col("n_plays")
    )


def audit_dimension_keys(plays: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count duplicate keys, and fact rows with zero or multiple matches, for each dimension of the local layout."""
    records = rename_to_log_columns(catalog)
    # A catalog record yields one fact row per matching play, and a play yields one per matching record.
    plays = materialize(
        _count_by(plays, "n_plays", *LOGGED_SONG_KEYS, *dimensions.USER_COLUMNS),
        "counts",
    )
    facts_per_record = join_lookup(
        records,
        plays.groupBy(*LOGGED_SONG_KEYS).agg(F.sum("n_plays").alias("n_facts")),
        LOGGED_SONG_KEYS,
    )
    facts_per_play = join_lookup(
        plays, _count_by(records, "n_records", *LOGGED_SONG_KEYS), LOGGED_SONG_KEYS
    )
    facts_per_play = facts_per_play.withColumn(
        "n_facts", F.col("n_plays") * F.col("n_records")
    )

    def audit_dimension(dimension: DataFrame, fact: DataFrame, key: str) -> DataFrame:
        unioned = dimension.select(
            key, F.lit(1).alias("n_rows"), F.lit(0).alias("n_facts")
        ).unionByName(fact.select(key, F.lit(0).alias("n_rows"), "n_facts"))
        key_counts = unioned.groupBy(key).agg(
            F.sum("n_rows").alias("size"), F.sum("n_facts").alias("n_facts")
        )
        n_matches = F.when(F.col(key).isNull(), 0).otherwise(F.col("size"))
        return key_counts.agg(
            _sum_or_zero(F.col("size")).alias("n_rows"),
            F.count_if(n_matches > 0).alias("n_keys"),
            F.count_if(n_matches > 1).alias("n_repeated_keys"),
            _sum_or_zero(F.col("n_facts"), n_matches == 0).alias("n_facts_unjoined"),
            _sum_or_zero(F.col("n_facts"), n_matches > 1).alias("n_facts_ambiguous"),
            _sum_or_zero(F.col("n_facts") * n_matches).alias("n_facts_joined"),
        )

    audits = {
        "songs": audit_dimension(
            dimensions.distinct_songs(catalog), facts_per_record, "song_id"
        ),
        "artists": audit_dimension(
            dimensions.distinct_artists(catalog), facts_per_record, "artist_id"
        ),
        "users": audit_dimension(
            dimensions.distinct_users(plays), facts_per_play, "userId"
        ),
    }
    return union_with_label(audits, "dimension")
