"""Listener activity, retention and subscription metrics.

Per-listener windows run only after plays are aggregated to days or weeks, so the date range bounds partition size.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlake.functions import clock
from playlake.functions.events import UPGRADE_PAGE, is_free, is_paid, is_play, present
from playlake.operators.joins import join_lookup
from playlake.operators.sequences import runs
from playlake.sources.scratch import materialize

# Rolling window lengths, in days, for the active listener counts.
ACTIVE_SPANS = {"n_week": 7, "n_month": 28}


def _filter_logged_in(events: DataFrame) -> DataFrame:
    return events.where(present("userId")).withColumnRenamed("userId", "user_id")


def _filter_logged_in_with_ts(events: DataFrame) -> DataFrame:
    return _filter_logged_in(events).where(F.col("ts").isNotNull())


def count_active_listeners(plays: DataFrame) -> DataFrame:
    """Return exact daily, rolling 7-day and rolling 28-day active listener counts, plus new listeners, per day.

    Each active day opens an interval that ends on the listener's next active day or when the window expires, whichever
    comes first. The intervals are disjoint, so a running sum replaces a distinct count per day.
    """
    active_days = (
        _filter_logged_in_with_ts(plays)
        .select("user_id", clock.period_number("ts", clock.DAY_MS).alias("day"))
        .distinct()
    )
    user_window = Window.partitionBy("user_id").orderBy("day")
    intervals = active_days.withColumns(
        {
            "next_day": F.lead("day").over(user_window),
            "is_new": F.lag("day").over(user_window).isNull(),
        }
    )

    def build_delta(day: Column, **increments: Column) -> Column:
        counters = ["n_day", *ACTIVE_SPANS, "n_new"]
        return F.struct(
            day.alias("at"),
            *[F.lit(increments.get(counter, 0)).alias(counter) for counter in counters],
        )

    start_delta = build_delta(
        F.col("day"),
        n_day=1,
        n_new=F.col("is_new").cast("int"),
        **dict.fromkeys(ACTIVE_SPANS, 1),
    )
    end_deltas = [
        build_delta(F.least("next_day", F.col("day") + span), **{name: -1})
        for name, span in ACTIVE_SPANS.items()
    ]
    deltas = intervals.select(F.inline(F.array(start_delta, *end_deltas)))
    daily_deltas = deltas.groupBy("at").agg(
        *[F.sum(counter).alias(counter) for counter in deltas.columns[1:]]
    )
    counts = daily_deltas.withColumns(
        {name: F.sum(name).over(Window.orderBy("at")) for name in ACTIVE_SPANS}
    )
    return counts.where(F.col("n_day") > 0).select(
        F.date_from_unix_date(F.col("at").cast("int")).alias("play_date"),
        *deltas.columns[1:],
        (F.col("n_day") / F.col("n_month")).alias("stickiness"),
    )


def build_listener_profiles(plays: DataFrame) -> DataFrame:
    """Return each listener's play and session counts, active days, longest streak, paid share and favourite artist."""
    day = clock.period_number("ts", clock.DAY_MS).alias("day")
    user_plays = _filter_logged_in(plays).select(
        "user_id", "sessionId", day, "artist", is_paid().alias("paid")
    )
    # Count each listener's plays by session, day and artist in one pass. In each grouping set the other two are null.
    grouping_cols = ["sessionId", "day", "artist"]
    counts = user_plays.groupingSets(
        [["user_id", column] for column in grouping_cols], "user_id", *grouping_cols
    ).agg(F.count("*").alias("n"), F.count_if("paid").alias("n_paid"))
    counts = materialize(counts, "counts")

    streak_id = F.col("day") - F.row_number().over(
        Window.partitionBy("user_id").orderBy("day")
    )
    streaks = (
        counts.where(F.col("day").isNotNull())
        .withColumn("streak", streak_id)
        .groupBy("user_id", "streak")
        .count()
    )
    favourite = F.min(
        F.when(
            F.col("artist").isNotNull(),
            F.struct((-F.col("n")).alias("minus_n"), "artist"),
        )
    )
    return (
        counts.unionByName(streaks, allowMissingColumns=True)
        .groupBy("user_id")
        .agg(
            F.call_function("div", F.sum("n"), F.lit(len(grouping_cols))).alias(
                "n_plays"
            ),
            F.count("sessionId").alias("n_sessions"),
            F.count("day").cast("int").alias("n_days"),
            F.coalesce(F.max("count"), F.lit(0)).cast("int").alias("longest_streak"),
            (F.sum("n_paid") / F.sum("n")).alias("paid_share"),
            favourite["artist"].alias("favourite_artist"),
            F.coalesce(-favourite["minus_n"], F.lit(0)).alias("favourite_plays"),
        )
    )


def level_history(plays: DataFrame) -> DataFrame:
    """Build a gapless SCD Type 2 history of each listener's level. `valid_to` is exclusive, and null if current."""
    plays_with_level = _filter_logged_in_with_ts(plays).where(
        F.col("level").isNotNull()
    )
    levels_by_ts = plays_with_level.groupBy("user_id", "ts").agg(
        F.max("level").alias("level")
    )
    return runs(levels_by_ts, "user_id", "level").select(
        "user_id",
        F.col("run").cast("int").alias("version"),
        "level",
        clock.to_timestamp("first_ts").alias("valid_from"),
        clock.to_timestamp("next_ts").alias("valid_to"),
        F.col("n_instants").alias("n_plays"),
    )


def cohort_retention(events: DataFrame) -> DataFrame:
    """Return the share of each weekly registration cohort that plays in each week from registration onward."""
    active_week = F.when(is_play(), clock.week_start("ts")).alias("week")
    user_weeks = (
        _filter_logged_in(events)
        .groupBy("user_id", active_week)
        .agg(F.min("registration").alias("registration"))
    )
    users = user_weeks.groupBy("user_id").agg(
        clock.week_start(F.min("registration")).alias("cohort_week"),
        F.collect_list("week").alias("weeks"),
    )
    # Append a null week for every user, so the count for the null week is the cohort size.
    week = F.explode(F.array_append("weeks", F.lit(None).cast("date"))).alias("week")
    counts = (
        users.where(F.col("cohort_week").isNotNull())
        .select("cohort_week", week)
        .groupBy("cohort_week", "week")
        .count()
    )
    with_cohort_size = counts.withColumn(
        "cohort_size", F.max("count").over(Window.partitionBy("cohort_week"))
    )
    return with_cohort_size.where(F.col("week") >= F.col("cohort_week")).select(
        "cohort_week",
        (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_no"),
        "cohort_size",
        F.col("count").alias("n_active"),
        (F.col("count") / F.col("cohort_size")).alias("retention"),
    )


def upgrade_funnel(events: DataFrame) -> DataFrame:
    """Count listeners who go from free play to upgrade page view to paid play, by week of first free play."""
    user_events = _filter_logged_in_with_ts(events)

    def get_first_occurrence(
        condition: Column, alias: str, after: DataFrame | None = None
    ) -> DataFrame:
        candidates = user_events.where(condition).select("user_id", "ts")
        if after is not None:
            candidates = join_lookup(
                candidates, after.toDF("user_id", "since"), ["user_id"]
            ).where("ts > since")
        return candidates.groupBy("user_id").agg(F.min("ts").alias(alias))

    first_free = materialize(
        get_first_occurrence(is_play() & is_free(), "free"), "funnel"
    )
    first_view = materialize(
        get_first_occurrence(F.col("page") == UPGRADE_PAGE, "viewed", after=first_free),
        "funnel",
    )
    first_paid = get_first_occurrence(is_play() & is_paid(), "paid", after=first_view)
    users = first_free.join(first_view, "user_id", "left").join(
        first_paid, "user_id", "left"
    )
    return users.groupBy(clock.week_start("free").alias("week_start")).agg(
        F.count("*").alias("n_free"),
        F.count("viewed").alias("n_viewed"),
        F.count("paid").alias("n_paid"),
        (F.avg(F.col("paid") - F.col("free")) / clock.HOUR_MS).alias(
            "mean_hours_to_paid"
        ),
    )


def sample_listeners(events: DataFrame, rate: float, seed: int) -> DataFrame:
    """Sample a fraction `rate` of listeners and return all of their events, without a shuffle.

    Sampling hashes the seed and user id, so it is deterministic and a higher rate selects a superset of listeners.
    """
    normalized_hash = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed).cast("long"), "userId"), 11) / 2**53
    )
    return events.where(present("userId") & (normalized_hash < rate))


def activity_counts(events: DataFrame) -> DataFrame:
    return (
        _filter_logged_in(events)
        .groupBy("user_id")
        .agg(F.count("*").alias("n_events"), F.count_if(is_play()).alias("n_plays"))
    )
