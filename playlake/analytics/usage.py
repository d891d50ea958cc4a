"""Usage metrics by time and platform, and peak concurrency."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlake.functions import clock, text
from playlake.functions.events import SESSION_KEYS, is_paid, listener_id, positive_sum
from playlake.star.matching import match_plays

# Song lengths over one day are treated as invalid data.
MAX_SONG_SECONDS = 86400


def by_weekday_and_hour(plays: DataFrame) -> DataFrame:
    """Aggregate plays, listeners and hours by UTC weekday (Sunday is 1), hour and level, with play share per level."""
    hourly_stats = (
        plays.where(F.col("ts").isNotNull())
        .groupBy(
            F.dayofweek(clock.date("ts")).alias("weekday"),
            clock.hour("ts").alias("hour"),
            "level",
        )
        .agg(
            F.count("*").alias("n_plays"),
            F.count_distinct(listener_id()).alias("n_listeners"),
            (positive_sum(F.col("length")) / 3600).alias("hours"),
        )
    )
    return hourly_stats.withColumn(
        "share", F.col("n_plays") / F.sum("n_plays").over(Window.partitionBy("level"))
    )


def by_platform(plays: DataFrame) -> DataFrame:
    """Count plays, listeners and distinct user agents by device platform and level, with play share per level."""
    # Pre-aggregate before parsing user agents, since each listener has many plays but few distinct agents.
    agent_counts = plays.groupBy(
        "userAgent", "level", listener_id().alias("user_id")
    ).agg(F.count("*").alias("n"))
    platform_stats = agent_counts.groupBy(
        text.platform(F.col("userAgent")).alias("platform"), "level"
    ).agg(
        F.sum("n").alias("n_plays"),
        F.count_distinct("user_id").alias("n_listeners"),
        F.count_distinct("userAgent").alias("n_agents"),
    )
    level_totals = plays.groupBy(F.col("level").alias("total_level")).agg(
        F.count("*").alias("total")
    )
    with_totals = platform_stats.join(
        level_totals, F.col("level").eqNullSafe(F.col("total_level"))
    )
    return with_totals.select(
        *platform_stats.columns, (F.col("n_plays") / F.col("total")).alias("share")
    )


def calendar_rollup(plays: DataFrame, catalog: DataFrame) -> DataFrame:
    """Roll up exact play, song and listener counts by day, month, year and overall, per level and across levels.

    Grouping sets replicate their input once per set, so plays are pre-aggregated to daily counts per song and listener.
    """
    matched = match_plays(plays.where(F.col("ts").isNotNull()), catalog)
    entities = F.array(
        F.struct(F.lit(True).alias("is_song"), F.col("song_id").alias("id")),
        F.struct(F.lit(False).alias("is_song"), listener_id().alias("id")),
    )
    exploded = matched.select(
        clock.date("ts").alias("date"), "level", F.inline(entities)
    )
    daily_counts = exploded.groupBy(*exploded.columns).agg(F.count("*").alias("n"))
    with_date_parts = daily_counts.withColumns(
        {"year": F.year("date"), "month": F.month("date"), "day": F.dayofmonth("date")}
    )

    units = ["year", "month", "day"]
    grouping_sets = [
        [*units[:depth], *level, "is_song", "id"]
        for depth in range(len(units) + 1)
        for level in ([], ["level"])
    ]
    entity_counts = with_date_parts.groupingSets(
        grouping_sets, *units, "level", "is_song", "id"
    ).agg(F.sum("n").alias("n"), (F.grouping("level") == 1).alias("all_levels"))
    grain = F.coalesce(
        *[F.when(F.col(unit).isNotNull(), unit) for unit in reversed(units)],
        F.lit("all")
    )
    return entity_counts.groupBy(
        grain.alias("grain"), *units, "all_levels", "level"
    ).agg(
        F.sum(F.when(F.col("is_song"), F.col("n"))).alias("n_plays"),
        F.count_if("is_song").alias("n_songs"),
        F.count_if(~F.col("is_song") & F.col("id").isNotNull()).alias("n_listeners"),
    )


def month_report(songplays: DataFrame, year: int, month: int) -> DataFrame:
    """Return daily metrics for one month of the fact table. A stored table is pruned to that month's partition."""
    daily_stats = (
        songplays.where((F.col("year") == year) & (F.col("month") == month))
        .groupBy("year", "month", F.col("start_time").cast("date").alias("play_date"))
        .agg(
            F.count("*").alias("n_plays"),
            F.count_if(is_paid()).alias("n_paid"),
            F.count_distinct("song_id").alias("n_songs"),
            F.count_distinct("user_id").alias("n_listeners"),
        )
    )
    running_total = F.sum("n_plays").over(
        Window.partitionBy("year", "month").orderBy("play_date")
    )
    return daily_stats.withColumn("n_plays_to_date", running_total).drop(
        "year", "month"
    )


def peak_concurrency(plays: DataFrame) -> DataFrame:
    """Return each day's peak number of concurrent plays and when it was first reached. Skips are not accounted for.

    Uses a sweep line over start and end times to avoid a self-join on overlapping plays.
    """
    valid_plays = plays.where(
        F.col("ts").isNotNull()
        & (F.col("length") > 0)
        & (F.col("length") <= MAX_SONG_SECONDS)
    )
    deduplicated = valid_plays.groupBy(*SESSION_KEYS, "ts").agg(
        F.ceil(F.max("length")).alias("seconds")
    )

    def make_endpoint(ts: Column, n_starts: int, delta: int) -> Column:
        return F.struct(
            ts.alias("at"),
            F.lit(n_starts).alias("starts"),
            F.lit(delta).alias("change"),
        )

    endpoints = F.array(
        make_endpoint(F.col("ts"), 1, 1),
        make_endpoint(F.col("ts") + F.col("seconds") * clock.SECOND_MS, 0, -1),
    )
    deltas = (
        deduplicated.select(F.inline(endpoints))
        .groupBy("at")
        .agg(F.sum("starts").alias("starts"), F.sum("change").alias("change"))
        .withColumn("hour", clock.period_number("at", clock.HOUR_MS))
    )

    # Compute the running sum from zero within each hour, then add the plays carried over from earlier hours.
    running_sums = deltas.withColumn(
        "rise", F.sum("change").over(Window.partitionBy("hour").orderBy("at"))
    )
    peak_candidate = F.when(
        F.col("starts") > 0, F.struct("rise", (-F.col("at")).alias("earliness"))
    )
    hourly_peaks = running_sums.groupBy("hour").agg(
        F.sum("starts").alias("starts"),
        F.sum("change").alias("change"),
        F.max(peak_candidate).alias("top"),
    )
    carryover = F.sum("change").over(Window.orderBy("hour")) - F.col("change")
    daily_peaks = (
        hourly_peaks.withColumn("peak", carryover + F.col("top.rise"))
        .where(F.col("starts") > 0)
        .groupBy(clock.date(F.col("hour") * clock.HOUR_MS).alias("play_date"))
        .agg(
            F.sum("starts").alias("n_plays"),
            F.max(F.struct("peak", "top.earliness")).alias("top"),
        )
    )
    return daily_peaks.select(
        "play_date",
        "n_plays",
        "top.peak",
        clock.to_timestamp(-F.col("top.earliness")).alias("peak_time"),
    )
