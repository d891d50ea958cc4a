"""Rankings of the most played songs and artists."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlake.functions import clock
from playlake.functions.events import LOGGED_SONG_KEYS, listener_id, present
from playlake.functions.ordering import asc_nulls_last
from playlake.operators.joins import join_lookup
from playlake.operators.ranking import top_per_group
from playlake.sources.scratch import materialize
from playlake.star import dimensions
from playlake.star.facts import MONTH_PARTITION_COLUMNS
from playlake.star.matching import count_matched_plays, match_plays


def _artist_names(catalog: DataFrame) -> DataFrame:
    return dimensions.artists(catalog).select("artist_id", "name")


def top_songs(plays: DataFrame, catalog: DataFrame, n: int = 10) -> DataFrame:
    """Return the `n` most played songs with their play and listener counts.

    Songs are ranked by play count first, so the distinct listener count only runs on the top `n`.
    """
    artist_names = _artist_names(catalog).withColumnRenamed("name", "artist_name")
    song_keys = ["song_id", "artist_name"]
    play_counts = join_lookup(
        count_matched_plays(plays, catalog),
        artist_names,
        ["artist_id"],
        "left",
        keys_from=catalog,
    )
    play_counts = materialize(
        play_counts.select(*LOGGED_SONG_KEYS, *song_keys, "n_plays"), "song-counts"
    )

    totals = play_counts.groupBy(*song_keys).agg(F.sum("n_plays").alias("n_plays"))
    rank_order = [F.desc("n_plays"), *asc_nulls_last(*song_keys)]
    top_n = totals.orderBy(*rank_order).limit(n)
    # A struct join key is null-safe, so songs with an unknown artist still match.
    top_keys = F.broadcast(
        top_n.select(F.struct(*song_keys).alias("winner"), "n_plays")
    )
    top_song_lookup = play_counts.select(
        *LOGGED_SONG_KEYS, F.struct(*song_keys).alias("winner")
    ).join(top_keys, "winner")

    top_song_plays = join_lookup(
        plays, materialize(top_song_lookup, "top-songs"), LOGGED_SONG_KEYS
    )
    chart = top_song_plays.groupBy("winner", "n_plays").agg(
        F.count_distinct(listener_id()).alias("n_listeners")
    )
    flat_chart = F.broadcast(chart.select("winner.*", "n_plays", "n_listeners"))
    return (
        catalog.select("song_id", "title")
        .join(flat_chart, "song_id")
        .groupBy(*flat_chart.columns)
        .agg(F.min("title").alias("title"))
        .select("song_id", "title", "artist_name", "n_plays", "n_listeners")
        .orderBy(*rank_order)
    )


def weekly_chart(plays: DataFrame, catalog: DataFrame, size: int = 100) -> DataFrame:
    """Return each week's top songs with their previous week's rank and cumulative weeks on the chart."""
    plays_with_ts = plays.where(F.col("ts").isNotNull())
    counts = count_matched_plays(
        plays_with_ts, catalog, clock.week_start("ts").alias("week_start")
    )
    song_counts = counts.groupBy("week_start", "song_id").agg(
        F.sum("n_plays").alias("n_plays")
    )
    charts = top_per_group(
        song_counts, ["week_start"], [F.desc("n_plays"), "song_id"], size
    )

    song_window = Window.partitionBy("song_id").orderBy("week_start")
    charted_last_week = (
        F.datediff("week_start", F.lag("week_start").over(song_window)) == 7
    )
    return charts.select(
        "week_start",
        "place",
        "song_id",
        "n_plays",
        F.when(charted_last_week, F.lag("place").over(song_window)).alias(
            "previous_place"
        ),
        F.row_number().over(song_window).alias("weeks_on_chart"),
    )


def top_artists_by_month(
    plays: DataFrame, catalog: DataFrame, n: int = 10
) -> DataFrame:
    """Return each month's `n` most played artists with their listener counts and share of the month's plays."""
    plays_with_month = plays.where(F.col("ts").isNotNull()).select(
        *LOGGED_SONG_KEYS, *clock.year_and_month("ts"), "userId"
    )
    counts = count_matched_plays(
        plays_with_month, catalog, *MONTH_PARTITION_COLUMNS
    ).where(F.col("artist_id").isNotNull())
    counts = materialize(counts, "monthly-counts")
    artist_month_keys = [*MONTH_PARTITION_COLUMNS, "artist_id"]

    artist_counts = counts.groupBy(*artist_month_keys).agg(
        F.sum("n_plays").alias("n_plays"), F.count_distinct("song_id").alias("n_songs")
    )
    top_artists = top_per_group(
        artist_counts, MONTH_PARTITION_COLUMNS, [F.desc("n_plays"), "artist_id"], n
    )
    # As in `top_songs`, count listeners for the top artists only. At `n` rows per month, they are safe to broadcast.
    top_artist_songs = counts.drop("n_plays", "song_id").join(
        F.broadcast(top_artists), artist_month_keys
    )
    top_artist_plays = join_lookup(
        plays_with_month,
        materialize(top_artist_songs, "top-artists"),
        [*MONTH_PARTITION_COLUMNS, *LOGGED_SONG_KEYS],
    )
    chart = top_artist_plays.groupBy(*top_artists.columns).agg(
        F.count_distinct(listener_id()).alias("n_listeners")
    )

    monthly_totals = counts.groupBy(*MONTH_PARTITION_COLUMNS).agg(
        F.sum("n_plays").alias("month_plays")
    )
    enriched_chart = (
        _artist_names(catalog)
        .join(F.broadcast(chart), "artist_id")
        .join(monthly_totals, MONTH_PARTITION_COLUMNS)
    )
    share = (F.col("n_plays") / F.col("month_plays")).alias("share")
    return enriched_chart.select(
        *MONTH_PARTITION_COLUMNS,
        "place",
        "artist_id",
        "name",
        "n_plays",
        "n_songs",
        "n_listeners",
        share
    )


def top_songs_by_location(
    plays: DataFrame, catalog: DataFrame, n: int = 5
) -> DataFrame:
    """Return the top `n` songs per listener location. `lift` is a song's local share divided by its overall share."""
    plays_with_location = plays.where(present("location"))
    logged_counts = plays_with_location.groupBy("location", *LOGGED_SONG_KEYS).agg(
        F.count("*").alias("n_plays")
    )
    matched = match_plays(logged_counts, catalog, keys_from=plays_with_location)
    counts = materialize(
        matched.groupBy("location", "song_id").agg(F.sum("n_plays").alias("n_plays")),
        "local-counts",
    )

    def sum_plays(alias: str, *keys: str) -> DataFrame:
        return counts.groupBy(*keys).agg(F.sum("n_plays").alias(alias))

    top_n = top_per_group(counts, ["location"], [F.desc("n_plays"), "song_id"], n)
    with_totals = top_n.join(sum_plays("here", "location"), "location")
    with_totals = join_lookup(
        with_totals, sum_plays("of_song", "song_id"), ["song_id"], keys_from=counts
    )
    lift = (F.col("n_plays") / F.col("here")) / (
        F.col("of_song") / sum_plays("everywhere").scalar()
    )
    return with_totals.select(
        "location", "place", "song_id", "n_plays", lift.alias("lift")
    )
