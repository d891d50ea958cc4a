"""Play distribution across the catalog by release decade, artist location, popularity and performer."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlake.functions import text
from playlake.functions.events import positive_sum, present
from playlake.operators.joins import join_lookup
from playlake.operators.pairs import frequent_pairs
from playlake.sources.scratch import materialize
from playlake.star import dimensions
from playlake.star.matching import count_matched_plays


def _sum_plays_by(counts: DataFrame, *keys: str) -> DataFrame:
    return counts.groupBy(*keys).agg(F.sum("n_plays").alias("n_plays"))


def plays_by_decade(plays: DataFrame, catalog: DataFrame) -> DataFrame:
    """Aggregate plays, songs and hours by release decade and subscription level. Unknown years get a null decade."""
    song_counts = _sum_plays_by(
        count_matched_plays(plays, catalog, "level"), "song_id", "level"
    )
    decade = F.when(F.col("year") > 0, F.col("year") - F.col("year") % 10).alias(
        "decade"
    )
    return (
        song_counts.join(dimensions.songs(catalog), "song_id")
        .groupBy(decade, "level")
        .agg(
            F.sum("n_plays").alias("n_plays"),
            F.count("*").alias("n_songs"),
            (positive_sum(F.col("n_plays") * F.col("duration")) / 3600).alias("hours"),
        )
    )


def plays_by_grid_cell(
    plays: DataFrame, catalog: DataFrame, degrees: int = 5
) -> DataFrame:
    """Count artists (even unplayed) and plays per grid cell. Missing or invalid coordinates map to a null cell."""
    has_valid_coords = F.col("latitude").between(-90, 90) & F.col("longitude").between(
        -180, 180
    )
    cell_columns = [
        F.when(has_valid_coords, F.floor(F.col(axis) / degrees) * degrees)
        .cast("int")
        .alias(f"cell_{axis}")
        for axis in ("latitude", "longitude")
    ]
    artist_counts = _sum_plays_by(count_matched_plays(plays, catalog), "artist_id")
    artists = dimensions.artists(catalog).join(artist_counts, "artist_id", "left")
    return artists.groupBy(*cell_columns).agg(
        F.count("*").alias("n_artists"),
        F.coalesce(F.sum("n_plays"), F.lit(0)).alias("n_plays"),
    )


def plays_by_popularity_percentile(plays: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return plays, unplayed songs and cumulative play share for each popularity percentile of the catalog.

    Avoids a global sort of the songs. Songs with equal play counts are interchangeable, so a histogram of play counts
    is enough. The histogram is small because k distinct counts require at least k * (k - 1) / 2 plays.
    """
    zero_counts = catalog.where(present("song_id")).select(
        "song_id", F.lit(0).alias("n_plays")
    )
    song_counts = _sum_plays_by(
        count_matched_plays(plays, catalog)
        .select(*zero_counts.columns)
        .union(zero_counts),
        "song_id",
    )
    histogram = song_counts.groupBy(F.col("n_plays").alias("popularity")).agg(
        F.count("*").alias("n")
    )

    # Songs with the same play count occupy positions [start, end), a range that may span several percentiles.
    start = F.col("end") - F.col("n")
    end = F.col("end")
    n_songs = F.col("n_songs")
    percentile = F.col("percentile")

    def percentile_at(position: Column) -> Column:
        return F.call_function("div", 100 * position, n_songs) + 1

    def first_position_after(percentile: Column) -> Column:
        return F.call_function("div", percentile * n_songs + 99, F.lit(100))

    position_ranges = histogram.withColumns(
        _running_and_grand_total("n", F.desc("popularity"), names=("end", "n_songs"))
    )
    n_in_percentile = F.least(end, first_position_after(percentile)) - F.greatest(
        start, first_position_after(percentile - 1)
    )
    percentiles = (
        position_ranges.withColumn(
            "percentile",
            F.explode(F.sequence(percentile_at(start), percentile_at(end - 1))),
        )
        .select(
            percentile.cast("int").alias("percentile"),
            "popularity",
            n_in_percentile.alias("n"),
        )
        .where(F.col("n") > 0)
        .groupBy("percentile")
        .agg(
            F.sum("n").alias("n_songs"),
            F.sum(F.when(F.col("popularity") == 0, F.col("n")).otherwise(0)).alias(
                "n_unplayed"
            ),
            F.sum(F.col("n") * F.col("popularity")).alias("n_plays"),
        )
    )
    with_totals = percentiles.withColumns(
        _running_and_grand_total("n_plays", percentile, names=("so_far", "overall"))
    )
    return with_totals.select(
        *percentiles.columns,
        F.try_divide("so_far", "overall").alias("cumulative_share"),
    )


def _running_and_grand_total(
    value_col: str, order_by: Column, names: tuple[str, str]
) -> dict[str, Column]:
    """Return running and grand total columns. The window is unpartitioned, so use this on small tables only."""
    running_window = Window.orderBy(order_by)
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return dict(
        zip(
            names,
            [F.sum(value_col).over(running_window), F.sum(value_col).over(full_window)],
        )
    )


def plays_by_performer(plays: DataFrame) -> DataFrame:
    """Count plays per performer, attributing a joint credit like `Ana; Bo` to each, both in full and split evenly."""
    credit_counts = (
        plays.where(F.col("artist").isNotNull())
        .groupBy("artist")
        .agg(F.count("*").alias("n"))
    )
    # Normalize variants of the same lineup to one credit, keyed by a hash to avoid copying long performer lists.
    lineups = credit_counts.groupBy(
        F.sort_array(text.split_performers(F.col("artist"))).alias("names")
    ).agg(F.sum("n").alias("n"))
    lineup_hash = F.unhex(F.sha2(F.array_join("names", ";"), 256))
    keyed_lineups = lineups.select(
        "names", "n", lineup_hash.alias("credit"), F.size("names").alias("size")
    )
    performer_credits = materialize(
        keyed_lineups.select(
            "credit", "size", "n", F.explode("names").alias("performer")
        ),
        "credits",
    )

    is_joint = F.col("size") > 1
    totals = performer_credits.groupBy("performer").agg(
        F.sum("n").alias("n_plays"),
        F.sum(F.when(is_joint, F.col("n")).otherwise(0)).alias("n_joint"),
        F.sum(F.col("n") / F.col("size")).alias("play_share"),
        F.sum(F.col("size") - 1).alias("n_meetings"),
        F.count_if(is_joint).alias("n_credits"),
    )

    # Distinct partners = co-occurrences minus repeats. Only performers in multiple lineups can have repeats.
    multi_lineup_performers = totals.where(F.col("n_credits") > 1).select("performer")
    lineup_members = join_lookup(
        performer_credits.where(is_joint),
        multi_lineup_performers,
        ["performer"],
        "left_semi",
    )
    repeated_pairs = frequent_pairs(
        lineup_members.select("credit", F.col("performer").alias("item")), ["credit"], 2
    )
    repeat_counts = (
        repeated_pairs.select(
            F.explode(F.array("a", "b")).alias("performer"), "n_groups"
        )
        .groupBy("performer")
        .agg(F.sum(F.col("n_groups") - 1).alias("n_repeats"))
    )
    n_partners = (F.col("n_meetings") - F.coalesce("n_repeats", F.lit(0))).alias(
        "n_partners"
    )
    return totals.join(repeat_counts, "performer", "left").select(
        "performer", "n_plays", "n_joint", "play_share", n_partners
    )
