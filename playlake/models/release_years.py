"""Imputation of release years that are missing from the catalog."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake.functions.events import empty_to_null, present
from playlake.operators.joins import join_lookup
from playlake.sources.scratch import materialize
from playlake.star import dimensions


def estimate_years(catalog: DataFrame, is_held_out: Column | None = None) -> DataFrame:
    """Estimate each missing year as the median by artist id, falling back to artist name, then the global median.

    Songs matching `is_held_out` also get an `estimate` and are returned with their `known_year` to measure the error.
    """
    artist_names = (
        catalog.where(present("song_id"))
        .groupBy("song_id")
        .agg(F.min(empty_to_null("artist_name")).alias("name"))
    )
    known_year = F.when(F.col("year") > 0, F.col("year"))
    is_training = known_year.isNotNull() & ~(
        F.lit(False) if is_held_out is None else is_held_out
    )
    songs = (
        dimensions.songs(catalog)
        .join(artist_names, "song_id")
        .select(
            "song_id",
            empty_to_null("artist_id").alias("artist_id"),
            "name",
            known_year.alias("known_year"),
            is_training.alias("trains"),
        )
    )
    songs = materialize(songs, "songs")
    train_df = songs.where("trains")
    scoring_df = songs.where(~F.col("trains"))

    # `median` keeps a count per distinct year, so memory use stays low even for an artist with many songs.
    with_medians = scoring_df
    for key in ("artist_id", "name"):
        medians = train_df.groupBy(key).agg(F.median("known_year").alias(f"by_{key}"))
        with_medians = join_lookup(
            with_medians, medians, [key], "left", keys_from=scoring_df
        )
    estimate = F.coalesce(
        "by_artist_id", "by_name", train_df.agg(F.median("known_year")).scalar()
    )
    return with_medians.select("song_id", "known_year", estimate.alias("estimate"))
