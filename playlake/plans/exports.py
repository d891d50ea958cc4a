"""Globally sorted exports, with an index of each key's first row position."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.functions.events import SESSION_KEYS
from playlake.operators.joins import join_lookup
from playlake.operators.numbering import with_running_total
from playlake.plans import local_lake
from playlake.sources.lake import Lake


def build_key_index(sorted_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return `n_rows` and the 1-based `first_position` of each key in a stored table sorted by `keys`.

    Files hold consecutive ranges of the sort order, so each is counted independently and no second sort is needed.
    """
    file_counts = sorted_df.groupBy(
        F.col("_metadata.file_name").alias("file"), *keys
    ).agg(F.count("*").alias("n"))
    end_positions = with_running_total(
        file_counts, "n", "last_position", keys, chunk=F.col("file")
    )
    return end_positions.groupBy(*keys).agg(
        F.sum("n").alias("n_rows"),
        F.min(F.col("last_position") - F.col("n") + 1).alias("first_position"),
    )


def export_users(plays: DataFrame, lake: Lake) -> DataFrame:
    """Write every distinct version of each user sorted by id, and return them with each id's first row position."""
    users = lake.write(local_lake.users_table(plays)).read("users")
    return join_lookup(
        users, build_key_index(users, ["userId"]).drop("n_rows"), ["userId"]
    )


def export_songplays(plays: DataFrame, catalog: DataFrame, lake: Lake) -> DataFrame:
    """Write the matched plays sorted by user and session, and return the session index."""
    return build_key_index(
        lake.write(local_lake.songplays_table(plays, catalog)).read("songplays"),
        SESSION_KEYS,
    )
