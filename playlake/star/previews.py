"""Previews for inspecting tables before they are written."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.operators.ranking import top_per_group
from playlake.operators.stacking import union_with_label
from playlake.star import dimensions


def preview_rows(df: DataFrame, n: int = 5) -> DataFrame:
    """Return the first `n` rows ordered by all columns, nulls first. Runs as a per-task top-N, with no full sort."""
    return df.orderBy(*df.columns).limit(n)


def preview_dimension_keys(
    plays: DataFrame, catalog: DataFrame, n: int = 5
) -> DataFrame:
    """Return the first `n` keys of each `distinct_*` dimension as strings. Duplicate keys appear once per row."""
    tables = {
        "songs": dimensions.distinct_songs(catalog),
        "artists": dimensions.distinct_artists(catalog),
        "users": dimensions.distinct_users(plays),
        "times": dimensions.distinct_times(plays),
    }
    key_previews = {
        name: preview_rows(df.select(F.col(df.columns[0]).alias("key_value")), n)
        for name, df in tables.items()
    }
    ranked_df = top_per_group(
        union_with_label(key_previews, "table_name"), ["table_name"], ["key_value"], n
    )
    return ranked_df.select("table_name", F.col("place").alias("row_no"), "key_value")
