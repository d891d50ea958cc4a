"""Entity resolution for artists that appear in the catalog under multiple ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.functions.events import empty_to_null, present
from playlake.operators.graphs import connected_components
from playlake.operators.joins import join_lookup
from playlake.sources.scratch import materialize


def group_artist_ids(records: DataFrame) -> DataFrame:
    """Group artist ids that are transitively connected by shared names, as candidates for merging.

    `group_id` is the lowest id in the group; `n_ids` and `n_names` count its distinct ids and names.
    """
    artist_names = records.where(present("artist_id")).select(
        "artist_id", empty_to_null("artist_name").alias("name")
    )
    artist_names = materialize(artist_names.distinct(), "names")
    # Linking each id to the lowest id with the same name gives the same components as linking all pairs.
    min_ids = (
        artist_names.dropna().groupBy("name").agg(F.min("artist_id").alias("lowest"))
    )
    edges = join_lookup(artist_names, min_ids, ["name"]).select(
        F.col("artist_id").alias("a"), F.col("lowest").alias("b")
    )
    components = connected_components(edges).withColumnRenamed("node", "artist_id")

    grouped = join_lookup(artist_names, components, ["artist_id"], "left").withColumn(
        "group_id", F.coalesce("root", "artist_id")
    )
    group_sizes = grouped.groupBy("group_id").agg(
        F.count_distinct("artist_id").alias("n_ids"),
        F.count_distinct("name").alias("n_names"),
    )
    members = grouped.select("artist_id", "group_id").distinct()
    return join_lookup(members, group_sizes, ["group_id"]).select(
        "artist_id", "group_id", "n_ids", "n_names"
    )
