"""Listener segmentation by time-of-day listening patterns."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.functions import clock
from playlake.functions.events import present
from playlake.sources.scratch import materialize

# K-means can converge to a poor local optimum, so keep the lowest-cost model of several runs.
N_STARTS = 3
HOURS_PER_BAND = 4
TIME_BANDS = [f"from_{hour}" for hour in range(0, 24, HOURS_PER_BAND)]


def segment_listeners(
    plays: DataFrame, n_segments: int = 4, min_plays: int = 10, seed: int = 0
) -> DataFrame:
    """Run k-means on each listener's share of plays per time band, returning `segment` and centroid `distance`."""
    band = F.floor(clock.hour("ts") / HOURS_PER_BAND)
    band_shares = [
        (F.count_if(band == index) / F.count("*")).alias(name)
        for index, name in enumerate(TIME_BANDS)
    ]
    features_df = (
        plays.where(present("userId") & F.col("ts").isNotNull())
        .groupBy(F.col("userId").alias("user_id"))
        .agg(F.count("*").alias("n_plays"), *band_shares)
        .where(F.col("n_plays") >= min_plays)
    )
    features_df = materialize(features_df, "habits").withColumn(
        "features", array_to_vector(F.array(*TIME_BANDS))
    )
    if features_df.select(*TIME_BANDS).distinct().limit(2).count() < 2:
        # There is nothing to cluster with fewer than two distinct points, and k-means fails on a single point.
        clustered = features_df.withColumn("segment", F.lit(0))
    else:
        kmeans = KMeans(k=n_segments, maxIter=100, predictionCol="segment")
        models = [
            kmeans.setSeed(seed + run).fit(features_df) for run in range(N_STARTS)
        ]
        clustered = min(models, key=lambda model: model.summary.trainingCost).transform(
            features_df
        )

    centroids = clustered.groupBy("segment").agg(
        *[F.avg(name).alias(f"mean_{name}") for name in TIME_BANDS]
    )
    distance = F.sqrt(
        sum((F.col(name) - F.col(f"mean_{name}")) ** 2 for name in TIME_BANDS)
    )
    return clustered.join(F.broadcast(centroids), "segment").select(
        "user_id", "n_plays", "segment", distance.alias("distance")
    )
