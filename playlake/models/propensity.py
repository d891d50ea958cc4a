"""Churn and upgrade propensity scores for the four weeks after a cutoff date.

A logistic regression is trained on earlier cutoffs whose labels were fully observed by the scoring cutoff, so no
data from the cutoff onward can leak into a score. The true label is returned with each score for evaluation.
"""

import datetime
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake.functions import clock
from playlake.functions.events import UPGRADE_PAGE, is_free, is_paid, is_play, present
from playlake.sources.scratch import materialize

# Length of both the feature window before a cutoff and the label window after it.
PERIOD_DAYS = 28
# Days from each training cutoff to the scoring cutoff. Must be at least PERIOD_DAYS to avoid label leakage.
TRAINING_LAGS = [PERIOD_DAYS, PERIOD_DAYS + 7, PERIOD_DAYS + 14]
REGULARIZATION = 0.05


def churn_scores(events: DataFrame, cutoff: datetime.date) -> DataFrame:
    """Score each listener with plays in the feature window by the probability of no plays in the label window."""
    active_users = _build_snapshots(events, cutoff).where(F.col("n_plays") > 0)
    feature_cols = ["days_idle", "n_days", "n_recent_days", "n_plays"]
    return _fit_and_score(
        active_users, feature_cols, F.col("n_later_plays") == 0, "churned"
    )


def upgrade_scores(events: DataFrame, cutoff: datetime.date) -> DataFrame:
    """Score each free-only listener in the feature window by the probability of a paid play in the label window."""
    free_users = _build_snapshots(events, cutoff).where(
        (F.col("n_free_plays") > 0) & (F.col("n_paid_events") == 0)
    )
    features_df = free_users.withColumn(
        "view_rate", 100 * F.col("n_upgrade_views") / (F.col("n_plays") + 10)
    )
    feature_cols = ["n_upgrade_views", "view_rate", "days_idle", "n_days"]
    return _fit_and_score(
        features_df, feature_cols, F.col("n_later_paid_plays") > 0, "upgraded"
    )


def _build_snapshots(events: DataFrame, cutoff: datetime.date) -> DataFrame:
    """Aggregate each listener's activity before and after the scoring cutoff (`lag` 0) and each training cutoff."""
    cutoff_ms = clock.midnight_ms(cutoff)
    start_ms = cutoff_ms - (max(TRAINING_LAGS) + PERIOD_DAYS) * clock.DAY_MS
    end_ms = cutoff_ms + PERIOD_DAYS * clock.DAY_MS
    daily_activity = (
        events.where(
            present("userId") & (F.col("ts") >= start_ms) & (F.col("ts") < end_ms)
        )
        .groupBy(
            F.col("userId").alias("user_id"),
            clock.period_number(F.col("ts") - cutoff_ms, clock.DAY_MS).alias("day"),
        )
        .agg(
            F.count_if(is_play()).alias("plays"),
            F.count_if(is_play() & is_free()).alias("free_plays"),
            F.count_if(is_play() & is_paid()).alias("paid_plays"),
            F.count_if(is_paid()).alias("paid_events"),
            F.count_if(F.col("page") == UPGRADE_PAGE).alias("upgrade_views"),
        )
    )
    day_offset = F.col("day") + F.col("lag")
    before_cutoff = day_offset < 0
    after_cutoff = day_offset >= 0
    has_plays = F.col("plays") > 0

    def sum_if(column: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(column)).otherwise(0))

    return (
        daily_activity.withColumn("lag", F.explode(F.lit([0, *TRAINING_LAGS])))
        .where(day_offset.between(-PERIOD_DAYS, PERIOD_DAYS - 1))
        .groupBy("user_id", "lag")
        .agg(
            *[
                sum_if(metric, before_cutoff).alias(f"n_{metric}")
                for metric in ("plays", "free_plays", "paid_events", "upgrade_views")
            ],
            *[
                sum_if(metric, after_cutoff).alias(f"n_later_{metric}")
                for metric in ("plays", "paid_plays")
            ],
            F.count_if(before_cutoff & has_plays).alias("n_days"),
            F.count_if(
                before_cutoff & has_plays & (day_offset >= -PERIOD_DAYS / 2)
            ).alias("n_recent_days"),
            (-F.max(F.when(before_cutoff & has_plays, day_offset))).alias("days_idle"),
        )
    )


def _fit_and_score(
    snapshots: DataFrame, feature_cols: Sequence[str], label: Column, label_col: str
) -> DataFrame:
    log_features = F.array(*[F.log1p(feature) for feature in feature_cols]).alias(
        "logs"
    )
    examples = materialize(
        snapshots.select("user_id", "lag", log_features, label.alias(label_col)),
        "examples",
    )
    examples = examples.withColumn("features", array_to_vector("logs"))
    train_df = examples.where(F.col("lag") > 0).select(
        "features", F.col(label_col).cast("double").alias("label")
    )
    scoring_df = examples.where(F.col("lag") == 0)

    n_examples, n_positive = train_df.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    if n_positive in (0, n_examples):
        # A classifier needs both classes in the training data, so fall back to the Laplace-smoothed base rate.
        return scoring_df.select(
            "user_id",
            label_col,
            F.lit((n_positive + 1) / (n_examples + 2)).alias("score"),
        )
    model = LogisticRegression(regParam=REGULARIZATION, tol=1e-10).fit(train_df)
    return model.transform(scoring_df).select(
        "user_id", label_col, vector_to_array("probability")[1].alias("score")
    )
