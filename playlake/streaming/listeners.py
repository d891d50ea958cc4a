"""Streaming jobs that track per-listener activity."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playlake.functions import clock
from playlake.functions.events import (
    LOGGED_SONG_KEYS,
    UPGRADE_PAGE,
    is_free,
    is_paid,
    is_play,
    present,
)
from playlake.functions.ordering import latest_event
from playlake.operators.joins import join_lookup
from playlake.operators.ranking import first_per_key
from playlake.sources.batched import AppendTable, MergeTable
from playlake.streaming.job import StreamJob, weeks_touched


def _filter_listener_events(stream_df: DataFrame) -> DataFrame:
    return stream_df.where(
        present("userId") & F.col("ts").isNotNull()
    ).withColumnRenamed("userId", "user_id")


class ListenerState(StreamJob):
    """Track each listener's play count, first and last play times, and the level and song of their latest play.

    The state store holds one small aggregate per listener and emits only those updated by a micro-batch.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.listeners = MergeTable(spark, self.path("listeners"), self._latest)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        state_df = (
            _filter_listener_events(stream_df.where(is_play()))
            .groupBy("user_id")
            .agg(
                F.count("*").alias("n_plays"),
                F.min("ts").alias("first_ts"),
                latest_event(["level", *LOGGED_SONG_KEYS]).alias("last"),
            )
        )
        return state_df.select(
            "user_id",
            "n_plays",
            clock.to_timestamp("first_ts").alias("first_play_time"),
            clock.to_timestamp("last.ts").alias("last_play_time"),
            "last.level",
            F.col("last.artist").alias("last_artist"),
            F.col("last.song").alias("last_song"),
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        # State only advances when the batch is fully evaluated, so force it even for a replay that the table skips.
        batch_df.count()
        self.listeners.merge(batch_id, batch_df)

    @staticmethod
    def _latest(versions_df: DataFrame) -> DataFrame:
        return first_per_key(versions_df, ["user_id"], [F.desc("n_plays")])

    def result(self) -> DataFrame:
        return self.listeners.read()


class ListeningSessionizer(StreamJob):
    """Group each listener's plays into sessions that end after more than `idle_minutes` of inactivity.

    A late play can extend a stored session or bridge two. Each micro-batch therefore writes partial sessions without
    reading existing ones, and sessions within the idle timeout of each other are merged on read or during compaction.
    """

    def __init__(self, spark: SparkSession, root: str, idle_minutes: int = 30):
        super().__init__(spark, root)
        self.idle_ms = idle_minutes * clock.MINUTE_MS
        if self.idle_ms <= 0:
            raise ValueError("the idle time must be positive")
        self.stretches = MergeTable(spark, self.path("stretches"), self._join_up)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return _filter_listener_events(stream_df.where(is_play())).select(
            "user_id", "ts", "level"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        # Plays in the same `idle_ms` bucket always share a session. Pre-aggregating them bounds a listener's row
        # count by elapsed time rather than by play count.
        partials_df = batch_df.groupBy(
            "user_id", clock.period_number("ts", self.idle_ms).alias("period")
        ).agg(
            F.min("ts").alias("start_ms"),
            F.max("ts").alias("end_ms"),
            F.count("*").alias("n_plays"),
            F.count_if(is_paid()).alias("n_paid"),
        )
        self.stretches.merge(batch_id, partials_df.drop("period"))

    def _join_up(self, partials_df: DataFrame) -> DataFrame:
        user_window = Window.partitionBy("user_id").orderBy("start_ms", "end_ms")
        prev_max_end = F.max("end_ms").over(
            user_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        flagged_df = partials_df.withColumn(
            "after_pause", F.col("start_ms") - prev_max_end > self.idle_ms
        )
        return (
            flagged_df.withColumn(
                "stretch", F.count_if("after_pause").over(user_window)
            )
            .groupBy("user_id", "stretch")
            .agg(
                F.min("start_ms").alias("start_ms"),
                F.max("end_ms").alias("end_ms"),
                F.sum("n_plays").alias("n_plays"),
                F.sum("n_paid").alias("n_paid"),
            )
            .drop("stretch")
        )

    def result(self) -> DataFrame:
        time_cols = [
            clock.to_timestamp("start_ms").alias("start_time"),
            clock.to_timestamp("end_ms").alias("end_time"),
        ]
        return self.stretches.read().select("user_id", *time_cols, "n_plays", "n_paid")


class UpgradeConversions(StreamJob):
    """Match each free listener's upgrade page view to their first paid play in the following hour.

    Either side may arrive first and arbitrarily late, so both are persisted. A micro-batch looks up only the stored
    rows for its own listeners and hours, and upserts only the views that are new or newly matched to a play.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.paid_plays = AppendTable(spark, self.path("paid_plays"), ["week"])
        self.views = MergeTable(
            spark, self.path("views"), self._earliest, clock.week_number("ts")
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        is_view = (F.col("page") == UPGRADE_PAGE) & is_free()
        relevant_df = _filter_listener_events(
            stream_df.where(is_view | (is_play() & is_paid()))
        )
        return relevant_df.select("user_id", "ts", is_view.alias("is_view"))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        new_views_df = batch_df.where("is_view").select(
            "user_id", "ts", F.lit(None).cast("long").alias("paid_ts")
        )
        new_paid_df = batch_df.where(~F.col("is_view")).select("user_id", "ts")
        weeks = weeks_touched(
            batch_df, F.col("ts") - clock.HOUR_MS, "ts", F.col("ts") + clock.HOUR_MS
        )
        hour = clock.period_number("ts", clock.HOUR_MS)

        def find_candidates(
            stored_df: DataFrame, new_df: DataFrame, hour_offset: int
        ) -> DataFrame:
            keys_df = new_df.select(
                "user_id", F.explode(F.array(hour, hour + hour_offset)).alias("hour")
            ).distinct()
            matched_df = join_lookup(
                stored_df.withColumn("hour", hour),
                keys_df,
                ["user_id", "hour"],
                "left_semi",
            )
            return matched_df.select(*stored_df.columns)

        # Stored views were already joined to stored plays, so fetch only rows that could match the other side's new rows.
        paid_df, views_df = new_paid_df, new_views_df
        if self.paid_plays.is_started:
            stored_paid_df = self.paid_plays.read_partitions(
                {(str(week),) for week in weeks}
            ).drop("week")
            paid_df = paid_df.unionByName(
                find_candidates(stored_paid_df, new_views_df, 1)
            )
            views_df = views_df.unionByName(
                find_candidates(self.views.changes_in(weeks), new_paid_df, -1)
            )
        # Write the views first: they read stored play files that the append may compact.
        self.views.merge(
            batch_id, new_views_df.unionByName(self._with_first_paid(views_df, paid_df))
        )
        self.paid_plays.append(
            batch_id, new_paid_df.withColumn("week", clock.week_number("ts"))
        )

    @staticmethod
    def _earliest(views_df: DataFrame) -> DataFrame:
        return views_df.groupBy("user_id", "ts").agg(F.min("paid_ts").alias("paid_ts"))

    @staticmethod
    def _with_first_paid(views_df: DataFrame, paid_df: DataFrame) -> DataFrame:
        """Return views with a new or earlier conversion time, using an as-of join partitioned by user and hour.

        Each play is replicated into the preceding hour so that matches can cross an hour boundary.
        """
        hour = clock.period_number("ts", clock.HOUR_MS)
        replicated_df = paid_df.withColumns(
            {"hour": F.explode(F.array(hour - 1, hour)), "is_view": F.lit(False)}
        )
        events_df = views_df.withColumns(
            {"hour": hour, "is_view": F.lit(True)}
        ).unionByName(replicated_df, allowMissingColumns=True)
        deduped_df = events_df.groupBy("user_id", "hour", "ts", "is_view").agg(
            F.min("paid_ts").alias("paid_ts")
        )
        lookahead_window = (
            Window.partitionBy("user_id", "hour")
            .orderBy(F.desc("ts"))
            .rangeBetween(Window.unboundedPreceding, -1)
        )
        next_paid = F.min(F.when(~F.col("is_view"), F.col("ts"))).over(lookahead_window)
        candidates_df = deduped_df.withColumn("next_paid", next_paid).where("is_view")
        is_within_hour = F.col("next_paid") - F.col("ts") <= clock.HOUR_MS
        is_earlier = F.col("paid_ts").isNull() | (F.col("next_paid") < F.col("paid_ts"))
        return candidates_df.where(is_within_hour & is_earlier).select(
            "user_id", "ts", F.col("next_paid").alias("paid_ts")
        )

    def result(self) -> DataFrame:
        return self.views.read().select(
            "user_id",
            clock.to_timestamp("ts").alias("view_time"),
            clock.to_timestamp("paid_ts").alias("paid_time"),
            F.col("paid_ts").isNotNull().alias("converted"),
        )
