"""Weekly changes in the number of paying subscribers, broken down by cause."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlake.functions import clock
from playlake.functions.events import is_free, is_paid, present
from playlake.sources.scratch import materialize

_LEDGER_METRICS = ["new", "returned", "downgraded", "lapsed", "closing"]


def build_weekly_ledger(events: DataFrame, inactive_weeks: int = 4) -> DataFrame:
    """Return subscriber counts and movements for each UTC week, starting on Monday.

    Each row satisfies `n_opening` + `n_new` + `n_returned` - `n_downgraded` - `n_lapsed` = `n_closing`.

    A user is a subscriber at the end of a week if their latest event, on any page, is paid and fewer than
    `inactive_weeks` weeks have ended since that event's week. Ties resolve to paid. Users count as new on their first
    subscription and as lapsed when they churn through inactivity. Weeks with no opening or closing subscribers are
    omitted, and the ledger ends with the week of the latest event. Events without a timestamp, a user or a known level
    are ignored.
    """
    valid_events = events.where(
        F.col("ts").isNotNull() & present("userId") & (is_paid() | is_free())
    )
    # Pack the paid flag into the lowest bit so that max() also gives the latest level. Yields one row per user and week.
    latest_packed = F.max(2 * F.col("ts") + is_paid().cast("long"))
    user_weeks = valid_events.groupBy(
        "userId", clock.week_number("ts").alias("week")
    ).agg((latest_packed % 2 != 0).alias("paid"))
    user_weeks = materialize(user_weeks, "weeks")

    user_window = Window.partitionBy("userId").orderBy("week")
    week = F.col("week")
    paid_weeks = user_weeks.withColumns(
        {
            "has_paid": F.count_if("paid").over(user_window) > 1,
            "continues": F.lag("paid", 1, False).over(user_window)
            & (F.lag(week).over(user_window) >= week - inactive_weeks),
            "next_week": F.lead(week).over(user_window),
            "pays_next": F.lead("paid").over(user_window),
        }
    ).where("paid")
    end_week = F.least("next_week", week + inactive_weeks)
    start_kind = F.when(
        ~F.col("continues"), F.when(F.col("has_paid"), "returned").otherwise("new")
    )
    churn_kind = F.when(~end_week.eqNullSafe(F.col("next_week")), "lapsed").when(
        ~F.col("pays_next"), "downgraded"
    )

    def make_entry(entry_week: Column, kind: Column) -> Column:
        return F.struct(entry_week.alias("week"), kind.alias("kind"))

    closing_entries = F.transform(
        F.sequence(week, end_week - 1), lambda w: make_entry(w, F.lit("closing"))
    )
    entries = paid_weeks.select(
        F.inline(
            F.concat(
                closing_entries,
                F.array(make_entry(week, start_kind), make_entry(end_week, churn_kind)),
            )
        )
    )
    valid_entries = entries.where(
        F.col("kind").isNotNull() & (week <= user_weeks.agg(F.max(week)).scalar())
    )
    counts = valid_entries.groupBy(week).agg(
        *(
            F.count_if(F.col("kind") == kind).alias(f"n_{kind}")
            for kind in _LEDGER_METRICS
        )
    )
    opening = (
        F.col("n_closing")
        - F.col("n_new")
        - F.col("n_returned")
        + F.col("n_downgraded")
        + F.col("n_lapsed")
    )
    week_start = clock.week_start(week * clock.WEEK_MS)
    return counts.select(
        week_start.alias("week_start"), opening.alias("n_opening"), *counts.columns[1:]
    )
