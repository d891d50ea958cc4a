"""Deterministic row ordering and tie-breaking."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def asc_nulls_last(*columns: str) -> list[Column]:
    """Return ascending sort expressions with nulls last."""
    return [F.asc_nulls_last(column) for column in columns]


def latest_first(tie_breakers: Sequence[str]) -> list[Column]:
    """Order events from newest to oldest, using `tie_breakers` for events that share `ts` and `itemInSession`."""
    return [
        F.desc_nulls_last("ts"),
        F.desc_nulls_last("itemInSession"),
        *asc_nulls_last(*tie_breakers),
    ]


def winner(
    value_cols: Sequence[str], desc_cols: Sequence[Column], asc_cols: Sequence[str]
) -> Column:
    """Aggregate to a struct of `value_cols` from the first row, ordered by `desc_cols` and then `asc_cols`.

    `desc_cols` must be integers and sort descending; `asc_cols` sort ascending. Nulls sort last in every column.
    As an aggregate, this can be computed in the same `agg` call as counts and sums.
    """
    desc_keys = [
        key for column in desc_cols for key in (column.isNull(), F.bitwise_not(column))
    ]
    asc_keys = [
        key for column in asc_cols for key in (F.col(column).isNull(), F.col(column))
    ]
    return F.min_by(F.struct(*value_cols), F.struct(*desc_keys, *asc_keys))


def latest_event(value_cols: Sequence[str]) -> Column:
    """Aggregate to a struct of `ts`, `itemInSession` and `value_cols` from the first row in `latest_first` order.

    The struct includes every sort key, so stored results can be merged incrementally with new events.
    """
    return winner(
        ["ts", "itemInSession", *value_cols],
        [F.col("ts"), F.col("itemInSession")],
        value_cols,
    )
