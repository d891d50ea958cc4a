import pytest
from pyspark.sql import functions as F

from playlake.functions import clock
from playlake.models import forecasts, queries
from playlake.sources import landing
from tests.builders import DAY, HOUR, MONDAY_MS, day, events, make_play


def test_forecast_beats_seasonal_naive_and_mean_baselines(spark, delivered):
    result = (
        queries.forecast_hourly_plays(spark, delivered("sf0.1"))
        .toPandas()
        .sort_values(["location", "hour_start"])
    )
    hour = clock.period_number(
        F.col("ts") - clock.midnight_ms(queries.FORECAST_CUTOFF), clock.HOUR_MS
    ).alias("hour")
    hourly_plays_df = (
        landing.plays(spark, delivered("sf0.1"))
        .where("location <> ''")
        .groupBy("location", hour)
        .count()
    )
    counts = (
        hourly_plays_df.where("hour BETWEEN -672 AND 167")
        .toPandas()
        .pivot(index="location", columns="hour", values="count")
    )
    counts = counts.reindex(columns=range(-672, 168)).fillna(0).to_numpy()
    history = counts[counts[:, :672].any(axis=1), :672]
    actuals = counts[counts[:, :672].any(axis=1), 672:]
    assert (
        result.n_plays.tolist() == actuals.ravel().tolist()
        and (result.forecast >= 0).all()
    )
    baseline_errors = [
        ((baseline - actuals) ** 2).sum()
        for baseline in (history[:, -168:], history.mean(axis=1, keepdims=True))
    ]
    assert ((result.forecast - result.n_plays) ** 2).sum() <= 0.95 * min(
        baseline_errors
    )


def test_high_volume_location_keeps_its_seasonality_and_future_data_does_not_leak(
    spark,
):
    def make_daily_plays(location: str, hour: int, n: int) -> list[dict]:
        return [
            make_play(location=location, ts=MONDAY_MS - days * DAY + hour * HOUR)
            for days in range(1, 15)
        ] * n

    history = [
        *make_daily_plays("east", 3, 300),
        *make_daily_plays("west", 20, 300),
        make_play(location="gone", ts=MONDAY_MS - 28 * DAY - 1),
    ]
    noise = [
        make_play(location="east", ts=MONDAY_MS),
        make_play(location="new", ts=MONDAY_MS),
        make_play(location=""),
        make_play(ts=None),
    ]
    clean, noisy = (
        forecasts.forecast_plays_by_hour(events(spark, rows), day(MONDAY_MS))
        .orderBy("location", "hour_start")
        .toPandas()
        for rows in (history, history + noise)
    )
    assert (
        len(noisy) == 2 * 168
        and noisy.n_plays.sum() == 1
        and list(noisy.forecast) == pytest.approx(clean.forecast)
    )
    assert clean.forecast[3:168:24].sum() > 0.9 * clean.forecast[:168].sum()
    assert (
        forecasts.forecast_plays_by_hour(events(spark, []), day(MONDAY_MS)).collect()
        == []
    )
