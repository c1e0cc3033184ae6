"""Forecast models: planted signals, band laws and the exact seasonal-trend model."""

import datetime as dt

import numpy as np
import pandas as pd

from mostrador.operators import forecast


def _series(spark, keys_to_values, start=dt.date(2023, 1, 1), step=1):
    rows = []
    for key, values in keys_to_values.items():
        for i, v in enumerate(values):
            rows.append((key, start + dt.timedelta(days=step * i), float(v)))
    return spark.createDataFrame(rows, "store_id bigint, ds date, y double")


def test_planted_trend_and_weekly_pattern_are_recovered(spark):
    n = 400
    t = np.arange(n)
    weekly = np.array([0, 5, 10, 5, 0, -5, -10])
    rng = np.random.default_rng(7)
    y = 100 + 0.5 * t + weekly[(t + 6) % 7] + rng.normal(0, 1, n)
    series = _series(spark, {1: y, 2: [3.0]})
    out = forecast.forecast_series(series, ["store_id"], periods=14, freq="daily", past_periods_to_show=4).toPandas()
    assert set(out["store_id"]) == {1}
    fut = out[out["real"].isna()].sort_values("ds")
    assert len(fut) == 14 and len(out) == 18
    days = np.arange(n, n + 14)
    truth = 100 + 0.5 * days + weekly[(days + 6) % 7]
    assert np.abs(fut["yhat"].to_numpy() - truth).mean() < 3.0
    assert (out["yhat_lower"] <= out["yhat"]).all() and (out["yhat"] <= out["yhat_upper"]).all()
    assert (out["yhat_lower"] >= 0).all()
    hist = out[out["real"].notna()]
    assert list(pd.to_datetime(hist["ds"])) == list(pd.date_range(dt.date(2023, 1, 1) + dt.timedelta(days=n - 4), periods=4))


def test_band_covers_held_out_noise(spark):
    n = 300
    rng = np.random.default_rng(3)
    y = 50 + rng.normal(0, 5, n)
    series = _series(spark, {1: y}, step=7)
    scores = forecast.forecast_backtest(series, ["store_id"], holdout=40, min_periods=20).collect()[0]
    assert 0.55 <= scores.coverage <= 1.0
    assert scores.wape < 0.25


def test_seasonal_trend_matches_numpy(spark):
    start = dt.date(2024, 1, 7)
    ys = [10.0, 12.0, 9.0, 15.0, 14.0, 18.0]
    series = _series(spark, {1: ys}, start=start, step=7)
    out = forecast.seasonal_trend_forecast(series, periods=3).orderBy("ds").toPandas()
    t = np.arange(len(ys), dtype=float)
    b, a = np.polyfit(t, ys, 1)
    resid = np.array(ys) - (a + b * t)
    hist = out[out["real"].notna()]
    np.testing.assert_allclose(hist["yhat"].to_numpy(), np.maximum(a + b * t + resid, 0), atol=1e-6)
    fut = out[out["real"].isna()]
    assert len(fut) == 3
    np.testing.assert_allclose(fut["yhat"].to_numpy(), np.maximum(a + b * np.arange(6, 9), 0), atol=1e-6)
