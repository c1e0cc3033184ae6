"""Forecasts: one model per series, fitted where the series lives.

``forecast_series`` fits a piecewise-linear trend with Fourier seasonality
(after Taylor and Letham, "Forecasting at Scale", The American Statistician
72(1), 2018) to every series at once with ``groupBy(...).applyInPandas``.
Series are already resampled to a period grain, so each group holds at most
a few thousand rows however large the raw tables are; the scale comes from
the number of series, which Spark spreads over the executors.

``seasonal_trend_forecast`` is a plainer model written entirely in Spark SQL
functions: an ordinary least-squares trend plus the mean residual per ISO
week of the year.  It is exactly reproducible.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mostrador.functions.dates import horizon_days, lookback_start, period_start

# The per-series fit runs in Python workers.  Pickling this module's
# functions by value ships them with each task, so executors need NumPy and
# pandas but not this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Share of history where trend changepoints may sit, and their number.
CHANGEPOINT_RANGE = 0.8
N_CHANGEPOINTS = 25
# Fourier orders of the yearly and weekly seasonal terms.
YEARLY_ORDER = 10
WEEKLY_ORDER = 3
# Ridge penalties (on scaled data) for changepoint slopes and seasonal terms,
# chosen by backtesting weekly and daily revenue series (eight and 28 held-out
# periods): lower held-out error and band coverage nearer the nominal 80%.
CHANGEPOINT_PENALTY = 50.0
SEASONAL_PENALTY = 20.0
# Central share of the predictive band.
INTERVAL_WIDTH = 0.8
_Z80 = 1.2815515655446004


def _future_ends(last: pd.Timestamp, periods: int, freq: str) -> list[pd.Timestamp]:
    if freq == "daily":
        return [last + pd.Timedelta(days=k) for k in range(1, periods + 1)]
    if freq == "weekly":
        return [last + pd.Timedelta(days=7 * k) for k in range(1, periods + 1)]
    if freq == "monthly":
        start = (last + pd.Timedelta(days=1)).to_period("M")
        return [(start + k).to_timestamp(how="end").normalize() for k in range(periods)]
    raise ValueError(f"unknown frequency {freq!r}")


def _design(days: np.ndarray, t: np.ndarray, changepoints: np.ndarray, weekly: bool) -> np.ndarray:
    cols = [np.ones_like(t), t]
    cols += [np.maximum(t - c, 0.0) for c in changepoints]
    for period, order in ((365.25, YEARLY_ORDER),) + (((7.0, WEEKLY_ORDER),) if weekly else ()):
        for k in range(1, order + 1):
            arg = 2.0 * np.pi * k * days / period
            cols += [np.sin(arg), np.cos(arg)]
    return np.column_stack(cols)


def fit_predict(ds: pd.Series, y: pd.Series, periods: int, freq: str) -> pd.DataFrame:
    """Fit one series and predict its history and the next ``periods`` period
    ends.  Returns ``ds, yhat, yhat_lower, yhat_upper`` (unfloored)."""
    ds = pd.to_datetime(ds).reset_index(drop=True)
    yv = y.astype("float64").to_numpy()
    future = pd.Series(_future_ends(ds.iloc[-1], periods, freq), dtype="datetime64[ns]")
    all_ds = pd.concat([ds, future], ignore_index=True)
    epoch_days = (all_ds - pd.Timestamp("1970-01-01")).dt.days.to_numpy().astype("float64")
    span = max(epoch_days[len(ds) - 1] - epoch_days[0], 1.0)
    t_all = (epoch_days - epoch_days[0]) / span
    n = len(ds)
    t_hist = t_all[:n]
    n_cp = min(N_CHANGEPOINTS, max(int(np.floor(n * CHANGEPOINT_RANGE)) - 1, 0))
    if n_cp > 0:
        idx = np.linspace(0, np.floor(n * CHANGEPOINT_RANGE) - 1, n_cp + 1).round().astype(int)[1:]
        changepoints = np.unique(t_hist[idx])
    else:
        changepoints = np.array([])
    X = _design(epoch_days, t_all, changepoints, weekly=(freq == "daily"))
    scale = max(np.abs(yv).max(), 1.0)
    ys = yv / scale
    Xh = X[:n]
    penalty = np.zeros(X.shape[1])
    penalty[2 : 2 + len(changepoints)] = CHANGEPOINT_PENALTY
    penalty[2 + len(changepoints) :] = SEASONAL_PENALTY
    beta = np.linalg.solve(Xh.T @ Xh + np.diag(penalty) + 1e-9 * np.eye(X.shape[1]), Xh.T @ ys)
    fitted = X @ beta
    resid = ys - fitted[:n]
    sigma = float(np.sqrt(np.mean(resid**2))) if n > 1 else 0.0
    steps = np.concatenate([np.zeros(n), np.arange(1, len(future) + 1)])
    width = _Z80 * sigma * np.sqrt(1.0 + steps / max(n, 1) * 4.0)
    return pd.DataFrame(
        {
            "ds": all_ds.dt.date,
            "yhat": fitted * scale,
            "yhat_lower": (fitted - width) * scale,
            "yhat_upper": (fitted + width) * scale,
            "is_history": np.arange(len(all_ds)) < n,
        }
    )


def _empty(names: list[str]) -> pd.DataFrame:
    """No rows, with untyped columns that Arrow casts to any schema."""
    return pd.DataFrame({n: pd.Series([], dtype=object) for n in names})


def _finish(pred: pd.DataFrame) -> pd.DataFrame:
    for c in ("yhat", "yhat_lower", "yhat_upper"):
        pred[c] = np.round(np.maximum(pred[c].to_numpy(), 0.0), 2)
    return pred


def forecast_series(
    series: DataFrame,
    keys: list[str],
    periods: int = 15,
    freq: str = "daily",
    past_periods_to_show: int | None = 4,
    value_col: str = "y",
) -> DataFrame:
    """Forecast every series of ``(*keys, ds, value_col)`` with a min/max band.

    Output ``(*keys, ds, yhat, yhat_lower, yhat_upper, real)``: the last
    ``past_periods_to_show`` history periods (all when None) and the next
    ``periods`` period ends; ``real`` is the observed value on history rows
    and NULL in the future.  Forecast and bounds are floored at 0 and rounded
    to 2 places, so ``0 <= yhat_lower <= yhat <= yhat_upper``.  Rows with a
    NULL date or value are ignored; a series with fewer than 2 periods gives
    no rows.
    """
    if periods < 1:
        raise ValueError("periods must be at least 1")
    key_fields = [series.schema[k] for k in keys]
    out_schema = T.StructType(
        [T.StructField(f.name, f.dataType, True) for f in key_fields]
        + [
            T.StructField("ds", T.DateType()),
            T.StructField("yhat", T.DoubleType()),
            T.StructField("yhat_lower", T.DoubleType()),
            T.StructField("yhat_upper", T.DoubleType()),
            T.StructField("real", T.DoubleType()),
        ]
    )
    names = [f.name for f in out_schema.fields]

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.dropna(subset=["ds", "y"]).sort_values("ds")
        if len(pdf) < 2:
            return _empty(names)
        pred = _finish(fit_predict(pdf["ds"], pdf["y"], periods, freq))
        hist_vals = pdf["y"].astype("float64").to_numpy()
        pred["real"] = np.concatenate([hist_vals, np.full(periods, np.nan)])
        hist = pred[pred["is_history"]]
        if past_periods_to_show is not None:
            hist = hist.tail(past_periods_to_show)
        out = pd.concat([hist, pred[~pred["is_history"]]], ignore_index=True)
        for k in keys:
            out[k] = pdf[k].iloc[0]
        out["real"] = out["real"].astype("float64")
        return out[names]

    prepared = series.select(*keys, "ds", F.col(value_col).cast("double").alias("y"))
    return prepared.groupBy(*keys).applyInPandas(fit, schema=out_schema)


def forecast_backtest(series: DataFrame, keys: list[str], holdout: int = 8, min_periods: int = 20, freq: str = "weekly") -> DataFrame:
    """Refit each series without its last ``holdout`` periods and score the
    forecast of those periods: totals, WAPE and band coverage.  Series with
    fewer than ``min_periods`` periods are skipped."""
    key_fields = [series.schema[k] for k in keys]
    out_schema = T.StructType(
        [T.StructField(f.name, f.dataType, True) for f in key_fields]
        + [
            T.StructField("actual_total", T.DoubleType()),
            T.StructField("forecast_total", T.DoubleType()),
            T.StructField("wape", T.DoubleType()),
            T.StructField("coverage", T.DoubleType()),
        ]
    )
    names = [f.name for f in out_schema.fields]

    def score(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.dropna(subset=["ds", "y"]).sort_values("ds")
        if len(pdf) < max(min_periods, holdout + 2):
            return _empty(names)
        train, test = pdf.iloc[:-holdout], pdf.iloc[-holdout:]
        pred = _finish(fit_predict(train["ds"], train["y"], holdout, freq))
        fut = pred[~pred["is_history"]].reset_index(drop=True)
        actual = test["y"].astype("float64").to_numpy()
        yhat = fut["yhat"].to_numpy()
        actual_total = float(actual.sum())
        wape = float(np.abs(actual - yhat).sum() / actual_total) if actual_total != 0 else None
        inside = (fut["yhat_lower"].to_numpy() <= actual) & (actual <= fut["yhat_upper"].to_numpy())
        row = {k: pdf[k].iloc[0] for k in keys}
        row.update(
            actual_total=actual_total,
            forecast_total=float(yhat.sum()),
            wape=wape,
            coverage=float(inside.mean()),
        )
        return pd.DataFrame([row])[names]

    prepared = series.select(*keys, "ds", F.col("y").cast("double").alias("y"))
    return prepared.groupBy(*keys).applyInPandas(score, schema=out_schema)


def seasonal_trend_forecast(series: DataFrame, periods: int = 15) -> DataFrame:
    """Weekly forecast per store from an OLS trend plus the mean residual of
    the ISO week of the year, in Spark SQL functions only.

    ``series`` holds ``(store_id, ds, y)`` with ``ds`` on Sundays.  ``t`` is
    weeks since the store's first ``ds``; ``yhat = max(a + b*t + s(week), 0)``
    on every history week and the next ``periods`` Sundays.
    """
    s = series.select("store_id", "ds", F.col("y").cast("double").alias("y"))
    first = s.groupBy("store_id").agg(F.min("ds").alias("first_ds"), F.max("ds").alias("last_ds"), F.count("*").alias("n"))
    s = s.join(first.filter(F.col("n") >= 2), "store_id")
    s = s.withColumn("t", (F.datediff("ds", "first_ds") / F.lit(7.0)))
    fit = s.groupBy("store_id").agg(F.regr_intercept("y", "t").alias("a"), F.regr_slope("y", "t").alias("b"))
    resid = s.join(fit, "store_id").withColumn("r", F.col("y") - (F.col("a") + F.col("b") * F.col("t")))
    season = resid.groupBy("store_id", F.weekofyear("ds").alias("week")).agg(F.avg("r").alias("s"))
    future = first.filter(F.col("n") >= 2).select(
        "store_id",
        "first_ds",
        F.explode(F.sequence(F.date_add("last_ds", 7), F.date_add("last_ds", 7 * periods), F.expr("INTERVAL 7 DAY"))).alias("ds"),
    ).select("store_id", "ds", F.lit(None).cast("double").alias("y"), (F.datediff("ds", "first_ds") / F.lit(7.0)).alias("t"))
    rows = s.select("store_id", "ds", "y", "t").unionByName(future)
    rows = rows.withColumn("week", F.weekofyear("ds")).join(fit, "store_id").join(season, ["store_id", "week"], "left")
    yhat = F.greatest(F.col("a") + F.col("b") * F.col("t") + F.coalesce(F.col("s"), F.lit(0.0)), F.lit(0.0))
    return rows.select("store_id", "ds", yhat.alias("yhat"), F.col("y").alias("real"))


def overview_window(forecast: DataFrame, week_bounds: DataFrame, past: int = 4, future: int = 5) -> DataFrame:
    """Rows of the overview chart: from three weeks before the latest complete
    week's Monday, the ``past`` latest rows with an actual and the ``future``
    earliest rows without one."""
    start = F.date_sub(F.col("week_start"), 21)
    rows = forecast.join(week_bounds.select("store_id", "week_start"), "store_id").filter(F.col("ds") >= start)
    rows = rows.withColumn("has_actual", F.col("real").isNotNull())
    w = Window.partitionBy("store_id", "has_actual")
    rn = F.when(
        F.col("has_actual"), F.row_number().over(w.orderBy(F.desc("ds")))
    ).otherwise(F.row_number().over(w.orderBy(F.asc("ds"))))
    rows = rows.withColumn("__rn", rn)
    kept = rows.filter((F.col("has_actual") & (F.col("__rn") <= past)) | (~F.col("has_actual") & (F.col("__rn") <= future)))
    return kept.select("store_id", "ds", "has_actual", "real", "yhat", "yhat_lower", "yhat_upper")


__all__ = [
    "fit_predict",
    "forecast_backtest",
    "forecast_series",
    "overview_window",
    "seasonal_trend_forecast",
]


def spans_around_today(daily: DataFrame, past_spans: int = 4, periods: int = 5, custom_days: int = 10) -> DataFrame:
    """A daily forecast by day, week, month and ``custom_days``, for each store's
    last ``past_spans`` spans of history and next ``periods`` periods.

    ``daily`` holds all history (``real`` not NULL) and at least as many days
    ahead as the longest horizon.  Past and future are grouped apart, so a period
    that both share appears twice.
    """
    grains = ("day", "week", "month", "custom")
    last = F.max(F.when(F.col("real").isNotNull(), F.col("ds"))).over(Window.partitionBy("store_id"))
    dated = daily.withColumn("last", last).withColumn("is_future", F.col("ds") > F.col("last"))

    def label(grain: str) -> Column:
        start = lookback_start("last", grain, custom_days, past_spans)
        until = F.date_add("last", horizon_days(grain, periods, custom_days))
        return F.when(F.col("ds").between(start, until), F.struct(F.lit(grain).alias("group_by"), period_start("ds", grain, custom_days, start).alias("period_start")))

    rows = dated.select("*", F.explode(F.array(*[label(grain) for grain in grains])).alias("span")).filter("span is not null")
    sums = rows.groupBy("store_id", "span.group_by", "is_future", "span.period_start").agg(
        F.sum("yhat").alias("forecast"), F.sum("yhat_lower").alias("min"), F.sum("yhat_upper").alias("max"), F.sum(F.when(~F.col("is_future"), F.col("real"))).alias("real")
    )
    place = F.row_number().over(Window.partitionBy("store_id", "group_by", "is_future").orderBy("period_start"))
    return sums.withColumn("__place", place).filter(~F.col("is_future") | (F.col("__place") <= periods)).drop("__place")
