"""Forecasts of daily activity and the measured effect of a campaign.

Spark reduces the logs to short daily series (one value per day and
segment); each series is fitted in one task by ``applyInPandas``.

* ``forecast_series``: robust STL of the history, a straight line through the
  recent trend, the last weekly cycle of the seasonal part repeated, and an
  interval from the spread of the one-week-ahead errors of the same method on
  the history.
* ``counterfactual``: a counterfactual for a campaign window from a linear
  model fitted before the campaign, of the treated series on an untreated
  control series and day-of-week effects (or on the treated series' own
  forecast without a control), and the daily and cumulative effect of actual
  minus counterfactual.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens.functions import columns as C
from feedlens.functions.stl import STLParams, stl
from feedlens.session import ship_library

Z95 = 1.959963984540054


def _line_forecast(y: np.ndarray, horizon: int, period: int, trend_days: int) -> np.ndarray:
    parts = stl(y, STLParams(period=period))
    trend = parts["trend"]
    k = min(trend_days, len(y))
    x = np.arange(len(y) - k, len(y))
    slope, intercept = np.polyfit(x, trend[-k:], 1)
    future = np.arange(len(y), len(y) + horizon)
    season = parts["seasonal"][-period:]
    return intercept + slope * future + np.resize(season, horizon)


def forecast_values(y: np.ndarray, horizon: int, period: int = 7, trend_days: int = 28) -> tuple[np.ndarray, np.ndarray]:
    """(forecast, half-width of the 95 % interval) for ``horizon`` steps after ``y``."""
    y = np.asarray(y, dtype=float)
    point = _line_forecast(y, horizon, period, trend_days)
    errors = []
    for cut in range(max(3 * period, len(y) - 5 * period), len(y) - period + 1, period):
        pred = _line_forecast(y[:cut], period, period, trend_days)
        errors.extend(y[cut : cut + period] - pred)
    spread = float(np.std(errors, ddof=1)) if len(errors) > 1 else float(np.std(y, ddof=1))
    steps = np.arange(1, horizon + 1)
    return point, Z95 * spread * np.sqrt(np.maximum(1.0, steps / period))


def daily_users(feed: DataFrame, messages: DataFrame, last_day) -> DataFrame:
    """Daily active users per product up to and including ``last_day``, every day present."""
    end = dt.datetime.combine(C.as_date(last_day) + dt.timedelta(days=1), dt.time())
    rows = feed.select(F.lit("feed").alias("product"), "user_id", "time").unionByName(
        messages.select(F.lit("messenger").alias("product"), "user_id", "time")
    )
    return rows.where(F.col("time") < C.lit_ts(end)).groupBy("product", C.utc_date("time").alias("day")).agg(
        F.count_distinct("user_id").cast("double").alias("users")
    )


def forecast_series(series: DataFrame, key: str, horizon: int = 28, period: int = 7) -> DataFrame:
    """Forecast every series (key, day, value) ``horizon`` days past its last day."""
    schema = T.StructType(
        [series.schema[key], T.StructField("day", T.DateType()), T.StructField("forecast", T.DoubleType()),
         T.StructField("lower", T.DoubleType()), T.StructField("upper", T.DoubleType())]
    )
    value = [c for c in series.columns if c not in (key, "day")][0]
    ship_library()

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("day")
        full = pd.date_range(pdf.day.min(), pdf.day.max(), freq="D")
        y = pdf.set_index(pd.to_datetime(pdf.day))[value].reindex(full, fill_value=0.0).to_numpy()
        point, half = forecast_values(y, horizon, period)
        days = pd.date_range(full[-1] + pd.Timedelta(days=1), periods=horizon, freq="D").date
        return pd.DataFrame({key: pdf[key].iloc[0], "day": days, "forecast": point,
                             "lower": point - half, "upper": point + half})

    return series.groupBy(key).applyInPandas(run, schema)


def campaign_series(feed: DataFrame, first_day, last_day, treated: str = "ads", control: str = "organic") -> DataFrame:
    """Daily active users of the treated and control acquisition sources."""
    rows = feed.where(C.day_range("time", C.as_date(first_day), C.as_date(last_day)))
    return rows.groupBy(C.utc_date("time").alias("day")).agg(
        F.count_distinct(F.when(F.col("source") == treated, F.col("user_id"))).cast("double").alias("treated"),
        F.count_distinct(F.when(F.col("source") == control, F.col("user_id"))).cast("double").alias("control"),
    )


def counterfactual_values(pre_y, pre_x, post_x, pre_days, post_days):
    """Fit treated ~ 1 + control + weekday on the pre-period; predict the post-period."""
    def design(x, days):
        wd = np.array([d.weekday() for d in days])
        dummies = np.stack([(wd == k).astype(float) for k in range(1, 7)], axis=1)
        return np.column_stack([np.ones(len(days)), x, dummies])

    a = design(pre_x, pre_days)
    coef, *_ = np.linalg.lstsq(a, pre_y, rcond=None)
    resid = pre_y - a @ coef
    dof = max(1, len(pre_y) - a.shape[1])
    sigma = float(np.sqrt(resid @ resid / dof))
    return design(post_x, post_days) @ coef, sigma


def counterfactual(series: DataFrame, campaign_start, post_days: int = 14, use_control: bool = True) -> DataFrame:
    """Actual, counterfactual and effect per day of the campaign window (series: day, treated, control)."""
    start = C.as_date(campaign_start)
    ship_library()
    schema = (
        "day date, actual double, predicted double, lower double, upper double, "
        "effect double, cumulative_effect double, relative_effect double"
    )

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.drop(columns="_all").sort_values("day")
        pre = pdf[pdf.day < start]
        post = pdf[(pdf.day >= start) & (pdf.day < start + dt.timedelta(days=post_days))]
        if use_control:
            pred, sigma = counterfactual_values(pre.treated.to_numpy(), pre.control.to_numpy(), post.control.to_numpy(),
                                                list(pre.day), list(post.day))
            half = np.full(len(post), Z95 * sigma)
        else:
            pred, half = forecast_values(pre.treated.to_numpy(), len(post))
        actual = post.treated.to_numpy()
        effect = actual - pred
        cum = np.cumsum(effect)
        return pd.DataFrame({
            "day": list(post.day), "actual": actual, "predicted": pred, "lower": pred - half, "upper": pred + half,
            "effect": effect, "cumulative_effect": cum, "relative_effect": cum / np.cumsum(pred),
        })

    return series.withColumn("_all", F.lit(0)).groupBy("_all").applyInPandas(run, schema)
