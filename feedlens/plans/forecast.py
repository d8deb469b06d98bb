"""Capacity forecast of daily active users and the measured effect of a campaign."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from feedlens.functions import columns as C
from feedlens.operators import forecast
from feedlens.sources import tables


def activity_forecast(spark: SparkSession, folder: str, last_day: str = "2025-05-03", horizon: int = 28) -> DataFrame:
    """Daily active users of feed and messenger forecast ``horizon`` days past ``last_day``, with 95 % bounds."""
    series = forecast.daily_users(tables.feed_actions(spark, folder), tables.message_actions(spark, folder), last_day)
    return forecast.forecast_series(series, "product", horizon)


def campaign_impact(spark: SparkSession, folder: str, campaign_start: str = "2025-04-08", post_days: int = 14,
                    pre_days: int = 37) -> DataFrame:
    """Daily and cumulative effect of the campaign on ads-sourced active users.

    The counterfactual comes from the ``pre_days`` days before the campaign,
    with organic active users as the untreated control series.
    """
    start = C.as_date(campaign_start)
    series = forecast.campaign_series(
        tables.feed_actions(spark, folder), start - dt.timedelta(days=pre_days), start + dt.timedelta(days=post_days - 1)
    )
    return forecast.counterfactual(series, start, post_days)
