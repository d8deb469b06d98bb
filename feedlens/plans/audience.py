"""Audience jobs over both logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions import columns as C
from feedlens.operators import audience, calendar, churn, reach
from feedlens.sources import sinks, tables


def _logs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return tables.feed_actions(spark, folder), tables.message_actions(spark, folder)


def _stored(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Publish a derived table in place of the one of an earlier run."""
    return sinks.publish(df, f"{sinks.output_root(df.sparkSession, folder)}/{name}")


def user_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return audience.user_sessions(*_logs(spark, folder))


def strategic_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """The stored table of active and new users per product and date."""
    return _stored(audience.active_users(*_logs(spark, folder)), folder, "strategic_dashboard")


def user_history(spark: SparkSession, folder: str) -> DataFrame:
    """The stored user dimension with history."""
    return _stored(audience.user_history(*_logs(spark, folder)), folder, "user_history")


def operational_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """The stored table of each day's activity so far, beside the same time a day and a week earlier."""
    return _stored(audience.activity_so_far(*_logs(spark, folder)), folder, "operational_dashboard")


def calendar_path(spark: SparkSession, folder: str) -> str:
    return f"{sinks.output_root(spark, folder)}/active_months"


def extend_calendar(spark: SparkSession, folder: str, feed: DataFrame, messages: DataFrame, target: str | None = None) -> str:
    """Merge rows of the logs into the stored calendar and return its path.

    Takes a new day, rows that arrive late or rows seen before, in any order.
    Only the months that they fall into are rewritten.
    """
    target = target or calendar_path(spark, folder)
    months = sinks.materialize(calendar.active_months(feed, messages), folder)
    if sinks.table_exists(spark, target):
        touched = [r.month for r in months.select("month").distinct().collect()]
        stored = spark.read.parquet(target).where(F.col("month").isin(touched)).select(months.columns)
        # Stored apart first, since a partition can't be read while it is replaced.
        months = sinks.materialize(calendar.merge_months(months, stored), folder)
    sinks.write_partitions(months, target, ["month"], layout="range", range_keys=("product", "user_id"))
    return target


def first_days(spark: SparkSession, calendar_table: str, product: str = "feed") -> DataFrame:
    """Each user's first active date from a stored calendar: (user_id, start_day)."""
    return calendar.first_days(spark.read.parquet(calendar_table), product)


def user_activity_calendar(
    spark: SparkSession, folder: str, first: str | None = None, last: str | None = None, target: str | None = None
) -> DataFrame:
    """Load the dates from ``first`` to ``last`` (default: all) into the stored calendar and return all of it."""
    feed, messages = (df.where(C.day_range("time", first or "0001-01-01", last or "9999-12-30")) for df in _logs(spark, folder))
    return calendar.user_calendar(spark.read.parquet(extend_calendar(spark, folder, feed, messages, target)))


SPAN = {"first": "2025-03-02", "last": "2025-05-03"}


def store_daily_audiences(spark: SparkSession, folder: str, first: str, last: str) -> str:
    """Store the audience sketches of each date; a rerun replaces its dates.  Returns the table's path."""
    path = f"{sinks.output_root(spark, folder)}/daily_audiences"
    feed, messages = (df.where(C.day_range("time", first, last)) for df in _logs(spark, folder))
    sinks.write_partitions(reach.daily_audiences(feed, messages), path, ["day"])
    return path


def audience_overlap(spark: SparkSession, folder: str, first: str = SPAN["first"], last: str = SPAN["last"]) -> DataFrame:
    """How many users each product, both and either reached over every run of whole weeks, by segment."""
    stored = spark.read.parquet(store_daily_audiences(spark, folder, first, last))
    return reach.audience_overlap(stored, first, last)


def store_daily_engagement(spark: SparkSession, folder: str, first: str, last: str) -> str:
    """Store the distribution of views per user of each date; a rerun replaces its dates.  Returns the table's path."""
    path = f"{sinks.output_root(spark, folder)}/daily_engagement"
    feed = tables.feed_actions(spark, folder).where(C.day_range("time", first, last))
    sinks.write_partitions(reach.daily_engagement(feed), path, ["day"])
    return path


def engagement_quantiles(spark: SparkSession, folder: str, first: str = SPAN["first"], last: str = SPAN["last"]) -> DataFrame:
    """Quantiles of daily views per active user over every run of whole weeks, by acquisition source."""
    stored = spark.read.parquet(store_daily_engagement(spark, folder, first, last))
    return reach.engagement_quantiles(stored, first, last)


def churn_risk(spark: SparkSession, folder: str, as_of: str = "2025-04-27") -> DataFrame:
    """Each active feed user's risk of staying away in the week from ``as_of`` on."""
    return churn.churn_risk(*_logs(spark, folder), as_of)
