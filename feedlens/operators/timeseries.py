"""Activity time series, seasonal decomposition and approximate audiences.

Series are reduced by Spark to one value per period (day or hour) and
segment; gaps become explicit zeros by joining onto a generated calendar;
each series is then decomposed in one task by ``applyInPandas``.
"""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens.functions import columns as C
from feedlens.functions.stl import STLParams, stl
from feedlens.session import ship_library


#: Sketches have 2**14 registers: a relative standard error of about 0.7 %.
SKETCH_LOG_SIZE = 14


def daily_activity_series(feed: DataFrame, as_of="2025-05-04") -> DataFrame:
    """Distinct users and posts per UTC date before ``as_of``."""
    before = dt.datetime.combine(C.as_date(as_of), dt.time())
    return (
        feed.where(F.col("time") < C.lit_ts(before))
        .groupBy(C.utc_date("time").alias("day"))
        .agg(F.count_distinct("user_id").alias("users"), F.count_distinct("post_id").alias("posts"))
    )


def hourly_activity_series(feed: DataFrame) -> DataFrame:
    """Distinct users per UTC clock hour."""
    return feed.groupBy(C.hour_start("time").alias("hour")).agg(F.count_distinct("user_id").alias("users"))


def hour_of_day_profile(feed: DataFrame) -> DataFrame:
    """Mean active users and mean new posts per clock hour, by hour of day.

    A post is new in the clock hour of its first row; active hours where no
    post is new count as 0 in the mean.
    """
    hour = C.hour_start("time")
    active = feed.groupBy(hour.alias("hour")).agg(F.count_distinct("user_id").alias("users"))
    first_seen = feed.groupBy("post_id").agg(F.min(hour).alias("hour"))
    new_posts = first_seen.groupBy("hour").agg(F.count("*").alias("new_posts"))
    joined = active.join(new_posts, on="hour", how="left")
    return joined.groupBy(F.hour("hour").alias("hour_of_day")).agg(
        F.avg("users").alias("mean_users"),
        F.avg(F.coalesce(F.col("new_posts"), F.lit(0))).alias("mean_new_posts"),
    )


def approx_distinct(df: DataFrame, keys: list[str], column: str, name: str) -> DataFrame:
    """Distinct ``column`` per key, estimated by one mergeable sketch per key.

    A sketch lists its first values before it turns to registers, so small
    groups are exact.  Sketches are merged map-side, so a large group never has
    to meet in one task.
    """
    return df.groupBy(*keys).agg(F.hll_sketch_estimate(F.hll_sketch_agg(column, SKETCH_LOG_SIZE)).alias(name))


def approx_daily_users(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Estimated daily feed users and senders."""
    users = feed.select(F.lit("feed").alias("product"), "user_id", "time").unionByName(
        messages.select(F.lit("messenger").alias("product"), "user_id", "time")
    )
    days = users.select("product", "user_id", C.utc_date("time").alias("day"))
    return approx_distinct(days, ["product", "day"], "user_id", "users")


def approx_post_reach(feed: DataFrame) -> DataFrame:
    """Estimated number of distinct viewers per post."""
    return approx_distinct(feed.where(C.is_view()), ["post_id"], "user_id", "reach")


def fill_series(series: DataFrame, time_col: str, value_col: str, step: str, keys: list[str] = (),
                lo=None, hi=None) -> DataFrame:
    """Every period from ``lo`` to ``hi`` for every key, gaps as 0.

    ``lo`` and ``hi`` default to the first and last period of the whole
    series; they enter the plan as scalar subqueries.
    """
    keys = list(keys)
    if lo is None:
        lo = series.select(F.min(time_col)).scalar()
    if hi is None:
        hi = series.select(F.max(time_col)).scalar()
    groups = series.select(*keys).distinct() if keys else series.sparkSession.range(1)
    calendar = groups.select(*keys, F.explode(F.sequence(lo, hi, F.expr(f"INTERVAL 1 {step}"))).alias(time_col))
    cal = calendar.alias("cal")
    obs = series.select(*keys, time_col, value_col).alias("obs")
    cond = [F.col(f"cal.{time_col}") == F.col(f"obs.{time_col}")]
    cond += [F.col(f"cal.{k}").eqNullSafe(F.col(f"obs.{k}")) for k in keys]
    joined = cal.join(obs, on=cond, how="left")
    return joined.select(
        *[F.col(f"cal.{k}").alias(k) for k in keys],
        F.col(f"cal.{time_col}").alias(time_col),
        F.coalesce(F.col(f"obs.{value_col}"), F.lit(0)).cast("double").alias(value_col),
    )


def decompose(series: DataFrame, time_col: str, value_col: str, params: STLParams, keys: list[str] = ()) -> DataFrame:
    """STL of every series (one per key) in its own task."""
    keys = list(keys)
    key_fields = [f for f in series.schema.fields if f.name in keys]
    time_field = series.schema[time_col]
    schema = T.StructType(
        key_fields
        + [T.StructField(time_col, time_field.dataType)]
        + [T.StructField(c, T.DoubleType()) for c in ("observed", "trend", "seasonal", "resid")]
    )

    ship_library()

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(time_col)
        parts = stl(pdf[value_col].to_numpy(dtype=float), params)
        out = pdf[keys + [time_col]].reset_index(drop=True)
        for name in ("observed", "trend", "seasonal", "resid"):
            out[name] = parts[name]
        return out

    if keys:
        # Series are tiny once reduced, so adaptive execution would pack them all
        # into one task; an explicit repartition by key keeps one series per slot.
        spread = series.repartition(series.sparkSession.sparkContext.defaultParallelism, *keys)
        return spread.groupBy(*keys).applyInPandas(run, schema)
    # A single series: one group holding the whole (short) series.
    return series.groupBy(F.lit(0).alias("_all")).applyInPandas(lambda pdf: run(pdf.drop(columns="_all", errors="ignore")), schema)


def stl_daily_users(feed: DataFrame, as_of="2025-05-04", params: STLParams = STLParams(period=7, trend=15, low_pass=9)) -> DataFrame:
    """Robust STL of daily active users with a weekly season."""
    series = fill_series(daily_activity_series(feed, as_of), "day", "users", "DAY")
    return decompose(series, "day", "users", params)


def segment_hourly_stl(feed: DataFrame, segment: str = "country",
                       params: STLParams = STLParams(period=24, trend=47, low_pass=25)) -> DataFrame:
    """Robust STL of hourly active users of every segment, from the log's first to last hour."""
    hour = C.hour_start("time")
    series = feed.groupBy(segment, hour.alias("hour")).agg(F.count_distinct("user_id").alias("users"))
    lo = feed.select(F.min(hour)).scalar()
    hi = feed.select(F.max(hour)).scalar()
    full = fill_series(series, "hour", "users", "HOUR", keys=[segment], lo=lo, hi=hi)
    return decompose(full, "hour", "users", params, keys=[segment])
