"""Daily activity: the user-day table and the dimension cube built from it.

A user-day is one user on one UTC date with feed counters (views, likes) and
messenger counters (messages sent and received, distinct receivers and
senders).  Each log side is reduced to user-days first, then the three sides
are stacked and summed in one aggregation on (event_date, user_id), so no
raw row is joined.  The cube then sums user-days by os, gender and age band in
a single grouping-sets pass.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions import columns as C

MEASURES = ["views", "likes", "messages_received", "messages_sent", "users_received", "users_sent"]
DIMENSIONS = ["os", "gender", "age"]
MISSING = "missing_value"


def _in_days(df: DataFrame, first: dt.date | None, last: dt.date | None) -> DataFrame:
    if first is None and last is None:
        return df
    first = C.as_date(first or dt.date(1, 1, 1))
    last = C.as_date(last or dt.date(9999, 12, 30))
    return df.where(C.day_range("time", first, last))


def user_day_activity(
    feed: DataFrame,
    messages: DataFrame,
    first: dt.date | str | None = None,
    last: dt.date | str | None = None,
) -> DataFrame:
    """One row per UTC date and user with a feed row, a sent or a received message.

    Attributes (os, gender as text, age band) are per attribute the largest
    non-null value of the user's feed rows of the day, else of the sent rows;
    users who only receive have null attributes.  Counters absent on a side
    are 0; a message to oneself counts on both sides.
    """
    feed = _in_days(feed, first, last)
    messages = _in_days(messages, first, last)
    day = C.utc_date("time").alias("event_date")

    feed_days = feed.groupBy(day, "user_id").agg(
        C.views().alias("views"),
        C.likes().alias("likes"),
        F.max("os").alias("f_os"),
        F.max("gender").alias("f_gender"),
        F.max("age").alias("f_age"),
    )
    has_receiver = F.col("receiver_id").isNotNull()
    sent_days = messages.groupBy(day, "user_id").agg(
        F.count_if(has_receiver).alias("messages_sent"),
        F.count_distinct("receiver_id").alias("users_sent"),
        F.max("os").alias("s_os"),
        F.max("gender").alias("s_gender"),
        F.max("age").alias("s_age"),
    )
    received_days = (
        messages.where(has_receiver)
        .groupBy(day, F.col("receiver_id").alias("user_id"))
        .agg(
            F.count("*").alias("messages_received"),
            F.count_distinct("user_id").alias("users_received"),
        )
    )
    stacked = feed_days.unionByName(sent_days, allowMissingColumns=True).unionByName(
        received_days, allowMissingColumns=True
    )
    merged = stacked.groupBy("event_date", "user_id").agg(
        *[F.coalesce(F.sum(m), F.lit(0)).cast("long").alias(m) for m in MEASURES],
        F.coalesce(F.max("f_os"), F.max("s_os")).alias("os"),
        F.coalesce(F.max("f_gender"), F.max("s_gender")).alias("_gender"),
        F.coalesce(F.max("f_age"), F.max("s_age")).alias("_age"),
    )
    return merged.select(
        "event_date",
        "user_id",
        "os",
        F.col("_gender").cast("string").alias("gender"),
        C.band("_age", C.ETL_AGE_BANDS).alias("age"),
        *MEASURES,
    )


def dimension_slices(user_days: DataFrame, dimensions: list[str] = DIMENSIONS) -> DataFrame:
    """Sum the six measures of user-days by each dimension, stacked in long form.

    One grouping-sets pass; the dimension label comes from ``grouping()``, so a
    null value is told apart from the rolled-up column and shown as
    'missing_value'.  ``users_*`` are sums of per-user distinct counts.
    """
    sets = [["event_date", d] for d in dimensions]
    agg = user_days.groupingSets(sets, "event_date", *dimensions).agg(
        *[F.sum(m).cast("long").alias(m) for m in MEASURES],
        *[F.grouping(d).alias(f"_g_{d}") for d in dimensions],
    )
    label = None
    value = None
    for d in dimensions:
        active = F.col(f"_g_{d}") == 0
        label = F.when(active, F.lit(d)) if label is None else label.when(active, F.lit(d))
        v = F.coalesce(F.col(d).cast("string"), F.lit(MISSING))
        value = F.when(active, v) if value is None else value.when(active, v)
    return agg.select("event_date", label.alias("dimension"), value.alias("dimension_value"), *MEASURES)


def daily_activity_cube(feed: DataFrame, messages: DataFrame, day: dt.date | str) -> DataFrame:
    """The cube rows of one UTC day."""
    return dimension_slices(user_day_activity(feed, messages, day, day))


def activity_cube(feed: DataFrame, messages: DataFrame, first: dt.date | str, last: dt.date | str) -> DataFrame:
    """The cube rows of every day from ``first`` to ``last``; user-days never span days."""
    return dimension_slices(user_day_activity(feed, messages, first, last))


def day_sources(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """What the cube of each date is built from, as a text that changes with its rows: event_date, version."""

    def rows(df: DataFrame, *columns: str) -> DataFrame:
        return df.select(C.utc_date("time").alias("event_date"), F.xxhash64("time", "user_id", "os", "gender", "age", *columns).alias("h"))

    every = rows(feed, "action").unionByName(rows(messages, "receiver_id"))
    version = F.concat_ws("-", F.count("*"), F.sum(F.pmod("h", F.lit(1 << 24))))
    return every.where("event_date is not null").groupBy("event_date").agg(version.alias("version"))


def changed_figures(before: DataFrame, after: DataFrame) -> DataFrame:
    """Cube figures that differ: event_date, dimension, dimension_value, measure, before, after; a missing row counts as 0."""

    def figures(cube: DataFrame, name: str) -> DataFrame:
        cells = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias(name)) for m in MEASURES])
        return cube.select("event_date", "dimension", "dimension_value", F.inline(cells))

    both = figures(before, "before").unionByName(figures(after, "after"), allowMissingColumns=True)
    zero = F.lit(0).cast("long")
    sums = [F.coalesce(F.sum(c), zero).alias(c) for c in ("before", "after")]
    return both.groupBy("event_date", "dimension", "dimension_value", "measure").agg(*sums).where("before <> after")
