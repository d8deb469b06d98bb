"""Audiences and engagement over any run of weeks, from stored daily sketches.

The logs are read once per date.  A date's sketches merge into those of any
range, so a new range costs no further scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.functions import columns as C

DIMENSIONS = ("gender", "os", "source", "country", "city")
#: Sketches hold up to 2**15 users exactly; above, the relative standard error is about 0.6 %.
AUDIENCE_LOG_SIZE = 15
#: Gives ranks within about 0.4 %.
QUANTILE_SIZE = 800
QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9, "p99": 0.99}


def daily_audiences(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Sketches of the users of each product by date, dimension and segment: day, dimension, segment, feed, messenger."""
    attributes = [F.col(d).cast("string").alias(d) for d in DIMENSIONS]
    users = feed.select(F.lit(True).alias("in_feed"), "user_id", C.utc_date("time").alias("day"), *attributes)
    users = users.unionByName(messages.select(F.lit(False).alias("in_feed"), "user_id", C.utc_date("time").alias("day"), *attributes)).distinct()
    cells = [F.struct(F.lit("all").alias("dimension"), F.lit(None).cast("string").alias("segment"))]
    cells += [F.struct(F.lit(d).alias("dimension"), F.col(d).alias("segment")) for d in DIMENSIONS]
    sketches = [
        F.theta_sketch_agg(F.when(member, F.col("user_id")), AUDIENCE_LOG_SIZE).alias(name)
        for name, member in (("feed", F.col("in_feed")), ("messenger", ~F.col("in_feed")))
    ]
    return users.select("day", "user_id", "in_feed", F.inline(F.array(*cells))).groupBy("day", "dimension", "segment").agg(*sketches)


def _week_ranges(week: Column, first: str, last: str) -> Column:
    """All runs of whole weeks from ``first`` to ``last`` that hold ``week``: an array of (from_day, to_day)."""
    start, end = C.as_date(first), C.as_date(last)
    start += dt.timedelta(days=-start.isoweekday() % 7)
    weeks = [start + dt.timedelta(days=7 * i) for i in range(((end - start).days + 1) // 7)]
    ranges = [
        F.struct(C.lit_date(a).alias("from_day"), C.lit_date(b + dt.timedelta(days=6)).alias("to_day")) for i, a in enumerate(weeks) for b in weeks[i:]
    ]
    return F.filter(F.array(*ranges), lambda r: week.between(r["from_day"], r["to_day"]))


def _over_ranges(daily: DataFrame, keys: list[str], merged: list[Column], first: str, last: str) -> DataFrame:
    """Merge days into weeks, and weeks into every run of them."""
    weeks = daily.groupBy(C.week_start("day").alias("week"), *keys).agg(*merged)
    rest = [c for c in weeks.columns if c != "week"]
    return weeks.select(F.inline(_week_ranges(F.col("week"), first, last)), *rest).groupBy("from_day", "to_day", *keys).agg(*merged)


def audience_overlap(daily: DataFrame, first: str, last: str) -> DataFrame:
    """Users reached by the feed, the messenger, both and either in every run of whole weeks, by segment."""
    merged = [F.theta_union_agg(c, AUDIENCE_LOG_SIZE).alias(c) for c in ("feed", "messenger")]
    ranges = _over_ranges(daily, ["dimension", "segment"], merged, first, last)

    def users(sketch: Column) -> Column:
        return F.theta_sketch_estimate(sketch).cast("long")

    return ranges.select(
        "from_day",
        "to_day",
        "dimension",
        "segment",
        users(F.col("feed")).alias("feed_users"),
        users(F.col("messenger")).alias("messenger_users"),
        users(F.theta_intersection("feed", "messenger")).alias("both_users"),
        users(F.theta_union("feed", "messenger", AUDIENCE_LOG_SIZE)).alias("any_users"),
    )


def daily_engagement(feed: DataFrame) -> DataFrame:
    """Distribution of views per active user by date and source: day, source, n, views (a sketch)."""
    users = feed.groupBy(C.utc_date("time").alias("day"), "user_id").agg(C.views().alias("views"), F.max("source").alias("source"))
    return users.groupBy("day", "source").agg(F.count("*").alias("n"), F.kll_sketch_agg_bigint("views", QUANTILE_SIZE).alias("views"))


def engagement_quantiles(daily: DataFrame, first: str, last: str) -> DataFrame:
    """Quantiles of daily views per active user in every run of whole weeks, by source."""
    merged = [F.sum("n").alias("n"), F.kll_merge_agg_bigint("views", QUANTILE_SIZE).alias("views")]
    ranges = _over_ranges(daily, ["source"], merged, first, last)
    found = [F.kll_sketch_get_quantile_bigint("views", F.lit(p)).alias(name) for name, p in QUANTILES.items()]
    return ranges.select("from_day", "to_day", "source", "n", *found)
