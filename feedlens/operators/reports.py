"""Daily KPI report and the thirty-day product report panels.

The product panels all start from one table of product user-days: feed and
sent-message activity reduced to (day, user) on each side, joined once on
(day, user_id) and tagged 'feed', 'message' or 'shared'.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions import columns as C
from feedlens.functions import stats


def _days_before(as_of, days: int) -> tuple[dt.date, dt.date]:
    as_of = C.as_date(as_of)
    return as_of - dt.timedelta(days=days), as_of - dt.timedelta(days=1)


def daily_kpis(feed: DataFrame, as_of: dt.date | str, days: int = 7) -> DataFrame:
    """Active users, likes, views and CTR (percent, 2 decimals) per day before ``as_of``."""
    first, last = _days_before(as_of, days)
    out = (
        feed.where(C.day_range("time", first, last))
        .groupBy(C.utc_date("time").alias("day"))
        .agg(
            F.count_distinct("user_id").alias("active_users"),
            C.likes().alias("likes"),
            C.views().alias("views"),
        )
    )
    return out.withColumn("ctr", C.round_half_even(C.percent("likes", "views"), 2))


def kpi_snapshot(feed: DataFrame, day: dt.date | str) -> DataFrame:
    """Four rows (active_users, likes, views, ctr) for one day, with status ok or missing."""
    day = C.as_date(day)
    totals = feed.where(C.day_range("time", day, day)).agg(
        F.count("*").alias("_rows"),
        F.count_distinct("user_id").alias("active_users"),
        C.likes().alias("likes"),
        C.views().alias("views"),
    )
    ctr = C.round_half_even(C.percent("likes", "views"), 2)
    has = F.col("_rows") > 0
    metrics = [
        ("active_users", F.col("active_users").cast("double")),
        ("likes", F.col("likes").cast("double")),
        ("views", F.col("views").cast("double")),
        ("ctr", ctr),
    ]
    cards = F.array(
        *[F.struct(F.lit(m).alias("metric"), F.when(has, v).alias("value")) for m, v in metrics]
    )
    return totals.select(F.inline(cards), F.when(has, "ok").otherwise("missing").alias("status"))


def product_user_days(feed: DataFrame, messages: DataFrame, as_of: dt.date | str, days: int = 30) -> DataFrame:
    """User-days of the last ``days`` days tagged 'feed', 'message' and 'shared' (both).

    Every row carries the user-day's views, likes and messages_sent whatever
    its tag; attributes come from the feed rows for 'feed' and 'shared' and from
    the sent rows for 'message'.  Users who only receive do not appear.
    """
    first, last = _days_before(as_of, days)
    day = C.utc_date("time").alias("day")
    attrs = ["age", "gender", "os", "source"]
    feed_days = (
        feed.where(C.day_range("time", first, last))
        .groupBy(day, "user_id")
        .agg(C.views().alias("views"), C.likes().alias("likes"), *[F.max(a).alias(f"f_{a}") for a in attrs])
    )
    sent_days = (
        messages.where(C.day_range("time", first, last))
        .groupBy(day, "user_id")
        .agg(F.count("*").alias("messages_sent"), *[F.max(a).alias(f"m_{a}") for a in attrs])
    )
    both = feed_days.join(sent_days, on=["day", "user_id"], how="full")
    on_feed = F.col("views").isNotNull()
    on_msg = F.col("messages_sent").isNotNull()

    def tag(name: str, prefix: str, cond):
        return F.when(cond, F.struct(F.lit(name).alias("product"), *[F.col(f"{prefix}{a}").alias(a) for a in attrs]))

    tags = F.filter(
        F.array(tag("feed", "f_", on_feed), tag("message", "m_", on_msg), tag("shared", "f_", on_feed & on_msg)),
        lambda x: x.isNotNull(),
    )
    return both.select(
        "day",
        "user_id",
        F.coalesce("views", F.lit(0)).alias("views"),
        F.coalesce("likes", F.lit(0)).alias("likes"),
        F.coalesce("messages_sent", F.lit(0)).alias("messages_sent"),
        F.explode(tags).alias("_t"),
    ).select("day", "user_id", "_t.product", "_t.age", "_t.gender", "_t.os", "_t.source", "views", "likes", "messages_sent")


def shared_dau_by_os(user_days: DataFrame) -> DataFrame:
    """Users of both products per day and os (null os a group of its own)."""
    return user_days.where(F.col("product") == "shared").groupBy("day", "os").agg(F.count("*").alias("users"))


def product_engagement(user_days: DataFrame) -> DataFrame:
    """Per day and product ('feed', 'shared'): users, views, likes, CTR (percent) and views per user."""
    out = (
        user_days.where(F.col("product").isin("feed", "shared"))
        .groupBy("day", "product")
        .agg(F.count("*").alias("users"), F.sum("views").alias("views"), F.sum("likes").alias("likes"))
    )
    return out.select(
        "day", "product", "users", "views", "likes",
        C.percent("likes", "views").alias("ctr"),
        C.ratio("views", "users").alias("views_per_user"),
    )


def ads_share(user_days: DataFrame) -> DataFrame:
    """Per day and product: user-days from ads and organic, and the ads share in percent."""
    out = user_days.groupBy("day", "product").agg(
        F.count_if(F.col("source") == "ads").alias("ads"),
        F.count_if(F.col("source") == "organic").alias("organic"),
    )
    share = F.when((F.col("ads") > 0) & (F.col("organic") > 0), C.percent("ads", F.col("ads") + F.col("organic")))
    return out.select("day", "product", "ads", "organic", share.alias("ads_pct"))


def age_distribution(user_days: DataFrame, max_age: int = 50) -> DataFrame:
    """User-days per product, gender and age below ``max_age``."""
    return (
        user_days.where(F.col("age") < max_age)
        .groupBy("product", "gender", "age")
        .agg(F.count("*").alias("n"))
    )


def age_density(distribution: DataFrame, grid: int = 100, bandwidth_factor: float = 0.08) -> DataFrame:
    """Gaussian kernel density of age per product and gender on a 100-point grid.

    Works on age counts (at most one row per age), so the cost does not grow
    with the number of user-days: bandwidth h = 0.08 * sample std of the ages
    weighted by count; groups with fewer than two distinct ages are left out.
    """
    return stats.kernel_density(distribution, ["product", "gender"], "age", "n", grid, bandwidth_factor)


def weekly_lifecycle(
    feed: DataFrame, as_of: dt.date | str | None = None, weeks: int | None = 8, first_days: DataFrame | None = None
) -> DataFrame:
    """New, retained and lost (negative) users per Sunday-start week.

    A user's first week comes from ``first_days`` (user_id, start_day) if given,
    else it is the minimum over the whole log (one row per user, combined
    map-side).  Distinct user-weeks are built only for the weeks
    reported and the week before them; one window per user (at most one row
    per week) marks the neighbouring weeks, then one aggregation per week
    counts.  A row exists for week W only when W and W - 7 days both have
    activity; with ``as_of`` only the ``weeks`` closed weeks before it are
    kept (from the Sunday on or before as_of - 7 * weeks days).
    """
    week = C.week_start(C.utc_date("time"))
    rows = feed
    lo = hi = None
    if as_of is not None:
        as_of = C.as_date(as_of)
        last_sunday = as_of - dt.timedelta(days=(as_of.isoweekday() % 7))
        first = as_of - dt.timedelta(days=7 * (weeks or 0))
        lo = first - dt.timedelta(days=(first.isoweekday() % 7))
        hi = last_sunday - dt.timedelta(days=7)
        rows = feed.where(C.day_range("time", lo - dt.timedelta(days=7), hi + dt.timedelta(days=6)))
    if first_days is None:
        firsts = feed.groupBy("user_id").agg(F.min(week).alias("_first_week"))
    else:
        firsts = first_days.select("user_id", C.week_start("start_day").alias("_first_week"))
    user_weeks = rows.select("user_id", week.alias("week")).distinct().join(firsts, on="user_id", how="inner")
    w = Window.partitionBy("user_id").orderBy("week")
    marked = user_weeks.select(
        "user_id",
        "week",
        (F.lag("week").over(w) == F.date_sub("week", 7)).alias("_had_prev"),
        F.coalesce(F.lead("week").over(w) == F.date_add("week", 7), F.lit(False)).alias("_has_next"),
        (F.col("week") == F.col("_first_week")).alias("_first"),
    )
    # Each user-week counts toward its own week and, for the lost users, toward the week after.
    contributions = marked.select(
        F.explode(
            F.array(
                F.struct(
                    F.col("week").alias("week"),
                    F.lit(1).alias("active"),
                    F.col("_first").cast("int").alias("new"),
                    F.coalesce(F.col("_had_prev"), F.lit(False)).cast("int").alias("retained"),
                    F.lit(0).alias("prev_active"),
                    F.lit(0).alias("lost"),
                ),
                F.struct(
                    F.date_add("week", 7).alias("week"),
                    F.lit(0).alias("active"),
                    F.lit(0).alias("new"),
                    F.lit(0).alias("retained"),
                    F.lit(1).alias("prev_active"),
                    (~F.col("_has_next")).cast("int").alias("lost"),
                ),
            )
        ).alias("c")
    ).select("c.*")
    per_week = contributions.groupBy("week").agg(
        F.sum("active").alias("_active"),
        F.sum("prev_active").alias("_prev"),
        F.sum("new").cast("long").alias("new_users"),
        F.sum("retained").cast("long").alias("retained_users"),
        (-F.sum("lost")).cast("long").alias("lost_users"),
    )
    out = per_week.where((F.col("_active") > 0) & (F.col("_prev") > 0))
    if lo is not None:
        out = out.where(F.col("week").between(C.lit_date(lo), C.lit_date(hi)))
    return out.select("week", "new_users", "retained_users", "lost_users")
