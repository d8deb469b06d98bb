"""New-user cohorts, retention, and diagnosis of a day with an activity drop.

A user's start day is the UTC date of their earliest feed row over the whole
log, so cohorts are defined on full history even when only a few weeks are
measured.  User-days are built once; the start day comes from a window over
the user's own user-days (at most one row per active day), so the log is
scanned once per analysis.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions import columns as C

SEGMENTS = ("all", "ads", "organic")


def cohort_retention(
    feed: DataFrame, start_from="2025-04-06", start_to="2025-04-12", day_before="2025-04-27", first_days: DataFrame | None = None
) -> DataFrame:
    """Active members per cohort, day and segment ('all', 'ads', 'organic'), with base and percent.

    Start days come from ``first_days`` (user_id, start_day) if given, else from a
    per-user minimum over the whole log (combined map-side, one row per user); only the measured days' user-days are
    built and joined to the cohort members.  base is the largest count of
    the cohort and segment over its days; a segment nobody of the cohort is
    in on an active day counts 0.
    """
    first, last = C.as_date(start_from), C.as_date(start_to)
    stop = C.as_date(day_before)
    cohorts = (start_days(feed) if first_days is None else first_days).where(F.col("start_day").between(C.lit_date(first), C.lit_date(last)))
    measured = feed.where(C.day_range("time", first, stop - dt.timedelta(days=1)))
    days = measured.groupBy("user_id", C.utc_date("time").alias("day")).agg(
        (F.count_if(F.col("source") == "ads") > 0).alias("ads"),
        (F.count_if(F.col("source") == "organic") > 0).alias("organic"),
    )
    members = days.join(cohorts, on="user_id", how="inner").where(F.col("day") >= F.col("start_day"))
    per_day = members.groupBy("start_day", "day").agg(
        F.count("*").alias("all"), F.count_if("ads").alias("ads"), F.count_if("organic").alias("organic")
    )
    cells = F.array(*[F.struct(F.lit(s).alias("segment"), F.col(s).alias("users")) for s in SEGMENTS])
    long = per_day.select("start_day", "day", F.inline(cells))
    # Cohort x day x segment rows: bounded by the number of cohort days squared.
    base = F.max("users").over(Window.partitionBy("start_day", "segment"))
    return long.select("start_day", "day", "segment", "users", base.alias("base")).withColumn(
        "pct", C.percent("users", "base")
    )


def retention_matrix(retention: DataFrame, days: int = 21, value: str = "pct", segment: str = "all") -> DataFrame:
    """One row per cohort, columns day_0 .. day_{days-1} holding ``value`` ('pct' or 'users') of a segment."""
    if value not in ("pct", "users"):
        raise ValueError("value must be 'pct' or 'users'")
    rows = retention.where(F.col("segment") == segment).withColumn("k", F.datediff("day", "start_day"))
    wide = rows.groupBy("start_day").pivot("k", list(range(days))).agg(F.first(value))
    return wide.select("start_day", *[F.col(str(k)).cast("double").alias(f"day_{k}") for k in range(days)])


def retention_gap(retention: DataFrame, a: str = "organic", b: str = "ads") -> DataFrame:
    """pct of segment a minus segment b per cohort day, and its mean over the cohort's days."""
    pair = retention.where(F.col("segment").isin(a, b)).groupBy("start_day", "day").agg(
        F.max(F.when(F.col("segment") == a, F.col("pct"))).alias("_a"),
        F.max(F.when(F.col("segment") == b, F.col("pct"))).alias("_b"),
        F.count_if(F.col("segment") == a).alias("_na"),
        F.count_if(F.col("segment") == b).alias("_nb"),
    )
    pair = pair.where((F.col("_na") > 0) & (F.col("_nb") > 0)).withColumn("gap", F.col("_a") - F.col("_b"))
    return pair.select("start_day", "day", "gap", F.avg("gap").over(Window.partitionBy("start_day")).alias("mean_gap"))


def n_day_retention(retention: DataFrame, n: int = 14) -> DataFrame:
    """Per cohort and segment with a base: members active exactly n days after the start."""
    bases = retention.groupBy("start_day", "segment").agg(F.max("base").alias("base")).where(F.col("base") > 0)
    on_day = retention.where(F.col("day") == F.date_add("start_day", n)).select("start_day", "segment", F.col("users").alias("_u"))
    out = bases.join(on_day, on=["start_day", "segment"], how="left")
    users = F.coalesce(F.col("_u"), F.lit(0)).cast("long")
    return out.select("start_day", "segment", "base", users.alias("users"), C.percent(users, "base").alias("pct"))


def start_days(feed: DataFrame) -> DataFrame:
    """Each user's first UTC date over the whole log (partial aggregation before the shuffle)."""
    return feed.groupBy("user_id").agg(F.min(C.utc_date("time")).alias("start_day"))


def cohort_engagement(
    feed: DataFrame, campaign_day="2025-04-08", control_day="2025-04-01", horizon: int = 7, source: str = "ads",
    first_days: DataFrame | None = None,
) -> DataFrame:
    """First-days engagement of two cohorts measured on rows of one acquisition source."""
    days = {C.as_date(campaign_day): "campaign-sourced", C.as_date(control_day): "non-campaign control"}
    members = (start_days(feed) if first_days is None else first_days).where(F.col("start_day").isin(*[C.lit_date(d) for d in days]))
    lo, hi = min(days), max(days) + dt.timedelta(days=horizon)
    measured = feed.where(C.day_range("time", lo, hi) & (F.col("source") == source))
    per_user_day = measured.groupBy("user_id", C.utc_date("time").alias("day")).agg(
        C.likes().alias("likes"), C.views().alias("views"), F.count_distinct("post_id").alias("posts")
    )
    joined = per_user_day.join(members, on="user_id", how="inner").withColumn("day_n", F.datediff("day", "start_day"))
    joined = joined.where(F.col("day_n").between(0, horizon))
    per = joined.groupBy("start_day", "day_n").agg(
        F.count("*").alias("users"),
        F.sum("likes").alias("likes"),
        F.sum("views").alias("views"),
        F.sum("posts").alias("unique_views"),
    )
    label = None
    for d, name in days.items():
        cond = F.col("start_day") == C.lit_date(d)
        label = F.when(cond, F.lit(name)) if label is None else label.when(cond, F.lit(name))
    base = F.max("users").over(Window.partitionBy("start_day"))
    return per.select(
        label.alias("label"), "start_day", F.col("day_n").cast("int"), "users", base.alias("base"),
        "likes", "views", "unique_views",
        C.ratio("likes", "users").alias("likes_per_user"),
        C.ratio("unique_views", "users").alias("views_per_user"),
        C.ratio("likes", "views").alias("ctr"),
    )


TUPLE = ["gender", "os", "country", "city", "source", "age_group"]


def drop_groups(feed: DataFrame, drop_day="2025-04-15", after_day="2025-04-16") -> DataFrame:
    """Users active on the drop day against users back the day after but absent on it.

    Each user gets one row per attribute tuple shown anywhere in the log,
    with that tuple's first date; rows whose first date is the measured day
    are dropped.
    """
    drop, after = C.as_date(drop_day), C.as_date(after_day)
    two_days = feed.where(C.day_range("time", drop, drop) | C.day_range("time", after, after))
    per_day = two_days.groupBy("user_id", C.utc_date("time").alias("day")).agg(
        C.likes().alias("likes"), C.views().alias("views")
    )
    on_drop = per_day.where(F.col("day") == C.lit_date(drop))
    control = per_day.where(F.col("day") == C.lit_date(after)).join(on_drop.select("user_id"), on="user_id", how="left_anti")
    groups = on_drop.withColumn("grp", F.lit("on_drop")).unionByName(control.withColumn("grp", F.lit("control")))
    tuples = feed.groupBy(
        "user_id", "gender", "os", "country", "city", "source", C.band("age", C.RETENTION_AGE_BANDS).alias("age_group")
    ).agg(F.min(C.utc_date("time")).alias("start_day"))
    rows = groups.join(tuples, on="user_id", how="inner").where(F.col("start_day") != F.col("day"))
    return rows.select("user_id", "grp", "likes", "views", "start_day", "gender", "os", "country", "city", "age_group", "source")


def group_activity(groups: DataFrame) -> DataFrame:
    out = groups.groupBy("grp").agg(F.count("*").alias("rows"), F.sum("likes").alias("_l"), F.sum("views").alias("_v"))
    return out.select("grp", "rows", C.ratio("_l", "rows").alias("likes_per_user"), C.ratio("_v", "rows").alias("views_per_user"))


def group_composition(groups: DataFrame) -> DataFrame:
    """Percent of each group's rows per value of gender, os, source, age group and start day."""
    values = {
        "gender": F.col("gender").cast("string"),
        "os": F.col("os"),
        "source": F.col("source"),
        "age_group": F.col("age_group"),
        "start_day": F.date_format("start_day", "yyyy-MM-dd"),
    }
    cells = F.array(*[F.struct(F.lit(d).alias("dimension"), v.alias("value")) for d, v in values.items()])
    long = groups.select("grp", F.inline(cells))
    counts = long.groupBy("grp", "dimension", "value").agg(F.count("*").alias("n"))
    total = F.sum("n").over(Window.partitionBy("grp", "dimension"))
    return counts.select("grp", "dimension", "value", "n", C.percent("n", total).alias("pct"))


def _shift(groups: DataFrame, column: str) -> DataFrame:
    """Rows per value and group, as counts and as percent of all rows of the group."""
    control_rows = groups.where(F.col("grp") == "control").select(F.count("*")).scalar()
    drop_rows = groups.where(F.col("grp") == "on_drop").select(F.count("*")).scalar()
    counts = groups.groupBy(column).agg(
        F.count_if(F.col("grp") == "control").alias("control_n"),
        F.count_if(F.col("grp") == "on_drop").alias("on_drop_n"),
    )
    return counts.select(
        column, "control_n", "on_drop_n",
        C.percent("control_n", control_rows).alias("control_pct"),
        C.percent("on_drop_n", drop_rows).alias("on_drop_pct"),
    ).withColumn("delta_pct", F.col("on_drop_pct") - F.col("control_pct"))


def country_shift(groups: DataFrame) -> DataFrame:
    """Each country's share of both groups and the change (null a country of its own)."""
    return _shift(groups, "country")


def city_shift(groups: DataFrame, min_delta: float = 0.1, keep_one_sided: bool = False) -> DataFrame:
    """Cities present in both groups whose share moved by more than ``min_delta`` points."""
    out = _shift(groups, "city").where(F.col("city").isNotNull())
    if not keep_one_sided:
        out = out.where((F.col("control_n") > 0) & (F.col("on_drop_n") > 0))
    return out.where(F.abs("delta_pct") > min_delta).withColumn("delta_n", F.col("on_drop_n") - F.col("control_n"))
