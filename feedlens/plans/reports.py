"""Report jobs: the morning KPI report and the thirty-day product report."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions import columns as C
from feedlens.operators import reports
from feedlens.sources import sinks, tables

KPI_AS_OF = "2025-05-04"
PRODUCT_AS_OF = "2025-05-04"


def daily_kpis(spark: SparkSession, folder: str, as_of: str = KPI_AS_OF, days: int = 7) -> DataFrame:
    """Active users, likes, views and CTR for each of the ``days`` days before ``as_of``."""
    return reports.daily_kpis(tables.feed_actions(spark, folder), as_of, days)


def kpi_snapshot(spark: SparkSession, folder: str, day: str = "2025-05-03") -> DataFrame:
    """The one-day KPI card: four metrics with status ok or missing."""
    return reports.kpi_snapshot(tables.feed_actions(spark, folder), day)


def daily_kpi_report(spark: SparkSession, folder: str, as_of: str = KPI_AS_OF, outbox: str | None = None) -> DataFrame:
    """Build the morning report and publish it to the report outbox.

    The seven KPI rows and the snapshot of the last day are written under
    ``report_date = as_of``; a rerun for the same date replaces them.
    Returns the stored KPI rows.
    """
    as_of = C.as_date(as_of)
    outbox = outbox or sinks.output_root(spark, folder) + "/outbox"
    feed = tables.feed_actions(spark, folder)
    rows = reports.daily_kpis(feed, as_of).withColumn("report_date", C.lit_date(as_of))
    snap = reports.kpi_snapshot(feed, as_of - dt.timedelta(days=1)).withColumn("report_date", C.lit_date(as_of))
    sinks.write_partitions(rows, outbox + "/daily_kpis", ["report_date"])
    sinks.write_partitions(snap, outbox + "/kpi_snapshot", ["report_date"])
    stored = spark.read.parquet(outbox + "/daily_kpis")
    return stored.where(F.col("report_date") == C.lit_date(as_of)).select("day", "active_users", "likes", "views", "ctr")


def _user_days(spark: SparkSession, folder: str, as_of: str) -> DataFrame:
    return reports.product_user_days(tables.feed_actions(spark, folder), tables.message_actions(spark, folder), as_of)


def product_user_days(spark: SparkSession, folder: str, as_of: str = PRODUCT_AS_OF) -> DataFrame:
    """Thirty days of user-days tagged feed, message and shared."""
    return _user_days(spark, folder, as_of)


def shared_dau_by_os(spark: SparkSession, folder: str, as_of: str = PRODUCT_AS_OF) -> DataFrame:
    return reports.shared_dau_by_os(_user_days(spark, folder, as_of))


def product_engagement(spark: SparkSession, folder: str, as_of: str = PRODUCT_AS_OF) -> DataFrame:
    return reports.product_engagement(_user_days(spark, folder, as_of))


def ads_share(spark: SparkSession, folder: str, as_of: str = PRODUCT_AS_OF) -> DataFrame:
    return reports.ads_share(_user_days(spark, folder, as_of))


def age_distribution(spark: SparkSession, folder: str, as_of: str = PRODUCT_AS_OF, max_age: int = 50) -> DataFrame:
    return reports.age_distribution(_user_days(spark, folder, as_of), max_age)


def age_density(spark: SparkSession, folder: str, as_of: str = PRODUCT_AS_OF, max_age: int = 50) -> DataFrame:
    return reports.age_density(reports.age_distribution(_user_days(spark, folder, as_of), max_age))


def weekly_lifecycle(spark: SparkSession, folder: str, as_of: str = PRODUCT_AS_OF, weeks: int = 8) -> DataFrame:
    """New, retained and lost feed users for the closed weeks before ``as_of``."""
    return reports.weekly_lifecycle(tables.feed_actions(spark, folder), as_of, weeks)


def product_report(spark: SparkSession, folder: str, as_of: str = PRODUCT_AS_OF, outbox: str | None = None) -> DataFrame:
    """The daily product report: all panels in one long table, published to the outbox.

    The product user-days are computed once and cached for the six panels.
    Each panel row is flattened to (panel, day, key, metric, value) and the
    whole report is stored under ``report_date = as_of``.
    """
    outbox = outbox or sinks.output_root(spark, folder) + "/outbox"
    user_days = _user_days(spark, folder, as_of).persist()
    panels = {
        "shared_dau_by_os": (reports.shared_dau_by_os(user_days), "day", ["os"], ["users"]),
        "product_engagement": (
            reports.product_engagement(user_days), "day", ["product"], ["users", "views", "likes", "ctr", "views_per_user"]
        ),
        "ads_share": (reports.ads_share(user_days), "day", ["product"], ["ads", "organic", "ads_pct"]),
        "age_distribution": (reports.age_distribution(user_days), None, ["product", "gender", "age"], ["n"]),
        "age_density": (
            reports.age_density(reports.age_distribution(user_days)), None, ["product", "gender", "k"], ["age", "density"]
        ),
        "weekly_lifecycle": (
            reports.weekly_lifecycle(tables.feed_actions(spark, folder), as_of, 8), "week", [],
            ["new_users", "retained_users", "lost_users"],
        ),
    }
    long = None
    for name, (df, day_col, keys, metrics) in panels.items():
        key = F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("null")) for k in keys]) if keys else F.lit("")
        flat = df.select(
            F.lit(name).alias("panel"),
            (F.col(day_col) if day_col else F.lit(None).cast("date")).alias("day"),
            key.alias("key"),
            F.inline(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])),
        )
        long = flat if long is None else long.unionByName(flat)
    long = long.withColumn("report_date", C.lit_date(as_of))
    sinks.write_partitions(long, outbox + "/product_report", ["report_date"])
    user_days.unpersist()
    stored = spark.read.parquet(outbox + "/product_report")
    return stored.where(F.col("report_date") == C.lit_date(C.as_date(as_of))).drop("report_date")
