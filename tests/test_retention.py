import datetime as dt

import pytest
from pyspark.sql import functions as F

from feedlens.operators import reports
from feedlens.plans import retention

CASES = {
    "cohort_retention": retention.cohort_retention,
    "retention_matrix": retention.retention_matrix,
    "retention_gap": retention.retention_gap,
    "n_day_retention": retention.n_day_retention,
    "cohort_engagement": retention.cohort_engagement,
    "drop_groups": retention.drop_groups,
    "group_activity": retention.group_activity,
    "group_composition": retention.group_composition,
    "country_shift": retention.country_shift,
    "city_shift": retention.city_shift,
}


def test_day_zero_is_full(spark, sf001):
    ret = retention.cohort_retention(spark, sf001)
    day0 = ret.where((F.col("segment") == "all") & (F.col("day") == F.col("start_day")))
    assert day0.where(F.col("pct") != 100).count() == 0 and day0.count() > 0


def test_weekly_lifecycle_small_case(spark):
    # A active in weeks 1 and 2; B in weeks 1 and 3; C in week 2.
    w1, w2, w3 = dt.datetime(2025, 3, 3), dt.datetime(2025, 3, 10), dt.datetime(2025, 3, 17)
    rows = [(1, w1), (1, w2), (2, w1), (2, w3), (3, w2)]
    feed = spark.createDataFrame(rows, "user_id long, time timestamp")
    got = {r.week: (r.new_users, r.retained_users, r.lost_users) for r in reports.weekly_lifecycle(feed, None).collect()}
    assert got == {dt.date(2025, 3, 9): (1, 1, -1), dt.date(2025, 3, 16): (0, 0, -2)}


def test_lifecycle_law(spark, sf001):
    from feedlens.sources import tables

    feed = tables.feed_actions(spark, sf001)
    weeks = reports.weekly_lifecycle(feed, None).collect()
    from feedlens.functions import columns as C

    users = {r.week: r.n for r in feed.groupBy(C.week_start(C.utc_date("time")).alias("week")).agg(F.count_distinct("user_id").alias("n")).collect()}
    for r in weeks:
        assert r.retained_users - r.lost_users == users[r.week - dt.timedelta(days=7)]
