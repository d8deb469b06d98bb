import numpy as np
import pandas as pd

from feedlens.functions.stl import STLParams, stl
from feedlens.plans import profiling
from tests.oracle import duckdb_result


def test_stl_recovers_trend_and_season_despite_outlier():
    rng = np.random.default_rng(7)
    t = np.arange(70)
    season = 10 * np.sin(2 * np.pi * t / 7)
    y = 100 + 0.5 * t + season + rng.normal(0, 0.5, len(t))
    y[35] += 100
    parts = stl(y, STLParams(period=7, trend=15, low_pass=9))
    assert np.abs(parts["trend"] - (100 + 0.5 * t)).max() < 1.0
    assert np.abs(parts["seasonal"] - season).max() < 1.5
    assert parts["resid"][35] > 90
    assert np.allclose(parts["observed"], parts["trend"] + parts["seasonal"] + parts["resid"])


def test_stl_defaults_follow_period():
    p = STLParams(period=24).resolved()
    assert (p.trend, p.low_pass) == (47, 25)
    p = STLParams(period=7).resolved()
    assert (p.trend, p.low_pass) == (15, 9)


def test_daily_stl_covers_every_day(spark, sf001):
    out = profiling.stl_decompose(spark, sf001).toPandas()
    daily = duckdb_result(sf001, "SELECT count(DISTINCT CAST(time AS DATE)) AS n, min(CAST(time AS DATE)) AS lo, "
                                 "max(CAST(time AS DATE)) AS hi FROM feed_actions WHERE time < TIMESTAMPTZ '2025-05-04 00:00:00+00'")
    span = (pd.Timestamp(daily.hi[0]) - pd.Timestamp(daily.lo[0])).days + 1
    assert len(out) == span and out.day.is_unique
    assert np.allclose(out.observed, out.trend + out.seasonal + out.resid)


def test_segment_stl_is_per_segment(spark, sf001):
    out = profiling.segment_stl(spark, sf001)
    sizes = out.groupBy("country").count().select("count").distinct().collect()
    assert len(sizes) == 1
    pdf = out.toPandas()
    assert np.allclose(pdf.observed, pdf.trend + pdf.seasonal + pdf.resid)
    hours = duckdb_result(sf001, "SELECT count(DISTINCT country) AS c, "
                                 "CAST(epoch(max(date_trunc('hour', time)) - min(date_trunc('hour', time))) / 3600 AS BIGINT) + 1 AS h FROM feed_actions")
    assert len(pdf) == hours.h[0] * (hours.c[0] + 1 if pdf.country.isna().any() else hours.c[0])


def _exact(folder, sql):
    return duckdb_result(folder, sql)


def test_approx_daily_users_error(spark, sf001):
    got = profiling.approx_daily_users(spark, sf001).toPandas()
    exact = _exact(sf001, "SELECT 'feed' AS product, CAST(time AS DATE) AS day, count(DISTINCT user_id) AS n FROM feed_actions GROUP BY 2 "
                          "UNION ALL SELECT 'messenger', CAST(time AS DATE), count(DISTINCT user_id) FROM message_actions GROUP BY 2")
    got["day"] = pd.to_datetime(got.day)
    exact["day"] = pd.to_datetime(exact.day)
    m = got.merge(exact, on=["product", "day"], how="outer")
    assert m.users.notna().all() and m.n.notna().all()
    err = (m.users - m.n).abs() / m.n
    assert err.max() <= 0.05
    assert err.groupby(m["product"]).mean().max() <= 0.02


def test_approx_post_reach_small_exact_big_sketched(spark, sf001):
    exact = _exact(sf001, "SELECT post_id, count(DISTINCT user_id) AS n FROM feed_actions WHERE action = 'view' GROUP BY 1")
    from feedlens.operators import timeseries
    from feedlens.sources import tables

    got = timeseries.approx_post_reach(tables.feed_actions(spark, sf001)).toPandas()
    m = got.merge(exact, on="post_id", how="outer")
    assert len(m) == len(exact) and m.reach.notna().all()
    assert ((m.reach - m.n).abs() <= 0.05 * m.n).all()
    small = m[m.n <= 100]
    assert ((small.reach - small.n).abs() <= 1).all()


def test_sketches_of_large_and_small_groups(spark):
    from pyspark.sql import functions as F

    from feedlens.operators import timeseries

    # Made-up audiences: one of 300,000 users, each met twice, and 300 of 1 to 100 users.
    large = spark.range(600_000).select(F.lit(0).alias("k"), (F.col("id") % 300_000).alias("user_id"))
    small = spark.range(1, 301).select(F.col("id").cast("int").alias("k"), F.explode(F.sequence(F.lit(1), F.col("id") % 100 + 1)).alias("user_id"))
    got = {r.k: r.n for r in timeseries.approx_distinct(large.unionByName(small), ["k"], "user_id", "n").collect()}
    assert abs(got.pop(0) - 300_000) <= 0.03 * 300_000
    assert all(abs(n - (k % 100 + 1)) <= 1 for k, n in got.items())
