import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from feedlens.operators import profiling as ops
from feedlens.plans import profiling
from tests.oracle import assert_matches_sql

CASES = {
    "null_profile": profiling.null_profile,
    "duplicate_keys": profiling.duplicate_keys,
    "user_profiles": profiling.user_profiles,
    "audience_composition": profiling.audience_composition,
    "top_segments": profiling.top_segments,
    "post_stats": profiling.post_stats,
    "describe_post_metrics": profiling.describe_post_metrics,
    "post_zscores": profiling.post_zscores,
    "post_view_quartiles": profiling.post_view_quartiles,
    "qq_points": profiling.qq_points,
    "correlation_matrix": profiling.correlation_matrix,
    "post_box_stats": profiling.post_box_stats,
    "user_engagement": profiling.user_engagement,
    "views_histogram": profiling.views_histogram,
    "engagement_by_segment": profiling.engagement_by_segment,
    "age_ctr_grid": profiling.age_ctr_grid,
    "daily_activity_series": profiling.daily_activity_series,
    "hourly_activity_series": profiling.hourly_activity_series,
    "hour_of_day_profile": profiling.hour_of_day_profile,
}


@pytest.mark.parametrize("name", ["null_profile", "duplicate_keys", "top_segments", "views_histogram", "engagement_by_segment"])
def test_odd_tables(spark, odd, name):
    assert_matches_sql(CASES[name](spark, odd), odd, name, rel=1e-7, abs_=1e-9)


def test_quartile_bins_keep_ties(spark):
    posts = spark.createDataFrame([(i, v) for i, v in enumerate([1, 2, 3, 3, 3, 4, 5, 6])], "post_id long, views long")
    got = [r.bin for r in ops.post_view_quartiles(posts).orderBy("post_id").collect()]
    assert got == [0, 0, 1, 1, 1, 2, 3, 3]


def test_histogram_last_bin_holds_maximum(spark):
    df = spark.createDataFrame([(0,), (5,), (10,)], "views long").withColumn("source", F.lit("ads"))
    got = [r.n for r in ops.histogram(df, "views", 2, by="source").orderBy("bin").collect()]
    assert got == [1, 2]


def test_zscores_have_unit_moments(spark, sf001):
    z = profiling.post_zscores(spark, sf001).toPandas()
    assert abs(z.views_z.mean()) < 1e-9 and abs(z.views_z.std(ddof=1) - 1) < 1e-9


def test_hour_profile_counts_hours_without_new_posts(spark):
    import datetime as dt
    rows = [(1, 10, "view", dt.datetime(2025, 3, 2, 9, 5)), (1, 11, "view", dt.datetime(2025, 3, 2, 9, 6)),
            (1, 10, "view", dt.datetime(2025, 3, 3, 9, 5))]
    feed = spark.createDataFrame(rows, "user_id long, post_id long, action string, time timestamp")
    from feedlens.operators import timeseries
    row = timeseries.hour_of_day_profile(feed).collect()[0]
    assert row.hour_of_day == 9 and row.mean_new_posts == 1.0



def test_age_density_by_source_matches_brute_force(spark, sf001):
    out = profiling.age_density_by_source(spark, sf001).toPandas()
    prof = profiling.user_profiles(spark, sf001).toPandas()
    prof = prof[prof.age.notna() & (prof.age <= 60)]
    for source, g in prof.groupby("source", dropna=False):
        a = g.age.to_numpy(dtype=float)
        if len(np.unique(a)) < 2:
            continue
        h = a.std(ddof=1) * len(a) ** -0.2
        x = a.min() + np.arange(100) * (a.max() - a.min()) / 99
        dens = np.exp(-(((x[:, None] - a[None, :]) / h) ** 2) / 2).sum(axis=1) / (len(a) * h * np.sqrt(2 * np.pi))
        got = out[out.source.isna()] if pd.isna(source) else out[out.source == source]
        got = got.sort_values("k")
        assert np.allclose(got.age, x) and np.allclose(got.density, dens, rtol=1e-9)


def test_post_joint_distribution_counts_every_post(spark, sf001):
    out = profiling.post_joint_distribution(spark, sf001).toPandas()
    posts = profiling.post_stats(spark, sf001).toPandas()
    assert out.n.sum() == len(posts)
    v, l = posts.views.to_numpy(float), posts.likes.to_numpy(float)
    vi = np.minimum(((v - v.min()) / ((v.max() - v.min()) / 20)).astype(int), 19)
    li = np.minimum(((l - l.min()) / ((l.max() - l.min()) / 20)).astype(int), 19)
    expected = pd.Series(1, index=pd.MultiIndex.from_arrays([vi, li])).groupby(level=[0, 1]).sum()
    got = out.set_index(["x_bin", "y_bin"]).n.sort_index()
    assert (got.values == expected.sort_index().values).all()


def test_quantile_bins_any_q(spark):
    df = spark.createDataFrame([(float(v),) for v in range(1, 11)], "x double")
    got = [r.bin for r in ops.quantile_bins(df, "x", 5).orderBy("x").collect()]
    edges = np.quantile(np.arange(1, 11, dtype=float), [0.2, 0.4, 0.6, 0.8])
    assert got == [int((edges < v).sum()) for v in range(1, 11)]


def test_equal_values_fill_the_first_bin(spark):
    users = spark.createDataFrame([("a", 4)] * 5, "source string, views long")
    assert [(r.n, r.lo, r.hi) for r in ops.histogram(users, "views", 4, by="source").orderBy("bin").collect()] == [(5, 4.0, 4.0)] + [(0, 4.0, 4.0)] * 3


def test_groups_of_nulls_keep_their_row(spark):
    from feedlens.functions import stats

    df = spark.createDataFrame([("a", 1.0), ("a", 3.0), ("b", None)], "k string, value double")
    box = {r.k: (r.n, r.median, r.outliers) for r in stats.box_stats(df, ["k"]).collect()}
    assert box == {"a": (2, 2.0, 0), "b": (0, None, 0)}
    assert {r.k: (r.n, r.median) for r in stats.describe(df, ["k"]).collect()} == {"a": (2, 2.0), "b": (0, None)}


def test_post_scatter_counts_every_post(spark, sf001):
    got = profiling.post_scatter_by_quartile(spark, sf001).toPandas()
    posts = profiling.post_view_quartiles(spark, sf001).toPandas()
    assert got.groupby("quartile").n.sum().to_dict() == posts.groupby("bin").size().to_dict()
    sizes = [0, 1, 7, 13, 100, 1000, 2**40 + 2**39]
    frame = spark.createDataFrame([(n,) for n in sizes], "n long").select(ops.size_cell(F.col("n")).alias("lo"))
    assert [r.lo for r in frame.collect()] == [0, 1, 7, 12, 96, 896, 2**40 + 2**39]
    assert dict(profiling.post_scatter_by_quartile(spark, sf001).dtypes) == {"quartile": "int", "views_lo": "bigint", "likes_lo": "bigint", "n": "bigint"}
