"""Column expressions against plain Python on generated values (one Spark job per property)."""

import datetime as dt
import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedlens.functions import columns as C

SETTINGS = settings(max_examples=5, deadline=None)


def _band_py(x, bands):
    if x is None:
        return None
    edges, top = bands
    for edge, label in edges:
        if x <= edge:
            return label
    return top


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.integers(-5, 200)), min_size=1, max_size=60))
def test_bands(spark, ages):
    df = spark.createDataFrame([(a,) for a in ages], "x int")
    for bands in (C.ETL_AGE_BANDS, C.RETENTION_AGE_BANDS, C.EXPERIMENT_AGE_BANDS, C.VIEWS_BANDS):
        got = [r[0] for r in df.select(C.band("x", bands)).collect()]
        assert got == [_band_py(a, bands) for a in ages]


@SETTINGS
@given(st.lists(st.integers(0, 2**62), min_size=1, max_size=40), st.integers(1, 1000), st.text("abc_-1", max_size=6))
def test_md5_groups(spark, ids, n, salt):
    df = spark.createDataFrame([(i,) for i in ids], "user_id long")
    text = F.concat(F.col("user_id").cast("string"), F.lit("-"), F.lit(salt))
    got = [r[0] for r in df.select(C.md5_mod(text, n)).collect()]
    assert got == [int(hashlib.md5(f"{i}-{salt}".encode()).hexdigest(), 16) % n for i in ids]


@SETTINGS
@given(st.lists(st.integers(0, 10**9), min_size=1, max_size=40))
def test_buckets_and_weeks(spark, seconds):
    base = dt.datetime(2025, 3, 2)
    times = [base + dt.timedelta(seconds=s) for s in seconds]
    df = spark.createDataFrame([(t,) for t in times], "time timestamp")
    rows = df.select(C.bucket_start("time", 900), C.week_start(C.utc_date("time"))).collect()
    for t, (b, w) in zip(times, rows):
        assert b == t - dt.timedelta(minutes=t.minute % 15, seconds=t.second, microseconds=t.microsecond)
        assert w == t.date() - dt.timedelta(days=t.isoweekday() % 7)


@SETTINGS
@given(st.lists(st.integers(-10**6, 10**6), min_size=1, max_size=40))
def test_round_half_even(spark, cents_times_ten):
    values = [v / 1000 for v in cents_times_ten]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(C.round_half_even("x", 2)).collect()]
    # Python's round() of a float to an integer rounds ties to even, like rint.
    assert got == [round(v * 100) / 100 for v in values]


def test_poisson_draws_have_unit_mean(spark):
    df = spark.range(200_000).select(C.poisson1(C.hash_uniform(F.lit(7), F.col("id"))).alias("w"))
    row = df.agg(F.avg("w").alias("m"), F.var_samp("w").alias("v")).collect()[0]
    assert abs(row.m - 1) < 0.01 and abs(row.v - 1) < 0.02
