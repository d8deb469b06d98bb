import hashlib
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedlens.functions import stats
from feedlens.operators import experiments as ex
from feedlens.plans import experiments
from tests.oracle import duckdb_result


def _samples(spark):
    rows = [("control", float(v)) for v in range(1, 6)] + [("target", float(v)) for v in range(3, 8)]
    return spark.createDataFrame(rows, "arm string, x double").withColumn("k", F.lit(1))


def test_welch_known_values(spark):
    r = stats.welch_test(_samples(spark), "x", keys=["k"]).collect()[0]
    assert r.t == pytest.approx(-2.0) and r.df == pytest.approx(8.0) and r.p == pytest.approx(0.080516, abs=1e-6)


def test_mann_whitney_known_values(spark):
    r = stats.mann_whitney(_samples(spark), "x", keys=["k"]).collect()[0]
    assert r.u == pytest.approx(4.5) and r.z == pytest.approx(1.581139, abs=1e-6) and r.p == pytest.approx(0.113846, abs=1e-6)


def test_p_values_hold_in_far_tail(spark):
    rows = [("control", float(v % 7)) for v in range(400)] + [("target", float(v % 7) + 3) for v in range(400)]
    df = spark.createDataFrame(rows, "arm string, x double")
    r = stats.welch_test(df, "x").collect()[0]
    assert 0 < r.p < 1e-50


def test_assign_groups_matches_md5(spark):
    feed = spark.createDataFrame([(i,) for i in range(10)], "user_id long")
    got = [r.hash_group for r in ex.assign_groups(feed).orderBy("user_id").collect()]
    assert got == [2, 2, 2, 2, 4, 1, 1, 4, 1, 0]
    big = [10**12 + 7, 9999999999, 29999999983]
    feed = spark.createDataFrame([(i,) for i in big], "user_id long")
    got = {r.user_id: r.hash_group for r in ex.assign_groups(feed, "salt", 7).collect()}
    assert got == {i: int(hashlib.md5(f"{i}-salt".encode()).hexdigest(), 16) % 7 for i in big}


def test_smoothing_and_linearisation_example(spark):
    units = spark.createDataFrame(
        [(1, 1, "control", 1, 2), (1, 2, "control", 1, 8), (1, 3, "target", 2, 5)],
        "test_id long, user_id long, arm string, likes long, views long",
    )
    sm = {r.user_id: r.smoothed_ctr for r in ex.smoothed_ctr(units).collect()}
    assert sm[1] == pytest.approx((1 + 5 * 0.2) / (2 + 5))
    lin = ex.linearized_ctr(units).collect()[0]
    assert lin.c == pytest.approx(0.2) and lin.mean_control == pytest.approx(0.0)


CASES = {
    "user_ctr": experiments.user_ctr,
    "arm_summary": experiments.arm_summary,
    "smoothed_ctr": experiments.smoothed_ctr,
    "group_balance": experiments.group_balance,
    "experiment_segments": experiments.experiment_segments,
    "assign_groups": experiments.assign_groups,
}


def _units(spark, folder):
    return experiments.user_ctr(spark, folder).toPandas()


def _welch(a, b):
    va, vb = a.var(ddof=1) / len(a), b.var(ddof=1) / len(b)
    t = (a.mean() - b.mean()) / np.sqrt(va + vb)
    df = (va + vb) ** 2 / (va**2 / (len(a) - 1) + vb**2 / (len(b) - 1))
    return t, df


def _u(a, b):
    return sum((b < x).sum() + 0.5 * (b == x).sum() for x in a)


def test_tests_agree_with_brute_force(spark, sf001):
    units = _units(spark, sf001).dropna(subset=["ctr"])
    w = {r.test_id: r for r in experiments.welch_test(spark, sf001).collect()}
    m = {r.test_id: r for r in experiments.mann_whitney(spark, sf001).collect()}
    for test_id, g in units.groupby("test_id"):
        a = g[g.arm == "control"].ctr.to_numpy()
        b = g[g.arm == "target"].ctr.to_numpy()
        t, df = _welch(a, b)
        assert w[test_id].t == pytest.approx(t) and w[test_id].df == pytest.approx(df)
        assert m[test_id].u == pytest.approx(_u(a, b))


def test_bucket_sums_and_tests(spark, sf001):
    bucket_df = experiments.bucket_ctr(spark, sf001)
    buckets = bucket_df.toPandas()
    units = _units(spark, sf001)
    for (test_id, arm), g in units.groupby(["test_id", "arm"]):
        b = buckets[(buckets.test_id == test_id) & (buckets.arm == arm)]
        assert b.users.sum() == len(g) and b.likes.sum() == g.likes.sum() and b.views.sum() == g.views.sum()
    tests = {r.test_id: r for r in ex.bucket_tests(bucket_df).collect()}
    for test_id, g in buckets.dropna(subset=["ctr"]).groupby("test_id"):
        a = g[g.arm == "control"].ctr.to_numpy()
        b = g[g.arm == "target"].ctr.to_numpy()
        assert tests[test_id].n_control == len(a) and tests[test_id].n_target == len(b)
        t, df = _welch(a, b)
        # The p-value of |t| by integrating Student's density.
        x = np.linspace(0, abs(t), 20_001)
        density = np.exp(math.lgamma((df + 1) / 2) - math.lgamma(df / 2)) / np.sqrt(df * np.pi) * (1 + x * x / df) ** (-(df + 1) / 2)
        assert tests[test_id].p_welch == pytest.approx(1 - 2 * np.trapezoid(density, x), abs=1e-6)
        u, n, m = _u(a, b), len(a), len(b)
        ties = np.unique(np.concatenate([a, b]), return_counts=True)[1].astype(float)
        spread = math.sqrt(n * m / 12 * (n + m + 1 - (ties**3 - ties).sum() / ((n + m) * (n + m - 1))))
        assert tests[test_id].p_mann_whitney == pytest.approx(math.erfc((abs(u - n * m / 2) - 0.5) / spread / math.sqrt(2)), abs=1e-6)


def test_aa_draws_are_full_and_distinct(spark, sf001):
    aa = experiments.aa_test(spark, sf001, iterations=200, sample_size=10).toPandas()
    assert len(aa) == 200 and (aa.n_control == 10).all() and (aa.n_target == 10).all()
    again = experiments.aa_test(spark, sf001, iterations=200, sample_size=10).toPandas()
    assert np.allclose(aa.sort_values("iteration").p, again.sort_values("iteration").p, equal_nan=True)


def test_aa_share_is_near_alpha_for_large_arms(spark):
    # Made-up arms, 40 times the sample, with values from one distribution.
    units = spark.range(40_000).select(
        F.col("id").alias("user_id"), F.when(F.col("id") % 2 == 0, "control").otherwise("target").alias("arm"),
        (F.pmod(F.xxhash64("id"), F.lit(1000)) / 1000).alias("ctr"),
    )
    got = ex.false_positive_share(ex.aa_test(units, iterations=3000), 7).first()
    assert (got.test_id, got.tested) == (7, 3000)
    assert 0.03 <= got.share <= 0.07


def test_units_do_not_depend_on_the_machine_time_zone(data_root):
    import subprocess
    import sys

    code = (
        "import sys, tempfile; from feedlens.session import local_session; from feedlens.plans import experiments\n"
        "spark = local_session(2, 2, **{'spark.sql.warehouse.dir': tempfile.mkdtemp()})\n"
        "print('VIEWS', experiments.user_ctr(spark, sys.argv[1]).selectExpr('sum(views)', 'count(*)').first())"
    )
    found = set()
    for zone in ("UTC", "America/New_York", "Asia/Tokyo"):
        run = subprocess.run(
            [sys.executable, "-c", code, os.path.join(data_root, "sf0.001")], env=os.environ | {"TZ": zone}, capture_output=True, text=True, timeout=300
        )
        found.add(run.stdout.split("VIEWS")[1].strip())
    assert len(found) == 1


def test_aa_draws_half_of_a_small_arm(spark, sf001):
    units = experiments._units(spark, sf001, 101)
    n_small = units.where(F.col("ctr").isNotNull()).groupBy("arm").count().agg(F.min("count")).first()[0]
    aa = ex.aa_test(units, iterations=30, sample_size=n_small).toPandas()
    assert (aa.n_control == n_small // 2).all() and (aa.n_target == n_small // 2).all()


def test_poisson_bootstrap_properties(spark, sf001):
    reps = experiments.poisson_bootstrap(spark, sf001, n_bootstrap=300).toPandas()
    units = experiments._units(spark, sf001, 102).toPandas()
    assert len(reps) == 600
    for arm, g in units.groupby("arm"):
        pooled = g.likes.sum() / g.views.sum()
        r = reps[reps.arm == arm].ctr
        assert abs(r.median() / pooled - 1) < 0.02
    t = experiments.bootstrap_test(spark, sf001, n_bootstrap=300).collect()[0]
    pooled_diff = (units[units.arm == "target"].likes.sum() / units[units.arm == "target"].views.sum()
                   - units[units.arm == "control"].likes.sum() / units[units.arm == "control"].views.sum())
    assert t.diff_lo < pooled_diff < t.diff_hi


def test_report_has_five_rows_per_test(spark, sf001, scratch):
    out = experiments.ab_test_report(spark, sf001, target=f"{scratch}/ab_results").toPandas()
    n_tests = duckdb_result(sf001, "SELECT count(*) AS n FROM ab_tests").n[0]
    assert len(out) == 5 * n_tests
    assert set(out.type) == set(ex.REPORT_TYPES)


def test_count_below_is_exact_across_ranges(spark):
    import random

    rng = random.Random(5)
    rows = [(k, float(rng.randint(0, 300)), float(rng.randint(0, 3))) for k in (1, 2) for _ in range(2000)]
    df = spark.createDataFrame(rows, "k int, x double, w double").groupBy("k", "x").agg(F.sum("w").alias("w"))
    got = stats.count_below(df, ["k"], "x", "w", ranges=7).toPandas()
    pdf = df.toPandas()
    for r in got.itertuples():
        same = pdf[(pdf.k == r.k) & (pdf.x < r.x)]
        assert r.w_below == pytest.approx(same.w.sum())


def test_exact_percentiles_match_numpy(spark):
    import random

    rng = random.Random(11)
    rows = []
    for k in ("a", "b", None, "single"):
        n = 1 if k == "single" else 500
        for _ in range(n):
            v = None if rng.random() < 0.05 else float(rng.randint(0, 40)) / rng.choice([1, 3, 7])
            rows.append((k, v))
    df = spark.createDataFrame(rows, "k string, v double")
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0]
    got = {r.k: r._q for r in stats.exact_percentiles(df, ["k"], "v", probs, ranges=5).collect()}
    more = {r.k: r._q for r in stats.exact_percentiles(df, ["k"], "v", probs).collect()}
    assert all(np.allclose(more[k], got[k]) for k in got)
    for k in ("a", "b", None, "single"):
        vals = np.array([v for kk, v in rows if kk == k and v is not None])
        assert np.allclose(got[k], np.quantile(vals, probs), rtol=1e-12, atol=1e-12)
    whole = stats.exact_percentiles(df, [], "v", probs, ranges=3).collect()[0]._q
    allv = np.array([v for _, v in rows if v is not None])
    assert np.allclose(whole, np.quantile(allv, probs))


def test_tests_without_units_still_report(spark):
    import datetime as dt

    # A made-up register: test 2's window holds no rows.
    tests = spark.createDataFrame(
        [(1, "t1", "ab", 0, 1, dt.datetime(2025, 3, 1), dt.datetime(2025, 3, 8), "ctr"),
         (2, "t2", "ab", 0, 1, dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 8), "ctr")],
        "test_id long, test_name string, kind string, control_group int, target_group int, "
        "start_time timestamp, end_time timestamp, metric string",
    )
    feed = spark.createDataFrame(
        [(u, 1, a, dt.datetime(2025, 3, 2, 10), u % 2) for u in range(20) for a in ("view", "view", "like")],
        "user_id long, post_id long, action string, time timestamp, exp_group int",
    )
    units = ex.experiment_units(feed, tests)
    summary = ex.experiment_summary(units, tests=tests).toPandas()
    assert len(summary) == 8 and summary[summary.test_id == 2].pvalue.isna().all()
    assert not summary[summary.test_id == 2].reject.any()
    w = ex.welch_test(units, tests=tests).toPandas().set_index("test_id")
    assert w.loc[2, "n_control"] == 0 and w.loc[1, "n_control"] == 10
    report = ex.ab_test_report(tests, units).toPandas()
    assert len(report) == 10


def test_linearized_and_summary_agree_with_brute_force(spark, sf001):
    units = _units(spark, sf001)
    lin = {r.test_id: r for r in experiments.linearized_ctr(spark, sf001).collect()}
    summary = experiments.experiment_summary(spark, sf001).toPandas().set_index(["test_id", "type"])
    mw = {r.test_id: r for r in experiments.mann_whitney(spark, sf001).collect()}
    welch = {r.test_id: r for r in experiments.welch_test(spark, sf001).collect()}
    for test_id, g in units.groupby("test_id"):
        ctl, tgt = g[g.arm == "control"], g[g.arm == "target"]
        c = ctl.likes.sum() / ctl.views.sum()
        a = (ctl.likes - c * ctl.views).to_numpy(float)
        b = (tgt.likes - c * tgt.views).to_numpy(float)
        t, df = _welch(a, b)
        assert lin[test_id].c == pytest.approx(c) and abs(a.sum()) < 1e-6
        assert lin[test_id].t == pytest.approx(t) and lin[test_id].df == pytest.approx(df)
        assert summary.loc[(test_id, "t_test_ctr"), "pvalue"] == pytest.approx(welch[test_id].p)
        assert summary.loc[(test_id, "mann_whitney_ctr"), "pvalue"] == pytest.approx(mw[test_id].p)
        g_c = ctl.likes.sum() / ctl.views.sum()
        g_t = tgt.likes.sum() / tgt.views.sum()
        sa = ((ctl.likes + 5 * g_c) / (ctl.views + 5)).to_numpy(float)
        sb = ((tgt.likes + 5 * g_t) / (tgt.views + 5)).to_numpy(float)
        smoothed = stats.welch_test(
            spark.createDataFrame(
                [("control", float(v)) for v in sa] + [("target", float(v)) for v in sb], "arm string, x double"
            ),
            "x",
        ).collect()[0]
        assert summary.loc[(test_id, "t_test_smoothed"), "pvalue"] == pytest.approx(smoothed.p)


def test_bootstrap_draws_once_for_equal_users(spark):
    # 40,000 made-up users share four pairs of likes and views.
    units = spark.range(40_000).select((F.col("id") % 2).alias("test_id"), F.lit("control").alias("arm"), (F.col("id") % 4).alias("likes"), F.lit(10).alias("views"))
    replicates = ex.poisson_bootstrap(units, 1000, keys=("test_id", "arm")).toPandas()
    again = ex.poisson_bootstrap(units.repartition(7), 1000, keys=("test_id", "arm")).toPandas()
    assert sorted(replicates.itertuples(index=False)) == sorted(again.itertuples(index=False))
    for test_id, part in replicates.groupby("test_id"):
        # Likes are test_id or test_id + 2, each for half the users.
        error = 0.1 / (20_000**0.5)
        assert abs(part.ctr.mean() - (test_id + 1) / 10) < 5 * error / 1000**0.5
        assert 0.85 < part.ctr.std() / error < 1.15
