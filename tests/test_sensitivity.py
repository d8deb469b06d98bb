import numpy as np
import pytest
from pyspark.sql import functions as F

from feedlens.functions import stats
from feedlens.operators import sensitivity
from feedlens.plans import experiments

UNITS = "user_id long, arm string, likes long, views long"


def _simulated_power(units, lift, size, draws, rng):
    """Share of samples in which the t statistic of each method passes 1.96, simulated plainly."""
    found = dict.fromkeys(("t_test_ctr", "t_test_smoothed", "t_test_linearized"), 0)
    for _ in range(draws):
        (x, n), (y, m) = (units[rng.integers(0, len(units), size)].T for _ in range(2))
        y = y * (1 + lift)
        g, h = x.sum() / n.sum(), y.sum() / m.sum()
        pairs = {
            "t_test_ctr": (x[n > 0] / n[n > 0], y[m > 0] / m[m > 0]),
            "t_test_smoothed": ((x + 5 * g) / (n + 5), (y + 5 * h) / (m + 5)),
            "t_test_linearized": (x - g * n, y - g * m),
        }
        for method, (a, b) in pairs.items():
            found[method] += abs(a.mean() - b.mean()) / np.sqrt(a.var(ddof=1) / len(a) + b.var(ddof=1) / len(b)) >= 1.961
    return {method: n / draws for method, n in found.items()}


def test_power_matches_a_plain_simulation(spark, sf001):
    units = experiments.user_ctr(spark, sf001).where("test_id = 101").select("likes", "views").toPandas().to_numpy(float)
    got = experiments.test_sensitivity(spark, sf001).toPandas()
    assert len(got) == 32 and (got.tested == 1000).all()
    power = got.set_index(["users_per_arm", "lift", "method"]).power
    rng = np.random.default_rng(5)
    for size in (500, 2000):
        for lift in (0.0, 0.1, 0.2):
            for method, want in _simulated_power(units, lift, size, 4000, rng).items():
                # Both sides are random: 1,000 samples here, 4,000 there.
                error = np.sqrt(want * (1 - want) * (1 / 1000 + 1 / 4000))
                assert abs(power[size, lift, method] - want) < 0.003 + 4 * error, (size, lift, method, want)
        assert power[size, 0.0, "mann_whitney_ctr"] < 0.08
        assert power[size, 0.2, "mann_whitney_ctr"] > power[size, 0.05, "mann_whitney_ctr"]


def test_rank_score_equals_the_distributed_test(spark):
    rng = np.random.default_rng(3)
    control, target = rng.integers(0, 9, 60) / 4, rng.integers(1, 10, 45) / 4
    rows = [("control", float(x)) for x in control] + [("target", float(x)) for x in target] + [("target", None)]
    want = stats.mann_whitney(spark.createDataFrame(rows, "arm string, x double"), "x").first()
    assert sensitivity.rank_score(control, np.append(target, np.nan)) == pytest.approx(want.z)
    assert sensitivity.rank_score(control, np.array([np.nan])) is None
    assert sensitivity.rank_score(np.ones(3), np.ones(4)) is None


def test_samples_hold_the_asked_number_of_users(spark):
    # Made-up users, each in both arms.
    units = spark.createDataFrame([(k, arm, k, 10) for k in range(7) for arm in ("control", "target")], UNITS)
    drawn = sensitivity.draw_samples(units, (5, 20), 30, 1)
    sizes = drawn.groupBy("users_per_arm", "iteration", "is_target").count()
    assert sizes.count() == 2 * 30 * 2 and sizes.where(F.col("count") != F.col("users_per_arm")).count() == 0


def test_no_power_without_users_or_views(spark):
    for rows in ([], [(1, "control", 0, 0), (2, "target", 3, 0)]):
        got = sensitivity.test_sensitivity(spark.createDataFrame(rows, UNITS), iterations=5).collect()
        assert len(got) == 32 and all((r.tested, r.detected, r.power) == (0, 0, None) for r in got)
