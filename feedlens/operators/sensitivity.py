"""Planning experiments: how often each test finds a lift of a given size.

Samples come from users that nobody treated.  The target arm's likes are raised
by a known lift, so the share of samples in which a test reports a difference is
its power.  Every sample is one bounded group; the users themselves are only
numbered and looked up, however many there are.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions import stats
from feedlens.operators.experiments import _numbered, _spread
from feedlens.session import ship_library

ship_library()

METHODS = ("t_test_ctr", "mann_whitney_ctr", "t_test_smoothed", "t_test_linearized")
LIFTS = (0.0, 0.05, 0.1, 0.2)
USERS_PER_ARM = (500, 2000)

_RESULT = (
    "users_per_arm int, lift double, method string, n_c double, m_c double, v_c double, n_t double, m_t double, v_t double, z double"
)


def draw_samples(units: DataFrame, users_per_arm: Sequence[int], iterations: int, seed: int) -> DataFrame:
    """Draw users with replacement: users_per_arm, iteration, is_target, likes and views of each drawn one."""
    # A user can be in both arms, so the arm belongs to what identifies a unit.
    unit = F.xxhash64("user_id", "arm").alias("user_id")
    pool = units.select(unit, F.lit("pool").alias("arm"), "likes", "views")
    size = F.nullif(pool.select(F.count("*")).scalar(), F.lit(0))  # without units nothing is drawn
    samples = _spread(units.sparkSession.range(1, iterations + 1).withColumnRenamed("id", "iteration"))
    samples = samples.select("iteration", F.explode(F.array(*map(F.lit, users_per_arm))).alias("users_per_arm"))
    drawn = samples.select("*", F.explode(F.sequence(F.lit(1), 2 * F.col("users_per_arm"))).alias("k")).select(
        "iteration",
        "users_per_arm",
        (F.col("k") > F.col("users_per_arm")).alias("is_target"),
        F.pmod(F.xxhash64(F.lit(seed), "users_per_arm", "iteration", "k"), size).alias("position"),
    )
    return drawn.join(_numbered(pool, seed, columns=("likes", "views")), "position").drop("position", "arm")


def _moments(values: np.ndarray) -> tuple[float, float, float]:
    values = values[~np.isnan(values)]
    if len(values) < 2:
        return float(len(values)), 0.0, 0.0
    return float(len(values)), float(values.mean()), float(values.var(ddof=1))


def rank_score(control: np.ndarray, target: np.ndarray) -> float | None:
    """Mann-Whitney's z with ties and continuity correction, or None where it is undefined."""
    control, target = control[~np.isnan(control)], np.sort(target[~np.isnan(target)])
    n_c, n_t = len(control), len(target)
    if not n_c or not n_t:
        return None
    u = (np.searchsorted(target, control, "left") + np.searchsorted(target, control, "right")).sum() / 2
    ties = np.unique(np.concatenate([control, target]), return_counts=True)[1].astype(float)
    n = n_c + n_t
    variance = n_c * n_t / 12 * (n + 1 - (ties**3 - ties).sum() / (n * (n - 1)))
    return float((abs(u - n_c * n_t / 2) - 0.5) / np.sqrt(variance)) if variance > 0 else None


def _compare(lifts: Sequence[float], smoothing: float) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """What the tests of one sample need, for each lift and method."""

    def compare(sample: pd.DataFrame) -> pd.DataFrame:
        target = sample["is_target"].to_numpy(bool)
        likes, views = sample["likes"].to_numpy(float), sample["views"].to_numpy(float)
        rows = []
        with np.errstate(divide="ignore", invalid="ignore"):
            for lift in lifts:
                arms = [(likes[~target], views[~target]), (likes[target] * (1 + lift), views[target])]
                pooled = [x.sum() / n.sum() if n.sum() else np.nan for x, n in arms]
                ctr = [np.where(n > 0, x / n, np.nan) for x, n in arms]
                smoothed = [(x + smoothing * g) / (n + smoothing) for (x, n), g in zip(arms, pooled)]
                linear = [x - pooled[0] * n for x, n in arms]
                means = {"t_test_ctr": ctr, "t_test_smoothed": smoothed, "t_test_linearized": linear}
                rows += [(lift, method, *_moments(c), *_moments(t), None) for method, (c, t) in means.items()]
                rows.append((lift, "mann_whitney_ctr", *[None] * 6, rank_score(*ctr)))
        out = pd.DataFrame(rows, columns=["lift", "method", "n_c", "m_c", "v_c", "n_t", "m_t", "v_t", "z"])
        out.insert(0, "users_per_arm", sample["users_per_arm"].iloc[0])
        return out

    return compare


def test_sensitivity(
    units: DataFrame,
    users_per_arm: Sequence[int] = USERS_PER_ARM,
    lifts: Sequence[float] = LIFTS,
    iterations: int = 1000,
    alpha: float = 0.05,
    smoothing: float = 5.0,
    seed: int = 42,
) -> DataFrame:
    """Power of each test method by sample size and lift, over random samples of untreated ``units``.

    One row per users_per_arm, lift and method: tested (samples with a p-value),
    detected (p at most ``alpha``) and power, null when no sample could be tested.
    """
    samples = draw_samples(units, users_per_arm, iterations, seed)
    found = samples.groupBy("users_per_arm", "iteration").applyInPandas(_compare(lifts, smoothing), _RESULT)
    _, _, welch = stats.welch_from_moments(*(F.col(c) for c in ("n_c", "m_c", "v_c", "n_t", "m_t", "v_t")))
    p = F.when(F.col("method") == "mann_whitney_ctr", stats.normal_p_two_sided(F.col("z"))).otherwise(welch)
    keys = ["users_per_arm", "lift", "method"]
    counts = found.select(*keys, p.alias("p")).groupBy(*keys).agg(
        F.count("p").alias("tested"), F.count_if(F.col("p") <= alpha).alias("detected")
    )
    cells = [(n, float(lift), method) for n in users_per_arm for lift in lifts for method in METHODS]
    cells = units.sparkSession.createDataFrame(cells, "users_per_arm int, lift double, method string")
    return cells.join(counts, keys, "left").fillna(0, ["tested", "detected"]).withColumn("power", F.try_divide("detected", "tested"))
