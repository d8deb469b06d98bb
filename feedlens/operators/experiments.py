"""Experiment analysis: unit tables, variance-stable CTR variants and tests.

The unit of every test is a user in an arm: the rows of the user's stored
``exp_group`` inside the test window, reduced to likes and views.  Each test
then reduces its units to sufficient statistics per arm, so any number of
experiments run in one job keyed by ``test_id`` and unit rows never reach the
driver.  Random draws (A/A samples, bootstrap weights) come from a hash of
seed, draw and user, so results are reproducible and need no shuffle of
random state.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from feedlens.functions import columns as C
from feedlens.functions import stats
from feedlens.session import ship_library

ship_library()

ARMS = ("control", "target")
UNIT_ATTRS = ["os", "gender", "source", "age", "country"]


def assign_groups(feed: DataFrame, salt: str = "exp_1", n_groups: int = 5) -> DataFrame:
    """Each distinct user's group: MD5 of '<user_id>-<salt>' as a 128-bit integer, modulo n_groups."""
    users = feed.select("user_id").distinct()
    text = F.concat(F.col("user_id").cast("string"), F.lit("-"), F.lit(salt))
    return users.select("user_id", C.md5_mod(text, n_groups).alias("hash_group"))


def group_balance(feed: DataFrame) -> DataFrame:
    """Distinct users per stored group and their share of the sum over groups."""
    per_group = feed.groupBy("exp_group").agg(F.count_distinct("user_id").alias("users"))
    total = per_group.select(F.sum("users")).scalar()
    return per_group.select("exp_group", "users", C.percent("users", total).alias("pct"))


def test_arms(tests: DataFrame) -> DataFrame:
    """Two rows per registered test: (test_id, arm, exp_group, start_time, end_time)."""
    arms = F.array(
        F.struct(F.lit("control").alias("arm"), F.col("control_group").alias("exp_group")),
        F.struct(F.lit("target").alias("arm"), F.col("target_group").alias("exp_group")),
    )
    return tests.select("test_id", "start_time", "end_time", F.inline(arms))


def validate_tests(tests: DataFrame) -> None:
    """Raise ValueError for register rows whose arms coincide or whose window is empty."""
    bad = tests.where((F.col("control_group") == F.col("target_group")) | (F.col("start_time") >= F.col("end_time")))
    rows = bad.select("test_id").collect()
    if rows:
        raise ValueError(f"invalid experiment register rows: {[r.test_id for r in rows]}")


def experiment_units(feed: DataFrame, tests: DataFrame, window: tuple | None = None, attrs: bool = False) -> DataFrame:
    """Per test, user and arm: likes, views and CTR (a fraction) inside the half-open window.

    ``window`` is the (earliest start, latest end) of the register; passing it
    lets the Parquet scan skip everything outside all test windows.  The arms
    table has two rows per registered experiment and is broadcast.
    """
    rows = feed if window is None else feed.where(C.time_range("time", *window))
    joined = rows.join(F.broadcast(test_arms(tests)), on="exp_group", how="inner").where(
        (F.col("time") >= F.col("start_time")) & (F.col("time") < F.col("end_time"))
    )
    extra = [F.max(a).alias(a) for a in UNIT_ATTRS] if attrs else []
    units = joined.groupBy("test_id", "user_id", "arm").agg(C.likes().alias("likes"), C.views().alias("views"), *extra)
    return units.withColumn("ctr", C.ratio("likes", "views"))


def register_window(tests: DataFrame) -> tuple:
    """Earliest start and latest end over the register, as text in the session's time zone.

    Timestamps that reach Python turn into the machine's local time; text stays what it is.
    """
    row = tests.agg(F.min("start_time").cast("string"), F.max("end_time").cast("string")).first()
    return row[0], row[1]


def arm_summary(units: DataFrame, split: float = 0.22, tests: DataFrame | None = None) -> DataFrame:
    """Per test and arm: units, units with CTR, median CTR and shares at or below / above ``split``.

    With ``tests`` every registered arm has its row; those without units count 0.
    """
    ctr = F.col("ctr")
    out = units.groupBy("test_id", "arm").agg(
        F.count("*").alias("users"),
        F.count(ctr).alias("n"),
        F.count_if(ctr <= split).alias("_low"),
        F.count_if(ctr > split).alias("_high"),
    )
    medians = stats.exact_percentiles(units, ["test_id", "arm"], "ctr", [0.5]).select(
        "test_id", "arm", F.col("_q")[0].alias("median_ctr")
    )
    out = out.join(medians, on=["test_id", "arm"], how="left")
    if tests is not None:
        out = test_arms(tests).select("test_id", "arm").join(out, on=["test_id", "arm"], how="left").fillna(0, ["users", "n", "_low", "_high"])
    return out.select(
        "test_id", "arm", "users", "n", "median_ctr",
        C.percent("_low", "n").alias("low_pct"), C.percent("_high", "n").alias("high_pct"),
    )


def leading_country_flag(units: DataFrame) -> Column:
    counts = units.groupBy("country").agg(F.count("*").alias("_n"))
    leader = counts.where(F.col("country").isNotNull()).orderBy(F.col("_n").desc(), F.col("country")).limit(1)
    return F.when(F.col("country") == leader.select("country").scalar(), "true").otherwise("false")


def experiment_segments(units: DataFrame, bins: int = 10) -> DataFrame:
    """CTR histograms of both arms within each segment value (one test's units with attributes).

    Bin b holds ctr in [b / 10, (b + 1) / 10); ctr >= 1 falls in the last bin.
    """
    dims = {
        "os": F.col("os"),
        "gender": F.col("gender").cast("string"),
        "source": F.col("source"),
        "age": C.band("age", C.EXPERIMENT_AGE_BANDS),
        "views": C.band("views", C.VIEWS_BANDS),
        "leading_country": leading_country_flag(units),
    }
    rows = units.where(F.col("ctr").isNotNull())
    bin_ = sum((F.col("ctr") >= F.lit(k / bins)).cast("int") for k in range(1, bins))
    cells = F.array(*[F.struct(F.lit(d).alias("dimension"), v.alias("value")) for d, v in dims.items()])
    long = rows.select("arm", bin_.alias("bin"), F.inline(cells))
    counts = long.groupBy("dimension", "value", "arm", "bin").agg(F.count("*").alias("n")).alias("c")
    skeleton = (
        long.select("dimension", "value", "arm").distinct()
        .select("dimension", "value", "arm", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
        .alias("s")
    )
    cond = [
        F.col("s.dimension") == F.col("c.dimension"),
        F.col("s.value").eqNullSafe(F.col("c.value")),
        F.col("s.arm") == F.col("c.arm"),
        F.col("s.bin") == F.col("c.bin"),
    ]
    return skeleton.join(counts, on=cond, how="left").select(
        "s.dimension", "s.value", "s.arm", "s.bin", F.coalesce(F.col("c.n"), F.lit(0)).alias("n")
    )


def per_test(tests: DataFrame | None, results: DataFrame, counts: tuple[str, ...] = ("n_control", "n_target")) -> DataFrame:
    """One row per registered test: tests without units get counts 0 and null statistics."""
    if tests is None:
        return results
    out = tests.select("test_id").join(results, on="test_id", how="left")
    return out.select(*[F.coalesce(F.col(c), F.lit(0)).alias(c) if c in counts else F.col(c) for c in results.columns])


def welch_test(units: DataFrame, value: str = "ctr", tests: DataFrame | None = None) -> DataFrame:
    return per_test(tests, stats.welch_test(units, value, keys=["test_id"]))


def mann_whitney(units: DataFrame, value: str = "ctr", tests: DataFrame | None = None) -> DataFrame:
    return per_test(tests, stats.mann_whitney(units, value, keys=["test_id"]))


def pooled_ctr(units: DataFrame, keys: list[str]) -> DataFrame:
    return units.groupBy(*keys).agg(C.ratio(F.sum("likes"), F.sum("views")).alias("g"))


def smoothed_ctr(units: DataFrame, alpha: float = 5.0) -> DataFrame:
    """(likes + alpha * g) / (views + alpha), g the pooled CTR of the unit's own test and arm."""
    g = pooled_ctr(units, ["test_id", "arm"])
    smoothed = (F.col("likes") + F.lit(alpha) * F.col("g")) / (F.col("views") + F.lit(alpha))
    return units.join(g, on=["test_id", "arm"], how="inner").select(
        "test_id", "user_id", "arm", "likes", "views", smoothed.alias("smoothed_ctr")
    )


def user_bucket(user_id: Column, n_buckets: int) -> Column:
    """A fixed pseudo-random bucket of the user id alone (the same in every test and run)."""
    return F.pmod(F.xxhash64(user_id), F.lit(n_buckets)).cast("int")


def bucket_ctr(units: DataFrame, n_buckets: int = 50) -> DataFrame:
    """Per test, arm and hashed user bucket: users, likes, views and pooled CTR."""
    out = units.groupBy("test_id", "arm", user_bucket(F.col("user_id"), n_buckets).alias("bucket")).agg(
        F.count("*").alias("users"), F.sum("likes").alias("likes"), F.sum("views").alias("views")
    )
    return out.withColumn("ctr", C.ratio("likes", "views"))


def _reject(p: Column, alpha: float) -> Column:
    return F.coalesce(p <= alpha, F.lit(False))


def bucket_tests(buckets: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Welch and Mann-Whitney between arms on bucket CTR, per test."""
    w = stats.welch_test(buckets, "ctr", keys=["test_id"]).select("test_id", "n_control", "n_target", F.col("p").alias("p_welch"))
    m = stats.mann_whitney(buckets, "ctr", keys=["test_id"]).select("test_id", F.col("p").alias("p_mann_whitney"))
    return w.join(m, on="test_id", how="full").select(
        "test_id", "n_control", "n_target", "p_welch", "p_mann_whitney",
        _reject(F.col("p_welch"), alpha).alias("reject_welch"),
        _reject(F.col("p_mann_whitney"), alpha).alias("reject_mann_whitney"),
    )


def _spread(df: DataFrame) -> DataFrame:
    """Spread a small table over the cluster before exploding it into many draws."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism)


def _numbered(units: DataFrame, seed: int, groups: int = 64, columns: tuple[str, ...] = ("ctr",)) -> DataFrame:
    """Number the units of each arm from 0 (``position``) in the order of a hash, without sorting an arm in one task."""
    order = F.xxhash64(F.lit(seed), "user_id")
    rows = units.withColumn("_order", order).withColumn("_group", F.pmod("_order", F.lit(groups)))
    sizes = rows.groupBy("arm", "_group").agg(F.count("*").alias("_n"))
    before = Window.partitionBy("arm").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("arm", "_group", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    inside = Window.partitionBy("arm", "_group").orderBy("_order", "user_id")
    placed = rows.withColumn("_row", F.row_number().over(inside)).join(F.broadcast(starts), ["arm", "_group"])
    return placed.select("arm", *columns, (F.col("_start") + F.col("_row") - 1).alias("position"))


def aa_test(units: DataFrame, iterations: int = 10_000, sample_size: int = 500, seed: int = 42) -> DataFrame:
    """Welch t-tests of many equal-size random draws without replacement from the two arms.

    The units of each arm are numbered once.  An iteration draws positions by
    hash and keeps the first s distinct ones per arm, s = min(sample_size,
    floor(n / 2)) for the smaller arm.  Three times as many positions as needed
    hold s distinct ones however small the arm is.  The work depends on the
    number of draws, not on the number of users.
    """
    rows = units.where(F.col("ctr").isNotNull()).select("user_id", "arm", "ctr")
    sizes = rows.groupBy("arm").agg(F.count("*").alias("_n"))
    arms = sizes.agg(F.collect_list(F.struct("arm", "_n"))).scalar()  # two entries
    size = sizes.select(F.least(F.lit(sample_size), F.floor(F.min("_n") / 2)).cast("int")).scalar()
    draws = _spread(units.sparkSession.range(1, iterations + 1).select(F.col("id").cast("int").alias("iteration")))
    draws = draws.select("iteration", F.inline(arms)).withColumn("_s", size).where(F.col("_s") > 0)
    drawn = F.transform(
        F.sequence(F.lit(1), 3 * F.col("_s") + 64),
        lambda k: F.pmod(F.xxhash64(F.lit(seed), F.col("iteration"), F.col("arm"), k), F.col("_n")),
    )
    draws = draws.select("iteration", "arm", F.explode(F.slice(F.array_distinct(drawn), 1, F.col("_s"))).alias("position"))
    sample = draws.join(_numbered(rows, seed), ["arm", "position"])
    out = stats.welch_test(sample, "ctr", keys=["iteration"])
    return out.select("iteration", "n_control", "n_target", "t", "p")


def false_positive_share(aa: DataFrame, test_id: int, alpha: float = 0.05) -> DataFrame:
    """How many A/A iterations could be tested, how many find a difference, and their share (null if none could)."""
    tested, rejected = F.count("p"), F.count_if(F.col("p") <= alpha)
    return aa.agg(
        F.lit(test_id).cast("long").alias("test_id"),
        tested.alias("tested"),
        rejected.alias("rejected"),
        F.try_divide(rejected, tested).alias("share"),
    )


def poisson_bootstrap(units: DataFrame, n_bootstrap: int = 2000, seed: int = 42, keys: tuple[str, ...] = ("arm",)) -> DataFrame:
    """Pooled CTR under Poisson(1) unit weights, one row per group of ``keys`` and replicate.

    Units with equal likes and views are interchangeable, and the weights of n of
    them add up to a Poisson(n) draw.  So each distinct pair takes one draw per
    replicate, however many users share it, and a task passes on one row per group
    and replicate.  Draws depend on the seed, the group and the pair alone.
    """
    pairs = units.groupBy(*keys, "likes", "views").agg(F.count("*").alias("n"))
    pairs = pairs.withColumn("seed", F.xxhash64(F.lit(seed), *keys, "likes", "views"))

    def replicates(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple, np.ndarray] = {}
        for batch in batches:
            for *group, likes, views, n, own_seed in zip(*(c.to_pylist() for c in batch.columns)):
                weights = np.random.default_rng(own_seed % 2**64).poisson(n, n_bootstrap)
                total = sums.setdefault(tuple(group), np.zeros((2, n_bootstrap), np.int64))
                total += np.outer((likes, views), weights)
        for group, (likes, views) in sums.items():
            values = [*([v] * n_bootstrap for v in group), np.arange(1, n_bootstrap + 1), likes, views]
            yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(values, arrow.types)], schema=arrow)

    schema = T.StructType([*(pairs.schema[k] for k in keys), *(T.StructField(c, T.LongType()) for c in ("replicate", "likes", "views"))])
    arrow = to_arrow_schema(schema)
    drawn = pairs.mapInArrow(replicates, schema).groupBy(*keys, "replicate").agg(F.sum("likes").alias("_l"), F.sum("views").alias("_v"))
    return drawn.select(*keys, F.col("replicate").cast("int"), C.ratio("_l", "_v").alias("ctr"))


def bootstrap_test(replicates: DataFrame) -> DataFrame:
    """Welch's test on replicate CTRs (descriptive) and the 95 % interval of target minus control."""
    paired = replicates.groupBy("replicate").agg(
        F.max(F.when(F.col("arm") == "control", F.col("ctr"))).alias("c"),
        F.max(F.when(F.col("arm") == "target", F.col("ctr"))).alias("t"),
    )
    agg = paired.agg(
        F.count("c").cast("double").alias("n_c"), F.avg("c").alias("m_c"), F.var_samp("c").alias("v_c"),
        F.count("t").cast("double").alias("n_t"), F.avg("t").alias("m_t"), F.var_samp("t").alias("v_t"),
        F.percentile(F.col("t") - F.col("c"), [0.025, 0.975]).alias("_d"),
    )
    _, _, p = stats.welch_from_moments(
        F.col("n_c"), F.col("m_c"), F.col("v_c"), F.col("n_t"), F.col("m_t"), F.col("v_t")
    )
    return agg.select(p.alias("p"), F.col("_d")[0].alias("diff_lo"), F.col("_d")[1].alias("diff_hi"))


def linearized_ctr(units: DataFrame) -> DataFrame:
    """Welch's test on likes - c * views, c the pooled CTR of the test's control arm."""
    c = units.where(F.col("arm") == "control").groupBy("test_id").agg(C.ratio(F.sum("likes"), F.sum("views")).alias("c"))
    lin = units.join(c, on="test_id", how="left").withColumn("lin", F.col("likes") - F.col("c") * F.col("views"))
    w = stats.welch_test(lin, "lin", keys=["test_id"])
    return c.join(w, on="test_id", how="full").select("test_id", "c", "mean_control", "mean_target", "t", "df", "p")


SUMMARY_TYPES = ["t_test_ctr", "mann_whitney_ctr", "t_test_smoothed", "mann_whitney_smoothed"]
REPORT_TYPES = SUMMARY_TYPES + ["t_test_linearized"]


def experiment_summary(units: DataFrame, alpha: float = 0.05, smoothing: float = 5.0, tests: DataFrame | None = None) -> DataFrame:
    """Four p-values per test: Welch and Mann-Whitney on raw and on smoothed CTR.

    With ``tests`` every registered test gets its four rows, null p-values
    (reject false) where an arm has no units.
    """
    sm = smoothed_ctr(units, smoothing)
    long = units.select("test_id", "arm", F.lit("ctr").alias("variant"), F.col("ctr").alias("x")).unionByName(
        sm.select("test_id", "arm", F.lit("smoothed").alias("variant"), F.col("smoothed_ctr").alias("x"))
    )
    w = stats.welch_test(long, "x", keys=["test_id", "variant"]).select(
        "test_id", F.concat(F.lit("t_test_"), "variant").alias("type"), F.col("p").alias("pvalue")
    )
    m = stats.mann_whitney(long, "x", keys=["test_id", "variant"]).select(
        "test_id", F.concat(F.lit("mann_whitney_"), "variant").alias("type"), F.col("p").alias("pvalue")
    )
    out = w.unionByName(m)
    if tests is not None:
        skeleton = tests.select("test_id", F.explode(F.array(*[F.lit(t) for t in SUMMARY_TYPES])).alias("type"))
        out = skeleton.join(out, on=["test_id", "type"], how="left")
    return out.select("test_id", "type", "pvalue", _reject(F.col("pvalue"), alpha).alias("reject"))


def ab_test_report(tests: DataFrame, units: DataFrame, alpha: float = 0.05) -> DataFrame:
    """All deterministic results per registered test: five rows of type, pvalue, reject."""
    lin = linearized_ctr(units).select("test_id", F.lit("t_test_linearized").alias("type"), F.col("p").alias("pvalue"))
    results = experiment_summary(units, alpha).select("test_id", "type", "pvalue").unionByName(lin)
    skeleton = tests.select("test_id", F.explode(F.array(*[F.lit(t) for t in REPORT_TYPES])).alias("type"))
    out = skeleton.join(results, on=["test_id", "type"], how="left")
    return out.select("test_id", "type", "pvalue", _reject(F.col("pvalue"), alpha).alias("reject"))
