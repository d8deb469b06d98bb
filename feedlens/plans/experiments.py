"""Experiment jobs over the feed log and the experiment register."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.operators import experiments as ex
from feedlens.operators import sensitivity
from feedlens.sources import sinks, tables


def _units(spark: SparkSession, folder: str, test_id: int | None = None, attrs: bool = False,
           reused: bool = False) -> DataFrame:
    """Unit table of the register (or one test); ``reused`` checkpoints it for jobs that read it often."""
    tests = tables.ab_tests(spark, folder)
    if test_id is not None:
        tests = tests.where(F.col("test_id") == test_id)
    feed = tables.feed_actions(spark, folder)
    window = ex.register_window(tests)
    if window[0] is None:
        return ex.experiment_units(feed, tests, None, attrs).limit(0)
    units = ex.experiment_units(feed, tests, window, attrs)
    return sinks.materialize(units, folder) if reused else units


def assign_groups(spark: SparkSession, folder: str, salt: str = "exp_1", n_groups: int = 5) -> DataFrame:
    return ex.assign_groups(tables.feed_actions(spark, folder), salt, n_groups)


def group_balance(spark: SparkSession, folder: str) -> DataFrame:
    return ex.group_balance(tables.feed_actions(spark, folder))


def user_ctr(spark: SparkSession, folder: str) -> DataFrame:
    """The experiment unit table of every registered test."""
    return _units(spark, folder).select("test_id", "user_id", "arm", "likes", "views", "ctr")


def arm_summary(spark: SparkSession, folder: str, split: float = 0.22) -> DataFrame:
    return ex.arm_summary(_units(spark, folder), split, tables.ab_tests(spark, folder))


def experiment_segments(spark: SparkSession, folder: str, test_id: int = 102) -> DataFrame:
    return ex.experiment_segments(_units(spark, folder, test_id, attrs=True))


def welch_test(spark: SparkSession, folder: str) -> DataFrame:
    return ex.welch_test(_units(spark, folder), tests=tables.ab_tests(spark, folder))


def mann_whitney(spark: SparkSession, folder: str) -> DataFrame:
    return ex.mann_whitney(_units(spark, folder), tests=tables.ab_tests(spark, folder))


def smoothed_ctr(spark: SparkSession, folder: str, alpha: float = 5.0) -> DataFrame:
    return ex.smoothed_ctr(_units(spark, folder), alpha)


def bucket_ctr(spark: SparkSession, folder: str, n_buckets: int = 50) -> DataFrame:
    return ex.bucket_ctr(_units(spark, folder), n_buckets)


def bucket_tests(spark: SparkSession, folder: str, n_buckets: int = 50) -> DataFrame:
    out = ex.bucket_tests(ex.bucket_ctr(_units(spark, folder), n_buckets))
    skeleton = tables.ab_tests(spark, folder).select("test_id")
    filled = ex.per_test(skeleton, out.drop("reject_welch", "reject_mann_whitney"))
    return filled.select(
        "*",
        F.coalesce(F.col("p_welch") <= 0.05, F.lit(False)).alias("reject_welch"),
        F.coalesce(F.col("p_mann_whitney") <= 0.05, F.lit(False)).alias("reject_mann_whitney"),
    )


def aa_test(
    spark: SparkSession, folder: str, test_id: int = 101, iterations: int = 10_000, sample_size: int = 500, seed: int = 42
) -> DataFrame:
    return ex.aa_test(_units(spark, folder, test_id, reused=True), iterations, sample_size, seed)


def false_positive_share(
    spark: SparkSession, folder: str, test_id: int = 101, iterations: int = 10_000, sample_size: int = 500, alpha: float = 0.05
) -> DataFrame:
    """How often random draws from two untreated groups show a difference."""
    return ex.false_positive_share(aa_test(spark, folder, test_id, iterations, sample_size), test_id, alpha)


def test_sensitivity(spark: SparkSession, folder: str, test_id: int = 101, iterations: int = 1000) -> DataFrame:
    """How often each test method finds a true lift, from samples of an A/A test's users."""
    return sensitivity.test_sensitivity(_units(spark, folder, test_id, reused=True), iterations=iterations)


def poisson_bootstrap(spark: SparkSession, folder: str, test_id: int = 102, n_bootstrap: int = 2000, seed: int = 42) -> DataFrame:
    return ex.poisson_bootstrap(_units(spark, folder, test_id), n_bootstrap, seed)


def bootstrap_test(spark: SparkSession, folder: str, test_id: int = 102, n_bootstrap: int = 2000, seed: int = 42) -> DataFrame:
    return ex.bootstrap_test(ex.poisson_bootstrap(_units(spark, folder, test_id), n_bootstrap, seed))


def linearized_ctr(spark: SparkSession, folder: str) -> DataFrame:
    return ex.per_test(tables.ab_tests(spark, folder).select("test_id"), ex.linearized_ctr(_units(spark, folder)), ())


def experiment_summary(spark: SparkSession, folder: str, alpha: float = 0.05) -> DataFrame:
    return ex.experiment_summary(_units(spark, folder, reused=True), alpha, tests=tables.ab_tests(spark, folder))


def ab_test_report(spark: SparkSession, folder: str, alpha: float = 0.05, target: str | None = None) -> DataFrame:
    """Run every registered test and store the results keyed by test and type.

    The register is checked first (arms differ, window not empty).  Results
    are written partitioned by ``test_id``, so a rerun replaces a test's rows.
    """
    tests = tables.ab_tests(spark, folder)
    ex.validate_tests(tests)
    target = target or sinks.output_root(spark, folder) + "/experiment_results"
    report = ex.ab_test_report(tests, _units(spark, folder, reused=True), alpha)
    sinks.write_partitions(report, target, ["test_id"])
    stored = spark.read.parquet(target)
    return stored.join(tests.select("test_id"), on="test_id", how="left_semi").select(
        F.col("test_id").cast("long"), "type", "pvalue", "reject"  # as a partition column it comes back as int
    )
