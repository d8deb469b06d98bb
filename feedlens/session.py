"""Session helpers.

Every date, hour and fifteen-minute bucket in this library is a UTC clock
value, so jobs pin the session time zone to UTC before they build a plan.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Spark removes the checkpoints of intermediate tables once nothing refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def ensure_utc(spark: SparkSession) -> SparkSession:
    """Set the session time zone to UTC; dates and hours are UTC values."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def local_session(cores: int = 8, shuffle_partitions: int = 8, **extra: str) -> SparkSession:
    """A local session with the settings the library expects (for scripts and tests)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("feedlens")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for key, value in {**DEFAULT_CONF, **extra}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return ensure_utc(spark)


def ship_library() -> None:
    """Send this library's functions to Python workers by value.

    Jobs that run Python per group (``applyInPandas``) then work even where
    the workers have no installed copy of the package.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__package__])
