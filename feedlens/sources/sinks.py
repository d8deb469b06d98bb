"""Writers of derived tables and outboxes.

Tables are path-based Parquet datasets partitioned by a date or key column.
Writes use dynamic partition overwrite, so a rerun replaces exactly the
partitions it produces and leaves every other partition alone; that makes the
daily jobs idempotent and lets a backfill resume after a stop.  Outboxes
(report rows, alerts) are keyed tables that a rerun never duplicates.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

OUTPUT_DIR_CONF = "feedlens.output.dir"


def _join(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/"), *parts])


def _source_tag(source_folder: str) -> str:
    """A short stable tag of a source folder (URIs as given, local paths made absolute)."""
    key = source_folder if "://" in source_folder else os.path.abspath(source_folder)
    return "src-" + hashlib.sha1(key.rstrip("/").encode()).hexdigest()[:10]


def output_root(spark: SparkSession, source_folder: str) -> str:
    """Shared folder for the tables derived from one source folder.

    Taken from ``feedlens.output.dir`` or else the session's warehouse
    directory; each source folder gets its own sub-folder so derived tables
    of different inputs never mix.
    """
    base = spark.conf.get(OUTPUT_DIR_CONF, None)
    if not base:
        base = _join(spark.conf.get("spark.sql.warehouse.dir"), "feedlens")
    return _join(base, _source_tag(source_folder))


def table_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
    except AnalysisException:
        return False
    return True


def write_partitions(
    df: DataFrame, path: str, partition_cols: list[str], layout: str = "cluster", range_keys: tuple[str, ...] = ()
) -> None:
    """Create the table if absent and replace only the partitions present in ``df``.

    ``layout`` decides how rows reach the writers:

    * ``"cluster"``: hash by the partition columns, one file per partition;
      for derived tables whose partitions are small (a day of cube rows).
    * ``"range"``: range-partition by the partition columns then
      ``range_keys``, so each task writes a few contiguous partitions and a
      large partition still spreads over several tasks; for big shuffled
      outputs.
    * ``"as_is"``: no shuffle; for scans written in input order (landing).
    """
    if layout == "cluster":
        df = df.repartition(*partition_cols)
    elif layout == "range":
        df = df.repartitionByRange(*partition_cols, *range_keys)
    elif layout != "as_is":
        raise ValueError(f"unknown layout {layout!r}")
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def _publications(path: str) -> str:
    return f"{path}/publications"


def published(spark: SparkSession, path: str) -> DataFrame | None:
    """The table that :func:`publish` last completed at ``path``, or None."""
    if not table_exists(spark, _publications(path)):
        return None
    number = spark.read.parquet(_publications(path)).agg(F.max("id")).first()[0]
    return spark.read.parquet(f"{path}/copy-{number % 2}")


def publish(df: DataFrame, path: str) -> DataFrame:
    """Replace a whole table and read it back; it may be built from the one it replaces.

    Two copies take turns.  The new one is written beside the current one and
    counts only once a row in the list of publications says so.  A run that
    stops before leaves the current table as it was.
    """
    spark = df.sparkSession
    number = 0
    if table_exists(spark, _publications(path)):
        number = spark.read.parquet(_publications(path)).agg(F.max("id")).first()[0] + 1
    df.write.mode("overwrite").parquet(f"{path}/copy-{number % 2}")
    spark.range(number, number + 1, 1, 1).write.mode("append").parquet(_publications(path))
    return published(spark, path)


def append_new(df: DataFrame, path: str, keys: list[str], partition_cols: list[str] | None = None) -> int:
    """Append the rows of ``df`` whose key is not yet in the table at ``path``.

    Returns the number of rows appended; nothing is written when there are
    none, so an outbox only changes when something new is to be published.
    ``df`` must be small (alerts, report rows): it is materialised once.
    """
    spark = df.sparkSession
    fresh = df
    if table_exists(spark, path):
        existing = spark.read.parquet(path).select(*keys)
        fresh = df.join(existing, on=[df[k].eqNullSafe(existing[k]) for k in keys], how="left_anti")
    fresh = fresh.cache()
    count = fresh.count()
    if count:
        writer = fresh.write.mode("append")
        if partition_cols:
            writer = writer.partitionBy(*partition_cols)
        writer.parquet(path)
    fresh.unpersist()
    return count


def materialize(df: DataFrame, source_folder: str) -> DataFrame:
    """Write ``df`` once to the checkpoint folder and read it back, cutting its lineage.

    Used for intermediate tables that several branches of a job read (the
    experiment unit table), so the logs are scanned once and a lost executor
    re-reads the checkpoint instead of recomputing the scan.  The session's
    checkpoint folder is used; one under the output root is set only when the
    session has none.
    """
    spark = df.sparkSession
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        configured = spark.conf.get("spark.checkpoint.dir", None)
        sc.setCheckpointDir(configured or _join(output_root(spark, source_folder), "_checkpoints"))
    return df.checkpoint(eager=True)
