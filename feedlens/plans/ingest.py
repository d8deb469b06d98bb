"""Landing jobs: raw logs into date-partitioned tables, with a quarantine."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.operators import ingest
from feedlens.sources import schemas, sinks, tables


def _land(spark: SparkSession, folder: str, name: str, reason, target: str | None, quarantine: str | None) -> DataFrame:
    root = sinks.output_root(spark, folder)
    target = target or f"{root}/landed/{name}"
    quarantine = quarantine or f"{root}/quarantine/{name}"
    accepted, rejected = ingest.split(tables.read_table(spark, folder, name), reason)
    landed, refused = (_written(df, path) for df, path in ((accepted, target), (rejected, quarantine)))
    if (landed or refused) and sinks.table_exists(spark, quarantine):
        _clear_days(spark, quarantine, min(landed | refused), max(landed | refused), refused)
    columns = [f.name for f in schemas.SCHEMAS[name].fields] + ["event_date"]
    stored = spark.read.parquet(target)
    return stored.where(F.col("event_date").isin(*landed) if landed else F.lit(False)).select(*columns)


def _written(df: DataFrame, path: str) -> set[dt.date]:
    """Write date partitions in files of even size; return the dates."""
    sinks.write_partitions(df.hint("rebalance", "event_date"), path, ["event_date"], layout="as_is")
    days = df.select("event_date").distinct().collect()  # reads the columns that decide only
    return {row.event_date for row in days if row.event_date}


def _clear_days(spark: SparkSession, quarantine: str, first: dt.date, last: dt.date, keep: set[dt.date]) -> None:
    """Replace the quarantined rows of days that were landed again and now have none."""
    stored = spark.read.parquet(quarantine).where(F.col("event_date").between(first, last))
    for row in stored.select("event_date").distinct().collect():
        if row.event_date not in keep:
            none = stored.drop("event_date").limit(0)
            spark.createDataFrame([], none.schema).write.mode("overwrite").parquet(f"{quarantine}/event_date={row.event_date}")


def feed_log_ingest(spark: SparkSession, folder: str, target: str | None = None, quarantine: str | None = None) -> DataFrame:
    """Land the feed log by UTC date; rows with a missing key or an invalid action go to quarantine.

    A rerun over the same days replaces those days only.  Returns the landed
    rows of the days in the input.
    """
    return _land(spark, folder, "feed_actions", ingest.feed_rejection(), target, quarantine)


def message_log_ingest(spark: SparkSession, folder: str, target: str | None = None, quarantine: str | None = None) -> DataFrame:
    """Land the message log by UTC date; rows without a sender or time go to quarantine."""
    return _land(spark, folder, "message_actions", ingest.message_rejection(), target, quarantine)
