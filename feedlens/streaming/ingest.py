"""Continuous landing of the feed log, exactly once.

Accepted rows go to the date-partitioned table through Spark's file sink,
whose commit log (``_spark_metadata``) and the query checkpoint make each
input file land exactly once across stops and restarts; rejected rows go the
same way to a quarantine table with their reason.

A task keeps one file open for each day it meets, so rows are not sorted by day
before they are written and nothing is spilled.  Only days beyond
``OPEN_DAYS`` in one task are sorted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedlens.operators import ingest
from feedlens.sources import schemas, sinks
from feedlens.streaming.sources import read_log_stream

#: Days that a task writes side by side; their buffers together hold no more than the task's input.
OPEN_DAYS = 200
OPEN_FILES_CONF = "spark.sql.maxConcurrentOutputFileWriters"


def start_feed_landing(spark: SparkSession, folder: str, target: str, quarantine: str, checkpoint: str,
                       available_now: bool = True, max_files_per_trigger: int | None = None):
    """Start the two landing queries (accepted, quarantined); returns them.

    The session's limit of open files is raised and must stay so while they
    run, as every batch reads it.
    """
    raw = read_log_stream(spark, folder, "feed_actions", max_files_per_trigger)
    spark.conf.set(OPEN_FILES_CONF, max(OPEN_DAYS, int(spark.conf.get(OPEN_FILES_CONF))))
    accepted, rejected = ingest.split(raw, ingest.feed_rejection())
    queries = []
    for df, path, name in ((accepted, target, "accepted"), (rejected, quarantine, "rejected")):
        writer = (
            df.writeStream.format("parquet")
            .partitionBy("event_date")
            .option("checkpointLocation", f"{checkpoint}/{name}")
            .outputMode("append")
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        queries.append(writer.start(path))
    return queries


def stream_feed_ingest(spark: SparkSession, folder: str, target: str | None = None, quarantine: str | None = None,
                       checkpoint: str | None = None) -> DataFrame:
    """Land everything available now and return the landed table."""
    root = sinks.output_root(spark, folder)
    target = target or f"{root}/streamed/feed_actions"
    quarantine = quarantine or f"{root}/streamed_quarantine/feed_actions"
    checkpoint = checkpoint or f"{root}/streamed_progress/feed_actions"  # beside its tables, so neither outlives the other
    open_files = spark.conf.get(OPEN_FILES_CONF)
    try:
        for q in start_feed_landing(spark, folder, target, quarantine, checkpoint):
            q.awaitTermination()
    finally:
        spark.conf.set(OPEN_FILES_CONF, open_files)
    columns = [f.name for f in schemas.FEED_ACTIONS.fields] + ["event_date"]
    return spark.read.parquet(target).select(*columns)
