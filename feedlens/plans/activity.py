"""Daily ETL jobs: the user-day table and the activity cube."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions import columns as C
from feedlens.operators import activity
from feedlens.sources import sinks, tables

CUBE_PARTITION = "event_date"


def user_day_activity(spark: SparkSession, folder: str, first: str | None = None, last: str | None = None) -> DataFrame:
    """Per user and UTC day: feed and messenger counters with os, gender and age band."""
    return activity.user_day_activity(
        tables.feed_actions(spark, folder), tables.message_actions(spark, folder), first, last
    )


def cube_path(spark: SparkSession, folder: str) -> str:
    return sinks.output_root(spark, folder) + "/activity_cube"


def daily_activity_cube(spark: SparkSession, folder: str, day: str = "2025-05-03", target: str | None = None) -> DataFrame:
    """Build one day of the activity cube and load it as that day's partition.

    The target is created when absent; a rerun for the same day replaces its
    partition and leaves the other days alone.  Returns the day's stored rows.
    """
    day = C.as_date(day)
    target = target or cube_path(spark, folder)
    cube = activity.daily_activity_cube(tables.feed_actions(spark, folder), tables.message_actions(spark, folder), day)
    sinks.write_partitions(cube, target, [CUBE_PARTITION])
    return _stored_days(spark, target, day, day)


def _stored_days(spark: SparkSession, target: str, first: dt.date, last: dt.date) -> DataFrame:
    stored = spark.read.parquet(target)
    return stored.where(F.col(CUBE_PARTITION).between(C.lit_date(first), C.lit_date(last))).select(
        CUBE_PARTITION, "dimension", "dimension_value", *activity.MEASURES
    )


def _stale_days(spark: SparkSession, sources: DataFrame, target: str) -> tuple[list[dt.date], list[dt.date]]:
    """Dates whose rows differ from those that the stored cube was built from, and those of them that it has.

    Bounded lists: one entry per date.
    """
    loaded = {}
    if sinks.table_exists(spark, f"{target}_sources"):
        loaded = dict(spark.read.schema("version string, event_date date").parquet(f"{target}_sources").select(CUBE_PARTITION, "version").collect())
    stale = sorted(r.event_date for r in sources.select(CUBE_PARTITION, "version").collect() if loaded.get(r.event_date) != r.version)
    return stale, [day for day in stale if day in loaded]


def _load_days(
    spark: SparkSession, feed: DataFrame, messages: DataFrame, sources: DataFrame, target: str, days: list[dt.date], reported: list[dt.date]
) -> None:
    """Rebuild ``days`` of the cube and note what changes in those ``reported``.

    The notes are written before the cube and the list of loaded sources after it.
    So a run that stops in between is made up for by the next one: days not yet
    replaced give the same notes again, and replaced ones leave theirs as they are.
    """
    of = F.col(CUBE_PARTITION).isin(*[C.lit_date(d) for d in days])
    cube = activity.activity_cube(feed, messages, days[0], days[-1]).where(of).persist()
    versions = sources.where(of)
    if reported:
        stored = spark.read.parquet(target).select(cube.columns) if sinks.table_exists(spark, target) else cube.limit(0)
        of_reported = F.col(CUBE_PARTITION).isin(*[C.lit_date(d) for d in reported])
        changes = activity.changed_figures(stored.where(of & of_reported), cube.where(of_reported))
        sinks.write_partitions(changes.join(versions, CUBE_PARTITION), f"{target}_corrections", [CUBE_PARTITION, "version"])
    sinks.write_partitions(cube, target, [CUBE_PARTITION])
    sinks.write_partitions(versions, f"{target}_sources", [CUBE_PARTITION])
    cube.unpersist()


CORRECTIONS = "dimension string, dimension_value string, measure string, before long, after long, event_date date, version string"


def restate_cube(spark: SparkSession, feed: DataFrame, messages: DataFrame, target: str) -> DataFrame:
    """Bring the stored cube up to date with the logs and return every figure that changed with a date's last load.

    Only dates with new rows are rebuilt.  The first load of an absent cube
    publishes figures and corrects none; later, a date that the cube lacked
    counts as 0 before.
    """
    first_load = not sinks.table_exists(spark, f"{target}_sources")
    sources = activity.day_sources(feed, messages).persist()
    stale, _ = _stale_days(spark, sources, target)
    if stale:
        _load_days(spark, feed, messages, sources, target, stale, [] if first_load else stale)
    sources.unpersist()
    if not sinks.table_exists(spark, f"{target}_corrections"):
        return spark.createDataFrame([], CORRECTIONS).drop("version").select(CUBE_PARTITION, "dimension", "dimension_value", "measure", "before", "after")
    current = spark.read.schema("version string, event_date date").parquet(f"{target}_sources")
    corrections = spark.read.schema(CORRECTIONS).parquet(f"{target}_corrections")
    return corrections.join(current, [CUBE_PARTITION, "version"]).select(CUBE_PARTITION, "dimension", "dimension_value", "measure", "before", "after")


def activity_cube_backfill(
    spark: SparkSession,
    folder: str,
    start: str = "2025-03-02",
    end: str = "2025-05-03",
    target: str | None = None,
    days_per_job: int = 31,
) -> DataFrame:
    """Build the cube for every day of a range, resuming where a stopped run ended.

    Days whose rows are the ones that the stored cube was built from are skipped;
    a day with late rows is built again, and what that changes is noted beside the
    cube (see :func:`restate_cube`).  Each job builds up to ``days_per_job`` days
    and commits whole day partitions, so a stop loses at most the job in flight
    and a rerun changes nothing.
    """
    first, last = C.as_date(start), C.as_date(end)
    target = target or cube_path(spark, folder)
    span = C.day_range("time", first, last)
    feed, messages = tables.feed_actions(spark, folder).where(span), tables.message_actions(spark, folder).where(span)
    sources = activity.day_sources(feed, messages).persist()
    stale, loaded = _stale_days(spark, sources, target)
    for i in range(0, len(stale), days_per_job):
        days = stale[i : i + days_per_job]
        _load_days(spark, feed, messages, sources, target, days, [d for d in loaded if d in days])
    sources.unpersist()
    if not sinks.table_exists(spark, target):
        return activity.activity_cube(feed, messages, first, last).limit(0)
    return _stored_days(spark, target, first, last)
