"""Retention and drop-diagnosis jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.operators import retention as rt
from feedlens.sources import sinks, tables

COHORTS = {"start_from": "2025-04-06", "start_to": "2025-04-12", "day_before": "2025-04-27"}
DROP = {"drop_day": "2025-04-15", "after_day": "2025-04-16"}


def _retention(spark, folder, start_from, start_to, day_before):
    return rt.cohort_retention(tables.feed_actions(spark, folder), start_from, start_to, day_before)


def cohort_retention(spark: SparkSession, folder: str, start_from: str = COHORTS["start_from"],
                     start_to: str = COHORTS["start_to"], day_before: str = COHORTS["day_before"]) -> DataFrame:
    return _retention(spark, folder, start_from, start_to, day_before)


def retention_matrix(spark: SparkSession, folder: str, start_from: str = COHORTS["start_from"],
                     start_to: str = COHORTS["start_to"], day_before: str = COHORTS["day_before"]) -> DataFrame:
    return rt.retention_matrix(_retention(spark, folder, start_from, start_to, day_before))


def retention_gap(spark: SparkSession, folder: str, start_from: str = COHORTS["start_from"],
                  start_to: str = COHORTS["start_to"], day_before: str = COHORTS["day_before"]) -> DataFrame:
    return rt.retention_gap(_retention(spark, folder, start_from, start_to, day_before))


def n_day_retention(spark: SparkSession, folder: str, n: int = 14, start_from: str = COHORTS["start_from"],
                    start_to: str = COHORTS["start_to"], day_before: str = COHORTS["day_before"]) -> DataFrame:
    return rt.n_day_retention(_retention(spark, folder, start_from, start_to, day_before), n)


def cohort_engagement(spark: SparkSession, folder: str, campaign_day: str = "2025-04-08",
                      control_day: str = "2025-04-01", horizon: int = 7) -> DataFrame:
    return rt.cohort_engagement(tables.feed_actions(spark, folder), campaign_day, control_day, horizon)


def _groups(spark, folder, drop_day, after_day):
    return rt.drop_groups(tables.feed_actions(spark, folder), drop_day, after_day)


def drop_groups(spark: SparkSession, folder: str, drop_day: str = DROP["drop_day"], after_day: str = DROP["after_day"]) -> DataFrame:
    return _groups(spark, folder, drop_day, after_day)


def group_activity(spark: SparkSession, folder: str, drop_day: str = DROP["drop_day"], after_day: str = DROP["after_day"]) -> DataFrame:
    return rt.group_activity(_groups(spark, folder, drop_day, after_day))


def group_composition(spark: SparkSession, folder: str, drop_day: str = DROP["drop_day"], after_day: str = DROP["after_day"]) -> DataFrame:
    return rt.group_composition(_groups(spark, folder, drop_day, after_day))


def country_shift(spark: SparkSession, folder: str, drop_day: str = DROP["drop_day"], after_day: str = DROP["after_day"]) -> DataFrame:
    return rt.country_shift(_groups(spark, folder, drop_day, after_day))


def city_shift(spark: SparkSession, folder: str, drop_day: str = DROP["drop_day"], after_day: str = DROP["after_day"]) -> DataFrame:
    return rt.city_shift(_groups(spark, folder, drop_day, after_day))


def drop_diagnosis_report(spark: SparkSession, folder: str, drop_day: str = DROP["drop_day"],
                          after_day: str = DROP["after_day"], outbox: str | None = None) -> DataFrame:
    """The drop investigation as one job: every finding as (section, key, metric, value) rows.

    The groups are built once and cached; activity, composition and the
    country and city shifts are stored under ``drop_day`` in the outbox.
    """
    outbox = outbox or sinks.output_root(spark, folder) + "/outbox/drop_diagnosis"
    groups = _groups(spark, folder, drop_day, after_day).persist()

    def flat(df: DataFrame, section: str, keys: list[str], metrics: list[str]) -> DataFrame:
        key = F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("null")) for k in keys])
        cells = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])
        return df.select(F.lit(section).alias("section"), key.alias("key"), F.inline(cells))

    report = (
        flat(rt.group_activity(groups), "group_activity", ["grp"], ["rows", "likes_per_user", "views_per_user"])
        .unionByName(flat(rt.group_composition(groups), "group_composition", ["grp", "dimension", "value"], ["n", "pct"]))
        .unionByName(flat(rt.country_shift(groups), "country_shift", ["country"],
                          ["control_n", "on_drop_n", "control_pct", "on_drop_pct", "delta_pct"]))
        .unionByName(flat(rt.city_shift(groups), "city_shift", ["city"],
                          ["control_n", "on_drop_n", "control_pct", "on_drop_pct", "delta_pct", "delta_n"]))
        .withColumn("drop_day", F.to_date(F.lit(drop_day)))
    )
    sinks.write_partitions(report, outbox, ["drop_day"])
    groups.unpersist()
    stored = spark.read.parquet(outbox)
    return stored.where(F.col("drop_day") == F.to_date(F.lit(drop_day))).drop("drop_day")
