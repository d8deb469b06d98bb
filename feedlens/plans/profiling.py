"""Data-quality audits, audience, post and user profiles, and activity series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedlens.operators import profiling, timeseries
from feedlens.sources import schemas, tables

PROFILE_AS_OF = "2025-05-03"
SERIES_AS_OF = "2025-05-04"


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    logs = {"feed_actions": tables.feed_actions(spark, folder), "message_actions": tables.message_actions(spark, folder)}
    return profiling.null_profile(logs, schemas.SCHEMAS)


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.duplicate_keys(tables.feed_actions(spark, folder))


def _profiles(spark, folder, as_of):
    return profiling.user_profiles(tables.feed_actions(spark, folder), as_of)


def user_profiles(spark: SparkSession, folder: str, as_of: str = PROFILE_AS_OF) -> DataFrame:
    return _profiles(spark, folder, as_of)


def audience_composition(spark: SparkSession, folder: str, as_of: str = PROFILE_AS_OF) -> DataFrame:
    return profiling.audience_composition(_profiles(spark, folder, as_of))


def top_segments(spark: SparkSession, folder: str, as_of: str = PROFILE_AS_OF) -> DataFrame:
    return profiling.top_segments(_profiles(spark, folder, as_of))


def _posts(spark, folder):
    return profiling.post_stats(tables.feed_actions(spark, folder))


def post_stats(spark: SparkSession, folder: str) -> DataFrame:
    return _posts(spark, folder)


def describe_post_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.describe_post_metrics(_posts(spark, folder))


def post_zscores(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.post_zscores(_posts(spark, folder))


def post_view_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.post_view_quartiles(_posts(spark, folder))


def qq_points(spark: SparkSession, folder: str, n: int = 100) -> DataFrame:
    return profiling.qq_points(_posts(spark, folder), n)


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.correlation_matrix(_posts(spark, folder))


def post_box_stats(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.post_box_stats(_posts(spark, folder))


def _users(spark, folder, as_of):
    return profiling.user_engagement(tables.feed_actions(spark, folder), as_of)


def user_engagement(spark: SparkSession, folder: str, as_of: str = PROFILE_AS_OF) -> DataFrame:
    return _users(spark, folder, as_of)


def views_histogram(spark: SparkSession, folder: str, as_of: str = PROFILE_AS_OF, bins: int = 20) -> DataFrame:
    return profiling.views_histogram(_users(spark, folder, as_of), bins)


def engagement_by_segment(spark: SparkSession, folder: str, as_of: str = PROFILE_AS_OF) -> DataFrame:
    return profiling.engagement_by_segment(_users(spark, folder, as_of))


def age_ctr_grid(spark: SparkSession, folder: str, as_of: str = PROFILE_AS_OF) -> DataFrame:
    return profiling.age_ctr_grid(_users(spark, folder, as_of))


def daily_activity_series(spark: SparkSession, folder: str, as_of: str = SERIES_AS_OF) -> DataFrame:
    return timeseries.daily_activity_series(tables.feed_actions(spark, folder), as_of)


def hourly_activity_series(spark: SparkSession, folder: str) -> DataFrame:
    return timeseries.hourly_activity_series(tables.feed_actions(spark, folder))


def hour_of_day_profile(spark: SparkSession, folder: str) -> DataFrame:
    return timeseries.hour_of_day_profile(tables.feed_actions(spark, folder))


def stl_decompose(spark: SparkSession, folder: str, as_of: str = SERIES_AS_OF) -> DataFrame:
    return timeseries.stl_daily_users(tables.feed_actions(spark, folder), as_of)


def segment_stl(spark: SparkSession, folder: str) -> DataFrame:
    return timeseries.segment_hourly_stl(tables.feed_actions(spark, folder))


def approx_daily_users(spark: SparkSession, folder: str) -> DataFrame:
    return timeseries.approx_daily_users(tables.feed_actions(spark, folder), tables.message_actions(spark, folder))


def approx_post_reach(spark: SparkSession, folder: str) -> DataFrame:
    return timeseries.approx_post_reach(tables.feed_actions(spark, folder))


def post_scatter_by_quartile(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.post_scatter_by_quartile(_posts(spark, folder))


def age_density_by_source(spark: SparkSession, folder: str, as_of: str = PROFILE_AS_OF, max_age: int = 60) -> DataFrame:
    return profiling.age_density_by_source(_profiles(spark, folder, as_of), max_age)


def post_joint_distribution(spark: SparkSession, folder: str, bins: int = 20) -> DataFrame:
    return profiling.post_joint_distribution(_posts(spark, folder), bins)
