"""Validation of raw log rows before they are landed.

A row is accepted or set aside with a reason; accepted and rejected rows
together are exactly the input, counted with repeats.  Nothing is
deduplicated: the logs have no row id, so two identical rows may be two
genuine actions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.functions import columns as C

VALID_ACTIONS = (C.VIEW, C.LIKE)


def feed_rejection(df: DataFrame | None = None) -> Column:
    """Why a feed row is rejected, or null when it is accepted."""
    return (
        F.when(F.col("user_id").isNull(), "null user_id")
        .when(F.col("post_id").isNull(), "null post_id")
        .when(F.col("action").isNull(), "null action")
        .when(F.col("time").isNull(), "null time")
        .when(~F.col("action").isin(*VALID_ACTIONS), "invalid action")
    )


def message_rejection(df: DataFrame | None = None) -> Column:
    """Why a message row is rejected (no sender or no time), or null."""
    return F.when(F.col("user_id").isNull(), "null user_id").when(F.col("time").isNull(), "null time")


def split(df: DataFrame, reason: Column) -> tuple[DataFrame, DataFrame]:
    """(accepted rows with event_date, rejected rows with reason and event_date)."""
    tagged = df.withColumn("_reason", reason).withColumn("event_date", C.utc_date("time"))
    accepted = tagged.where(F.col("_reason").isNull()).drop("_reason")
    rejected = tagged.where(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
    return accepted, rejected
