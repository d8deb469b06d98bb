"""Readers of the event logs.

A folder of tables holds one Parquet dataset per table, named
``<table>.parquet`` (a file or a directory of files).  Tables are read with
their declared schema, never inferred, so a drifted file fails loudly instead
of changing column types downstream.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from feedlens.session import ensure_utc
from feedlens.sources.schemas import SCHEMAS, nullable


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside a folder of tables."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of the folder with its declared schema."""
    ensure_utc(spark)
    return spark.read.schema(nullable(SCHEMAS[name])).parquet(table_path(folder, name))


def feed_actions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "feed_actions")


def message_actions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "message_actions")


def ab_tests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ab_tests")


def register_views(spark: SparkSession, folder: str, names: tuple[str, ...] = tuple(SCHEMAS)) -> list[str]:
    """Register the folder's tables as session views under their names, for ``spark.sql``."""
    for name in names:
        read_table(spark, folder, name).createOrReplaceTempView(name)
    return list(names)
