"""Which dates each user was active on, kept by month.

A month of a user is one row with a bit for each date.  Rows of one month merge
by OR, so days can be added in any order, late and more than once.  First days
and whole calendars come from these rows, without the logs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.functions import columns as C

KEYS = ["month", "product", "user_id"]


def active_months(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Rows of the logs as (month, product, user_id, days): any feed row counts, and sent messages."""
    rows = feed.select(F.lit("feed").alias("product"), "user_id", C.utc_date("time").alias("day")).unionByName(
        messages.select(F.lit("messenger").alias("product"), "user_id", C.utc_date("time").alias("day"))
    )
    days = F.bit_or(F.expr("shiftleft(1, day(day) - 1)")).alias("days")
    return rows.where("day is not null").groupBy(F.trunc("day", "month").alias("month"), "product", "user_id").agg(days)


def merge_months(months: DataFrame, more: DataFrame) -> DataFrame:
    """Both tables as one, with one row per user and month."""
    return months.unionByName(more).groupBy(*KEYS).agg(F.bit_or("days").alias("days"))


def _marks(days: Column) -> Column:
    """A month's dates as '0' and '1', the first date first."""
    return F.reverse(F.lpad(F.bin(days), 31, "0"))


def _first(month: str = "month", days: str = "days") -> Column:
    return F.date_add(month, F.instr(_marks(F.col(days)), "1") - 1)


def first_days(months: DataFrame, product: str) -> DataFrame:
    """Each user's first active date in a product: (user_id, start_day)."""
    return months.where(F.col("product") == product).groupBy("user_id").agg(F.min(_first()).alias("start_day"))


def user_calendar(months: DataFrame) -> DataFrame:
    """One row per product and user: first_day, last_day, active_days, calendar ('1' or '0' for each date between them)."""
    last = F.date_add("month", 31 - F.instr(F.lpad(F.bin("days"), 31, "0"), "1"))
    users = months.groupBy("product", "user_id").agg(
        F.min(_first()).alias("first_day"),
        F.max(last).alias("last_day"),
        F.sum(F.bit_count("days")).cast("long").alias("active_days"),
        F.map_from_entries(F.collect_list(F.struct("month", "days"))).alias("_months"),  # one entry per month
    )
    every = F.sequence(F.trunc("first_day", "month"), F.trunc("last_day", "month"), F.expr("interval 1 month"))
    length = F.datediff("last_day", "first_day") + 1
    marks = F.array_join(
        F.transform(every, lambda m: F.substring(_marks(F.coalesce(F.col("_months")[m], F.lit(0))), F.lit(1), F.dayofmonth(F.last_day(m)))), ""
    )
    return users.select(
        "product", "user_id", "first_day", "last_day", "active_days", F.substring(marks, F.dayofmonth("first_day"), length).alias("calendar")
    )
