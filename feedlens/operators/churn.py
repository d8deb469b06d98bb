"""Risk that an active feed user stays away for the next week.

The model is a logistic regression on the past weeks, where the outcome is
known: which users of a week had no feed row in the week after it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions import columns as C

WEEK = 7
#: Dates of history behind each prediction.
HISTORY = 28
#: Weeks with a known outcome that the model learns from.
TRAINING_WEEKS = 3


def user_weeks(feed: DataFrame, messages: DataFrame, cutoffs: list[dt.date]) -> DataFrame:
    """Habits of each user with a feed row in the week before a cut-off date, and whether they then stayed away a week.

    One pass over the logs serves all cut-off dates.
    """
    span = C.day_range("time", min(cutoffs) - dt.timedelta(days=HISTORY), max(cutoffs) + dt.timedelta(days=WEEK - 1))
    day = C.utc_date("time").alias("day")
    feed_days = feed.where(span).groupBy("user_id", day).agg(C.views().alias("views"), C.likes().alias("likes"))
    sent_days = messages.where(span).groupBy("user_id", day).agg(F.count("*").alias("sent"))
    days = feed_days.unionByName(sent_days, allowMissingColumns=True)
    days = days.withColumn("cutoff", F.explode(F.array(*[C.lit_date(d) for d in cutoffs]))).withColumn("ago", F.datediff("cutoff", "day"))
    in_feed, week, month = F.col("views").isNotNull(), F.col("ago").between(1, WEEK), F.col("ago").between(1, HISTORY)

    def total(column: str):
        return F.log1p(F.coalesce(F.sum(F.when(week, F.col(column))), F.lit(0)).cast("double")).alias(column)

    users = days.groupBy("cutoff", "user_id").agg(
        F.min(F.when(in_feed & month, F.col("ago"))).alias("last_seen"),
        F.count_if(in_feed & week).alias("week_days"),
        F.count_if(in_feed & month).alias("month_days"),
        F.count_if(F.col("sent").isNotNull() & week).alias("sent_days"),
        total("views"),
        total("likes"),
        (F.count_if(in_feed & F.col("ago").between(1 - WEEK, 0)) == 0).alias("lost"),
    )
    return users.where(F.col("last_seen") <= WEEK)


def churn_risk(feed: DataFrame, messages: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Each user of the week before ``as_of``: user_id, risk, lost.

    ``lost`` says what came true, as far as the log goes; rows from ``as_of`` on
    never change the risk.  Without any earlier week to learn from, it is 0.5.
    """
    as_of = C.as_date(as_of)
    cutoffs = [as_of - dt.timedelta(days=WEEK * k) for k in range(TRAINING_WEEKS + 1)]
    seen = [(F.col("last_seen") == k).cast("double").alias(f"seen_{k}") for k in range(1, WEEK + 1)]
    habits = ["week_days", "month_days", "sent_days", "views", "likes"]
    users = user_weeks(feed, messages, cutoffs).select("cutoff", "user_id", "lost", F.col("lost").cast("double").alias("label"), *seen, *habits)
    features = [c for c in users.columns if c not in ("cutoff", "user_id", "lost", "label")]
    users = VectorAssembler(inputCols=features, outputCol="features").transform(users).select("cutoff", "user_id", "lost", "label", "features")
    now = F.col("cutoff") == C.lit_date(as_of)
    known = users.where(~now).persist()
    if known.isEmpty():
        return users.where(now).select("user_id", F.lit(0.5).alias("risk"), "lost")
    model = LogisticRegression(regParam=1e-3, maxIter=50).fit(known)
    known.unpersist()
    return model.transform(users.where(now)).select("user_id", vector_to_array("probability")[1].alias("risk"), "lost")
