import os

from pyspark.sql import functions as F

from feedlens.plans import ingest
from feedlens.streaming import ingest as streaming
from tests.oracle import assert_matches_sql, duckdb_result


def test_feed_landing_matches_and_quarantine_completes(spark, sf001, scratch):
    target, quarantine = f"{scratch}/landed_feed", f"{scratch}/quarantine_feed"
    landed = ingest.feed_log_ingest(spark, sf001, target, quarantine)
    assert_matches_sql(landed, sf001, "feed_log_ingest")
    rejected = spark.read.parquet(quarantine)
    total = duckdb_result(sf001, "SELECT count(*) AS n FROM feed_actions").n[0]
    assert landed.count() + rejected.count() == total
    assert rejected.where(F.col("reason").isNull()).count() == 0
    n = landed.count()
    ingest.feed_log_ingest(spark, sf001, target, quarantine)
    assert spark.read.parquet(target).count() == n


def test_a_corrected_day_leaves_no_old_rejects(spark, scratch):
    # Made-up rows: the first delivery has a bad action on each of two days, the second corrects one of them.
    def deliver(name, second_action):
        rows = [(1, 5, "view", "2025-03-03 10:00:00"), (2, 5, "??", "2025-03-03 11:00:00"), (3, 5, second_action, "2025-03-04 09:00:00")]
        df = spark.createDataFrame(rows, "user_id long, post_id long, action string, time string").withColumn("time", F.col("time").cast("timestamp"))
        for column, kind in (("gender", "int"), ("age", "int"), ("country", "string"), ("city", "string"), ("os", "string"), ("source", "string"), ("exp_group", "int")):
            df = df.withColumn(column, F.lit(0).cast(kind))
        df.write.parquet(f"{scratch}/{name}/feed_actions.parquet")
        return f"{scratch}/{name}"

    target, quarantine = f"{scratch}/corrected", f"{scratch}/corrected_q"
    assert ingest.feed_log_ingest(spark, deliver("bad_day", "!!"), target, quarantine).count() == 1
    assert spark.read.parquet(quarantine).count() == 2
    assert ingest.feed_log_ingest(spark, deliver("good_day", "like"), target, quarantine).count() == 2
    assert [r.user_id for r in spark.read.parquet(quarantine).collect()] == [2]


def test_message_landing_matches(spark, odd, scratch):
    landed = ingest.message_log_ingest(spark, odd, f"{scratch}/landed_msg", f"{scratch}/quarantine_msg")
    assert_matches_sql(landed, odd, "message_log_ingest")


def test_stream_landing_writes_days_side_by_side(spark, sf001, scratch):
    before = spark.conf.get(streaming.OPEN_FILES_CONF)
    queries = streaming.start_feed_landing(spark, sf001, *(f"{scratch}/side_by_side_{k}" for k in ("rows", "rejects", "progress")))
    allowed = int(spark.conf.get(streaming.OPEN_FILES_CONF))
    for query in queries:
        query.awaitTermination()
    landed = spark.read.parquet(f"{scratch}/side_by_side_rows")
    assert landed.select("event_date").distinct().count() < allowed  # else a task would sort its rows by day first
    spark.conf.set(streaming.OPEN_FILES_CONF, before)
    streaming.stream_feed_ingest(spark, sf001, *(f"{scratch}/restored_{k}" for k in ("rows", "rejects", "progress")))
    assert spark.conf.get(streaming.OPEN_FILES_CONF) == before
