import datetime as dt

from pyspark.sql import functions as F

from feedlens.operators import activity as ops
from feedlens.plans import activity
from feedlens.sources import tables
from tests.oracle import assert_matches_sql


def test_backfill_resumes_and_reruns_unchanged(spark, sf001, scratch):
    target = f"{scratch}/cube_backfill"
    # A stopped run: only the first days were committed.
    activity.activity_cube_backfill(spark, sf001, "2025-03-02", "2025-03-05", target=target)
    full = activity.activity_cube_backfill(spark, sf001, target=target, days_per_job=20)
    assert_matches_sql(full, sf001, "activity_cube_backfill")
    n_full = full.count()
    again = activity.activity_cube_backfill(spark, sf001, target=target)
    assert again.count() == n_full
    assert spark.read.parquet(target).count() == n_full


def test_dimensions_share_totals(spark, sf001):
    cube = ops.daily_activity_cube(tables.feed_actions(spark, sf001), tables.message_actions(spark, sf001), "2025-04-15")
    totals = cube.groupBy("dimension").agg(*[F.sum(m).alias(m) for m in ops.MEASURES]).drop("dimension").distinct()
    assert totals.count() == 1


def test_receiver_only_user_lands_in_missing_value(spark):
    # Made-up rows: user 1 sends user 2 two messages; user 2 does nothing else.
    msgs = spark.createDataFrame(
        [(1, 2, dt.datetime(2025, 3, 3, 10), 0, 30, "A", "a", "iOS", "ads", 1)] * 2,
        "user_id long, receiver_id long, time timestamp, gender int, age int, country string, city string, "
        "os string, source string, exp_group int",
    )
    feed = spark.createDataFrame([], "user_id long, post_id long, action string, time timestamp, gender int, age int, "
                                 "country string, city string, os string, source string, exp_group int")
    cube = ops.daily_activity_cube(feed, msgs, "2025-03-03")
    rows = {(r.dimension, r.dimension_value): r for r in cube.collect()}
    for dim in ("os", "gender", "age"):
        missing = rows[(dim, "missing_value")]
        assert missing.messages_received == 2 and missing.users_received == 1 and missing.messages_sent == 0
    assert rows[("age", "26-55")].messages_sent == 2 and rows[("age", "26-55")].users_sent == 1


def test_age_bands_edges(spark):
    from feedlens.functions import columns as C

    df = spark.createDataFrame([(25,), (26,), (55,), (56,), (None,)], "age int")
    got = [r[0] for r in df.select(C.band("age", C.ETL_AGE_BANDS)).collect()]
    assert got == ["0-25", "26-55", "26-55", "55+", None]


def test_views_answer_sql(spark, sf001):
    from tests.oracle import duckdb_result

    tables.register_views(spark, sf001)
    got = spark.sql("SELECT count(*) AS n FROM feed_actions WHERE action = 'like'").collect()[0].n
    assert got == duckdb_result(sf001, "SELECT count(*) AS n FROM feed_actions WHERE action = 'like'").n[0]


def test_late_rows_rebuild_their_days_alone(spark, sf001, scratch):
    feed, messages = tables.feed_actions(spark, sf001), tables.message_actions(spark, sf001)
    target = f"{scratch}/restated_cube"
    late = (F.day("time") == 9) & (F.col("user_id") % 3 == 0)

    def files():
        return {r.f for r in spark.read.parquet(target).select(F.input_file_name().alias("f")).distinct().collect()}

    assert activity.restate_cube(spark, feed.where(~late), messages.where(~late), target).count() == 0
    before, old = files(), ops.activity_cube(feed.where(~late), messages.where(~late), "2025-03-02", "2025-05-03")
    restated = activity.restate_cube(spark, feed, messages, target)
    new = ops.activity_cube(feed, messages, "2025-03-02", "2025-05-03")
    assert sorted(restated.collect()) == sorted(ops.changed_figures(old, new).select(restated.columns).collect())
    assert {f.split("event_date=")[1][:10] for f in files() - before} == {"2025-03-09", "2025-04-09"}
    assert_matches_sql(spark.read.parquet(target).select(new.columns), sf001, "activity_cube_backfill")
    assert sorted(activity.restate_cube(spark, feed, messages, target).collect()) == sorted(restated.collect())
