import datetime as dt

import pytest
from pyspark.sql import functions as F

from feedlens.functions import columns as C
from feedlens.operators import audience, reports, retention
from feedlens.plans import audience as jobs
from feedlens.sources import sinks, tables
from tests.oracle import assert_matches_sql, duckdb_result


@pytest.mark.parametrize("name", ["user_sessions", "strategic_dashboard", "operational_dashboard", "user_activity_calendar"])
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_matches_sql(spark, request, name, tables):
    folder = request.getfixturevalue(tables)
    assert_matches_sql(getattr(jobs, name)(spark, folder), folder, name)


def test_history_follows_changes_and_fills_gaps(spark):
    # Made-up rows of one user: os changes on the 3rd, is unknown on the 5th and changes back on the 9th.
    columns = "user_id long, time timestamp, gender int, age int, country string, city string, os string, source string, exp_group int"
    at = lambda day, os, city="B": (7, dt.datetime(2025, 3, day, 12), 1, 30, "X", city, os, "ads", 2)
    feed = spark.createDataFrame([at(1, "iOS", None), at(2, "iOS"), at(3, "Web"), at(3, "Android"), at(5, None)], columns)
    sent = spark.createDataFrame([at(2, "iOS"), at(3, "Web"), at(9, "iOS")], columns)
    got = [(r.valid_from.day, r.valid_to and r.valid_to.day, r.os, r.city) for r in audience.user_history(feed, sent).orderBy("valid_from").collect()]
    assert got == [(1, 1, "iOS", None), (2, 2, "iOS", "B"), (3, 8, "Web", "B"), (9, None, "iOS", "B")]


def test_history_covers_every_user_once_per_date(spark, odd):
    pdf = jobs.user_history(spark, odd).toPandas().sort_values(["user_id", "valid_from"])
    after = pdf.groupby("user_id").valid_from.shift(-1)
    gaps = [(b - a).days for a, b in zip(pdf.valid_to, after) if b == b and b is not None]
    assert set(gaps) <= {1} and pdf[after.isna()].valid_to.isna().all()


def test_sessions_break_only_after_more_than_the_pause(spark):
    # Made-up actions: pauses of exactly 30 minutes, then of a microsecond more.
    start = dt.datetime(2025, 3, 3, 23, 50)
    pause, longer = dt.timedelta(minutes=30), dt.timedelta(minutes=30, microseconds=1)
    times = [start, start + pause, start + pause + longer]
    feed = spark.createDataFrame([(1, t, "view") for t in times], "user_id long, time timestamp, action string")
    got = [r.actions for r in audience.user_sessions(feed, feed.limit(0)).orderBy("session_start").collect()]
    assert got == [2, 1]


def test_calendar_is_the_same_however_its_days_arrive(spark, sf001, scratch):
    feed, messages = tables.feed_actions(spark, sf001), tables.message_actions(spark, sf001)
    target = f"{scratch}/months"
    late = F.col("user_id") % 10 == 0
    spans = [("2025-04-20", "2025-05-03"), ("2025-03-02", "2025-03-30"), ("2025-03-31", "2025-04-19"), ("2025-03-02", "2025-03-30")]
    for first, last in spans:
        of = C.day_range("time", first, last) & ~late
        jobs.extend_calendar(spark, sf001, feed.where(of), messages.where(of), target)
    jobs.extend_calendar(spark, sf001, feed.where(late), messages.where(late), target)
    every = jobs.user_activity_calendar(spark, sf001, target=f"{scratch}/months_at_once").collect()
    got = jobs.user_activity_calendar(spark, sf001, "2025-04-01", "2025-04-01", target).collect()
    assert sorted(got) == sorted(every)

    # Reports that take first days from the calendar equal those that scan the whole log for them.
    first_days = jobs.first_days(spark, target)
    for report, options in (
        (reports.weekly_lifecycle, {"as_of": "2025-05-04", "weeks": 8}),
        (retention.cohort_retention, {}),
        (retention.cohort_engagement, {}),
    ):
        assert sorted(report(feed, first_days=first_days, **options).collect()) == sorted(report(feed, **options).collect())


@pytest.mark.parametrize("tables_of", ["sf001", "odd"])
def test_overlap_matches_exact_counts(spark, request, tables_of):
    folder = request.getfixturevalue(tables_of)
    got = jobs.audience_overlap(spark, folder).toPandas()
    expected = duckdb_result(folder, """
        WITH u AS (SELECT 'f' AS p, user_id, CAST(timezone('UTC', time) AS DATE) AS day, os, city FROM feed_actions
                   UNION ALL SELECT 'm', user_id, CAST(timezone('UTC', time) AS DATE), os, city FROM message_actions),
        c AS (SELECT p, user_id, day, unnest([{'d': 'all', 's': NULL}, {'d': 'os', 's': os}, {'d': 'city', 's': city}], recursive := true) FROM u),
        r AS (SELECT DATE '2025-03-02' + 7 * CAST(a AS INT) AS lo, DATE '2025-03-08' + 7 * CAST(b AS INT) AS hi FROM generate_series(0, 8) x(a), generate_series(0, 8) y(b) WHERE a <= b),
        m AS (SELECT lo, hi, d, s, user_id, bool_or(p = 'f') AS f, bool_or(p = 'm') AS m FROM r JOIN c ON day BETWEEN lo AND hi GROUP BY ALL)
        SELECT lo, hi, d, s, count_if(f) AS f, count_if(m) AS m, count_if(f AND m) AS b, count(*) AS a FROM m GROUP BY ALL""")
    mine = {tuple(map(str, r[:4])): r[4:] for r in got.itertuples(index=False) if r.dimension in ("all", "os", "city")}
    theirs = {(str(r[0])[:10], str(r[1])[:10], *map(str, r[2:4])): r[4:] for r in expected.itertuples(index=False)}
    key = lambda k: tuple("None" if x in ("nan", "<NA>") else x for x in k)
    assert {key(k): tuple(v) for k, v in mine.items()} == {key(k): tuple(v) for k, v in theirs.items()}
    assert got.groupby(["from_day", "to_day"]).ngroups == 45


def test_quantiles_have_a_small_rank_error(spark, sf001):
    got = jobs.engagement_quantiles(spark, sf001).toPandas()
    days = duckdb_result(sf001, """
        SELECT CAST(timezone('UTC', time) AS DATE) AS day, coalesce(max(source), 'none') AS source, count(*) FILTER (WHERE action = 'view') AS views
        FROM feed_actions GROUP BY 1, user_id""")
    assert got.groupby(["from_day", "to_day"]).ngroups == 45
    for r in got.itertuples():
        of = days[(days.day.dt.date >= r.from_day) & (days.day.dt.date <= r.to_day) & (days.source == (r.source or "none"))].views
        assert r.n == len(of)
        for name, p in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75), ("p90", 0.9), ("p99", 0.99)):
            value = getattr(r, name)
            assert (of == value).any() and (of < value).mean() <= p + 0.02 and (of <= value).mean() >= p - 0.02


def test_a_failed_publication_leaves_the_table(spark, scratch):
    path = f"{scratch}/published"
    assert sinks.published(spark, path) is None
    assert sinks.publish(spark.range(3), path).count() == 3
    with pytest.raises(Exception, match="stopped"):
        sinks.publish(spark.range(5).select(F.when(F.col("id") > 3, F.raise_error(F.lit("stopped"))).otherwise(F.col("id")).alias("id")), path)
    assert sinks.published(spark, path).count() == 3
    assert sinks.publish(sinks.published(spark, path).where("id > 0"), path).count() == 2  # built from the table it replaces
