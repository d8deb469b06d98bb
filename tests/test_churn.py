import datetime as dt

import pytest
from pyspark.sql import functions as F

from feedlens.operators import churn
from feedlens.plans import audience
from feedlens.sources import tables
from tests.oracle import duckdb_result

BY_LAST_SEEN = """
    WITH d AS (SELECT DISTINCT user_id, CAST(timezone('UTC', time) AS DATE) AS day FROM feed_actions),
    u AS (SELECT c, user_id, min(c - day) FILTER (WHERE day < c) AS ago, bool_and(day < c) AS lost
          FROM d, (VALUES (DATE '{0}'), (DATE '{0}' - 7)) AS t(c) WHERE day >= c - 7 AND day < c + 7 GROUP BY ALL HAVING ago IS NOT NULL),
    s AS (SELECT ago, avg(CAST(lost AS INT)) AS share FROM u WHERE c = DATE '{0}' - 7 GROUP BY ago)
    SELECT user_id, lost, coalesce(share, (SELECT avg(CAST(lost AS INT)) FROM u WHERE c = DATE '{0}' - 7)) AS share
    FROM u LEFT JOIN s USING (ago) WHERE c = DATE '{0}'"""


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
@pytest.mark.parametrize("as_of", ["2025-04-27", "2025-04-13"])
def test_risk_is_as_good_as_the_share_by_last_visit(spark, data_root, scale, as_of):
    folder = f"{data_root}/{scale}"
    got = audience.churn_risk(spark, folder, as_of).toPandas().set_index("user_id").sort_index()
    rule = duckdb_result(folder, BY_LAST_SEEN.format(as_of)).set_index("user_id").sort_index()
    assert got.index.equals(rule.index) and (got.lost == rule.lost).all() and got.risk.between(0, 1).all()
    error = ((got.risk - got.lost.astype(float)) ** 2).mean()
    assert error <= ((rule.share - rule.lost.astype(float)) ** 2).mean() + 0.01


def test_later_rows_change_no_risk(spark, sf001):
    feed, messages = tables.feed_actions(spark, sf001), tables.message_actions(spark, sf001)
    before = F.col("time") < F.lit(dt.datetime(2025, 4, 27))
    every = {r.user_id: r.risk for r in churn.churn_risk(feed, messages, "2025-04-27").collect()}
    known = churn.churn_risk(feed.where(before), messages.where(before), "2025-04-27").collect()
    assert all(r.lost for r in known) and {r.user_id: pytest.approx(r.risk, abs=1e-6) for r in known} == every


def test_first_week_has_nothing_to_learn_from(spark, sf001):
    feed, messages = tables.feed_actions(spark, sf001), tables.message_actions(spark, sf001)
    got = churn.churn_risk(feed, messages, "2025-03-05").select("risk").distinct().collect()
    assert [r.risk for r in got] == [0.5]
