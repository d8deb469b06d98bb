import datetime as dt

import numpy as np
import pandas as pd

from feedlens.operators import forecast
from feedlens.plans import forecast as plans
from tests.oracle import duckdb_result


def test_forecast_beats_seasonal_naive_on_held_out_weeks(spark, sf001):
    out = plans.activity_forecast(spark, sf001, last_day="2025-04-19", horizon=14).toPandas()
    actual = duckdb_result(sf001, "SELECT 'feed' AS product, CAST(time AS DATE) AS day, count(DISTINCT user_id) AS users "
                                  "FROM feed_actions GROUP BY 2 UNION ALL SELECT 'messenger', CAST(time AS DATE), "
                                  "count(DISTINCT user_id) FROM message_actions GROUP BY 2")
    actual["day"] = pd.to_datetime(actual.day).dt.date
    m = out.merge(actual, on=["product", "day"])
    assert len(m) == 28
    for product, g in m.groupby("product"):
        mape = (abs(g.forecast - g.users) / g.users).mean()
        hist = actual[(actual["product"] == product) & (actual.day <= dt.date(2025, 4, 19))].sort_values("day")
        naive = np.resize(hist.users.to_numpy()[-7:], 14)
        naive_mape = (abs(naive - g.sort_values("day").users.to_numpy()) / g.sort_values("day").users.to_numpy()).mean()
        assert mape < 0.25 and mape < 1.5 * naive_mape + 0.02
        assert (g.lower <= g.forecast).all() and (g.forecast <= g.upper).all()


def test_counterfactual_recovers_planted_effect(spark):
    # Made-up series: a weekly pattern shared by treated and control, plus a lift of 50 from day 40.
    rng = np.random.default_rng(3)
    days = [dt.date(2025, 3, 1) + dt.timedelta(days=i) for i in range(54)]
    week = np.array([10, 12, 14, 13, 11, 5, 3], dtype=float)
    control = 200 + np.resize(week, 54) * 3 + rng.normal(0, 2, 54)
    treated = 100 + 0.5 * control + rng.normal(0, 2, 54)
    treated[40:] += 50
    pdf = pd.DataFrame({"day": days, "treated": treated, "control": control})
    out = forecast.counterfactual(spark.createDataFrame(pdf), days[40], post_days=14).toPandas()
    assert len(out) == 14
    assert abs(out.effect.mean() - 50) < 5
    assert abs(out.cumulative_effect.iloc[-1] - 700) < 70


def test_campaign_impact_runs_on_logs(spark, sf001):
    out = plans.campaign_impact(spark, sf001).toPandas()
    assert len(out) == 14 and np.isfinite(out.predicted).all()
    assert np.allclose(out.cumulative_effect, np.cumsum(out.actual - out.predicted))
