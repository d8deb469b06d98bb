import pytest

from feedlens.plans import activity, reports

CASES = {
    "daily_kpi_report": reports.daily_kpis,
    "kpi_snapshot": reports.kpi_snapshot,
    "user_day_activity": activity.user_day_activity,
    "product_user_days": reports.product_user_days,
    "shared_dau_by_os": reports.shared_dau_by_os,
    "product_engagement": reports.product_engagement,
    "ads_share": reports.ads_share,
    "age_distribution": reports.age_distribution,
    "age_density": reports.age_density,
    "weekly_lifecycle": reports.weekly_lifecycle,
}


def test_product_report_round_trips_its_panels(spark, sf001, scratch):
    report = reports.product_report(spark, sf001, outbox=f"{scratch}/product_outbox").toPandas()
    assert set(report.panel) == {"shared_dau_by_os", "product_engagement", "ads_share", "age_distribution",
                                 "age_density", "weekly_lifecycle"}
    ads = reports.ads_share(spark, sf001).toPandas()
    got = report[(report.panel == "ads_share") & (report.metric == "ads")]
    assert len(got) == len(ads) and got.value.sum() == ads.ads.sum()
    life = reports.weekly_lifecycle(spark, sf001).toPandas()
    got = report[(report.panel == "weekly_lifecycle") & (report.metric == "lost_users")]
    assert sorted(got.value) == sorted(life.lost_users.astype(float))


def test_drop_report_round_trips_its_sections(spark, sf001, scratch):
    from feedlens.plans import retention

    report = retention.drop_diagnosis_report(spark, sf001, outbox=f"{scratch}/drop_outbox").toPandas()
    assert set(report.section) == {"group_activity", "group_composition", "country_shift", "city_shift"}
    shift = retention.country_shift(spark, sf001).toPandas()
    got = report[(report.section == "country_shift") & (report.metric == "delta_pct")]
    assert len(got) == len(shift)
    assert abs(got.value.sum() - shift.delta_pct.sum()) < 1e-9
