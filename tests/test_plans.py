"""Physical-plan checks: Python only where intended, no single-partition stage on raw rows."""

from __future__ import annotations

import pytest

from monthwise.plans import economy, membership, report, web

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

# Jobs with an intended Python step: seasonal adjustment or link decoding.
WITH_PYTHON = {
    "seasonal_adjust": economy.seasonal_adjust,
    "wage_index": economy.wage_index,
    "extract_links": web.extract_links,
    "unemployment": economy.unemployment,
}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(WITH_PYTHON))
def test_python_only_where_intended(spark, data_root, name):
    plan = _plan(WITH_PYTHON[name](spark, f"{data_root}/sf0.001"))
    assert any(node in plan for node in PYTHON_NODES)
    assert "SinglePartition" not in plan


def test_lag_fit_single_partition_only_after_aggregation(spark, data_root):
    plan = _plan(membership.lag_factor_fit(spark, f"{data_root}/sf0.001"))
    assert not any(node in plan for node in PYTHON_NODES)
    # the running sum runs on one partition, over the aggregated per-day histogram only
    single = plan.index("SinglePartition")
    assert "HashAggregate" in plan[single:]


def test_status_and_window_reach_the_scan(spark, data_root):
    plan = _plan(membership.age_distribution(spark, f"{data_root}/sf0.001"))
    assert "In(status, [.,A])" in plan
    assert "GreaterThanOrEqual(period,2021)" in plan and "LessThan(period,2027)" in plan
    scan = _plan(report.chart_series(spark, f"{data_root}/sf0.001"))
    assert "ReadSchema: struct<member_id:bigint,period:string,status:string>" in scan


def test_pages_are_decoded_once_and_series_decomposed_once(spark, data_root):
    from monthwise.plans import economy, membership, web

    data = f"{data_root}/sf0.001"

    def plan(df):
        return df._jdf.queryExecution().executedPlan().toString()

    for job in (web.extract_links, web.absolute_links, web.first_matching_link):
        assert plan(job(spark, data)).count("ArrowEvalPython") == 1
    assert plan(economy.flag_anomalies(spark, data)).count("FlatMapGroupsInPandas") == 1
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "CartesianProduct" not in plan(membership.member_market_share(spark, data))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
