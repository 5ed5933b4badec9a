"""The stored bundle, the dashboard table and the long-form stack."""

from __future__ import annotations

import os

import pytest

from monthwise.plans import membership, report
from monthwise.sources import bundle
from tests.compare import diff


def test_bundle_round_trip_and_rerun(spark, data_root, scratch):
    data = f"{data_root}/sf0.001"
    root = os.path.join(scratch, "bundle")
    first = {r.table_name: r.rows for r in report.indicator_bundle(spark, data, root).collect()}
    assert sorted(first) == sorted(report.INDICATORS)
    stored = report.bundle_reload(spark, root, "foreign_share").toPandas()
    assert diff(stored, membership.foreign_share(spark, data).toPandas()) is None
    second = {r.table_name: r.rows for r in report.indicator_bundle(spark, data, root).collect()}
    assert first == second
    again = report.bundle_reload(spark, root, "foreign_share").toPandas()
    assert diff(stored, again) is None


def test_a_run_that_fails_leaves_the_last_one_in_place(spark, scratch):
    root = os.path.join(scratch, "bundle")
    with pytest.raises(FileNotFoundError):
        bundle.read_bundle_table(spark, root, "t0")
    tables = {f"t{k}": spark.range(k + 1) for k in range(12)}
    bundle.store_tables(spark, tables, root)
    broken = {n: df.selectExpr("id + 100 AS id") for n, df in tables.items()}
    broken["t5"] = spark.range(3).selectExpr("raise_error('stopped') AS id")
    with pytest.raises(Exception, match="stopped"):
        bundle.store_tables(spark, broken, root)
    assert [bundle.read_bundle_table(spark, root, n).count() for n in tables] == list(range(1, 13))
    assert bundle.read_bundle_table(spark, root, "t0").first().id == 0
    bundle.store_tables(spark, broken | {"t5": spark.range(1)}, root)
    assert bundle.read_bundle_table(spark, root, "t0").first().id == 100


def test_membership_indicators_from_one_snapshot(spark, data_root, scratch):
    data = f"{data_root}/sf0.001"
    root = os.path.join(scratch, "members")
    counts = {r.table_name: r.rows for r in report.membership_indicators(spark, data, root).collect()}
    for name in report.MEMBERSHIP_INDICATORS:
        alone = report.INDICATORS[name](spark, data).toPandas()
        assert counts[name] == len(alone)
        assert diff(bundle.read_bundle_table(spark, root, name).toPandas(), alone) is None


def test_dashboard_covers_every_indicator_row(spark, data_root):
    data = f"{data_root}/sf0.001"
    dash = report.dashboard_table(spark, data)
    per_panel = {r.panel: r["count"] for r in dash.groupBy("panel").count().collect()}
    for name, fn in report.INDICATORS.items():
        assert per_panel.get(name, 0) == fn(spark, data).count()
    labels = dash.where("panel = 'inflation' AND y IS NOT NULL").select("series", "label").first()
    assert labels.label.startswith(labels.series + " ") and labels.label.endswith("%")


def test_long_indicators_stack(spark, data_root):
    data = f"{data_root}/sf0.001"
    stacked = report.long_indicators(spark, data)
    total = sum(report.INDICATORS[n](spark, data).count() for n in report.LONG_INDICATORS)
    assert stacked.count() == total


def test_chart_series_labels(spark, data_root):
    rows = report.chart_series(spark, f"{data_root}/sf0.001").collect()
    for r in rows:
        if r.series is not None and r.y is not None:
            assert r.label.startswith(r.series + " ")
        if r.series is None and r.y is None:
            assert r.label is None


def test_materialise_keeps_rows(spark):
    from monthwise.session import materialise

    df = spark.range(10).selectExpr("id * 2 AS v")
    kept = materialise(df)
    assert sorted(r.v for r in kept.collect()) == list(range(0, 20, 2))
