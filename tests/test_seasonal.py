"""STL decomposition properties and outlier flags."""

from __future__ import annotations

import datetime as dt
import time

import numpy as np

from monthwise.operators import seasonal

PATTERN = np.array([3, 2, 1, 0, -1, -2, -3, -2, -1, 0, 1, 2], dtype=float)


def _series(n=72, slope=0.5):
    t = np.arange(n)
    return 100 + slope * t, np.tile(PATTERN, n // 12 + 1)[:n]


def test_components_sum_to_input():
    rng = np.random.default_rng(0)
    trend, season = _series(96)
    y = trend + season + rng.normal(0, 0.3, 96)
    s, tr, r = seasonal.stl(y)
    assert np.allclose(s + tr + r, y)
    assert np.allclose(s[:12], s[12:24])


def test_known_pattern_recovered():
    trend, season = _series(72)
    s, tr, _ = seasonal.stl(trend + season)
    assert np.allclose(s, season, atol=1e-6)
    assert np.allclose((trend + season) - s, trend, atol=1e-6)


def test_one_spike_barely_moves_the_season():
    trend, season = _series(96)
    y = trend + season
    y[40] += 50
    s, tr, r = seasonal.stl(y)
    assert np.abs(s - season).max() < 0.5
    assert r[40] > 40


def test_many_series_at_once_equal_single_ones_and_are_fast():
    rng = np.random.default_rng(1)
    trend, season = _series(200)
    y = trend + season + rng.normal(0, 3, (600, 200))
    began = time.process_time()
    together = seasonal.stl_many(y)
    assert time.process_time() - began < 15  # one after the other they take about 30 seconds
    for row in (0, 599):
        for part, single in zip(together, seasonal.stl(y[row])):
            assert np.allclose(part[row], single, atol=1e-9)


def test_series_across_tables_stay_whole(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        trend, season = _series(60)
        df = _frame(spark, [(g, trend * g + season, dt.date(2020, 1, 1)) for g in range(1, 9)])
        rows = seasonal.seasonal_adjust(df, partitions=1).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert len({(r.group_id, r.date) for r in rows}) == len(rows) == 480
    for r in rows:
        k = (r.date.year - 2020) * 12 + r.date.month - 1
        assert abs(r.seasadj - trend[k] * r.group_id) < 1e-6


def _frame(spark, groups):
    rows = []
    for g, values, start in groups:
        for i, v in enumerate(values):
            y, m = start.year + (start.month - 1 + i) // 12, (start.month - 1 + i) % 12 + 1
            rows.append((g, dt.date(y, m, 1), None if v is None else float(v)))
    return spark.createDataFrame(rows, "group_id long, date date, observed double")


def test_many_series_in_parallel(spark):
    trend, season = _series(60)
    good = list(trend + season)
    short = good[:24]
    with_null = good[:30] + [None] + good[31:]
    df = _frame(spark, [(1, good, dt.date(2020, 1, 1)), (2, short, dt.date(2020, 1, 1)),
                        (3, with_null, dt.date(2020, 1, 1)), (4, good[:40], dt.date(2019, 7, 1))])
    gapped = _frame(spark, [(5, good, dt.date(2020, 1, 1))]).where("date <> date'2021-03-01'")
    out = seasonal.seasonal_adjust(df.unionByName(gapped))
    by_group = {}
    for r in out.collect():
        by_group.setdefault(r.group_id, []).append(r)
    assert len(by_group[1]) == 60 and all(r.season is not None for r in by_group[1])
    for g in (2, 3, 5):
        assert all(r.season is None and r.seasadj is None for r in by_group[g])
    r1 = sorted(by_group[1], key=lambda r: r.date)
    assert abs(r1[0].seasadj - trend[0]) < 1e-6


def test_flag_anomalies_caps_and_bounds(spark):
    rng = np.random.default_rng(3)
    trend, season = _series(60)
    y = trend + season + rng.normal(0, 0.1, 60)
    y[10] += 30
    y[20] -= 30
    df = _frame(spark, [(1, list(y), dt.date(2020, 1, 1))])
    flags = seasonal.flag_anomalies(seasonal.seasonal_adjust(df)).collect()
    flagged = {r.date for r in flags if r.anomaly}
    assert {dt.date(2020, 11, 1), dt.date(2021, 9, 1)} <= flagged
    assert all(r.lower < r.upper for r in flags)
    assert all(r.remainder < r.lower or r.remainder > r.upper for r in flags if r.anomaly)
    assert len(flagged) <= int(0.2 * 60)
