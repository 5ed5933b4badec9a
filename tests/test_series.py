"""Year-over-year change, rebasing and reshaping."""

from __future__ import annotations

import datetime as dt
import random

from hypothesis import given, settings
from hypothesis import strategies as st

from monthwise.operators.series import rebase_index, to_long, to_wide, yoy_change


def _months(n, start=dt.date(2019, 1, 1)):
    out = []
    y, m = start.year, start.month
    for _ in range(n):
        out.append(dt.date(y, m, 1))
        m += 1
        if m == 13:
            y, m = y + 1, 1
    return out


def test_yoy_counts_rows(spark):
    ms = _months(13)
    vals = [100.0] + [105.0] * 11 + [110.0]
    rows = list(zip([1] * 13, ms, vals))
    random.Random(1).shuffle(rows)
    df = spark.createDataFrame(rows, "k int, date date, value double")
    got = {r.date: r.change for r in yoy_change(df, ["k"]).collect()}
    assert [got[d] for d in ms[:12]] == [None] * 12
    assert abs(got[ms[12]] - 0.10) < 1e-12
    # with one month missing there is no row 12 rows back for anything
    gap = spark.createDataFrame([r for r in rows if r[1] != ms[5]], "k int, date date, value double")
    assert all(r.change is None for r in yoy_change(gap, ["k"]).collect())


def test_yoy_zero_base_is_null(spark):
    ms = _months(13)
    df = spark.createDataFrame([(1, d, 0.0 if i == 0 else 1.0) for i, d in enumerate(ms)], "k int, date date, value double")
    assert yoy_change(df, ["k"]).where("date = date'2020-01-01'").first().change is None


def test_rebase_shuffled_rows(spark):
    ms = _months(4)
    rows = [(1, ms[0], 50.0), (1, ms[1], 80.0), (1, ms[2], 100.0), (1, ms[3], 120.0)]
    random.Random(2).shuffle(rows)
    df = spark.createDataFrame(rows, "k int, date date, value double").where(f"date >= date'{ms[1]}'")
    got = sorted((r.date, r.value) for r in rebase_index(df, ["k"]).collect())
    assert [v for _, v in got] == [100.0, 125.0, 150.0]


def test_rebase_null_base_nulls_series(spark):
    ms = _months(3)
    df = spark.createDataFrame([(1, ms[0], None), (1, ms[1], 80.0), (1, ms[2], 100.0)], "k int, date date, value double")
    assert all(r.value is None for r in rebase_index(df, ["k"]).collect())


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 5), st.sampled_from(["a", "b", "c"]), st.integers(-5, 5)), max_size=20))
def test_to_wide_undoes_to_long(spark, rows):
    wide = {}
    for k, name, v in rows:
        wide.setdefault(k, {})[name] = float(v)
    base = [(k, d.get("a"), d.get("b"), d.get("c")) for k, d in wide.items()]
    df = spark.createDataFrame(base, "k int, a double, b double, c double")
    long = to_long(df, ["k"], ["a", "b", "c"])
    back = to_wide(long, ["k"], "name", "value", {"a": "a", "b": "b", "c": "c"})
    assert sorted(tuple(r) for r in back.collect()) == sorted(base)
