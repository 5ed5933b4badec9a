"""Growth phases against an exhaustive search."""

from __future__ import annotations

import datetime as dt
import itertools

import numpy as np

from monthwise.operators import phases
from monthwise.plans import economy


def _error(x: np.ndarray) -> float:
    t = np.arange(len(x))
    return float(((x - np.polyval(np.polyfit(t, x, 1), t)) ** 2).sum())


def _exhaustive(x: np.ndarray, least: int) -> tuple[int, ...]:
    cost = 4 * np.log(len(x)) * np.mean(np.diff(x, 2) ** 2) / 6
    options = []
    for k in range(len(x) // least):
        for cuts in itertools.combinations(range(1, len(x)), k):
            edges = [0, *cuts, len(x)]
            if min(np.diff(edges)) >= least:
                options.append((sum(_error(x[a:b]) for a, b in zip(edges, edges[1:])) + cost * k, k, (0, *cuts)))
    return min(options)[2]


def test_cuts_equal_an_exhaustive_search():
    r = np.random.default_rng(3)
    several = 0
    for _ in range(60):
        n = int(r.integers(8, 20))
        x = np.cumsum(np.where(r.random(n) < 0.1, r.normal(0, 1, n), 0.01)) + r.normal(0, 0.03, n) + 13
        got = phases.cut(x, least=4)
        assert tuple(got) == _exhaustive(x, 4)
        several += len(got) > 1
    assert several > 10


def test_a_planted_jump_is_found(spark):
    months = [dt.date(2015 + k // 12, k % 12 + 1, 1) for k in range(72)]
    noise = np.random.default_rng(1).normal(0, 0.002, 72)
    wages = np.exp(13 + 0.005 * np.arange(72) + noise + 0.1 * (np.arange(72) >= 40))
    rows = [(1, d, float(w)) for d, w in zip(months, wages)] + [(2, d, float(np.exp(0.01 * k))) for k, d in enumerate(months)]
    rows += [(3, d, None if k == 5 else 1.0) for k, d in enumerate(months)] + [(4, d, 7.0) for d in months]
    got = phases.growth_phases(spark.createDataFrame(rows, "group_id long, date date, value double")).orderBy("group_id", "first_date").collect()
    assert [(r.group_id, r.first_date, r.last_date) for r in got] == [
        (1, months[0], months[39]), (1, months[40], months[-1]), (2, months[0], months[-1]), (4, months[0], months[-1])]
    assert got[0].jump is None and abs(got[1].jump - np.expm1(0.1)) < 0.01
    assert abs(got[0].growth - np.expm1(0.06)) < 0.01 and abs(got[2].growth - np.expm1(0.12)) < 1e-9 and abs(got[3].growth) < 1e-9


def test_phases_cover_every_adjusted_series(spark, data_root):
    data = f"{data_root}/sf0.001"
    adjusted = economy.seasonal_adjust(spark, data).toPandas().dropna(subset=["seasadj"])
    found = economy.wage_level_shifts(spark, data).toPandas().sort_values(["group_id", "first_date"])
    assert set(found["group_id"]) == set(adjusted["group_id"])
    for group, rows in found.groupby("group_id"):
        dates = sorted(adjusted[adjusted["group_id"] == group]["date"])
        at = [dates.index(d) for d in rows["first_date"]]
        assert at[0] == 0 and [dates.index(d) + 1 for d in rows["last_date"]] == [*at[1:], len(dates)]
        assert min(np.diff([*at, len(dates)])) >= 12 and rows["jump"].isna().tolist() == [True] + [False] * (len(rows) - 1)
