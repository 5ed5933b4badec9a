"""Distinct member counts, classes and the reporting-lag correction."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from monthwise.operators import membership as mem
from monthwise.plans import membership as plans
from monthwise.plans.inputs import Inputs

CONTRIB = "member_id long, period string, status string, age int, employer_id long, received_at timestamp_ntz"
MEMBERS = "member_id long, sex string, citizenship string, birth_year int, registered_at timestamp_ntz"
T0 = dt.datetime(2026, 1, 1)


def _c(spark, rows):
    return spark.createDataFrame([(m, p, s, a, 1, T0) for m, p, s, a in rows], CONTRIB)


def _m(spark, rows):
    return spark.createDataFrame([(m, s, c, 1980, T0) for m, s, c in rows], MEMBERS)


def test_headcount_counts_distinct_paying_members(spark):
    c = _c(spark, [(1, "202601", "A", 30), (1, "202601", "A", 30), (2, "202601", ".", 40),
                   (3, "202601", "X", 50), (4, "202601", "a", 50), (5, "2026-01", "A", 20)])
    got = mem.monthly_headcount(c).collect()
    assert [(r.date, r.members) for r in got] == [(dt.date(2026, 1, 1), 2)]


def test_sex_labels_after_counting(spark):
    c = _c(spark, [(i, "202601", "A", 30) for i in range(1, 6)])
    m = _m(spark, [(1, "Karl", "Ísland"), (2, "Kona", "Ísland"), (3, "Annað", "Ísland"), (4, None, "Ísland")])
    lag = spark.createDataFrame([], "days_since int, multiplier double")
    got = mem.member_count_adjusted(c, m, lag, dt.date(2026, 3, 15), dt.date(2021, 1, 1), dt.date(2026, 10, 1))
    rows = sorted((r.sex or "", r.kyn or "", r.fjoldi) for r in got.collect())
    # member 5 is absent from the members table: it joins the NULL group
    assert rows == [("", "", 2.0), ("Annað", "Konur", 1.0), ("Karl", "Karlar", 1.0), ("Kona", "Konur", 1.0)]


def test_foreign_share_unknown_citizenship_left_out(spark):
    c = _c(spark, [(i, "202601", "A", 30) for i in range(1, 7)] + [(7, "202602", "A", 30)])
    m = _m(spark, [(1, None, "Ísland"), (2, None, "Ísland"), (3, None, "Ísland"), (4, None, "Pólland"),
                   (5, None, None), (7, None, "Ísland")])
    t = Inputs(spark, None, {"contributions": c, "members": m})
    got = {r.date: r for r in plans.foreign_share(spark, t, dt.date(2026, 12, 15)).collect()}
    jan, feb = got[dt.date(2026, 1, 1)], got[dt.date(2026, 2, 1)]
    assert (jan.erlent, jan.islenskt, jan.hlutfall) == (1, 3, 0.25)
    # a month with home members only has no foreign count and no share
    assert (feb.erlent, feb.islenskt, feb.hlutfall) == (None, 1, None)


def test_age_bands_per_row(spark):
    c = _c(spark, [(1, "202601", "A", 24), (1, "202601", "A", 25), (2, "202601", "A", None)])
    t = Inputs(spark, None, {"contributions": c})
    got = sorted((r.aldurshopur, r.fjoldi) for r in plans.age_distribution(spark, t, dt.date(2026, 12, 15)).collect())
    assert got == [("25-34 ára", 1), ("55 ára og eldri", 1), ("Undir 25 ára", 1)]


def test_reporting_lag(spark):
    counts = spark.createDataFrame([(dt.date(2026, 9, 30), 200), (dt.date(2026, 1, 1), 200)], "date date, members long")
    lag = spark.createDataFrame([(76, 1.074)], "days_since int, multiplier double")
    got = {r.date: (r.days_since, r.multiplier, r.adjusted)
           for r in mem.adjust_reporting_lag(counts, lag, dt.date(2026, 12, 15)).collect()}
    assert got[dt.date(2026, 9, 30)][:2] == (76, 1.074)
    assert abs(got[dt.date(2026, 9, 30)][2] - 214.8) < 1e-9
    assert got[dt.date(2026, 1, 1)][1:] == (1.0, 200.0)


def test_duplicates_do_not_change_counts(spark, data_root):
    c = spark.read.parquet(f"{data_root}/sf0.001/contributions.parquet")
    once = {r.date: r.members for r in mem.monthly_headcount(c).collect()}
    twice = {r.date: r.members for r in mem.monthly_headcount(c.unionByName(c)).collect()}
    assert once == twice


def test_approx_headcount_within_five_percent(spark, data_root):
    d = f"{data_root}/sf0.01"
    exact = {r.date: r.members for r in mem.monthly_headcount(spark.read.parquet(f"{d}/contributions.parquet")).collect()}
    est = {r.date: r.estimate for r in plans.approx_headcount(spark, d).collect()}
    assert exact.keys() == est.keys()
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_approx_age_distribution_within_five_percent(spark, data_root):
    d = f"{data_root}/sf0.01"
    exact = {(r.date, r.aldurshopur): r.fjoldi for r in plans.age_distribution(spark, d).collect()}
    est = {(r.date, r.aldurshopur): r.estimate for r in plans.approx_age_distribution(spark, d).collect()}
    assert exact.keys() == est.keys()
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_window_predicate_reaches_scan(spark, data_root):
    t = f"{data_root}/sf0.01"
    plan = plans.foreign_share(spark, t)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "In(status" in plan and "GreaterThanOrEqual(period" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_balanced_join_equals_plain_join(spark, data_root):
    from monthwise.operators.skew import balanced_left_join, hot_keys

    c = spark.read.parquet(f"{data_root}/sf0.01/contributions.parquet")
    m = spark.read.parquet(f"{data_root}/sf0.01/members.parquet").select("member_id", "sex", "citizenship")
    hot = hot_keys(c, "member_id", 32).collect()
    # the placeholder member holds about a tenth of the rows, over three 1/32 shares
    assert [r.member_id for r in hot] == [34359738368] and hot[0].salts > 1
    plain = c.join(m, "member_id", "left")
    cols = plain.columns
    from tests.compare import diff

    assert diff(balanced_left_join(c, m, "member_id", 32).select(*cols).toPandas(), plain.toPandas()) is None


def test_lag_factor_fit_against_brute_force(spark, data_root):
    import pandas as pd

    d = f"{data_root}/sf0.01"
    got = {r.days_since: r for r in plans.lag_factor_fit(spark, d, dt.date(2026, 12, 15), 730, 450).collect()}
    mm = mem.member_months(spark.read.parquet(f"{d}/contributions.parquet")).toPandas()
    mm = mm[pd.to_datetime(mm["date"]) <= pd.Timestamp(2026, 12, 15) - pd.Timedelta(days=730)]
    delay = (pd.to_datetime(mm["first_received"]).dt.normalize() - pd.to_datetime(mm["date"])).dt.days.clip(lower=0)
    total = len(mm)
    for day in (0, 10, 40, 100, 450):
        known = int((delay <= day).sum())
        assert got[day].known == known and got[day].members == total
        if known == 0:
            assert got[day].multiplier is None
        else:
            assert abs(got[day].multiplier - total / known) < 1e-12
    assert got[0].months == mm["date"].nunique()
    fitted = [got[k].multiplier for k in range(451) if got[k].multiplier is not None]
    assert all(a >= b for a, b in zip(fitted, fitted[1:])) and fitted[-1] >= 1.0


def test_member_flows_hand_case(spark):
    keys = spark.createDataFrame(
        [(1, dt.date(2026, 1, 1)), (1, dt.date(2026, 2, 1)), (1, dt.date(2026, 4, 1)), (2, dt.date(2026, 2, 1))],
        "member_id long, date date",
    )
    got = {r.date: (r.members, r.continuing, r.new, r.returning, r.left) for r in mem.member_flows(keys).collect()}
    assert got[dt.date(2026, 1, 1)] == (1, 0, 1, 0, 0)
    assert got[dt.date(2026, 2, 1)] == (2, 1, 1, 0, 0)
    assert got[dt.date(2026, 3, 1)] == (0, 0, 0, 0, 2)
    assert got[dt.date(2026, 4, 1)] == (1, 0, 0, 1, 0)
    assert got[dt.date(2026, 5, 1)] == (0, 0, 0, 0, 1)


def test_member_flows_balance(spark, data_root):
    rows = {r.date: r for r in plans.member_flows(spark, f"{data_root}/sf0.01").collect()}
    for d, r in rows.items():
        assert r.members == r.continuing + r.new + r.returning
        prev = dt.date(d.year - (d.month == 1), (d.month - 2) % 12 + 1, 1)
        if prev in rows:
            assert r.continuing == rows[prev].members - r.left


def test_employer_concentration_ties_and_shares(spark):
    d = dt.date(2026, 1, 1)
    rows = spark.createDataFrame(
        [(1, 10, d), (1, 10, d), (2, 10, d), (3, 20, d), (4, 20, d), (1, 30, d), (5, 40, d)],
        "member_id long, employer_id long, date date",
    )
    got = [(r.rank, r.employer_id, r.members, r.share) for r in mem.employer_concentration(rows, 3).orderBy("rank").collect()]
    # employers 10 and 20 tie on two members; the smaller id ranks first; 5 members in the month
    assert got == [(1, 10, 2, 0.4), (2, 20, 2, 0.4), (3, 30, 1, 0.2)]


def test_headcount_revisions_hand_case(spark):
    jan = dt.date(2026, 1, 1)
    mm = spark.createDataFrame(
        [(1, jan, dt.datetime(2026, 2, 3)), (2, jan, dt.datetime(2026, 2, 20)), (3, jan, dt.datetime(2026, 4, 1)),
         (4, jan, dt.datetime(2025, 12, 30))],
        "member_id long, date date, first_received timestamp_ntz",
    )
    got = [(r.months_after, r.known, r.members) for r in
           mem.headcount_revisions(mm, dt.date(2026, 4, 15), 24).orderBy("months_after").collect()]
    # a report that arrived before the month counts from the month itself; April has not ended yet
    assert got == [(0, 1, 4), (1, 3, 4), (2, 3, 4)]
    early = mem.headcount_revisions(mm, dt.date(2026, 3, 31), 24).orderBy("months_after").collect()
    assert [(r.months_after, r.known, r.members) for r in early] == [(0, 1, 3), (1, 3, 3), (2, 3, 3)]


def test_balanced_join_without_hot_keys_is_plain(spark):
    from monthwise.operators.skew import balanced_left_join

    fact = spark.createDataFrame([(i % 50, i) for i in range(500)], "member_id long, v long")
    dim = spark.createDataFrame([(i, f"s{i}") for i in range(40)], "member_id long, sex string")
    joined = balanced_left_join(fact, dim, "member_id", 4)
    assert "_salt" not in joined._jdf.queryExecution().optimizedPlan().toString()
    assert joined.count() == 500 and joined.where("sex IS NULL").count() == 100


def test_wage_deciles_within_rank_error(spark, data_root):
    import numpy as np
    import pandas as pd

    d = f"{data_root}/sf0.01"
    got = plans.wage_distribution(spark, d, accuracy=1000).toPandas()
    rows = mem.paying_rows(spark.read.parquet(f"{d}/contributions.parquet"), dt.date(2021, 1, 1), dt.date(2026, 10, 1))
    from monthwise.functions.labels import age_band

    raw = rows.where("wage IS NOT NULL").select("date", F.when(rows["age"].isNotNull(), age_band(rows["age"])).alias("b"), "wage").toPandas()
    groups = {k: np.sort(g["wage"].to_numpy()) for k, g in raw.fillna({"b": "unknown"}).groupby(["date", "b"])}
    assert len(got) == len(groups)
    for r in got.itertuples():
        values = groups[(r.date, r.aldurshopur or "unknown")]
        n = len(values)
        assert r.lines == n
        for k in range(1, 10):
            est = getattr(r, f"d{k}")
            below = np.searchsorted(values, est, side="left") / n
            upto = np.searchsorted(values, est, side="right") / n
            p = k / 10
            assert below - 1 / 1000 - 1 / n <= p <= upto + 1 / 1000 + 1 / n
    assert pd.Series(got["d1"] <= got["d9"]).all()


def test_employer_concentration_two_phase_is_exact(spark, data_root):
    rows = mem.paying_rows(spark.read.parquet(f"{data_root}/sf0.01/contributions.parquet"))
    one_bucket = {tuple(r) for r in mem.employer_concentration(rows, 5, buckets=1).collect()}
    many = {tuple(r) for r in mem.employer_concentration(rows, 5, buckets=37).collect()}
    assert one_bucket == many
