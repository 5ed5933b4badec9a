"""Member overlap, the pay gap's parts, shifted months, successors and headline figures against plain versions."""

from __future__ import annotations

import datetime as dt
import itertools

import duckdb
import numpy as np
import pandas as pd

from monthwise.operators import breakdowns, employers, pay_gap
from monthwise.plans import report, workforce
from monthwise.plans.membership import AGE_BAND_SQL_EXPR, PAYING_ROWS_CTE
from monthwise.sources import workbooks


def _query(data: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for table in ("contributions", "members"):
        con.execute(f"CREATE VIEW {table} AS FROM '{data}/{table}.parquet'")
    return con.execute(f"WITH {PAYING_ROWS_CTE} {sql}").df()


def test_overlap_stays_within_its_error(spark, data_root):
    data = f"{data_root}/sf0.01"
    months = _query(data, "SELECT date, list(DISTINCT member_id) AS ids FROM settled GROUP BY date")
    ids = {d.date(): set(i) for d, i in zip(pd.to_datetime(months["date"]), months["ids"])}
    got = workforce.member_overlap(spark, data).collect()
    assert {(r.first_month, r.second_month) for r in got} == set(itertools.combinations(sorted(ids), 2))
    for r in got:
        a, b = ids[r.first_month], ids[r.second_month]
        room = 0.05 * len(a | b)
        assert min(r.shared, r.gone, r.added) >= 0
        assert abs(r.shared - len(a & b)) <= room and abs(r.gone - len(a - b)) <= room and abs(r.added - len(b - a)) <= room


def test_overlap_of_large_months(spark):
    rows = spark.sql("SELECT explode(sequence(1, 300000)) AS member_id, DATE '2024-01-01' AS date UNION ALL "
                     "SELECT explode(sequence(200001, 600000)), DATE '2024-02-01' UNION ALL SELECT 7, DATE '2024-03-01'")
    got = {(r.first_month.month, r.second_month.month): (r.shared, r.gone, r.added) for r in breakdowns.month_overlap(rows).collect()}
    assert np.allclose(got[1, 2], (100_000, 200_000, 300_000), atol=0.05 * 600_000)
    assert np.allclose(got[1, 3], (1, 299_999, 0), atol=0.05 * 300_000)


def test_pay_gap_equals_a_fit_of_single_wages(spark, data_root):
    data = f"{data_root}/sf0.01"
    wages = _query(data, f"""
      , sizes AS (SELECT employer_id, date, count(DISTINCT member_id) AS size FROM settled GROUP BY ALL)
      SELECT s.date, coalesce(CASE WHEN age IS NOT NULL THEN {AGE_BAND_SQL_EXPR} END, '-') AS band, sex = 'Kona' AS woman, ln(wage) AS y,
             CASE WHEN size < 10 THEN 1 WHEN size < 50 THEN 2 WHEN size < 250 THEN 3 ELSE 4 END AS size
      FROM (SELECT DISTINCT * FROM settled) s JOIN members m ON m.member_id = s.member_id JOIN sizes z ON z.employer_id = s.employer_id AND z.date = s.date
      WHERE wage > 0 AND sex IN ('Kona', 'Karl')""")
    woman = wages["woman"].to_numpy(bool)
    dummies = {p: pd.get_dummies(wages[c].astype(str)).to_numpy(float)[:, 1:] for p, c in (("month", "date"), ("age", "band"), ("employer_size", "size"))}
    design = np.column_stack([np.ones(len(wages)), woman, *dummies.values()])
    fitted = np.linalg.lstsq(design, wages["y"].to_numpy(), rcond=None)[0]
    want, at = {"unexplained": fitted[1], "total": wages["y"][woman].mean() - wages["y"][~woman].mean()}, 2
    for part, columns in dummies.items():
        want[part] = (columns[woman].mean(axis=0) - columns[~woman].mean(axis=0)) @ fitted[at : at + columns.shape[1]]
        at += columns.shape[1]
    got = {r.part: r.value for r in workforce.pay_gap_parts(spark, data).collect()}
    assert got.keys() == want.keys() and all(abs(got[p] - want[p]) < 1e-9 for p in want)
    assert abs(got["total"] - sum(v for p, v in got.items() if p != "total")) < 1e-9


def test_pay_gap_needs_both_sexes(spark):
    rows = spark.createDataFrame([(1, dt.date(2024, 1, 1), 30, 5, 100.0), (2, dt.date(2024, 1, 1), None, 5, 200.0)],
                                 "member_id long, date date, age int, employer_id long, wage double")
    members = spark.createDataFrame([(1, "Kona"), (2, "Karl")], "member_id long, sex string")
    assert pay_gap.pay_gap_parts(rows, members.where("member_id = 1")).count() == 0
    total = {r.part: r.value for r in pay_gap.pay_gap_parts(rows, members).collect()}["total"]
    assert abs(total - np.log(0.5)) < 1e-12


def test_a_blank_cell_shifts_the_months_after_it(spark):
    names = ["feb.00", "mar.00", "apr.00", "maí.00", "x", "júl.00"]
    rows = [(b, "u", 5, f"{c}6", n) for b in (1, 2) for c, n in zip("DEFGHI", names)]
    rows += [(1, "u", 5, f"{c}7", "10") for c in "DFGHI"] + [(2, "u", 5, f"{c}7", "10") for c in "DEFGHI"] + [(2, "u", 5, "D8", "9")]
    cells = spark.createDataFrame(rows, "workbook_id long, source_url string, sheet_no int, cell_ref string, value string")
    got = sorted(tuple(r) for r in workbooks.month_shifts(cells).collect())
    assert got == [(1, 2, dt.date(2000, 4, 1), dt.date(2000, 7, 1), 1, 3), (2, 7, dt.date(2000, 2, 1), dt.date(2000, 2, 1), -6, 1)]


def test_members_who_moved_together(spark):
    # Made up for the test: employer 1 becomes employer 2, a member of it also had a job at employer 3 all along.
    rows = [(1, m, "202401") for m in (10, 11, 12, employers.UNKNOWN_MEMBER)] + [(2, m, p) for m in (10, 11) for p in ("202402", "202403")]
    rows += [(3, 12, p) for p in ("202401", "202402", "202403")] + [(2, employers.UNKNOWN_MEMBER, "202402")]
    df = spark.createDataFrame([(*r, dt.datetime(2024, 3, 5)) for r in rows + rows[:3]],
                               "employer_id long, member_id long, period string, received_at timestamp_ntz")
    got = [tuple(r) for r in employers.successors(df, dt.date(2024, 5, 20), dt.date(2024, 3, 1)).collect()]
    assert got == [(1, 2, dt.date(2024, 2, 1), 3, 2, 2 / 3)]


def test_headline_figures_are_the_last_points(spark, data_root):
    data = f"{data_root}/sf0.001"
    points = report.dashboard_table(spark, data).toPandas().dropna(subset=["y"]).fillna({"source_id": -1, "series": ""})
    want = {}
    for key, line in points.groupby(["panel", "source_id", "series"]):
        y = line.groupby("x")["y"].max()
        last = max(y.index)
        earlier = [y.get((pd.Timestamp(last) - pd.DateOffset(months=k)).date()) for k in (1, 12)]
        want[key] = (last, y[last], *(None if e is None else y[last] - e for e in earlier), y.min(), y.max())
    got = report.headline_figures(spark, data).collect()
    assert len(got) == len(want) > 20
    for r in got:
        key = (r.panel, -1 if r.source_id is None else r.source_id, r.series or "")
        assert r.date == want[key][0]
        for a, b in zip(r[4:], want[key][1:]):
            assert (a is None) == (b is None) and (a is None or abs(a - b) < 1e-9 * max(1, abs(b)))
