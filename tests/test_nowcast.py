"""Nowcast headcounts against what the reports of the following two years brought."""

from __future__ import annotations

import datetime as dt

import duckdb
import numpy as np
import pandas as pd
import pytest

from monthwise.operators import nowcast
from monthwise.plans import workforce
from monthwise.plans.membership import PAYING_ROWS_CTE


@pytest.fixture(scope="module")
def first_reports(data_root) -> pd.DataFrame:
    """Every paying member-month of the stored reports and when it was first reported."""
    con = duckdb.connect()
    con.execute(f"CREATE VIEW contributions AS FROM '{data_root}/sf0.01/contributions.parquet'")
    found = con.execute(f"WITH {PAYING_ROWS_CTE} SELECT date, min(received_at) AS first FROM valid GROUP BY member_id, date").df()
    return found.assign(date=pd.to_datetime(found["date"]))


def _estimate(first: pd.DataFrame, as_of: pd.Timestamp) -> pd.DataFrame:
    """The job's estimate, without Spark."""
    known = first[first["first"] < as_of + pd.Timedelta(days=1)]
    age, delay = (as_of - known["date"]).dt.days, (known["first"].dt.normalize() - known["date"]).dt.days.clip(lower=0)
    months = [as_of.replace(day=1) - pd.DateOffset(months=k) for k in range(1, nowcast.MONTHS + nowcast.LEVEL_MONTHS)]
    shares = nowcast.reported_shares(age.to_numpy(), np.minimum(delay, age).to_numpy(), np.ones(len(known)))
    counted = known.groupby("date").size().reindex(months, fill_value=0).to_numpy()
    ages = np.array([(as_of - m).days for m in months])
    estimate, low, high = nowcast.expected_finals(counted, shares[np.minimum(ages, len(shares) - 1)])
    later = first[first["first"] < as_of + pd.DateOffset(months=24) + pd.Timedelta(days=1)]
    final = later.groupby("date").size().reindex(months, fill_value=0).to_numpy()
    return pd.DataFrame({"date": months, "counted": counted, "final": final}).head(nowcast.MONTHS).assign(
        estimate=estimate, low=low, high=high)


def test_estimates_come_true(first_reports):
    rows = pd.concat(_estimate(first_reports, day) for day in pd.date_range("2021-01-31", "2024-11-30", freq="ME"))
    error = (rows["estimate"] - rows["final"]).abs().sum()
    assert error < 0.4 * (rows["counted"] - rows["final"]).abs().sum()
    assert ((rows["low"] <= rows["final"]) & (rows["final"] <= rows["high"])).mean() > 0.9
    assert (rows["high"] - rows["low"]).sum() < 6 * error
    assert ((rows["counted"] <= rows["low"]) & (rows["low"] <= rows["estimate"]) & (rows["estimate"] <= rows["high"])).all()


@pytest.mark.parametrize("as_of", [dt.date(2022, 5, 31), dt.date(2023, 3, 2)])
def test_job_counts_only_what_had_arrived(spark, data_root, first_reports, as_of):
    got = workforce.headcount_nowcast(spark, f"{data_root}/sf0.01", as_of).toPandas()
    want = _estimate(first_reports, pd.Timestamp(as_of))
    assert pd.to_datetime(got["date"]).tolist() == want["date"].tolist()
    assert np.allclose(got[["counted", "estimate", "low", "high"]].astype(float), want[["counted", "estimate", "low", "high"]])


def test_no_reports_give_empty_months(spark):
    rows = spark.createDataFrame([], "member_id long, date date, received_at timestamp_ntz")
    got = nowcast.headcount_nowcast(rows, dt.date(2024, 2, 29)).collect()
    assert [r.date for r in got][:3] == [dt.date(2024, 1, 1), dt.date(2023, 12, 1), dt.date(2023, 11, 1)]
    assert len(got) == 24 and {(r.counted, r.estimate, r.low, r.high) for r in got} == {(0, 0.0, 0.0, 0.0)}
