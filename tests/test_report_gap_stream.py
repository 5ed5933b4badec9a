"""Overdue alerts of the stream against SQL over all reports at once, with restarts in between."""

from __future__ import annotations

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from monthwise.streaming import report_gaps
from tests.compare import diff

OVERDUE_SQL = """
WITH reports AS (
  SELECT employer_id, member_id, received_at,
         make_date(CAST(period[1:4] AS INTEGER), CAST(period[5:6] AS INTEGER), 1) AS month
  FROM read_parquet($1) WHERE regexp_matches(period, '^[0-9]{4}(0[1-9]|1[0-2])')
),
expected AS (SELECT DISTINCT employer_id, CAST(month + INTERVAL 1 MONTH AS DATE) AS month FROM reports),
due AS (SELECT *, month + INTERVAL 75 DAY AS due_at FROM expected),
counted AS (
  SELECT d.employer_id, d.month, d.due_at, count(DISTINCT r.member_id) AS members
  FROM due d JOIN reports r ON r.employer_id = d.employer_id AND r.month = d.month - INTERVAL 1 MONTH AND r.received_at < d.due_at
  WHERE d.due_at <= (SELECT max(received_at) FROM reports) GROUP BY ALL
)
SELECT c.employer_id, c.month, c.due_at, c.members, min(r.received_at) AS settled_at
FROM counted c LEFT JOIN reports r ON r.employer_id = c.employer_id AND r.month = c.month
GROUP BY ALL HAVING min(r.received_at) IS NULL OR min(r.received_at) >= c.due_at
"""


@pytest.mark.parametrize("cuts", [["2019-05-03", "2023-01-01"], ["2026-12-14"]])
def test_alerts_equal_a_look_back(spark, data_root, scratch, cuts):
    path = f"{data_root}/sf0.001/contributions.parquet"
    stored = spark.read.parquet(path)
    edges = ["1900-01-01", *cuts, "2999-01-01"]
    for k, (start, end) in enumerate(zip(edges, edges[1:])):
        at = F.col("received_at")
        stored.where((at >= start) & (at < end)).repartition(2).write.parquet(f"{scratch}/landing/batch-{k}")
        report_gaps.start_report_gaps(spark, f"{scratch}/landing/*", f"{scratch}/alerts", f"{scratch}/checkpoint",
                                      schema=stored.schema).awaitTermination()
    got = report_gaps.live_report_gaps(spark, f"{scratch}/alerts").toPandas()
    want = duckdb.execute(OVERDUE_SQL, [path]).df()
    assert len(want) > 50 and want["settled_at"].notna().any()
    assert diff(got, want) is None


class _Handle:
    """Stands in for an employer's state and counts the calls."""

    def __init__(self):
        self.value, self.timers, self.calls = None, [], 0

    def getValueState(self, name, schema):
        return self

    def get(self):
        self.calls += 1
        return self.value

    def update(self, value):
        self.calls, self.value = self.calls + 1, value

    def registerTimer(self, at):
        self.calls += 1
        self.timers.append(at)

    def getExpiryTimeInMs(self):
        return self.timers[-1]

    def getCurrentWatermarkInMs(self):
        return int(report_gaps.due_at(12 * 2025)) // 1000


def test_many_months_cost_an_employer_few_calls():
    handle, employer = _Handle(), report_gaps.OverdueReports()
    employer.init(handle)
    months = np.delete(np.arange(12 * 2015, 12 * 2025), 50)
    rows = pd.DataFrame({"month": months, "member_id": 7, "received": report_gaps.due_at(months) - 10**9})
    assert list(employer.handleInputRows((3,), iter([rows]), handle)) == []
    (alerts,) = employer.handleExpiredTimer((3,), handle, handle)
    assert [str(m) for m in alerts["month"]] == ["2019-03-01", "2025-01-01"]
    assert alerts["members"].tolist() == [1, 1] and alerts["settled_at"].isna().all()
    assert handle.calls <= 6
