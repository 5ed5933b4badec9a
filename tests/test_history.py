"""The indicator history equals the dashboard of each month-end over what had arrived by then."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from monthwise.plans import history, report
from monthwise.plans.inputs import Inputs
from tests.compare import diff

COLUMNS = ["indicator", "source", "series", "date", "value"]


def _dashboard(spark, data: str, day: dt.date):
    """The dashboard over inputs cut by hand to the end of ``day``."""
    t = Inputs(spark, data)
    midnight = dt.datetime.combine(day + dt.timedelta(days=1), dt.time())
    files = t.archive_files.toPandas()
    files = files[files.fetched_at < midnight].sort_values(["fetched_at", "file_id"], ascending=[False, True])
    files = files.drop_duplicates(["area", "kind"])
    known = t.with_tables(
        extract_files=t.archive_files.where(F.col("file_id").isin(files.file_id.tolist())),
        extract_lines=t.archive_lines,
        contributions=t.contributions.where(F.to_date("received_at") <= F.lit(day)),
        wage_indices=t.wage_indices.where(F.to_date("month_start") <= F.lit(day)),
        rate_observations=t.rate_observations.where(F.substring("time_period", 1, 7) <= F.lit(f"{day:%Y-%m}")),
    )
    points = report.dashboard_table(spark, known, day).toPandas()
    areas = dict(zip(files.file_id, files.area))
    points["source"] = [None if s != s or s is None else areas.get(int(s), str(int(s))) for s in points.source_id]
    return points.rename(columns={"panel": "indicator", "x": "date", "y": "value"})[COLUMNS]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_equals_the_dashboard_of_each_month_end(spark, data_root, scale):
    data = f"{data_root}/{scale}"
    found = history.indicator_history(spark, data, dt.date(2025, 12, 31), dt.date(2026, 1, 31)).toPandas()
    assert set(found.as_of) == {dt.date(2025, 12, 31), dt.date(2026, 1, 31)}
    for day in sorted(set(found.as_of)):
        assert diff(found[found.as_of == day][COLUMNS], _dashboard(spark, data, day)) is None


def test_month_ends():
    assert history.month_ends(dt.date(2026, 1, 31), dt.date(2026, 3, 30)) == [dt.date(2026, 1, 31), dt.date(2026, 2, 28)]
