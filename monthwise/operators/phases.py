"""Phases of steady growth in monthly series, and the jumps between them."""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# The series are cut inside tasks; ship the code with the task by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LEAST_MONTHS = 12
#: What a cut costs, in units of the noise's variance and the logarithm of the number of months.
CUT_PENALTY = 4.0
PHASE_SCHEMA = "group_id long, first_date date, last_date date, growth double, jump double"


def line_errors(x: np.ndarray) -> np.ndarray:
    """Squared residuals of the least-squares line through ``x[i:j]``, for all i < j at once, from running sums."""
    t, x = np.arange(len(x)) - (len(x) - 1) / 2, x - x.mean()
    sums = [np.append(0, np.cumsum(v)) for v in (np.ones_like(x), t, x, t * t, x * x, t * x)]
    n, st, sx, stt, sxx, stx = (s[None, :] - s[:, None] for s in sums)
    n = np.maximum(n, 1)
    spread = np.maximum(stt - st * st / n, 1e-9)
    return np.maximum(sxx - sx * sx / n - (stx - st * sx / n) ** 2 / spread, 0)


def cut(x: np.ndarray, least: int = LEAST_MONTHS, penalty: float = CUT_PENALTY) -> list[int]:
    """Where the phases of ``x`` begin, such that residuals and the cost of the cuts add up to the least.

    Dynamic programming over the number of cuts: the best way to reach month j
    with k cuts extends the best way to reach some month i with k - 1.
    """
    n = len(x)
    errors = line_errors(x)
    i, j = np.indices(errors.shape)
    errors[j - i < least] = np.inf
    cost = penalty * np.log(n) * np.mean(np.diff(x, 2) ** 2) / 6 if n > 2 else 0.0
    reached = np.full(n + 1, np.inf)
    reached[0] = 0
    ways, totals = [], []
    for k in range(max(n // least, 1)):
        through = reached[:, None] + errors
        ways.append(through.argmin(axis=0))
        reached = through.min(axis=0)
        totals.append(reached[n] + k * cost)
    # Sums that differ by rounding only count as equal; then the fewest cuts win.
    close = min(totals) + 1e-12 * (np.var(x) * n + 1e-12)
    k = next((k for k, total in enumerate(totals) if total <= close), 0)
    starts, at = [], n
    for way in ways[k::-1]:
        at = int(way[at])
        starts.insert(0, at)
    return starts


def _phases(series: pd.DataFrame) -> pd.DataFrame:
    series = series.sort_values("date")
    wages = series["value"].to_numpy(float)
    if not (wages > 0).all():
        return pd.DataFrame(columns=["group_id", "first_date", "last_date", "growth", "jump"])
    x, dates = np.log(wages), series["date"].tolist()
    starts = cut(x) if len(x) >= LEAST_MONTHS else [0]
    rows, before = [], None
    for first, end in zip(starts, [*starts[1:], len(x)]):
        t = np.arange(end - first)
        slope, level = np.polyfit(t, x[first:end], 1) if end - first > 1 else (0.0, x[first])
        jump = None if before is None else float(np.expm1(level - before[0] * (first - before[2]) - before[1]))
        rows.append((series["group_id"].iloc[0], dates[first], dates[end - 1], float(np.expm1(12 * slope)), jump))
        before = slope, level, first
    return pd.DataFrame(rows, columns=["group_id", "first_date", "last_date", "growth", "jump"])


def growth_phases(series: DataFrame) -> DataFrame:
    """Cuts every monthly series (``group_id, date, value``) into phases of steady growth.

    A phase has twelve months or more and follows a line of its own in the
    logarithm of the values.  ``growth`` is its yearly growth; ``jump`` is how
    far its line lies above the previous one's where it begins.  Series with a
    missing or non-positive value give no rows.  One task holds one series.
    """
    return series.groupBy("group_id").applyInPandas(_phases, PHASE_SCHEMA)
