"""Final headcounts of months whose reports are still arriving."""

from __future__ import annotations

import datetime as dt
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The estimate runs inside a task; ship it with the task by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MONTHS = 24
#: Months whose counts give the expected headcount of a month.
LEVEL_MONTHS = 6
#: Half the range's width in standard deviations.
SPREAD = 1.96
#: How much the headcount itself varies around that of its neighbours, as a part of its Poisson variance.
LEVEL_VARIANCE = 0.3


def reported_shares(age: np.ndarray, delay: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Share of a month's members that are first reported within 0, 1, 2 ... days of its start.

    Member-months come as counts ``n`` by the month's age and their delay, both
    in days.  The newest members of each day's count are compared with those
    known a day before, over all months old enough to show that day; the shares
    follow by going back from the longest delay, which is how a reporting
    triangle is developed by chain ladder.
    """
    ages, days = np.unique(age), np.arange(delay.max(initial=0) + 1)
    counts = np.zeros((len(ages), len(days)))
    np.add.at(counts, (np.searchsorted(ages, age), delay), n)
    seen = ages[:, None] >= days
    new, known = (counts * seen).sum(axis=0), (counts.cumsum(axis=1) * seen).sum(axis=0)
    kept = 1 - new / np.maximum(known, 1)
    return np.append(np.cumprod(kept[:0:-1])[::-1], 1.0)


def expected_finals(counted: np.ndarray, share: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Estimate, low and high for all months but the oldest ``LEVEL_MONTHS`` - 1, newest first.

    What is missing is the share not reported yet of the headcount that the
    month and those before it lead to expect.  So a month without any report
    gets an estimate too.
    """
    n = len(counted) - LEVEL_MONTHS + 1
    window = np.ones(LEVEL_MONTHS)
    level = np.convolve(counted, window, "valid") / np.maximum(np.convolve(share, window, "valid"), 1e-9)
    counted, missing = counted[:n], 1 - share[:n]
    estimate = counted + missing * level
    spread = SPREAD * np.sqrt(level * missing * (share[:n] + LEVEL_VARIANCE * missing))
    return estimate, np.maximum(counted, np.floor(estimate - spread)), np.ceil(estimate + spread)


def headcount_nowcast(contributions: DataFrame, as_of: dt.date, months: int = MONTHS) -> DataFrame:
    """Final distinct headcount of the ``months`` months before that of as_of, with a range.

    ``contributions`` are paying rows with ``date``; only those received by the
    end of as_of count.  Spark collapses them to the first report of each member
    and month and counts these by month and delay in days.  That table is
    bounded by months and days whatever the number of members, so one task
    finishes the estimate.

    Columns: ``date, counted, estimate, low, high``.
    """
    received = contributions.where(F.col("received_at") < F.lit(as_of + dt.timedelta(days=1)))
    first = received.groupBy("member_id", "date").agg(F.min("received_at").alias("first"))
    delay = F.greatest(F.datediff(F.to_date("first"), F.col("date")), F.lit(0))
    counts = first.select("date", delay.alias("delay")).groupBy("date", "delay").agg(F.count(F.lit(1)).alias("n"))
    newest = as_of.year * 12 + as_of.month - 2
    wanted = [dt.date((newest - k) // 12, (newest - k) % 12 + 1, 1) for k in range(months + LEVEL_MONTHS - 1)]
    # One empty count makes sure that there is a table to estimate from.
    empty = contributions.sparkSession.createDataFrame([(wanted[0], 0, 0)], "date date, delay int, n long")

    def estimate(table: pd.DataFrame) -> pd.DataFrame:
        table = table.assign(age=(pd.Timestamp(as_of) - pd.to_datetime(table["date"])).dt.days)
        table = table[table["age"] >= 0]
        shares = reported_shares(table["age"].to_numpy(), np.minimum(table["delay"], table["age"]).to_numpy(), table["n"].to_numpy())
        counted = table.groupby("date")["n"].sum().reindex(wanted, fill_value=0).to_numpy()
        ages = np.array([(as_of - month).days for month in wanted])
        found, low, high = expected_finals(counted, shares[np.minimum(ages, len(shares) - 1)])
        return pd.DataFrame({"date": wanted[:months], "counted": counted[:months], "estimate": found, "low": low, "high": high})

    return counts.unionByName(empty).groupBy().applyInPandas(
        estimate, "date date, counted long, estimate double, low double, high double")
