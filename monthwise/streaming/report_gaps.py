"""Alerts for employers whose monthly report is overdue, raised while reports arrive.

A month's report is due 75 days after the month's start.  When that moment
comes, an employer that had reported the month before but not this one gets an
alert, whether or not anything arrives from it: a timer in the employer's state
goes off as the arrival times of all employers' reports move on.

An employer's state holds when each month was first reported and, for months
whose successor is not due yet, the members reported.  Members of older months
are dropped, so the state holds about three months of members.  What decides is
when reports were received, not which batch they came in.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StreamingQuery

from monthwise.functions.periods import SETTLING_DAYS, parse_yyyymm
from monthwise.streaming.headcount import ROCKSDB_PROVIDER

# The state's code runs inside tasks; ship it with the task by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ALERT_SCHEMA = "employer_id long, month date, due_at timestamp_ntz, members long, settled_at timestamp_ntz"
#: Stands for the first report of a month that has an alert and no report yet; later than any time.
WAITING = np.iinfo(np.int64).max


def due_at(months: np.ndarray) -> np.ndarray:
    """When months, given as 12 * year + month - 1, are due, in microseconds since 1970."""
    starts = (np.asarray(months, np.int64) - 12 * 1970).astype("datetime64[M]").astype("datetime64[us]")
    return (starts + np.timedelta64(SETTLING_DAYS, "D")).astype(np.int64)


def _first(keys: list[np.ndarray], received: np.ndarray) -> tuple[np.ndarray, ...]:
    """The distinct ``keys``, in order, with the earliest time of each."""
    order = np.lexsort((received, *reversed(keys)))
    keys, received = [k[order] for k in keys], received[order]
    new = np.ones(len(order), bool)
    new[1:] = np.logical_or.reduce([k[1:] != k[:-1] for k in keys])
    return *[k[new] for k in keys], received[new]


class OverdueReports(StatefulProcessor):
    """The reports of one employer; yields alerts, and again when a late report settles one.

    All state is one value and one timer, for the next month due, so that a
    batch costs each employer a few calls however many months it spans.
    """

    def init(self, handle) -> None:
        self.handle = handle
        # Months with their first report, or WAITING, and the members of the months whose successor is not due yet.
        self.state = handle.getValueState(
            "reports", "months binary, first binary, open binary, members binary, received binary")

    def _read(self) -> list[np.ndarray]:
        return [np.frombuffer(part, np.int64) for part in self.state.get() or [b""] * 5]

    def _write(self, *parts: np.ndarray) -> None:
        self.state.update(tuple(part.astype(np.int64).tobytes() for part in parts))
        if len(parts[2]):
            self.handle.registerTimer(int(due_at(parts[2].min() + 1)) // 1000)

    def _alerts(self, employer: int, months: np.ndarray, members: np.ndarray | None, settled: np.ndarray) -> pd.DataFrame:
        times = pd.Series(settled.astype("datetime64[us]")).mask(settled == WAITING)
        return pd.DataFrame({
            "employer_id": np.full(len(months), employer),
            "month": (months - 12 * 1970).astype("datetime64[M]").astype("datetime64[D]").astype(object),
            "due_at": due_at(months).astype("datetime64[us]"),
            "members": pd.array([None] * len(months) if members is None else members, "Int64"), "settled_at": times})

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        months, first, *members = self._read()
        came, when = months[:0], first[:0]
        for part in rows:
            month, member, received = (part[c].to_numpy(np.int64) for c in ("month", "member_id", "received"))
            came, when = _first([np.append(came, month)], np.append(when, received))
            early = received < due_at(month + 1)
            members = _first([np.append(members[0], month[early]), np.append(members[1], member[early])],
                             np.append(members[2], received[early]))
        late = np.isin(came, months[first == WAITING])
        if late.any():
            yield self._alerts(key[0], came[late], None, when[late])
        self._write(*_first([np.append(months, came)], np.append(first, when)), *members)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        now = 1000 * max(expiredTimerInfo.getExpiryTimeInMs(), timerValues.getCurrentWatermarkInMs())
        months, first, *members = self._read()
        over = due_at(members[0] + 1) <= now
        before, counts = np.unique(members[0][over], return_counts=True)
        due, known = before + 1, dict(zip(months.tolist(), first.tolist()))
        settled = np.array([known.get(m, WAITING) for m in due.tolist()], np.int64)
        overdue = settled >= due_at(due)
        if overdue.any():
            yield self._alerts(key[0], due[overdue], counts[overdue], settled[overdue])
        if len(due):
            waiting = due[settled == WAITING]
            self._write(*_first([np.append(months, waiting)], np.append(first, np.full(len(waiting), WAITING))),
                        *[part[~over] for part in members])

    def close(self) -> None:
        pass


def overdue_stream(contributions: DataFrame, lateness: str = "1 millisecond") -> DataFrame:
    """The streaming plan over a streaming contribution source, as rows of ``ALERT_SCHEMA``.

    ``lateness`` is how far behind the newest report others may still arrive.
    """
    month = parse_yyyymm(F.col("period"))
    reports = contributions.select(
        "employer_id", "member_id", (12 * F.year(month) + F.month(month) - 1).alias("month"),
        F.col("received_at").cast("timestamp").alias("received_at")).where(F.col("month").isNotNull())
    timed = reports.withWatermark("received_at", lateness).withColumn("received", F.unix_micros("received_at"))
    return timed.groupBy("employer_id").transformWithStateInPandas(
        OverdueReports(), ALERT_SCHEMA, outputMode="Append", timeMode="EventTime")


def start_report_gaps(spark: SparkSession, landing: str, output: str, checkpoint: str, schema=None,
                      max_files_per_trigger: int | None = None, lateness: str = "1 millisecond",
                      available_now: bool = True) -> StreamingQuery:
    """Starts the alerts over a landing folder of contribution files; read them with :func:`live_report_gaps`.

    Files must land in the order in which their reports were received.  A
    restart from the same ``checkpoint`` goes on where the stream stopped.
    """
    if spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) != ROCKSDB_PROVIDER:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    reader = spark.readStream if schema is None else spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = overdue_stream(reader.parquet(landing), lateness).writeStream.format("parquet").outputMode("append").option(
        "path", output).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def live_report_gaps(spark: SparkSession, output: str) -> DataFrame:
    """All alerts so far, one row each; ``settled_at`` is when the month's report came after all."""
    return spark.read.schema(ALERT_SCHEMA).parquet(output).groupBy("employer_id", "month").agg(
        F.min("due_at").alias("due_at"), F.max("members").alias("members"), F.min("settled_at").alias("settled_at"))
