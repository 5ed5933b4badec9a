"""Seasonal-trend decomposition (STL) of many monthly series, and outlier flags.

STL follows Cleveland, Cleveland, McRae and Terpenning (1990), "STL: A
Seasonal-Trend Decomposition Procedure Based on Loess", Journal of Official
Statistics 6(1).  Spark has no STL, so the series are decomposed with NumPy
inside tasks, those of one length together: one series is a few hundred months,
so many fit one task, and the job scales with the number of series.  The
outlier flags that follow are plain Spark aggregates and windows.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark import cloudpickle

# The Python helpers below run inside tasks; ship them with the task by value
# so executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Decomposition settings: monthly period, periodic seasonal, trend and
# low-pass spans, loess degrees and the robust pass counts.
PERIOD = 12
TREND_SPAN = 61
LOWPASS_SPAN = 13
TREND_DEGREE = 1
LOWPASS_DEGREE = 1
INNER_PASSES = 1
OUTER_PASSES = 15
# Series with at most this many points are not decomposed.
MIN_POINTS = 24


def _moments(n: int, span: int, at: np.ndarray, degree: int) -> list[np.ndarray]:
    """Tricube weights of ``n`` points (rows) around the positions ``at`` (columns), times powers of their distance.

    They depend only on the length and the span, not on the data, so that all
    series of a length share them in every pass.
    """
    points = np.arange(1, n + 1)
    width = min(span, n)
    left = np.clip(at - (span + 1) // 2 + 1, 1, n - width + 1)
    reach = np.maximum(at - left, left + width - 1 - at) + max(span - n, 0) // 2
    apart = points[:, None] - at
    far = np.abs(apart)
    weights = np.where(far <= 0.999 * reach, (1.0 - (far / np.maximum(reach, 1)) ** 3) ** 3, 0.0)
    weights = np.where(far <= 0.001 * reach, 1.0, weights)
    weights[(points[:, None] < left) | (points[:, None] >= left + width)] = 0.0
    return [weights * apart**k for k in range(2 * degree + 1)]


def _loess(y: np.ndarray, moments: list[np.ndarray], rw: np.ndarray | None) -> np.ndarray:
    """Loess estimates for many series, one in each row of ``y``, under robustness weights ``rw``.

    A local mean, or a local line if there are moments for one.  Positions
    without any weight give NaN, which the caller replaces.
    """
    n = len(moments[0])
    rw = np.ones((1, n)) if rw is None else rw
    total = rw @ moments[0]
    total = np.where(total > 0, total, np.nan)
    mean = (rw * y) @ moments[0] / total
    if len(moments) == 1:
        return mean
    centre = rw @ moments[1] / total
    spread = rw @ moments[2] / total - centre**2
    slope = (rw * y) @ moments[1] / total - centre * mean
    sloped = spread > (0.001 * (n - 1)) ** 2
    return mean - np.where(sloped, centre * slope / np.where(sloped, spread, 1.0), 0.0)


def _moving_average(x: np.ndarray, length: int) -> np.ndarray:
    c = np.cumsum(np.insert(x, 0, 0.0, axis=1), axis=1)
    return (c[:, length:] - c[:, :-length]) / length


def _cycle_subseries(y: np.ndarray, period: int, moments: dict[int, list[np.ndarray]], rw: np.ndarray | None) -> np.ndarray:
    """Periodic seasonal smoothing of each cycle-subseries, extended one cycle each way.

    With a periodic seasonal the smoother is a degree-0 loess whose span
    exceeds the series (``10 n + 1``), i.e. a near-flat weighted mean.
    """
    out = np.empty((len(y), y.shape[1] + 2 * period))
    for j in range(period):
        sub = y[:, j::period]
        smooth = _loess(sub, moments[sub.shape[1]], None if rw is None else rw[:, j::period])
        inner = smooth[:, 1:-1]
        inner[:] = np.where(np.isnan(inner), sub, inner)
        smooth[:, 0] = np.where(np.isnan(smooth[:, 0]), smooth[:, 1], smooth[:, 0])
        smooth[:, -1] = np.where(np.isnan(smooth[:, -1]), smooth[:, -2], smooth[:, -1])
        out[:, j::period] = smooth
    return out


def _robustness_weights(y: np.ndarray, fit: np.ndarray) -> np.ndarray:
    r = np.abs(y - fit)
    n = r.shape[1]
    s = np.sort(r, axis=1)
    m1 = n // 2 + 1
    m2 = n - m1 + 1
    cmad = 3.0 * (s[:, m1 - 1] + s[:, m2 - 1])[:, None]
    u = r / np.where(cmad > 0, cmad, np.inf)
    return np.where(u <= 0.001, 1.0, np.where(u <= 0.999, (1.0 - u**2) ** 2, 0.0))


def stl_many(y: np.ndarray, period=PERIOD, trend_span=TREND_SPAN, lowpass_span=LOWPASS_SPAN,
             inner=INNER_PASSES, outer=OUTER_PASSES):
    """Robust STL with a periodic seasonal component, for many series of one length, each in a row.

    Returns ``(season, trend, remainder)``; ``y == season + trend + remainder``.
    The final seasonal component is averaged per position in the cycle so it
    repeats exactly every ``period`` points.
    """
    y = np.asarray(y, dtype=float)
    n = y.shape[1]
    every = np.arange(1, n + 1)
    trend_moments = _moments(n, trend_span, every, TREND_DEGREE)
    low_moments = _moments(n, lowpass_span, every, LOWPASS_DEGREE)
    cycle_moments = {k: _moments(k, 10 * n + 1, np.arange(k + 2), 0) for k in {n // period, -(-n // period)}}
    trend = np.zeros(y.shape)
    season = np.zeros(y.shape)
    rw = None
    for k in range(outer + 1):
        for _ in range(inner):
            cycle = _cycle_subseries(y - trend, period, cycle_moments, rw)
            low = _moving_average(_moving_average(_moving_average(cycle, period), period), 3)
            season = cycle[:, period : period + n] - _loess(low, low_moments, None)
            smooth = _loess(y - season, trend_moments, rw)
            trend = np.where(np.isnan(smooth), y - season, smooth)
        if k < outer:
            rw = _robustness_weights(y, trend + season)
    means = np.stack([season[:, p::period].mean(axis=1) for p in range(period)], axis=1)
    season = means[:, np.arange(n) % period]
    return season, trend, y - season - trend


def stl(y, **settings):
    """:func:`stl_many` for one series."""
    return tuple(part[0] for part in stl_many(np.asarray(y, dtype=float)[None], **settings))


DECOMPOSITION_SCHEMA = T.StructType(
    [
        T.StructField("group_id", T.LongType()),
        T.StructField("date", T.DateType()),
        T.StructField("observed", T.DoubleType()),
        T.StructField("season", T.DoubleType()),
        T.StructField("trend", T.DoubleType()),
        T.StructField("remainder", T.DoubleType()),
        T.StructField("seasadj", T.DoubleType()),
    ]
)


def _decompose(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values(["group_id", "date"]).reset_index(drop=True)
    y = rows["observed"].to_numpy(dtype=float)
    months = rows["date"].to_numpy().astype("datetime64[M]").astype(np.int64)
    ids = rows["group_id"].fillna(0).to_numpy()
    starts = np.flatnonzero(np.append(True, ids[1:] != ids[:-1]))
    lengths = np.diff(np.append(starts, len(y)))
    gap_free = months[starts + lengths - 1] - months[starts] == lengths - 1
    usable = gap_free & (lengths > MIN_POINTS) & ~np.logical_or.reduceat(np.isnan(y), starts)
    parts = np.full((3, len(y)), np.nan)
    for n in np.unique(lengths[usable]):
        at = starts[usable & (lengths == n)][:, None] + np.arange(n)
        parts[:, at] = stl_many(y[at])
    season, trend, remainder = parts
    return rows[["group_id", "date", "observed"]].assign(
        season=season, trend=trend, remainder=remainder, seasadj=y - season)


def _compute_partitions(spark) -> int:
    conf = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(conf, spark.sparkContext.defaultParallelism)


def seasonal_adjust(series: DataFrame, key: str = "group_id", value: str = "observed",
                    partitions: int | None = None) -> DataFrame:
    """STL of every series in ``series`` (``key, date, value``), each series in one task.

    Series with a missing month between first and last date, any NULL value,
    or at most 24 points get NULL components.  Output columns: ``group_id,
    date, observed, season, trend, remainder, seasadj``.

    The input is small in bytes but costly in CPU per series, so it is hash
    partitioned on the key into a fixed number of partitions (at least the
    cluster's parallelism).  Adaptive execution does not merge an explicit
    repartition, so the series spread over all cores in one shuffle.
    """
    s = series.select(F.col(key).cast("long").alias("group_id"), "date", F.col(value).cast("double").alias("observed"))
    n = partitions or _compute_partitions(series.sparkSession)
    # Many whole series make a part; those without a group have one of their own.
    part = F.when(F.col("group_id").isNotNull(), F.pmod(F.xxhash64("group_id"), F.lit(4 * n)))
    return s.withColumn("part", part).repartition(n, "part").groupBy("part").applyInPandas(_decompose, DECOMPOSITION_SCHEMA)


def flag_anomalies(decomposed: DataFrame, iqr_factor: float = 3.0, max_share: float = 0.2) -> DataFrame:
    """Flags remainders beyond ``iqr_factor`` interquartile ranges of the quartiles.

    Per series: quartiles by linear interpolation; candidates outside
    ``[q1 - 3 iqr, q3 + 3 iqr]`` are ranked by distance from the median
    remainder (ties by earlier date) and at most ``floor(0.2 n)`` are flagged.
    Series without components give no rows.
    """
    d = decomposed.where(F.col("remainder").isNotNull()).select("group_id", "date", "remainder")
    group = Window.partitionBy("group_id")  # one series: a few hundred months
    q1, med, q3 = (F.percentile("remainder", F.lit(p)).over(group) for p in (0.25, 0.5, 0.75))
    stats = d.select("*", q1.alias("q1"), med.alias("med"), q3.alias("q3"), F.count(F.lit(1)).over(group).alias("n"))
    iqr = F.col("q3") - F.col("q1")
    j = stats.select(
        "group_id",
        "date",
        "remainder",
        (F.col("q1") - iqr_factor * iqr).alias("lower"),
        (F.col("q3") + iqr_factor * iqr).alias("upper"),
        "med",
        "n",
    )
    outside = (F.col("remainder") < F.col("lower")) | (F.col("remainder") > F.col("upper"))
    rank_w = Window.partitionBy("group_id", "outside").orderBy(
        F.abs(F.col("remainder") - F.col("med")).desc(), F.col("date").asc()
    )
    ranked = j.withColumn("outside", outside).withColumn("rank", F.row_number().over(rank_w))
    cap = F.floor(F.col("n") * F.lit(max_share))
    return ranked.select(
        "group_id",
        "date",
        "remainder",
        "lower",
        "upper",
        (F.col("outside") & (F.col("rank") <= cap)).alias("anomaly"),
    )
