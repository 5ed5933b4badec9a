"""Time-series operators over many monthly series at once.

Each operator takes the series ``keys``; a window partitioned by them handles
every series in parallel, one shuffle on the keys, with each series sorted
by date inside its partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _w(keys, order: str = "date"):
    return Window.partitionBy(*keys).orderBy(order)


def yoy_change(df: DataFrame, keys, value: str = "value", out: str = "change", lag: int = 12) -> DataFrame:
    """Change against the value ``lag`` rows earlier in date order: ``x / lag(x) - 1``.

    Rows, not months, are counted, so a gap in a series shifts the
    comparison.  NULL when there is no earlier row, either value is NULL or
    the earlier value is 0.  Apply it to the whole history before any date
    filter.
    """
    prev = F.lag(F.col(value), lag).over(_w(keys))
    return df.withColumn(out, F.try_divide(F.col(value), prev) - F.lit(1.0))


def first_in_series(col: str, keys, order: str = "date") -> Column:
    w = Window.partitionBy(*keys).orderBy(order).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return F.first(F.col(col), ignorenulls=False).over(w)


def rebase_index(df: DataFrame, keys, value: str = "value", out: str | None = None, base: float = 100.0) -> DataFrame:
    """Scales each series so its earliest row is ``base``.

    ``x / x_first * base``; NULL when either is NULL or the first value is 0,
    so a NULL base makes the whole series NULL.  Filter the dates first: the
    base is the first row that is left.
    """
    out = out or value
    return df.withColumn(out, F.try_divide(F.col(value), first_in_series(value, keys)) * F.lit(base))


def to_long(df: DataFrame, ids, measures, name: str = "name", value: str = "value") -> DataFrame:
    """Wide to long: one row per id and measure; missing values stay as rows."""
    cast = df.select(*ids, *[F.col(m).cast("double").alias(m) for m in measures])
    return cast.unpivot(list(ids), list(measures), name, value)


def to_wide(df: DataFrame, ids, name: str, value: str, columns: dict[str, str]) -> DataFrame:
    """Long to wide with one column per known class; an absent class is NULL, not 0.

    ``columns`` maps class values to output column names.  The classes are
    given, so this is one aggregation with no extra job to discover them.
    """
    aggs = [F.max(F.when(F.col(name) == k, F.col(value))).alias(c) for k, c in columns.items()]
    return df.groupBy(*ids).agg(*aggs)


def union_series(*dfs: DataFrame) -> DataFrame:
    """Appends tables by column name, keeping duplicates."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d, allowMissingColumns=True)
    return out
