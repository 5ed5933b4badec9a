"""Period parsing and report-window bounds.

Every parser returns a ``DATE`` on the first of the month, or NULL when the
text is not a valid month.  None of them raises under ANSI mode: parts are
checked to be digit strings before they are cast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_AS_OF = dt.date(2026, 12, 15)

# Months of data withheld from membership series while reports still arrive.
SETTLING_DAYS = 75
# Length of the report window, counted back from the as_of month.
WINDOW_MONTHS = 60

_DIGITS = r"^[0-9]+\z"


def _digits_as_int(c: Column) -> Column:
    """Integer value of a pure digit string, else NULL."""
    return F.when(c.rlike(_DIGITS), c.try_cast("int"))


def _month_date(year: Column, month: Column) -> Column:
    return F.when(
        year.isNotNull() & month.between(1, 12),
        F.make_date(year, month, F.lit(1)),
    )


def _fixed_position_month(c: Column, shape: str, month_pos: int) -> Column:
    """Month from a 4-digit year at position 1 and a 1-2 digit month at ``month_pos``.

    ``shape`` is one anchored pattern that holds exactly when both parts are
    digit strings (the month part is two digits, or one digit at the very
    end), so the per-row work is a single regex and two safe casts.
    """
    ok = c.rlike(shape)
    year = F.substring(c, 1, 4).try_cast("int")
    month = F.substring(c, month_pos, 2).try_cast("int")
    return F.when(ok & month.between(1, 12), F.make_date(year, month, F.lit(1)))


def parse_period(c: Column) -> Column:
    """Statistics-office period text to a month.

    Characters 1-4 are the year and characters 6-7 the month; character 5
    (the ``M`` of ``2020M03`` or the ``-`` of ``2020-03``) is ignored, so
    ``2020M3`` works too.  Non-numbers and months outside 1-12 give NULL.
    """
    return _fixed_position_month(c, r"(?s)^[0-9]{4}.(?:[0-9]{2}|[0-9]\z)", 6)


def parse_yyyymm(c: Column) -> Column:
    """``yyyyMM`` text (characters 1-4 year, 5-6 month) to a month."""
    return _fixed_position_month(c, r"^[0-9]{4}(?:[0-9]{2}|[0-9]\z)", 5)


def parse_year_month(c: Column) -> Column:
    """Exactly ``yyyy-MM`` to a month; daily ``yyyy-MM-dd`` and all else NULL."""
    ok = c.rlike(r"^[0-9]{4}-[0-9]{2}\z")
    return F.when(
        ok, _month_date(F.substring(c, 1, 4).try_cast("int"), F.substring(c, 6, 2).try_cast("int"))
    )


def as_date(c: Column) -> Column:
    """Calendar date of a timestamp (or ISO text)."""
    return F.to_date(c)


def report_start(as_of: dt.date = DEFAULT_AS_OF) -> dt.date:
    """1 January of the year that was current ``WINDOW_MONTHS`` months before as_of.

    Month arithmetic on a 29 February clamps instead of failing.
    """
    months = as_of.year * 12 + (as_of.month - 1) - WINDOW_MONTHS
    return dt.date(months // 12, 1, 1)


def report_end(as_of: dt.date = DEFAULT_AS_OF) -> dt.date:
    """First of the month that was current ``SETTLING_DAYS`` days before as_of."""
    d = as_of - dt.timedelta(days=SETTLING_DAYS)
    return d.replace(day=1)


def report_start_col(as_of: Column) -> Column:
    """Column form of :func:`report_start` for a per-row as_of."""
    return F.trunc(F.add_months(as_of, -WINDOW_MONTHS), "year")


def report_end_col(as_of: Column) -> Column:
    """Column form of :func:`report_end` for a per-row as_of."""
    return F.trunc(F.date_sub(as_of, SETTLING_DAYS), "month")


def days_since(date: Column, as_of: dt.date | Column) -> Column:
    """Whole days from a month start to as_of (negative for later months)."""
    return F.datediff(F.lit(as_of), date)


def period_text_bounds(start: dt.date | None, end: dt.date | None) -> Column | None:
    """A predicate on raw ``yyyyMM`` period text implied by ``start <= date <= end``.

    Every text that :func:`parse_yyyymm` accepts starts with its 4-digit
    year, so ``period >= 'YYYY'`` (start year) and ``period < 'YYYY'`` (the
    year after the end) keep every month of the window: the predicate is a
    superset at year granularity and the exact date test still follows.  It
    is a plain string comparison, so the Parquet reader uses it to skip row
    groups (and partitions, for a fact partitioned by period).
    """
    conds = []
    if start is not None:
        conds.append(F.col("period") >= F.lit(f"{start.year:04d}"))
    if end is not None:
        conds.append(F.col("period") < F.lit(f"{end.year + 1:04d}"))
    if not conds:
        return None
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out
