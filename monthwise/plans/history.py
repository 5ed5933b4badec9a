"""The published indicators as each month-end would have shown them.

Late contribution reports and revised extracts change figures after they were
published.  This job recomputes every chart panel for a range of month-ends,
each from what had arrived by then.  The contribution fact is read once: a
member-month carries the month-end at which it became known, is counted by it,
and only the counts are spread over the later month-ends.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from monthwise.functions.labels import FOREIGN_CLASS, HOME_CLASS, age_band, citizenship_class, recode_sex
from monthwise.functions.periods import report_end, report_end_col, report_start, report_start_col
from monthwise.operators import membership as mem
from monthwise.operators.series import union_series
from monthwise.plans import economy, rates
from monthwise.plans.extracts import private_sector_from
from monthwise.plans.inputs import WAGE_MONTHS, Inputs, inputs
from monthwise.plans.report import PANELS, shared_inputs
from monthwise.session import materialise

FIRST_MONTH_END = dt.date(2025, 12, 31)
LAST_MONTH_END = dt.date(2026, 11, 30)

# Panels with one series per extract; as_of only sets where their window starts.
EXTRACT_PANELS = {
    "inflation": economy.inflation,
    "wage_index": economy.sector_wage_index,
    "unemployment": economy.unemployment,
    "working_hours": economy.working_hours,
    "labour_slack": economy.labour_slack,
    "visitor_counts": economy.visitor_counts,
    "overnight_stays": economy.overnight_stays,
}
_COLUMNS = {panel: (value, series) for _, panel, value, series, _ in PANELS}


def month_ends(first: dt.date, last: dt.date) -> list[dt.date]:
    """The calendar month-ends from ``first`` to ``last``, both included."""
    days = (first + dt.timedelta(days=n) for n in range((last - first).days + 1))
    return [d for d in days if (d + dt.timedelta(days=1)).day == 1]


def _ends_since(known: Column, ends: list[dt.date]) -> Column:
    """The month-ends on or after a date, one row each."""
    return F.explode(F.filter(F.array(*[F.lit(d) for d in ends]), lambda d: d >= known))


def _points(df: DataFrame, panel: str, as_of: Column, source: Column) -> DataFrame:
    value, series = _COLUMNS[panel]
    return df.select(
        as_of.alias("as_of"),
        F.lit(panel).alias("indicator"),
        source.cast("string").alias("source"),
        (F.col(series) if series else F.lit(None)).cast("string").alias("series"),
        "date",
        F.col(value).cast("double").alias("value"),
    )


def newest_extracts(files: DataFrame, ends: list[dt.date]) -> DataFrame:
    """Per month-end, area and kind the extract fetched last by then: ``as_of, area, kind, file_id``."""
    known = files.select("area", "kind", "file_id", "fetched_at",
                         _ends_since(F.to_date("fetched_at"), ends).alias("as_of"))
    newest = F.max_by("file_id", F.struct("fetched_at", -F.col("file_id")))
    return known.groupBy("as_of", "area", "kind").agg(newest.alias("file_id"))


def _extract_points(spark: SparkSession, t: Inputs, newest: DataFrame, ends: list[dt.date]) -> list[DataFrame]:
    """Extract panels: computed once per extract and window start, then given to the month-ends."""
    parts = []
    for start, as_of in {report_start(d): d for d in ends}.items():
        per_file = union_series(*[
            _points(job(spark, t, as_of), panel, F.lit(None), F.col("file_id")).drop("as_of")
            for panel, job in EXTRACT_PANELS.items()
        ]).withColumn("file_id", F.col("source").cast("bigint"))
        shown = newest.where(report_start_col(F.col("as_of")) == F.lit(start)).select("as_of", "area", "file_id")
        parts.append(per_file.join(shown, "file_id").select(
            "as_of", "indicator", F.col("area").alias("source"), "series", "date", "value"
        ))
    return parts


def _series_points(spark: SparkSession, t: Inputs, ends: list[dt.date]) -> list[DataFrame]:
    """Wage-group and policy-rate panels, from the months up to each month-end."""
    parts = []
    for d in ends:
        known = t.with_tables(**{WAGE_MONTHS: t.overrides[WAGE_MONTHS].where(F.col("date") <= F.lit(d))})
        parts += [
            _points(economy.member_wage_index(spark, known, d), "wage_index", F.lit(d), F.col("group_id")),
            _points(economy.purchasing_power(spark, known, d), "purchasing_power", F.lit(d), F.col("group_id")),
            _points(rates.policy_rates(spark, t, d).where(F.col("date") <= F.lit(d)), "policy_rates", F.lit(d), F.lit(None)),
        ]
    return parts


def _known_counts(keys: DataFrame, group: str, ends: list[dt.date]) -> DataFrame:
    """Member-months known at each month-end, inside its window: ``as_of, date, <group>, members``."""
    counts = keys.groupBy("date", group, "known").agg(F.count(F.lit(1)).alias("n"))
    spread = counts.select("date", group, "n", _ends_since(F.col("known"), ends).alias("as_of"))
    inside = F.col("date").between(report_start_col(F.col("as_of")), report_end_col(F.col("as_of")))
    return spread.where(inside).groupBy("as_of", "date", group).agg(F.sum("n").alias("members"))


def _membership_points(t: Inputs, newest: DataFrame, ends: list[dt.date]) -> list[DataFrame]:
    rows = mem.paying_rows(t.contributions, report_start(ends[0]), report_end(ends[-1]))
    bands = rows.groupBy("member_id", "date", age_band(F.col("age")).alias("aldurshopur")).agg(
        F.last_day(F.min(F.to_date("received_at"))).alias("known")
    )
    bands = materialise(mem.with_member_attributes(bands, t.members, "sex", "citizenship"))
    members = bands.groupBy("member_id", "date", "sex", citizenship_class(F.col("citizenship")).alias("cls")).agg(
        F.min("known").alias("known")
    )

    ages = _known_counts(bands, "aldurshopur", ends).withColumnRenamed("members", "fjoldi")
    classes = _known_counts(members.where(F.col("cls").isNotNull()), "cls", ends).groupBy("as_of", "date").agg(
        F.max(F.when(F.col("cls") == FOREIGN_CLASS, F.col("members"))).alias("foreign"),
        F.max(F.when(F.col("cls") == HOME_CLASS, F.col("members"))).alias("home"),
    )
    foreign = classes.withColumn("hlutfall", F.col("foreign") / (F.col("foreign") + F.col("home")))

    adjusted = mem.adjust_reporting_lag(
        _known_counts(members, "sex", ends), t.lag_factors, F.col("as_of"), "members", "fjoldi"
    ).select("as_of", "date", recode_sex(F.col("sex")).alias("kyn"), "fjoldi")
    # At most 72 months by sex for each month-end, whatever the input.
    shares = (
        newest.where(F.col("kind") == "employment")
        .join(F.broadcast(adjusted), "as_of")
        .join(private_sector_from(t), ["file_id", "date", "kyn"], "left")
        .withColumn("hlutfall", F.try_divide("fjoldi", "almenni"))
    )
    return [
        _points(shares, "member_market_share", F.col("as_of"), F.col("area")),
        _points(foreign, "foreign_share", F.col("as_of"), F.lit(None)),
        _points(ages, "age_distribution", F.col("as_of"), F.lit(None)),
    ]


def indicator_history(spark: SparkSession, data, first: dt.date = FIRST_MONTH_END,
                      last: dt.date = LAST_MONTH_END) -> DataFrame:
    """Every chart panel at each month-end from ``first`` to ``last``, from what had arrived by then.

    Contribution reports count when received by the month-end, and per area and
    kind only the extract fetched last by then.  Wage months and policy rates
    after the month-end are left out before anything is computed.  Whatever
    arrives later never changes a month-end's rows.

    Columns: ``as_of, indicator, source, series, date, value``; ``source`` is
    the extract's area or the wage group.
    """
    ends = month_ends(first, last)
    if not ends:
        raise ValueError(f"no month-end from {first} to {last}")
    t = inputs(spark, data)
    newest = materialise(newest_extracts(t.archive_files, ends))
    files = t.archive_files.join(newest.select("file_id").distinct(), "file_id", "left_semi")
    shared = shared_inputs(spark, t.with_tables(extract_files=files, extract_lines=t.archive_lines))
    return union_series(
        *_extract_points(spark, shared, newest, ends),
        *_series_points(spark, shared, ends),
        *_membership_points(shared, newest, ends),
    )
