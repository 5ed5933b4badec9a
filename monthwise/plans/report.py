"""The monthly run: all indicators, the stored bundle and the dashboard table."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from monthwise.functions.labels import format_percent, join_label
from monthwise.functions.periods import DEFAULT_AS_OF, report_end, report_start
from monthwise.operators.series import union_series
from monthwise.operators.tables import sort_series
from monthwise.plans import economy, membership, rates
from monthwise.plans.inputs import COUNTED_LINES, WAGE_MONTHS, Inputs, inputs
from monthwise.session import materialise
from monthwise.sources import extracts as ex
from monthwise.sources.bundle import read_bundle_table, store_tables

# The twelve indicators of the monthly run, in report order.
INDICATORS: dict[str, Callable] = {
    "inflation": economy.inflation,
    "wage_index": economy.wage_index,
    "purchasing_power": economy.purchasing_power,
    "labour_slack": economy.labour_slack,
    "working_hours": economy.working_hours,
    "member_market_share": membership.member_market_share,
    "foreign_share": membership.foreign_share,
    "age_distribution": membership.age_distribution,
    "visitor_counts": economy.visitor_counts,
    "overnight_stays": economy.overnight_stays,
    "unemployment": economy.unemployment,
    "policy_rates": rates.policy_rates,
}
MEMBERSHIP_INDICATORS = ("member_market_share", "foreign_share", "age_distribution")
# Long-form indicators: (date, name, value) with a source column.
LONG_INDICATORS = (
    "inflation", "wage_index", "purchasing_power", "labour_slack",
    "visitor_counts", "overnight_stays", "unemployment",
)

# Dashboard pages and panels: (page, panel, y column, series column, label form).
# Label forms: None, "series" (the series name), "pct" (y as a percent) or
# "series+pct" (series name, a space and y as a percent).
PANELS = [
    ("Hagtölur", "inflation", "value", "name", "series+pct"),
    ("Hagtölur", "wage_index", "value", "name", "series"),
    ("Hagtölur", "purchasing_power", "value", None, None),
    ("Hagtölur", "unemployment", "value", "name", "series+pct"),
    ("Hagtölur", "working_hours", "vinnustundir", None, None),
    ("Hagtölur", "labour_slack", "value", None, None),
    ("Hagtölur", "policy_rates", "policy_rate", "land", "series+pct"),
    ("Félagsmenn", "member_market_share", "hlutfall", "kyn", "series+pct"),
    ("Félagsmenn", "foreign_share", "hlutfall", None, "pct"),
    ("Félagsmenn", "age_distribution", "fjoldi", "aldurshopur", None),
    ("Ferðaþjónustan", "visitor_counts", "value", "name", None),
    ("Ferðaþjónustan", "overnight_stays", "value", None, None),
]
_SOURCE_COLUMNS = ("file_id", "source_id", "group_id")

# Row order of the stored tables: date first, then the series keys.
STORED_ORDER = {
    "inflation": ("date", "name", "file_id"),
    "wage_index": ("date", "name", "source_id"),
    "purchasing_power": ("date", "group_id"),
    "labour_slack": ("date", "file_id"),
    "working_hours": ("date", "file_id"),
    "member_market_share": ("date", "kyn", "sex", "file_id"),
    "foreign_share": ("date",),
    "age_distribution": ("date", "aldurshopur"),
    "visitor_counts": ("date", "name", "file_id"),
    "overnight_stays": ("date", "file_id"),
    "unemployment": ("date", "name", "file_id"),
    "policy_rates": ("date", "land", "country", "policy_rate"),
}


def _source_id(df: DataFrame):
    for c in _SOURCE_COLUMNS:
        if c in df.columns:
            return F.col(c).cast("bigint")
    return F.lit(None).cast("bigint")


def _membership_snapshot(spark: SparkSession, t: Inputs, as_of: dt.date) -> DataFrame:
    """The member snapshot of the window, materialised once for the run.

    All membership indicators of the run read this one computed state of
    the member tables (see :func:`monthwise.session.materialise`).
    """
    snap = membership.member_snapshot(t.contributions, t.members, report_start(as_of), report_end(as_of))
    return materialise(snap)


def _membership_tables(spark: SparkSession, t: Inputs, as_of: dt.date) -> dict[str, DataFrame]:
    snap = _membership_snapshot(spark, t, as_of)
    return {
        "member_market_share": membership.market_share_from_snapshot(snap, t, as_of),
        "foreign_share": membership.foreign_share_from_snapshot(snap),
        "age_distribution": membership.age_distribution_from_snapshot(snap),
    }


def shared_inputs(spark: SparkSession, data) -> Inputs:
    """Inputs with the parsed extract lines and the wage months materialised once.

    Every extract indicator of a run then starts from one checkpointed parse
    instead of scanning and parsing the line table again.
    """
    t = inputs(spark, data)
    counted = materialise(ex.counted_lines(t.extract_files, t.extract_lines))
    months = materialise(economy.wage_months(t.wage_indices))
    return t.with_tables(**{COUNTED_LINES: counted, WAGE_MONTHS: months})


def indicator_tables(spark: SparkSession, data, as_of: dt.date = DEFAULT_AS_OF,
                     shared: bool = True) -> dict[str, DataFrame]:
    """All twelve indicators for one as_of, keyed by name.

    With ``shared`` the extract parse, the wage months and the member
    snapshot are each computed once for the whole run.
    """
    t = shared_inputs(spark, data) if shared else inputs(spark, data)
    tables = {name: fn(spark, t, as_of) for name, fn in INDICATORS.items()}
    if shared:
        tables.update(_membership_tables(spark, t, as_of))
    return tables


def _store(spark: SparkSession, tables: dict[str, DataFrame], root: str) -> DataFrame:
    run = store_tables(spark, {name: sort_series(df, *STORED_ORDER[name], within_files=True) if name in STORED_ORDER else df
                               for name, df in tables.items()}, root)
    counts = [(name, spark.read.parquet(f"{run}/{name}").count()) for name in tables]
    schema = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("rows", T.LongType())])
    return spark.createDataFrame(counts, schema)


def indicator_bundle(spark: SparkSession, data, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Computes the twelve indicators for one as_of and stores each under ``root``.

    Returns one row per stored table with its row count.  Readers see the new
    tables together once all are stored; until then they get the last complete
    run (see :mod:`monthwise.sources.bundle`).
    """
    return _store(spark, indicator_tables(spark, data, as_of), root)


def membership_indicators(spark: SparkSession, data, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Market share, foreign share and age distribution from one snapshot, stored under ``root``."""
    return _store(spark, _membership_tables(spark, inputs(spark, data), as_of), root)


def bundle_reload(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One stored indicator table of a bundle, by name."""
    return read_bundle_table(spark, root, name)


def long_indicators(spark: SparkSession, data, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """All long-form indicators stacked by column name, tagged with indicator and source."""
    t = shared_inputs(spark, data)
    parts = []
    for name in LONG_INDICATORS:
        df = INDICATORS[name](spark, t, as_of)
        parts.append(
            df.select(F.lit(name).alias("indicator"), _source_id(df).alias("source_id"), "date", "name",
                      F.col("value").cast("double").alias("value"))
        )
    return union_series(*parts)


def _panel_points(df: DataFrame, page: str, panel: str, y: str, series: str | None, label: str | None) -> DataFrame:
    ycol = F.col(y).cast("double")
    scol = F.col(series).cast("string") if series else F.lit(None).cast("string")
    if label == "series":
        lab = scol
    elif label == "pct":
        lab = format_percent(ycol)
    elif label == "series+pct":
        lab = join_label(scol, format_percent(ycol))
    else:
        lab = F.lit(None).cast("string")
    return df.select(
        F.lit(page).alias("page"),
        F.lit(panel).alias("panel"),
        _source_id(df).alias("source_id"),
        scol.alias("series"),
        F.col("date").alias("x"),
        ycol.alias("y"),
        lab.alias("label"),
    )


def dashboard_table(spark: SparkSession, data, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """All twelve chart panels as one table of points with series and hover labels."""
    tables = indicator_tables(spark, data, as_of)
    return union_series(*[_panel_points(tables[p], pg, p, y, s, lb) for pg, p, y, s, lb in PANELS])


def headline_figures(spark: SparkSession, data, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The newest figure of every dashboard line, its change over a month and a year, and the line's range.

    Changes are differences, NULL where the line has no figure for the earlier
    month.  Points without a figure are ignored; of several for a date the
    largest counts.  A line's points, one per month, fit in one row.
    """
    line = ["panel", "source_id", "series"]
    points = dashboard_table(spark, data, as_of).where(F.col("y").isNotNull()).groupBy(*line, "x").agg(F.max("y").alias("y"))
    lines = points.groupBy(*line).agg(
        F.max("x").alias("date"), F.map_from_entries(F.collect_list(F.struct("x", "y"))).alias("figures"),
        F.min("y").alias("lowest"), F.max("y").alias("highest"))

    def figure(months_before: int):
        return F.try_element_at("figures", F.add_months("date", -months_before))

    return lines.select(*line, "date", figure(0).alias("value"), (figure(0) - figure(1)).alias("month_change"),
                        (figure(0) - figure(12)).alias("year_change"), "lowest", "highest")


def chart_series(spark: SparkSession, data, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Chart points of the member market-share panel."""
    df = membership.member_market_share(spark, data, as_of)
    return df.select(
        F.col("file_id").alias("source_id"),
        F.col("kyn").alias("series"),
        F.col("date").alias("x"),
        F.col("hlutfall").alias("y"),
        join_label(F.col("kyn"), format_percent(F.col("hlutfall"))).alias("label"),
    )
