"""Economy indicators: prices, wages, slack, hours, tourism and unemployment.

Each job reads the landed extracts (or the wage series), keeps whole
histories where a computation looks back (year-over-year change, seasonal
adjustment) and applies the report window only afterwards.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthwise.functions.periods import DEFAULT_AS_OF, as_date, report_start
from monthwise.operators import phases, seasonal
from monthwise.operators.series import rebase_index as rebase
from monthwise.operators.series import union_series, yoy_change as yoy
from monthwise.plans.extracts import EXTRACT_ROWS_CTE
from monthwise.plans.inputs import WAGE_MONTHS, counted_extract_lines, dated_extract_rows, inputs
from monthwise.sources import extracts as ex
from monthwise.sources import pages, workbooks

# Series names of the published indicators.
CPI_NAMES = {1: "Verðbólga", 2: "Verðbólga án húsnæðis"}
SECTOR_WAGE_NAMES = {1: "Almennur vinnumarkaður", 2: "Opinberir starfsmenn"}
MEMBER_WAGE_NAME = "Félagsmenn"
PURCHASING_POWER_NAME = "Kaupmáttarvísitala"
SLACK_NAME = "Slaki á vinnumarkaði"
VISITOR_NAMES = {1: "Íslendingar", 2: "Útlendingar"}
STAYS_NAME = "Gistinætur"
OFFICE_NAME = "Hagstofa"
REGISTERED_NAME = "Vinnumálastofnun"
# Weekly hours are published as e.g. 39.1 and read with '.' as grouping mark.
HOURS_SCALE = 10.0
# Sex field value of the both-sexes total in the hours extract.
ALL_SEXES = "Alls"


def _since(df: DataFrame, as_of: dt.date) -> DataFrame:
    return df.where(F.col("date") >= F.lit(report_start(as_of)))


# --- consumer prices -------------------------------------------------------


def yoy_change(spark: SparkSession, data) -> DataFrame:
    """Twelve-row change of every numeric field of the monthly extracts, whole history."""
    t = inputs(spark, data)
    rows = dated_extract_rows(t, ex.PLAIN_MONTHLY_KINDS)
    return yoy(rows, ["file_id", "field"]).select("file_id", "field", "date", "value", "change")


def inflation(spark: SparkSession, data, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Twelve-month CPI change with and without housing, per CPI extract, from report start."""
    t = inputs(spark, data)
    rows = dated_extract_rows(t, ["cpi"], CPI_NAMES)
    changed = yoy(rows, ["file_id", "field"])
    return _since(changed, as_of).select("file_id", "date", "name", F.col("change").alias("value"))


# --- wages -----------------------------------------------------------------


def sector_wage_index(spark: SparkSession, data, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Private and public wage indices per extract, rebased to 100 at report start."""
    t = inputs(spark, data)
    rows = dated_extract_rows(t, ["sector_wages"], SECTOR_WAGE_NAMES)
    rebased = rebase(_since(rows, as_of), ["file_id", "field"])
    return rebased.where(F.col("value").isNotNull()).select("file_id", "date", "name", "value")


def wage_months(wage_indices: DataFrame) -> DataFrame:
    """One row per wage group and month: the row with the earliest ``month_start``.

    Rows equal in group and ``month_start`` are copies, so any of them will do.
    A partial aggregate keeps the copies from being shuffled.
    """
    w = wage_indices.withColumn("date", as_date(F.col("month_start")))
    picked = w.groupBy("group_id", "date").agg(
        F.min_by(F.struct("median_wage", "trend", "purchasing_power"), F.col("month_start")).alias("r")
    )
    return picked.select("group_id", "date", "r.median_wage", "r.trend", "r.purchasing_power")


def _wage_months(t) -> DataFrame:
    return t.overrides[WAGE_MONTHS] if WAGE_MONTHS in t.overrides else wage_months(t.wage_indices)


def seasonal_adjust(spark: SparkSession, data) -> DataFrame:
    """STL decomposition of every wage group's median wage over its whole history."""
    t = inputs(spark, data)
    return seasonal.seasonal_adjust(_wage_months(t), "group_id", "median_wage")


def flag_anomalies(spark: SparkSession, data) -> DataFrame:
    """Outlying decomposition remainders per wage group."""
    return seasonal.flag_anomalies(seasonal_adjust(spark, data))


def wage_level_shifts(spark: SparkSession, data) -> DataFrame:
    """Phases of steady growth of every wage group's seasonally adjusted wage, and the lasting jumps between them."""
    return phases.growth_phases(seasonal_adjust(spark, data).select("group_id", "date", F.col("seasadj").alias("value")))


def member_wage_index(spark: SparkSession, data, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Seasonally adjusted member median wage per group, rebased to 100 at report start."""
    sa = seasonal_adjust(spark, data)
    rebased = rebase(_since(sa, as_of), ["group_id"], "seasadj", "value")
    return rebased.select("group_id", "date", F.lit(MEMBER_WAGE_NAME).alias("name"), "value")


def wage_index(spark: SparkSession, data, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Sector wage indices per extract and the member wage index per group, stacked."""
    sector = sector_wage_index(spark, data, as_of).select(
        F.col("file_id").alias("source_id"), "date", "name", "value"
    )
    member = member_wage_index(spark, data, as_of).select(
        F.col("group_id").alias("source_id"), "date", "name", "value"
    )
    return union_series(sector, member)


def real_wages(spark: SparkSession, data, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Sector wage indices over consumer prices per area, rebased to 100 at report start.

    Each area's newest wage extract meets its newest price extract on the
    months that both have.
    """
    t = inputs(spark, data)
    dated = counted_extract_lines(t, ["sector_wages", "cpi"]).where(F.col("date").isNotNull())
    newest = _since(dated.join(ex.latest_extracts(dated, t.extract_files), "file_id", "left_semi"), as_of)
    prices = newest.where(F.col("kind") == "cpi").select("area", "date", F.col("values")[0].alias("prices"))
    wages = ex.name_fields(ex.rows_from_counted(newest.where(F.col("kind") == "sector_wages")), SECTOR_WAGE_NAMES)
    real = wages.join(prices, ["area", "date"]).withColumn("value", F.try_divide("value", "prices"))
    return rebase(real, ["area", "name"]).where(F.col("value").isNotNull()).select("area", "date", "name", "value")


def rebase_index(spark: SparkSession, data, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Median wage of every group rebased to 100 at report start, not seasonally adjusted."""
    t = inputs(spark, data)
    w = _since(_wage_months(t), as_of)
    return rebase(w, ["group_id"], "median_wage", "value").select("group_id", "date", "value")


def purchasing_power(spark: SparkSession, data, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Stored purchasing-power trend per group, rebased to 100 at report start."""
    t = inputs(spark, data)
    w = _since(_wage_months(t), as_of)
    return rebase(w, ["group_id"], "trend", "value").select(
        "group_id", "date", F.lit(PURCHASING_POWER_NAME).alias("name"), "value"
    )


# --- labour market and tourism ---------------------------------------------


def labour_slack(spark: SparkSession, data, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Published slack rate per extract, in percent as published, from report start."""
    t = inputs(spark, data)
    rows = dated_extract_rows(t, ["slack"])
    return _since(rows, as_of).select("file_id", "date", F.lit(SLACK_NAME).alias("name"), "value")


def working_hours(spark: SparkSession, data, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Weekly hours of both sexes together per extract, from report start."""
    t = inputs(spark, data)
    rows = dated_extract_rows(t, ["hours"]).where(F.col("sex") == ALL_SEXES)
    return _since(rows, as_of).select(
        "file_id", "date", (F.col("value") / F.lit(HOURS_SCALE)).alias("vinnustundir")
    )


def visitor_counts(spark: SparkSession, data, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Icelandic and foreign travellers per extract and month, from report start."""
    t = inputs(spark, data)
    rows = dated_extract_rows(t, ["visitors"], VISITOR_NAMES)
    return _since(rows, as_of).select("file_id", "date", "name", "value")


def overnight_stays(spark: SparkSession, data, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Overnight stays per extract and month; non-numeric values dropped."""
    t = inputs(spark, data)
    rows = dated_extract_rows(t, ["stays"]).where(F.col("value").isNotNull())
    return _since(rows, as_of).select("file_id", "date", F.lit(STAYS_NAME).alias("name"), "value")


# --- unemployment ----------------------------------------------------------


def _labour_force(t) -> DataFrame:
    p = counted_extract_lines(t, ["labour_force"]).where(F.col("date").isNotNull())
    return p.select(
        "file_id", "area", "date", F.col("values")[0].alias("population"), F.col("values")[1].alias("unemployed")
    )


def office_unemployment_rate(spark: SparkSession, data, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Unemployed over population per labour-force extract, from report start."""
    t = inputs(spark, data)
    lf = _since(_labour_force(t), as_of)
    return lf.select(
        "file_id", "date", "population", "unemployed",
        F.try_divide(F.col("unemployed"), F.col("population")).alias("rate"),
    )


def registered_unemployment_series(spark: SparkSession, data, suffix: str = pages.DEFAULT_SUFFIX) -> DataFrame:
    """Registered unemployment counts per area from the first workbook linked on its latest page."""
    t = inputs(spark, data)
    latest = workbooks.latest_page_per_area(t.web_pages.select("page_id", "area", "url", "fetched_at", "html"))
    links = pages.first_matching_link(latest, suffix)
    chosen = workbooks.workbook_for_link(t.workbook_cells, links)
    return workbooks.registered_series(t.workbook_cells, chosen)


def unemployment(spark: SparkSession, data, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Office and registered unemployment as shares of population, per labour-force extract.

    The extract's months set the calendar; a month or area without a
    registered count gives a NULL share.
    """
    t = inputs(spark, data)
    lf = _since(_labour_force(t), as_of)
    reg = registered_unemployment_series(spark, t)
    joined = lf.join(reg, ["area", "date"], "left")
    wide = joined.select(
        "file_id",
        "date",
        F.try_divide(F.col("unemployed"), F.col("population")).alias(OFFICE_NAME),
        F.try_divide(F.col("registered"), F.col("population")).alias(REGISTERED_NAME),
    )
    return wide.unpivot(["file_id", "date"], [OFFICE_NAME, REGISTERED_NAME], "name", "value")


# --- the same results in SQL (DuckDB) -----------------------------------------
# Independent statements of the extract indicators at the default as_of
# (report start 2021-01-01), used by the tests.

INFLATION_SQL = EXTRACT_ROWS_CTE + """
SELECT file_id, date, CASE field WHEN 1 THEN 'Verðbólga' ELSE 'Verðbólga án húsnæðis' END AS name, change AS value
FROM (
  SELECT *, value / NULLIF(lag(value, 12) OVER (PARTITION BY file_id, field ORDER BY date), 0) - 1 AS change
  FROM ingested WHERE kind = 'cpi' AND date IS NOT NULL
) WHERE date >= DATE '2021-01-01'
"""

YOY_CHANGE_SQL = EXTRACT_ROWS_CTE + """
SELECT file_id, CAST(field AS INTEGER) AS field, date, value,
       value / NULLIF(lag(value, 12) OVER (PARTITION BY file_id, field ORDER BY date), 0) - 1 AS change
FROM ingested
WHERE kind IN ('cpi', 'sector_wages', 'slack', 'visitors', 'labour_force') AND date IS NOT NULL
"""

LABOUR_SLACK_SQL = EXTRACT_ROWS_CTE + """
SELECT file_id, date, 'Slaki á vinnumarkaði' AS name, value
FROM ingested WHERE kind = 'slack' AND date >= DATE '2021-01-01'
"""

WORKING_HOURS_SQL = EXTRACT_ROWS_CTE + """
SELECT file_id, date, value / 10 AS vinnustundir
FROM ingested WHERE kind = 'hours' AND sex = 'Alls' AND date >= DATE '2021-01-01'
"""

VISITOR_COUNTS_SQL = EXTRACT_ROWS_CTE + """
SELECT file_id, date, CASE field WHEN 1 THEN 'Íslendingar' ELSE 'Útlendingar' END AS name, value
FROM ingested WHERE kind = 'visitors' AND date >= DATE '2021-01-01'
"""

OVERNIGHT_STAYS_SQL = EXTRACT_ROWS_CTE + """
SELECT file_id, date, 'Gistinætur' AS name, value
FROM ingested WHERE kind = 'stays' AND date >= DATE '2021-01-01' AND value IS NOT NULL
"""

SECTOR_WAGE_INDEX_SQL = EXTRACT_ROWS_CTE + """
SELECT file_id, date, name, value FROM (
  SELECT file_id, date,
         CASE field WHEN 1 THEN 'Almennur vinnumarkaður' ELSE 'Opinberir starfsmenn' END AS name,
         value / NULLIF(first(value) OVER (PARTITION BY file_id, field ORDER BY date
                        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING), 0) * 100 AS value
  FROM ingested WHERE kind = 'sector_wages' AND date >= DATE '2021-01-01'
) WHERE value IS NOT NULL
"""

OFFICE_UNEMPLOYMENT_RATE_SQL = EXTRACT_ROWS_CTE + """
SELECT p.file_id, p.date, p.value AS population, u.value AS unemployed, u.value / NULLIF(p.value, 0) AS rate
FROM ingested p JOIN ingested u ON u.file_id = p.file_id AND u.line_no = p.line_no AND u.field = 2
WHERE p.kind = 'labour_force' AND p.field = 1 AND p.date >= DATE '2021-01-01'
"""

WAGE_MONTHS_CTE = """
WITH wm AS (
  SELECT group_id, CAST(month_start AS DATE) AS date,
         arg_min(median_wage, month_start) AS median_wage, arg_min(trend, month_start) AS trend
  FROM wage_indices GROUP BY group_id, CAST(month_start AS DATE)
), kept AS (SELECT * FROM wm WHERE date >= DATE '2021-01-01')
"""

REBASE_INDEX_SQL = WAGE_MONTHS_CTE + """
SELECT group_id, date,
       median_wage / NULLIF(first(median_wage) OVER (PARTITION BY group_id ORDER BY date
                            ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING), 0) * 100 AS value
FROM kept
"""

PURCHASING_POWER_SQL = WAGE_MONTHS_CTE + """
SELECT group_id, date, 'Kaupmáttarvísitala' AS name,
       trend / NULLIF(first(trend) OVER (PARTITION BY group_id ORDER BY date
                      ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING), 0) * 100 AS value
FROM kept
"""

REAL_WAGES_SQL = EXTRACT_ROWS_CTE + """,
newest AS (
  SELECT i.* FROM ingested i JOIN (
    SELECT f.area, f.kind, f.file_id,
           row_number() OVER (PARTITION BY f.area, f.kind ORDER BY f.fetched_at DESC, f.file_id) AS n
    FROM extract_files f WHERE f.file_id IN (SELECT file_id FROM ingested WHERE date IS NOT NULL)
  ) c ON c.file_id = i.file_id AND c.n = 1
  WHERE i.date >= DATE '2021-01-01'
),
deflated AS (
  SELECT w.area, w.date, w.field, w.value / NULLIF(p.value, 0) AS deflated
  FROM newest w JOIN newest p ON p.area = w.area AND p.date = w.date AND p.kind = 'cpi' AND p.field = 1
  WHERE w.kind = 'sector_wages'
)
SELECT * FROM (
  SELECT area, date, CASE field WHEN 1 THEN 'Almennur vinnumarkaður' ELSE 'Opinberir starfsmenn' END AS name,
         deflated / NULLIF(first(deflated) OVER (PARTITION BY area, field ORDER BY date
                           ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING), 0) * 100 AS value
  FROM deflated
) WHERE value IS NOT NULL
"""
