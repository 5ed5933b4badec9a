"""Jobs on who the members are, where they work and what they earn."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from monthwise.functions.periods import DEFAULT_AS_OF, report_end, report_start
from monthwise.operators import breakdowns, employers, nowcast, pay_gap
from monthwise.operators.membership import paying_rows
from monthwise.plans.inputs import inputs
from monthwise.plans.membership import AGE_BAND_SQL_EXPR, PAYING_ROWS_CTE


def employer_successors(spark: SparkSession, data, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Where the members of employers that stopped reporting went, to tell takeovers from missing reports."""
    return employers.successors(inputs(spark, data).contributions, as_of, report_end(as_of))


def member_breakdowns(spark: SparkSession, data, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Paying members per settled month by sex, age band and citizenship, with totals at each level."""
    t = inputs(spark, data)
    return breakdowns.class_breakdowns(paying_rows(t.contributions, report_start(as_of), report_end(as_of)), t.members)


def headcount_nowcast(spark: SparkSession, data, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Final paying membership of each of the last 24 months, estimated from the reports received so far."""
    return nowcast.headcount_nowcast(paying_rows(inputs(spark, data).contributions), as_of)


def member_overlap(spark: SparkSession, data, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """How many paying members any two settled months share, and how many left or joined between them."""
    return breakdowns.month_overlap(paying_rows(inputs(spark, data).contributions, report_start(as_of), report_end(as_of)))


def pay_gap_parts(spark: SparkSession, data, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """How much of the pay gap between women and men comes from month, age and employer size."""
    t = inputs(spark, data)
    return pay_gap.pay_gap_parts(paying_rows(t.contributions, report_start(as_of), report_end(as_of)), t.members)


# --- the same results in SQL (DuckDB) -----------------------------------------
# Independent statements of the jobs at the default as_of (window 2021-01-01 to 2026-10-01).

EMPLOYER_SUCCESSORS_SQL = "WITH " + PAYING_ROWS_CTE.replace("WHERE status IN ('A', '.')", "") + """,
reported AS (
  SELECT DISTINCT employer_id, member_id, date FROM valid
  WHERE date <= DATE '2026-10-01' AND received_at < TIMESTAMP '2026-12-16'
),
ended AS (SELECT employer_id, max(date) AS last FROM reported GROUP BY 1 HAVING max(date) < DATE '2026-10-01'),
leavers AS (
  SELECT r.employer_id, r.member_id, e.last, CAST(e.last + INTERVAL 1 MONTH AS DATE) AS missing
  FROM reported r JOIN ended e ON e.employer_id = r.employer_id AND e.last = r.date WHERE member_id <> 34359738368
),
moves AS (
  SELECT l.employer_id, r.employer_id AS successor_id, l.missing, count(*) AS moved
  FROM leavers l JOIN reported r ON r.member_id = l.member_id AND r.date = l.missing
  WHERE NOT EXISTS (FROM reported b WHERE b.employer_id = r.employer_id AND b.member_id = l.member_id AND b.date = l.last)
  GROUP BY ALL
)
SELECT employer_id, successor_id, missing AS first_missing, members, moved, moved / members AS share
FROM moves JOIN (SELECT employer_id, count(*) AS members FROM leavers GROUP BY 1) USING (employer_id)
"""

MEMBER_BREAKDOWNS_SQL = "WITH " + PAYING_ROWS_CTE + f""",
classed AS (
  SELECT s.date, s.member_id, {AGE_BAND_SQL_EXPR} AS b,
         CASE WHEN sex = 'Karl' THEN 'Karlar' WHEN sex IS NOT NULL THEN 'Konur' END AS k,
         CASE WHEN citizenship = 'Ísland' THEN 'islenskt' WHEN citizenship IS NOT NULL THEN 'erlent' END AS r
  FROM settled s LEFT JOIN members m ON m.member_id = s.member_id
)
SELECT date, CASE WHEN grouping(k) = 1 THEN 'Alls' ELSE k END AS kyn, CASE WHEN grouping(b) = 1 THEN 'Alls' ELSE b END AS aldurshopur,
       CASE WHEN grouping(r) = 1 THEN 'Alls' ELSE r END AS rikisfang, count(DISTINCT member_id) AS fjoldi
FROM classed
GROUP BY GROUPING SETS ((date, k, b, r), (date, k, b), (date, k, r), (date, b, r), (date, k), (date, b), (date, r), (date))
"""
