"""Membership indicators over the contribution fact and the member dimension.

All counts are exact distinct member counts (see
:mod:`monthwise.operators.membership` for how the fact is collapsed before
it is joined or shuffled).  Settled-month indicators only read the months of
the report window; that window also becomes a predicate on the raw period
text that reaches the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthwise.functions import labels as lab
from monthwise.functions import periods as per
from monthwise.functions.periods import DEFAULT_AS_OF, report_end, report_start
from monthwise.operators import membership as mem
from monthwise.operators.series import to_wide as widen
from monthwise.operators.skew import balanced_left_join
from monthwise.plans.extracts import EXTRACT_ROWS_CTE, private_sector_from
from monthwise.plans.inputs import inputs

# Output column names of the five age bands, youngest first.
AGE_BAND_COLUMNS = ["under_25", "age_25_34", "age_35_44", "age_45_54", "age_55_plus"]


def member_snapshot(contributions: DataFrame, members: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Distinct paying ``(member_id, date, aldurshopur)`` of the window with ``sex`` and ``citizenship``.

    The common base of the market-share, foreign-share and age indicators:
    computing all three from one such table keeps them consistent.
    """
    rows = mem.paying_rows(contributions, start, end).select(
        "member_id", "date", lab.age_band(F.col("age")).alias("aldurshopur")
    ).distinct()
    return mem.with_member_attributes(rows, members, "sex", "citizenship")


def _sex_counts(snapshot: DataFrame) -> DataFrame:
    return snapshot.groupBy("date", "sex").agg(F.count_distinct("member_id").alias("members"))


def _counts_adjusted(snapshot: DataFrame, lag_factors: DataFrame, as_of: dt.date) -> DataFrame:
    adj = mem.adjust_reporting_lag(_sex_counts(snapshot), lag_factors, as_of, "members", "fjoldi")
    return adj.select("date", "sex", lab.recode_sex(F.col("sex")).alias("kyn"), "fjoldi")


def _market_share(adjusted: DataFrame, extracts: DataFrame, employment: DataFrame) -> DataFrame:
    """Adjusted member counts over private-sector employment, for every employment extract.

    The output has one row per extract, month and sex by definition: every
    extract meets every row of the aggregated member table (the window's
    months times the stored sex codes).  That table is bounded by its window,
    at most 72 months, whatever the input, so it is the side sent to the extracts.
    """
    grid = extracts.crossJoin(F.broadcast(adjusted))
    joined = grid.join(employment, ["file_id", "date", "kyn"], "left")
    return joined.select(
        "file_id",
        "date",
        "sex",
        "kyn",
        "fjoldi",
        "almenni",
        F.try_divide(F.col("fjoldi"), F.col("almenni")).alias("hlutfall"),
    )


def _employment_extracts(t) -> DataFrame:
    files = t.extract_files.where(F.col("kind") == "employment")
    return files, private_sector_from(t)


def foreign_share_from_snapshot(snapshot: DataFrame) -> DataFrame:
    """The foreign share from a :func:`member_snapshot` table."""
    mm = snapshot.select("member_id", "date", "citizenship").distinct()
    return mem.citizenship_shares(mm)


def age_distribution_from_snapshot(snapshot: DataFrame) -> DataFrame:
    """The age distribution from a :func:`member_snapshot` table (already distinct per band)."""
    return snapshot.groupBy("date", "aldurshopur").agg(F.count(F.lit(1)).alias("fjoldi"))


def _window(as_of: dt.date):
    return report_start(as_of), report_end(as_of)


# --- indicators --------------------------------------------------------------


def member_market_share(spark: SparkSession, data, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Lag-adjusted paying members per month and sex over private-sector employment."""
    t = inputs(spark, data)
    start, end = _window(as_of)
    adjusted = mem.member_count_adjusted(t.contributions, t.members, t.lag_factors, as_of, start, end)
    files, employment = _employment_extracts(t)
    return _market_share(adjusted, files.select("file_id"), employment)


def market_share_from_snapshot(snap: DataFrame, t, as_of: dt.date) -> DataFrame:
    """The member market share from a :func:`member_snapshot` table and the extracts of ``t``."""
    files, employment = _employment_extracts(t)
    return _market_share(_counts_adjusted(snap, t.lag_factors, as_of), files.select("file_id"), employment)


def foreign_share(spark: SparkSession, data, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Foreign citizens among paying members of known citizenship, per settled month."""
    t = inputs(spark, data)
    keys = mem.member_months(t.contributions, *_window(as_of)).select("member_id", "date")
    return mem.citizenship_shares(mem.with_member_attributes(keys, t.members, "citizenship"))


def age_distribution(spark: SparkSession, data, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Distinct paying members per settled month in five age bands."""
    t = inputs(spark, data)
    rows = mem.paying_rows(t.contributions, *_window(as_of))
    return mem.age_band_counts(rows)


def to_wide(spark: SparkSession, data, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The age distribution with one column per band and one row per month."""
    ages = age_distribution(spark, data, as_of)
    return widen(ages, ["date"], "aldurshopur", "fjoldi", dict(zip(lab.AGE_BAND_LABELS, AGE_BAND_COLUMNS)))


def member_count_adjusted(spark: SparkSession, data, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Lag-adjusted paying members per settled month and stored sex."""
    t = inputs(spark, data)
    start, end = _window(as_of)
    return mem.member_count_adjusted(t.contributions, t.members, t.lag_factors, as_of, start, end)


def adjust_reporting_lag(spark: SparkSession, data, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Distinct paying members per month scaled by the reporting-lag factor, all months."""
    t = inputs(spark, data)
    counts = mem.monthly_headcount(t.contributions)
    return mem.adjust_reporting_lag(counts, t.lag_factors, as_of).select(
        "date", "members", F.col("days_since").cast("int"), "multiplier", "adjusted"
    )


def lag_factor_fit(spark: SparkSession, data, as_of: dt.date = DEFAULT_AS_OF,
                   horizon_days: int = 730, max_days: int = 450) -> DataFrame:
    """Reporting-lag multipliers re-estimated from the arrival times of paying reports.

    A fresh estimate of the stored ``lag_factors`` from months old enough to
    be complete, for comparison with the factors in use.
    """
    mm = mem.member_months(inputs(spark, data).contributions)
    return mem.fitted_lag_factors(mm, as_of, horizon_days, max_days)


def member_flows(spark: SparkSession, data, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Continuing, new, returning and leaving paying members per settled month.

    Flows look at the whole history (a member's previous paying month may be
    years back); only the result is cut to the report window.
    """
    start, end = _window(as_of)
    flows = mem.member_flows(mem.member_months(inputs(spark, data).contributions))
    return flows.where(F.col("date").between(F.lit(start), F.lit(end)))


def employer_concentration(spark: SparkSession, data, as_of: dt.date = DEFAULT_AS_OF, top: int = 10) -> DataFrame:
    """The largest employers per settled month by distinct paying members, with their share."""
    rows = mem.paying_rows(inputs(spark, data).contributions, *_window(as_of))
    return mem.employer_concentration(rows, top)


def headcount_revisions(spark: SparkSession, data, as_of: dt.date = DEFAULT_AS_OF,
                        horizon_months: int = 24) -> DataFrame:
    """Each month's distinct paying headcount as known at each later month-end."""
    mm = mem.member_months(inputs(spark, data).contributions)
    return mem.headcount_revisions(mm, as_of, horizon_months)


def wage_distribution(spark: SparkSession, data, as_of: dt.date = DEFAULT_AS_OF, accuracy: int = 10000) -> DataFrame:
    """Deciles of reported wages per settled month and age band, from paying report lines."""
    rows = mem.paying_rows(inputs(spark, data).contributions, *_window(as_of))
    return mem.wage_deciles(rows, accuracy)


def employer_report_gaps(spark: SparkSession, data, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Months up to the last settled one without a report from an employer that had reported before."""
    return mem.report_gaps(inputs(spark, data).contributions, as_of, report_end(as_of))


def gender_pay_ratio(spark: SparkSession, data, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Women's pay relative to men's per settled month, overall and within employer and age band."""
    t = inputs(spark, data)
    return mem.gender_pay(mem.paying_rows(t.contributions, *_window(as_of)), t.members)


def paying_member_months(spark: SparkSession, data) -> DataFrame:
    """Distinct paying member-months with their row count and first arrival."""
    return mem.member_months(inputs(spark, data).contributions)


def member_headcount(spark: SparkSession, data) -> DataFrame:
    """Distinct paying members per month and stored sex, whole history."""
    t = inputs(spark, data)
    return mem.headcount(t.contributions, t.members, "sex")


def headcount_by_citizenship(spark: SparkSession, data) -> DataFrame:
    """Distinct paying members per month and stored citizenship text, whole history."""
    t = inputs(spark, data)
    return mem.headcount(t.contributions, t.members, "citizenship")


def member_fact_enriched(spark: SparkSession, data) -> DataFrame:
    """Paying contribution rows with the member's stored sex and citizenship.

    This joins every fact row, so the hot placeholder member would make a
    plain join on ``member_id`` skewed; hot keys are salted (see
    :mod:`monthwise.operators.skew`).
    """
    t = inputs(spark, data)
    c = t.contributions.where(F.col("status").isin(*mem.PAYING_STATUSES)).select(
        "member_id", "period", "status", "age", "employer_id", "received_at"
    )
    joined = balanced_left_join(c, t.members.select("member_id", "sex", "citizenship"), "member_id")
    return joined.select("member_id", "period", "status", "age", "employer_id", "received_at", "sex", "citizenship")


def approx_headcount(spark: SparkSession, data, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct paying members per month (1% standard error)."""
    rows = mem.paying_rows(inputs(spark, data).contributions)
    return rows.groupBy("date").agg(F.approx_count_distinct("member_id", rsd).cast("double").alias("estimate"))


def approx_age_distribution(spark: SparkSession, data, as_of: dt.date = DEFAULT_AS_OF,
                            rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the age distribution's counts."""
    rows = mem.paying_rows(inputs(spark, data).contributions, *_window(as_of))
    return mem.approx_band_counts(rows, rsd)


# --- code views ---------------------------------------------------------------


def parse_yyyymm(spark: SparkSession, data) -> DataFrame:
    """Each distinct contribution period text, its month and its row count."""
    c = inputs(spark, data).contributions
    return c.groupBy("period").agg(F.count(F.lit(1)).alias("rows")).select(
        "period", per.parse_yyyymm(F.col("period")).alias("date"), "rows"
    )


def age_band(spark: SparkSession, data) -> DataFrame:
    """Each distinct contribution age, its report band and its row count."""
    c = inputs(spark, data).contributions
    return c.groupBy("age").agg(F.count(F.lit(1)).alias("rows")).select(
        "age", lab.age_band(F.col("age")).alias("aldurshopur"), "rows"
    )


def recode_sex(spark: SparkSession, data) -> DataFrame:
    """Each distinct stored sex code, its report label and its member count."""
    m = inputs(spark, data).members
    return m.groupBy("sex").agg(F.count(F.lit(1)).alias("members")).select(
        "sex", lab.recode_sex(F.col("sex")).alias("kyn"), "members"
    )


# --- the same results in SQL (DuckDB) -----------------------------------------
# Independent statements of the membership jobs at the default as_of
# (window 2021-01-01 to 2026-10-01, as_of 2026-12-15), used by the tests.

PAYING_ROWS_CTE = """
paying AS (
  SELECT c.*,
         CASE WHEN regexp_full_match(substr(period, 1, 4), '[0-9]+')
               AND regexp_full_match(substr(period, 5, 2), '[0-9]+')
               AND TRY_CAST(substr(period, 5, 2) AS INTEGER) BETWEEN 1 AND 12
              THEN make_date(TRY_CAST(substr(period, 1, 4) AS INTEGER), TRY_CAST(substr(period, 5, 2) AS INTEGER), 1)
         END AS date
  FROM contributions c WHERE status IN ('A', '.')
),
valid AS (SELECT * FROM paying WHERE date IS NOT NULL),
settled AS (SELECT * FROM valid WHERE date BETWEEN DATE '2021-01-01' AND DATE '2026-10-01')
"""

AGE_BAND_SQL_EXPR = """CASE WHEN age < 25 THEN 'Undir 25 ára' WHEN age < 35 THEN '25-34 ára'
     WHEN age < 45 THEN '35-44 ára' WHEN age < 55 THEN '45-54 ára' ELSE '55 ára og eldri' END"""

FOREIGN_SHARE_SQL = "WITH " + PAYING_ROWS_CTE + """,
classed AS (
  SELECT s.member_id, s.date,
         CASE WHEN m.citizenship = 'Ísland' THEN 'islenskt' WHEN m.citizenship IS NOT NULL THEN 'erlent' END AS c
  FROM settled s LEFT JOIN members m ON m.member_id = s.member_id
),
counts AS (
  SELECT date,
         NULLIF(count(DISTINCT member_id) FILTER (WHERE c = 'erlent'), 0) AS e,
         NULLIF(count(DISTINCT member_id) FILTER (WHERE c = 'islenskt'), 0) AS i
  FROM classed WHERE c IS NOT NULL GROUP BY date
)
SELECT date, CAST(e AS BIGINT) AS erlent, CAST(i AS BIGINT) AS islenskt, CAST(e AS DOUBLE) / (e + i) AS hlutfall
FROM counts
"""

AGE_DISTRIBUTION_SQL = "WITH " + PAYING_ROWS_CTE + f"""
SELECT date, {AGE_BAND_SQL_EXPR} AS aldurshopur, count(DISTINCT member_id) AS fjoldi
FROM settled GROUP BY ALL
"""

TO_WIDE_SQL = "WITH " + PAYING_ROWS_CTE + f""",
ages AS (
  SELECT date, {AGE_BAND_SQL_EXPR} AS b, count(DISTINCT member_id) AS n FROM settled GROUP BY ALL
)
SELECT date,
       max(n) FILTER (WHERE b = 'Undir 25 ára') AS under_25,
       max(n) FILTER (WHERE b = '25-34 ára') AS age_25_34,
       max(n) FILTER (WHERE b = '35-44 ára') AS age_35_44,
       max(n) FILTER (WHERE b = '45-54 ára') AS age_45_54,
       max(n) FILTER (WHERE b = '55 ára og eldri') AS age_55_plus
FROM ages GROUP BY date
"""

MEMBER_HEADCOUNT_SQL = "WITH " + PAYING_ROWS_CTE + """
SELECT v.date, m.sex, count(DISTINCT v.member_id) AS members
FROM valid v LEFT JOIN members m ON m.member_id = v.member_id GROUP BY ALL
"""

HEADCOUNT_BY_CITIZENSHIP_SQL = "WITH " + PAYING_ROWS_CTE + """
SELECT v.date, m.citizenship, count(DISTINCT v.member_id) AS members
FROM valid v LEFT JOIN members m ON m.member_id = v.member_id GROUP BY ALL
"""

PAYING_MEMBER_MONTHS_SQL = "WITH " + PAYING_ROWS_CTE + """
SELECT member_id, date, count(*) AS rows, min(received_at) AS first_received FROM valid GROUP BY ALL
"""

ADJUST_REPORTING_LAG_SQL = "WITH " + PAYING_ROWS_CTE + """,
counts AS (SELECT date, count(DISTINCT member_id) AS members FROM valid GROUP BY date)
SELECT c.date, c.members, CAST(date_diff('day', c.date, DATE '2026-12-15') AS INTEGER) AS days_since,
       coalesce(l.multiplier, 1.0) AS multiplier, c.members * coalesce(l.multiplier, 1.0) AS adjusted
FROM counts c LEFT JOIN lag_factors l ON l.days_since = date_diff('day', c.date, DATE '2026-12-15')
"""

MEMBER_COUNT_ADJUSTED_CTE = PAYING_ROWS_CTE + """,
sex_counts AS (
  SELECT s.date, m.sex, count(DISTINCT s.member_id) AS n
  FROM settled s LEFT JOIN members m ON m.member_id = s.member_id GROUP BY ALL
),
adjusted AS (
  SELECT c.date, c.sex,
         CASE WHEN c.sex = 'Karl' THEN 'Karlar' WHEN c.sex IS NOT NULL THEN 'Konur' END AS kyn,
         c.n * coalesce(l.multiplier, 1.0) AS fjoldi
  FROM sex_counts c LEFT JOIN lag_factors l ON l.days_since = date_diff('day', c.date, DATE '2026-12-15')
)
"""

MEMBER_COUNT_ADJUSTED_SQL = "WITH " + MEMBER_COUNT_ADJUSTED_CTE + """
SELECT date, sex, kyn, fjoldi FROM adjusted
"""

MEMBER_FACT_ENRICHED_SQL = """
SELECT c.member_id, c.period, c.status, c.age, c.employer_id, c.received_at, m.sex, m.citizenship
FROM contributions c LEFT JOIN members m ON m.member_id = c.member_id
WHERE c.status IN ('A', '.')
"""

PARSE_YYYYMM_SQL = """
SELECT period,
       CASE WHEN regexp_full_match(substr(period, 1, 4), '[0-9]+')
             AND regexp_full_match(substr(period, 5, 2), '[0-9]+')
             AND TRY_CAST(substr(period, 5, 2) AS INTEGER) BETWEEN 1 AND 12
            THEN make_date(TRY_CAST(substr(period, 1, 4) AS INTEGER), TRY_CAST(substr(period, 5, 2) AS INTEGER), 1)
       END AS date,
       count(*) AS rows
FROM contributions GROUP BY period
"""

AGE_BAND_SQL = f"""
SELECT age, {AGE_BAND_SQL_EXPR} AS aldurshopur, count(*) AS rows FROM contributions GROUP BY age
"""

RECODE_SEX_SQL = """
SELECT sex, CASE WHEN sex = 'Karl' THEN 'Karlar' WHEN sex IS NOT NULL THEN 'Konur' END AS kyn, count(*) AS members
FROM members GROUP BY sex
"""

MEMBER_MARKET_SHARE_SQL = EXTRACT_ROWS_CTE + ", " + MEMBER_COUNT_ADJUSTED_CTE + """,
employment AS (
  SELECT t.file_id, t.date, t.sex AS kyn, t.value - p.value AS almenni
  FROM ingested t JOIN ingested p ON p.file_id = t.file_id AND p.line_no = t.line_no AND p.field = 2
  WHERE t.kind = 'employment' AND t.field = 1 AND t.date IS NOT NULL
),
extracts AS (SELECT file_id FROM extract_files WHERE kind = 'employment')
SELECT x.file_id, a.date, a.sex, a.kyn, a.fjoldi, e.almenni, a.fjoldi / NULLIF(e.almenni, 0) AS hlutfall
FROM extracts x CROSS JOIN adjusted a
LEFT JOIN employment e ON e.file_id = x.file_id AND e.date = a.date AND e.kyn = a.kyn
"""

LAG_FACTOR_FIT_SQL = "WITH " + PAYING_ROWS_CTE + """,
member_months AS (SELECT member_id, date, min(received_at) AS first_received FROM valid GROUP BY ALL),
complete AS (SELECT * FROM member_months WHERE date <= DATE '2024-12-15'),
hist AS (
  SELECT least(greatest(0, date_diff('day', date, CAST(first_received AS DATE))), 451) AS delay, count(*) AS n
  FROM complete GROUP BY 1
),
days AS (SELECT CAST(range AS INTEGER) AS days_since FROM range(0, 451)),
per_day AS (SELECT d.days_since, coalesce(h.n, 0) AS n FROM days d LEFT JOIN hist h ON h.delay = d.days_since),
known AS (SELECT days_since, sum(n) OVER (ORDER BY days_since) AS known FROM per_day),
totals AS (SELECT count(*) AS members, count(DISTINCT date) AS months FROM complete)
SELECT days_since, CAST(known AS BIGINT) AS known, members, CAST(months AS INTEGER) AS months,
       CAST(members AS DOUBLE) / NULLIF(known, 0) AS multiplier
FROM known, totals
"""

MEMBER_FLOWS_SQL = "WITH " + PAYING_ROWS_CTE + """,
mm AS (SELECT DISTINCT member_id, date FROM valid),
seq AS (
  SELECT member_id, date,
         lag(date) OVER (PARTITION BY member_id ORDER BY date) AS prev,
         lead(date) OVER (PARTITION BY member_id ORDER BY date) AS next
  FROM mm
),
events AS (
  SELECT date, CASE WHEN prev IS NULL THEN 'new'
                    WHEN prev = CAST(date - INTERVAL 1 MONTH AS DATE) THEN 'continuing'
                    ELSE 'returning' END AS flow
  FROM seq
  UNION ALL
  SELECT CAST(date + INTERVAL 1 MONTH AS DATE) AS date, 'left' AS flow
  FROM seq WHERE next IS NULL OR next <> CAST(date + INTERVAL 1 MONTH AS DATE)
)
SELECT date,
       count(*) FILTER (WHERE flow <> 'left') AS members,
       count(*) FILTER (WHERE flow = 'continuing') AS continuing,
       count(*) FILTER (WHERE flow = 'new') AS new,
       count(*) FILTER (WHERE flow = 'returning') AS returning,
       count(*) FILTER (WHERE flow = 'left') AS "left"
FROM events
WHERE date BETWEEN DATE '2021-01-01' AND DATE '2026-10-01'
GROUP BY date
"""

EMPLOYER_CONCENTRATION_SQL = "WITH " + PAYING_ROWS_CTE + """,
per_employer AS (
  SELECT date, employer_id, count(DISTINCT member_id) AS members FROM settled GROUP BY date, employer_id
),
per_month AS (SELECT date, count(DISTINCT member_id) AS month_members FROM settled GROUP BY date),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY date ORDER BY members DESC, employer_id ASC) AS rk FROM per_employer
)
SELECT r.date, CAST(r.rk AS INTEGER) AS rank, r.employer_id, r.members,
       CAST(r.members AS DOUBLE) / m.month_members AS share
FROM ranked r JOIN per_month m ON m.date = r.date
WHERE r.rk <= 10
"""

HEADCOUNT_REVISIONS_SQL = "WITH " + PAYING_ROWS_CTE + """,
member_months AS (
  SELECT member_id, date, min(received_at) AS first_received FROM valid GROUP BY ALL
  HAVING CAST(min(received_at) AS DATE) <= DATE '2026-12-15'
),
lagged AS (
  SELECT date,
         least(greatest((year(first_received) * 12 + month(first_received)) - (year(date) * 12 + month(date)), 0), 25) AS k
  FROM member_months
),
counts AS (SELECT date, k, count(*) AS n FROM lagged GROUP BY date, k),
totals AS (SELECT date, sum(n) AS members FROM counts GROUP BY date),
grid AS (
  SELECT t.date, t.members, g.k
  FROM totals t, (SELECT CAST(range AS INTEGER) AS k FROM range(0, 25)) g
  WHERE last_day(CAST(t.date + to_months(g.k) AS DATE)) <= DATE '2026-12-15'
)
SELECT g.date, g.k AS months_after,
       CAST(sum(coalesce(c.n, 0)) OVER (PARTITION BY g.date ORDER BY g.k) AS BIGINT) AS known,
       CAST(g.members AS BIGINT) AS members,
       sum(coalesce(c.n, 0)) OVER (PARTITION BY g.date ORDER BY g.k) / g.members AS share_known
FROM grid g LEFT JOIN counts c ON c.date = g.date AND c.k = g.k
"""

EMPLOYER_REPORT_GAPS_SQL = "WITH " + PAYING_ROWS_CTE.replace("WHERE status IN ('A', '.')", "") + """,
reported AS (
  SELECT employer_id, date, count(DISTINCT member_id) AS members
  FROM valid WHERE date <= DATE '2026-10-01' AND received_at < TIMESTAMP '2026-12-16' GROUP BY ALL
),
followed AS (SELECT *, lead(date) OVER (PARTITION BY employer_id ORDER BY date) AS next FROM reported)
SELECT employer_id, CAST(date + INTERVAL 1 MONTH AS DATE) AS first_missing,
       CAST(coalesce(next, DATE '2026-11-01') - INTERVAL 1 MONTH AS DATE) AS last_missing,
       CAST(date_diff('month', date, coalesce(next, DATE '2026-11-01')) - 1 AS INTEGER) AS months,
       next IS NULL AS open, members
FROM followed WHERE date_diff('month', date, coalesce(next, DATE '2026-11-01')) > 1
"""

GENDER_PAY_RATIO_SQL = "WITH " + PAYING_ROWS_CTE + f""",
wages AS (
  SELECT c.date, c.employer_id, CASE WHEN age IS NOT NULL THEN {AGE_BAND_SQL_EXPR} END AS band, c.wage, m.sex
  FROM (SELECT DISTINCT * FROM settled) c JOIN members m ON m.member_id = c.member_id
  WHERE c.wage > 0 AND m.sex IN ('Kona', 'Karl')
),
compared AS (
  SELECT *, avg(wage) FILTER (WHERE sex = 'Karl') OVER (PARTITION BY date, employer_id, band) AS men_mean FROM wages
)
SELECT date, count(*) FILTER (WHERE sex = 'Kona') AS women, count(*) FILTER (WHERE sex = 'Karl') AS men,
       avg(wage) FILTER (WHERE sex = 'Kona') / avg(wage) FILTER (WHERE sex = 'Karl') AS ratio,
       count(men_mean) FILTER (WHERE sex = 'Kona') AS matched_women,
       sum(wage) FILTER (WHERE sex = 'Kona' AND men_mean IS NOT NULL) / sum(men_mean) FILTER (WHERE sex = 'Kona') AS matched_ratio
FROM compared GROUP BY date
"""
