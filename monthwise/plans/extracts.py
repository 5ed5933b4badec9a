"""Jobs over the landed statistical extracts: ingest, validation and parsing views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthwise.plans.inputs import counted_extract_lines, dated_extract_rows, inputs
from monthwise.sources import extracts as ex


def stat_extract_ingest(spark: SparkSession, data) -> DataFrame:
    """Typed rows of every landed extract (date, optional sex, numeric fields)."""
    t = inputs(spark, data)
    return ex.ingest_extracts(t.extract_files, t.extract_lines)


def extract_quality(spark: SparkSession, data) -> DataFrame:
    """One validation row per landed extract."""
    t = inputs(spark, data)
    return ex.extract_quality(t.extract_files, t.extract_lines)


def parse_period(spark: SparkSession, data) -> DataFrame:
    """Period text and month of every data line of every monthly extract."""
    t = inputs(spark, data)
    return ex.period_dates(t.extract_files, t.extract_lines)


def parse_decimal_comma(spark: SparkSession, data) -> DataFrame:
    """Every distinct numeric field text of the extracts and its value."""
    t = inputs(spark, data)
    return ex.numeric_field_texts(t.extract_files, t.extract_lines)


def clean_names(spark: SparkSession, data) -> DataFrame:
    """Every extract header as unique snake-case column names."""
    t = inputs(spark, data)
    return ex.header_names(t.extract_lines.join(t.extract_files.select("file_id"), "file_id", "left_semi"))


def month_name_date(spark: SparkSession, data) -> DataFrame:
    """Distinct year and month-name pairs of the overnight-stays extracts, dated."""
    t = inputs(spark, data)
    return ex.month_name_pairs(t.extract_files, t.extract_lines)


def to_long(spark: SparkSession, data) -> DataFrame:
    """Monthly extracts without a sex breakdown as ``file_id, date, field, name, value``."""
    t = inputs(spark, data)
    rows = dated_extract_rows(t, ex.PLAIN_MONTHLY_KINDS)
    names = ex.field_headers(t.extract_files, t.extract_lines, ex.PLAIN_MONTHLY_KINDS)
    return rows.join(names, ["file_id", "field"], "left").select("file_id", "date", "field", "name", "value")


def extract_revisions(spark: SparkSession, data) -> DataFrame:
    """Every change to an already published figure, from successive fetches of the same extract."""
    t = inputs(spark, data)
    return ex.revised_figures(ex.ingest_extracts(t.archive_files, t.archive_lines), t.archive_files)


def private_sector_employment(spark: SparkSession, data) -> DataFrame:
    """Private-sector employment (total minus public) per extract, month and sex."""
    return private_sector_from(inputs(spark, data))


def private_sector_from(t) -> DataFrame:
    """Total minus public-sector employment per employment extract line."""
    lines_ = counted_extract_lines(t, ["employment"]).where(F.col("date").isNotNull())
    total = F.col("values")[0]
    public = F.col("values")[1]
    return lines_.select("file_id", "date", F.col("sex").alias("kyn"), (total - public).alias("almenni"))


# --- the same results in SQL (DuckDB) -----------------------------------------
# Independent statements of what the extract jobs return, used by the tests.
# Tables are views named after the inputs.

EXTRACT_ROWS_CTE = r"""
WITH layout(kind, n_fields, sex_pos) AS (
  VALUES ('cpi', 3, NULL), ('sector_wages', 3, NULL), ('visitors', 3, NULL), ('labour_force', 3, NULL),
         ('slack', 2, NULL), ('hours', 4, 2), ('employment', 7, 2), ('stays', 3, NULL)
),
numeric_pos(kind, field, pos) AS (
  VALUES ('cpi', 1, 2), ('cpi', 2, 3), ('sector_wages', 1, 2), ('sector_wages', 2, 3),
         ('visitors', 1, 2), ('visitors', 2, 3), ('labour_force', 1, 2), ('labour_force', 2, 3),
         ('slack', 1, 2), ('hours', 1, 4), ('employment', 1, 6), ('employment', 2, 7), ('stays', 1, 3)
),
month_names(month_name, month_no) AS (
  VALUES ('Janúar', 1), ('Febrúar', 2), ('Mars', 3), ('Apríl', 4), ('Maí', 5), ('Júní', 6),
         ('Júlí', 7), ('Ágúst', 8), ('September', 9), ('Október', 10), ('Nóvember', 11), ('Desember', 12)
),
no_cr AS (
  SELECT file_id, line_no,
         CASE WHEN ends_with(line, chr(13)) THEN substr(line, 1, length(line) - 1) ELSE line END AS t0
  FROM extract_lines
),
texts AS (
  SELECT file_id, line_no,
         CASE WHEN line_no = 1 AND starts_with(t0, chr(65279)) THEN substr(t0, 2) ELSE t0 END AS text
  FROM no_cr
),
split AS (
  SELECT file_id, line_no,
         list_transform(string_split(text, ';'), lambda x: trim(
           CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                THEN substr(x, 2, length(x) - 2) ELSE x END)) AS f
  FROM texts WHERE text <> ''
),
files AS (
  SELECT ef.file_id, ef.kind, ef.area, l.n_fields AS layout_n, h.f AS header,
         coalesce(len(h.f) = l.n_fields, false) AS header_ok, coalesce(len(h.f), 0) AS n_header
  FROM extract_files ef
  LEFT JOIN layout l ON l.kind = ef.kind
  LEFT JOIN (SELECT file_id, f FROM split WHERE line_no = 1) h ON h.file_id = ef.file_id
),
parsed AS (
  SELECT s.file_id, fl.kind, fl.area, s.line_no, s.f, fl.header_ok, fl.n_header,
         CASE WHEN fl.kind = 'stays' THEN
                CASE WHEN regexp_full_match(s.f[1], '[0-9]+') AND mn.month_no IS NOT NULL
                     THEN make_date(TRY_CAST(s.f[1] AS INTEGER), mn.month_no, 1) END
              ELSE
                CASE WHEN regexp_full_match(substr(s.f[1], 1, 4), '[0-9]+')
                      AND regexp_full_match(substr(s.f[1], 6, 2), '[0-9]+')
                      AND TRY_CAST(substr(s.f[1], 6, 2) AS INTEGER) BETWEEN 1 AND 12
                     THEN make_date(TRY_CAST(substr(s.f[1], 1, 4) AS INTEGER),
                                    TRY_CAST(substr(s.f[1], 6, 2) AS INTEGER), 1) END
         END AS date,
         CASE WHEN l.sex_pos IS NOT NULL THEN s.f[l.sex_pos] END AS sex
  FROM split s
  JOIN files fl ON fl.file_id = s.file_id
  LEFT JOIN layout l ON l.kind = fl.kind
  LEFT JOIN month_names mn ON mn.month_name = s.f[2]
  WHERE s.line_no > 1
),
counted AS (
  SELECT *, (date IS NULL OR row_number() OVER (PARTITION BY file_id, date, sex ORDER BY line_no) = 1) AS counted
  FROM parsed
),
field_texts AS (
  SELECT c.*, np.field, c.f[np.pos] AS text,
         replace(replace(c.f[np.pos], '.', ''), ',', '.') AS num_text
  FROM counted c JOIN numeric_pos np ON np.kind = c.kind
),
field_values AS (
  SELECT *, CASE WHEN regexp_full_match(num_text, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                 THEN TRY_CAST(num_text AS DOUBLE) END AS value
  FROM field_texts
),
ingested AS (
  SELECT file_id, kind, area, line_no, date, sex, field, value
  FROM field_values WHERE header_ok AND counted
)
"""

STAT_EXTRACT_INGEST_SQL = EXTRACT_ROWS_CTE + """
SELECT file_id, kind, area, line_no, date, sex, CAST(field AS INTEGER) AS field, value FROM ingested
"""

EXTRACT_QUALITY_SQL = EXTRACT_ROWS_CTE + """,
per_line AS (
  SELECT file_id, line_no, any_value(date) AS date, bool_and(counted) AS counted,
         any_value(len(f)) AS n_fields, any_value(n_header) AS n_header,
         count(*) FILTER (WHERE value IS NULL) AS nulls
  FROM field_values GROUP BY file_id, line_no
),
stats AS (
  SELECT file_id, count(*) AS data_lines,
         count(*) FILTER (WHERE n_fields < n_header) AS short_lines,
         count(*) FILTER (WHERE date IS NULL) AS undated_lines,
         count(*) FILTER (WHERE NOT counted) AS repeated_lines,
         sum(CASE WHEN counted THEN nulls ELSE 0 END) AS null_values,
         min(CASE WHEN counted THEN date END) AS first_date,
         max(CASE WHEN counted THEN date END) AS last_date
  FROM per_line GROUP BY file_id
)
SELECT fl.file_id, fl.kind, fl.area, fl.header_ok,
       CAST(coalesce(s.data_lines, 0) AS BIGINT) AS data_lines,
       CAST(coalesce(s.short_lines, 0) AS BIGINT) AS short_lines,
       CAST(coalesce(s.undated_lines, 0) AS BIGINT) AS undated_lines,
       CAST(coalesce(s.repeated_lines, 0) AS BIGINT) AS repeated_lines,
       CAST(coalesce(s.null_values, 0) AS BIGINT) AS null_values,
       s.first_date, s.last_date
FROM files fl LEFT JOIN stats s ON s.file_id = fl.file_id
"""

PARSE_PERIOD_SQL = EXTRACT_ROWS_CTE + """
SELECT s.file_id, s.line_no, s.f[1] AS period,
       CASE WHEN regexp_full_match(substr(s.f[1], 1, 4), '[0-9]+')
             AND regexp_full_match(substr(s.f[1], 6, 2), '[0-9]+')
             AND TRY_CAST(substr(s.f[1], 6, 2) AS INTEGER) BETWEEN 1 AND 12
            THEN make_date(TRY_CAST(substr(s.f[1], 1, 4) AS INTEGER), TRY_CAST(substr(s.f[1], 6, 2) AS INTEGER), 1)
       END AS date
FROM split s JOIN extract_files ef ON ef.file_id = s.file_id
WHERE s.line_no > 1 AND ef.kind <> 'stays'
"""

PARSE_DECIMAL_COMMA_SQL = EXTRACT_ROWS_CTE + """
SELECT DISTINCT text, value FROM field_values WHERE text IS NOT NULL
"""

MONTH_NAME_DATE_SQL = EXTRACT_ROWS_CTE + """
SELECT DISTINCT s.f[1] AS year_text, s.f[2] AS month_name,
       CASE WHEN regexp_full_match(s.f[1], '[0-9]+') AND mn.month_no IS NOT NULL
            THEN make_date(TRY_CAST(s.f[1] AS INTEGER), mn.month_no, 1) END AS date
FROM split s JOIN extract_files ef ON ef.file_id = s.file_id
LEFT JOIN month_names mn ON mn.month_name = s.f[2]
WHERE s.line_no > 1 AND ef.kind = 'stays'
"""

TO_LONG_SQL = EXTRACT_ROWS_CTE + """
SELECT i.file_id, i.date, CAST(i.field AS INTEGER) AS field, fl.header[np.pos] AS name, i.value
FROM ingested i
JOIN files fl ON fl.file_id = i.file_id
JOIN numeric_pos np ON np.kind = i.kind AND np.field = i.field
WHERE i.kind IN ('cpi', 'sector_wages', 'slack', 'visitors', 'labour_force') AND i.date IS NOT NULL
"""

PRIVATE_SECTOR_EMPLOYMENT_SQL = EXTRACT_ROWS_CTE + """
SELECT t.file_id, t.date, t.sex AS kyn, t.value - p.value AS almenni
FROM ingested t JOIN ingested p ON p.file_id = t.file_id AND p.line_no = t.line_no AND p.field = 2
WHERE t.kind = 'employment' AND t.field = 1 AND t.date IS NOT NULL
"""

CLEAN_NAMES_SQL = EXTRACT_ROWS_CTE + r""",
header_fields AS (
  SELECT s.file_id, CAST(u.i AS INTEGER) AS field_no, s.f[u.i] AS header
  FROM split s JOIN extract_files ef ON ef.file_id = s.file_id,
       LATERAL (SELECT unnest(range(1, len(s.f) + 1)) AS i) u
  WHERE s.line_no = 1
),
based AS (
  SELECT *, regexp_replace(regexp_replace(
           replace(replace(translate(lower(header), 'áàâäéíóöúüýð', 'aaaaeioouuyd'), 'þ', 'th'), 'æ', 'ae'),
           '[^a-z0-9]+', '_', 'g'), '^_+|_+$', '', 'g') AS b
  FROM header_fields
),
named AS (
  SELECT *, CASE WHEN b = '' THEN 'x' ELSE b END AS base FROM based
)
SELECT file_id, field_no, header,
       CASE WHEN rk = 1 THEN base ELSE base || '_' || CAST(rk AS VARCHAR) END AS name
FROM (SELECT *, row_number() OVER (PARTITION BY file_id, base ORDER BY field_no) AS rk FROM named)
"""

EXTRACT_REVISIONS_SQL = EXTRACT_ROWS_CTE.replace("extract_lines", "archive_lines").replace(
    "extract_files", "archive_files"
) + """,
published AS (
  SELECT i.area, i.kind, i.date, i.sex, i.field, i.file_id, a.fetched_at, i.value,
         lag(i.value) OVER (PARTITION BY i.area, i.kind, i.date, i.sex, i.field ORDER BY a.fetched_at, i.file_id) AS old
  FROM ingested i JOIN archive_files a ON a.file_id = i.file_id
  WHERE i.date IS NOT NULL AND i.value IS NOT NULL
)
SELECT area, kind, date, sex, CAST(field AS INTEGER) AS field, file_id, fetched_at AS revised_at,
       old AS old_value, value AS new_value
FROM published WHERE value <> old
"""
