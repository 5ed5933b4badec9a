"""Jobs over stored web pages and landed workbooks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from monthwise.plans.inputs import inputs
from monthwise.sources import pages, workbooks


def extract_links(spark: SparkSession, data) -> DataFrame:
    """Every link target on every stored page, in document order."""
    return pages.extract_links(inputs(spark, data).web_pages)


def absolute_links(spark: SparkSession, data) -> DataFrame:
    """Every link of every stored page made absolute against its site origin."""
    return pages.absolute_links(inputs(spark, data).web_pages)


def first_matching_link(spark: SparkSession, data, suffix: str = pages.DEFAULT_SUFFIX) -> DataFrame:
    """Per stored page, the first linked workbook as an absolute URL."""
    return pages.first_matching_link(inputs(spark, data).web_pages, suffix)


def read_sheet_range(spark: SparkSession, data, sheet: int = workbooks.DEFAULT_SHEET,
                     rng: str = workbooks.DEFAULT_RANGE) -> DataFrame:
    """Cells of one sheet range of every landed workbook, with row and column numbers."""
    return workbooks.read_sheet_range(inputs(spark, data).workbook_cells, sheet, rng)


def flatten_cells(spark: SparkSession, data) -> DataFrame:
    """Numeric data cells of each workbook's range flattened row by row."""
    return workbooks.flatten_cells(inputs(spark, data).workbook_cells)


def assign_months(spark: SparkSession, data) -> DataFrame:
    """Each workbook's flattened values dated as consecutive months from February 2000."""
    return workbooks.assign_months(workbooks.flatten_cells(inputs(spark, data).workbook_cells))


def registered_shift_check(spark: SparkSession, data) -> DataFrame:
    """Stretches of the registered series that blank or extra cells gave the wrong month."""
    return workbooks.month_shifts(inputs(spark, data).workbook_cells)


# --- the same results in SQL (DuckDB) -----------------------------------------
# Independent statements of the workbook jobs for sheet 5, range D6:XO8.

SHEET_RANGE_CTE = r"""
WITH refs AS (
  SELECT workbook_id, value,
         regexp_extract(cell_ref, '^([A-Z]+)([0-9]+)$', 1) AS letters,
         TRY_CAST(regexp_extract(cell_ref, '^([A-Z]+)([0-9]+)$', 2) AS BIGINT) AS row_no
  FROM workbook_cells WHERE sheet_no = 5
),
numbered AS (
  SELECT workbook_id, value, row_no,
         list_sum(list_transform(range(1, length(letters) + 1),
                  lambda i: (ascii(substr(letters, i, 1)) - 64) * pow(26, length(letters) - i))) AS col_no
  FROM refs WHERE letters <> ''
),
in_range AS (
  SELECT workbook_id, CAST(row_no AS INTEGER) AS row_no, CAST(col_no AS INTEGER) AS col_no, value
  FROM numbered WHERE row_no BETWEEN 6 AND 8 AND col_no BETWEEN 4 AND 639
),
flat AS (
  SELECT workbook_id, row_no, col_no,
         CAST(row_number() OVER (PARTITION BY workbook_id ORDER BY row_no, col_no) AS INTEGER) AS n,
         CAST(value AS DOUBLE) AS value
  FROM in_range WHERE row_no > 6 AND regexp_full_match(value, '[+-]?[0-9]+(\.[0-9]+)?')
)
"""

READ_SHEET_RANGE_SQL = SHEET_RANGE_CTE + "SELECT workbook_id, row_no, col_no, value FROM in_range"

FLATTEN_CELLS_SQL = SHEET_RANGE_CTE + "SELECT workbook_id, row_no, col_no, n, value FROM flat"

ASSIGN_MONTHS_SQL = SHEET_RANGE_CTE + """
SELECT workbook_id, CAST(DATE '2000-02-01' + to_months(n - 1) AS DATE) AS date, value FROM flat
"""

REGISTERED_SHIFT_CHECK_SQL = SHEET_RANGE_CTE + r""",
names AS (
  SELECT unnest(['jan', 'feb', 'mar', 'apr', 'maí', 'jún', 'júl', 'ágú', 'sep', 'okt', 'nóv', 'des']) AS name,
         unnest(range(1, 13)) AS month
),
labels AS (
  SELECT workbook_id, col_no, 12 * (2000 + CAST(right(value, 2) AS INTEGER)) + month - 1 AS m
  FROM in_range JOIN names ON name = left(value, 3)
  WHERE row_no = 6 AND regexp_full_match(value, '....[0-9][0-9]') AND substr(value, 4, 1) = '.'
),
shifted AS (
  SELECT workbook_id, n, m, m - (12 * 2000 + n) AS shift FROM flat JOIN labels USING (workbook_id, col_no)
),
runs AS (
  SELECT *, row_number() OVER (PARTITION BY workbook_id ORDER BY n)
            - row_number() OVER (PARTITION BY workbook_id, shift ORDER BY n) AS run
  FROM shifted
)
SELECT workbook_id, min(n) AS first_n, make_date(CAST(min(m) // 12 AS BIGINT), CAST(min(m) % 12 + 1 AS BIGINT), 1) AS first_month,
       make_date(CAST(arg_max(m, n) // 12 AS BIGINT), CAST(arg_max(m, n) % 12 + 1 AS BIGINT), 1) AS last_month,
       CAST(shift AS INTEGER) AS shift, count(*) AS values
FROM runs WHERE shift <> 0 GROUP BY workbook_id, run, shift
"""
