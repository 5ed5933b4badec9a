"""Monthly labour-market and membership indicators as Spark jobs.

The package turns raw inputs (statistical CSV extracts stored line by line,
a member-by-month contribution fact, member and lag-factor tables, wage
series, stored web pages, workbook cells and central-bank rate files) into
monthly indicator tables and chart-ready points.

Layout:

* ``functions`` - Column -> Column helpers (period parsing, number formats,
  labels).  Pure expressions, so they stay inside whole-stage codegen.
* ``sources``   - readers that turn stored raw inputs into typed DataFrames
  (statistical extracts, web-page links, workbook cells, rate files,
  the indicator bundle on disk).
* ``operators`` - DataFrame -> DataFrame building blocks (distinct member
  counts, reporting-lag correction, year-over-year change, rebasing,
  seasonal decomposition, reshaping).
* ``plans``     - the indicator jobs themselves, each a function of
  ``(spark, data_dir, ...)`` that reads the tables and returns a DataFrame.
* ``streaming`` - Structured Streaming versions of the headcount and the
  extract ingest.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
