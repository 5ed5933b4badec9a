"""Access to the input tables of one run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthwise.sources import extracts as ex
from monthwise.sources.tables import read_table

# Names of derived tables a run may share between jobs (see ``Inputs``).
COUNTED_LINES = "counted_lines"
WAGE_MONTHS = "wage_months"


class Inputs:
    """The input tables under one data folder, with optional replacements.

    ``overrides`` maps table names to DataFrames used instead of the stored
    tables.  A run of several jobs can also place derived tables here (the
    parsed extract lines, the wage months), checkpointed once, so every job
    of the run starts from the same materialised result.
    """

    def __init__(self, spark: SparkSession, root: str | None, overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self.overrides = dict(overrides or {})

    def table(self, name: str) -> DataFrame:
        if name in self.overrides:
            return self.overrides[name]
        if self.root is None:
            raise KeyError(f"no table {name!r}")
        return read_table(self.spark, self.root, name)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.table(name)

    def with_tables(self, **tables: DataFrame) -> "Inputs":
        return Inputs(self.spark, self.root, {**self.overrides, **tables})


def inputs(spark: SparkSession, data) -> Inputs:
    """``data`` is a data folder path or an :class:`Inputs`."""
    return data if isinstance(data, Inputs) else Inputs(spark, data)


def counted_extract_lines(t: Inputs, kinds) -> DataFrame:
    """Counted, accepted extract lines of some kinds (shared form when the run has one)."""
    if COUNTED_LINES in t.overrides:
        return t.overrides[COUNTED_LINES].where(F.col("kind").isin(*kinds))
    return ex.counted_lines(t.extract_files, t.extract_lines, kinds)


def dated_extract_rows(t: Inputs, kinds, names: dict[int, str] | None = None) -> DataFrame:
    """Ingest rows of some kinds that carry a date, optionally named by field."""
    rows = ex.rows_from_counted(counted_extract_lines(t, kinds)).where(F.col("date").isNotNull())
    return ex.name_fields(rows, names) if names else rows
