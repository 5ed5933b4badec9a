"""Loading contribution reports into clean tables, run after run.

Every load stores what it adds as one new run under the output root (see
:mod:`monthwise.sources.bundle`); the tables are all complete runs together.
A load that stops part-way is never read, and the next one stores its rows.
Run one load at a time for a root.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthwise.functions.periods import parse_yyyymm
from monthwise.plans.inputs import inputs
from monthwise.sources.bundle import complete_runs, store_tables

REPORTS, QUARANTINE = "reports", "quarantine"


def loaded_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """All rows of ``reports`` or ``quarantine`` that complete loads have stored under ``root``."""
    return spark.read.parquet(*[f"{run}/{name}" for run in complete_runs(spark, root)])


def _not_stored(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """Rows without an equal one in ``stored``; the join is dealt by all columns, so no key is hot."""
    a, b = rows.alias("a"), stored.alias("b")
    same = reduce(lambda x, y: x & y, [F.col(f"a.`{c}`").eqNullSafe(F.col(f"b.`{c}`")) for c in rows.columns])
    return a.join(b, same, "left_anti")


def contribution_load(spark: SparkSession, data, root: str) -> DataFrame:
    """Stores reports with a usable period by month, the others apart, each once; returns a load report.

    Rows equal in every column are copies of one report.  Reports that an
    earlier load has stored count as copies too.  The load report has one row
    per month, and one without a month for the rows set aside:
    ``rows_read = copies + stored + quarantined``.
    """
    read = inputs(spark, data).contributions
    dated = read.withColumn("date", parse_yyyymm(F.col("period")))
    reports = dated.where(F.col("date").isNotNull()).distinct()
    quarantine = dated.where(F.col("date").isNull()).select(*read.columns).distinct()
    if complete_runs(spark, root):
        reports = _not_stored(reports, loaded_table(spark, root, REPORTS))
        quarantine = _not_stored(quarantine, loaded_table(spark, root, QUARANTINE))
    # Rebalancing puts a month's rows side by side and splits large months.
    by_month = reports.hint("rebalance", "date").sortWithinPartitions("date")
    run = store_tables(spark, {REPORTS: by_month, QUARANTINE: quarantine}, root)

    none = F.lit(0).cast("bigint")
    seen = dated.groupBy("date").agg(
        F.count(F.lit(1)).alias("rows_read"), none.alias("stored"), none.alias("quarantined"),
        F.min("received_at").alias("first_received"), F.max("received_at").alias("last_received"),
    )
    stored = spark.read.parquet(f"{run}/{REPORTS}").groupBy("date").agg(F.count(F.lit(1)).alias("stored"))
    aside = spark.read.parquet(f"{run}/{QUARANTINE}").select(F.lit(None).cast("date").alias("date")).groupBy("date").agg(
        F.count(F.lit(1)).alias("quarantined")
    )
    parts = seen.unionByName(stored, allowMissingColumns=True).unionByName(aside, allowMissingColumns=True)
    counts = parts.groupBy("date").agg(
        *[F.sum(c).alias(c) for c in ("rows_read", "stored", "quarantined")],
        F.min("first_received").alias("first_received"), F.max("last_received").alias("last_received"),
    )
    copies = F.col("rows_read") - F.col("stored") - F.col("quarantined")
    return counts.select(
        "date", "rows_read", copies.alias("copies"), "stored", "quarantined", "first_received", "last_received"
    )
