"""The stored indicator tables: complete runs side by side under one root.

A run writes its tables into a folder of its own and marks that folder as
complete after the last one.  Readers take the newest complete run, so all
tables they see come from the same run, and a run that stops part-way changes
nothing for them.  Earlier runs stay until their owner removes them.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

COMPLETE = "_COMPLETE"


def _file_system(spark: SparkSession, path: str):
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def store_tables(spark: SparkSession, tables: dict[str, DataFrame], root: str) -> str:
    """Stores all ``tables`` as one new run under ``root`` and returns the run's folder."""
    started = dt.datetime.now(dt.timezone.utc)
    run = f"{root.rstrip('/')}/run-{started:%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    for name, df in tables.items():
        df.write.parquet(f"{run}/{name}")
    fs, marker = _file_system(spark, f"{run}/{COMPLETE}")
    fs.create(marker).close()
    return run


def complete_runs(spark: SparkSession, root: str) -> list[str]:
    """The folders of all complete runs under ``root``, oldest first."""
    fs, path = _file_system(spark, root)
    runs = [s.getPath() for s in fs.listStatus(path)] if fs.exists(path) else []
    path_class = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    complete = [r for r in runs if r.getName().startswith("run-") and fs.exists(path_class(r, COMPLETE))]
    return [r.toString() for r in sorted(complete, key=lambda r: r.getName())]


def latest_run(spark: SparkSession, root: str) -> str:
    """The folder of the newest complete run under ``root``."""
    runs = complete_runs(spark, root)
    if not runs:
        raise FileNotFoundError(f"no complete run under {root!r}")
    return runs[-1]


def read_bundle_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One stored table of the newest complete run."""
    return spark.read.parquet(f"{latest_run(spark, root)}/{name}")


def remove_run(spark: SparkSession, run: str) -> None:
    """Removes the folder of a run; only for one that the caller's own process has stored."""
    fs, path = _file_system(spark, run)
    fs.delete(path, True)
