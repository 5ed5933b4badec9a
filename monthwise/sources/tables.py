"""Reading the stored input tables.

Each input is a Parquet dataset named after the table under one data folder
(``<root>/<name>.parquet``, a file or a folder of part files).  Readers only
declare the scan; Catalyst prunes columns and pushes filters into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists in the file system that Spark reads it from."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)


def table_path(spark: SparkSession, root: str, name: str) -> str:
    """``<root>/<name>.parquet``, or ``<root>/<name>`` if only that exists."""
    path = f"{root.rstrip('/')}/{name}"
    return path if not path_exists(spark, f"{path}.parquet") and path_exists(spark, path) else f"{path}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One input table of the data folder ``root``."""
    return spark.read.parquet(table_path(spark, root, name))


def read_db_table(
    spark: SparkSession,
    url: str,
    table: str,
    *,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    properties: dict | None = None,
) -> DataFrame:
    """A table of the member database over JDBC, read in parallel slices.

    With a numeric ``partition_column`` and bounds, Spark issues
    ``num_partitions`` range queries so no single task pulls the whole fact.
    Filters and column pruning are pushed into the generated SQL.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", lower_bound)
            .option("upperBound", upper_bound)
            .option("numPartitions", num_partitions)
        )
    return reader.load()
