"""A left join to a dimension that stays balanced when a few keys are very hot.

The contribution fact has a placeholder member id holding a large share of
all rows.  A plain hash join on ``member_id`` sends every row of that key to
one task.  Here the fact's rows per key are counted first (a map-side
combined aggregate of the key column only).  Keys with more rows than one
task's share (``total / partitions``) are hot.  There are fewer hot keys than
partitions, so that small, bounded table is broadcast.  Each hot key's fact
rows are spread over ``ceil(rows / share)`` salts, chosen by a hash of the
row, which is deterministic, so a retried task sends its rows to the same
place.  Only the hot keys' dimension rows are repeated, once per salt.  The
join on ``(key, salt)`` then has no partition larger than about one share.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType


def _partitions(df: DataFrame) -> int:
    spark = df.sparkSession
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)


def hot_keys(fact: DataFrame, key: str, partitions: int | None = None) -> DataFrame:
    """Keys holding more than ``1 / partitions`` of the rows, with their salt count.

    Columns: ``<key>, salts``.  At most ``partitions`` rows, by construction,
    so the list is fetched to the driver and handed back as a small local
    DataFrame: joins that use it broadcast it without counting the fact
    again.  The per-key counts (one map-side combined pass over the key
    column) are kept for the two small jobs that read them (the total, then
    the keys above one share) and released afterwards.
    """
    n = partitions or _partitions(fact)
    counts = fact.groupBy(key).agg(F.count(F.lit(1)).alias("_rows")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        total = counts.agg(F.sum("_rows")).first()[0] or 0
        share = max(1, -(-total // n))
        rows = (
            counts.where(F.col("_rows") > share)
            .select(key, F.ceil(F.col("_rows") / F.lit(share)).cast("int").alias("salts"))
            .collect()
        )
    finally:
        counts.unpersist()
    schema = StructType([fact.schema[key], StructField("salts", IntegerType())])
    return fact.sparkSession.createDataFrame(rows, schema)


def balanced_left_join(fact: DataFrame, dim: DataFrame, key: str, partitions: int | None = None) -> DataFrame:
    """``fact`` left-joined to ``dim`` (unique on ``key``), with hot keys salted.

    Same rows as ``fact.join(dim, key, "left")``.  When no key is hot the
    plain join is used, without salt columns.
    """
    hot_list = hot_keys(fact, key, partitions)
    if not hot_list.take(1):
        return fact.join(dim, key, "left")
    hot = F.broadcast(hot_list)
    row_hash = F.xxhash64(*[F.col(c) for c in fact.columns])
    salted = fact.join(hot, key, "left").withColumn(
        "_salt", F.when(F.col("salts").isNull(), F.lit(0)).otherwise(F.pmod(row_hash, F.col("salts")).cast("int"))
    ).drop("salts")
    spread = dim.join(hot, key, "left").withColumn(
        "_salt",
        F.explode(
            F.when(F.col("salts").isNull(), F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), F.col("salts") - 1))
        ),
    ).drop("salts")
    return salted.join(spread, [key, "_salt"], "left").drop("_salt")
