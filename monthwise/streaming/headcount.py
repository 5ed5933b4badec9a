"""Distinct paying members per month and sex, kept current as reports arrive.

Contribution reports land as files in a folder, oldest first.  The stream

1. keeps paying rows with a valid month,
2. drops repeated ``(member_id, month)`` keys against the state of all keys
   seen so far (no watermark: reports up to two years late still count, so
   no month is ever closed),
3. attaches the member's stored sex from the static member table, and
4. counts keys per month and sex.

Only a new member-month reaches the count, so resubmitted copies and second
employers never raise it.  The checkpoint holds the file log and both state
stores, so a restart resumes where it stopped, without loss or double
counting.  The key state grows with the number of distinct member-months;
the RocksDB state store keeps it off the JVM heap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from monthwise.operators.membership import paying_rows, with_member_attributes
from monthwise.sources.bundle import read_bundle_table, remove_run, store_tables

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def headcount_stream(contributions: DataFrame, members: DataFrame) -> DataFrame:
    """The streaming plan: ``date, sex, members`` over a streaming contribution source."""
    keys = paying_rows(contributions).select("member_id", "date").dropDuplicates(["member_id", "date"])
    return (
        with_member_attributes(keys, members, "sex")
        .groupBy("date", "sex")
        .agg(F.count(F.lit(1)).alias("members"))
    )


def start_headcount(
    spark: SparkSession,
    landing: str,
    members: DataFrame,
    output: str,
    checkpoint: str,
    schema=None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    max_bytes_per_trigger: int | None = None,
) -> StreamingQuery:
    """Starts the headcount stream from a landing folder of contribution files.

    Every micro-batch stores the full, current count table (one row per month
    and sex, so it stays small) as a new run under ``output``; read it with
    :func:`live_headcount`.  The last two tables are kept, so a reader can
    finish, and older ones that this stream has stored are removed.

    Every batch stores the state anew and has its own overhead.  A limit by
    size keeps a backlog of many small files to few batches.
    """
    if spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) != ROCKSDB_PROVIDER:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    reader = spark.readStream
    if schema is not None:
        reader = reader.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    counts = headcount_stream(reader.parquet(landing), members)

    stored: list[str] = []

    def publish(batch: DataFrame, batch_id: int) -> None:
        stored.append(store_tables(spark, {"headcount": batch}, output))
        while len(stored) > 2:
            remove_run(spark, stored.pop(0))

    writer = counts.writeStream.outputMode("complete").foreachBatch(publish).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def live_headcount(spark: SparkSession, output: str) -> DataFrame:
    """The newest count table that a headcount stream has stored: ``date, sex, members``."""
    return read_bundle_table(spark, output, "headcount")
