"""Continuous ingest of statistical extracts as whole files land.

Each landed file is one extract: its lines with the extract's metadata
(``file_id, kind, area, fetched_at, line_no, line``).  The file source hands
every micro-batch whole files, so each batch is parsed with exactly the batch
parser (:func:`monthwise.sources.extracts.ingest_extracts`): header check,
repeated-line rule and all.  Rows go to ``<output>/rows/batch_id=N`` and
files that fail the header check are reported in
``<output>/rejected/batch_id=N``.  The file log in the checkpoint fixes
which files make up batch N, so a batch replayed after a stop rewrites the
same folder with the same rows: every file is ingested exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from monthwise.sources.extracts import extract_quality, ingest_extracts

LANDED_COLUMNS = ["file_id", "kind", "area", "fetched_at", "line_no", "line"]


def ingest_batch(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed rows and rejected files of one batch of whole landed extracts."""
    files = batch.select("file_id", "kind", "area").distinct()
    lines = batch.select("file_id", "line_no", "line")
    rows = ingest_extracts(files, lines)
    rejected = extract_quality(files, lines).where(~F.col("header_ok"))
    return rows, rejected


def start_extract_ingest(
    spark: SparkSession,
    landing: str,
    output: str,
    checkpoint: str,
    schema,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Starts the ingest stream from a landing folder of whole-extract files."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    landed = reader.parquet(landing)
    base = output.rstrip("/")

    def process(batch: DataFrame, batch_id: int) -> None:
        # The stream's own session: a broadcast would send each batch's lines through the driver.
        batch.sparkSession.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        rows, rejected = ingest_batch(batch)
        rows.write.mode("overwrite").parquet(f"{base}/rows/batch_id={batch_id}")
        rejected.write.mode("overwrite").parquet(f"{base}/rejected/batch_id={batch_id}")

    writer = landed.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def ingested_rows(spark: SparkSession, output: str) -> DataFrame:
    """All rows ingested so far, in the columns of the batch ingest."""
    return spark.read.parquet(f"{output.rstrip('/')}/rows").select(
        "file_id", "kind", "area", "line_no", "date", "sex", "field", "value"
    )


def rejected_files(spark: SparkSession, output: str) -> DataFrame:
    """Validation rows of the landed files that failed the header check."""
    return spark.read.parquet(f"{output.rstrip('/')}/rejected")
