"""Reading embedding vectors for exact arithmetic."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from monthwise.llm.batches import binary_array


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch.column("embedding")
        usable = pc.fill_null(pc.greater(pc.list_value_length(lists), 0), False)
        batch = batch.filter(usable)
        lists = batch.column("embedding")
        if not len(lists):
            continue
        values = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64)  # a null component reads as NaN
        ends = np.cumsum(np.append(0, pc.list_value_length(lists).to_numpy(zero_copy_only=False)))
        with np.errstate(over="ignore"):
            squares = np.add.reduceat(values * values, ends[:-1])
        yield pa.record_batch({"vec_id": batch.column("vec_id"), "dim": pa.array(np.diff(ends).astype(np.int32)),
                               "vector": binary_array(values, ends)}).filter(
            pa.array(np.isfinite(squares) & (squares > 0)))


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id, dim, vector`` (doubles as bytes) of all vectors that have a direction.

    Left out are null, empty and zero vectors and those with a null or
    non-finite component.
    """
    return embeddings.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).mapInArrow(
        _read, "vec_id long, dim int, vector binary")


def smallest_ids(vectors: DataFrame, most: int) -> DataFrame:
    """The distinct vectors, each with its ``most`` smallest ids in order: ``dim, vector, ids``."""
    ranked = vectors.withColumn("rank", F.row_number().over(Window.partitionBy("dim", "vector").orderBy("vec_id")))
    return ranked.where(F.col("rank") <= most).groupBy("dim", "vector").agg(
        F.sort_array(F.collect_list("vec_id")).alias("ids"))


def matrix(column: pa.ChunkedArray, dim: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.float64).reshape(-1, dim)
