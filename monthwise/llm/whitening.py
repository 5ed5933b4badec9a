"""Whitening embeddings: their main components, without correlation and with variance one.

Entries are rounded down to a grid, so that sums over any number of vectors are
exact whatever the order.  Spark sums them in two passes over the distinct
vectors: their totals first, then the products of what is left after taking off
the centre.  What comes to the driver is one square matrix per vector length.
Its largest eigenpairs are found by contour integration.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthwise.llm.batches import binary_array
from monthwise.llm.contour import largest_eigenpairs
from monthwise.session import materialise
from monthwise.sources.tables import read_table

#: Grid steps for each unit of an entry.
STEPS = 256
COMPONENTS = 4
#: Grid entries beyond this, either way, count as this.
LARGEST = 2.0**61


@dataclass
class Whitening:
    """How to whiten vectors of one length.

    ``center`` holds the means of the ``count`` distinct grid vectors, rounded to
    integers, and ``rest`` what the sums of ``grid vector - center`` are.  The
    columns of ``axes`` project onto the components and scale them;
    ``explained`` is each one's share of all variance, ``identity_error`` the
    largest entry of the whitened vectors' covariance minus the identity.
    """

    count: int
    center: np.ndarray
    rest: np.ndarray
    axes: np.ndarray
    explained: np.ndarray
    identity_error: float


def grids(batch: pa.RecordBatch, steps: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and grid vectors (as rows of a matrix) of the usable vectors, for each vector length."""
    lists = batch.column("embedding")
    sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    values = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64)  # a null entry reads as NaN
    starts = np.cumsum(sizes) - sizes
    broken = np.append(0, np.cumsum(~np.isfinite(values)))
    usable = (sizes > 0) & (broken[starts + sizes] == broken[starts])
    for dim in np.unique(sizes[usable]).tolist():
        rows = np.flatnonzero(usable & (sizes == dim))
        with np.errstate(over="ignore"):
            own = np.floor(values[starts[rows][:, None] + np.arange(dim)] * steps)
        yield rows, np.clip(own, -LARGEST, LARGEST).astype(np.int64)


def _encoder(steps: int):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, own in grids(batch, steps):
                small = np.abs(own).max(axis=1) < 1 << 15  # equal vectors are stored alike
                for rows, kind in ((own[small], np.int16), (own[~small], np.int64)):
                    if n := len(rows):
                        dim = rows.shape[1]
                        yield pa.record_batch({"dim": pa.array(np.full(n, dim, np.int32)), "grid": binary_array(
                            rows.astype(kind).ravel(), np.arange(n + 1) * dim)})

    return encode


def _decoded(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    """The grid vectors of a batch (``dim, grid``), as matrices of one length each."""
    dims = batch.column("dim").to_numpy()
    widths = pc.binary_length(batch.column("grid")).to_numpy() // dims
    for dim, width in set(zip(dims.tolist(), widths.tolist())):
        own = batch.column("grid").filter(pa.array((dims == dim) & (widths == width)))
        yield np.frombuffer(b"".join(own.to_pylist()), f"i{width}").reshape(-1, dim).astype(np.int64)


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number of vectors, and the sums of both halves of each entry, which can't overflow."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for own in _decoded(batch):
            new = np.stack([np.full(own.shape[1], len(own)), (own >> 31).sum(axis=0), (own & 0x7FFFFFFF).sum(axis=0)])
            sums[own.shape[1]] = sums.get(own.shape[1], 0) + new
    for dim, (count, high, low) in sums.items():
        yield pa.record_batch({"dim": pa.array(np.full(dim, dim, np.int32)), "at": pa.array(np.arange(dim, dtype=np.int32)),
                               "count": pa.array(count), "high": pa.array(high), "low": pa.array(low)})


def _products(centers: dict[int, np.ndarray]):
    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for own in _decoded(batch):
                dim = own.shape[1]
                left = (own - centers[dim]).astype(np.float64)
                sums[dim] = sums.get(dim, 0) + left.T @ left
        for dim, total in sums.items():
            yield pa.record_batch({"dim": pa.array(np.full(dim, dim, np.int32)), "at": pa.array(np.arange(dim, dtype=np.int32)),
                                   "products": binary_array(total.ravel(), np.arange(dim + 1) * dim)})

    return multiply


def _add_rows(rows: pa.Table) -> pa.Table:
    """The sum of one row of the product matrices of all tasks."""
    total = np.zeros(rows["dim"][0].as_py())
    for part in rows["products"]:
        total += np.frombuffer(part.as_py(), np.float64)
    return pa.table({"dim": rows["dim"][:1], "at": rows["at"][:1], "products": pa.array([total.tobytes()], pa.binary())})


def _solve(count: int, center: np.ndarray, rest: np.ndarray, products: np.ndarray, components: int) -> Whitening:
    mean = rest / count  # at most one half
    covariance = products / count - np.outer(mean, mean)
    values, vectors = largest_eigenpairs((covariance + covariance.T) / 2, components)
    varied = values > len(center) * np.finfo(float).eps * values.max(initial=0)
    axes = vectors[:, varied] / np.sqrt(values[varied])
    error = np.abs(axes.T @ covariance @ axes - np.eye(axes.shape[1])).max(initial=0)
    trace = np.trace(covariance)
    return Whitening(count, center, rest, axes, values[varied] / trace if trace else values[varied], float(error))


def fit_whitening(embeddings: DataFrame, components: int = COMPONENTS, steps: int = STEPS) -> dict[int, Whitening]:
    """A whitening for every vector length in ``embeddings`` (``vec_id, embedding``), fitted to all distinct grid vectors.

    The driver gets one square matrix for each length.  Vectors that are null
    or empty or hold a null or non-finite entry are left out.
    """
    vectors = embeddings.select(F.col("embedding").cast("array<double>"))
    fitted = materialise(vectors.mapInArrow(_encoder(steps), "dim int, grid binary").distinct())
    sums = fitted.mapInArrow(_sums, "dim int, at int, count long, high long, low long").groupBy("dim", "at").agg(
        F.sum("count").alias("count"), *(F.sum(F.col(c).cast("decimal(38,0)")).alias(c) for c in ("high", "low")))
    totals: dict[int, list] = {}
    for r in sums.orderBy("dim", "at").collect():
        total = (int(r.high) << 31) + int(r.low)
        center = (2 * total + r["count"]) // (2 * r["count"])
        totals.setdefault(r.dim, []).append((r["count"], center, total - center * r["count"]))
    centers = {dim: np.array([t[1] for t in own], np.int64) for dim, own in totals.items()}
    products = fitted.mapInArrow(_products(centers), "dim int, at int, products binary").groupBy("dim", "at").applyInArrow(
        _add_rows, "dim int, at int, products binary")
    rows: dict[int, list] = {}
    for r in products.orderBy("dim", "at").collect():
        rows.setdefault(r.dim, []).append(np.frombuffer(r.products, np.float64))
    return {dim: _solve(own[0][0], centers[dim], np.array([t[2] for t in own], np.int64), np.stack(rows[dim]), components)
            for dim, own in totals.items()}


def _deviation(model: Whitening, left: np.ndarray) -> list[int | None] | np.ndarray:
    """Sums of the squares of ``count * grid vector - sum``; None beyond the range of a long."""
    largest = int(np.abs(left).max()) * model.count + int(np.abs(model.rest).max())
    if left.shape[1] * largest**2 < 1 << 63:
        return ((left * model.count - model.rest) ** 2).sum(axis=1)
    exact = ((left.astype(object) * model.count - model.rest.astype(object)) ** 2).sum(axis=1)
    return [v if v < 1 << 63 else None for v in exact]


def whiten(embeddings: DataFrame, models: dict[int, Whitening], steps: int = STEPS) -> DataFrame:
    """The whitened components of every vector of ``embeddings`` (``vec_id, embedding``).

    One row per vector and component, from 1 by falling variance: ``vec_id,
    component, n`` (the distinct vectors that the model was fitted to),
    ``deviation`` (sum of the squares of n times the grid vector minus their
    sum; null if it is beyond a long), ``whitened``, ``explained`` (share of the
    variance) and ``identity_error``.  Vectors that are null or empty or hold a
    null or non-finite entry give no rows, nor do components without variance,
    such as all where every vector is equal.  Equal vectors get equal values,
    those of different length have components of their own, an empty table
    gives no rows and other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("vec_id").to_numpy(zero_copy_only=False)
            for rows, own in grids(batch, steps):
                model = models[own.shape[1]]
                left = own - model.center
                values = (left - model.rest / model.count) @ model.axes
                n, k = values.shape
                if not k:
                    continue
                every = np.repeat(np.arange(n), k)
                yield pa.record_batch({
                    "vec_id": pa.array(ids[rows][every]), "component": pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), n)),
                    "n": pa.array(np.full(n * k, model.count)),
                    "deviation": pa.array(_deviation(model, left), pa.int64()).take(pa.array(every)),
                    "whitened": pa.array(values.ravel()), "explained": pa.array(np.tile(model.explained, n)),
                    "identity_error": pa.array(np.full(n * k, model.identity_error))})

    return embeddings.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).mapInArrow(
        run, "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four main whitened components of all embeddings."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return whiten(embeddings, fit_whitening(embeddings))
