"""Nearest-neighbour search over vectors with a pruned graph for each shard.

Every shard of the distinct vectors gets a directed graph.  The nearest vectors
are proposed as each one's neighbours, found by matrix products.  Pruning then
keeps the nearest one and drops those that lie much closer to it than to the
vector, so that the edges kept point in different directions.  A query walks each shard's graph with a
beam of the best vectors found so far; the shards' results are merged.

The search is for the largest inner product.  An added component gives all
vectors the same length, which turns that into the smallest distance.  A shard
only holds vectors of similar length, as one that is much longer would make the
distances between the others vanish beside the added component.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from monthwise.llm.vectors import matrix, smallest_ids, usable_vectors
from monthwise.session import materialise
from monthwise.sources.tables import read_table

#: A query walks every shard, and a large one takes little longer than a small one.
SHARD_VECTORS = 16_000
SHARD_BYTES = 2**26
DEGREE = 32
#: An edge is dropped if a kept one leads so many times closer to its end.
RELAXED = 1.2
#: Neighbours proposed from all points, and from each of the parts that hold every 8th point of the one before.
PROPOSED = 64
PROPOSED_AFAR = 8
SPARSER = 8
STARTS = 32
SEARCH_BEAM = 160
AT_ONCE = 512
QUERY_BLOCK = 8192


def _lifted(vectors: np.ndarray) -> np.ndarray:
    """The vectors, scaled so that the longest has length 1, with a component that gives all of them that length."""
    scaled = vectors / np.abs(vectors).max()
    squares = (scaled**2).sum(axis=1)
    lift = np.sqrt(np.maximum(squares.max() - squares, 0))
    return np.concatenate([scaled, lift[:, None]], axis=1) / np.sqrt(squares.max())


def _distances(points: np.ndarray, squares: np.ndarray, at: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Squared distances, but for a constant of each query, from queries to the points numbered in their rows."""
    return squares[at] - 2 * np.matmul(points[at], queries[:, :, None])[:, :, 0]


def _nearest(points: np.ndarray, squares: np.ndarray, queries: np.ndarray, among: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` points of ``among`` nearest to each query, in any order."""
    far = squares[among] - 2 * queries @ points[among].T
    return among[np.argpartition(far, min(count, len(among)) - 1, axis=1)[:, :count]]


def beam_search(points: np.ndarray, graph: np.ndarray, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """Numbers and distances of the nearest points that a walk of the graph finds, nearest first.

    The walk starts at the nearest of every ``SPARSER``-th point, so that it
    finds groups of vectors far from all others.  Each step opens the four
    nearest points of the beam not yet opened.  Missing results have an infinite
    distance.
    """
    n, q = len(points), len(queries)
    squares = (points**2).sum(axis=1)
    found = np.zeros((q, beam), np.int64)
    far = np.full((q, beam), np.inf)
    rows = np.arange(q)
    start = _nearest(points, squares, queries, np.arange(0, n, SPARSER), min(STARTS, beam))
    found[:, : start.shape[1]] = start
    far[:, : start.shape[1]] = _distances(points, squares, start, queries)
    opened = np.zeros((q, beam), bool)
    seen = np.zeros((q, n), bool)
    seen[rows[:, None], start] = True
    while len(rows):
        waiting = ~opened[rows] & np.isfinite(far[rows])
        going = waiting.any(axis=1)
        rows, waiting = rows[going], waiting[going]
        if not len(rows):
            break
        first = np.argsort(~waiting, axis=1, kind="stable")[:, :4]
        ready = np.take_along_axis(waiting, first, axis=1)
        opened[rows[:, None], first] = True
        ahead = graph[found[rows[:, None], first]]
        ahead = np.where(ready[:, :, None], ahead, start[rows, :1, None])  # the start has been seen
        ahead = np.sort(ahead.reshape(len(rows), -1), axis=1)
        new = ~seen[rows[:, None], ahead]
        new[:, 1:] &= ahead[:, 1:] != ahead[:, :-1]
        seen[rows[:, None], ahead] = True
        width = int(new.sum(axis=1).max())
        order = np.argsort(~new, axis=1, kind="stable")[:, :width]
        ahead, new = np.take_along_axis(ahead, order, axis=1), np.take_along_axis(new, order, axis=1)
        distance = np.where(new, _distances(points, squares, ahead, queries[rows]), np.inf)
        all_far = np.concatenate([far[rows], distance], axis=1)
        best = np.argsort(all_far, axis=1, kind="stable")[:, :beam]
        far[rows] = np.take_along_axis(all_far, best, axis=1)
        found[rows] = np.take_along_axis(np.concatenate([found[rows], ahead], axis=1), best, axis=1)
        opened[rows] = np.take_along_axis(np.concatenate([opened[rows], np.zeros_like(new)], axis=1), best, axis=1)
    return found, far


def robust_prune(points: np.ndarray, own: np.ndarray, proposed: np.ndarray, degree: int) -> np.ndarray:
    """Up to ``degree`` diverse neighbours for the points ``own`` from those proposed in their rows.

    Rows may repeat a point or hold -1.  Unused places of the result repeat the
    first neighbour.
    """
    proposed = np.sort(proposed, axis=1)
    usable = (proposed >= 0) & (proposed != own[:, None])
    usable[:, 1:] &= proposed[:, 1:] != proposed[:, :-1]
    others = points[proposed] - points[own][:, None]
    squares = (others**2).sum(axis=2)
    between = squares[:, :, None] + squares[:, None] - 2 * np.matmul(others, others.transpose(0, 2, 1))
    far = np.where(usable, squares, np.inf)
    kept = np.full((len(own), degree), -1)
    rows = np.arange(len(own))
    for k in range(degree):
        nearest = far.argmin(axis=1)
        some = np.isfinite(far[rows, nearest])
        if not some.any():
            break
        kept[some, k] = proposed[rows, nearest][some]
        far[RELAXED**2 * between[rows, nearest] <= far] = np.inf
        far[rows, nearest] = np.inf
    return np.where(kept < 0, np.maximum(kept[:, :1], 0), kept)


def build_graph(points: np.ndarray, degree: int = DEGREE) -> np.ndarray:
    """Neighbours of every point, pruned from the nearest of all points and of ever sparser parts of them.

    The sparser parts give the long edges that lead a walk from afar.
    """
    n = len(points)
    degree = min(degree, max(n - 1, 1))
    squares = (points**2).sum(axis=1)
    parts = [np.arange(n)]
    while len(parts[-1]) > PROPOSED:
        parts.append(parts[-1][::SPARSER])
    graph = np.empty((n, degree), np.int64)
    for k in range(0, n, AT_ONCE):
        own = parts[0][k : k + AT_ONCE]
        proposed = [_nearest(points, squares, points[own], part, PROPOSED if part is parts[0] else PROPOSED_AFAR) for part in parts]
        graph[own] = robust_prune(points, own, np.concatenate(proposed, axis=1), degree)
    # Each edge is proposed to its end in the other direction too.
    edges = np.unique(graph * n + parts[0][:, None])
    starts = edges % n
    targets, begin, count = np.unique(edges // n, return_index=True, return_counts=True)
    while len(targets):  # a point with many edges takes them in turns
        for k in range(0, len(targets), AT_ONCE):
            some, place = targets[k : k + AT_ONCE], np.arange(degree)
            at = np.minimum(begin[k : k + AT_ONCE, None] + place, len(starts) - 1)
            back = np.where(place < count[k : k + AT_ONCE, None], starts[at], -1)
            graph[some] = robust_prune(points, some, np.concatenate([graph[some], back], axis=1), degree)
        left = count > degree
        targets, begin, count = targets[left], begin[left] + degree, count[left] - degree
    return graph


def _index(rows: pa.Table) -> pa.Table:
    dim = rows["dim"][0].as_py()
    vectors = matrix(rows["vector"], dim)
    graph = build_graph(_lifted(vectors))
    return pa.table({"dim": rows["dim"][:1], "shard": rows["shard"][:1], "vectors": [vectors.tobytes()],
                     "graph": [graph.astype(np.int32).tobytes()], "ids": [rows["ids"].to_pylist()]})


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = []
        for vector in batch.column("vector").to_pylist():
            values = np.abs(np.frombuffer(vector, np.float64))
            most = values.max()
            sizes.append(round(np.log2(most) + np.log2(((values / most) ** 2).sum()) / 2))
        yield batch.append_column("size", pa.array(sizes, pa.int32()))


def build_index(vectors: DataFrame, members: int, shard_vectors: int = SHARD_VECTORS) -> DataFrame:
    """One row for each shard: its vectors, graph, and the ``members`` smallest ids of each vector.

    Vectors share a shard only if their lengths round to the same power of two.
    A shard holds about ``shard_vectors``, fewer if they take over ``SHARD_BYTES``.
    """
    distinct = materialise(smallest_ids(vectors, members).mapInArrow(
        _measure, "dim int, vector binary, ids array<bigint>, size int"))
    most = F.least(F.lit(shard_vectors), F.greatest(F.lit(1), F.lit(SHARD_BYTES) / (8 * F.col("dim"))))
    shards = distinct.groupBy("dim", "size").agg(F.count("*").alias("n")).select(
        "dim", "size", F.ceil(F.col("n") / most).alias("shards"))
    part = F.pmod(F.xxhash64("vector"), F.col("shards"))
    return materialise(
        distinct.join(F.broadcast(shards), ["dim", "size"])  # a row for each power of two that occurs
        .withColumn("shard", F.shiftleft(F.col("size").cast("long"), 32) + part)
        .groupBy("dim", "shard").applyInArrow(
            _index, "dim int, shard long, vectors binary, graph binary, ids array<array<bigint>>"))


def _block(rows: pa.Table) -> pa.Table:
    return pa.table({"dim": rows["dim"][:1], "block": rows["block"][:1], "queries": [b"".join(rows["vector"].to_pylist())],
                     "query_ids": [rows["vec_id"].to_pylist()]})


def _search(k: int, beam: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for i in range(batch.num_rows) for r in batch.slice(i, 1).to_pylist()):
            vectors = np.frombuffer(row["vectors"], np.float64).reshape(-1, row["dim"])
            queries = np.frombuffer(row["queries"], np.float64).reshape(-1, row["dim"])
            points = _lifted(vectors)
            graph = np.frombuffer(row["graph"], np.int32).reshape(len(vectors), -1).astype(np.int64)
            lifted = np.concatenate([queries / np.abs(queries).max(axis=1, keepdims=True), np.zeros((len(queries), 1))], axis=1)
            out = []
            for at in range(0, len(queries), AT_ONCE):
                found, far = beam_search(points, graph, lifted[at : at + AT_ONCE], beam)
                for q, own, distances in zip(range(at, len(queries)), found, far):
                    own = own[np.isfinite(distances)]
                    scores = vectors[own] @ queries[q]
                    hits = []
                    for p in np.argsort(-scores, kind="stable"):
                        if len(hits) > k and scores[p] < hits[k][0]:
                            break  # only equal scores can still come before those found
                        hits += [(scores[p], i) for i in row["ids"][own[p]] if i != row["query_ids"][q]]
                    out += [(row["query_ids"][q], i, s) for s, i in sorted(hits, key=lambda h: (-h[0], h[1]))[:k]]
            query, ids, scores = zip(*out) if out else ((), (), ())
            yield pa.record_batch({"query_id": pa.array(query, pa.int64()), "vec_id": pa.array(ids, pa.int64()),
                                   "score": pa.array(scores, pa.float64())})

    return search


def nearest_vectors(embeddings: DataFrame, queries: DataFrame, k: int = 20, beam: int = SEARCH_BEAM,
                    shard_vectors: int = SHARD_VECTORS) -> DataFrame:
    """The ``k`` vectors of ``embeddings`` with the largest inner product with each of ``queries``.

    Both have ``vec_id`` and ``embedding``; a query is not its own neighbour.
    Returns ``query_id, rank`` (from 1)``, vec_id, score``, nearest first and
    the smaller ``vec_id`` first among equals.  Every usable vector is indexed;
    the search is approximate, the scores are exact.  Equal vectors share a
    place in the graph, which keeps their ``k + 1`` smallest ids.  Null, empty
    and zero vectors and those with null or non-finite components take no part,
    and vectors of different length do not meet.  With fewer than ``k``
    candidates all are returned; an empty table gives no rows; other columns
    are ignored.
    """
    index = build_index(usable_vectors(embeddings), k + 1, shard_vectors)
    asked = materialise(usable_vectors(queries))
    blocks = max(-(-asked.count() // QUERY_BLOCK), 1)
    asked = (asked.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")).groupBy("dim", "block")
             .applyInArrow(_block, "dim int, block int, queries binary, query_ids array<bigint>"))
    shards = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    tasks = shards.join(asked, ["dim", "block"]).repartition(
        int(embeddings.sparkSession.conf.get("spark.sql.shuffle.partitions")), "shard", "block")
    hits = tasks.mapInArrow(_search(k, beam), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest of all embeddings for each one whose id is divisible by 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_vectors(embeddings, embeddings.where(F.col("vec_id") % 20 == 0))
