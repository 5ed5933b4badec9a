"""All pairs of vectors within an angle, by walking two cover trees together.

A cover tree nests its points in balls whose radii halve from level to level.
Two trees are walked from their roots down.  A pair of balls that lies too far
apart for any of its points is dropped; one so close that all its points are
near each other is counted as a whole; only the others are opened.  The result
is exact.

Equal vectors count as one point with a weight.  Points that are close to the
same one of a few centres are dealt to the same block, so that groups of close
vectors mostly share a ball.  Every block's tree is built once and stored.  Then
each two blocks meet in one task, unless they lie too far apart as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthwise.llm.components import connected_components
from monthwise.llm.vectors import matrix, usable_vectors
from monthwise.session import materialise
from monthwise.sources.tables import read_table

BLOCK_POINTS = 16384
FIRST_RADIUS = 0.5
#: Below this radius a ball's points are compared one by one.
LAST_RADIUS = 0.05
#: Room for rounding in distances; pairs within it are compared themselves.
SLACK = 1e-7
PAIRS_AT_ONCE = 1 << 20
CENTERS_AT_ONCE = 256

BLOCK_SCHEMA = "dim int, block int, vec_ids binary, copies binary, points binary, nodes binary, roots int, middle binary, reach double"


def split(points: np.ndarray, radius: float) -> Iterator[tuple[np.ndarray, float]]:
    """Balls of ``radius`` around some of the points that cover all: their members, the centre first, and how far they reach."""
    left = np.arange(len(points))
    while len(left):
        cosines = points[left[:CENTERS_AT_ONCE]] @ points[left].T
        close, free = cosines >= 1 - radius**2 / 2, np.ones(len(left), bool)
        for k in range(len(cosines)):
            if free[k]:
                close[k, k] = True
                members = np.flatnonzero(close[k] & free)
                free[members] = False
                far = 2 - 2 * cosines[k, members].min() if len(members) > 1 else 0.0
                yield left[members], float(np.sqrt(max(far, 0.0)))
        left = left[free]


class CoverTree:
    """Unit vectors in nested balls; a node is a row of the arrays, the children of a node are neighbours.

    The points are in such an order that each node has an unbroken stretch of
    them that begins with its centre.
    """

    def __init__(self, points: np.ndarray, nodes: np.ndarray, roots: int):
        self.points, self.roots, self.reach = points, roots, nodes[:, 2]
        self.begin, self.end = nodes[:, :2].astype(np.int64).T
        self.children = nodes[:, 3:].astype(np.int64)
        self.size = self.end - self.begin

    @staticmethod
    def build(points: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
        """The points' order, the nodes as rows (begin, end, reach, first child, children), and the number of roots."""
        order = np.arange(len(points))

        def balls(begin: int, end: int, radius: float) -> list[tuple]:
            own, at, found = order[begin:end].copy(), begin, []
            for members, reach in split(points[own], radius):
                order[at : at + len(members)] = own[members]
                found.append((at, at + len(members), reach, radius))
                at += len(members)
            return found

        listed = balls(0, len(points), FIRST_RADIUS)
        roots, nodes = len(listed), []
        for begin, end, reach, radius in listed:  # grows: breadth first, so that children stand together
            below = balls(begin, end, radius / 2) if end - begin > 1 and reach > LAST_RADIUS else []
            nodes.append((begin, end, reach, len(listed), len(below)))
            listed += below
        return order, np.array(nodes, np.float64), roots


def _pairs_of(a_begin, a_count, b_begin, b_count) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All pairs between stretches: the stretch pair's number, and the two positions."""
    total = a_count * b_count
    which = np.repeat(np.arange(len(total)), total)
    step = np.arange(total.sum()) - np.repeat(np.cumsum(total) - total, total)
    return which, a_begin[which] + step // b_count[which], b_begin[which] + step % b_count[which]


def walk(a: CoverTree, b: CoverTree, least: float) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
    """Yields arrays (points of a, points of b, whole) of linked pairs.

    Where ``whole`` is true, the two numbers are nodes all of whose points are linked.
    """
    reach = np.sqrt(2 - 2 * least)
    work = []
    # Most roots are single points.  The sum of the reaches is bounded by that of the widest root in a stretch, and
    # single precision with room for its rounding is enough to leave out nearly all pairs.
    order = np.argsort(a.reach[: a.roots], kind="stable")
    others = b.points[b.begin[: b.roots]].astype(np.float32).T.copy()
    rounding = (len(others) + 4) * 6e-8 + SLACK
    for top in np.array_split(order, -(-a.roots * b.roots // PAIRS_AT_ONCE)):
        if len(top):
            bound = reach + a.reach[top[-1]] + b.reach[: b.roots]
            near = a.points[a.begin[top]].astype(np.float32) @ others >= (1 - bound**2 / 2 - rounding).astype(np.float32)
            i, j = np.divmod(np.flatnonzero(near), b.roots)
            work.append((top[i], j))
    while work:
        i, j = work.pop()
        if len(i) > PAIRS_AT_ONCE:
            work += [(i[: len(i) // 2], j[: len(j) // 2]), (i[len(i) // 2 :], j[len(j) // 2 :])]
            continue
        far = np.sqrt(np.maximum(2 - 2 * np.einsum("ij,ij->i", a.points[a.begin[i]], b.points[b.begin[j]]), 0))
        both = a.reach[i] + b.reach[j]
        whole = far + both < reach - SLACK
        yield i[whole], j[whole], True
        open_ = ~whole & (far <= reach + both + SLACK)
        i, j = i[open_], j[open_]
        both_leaves = (a.children[i, 1] == 0) & (b.children[j, 1] == 0)
        p, q = i[both_leaves], j[both_leaves]
        parts = np.flatnonzero(np.diff(np.cumsum(a.size[p] * b.size[q]) // PAIRS_AT_ONCE)) + 1
        for part in np.split(np.arange(len(p)), parts):
            _, x, y = _pairs_of(a.begin[p[part]], a.size[p[part]], b.begin[q[part]], b.size[q[part]])
            linked = np.einsum("ij,ij->i", a.points[x], b.points[y]) >= least
            yield x[linked], y[linked], False
        i, j = i[~both_leaves], j[~both_leaves]
        if len(i):  # the ball with the larger reach is opened
            down_a = (a.children[i, 1] > 0) & ((a.reach[i] >= b.reach[j]) | (b.children[j, 1] == 0))
            for down, first in ((down_a, True), (~down_a, False)):
                p, q = i[down], j[down]
                begin, count = (a.children[p] if first else b.children[q]).T
                child = np.repeat(begin - np.cumsum(count) + count, count) + np.arange(count.sum())
                if len(child):
                    work.append((child, np.repeat(q, count)) if first else (np.repeat(p, count), child))


def join_labels(label: np.ndarray, x: np.ndarray, y: np.ndarray) -> None:
    """Gives the points ``x[k]`` and ``y[k]``, and all that share a label with them, the smallest of their labels."""
    while True:
        a, b = label[x], label[y]
        apart = a != b
        if not apart.any():
            return
        x, y, a, b = x[apart], y[apart], a[apart], b[apart]
        np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
        while (up := label[label]).tobytes() != label.tobytes():
            label[:] = up


def _homes(centers: dict[int, np.ndarray]):
    """Adds the number of the nearest centre to points; without any of its length, a point gets 0."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dims = batch.column("dim").to_numpy()
            home = np.zeros(len(dims), np.int32)
            for dim in set(dims.tolist()) & set(centers):
                own = np.flatnonzero(dims == dim)
                home[own] = (matrix(batch.column("vector").take(pa.array(own)), dim) @ centers[dim].T).argmax(axis=1)
            yield batch.append_column("home", pa.array(home))

    return place


def _unit(points: np.ndarray) -> np.ndarray:
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def _block(rows: pa.Table) -> pa.Table:
    """One row with a block's points and their tree."""
    dim = rows["dim"][0].as_py()
    points = _unit(matrix(rows["vector"], dim))
    order, nodes, roots = CoverTree.build(points)
    points = points[order]
    middle = points.mean(axis=0)
    length = np.linalg.norm(middle)
    middle = middle / length if length > 1e-3 else points[0]
    reach = float(np.sqrt(max(2 - 2 * (points @ middle).min(), 0.0)))
    arrays = {"vec_ids": rows["vec_id"].to_numpy()[order], "copies": rows["copies"].to_numpy()[order], "points": points, "nodes": nodes}
    return pa.table({"dim": rows["dim"][:1], "block": rows["block"][:1],
                     **{k: pa.array([v.tobytes()], pa.binary()) for k, v in arrays.items()}, "roots": pa.array([roots], pa.int32()),
                     "middle": pa.array([middle.tobytes()], pa.binary()), "reach": pa.array([reach])})


def _meet(blocks: list, least: float):
    """Copies every block for each other block that it has to meet, as ``one`` and ``other``, the smaller number first."""
    far = np.sqrt(2 - 2 * least) + SLACK
    dims = np.array([b.dim for b in blocks])
    numbers, reaches = np.array([b.block for b in blocks]), np.array([b.reach for b in blocks])
    middles = {dim: np.stack([np.frombuffer(b.middle) for b in blocks if b.dim == dim]) for dim in set(dims.tolist())}

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1)
                dim, block, reach = (row.column(c)[0].as_py() for c in ("dim", "block", "reach"))
                same = dims == dim
                apart = np.sqrt(np.maximum(2 - 2 * middles[dim] @ np.frombuffer(row.column("middle")[0].as_py()), 0))
                for other in numbers[same][(apart <= reach + reaches[same] + far) | (numbers[same] == block)].tolist():
                    yield (row.append_column("one", pa.array([min(block, other)], pa.int32()))
                           .append_column("other", pa.array([max(block, other)], pa.int32())))

    return meet


def _compare(least: float):
    def compare(unit: pa.Table) -> pa.Table:
        trees, ids, weights = [], [], []
        for row in unit.to_pylist():
            nodes = np.frombuffer(row["nodes"]).reshape(-1, 5)
            trees.append(CoverTree(np.frombuffer(row["points"]).reshape(-1, row["dim"]), nodes, row["roots"]))
            ids.append(np.frombuffer(row["vec_ids"], np.int64)), weights.append(np.frombuffer(row["copies"], np.int64))
        alone = unit["one"][0].as_py() == unit["other"][0].as_py()
        if len(trees) < 2 and not alone:  # the other block ruled this one out by rounding
            return pa.table({"vec_id": pa.array([], pa.int64()), "links": pa.array([], pa.int64()), "root": pa.array([], pa.int64())})
        a, b = trees[0], trees[-1]
        shift = 0 if alone else len(ids[0])  # points of b are numbered after those of a
        every = np.concatenate(ids)
        links, label = np.zeros(len(every), np.int64), np.arange(len(every))
        # For pairs of nodes, what their stretches of points gain is noted at the ends of the stretches.
        # A block that meets itself meets every pair both ways.
        gains = np.zeros(len(every) + 1, np.int64)
        sums = [np.append(0, np.cumsum(w)) for w in (weights[0], weights[-1])]
        for i, j, whole in walk(a, b, least):
            if whole:
                sides = [(i, j, a, b, 0, sums[1]), (j, i, b, a, shift, sums[0])]
                for p, q, one, other, start, total in sides[:1] if alone else sides:
                    gain = total[other.end[q]] - total[other.begin[q]]
                    np.add.at(gains, start + one.begin[p], gain)
                    np.subtract.at(gains, start + one.end[p], gain)
                for p, one, start in ((np.unique(i), a, 0), (np.unique(j), b, shift)):
                    _, x, y = _pairs_of(start + one.begin[p], np.ones_like(p), start + one.begin[p], one.size[p])
                    join_labels(label, x, y)
                join_labels(label, a.begin[i], shift + b.begin[j])
                continue
            np.add.at(links, i, weights[-1][j])
            if not alone:
                np.add.at(links, shift + j, weights[0][i])
            join_labels(label, i, shift + j)
        links += np.cumsum(gains[:-1])
        if alone:
            links -= weights[0]  # each point met itself
        moved = (links > 0) | (label != np.arange(len(every)))
        return pa.table({"vec_id": every[moved], "links": links[moved], "root": every[label[moved]]})

    return compare


def _blocks(points: DataFrame, block_points: int) -> DataFrame:
    """The points in blocks of about ``block_points`` at most, close ones mostly together, as rows of ``BLOCK_SCHEMA``."""
    wanted = -(-points.count() // block_points)
    centers: dict[int, list] = {}
    # One centre for each block: their number is that of the points by ``block_points``.
    for r in points.orderBy(F.xxhash64("vec_id"), "vec_id").limit(wanted).select("dim", "vector").collect():
        centers.setdefault(r.dim, []).append(np.frombuffer(r.vector, np.float64))
    placed = points.mapInArrow(_homes({dim: _unit(np.stack(own)) for dim, own in centers.items()}),
                               "dim int, vector binary, vec_id long, copies long, home int")
    homes, first = [], 0
    for r in placed.groupBy("dim", "home").count().collect():
        pieces = -(-r["count"] // block_points)
        homes.append((r.dim, r.home, first, pieces))
        first += pieces
    dealt = placed.join(F.broadcast(points.sparkSession.createDataFrame(homes, "dim int, home int, first int, pieces int")), ["dim", "home"])
    block = F.col("first") + F.pmod(F.xxhash64("vec_id"), F.col("pieces")).cast("int")
    return dealt.withColumn("block", block).groupBy("block").applyInArrow(_block, BLOCK_SCHEMA)


def close_vectors(embeddings: DataFrame, least: float = 0.95, block_points: int = BLOCK_POINTS) -> DataFrame:
    """Links between all vectors of ``embeddings`` (``vec_id, embedding``) with a cosine of ``least`` or more.

    Returns ``vec_id, n_links`` (other vectors linked to it), ``component_id``
    (the smallest ``vec_id`` that links lead to) and ``kept``, whether that is
    its own.  Null, empty and zero vectors and those with null or non-finite
    components are linked with nothing, as are vectors of different length.
    Equal vectors are linked; an empty table gives no rows; other columns are
    ignored.  The time grows with the number of balls that the vectors fill: for
    vectors without close neighbours, with the square of their number.
    """
    vectors = materialise(usable_vectors(embeddings))
    points = materialise(vectors.groupBy("dim", "vector").agg(F.min("vec_id").alias("vec_id"), F.count("vec_id").alias("copies")))
    blocks = materialise(_blocks(points, block_points))
    # One row for each block, with its middle.
    known = blocks.select("dim", "block", "middle", "reach").collect()
    units = blocks.mapInArrow(_meet(known, least), BLOCK_SCHEMA + ", one int, other int")
    found = materialise(units.groupBy("one", "other").applyInArrow(_compare(least), "vec_id long, links long, root long"))
    components = connected_components(found.select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    linked = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    named = (points.join(linked, "vec_id", "left").join(components, points["vec_id"] == components["id"], "left")
             .select("dim", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", points["vec_id"]).alias("component_id")))
    members = vectors.join(named, ["dim", "vector"]).select("vec_id", "n_links", "component_id")
    return (embeddings.select(F.col("vec_id").cast("long")).join(members, "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-copy groups of all embeddings: cosine of 0.95 or more."""
    return close_vectors(read_table(spark, data_dir, "embeddings"))
