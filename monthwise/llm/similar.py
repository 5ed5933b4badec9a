"""Finding documents with nearly the same word shingles, exactly and at any group size.

Two documents are linked when the Jaccard similarity of their shingle sets
reaches a threshold.  The search is a token-group matrix:

1. Similar documents are put into groups (by the smallest hash among the
   shingles that other documents have too), and each group keeps the union of
   those shingles.  The matrix says which shingle is in which group.
2. A document can only be linked into a group that holds as large a share of
   its shingles as the threshold asks for.  Hence one of its rarest few
   shingles must be there, and a group's documents only visit groups that have
   one of theirs.
3. Of these, only groups whose whole union overlaps the document enough are
   opened, and the document is compared with their members.

Most documents share too little with all others together to be linked at all.
They are found first, from hashes alone, and never enter the matrix.  Documents
with the same shingles count as one.  Large groups are split, and so are their
visitors, so that every task compares a bounded number of documents.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthwise.llm.batches import binary_array, joined_bytes, mix, text_pieces, word_hashes
from monthwise.llm.components import connected_components
from monthwise.llm.dealing import DEALT_SCHEMA, deal_hashes, shared_hashes
from monthwise.session import materialise
from monthwise.sources.tables import read_table

#: Documents of a group, and visiting documents, that one task compares at most on average.
UNIT_DOCUMENTS = 500

SETS_SCHEMA = "doc_id long, n_shingles long, shingles binary"
SUMMARY_SCHEMA = "doc_id long, n_shingles long, set_key binary, shared long"


def needed(n, percent: int):
    """The fewest shingles that a set of ``n`` shares with a set linked to it."""
    return -(-n * percent // 100)


def shingle_sets(piece: pa.RecordBatch, words: int) -> list[np.ndarray]:
    """The sorted distinct 64-bit hashes of every text's shingles of ``words`` words.

    A text with fewer words has its whole sequence as its only shingle.
    """
    raw, offsets = joined_bytes(piece)
    starts, hashes = word_hashes(raw, offsets)
    firsts = np.searchsorted(starts, offsets)
    factors = mix(np.arange(1, words + 1, dtype=np.uint64))
    count = max(len(hashes) - words + 1, 0)
    rolled = np.zeros(count, np.uint64)
    for k, factor in enumerate(factors):
        rolled += hashes[k : k + count] * factor
    rolled = mix(rolled)
    sets = []
    for a, b in zip(firsts[:-1].tolist(), firsts[1:].tolist()):
        if b - a >= words:
            own = np.sort(rolled[a : b - words + 1])
            sets.append(own[np.append(True, own[1:] != own[:-1])])
        elif b > a:
            own = (hashes[a:b] * factors[: b - a]).sum(dtype=np.uint64, keepdims=True)
            sets.append(mix(own + np.uint64(b - a)))
        else:
            sets.append(np.empty(0, np.uint64))
    return sets


def _describe(words: int):
    """Every text's shingles, and their number and a digest of them all, which is also the text's kind."""

    def describe(piece: pa.RecordBatch) -> tuple[list[np.ndarray], np.ndarray, bytes]:
        sets = shingle_sets(piece, words)
        digests = b"".join(hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets)
        return sets, np.frombuffer(digests, np.uint64)[::2], np.array([len(s) for s in sets], np.int64).tobytes() + digests

    return describe


def _count_shared(rows: pa.Table) -> pa.Table:
    """For every slice: the texts with hashes in this range that another text has too, and how many each has."""
    owners, counts = zip(*(np.unique(owners, return_counts=True) for _, owners in shared_hashes(rows)))
    found = pa.table({"slice": rows["slice"], "owners": pa.array([o.tobytes() for o in owners], pa.binary()),
                      "shared": pa.array([c.astype(np.int32).tobytes() for c in counts], pa.binary()),
                      "doc_ids": rows["doc_ids"], "about": rows["about"]})
    return found.filter(pc.or_(pa.array([len(o) > 0 for o in owners]), pc.is_valid(rows["doc_ids"])))


def _add_shared(rows: pa.Table) -> pa.Table:
    """The rows of one slice brought together: one row for each of its texts."""
    doc_ids, about = (next(v for v in rows[c].to_pylist() if v is not None) for c in ("doc_ids", "about"))
    n = len(doc_ids) // 8
    owners, counts = (np.frombuffer(b"".join(rows[c].to_pylist()), t) for c, t in (("owners", np.uint16), ("shared", np.int32)))
    shared = np.bincount(owners, counts, n)
    return pa.table({"doc_id": pa.array(np.frombuffer(doc_ids, np.int64)),
                     "n_shingles": pa.array(np.frombuffer(about, np.int64, n)),
                     "set_key": pa.array([about[8 * n + k : 8 * n + k + 16] for k in range(0, 16 * n, 16)], pa.binary()),
                     "shared": pa.array(shared.astype(np.int64))})


def summarise(documents: DataFrame, words: int) -> DataFrame:
    """``doc_id, n_shingles, set_key, shared``.

    The last is the number of shingles that texts with another set have too, or a little more.
    """
    ranges = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = documents.mapInArrow(deal_hashes(_describe(words), ranges), DEALT_SCHEMA)
    counted = dealt.repartitionById(ranges, F.col("part")).groupBy("part").applyInArrow(
        _count_shared, "slice long, owners binary, shared binary, doc_ids binary, about binary")
    return counted.groupBy("slice").applyInArrow(_add_shared, SUMMARY_SCHEMA)


def _sets(words: int):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in text_pieces(batches):
            own = shingle_sets(piece, words)
            ends = np.append(0, np.cumsum([len(s) for s in own]))
            yield pa.record_batch({"doc_id": piece.column("doc_id"), "n_shingles": pa.array(np.diff(ends)),
                                   "shingles": binary_array(np.concatenate(own), ends)})

    return sets


def _explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for k in range(0, batch.num_rows, 200):
            part = batch.slice(k, 200)
            sets = [np.frombuffer(b, np.int64) for b in part.column("shingles").to_pylist()]
            sizes = [len(s) for s in sets]
            yield pa.record_batch({
                "doc_id": pa.array(np.repeat(part.column("doc_id").to_numpy(), sizes)),
                "shingle": pa.array(np.concatenate(sets))})


def _compare(percent: int):
    """Links between the members of a group, and from visitors to members, as stars to one document of each component."""

    def compare(unit: pa.Table) -> pa.Table:
        ids, visits = unit["doc_id"].to_numpy(), unit["visits"].to_numpy()
        first_slice = unit["slice"][0].as_py() == 0
        sets = [np.frombuffer(b, np.uint64) for b in unit["shingles"].to_pylist()]
        sizes = np.array([len(s) for s in sets])
        members = np.flatnonzero(~visits)
        label = np.arange(len(ids))
        if len(members):
            held = np.concatenate([sets[m] for m in members])
            order = np.argsort(held, kind="stable")
            holder = np.repeat(members, sizes[members])[order]
            union, begin = np.unique(held[order], return_index=True)
            end = np.append(begin[1:], len(held))
            for q in range(len(ids)) if first_slice else np.flatnonzero(visits):
                at = np.searchsorted(union, sets[q])
                at[at == len(union)] = 0
                at = at[union[at] == sets[q]]
                if len(at) < needed(sizes[q], percent):
                    continue  # the whole group overlaps too little
                lengths = end[at] - begin[at]
                spots = np.repeat(begin[at] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
                common = np.bincount(holder[spots], minlength=len(ids))
                linked = np.flatnonzero(100 * common >= percent * (sizes + sizes[q] - common))
                joined = np.unique(label[np.append(linked, q)])
                if len(joined) > 1:
                    label[np.isin(label, joined)] = joined[0]
        moved = label != np.arange(len(ids))
        return pa.table({"a": ids[moved], "b": ids[label[moved]]})

    return compare


def links_between(sets: DataFrame, percent: int, unit_documents: int = UNIT_DOCUMENTS) -> DataFrame:
    """Links (``a, b``) that connect the same documents as all pairs of similarity ``percent`` / 100 or more.

    ``sets`` has distinct ``doc_id`` with different sets: ``n_shingles`` and
    ``shingles``, the sorted hashes as bytes.
    """
    sets = materialise(sets)
    held = sets.select("doc_id", "shingles").mapInArrow(_explode, "doc_id long, shingle long")
    several = held.groupBy("shingle").agg(F.count("doc_id").alias("texts")).where("texts > 1")
    # All but so many of a document's shingles are in any group it is linked to. Those that no other document has
    # come first, then the rarest; what is left of the number must be looked for.
    spare = F.floor(F.col("n_shingles") * (100 - percent) / 100) + 1
    rarest_first = F.sort_array(F.collect_list(F.struct("texts", "shingle")))["shingle"]
    described = materialise(
        held.join(several, "shingle").groupBy("doc_id").agg(rarest_first.alias("shared"))
        .join(sets.select("doc_id", "n_shingles"), "doc_id")
        .withColumn("left", (spare - F.col("n_shingles") + F.size("shared")).cast("int")).where("left > 0")
        .withColumn("smallest", F.array_min("shared"))
    )
    sizes = described.groupBy("smallest").agg(F.ceil(F.count("doc_id") / unit_documents).alias("parts"))
    named = materialise(described.join(sizes, "smallest").select(
        "doc_id", "shared", "left", F.xxhash64("smallest", F.pmod(F.xxhash64("doc_id"), "parts")).alias("group")))

    matrix = named.select("group", F.explode("shared").alias("shingle")).distinct()
    probes = named.select(F.col("group").alias("own"), F.explode(F.slice("shared", 1, F.col("left"))).alias("shingle")).distinct()
    pairs = probes.join(matrix, "shingle").where("group > own").select("own", "group").distinct()
    visits = materialise(named.select("doc_id", F.col("group").alias("own")).join(pairs, "own").select("doc_id", "group"))
    grouped = named.select("doc_id", "group").join(sets, "doc_id")

    slices = visits.groupBy("group").agg(F.ceil(F.count("doc_id") / unit_documents).alias("slices"))
    members = (
        grouped.join(slices, "group", "left")
        .withColumn("slice", F.explode(F.sequence(F.lit(0), F.coalesce("slices", F.lit(1)).cast("int") - 1)))
        .select("group", "slice", "doc_id", "shingles", F.lit(False).alias("visits"))
    )
    visitors = (
        visits.join(slices, "group").join(grouped.select("doc_id", "shingles"), "doc_id")
        .select("group", F.pmod(F.xxhash64("doc_id"), "slices").cast("int").alias("slice"), "doc_id", "shingles",
                F.lit(True).alias("visits"))
    )
    return members.unionAll(visitors).groupBy("group", "slice").applyInArrow(_compare(percent), "a long, b long")


def similar_documents(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents connected by a similarity of ``percent`` / 100 or more.

    ``documents`` has ``doc_id`` and ``text``; shingles are of ``words`` words,
    with A-Z in lower case.  Returns ``doc_id, n_shingles`` and
    ``component_id``, the smallest ``doc_id`` that links lead to from the
    document.  A text with fewer words than a shingle has its whole sequence as
    its only one.  A null text, and one without words, has none and is linked
    with nothing.  An empty table gives no rows; other columns are ignored.
    """
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    summary = materialise(summarise(texts, words))
    kinds = summary.where("n_shingles > 0").groupBy("set_key").agg(
        F.min("doc_id").alias("first"), F.max(F.col("shared") * 100 >= F.col("n_shingles") * percent).alias("open"))
    kinds = materialise(kinds)
    candidates = texts.join(kinds.where("open").select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
    sets = candidates.mapInArrow(_sets(words), SETS_SCHEMA)
    components = connected_components(links_between(sets, percent))
    named = kinds.join(components, kinds["first"] == components["id"], "left").select(
        "set_key", F.coalesce("component", "first").alias("component_id"))
    return summary.join(named, "set_key", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def without_near_copies(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``documents`` but for those that are linked to a document with a smaller ``doc_id``."""
    found = similar_documents(documents, words, percent)
    copies = found.where(F.col("component_id") != F.col("doc_id")).select("doc_id")
    return documents.join(copies, "doc_id", "left_anti")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-copy groups of all documents: four-word shingles, similarity of 0.85 or more."""
    return similar_documents(read_table(spark, data_dir, "documents"), words=4, percent=85)
