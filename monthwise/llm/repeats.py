"""Removing passages that repeat across documents, to the byte.

A byte goes if a string of 50 bytes over it also occurs in a document with a
smaller id.  The texts are worked through in shards:

1. Every string of 50 bytes has an anchor, its 20 bytes with the smallest hash.
   Strings whose anchor no other document has cannot repeat and are left out.
2. The suffixes of what is left in a shard are sorted by Larsson and Sadakane's
   refinement, and Kasai's pass finds the prefixes that neighbours share.  That
   settles all repeats inside the shard.  Only first occurrences go on.
3. Those of all shards are dealt out by anchor, so that equal strings meet, and
   merged by binary search in their sorted hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from monthwise.llm.batches import binary_array, joined_bytes, mix, text_pieces, window_hashes
from monthwise.llm.dealing import DEALT_SCHEMA, deal_hashes, shared_hashes
from monthwise.sources.tables import read_table

REPEAT_BYTES = 50
ANCHOR_BYTES = 20
#: Bytes of possible repeats whose suffixes are sorted together.
SHARD_BYTES = 3 << 19
LANES = 4096

#: Neighbouring strings of a document that have the same anchor.
RUN = np.dtype([("doc", "<i8"), ("start", "<i4"), ("count", "<i4")])
OPEN_SCHEMA = "part int, bytes binary, runs binary, removed binary"


def anchors(raw: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of strings of ``size`` bytes that lie in one text and have the same anchor.

    Returns the start of the first string of each run, the number of strings,
    and the anchor's hash.
    """
    hashes = window_hashes(raw, ANCHOR_BYTES)
    span = size - ANCHOR_BYTES + 1
    if len(hashes) < span:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64)
    width = 1
    while 2 * width <= span:
        hashes = np.minimum(hashes[:-width], hashes[width:])
        width *= 2
    if span > width:
        hashes = np.minimum(hashes[: width - span], hashes[span - width :])
    inside = np.zeros(len(hashes) + 1, np.int8)
    long_enough = np.diff(offsets) >= size
    inside[offsets[:-1][long_enough]] += 1
    np.subtract.at(inside, offsets[1:][long_enough] - size + 1, 1)
    inside = np.cumsum(inside[:-1], dtype=np.int8).astype(bool)
    begins = inside.copy()
    begins[1:] &= (hashes[1:] != hashes[:-1]) | ~inside[:-1]
    begins[offsets[:-1][long_enough]] = True
    starts = np.flatnonzero(begins)
    ends = np.minimum(np.append(starts[1:], len(hashes)), offsets[np.searchsorted(offsets, starts, "right")] - size + 1)
    return starts, ends - starts, mix(hashes[starts])  # the smallest hashes spread out again


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes of ``text`` in their order.

    Starts from the order by eight bytes.  Each round doubles the length, by
    the rank of the suffix that follows, and sorts only groups not yet settled.
    """
    n = len(text)
    padded = np.concatenate([text, np.zeros(8, np.uint8)]).astype(np.uint64)
    keys = np.zeros(n, np.uint64)
    for k in range(8):
        keys = (keys << np.uint64(8)) | padded[k : k + n]
    order = np.argsort(keys)
    new_group = np.append(True, np.diff(keys[order]) != 0)
    rank = np.empty(n + 1, np.int64)
    rank[n] = -1
    rank[order] = np.maximum.accumulate(np.where(new_group, np.arange(n), 0))
    length = 8
    while len(at := np.flatnonzero(~(new_group & np.append(new_group[1:], True)))):
        groups = rank[order[at]]
        keys = groups * (n + 1) + rank[np.minimum(order[at] + length, n)] + 1
        by_key = np.argsort(keys)
        order[at] = order[at][by_key]
        new_group[at] = np.append(True, np.diff(keys[by_key]) != 0)
        rank[order[at]] = np.maximum.accumulate(np.where(new_group[at], at, 0))
        length *= 2
    return order


def common_prefixes(text: np.ndarray, order: np.ndarray, limit: int) -> np.ndarray:
    """Bytes, up to ``limit``, that each suffix in ``order`` shares with the one before it.

    Kasai's pass: from one start in the text to the next, the shared length
    falls by one at most.  Many stretches of the text advance side by side.
    """
    n = len(text)
    before = np.full(n, -1)
    before[order[1:]] = order[:-1]
    padded = np.concatenate([text.astype(np.int16), np.full(limit + 1, -1, np.int16)])
    shared = np.zeros(n, np.int16)
    steps = -(-n // LANES)
    begins = np.arange(0, n, steps)
    length = np.zeros(len(begins), np.int64)
    for step in range(steps):
        at = begins + step
        if at[-1] >= n:
            begins, at, length = begins[:-1], at[:-1], length[:-1]
            if not len(at):
                break
        length = np.maximum(length - 1, 0)
        other = before[at]
        length[other < 0] = 0
        active = np.flatnonzero((other >= 0) & (length < limit))
        while len(active):
            here, there = at[active] + length[active], other[active] + length[active]
            ends = np.maximum(here, there) >= n
            active = active[(padded[here] == padded[there]) & ~ends]
            length[active] += 1
            active = active[length[active] < limit]
        shared[at] = length
    return shared[order]


def _spans(positions: np.ndarray, owner: np.ndarray, size: int) -> np.ndarray:
    """Rows (document, start, end) that cover ``size`` bytes from each position.

    Positions that rise within a document share rows; rows may overlap.
    """
    if not len(positions):
        return np.empty((0, 3), np.int64)
    new = np.append(True, (np.diff(owner) != 0) | (np.diff(positions) > size) | (np.diff(positions) < 0))
    last = np.append(np.flatnonzero(new)[1:], len(positions)) - 1
    return np.stack([owner[new], positions[new], positions[last] + size], axis=1)


def _settle_shard(texts: np.ndarray, runs: np.ndarray, size: int, ranges: int) -> pa.RecordBatch:
    """Settles repeats inside a shard and deals out the first occurrences.

    ``runs`` has a row for each run of strings with one anchor: document, start
    in it, number of strings, the anchor's hash, and start in ``texts``.
    """
    doc, start, count, anchor, begins = runs.T
    order = suffix_order(texts)
    new = common_prefixes(texts, order, size) < size
    kind = np.empty(len(texts), np.int64)
    kind[order] = np.cumsum(new) - 1
    run = np.repeat(np.arange(len(runs)), count)
    step = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    kind = kind[begins[run] + step]
    first = np.full(new.sum(), np.iinfo(np.int64).max)
    np.minimum.at(first, kind, doc[run])
    repeated = doc[run] > first[kind]
    removed = _spans((start[run] + step)[repeated], doc[run][repeated], size)
    # What is left are stretches of first occurrences, each within one run.
    left = np.flatnonzero(~repeated)
    new = np.append(True, (np.diff(left) != 1) | (np.diff(run[left]) != 0)) if len(left) else np.empty(0, bool)
    head = left[new]
    count = np.diff(np.append(np.flatnonzero(new), len(left)))
    part = (((anchor[run[head]].view(np.uint64) >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32)).astype(np.int64)
    by_part = np.argsort(part, kind="stable")
    head, count, part = head[by_part], count[by_part], part[by_part]
    lengths = count + size - 1
    spots = np.repeat(begins[run[head]] + step[head] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
    parts, heads = np.unique(part, return_index=True)  # a shard has rows only for ranges that it has strings in
    ends = np.append(heads, len(part))
    opened = np.rec.fromarrays([doc[run[head]], start[run[head]] + step[head], count], RUN)
    return pa.record_batch({
        "part": pa.array(parts.astype(np.int32)),
        "bytes": binary_array(texts[spots], np.append(0, np.cumsum(lengths))[ends]),
        "runs": binary_array(opened, ends),
        "removed": pa.array([removed.tobytes() if k == len(texts) % len(parts) else None for k in range(len(parts))], pa.binary())})


def _search_shards(size: int, ranges: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, runs, held = [], [], 0
        for piece in text_pieces(batches):
            raw, offsets = joined_bytes(piece)
            start, count, anchor = anchors(raw, offsets, size)
            owner = np.searchsorted(offsets, start, "right") - 1
            known = [np.frombuffer(b or b"", np.uint32) for b in piece.column("anchors").to_pylist()]
            wanted = np.ones(len(start), bool)
            firsts = np.searchsorted(owner, np.arange(len(known) + 1))
            for k, own in enumerate(known):
                wanted[firsts[k] : firsts[k + 1]] = np.isin(anchor[firsts[k] : firsts[k + 1]].astype(np.uint32), own)
            start, count, anchor, owner = start[wanted], count[wanted], anchor[wanted], owner[wanted]
            if not len(start):
                continue
            # Runs that follow each other share their bytes.
            new = np.append(True, (start[1:] != start[:-1] + count[:-1]) | (np.diff(owner) != 0))
            heads = np.flatnonzero(new)
            lengths = np.add.reduceat(count, heads) + size - 1
            moved = np.cumsum(lengths) - lengths - start[heads]  # from places in raw to places in the shard
            spots = np.repeat(-moved, lengths) + np.arange(lengths.sum())
            doc_ids = piece.column("doc_id").to_numpy()
            texts.append(raw[spots])
            runs.append(np.stack([doc_ids[owner], start - offsets[owner], count, anchor.view(np.int64),
                                  start + moved[np.cumsum(new) - 1] + held], axis=1))
            held += len(spots)
            if held >= SHARD_BYTES:
                yield _settle_shard(np.concatenate(texts), np.concatenate(runs), size, ranges)
                texts, runs, held = [], [], 0
        if held:
            yield _settle_shard(np.concatenate(texts), np.concatenate(runs), size, ranges)

    return search


def _merge_shards(size: int, ranges: int):
    """Looks up the first occurrences of all shards in one sorted list of their hashes.

    The spans to remove are dealt out by document, one row for each range of
    documents, so that the rows do not multiply with the places a document's
    strings were sent to.
    """

    def merge(rows: pa.Table) -> pa.Table:
        runs = np.frombuffer(b"".join(rows["runs"].to_pylist()), RUN)
        texts = np.frombuffer(b"".join(rows["bytes"].to_pylist()), np.uint8)
        spans = [np.frombuffer(b, np.int64).reshape(-1, 3) for b in rows["removed"].to_pylist() if b is not None]
        if len(runs):
            doc, start, count = runs["doc"], runs["start"].astype(np.int64), runs["count"].astype(np.int64)
            lengths = count + size - 1
            step = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            hashes = window_hashes(texts, size)[np.repeat(np.cumsum(lengths) - lengths, count) + step]
            owner, place = np.repeat(doc, count), np.repeat(start, count) + step
            order = np.argsort(hashes)
            hashes, owners = hashes[order], owner[order]
            heads = np.flatnonzero(np.append(True, np.diff(hashes) != 0))
            first = np.minimum.reduceat(owners, heads)
            repeated = np.sort(order[owners > first[np.searchsorted(hashes[heads], hashes)]])
            spans.append(_spans(place[repeated], owner[repeated], size))
        found = np.concatenate(spans) if spans else np.empty((0, 3), np.int64)
        part = (((mix(found[:, 0].astype(np.uint64)) >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32)).astype(np.int32)
        found, part = found[order := np.argsort(part, kind="stable")], part[order]
        heads = np.flatnonzero(np.append(True, np.diff(part) != 0)) if len(part) else np.empty(0, np.int64)
        return pa.table({"part": pa.array(part[heads]),
                         "found": binary_array(found.ravel(), np.append(heads, len(found)) * 3)})

    return merge


def _spans_by_document(rows: pa.Table) -> pa.Table:
    """All spans (start, end) of each document in a range of documents."""
    found = np.concatenate([np.frombuffer(b, np.int64).reshape(-1, 3) for b in rows["found"].to_pylist()])
    found = found[np.argsort(found[:, 0], kind="stable")]
    heads = np.flatnonzero(np.append(True, np.diff(found[:, 0]) != 0))
    return pa.table({"doc_id": pa.array(found[heads, 0]),
                     "spans": binary_array(found[:, 1:].ravel(), np.append(heads, len(found)) * 2)})


def _cut(as_text: bool):
    """Cuts the spans out of the texts; all columns but ``text`` and ``spans`` pass through."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in text_pieces(batches):
            raw, offsets = joined_bytes(piece)
            kept, removed, count = [], [], []
            for a, b, spans in zip(offsets[:-1], offsets[1:], piece.column("spans").to_pylist()):
                edges = np.zeros(b - a + 1, np.int32)
                start, end = np.frombuffer(spans or b"", np.int64).reshape(-1, 2).T
                np.add.at(edges, start, 1)
                np.subtract.at(edges, end, 1)
                gone = np.cumsum(edges[:-1]) > 0
                left = raw[a:b][~gone].tobytes()
                kept.append(left.decode("utf-8", "ignore") if as_text else left)
                removed.append(int(gone.sum()))
                count.append(int((gone[1:] & ~gone[:-1]).sum() + gone[:1].sum()))
            yield pa.record_batch({
                **{c: piece.column(c) for c in piece.schema.names if c not in ("text", "spans")},
                "kept": pa.array(kept, pa.string() if as_text else pa.binary()), "n_bytes": pa.array(np.diff(offsets)),
                "n_removed": pa.array(removed, pa.int64()), "n_spans": pa.array(count, pa.int64())})

    return cut


def _without_repeats(texts: DataFrame, size: int, as_text: bool) -> DataFrame:
    """The steps of :func:`cut_repeats`; further columns of ``texts`` are carried along."""
    if size < 2 * ANCHOR_BYTES:
        raise ValueError(f"size must be at least {2 * ANCHOR_BYTES}")
    ranges = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def anchor_sets(piece: pa.RecordBatch) -> tuple[list[np.ndarray], np.ndarray, bytes]:
        raw, offsets = joined_bytes(piece)
        start, _, anchor = anchors(raw, offsets, size)
        return [np.unique(a) for a in np.split(anchor, np.searchsorted(start, offsets[1:-1]))], piece["doc_id"].to_numpy(), b""

    def keep_shared(rows: pa.Table) -> pa.Table:
        hashes, owners = zip(*((h.tobytes(), o.tobytes()) for h, o in shared_hashes(rows)))
        found = pa.table({"slice": rows["slice"], "hashes": pa.array(hashes, pa.binary()),
                          "owners": pa.array(owners, pa.binary()), "doc_ids": rows["doc_ids"]})
        return found.filter(pc.or_(pa.array([len(h) > 0 for h in hashes]), pc.is_valid(rows["doc_ids"])))

    def by_document(rows: pa.Table) -> pa.Table:
        doc_ids = np.frombuffer(next(v for v in rows["doc_ids"].to_pylist() if v is not None), np.int64)
        hashes = np.frombuffer(b"".join(rows["hashes"].to_pylist()), np.uint32)
        owners = np.frombuffer(b"".join(rows["owners"].to_pylist()), np.uint16)
        order = np.argsort(owners, kind="stable")
        ends = np.searchsorted(owners[order], np.arange(len(doc_ids) + 1))
        found = pa.table({"doc_id": pa.array(doc_ids), "anchors": binary_array(hashes[order], ends)})
        return found.filter(pa.array(np.diff(ends) > 0))

    dealt = texts.select("doc_id", "text").mapInArrow(deal_hashes(anchor_sets, ranges), DEALT_SCHEMA)
    shared = (dealt.repartitionById(ranges, F.col("part")).groupBy("part").applyInArrow(keep_shared, "slice long, hashes binary, owners binary, doc_ids binary")
              .groupBy("slice").applyInArrow(by_document, "doc_id long, anchors binary"))
    # Both joins read the same texts in the same partitions, so these are shuffled once.
    # A string takes some ten times its bytes where the shards are merged, so they are dealt into smaller ranges.
    fine = 2 * ranges
    opened = texts.join(shared, "doc_id", "left").mapInArrow(_search_shards(size, fine), OPEN_SCHEMA)
    found = (opened.repartitionById(fine, F.col("part")).groupBy("part")
             .applyInArrow(_merge_shards(size, ranges), "part int, found binary"))
    spans = (found.repartitionById(ranges, F.col("part")).groupBy("part")
             .applyInArrow(_spans_by_document, "doc_id long, spans binary"))
    carried = [f for f in texts.schema.fields if f.name != "text"]
    kept = StructType([*carried, StructField("kept", StringType() if as_text else BinaryType()),
                       *(StructField(c, LongType()) for c in ("n_bytes", "n_removed", "n_spans"))])
    return texts.join(spans, "doc_id", "left").mapInArrow(_cut(as_text), kept)


def cut_repeats(documents: DataFrame, size: int = REPEAT_BYTES) -> DataFrame:
    """Every text of ``documents`` (``doc_id, text``) without what repeats an earlier document.

    A byte is removed if a string of ``size`` bytes over it also occurs in a
    document with a smaller ``doc_id``, judged on the texts as given.  Returns
    ``doc_id, kept`` (bytes, which may begin or end inside a character),
    ``n_bytes, n_removed`` and ``n_spans``, the unbroken stretches removed.
    Repeats within one document stay.  A null text counts as empty; a text
    shorter than ``size`` is kept whole; an empty table gives no rows; a
    ``doc_id`` must not stand for different texts; other columns are ignored.
    """
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return _without_repeats(texts, size, as_text=False)


def without_repeats(documents: DataFrame, size: int = REPEAT_BYTES) -> DataFrame:
    """The rows and columns of ``documents`` with their texts cut as by :func:`cut_repeats`.

    Characters cut in part are dropped whole.  A column ``n_chars`` gets the
    new number of characters.
    """
    rest = [c for c in documents.columns if c not in ("doc_id", "text")]
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"),
                             F.struct(F.lit(0).alias("_"), *rest).alias("rest"))
    new = {"doc_id": F.col("doc_id"), "text": F.col("kept")}
    if "n_chars" in rest:
        new["n_chars"] = F.length("kept").cast(documents.schema["n_chars"].dataType)
    return _without_repeats(texts, size, as_text=True).select(
        *(new.get(c, F.col("rest")[c]).alias(c) for c in documents.columns))


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats earlier ones, with a digest of what is kept."""
    return cut_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
