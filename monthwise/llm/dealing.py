"""Finding hashes that several texts have, without a row for each hash.

The hashes of a slice of texts are dealt out by value, as one array for each
range of values.  All texts' hashes of a range then meet in one place.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext

from monthwise.llm.batches import binary_array, text_pieces

#: ``doc_ids`` and ``about`` tell about the texts of a slice in one of its rows and are null in the others.
DEALT_SCHEMA = "slice long, part int, hashes binary, owners binary, kinds binary, doc_ids binary, about binary"


def deal_hashes(hashes_of: Callable[[pa.RecordBatch], tuple[list[np.ndarray], np.ndarray, bytes]], ranges: int):
    """A step that makes rows of ``DEALT_SCHEMA`` from texts (``doc_id, text``).

    ``hashes_of`` gives the distinct 64-bit hashes of every text, a number for
    every text that tells its kind, and any bytes about the texts, which are
    passed on.  The low 32 bits of each hash are kept, and the number of its text
    in the slice.  With ranges of some million hashes, about one in a thousand
    seems to match by chance; callers must tolerate that.

    A slice has rows only for ranges that it has hashes in, with the kinds of
    the texts that these belong to.  So what is written follows the number of
    hashes, however many ranges there are.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 33
        for batch in batches:
            for piece in text_pieces(batch.slice(k, 1 << 16) for k in range(0, batch.num_rows, 1 << 16)):
                sets, kinds, about = hashes_of(piece)
                hashes = np.concatenate(sets)
                part = ((hashes >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32)
                order = np.argsort(part.astype(np.uint16 if ranges < 1 << 16 else np.int64), kind="stable")
                owners = np.repeat(np.arange(len(sets), dtype=np.uint16), [len(s) for s in sets])[order]
                part = part[order].astype(np.int32)
                home = number % ranges  # the range whose row tells about the texts
                parts = np.union1d(part, np.int32(home)).astype(np.int32)
                ends = np.append(np.searchsorted(part, parts), len(part))
                heads = np.flatnonzero(text_changes(owners) | np.append(True, part[1:] != part[:-1])[: len(part)])
                doc_ids = piece.column("doc_id").to_numpy(zero_copy_only=False).astype(np.int64).tobytes()
                at_home = parts.tolist().index(home)
                rest = [None] * (len(parts) - 1 - at_home)
                yield pa.record_batch({
                    "slice": pa.array(np.full(len(parts), number)), "part": pa.array(parts),
                    "hashes": binary_array(hashes[order].astype(np.uint32), ends), "owners": binary_array(owners, ends),
                    "kinds": binary_array(kinds.astype(np.uint64)[owners[heads]], np.append(np.searchsorted(part[heads], parts), len(heads))),
                    "doc_ids": pa.array([None] * at_home + [doc_ids] + rest, pa.binary()),
                    "about": pa.array([None] * at_home + [about] + rest, pa.binary())})
                number += 1

    return deal


def text_changes(owners: np.ndarray) -> np.ndarray:
    """Where the hashes of another text begin."""
    return np.append(True, owners[1:] != owners[:-1])[: len(owners)]


def shared_hashes(rows: pa.Table) -> list[tuple[np.ndarray, np.ndarray]]:
    """For every row of one range: the hashes that a text of another kind has too, and their texts."""
    values = [np.frombuffer(b, np.uint32) for b in rows["hashes"].to_pylist()]
    owners = [np.frombuffer(b, np.uint16) for b in rows["owners"].to_pylist()]
    kinds = [np.frombuffer(b, np.uint64) for b in rows["kinds"].to_pylist()]
    together = np.concatenate(values)
    shared = np.zeros(len(together), bool)
    if len(together):
        order = np.argsort(together)
        heads = np.flatnonzero(np.append(True, np.diff(together[order]) != 0))
        kind = np.concatenate([k[np.cumsum(text_changes(o)) - 1] for k, o in zip(kinds, owners)])[order]
        several = np.minimum.reduceat(kind, heads) != np.maximum.reduceat(kind, heads)
        shared[order] = np.repeat(several, np.diff(np.append(heads, len(together))))
    flags = np.split(shared, np.cumsum([len(v) for v in values])[:-1])
    return [(v[f], o[f]) for v, o, f in zip(values, owners, flags)]
