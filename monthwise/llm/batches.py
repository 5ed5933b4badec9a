"""Working through Arrow batches of texts in pieces of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 4 << 20


def text_pieces(batches: Iterator[pa.RecordBatch], column: str = "text",
                most: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices of at most ``most`` text bytes, or one row if it alone is longer."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            stop = max(at + 1, int(np.searchsorted(ends, before + most, "right")))
            yield batch.slice(at, stop - at)
            at = stop


def texts_of(piece: pa.RecordBatch, column: str = "text") -> list[str]:
    """The texts of a piece; a null text is an empty one."""
    return pc.fill_null(piece.column(column), "").to_pylist()


def joined_bytes(piece: pa.RecordBatch, column: str = "text") -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of a piece's texts in one array, and the offsets (one more than rows) of the texts."""
    texts = pc.fill_null(piece.column(column), "").cast(pa.large_binary())
    if texts.offset:
        texts = pa.concat_arrays([texts])
    n = len(texts)
    offsets = np.frombuffer(texts.buffers()[1], np.int64, n + 1, texts.offset * 8)
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A binary column whose i-th value is ``data[offsets[i]:offsets[i + 1]]`` as bytes."""
    width = data.itemsize
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1,
        [None, pa.py_buffer(np.ascontiguousarray(offsets * width, np.int64)), pa.py_buffer(np.ascontiguousarray(data))],
    ).cast(pa.binary())


def list_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A list column whose i-th value is ``data[offsets[i]:offsets[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(np.asarray(offsets, np.int32)), pa.array(data))


_STEP = np.uint64(0x9E3779B97F4A7C15)
_BACK = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads 64-bit hashes so that all their bits depend on each other."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def powers(n: int, back: bool = False) -> np.ndarray:
    """The first ``n`` powers of the hashes' odd multiplier, or of its inverse, modulo 2**64."""
    out = np.full(max(n, 1), _BACK if back else _STEP, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def word_hashes(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and 64-bit hash of every word of the texts in ``raw`` that begin at ``offsets``.

    A word is a run of bytes other than blanks and the control characters from
    tab to carriage return; it ends with its text.  A-Z counts as a-z.
    """
    values = mix(np.arange(1, 257, dtype=np.uint64))
    values[65:91] = values[97:123]
    values[[32, 9, 10, 11, 12, 13]] = 0
    inside = np.ones(256, bool)
    inside[[32, 9, 10, 11, 12, 13]] = False
    inside = inside[raw]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[:-1][np.diff(offsets) > 0]
    begins[edges] = inside[edges]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return starts, np.empty(0, np.uint64)
    weighted = values[raw]
    weighted *= powers(len(raw))
    return starts, mix(np.add.reduceat(weighted, starts) * powers(len(raw), back=True)[starts])


def window_hashes(raw: np.ndarray, size: int) -> np.ndarray:
    """64-bit hashes of all strings of ``size`` bytes in ``raw``, by their start."""
    n = len(raw)
    if n < size:
        return np.empty(0, np.uint64)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(mix(np.arange(1, 257, dtype=np.uint64))[raw] * powers(n), out=sums[1:])
    return mix((sums[size:] - sums[:-size]) * powers(n, back=True)[: n - size + 1])
