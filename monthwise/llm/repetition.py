"""Rules on how much of a text repeats itself.

The words of a text are hashed once.  Prefix sums over these hashes then give
the hash of every window of neighbouring words, whatever its length.  Windows
that stand in a text twice or more mark their words as repeated; the measure is
how many characters such words hold.  Windows that contain no repeated shorter
one can't repeat, so longer windows are looked at only where shorter ones did.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthwise.llm.batches import joined_bytes, mix, powers, text_pieces
from monthwise.sources.tables import read_table

#: Window length in words for the basic rule, and the percentage of a text's words that may stand in repeated ones.
BASE_WINDOW = 5
BASE_PERCENT = 20
LEAST_WORDS = 10
#: Largest share of a text's characters that may stand in repeated windows of so many words.
WINDOW_SHARES = {2: 0.60, 5: 0.25, 10: 0.20}
#: Largest share of a text's characters that may stand in lines equal to an earlier one.
LINE_SHARE = 0.30

BLANKS = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


class Stretches:
    """64-bit hashes of any stretches of an array of hashes, from its prefix sums."""

    def __init__(self, values: np.ndarray):
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * powers(len(values)), out=self.sums[1:])
        self.back = powers(len(values) + 1, back=True)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of the stretches from ``starts`` to before ``ends``."""
        return mix((self.sums[ends] - self.sums[starts]) * self.back[starts] + (ends - starts).astype(np.uint64))


def repeated(keys: np.ndarray, first_too: bool) -> np.ndarray:
    """Whether each key stands elsewhere too, or only whether it stood before."""
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    out = np.zeros(len(keys), bool)
    out[order[1:][same]] = True
    if first_too:
        out[order[:-1][same]] = True
    return out


def measure(raw: np.ndarray, offsets: np.ndarray, windows: list[int]) -> dict[str, np.ndarray]:
    """Counts for every text; ``raw`` holds the texts' UTF-8 bytes, ``offsets`` where each begins and the last ends."""
    texts = len(offsets) - 1

    def per_text(marks: np.ndarray) -> np.ndarray:
        return np.diff(np.append(0, np.cumsum(marks, dtype=np.int64))[offsets])

    inside = ~BLANKS[raw]
    edge = np.zeros(len(raw) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside & (edge[:-1] | ~np.append(False, inside[:-1])))
    ends = np.flatnonzero(inside & (edge[1:] | ~np.append(inside[1:], False))) + 1
    characters = inside & ((raw & 0xC0) != 0x80)
    before = np.append(0, np.cumsum(characters, dtype=np.int64))
    chars = before[ends] - before[starts]
    owner = np.searchsorted(offsets, starts, "right") - 1
    out = {"n_words": np.bincount(owner, minlength=texts), "word_chars": per_text(characters),
           "n_symbols": per_text(SYMBOLS[raw])}

    breaks = np.flatnonzero(raw == 10)
    line_starts = np.unique(np.concatenate([offsets[:-1][np.diff(offsets) > 0], breaks + 1]))
    line_starts = line_starts[line_starts < len(raw)]
    line_ends = np.append(line_starts[1:], len(raw))
    line_ends = line_ends - (raw[line_ends - 1] == 10)
    line_chars = before[line_ends] - before[line_starts]
    worded = line_chars > 0
    line_starts, line_ends, line_chars = line_starts[worded], line_ends[worded], line_chars[worded]
    line_owner = np.searchsorted(offsets, line_starts, "right") - 1
    salt = mix(np.arange(1, texts + 1, dtype=np.uint64))  # keeps the hashes of different texts apart
    of_bytes = Stretches(BYTE_VALUES[raw])
    again = repeated(of_bytes.hashes(line_starts, line_ends) ^ salt[line_owner], first_too=False)
    out["n_dup_lines"] = np.bincount(line_owner[again], minlength=texts)
    out["dup_line_chars"] = np.bincount(line_owner[again], line_chars[again], texts).astype(np.int64)

    of_words = Stretches(of_bytes.hashes(starts, ends))
    at = np.arange(len(starts))
    for size in windows:
        at = at[at + size <= len(starts)]
        at = at[owner[at] == owner[at + size - 1]]
        at = at[repeated(of_words.hashes(at, at + size) ^ salt[owner[at]], first_too=True)]
        change = np.zeros(len(starts) + 1, np.int64)
        change[at] += 1
        change[at + size] -= 1
        covered = np.cumsum(change[:-1]) > 0
        out[f"words_in_{size}"] = np.bincount(owner[covered], minlength=texts)
        out[f"chars_in_{size}"] = np.bincount(owner[covered], chars[covered], texts).astype(np.int64)
    return out


def repetition(documents: DataFrame, windows: tuple[int, ...] = tuple(WINDOW_SHARES)) -> DataFrame:
    """How much of every text of ``documents`` (``doc_id, text``) repeats.

    A word is a run of characters other than blanks and the control characters
    from tab to carriage return.  Returns one row per row of ``documents``, all
    counts as long: ``doc_id, n_words``; ``word_chars``, the characters in
    words; ``n_symbols``, those of ``#*$%&|<>``; ``n_dup_lines`` and
    ``dup_line_chars``, the lines with a word that equal an earlier line of the
    text, and the characters of their words; and for every size n of
    ``windows`` ``words_in_n`` and ``chars_in_n``, the words, and their
    characters, in windows of n words that the text has twice or more, the
    first included.  A null or empty text has only zeros, an empty table gives
    no rows, equal texts get equal counts and other columns are ignored.
    """
    sizes = sorted(set(windows))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "dup_line_chars"]
    names += [f"{part}_in_{size}" for size in sizes for part in ("words", "chars")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in text_pieces(batches):
            found = measure(*joined_bytes(piece), sizes)
            yield pa.record_batch({"doc_id": piece.column("doc_id"), **{n: pa.array(found[n], pa.int64()) for n in names}})

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, ", ".join(f"{n} long" for n in ["doc_id", *names]))


def repetition_verdict(documents: DataFrame, window_shares: Mapping[int, float] | None = None,
                       line_share: float = LINE_SHARE) -> DataFrame:
    """The counts of :func:`repetition` with ``base_failed`` and ``kept``.

    ``base_failed``: the text has fewer than ten words, or over 20 percent of
    them stand in repeated windows of five.  ``kept``: it passed that, no window
    size has more than its share of the text's characters in repeated windows,
    and lines equal to an earlier one hold at most ``line_share`` of them.
    """
    shares = WINDOW_SHARES if window_shares is None else window_shares
    counts = repetition(documents, (BASE_WINDOW, *shares))
    base = (F.col("n_words") < LEAST_WORDS) | (100 * F.col(f"words_in_{BASE_WINDOW}") > BASE_PERCENT * F.col("n_words"))
    bad = F.col("dup_line_chars") > line_share * F.col("word_chars")
    for size, share in shares.items():
        bad = bad | (F.col(f"chars_in_{size}") > share * F.col("word_chars"))
    return counts.withColumn("base_failed", base).withColumn("kept", ~(base | bad))


def document_repetition(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much every document repeats itself, and whether it stays in the corpus."""
    return repetition_verdict(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
        F.col(f"words_in_{BASE_WINDOW}").alias("n_repeat_words"), "base_failed", "kept")
