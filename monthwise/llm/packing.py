"""Packing tokenised documents into training sequences of fixed length.

Documents are laid end to end in their stored order.  A dynamic program then
chooses where each sequence ends: at a document's end for free, after a
sentence for a small penalty, or inside a long sentence for a larger one.
Its cost is the padding plus these penalties.  The best earlier cut for each
boundary lies in a sliding window, which a monotone queue keeps in constant
amortised time.

Every partition packs its own documents, so the job has no shuffle.  What is
left at the end of a partition is cut into lengths that are powers of two,
which need no padding.
"""

from __future__ import annotations

import os
import re
from array import array
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthwise.llm.batches import binary_array, text_pieces, texts_of
from monthwise.sources.tables import read_table

SEQUENCE_TOKENS = 4096
END_ID = 2
SENTENCE_PENALTY = 8
INNER_PENALTY = 32
INNER_STEP = 64
WORDS_KEPT = 1_000_000

#: Words that the tokenizer lower-cases and splits before the marks, without changing them otherwise.
PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,!?*%&#$|]*)")

PIECES_SCHEMA = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
                 "token_ids binary")


class WordIds(dict):
    """Token ids (little-endian unsigned 32-bit) by blank-separated word, encoded at first sight.

    The tokenizer drops white space and never joins across it, so a text's ids
    are its words' ids in order.  Holds at most about ``WORDS_KEPT`` words.
    """

    def __init__(self, path: str):
        super().__init__()
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        as_bytes = self.tokenizer.pre_tokenizer.pre_tokenize_str  # the byte-level form of a letter
        self.letters = {ord(c): as_bytes(c)[0][0] for c in map(chr, range(97, 256)) if PLAIN_WORD.fullmatch(c)}
        self.marks = {"": b""}

    def sentence_ends(self) -> np.ndarray:
        """For every id, whether its token ends in a full stop, question or exclamation mark."""
        vocabulary = self.tokenizer.get_vocab()
        ends = np.zeros(max(vocabulary.values()) + 1, bool)
        for token, i in vocabulary.items():
            ends[i] = token.removesuffix("</w>").endswith((".", "!", "?"))
        return ends

    def encode(self, texts: list[str]) -> list[bytes]:
        words = [t.replace("\n", " ").split(" ") for t in texts]
        if len(self) > WORDS_KEPT:
            self.clear()
        tokenize, letters, marks, other = self.tokenizer.model.tokenize, self.letters, self.marks, []
        for word in set().union(*words).difference(self):
            if word.isascii() and word.isalpha():
                plain = word.lower()
                if plain not in self:
                    self[plain] = array("I", [t.id for t in tokenize(plain)]).tobytes()
                self[word] = self[plain]
            elif found := PLAIN_WORD.fullmatch(word):
                plain, mark = found[1].lower(), found[2]
                if plain not in self:
                    self[plain] = array("I", [t.id for t in tokenize(plain.translate(letters))]).tobytes()
                if mark not in marks:
                    marks[mark] = array("I", [t.id for t in tokenize(mark)]).tobytes()
                self[word] = self[plain] + marks[mark]
            else:
                other.append(word)
        for word, e in zip(other, self.tokenizer.encode_batch_fast(other, add_special_tokens=False)):
            self[word] = array("I", e.ids).tobytes()
        return [b"".join(map(self.__getitem__, w)) for w in words]


def choose_cuts(positions: list[int], penalties: list[int], size: int) -> list[int]:
    """Indices of the boundaries at which windows end, the last boundary included.

    ``positions`` rise from 0 in steps of at most ``size``.  Minimises the sum
    over windows of ``size - length`` plus the penalty of its end.
    """
    best, came = [0] * len(positions), [0] * len(positions)
    queue: deque[tuple[int, int]] = deque([(0, 0)])  # (cost so far + position, index), rising in cost
    for j in range(1, len(positions)):
        x = positions[j]
        while positions[queue[0][1]] < x - size:
            queue.popleft()
        cost, came[j] = queue[0]
        cost += size - x + penalties[j] + x  # as kept in the queue: with the position added
        while queue and queue[-1][0] >= cost:
            queue.pop()
        queue.append((cost, j))
    cuts, j = [], len(positions) - 1
    while j:
        cuts.append(j)
        j = came[j]
    return cuts[::-1]


def boundaries(ids: np.ndarray, doc_ends: np.ndarray, sentence_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions where a window may end, with their penalties."""
    total = len(ids)
    after = np.flatnonzero(sentence_ends[np.minimum(ids, len(sentence_ends) - 1)]) + 1
    at = np.unique(np.concatenate([[0], after, doc_ends, [total]]))
    gaps = np.diff(at)
    steps = np.maximum((gaps - 1) // INNER_STEP, 0)  # further boundaries inside long sentences
    inner = np.repeat(at[:-1], steps) + INNER_STEP * (
        np.arange(steps.sum()) - np.repeat(np.cumsum(steps) - steps, steps) + 1)
    penalty = np.full(total + 1, 0, np.int32)
    penalty[at], penalty[inner], penalty[doc_ends] = SENTENCE_PENALTY, INNER_PENALTY, 0
    at = np.sort(np.concatenate([at, inner]))
    return at, penalty[at]


def _pieces(ids, docs, starts, sizes, cuts, sequence_ids) -> pa.RecordBatch:
    """One row for each part of a document in a window; ``cuts`` has the windows' starts and the last end."""
    ends = np.cumsum(sizes)
    begins = ends - sizes
    at = np.union1d(begins, cuts[:-1])
    at = at[at < cuts[-1]]
    doc = np.searchsorted(begins, at, "right") - 1
    window = np.searchsorted(cuts, at, "right") - 1
    stops = np.append(at[1:], cuts[-1])
    return pa.record_batch({
        "doc_id": pa.array(docs[0][doc]), "start": pa.array(starts[doc] + at - begins[doc]),
        "length": pa.array(stops - at), "doc_tokens": pa.array(docs[1][doc]),
        "sequence_id": pa.array(sequence_ids[window]), "offset": pa.array(at - cuts[window]),
        "token_ids": binary_array(ids[: cuts[-1]], np.append(at, cuts[-1])),
    })


def _packer(path: str, size: int, end_id: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordIds(path)
        sentence_ends = words.sentence_ends()
        number = TaskContext.get().partitionId() << 33
        ids = np.empty(0, "<u4")
        docs, starts, sizes = np.empty((2, 0), np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
        end = np.array([end_id], "<u4").tobytes()
        for piece in text_pieces(batches):
            encoded = [e + end for e in words.encode(texts_of(piece))]
            n = np.array([len(e) // 4 for e in encoded], np.int64)
            ids = np.concatenate([ids, np.frombuffer(b"".join(encoded), "<u4")])
            docs = np.concatenate([docs, [piece.column("doc_id").to_numpy(zero_copy_only=False), n]], axis=1)
            starts, sizes = np.concatenate([starts, np.zeros_like(n)]), np.concatenate([sizes, n])
            ends = np.cumsum(sizes)
            at, penalty = boundaries(ids, ends, sentence_ends)
            cuts = np.concatenate([[0], at[choose_cuts(at.tolist(), penalty.tolist(), size)]])[:-1]
            if len(cuts) < 2:
                continue
            yield _pieces(ids, docs, starts, sizes, cuts, number + np.arange(len(cuts)))
            number += len(cuts) - 1
            done = cuts[-1]  # the last window stays open for the documents that follow
            keep = ends > done
            begins = (ends - sizes)[keep]
            cut = np.maximum(done - begins, 0)
            ids, docs, starts, sizes = ids[done:], docs[:, keep], starts[keep] + cut, sizes[keep] - cut
        if len(ids):
            lengths = [1 << b for b in range(len(ids).bit_length() - 1, -1, -1) if len(ids) >> b & 1]
            cuts = np.concatenate([[0], np.cumsum(lengths)])
            yield _pieces(ids, docs, starts, sizes, cuts, number + np.arange(len(cuts)))

    return pack


def pack_documents(documents: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS,
                   end_id: int = END_ID) -> DataFrame:
    """Packs the texts of ``documents`` (``doc_id, text``) into sequences of at most ``size`` tokens.

    ``tokenizer`` is the path of a word-level ``tokenizers`` file; each
    document's ids are followed by ``end_id``.  ``size`` is a power of two.
    Returns one row per piece of a document in a sequence: ``doc_id``,
    ``start`` (ids of the document before it), ``length``, ``doc_tokens``,
    ``sequence_id``, ``offset`` in the sequence and ``token_ids``
    (little-endian unsigned 32-bit).  Every id is in exactly one piece.  A null
    or empty text gives the end id alone; an empty table gives no rows; equal
    texts are packed each on its own; other columns are ignored.
    """
    if size & (size - 1):
        raise ValueError("size must be a power of two")
    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        _packer(tokenizer, size, end_id), PIECES_SCHEMA)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens, with a checksum for each piece's ids."""
    pieces = pack_documents(read_table(spark, data_dir, "documents"), word_tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def word_tokenizer() -> str:
    """The word-level tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
