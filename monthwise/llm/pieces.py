"""SentencePiece encoding and decoding of whole texts.

The model is of the merge type: starting from single characters, the
neighbouring pair that forms the best-scored piece is joined first.  Instead
of repeating those merges for every text, the encoder walks a word once.  An
Aho-Corasick automaton lists the pieces that start at each position.  The walk
takes the longest one that may stand beside the piece before it, and steps
back where none may.  Whether two pieces may stand side by side is checked by
merging their joined text again; positions from which no way leads on are kept
in a bitfield, so none is tried twice.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthwise.llm.batches import list_array, text_pieces, texts_of
from monthwise.sources.tables import read_table

BLANK = "▁"  # stands for a space in the pieces
NO_PIECE = float("-inf")  # the score of what is no piece
WORDS_KEPT = 1_000_000
LONGEST_KEPT = 100  # characters of a word whose ids are kept; longer ones rarely come again
ENCODED_SCHEMA = "doc_id long, token_ids array<int>, decoded string"


class PieceEncoder(dict):
    """Ids (native 32-bit integers) by word without its leading blank, encoded at first sight."""

    def __init__(self, path: str):
        super().__init__()
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        pieces = [model.id_to_piece(i) for i in range(model.vocab_size())]
        special = [model.is_control(i) or model.is_unknown(i) or model.is_byte(i) for i in range(len(pieces))]
        self.byte_ids = {int(p[1:-1], 16): i for i, p in enumerate(pieces) if model.is_byte(i)}
        self.ids = {p: i for i, p in enumerate(pieces) if not special[i]}
        self.scores = {p: model.get_score(i) for p, i in self.ids.items()}
        self.surfaces = [b"" if s else p.replace(BLANK, " ").encode() for p, s in zip(pieces, special)]
        for value, i in self.byte_ids.items():
            self.surfaces[i] = bytes([value])
        self.surfaces[model.unk_id()] = " ⁇ ".encode()
        self.starts = ahocorasick.Automaton()
        for p in self.ids:
            self.starts.add_word(p, len(p))
        self.starts.make_automaton()
        self.pairs: dict[tuple[str, str], bool] = {}

    def merged(self, text: str) -> list[str]:
        """The pieces of a short text by the merges themselves: best score first, leftmost among equals."""
        parts, score = list(text), self.scores.get
        while True:
            scores = [score(a + b, NO_PIECE) for a, b in zip(parts, parts[1:])]
            best = max(scores, default=NO_PIECE)
            if best == NO_PIECE:
                return parts
            i = scores.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]

    def beside(self, left: str, right: str) -> bool:
        """Whether the merges leave ``left`` and ``right`` as they are; an empty ``left`` checks ``right`` alone."""
        known = self.pairs.get((left, right))
        if known is None:
            if len(self.pairs) > WORDS_KEPT:
                self.pairs.clear()
            known = self.pairs[left, right] = self.merged(left + right) == ([left, right] if left else [right])
        return known

    def walk(self, text: str) -> list[int]:
        """Ids of a text whose characters all are pieces."""
        n = len(text)
        options: list[list[int]] = [[] for _ in range(n)]  # lengths of the pieces from each position, rising
        for end, length in self.starts.iter(text):
            options[end - length + 1].append(length)
        failed = bytearray((n >> 3) + 1)  # bit i: no way leads on from position i
        chosen: list[str] = []
        at, limit = 0, n
        while at < n:
            last = chosen[-1] if chosen else ""
            for length in reversed(options[at]):
                end = at + length
                if length <= limit and not failed[end >> 3] >> (end & 7) & 1 and self.beside(last, text[at:end]):
                    chosen.append(text[at:end])
                    at = end
                    limit = n
                    break
            else:
                if not chosen:
                    raise ValueError("no valid encoding")
                failed[at >> 3] |= 1 << (at & 7)
                limit = len(chosen.pop()) - 1
                at -= limit + 1
        return [self.ids[p] for p in chosen]

    def __missing__(self, word: str) -> bytes:
        text, out, begin = BLANK + word, [], 0
        for i, c in enumerate(text):
            if c not in self.ids:  # such a character is spelled in bytes, and nothing merges across it
                out += self.walk(text[begin:i]) if i > begin else []
                out += [self.byte_ids[b] for b in c.encode()]
                begin = i + 1
        out += self.walk(text[begin:]) if begin < len(text) else []
        ids = array("i", out).tobytes()
        if len(word) <= LONGEST_KEPT:
            if len(self) > WORDS_KEPT:
                self.clear()
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """A text's ids as native 32-bit integers.

        Pieces hold blanks only at their start, so the merges never cross from
        one word, with the blanks before it, to the next.
        """
        if not text:
            return b""
        if BLANK in text or "  " in text or text[0] == " ":
            words = [w[1:] for w in re.findall(f"{BLANK}+[^{BLANK}]*", BLANK + text.replace(" ", BLANK))]
        else:
            words = text.split(" ")
        return b"".join(map(self.__getitem__, words))

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``; the blank that encoding adds in front goes, and each invalid byte gives U+FFFD."""
        raw = b"".join(map(self.surfaces.__getitem__, ids))
        return raw.removeprefix(b" ").decode("utf-8", "each_byte")


def _each_byte(error: UnicodeDecodeError) -> tuple[str, int]:
    return "�" * (error.end - error.start), error.end


def _encoder(path: str):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import codecs

        codecs.register_error("each_byte", _each_byte)
        encoder = PieceEncoder(path)
        for piece in text_pieces(batches):
            encoded = [encoder.encode(t) for t in texts_of(piece)]
            ids = np.frombuffer(b"".join(encoded), np.int32)
            ends = np.cumsum([0, *(len(e) // 4 for e in encoded)])
            decoded = [encoder.decode(ids[a:b].tolist()) for a, b in zip(ends[:-1], ends[1:])]
            yield pa.record_batch({"doc_id": piece.column("doc_id"), "token_ids": list_array(ids, ends),
                                   "decoded": pa.array(decoded, pa.string())})

    return encode


def encode_documents(documents: DataFrame, model: str) -> DataFrame:
    """The SentencePiece ids of every text, and the text decoded from them.

    ``documents`` has ``doc_id`` and ``text``; ``model`` is the path of a
    merge-type model with byte fallback and no text normalisation.  Returns
    ``doc_id, token_ids, decoded`` in one pass without a shuffle.  A null or
    empty text has no ids and decodes to an empty one; an empty table gives no
    rows; equal rows are encoded alike; other columns are ignored.
    """
    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        _encoder(model), ENCODED_SCHEMA)


def piece_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them."""
    encoded = encode_documents(read_table(spark, data_dir, "documents"), piece_model())
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded"), 256).alias("decoded_sha256"),
    )


def piece_model() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
