"""Token counts of the sections of documents, from one encoding of each whole text.

Encoding each section alone would count tokens that the whole text does not
have.  Here a text is encoded once, every token keeps its span of characters,
and the spans are joined to the sections' intervals by position.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthwise.llm.batches import text_pieces, texts_of
from monthwise.sources.tables import read_table

#: How the tokenizer splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space as the pattern above means it, in runs that are too long for it.
LONG_BLANKS = r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{%d,}"
LONGEST_RUN = 100_000
RULES = ("first", "last", "most")
COUNTS_SCHEMA = "doc_id long, section int, start_char long, n_chars long, n_tokens long, n_shared long"


class WholeTexts:
    """Encodes texts of any kind with the byte-level tokenizer of a rank file.

    The splitting pattern overflows its stack on white space of about a million
    characters.  It always makes one piece of such a run, without its last
    character if more text follows, so long runs are encoded as such pieces.
    """

    def __init__(self, ranks: dict[bytes, int], longest_run: int = LONGEST_RUN):
        import tiktoken

        self.texts = tiktoken.Encoding("texts", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.pieces = tiktoken.Encoding("pieces", pat_str="(?s:.+)", mergeable_ranks=ranks, special_tokens={})
        self.long_blanks = re.compile(LONG_BLANKS % longest_run)

    def encode(self, text: str) -> np.ndarray:
        parts, at = [], 0
        for run in self.long_blanks.finditer(text):
            end = run.end() - (run.end() < len(text))
            parts.append(self.texts.encode_to_numpy(text[at : run.start()], disallowed_special=()))
            parts.append(self.pieces.encode_to_numpy(text[run.start() : end], disallowed_special=()))
            at = end
        return np.concatenate([*parts, self.texts.encode_to_numpy(text[at:], disallowed_special=())])


def load_encoding(path: str) -> tuple[WholeTexts, np.ndarray]:
    """The byte-level tokenizer of a rank file, and the number of bytes of each of its tokens."""
    with open(path, "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    sizes = np.zeros(max(ranks.values()) + 1, np.int64)
    for token, i in ranks.items():
        sizes[i] = len(token)
    return WholeTexts(ranks), sizes


def allocate(token_ends: np.ndarray, section_starts: np.ndarray, rule: str) -> tuple[np.ndarray, np.ndarray]:
    """Tokens per section, and how many of them cross a boundary.

    Both arguments are byte positions; tokens and sections follow each other
    without gaps.  A token that crosses boundaries counts once: for the section
    of its first byte, of its last byte, or (``most``) of the most of its
    bytes, the earlier one among equals.
    """
    n = len(section_starts)
    token_starts = np.concatenate([[0], token_ends[:-1]])
    first = np.searchsorted(section_starts, token_starts, "right") - 1
    last = np.searchsorted(section_starts, token_ends - 1, "right") - 1
    owner = (last if rule == "last" else first).copy()
    crossing = np.flatnonzero(first != last)
    if rule == "most":
        for t in crossing:
            edges = np.concatenate([[token_starts[t]], section_starts[first[t] + 1 : last[t] + 1], [token_ends[t]]])
            owner[t] = first[t] + np.argmax(np.diff(edges))
    return np.bincount(owner, minlength=n), np.bincount(owner[crossing], minlength=n)


def _counter(path: str, rule: str):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, sizes = load_encoding(path)
        for piece in text_pieces(batches):
            columns: list[list[np.ndarray]] = [[] for _ in range(5)]
            lengths = []
            for text in texts_of(piece):
                raw = np.frombuffer(text.encode(), np.uint8)
                starts = np.concatenate([[0], np.flatnonzero(raw == 10) + 1])  # a section is a line with its end
                starts = starts[starts < max(len(raw), 1)]
                ends = np.cumsum(sizes[encoding.encode(text)])
                tokens, shared = allocate(ends, starts, rule) if len(ends) else (np.zeros(1, int), np.zeros(1, int))
                chars = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])
                at = chars[np.append(starts, len(raw))]
                for column, values in zip(columns, (np.arange(len(starts)), at[:-1], np.diff(at), tokens, shared)):
                    column.append(values)
                lengths.append(len(starts))
            values = [np.concatenate(c) for c in columns]
            doc_ids = np.repeat(piece.column("doc_id").to_numpy(zero_copy_only=False), lengths)
            yield pa.record_batch([pa.array(doc_ids), pa.array(values[0].astype(np.int32)),
                                   *(pa.array(v.astype(np.int64)) for v in values[1:])],
                                  ["doc_id", "section", "start_char", "n_chars", "n_tokens", "n_shared"])

    return count


def section_tokens(documents: DataFrame, ranks: str, rule: str = "most") -> DataFrame:
    """Tokens of every line of every text of ``documents`` (``doc_id, text``).

    ``ranks`` is the path of a byte-level rank file.  A section is a line with
    its line end.  A token over several sections counts for one of them by
    ``rule`` (see :func:`allocate`), so a text's sections add up to its own
    tokens.  Returns ``doc_id, section`` (from 0), ``start_char, n_chars,
    n_tokens`` and ``n_shared``, those of them that reach into another section.
    A null or empty text has one section without tokens; an empty table gives
    no rows; equal rows are counted each on its own; other columns are ignored.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")
    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        _counter(ranks, rule), COUNTS_SCHEMA)


def document_section_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of every line of all documents."""
    return section_tokens(read_table(spark, data_dir, "documents"), byte_ranks())


def byte_ranks() -> str:
    """The byte-level rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
