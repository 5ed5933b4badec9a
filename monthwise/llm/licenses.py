"""Finding licence identifiers and notices in texts.

One Aho-Corasick pass over a text's words finds the notice phrases and whether
there are tags of the form ``SPDX-License-Identifier: <expression>``.  Only then
a second one finds where they stand.  Their expressions are read by a small
shunting-yard parser that knows ``and``, ``or``, ``with`` and parentheses.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthwise.llm.batches import text_pieces, texts_of
from monthwise.sources.tables import read_table

#: Notice phrases and the labels they stand for.
BASE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Further notices; their labels are added to those above.
MORE_PHRASES = {
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "boost software license": "boost",
    "european union public licence": "eupl",
    "gnu free documentation license": "gfdl",
    "bsd license": "bsd",
    "isc license": "isc",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "permission to use copy modify and or distribute this software": "isc",
    "free and unencumbered software released into the public domain": "unlicense",
    "all rights reserved": "all-rights-reserved",
}
#: What a Creative Commons notice may add after "attribution", as words and in short.
CC_TERMS = {
    "": "", "noncommercial": "-nc", "non commercial": "-nc", "sharealike": "-sa", "share alike": "-sa",
    "noderivatives": "-nd", "noderivs": "-nd", "no derivatives": "-nd",
}
MORE_PHRASES |= {
    " ".join(f"{name} {first} {second}".split()): f"cc-by{a}{b}"
    for first, a in CC_TERMS.items() for second, b in CC_TERMS.items() if a in ("", "-nc") and b != "-nc"
    for name in ("creative commons attribution", "cc by")
} | {f"cc by{a}{b}".replace("-", " "): f"cc-by{a}{b}" for a in ("", "-nc") for b in ("", "-sa", "-nd")}
#: Licence families, whose identifiers in tags may go on with a version only; other identifiers are their own labels.
FAMILY = re.compile(r"(apache|agpl|cc-by(?:-nc)?(?:-sa|-nd)?|lgpl|bsd|gpl|mit|mpl|cc0)(?:\+|-?v?\d.*)?")
#: What tags hold instead of an identifier if there is no licence or nothing is said about it.
NO_LICENSE = {"none", "noassertion"}
TAG = "spdx-license-identifier:"
TAG_WORDS = "spdx license identifier "
LINE_END = re.compile(rb"[\r\n]|\Z")
PART = re.compile(r"[()]|[a-z0-9][a-z0-9.+:-]*", re.IGNORECASE)
PRECEDENCE = {"or": 1, "and": 2, "with": 3}
#: ASCII letters in lower case, digits and all bytes of other characters as they are, anything else a blank.
WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()

FOUND_SCHEMA = ("doc_id long, n_words long, places array<struct<word: long, label: string>>, "
                "base_labels array<string>, labels array<string>, identifiers array<string>, score double")


def to_postfix(expression: str) -> list[str]:
    """An expression's identifiers and operators in postfix order.

    Reading stops at the first part that cannot go on the expression, so text
    after a tag on the same line is left out.  An operator that lacks an
    operand and unclosed parentheses are dropped.
    """
    out: list[str] = []
    waiting: list[str] = []
    operand = False  # whether an operand has just ended
    for part in PART.findall(expression):
        part = part.lower().rstrip(".:")
        if part in PRECEDENCE:
            if not operand:
                break
            while waiting and PRECEDENCE.get(waiting[-1], 0) >= PRECEDENCE[part]:
                out.append(waiting.pop())
            waiting.append(part)
            operand = False
        elif part == ")":
            if not operand or "(" not in waiting:
                break
            while (top := waiting.pop()) != "(":
                out.append(top)
        elif operand:
            break
        elif part == "(":
            waiting.append(part)
        else:
            out.append(part)
            operand = True
    waiting = [w for w in waiting if w != "("]
    return out + (waiting if operand else waiting[:-1])[::-1]


def label_of(identifier: str) -> str:
    """The label of a licence identifier: its family, as ``cc-by-nc`` for ``cc-by-nc-4.0``, or itself."""
    family = FAMILY.fullmatch(identifier)
    return family[1] if family else identifier.rstrip("+")


def named_licenses(expression: str) -> tuple[set[str], bool]:
    """Identifiers that an expression names, and whether it leaves a choice between licences.

    ``or`` and ``and`` join those of both sides; ``with`` keeps those of
    its left side, as its right side is an exception and no licence.
    """
    stack: list[tuple[set[str], bool]] = []
    for part in to_postfix(expression):
        if part in PRECEDENCE:
            if len(stack) < 2:
                break
            (right, choice_right), (left, choice) = stack.pop(), stack.pop()
            stack.append((left, choice) if part == "with" else (left | right, choice or choice_right or part == "or"))
        else:
            stack.append(({part} - NO_LICENSE, False))
    return (set().union(*(s[0] for s in stack)), any(s[1] for s in stack)) if stack else (set(), False)


def notice_finder(phrases: dict[str, str]):
    finder = ahocorasick.Automaton()
    for phrase in phrases:
        finder.add_word(f" {phrase} ", phrase)
    finder.add_word(TAG_WORDS, None)
    finder.make_automaton()
    return finder


def tag_finder():
    finder = ahocorasick.Automaton()
    finder.add_word(TAG, TAG)
    finder.make_automaton()
    return finder


def tag_expressions(text: str, tags) -> Iterator[str]:
    """What follows each tag marker on its line."""
    raw = text.encode()
    for end, _ in tags.iter(raw.lower().decode("latin-1")):  # one character for each byte
        yield raw[end + 1 : LINE_END.search(raw, end + 1).start()].decode()


def scan_text(text: str, finder, tags, base: dict[str, str], more: dict[str, str]):
    """Words, places of base phrases, base labels, all labels, identifiers in tags and the score of one text."""
    words = text.encode().translate(WORD_BYTES).split()
    line = (b" " + b" ".join(words) + b" ").decode("latin-1")
    places, further, seen, counted = [], {}, 0, 0
    has_tags = False
    for end, phrase in finder.iter(line):
        if phrase is None:
            has_tags = True
            continue
        start = end - len(phrase) - 1
        if phrase in base:
            if start < seen:  # a longer phrase may start before one that has ended
                seen = counted = 0
            counted += line.count(" ", seen, start)
            seen = start
            places.append({"word": counted, "label": base[phrase]})
        else:
            further[start] = more[phrase]  # of those with one start, the longest comes last
    base_labels = {p["label"] for p in places}
    identifiers, choice = set(), False
    for expression in tag_expressions(text, tags) if has_tags else ():
        named, either = named_licenses(expression)
        identifiers |= named
        choice = choice or either
    labels = base_labels.union(further.values(), map(label_of, identifiers))
    score = (0.9 if choice else 1.0) if identifiers else 0.8 if base_labels else 0.5 if labels else 0.0
    return len(words), places, sorted(base_labels), sorted(labels), sorted(identifiers), score


def _scanner(base: dict[str, str], more: dict[str, str]):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder, tags = notice_finder(more | base), tag_finder()
        place = pa.list_(pa.struct([("word", pa.int64()), ("label", pa.string())]))
        for piece in text_pieces(batches):
            rows = [scan_text(t, finder, tags, base, more) for t in texts_of(piece)]
            n, places, base_labels, labels, identifiers, score = zip(*rows)
            yield pa.record_batch({
                "doc_id": piece.column("doc_id"), "n_words": pa.array(n, pa.int64()),
                "places": pa.array(places, place), "base_labels": pa.array(base_labels, pa.list_(pa.string())),
                "labels": pa.array(labels, pa.list_(pa.string())),
                "identifiers": pa.array(identifiers, pa.list_(pa.string())), "score": pa.array(score, pa.float64())})

    return scan


def scan_licenses(documents: DataFrame, base: dict[str, str] | None = None,
                  more: dict[str, str] | None = None) -> DataFrame:
    """Licence notices and tags in every text of ``documents`` (``doc_id, text``).

    A word is a run of ASCII letters, digits and characters beyond ASCII, with
    A-Z in lower case; a phrase is found where its words follow each other,
    also across punctuation and lines.  Returns ``doc_id, n_words``, the
    ``places`` of the ``base`` phrases (number of their first word, and label),
    ``base_labels``, ``labels`` (those, and what further phrases and tags name),
    the full ``identifiers`` in tags (in lower case) and ``score``: 1 for a tag,
    0.9 for a tag that leaves a choice, 0.8 for a base phrase, 0.5 for a further
    phrase, else 0.  A null or empty text has no words, places or labels; an
    empty table gives no rows; equal rows get equal results; other columns are
    ignored.
    """
    base = BASE_PHRASES if base is None else base
    more = MORE_PHRASES if more is None else more
    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        _scanner(base, more), FOUND_SCHEMA)


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per document: how many notices it has, where the first and last stand, and its labels."""
    words = F.col("places.word")
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min(words).alias("first_word"), F.array_max(words).alias("last_word"),
        F.array_join("base_labels", ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"),
        F.array_join("identifiers", ",").alias("identifiers"), "score")
