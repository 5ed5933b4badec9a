"""Grouping spelling variants: words one edit apart, each led back to its most frequent form.

Words one edit apart share either the first or the last half of their letters.
So every word is dealt to a few groups by its halves, and Spark sorts the words
of each group.  A group is scanned once for each of its words.  The rows of the
edit matrix, three cells wide, stay valid for as many letters as neighbouring
words share; where the shared letters are already more than one edit away, the
scan jumps over all words that begin with them.
"""

from __future__ import annotations

import os
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthwise.llm.batches import text_pieces
from monthwise.session import materialise

LETTERS = "A-Za-zÀ-ÿ"
#: Letters of a word and its occurrences from which it is looked at.
LEAST_LENGTH = 6
LEAST_COUNT = 5
#: How many times as frequent as a word its form must be.
TIMES = 5

SLICE = 1 << 20
ROWS_AT_ONCE = 1 << 16


def words_of(text: str) -> Counter:
    """The words of a text and how often each stands in it; long texts are read slice by slice."""
    word, gap, at, found = re.compile(f"[{LETTERS}]+"), re.compile(f"[^{LETTERS}]"), 0, Counter()
    while at < len(text):
        cut = gap.search(text, at + SLICE)
        end = cut.start() if cut else len(text)
        found.update(word.findall(text, at, end))
        at = end
    return found


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in text_pieces(batches):
        texts = pc.fill_null(pc.ascii_lower(piece.column("text")), "").to_pylist()
        ids, words, counts = [], [], []
        for doc_id, text in zip(piece.column("doc_id").to_pylist(), texts):
            found = words_of(text)
            ids += [doc_id] * len(found)
            words += found.keys()
            counts += found.values()
        yield pa.record_batch({"doc_id": pa.array(ids, pa.int64()), "word": pa.array(words, pa.string()),
                               "n": pa.array(counts, pa.int64())})


def document_words(documents: DataFrame) -> DataFrame:
    """``doc_id, word, n``: the words of every text of ``documents`` (``doc_id, text``) and how often each stands in it.

    A word is an unbroken run of the letters A-Z, a-z and those from U+00C0 to
    U+00FF, with A-Z in lower case.  Null and empty texts have none.
    """
    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        _count_words, "doc_id long, word string, n long")


def near_pairs(words: list[str]) -> Iterator[tuple[int, int]]:
    """Positions i < j of all words one edit apart in a sorted list of different words."""
    common = [0] + [len(os.path.commonprefix(pair)) for pair in zip(words, words[1:])]
    for i, word in enumerate(words):
        padded = word + "\0\0\0"
        # Row d has the edits between the first d letters of a scanned word and the first d - 1, d and d + 1 of this one.
        rows = [(2, 0, 1)] + [(1, 0, 1)] * (len(word) + 3)
        known, at = len(word), i + 1  # so many rows hold for the word scanned last
        while at < len(words):
            other = words[at]
            depth = min(known, common[at])
            a, b, c = rows[depth]
            while depth < len(other) and (a < 2 or b < 2 or c < 2):
                letter = other[depth]
                a = min(b + 1, a + (letter != padded[depth - 1]))
                b = min(b + (letter != padded[depth]), c + 1, a + 1)
                c = min(c + (letter != padded[depth + 1]), b + 1)
                depth += 1
                rows[depth] = a, b, c
            known = depth
            if a > 1 and b > 1 and c > 1:  # so is every word that begins with these letters
                at = bisect_left(words, other[:depth] + chr(0x10FFFF), at + 1)
                continue
            if abs(len(other) - len(word)) < 2 and (a, b, c)[len(word) - len(other) + 1] == 1:
                yield i, at
            at += 1


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Both directions of every pair of near words, from groups that follow each other in order of their words."""
    found: list[tuple[str, str, int]] = []

    def batch() -> pa.RecordBatch:
        words, others, counts = zip(*found) if found else ((), (), ())
        return pa.record_batch({"word": pa.array(words, pa.string()), "near": pa.array(others, pa.string()),
                                "n": pa.array(counts, pa.int64())})

    rows = (row for b in batches for row in zip(*(b.column(c).to_pylist() for c in ("size", "back", "half", "view", "n"))))
    for (size, back, _), group in groupby(rows, key=itemgetter(0, 1, 2)):
        views, counts = zip(*(row[3:] for row in group))
        words = [v[::-1] for v in views] if back else views
        front = -(-size // 2)
        for i, j in near_pairs(views):
            if max(len(words[i]), len(words[j])) != size or back and words[i][:front] == words[j][:front]:
                continue  # another group has this pair
            found += (words[i], words[j], counts[j]), (words[j], words[i], counts[i])
        if len(found) >= ROWS_AT_ONCE:
            yield batch()
            found.clear()
    yield batch()


def near_words(vocabulary: DataFrame) -> DataFrame:
    """``word, near, n``: every two words of ``vocabulary`` (``word, n``, no word twice) that one edit turns into each other.

    An edit inserts, deletes or replaces one code point.  Each pair comes in both
    directions; ``n`` belongs to ``near``.
    """
    word, size = F.col("word"), F.col("size")
    front, back = F.ceil(size / 2).cast("int"), F.floor(size / 2).cast("int")
    halves = F.array(F.struct(F.lit(False).alias("back"), F.substring(word, F.lit(1), front).alias("half"), word.alias("view")),
                     F.struct(F.lit(True).alias("back"), F.reverse(F.right(word, back)).alias("half"), F.reverse(word).alias("view")))
    # A pair meets in the groups of the longer word's length.
    dealt = (vocabulary.withColumn("size", F.explode(F.array(F.length(word), F.length(word) + 1)))
             .select("n", "size", F.inline(halves)))
    keys = ["size", "back", "half"]
    return dealt.repartition(*keys).sortWithinPartitions(*keys, "view").mapInArrow(_scan, "word string, near string, n long")


def spelling_variants(words: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT,
                      times: int = TIMES) -> DataFrame:
    """Every frequent word of ``words`` (``word, n``; a word may have several rows) with the form it is a variant of.

    Words count if they have ``least_length`` code points and ``least_count``
    occurrences in all.  A word's ``form`` is the most frequent of the words one
    edit away (of equally frequent ones the first in code-point order), if it is
    at least ``times`` as frequent; else null.  ``root`` is where forms of forms
    lead to, or the word itself.  Returns ``word, form, root, n, n_near`` (number
    of words one edit away) and ``form_n``.  Rows with a null word or count are
    ignored, as are other columns; an empty table gives no rows.
    """
    vocabulary = materialise(words.where(F.length("word") >= least_length).groupBy("word").agg(F.sum("n").alias("n"))
                             .where(F.col("n") >= least_count))
    # The most frequent near word, the smallest of several.
    best = near_words(vocabulary).groupBy("word").agg(
        F.count("near").alias("n_near"), F.min(F.struct((-F.col("n")).alias("less"), "near")).alias("best"))
    is_form = -F.col("best.less") >= times * F.col("n")
    found = materialise(vocabulary.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("best.near")).alias("form"),
        F.when(is_form, -F.col("best.less")).alias("form_n")))
    # Every step doubles how far roots reach; a chain is short, as its words grow more frequent by ``times``.
    roots = found.where(F.col("form").isNotNull()).select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        stepped = materialise(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"))
        roots = stepped.drop("next")
        if stepped.where(F.col("next").isNotNull()).isEmpty():
            break
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
