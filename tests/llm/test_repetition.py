"""Repeated words and lines against a plain count, and the rules on them."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from monthwise.llm import repetition

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# Made up for the tests: odd texts, then random ones with repeated phrases and lines.
ODD = [None, "", " \n ", "one", "a b\na b\na b", "a b \na b", "é é é é é é é", "x" * 50_000, "\n\n\n", "the cat " * 2000,
       "# * $ % & | < >", "A b c d e a b c d e", "a\r\nb\r\na\r\n", "漢字 漢字 漢字", "1 2 3 4 5 6 1 2 3 4 5", "a b\na b\na b"]


@pytest.fixture(scope="module")
def texts():
    r = random.Random(5)
    made = [" ".join(r.choice(["a", "bb", "É", "d\n", "e", "f#"]) for _ in range(r.randrange(120))) for _ in range(150)]
    return dict(enumerate(ODD + made))


def plain_counts(text: str | None, windows) -> dict[str, int]:
    text = text or ""
    words = WORD.findall(text)
    out = {"n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": len(re.findall(r"[#*$%&|<>]", text))}
    seen, again = set(), []
    for line in text.split("\n"):
        if WORD.search(line):
            again += [line] if line in seen else []
            seen.add(line)
    out |= {"n_dup_lines": len(again), "dup_line_chars": sum(len(w) for line in again for w in WORD.findall(line))}
    for n in windows:
        found = [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]
        counts = Counter(found)
        inside = {i + k for i, w in enumerate(found) if counts[w] > 1 for k in range(n)}
        out |= {f"words_in_{n}": len(inside), f"chars_in_{n}": sum(len(words[i]) for i in inside)}
    return out


def test_counts_equal_plain_ones(spark, texts):
    df = spark.createDataFrame([(i, t, 7) for i, t in texts.items()], "doc_id long, text string, n_words int").repartition(3)
    got = {r.doc_id: r.asDict() for r in repetition.repetition(df, (5, 2, 3, 9)).collect()}
    assert got == {i: {"doc_id": i} | plain_counts(t, (2, 3, 5, 9)) for i, t in texts.items()}
    assert repetition.repetition(df.where("doc_id < 0")).count() == 0


def test_texts_that_repeat_themselves_fail(spark):
    # Made up for the test.
    story = " ".join(f"word{k}" for k in range(100))
    rows = [(1, story), (2, None), (3, "too short"), (4, story + " " + story), (5, "\n".join(f"buy now {k}" for k in range(99))),
            (6, story + "\n" + "\n".join(["so it goes"] * 60))]
    got = {r.doc_id: (r.base_failed, r.kept) for r in
           repetition.repetition_verdict(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: (False, True), 2: (True, False), 3: (True, False), 4: (True, False), 5: (False, False), 6: (True, False)}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stored_documents(spark, data_root, folder):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{data_root}/{folder}/documents.parquet").collect()}
    rows = repetition.document_repetition(spark, f"{data_root}/{folder}").collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    for r in rows:
        want = plain_counts(texts[r.doc_id], (5,))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            want["n_words"], want["word_chars"], want["n_symbols"], want["n_dup_lines"], want["words_in_5"])
        assert r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words)
        assert not (r.base_failed and r.kept)
