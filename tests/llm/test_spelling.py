"""Words, near words and their forms against plain versions."""

from __future__ import annotations

import random
import re
from collections import Counter

from monthwise.llm import spelling


def near(a: str, b: str) -> bool:
    """Whether exactly one inserted, deleted or replaced code point turns ``a`` into ``b``."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def expected(counts: dict[str, int], times: int = 5) -> set[tuple]:
    form, rows = {}, set()
    close = {w: [x for x in counts if near(w, x)] for w in counts}
    for w, n in counts.items():
        best = min(close[w], key=lambda x: (-counts[x], x), default=None)
        form[w] = best if best is not None and counts[best] >= times * n else None
    for w, n in counts.items():
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, n, len(close[w]), counts.get(form[w])))
    return rows


def made_words(r: random.Random) -> dict[str, int]:
    """Made up for the test: words of few letters, so that many are near each other."""
    words = {"".join(r.choice("abé") for _ in range(r.choice([1, 2, 3, 6, 6, 7, 7, 8, 9]))) for _ in range(700)}
    return {w: r.choice([1, 2, 5, 9, 30, 200, 2000, 10**6]) for w in words} | {"aaaaaaaaaaaa" * 20: 7, "aaaaaaaaaaaa" * 20 + "b": 99}


def test_scan_finds_all_near_pairs():
    r = random.Random(1)
    for letters, longest in (("ab", 7), ("abc", 5), ("aé😀z", 4)):
        for _ in range(40):
            words = sorted({"".join(r.choice(letters) for _ in range(r.randrange(1, longest))) for _ in range(60)})
            got = list(spelling.near_pairs(words))
            assert len(got) == len(set(got))
            assert set(got) == {(i, j) for j in range(len(words)) for i in range(j) if near(words[i], words[j])}


def test_variants_equal_brute_force(spark):
    counts = made_words(random.Random(2))
    rows = [(w, n // 2, "x") for w, n in counts.items()] + [(w, n - n // 2, "y") for w, n in counts.items()] + [(None, 9, "z")]
    df = spark.createDataFrame(rows, "word string, n long, form string").repartition(5)
    for length, count in ((6, 5), (1, 1)):
        got = [tuple(r) for r in spelling.spelling_variants(df, length, count).collect()]
        assert len(got) == len(set(got))
        assert set(got) == expected({w: n for w, n in counts.items() if len(w) >= length and n >= count})
    assert spelling.spelling_variants(df.where("n < 0")).count() == 0


def test_words_of_texts(spark, monkeypatch):
    # Made up for the test: odd texts.
    texts = [None, "", "One one ONE two-three", "É é Ünï ßŸ ÿ", "a1b2c", "x" * 40_000 + " Y", "漢字 abc漢def", "ab " * 5000]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    want = {(i, w, n) for i, t in enumerate(texts)
            for w, n in Counter(re.findall("[A-Za-zÀ-ÿ]+", (t or "").translate(lower))).items()}
    assert {tuple(r) for r in spelling.document_words(df).collect()} == want
    monkeypatch.setattr(spelling, "SLICE", 7)
    assert {(i, w, n) for i, t in enumerate(texts) for w, n in spelling.words_of((t or "").translate(lower)).items()} == want
