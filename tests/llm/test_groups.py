"""Operators that compare rows with each other, against brute force."""

from __future__ import annotations

import random
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from monthwise.llm import close_vectors, graph_search, repeats, similar
from monthwise.llm.components import connected_components
from monthwise.llm.dealing import DEALT_SCHEMA, deal_hashes


def components(ids, links):
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {i: find(i) for i in ids}


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: near copies by changed words, shared passages, and odd ones."""
    r = random.Random(3)
    words = [f"w{k}" for k in range(400)] + ["É", "ß"]
    base = [[r.choice(words) for _ in range(r.randrange(5, 120))] for _ in range(12)]
    out = [None, "", "  ", "One two", "one TWO", "one two three", "a b c d", "x" * 300, "x" * 200]
    for _ in range(120):
        own = list(r.choice(base))
        for _ in range(r.randrange(6)):
            own[r.randrange(len(own))] = r.choice(words)
        if r.random() < 0.3:
            own += r.choice(base)[:30]
        out.append(" ".join(own))
    return {3 * i + 1: t for i, t in enumerate(out)}


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, "x", 0) for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, spans string, n_shingles int").repartition(5)


def test_components(spark):
    r = random.Random(1)
    links = [(r.randrange(80), r.randrange(80)) for _ in range(50)] + [(k, k + 1) for k in range(100, 160)]
    df = spark.createDataFrame([*links, (None, 1)], "a long, b long")
    got = {x.id: x.component for x in connected_components(df).collect()}
    assert got == components({i for link in links for i in link}, links)


@pytest.mark.parametrize("words,percent,unit", [(4, 85, 500), (5, 80, 3)])
def test_similar_documents_equal_all_pairs(documents, texts, monkeypatch, words, percent, unit):
    monkeypatch.setattr(similar.links_between, "__defaults__", (unit,))
    sets = {}
    for i, t in texts.items():
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(w[k : k + words]) for k in range(max(len(w) - words + 1, 1 if w else 0))}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    want = components(sets, links)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar.similar_documents(documents, words, percent).collect()}
    assert got == {i: (len(sets[i]), want[i]) for i in sets}


def test_dealt_bytes_follow_the_hashes_not_the_ranges(documents):
    def dealt(ranges):
        rows = documents.select("doc_id", "text").mapInArrow(deal_hashes(similar._describe(5), ranges), DEALT_SCHEMA)
        sizes = sum(F.coalesce(F.length(c), F.lit(0)) for c in ("hashes", "owners", "kinds", "doc_ids", "about"))
        return rows.agg(F.sum(sizes)).first()[0]

    assert dealt(20_000) < 2.4 * dealt(2)


def test_no_near_copies_among_no_documents(documents):
    assert similar.similar_documents(documents.where("doc_id < 0")).count() == 0
    kept = similar.without_near_copies(documents)
    assert kept.columns == documents.columns


def test_repeats_equal_a_plain_search(documents, texts):
    first, want = {}, {}
    for i, t in sorted(texts.items()):
        raw = (t or "").encode()
        gone = np.zeros(len(raw), bool)
        for p in range(len(raw) - 49):
            if first.setdefault(raw[p : p + 50], i) < i:
                gone[p : p + 50] = True
        want[i] = (np.frombuffer(raw, np.uint8)[~gone].tobytes(), len(raw), gone.sum(), len(re.findall(rb"\x01+", gone.tobytes())))
    got = {r.doc_id: (r.kept, r.n_bytes, r.n_removed, r.n_spans) for r in repeats.cut_repeats(documents).collect()}
    assert {i: (bytes(g[0]), *g[1:]) for i, g in got.items()} == want
    assert repeats.cut_repeats(documents.where("doc_id < 0")).count() == 0
    cut = repeats.without_repeats(documents)
    assert cut.columns == documents.columns
    assert {r.doc_id: r.text for r in cut.collect()} == {i: w[0].decode("utf-8", "ignore") for i, w in want.items()}


def test_suffixes_and_common_prefixes():
    for text in (b"banana" * 9, b"", b"aaaa", bytes(random.Random(2).choices(b"ab", k=500))):
        array = np.frombuffer(text, np.uint8)
        order = repeats.suffix_order(array) if text else np.empty(0, int)
        assert [text[k:] for k in order] == sorted(text[k:] for k in range(len(text)))
        if text:
            shared = repeats.common_prefixes(array, order, 20)
            for k in range(1, len(order)):
                a, b = text[order[k - 1] :], text[order[k] :]
                n = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
                assert shared[k] == min(n, 20)


@pytest.fixture(scope="module")
def vectors(spark):
    """Made-up vectors: clusters, copies, scaled copies, and ones without a direction."""
    r = np.random.default_rng(5)
    centers = r.normal(size=(15, 8))
    rows = [c * s + r.normal(size=8) * 0.15 for c in centers for s in (1, 2, 0.5) for _ in range(8)]
    rows += rows[:40]
    odd = [None, [], [0.0] * 8, [1.0] * 7 + [None], [float("nan")] * 8, [float("inf")] + [1.0] * 7]
    table = [*map(np.ndarray.tolist, rows), *odd]
    return spark.createDataFrame([(2 * i, v, 1) for i, v in enumerate(table)], "vec_id long, embedding array<double>, score int"), rows


@pytest.mark.parametrize("block", [4096, 50])
def test_close_vectors_equal_all_pairs(vectors, block):
    df, rows = vectors
    unit = np.array(rows) / np.linalg.norm(rows, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    want = components(range(0, 2 * len(rows) + 12, 2), [(2 * int(a), 2 * int(b)) for a, b in zip(*np.nonzero(linked))])
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in close_vectors.close_vectors(df, block_points=block).collect()}
    counts = [*linked.sum(axis=1).tolist(), *[0] * 6]
    assert got == {i: (counts[i // 2], c, c == i) for i, c in want.items()}
    assert close_vectors.close_vectors(df.where("vec_id < 0")).count() == 0


def test_nearest_vectors_find_nearly_all(vectors):
    df, rows = vectors
    rows = np.array(rows)
    hits = 0
    asked = df.where(F.col("vec_id") % 20 == 0)
    got = graph_search.nearest_vectors(df, asked, k=5, shard_vectors=100).toPandas()
    for query in range(0, len(rows), 10):
        own = got[got.query_id == 2 * query].sort_values("rank")
        scores = rows @ rows[query]
        assert own["rank"].tolist() == [1, 2, 3, 4, 5]
        assert np.allclose(own.score, scores[own.vec_id // 2], rtol=1e-12)
        scores[query] = -np.inf
        best = np.lexsort((np.arange(len(rows)), -scores))[:5]
        hits += len(set(best) & set(own.vec_id // 2))
    assert hits >= 0.9 * 5 * len(range(0, len(rows), 10))
    few = df.where("vec_id < 6")
    assert graph_search.nearest_vectors(few, few, k=5).count() == 6
    assert graph_search.nearest_vectors(df.where("vec_id < 0"), asked, k=5).count() == 0


def test_graph_of_far_groups_is_quickly_built_and_finds_all():
    random = np.random.default_rng(3)
    rows = np.repeat(random.normal(size=(40, 64)), 100, axis=0) + 0.02 * random.normal(size=(4000, 64))
    points = np.concatenate([random.permutation(rows) / 20, np.zeros((4000, 1))], axis=1)
    began = time.process_time()
    graph = graph_search.build_graph(points)
    assert time.process_time() - began < 30  # about 2 seconds; a walk for each point takes over a minute
    found, _ = graph_search.beam_search(points, graph, points[:200], 160)
    far = ((points[:200, None] - points) ** 2).sum(axis=2)
    hits = sum(len(set(a) & set(b)) for a, b in zip(found[:, :20], np.argsort(far, axis=1)[:, :20]))
    assert hits >= 0.95 * 20 * 200


@pytest.mark.parametrize("longest", [1e4, 1e20])
def test_one_long_vector_does_not_hide_the_others(spark, longest):
    random = np.random.default_rng(5)
    rows = random.normal(size=(1500, 8))
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    rows[7] *= longest
    df = spark.createDataFrame([(k, r.tolist()) for k, r in enumerate(rows)], "vec_id long, embedding array<double>")
    got = graph_search.nearest_vectors(df, df.where("vec_id % 100 = 0"), k=5).toPandas()
    hits = 0
    for query in range(0, 1500, 100):
        scores = rows @ rows[query]
        scores[query] = -np.inf
        hits += len(set(np.argsort(-scores)[:5]) & set(got[got.query_id == query].vec_id))
    assert hits >= 0.95 * 5 * 15
