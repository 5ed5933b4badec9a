"""The jobs over the stored tables, column by column, against plain versions."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest

import corpus_pipeline
from monthwise.llm import close_vectors, graph_search, licenses, packing, pieces, quality, repeats, similar
from tests.llm.test_groups import components


def sha256(raw: bytes) -> str:
    return hashlib.sha256(raw).hexdigest()


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def folder(request, data_root) -> str:
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def texts(spark, folder) -> dict[int, str]:
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}


def words_of(pattern: str, text: str) -> list[str]:
    return re.findall(pattern, re.sub("[A-Z]+", lambda m: m[0].lower(), text))


def test_packed_documents(spark, folder, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(packing.word_tokenizer())
    rows, sequences, done = packing.packed_documents(spark, folder).collect(), defaultdict(list), defaultdict(int)
    ids = {i: np.array([*tokenizer.encode(t, add_special_tokens=False).ids, 2], "<u4") for i, t in texts.items()}
    for r in sorted(rows, key=lambda r: r.start):
        own = ids[r.doc_id]
        assert (r.start, r.doc_tokens) == (done[r.doc_id], len(own))
        assert r.ids_crc32 == zlib.crc32(own[r.start : r.start + r.length].tobytes())
        done[r.doc_id] += r.length
        sequences[r.sequence_id].append((r.offset, r.length))
    assert done == {i: len(own) for i, own in ids.items()}
    for parts in map(sorted, sequences.values()):
        ends = np.cumsum([n for _, n in parts]).tolist()
        assert [at for at, _ in parts] == [0, *ends[:-1]] and ends[-1] <= 4096


def test_piece_digests(spark, folder, texts):
    from sentencepiece import SentencePieceProcessor

    library, want = SentencePieceProcessor(model_file=pieces.piece_model()), {}
    for i, t in texts.items():
        ids = library.encode(t)
        want[i] = (len(ids), sha256(",".join(map(str, ids)).encode()), sha256(library.decode(ids).encode()))
    got = {r.doc_id: (r.n_tokens, r.ids_sha256, r.decoded_sha256) for r in pieces.piece_digests(spark, folder).collect()}
    assert got == want


def test_document_repeats(spark, folder, texts):
    first, want = {}, {}
    for i, t in sorted(texts.items()):
        raw = t.encode()
        gone = bytearray(len(raw))
        for p in range(len(raw) - 49):
            if first.setdefault(hash(raw[p : p + 50]), i) < i:
                gone[p : p + 50] = b"\1" * 50
        kept = bytes(b for b, g in zip(raw, gone) if not g)
        want[i] = (len(raw), sum(gone), len(re.findall(b"\1+", gone)), sha256(kept))
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in repeats.document_repeats(spark, folder).collect()}
    assert got == want


def test_license_report(spark, folder, texts):
    want = {}
    for i, t in texts.items():
        words = words_of("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", t)
        places = [(k, label) for phrase, label in licenses.BASE_PHRASES.items() for k in range(len(words))
                  if words[k : k + len(phrase.split())] == phrase.split()]
        starts = [k for k, _ in places]
        want[i] = (len(words), len(places), min(starts, default=None), max(starts, default=None),
                   ",".join(sorted({label for _, label in places})))
    rows = licenses.license_report(spark, folder).collect()
    assert {r.doc_id: (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in rows} == want
    for r in rows:
        labels = r.labels.split(",") if r.labels else []
        assert labels == sorted({*labels, *filter(None, r.base_labels.split(","))}) and 0 <= r.score <= 1


def test_document_groups(spark, folder, texts):
    sets, holders, links = {}, defaultdict(list), []
    for i, t in texts.items():
        w = words_of(r"[^\x20\x09-\x0D]+", t)
        sets[i] = {tuple(w[k : k + 4]) for k in range(max(len(w) - 3, 1 if w else 0))}
        shared = defaultdict(int)
        for s in sets[i]:
            for j in holders[s]:
                shared[j] += 1
            holders[s].append(i)
        links += [(i, j) for j, n in shared.items() if 100 * n >= 85 * (len(sets[i]) + len(sets[j]) - n)]
    want = components(texts, links)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar.document_groups(spark, folder).collect()}
    assert got == {i: (len(s), want[i]) for i, s in sets.items()}


@pytest.fixture(scope="module")
def vectors(spark, folder) -> tuple[list[int], list[int], np.ndarray]:
    """All ids, those of the vectors with a direction, and these vectors."""
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").sort("vec_id").collect()
    usable = [r for r in rows if r.embedding and None not in r.embedding and np.isfinite(r.embedding).all() and any(r.embedding)]
    return [r.vec_id for r in rows], [r.vec_id for r in usable], np.array([r.embedding for r in usable], float)


def test_embedding_groups(spark, folder, vectors):
    every, ids, rows = vectors
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    root = components(every, [(ids[a], ids[b]) for a, b in zip(*np.nonzero(linked))])
    counts = dict.fromkeys(every, 0) | dict(zip(ids, linked.sum(axis=1).tolist()))
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in close_vectors.embedding_groups(spark, folder).collect()}
    assert got == {i: (counts[i], root[i], root[i] == i) for i in every}


def test_embedding_neighbours(spark, folder, vectors):
    _, ids, rows = vectors
    got, hits, wanted = graph_search.embedding_neighbours(spark, folder).toPandas(), 0, 0
    at = {i: k for k, i in enumerate(ids)}
    asked = [i for i in ids if i % 20 == 0]
    assert set(got.query_id) == set(asked)
    for query, own in got.sort_values("rank").groupby("query_id"):
        scores = rows @ rows[at[query]]
        assert own["rank"].tolist() == list(range(1, min(20, len(ids) - 1) + 1)) and query not in set(own.vec_id)
        assert np.allclose(own.score, scores[[at[i] for i in own.vec_id]], rtol=1e-12, atol=1e-12)
        assert own.sort_values(["score", "vec_id"], ascending=[False, True]).vec_id.tolist() == own.vec_id.tolist()
        scores[at[query]] = -np.inf
        best = np.lexsort((ids, -scores))[: len(own)]
        hits, wanted = hits + len({ids[k] for k in best} & set(own.vec_id)), wanted + len(own)
    assert hits >= 0.9 * wanted


def test_no_documents(spark, data_root, scratch):
    for table in ("documents", "labels"):
        spark.read.parquet(f"{data_root}/sf0.001/{table}.parquet").where("doc_id < 0").write.parquet(f"{scratch}/{table}.parquet")
    assert quality.document_quality(spark, scratch).count() == 0
    assert corpus_pipeline.run(spark, scratch).count() == 0
