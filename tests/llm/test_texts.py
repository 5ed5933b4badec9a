"""Operators that work on one text at a time, against plain versions and the tokenizer libraries."""

from __future__ import annotations

import re
import time
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from monthwise.llm import articles, licenses, packing, pieces, quality, token_counts

# Made up for the tests: odd texts that each operator must take.
ODD = [None, "", " ", "one", "Two words. And more!", "é ́ ﬁ 漢字 😀  x", "tab\tline\r\nend\x00", "a" * 5000, "  two  blanks ▁ ",
       "<|endoftext|> it's", "ΑΣ ΣΑΣ. İ", "Two words. And more!", "x y " * 3000, "1,000.50 (a) [b] {c}\n\n\n"]


@pytest.fixture(scope="module")
def odd(spark):
    """The odd texts, with further columns named like those that the operators return."""
    rows = [(i, t, "x", 1) for i, t in enumerate(ODD)]
    return spark.createDataFrame(rows, "doc_id long, text string, score string, n_tokens int").repartition(3)


def empty(df):
    return df.where("doc_id < 0")


def test_packed_pieces_hold_every_id_once(spark, odd):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(packing.word_tokenizer())
    want = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for i, t in enumerate(ODD)}
    rows = packing.pack_documents(odd, packing.word_tokenizer(), size=64).collect()
    got, sequences = defaultdict(list), defaultdict(list)
    for r in sorted(rows, key=lambda r: r.start):
        ids = np.frombuffer(r.token_ids, "<u4").tolist()
        assert (r.start, r.length, r.doc_tokens) == (len(got[r.doc_id]), len(ids), len(want[r.doc_id]))
        got[r.doc_id] += ids
        sequences[r.sequence_id].append((r.offset, r.length))
    assert got == want
    for parts in sequences.values():
        parts.sort()
        assert [p[0] for p in parts] == [sum(q[1] for q in parts[:k]) for k in range(len(parts))]
        assert sum(p[1] for p in parts) <= 64
    assert packing.pack_documents(empty(odd), packing.word_tokenizer()).count() == 0


def test_cuts_cost_no_more_than_any_others():
    positions, penalties, size = [0, 3, 5, 9, 10, 14, 16, 21, 22], [0, 0, 2, 0, 5, 0, 2, 0, 0], 8

    def cheapest(i):
        if i == len(positions) - 1:
            return 0
        return min(size - positions[j] + positions[i] + penalties[j] + cheapest(j)
                   for j in range(i + 1, len(positions)) if positions[j] - positions[i] <= size)

    cuts = [0, *packing.choose_cuts(positions, penalties, size)]
    cost = sum(size - positions[b] + positions[a] + penalties[b] for a, b in zip(cuts, cuts[1:]))
    assert cuts[-1] == len(positions) - 1 and cost == cheapest(0)


def test_packing_pads_little(spark, data_root):
    got = packing.packed_documents(spark, f"{data_root}/sf0.01").groupBy("sequence_id").agg(F.sum("length").alias("n")).toPandas().n
    padded = got.map(lambda n: n if n & (n - 1) == 0 else 4096)
    assert padded.sum() < 1.01 * got.sum()


def test_pieces_equal_the_library(spark, odd, data_root):
    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_file=pieces.piece_model())
    stored = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    for table in (odd, stored):
        texts = {r.doc_id: r.text or "" for r in table.select("doc_id", "text").collect()}
        for r in pieces.encode_documents(table, pieces.piece_model()).collect():
            assert r.token_ids == library.encode(texts[r.doc_id])
            assert r.decoded == library.decode(r.token_ids)
    assert pieces.encode_documents(empty(odd), pieces.piece_model()).count() == 0


def test_long_words_take_linear_time():
    from sentencepiece import SentencePieceProcessor

    encoder = pieces.PieceEncoder(pieces.piece_model())
    library = SentencePieceProcessor(model_file=pieces.piece_model())
    text = "".join(np.random.default_rng(6).choice(list("eta"), 1_000_000))
    start = time.process_time()
    ids = np.frombuffer(encoder.encode(text), np.int32).tolist()
    assert time.process_time() - start < 15 and ids == library.encode(text)
    assert len(encoder) == 0  # long words are not kept


def test_sections_add_up_to_the_whole_text(spark, odd):
    encoding, _ = token_counts.load_encoding(token_counts.byte_ranks())
    for rule in token_counts.RULES:
        rows = token_counts.section_tokens(odd, token_counts.byte_ranks(), rule).toPandas()
        totals = rows.groupby("doc_id").agg({"n_tokens": "sum", "n_chars": "sum", "section": "count"})
        for i, text in enumerate(ODD):
            text = text or ""
            assert totals.n_tokens[i] == len(encoding.texts.encode_ordinary(text))
            assert totals.n_chars[i] == len(text)
            assert totals.section[i] == max(len(re.findall(r"[^\n]*\n|[^\n]+$", text)), 1)
    assert token_counts.section_tokens(empty(odd), token_counts.byte_ranks()).count() == 0


def test_long_white_space_changes_no_ids():
    encoding, sizes = token_counts.load_encoding(token_counts.byte_ranks())
    random, short = np.random.default_rng(3), token_counts.WholeTexts(encoding.texts._mergeable_ranks, longest_run=3)
    for _ in range(2000):
        text = "".join(random.choice([" ", "\n", "\t", "\u3000", "\x1c", "\u200b", "a", "'s", "é", "1", "!"], 12, p=[.25, .2, .1, .05] + [.4 / 7] * 7))
        assert short.encode(text).tolist() == encoding.texts.encode_ordinary(text)
    for text in (" " * 3_000_000, "a" + "\n" * 3_000_000 + "b"):
        assert sizes[encoding.encode(text)].sum() == len(text)


def test_sections_own_their_tokens(spark):
    encoding, sizes = token_counts.load_encoding(token_counts.byte_ranks())
    random = np.random.default_rng(4)
    texts = ["".join(random.choice(["word", " ", "\n", "\n", "é", "!"], 30)) for _ in range(150)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for rule in token_counts.RULES:
        want = {}
        for i, text in enumerate(texts):
            lines = text.encode().splitlines(keepends=True)
            line_of = [k for k, line in enumerate(lines) for _ in line]  # of every byte
            counts, at = [0] * max(len(lines), 1), 0
            for size in sizes[encoding.texts.encode_ordinary(text)].tolist():
                own = line_of[at : at + size]
                counts[{"first": own[0], "last": own[-1], "most": max(own, key=lambda k: (own.count(k), -k))}[rule]] += 1
                at += size
            want |= {(i, k): n for k, n in enumerate(counts)}
        assert {(r.doc_id, r.section): r.n_tokens for r in token_counts.section_tokens(df, token_counts.byte_ranks(), rule).collect()} == want


@pytest.mark.parametrize("rule,owner", [("first", 0), ("last", 1), ("most", 1)])
def test_a_crossing_token_counts_once_by_the_rule(rule, owner):
    tokens, shared = token_counts.allocate(np.array([2, 7, 9]), np.array([0, 4]), rule)  # the second covers 2 to 7
    assert tokens.tolist() == [[2, 1], [1, 2]][owner] and shared.tolist() == [[1, 0], [0, 1]][owner]


def test_license_places_equal_a_plain_search(spark, odd, data_root):
    texts = spark.createDataFrame([
        (100, "Apache License, apache-license! GNU General\nPublic License v3; mit  license CC BY", "", 0),
        (101, "SPDX-License-Identifier: (MIT OR Apache-2.0) AND GPL-2.0-only WITH Classpath-exception-2.0", "", 0),
        (102, "limit license; cc byte", "", 0)], odd.schema)
    rows = {r.doc_id: r for r in licenses.scan_licenses(odd.unionAll(texts)).collect()}
    for r in odd.unionAll(texts).collect():
        lower = re.sub("[A-Z]+", lambda m: m[0].lower(), r.text or "")
        words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lower)
        places = sorted((k, label) for phrase, label in licenses.BASE_PHRASES.items() for k in range(len(words))
                        if words[k : k + len(phrase.split())] == phrase.split())
        assert rows[r.doc_id].n_words == len(words)
        assert sorted((p.word, p.label) for p in rows[r.doc_id].places) == places
        assert set(rows[r.doc_id].base_labels) <= set(rows[r.doc_id].labels)
    assert rows[101].labels == ["apache", "gpl", "mit"] and rows[101].score == 0.9
    assert licenses.scan_licenses(empty(odd)).count() == 0


def test_tags_name_any_license(spark):
    # Made-up tags.
    tags = {"ISC": "isc", "EPL-2.0+ */": "epl-2.0", "0BSD": "0bsd", "(Zlib OR MIT)": "mit,zlib", "Unlicense": "unlicense",
            "LicenseRef-x": "licenseref-x", "GPL-2.0-only WITH Some-exception": "gpl", "NONE": "", "": ""}
    rows = [(k, f"é İ\n©SPDX-License-Identifier: {tag}\r\nnext line") for k, tag in enumerate(tags)]
    got = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).sort("doc_id").collect()
    assert [",".join(r.labels) for r in got] == list(tags.values())
    assert [r.score for r in got] == [1.0, 1.0, 1.0, 0.9, 1.0, 1.0, 1.0, 0.0, 0.0]


def test_terms_of_a_license_are_kept_apart(spark):
    # Made-up notices.
    texts = {
        "SPDX-License-Identifier: CC-BY-4.0": ("cc-by", "cc-by-4.0"),
        "SPDX-License-Identifier: CC-BY-NC-ND-4.0": ("cc-by,cc-by-nc-nd", "cc-by-nc-nd-4.0"),
        "SPDX-License-Identifier: GPL-2.0-only OR MITNFA": ("gpl,mitnfa", "gpl-2.0-only,mitnfa"),
        "Creative Commons Attribution 4.0": ("cc-by", ""),
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0": ("cc-by-nc-sa", ""),
        "under CC BY-NC-ND": ("cc-by,cc-by-nc-nd", ""),
        "Permission is hereby granted, free of charge, to any person\nobtaining a copy of": ("mit", ""),
    }
    rows = [(k, t) for k, t in enumerate(texts)]
    got = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).sort("doc_id").collect()
    assert [(",".join(r.labels), ",".join(r.identifiers)) for r in got] == list(texts.values())


@pytest.mark.parametrize("text,postfix", [
    ("mit or apache-2.0 and bsd-3-clause", ["mit", "apache-2.0", "bsd-3-clause", "and", "or"]),
    ("(mit or apache-2.0) and gpl-2.0 with x", ["mit", "apache-2.0", "or", "gpl-2.0", "x", "with", "and"]),
    ("mit */ rest", ["mit"]), ("or mit", []), ("mit and", ["mit"]), ("((mit", ["mit"]), ("", [])])
def test_license_expressions(text, postfix):
    assert licenses.to_postfix(text) == postfix


PAGE = """<html><head><title>T</title><style>p{}</style></head><body class=has-sidebar><header>Top</header>
<nav><ul><li>Home<li>About</ul></nav><div class="cookie-notice">We use cookies</div>
<article><header><h1>A &amp; B</h1></header><p>One  <b>two</b>three<br>four<p>Five &eacute;&nbsp;six
<script>if (a < b) "</p>"</script><form>Name <input></form><div class='ad'>Buy</div><ul><li>x<li>y</ul>
<section id="comments"><p>First!</p></section></article><aside>More</aside><footer>End</footer></body></html>"""


def test_article_text(spark):
    # Made-up pages: one with all kinds of boilerplate, ten of a site without an article element.
    site = [(10 + k, "https://site.example/x", f"<div><div class=top>Our site</div><p>Text {k} is new</p></div>") for k in range(10)]
    rows = [(1, "https://a.example/", PAGE), (2, None, None), (3, "", "<p>un<closed"), (4, "https://a.example/", PAGE), *site]
    df = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, text string")
    got = {r.page_id: r.text for r in articles.extract_articles(df).collect()}
    assert got[1] == got[4] == "A & B\nOne twothree four\nFive é six\nx\ny"
    assert got[2] == "" and got[3] == "un"
    assert [got[10 + k] for k in range(10)] == [f"Text {k} is new" for k in range(10)]
    assert articles.extract_articles(df.where("page_id < 0")).count() == 0


def article_texts(spark, pages):
    """Texts of made-up pages of one site, in their order."""
    rows = [(k, "https://site.example/x", page) for k, page in enumerate(pages)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    return [r.text for r in articles.extract_articles(df).sort("page_id").collect()]


STORY = "The harbour was quiet that morning, and the boats lay still. " * 4


@pytest.mark.parametrize("names", ["elementor-widget elementor-widget-text-editor", "has-sidebar content", "notice-board", "social-science",
                                   "widget", "newsletter"])
def test_names_do_not_hide_the_story(names):
    for page in (f"<body><div class='{names}'><p>{STORY}</p></div></body>", f"<main><div class='{names}'><p>{STORY}</p></div></main>",
                 f"<body><div class='{names}'><p>{STORY}</p></div><div class=footer-links>Us</div></body>"):
        assert articles.read_page(page).main_text() == STORY.strip()
    several = "".join(f"<div class='elementor-widget text-editor'><p>{STORY}</p></div>" for _ in range(5))
    assert articles.read_page(several).main_text() == "\n".join([STORY.strip()] * 5)


@pytest.mark.parametrize("names", ["comment-list", "reader-comments", "sidebar", "newsletter-signup", "cookie-notice", "ad-slot"])
def test_boilerplate_inside_articles_goes(names):
    page = f"<article><h1>Title</h1><p>{STORY}</p><div class={names}>Other words</div></article>"
    assert articles.read_page(page).main_text() == f"Title\n{STORY.strip()}"
    long = f"<article><p>Short news</p><div class=comments>{STORY}</div></article>"
    assert articles.read_page(long).main_text() == "Short news"


def test_title_and_lead_before_the_article_stay():
    story = STORY.strip()
    page = f"<div>Up</div><main><h1>Title</h1><p>Lead</p><article><p>{STORY}</p></article><p>By A</p></main><div>Down</div>"
    assert articles.read_page(page).main_text() == f"Title\nLead\n{story}\nBy A"
    page = f"<div>Up</div><h1>Title</h1><p>Lead</p><article><p>{STORY}</p></article><div>Down</div>"
    assert articles.read_page(page).main_text() == f"Title\nLead\n{story}"
    page = f"<h1>Site</h1><div>Up</div><article><h1>Title</h1><p>{STORY}</p></article>"
    assert articles.read_page(page).main_text() == f"Title\n{story}"


@pytest.mark.parametrize("page", ["<div>a" * 100_000, "<b>a" * 100_000, "<li>a</b>" * 100_000, "<p class=ad>a" * 100_000])
def test_unclosed_tags_take_linear_time(page):
    start = time.process_time()
    articles.read_page(page).main_text()
    assert time.process_time() - start < 6


def test_copies_of_a_page_keep_their_text_and_that_of_others(spark):
    texts = ["The same news"] * 40 + ["Other news", "More news"]
    pages = [f"<html><body><div class=top>Our site</div><div class=story><p>{t}</p></div></body></html>" for t in texts]
    assert article_texts(spark, pages) == [f"Our site\n{t}" for t in texts]  # three pages are no evidence
    more = [f"News of day {k}" for k in range(9)]
    pages += [pages[-1].replace("More news", t) for t in more]
    assert article_texts(spark, pages) == texts + more


def test_what_recurs_inside_articles_is_removed(spark):
    texts = [f"News of day {k}" for k in range(12)] + ["Copied news"] * 80
    pages = [f"<nav>{k}</nav><article><p>{t}</p><div class=c7>Join our club</div></article>" for k, t in enumerate(texts)]
    assert article_texts(spark, pages) == texts


def test_names_in_articles_are_only_hints(spark):
    page = """<article><section id=related-work><h2 id=related>Related work</h2><p>A</p></section><div id=search-algorithms>B</div>
    <div id=social-history>C</div><section id=comments><h2>Comments</h2><p>D</p></section><p class=notice>E
    <math><mi>x</mi><mo>=</mo><mn>1</mn><annotation>x=1</annotation></math></p></article>"""
    anchors = "<main><div id=social-history>F</div><section id=search><h2>Search</h2>G</section><div id=sidebar>H</div></main>"
    assert article_texts(spark, [page, anchors]) == ["Related work\nA\nB\nC\nComments\nD\nE x=1", "F\nSearch\nG"]
    pages = [f"<article><p>Day {k}</p><div class=share-box>Tell {k % 2}</div><div class=c8>Part {k % 2}</div></article>"
             for k in range(20)]
    assert article_texts(spark, pages) == [f"Day {k}\nPart {k % 2}" for k in range(20)]


def test_a_story_outside_articles_is_kept(spark):
    story = "A long story about the harbour and its boats. " * 5
    cards = "".join(f"<article class=card><a href=/{k}>Other news {k}</a></article>" for k in range(6))
    pages = [f"<{tag}><p>{story}</p></{tag.split()[0]}>{cards}" for tag in ("main", "div class=text")]
    assert article_texts(spark, pages) == [story.strip()] * 2
    # A long notice outside short articles is the site's, and does not hide them.
    pages = [f"<div class=c1>{story * 9}</div><article>Flash {k}</article>" for k in range(12)]
    assert article_texts(spark, pages) == [f"Flash {k}" for k in range(12)]


def test_quality_on_texts_held_out(spark, odd, data_root):
    got = quality.document_quality(spark, f"{data_root}/sf0.01").join(
        spark.read.parquet(f"{data_root}/sf0.01/labels.parquet"), "doc_id").toPandas()
    assert (got.held_out == got.doc_id.map(lambda i: zlib.crc32(str(i).encode()) % 5 == 0)).all()
    held = got[got.held_out]
    assert (held.predicted == held.quality).mean() > 0.95 and held.score.between(0, 1).all()
    scores = odd.select(quality.quality_score(quality.LineModel(np.zeros(25), np.zeros((2, 2)))).alias("s")).toPandas().s
    assert (scores == 0.5).all()


def test_marginals_equal_a_sum_over_all_labellings():
    random = np.random.default_rng(0)
    model = quality.LineModel(random.normal(size=3), random.normal(size=(2, 2)))
    per_text = np.array([1, 4, 3])
    x = random.normal(size=(8, 3))
    got, _ = model.marginals(x, per_text)
    at = 0
    for n in per_text:
        weights = np.zeros(n)
        total = 0.0
        for code in range(1 << n):
            labels = [code >> t & 1 for t in range(n)]
            w = np.exp(sum(x[at + t] @ model.weights * labels[t] for t in range(n))
                       + sum(model.pairs[a, b] for a, b in zip(labels, labels[1:])))
            total += w
            weights += w * np.array(labels)
        assert np.allclose(got[at : at + n], weights / total)
        at += n
