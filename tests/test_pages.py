"""Link extraction against a brute-force parser, and workbook ranges."""

from __future__ import annotations

import datetime as dt
import random
import string
from html.parser import HTMLParser

import duckdb
import pytest

from monthwise.sources import pages, workbooks


class _Links(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.links = []

    def handle_starttag(self, tag, attrs):
        if tag == "a":
            for k, v in attrs:
                if k == "href":
                    self.links.append(v or "")
                    break


def _brute_force(html: str) -> list[str]:
    p = _Links()
    p.feed(html)
    p.close()
    return p.links


def _character_by_character(page: str) -> list[str]:
    """Raw hrefs as the states of the HTML standard's tokeniser give them, one character after the other."""
    blank, letters, links, at, n = " \t\n\f\r", {*string.ascii_letters}, [], 0, len(page)
    raw_text = {"script", "style", "textarea", "title", "xmp", "iframe", "noembed", "noframes", "noscript"}
    while at < n:
        if page[at] != "<":
            at += 1
        elif page.startswith("<!--", at):
            at += 4
            if page.startswith(">", at) or page.startswith("->", at):
                at = page.index(">", at) + 1
                continue
            while at < n and not page.startswith(("-->", "--!>"), at):
                at += 1
            at = page.find(">", at) + 1 or n
        elif page[at + 1 : at + 2] in ("!", "?") or page[at + 1 : at + 2] == "/" and page[at + 2 : at + 3] not in letters:
            at = at + 3 if page[at + 1 : at + 3] == "/>" else page.find(">", at) + 1 or n
        elif page[at + 1 : at + 2] in letters or page[at + 1 : at + 2] == "/":
            closing = page[at + 1] == "/"
            at += 2 if closing else 1
            name, attributes = "", []
            while at < n and page[at] not in blank + "/>":
                name += page[at].lower()
                at += 1
            while at < n and page[at] != ">":
                if page[at] in blank + "/":
                    at += 1
                    continue
                key, value = page[at].lower(), ""
                at += 1
                while at < n and page[at] not in blank + "/>=":
                    key += page[at].lower()
                    at += 1
                ahead = at
                while ahead < n and page[ahead] in blank:
                    ahead += 1
                if page[ahead : ahead + 1] == "=":
                    at = ahead + 1
                    while at < n and page[at] in blank:
                        at += 1
                    quote = page[at : at + 1]
                    if quote and quote in "\"'":
                        end = page.find(quote, at + 1)
                        value, at = page[at + 1 : end], end + 1 if end >= 0 else n
                    else:
                        while at < n and page[at] not in blank + ">":
                            value += page[at]
                            at += 1
                attributes.append((key, value))
            if at >= n:
                return links
            at += 1
            if name == "a" and not closing:
                links += [v for k, v in attributes if k == "href"][:1]
            elif name == "plaintext" and not closing:
                return links
            elif name in raw_text and not closing:
                while at < n and not (page[at : at + 2 + len(name)].lower() == "</" + name
                                      and page[at + 2 + len(name) : at + 3 + len(name)] in [*blank, "/", ">"]):
                    at += 1
        else:
            at += 1
    return links


# A made-up page with the decoys a stored page can hold.
DECOY_PAGE = """<!DOCTYPE html><html><head><title>T <a href="/t.xlsx"></title>
<script>var s = '<a href="/s.xlsx">';</script><style>a[href$=".xlsx"] {}</style></head><body>
<!-- <a href="/c.xlsx">old</a> -->
<p><a class="x" href="/a.pdf">a</a> <A HREF='/b.XLSX'>b</A> <a href=/c.xlsx>c</a>
<a title="x > y" href="/d.xlsx?v=2">d</a> <a href='/e?a=1&amp;b=2&#47;'>e</a>
<a name="no-href">f</a> <a href="">g</a> <a href="https://files.example.net/g.xlsx">h</a>
<img alt='<a href="/img.xlsx">'> <a href="/k.xlsx" href="/dup.xlsx">k</a></p></body></html>"""


def test_decoy_page(spark):
    df = spark.createDataFrame([(1, "A1", "https://www.example.org/s/p", DECOY_PAGE)], "page_id long, area string, url string, html string")
    got = [r.href for r in pages.extract_links(df).orderBy("pos").collect()]
    assert got == ["/a.pdf", "/b.XLSX", "/c.xlsx", "/d.xlsx?v=2", "/e?a=1&b=2/", "", "https://files.example.net/g.xlsx", "/k.xlsx"]
    first = pages.first_matching_link(df).collect()
    assert [(r.page_id, r.area, r.link) for r in first] == [(1, "A1", "https://www.example.org/c.xlsx")]


def _hrefs(spark, texts: list[str]) -> dict[int, list[str]]:
    df = spark.createDataFrame(list(enumerate(texts)), "page_id long, html string").repartition(4)
    found = {i: [] for i in range(len(texts))}
    for r in pages.extract_links(df).orderBy("page_id", "pos").collect():
        found[r.page_id].append(r.href)
    return found


# Made-up markup that is easily misread, and its links.
MISREAD = {
    "<a href=/a'b>one</a> <a href='/c'>two</a>": ["/a'b", "/c"],
    """<p title=it's><a href=/1>a</a><a href="/2">it's</a>""": ["/1", "/2"],
    "<!--><a href=/1>a</a><!-- x --!><a href=/2>b</a><!---><a href=/3>c</a>": ["/1", "/2", "/3"],
    """</p title="<a href=/no>"><a href=/1>a</a>""": ["/1"],
    "<!foo <a href=/no><a href=/1>a</a><?x <a href=/no>": ["/1"],
    "<a data-href=/no href = '/1' href=/2>a</a><a/href=/3/>b</a>": ["/1", "/3/"],
    "<a =href=/no>a</a><a href=>b</a><a href>c</a><abbr href=/no>": ["", ""],
    """<script data-x="</script>"><a href=/no></scripts><a href=/no></script ><a href=/1>a</a>""": ["/1"],
    """<a href=/1>a</a><a href="/no>b</a><a href=/no>c</a>""": ["/1"],
    "<a href=/1>a</a><a href=/no": ["/1"],
    "1 < 2 <a href=/1>a</a> </> </3 <a href=/no> <a href=/2>": ["/1", "/2"],
}


def test_easily_misread_markup(spark):
    assert _hrefs(spark, list(MISREAD)) == dict(enumerate(MISREAD.values()))


def test_random_markup_matches_the_standard_tokeniser(spark):
    r = random.Random(7)
    parts = ["<a ", "<A\n", "<a", "</a>", "<b ", "</b ", "href", "HREF=", "href=", "=", "'", '"', ">", ">", ">", "/", "/x", " ", " ",
             "<!--", "-->", "--!>", "-", "!", "<!", "<?", "</", "<", "<script>", "</script>", "<title ", "</title", "<plaintext>", "y", "é",
             "title='q'", 'href="/z"', "href='/w' ", "<a href=/k>"]
    texts = ["".join(r.choice(parts) for _ in range(r.randrange(1, 40))) for _ in range(4000)]
    texts += ["".join(r.choice(parts[:19] + parts[-4:]) for _ in range(r.randrange(1, 40))) for _ in range(4000)]
    found = _hrefs(spark, texts)
    assert sum(map(bool, found.values())) > 1000
    for i, text in enumerate(texts):
        assert found[i] == _character_by_character(text), text


def test_no_workbook_link_gives_no_row(spark):
    df = spark.createDataFrame([(1, "A1", "https://www.example.org/", '<a href="/a.pdf">x</a><a href="/b.XLSX">')],
                               "page_id long, area string, url string, html string")
    assert pages.first_matching_link(df).count() == 0


def test_attribute_decoding():
    assert pages.decode_attribute("a&amp;b") == "a&b"
    assert pages.decode_attribute("?x=1&copy=2") == "?x=1&copy=2"
    assert pages.decode_attribute("&copy 2") == "© 2"
    assert pages.decode_attribute("&#x41;&#66;") == "AB"


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_stored_pages_match_brute_force(spark, data_root, scale):
    path = f"{data_root}/{scale}/web_pages.parquet"
    expected = set()
    for pid, html in duckdb.connect().execute(f"SELECT page_id, html FROM '{path}'").fetchall():
        for i, href in enumerate(_brute_force(html), 1):
            expected.add((pid, i, href))
    got = {tuple(r) for r in pages.extract_links(spark.read.parquet(path)).collect()}
    assert got == expected


def test_column_numbers():
    assert [workbooks.column_number(c) for c in ("A", "Z", "AA", "D", "XO")] == [1, 26, 27, 4, 639]
    assert workbooks.parse_range("D6:XO8") == (6, 8, 4, 639)


CELLS = "workbook_id long, source_url string, sheet_no int, cell_ref string, value string"


def test_blanks_shift_and_row_eight_continues(spark):
    rows = [(1, "u", 5, "D6", "feb.00"), (1, "u", 5, "D7", "10"), (1, "u", 5, "E7", "n/a"),
            (1, "u", 5, "F7", "30"), (1, "u", 5, "D8", "40"), (1, "u", 5, "XP7", "99"),
            (1, "u", 4, "G7", "77"), (1, "u", 5, "B7", "Fjöldi")]
    cells = spark.createDataFrame(rows, CELLS)
    got = sorted((r.date, r.value) for r in workbooks.assign_months(workbooks.flatten_cells(cells)).collect())
    assert got == [(dt.date(2000, 2, 1), 10.0), (dt.date(2000, 3, 1), 30.0), (dt.date(2000, 4, 1), 40.0)]
    rng = {(r.row_no, r.col_no) for r in workbooks.read_sheet_range(cells).collect()}
    assert rng == {(6, 4), (7, 4), (7, 5), (7, 6), (8, 4)}


def test_latest_page_per_area_ties_take_lowest_id(spark):
    t1, t2 = dt.datetime(2026, 12, 1), dt.datetime(2026, 12, 5)
    pages_df = spark.createDataFrame(
        [(3, "A", "u3", t2, "<p>3</p>"), (2, "A", "u2", t2, "<p>2</p>"), (1, "A", "u1", t1, "<p>1</p>"),
         (9, "B", "u9", t1, "<p>9</p>")],
        "page_id long, area string, url string, fetched_at timestamp_ntz, html string",
    )
    got = {r.area: (r.page_id, r.url, r.html) for r in workbooks.latest_page_per_area(pages_df).collect()}
    assert got == {"A": (2, "u2", "<p>2</p>"), "B": (9, "u9", "<p>9</p>")}


def test_unemployment_without_workbook_gives_null_registered_share(spark):
    from monthwise.plans import economy
    from monthwise.plans.inputs import Inputs

    t0 = dt.datetime(2026, 12, 1)
    files = spark.createDataFrame([(1, "labour_force", "A1", "u", t0)],
                                  "file_id long, kind string, area string, source_url string, fetched_at timestamp_ntz")
    # made-up extract lines and page for the test
    lines = spark.createDataFrame([(1, 1, "Mánuður;Mannfjöldi;Atvinnulausir"), (1, 2, "2025M03;1000;40")],
                                  "file_id long, line_no int, line string")
    pages_df = spark.createDataFrame([(7, "A1", "https://www.example.org/p", t0, '<a href="/a.pdf">x</a>')],
                                     "page_id long, area string, url string, fetched_at timestamp_ntz, html string")
    cells = spark.createDataFrame([], CELLS)
    t = Inputs(spark, None, {"extract_files": files, "extract_lines": lines, "web_pages": pages_df,
                             "workbook_cells": cells})
    got = {r.name: r.value for r in economy.unemployment(spark, t).collect()}
    assert got == {"Hagstofa": 0.04, "Vinnumálastofnun": None}


def test_very_long_tags_do_not_overflow_the_regex_engine(spark):
    # a made-up page with 200,000-character attribute runs and comment
    html = ('<p>x</p><a data-x=' + 'y' * 200000 + ' href=/z.xlsx>z</a><a title="' + 'q' * 200000
            + '" href="/ok.xlsx">k</a><!-- ' + 'c' * 200000 + ' -->')
    df = spark.createDataFrame([(1, "A", "https://www.example.org/", html)],
                               "page_id long, area string, url string, html string")
    assert [r.href for r in pages.extract_links(df).orderBy("pos").collect()] == ["/z.xlsx", "/ok.xlsx"]
