"""The registered-unemployment series against a plain-Python reading of the same pages and cells."""

from __future__ import annotations

import datetime as dt
import re
from html.parser import HTMLParser

import duckdb
import pandas as pd

from monthwise.plans import economy
from tests.compare import diff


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


def _column(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + ord(ch) - 64
    return n


def _expected(data: str) -> pd.DataFrame:
    con = duckdb.connect()
    pages = con.execute(f"SELECT page_id, area, url, fetched_at, html FROM '{data}/web_pages.parquet'").df()
    cells = con.execute(f"SELECT * FROM '{data}/workbook_cells.parquet'").df()
    latest = pages.sort_values(["area", "fetched_at", "page_id"], ascending=[True, False, True]).groupby("area").head(1)
    out = []
    for page in latest.itertuples():
        parser = _Links()
        parser.feed(page.html)
        parser.close()
        hits = [h for h in parser.links if h.endswith(".xlsx")]
        if not hits:
            continue
        href = hits[0]
        origin = re.match(r"^([A-Za-z][A-Za-z0-9+.-]*://[^/?#]*)", page.url).group(1)
        link = href if href.startswith("http") else origin + href
        books = cells[cells.source_url == link]
        if books.empty:
            continue
        sheet = cells[(cells.workbook_id == books.workbook_id.min()) & (cells.sheet_no == 5)].copy()
        parts = sheet.cell_ref.str.extract(r"^([A-Z]+)([0-9]+)$")
        sheet["row"] = pd.to_numeric(parts[1])
        sheet["col"] = parts[0].map(lambda x: _column(x) if isinstance(x, str) else None)
        kept = sheet[sheet.row.between(7, 8) & sheet.col.between(4, 639)
                     & sheet.value.str.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?")].sort_values(["row", "col"])
        for i, value in enumerate(kept.value):
            out.append((page.area, dt.date(2000 + (1 + i) // 12, (1 + i) % 12 + 1, 1), float(value)))
    return pd.DataFrame(out, columns=["area", "date", "registered"])


def test_registered_series_matches_plain_reading(spark, data_root):
    data = f"{data_root}/sf0.01"
    got = economy.registered_unemployment_series(spark, data).toPandas()
    assert diff(got, _expected(data)) is None
