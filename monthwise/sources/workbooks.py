"""Cells of landed workbooks and the registered-unemployment series in them.

Workbooks are stored as a cell table (``workbook_id, source_url, sheet_no,
cell_ref, value``) with empty cells absent.  A sheet range such as
``D6:XO8`` is a filter on parsed row and column numbers; its cells are
flattened row by row and dated by position.  Each workbook's range holds at
most (rows x columns) cells, so the per-workbook ordering window is bounded.
"""

from __future__ import annotations

import datetime as dt
import io
import re
import sys
import zipfile
from xml.etree import ElementTree

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The workbook reader runs inside tasks; ship it with the task by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

from monthwise.functions.text import parse_plain_decimal
from monthwise.sources.extracts import MONTH_NAMES

DEFAULT_SHEET = 5
DEFAULT_RANGE = "D6:XO8"
# Month of the first value of the registered-unemployment sheet.
SERIES_START = dt.date(2000, 2, 1)


def column_number(letters: str) -> int:
    """Bijective base-26 column number: A = 1, Z = 26, AA = 27."""
    n = 0
    for ch in letters.upper():
        n = n * 26 + (ord(ch) - ord("A") + 1)
    return n


def parse_range(rng: str) -> tuple[int, int, int, int]:
    """``D6:XO8`` -> (first row, last row, first column, last column)."""
    m = re.fullmatch(r"([A-Za-z]+)([0-9]+):([A-Za-z]+)([0-9]+)", rng.strip())
    if not m:
        raise ValueError(f"not a cell range: {rng!r}")
    c1, r1, c2, r2 = m.groups()
    return int(r1), int(r2), column_number(c1), column_number(c2)


def cell_column(cell_ref: Column) -> Column:
    """Column number of a cell reference such as ``XO8`` (639)."""
    letters = F.regexp_extract(cell_ref, r"^([A-Z]+)[0-9]+\z", 1)
    return F.when(
        letters != "",
        F.aggregate(
            F.split(letters, ""),
            F.lit(0).cast("bigint"),
            lambda acc, ch: acc * 26 + (F.ascii(ch) - 64),
        ),
    )


def cell_row(cell_ref: Column) -> Column:
    """Row number of a cell reference."""
    return F.regexp_extract(cell_ref, r"^[A-Z]+([0-9]+)\z", 1).try_cast("bigint")


def read_sheet_range(cells: DataFrame, sheet: int = DEFAULT_SHEET, rng: str = DEFAULT_RANGE) -> DataFrame:
    """Present cells of one sheet inside a range: ``workbook_id, row_no, col_no, value``."""
    r1, r2, c1, c2 = parse_range(rng)
    c = cells.where(F.col("sheet_no") == sheet).select(
        "workbook_id",
        cell_row(F.col("cell_ref")).alias("row_no"),
        cell_column(F.col("cell_ref")).alias("col_no"),
        "value",
    )
    return c.where(F.col("row_no").between(r1, r2) & F.col("col_no").between(c1, c2)).select(
        "workbook_id", F.col("row_no").cast("int"), F.col("col_no").cast("int"), "value"
    )


def flatten_cells(cells: DataFrame, sheet: int = DEFAULT_SHEET, rng: str = DEFAULT_RANGE) -> DataFrame:
    """Numeric data cells of the range, ranked row by row: ``workbook_id, row_no, col_no, n, value``.

    The first row of the range holds headers and is left out.  Cells that are
    not plain decimal numbers count as blank and are dropped before ranking.
    """
    header_row = parse_range(rng)[0]
    r = read_sheet_range(cells, sheet, rng).where(F.col("row_no") > header_row)
    r = r.withColumn("num", parse_plain_decimal(F.col("value"))).where(F.col("num").isNotNull())
    w = Window.partitionBy("workbook_id").orderBy("row_no", "col_no")
    return r.select(
        "workbook_id", "row_no", "col_no", F.row_number().over(w).cast("int").alias("n"), F.col("num").alias("value")
    )


def assign_months(flat: DataFrame, start: dt.date = SERIES_START) -> DataFrame:
    """Dates a ranked sequence: value n gets ``start`` plus n - 1 months."""
    return flat.select(
        "workbook_id",
        F.add_months(F.lit(start), F.col("n") - 1).alias("date"),
        "value",
    )


def labelled_month(label: Column) -> Column:
    """Month of a header label: an Icelandic month's first three letters, a dot and two digits of a year from 2000."""
    numbers = F.create_map(*[F.lit(x) for i, name in enumerate(MONTH_NAMES, 1) for x in (name[:3].lower(), i)])
    parts = F.when(label.rlike(r"^\p{L}{3}\.[0-9]{2}\z"), F.split(label, r"\."))
    return F.make_date(F.try_element_at(parts, F.lit(2)).cast("int") + 2000,
                       F.try_element_at(numbers, F.try_element_at(parts, F.lit(1))), F.lit(1))


def month_shifts(cells: DataFrame, sheet: int = DEFAULT_SHEET, rng: str = DEFAULT_RANGE,
                 start: dt.date = SERIES_START) -> DataFrame:
    """Stretches of dated values whose month differs from the one their column's header names.

    A blank cell moves all later values one month back, a value in a further
    row continues the series.  Values under a header that names no month are
    left out and don't end a stretch.  All steps are keyed by workbook, whose
    range has a bounded number of cells.

    Columns: ``workbook_id, first_n, first_month, last_month, shift, values``.
    """
    header = (F.col("row_no") == parse_range(rng)[0]) & labelled_month(F.col("value")).isNotNull()
    months = read_sheet_range(cells, sheet, rng).where(header).groupBy("workbook_id").agg(
        F.map_from_entries(F.collect_list(F.struct("col_no", labelled_month(F.col("value"))))).alias("months"))
    values = flatten_cells(cells, sheet, rng).join(months, "workbook_id").select(
        "workbook_id", "n", F.try_element_at("months", F.col("col_no")).alias("month"),
        F.add_months(F.lit(start), F.col("n") - 1).alias("assigned")).where(F.col("month").isNotNull())
    apart = 12 * (F.year("month") - F.year("assigned")) + F.month("month") - F.month("assigned")
    in_order = Window.partitionBy("workbook_id").orderBy("n")
    moved = values.withColumn("shift", apart).withColumn("begins", ~F.col("shift").eqNullSafe(F.lag("shift").over(in_order)))
    stretches = moved.withColumn("stretch", F.count_if("begins").over(in_order)).where(F.col("shift") != 0)
    return stretches.groupBy("workbook_id", "stretch", "shift").agg(
        F.min("n").alias("first_n"), F.min_by("month", "n").alias("first_month"), F.max_by("month", "n").alias("last_month"),
        F.count("n").alias("values")).select("workbook_id", "first_n", "first_month", "last_month", "shift", "values")


def latest_page_per_area(pages: DataFrame) -> DataFrame:
    """Each area's most recently fetched page (lowest page_id on ties).

    An aggregate with ``max_by`` rather than a window, so an area with many
    stored fetches is reduced map-side instead of gathered in one task.
    """
    cols = [c for c in pages.columns if c != "area"]
    newest = F.struct(F.col("fetched_at"), (-F.col("page_id")).alias("_older_id"))
    picked = pages.groupBy("area").agg(F.max_by(F.struct(*cols), newest).alias("_page"))
    return picked.select("area", *[F.col(f"_page.{c}").alias(c) for c in cols]).select(*pages.columns)


def workbook_for_link(cells: DataFrame, links: DataFrame) -> DataFrame:
    """Smallest workbook id fetched from each link: ``area, workbook_id``."""
    linked = cells.select("source_url", "workbook_id").join(
        links.select(F.col("link").alias("source_url")).distinct(), "source_url", "left_semi"
    )
    books = linked.groupBy("source_url").agg(F.min("workbook_id").alias("workbook_id"))
    return links.join(books, links["link"] == books["source_url"]).select("area", "workbook_id")


def registered_series(cells: DataFrame, chosen: DataFrame, sheet: int = DEFAULT_SHEET,
                      rng: str = DEFAULT_RANGE) -> DataFrame:
    """Dated values of the chosen workbooks (``area, workbook_id``): ``area, date, registered``."""
    wanted = cells.join(chosen.select("workbook_id").distinct(), "workbook_id", "left_semi")
    dated = assign_months(flatten_cells(wanted, sheet, rng))
    return dated.join(chosen, "workbook_id").select("area", "date", F.col("value").alias("registered"))


# --- landed .xlsx files -----------------------------------------------------------

_MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_DOC_REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
_PKG_REL = "http://schemas.openxmlformats.org/package/2006/relationships"

CELL_SCHEMA = T.StructType(
    [
        T.StructField("source_url", T.StringType()),
        T.StructField("sheet_no", T.IntegerType()),
        T.StructField("cell_ref", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)


def _text_of(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{{{_MAIN}}}t"))


def xlsx_cells(content: bytes) -> list[tuple[int, str, str]]:
    """Non-empty cells of every sheet of one workbook: ``(sheet position, cell_ref, value)``.

    Sheet positions follow the workbook's sheet list, resolved to sheet parts
    through its relationships.  Shared and inline strings are resolved;
    numbers and other values are kept as stored text.
    """
    out = []
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        names = set(z.namelist())
        shared = []
        if "xl/sharedStrings.xml" in names:
            root = ElementTree.fromstring(z.read("xl/sharedStrings.xml"))
            shared = [_text_of(si) for si in root.findall(f"{{{_MAIN}}}si")]
        book = ElementTree.fromstring(z.read("xl/workbook.xml"))
        rels = ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        targets = {r.get("Id"): r.get("Target") for r in rels.findall(f"{{{_PKG_REL}}}Relationship")}
        sheets = book.find(f"{{{_MAIN}}}sheets")
        for pos, sheet in enumerate(sheets.findall(f"{{{_MAIN}}}sheet") if sheets is not None else [], 1):
            target = targets.get(sheet.get(f"{{{_DOC_REL}}}id"), "")
            part = target.lstrip("/") if target.startswith("/") else "xl/" + target
            if part not in names:
                continue
            for c in ElementTree.fromstring(z.read(part)).iter(f"{{{_MAIN}}}c"):
                kind, v = c.get("t"), c.find(f"{{{_MAIN}}}v")
                if kind == "s":
                    value = shared[int(v.text)] if v is not None and v.text is not None else None
                elif kind == "inlineStr":
                    node = c.find(f"{{{_MAIN}}}is")
                    value = _text_of(node) if node is not None else None
                else:
                    value = v.text if v is not None else None
                if value:
                    out.append((pos, c.get("r"), value))
    return out


def _cells_of_files(batches):
    for pdf in batches:
        rows = []
        for path, content in zip(pdf["path"], pdf["content"]):
            rows.extend((path, pos, ref, value) for pos, ref, value in xlsx_cells(bytes(content)))
        yield pd.DataFrame(rows, columns=["source_url", "sheet_no", "cell_ref", "value"])


def read_xlsx_cells(spark, paths, glob: str = "*.xlsx") -> DataFrame:
    """Landed workbook files as the cell table (``workbook_id`` is a hash of the path).

    Each file is decoded in one task, so the read spreads over files; a
    workbook is a bounded unit (one file), never a whole folder in one task.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(paths).select("path", "content")
    cells = files.mapInPandas(_cells_of_files, CELL_SCHEMA)
    return cells.select(F.xxhash64("source_url").alias("workbook_id"), "source_url", "sheet_no", "cell_ref", "value")
