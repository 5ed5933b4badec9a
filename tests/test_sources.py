"""Readers of landed files: CSV extracts, workbooks, flat rate files; table utilities."""

from __future__ import annotations

import datetime as dt
import os
import zipfile

import pytest

from monthwise.operators import tables
from monthwise.sources import extracts as ex
from monthwise.sources import workbooks


def test_landed_csv_extracts_round_trip(spark, scratch):
    # made-up extract files, with a byte-order mark and Windows line ends
    folder = os.path.join(scratch, "cpi", "A000001")
    os.makedirs(folder)
    with open(os.path.join(folder, "x.csv"), "w", encoding="utf-8", newline="") as f:
        f.write("﻿Mánuður;CPI;CPI án\r\n2020M01;100,5;90\r\n2020M02;101,0;..\r\n")
    files, lines = ex.read_landed_extracts(spark, os.path.join(scratch, "*", "*", "*.csv"))
    f = files.first()
    assert (f.kind, f.area) == ("cpi", "A000001")
    assert lines.count() == 3
    got = sorted((r.date, r.field, r.value) for r in ex.ingest_extracts(files, lines).collect())
    jan, feb = dt.date(2020, 1, 1), dt.date(2020, 2, 1)
    assert got == [(jan, 1, 100.5), (jan, 2, 90.0), (feb, 1, 101.0), (feb, 2, None)]


def _xlsx(path: str) -> None:
    """Writes a small made-up workbook: the first listed sheet is part sheet2.xml."""
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    sheets = "".join(
        f'<sheet name="S{i}" sheetId="{i}" r:id="rId{i}"/>' for i in range(1, 6)
    )
    rels = "".join(
        f'<Relationship Id="rId{i}" Type="worksheet" Target="worksheets/sheet{6 - i}.xml"/>' for i in range(1, 6)
    )
    data = (f'<worksheet {ns}><sheetData><row r="6"><c r="D6" t="s"><v>0</v></c></row>'
            '<row r="7"><c r="D7"><v>10</v></c><c r="E7" t="inlineStr"><is><t>n/a</t></is></c>'
            '<c r="F7"><v>30</v></c></row><row r="8"><c r="D8"><v>40</v></c></row></sheetData></worksheet>')
    note = f'<worksheet {ns}><sheetData><row r="1"><c r="A1" t="s"><v>1</v></c></row></sheetData></worksheet>'
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", f"<workbook {ns} {rel}><sheets>{sheets}</sheets></workbook>")
        z.writestr("xl/_rels/workbook.xml.rels",
                   f'<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">{rels}</Relationships>')
        z.writestr("xl/sharedStrings.xml", f'<sst {ns}><si><t>feb.00</t></si><si><t>athugasemd</t></si></sst>')
        for part in range(1, 6):
            z.writestr(f"xl/worksheets/sheet{part}.xml", data if part == 1 else note)


def test_xlsx_reader_and_series(spark, scratch):
    path = os.path.join(scratch, "book.xlsx")
    _xlsx(path)
    cells = workbooks.read_xlsx_cells(spark, scratch)
    fifth = sorted((r.cell_ref, r.value) for r in cells.where("sheet_no = 5").collect())
    assert fifth == [("D6", "feb.00"), ("D7", "10"), ("D8", "40"), ("E7", "n/a"), ("F7", "30")]
    assert {r.value for r in cells.where("sheet_no = 1").collect()} == {"athugasemd"}
    dated = sorted((r.date, r.value) for r in workbooks.assign_months(workbooks.flatten_cells(cells)).collect())
    assert dated == [(dt.date(2000, 2, 1), 10.0), (dt.date(2000, 3, 1), 30.0), (dt.date(2000, 4, 1), 40.0)]


def test_drop_columns_checks_names(spark):
    df = spark.createDataFrame([(1, 2)], "a int, kyn int")
    assert tables.drop_columns(df, "kyn").columns == ["a"]
    with pytest.raises(KeyError):
        tables.drop_columns(df, "Kyn")


def test_clean_column_names(spark):
    df = spark.createDataFrame([(1, 2, 3, 4)], "`Ár` int, `Mánuður` int, `Ár ` int, `Lögheimili` int")
    assert tables.clean_column_names(df).columns == ["ar", "manudur", "ar_2", "logheimili"]


def test_sort_series_nulls_last(spark):
    df = spark.createDataFrame([(dt.date(2020, 2, 1), "b"), (None, "a"), (dt.date(2020, 1, 1), "c")], "date date, name string")
    assert [r.name for r in tables.sort_series(df, "date").collect()] == ["c", "b", "a"]
