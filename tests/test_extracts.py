"""The extract parser on small hand-made extracts."""

from __future__ import annotations

import datetime as dt

from monthwise.sources import extracts as ex

FILES = "file_id long, kind string, area string"
LINES = "file_id long, line_no int, line string"


# All extract lines below are made up for the tests, with deliberate damage.


def _frames(spark, files, lines):
    return spark.createDataFrame(files, FILES), spark.createDataFrame(lines, LINES)


def test_bom_cr_quotes_and_repeats(spark):
    files, lines = _frames(
        spark,
        [(1, "cpi", "A1")],
        [
            (1, 1, '\ufeff"Mánuður";"CPI";"CPI án"\r'),
            (1, 2, '"2020M01";"1.234,5";"..";\r'),
            (1, 3, "2020M02;101,0\r"),
            (1, 4, "2020M01;999;999"),
            (1, 5, ""),
            (1, 6, "garbage;1;2"),
        ],
    )
    rows = {(r.line_no, r.field): (r.date, r.value) for r in ex.ingest_extracts(files, lines).collect()}
    jan, feb = dt.date(2020, 1, 1), dt.date(2020, 2, 1)
    assert rows == {
        (2, 1): (jan, 1234.5),
        (2, 2): (jan, None),
        (3, 1): (feb, 101.0),
        (3, 2): (feb, None),
        (6, 1): (None, 1.0),
        (6, 2): (None, 2.0),
    }
    q = ex.extract_quality(files, lines).first()
    assert q.header_ok
    assert (q.data_lines, q.short_lines, q.undated_lines, q.repeated_lines) == (4, 1, 1, 1)
    # NULLs among counted lines: line 2 field 2, line 3 field 2
    assert q.null_values == 2
    assert (q.first_date, q.last_date) == (jan, feb)


def test_bad_header_rejects_whole_file(spark):
    files, lines = _frames(
        spark,
        [(1, "slack", "A1"), (2, "slack", "A2"), (3, "slack", "A3")],
        [(1, 1, "Mánuður;Slaki;extra"), (1, 2, "2020M01;5,0"), (2, 1, "Mánuður;Slaki"), (2, 2, "2020M01;5,0")],
    )
    got = {r.file_id for r in ex.ingest_extracts(files, lines).collect()}
    assert got == {2}
    q = {r.file_id: r for r in ex.extract_quality(files, lines).collect()}
    assert not q[1].header_ok and q[2].header_ok and not q[3].header_ok
    assert q[3].data_lines == 0 and q[3].first_date is None


def test_sex_breakdown_and_repeats_per_sex(spark):
    files, lines = _frames(
        spark,
        [(1, "hours", "A1")],
        [
            (1, 1, "Mánuður;Kyn;Eining;Vinnustundir"),
            (1, 2, "2020M01;Alls;Klst;39.1"),
            (1, 3, "2020M01;Karlar;Klst;41.0"),
            (1, 4, "2020M01;Alls;Klst;10"),
        ],
    )
    got = sorted((r.line_no, r.sex, r.value) for r in ex.ingest_extracts(files, lines).collect())
    assert got == [(2, "Alls", 391.0), (3, "Karlar", 410.0)]


def test_stays_dated_by_month_name(spark):
    files, lines = _frames(
        spark,
        [(1, "stays", "A1")],
        [(1, 1, "Ár;Mánuður;Gistinætur"), (1, 2, "2020;Mars;100"), (1, 3, "2020;mars;200"), (1, 4, "2020;Apríl;..")],
    )
    got = sorted(((r.line_no, r.date, r.value) for r in ex.ingest_extracts(files, lines).collect()),
                 key=lambda x: x[0])
    assert got == [(2, dt.date(2020, 3, 1), 100.0), (3, None, 200.0), (4, dt.date(2020, 4, 1), None)]


def test_header_names_unique(spark):
    lines = spark.createDataFrame([(1, 1, "Ár;Mánuður;Ár;Lögheimili")], LINES)
    got = [(r.field_no, r.name) for r in ex.header_names(lines).orderBy("field_no").collect()]
    assert got == [(1, "ar"), (2, "manudur"), (3, "ar_2"), (4, "logheimili")]
