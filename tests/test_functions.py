"""Hand-computed cases for the column helpers."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from monthwise.functions import labels, periods, text
from monthwise.sources.extracts import date_from_month_name


def _eval(spark, values, fn, typ="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {typ}")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


def test_parse_period(spark):
    got = _eval(spark, ["2020M03", "2020-03", "2020M3", "2020M13", "2020M", "abcdM01", None], periods.parse_period)
    d = dt.date(2020, 3, 1)
    assert got == [d, d, d, None, None, None, None]


def test_parse_yyyymm(spark):
    got = _eval(spark, ["202003", "202013", "202305 ", "2023-05", "20230"], periods.parse_yyyymm)
    assert got == [dt.date(2020, 3, 1), None, dt.date(2023, 5, 1), None, None]


def test_parse_year_month(spark):
    got = _eval(spark, ["2020-03", "2020-03-15", "2020-13", "2020M03"], periods.parse_year_month)
    assert got == [dt.date(2020, 3, 1), None, None, None]


def test_report_window():
    assert periods.report_start(dt.date(2001, 9, 15)) == dt.date(1996, 1, 1)
    assert periods.report_end(dt.date(2001, 9, 15)) == dt.date(2001, 7, 1)
    # 29 February minus 60 months clamps instead of failing
    assert periods.report_start(dt.date(2024, 2, 29)) == dt.date(2019, 1, 1)
    assert periods.report_start(periods.DEFAULT_AS_OF) == dt.date(2021, 1, 1)
    assert periods.report_end(periods.DEFAULT_AS_OF) == dt.date(2026, 10, 1)


def test_period_text_bounds_keep_every_valid_month(spark):
    start, end = dt.date(2021, 1, 1), dt.date(2026, 10, 1)
    # 20269 is September 2026 with an unpadded month: inside the window
    texts = ["202012", "202101", "202101 ", "202610", "20269", "202611", "2021-05", "202700", "2026", "20211"]
    df = spark.createDataFrame([(t,) for t in texts], "period string")
    kept = {r[0] for r in df.where(periods.period_text_bounds(start, end)).collect()}
    by_date = {
        r[0]
        for r in df.select("period", periods.parse_yyyymm(F.col("period")).alias("d"))
        .where(F.col("d").between(start, end))
        .collect()
    }
    assert "20269" in by_date and "20211" in by_date
    assert by_date <= kept
    assert "202012" not in kept and "202700" not in kept


def test_parsers_reject_trailing_line_breaks(spark):
    assert _eval(spark, ["2020M3\r", "202003\n", "2020-03\n"], periods.parse_period)[0] is None
    # only characters 1-6 matter here, as with a trailing space
    assert _eval(spark, ["202003\n", "20203\n"], periods.parse_yyyymm) == [dt.date(2020, 3, 1), None]
    assert _eval(spark, ["2020-03\n"], periods.parse_year_month) == [None]
    assert _eval(spark, ["385\r"], text.parse_decimal_comma) == [None]


def test_parse_decimal_comma(spark):
    got = _eval(spark, ["1.234,5", "38.5", "..", "", "12", "-3,25", "x1"], text.parse_decimal_comma)
    assert got == [1234.5, 385.0, None, None, 12.0, -3.25, None]


def test_parse_plain_decimal(spark):
    got = _eval(spark, ["12", "-3.5", "+4", "1,5", "feb.00", "3."], text.parse_plain_decimal)
    assert got == [12.0, -3.5, 4.0, None, None, None]


def test_strip_code_prefix(spark):
    got = _eval(spark, ["IS: Iceland", "CH:  Switzerland", "Euro area", "is: x"], text.strip_code_prefix)
    assert got == ["Iceland", "Switzerland", "Euro area", "is: x"]


def test_clean_name(spark):
    got = _eval(spark, ["Ár", "Mánuður", "Lögheimili", "ARMA", "Þjóð æfing", "  ", "Starfandi alls"], text.clean_name)
    assert got == ["ar", "manudur", "logheimili", "arma", "thjod_aefing", "x", "starfandi_alls"]


def test_format_percent(spark):
    got = _eval(spark, [0.0734, 0.1225, -0.0004, None, -0.0734, 1.5], labels.format_percent, "double")
    assert got == ["7.3%", "12.2%", "0.0%", None, "-7.3%", "150.0%"]


def test_series_label(spark):
    df = spark.createDataFrame([("Ísland", 0.0175), ("Noregur", None), (None, 0.01), (None, None)], "n string, v double")
    got = [r[0] for r in df.select(labels.series_label(F.col("n"), F.col("v"))).collect()]
    assert got == ["Ísland 1.8%", "Noregur", "1.0%", None]


def test_recode_sex_keeps_missing(spark):
    got = _eval(spark, ["Karl", "Kona", "Annað", None, "karl"], labels.recode_sex)
    assert got == ["Karlar", "Konur", "Konur", None, "Konur"]


def test_age_band(spark):
    got = _eval(spark, [24, 25, 34, 35, 54, 55, None], labels.age_band, "int")
    assert got == [
        "Undir 25 ára", "25-34 ára", "25-34 ára", "35-44 ára", "45-54 ára", "55 ára og eldri", "55 ára og eldri",
    ]


def test_citizenship_class(spark):
    got = _eval(spark, ["Ísland", "Ísland ", "ÍSLAND", "Pólland", None], labels.citizenship_class)
    assert got == ["islenskt", "erlent", "erlent", "erlent", None]


def test_absolute_url(spark):
    df = spark.createDataFrame(
        [("/c.xlsx", "https://www.example.org/s/p"), ("https://x.org/d.xlsx", "https://www.example.org/a"),
         ("e.xlsx", "http://h.example.org")],
        "href string, url string",
    )
    got = [r[0] for r in df.select(text.absolute_url(F.col("href"), text.url_origin(F.col("url")))).collect()]
    assert got == ["https://www.example.org/c.xlsx", "https://x.org/d.xlsx", "http://h.example.orge.xlsx"]


@pytest.mark.parametrize(
    "year,name,expected",
    [("2020", "Mars", dt.date(2020, 3, 1)), ("2020", "mars", None), ("20x0", "Maí", None), ("2021", "Ágúst", dt.date(2021, 8, 1))],
)
def test_month_name_date(spark, year, name, expected):
    df = spark.createDataFrame([(year, name)], "y string, m string")
    assert df.select(date_from_month_name(F.col("y"), F.col("m"))).first()[0] == expected


def test_report_window_columns_match_python_bounds(spark):
    days = [dt.date(2026, 12, 15), dt.date(2024, 2, 29), dt.date(2001, 9, 15), dt.date(2027, 1, 5)]
    df = spark.createDataFrame([(d,) for d in days], "as_of date")
    got = df.select(periods.report_start_col(F.col("as_of")), periods.report_end_col(F.col("as_of"))).collect()
    assert [tuple(r) for r in got] == [(periods.report_start(d), periods.report_end(d)) for d in days]
