"""Text and number helpers for the raw inputs.

All are Column expressions evaluated in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A number as the statistics office writes it once grouping dots are removed
# and the decimal comma has become a point.
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
# A plain decimal number as a workbook cell stores it.
_PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?\z"


def parse_decimal_comma(c: Column) -> Column:
    """``1.234,5`` -> 1234.5 under the decimal-comma, dot-grouping convention.

    Every ``.`` is a grouping mark and is deleted, so ``38.5`` reads as 385.
    ``..`` (the office's missing-value mark), empty text and anything that is
    not a number give NULL.
    """
    s = F.translate(F.regexp_replace(c, r"\.", ""), ",", ".")
    return F.when(s.rlike(_DECIMAL), s.try_cast("double"))


def parse_plain_decimal(c: Column) -> Column:
    """Optional sign, digits, optional ``.`` fraction; anything else NULL."""
    return F.when(c.rlike(_PLAIN_DECIMAL), c.try_cast("double"))


def to_number(c: Column) -> Column:
    """Text to a number, NULL when it is not one."""
    return c.try_cast("double")


def strip_code_prefix(c: Column) -> Column:
    """``IS: Iceland`` -> ``Iceland``: drops a leading two-letter code, colon and spaces."""
    return F.regexp_replace(c, r"^[A-Z]{2}:\s*", "")


def absolute_url(href: Column, origin: Column) -> Column:
    """``href`` when it starts with ``http``, else the site origin followed by it."""
    return F.when(href.startswith("http"), href).otherwise(F.concat(origin, href))


def url_origin(url: Column) -> Column:
    """Scheme and host of an absolute URL: ``https://www.example.org``."""
    return F.regexp_extract(url, r"^([A-Za-z][A-Za-z0-9+.-]*://[^/?#]*)", 1)


# Icelandic and other accented letters and their ASCII spelling in column names.
_ONE_TO_ONE_FROM = "áàâäéíóöúüýð"
_ONE_TO_ONE_TO = "aaaaeioouuyd"


def clean_name(c: Column) -> Column:
    """Header text to a lower-case ASCII snake-case name (``Mánuður`` -> ``manudur``).

    Letters are lower-cased and transliterated (þ -> th, æ -> ae), every run of
    other characters becomes ``_``, leading and trailing ``_`` are dropped and
    an empty result becomes ``x``.  Uniqueness within a header is handled by
    the caller, which knows the field order.
    """
    s = F.lower(c)
    s = F.translate(s, _ONE_TO_ONE_FROM, _ONE_TO_ONE_TO)
    s = F.replace(F.replace(s, F.lit("þ"), F.lit("th")), F.lit("æ"), F.lit("ae"))
    s = F.regexp_replace(s, "[^a-z0-9]+", "_")
    s = F.regexp_replace(s, "^_+|_+$", "")
    return F.when(s == "", F.lit("x")).otherwise(s)
