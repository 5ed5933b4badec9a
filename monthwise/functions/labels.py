"""Report labels: sex and citizenship classes, age bands, percent texts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Two-way sex labels of the report: the stored code for men and the labels used.
MALE_CODE = "Karl"
MALE_LABEL = "Karlar"
FEMALE_LABEL = "Konur"

# Citizenship classes: the stored home-country name and the two class labels.
HOME_COUNTRY = "Ísland"
HOME_CLASS = "islenskt"
FOREIGN_CLASS = "erlent"

# Age bands of the report: upper bounds (exclusive) and labels, youngest first,
# then the label for everyone else (including unknown ages).
AGE_BANDS = [
    (25, "Undir 25 ára"),
    (35, "25-34 ára"),
    (45, "35-44 ára"),
    (55, "45-54 ára"),
]
OLDEST_BAND = "55 ára og eldri"
AGE_BAND_LABELS = [label for _, label in AGE_BANDS] + [OLDEST_BAND]


def recode_binary(c: Column, match: str, yes: str, no: str) -> Column:
    """``yes`` when ``c == match``, ``no`` for any other value, NULL for NULL."""
    return F.when(c == match, F.lit(yes)).when(c.isNotNull(), F.lit(no))


def recode_sex(c: Column) -> Column:
    """Stored sex code to the two-way report label; a missing code stays missing."""
    return recode_binary(c, MALE_CODE, MALE_LABEL, FEMALE_LABEL)


def citizenship_class(c: Column) -> Column:
    """``islenskt`` for exactly ``Ísland``, ``erlent`` for any other name, else NULL."""
    return recode_binary(c, HOME_COUNTRY, HOME_CLASS, FOREIGN_CLASS)


def age_band(age: Column) -> Column:
    """First band whose bound the age is below; unknown ages go to the oldest band."""
    out = None
    for bound, label in AGE_BANDS:
        cond = age < bound
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.otherwise(F.lit(OLDEST_BAND))


def format_percent(x: Column) -> Column:
    """A fraction as percent text with one decimal: 0.0734 -> ``7.3%``.

    ``x * 1000`` is rounded half to even, so 0.1225 gives ``12.2%``.  Zero is
    written without a sign and negatives carry ``-``.  NULL, NaN and infinite
    input give NULL.
    """
    tenths = F.rint(x * 1000)
    finite = x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    t = F.abs(tenths).try_cast("bigint")
    text = F.concat(
        F.when(tenths < 0, F.lit("-")).otherwise(F.lit("")),
        F.floor(t / 10).cast("string"),
        F.lit("."),
        (t % 10).cast("string"),
        F.lit("%"),
    )
    return F.when(finite & t.isNotNull(), text)


def join_label(name: Column, pct: Column) -> Column:
    """``name pct``; the name alone when pct is NULL, pct alone when the name is."""
    return F.when(name.isNull() & pct.isNull(), F.lit(None).cast("string")).otherwise(
        F.concat_ws(" ", name, pct)
    )


def series_label(name: Column, value: Column) -> Column:
    """Hover label: series name, a space and the value as a percent."""
    return join_label(name, format_percent(value))
