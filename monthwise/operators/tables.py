"""Column and row-order utilities for result tables."""

from __future__ import annotations

import re
import unicodedata

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Letters spelled out in ASCII column names (others lose their accents).
_SPELLED = {"þ": "th", "æ": "ae", "ð": "d", "ø": "o", "ß": "ss"}


def drop_columns(df: DataFrame, *names: str) -> DataFrame:
    """Drops columns by name; an unknown name is an error (Spark would ignore it)."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise KeyError(f"no such columns: {missing}")
    return df.drop(*names)


def clean_column_name(name: str) -> str:
    """A header as a lower-case ASCII snake-case name: ``Mánuður`` -> ``manudur``."""
    s = "".join(_SPELLED.get(ch, ch) for ch in name.lower())
    s = unicodedata.normalize("NFKD", s).encode("ascii", "ignore").decode("ascii")
    s = re.sub(r"[^a-z0-9]+", "_", s).strip("_")
    return s or "x"


def clean_column_names(df: DataFrame) -> DataFrame:
    """Renames every column to a unique snake-case name (repeats get ``_2``, ``_3`` ...)."""
    seen: dict[str, int] = {}
    names = []
    for c in df.columns:
        base = clean_column_name(c)
        seen[base] = seen.get(base, 0) + 1
        names.append(base if seen[base] == 1 else f"{base}_{seen[base]}")
    return df.toDF(*names)


def sort_series(df: DataFrame, *cols: str, within_files: bool = False) -> DataFrame:
    """Ascending by the given columns (date first, by convention), missing values last.

    ``within_files`` sorts each partition on its own, for tables to be stored.
    """
    order = [F.asc_nulls_last(c) for c in cols]
    return df.sortWithinPartitions(*order) if within_files else df.orderBy(*order)
