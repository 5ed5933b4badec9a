"""Statistical extracts stored line by line.

A landed extract is one row of ``extract_files`` (``file_id``, ``kind``,
``area``) plus its physical lines in ``extract_lines`` (``file_id``,
``line_no``, ``line``).  Line 1 is a header; fields are separated by ``;``;
numbers use ``,`` as decimal mark and ``.`` as grouping mark; ``..`` marks a
missing value.  Files come with byte-order marks, ``\\r`` line ends, quoted
fields, empty lines, short lines and repeated lines.

Everything here is a Spark plan over the whole line table: the per-line work
is column expressions (split, transform, regex), the per-file header is a
join on ``file_id``, and the repeated-line rule is a window partitioned by
``(file_id, date, sex)``, so no file ever passes through one task whole.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from monthwise.functions.periods import _digits_as_int, _month_date, parse_period
from monthwise.functions.text import clean_name, parse_decimal_comma


@dataclass(frozen=True)
class Layout:
    """Field layout of one kind of extract (positions are 1-based)."""

    n_fields: int
    numeric: tuple[int, ...]
    sex: int | None = None


# Field layouts of the landed extract kinds.
LAYOUTS: dict[str, Layout] = {
    "cpi": Layout(3, (2, 3)),
    "sector_wages": Layout(3, (2, 3)),
    "visitors": Layout(3, (2, 3)),
    "labour_force": Layout(3, (2, 3)),
    "slack": Layout(2, (2,)),
    "hours": Layout(4, (4,), sex=2),
    "employment": Layout(7, (6, 7), sex=2),
    "stays": Layout(3, (3,)),
}

# Kinds dated by a year field and an Icelandic month-name field.
YEAR_MONTH_NAME_KINDS = ("stays",)
# Monthly kinds without a sex breakdown.
PLAIN_MONTHLY_KINDS = ("cpi", "sector_wages", "slack", "visitors", "labour_force")

# Icelandic month names, January to December.
MONTH_NAMES = [
    "Janúar", "Febrúar", "Mars", "Apríl", "Maí", "Júní",
    "Júlí", "Ágúst", "September", "Október", "Nóvember", "Desember",
]

INGEST_COLUMNS = ["file_id", "kind", "area", "line_no", "date", "sex", "field", "value"]


def _kind_map(values: dict) -> Column:
    args = []
    for k, v in values.items():
        args += [F.lit(k), v]
    return F.create_map(*args)


def _layout_lookup(kind: Column, attr: str) -> Column:
    if attr == "numeric":
        m = _kind_map({k: F.array(*[F.lit(p) for p in lay.numeric]) for k, lay in LAYOUTS.items()})
    elif attr == "sex":
        m = _kind_map({k: F.lit(lay.sex) for k, lay in LAYOUTS.items() if lay.sex is not None})
    else:
        m = _kind_map({k: F.lit(lay.n_fields) for k, lay in LAYOUTS.items()})
    return F.try_element_at(m, kind)


def month_number(name: Column) -> Column:
    """Month number of an exact Icelandic month name, else NULL."""
    m = F.create_map(*[x for i, n in enumerate(MONTH_NAMES, 1) for x in (F.lit(n), F.lit(i))])
    return F.try_element_at(m, name)


def date_from_month_name(year_text: Column, month_name: Column) -> Column:
    """First of the month for a numeric year and an exact Icelandic month name."""
    return _month_date(_digits_as_int(year_text), month_number(month_name))


def line_text(line: Column, line_no: Column) -> Column:
    """A physical line without one trailing CR and, on line 1, without a BOM."""
    s = F.regexp_replace(line, r"\r\z", "")
    return F.when(line_no == 1, F.regexp_replace(s, "^\ufeff", "")).otherwise(s)


def split_fields(text: Column) -> Column:
    """``;``-separated fields, each without enclosing double quotes and spaces."""
    return F.transform(
        F.split(text, ";", -1),
        lambda x: F.trim(F.regexp_replace(x, r'(?s)^"(.*)"\z', "$1")),
    )


def field(fields: Column, pos: int | Column) -> Column:
    """Field at a 1-based position; NULL when the line is shorter."""
    return F.try_element_at(fields, pos if isinstance(pos, Column) else F.lit(pos))


def line_date(kind: Column, fields: Column) -> Column:
    """Month of a data line: year and month name for ``stays``, else the period field."""
    return F.when(
        kind.isin(*YEAR_MONTH_NAME_KINDS),
        date_from_month_name(field(fields, 1), field(fields, 2)),
    ).otherwise(parse_period(field(fields, 1)))


def split_lines(lines: DataFrame, keep=()) -> DataFrame:
    """Non-empty lines with their fields: ``file_id, line_no, fields`` (plus ``keep`` columns)."""
    return (
        lines.select("file_id", "line_no", *keep, line_text(F.col("line"), F.col("line_no")).alias("text"))
        .where(F.col("text") != "")
        .select("file_id", "line_no", *keep, split_fields(F.col("text")).alias("fields"))
    )


def extract_headers(lines: DataFrame) -> DataFrame:
    """Header fields of every extract: ``file_id, header``."""
    return split_lines(lines.where(F.col("line_no") == 1)).select(
        "file_id", F.col("fields").alias("header")
    )


def parsed_lines(files: DataFrame, lines: DataFrame, kinds=None, valid_only: bool = False) -> DataFrame:
    """Every non-empty data line with its file's layout applied.

    Columns: ``file_id, kind, area, line_no, header_ok, n_fields, n_header,
    date, sex, texts, values, counted`` where ``texts``/``values`` hold the
    numeric fields in layout order and ``counted`` is false for a dated line
    that repeats the date and sex of a lower line of the same file.
    """
    f = files.select("file_id", "kind", "area")
    if kinds is not None:
        f = f.where(F.col("kind").isin(*kinds))
    per_file = f.join(extract_headers(lines), "file_id", "left").select(
        "file_id",
        "kind",
        "area",
        F.coalesce(F.size("header"), F.lit(0)).alias("n_header"),
        F.coalesce(F.size("header") == _layout_lookup(F.col("kind"), "n_fields"), F.lit(False)).alias(
            "header_ok"
        ),
    )
    if valid_only:
        per_file = per_file.where("header_ok")
    # Join first, so lines of other kinds (and rejected files) are dropped
    # before any per-line text work.
    data = split_lines(
        lines.where(F.col("line_no") > 1).select("file_id", "line_no", "line").join(per_file, "file_id"),
        keep=("kind", "area", "header_ok", "n_header"),
    )
    positions = _layout_lookup(F.col("kind"), "numeric")
    sex_pos = _layout_lookup(F.col("kind"), "sex")
    typed = data.select(
        "file_id",
        "kind",
        "area",
        "line_no",
        "header_ok",
        F.size("fields").alias("n_fields"),
        "n_header",
        line_date(F.col("kind"), F.col("fields")).alias("date"),
        F.when(sex_pos.isNotNull(), field(F.col("fields"), sex_pos)).alias("sex"),
        F.transform(positions, lambda p: field(F.col("fields"), p)).alias("texts"),
    ).withColumn("values", F.transform("texts", parse_decimal_comma))
    first = Window.partitionBy("file_id", "date", "sex").orderBy("line_no")
    return typed.withColumn(
        "counted", F.col("date").isNull() | (F.row_number().over(first) == 1)
    )


COUNTED_COLUMNS = ["file_id", "kind", "area", "line_no", "date", "sex", "values"]


def counted_lines(files: DataFrame, lines: DataFrame, kinds=None) -> DataFrame:
    """Counted data lines of accepted files, numeric fields as an array.

    ``file_id, kind, area, line_no, date, sex, values``: the one parsed form
    every extract indicator starts from.
    """
    return parsed_lines(files, lines, kinds, valid_only=True).where(F.col("counted")).select(*COUNTED_COLUMNS)


def rows_from_counted(p: DataFrame) -> DataFrame:
    """One row per numeric field of counted lines (the ingest row form)."""
    return p.select(
        "file_id", "kind", "area", "line_no", "date", "sex", F.posexplode("values").alias("pos", "value")
    ).withColumn("field", (F.col("pos") + 1).cast("int")).select(*INGEST_COLUMNS)


def ingest_extracts(files: DataFrame, lines: DataFrame, kinds=None) -> DataFrame:
    """Typed rows of every landed extract whose header fits its kind.

    One row per counted data line and numeric field: ``file_id, kind, area,
    line_no, date, sex, field, value``.  ``field`` is the rank of the numeric
    field in the kind's layout (1 or 2).  Files whose header field count
    differs from the layout are rejected whole; see :func:`extract_quality`.
    """
    return rows_from_counted(counted_lines(files, lines, kinds))


def latest_extracts(rows: DataFrame, files: DataFrame) -> DataFrame:
    """The newest extract of every area and kind among those in ``rows``: ``file_id``.

    The latest ``fetched_at`` counts, the smallest ``file_id`` among equals.
    """
    fetched = rows.select("file_id").distinct().join(files.select("file_id", "kind", "area", "fetched_at"), "file_id")
    newest = F.max_by("file_id", F.struct("fetched_at", -F.col("file_id")))
    return fetched.groupBy("area", "kind").agg(newest.alias("file_id")).select("file_id")


def revised_figures(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Every change of an already published figure from one fetch to the next.

    ``rows`` are ingest rows.  A figure is one area, kind, month, sex and
    field; fetches without a value for it are passed over, so a gap is not a
    change.  The window of a figure holds one row per fetch.
    """
    figure = Window.partitionBy("area", "kind", "date", "sex", "field").orderBy("fetched_at", "file_id")
    published = rows.where(F.col("date").isNotNull() & F.col("value").isNotNull()).join(
        files.select("file_id", "fetched_at"), "file_id"
    )
    return published.withColumn("old_value", F.lag("value").over(figure)).where(
        F.col("value") != F.col("old_value")
    ).select(
        "area", "kind", "date", "sex", "field", "file_id", F.col("fetched_at").alias("revised_at"),
        "old_value", F.col("value").alias("new_value"),
    )


def name_fields(rows: DataFrame, names: dict[int, str]) -> DataFrame:
    """Adds ``name`` for the numeric field numbers in ``names``."""
    return rows.withColumn(
        "name", F.try_element_at(_kind_map({k: F.lit(v) for k, v in names.items()}), F.col("field"))
    )


def extract_quality(files: DataFrame, lines: DataFrame) -> DataFrame:
    """One validation row per landed extract.

    Line counts (data, short, undated, repeated), missing numeric values
    among counted lines, and the date range of counted lines.  Files without
    lines report zeros.
    """
    p = parsed_lines(files, lines)
    stats = p.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.count_if(F.col("n_fields") < F.col("n_header")).alias("short_lines"),
        F.count_if(F.col("date").isNull()).alias("undated_lines"),
        F.count_if(~F.col("counted")).alias("repeated_lines"),
        F.sum(
            F.when(
                F.col("counted"),
                F.size(F.filter("values", lambda v: v.isNull())),
            ).otherwise(0)
        ).alias("null_values"),
        F.min(F.when(F.col("counted"), F.col("date"))).alias("first_date"),
        F.max(F.when(F.col("counted"), F.col("date"))).alias("last_date"),
    )
    headers = extract_headers(lines)
    base = files.select("file_id", "kind", "area").join(headers, "file_id", "left")
    out = base.join(stats, "file_id", "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "file_id",
        "kind",
        "area",
        F.coalesce(F.size("header") == _layout_lookup(F.col("kind"), "n_fields"), F.lit(False)).alias(
            "header_ok"
        ),
        *[
            F.coalesce(F.col(c).cast("bigint"), zero).alias(c)
            for c in ("data_lines", "short_lines", "undated_lines", "repeated_lines", "null_values")
        ],
        "first_date",
        "last_date",
    )


def header_names(lines: DataFrame) -> DataFrame:
    """Every header field as a unique snake-case name: ``file_id, field_no, header, name``."""
    h = extract_headers(lines).select("file_id", F.posexplode("header").alias("pos", "header"))
    h = h.select("file_id", (F.col("pos") + 1).cast("int").alias("field_no"), "header").withColumn(
        "base", clean_name(F.col("header"))
    )
    dup = F.row_number().over(Window.partitionBy("file_id", "base").orderBy("field_no"))
    return h.select(
        "file_id",
        "field_no",
        "header",
        F.when(dup == 1, F.col("base")).otherwise(F.concat(F.col("base"), F.lit("_"), dup.cast("string"))).alias(
            "name"
        ),
    )


def period_dates(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Period text and month of every data line of every monthly extract."""
    monthly = files.where(~F.col("kind").isin(*YEAR_MONTH_NAME_KINDS)).select("file_id")
    data = split_lines(lines.where(F.col("line_no") > 1)).join(monthly, "file_id", "left_semi")
    period = field(F.col("fields"), 1)
    return data.select("file_id", "line_no", period.alias("period"), parse_period(period).alias("date"))


def numeric_field_texts(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Distinct numeric field texts of all extracts and their values."""
    p = parsed_lines(files, lines)
    t = p.select(F.explode("texts").alias("text")).where(F.col("text").isNotNull()).distinct()
    return t.select("text", parse_decimal_comma(F.col("text")).alias("value"))


def month_name_pairs(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Distinct year text and month name of the year/month-name extracts, dated."""
    f = files.where(F.col("kind").isin(*YEAR_MONTH_NAME_KINDS)).select("file_id")
    data = split_lines(lines.where(F.col("line_no") > 1)).join(f, "file_id", "left_semi")
    pairs = data.select(
        field(F.col("fields"), 1).alias("year_text"), field(F.col("fields"), 2).alias("month_name")
    ).distinct()
    return pairs.withColumn("date", date_from_month_name(F.col("year_text"), F.col("month_name")))


def field_headers(files: DataFrame, lines: DataFrame, kinds) -> DataFrame:
    """Header text of each numeric field: ``file_id, field, name``."""
    f = files.where(F.col("kind").isin(*kinds)).select("file_id", "kind")
    h = extract_headers(lines).join(f, "file_id")
    return h.select(
        "file_id",
        F.posexplode(
            F.transform(_layout_lookup(F.col("kind"), "numeric"), lambda p: field(F.col("header"), p))
        ).alias("pos", "name"),
    ).select("file_id", (F.col("pos") + 1).cast("int").alias("field"), "name")


# --- landed CSV files -----------------------------------------------------------

DEFAULT_PATH_PATTERN = r"/([a-z_]+)/([A-Za-z0-9]+)/[^/]+\z"


def read_landed_extracts(spark, paths, path_pattern: str = DEFAULT_PATH_PATTERN):
    """Landed extract CSV files as the ``(files, lines)`` pair the parser reads.

    Each file is read whole (an extract is a few kilobytes to megabytes) and
    split into physical lines, keeping the ``\\r`` of ``\\r\\n`` ends and a
    leading byte-order mark for the parser to handle.  ``file_id`` is a hash
    of the path; ``kind`` and ``area`` come from groups 1 and 2 of
    ``path_pattern`` (``.../<kind>/<area>/<file>`` by default).
    """
    raw = spark.read.text(paths, wholetext=True).select(
        F.input_file_name().alias("path"), F.col("value").alias("text")
    )
    files = raw.select(
        F.xxhash64("path").alias("file_id"),
        F.regexp_extract("path", path_pattern, 1).alias("kind"),
        F.regexp_extract("path", path_pattern, 2).alias("area"),
        F.col("path").alias("source_url"),
        "text",
    )
    split = F.split(F.regexp_replace("text", r"\n\z", ""), "\n", -1)
    lines = files.select("file_id", F.posexplode(split).alias("pos", "line")).select(
        "file_id", (F.col("pos") + 1).cast("int").alias("line_no"), "line"
    )
    return files.drop("text"), lines
