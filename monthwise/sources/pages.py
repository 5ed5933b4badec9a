"""Links of stored web pages.

A page's ``html`` is tokenised in the JVM by one left-to-right regular
expression whose alternatives are comments, declarations, raw-text elements
(``<script>``, ``<style>``, ``<title>``, ``<textarea>`` ...), ``<a>`` start tags
and all other tags.  Whichever construct starts first wins, the way a browser's
tokeniser sees it, so an ``<a>`` inside a comment, a script string or another
tag's quoted attribute is not a link.  The ``href`` of each ``<a>`` tag is read
attribute by attribute (double-quoted, single-quoted or unquoted; the first
``href`` wins).  Character references in the value are decoded by a small
vectorised Python helper, the only step that leaves the JVM, because the HTML
named-reference table is large.

Everything is per page, as array expressions on the page row: no shuffle.
"""

from __future__ import annotations

import sys

import html
import html.entities
import re

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark import cloudpickle

# The Python helpers below run inside tasks; ship them with the task by value
# so executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

from monthwise.functions.text import absolute_url, url_origin

# Elements whose content is text up to their own end tag.
_RAW_TEXT = "script|style|textarea|title|xmp|iframe|noembed|noframes|noscript"
_WS = r" \t\n\f\r"
# One attribute: a name, which may hold quotes, then perhaps "=" and a value.
# A quote opens a value only right after "="; an unclosed one runs to the end of
# the page.  Possessive quantifiers keep Java's regex engine from recursing once
# per character, which overflows its stack on long tags.
_NAME = rf"[^{_WS}/>][^{_WS}/>=]*+"
_ATTRIBUTE = rf"""{_NAME}(?:[{_WS}]*+=[{_WS}]*+(?:"[^"]*+(?:"|\z)|'[^']*+(?:'|\z)|[^{_WS}>"'][^{_WS}>]*+|(?=>)|\z))?+"""
_ATTRIBUTES = rf"(?:[{_WS}/]++|{_ATTRIBUTE})*+"
TOKEN_PATTERN = (
    r"(?is)<!--(?:-?>|.*?(?:--!?>|\z))"  # comments
    r"|<(?:[!?]|/[^a-z>])[^>]*+>?+"  # declarations and malformed end tags
    rf"|<({_RAW_TEXT})(?=[{_WS}/>]){_ATTRIBUTES}>.*?(?=</\1[{_WS}/>]|\z)"
    rf"|<plaintext(?=[{_WS}/>]){_ATTRIBUTES}>.*+"
    rf"|<a(?=[{_WS}/>])({_ATTRIBUTES})>"
    rf"|</?[a-z][^{_WS}/>]*+{_ATTRIBUTES}>"
    r"|</?[a-z].*+"  # a tag that the page never closes
)
_LINK_GROUP = 2

DEFAULT_SUFFIX = ".xlsx"


def _attribute_href(attributes: Column) -> Column:
    """Raw value of the first ``href`` among a tag's attributes, else NULL."""
    found = F.regexp_extract_all(attributes, F.lit(_ATTRIBUTE), 0)
    first = F.try_element_at(F.filter(found, lambda a: F.lower(F.regexp_extract(a, _NAME, 0)) == "href"), F.lit(1))
    value = F.regexp_replace(first, rf"^{_NAME}[{_WS}]*+(?:=[{_WS}]*+)?+", "")
    return F.regexp_replace(value, r"""(?s)^(["'])(.*)\1\z""", "$2")


_REF = re.compile(r"&(#[0-9]+;?|#[xX][0-9a-fA-F]+;?|[A-Za-z][A-Za-z0-9]*;?)")
_NAMED = html.entities.html5


def decode_attribute(value: str) -> str:
    """Decodes character references in an attribute value as a browser does.

    Named references without ``;`` are decoded only when not followed by an
    ASCII letter, digit or ``=`` (so ``?a=1&copy=2`` stays as written).
    """
    if value is None or "&" not in value:
        return value

    def replace(m: re.Match) -> str:
        body = m.group(1)
        if body.startswith("#"):
            return html.unescape(m.group(0))
        if body.endswith(";") and body in _NAMED:
            return _NAMED[body]
        name = body.rstrip(";")
        for cut in range(len(name), 0, -1):
            prefix = name[:cut]
            if prefix in _NAMED:
                rest = body[cut:]
                follow = rest[:1] if rest else value[m.end() : m.end() + 1]
                if follow.isascii() and (follow.isalnum() or follow == "="):
                    return m.group(0)
                return _NAMED[prefix] + rest
        return m.group(0)

    return _REF.sub(replace, value)


@F.pandas_udf(T.ArrayType(T.StringType()))
def _decode_all(values: pd.Series) -> pd.Series:
    return values.map(lambda arr: None if arr is None else [decode_attribute(v) for v in arr])


# Keeps the optimiser from copying the step into filters, which would read every page twice.
_decode_all = _decode_all.asNondeterministic()


def link_hrefs(html_col: Column) -> Column:
    """Raw ``href`` values of the page's ``<a>`` elements, in document order."""
    tokens = F.regexp_extract_all(html_col, F.lit(TOKEN_PATTERN), _LINK_GROUP)
    return F.filter(F.transform(F.filter(tokens, lambda t: t != ""), _attribute_href), lambda h: h.isNotNull())


def page_links(pages: DataFrame) -> DataFrame:
    """Pages with ``links``: decoded hrefs of their ``<a href>`` elements in order."""
    raw = pages.withColumn("_raw_links", link_hrefs(F.col("html")))
    return raw.withColumn("links", _decode_all(F.col("_raw_links"))).drop("_raw_links", "html")


def extract_links(pages: DataFrame) -> DataFrame:
    """One row per link: ``page_id, pos, href`` (pos is 1-based in document order)."""
    p = page_links(pages.select("page_id", "html"))
    return p.select("page_id", F.posexplode("links").alias("pos", "href")).select(
        "page_id", (F.col("pos") + 1).cast("int").alias("pos"), "href"
    )


def absolute_links(pages: DataFrame) -> DataFrame:
    """Every link made absolute against its page's scheme and host."""
    p = page_links(pages.select("page_id", "url", "html"))
    return p.select(
        "page_id", url_origin(F.col("url")).alias("origin"), F.posexplode("links").alias("pos", "href")
    ).select(
        "page_id",
        (F.col("pos") + 1).cast("int").alias("pos"),
        "href",
        absolute_url(F.col("href"), F.col("origin")).alias("url"),
    )


def first_matching_link(pages: DataFrame, suffix: str = DEFAULT_SUFFIX) -> DataFrame:
    """Per page, the first link ending in ``suffix`` (case-sensitive), made absolute.

    Pages without such a link give no row.  Columns: ``page_id, area, link``.
    """
    p = page_links(pages.select("page_id", "area", "url", "html"))
    first = F.try_element_at(F.filter("links", lambda h: h.endswith(suffix)), F.lit(1))
    return (
        p.select("page_id", "area", "url", first.alias("href"))
        .where(F.col("href").isNotNull())
        .select("page_id", "area", absolute_url(F.col("href"), url_origin(F.col("url"))).alias("link"))
    )
