"""Main text of web pages, with boilerplate found by comparing the pages of a site.

The elements of all pages of one host are merged into a style tree, where
elements with the same tags and classes from the root down share a node.  Each
node keeps how often each content and each sequence of child tags occurred.
Their entropies tell its importance: a menu that is the same on every page has
none, while articles differ everywhere.  Copies of a page count as one, as they
say nothing about the site's template.  Texts that recur in nodes of low
importance are removed from each page, together with branches that their own
markup declares as menus, adverts, forms and so on.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthwise.llm.batches import text_pieces, texts_of
from monthwise.sources.tables import read_table

#: A text seen at least so often in a node with an importance (0 to 1) below the second figure is boilerplate.
LEAST_SEEN = 8
LEAST_IMPORTANCE = 0.2
#: The same for nodes in articles whose names hint at boilerplate.
LEAST_HINTED = 0.5

TOKEN = re.compile(
    r"""<!--.*?(?:--!?>|\Z)|<[!?][^>]*(?:>|\Z)"""
    r"""|<(/?)([A-Za-z][^\s/>]*)([^>=]*+(?:=\s*(?:"[^"]*"|'[^']*')?[^>=]*+)*+)(?:>|\Z)""", re.DOTALL)
NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is no text of the page; it is skipped up to their end tag.
OPAQUE = set("script style noscript template textarea title iframe object svg select annotation annotation-xml".split())
BLOCKS = set("""address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption
figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section summary
table tbody tfoot thead tr ul""".split())
#: Elements that an element of the same group ends when it starts, unless one of the last set stands between.
ENDS = [({"li"}, {"ul", "ol", "menu"}), ({"dt", "dd"}, {"dl"}), ({"tr"}, {"table"}), ({"td", "th"}, {"tr", "table"})]
NOISE_TAGS = set("nav aside footer form button dialog menu search head".split())
#: Words in class, id and role that mark boilerplate, if all other words of the name only say where or in what it stands.
NOISE_NAMES = set("""ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments
complementary consent contentinfo cookie cookies dialog disqus footer masthead menu modal nav navbar navigation
newsletter notice pagination popup promo promoted related replies search share sharing sidebar social sponsor
sponsored subscribe toolbar widget""".split())
FRAME_WORDS = set("""area articles bar block blocks body bottom box button buttons center column container content div
extra fixed form frame global group holder icons inner item items left link links list main mobile news outer page
panel placeholder posts primary reader readers region right row secondary section signup site slot space stories sub
thread top unit user users wrap wrapper zone""".split())
#: Noise names of one word that mark it in articles too, where the other ones may belong to the subject.
SURE_NAMES = set("""ad ads advert adverts advertisement advertising comments cookies disqus newsletter pagination share
sharing sidebar sponsored subscribe toolbar""".split())
#: These are no part of the text however long they are.
NEVER_TEXT = set("ad ads advert adverts advertisement advertising comment comments cookie cookies disqus replies".split())
HEADINGS = set("h1 h2 h3 h4 h5 h6 hgroup".split())
#: How much a character in a link counts as text, and the share of the longest part's text that other places need.
LINKED = 0.25
ENOUGH = 1 / 3
#: Parts in which the pages of a host are read again.
HOST_PARTS = 16
#: How many names of a page may turn out to hold most of its text, one inside the other.
NAMES_TRUSTED = 8
ROOTS = {"html", "body", "main", "article"}
#: Elements that hold the whole page and so are never boilerplate.
WHOLE = {"html", "body"}


@lru_cache(1 << 16)
def is_noise(name: str, in_article: bool) -> bool:
    """Whether a name marks boilerplate, as ``comment-list`` does and ``social-history`` or ``has-sidebar`` don't."""
    words = [w for w in re.split("[_-]+", name) if not w.isdigit()]
    if in_article and len(words) == 1:
        return words[0] in SURE_NAMES
    return not NOISE_NAMES.isdisjoint(words) and all(w in NOISE_NAMES or w in FRAME_WORDS for w in words)


class Page:
    """One pass over a page's markup: its text blocks, and what its branches contribute to the style tree."""

    def __init__(self, source: str, removed: frozenset[int] = frozenset(), trusted: frozenset[str] = frozenset()):
        # text, place (2 in an article, 1 in main, 0 elsewhere), number of the outermost article, amount of text, whether a title
        self.blocks: list[tuple[str, int, int, float, bool]] = []
        self.branches: list[tuple[int, int, int]] = []  # node, hash of its text (never 0), hash of its child tags
        self.removed, self.trusted = removed, trusted
        self.named: Counter = Counter()  # amount of text left out because of a name
        self.in_main: set[int] = set()  # articles that stand in main
        self.levels: defaultdict[str, list[int]] = defaultdict(list)  # where elements of each tag are open
        self.text: list[str] = []
        self.amount = 0.0
        self.articles = 0
        # tag, node, whether boilerplate (2 if only by its id), place as in blocks, hashes of the text and child tags so far, blocks before it
        self.open: list[list] = [["", 0, False, 0, 0, 0, 0]]
        at = 0
        while token := TOKEN.search(source, at):
            self.say(source[at : token.start()])
            at = token.end()
            if not (tag := (token[2] or "").lower()):
                continue
            if token[1]:
                self.close(tag)
            elif tag in OPAQUE:
                end = re.compile(rf"</{re.escape(tag)}\b[^>]*(?:>|\Z)", re.IGNORECASE).search(source, at)
                at = end.end() if end else len(source)
            else:
                self.start(tag, token[3])
        self.say(source[at:])
        self.end_block()
        self.pop_to(1)

    def say(self, raw: str) -> None:
        if not raw:
            return
        amount = len(raw) * (LINKED if self.levels["a"] else 1)
        if isinstance(noise := self.open[-1][2], str):
            self.named[noise] += amount
        elif not noise:
            self.text.append(raw)
            self.amount += amount
            if not raw.isspace():
                self.open[-1][4] = crc32(raw.encode(), self.open[-1][4])

    def end_block(self) -> None:
        if self.text:
            text = " ".join(html.unescape("".join(self.text)).split())
            if text:
                place = self.open[-1][3]
                self.blocks.append((text, place, self.articles if place == 2 else 0, self.amount, bool(self.levels["h1"])))
            self.text, self.amount = [], 0.0

    def start(self, tag: str, attributes: str) -> None:
        if tag in BLOCKS:
            self.end_block()
            self.end_open({"p"}, {"button", "td", "th", "table"})
        elif tag == "br" or tag in ("td", "th"):
            self.text.append(" ")
        for group, walls in ENDS:
            if tag in group:
                self.end_open(group, walls)
        parent = self.open[-1]
        if tag in HEADINGS and isinstance(parent[2], str) and parent[2].startswith("#") and not parent[5]:
            parent[2] = False  # the id is the anchor of a section of the text
        parent[5] = crc32(tag.encode(), parent[5])
        if tag in VOID:
            return
        named = [(a.lower(), (b or c or d).lower()) for a, b, c, d in NAMES.findall(attributes)] if "=" in attributes else []
        names = " ".join(name for _, name in named)
        place = 2 if tag == "article" or parent[3] == 2 else 1 if tag == "main" or "main" in names.split() else parent[3]
        if place == 2 != parent[3]:
            self.articles += 1
            if parent[3] or self.levels["main"]:
                self.in_main.add(self.articles)
        noise = parent[2] or tag in NOISE_TAGS or tag == "header" and not place
        hinted = False
        if not noise and names and tag not in ROOTS - {"article"} and names not in self.trusted:
            marks = {a for a, value in named for name in value.split() if is_noise(name, parent[3] == 2)}
            if tag in HEADINGS:
                marks.discard("id")
            if marks:  # "#": only by its id
                noise = "#" + names if marks == {"id"} and (tag == "section" or parent[3]) else names
            hinted = not NOISE_NAMES.isdisjoint(re.split(r"[\s_-]+", names))
        node = crc32(f"/{tag} {names}".encode(), parent[1]) & 0x7FFFFFFE | hinted  # odd if hinted
        self.levels[tag].append(len(self.open))
        self.open.append([tag, node, noise, place, 0, 0, len(self.blocks)])

    def innermost(self, tags: set[str]) -> int:
        """Where the innermost open element of these tags is, 0 if none is."""
        return max((self.levels[t][-1] for t in tags if self.levels[t]), default=0)

    def end_open(self, tags: set[str], walls: set[str]) -> None:
        if (at := self.innermost(tags)) > self.innermost(walls - tags):
            self.pop_to(at)

    def close(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_block()
        if at := self.innermost({tag}):
            self.pop_to(at)

    def pop_to(self, size: int) -> None:
        while len(self.open) > size:
            tag, node, _, _, text, children, before = self.open.pop()
            self.levels[tag].pop()
            if not text:
                continue
            self.open[-1][4] = crc32(text.to_bytes(4, "little"), self.open[-1][4])
            if tag in BLOCKS and tag not in WHOLE:
                self.branches.append((node, text, children))
                if node << 32 | text in self.removed:
                    self.end_block()
                    del self.blocks[before:]

    def amounts(self) -> tuple[Counter, Counter]:
        """Amounts of text by place, and by place and article."""
        places, parts = Counter(), Counter()
        for _, place, article, amount, _ in self.blocks:
            places[place] += amount
            parts[place, article] += amount
        return places, parts

    def text_at(self, places: set[int]) -> str:
        return "\n".join(text for text, place, *_ in self.blocks if place in places)

    def main_text(self) -> str:
        """The blocks of all places that have enough text beside the page's longest part.

        The parts are each article, the rest of main, and the rest of the page.
        If an article is the longest part, main around it belongs to it, and so
        does what stands between a title and an article without one.
        """
        places, parts = self.amounts()
        longest = max(parts, key=parts.get, default=(0, 0))
        chosen = {p for p, amount in places.items() if amount >= ENOUGH * parts[longest]}
        if longest[1] in self.in_main:
            chosen.add(1)
        begin = end = 0
        if longest[1] and not any(title and article == longest[1] for _, _, article, _, title in self.blocks):
            end = next(k for k, block in enumerate(self.blocks) if block[2] == longest[1])
            begin = next((k for k in range(end - 1, -1, -1) if self.blocks[k][4] or self.blocks[k][2]), end)
            if not self.blocks[begin][4] or self.blocks[begin][2]:
                begin = end  # another article, or no title
        return "\n".join(block[0] for k, block in enumerate(self.blocks) if block[1] in chosen or begin <= k < end)

    def own_text(self) -> str:
        """What tells a page from its copies: the text its markup declares as main, and the place with the longest part.

        Either alone could be the same on all pages of a site.
        """
        places, parts = self.amounts()
        return self.text_at({max(places), max(parts, key=parts.get)[0]}) if places else ""


def read_page(source: str, removed: frozenset[int] = frozenset()) -> Page:
    """A page without articles keeps most of its text, whatever names it has."""
    page = Page(source, removed)
    trusted: set[str] = set()
    for _ in range(NAMES_TRUSTED):
        kept = sum(block[3] for block in page.blocks)
        name, amount = max(page.named.items(), key=lambda n: n[1], default=("", 0))
        if amount <= kept or any(block[2] for block in page.blocks) or not NEVER_TEXT.isdisjoint(re.split(r"[#\s_-]+", name)):
            break
        trusted.add(name.removeprefix("#"))
        page = Page(source, removed, frozenset(trusted))
    return page


def _read_branches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in text_pieces(batches, "html"):
        pages = [read_page(source) for source in texts_of(piece, "html")]
        copies = [int.from_bytes(blake2b(p.own_text().encode(), digest_size=8).digest(), "little", signed=True) for p in pages]
        yield pa.record_batch({"host": piece.column("host"), "copy": pa.array(copies, pa.int64()),
                               "branches": pa.array([np.array(p.branches, np.int64).tobytes() for p in pages], pa.binary())})


def _count_branches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in text_pieces(batches, "branches"):
        seen: Counter = Counter()
        for host, branches in zip(piece.column("host").to_pylist(), piece.column("branches").to_pylist()):
            for node, text, children in np.frombuffer(branches, np.int64).reshape(-1, 3).tolist():
                seen[host, node, 0, text] += 1
                seen[host, node, 1, children] += 1
        rows = [(*key, n) for key, n in seen.items()]
        host, node, kind, content, n = zip(*rows) if rows else [()] * 5
        yield pa.record_batch({"host": pa.array(host, pa.string()), "node": pa.array(node, pa.int64()),
                               "kind": pa.array(kind, pa.int32()), "content": pa.array(content, pa.int64()),
                               "n": pa.array(n, pa.int64())})


def style_tree(pages: DataFrame, least_seen: int = LEAST_SEEN) -> DataFrame:
    """The merged nodes of every host: ``host, node``, their ``importance`` and ``recurring`` texts.

    ``pages`` has ``host`` and ``html``.  Pages of a host with the same main
    text count once.  The importance is the larger entropy of the node's
    contents and of its sequences of child tags, as a share of the largest
    possible one.  Texts, as hashes, recur if they were seen ``least_seen`` times.
    """
    counts = (
        pages.select("host", "html").mapInArrow(_read_branches, "host string, copy long, branches binary")
        .groupBy("host", "copy").agg(F.min("branches").alias("branches"))
        .mapInArrow(_count_branches, "host string, node long, kind int, content long, n long")
    )
    n = F.col("n")
    return (
        counts.groupBy("host", "node", "kind", "content").agg(F.sum("n").alias("n"))
        .groupBy("host", "node", "kind").agg(
            F.sum("n").alias("seen"), F.sum(n * F.log(n)).alias("weighted"),
            F.collect_list(F.when((F.col("kind") == 0) & (n >= least_seen), F.col("content"))).alias("recurring"))
        .withColumn("entropy", F.when(F.col("seen") > 1, 1 - F.col("weighted") / F.col("seen") / F.log("seen"))
                    .otherwise(1.0))
        .groupBy("host", "node").agg(F.max("entropy").alias("importance"),
                                     F.flatten(F.collect_list("recurring")).alias("recurring"))
    )


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in text_pieces(batches, "html"):
        removed = [frozenset(r or ()) for r in piece.column("removed").to_pylist()]
        texts = [read_page(source, r).main_text() for source, r in zip(texts_of(piece, "html"), removed)]
        yield pa.record_batch({"page_id": piece.column("page_id"), "text": pa.array(texts, pa.string())})


def extract_articles(pages: DataFrame, least_seen: int = LEAST_SEEN,
                     least_importance: float = LEAST_IMPORTANCE, least_hinted: float = LEAST_HINTED) -> DataFrame:
    """The main text of every page of ``pages`` (``page_id, url, html``): ``page_id, text``.

    White space inside a block becomes one space, blocks are joined by line
    ends, and character references are decoded.  What recurs on a site is
    removed inside articles too; copied pages keep their text, as they count
    as one page.  A null or empty page has an empty text; pages without a host
    form one site; an empty table gives no rows; equal rows get equal texts;
    other columns are ignored.
    """
    host = F.coalesce(F.lower(F.regexp_extract(F.col("url").cast("string"), r"^[^:/?#]*:?//([^/?#]*)", 1)), F.lit(""))
    p = pages.select(F.col("page_id").cast("long"), host.alias("host"), F.col("html").cast("string"))
    boilerplate = (
        style_tree(p, least_seen)
        .where(F.col("importance") < F.when(F.col("node") % 2 == 1, least_hinted).otherwise(least_importance))
        .select("host", "node", F.explode("recurring").alias("text"))
        .groupBy("host").agg(  # about as many as the site's templates have elements
            F.collect_list(F.shiftleft("node", 32).bitwiseOR(F.col("text"))).alias("removed"))
    )
    # One host may have most of the pages: each host's pages are split, and what to remove is repeated for each part.
    parts = boilerplate.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(HOST_PARTS - 1))))
    split = p.withColumn("part", F.pmod(F.xxhash64("page_id"), F.lit(HOST_PARTS)).cast("int"))
    return split.join(parts, ["host", "part"], "left").select("page_id", "html", "removed").mapInArrow(
        _extract, "page_id long, text string")


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every stored page, with its number of characters."""
    return extract_articles(read_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
