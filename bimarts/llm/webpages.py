"""The main text of web pages, without what a site repeats on its pages.

Pages are parsed into pieces of text.  Outside a page's article, each piece
carries the hash of the element that it stands in, with all that the element
holds.  Spark counts on how many pages of the same host each hash occurs: what
many pages share is the site's template and is deleted first, whatever its tags
and names are.  If a box, menu or footer recurs as a whole, so does every
element in it; the innermost one is therefore all that a piece has to carry.
The article is what the page was written for, so passages that articles share
stay in it.

Tags and names settle what the counts leave, since menus, adverts and comments
differ from page to page and many hosts have few pages.  Only whole class names
count, so "related-work" and "text-navy" are no reason to delete anything.
"""

from __future__ import annotations

import json
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from itertools import groupby

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bimarts.llm.text import stored, text_chunks

# Elements that never hold text for readers.
HIDDEN = frozenset("script style template noscript head title iframe svg object".split())
# Elements that hold a site's own text.  A header does so outside an article only.
SITE = frozenset("nav footer aside button select textarea menu dialog".split())
# Elements without content of their own.
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements that stand inside a line of text; all others begin a new block.
INLINE = frozenset(
    "a abbr b bdi bdo button cite code data del dfn em font i iframe img input ins kbd label mark object picture q rp rt ruby s samp script"
    " select small span strong style sub sup svg template textarea time tt u var wbr".split()
)
# Elements that a page's own text stands in.
ARTICLE = frozenset(["article", "main"])
# An open element that ends where one of these begins.
CLOSED_BY = {
    "p": frozenset(
        "address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split()
    ),
    "li": frozenset(["li"]),
    "dt": frozenset(["dt", "dd"]),
    "dd": frozenset(["dt", "dd"]),
    "tr": frozenset(["tr"]),
    "td": frozenset(["td", "th", "tr"]),
    "th": frozenset(["td", "th", "tr"]),
    "option": frozenset(["option"]),
}
# Classes, ids and roles of adverts, notices, menus, sidebars and readers' comments, without numbers at their end.
NAMES = frozenset(
    """
    ad ads ad-banner ad-box ad-container ad-slot ad-unit advert adverts advertisement advertising banner sponsor sponsored promo
    cookie cookies cookie-banner cookie-bar cookie-consent cookie-notice gdpr notice site-notice popup modal newsletter subscribe
    breadcrumb breadcrumbs menu main-menu site-menu nav navbar navigation main-nav site-nav pagination pager toolbar
    header page-header site-header footer page-footer site-footer sidebar side-bar left-sidebar right-sidebar sidebar-left sidebar-right
    related related-articles related-links related-posts share share-buttons sharing social social-links social-share
    comment comments comment-form comment-list comment-section comments-area disqus disqus-thread responses user-comments user-responses
    complementary contentinfo
    """.split()
)
_NUMBER = re.compile(r"[-_]?\d+$")


class _Element:
    __slots__ = ("tag", "digest", "article", "hidden", "mark", "box", "value")


class _Page(HTMLParser):
    """Collects pieces of text, each with its line, its innermost mark and the element around it.

    A mark is an element that holds the site's or its readers' text by its tag
    or name: the mark above it (-1: none), its kind, and whether an article
    stands in it.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[_Element] = []
        self.tags = Counter()
        self.marks: list[list] = []
        self.pieces: list[tuple[int, int, str, _Element | None]] = []
        self.line: list[tuple[int, str]] = []
        self.lines = 0
        self.free_article = False

    def handle_starttag(self, tag, attrs):
        while self.open and tag in CLOSED_BY.get(self.open[-1].tag, ()):
            self._close()
        if tag not in INLINE:
            self._end_line()
        if tag in EMPTY:
            return
        above = self.open[-1] if self.open else None
        names = [n for k, v in attrs if k in ("class", "id", "role") and v for n in v.lower().split()]
        element = _Element()
        element.tag, element.value = tag, None
        element.digest = xxhash.xxh64(f"<{tag} {' '.join(names)}>")
        element.article = tag in ARTICLE or bool(above and above.article)
        element.hidden = tag in HIDDEN or bool(above and above.hidden)
        element.box = above.box if above and tag in INLINE else element
        element.mark = above.mark if above else -1
        if tag in ARTICLE:
            self._enter_article(element.mark)
        elif kind := self._kind(tag, names, element.article):
            self.marks.append([element.mark, kind, False])
            element.mark = len(self.marks) - 1
        self.open.append(element)
        self.tags[tag] += 1

    def _kind(self, tag: str, names: list[str], in_article: bool) -> str | None:
        if tag in SITE or (tag == "header" and not in_article):
            return "site"
        if tag not in ("html", "body"):
            plain = {_NUMBER.sub("", n).replace("_", "-") for n in names} & NAMES
            if any(not (in_article and n.endswith("header")) for n in plain):
                return "named"
        return "form" if tag == "form" else None

    def _enter_article(self, mark: int) -> None:
        self.free_article |= mark < 0
        while mark >= 0 and not self.marks[mark][2]:
            self.marks[mark][2] = True
            mark = self.marks[mark][0]

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self._end_line()
        if self.tags[tag]:
            while self._close() != tag:
                pass

    def handle_data(self, data):
        element = self.open[-1] if self.open else None
        if element and element.hidden:
            return
        if element:
            element.digest.update(data)
        self.line.append((element.mark if element else -1, data))

    def _end_line(self):
        if any(not data.isspace() for _, data in self.line):
            box = self.open[-1].box if self.open else None
            for mark, run in groupby(self.line, lambda piece: piece[0]):
                self.pieces.append((self.lines, mark, "".join(data for _, data in run), box))
            self.lines += 1
        self.line = []

    def _close(self) -> str:
        if self.open[-1].tag not in INLINE:
            self._end_line()
        element = self.open.pop()
        self.tags[element.tag] -= 1
        value = element.digest.intdigest()
        if self.open and not element.hidden:
            self.open[-1].digest.update(value.to_bytes(8, "little"))
        if not element.article and element.tag not in ("html", "body"):
            element.value = value - (1 << 63)
        element.digest = None
        return element.tag

    def finish(self) -> dict:
        self.close()
        self._end_line()
        while self.open:
            self._close()
        pieces = [{"line": n, "mark": m, "text": t, "subtree": box and box.value} for n, m, t, box in self.pieces]
        marks = [{"above": above, "kind": kind, "article": article} for above, kind, article in self.marks]
        return {"pieces": pieces, "marks": marks, "free_article": self.free_article}


def parse(source: str) -> dict:
    """The ``pieces`` and ``marks`` of a page, and whether an article stands outside all marks."""
    page = _Page()
    page.feed(source)
    return page.finish()


def settle(page: dict, templates: set[int]) -> list[str]:
    """The lines of a parsed page that are its own, given the hashes of its elements that are the site's template.

    An article outside all marks is the page's text, and everything marked
    goes.  Failing that, a named element or form that holds an article only
    surrounds the page.  On pages without an article, so does a form with at
    least half of the text that is left.
    """
    left = [p for p in page["pieces"] if p["subtree"] not in templates]
    marks, gone = page["marks"], []
    rescued = not page["free_article"]
    for mark in marks:
        around = mark["above"] >= 0 and gone[mark["above"]]
        gone.append(around or mark["kind"] == "site" or (mark["kind"] == "named" and not (rescued and mark["article"])))
    left = [p for p in left if p["mark"] < 0 or not gone[p["mark"]]]

    sizes = [0] * (len(marks) + 1)  # The last one is the text outside all marks.
    for p in left:
        sizes[p["mark"]] += len("".join(p["text"].split()))
    total = sum(sizes)
    for i in reversed(range(len(marks))):
        if marks[i]["above"] >= 0:
            sizes[marks[i]["above"]] += sizes[i]
    has_article = page["free_article"] or any(m["article"] and not g for m, g in zip(marks, gone))
    for i, mark in enumerate(marks):
        surrounds = (rescued and mark["article"]) or (not has_article and 2 * sizes[i] >= total)
        gone[i] = gone[i] or (mark["above"] >= 0 and gone[mark["above"]]) or (mark["kind"] == "form" and not surrounds)
    own = [p for p in left if p["mark"] < 0 or not gone[p["mark"]]]
    lines = ("".join(p["text"] for p in line) for _, line in groupby(own, lambda p: p["line"]))
    return [text for line in lines if (text := " ".join(line.split()))]


def main_text(pages: DataFrame, many: int = 20, share: float = 0.01) -> DataFrame:
    """``page_id``, ``url`` and ``text`` of every page, without markup and without its site's template.

    An element outside the article is a template if it is on at least ``many``
    pages of its host and on the share ``share`` of them.  Blocks keep their
    order; white space inside a block becomes one space, and one space joins
    the blocks.  NULL and empty pages have the text ''.  A NULL url, or one
    without a host, counts as a host of its own.  Repeated rows are separate
    pages; a repeated ``page_id`` loses the templates found on any of its rows.
    """
    rows = pages.selectExpr("cast(page_id as long) as page_id", "cast(url as string) as url", "cast(html as string) as html")
    parsed = stored(rows.mapInArrow(_parser, "page_id long, url string, subtrees array<long>, packed binary"), "parsed-pages")
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit("")).alias("host")
    seen = parsed.select("page_id", host, F.explode("subtrees").alias("subtree"))
    shared = seen.groupBy("host", "subtree").agg(F.count("*").alias("times")).filter(F.col("times") >= many)
    pages_of = parsed.groupBy(host).agg(F.count("*").alias("pages"))
    templates = shared.join(pages_of, "host").filter(F.col("times") >= share * F.col("pages")).select("host", "subtree")

    templates = stored(templates, "site-templates")
    deleted = seen.join(templates, ["host", "subtree"]).groupBy("page_id").agg(F.collect_set("subtree").alias("templates"))
    # Written down, the list has a known size: Spark broadcasts it while it is small, and the pages stay in place.
    deleted = stored(deleted, "deleted-subtrees")
    return parsed.drop("subtrees").join(deleted, "page_id", "left").mapInArrow(_settler, "page_id long, url string, text string")


def _parser(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk, sources in text_chunks(batches, "html"):
        found = [parse(s.decode()) for s in sources]
        subtrees = [sorted({p["subtree"] for p in page["pieces"]} - {None}) for page in found]
        # Parsed pages may have to move to where their templates are, so they travel compressed.
        packed = [zlib.compress(json.dumps(page, ensure_ascii=False, separators=(",", ":")).encode(), 1) for page in found]
        columns = [chunk.column("page_id"), chunk.column("url"), pa.array(subtrees, pa.list_(pa.int64())), pa.array(packed, pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "subtrees", "packed"])


def _settler(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = zip(batch.column("packed"), batch.column("templates").to_pylist())
        texts = [" ".join(settle(json.loads(zlib.decompress(packed.as_py())), set(templates or ()))) for packed, templates in found]
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"]
        )
