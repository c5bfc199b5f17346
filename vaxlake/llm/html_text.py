"""Main text of web pages, by rules over blocks.

Menus, forms, adverts and the like go by their tags and names, but a form or a named element that holds
most of the page's text is a wrapper and stays.  The first pass over the other blocks
looks at link density, length and stop-word density and leaves short or unclear blocks open.  The
second pass gives these the label of the nearest decided neighbours.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

#: Elements without running text, and elements around it.
SKIPPED = frozenset("head script style noscript template nav footer aside button select textarea input dialog menu iframe object svg canvas audio video".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset("address article aside blockquote body caption dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
MAIN = frozenset(["article", "main"])
#: Words in class or id names of what is not the article.
NAMES = frozenset("ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer masthead menu modal nav navbar navigation newsletter notice notices pagination popup promo promoted promotion related replies reply respond share sharing sidebar signup skip social sponsor sponsored subscribe toolbar widget".split())
#: Elements of running text: in an article only the names of adverts tell them from it.
PROSE = frozenset("p blockquote pre h1 h2 h3 h4 h5 h6 li td dd dt figcaption".split())
ADVERTS = frozenset("ad ads advert adverts advertisement advertising promo promoted promotion sponsor sponsored".split())
#: Names of what readers wrote, which may be longer than the article.
COMMENTS = frozenset("comment comments disqus replies reply respond".split())
#: Words that make a name tell how an element looks, as in has-sidebar or comments-open.
STATES = frozenset("closed disabled enabled has hidden no not open with without".split())
ROLES = frozenset("alert banner complementary contentinfo dialog menu menubar navigation search toolbar".split())
#: Frequent words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
a an and are as at be by for from has he her his in is it of on or she that the their they this to was were which with you
als auf aus bei das dem den der des die ein eine er es für im ist mit nicht sich sie sind und von war wie zu zum
au aux ce dans de des du elle en est et il la le les leur ne par pas plus pour que qui se sont sur un une
al con como del el ella esta la las lo los más no para pero por se sin su una y
""".split())
LINKED, LONG, STOPPED = 0.5, 10, 0.1
_NAME = re.compile(r"[a-z]+")


class Block(NamedTuple):
    text: str
    linked: int  # characters in links
    article: bool  # whether it stands in an article
    doubtful: tuple[int, ...]  # numbers of the elements around it that may be boilerplate


class Page(HTMLParser):
    """Collects the blocks of a page."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[str] = []
        self.times = Counter[str]()  # how often each tag is open
        self.skipped: int | None = None  # depth of the element that is left out
        self.doubtful: list[tuple[int, int]] = []  # depth and number of open elements that may be boilerplate
        self.doubts = 0
        self.wrappers: set[int] = set()  # those of them around a main element
        self.parts: list[str] = []
        self.linked = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            if tag != "br" and "p" in self.open[-6:]:  # a block ends an open paragraph
                self._close("p")
            if tag == "li" and self.open and self.open[-1] == "li":
                self._close("li")
            self._flush()
        if tag in VOID:
            if tag == "br":
                self.parts.append(" ")
            return
        self.open.append(tag)
        self.times[tag] += 1
        if self.skipped is not None:
            return
        if tag == "main":
            self.wrappers.update(number for _, number in self.doubtful)
        boilerplate = self._boilerplate(tag, attrs)
        if boilerplate:
            self.skipped = len(self.open)
        elif boilerplate is None:
            self.doubtful.append((len(self.open), self.doubts))
            self.doubts += 1

    def _in_article(self) -> bool:
        return any(self.times[tag] for tag in MAIN)

    def _boilerplate(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool | None:
        """Whether an element is left out; None if that depends on how much of the page it holds."""
        if tag in SKIPPED or tag == "header" and not self._in_article():
            return True
        found: bool | None = None if tag == "form" else False
        for name, value in attrs:
            if name == "hidden" or name == "role" and value in ROLES:
                return True
            if name in ("class", "id") and value and tag not in ("html", "body", "main"):
                tokens = value.lower().split()
                if not COMMENTS.isdisjoint(tokens):
                    return True
                if tag in PROSE and self._in_article():
                    if not ADVERTS.isdisjoint(tokens):
                        return True
                    continue
                # an article's class also lists its topics, as in tag-social
                names = [{t} if tag == "article" else set(_NAME.findall(t)) for t in tokens]
                if any(n & NAMES and not n & STATES for n in names):
                    if tag not in BLOCKS:
                        return True
                    found = None
        return found

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self._flush()
        self._close(tag)

    def _close(self, tag: str) -> None:
        if self.times[tag]:
            depth = len(self.open)
            while self.open[depth - 1] != tag:
                depth -= 1
            if self.doubtful and self.doubtful[-1][0] >= depth:
                self._flush()
                self.doubtful = [d for d in self.doubtful if d[0] < depth]
            self.times.subtract(self.open[depth - 1 :])
            del self.open[depth - 1 :]
            if self.skipped is not None and len(self.open) < self.skipped:
                self.skipped = None

    def handle_data(self, data: str) -> None:
        if self.skipped is None:
            self.parts.append(data)
            if self.times["a"]:
                self.linked += len(data.strip())

    def _flush(self) -> None:
        if self.parts:
            if text := " ".join("".join(self.parts).split()):
                self.blocks.append(Block(text, self.linked, self._in_article(), tuple(n for _, n in self.doubtful)))
            self.parts, self.linked = [], 0

    def finish(self) -> list[Block]:
        self.close()
        self._flush()
        return self.blocks


def first_pass(text: str, linked: int) -> bool | None:
    """Whether a block is text of the article; None if that is open."""
    if linked > LINKED * len(text):
        return False
    found = [w.strip(".,;:!?\"'()«»„“”%&*#$") for w in text.lower().split()]
    if len(found) >= LONG and sum(w in STOP_WORDS for w in found) >= STOPPED * len(found):
        return True
    return None


def second_pass(labels: list[bool | None]) -> list[bool]:
    """Give open blocks the label of the nearest decided one; text wins a tie.

    Where no block is accepted, say in a language without stop words here, rejected ones speak for themselves alone.
    """
    if True not in labels:
        return [label is None for label in labels]
    before: list[tuple[int, bool] | None] = []
    last = None
    for k, label in enumerate(labels):
        last = (k, label) if label is not None else last
        before.append(last)
    out, after = [], None
    for k in range(len(labels) - 1, -1, -1):
        if labels[k] is not None:
            after = (k, labels[k])
        near = [(abs(x[0] - k), not x[1]) for x in (before[k], after) if x]
        out.append(not min(near)[1] if near else True)
    return out[::-1]


def without_boilerplate(blocks: list[tuple[Block, bool | None]], wrappers: set[int]) -> list[tuple[Block, bool | None]]:
    """Leave out doubtful elements, unless they wrap most of the text that the first pass accepts.

    A single block wraps nothing: an advert may well be the longest text beside a short article.
    """
    sizes = [len(b.text) if label else 0 for b, label in blocks]
    if not any(sizes):  # short texts only: the article tells
        sizes = [len(b.text) if b.article else 0 for b, _ in blocks]
    plain = [b for b, _ in blocks if not b.doubtful]
    beside = any(b.article for b in plain)  # an article stands outside all doubtful elements
    held, wrapped = Counter[int](), Counter[int]()
    for (b, _), size in zip(blocks, sizes):
        for n in b.doubtful:
            held[n] += size
            wrapped[n] += size > 0 if beside else 1 + b.article
    kept = wrappers | {n for n, size in held.items() if 2 * size > sum(sizes) and (wrapped[n] > 1 or not plain)}
    return [x for x in blocks if kept.issuperset(x[0].doubtful)]


def accepted(blocks: list[tuple[Block, bool | None]]) -> int:
    """Characters of the blocks that the first pass accepts."""
    return sum(len(b.text) for b, label in blocks if label)


def main_text(html: str) -> str:
    page = Page()
    page.feed(html)
    blocks = without_boilerplate([(b, first_pass(b.text, b.linked)) for b in page.finish()], page.wrappers)
    inside = [x for x in blocks if x[0].article]
    # what stands outside the article is not part of it, but article elements may also be mere teasers of others
    if inside and 2 * accepted(inside) >= accepted(blocks):
        return "\n\n".join(b.text for b, _ in inside)  # whole: also its links and lists
    keep = second_pass([label for _, label in blocks])
    return "\n\n".join(b.text for (b, _), kept in zip(blocks, keep) if kept)


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for each row of ``pages``, from its whole ``html``.

    White space inside a block becomes one space, and blocks are joined by an empty line.  A page
    without an article, a null one included, has an empty text.  Rows are taken one by one, so
    repeated rows and missing ids are no matter; other columns are ignored.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(h) for h in batch.column(2).to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), texts], ["page_id", "url", "text"])

    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.coalesce("html", F.lit("")).alias("html"))
    return rows.mapInArrow(extract, "page_id long, url string, text string").withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of each page of ``pages``."""
    return extract_text(spark.read.parquet(f"{data_dir}/pages.parquet"))
