"""Main text of web pages.

A page becomes a list of text blocks.  Blocks inside an article or main
element are its text; blocks in menus, footers, forms, adverts, comments and
the like are not.  What no element speaks for is settled by the nearest other
page of the same host, the one with the most leading URL folders in common:
both lists of blocks are aligned by their longest common subsequence, and
blocks that both pages share are site furniture and go.

Only a few different pages of each URL folder are candidates, so a host with
very many pages needs no comparison of all its pairs.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableworks.session import durable
from tableworks.sources.files import read_table

# Elements that begin and end a block of text.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
# Elements whose text is never part of the article.
OTHER_TAGS = frozenset("aside button dialog footer form head iframe nav noscript object script select style svg template textarea title".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose end tag may be left out, and the start tags that end them.
_ROWS = frozenset("tr tbody tfoot thead".split())
ENDED_BY = {
    "p": BLOCK_TAGS - _ROWS - {"body", "caption", "html", "td", "th"},
    "li": {"li"},
    **dict.fromkeys(("dt", "dd"), {"dt", "dd"}),
    **dict.fromkeys(("td", "th"), _ROWS | {"td", "th"}),
    "tr": _ROWS,
    **dict.fromkeys(("caption", "tbody", "tfoot", "thead"), _ROWS - {"tr"}),
    "head": BLOCK_TAGS,
}
# What stands in one of these doesn't end an element around it.
_CLOSED = BLOCK_TAGS - ENDED_BY.keys() - {"address", "div"}
# Words in a class, id or role that mark an element as no part of the article.
OTHER_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|masthead|menu|modal|nav\w*|newsletter|notice|popup|promo\w*"
    r"|related|replies|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])",
    re.IGNORECASE,
)
MAIN, UNSURE = True, False


# Where a tag begins; like browsers, we leave out one that the page ends in.
_TAIL = re.compile("<(?=[A-Za-z/!?])")


class Left(list):
    """Open elements that are left out.  Looking one up takes the same time however many there are."""

    def __init__(self, *tags: str):
        super().__init__()
        self.counts: Counter[str] = Counter()
        self.ending: list[int] = []  # places of those that a start tag may end, or that keep it from ending others
        for tag in tags:
            self.append(tag)

    def __contains__(self, tag: object) -> bool:
        return self.counts[tag] > 0

    def append(self, tag: str) -> None:
        if tag in ENDED_BY or tag in _CLOSED:
            self.ending.append(len(self))
        self.counts[tag] += 1
        super().append(tag)

    def cut(self, size: int) -> None:
        """Close all but the first ``size``."""
        self.counts.subtract(self[size:])
        del self[size:]
        while self.ending and self.ending[-1] >= size:
            self.ending.pop()

    def end_implied(self, tag: str) -> None:
        """Close the elements that a start tag ends."""
        # Elements of the same kind end each other, so there are few before one that keeps the tag from going on.
        for k in reversed(self.ending):
            if self[k] in _CLOSED:
                return
            if tag in ENDED_BY[self[k]]:
                self.cut(k)

    def all_implied(self) -> bool:
        """Whether every one may end without an end tag."""
        return sum(self.counts[t] for t in ENDED_BY) == len(self)


class Blocks(HTMLParser):
    """Text blocks of a page in order, each with whether it stands in the article."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.found: list[tuple[str, bool]] = []
        self.text: list[str] = []
        self.main: list[str] = []  # open article and main elements
        self.skipped = Left()  # element that is left out, and the open ones in it
        self.comments_end = True
        end = html.rfind(">") + 1
        self.feed(html[:end] + _TAIL.split(html[end:], maxsplit=1)[0])
        self.close()
        self.end_block()

    def parse_comment(self, i: int, report: bool = True) -> int:
        """Where a comment ends; once one has no end, the rest of the page isn't searched again for each later one."""
        place = super().parse_comment(i, report) if self.comments_end else -1
        self.comments_end = place >= 0
        return place

    def end_block(self) -> None:
        if text := " ".join("".join(self.text).split()):
            self.found.append((text, MAIN if self.main else UNSURE))
        self.text = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        names = " ".join(v for k, v in attrs if v and k in ("class", "id", "role"))
        article = tag in ("article", "main") and not OTHER_NAMES.search(names)
        self.skipped.end_implied(tag)
        if self.skipped and not (article and not self.main):  # an article ends furniture that was never closed
            if tag not in VOID_TAGS and (tag in BLOCK_TAGS or tag == self.skipped[0]):
                self.skipped.append(tag)
            return
        self.skipped = Left()
        if tag in BLOCK_TAGS:
            self.end_block()
        elif tag == "br":
            self.text.append(" ")
        if tag in VOID_TAGS:
            return
        # A header inside an article holds its headline.
        if tag in OTHER_TAGS or (tag == "header" and not self.main) or (tag not in ("html", "body") and OTHER_NAMES.search(names)):
            self.skipped = Left(tag)
        elif article:
            self.main.append(tag)

    def handle_endtag(self, tag: str) -> None:
        if self.skipped:
            if tag in self.skipped:
                last = len(self.skipped) - 1
                while self.skipped[last] != tag:
                    last -= 1
                self.skipped.cut(last)
                if self.skipped:
                    return
            elif (self.main and tag == self.main[-1]) or (tag in BLOCK_TAGS - {"p"} and self.skipped.all_implied()):
                self.skipped = Left()  # nor does furniture outlast the article or the list that it stands in
            else:
                return
        if tag in BLOCK_TAGS:
            self.end_block()
        if self.main and tag == self.main[-1]:
            self.main.pop()

    def handle_data(self, data: str) -> None:
        if not self.skipped:
            self.text.append(data)


def _longest(own: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Length of the longest common subsequence of ``own`` and each beginning of ``other``."""
    best = np.zeros(len(other) + 1, dtype=np.int32)
    for mark in own:
        best[1:] = np.maximum(best[1:], best[:-1] + (other == mark))
        np.maximum.accumulate(best, out=best)
    return best


def _shared(own: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Which of ``own`` are in a longest common subsequence; halves are solved apart, so memory stays in proportion."""
    if len(own) < 2 or not len(other):
        return np.isin(own, other)
    half = len(own) // 2
    cut = int(np.argmax(_longest(own[:half], other) + _longest(own[half:][::-1], other[::-1])[::-1]))
    return np.concatenate([_shared(own[:half], other[:cut]), _shared(own[half:], other[cut:])])


def without_shared(own: list[int], other: list[int]) -> list[bool]:
    """Which of the ``own`` blocks remain when those in a longest common subsequence with ``other`` go."""
    mine, theirs = np.array(own, dtype=np.int64), np.array(other, dtype=np.int64)
    both = np.flatnonzero(np.isin(mine, theirs))
    keep = np.ones(len(mine), dtype=bool)
    keep[both[_shared(mine[both], theirs[np.isin(theirs, mine)])]] = False
    return keep.tolist()


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Text of pages (host, path, page_id, url, html) that name their article, blocks of the others, and a digest of each block."""
    for batch in batches:
        for start in range(0, batch.num_rows, 1000):
            part = batch.slice(start, 1000)
            texts, blocks, marks = [], [], []
            for html in part.column(4):
                found = Blocks(html.as_py() or "").found
                settled = not found or any(main for _, main in found)
                texts.append("\n\n".join(text for text, main in found if main) if settled else None)
                blocks.append(None if settled else [text for text, _ in found])
                marks.append([int.from_bytes(blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True) for text, _ in found])
            made = [pa.array(texts, pa.string()), pa.array(blocks, pa.list_(pa.string())), pa.array(marks, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([*part.columns[:4], *made], names=["host", "path", "page_id", "url", "text", "blocks", "marks"])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Text of pages (page_id, url, blocks, marks, other) without the blocks whose digests the other page shares."""
    for batch in batches:
        texts = []
        for blocks, own, other in zip(*(batch.column(k) for k in (2, 3, 4))):
            keep = without_shared(own.as_py(), other.as_py() or [])
            texts.append("\n\n".join(text for text, kept in zip(blocks.as_py(), keep) if kept))
        yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(texts, pa.string())], names=["page_id", "url", "text"])


def nearest_pages(pages: DataFrame, unsure: DataFrame) -> DataFrame:
    """For each distinct ``host``, ``path`` and ``marks`` in ``unsure``, the marks of the nearest ``other`` page.

    That page has another path and other blocks.  Pages without one are missing.
    """
    parts = F.split("path", "/")
    folders = F.transform(F.sequence(F.lit(1), F.greatest(F.size(parts) - 1, F.lit(1))), lambda k: F.array_join(F.slice(parts, 1, k), "/"))
    # One version of each path, so that a page rules out two lists of blocks at most: its own and that of its path.
    versions = pages.filter("size(marks) > 0").groupBy("host", "path").agg(F.min("marks").alias("other"))
    different = versions.select("*", F.explode(folders).alias("folder")).groupBy("host", "folder", "other").agg(F.min("path").alias("first"), F.max("path").alias("last"))
    rank = F.row_number().over(Window.partitionBy("host", "folder").orderBy("other"))
    candidates = different.withColumn("rank", rank).filter("rank <= 3").drop("rank")
    own = unsure.select("host", "path", "marks").distinct().select("*", F.posexplode(folders).alias("depth", "folder"))
    near = own.join(candidates, ["host", "folder"]).filter("marks != other and (first != path or last != path)")
    return near.groupBy("host", "path", "marks").agg(F.max_by("other", F.struct("depth", "other")).alias("other"))


def extract_text(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """``page_id``, ``url`` and main ``text`` of every page; blocks are joined by an empty line.

    White space within a block counts as one blank, and character references
    are decoded.  A null or empty page has an empty text.  Copies of a page have
    the same text, and a page is never compared with its copies or with other
    versions of its URL.  An empty table gives no rows.

    The pages are read at once, and their text is kept under the shared
    checkpoint folder.
    """
    url = F.coalesce(F.col(f"`{url_column}`"), F.lit(""))
    rows = pages.select(
        F.lower(F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:www\.|m\.)?([^/?#]*)", 1)).alias("host"),
        F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//[^/?#]*([^?#]*)", 1).alias("path"),
        F.col(f"`{id_column}`").cast("long").alias("page_id"),
        F.col(f"`{url_column}`").alias("url"),
        F.col(f"`{html_column}`").alias("html"),
    )
    parsed = durable(rows.mapInArrow(_parse, "host string, path string, page_id long, url string, text string, blocks array<string>, marks array<long>"))
    settled, unsure = parsed.filter("text is not null").select("page_id", "url", "text"), parsed.filter("text is null")
    if unsure.isEmpty():
        return settled
    compared = unsure.join(nearest_pages(parsed, unsure), ["host", "path", "marks"], "left").select("page_id", "url", "blocks", "marks", "other")
    return settled.unionByName(compared.mapInArrow(_compare, "page_id long, url string, text string"))


def page_text_job(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page, and its length in characters."""
    return extract_text(read_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))
