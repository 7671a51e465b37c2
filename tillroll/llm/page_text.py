"""The main text of web pages.

Each page is compared with the page of the same host whose URL path is nearest:
their text lines are aligned by longest common subsequence, and lines that both
have are the site's, not the page's. Where a page marks its article, the mark is
checked against this and then says exactly which lines are its text, as an
article may share lines with others.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser
from os.path import commonprefix

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements whose content is never part of a page's main text.
ASIDE = set(
    "head script style noscript template nav footer aside form button select textarea svg iframe object dialog".split()
)
#: Class names, ids and roles that mark an element as one of those.
ASIDE_NAMES = set(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments cookie cookies footer menu modal nav "
    "navbar navigation newsletter notice popup promo related share sidebar social sponsored subscribe widget".split()
)
#: Words that only say where or what kind of part such an element is, as in "site-footer".
PART_WORDS = set(
    "area bar block bottom box button buttons container left links list main page primary right secondary "
    "section site top".split()
)
#: Elements that don't break a block of text.
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q ruby s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())

#: What a head can hold; anything else ends it.
HEAD_PARTS = set("base basefont bgsound head html link meta noscript script style template title".split())
#: Elements that end an open paragraph.
_ENDS_P = set(
    "address article aside blockquote details dialog dir div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hgroup hr main menu nav ol p pre search section table ul".split()
)
#: Elements that end an open one of these, up to the element that holds both.
_ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"table", "tr"}),
    "th": ({"td", "th"}, {"table", "tr"}),
}

_NAME = re.compile("[a-z]+")
#: Why an element is left out: its name says so, or what it is.
_BY_NAME, _BY_KIND = 1, 2
#: Where text stands: in an article, or in one within an element that is left out by name.
_INSIDE, _WRAPPED = 1, 2
#: Pages in which this occurs nowhere can't mark their article; they are compared with one another.
_MARKED = r"(?i)<(article|main)[\s>/]|role\s*=\s*[\"']?main"
_TEXT = "page_id long, url string, text string"


def _named_aside(name: str) -> bool:
    """Whether a whole class name, id or role means an element beside the text; "has-sidebar" does not."""
    parts = set(_NAME.findall(name))
    return bool(parts & ASIDE_NAMES) and parts <= ASIDE_NAMES | PART_WORDS


class _Blocks(HTMLParser):
    """Collects a page's blocks of text: those in its article and all others."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.article: list[str] = []
        self.wrapped: list[str] = []
        self.other: list[str] = []
        self._open: list[tuple[str, int, int]] = []  # name, why left out, in which article
        self._block: list[str] = []
        self._state = (0, 0)

    def _end_block(self) -> None:
        text = " ".join("".join(self._block).split())
        self._block = []
        if text and not self._state[0]:
            (self.other, self.article, self.wrapped)[self._state[1]].append(text)

    def _to(self, state: tuple[int, int]) -> None:
        if state != self._state:
            self._end_block()
            self._state = state

    def _end_unclosed(self, tag: str) -> None:
        """End the elements that HTML lets end without a tag of their own where ``tag`` starts."""
        if tag not in HEAD_PARTS and any(x[0] == "head" for x in self._open):
            self.handle_endtag("head")
        ended, within = ({"p"}, {"button", "table", "td", "th"}) if tag in _ENDS_P else _ENDS.get(tag, ((), ()))
        for name, _, _ in reversed(self._open) if ended else ():
            if name in within:
                break
            if name in ended:
                self.handle_endtag(name)
                break

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self._end_block()
        self._end_unclosed(tag)
        if tag in EMPTY:
            return
        out, inside = self._state
        held = dict(attrs)
        names = [w for k in ("class", "id", "role") for w in (held.get(k) or "").lower().split()]
        whole = tag in ("html", "body", "article", "main")
        if tag in ASIDE or (tag == "header" and not inside) or "hidden" in held:
            out = _BY_KIND
        elif not whole and any(map(_named_aside, names)):
            out = max(out, _BY_NAME)
        if tag in ("article", "main") or held.get("role") == "main":
            if out == _BY_NAME and not inside:
                out, inside = 0, _WRAPPED
            inside = inside or _INSIDE
        self._open.append((tag, out, inside))
        self._to((out, inside))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # as browsers do: only void elements close themselves

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self._end_block()
        for i in range(len(self._open) - 1, -1, -1):
            if self._open[i][0] == tag:
                del self._open[i:]
                self._to(self._open[-1][1:] if self._open else (0, 0))
                break

    def handle_data(self, data: str) -> None:
        if not self._state[0]:
            self._block.append(data)

    def close(self) -> None:
        super().close()
        self._end_block()


def page_blocks(html: str | None) -> tuple[list[str], list[str]]:
    """(blocks of the marked article, all other blocks of text) of a page, in order.

    An article within an element that is left out by its name counts only where
    the page has no other, as lists of related articles mark theirs too.
    """
    page = _Blocks()
    page.feed(html or "")
    page.close()
    return page.article or page.wrapped, page.other


def own_lines(lines: list[str], neighbour: list[str], most_shared: float = 0.8) -> list[int]:
    """Places in ``lines`` that are not in their longest common subsequence with a neighbour's.

    Pages that share more than ``most_shared`` of their text are copies of one
    another, which says nothing about what belongs to the site: all lines stay.
    """
    start = len(commonprefix([lines, neighbour]))
    rest = neighbour[start:]
    codes = {x: i for i, x in enumerate(dict.fromkeys(rest))}
    # Only lines that the neighbour has somewhere can be part of what both have.
    at = [i for i in range(start, len(lines)) if lines[i] in codes]
    a = np.array([codes[lines[i]] for i in at], np.int64)
    b = np.array([codes[x] for x in rest], np.int64)
    longest = np.zeros((len(a) + 1, len(b) + 1), np.int32)
    for i in range(len(a) - 1, -1, -1):
        met = np.where(b == a[i], longest[i + 1, 1:] + 1, longest[i + 1, :-1])
        longest[i, :-1] = np.maximum.accumulate(met[::-1])[::-1]
    shared, i, j = set(range(start)), 0, 0
    while i < len(a) and j < len(b):
        if a[i] == b[j]:
            shared.add(at[i])
            i, j = i + 1, j + 1
        elif longest[i + 1, j] >= longest[i, j + 1]:
            i += 1
        else:
            j += 1
    if sum(len(lines[i]) for i in shared) > most_shared * sum(map(len, lines)):
        return [*range(len(lines))]
    return [i for i in range(len(lines)) if i not in shared]


def own_text(article: list[str], other: list[str], neighbour: list[str] | None) -> str:
    """A page's text, from the lines of its marked article, its other lines and all lines of a neighbour.

    The marked article is the text as a whole. The mark doesn't count if all it holds is
    the site's and the page has more text of its own elsewhere.
    """
    lines = article + other
    own = own_lines(lines, neighbour) if neighbour is not None else range(len(lines))
    elsewhere = sum(len(lines[i]) for i in own if i >= len(article))
    if article and (any(i < len(article) for i in own) or elsewhere <= sum(map(len, article))):
        return " ".join(article)
    return " ".join(lines[i] for i in own)


def _differenced(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The text of pages that are sorted by host and path, each compared with the nearer of its neighbours."""

    def settle(before, page, after) -> tuple:
        near = [x for x in (before, after) if x is not None and x[2] and x[2:4] == page[2:4]]
        nearest = max(near, key=lambda x: len(commonprefix([x[4], page[4]])), default=None)
        return page[0], page[1], own_text(*page[5], nearest and nearest[5][0] + nearest[5][1])

    before = page = None
    for f in frames:
        done = []
        for *place, html in f[["page_id", "url", "host", "marked", "path", "html"]].itertuples(index=False, name=None):
            after = (*place, page_blocks(html))
            if page is not None:
                done.append(settle(before, page, after))
            before, page = page, after
        yield pd.DataFrame(done, columns=["page_id", "url", "text"])
    if page is not None:
        yield pd.DataFrame([settle(before, page, None)], columns=["page_id", "url", "text"])


def main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) of each row of ``pages`` (page_id, url, html).

    Text is the page's blocks in order, joined by one space, with character
    references decoded and white space inside a block turned into one space.
    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles
    and reader comments are left out. Null or empty html gives an empty text.
    Pages without a marked article keep all other blocks if their url is null or
    names no host, or if the host has no other such page. Equal rows are each returned; other columns are ignored.
    """
    html, url = F.col("html").cast("string"), F.col("url").cast("string")
    rows = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        url.alias("url"),
        F.coalesce(F.regexp_extract(url, r"^\w+://([^/?#]*)", 1), F.lit("")).alias("host"),
        F.coalesce(html.rlike(_MARKED), F.lit(False)).alias("marked"),
        F.coalesce(F.regexp_extract(url, r"^\w+://[^/?#]*([^?#]*)", 1), F.lit("")).alias("path"),
        html.alias("html"),
    )
    order = ["host", "marked", "path", "page_id"]
    return rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(_differenced, _TEXT)
