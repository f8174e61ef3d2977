"""Main text of web pages by two passes over their blocks.

Markup is cut into blocks of running text. What stands in menus, footers,
forms and the like is left out. The first pass decides blocks by length, by the
share of function words, and by the share of linked text; the second gives
each block that is too short to tell the label of its nearest decided neighbour.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Frequent function words of English, French, German and Spanish.
STOP_WORDS = frozenset(
    """
    a an and are as at be but by for from had has have he her his in is it not of on or she that the they this to was
    were which will with you
    au aux avec ce ces dans de des du elle en est et il ils la le les leur mais ne nous ou par pas pour qui se ses son
    sur un une vous
    aber als auch auf aus bei das dem den der die ein eine er es für hat ich im ist mit nach nicht sich sie sind und
    von wie wird zu zum
    al como con del el ella entre era esta fue han las lo los más muy no para pero por que se sin sobre su sus una y ya
    """.split()
)

#: Elements whose content is never shown as running text.
HIDDEN = frozenset("head title script style noscript template svg math iframe object select textarea button".split())
#: Elements around a page's text rather than in it.
AROUND = frozenset("nav footer aside form menu dialog".split())
MAIN = frozenset(["article", "main"])
BLOCKS = HIDDEN | AROUND | MAIN | frozenset(
    """html body header section div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody tfoot tr td th caption
    blockquote pre figure figcaption address fieldset legend details summary hr""".split()
)
#: Elements that others can't be nested in: a new one ends the last.
UNNESTED = frozenset("p h1 h2 h3 h4 h5 h6 hr".split())

#: Words in a class, id or role that mark what is not the page's own text.
AROUND_MARKS = frozenset(
    """ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary consent contentinfo
    cookie cookies copyright disqus footer login menu modal nav navbar navigation newsletter notice pager pagination
    popup promo related search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget""".split()
)
#: These mark a site's header, or an article's own if they stand in one.
HEADER_MARKS = frozenset("header masthead banner".split())
#: Parts that a marking name may have besides, as in ``site-footer`` or ``share-buttons``. With any
#: other part, as in ``share-price``, a name marks nothing.
PLAIN_PARTS = frozenset(
    """area bar block box button buttons container content form global group icon icons inner item items link links list
    main message outer page panel post posts primary section secondary site slot thread top bottom left right unit
    wrap wrapper""".split()
)

TOKEN = re.compile(
    r"""(?is)<!--.*?(?:-->|(?P<open_comment>\Z))
    |<(?P<raw>script|style|textarea|title|noscript|iframe|template)\b[^>]*>.*?(?:</(?P=raw)\s*>|(?P<open_raw>\Z))
    |<(?P<end>/?)(?P<name>[a-z][^\s/>]*)(?P<rest>(?:[^>"']|"[^"]*"|'[^']*')*+|[^>]*)>
    |<[!?][^>]*>""",
    re.VERBOSE,
)
MARKS = re.compile(r"""(?is)\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""")
LETTERS = re.compile(r"[^\W\d_]+")

LONG_BLOCK = 70
MOST_LINKED = 0.4
LEAST_STOP_WORDS = 0.15


@dataclass
class Block:
    text: str
    linked: float


def _is_around(name: str, in_main: bool) -> bool:
    return name in HIDDEN or name in AROUND or (name == "header" and not in_main)


def _is_marked(name: str, rest: str, in_main: bool) -> bool:
    """Whether a class, id or role says that an element stands around the text."""
    if not rest or name in MAIN or name in ("html", "body"):
        return False
    marks = AROUND_MARKS if in_main else AROUND_MARKS | HEADER_MARKS
    names = [set(re.findall(r"[a-z0-9]+", n)) for found in MARKS.findall(rest) for n in found.lower().strip("\"'").split()]
    return any(parts & marks and parts <= marks | PLAIN_PARTS for parts in names)


def blocks_of(html: str) -> list[Block]:
    """The blocks of running text in page order, without what stands around a page's text.

    Marks such as class names don't count for elements that hold the page's
    main element or its article, the first one (in the main element, if there is one).
    """
    found, parts = [], []  # found: (block, the innermost marked element around it); parts: (text, is linked)
    open_, names, around, main, link = [], Counter(), 0, 0, 0  # open_: (element, is around, is main, is marked)
    outer, mark = [], -1  # for each marked element the one around it; the innermost open one
    holders: dict[tuple[str, bool], int] = {}  # the innermost marked element around the first of each kind

    def flush() -> None:
        text = " ".join("".join(part for part, _ in parts).split())
        if text:
            linked = sum(len("".join(part.split())) for part, is_link in parts if is_link)
            found.append((Block(text, linked / len(text)), mark))
        parts.clear()

    def leave(name: str = "") -> None:
        """Close the innermost element, or all up to one called ``name``."""
        nonlocal around, main, mark
        while True:
            element, was_around, was_main, was_marked = open_.pop()
            names[element] -= 1
            around -= was_around
            main -= was_main
            mark = outer[mark] if was_marked else mark
            if name in ("", element):
                return

    at, end = 0, html.rfind(">") + 1  # no tag starts behind the last one's end
    for token in TOKEN.finditer(html, 0, end):
        if token.start() > at and not around:
            text = html[at : token.start()]
            parts.append((unescape(text) if "&" in text else text, link > 0))
        at = token.end()
        if token["open_comment"] is not None or token["open_raw"] is not None:
            at = len(html)
        name = (token["name"] or "").lower()
        if name == "br":
            if parts and parts[-1][0] == "\n":
                flush()  # an empty line
            parts.append(("\n", False))
        elif name == "a":
            link = 0 if token["end"] else 1
        elif name in BLOCKS:
            flush()
            link = 0
            if name in UNNESTED and not (token["rest"] or open_ and open_[-1][0] == name):
                continue
            if token["end"]:
                if names[name]:
                    leave(name)
            else:
                if open_ and open_[-1][0] in UNNESTED:
                    leave()
                if name in MAIN and not around:
                    holders.setdefault((name, names["main"] > 0), mark)
                is_marked = _is_marked(name, token["rest"], main > 0)
                open_.append((name, _is_around(name, main > 0), name in MAIN, is_marked))
                names[name] += 1
                if is_marked:
                    outer.append(mark)
                    mark = len(outer) - 1
                around += open_[-1][1]
                main += open_[-1][2]
    if not around:
        parts.append((unescape(html[at:]), link > 0))
    flush()
    free = set()
    for holder in [("main", False), ("article", True)] if ("main", False) in holders else [("article", False)]:
        place = holders.get(holder, -1)
        while place >= 0:
            free.add(place)
            place = outer[place]
    hidden = []
    for place, around_it in enumerate(outer):
        hidden.append(place not in free or (around_it >= 0 and hidden[around_it]))
    return [block for block, place in found if place < 0 or not hidden[place]]


def _first_pass(block: Block) -> bool | None:
    """Whether a block is main text; None if it is too short or too plain to tell."""
    if block.linked > MOST_LINKED:
        return False
    if len(block.text) < LONG_BLOCK:
        return None
    words = LETTERS.findall(block.text.lower())
    # Code, lists of names and other languages have few of the listed words; what stands beside them tells.
    return True if sum(word in STOP_WORDS for word in words) >= LEAST_STOP_WORDS * max(1, len(words)) else None


def main_text(html: str | None) -> str:
    """The page's main blocks joined by line ends; empty if it has none."""
    blocks = blocks_of(html or "")
    labels = [_first_pass(block) for block in blocks]
    decided = [k for k, label in enumerate(labels) if label is not None]
    if not any(labels):
        # Nothing has enough function words, as in a language that is not listed: they can't tell.
        return "\n".join(block.text for block in blocks if block.linked <= MOST_LINKED)
    kept, after = [], 0
    for k, block in enumerate(blocks):
        while after < len(decided) and decided[after] < k:
            after += 1
        near = [d for d in decided[max(0, after - 1) : after + 1] if labels[k] is None]
        least = min((abs(d - k) for d in near), default=0)
        if labels[k] or any(labels[d] for d in near if abs(d - k) == least):  # between two kinds: main text
            kept.append(block.text)
    return "\n".join(kept)


def extract_main_text(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """Replace ``html_col`` by ``text_col``, the page's main text.

    All rows and other columns stay (one named like ``text_col`` is replaced).
    A null page gives an empty text. White space inside a block becomes one
    space, character references are decoded, blocks are joined by line ends.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(html.as_py()) for html in batch.column(html_col)], pa.string())
            yield batch.drop_columns([html_col]).append_column(text_col, texts)

    pages = pages.drop(text_col) if text_col != html_col else pages
    others = pages.drop(html_col).schema
    return pages.mapInArrow(extract, others.add(text_col, "string"))
