"""Main text of web pages by two passes over their text blocks.

A page is cut into blocks at block-level tags.  The first pass decides what it can:
blocks inside menus, headers, footers, sidebars, notices, adverts, forms and comment
sections are boilerplate; long blocks are judged by the share of their words that are
stop words and the share of their characters that are links, and an article element
speaks for its blocks where these leave doubt.  The second pass gives each undecided,
mostly short, block the label of its nearest decided neighbour.
"""

from __future__ import annotations

import re
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from vitalstream.llm.tables import map_batches

# Elements whose content is never text of the page.
DROPPED = "script|style|noscript|template|title|textarea|select|svg|iframe|object|audio|video|canvas|math"
MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({DROPPED})\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)>|<[!?/][^>]*>""",
    re.DOTALL | re.IGNORECASE,
)
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark meter output q s samp small span strike strong sub sup time tt u var wbr".split())
# Elements without an end tag, or whose end tag is often left out, enclose nothing here.
OPEN_ENDED = frozenset("area base col dd dt embed hr input li link meta option p param source td th tr track h1 h2 h3 h4 h5 h6".split())
BOILERPLATE = frozenset("nav footer header aside form menu dialog button".split())
ARTICLE = frozenset(["article", "main"])
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
# Words of class names, ids and roles that mark boilerplate.
MARKS = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments complementary consent"
    " contentinfo cookie cookies disqus footer gdpr header masthead menu modal nav navbar navigation newsletter notice notices"
    " pagination pager popup promo promotion recommended related reply replies search share sharing sidebar social sponsor"
    " sponsored subscribe subscription toolbar widget".split()
)
# Frequent function words of English, French, German and Spanish.
STOP_WORDS = frozenset(
    "a an and are as at be by for from has he in is it of on or that the this to was were which with you"
    " au aux avec ce dans de des du elle en est et il la le les ne par pas pour que qui se sur un une"
    " als auf das dem den der die ein eine für im ist mit nicht sich sie und von werden zu"
    " al como con del el es las lo los más no para por se su una y".split()
)
SHORT, STOP_SHARE, FEW_STOPS, LINK_SHARE = 70, 0.3, 0.1, 0.4


class Block(NamedTuple):
    text: str
    linked: int  # characters inside links
    boilerplate: bool
    article: bool


def blocks(html: str) -> list[Block]:
    """The non-empty text blocks of a page in order, white space turned into single blanks."""
    out: list[Block] = []
    parts: list[str] = []
    linked, in_link, marked = 0, False, False
    open_elements: list[tuple[str, bool, bool]] = []  # name, boilerplate, article, each with what encloses it

    def close() -> None:
        nonlocal linked, marked
        text = " ".join("".join(parts).split())
        if text:
            _, boilerplate, article = open_elements[-1] if open_elements else ("", False, False)
            out.append(Block(text, linked, boilerplate or marked, article))
        parts.clear()
        linked, marked = 0, False

    def add(raw: str) -> None:
        nonlocal linked
        if raw:
            text = unescape(raw) if "&" in raw else raw
            parts.append(text)
            linked += len(text.strip()) if in_link else 0

    end = 0
    for found in MARKUP.finditer(html):
        add(html[end:found.start()])
        end = found.end()
        name = (found[3] or "").lower()
        if not name:
            continue
        if name == "a":
            in_link = not found[2]
        if name == "br":
            parts.append(" ")
        if name in INLINE:
            continue
        close()
        if found[2]:
            for i in range(len(open_elements) - 1, -1, -1):
                if open_elements[i][0] == name:
                    del open_elements[i:]
                    in_link = False
                    break
        elif name in OPEN_ENDED:
            marked = is_marked(found[4])
        elif not found[4].endswith("/"):
            _, boilerplate, article = open_elements[-1] if open_elements else ("", False, False)
            own = name in BOILERPLATE and not (article and name == "header")
            own = own or name not in ("html", "body") and is_marked(found[4], article)
            open_elements.append((name, boilerplate or own, article or name in ARTICLE))
    add(html[end:])
    close()
    return out


def is_marked(attributes: str, article: bool = False) -> bool:
    """Whether class, id or role name a kind of boilerplate; an article may have a header of its own."""
    if not attributes:
        return False
    words = {w for m in NAMES.finditer(attributes) for w in re.split(r"[^a-z0-9]+", (m[1] or m[2] or m[3] or "").lower())}
    return not MARKS.isdisjoint(words - {"header"} if article else words)


def stop_share(block: Block) -> float:
    words = [w.strip(".,;:!?\"'()").lower() for w in block.text.split()]
    return sum(w in STOP_WORDS for w in words) / len(words)


def articles_lead(found: list[Block]) -> bool:
    """Whether article elements hold at least as much running text as the rest of the page."""
    kept = [b for b in found if not b.boilerplate]
    if not any(b.article for b in kept):
        return False
    if all(b.article for b in kept):
        return True
    running = [b for b in kept if len(b.text) >= SHORT and b.linked <= LINK_SHARE * len(b.text) and stop_share(b) >= FEW_STOPS]
    return sum(len(b.text) if b.article else -len(b.text) for b in running) >= 0


def first_pass(block: Block, lead: bool) -> bool | None:
    """Text (True), boilerplate (False) or undecided (None).

    ``lead`` tells whether the page's articles hold its story; else they are teasers.
    """
    if block.boilerplate:
        return False
    if len(block.text) < SHORT and (lead or block.article):
        return lead and block.article
    if block.linked > LINK_SHARE * len(block.text):
        return False
    if len(block.text) < SHORT:
        return None
    if lead and block.article:
        return True
    stops = stop_share(block)
    return True if stops >= STOP_SHARE else False if stops < FEW_STOPS else None


def second_pass(labels: list[bool | None]) -> list[bool]:
    """Undecided blocks take the label of the nearest decided one; text wins at equal distance.

    Without any decided block, all are text.
    """
    decided = [i for i, label in enumerate(labels) if label is not None]
    if not decided:
        return [True] * len(labels)
    out, k = [], 0
    for i in range(len(labels)):
        while k + 1 < len(decided) and abs(decided[k + 1] - i) < abs(decided[k] - i):
            k += 1
        tied = k + 1 < len(decided) and abs(decided[k + 1] - i) == abs(decided[k] - i)
        out.append(bool(labels[decided[k]] or tied and labels[decided[k + 1]]))
    return out


def main_text(html: str | None) -> str:
    found = blocks(html or "")
    lead = articles_lead(found)
    labels = second_pass([first_pass(b, lead) for b in found])
    return " ".join(b.text for b, kept in zip(found, labels) if kept)


def extract_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) for every row of ``pages`` (page_id, url, html); a null or empty page has an empty text."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = pa.array([main_text(html.as_py()) for html in batch.column(2)], pa.string())
        return pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), texts], ["page_id", "url", "text"])

    return map_batches(pages.selectExpr("cast(page_id as bigint) page_id", "url", "html"), run, "page_id bigint, url string, text string")
