"""Main text of web pages by two-pass block rules.

A page is cut into blocks at its block-level tags.  The first pass decides the
clear cases: blocks in boilerplate regions or made of links are out, blocks
that are long enough and hold enough stop words are in.  The second pass gives
every undecided block, mostly headings and short lines, the label of its
nearest decided neighbour in the same region of the page.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Function words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    """
    a an and are as at be by for from in is it not of on or that the this to was were will with you
    auf aus das dem den der des die ein eine einen er es für ich im ist mit nicht sich sie und von war wie zu
    au aux ce dans des du elle en est et il je la le les mais ne nous ou par pas pour que qui se sur un une vous
    al con como de del el ella los las lo más no para pero por se si su sus también una y yo
    """.split()
)

#: Elements whose content is never page text.
SILENT = frozenset("script style noscript template svg math iframe object canvas audio video head title select textarea".split())
#: Silent elements that hold plain characters, so only their end tag or the page's end closes them.
PLAIN = frozenset("script style textarea title".split())
#: Silent elements that a trailing slash closes.
SELF_CLOSING = frozenset("svg math".split())
#: Elements that hold boilerplate wherever they stand.
BOILERPLATE = frozenset("nav footer aside form menu dialog button label input".split())
#: Words in class, id or role values that mark boilerplate regions.
BOILERPLATE_WORDS = frozenset(
    """
    ad ads adv advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary
    consent contentinfo cookie cookies disqus footer gdpr login menu modal nav navbar navigation newsletter notice
    notices pagination popup privacy promo promotion related replies reply respond search share sharing sidebar
    signup social sponsor sponsored subscribe toolbar widget
    """.split()
)
#: First parts of class names that tell what a region has or lacks, such as ``no-sidebar``.
QUALIFIERS = frozenset("has hide is no with without".split())
BLOCK_TAGS = frozenset(
    """
    address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer
    form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul
    """.split()
)
#: Elements without content or end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that an opening block element closes when their own end tag is missing.
CLOSED_BY_BLOCK = frozenset("p".split())

#: Share of a block's characters in links above which it is boilerplate, outside and inside an article.
MAX_LINK_DENSITY, MAX_ARTICLE_LINK_DENSITY = 0.33, 0.9
MIN_LENGTH = 70
MIN_STOP_WORD_DENSITY = 0.2

_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*)(?:>|\Z)""", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_WORDS = re.compile(r"[^\W\d_]+")


@dataclass
class _Block:
    text: str
    linked: int
    region: int
    boilerplate: bool


def _marks_boilerplate(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in BOILERPLATE or (tag == "header" and not in_article):
        return True
    if tag in ("html", "body", "article", "main") or "=" not in attributes:
        return False
    names = " ".join(m[1] for m in _NAMES.finditer(attributes)).lower()
    parts = [re.split(r"[^a-z]+", name) for name in names.replace('"', " ").replace("'", " ").split()]
    return any(not BOILERPLATE_WORDS.isdisjoint(name) for name in parts if name[0] not in QUALIFIERS)


def _silent_end(page: str, tag: str, at: int, unended: set[str]) -> int:
    """Where the page goes on after a silent element whose start tag ends at ``at``.

    The end tag of ``head`` is optional: the body or the first block ends it.
    Without an end tag, other elements than the plain ones end at once.
    ``unended`` remembers tags without a further end tag, so no page is searched twice for one.
    """
    if tag == "head":
        while found := _MARKUP.search(page, at):
            name = (found[2] or "").lower()
            if name == "head" and found[1]:
                return found.end()
            if name in BLOCK_TAGS:
                return found.start()
            at = _silent_end(page, name, found.end(), unended) if name in SILENT and not found[1] else found.end()
        return at
    end = None if tag in unended else re.compile(rf"</{re.escape(tag)}\b[^>]*(?:>|\Z)", re.I).search(page, at)
    if end:
        return end.end()
    unended.add(tag)
    return len(page) if tag in PLAIN else at


def page_blocks(page: str) -> list[_Block]:
    """Text blocks in page order, with the characters inside links and the region of each.

    A region is an article or main element, or the page around them.
    """
    blocks: list[_Block] = []
    pieces: list[str] = []
    linked = 0
    # Open elements: tag, and what it adds: (boilerplate, region, link).
    stack: list[tuple[str, bool, int, bool]] = [("", False, 0, False)]
    regions = 0
    at = 0
    unended: set[str] = set()

    def end_block() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(pieces)).split())
        if text:
            _, boilerplate, region, _ = stack[-1]
            blocks.append(_Block(text, linked, region, boilerplate))
        pieces.clear()
        linked = 0

    def close(tag: str) -> None:
        for depth in range(len(stack) - 1, 0, -1):
            if stack[depth][0] == tag:
                del stack[depth:]
                return
            # An inline end tag does not reach across the block it stands in.
            if tag not in BLOCK_TAGS and stack[depth][0] in BLOCK_TAGS:
                return

    while at < len(page):
        found = _MARKUP.search(page, at)
        stop = found.start() if found else len(page)
        if stop > at:
            pieces.append(page[at:stop])
            if stack[-1][3]:
                linked += stop - at
        if not found:
            break
        at = found.end()
        if not found[2]:
            continue
        tag, closing = found[2].lower(), found[1]
        if not closing and tag in SILENT:
            if not (tag in SELF_CLOSING and found[3].endswith("/")):
                at = _silent_end(page, tag, at, unended)
            continue
        if tag == "br":
            pieces.append(" ")
            continue
        if tag in BLOCK_TAGS:
            end_block()
        if closing:
            close(tag)
        elif tag not in VOID and not found[3].endswith("/"):
            if tag in BLOCK_TAGS:
                for name in CLOSED_BY_BLOCK:
                    close(name)
            _, boilerplate, region, link = stack[-1]
            if tag in ("article", "main"):
                # The page's first article counts even where a region around it has the name of boilerplate.
                boilerplate = boilerplate and regions > 0
                regions += 1
                region = regions
            stack.append(
                (tag, boilerplate or _marks_boilerplate(tag, found[3], region > 0), region, link or tag == "a")
            )
    end_block()
    return blocks


def _first_pass(block: _Block) -> bool | None:
    """True for text, False for boilerplate, None if undecided."""
    if block.boilerplate or block.linked > (MAX_ARTICLE_LINK_DENSITY if block.region else MAX_LINK_DENSITY) * len(block.text):
        return False
    words = _WORDS.findall(block.text.lower())
    stop_words = sum(word in STOP_WORDS for word in words)
    if len(block.text) >= MIN_LENGTH and stop_words >= MIN_STOP_WORD_DENSITY * len(words) > 0:
        return True
    return None


def main_text(page: str | None) -> str:
    """The page's article, one line per block; empty for null, empty and text-free pages.

    Undecided blocks take the label of the nearest decided block of their
    region, the earlier one on a tie.  Boilerplate inside an article does not
    vouch for its neighbours.  In a region without decided blocks, an article
    keeps them and the rest of the page drops them, unless the page has no
    article and no decided text at all.
    """
    blocks = page_blocks(page or "")
    labels = [_first_pass(block) for block in blocks]
    has_article = any(block.region for block in blocks)
    nothing_found = not has_article and True not in labels
    # Distance to, and label of, the nearest decided block before and after.
    decided = [(i, labels[i]) for i in range(len(blocks)) if labels[i] is not None]
    regions: dict[int, list[tuple[int, bool]]] = {}
    for i, label in decided:
        if label or not blocks[i].region:
            regions.setdefault(blocks[i].region, []).append((i, label))
    kept = []
    passed = dict.fromkeys(regions, 0)
    for i, block in enumerate(blocks):
        label = labels[i]
        if label is None:
            near = regions.get(block.region, [])
            at = passed.get(block.region, 0)
            while at < len(near) and near[at][0] < i:
                at += 1
            passed[block.region] = at
            around = near[max(at - 1, 0) : at + 1]
            if nothing_found or not around:
                label = bool(block.region) or nothing_found
            else:
                label = min(around, key=lambda other: abs(other[0] - i))[1]
        if label:
            kept.append(block.text)
    return "\n".join(kept)


def extract_texts(pages: DataFrame) -> DataFrame:
    """Add ``text`` and ``n_chars`` (code points) to pages with an ``html`` column."""

    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(main_text, na_action=None).astype(object)

    return pages.withColumn("text", F.pandas_udf(extract, "string")(F.col("html"))).withColumn(
        "n_chars", F.length("text").cast("long")
    )
