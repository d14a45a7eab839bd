"""Main text of web pages by block rules in two passes.

A page is cut into blocks at block-level tags. The first pass decides on each
block by itself: many links, or a place in a menu, header, footer, sidebar,
form, advert, notice or comment section, mean boilerplate; enough length and
stop words mean content; on pages in a language without known stop words, length
alone does. Short blocks stay undecided, and so do linked ones inside an article.
The second pass gives them the label of their nearest decided neighbours, first
inside the same article or section, where a short headline or a one-word paragraph
belongs to the text around it.

Pages need not be well formed: a head may lack its end, a link ends with the
element that holds it, and a wrapper named like boilerplate does not count as such
if it holds an article or most of the page's text.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quiltline.llm.batches import text_slices

#: Tags that don't end a block.
INLINE = set("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark
    q rp rt ruby s samp small span strike strong sub sup time tt u var wbr
    math mfrac mi mn mo mover mroot mrow ms mspace msqrt mstyle msub msubsup msup mtext munder munderover
    semantics""".split())
#: Elements whose content is never text of the page.
DROPPED = set("""script style noscript template head title svg iframe object canvas audio video
    select textarea button datalist annotation annotation-xml""".split())
#: Elements that a head can hold; any other ends it.
IN_HEAD = set("base link meta noscript script style template title".split())
#: Elements that hold boilerplate, and words in class, id or role that say so: as
#: part of a name, such as site-footer, or only as a whole name.
ASIDE = set("nav footer aside form menu dialog".split())
ASIDE_WORDS = set("""ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments
    contentinfo cookie cookies consent disqus footer gdpr masthead menu modal nav navbar navigation newsletter
    popup promo promoted recommended replies reply sidebar signup sponsor sponsored toolbar widget""".split())
ASIDE_NAMES = set("""ad complementary form notice related search share sharing social subscribe""".split())
REPLIES = {"comment", "comments", "disqus", "replies", "reply"}
ARTICLE = {"article", "main"}
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Frequent function words of English, French, German and Spanish.
STOP_WORDS = set("""a an and are as at be by for from has have he in is it its not of on or that the this to was
    were which with you au aux avec ce dans de des du elle en est et il la le les ne pas par pour que qui se sur un
    une als auf aus bei das dem den der des die ein eine er es für ich im ist mit nicht sich sie sind und von war
    wie zu zum al como con del el ella en era es esta fue ha las lo los más no para pero por se sin su sus una y
    """.split())
WORD = re.compile(r"[^\W\d_]+")
SPACE = re.compile(r"\s+")
NAME_PART = re.compile(r"[a-z]+")

LONG, SHORT = 140, 40
MOST_LINKS, SOME_STOP_WORDS, MANY_STOP_WORDS = 0.33, 0.1, 0.25


@dataclass
class Block:
    text: str
    linked: int
    section: int
    aside: bool
    named: int  # the outermost element that is boilerplate only by its name, if any
    good: bool | None = None


class Blocks(HTMLParser):
    """Collects the blocks of a page in page order."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[tuple[str, bool, int, int]] = []  # tag, boilerplate from here on, section, named
        self.parts: list[str] = []
        self.linked = self.dropped = self.links = self.link_depth = self.sections = self.names = 0
        self.head = False

    def end_block(self) -> None:
        text = SPACE.sub(" ", "".join(self.parts)).strip()
        if text:
            aside, section, named = self.open[-1][1:] if self.open else (False, 0, 0)
            self.blocks.append(Block(text, self.linked, section, aside, named))
        self.parts, self.linked = [], 0

    def handle_starttag(self, tag, attrs):
        if tag == "br":
            self.parts.append(" ")
        if self.head and tag not in IN_HEAD:
            self.head, self.dropped = False, 0
        if tag in DROPPED:
            self.head = self.head or tag == "head"
            self.dropped += 1
        if tag == "a" and any(k == "href" for k, _ in attrs):
            self.links, self.link_depth = 1, len(self.open)
        if tag in INLINE or tag in DROPPED:
            return
        self.end_block()
        if tag in VOID:
            return
        if tag == "p":
            self.close_element("p", {"article", "section", "div", "td", "li", "blockquote", "main", "body", *ASIDE})
        aside, section, named = self.open[-1][1:] if self.open else (False, 0, 0)
        whole = {n for k, v in attrs if k in ("class", "id", "role") and v for n in v.lower().split()}
        words = {w for name in whole for w in NAME_PART.findall(name)}
        if words & {"with", "has", "no"}:  # such as has-sidebar: says what is beside the text
            whole, words = set(), set()
        hidden = any(k == "hidden" or k == "aria-hidden" and v == "true" for k, v in attrs)
        if tag in ARTICLE:
            self.sections += 1
            section = self.sections
        page_head = tag == "header" and not section
        root = tag in ("html", "body") or tag in ARTICLE and not words & REPLIES
        if root and tag in ARTICLE:
            named = 0
        elif not root and not named and (words & ASIDE_WORDS or whole & ASIDE_NAMES):
            if words & REPLIES:
                aside = True
            else:
                self.names += 1
                named = self.names
        self.open.append((tag, aside or tag in ASIDE or page_head or hidden, section, named))

    def close_element(self, tag: str, within: set[str] = frozenset()) -> None:
        """Close the innermost open ``tag``, and what it holds, unless an
        element in ``within`` stands between."""
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                del self.open[i:]
                if i < self.link_depth:
                    self.links = 0
                return
            if self.open[i][0] in within:
                return

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID and tag not in INLINE:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if tag in DROPPED:
            self.dropped = max(0, self.dropped - 1)
            self.head = self.head and tag != "head"
        elif tag == "a":
            self.links = 0
        elif tag not in INLINE:
            self.end_block()
            self.close_element(tag)

    def handle_data(self, data):
        if not self.dropped:
            self.parts.append(data)
            self.linked += len(data.strip()) * self.links


def stop_words(text: str) -> float:
    words = WORD.findall(text.lower())
    return sum(w in STOP_WORDS for w in words) / max(len(words), 1)


def place(blocks: list[Block]) -> None:
    """Blocks in elements named like boilerplate are that, unless the page has no
    article and one such element holds most of its text."""
    article, own = any(b.section and not b.aside and not b.named for b in blocks), Counter()
    for block in blocks:
        if not block.aside:
            own[block.named] += len(block.text) - block.linked
    for block in blocks:
        if block.named and (article or 2 * own[block.named] <= own.total()):
            block.aside = True


def judge(block: Block, known: bool) -> bool | None:
    """First pass: content, boilerplate or undecided, from the block alone.
    ``known`` says that the page is in a language with known stop words."""
    size = len(block.text)
    if block.aside:
        return False
    if block.linked > MOST_LINKS * size:
        return None if block.section else False
    if size < SHORT:
        return None
    if size >= LONG and not known:
        return True
    return True if stop_words(block.text) >= (SOME_STOP_WORDS if size >= LONG else MANY_STOP_WORDS) else None


def settle(blocks: list[Block]) -> None:
    """Second pass: undecided blocks take the label of the nearest decided
    block before or after them in their section; with two at the same distance
    that differ, content wins inside an article and boilerplate elsewhere. A
    section without decided blocks is content if it is an article."""
    first = [b.good for b in blocks]
    before, after = [None] * len(blocks), [None] * len(blocks)
    for found, order in ((before, range(len(blocks))), (after, range(len(blocks) - 1, -1, -1))):
        last: dict[int, int] = {}
        for i in order:
            if first[i] is None:
                found[i] = last.get(blocks[i].section)
            elif not blocks[i].aside:
                last[blocks[i].section] = i
    for i, block in enumerate(blocks):
        if first[i] is None:
            near = sorted((abs(i - j), first[j]) for j in (before[i], after[i]) if j is not None)
            labels = {good for distance, good in near if distance == near[0][0]}
            block.good = labels.pop() if len(labels) == 1 else block.section > 0


def main_text(page: str | None) -> str:
    """The article text of a page, one line per block; empty if there is none."""
    parser = Blocks()
    parser.feed(page or "")
    parser.close()
    parser.end_block()
    place(parser.blocks)
    known = stop_words(" ".join(b.text for b in parser.blocks if not b.aside)) >= SOME_STOP_WORDS
    for block in parser.blocks:
        block.good = judge(block, known)
    settle(parser.blocks)
    return "\n".join(b.text for b in parser.blocks if b.good)


def extract_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html",
                 keep: list[str] = ()) -> DataFrame:
    """``(id_col, *keep, text)`` with the main text of every page; ``keep``
    names columns to carry along. Null pages count as empty. Ids may repeat or
    be null."""
    carried = [id_col, *keep]
    rows = pages.select(F.col(html_col).alias("_html"), *carried)
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema[1:])

    def extract(batches):
        for part in text_slices(batches, 0):
            texts = pa.array([main_text(page) for page in part.column(0).to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*part.columns[1:], texts], names=[*carried, "text"])

    return rows.mapInArrow(extract, f"{columns}, text string")
