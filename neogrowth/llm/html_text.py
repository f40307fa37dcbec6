"""The main text of web pages, by two passes over their blocks.

The first pass decides the clear cases: running prose, known by its length and share of stop words,
is main text, while lists of links and page furniture are not.  The second pass gives every short
or unclear block the label of the nearest decided block of its section.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    "a an and are as at be by for from has have he in is it its of on or that the this to was were which with you not but "
    "der die das den dem des ein eine einen einer und ist in zu mit von für auf im nicht sich als auch es an aus bei nach "
    "le la les un une des du de et est en que qui dans pour pas par sur au avec ce il elle se plus ne sont "
    "el los las una y es en del por con para se lo al como su no más o si".split()
)
# Elements that start and end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
# Elements whose content is never main text, and those whose content is not even text.
FURNITURE = frozenset("aside button dialog footer form iframe menu nav noframes noscript object select svg template textarea title".split())
SILENT = frozenset(["script", "style"])
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements that an end tag of another kind inside them does not reach beyond.
BOUNDS = BLOCKS | FURNITURE
# Elements whose end tag may be missing: those that end where the next of a kind starts, unless a list or table lies between.
ENDED_BY = {
    "li": frozenset(["li"]), "dt": frozenset(["dt", "dd"]), "dd": frozenset(["dt", "dd"]),
    "td": frozenset(["td", "th"]), "th": frozenset(["td", "th"]), "tr": frozenset(["td", "th", "tr"]),
}
LISTS = frozenset("dl menu ol table ul".split())
# Class names, ids and roles that mark page furniture.  As parts of longer names (``cookie-bar``) they only suggest it.
FURNITURE_NAMES = frozenset(
    "ad ads advert advertisement advertising alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies disqus footer login masthead menu modal nav navbar navigation newsletter notice notification "
    "pager pagination popup promo promotion related reply respond search share sharing sidebar signup social sponsor sponsored "
    "subscribe toolbar widget "
    "ad-banner ad-container ad-slot comment-list comments-area cookie-banner cookie-consent cookie-notice main-menu main-nav nav-menu "
    "newsletter-signup page-footer related-articles related-posts share-buttons site-footer site-nav social-links social-share".split()
)
HEADER_NAMES = frozenset(["header", "site-header"])
# First parts of names that tell how a page is laid out, such as ``with-sidebar``.
LAYOUT_WORDS = frozenset("has hide is no show with without".split())
MAIN = frozenset(["article", "main"])
PUNCTUATION = str.maketrans(dict.fromkeys(".,;:!?\"'()", " "))
PROSE_LENGTH, PROSE_STOP_SHARE, LINK_SHARE = 70, 0.2, 0.4
# What looks like furniture goes if the rest of the page has at least this share of its text.
REST_SHARE = 0.1
COMMENT_END = re.compile("--!?>")


@dataclass
class Block:
    """A run of text, the part of it that lies in links, whether an article element holds it, and the furniture around it."""

    text: str
    linked: int
    in_article: bool
    inside: int = 0


@dataclass
class Furniture:
    """An element that is, or looks like, page furniture, with the furniture around it."""

    kind: str
    around: int
    sure: bool
    holds_article: bool = False


class _Blocks(HTMLParser):
    """Collects the blocks of a page, and the furniture that they lie in.

    The page must be fed in one piece.  Markup that breaks off at its end counts as browsers count it: an open
    comment or tag swallows the rest.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.furniture = [Furniture("page", 0, False)]
        self.inside = 0
        self.parts: list[str] = []
        self.linked = self.links = self.articles = 0
        self.open: list[str] = []
        self.counts: Counter[str] = Counter()  # open elements of each kind
        # Open furniture: its depth, and the unfinished text before it with the linked part.
        self.held: list[tuple[int, list[str], int]] = []

    def updatepos(self, i: int, j: int) -> int:
        return j  # line numbers, which the base class counts here, are not needed

    def _end(self, found: int, start: int) -> int:
        return found if found > 0 else self.rawdata.find(">", start) + 1 or len(self.rawdata)

    def parse_starttag(self, i: int) -> int:
        return self._end(super().parse_starttag(i), i)

    def parse_endtag(self, i: int) -> int:
        return self._end(super().parse_endtag(i), i)

    def parse_comment(self, i: int, report: bool = True) -> int:
        if self.rawdata.startswith((">", "->"), i + 4):
            return self._end(0, i)
        end = COMMENT_END.search(self.rawdata, i + 4)
        return end.end() if end else len(self.rawdata)

    def parse_html_declaration(self, i: int) -> int:
        return self._end(0, i)

    parse_pi = parse_html_declaration

    def flush(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append(Block(text, self.linked, self.articles > 0, self.inside))
        self.parts, self.linked = [], 0

    def leave(self, depth: int) -> None:
        """Ends the open elements from ``depth`` on."""
        while len(self.open) > depth:
            tag = self.open.pop()
            if self.held and self.held[-1][0] == len(self.open):
                self.flush()
                _, self.parts, self.linked = self.held.pop()
                self.inside = self.furniture[self.inside].around
            self.counts[tag] -= 1
            self.links -= tag == "a"
            self.articles -= tag in MAIN

    def end_unclosed(self, tag: str) -> None:
        """Ends the paragraph, list item or table cell that cannot hold an element ``tag``."""
        if self.counts["p"]:
            for i in range(len(self.open) - 1, -1, -1):
                if self.open[i] == "p":
                    self.leave(i)
                    break
                if self.open[i] in BOUNDS:
                    break
        ended = ENDED_BY.get(tag, ())
        if any(self.counts[t] for t in ended):
            depth = len(self.open)
            for i in range(len(self.open) - 1, -1, -1):
                if self.open[i] in LISTS:
                    break
                if self.open[i] in ended:
                    depth = i
            self.leave(depth)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.flush()
            self.end_unclosed(tag)
            self.flush()
        if tag == "br":
            self.parts.append(" ")
        if tag in VOID:
            return
        if tag == "main" or (tag == "article" and not self.counts["article"]):
            # Only articles within articles, such as comments, say nothing about what lies around them.
            around = self.inside
            while around and not self.furniture[around].holds_article:
                self.furniture[around].holds_article = True
                around = self.furniture[around].around
        elif found := _furniture(tag, attrs, self.articles > 0):
            self.held.append((len(self.open), self.parts, self.linked))
            self.parts, self.linked = [], 0
            self.furniture.append(Furniture(found[0], self.inside, found[1]))
            self.inside = len(self.furniture) - 1
        self.open.append(tag)
        self.counts[tag] += 1
        self.links += tag == "a"
        self.articles += tag in MAIN

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # the slash means nothing in HTML

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.flush()
        if self.counts[tag]:
            for i in range(len(self.open) - 1, -1, -1):
                if self.open[i] == tag:
                    self.leave(i)
                    break
                if self.open[i] in BOUNDS and tag not in BOUNDS:
                    break
            if tag in BLOCKS:
                self.flush()

    def handle_data(self, data: str) -> None:
        self.parts.append(data)
        self.linked += len(data) if self.links else 0

    def finish(self) -> list[Block]:
        """The blocks outside of furniture, once the whole page has been fed."""
        self.close()
        self.flush()
        self.leave(0)
        self.flush()
        return without_furniture(self.blocks, self.furniture)


def _furniture(tag: str, attrs: list[tuple[str, str | None]], in_article: bool) -> tuple[str, bool] | None:
    """The kind of furniture that an element is, and whether that is sure; None if it does not look like any."""
    if tag in SILENT or tag in FURNITURE or (tag == "header" and not in_article):
        return tag, True
    if not attrs or tag in ("html", "head", "body") or tag in MAIN:
        return None
    names = dict(attrs)
    if "hidden" in names or names.get("aria-hidden") == "true" or "display:none" in (names.get("style") or "").replace(" ", ""):
        return "hidden", True
    marks = " ".join(names.get(k) or "" for k in ("class", "id", "role")).lower().split()
    for mark in marks:
        if mark in FURNITURE_NAMES or (mark in HEADER_NAMES and not in_article):
            return mark, True
    for mark in marks if tag in BLOCKS else ():
        parts = mark.replace("_", "-").split("-")
        if parts[0] not in LAYOUT_WORDS:
            for part in parts:
                if part in FURNITURE_NAMES:
                    return part, False
    return None


def without_furniture(blocks: list[Block], furniture: list[Furniture]) -> list[Block]:
    """``blocks`` without those inside of page furniture; entry 0 of ``furniture`` is the page itself.

    Sure furniture goes, unless it holds an article.  That, and what only has a similar name, is doubtful: kind by
    kind, from the one with the least text on, it goes if enough text is left without it.  So an
    article in the sidebar goes where the page has other text, while a page that lies in a sidebar as a whole stays.
    """
    gone = [f.sure and not f.holds_article for f in furniture]
    for i, f in enumerate(furniture):  # what is around a piece comes before it
        gone[i] |= gone[f.around]
    left = [b for b in blocks if not gone[b.inside]]
    sizes = [len(b.text) if b.linked <= LINK_SHARE * len(b.text) and (b.in_article or len(b.text) >= PROSE_LENGTH) else 0 for b in left]
    if not any(sizes):
        sizes = [len(b.text) for b in left]

    def within(kind: str) -> list[bool]:
        found = [f.kind == kind for f in furniture]
        for i, f in enumerate(furniture):
            found[i] |= found[f.around]
        return found

    doubtful = {f.kind: within(f.kind) for f, out in zip(furniture[1:], gone[1:]) if not out}
    text = {kind: sum(n for b, n in zip(left, sizes) if found[b.inside]) for kind, found in doubtful.items()}
    for kind in sorted(doubtful, key=lambda kind: (kind == "widget", text[kind])):  # page builders call everything a widget
        stays = [not doubtful[kind][b.inside] for b in left]
        rest = sum(n for n, stay in zip(sizes, stays) if stay)
        if rest and rest >= REST_SHARE * (sum(sizes) - rest):
            left, sizes = [b for b, stay in zip(left, stays) if stay], [n for n, stay in zip(sizes, stays) if stay]
    return left


def decide(block: Block) -> bool | None:
    """First pass: True for main text, False for link lists, None where length and densities leave it open."""
    if block.linked > LINK_SHARE * len(block.text):
        return None if block.in_article else False
    if len(block.text) < PROSE_LENGTH:
        return None
    words = block.text.lower().translate(PUNCTUATION).split()
    known = sum(map(STOP_WORDS.__contains__, words))
    return True if known >= PROSE_STOP_SHARE * len(words) else None


def main_blocks(blocks: list[Block]) -> list[str]:
    """Second pass: open blocks take the label of the nearest decided block of their section.

    Blocks inside and outside of an article element are separate sections.  The earlier of two equally
    near blocks counts.  Where a section has no decided block, an article is main text and the rest is not.

    If most of the long text that is not links has too few known stop words, the page is in another
    language, and all its long text is main text.  A page without an article and without any block of
    main text, such as one of short paragraphs, keeps all but its link lists.
    """
    labels = [decide(b) for b in blocks]
    unknown = [i for i, b in enumerate(blocks) if labels[i] is None and len(b.text) >= PROSE_LENGTH and b.linked <= LINK_SHARE * len(b.text)]
    if sum(len(blocks[i].text) for i in unknown) > sum(len(b.text) for b, label in zip(blocks, labels) if label):
        for i in unknown:
            labels[i] = True
    if True not in labels and not any(b.in_article for b in blocks):
        return [b.text for b, label in zip(blocks, labels) if label is None]
    before: list[tuple[int, bool] | None] = []
    for order in (range(len(blocks)), range(len(blocks) - 1, -1, -1)):
        last: dict[bool, tuple[int, bool]] = {}
        found: list[tuple[int, bool] | None] = [None] * len(blocks)
        for i in order:
            if labels[i] is not None:
                last[blocks[i].in_article] = (i, labels[i])
            found[i] = last.get(blocks[i].in_article)
        if not before:
            before = found
    kept = []
    for i, (block, earlier, later) in enumerate(zip(blocks, before, found if blocks else [])):
        near = [x for x in (earlier, later) if x]
        label = min(near, key=lambda x: abs(x[0] - i))[1] if near else block.in_article
        if label:
            kept.append(block.text)
    return kept


def extract_text(html: str) -> str:
    """The main text of one page: its blocks in page order, one per line, with single spaces inside."""
    parser = _Blocks()
    parser.feed(html)
    return "\n".join(main_blocks(parser.finish()))


def main_text(html: Column) -> Column:
    """``extract_text`` of a column of pages; null pages have an empty text, and broken markup never fails."""

    @F.arrow_udf("string")
    def of(pages: pa.Array) -> pa.Array:
        return pa.array((extract_text(p.as_py()) for p in pages), pa.string())

    return of(F.coalesce(html, F.lit("")))
