"""Take the main text out of web pages.

A page is cut into blocks at its block-level tags.  The first pass judges each
block by itself: what stands in a menu, footer, advert or comment section is
out, as are blocks that are mostly links; long blocks with a normal share of
common function words are in.  Other blocks allow no judgement by themselves.
The second pass takes them in if they share an element marked as article or
main part with a block that is in, and else gives them the label of the nearest
decided blocks around them.

Names such as "sidebar" or "header" are only hints, as page-wide wrappers carry
them too: an element that holds most of the page's prose is never out by them.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

#: Comments, declarations and tags.  Quotes count only after "="; what is still open
#: at the end of the page ends there.
TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([A-Za-z][^\s/>]*)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)(?:>|\Z)""", re.DOTALL
)
ATTRIBUTE = re.compile(r"""([^\s=/"']++)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""")
#: Elements whose content is not markup and never text of the page.
RAW = {"script", "style", "noscript", "template", "textarea", "iframe", "svg", "title", "xmp"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
#: Elements that a new block closes if they are still open.
CLOSED_BY_BLOCKS = {"p", "li", "dt", "dd", "option", "tr", "td", "th"}
MAIN = {"article", "main"}
#: Never part of an article.
OUTSIDE = {"nav", "footer", "aside", "head", "dialog", "menu", "select", "button"}
OUTSIDE_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alert", "menu"}
#: Words in a class or id that mark what is added to an article.
ADDED_NAMES = set(
    "ad ads adv advert adverts advertisement banner sponsor sponsored promo promotion cookie cookies consent gdpr "
    "notice newsletter subscribe subscription signup footer comment comments disqus respond share sharing social "
    "related recommended popup modal overlay copyright legal disclaimer".split()
)
#: Words for parts of a layout, which wrappers of whole pages carry too.
LAYOUT_NAMES = set(
    "header masthead sidebar aside widget nav navbar navigation menu breadcrumb breadcrumbs login search toolbar pagination pager".split()
)
HEADER_NAMES = {"header", "masthead"}
ARTICLE_NAMES = {"article", "post", "entry", "story", "content", "title", "page"}
#: Before a name, these say how the page is laid out: "no-sidebar", "has-comments".
LAYOUT_WORDS = {"no", "not", "has", "with", "without", "hide", "show"}
#: Frequent function words of English, German, French, Spanish, Portuguese, Italian,
#: Dutch, Swedish, Danish, Polish, Czech, Turkish, Indonesian, Russian and Ukrainian.
COMMON_WORDS = set(
    "the of and to in is that for it with as was on be by are this from or an at not have which "
    "der die und das den von zu mit ist des im dem nicht ein eine auf für als auch sich an "
    "le la les des et en un une du que est pour qui dans par sur pas au plus avec ce "
    "el los las y del se por con para una su al es lo como más o pero sus "
    "os as um uma do da dos das em no na nos nas não com mais mas foi ao pelo pela são ser "
    "il gli di che è non per sono della del dei delle nel nella alla anche una si ma "
    "het een van en dat niet te zijn op voor met aan er maar ook door bij naar "
    "och att det som är på av för med till har inte den om ett men var og at af til ikke de "
    "w i z na się nie do jest że to o jak ale po od za przez jego a v je s se ve že pro byl "
    "ve bir bu için ile da daha çok olarak gibi olan yang dan dari untuk dengan pada ini itu tidak adalah "
    "и в не на что он она с по это как его к но из у за от о же для так все был было они "
    "й і та що у з не до як це він для але від його є".split()
)
LONG_BLOCK = 70
COMMON_SHARE = 0.2
LINK_SHARE = 0.5


@dataclass
class Element:
    """An open or closed block-level element; elements are listed parents first."""

    name: str
    parent: int
    main: int  # number of the closest element marked as article or main part; 0 for none
    sign: str  # "out", "added" or "layout" if the element looks like no part of an article
    headed: bool = False  # holds a headline or a marked article
    prose: int = 0
    outside: bool = False


@dataclass
class Block:
    text: str
    linked: int
    outside: bool
    main: int
    element: int = 0
    prose: bool = False
    good: bool | None = None


def _sign(name: str, attributes: str, in_main: bool) -> str:
    """What an element's tag says against its being part of an article."""
    if name in OUTSIDE:
        return "out"
    sign = "layout" if name == "form" or (name == "header" and not in_main) else ""
    if not attributes.strip() or name in ("html", "body"):
        return sign
    for found in ATTRIBUTE.finditer(attributes):
        kind, value = found[1].lower(), (found[2] or "").strip("\"'").lower()
        if kind == "hidden" or (kind == "aria-hidden" and value == "true") or (kind == "role" and value in OUTSIDE_ROLES):
            return "out"
        if kind == "style" and re.search(r"display\s*:\s*none|visibility\s*:\s*hidden", value):
            return "out"
        for token in value.split() if kind in ("class", "id") else ():
            words = set(re.split(r"[^a-z]+", token))
            if words & LAYOUT_WORDS:
                continue
            if words & ADDED_NAMES:
                sign = "added"
            elif words & (LAYOUT_NAMES - HEADER_NAMES if in_main or words & ARTICLE_NAMES else LAYOUT_NAMES):
                sign = sign or "layout"
    return sign


def _is_prose(text: str, linked: int) -> bool:
    """Whether a block is long, not mostly links, and has a normal share of common words."""
    if len(text) < LONG_BLOCK or linked > LINK_SHARE * len(text):
        return False
    words = text.lower().split()
    return sum(w.strip(".,;:!?") in COMMON_WORDS for w in words) >= COMMON_SHARE * len(words)


def _settle(elements: list[Element], found: list[Block]) -> None:
    """Decide which elements are outside the article, by their signs and the prose they hold."""
    for e in reversed(elements[1:]):
        elements[e.parent].headed |= e.headed
    for e in elements[1:]:
        e.outside = elements[e.parent].outside or e.sign == "out" or (e.sign == "added" and not e.headed)
    for b in found:
        b.prose = _is_prose(b.text, b.linked)
        if b.prose and not elements[b.element].outside:
            elements[b.element].prose += len(b.text)
    for e in reversed(elements[1:]):
        elements[e.parent].prose += e.prose
    for e in elements[1:]:
        e.outside |= elements[e.parent].outside or (bool(e.sign) and 2 * e.prose <= elements[0].prose)
    for b in found:
        b.outside = elements[b.element].outside


def blocks(page: str) -> list[Block]:
    """The page's blocks of text in order, with what their elements say of them."""
    found: list[Block] = []
    parts: list[str] = []
    linked = 0
    elements = [Element("", 0, 0, "")]
    stack = [0]
    still_open: Counter[str] = Counter()
    unended: set[str] = set()  # names without an end tag in the rest of the page
    marked = 0

    def close() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            found.append(Block(text, linked, False, elements[stack[-1]].main, stack[-1]))
        parts.clear()
        linked = 0

    def end_of(name: str, at: int) -> int | None:
        after = None if name in unended else re.compile(rf"</{re.escape(name)}\s*>", re.IGNORECASE).search(page, at)
        if not after:
            unended.add(name)
        return after.end() if after else None

    at = links = 0
    while at < len(page):
        tag = TAG.search(page, at)
        end = tag.start() if tag else len(page)
        if end > at:
            parts.append(page[at:end])
            linked += (end - at) * bool(links)
        if not tag:
            break
        at = tag.end()
        if not tag[2]:
            continue
        name, closing = tag[2].lower(), bool(tag[1])
        if name == "a":
            links = 0 if closing else 1
        if name in INLINE:
            if not closing and name not in VOID and _sign(name, tag[3], True) in ("out", "added"):
                at = end_of(name, at) or at
            continue
        if name in RAW and not closing:
            if not tag[3].endswith("/"):
                at = end_of(name, at) or len(page)
            continue
        if name == "br":
            parts.append(" ")
            continue
        close()
        links = 0
        if closing:
            while still_open[name]:
                last = elements[stack.pop()].name
                still_open[last] -= 1
                if last == name:
                    break
        elif name not in VOID:
            last = elements[stack[-1]].name
            if last in CLOSED_BY_BLOCKS and last in (name, "p"):
                still_open[elements[stack.pop()].name] -= 1
            main = elements[stack[-1]].main
            sign = _sign(name, tag[3], bool(main))
            headed = name in ("h1", "main") or (name == "article" and not sign)
            if name in MAIN:
                main = marked = marked + 1
                sign = sign if sign == "out" else ""
            elements.append(Element(name, stack[-1], main, sign, headed))
            stack.append(len(elements) - 1)
            still_open[name] += 1
    close()
    _settle(elements, found)
    return found


def judge(found: list[Block]) -> None:
    """Set each block's ``good``: by itself if it allows it, else by what is around it."""
    is_link = [False, *(b.linked > LINK_SHARE * len(b.text) for b in found), False]
    is_prose = [False, *(b.prose and not b.outside for b in found), False]
    told = {b.main for b in found if b.prose and not b.outside and b.main}
    for i, b in enumerate(found, 1):
        if b.outside:
            b.good = False
        elif is_link[i]:
            # Links in a row are a menu; a single one may be a paragraph of the article.
            alone = not (is_link[i - 1] or is_link[i + 1])
            b.good = None if alone and (b.main in told or (is_prose[i - 1] and is_prose[i + 1])) else False
        elif b.prose:
            b.good = True
    if not any(b.good for b in found):  # all is short, or in a language without words above
        for b in found:
            if b.good is None and not b.linked > LINK_SHARE * len(b.text) and (b.main or len(b.text) >= LONG_BLOCK):
                b.good = True
    stories = {b.main for b in found if b.good and b.main}
    for b in found:
        if b.good is None and b.main in stories:
            b.good = True
    decided = [i for i, b in enumerate(found) if b.good is not None]
    k = 0
    for i, b in enumerate(found):
        if b.good is None:
            while k < len(decided) and decided[k] < i:
                k += 1
            near = [(abs(j - i), not found[j].good) for j in decided[max(0, k - 1) : k + 1]]
            b.good = not min(near)[1] if near else True
        # A label that was inherited decides nothing for others.


def main_text(page: str) -> str:
    """The article of a page as plain text, its blocks joined by one space."""
    found = blocks(page)
    judge(found)
    return " ".join(b.text for b in found if b.good)


def extract_text(pages: DataFrame, html_column: str = "html", text_column: str = "text") -> DataFrame:
    """Replace a column of HTML by the main text of each page.

    A null or empty page, or one without an article, gives an empty text.
    Other columns stay; one already named like the new column is dropped.
    """
    if text_column != html_column:
        pages = pages.drop(text_column)
    kept = [f.name for f in pages.schema if f.name != html_column]

    def run(batches):
        for batch in batches:
            text = [main_text(p or "") for p in batch.column(html_column).to_pylist()]
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in kept), pa.array(text, pa.string())], [*kept, text_column])

    fields = [f"`{n}` {pages.schema[n].dataType.simpleString()}" for n in kept]
    return pages.mapInArrow(run, ", ".join([*fields, f"`{text_column}` string"]))
