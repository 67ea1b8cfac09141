"""Main text of web pages by tag-path ratios.

A page's text is gathered into blocks, each under its path of tags from the root.
For every path the text length and the punctuation per block are added up; running
prose has much of both, menus and link lists have little. The two ratios are
smoothed over neighbouring blocks and fused; blocks that reach half the page's average
lead to the article element or to the containers that hold them. Everything in those is
the article, short paragraphs included, as are the headings before them. Parts that are marked as menus, forms, notices,
adverts or comments are left out from the start, unless the article lies in them.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.llm.texts import portions

_MARKUP = re.compile(r"""<(?:!--(?:.*?(?:-->|\Z))|[!?][^>]*(?:>|\Z)|(/?)([A-Za-z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^>"'])*+>|[^>]*(?:>|\Z)))""", re.S)
_MARKS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_PUNCTUATION = re.compile(r"[.,;:!?…。，、！？]")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo br cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
SECTIONS = frozenset("html body main article section div center table tbody tr td".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Their content is no text of the page.
RAW = frozenset("script style noscript template textarea title".split())
#: Elements and class, id or role names of everything that is not the article.
LEFT_OUT_TAGS = frozenset("head nav header footer aside form menu button select iframe svg dialog".split())
LEFT_OUT_NAMES = frozenset(
    "ad ads advert adverts advertisement sponsored promo banner cookie cookies consent notice notices popup modal "
    "nav navbar navigation menu menus breadcrumb breadcrumbs sidebar footer header masthead comment comments reply replies disqus "
    "share sharing social related recommended newsletter subscribe subscription widget toolbar pagination pager".split()
)
#: Words that only say where or what kind of part it is, as in site-header or comment-list.
PART_WORDS = frozenset(
    "site page top bottom left right main primary secondary list area box bar block section slot unit links post posts entry article "
    "item items container wrapper wrap inner outer form button buttons icons user global mobile desktop google policy law info".split()
)
#: Parts that are never the article, however long they are; others may be named after one part of a layout that they hold.
NEVER_TEXT = frozenset("ad ads advert adverts advertisement sponsored promo cookie cookies consent notice notices popup comment comments reply replies disqus".split())
#: Elements that end an open one of the same kind.
SELF_ENDING = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}


@dataclass
class Element:
    tag: str
    parent: Element | None
    path: int = 0  # number of the tag path from the root
    mark: int = 0
    around: int = 0  # the highest mark on the way to the root, this element's included
    prose: int = 0
    weight: float = 0.0
    inside: list[Element] = field(default_factory=list)


@dataclass
class Block:
    element: Element
    text: str
    innermost: Element


#: Marks of elements to leave out: ``WRAPPER`` unless they turn out to hold most of the prose,
#: ``OUT`` unless they hold the page's article element, and ``NEVER`` with all articles in them.
WRAPPER, OUT, NEVER = 1, 2, 3


def _mark(tag: str, attributes: str) -> int:
    if tag in LEFT_OUT_TAGS:
        return WRAPPER if tag == "form" else OUT
    if tag in ("html", "body", "main") or "=" not in attributes:
        return 0
    mark = 0
    for name in " ".join("".join(m) for m in _MARKS.findall(attributes)).lower().split():
        words = set(re.split(r"[^a-z]+", name)) - {""}
        if words & LEFT_OUT_NAMES and words <= LEFT_OUT_NAMES | PART_WORDS:
            mark = max(mark, NEVER if words & NEVER_TEXT else WRAPPER)
    return mark if mark == NEVER or tag != "article" else 0


def _carry_marks(elements: list[Element]) -> None:
    """Set ``around`` of all elements, which come after their parents."""
    for element in elements[1:]:
        element.around = max(element.mark, element.parent.around)


def _unmark_wrappers(elements: list[Element], blocks: list[Block]) -> None:
    """Take the marks off elements around the page's articles or, where it names none, around most of its prose.

    An article among the comments or adverts, such as a reader's post, is none of the page's.
    """
    articles = [e for e in elements if e.tag in ("article", "main") and e.around < NEVER]
    # Outside all marked parts if there are such articles, else those in the fewest.
    depth = {id(elements[0]): 0}
    for element in elements[1:]:
        depth[id(element)] = depth[id(element.parent)] + bool(element.mark)
    least = min((depth[id(a)] for a in articles), default=0)
    for element in articles:
        if depth[id(element)] == least:
            while element and element.around:
                element.mark = element.around = 0
                element = element.parent
    if articles:
        return
    total = 0
    for block in blocks:
        if len(block.text) >= 60 and _PUNCTUATION.search(block.text) and block.innermost.around <= WRAPPER:
            total += len(block.text)
            block.innermost.prose += len(block.text)
    for element in reversed(elements[1:]):
        element.parent.prose += element.prose
        if 2 * element.prose > total:
            element.mark = 0


def blocks_of(html: str) -> tuple[list[Element], list[Block]]:
    """All elements, parents first, and the blocks of text in page order, without the parts left out."""
    root = Element("", None)
    elements, open_elements, blocks, words = [root], [root], [], []
    paths: dict[tuple[int, str], int] = {}
    open_tags: Counter = Counter()

    def close(first: int) -> None:
        """Close the open elements from ``first`` on."""
        open_tags.subtract(e.tag for e in open_elements[first:])
        del open_elements[first:]

    def end_block() -> None:
        if not words:
            return
        holder = next(e for e in reversed(open_elements) if e.tag not in INLINE)
        text = " ".join(unescape("".join(words)).split())
        if text:
            blocks.append(Block(holder, text, open_elements[-1]))
        words.clear()

    at = 0
    while at < len(html):
        mark = _MARKUP.search(html, at)
        if piece := html[at : mark.start() if mark else len(html)]:
            words.append(piece)
        if not mark:
            break
        at = mark.end()
        closing, tag, attributes = mark[1], (mark[2] or "").lower(), mark[3] or ""
        if not tag:
            continue
        if tag == "br":
            words.append(" ")
        if tag in INLINE and tag in VOID:
            continue
        if tag not in INLINE:
            end_block()
        if closing:
            same = len(open_elements) - 1 if open_tags[tag] > 0 else 0
            while same and open_elements[same].tag != tag:
                # An inline end tag closes nothing beyond its own block.
                same = 0 if tag in INLINE and open_elements[same].tag not in INLINE else same - 1
            if same:
                if any(e.mark for e in open_elements[same:]):
                    end_block()
                close(same)
        elif tag in RAW:
            end = re.compile(f"</{tag}", re.I).search(html, at)
            at = end.start() if end else len(html)
        elif tag not in VOID:
            if tag not in INLINE:
                ends = {"p"} | SELF_ENDING.get(tag, set())
                last = len(open_elements) - 1 if any(open_tags[t] > 0 for t in ends) else 0
                while last and open_elements[last].tag not in ends:
                    last = 0 if open_elements[last].tag in SECTIONS or open_elements[last].tag in ("ul", "ol", "dl") else last - 1
                if last:
                    close(last)
            parent = open_elements[-1]
            # An article's own header holds its title.
            mark = 0 if tag == "header" and open_tags["article"] > 0 else _mark(tag, attributes)
            if mark:
                end_block()
            element = Element(tag, parent, paths.setdefault((parent.path, tag), len(paths) + 1), mark)
            elements.append(element)
            parent.inside.append(element)
            open_elements.append(element)
            open_tags[tag] += 1
    end_block()
    _carry_marks(elements)
    _unmark_wrappers(elements, blocks)
    _carry_marks(elements)
    return elements, [b for b in blocks if not b.innermost.around]


def main_text(html: str) -> str:
    """The article of a page, one line per block; empty when the page has no text."""
    elements, blocks = blocks_of(html)
    length, marks, count = defaultdict(float), defaultdict(float), defaultdict(int)
    for block in blocks:
        length[block.element.path] += len(block.text)
        marks[block.element.path] += len(_PUNCTUATION.findall(block.text))
        count[block.element.path] += 1
    ratio = [length[p] / count[p] * (1 + marks[p] / count[p]) for p in (b.element.path for b in blocks)]
    smooth = [sum(ratio[max(0, i - 1) : i + 2]) / len(ratio[max(0, i - 1) : i + 2]) for i in range(len(ratio))]
    fused = [(a * b) ** 0.5 for a, b in zip(ratio, smooth)]
    average = sum(fused) / max(1, len(fused))
    for block, score in zip(blocks, fused):
        if score >= 0.5 * average:
            block.element.weight += score
    for element in reversed(elements[1:]):
        element.parent.weight += element.weight
    chosen = _containers(elements[0])
    within = {id(elements[0]): id(elements[0]) in chosen}
    for element in elements[1:]:
        within[id(element)] = id(element) in chosen or within[id(element.parent)]
    kept, follows = [], False
    for block, score in zip(reversed(blocks), reversed(fused)):
        # A heading belongs to what follows it.
        follows = within[id(block.element)] or score >= 0.5 * average or (follows and block.element.tag in HEADINGS)
        kept.append(follows)
    if len(chosen) == 1 and next(iter(chosen.values())).tag in ("article", "main"):
        kept = [within[id(b.element)] for b in reversed(blocks)]
    return "\n".join(b.text for b, keep in zip(blocks, reversed(kept)) if keep)


def _containers(root: Element) -> dict[int, Element]:
    """The elements whose whole text is the article, by identity.

    That is the article or main element with most of the prose. Without one, it is every
    element that has prose of its own and not only in sections further inside.
    """
    element = root
    while element.inside:
        element = max(element.inside, key=lambda e: e.weight)
        if element.weight < 0.7 * root.weight or not element.weight:
            break
        if element.tag in ("article", "main"):
            return {id(element): element}
    chosen, waiting = {}, [root]
    while waiting:
        element = waiting.pop()
        sections = [e for e in element.inside if e.tag in SECTIONS and e.weight]
        own = element.weight - sum(e.weight for e in sections)
        # A page's body may have a stray paragraph beside its containers.
        least = 0.3 if element.tag in ("", "html", "body") else 1e-9
        if element.tag in ("article", "main") or own >= least * element.weight:
            chosen[id(element)] = element
        else:
            waiting += sections
    return chosen


def extract_texts(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Main text of every page: ``page_id``, ``url``, ``text``, ``n_chars long``, one row per input row.

    Broken markup is read as browsers do: open paragraphs and list items end where the
    next begins, an unfinished tag ends with the page. A null or empty page, or one
    with only menus and notices, has an empty text. Repeated rows get the same text. The time
    for a page grows with its length alone, however deep its elements are nested.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, "html"):
            texts = [main_text(html) for html in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], names=["page_id", "url", "text", "n_chars"]
            )

    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), F.coalesce(F.col(html_col).cast("string"), F.lit("")).alias("html"))
    types = {name: pages.schema[name].dataType.simpleString() for name in (id_col, url_col)}
    return rows.mapInArrow(extract, f"page_id {types[id_col]}, url {types[url_col]}, text string, n_chars long")
