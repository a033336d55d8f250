"""Extract the main text of web pages by scoring the element tree.

Each paragraph earns points for its length and its commas, less its share of
link text, and passes them to its ancestors, less with every level.  The
container with most points, discounted by its own links, holds the article.
Its siblings are kept where they score as well or carry headings or prose.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardwalk.sources.tables import table_path

# One markup item: a comment, an element whose content is no text, or a tag.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<raw>script|style|template|noscript|iframe|svg|textarea|title)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>\"']++|\"[^\"]*\"|'[^']*')*+)>|</?[a-z][^>]*>|<[!?][^>]*>",
    re.IGNORECASE | re.DOTALL,
)
ATTRIBUTE = re.compile(r"""([^\s=/>"']+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+)))?|"[^"]*"|'[^']*'""")
UNSHOWN = re.compile(r"display\s*:\s*none", re.IGNORECASE)

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr br".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Their ids name what the text is about, not what the block is for.
TITLED = HEADINGS | frozenset(["section"])
# What a head can hold beside elements whose content is no text; anything else ends it.
HEAD = frozenset("base basefont bgsound link meta".split())
PROSE = HEADINGS | frozenset("p pre blockquote ul ol dl table figure".split())
ARTICLE = frozenset(["article", "main"])
# Elements that end an open one of the same group.
CLOSES = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
FENCES = frozenset("ul ol dl table".split())
# Elements and names that mark what surrounds an article.
ASIDE = frozenset("nav aside footer form menu button select dialog head".split())
READERS = frozenset("comment comments commentlist disqus respond replies discussion".split())
AROUND = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr notice alert popup modal overlay "
    "sidebar widget nav navbar navigation menu breadcrumb breadcrumbs footer header masthead toolbar share sharing social related recommended newsletter "
    "subscribe subscription signup login search pagination pager copyright contentinfo complementary".split()
)
# Names that may as well say what a text is about; such a block stays if it holds prose.
AMBIGUOUS = frozenset("share sharing social related recommended search alert".split())
# Classes that begin so describe the layout around a block, not the block.
LAYOUT = ("has-", "with-", "no-")

LEAST_PARAGRAPH = 25
SIBLING_SHARE = 0.2
MOST_LINKS = 0.5
# A list with this share of link text is a menu.
MENU_LINKS = 0.9
SENTENCE_ENDS = (".", "!", "?", ":", "…", "。")


def _names(tag: str, attributes: str) -> tuple[set[str], bool]:
    """The words that name an element, and whether it is hidden."""
    values: dict[str, str] = {}
    for name, *value in ATTRIBUTE.findall(attributes):
        values.setdefault(name.lower(), "".join(value))
    classes = values.get("class", "").lower()
    named = [" ".join(c for c in classes.split() if not c.startswith(LAYOUT)), values.get("role", "").lower()]
    if tag not in TITLED and "section" not in classes.split():
        named.append(values.get("id", "").lower())
    hidden = "hidden" in values or "hidden" in classes.split() or values.get("aria-hidden", "").lower() == "true" or bool(UNSHOWN.search(values.get("style", "")))
    return {w for x in named for w in re.split(r"[^a-z]+", x)}, hidden


class Element:
    __slots__ = ("tag", "names", "parent", "parts", "hidden", "points", "size", "linked", "titled", "article")

    def __init__(self, tag: str, attributes: str, parent: Element | None):
        self.tag, self.parent = tag, parent
        self.names, self.hidden = _names(tag, attributes) if attributes and not attributes.isspace() else ((), False)
        self.parts: list[str | Element] = []
        self.points, self.size, self.linked, self.titled, self.article = 0.0, 0, 0, tag in HEADINGS, tag in ARTICLE


def parse(page: str) -> Element:
    """The element tree; unclosed and misnested tags are mended as browsers do."""
    root = here = Element("body", "", None)
    at = 0
    for found in MARKUP.finditer(page):
        tag = (found["tag"] or "").lower()
        if here.tag == "head" and (page[at : found.start()].strip() or (tag and not found["end"] and tag not in HEAD)):
            here = here.parent
        if found.start() > at:
            here.parts.append(page[at : found.start()])
        at = found.end()
        if not tag or tag in ("html", "body"):
            continue
        if found["end"]:
            opened = here
            while opened is not root and opened.tag != tag:
                opened = opened.parent
            if opened is not root:
                here = opened.parent
            continue
        if tag not in INLINE:
            closed = CLOSES.get(tag, ("p",))
            opened = here
            while opened is not root and opened.tag not in closed and opened.tag not in FENCES and (opened.tag in INLINE or opened.tag in HEADINGS or tag in CLOSES):
                opened = opened.parent
            if opened.tag in closed and opened is not root:
                here = opened.parent
        element = Element(tag, found["attributes"] or "", here)
        here.parts.append(element)
        if tag not in VOID and not (found["attributes"] or "").endswith("/"):
            here = element
    (here.parent if here.tag == "head" else here).parts.append(page[at:])
    return root


def _elements(root: Element) -> list[Element]:
    """All elements, each before its descendants."""
    out = [root]
    for element in out:
        out += [part for part in element.parts if isinstance(part, Element)]
    return out


def _weigh(elements: list[Element]) -> None:
    """Sum up text, link text, headings and articles below every element."""
    for element in elements:
        element.size = sum(len(part.strip()) for part in element.parts if isinstance(part, str))
        element.linked = 0
    for element in reversed(elements):
        if element.tag == "a":
            element.linked = element.size
        if element.parent:
            element.parent.size += element.size
            element.parent.linked += element.linked
            element.parent.titled |= element.titled
            element.parent.article |= element.article


def _prose(element: Element) -> bool:
    """Whether an element holds a sentence, and more text than links."""
    if element.size < LEAST_PARAGRAPH or element.linked > MOST_LINKS * element.size:
        return False
    return any(text.endswith(SENTENCE_ENDS) for text in _blocks(element))


def _surrounds(element: Element, whole: int, inside: bool, readers: frozenset[str]) -> bool:
    """Whether an element belongs to the page rather than to its article.

    A form or named block with most of the page's ``whole`` prose does not.
    """
    most = 2 * (element.size - element.linked) > whole
    if element.hidden or (element.tag in ASIDE and not (element.tag == "form" and most)):
        return True
    if element.tag in ("ul", "ol") and element.size and element.linked >= MENU_LINKS * element.size:
        return True
    if element.tag in ("body", "main") or (element.article and element.tag not in ARTICLE):
        return False
    if not readers.isdisjoint(element.names):
        return True
    if element.tag == "header" or "header" in element.names:
        return not (most or (inside and element.titled))
    around = AROUND.intersection(element.names)
    return bool(around) and not most and not (around <= AMBIGUOUS and _prose(element))


def _own_prose(root: Element, readers: frozenset[str]) -> int:
    """How much text of a page is neither link nor written by readers."""
    prose, waiting = root.size - root.linked, [root]
    while waiting:
        for part in waiting.pop().parts:
            if isinstance(part, Element):
                if readers.isdisjoint(part.names):
                    waiting.append(part)
                else:
                    prose -= part.size - part.linked
    return prose


def _prune(root: Element, readers: frozenset[str]) -> None:
    whole = _own_prose(root, readers)
    waiting = [(root, False)]
    while waiting:
        element, inside = waiting.pop()
        inside |= element.tag in ARTICLE
        element.parts = [p for p in element.parts if isinstance(p, str) or not _surrounds(p, whole, inside, readers)]
        waiting += [(p, inside) for p in element.parts if isinstance(p, Element)]


def _score(elements: list[Element]) -> Element:
    """Pass points up from paragraphs; the container with most of them."""
    for element in elements:
        own = "".join(p if isinstance(p, str) else " " for p in element.parts)
        if element.tag in INLINE or element.tag in HEADINGS or not (element.tag in ("p", "pre", "td", "li", "blockquote") or own.strip()):
            continue
        if element.size < LEAST_PARAGRAPH:
            continue
        points = (1 + own.count(",") + min(element.size / 100, 3)) * (1 - element.linked / element.size)
        above, level = element.parent or element, 0
        while above and level < 5:
            above.points += points / (1, 2, 6, 9, 12)[level]
            above, level = above.parent, level + 1
    return max(elements, key=lambda e: e.points * (1 - e.linked / max(e.size, 1)))


def _blocks(element: Element) -> Iterator[str]:
    """The text of each block in page order, entities decoded, white space as one space."""
    run: list[str] = []
    waiting: list[str | Element | None] = [element]
    while waiting:
        part = waiting.pop()
        if isinstance(part, str):
            run.append(part)
        elif part is not None and part.tag in INLINE:
            if part.tag == "br":
                run.append(" ")
            waiting += reversed(part.parts)
        else:
            if text := " ".join(html.unescape("".join(run)).split()):
                yield text
            run = []
            if part is not None:
                waiting += [None, *reversed(part.parts)]
    if text := " ".join(html.unescape("".join(run)).split()):
        yield text


def _best(page: str, readers: frozenset[str]) -> Element:
    """The best container of a page without its surroundings and the blocks named as ``readers``."""
    root = parse(page)
    _weigh(_elements(root))
    _prune(root, readers)
    elements = _elements(root)
    _weigh(elements)
    return _score(elements)


def main_text(page: str | None) -> str:
    """The article of a page, one line per block; empty if there is none."""
    if not page:
        return ""
    best = _best(page, READERS)
    if not best.points:
        whole = best
        while whole.parent:
            whole = whole.parent
        if whole.size > whole.linked:
            return "\n".join(_blocks(whole))
        best = _best(page, frozenset())  # what readers wrote is all there is
    within = best
    while within and within.tag not in ARTICLE:
        within = within.parent
    if within:
        return "\n".join(_blocks(within))
    if not best.parent:
        return "\n".join(_blocks(best))

    at = next(k for k, part in enumerate(best.parent.parts) if part is best)

    def kept(k: int, part: str | Element) -> bool:
        if part is best:
            return True
        if isinstance(part, str) or part.linked > MOST_LINKS * part.size:
            return False
        # An article may end in a short block.
        return part.tag in PROSE or part.titled or part.points >= SIBLING_SHARE * best.points or (k > at and _prose(part))

    return "\n".join(text for k, part in enumerate(best.parent.parts) if kept(k, part) for text in _blocks(part))


def extract(pages: DataFrame, column: str = "html") -> DataFrame:
    """``pages`` without ``column``, with its main ``text`` instead; null gives an empty one."""
    others = [c for c in pages.columns if c not in (column, "text")]
    schema = pages.select(*others, F.lit("").alias("text")).schema

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(page.as_py()) for page in batch.column(column)], pa.string())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in others), texts], [*others, "text"])

    return pages.select(*others, column).mapInArrow(extracted, schema)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every stored page and its length in code points."""
    pages = spark.read.parquet(table_path(folder, "pages")).select("page_id", "url", "html")
    return extract(pages).withColumn("n_chars", F.length("text").cast("long"))
