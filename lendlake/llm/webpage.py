"""Main text of web pages, found by the ratios of their tag paths.

Text of one kind, such as paragraphs of an article, sits under one path of tags, while menus and
notices sit under others. Text length and punctuation are summed for each path, smoothed over the
page and multiplied. Paths far below the page's level are left out; the element that holds the
best paths is the article, and all its text is kept except what its markup sets apart.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
    "ins", "kbd", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup",
    "td", "th", "time", "tt", "u", "var", "wbr",
}
# An open element of these kinds ends where one of the named elements starts.
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"},
             "th": {"td", "th", "tr"}, "option": {"option"}}
CLOSERS = frozenset().union(*CLOSED_BY.values())
# Elements that never hold an article's text.
APART = {
    "aside", "button", "canvas", "dialog", "footer", "form", "head", "iframe", "input", "math", "menu", "nav",
    "noscript", "object", "script", "select", "style", "svg", "template", "textarea", "title",
}
# Words in class, id or role that set an element apart in the same way.
APART_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|gdpr|notice|popup|modal|overlay|"
    r"nav\w*|menu\w*|breadcrumbs?|sidebar|side-bar|footer|masthead|site-header|page-header|toolbar|pagination|pager|"
    r"comments?|commentlist|disqus|respond|repl(?:y|ies)|discussion|share|sharing|social|related|recommend\w*|"
    r"newsletter|subscribe|signup|login|search|widget|complementary|contentinfo|navigation)(?:$|[\s_-])", re.I)
# Words that tell of a page's state or layout, such as has-sidebar or comments-open, not of the element itself.
STATE_NAMES = re.compile(r"(?:^|(?<=[\s_-]))(?:has|no|with|without)[_-]\S+|\S+[_-](?:open|closed)(?!\S)", re.I)
# Notices and discussions stay apart however long they are.
NEVER_ARTICLE = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|cookies?|consent|gdpr|notice|popup|modal|overlay|comments?|commentlist|"
    r"disqus|respond|repl(?:y|ies)|discussion)(?:$|[\s_-])", re.I)
ARTICLE_NAMES = re.compile(r"(?:^|\s)(?:main|article|articlebody|article-body|post-content|entry-content)(?:$|\s)", re.I)

SMOOTHING = 2  # blocks on either side
LEVEL = 0.2  # of the mean ratio of the page's text
MAX_DEPTH = 512  # elements nested deeper count as siblings, as in browsers


class _Element:
    __slots__ = ("apart", "article", "depth", "named", "never", "parent", "path", "tag")

    def __init__(self, tag: str, names: str, parent: _Element | None):
        self.tag, self.parent = tag, parent
        self.path = hash((parent.path, tag)) if parent else 0
        self.depth = parent.depth + 1 if parent else 0
        inside = parent is not None and parent.article
        self.article = inside or tag in ("article", "main") or bool(names and ARTICLE_NAMES.search(names))
        names = STATE_NAMES.sub("", names)
        named = tag not in ("html", "body", "article", "main") and bool(names and APART_NAMES.search(names))
        self.apart = (
            parent is not None and parent.apart or tag in APART or tag == "header" and not inside or named and tag in INLINE
        )
        # The innermost element around the text that only its names set apart; the whole page decides on it.
        self.named: _Element | None = self if named else parent and parent.named
        self.never = named and bool(NEVER_ARTICLE.search(names))


class _Blocks(HTMLParser):
    """Collects the page's blocks: the element they are in, their text, and the length of their links."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.top = self.at = _Element("", "", None)
        self.blocks: list[tuple[_Element, str, int]] = []
        self.parts: list[str] = []
        self.links = self.in_link = 0

    def finish_block(self) -> None:
        if self.parts:
            text = " ".join("".join(self.parts).split())
            if text:
                element = self.at
                while element.tag in INLINE and element.parent:
                    element = element.parent
                self.blocks.append((element, text, self.links))
            self.parts, self.links = [], 0

    def leave(self, element: _Element) -> None:
        self.at = element.parent or self.top

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "a":
            self.in_link = 1
        if tag in ("br", "td", "th"):
            self.parts.append(" ")
        if tag not in INLINE:
            self.finish_block()
            if self.at.tag in INLINE:
                self.at = next((e for e in self._open() if e.tag not in INLINE), self.top)
            if self.at.tag == "p":
                self.leave(self.at)
        if tag in VOID:
            return
        for element in self._open() if tag in CLOSERS else ():
            if element.tag in ("ul", "ol", "dl", "table", "select"):
                break
            if tag in CLOSED_BY.get(element.tag, ()):
                self.leave(element)
                break
        names = " ".join(v for k, v in attrs if v and k in ("class", "id", "role", "itemprop")) if attrs else ""
        if attrs and any(k == "hidden" or k == "style" and v and "display:none" in v.replace(" ", "") for k, v in attrs):
            names += " popup"
        if tag not in INLINE or names:
            if self.at.depth == MAX_DEPTH:
                self.leave(self.at)
            self.at = _Element(tag, names, self.at)

    def _open(self) -> Iterator[_Element]:
        element = self.at
        while element.parent:
            yield element
            element = element.parent

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.in_link = 0
        if tag not in INLINE:
            self.finish_block()
        for element in self._open():
            if element.tag == tag:
                self.leave(element)
                break
            if tag in INLINE and element.tag not in INLINE:
                break

    def handle_data(self, data: str) -> None:
        if not self.at.apart:
            self.parts.append(data)
            if self.in_link:
                self.links += len(data)


def _without_named(blocks: list[tuple[_Element, str, int]]) -> list[tuple[_Element, str, int]]:
    """The blocks outside elements that their names set apart.

    Names may also describe the layout around an article. An element is therefore not set apart if
    it holds the page's main element or most of its text.
    """
    size: dict[_Element, int] = defaultdict(int)
    total, around_main = 0, set()
    for element, text, links in blocks:
        own = max(0, len(text) - 2 * links)
        total += own
        if element.named:
            in_main = False
            for e in _chain(element):
                in_main |= e.tag == "main"
                if e.named is e:
                    size[e] += own
                    if in_main:
                        around_main.add(e)
    layout = {e for e, n in size.items() if e in around_main or 2 * n > total and not e.never}

    def stays(element: _Element | None) -> bool:
        while element and element.named:
            if element.named not in layout:
                return False
            element = element.named.parent
        return True

    return [b for b in blocks if stays(b[0])]


def _ratios(blocks: list[tuple[_Element, str, int]]) -> list[float]:
    """The fused ratio of each block's path: mean text length times mean punctuation, smoothed."""
    chars, marks, count = defaultdict(float), defaultdict(float), defaultdict(int)
    for element, text, links in blocks:
        chars[element.path] += max(0, len(text) - 2 * links)
        marks[element.path] += 1 + len(re.findall(r"[.,;:!?،。、，！？]", text))
        count[element.path] += 1
    own = [chars[e.path] / count[e.path] * marks[e.path] / count[e.path] for e, _, _ in blocks]
    smooth = []
    for i, value in enumerate(own):
        near = own[max(0, i - SMOOTHING):i + SMOOTHING + 1]
        smooth.append((value + sum(near) / len(near)) / 2)
    return smooth


def _chain(element: _Element) -> list[_Element]:
    """The element and those around it, innermost first."""
    chain = [element]
    while chain[-1].parent:
        chain.append(chain[-1].parent)
    return chain


def _holders(blocks: list[tuple[_Element, str, int]], weights: list[float]) -> set[_Element]:
    """The elements that are the article.

    Where markup names articles, these are the named ones, without any that weigh little next to
    the heaviest, such as teasers. Else it is the deepest element that holds nearly all of the
    weight, widened as long as that adds no block of links and none without weight.
    """
    inside: dict[_Element, float] = defaultdict(float)
    weightless: dict[_Element, int] = defaultdict(int)
    listed: set[_Element] = set()
    for (element, text, links), weight in zip(blocks, weights, strict=True):
        for e in _chain(element):
            inside[e] += weight
            weightless[e] += not weight
            if 2 * links > len(text):
                listed.add(e)
    if named := [e for e in inside if e.article and not e.parent.article]:
        return {e for e in named if inside[e] >= LEVEL * max(inside[x] for x in named)}
    if not blocks:
        return set()
    heaviest = max(range(len(blocks)), key=weights.__getitem__)
    around = _chain(blocks[heaviest][0])[1:] or [blocks[heaviest][0]]
    at = next((i for i, e in enumerate(around) if inside[e] >= 0.9 * sum(weights)), len(around) - 1)
    while at + 1 < len(around) and around[at + 1] not in listed and weightless[around[at + 1]] == weightless[around[at]]:
        at += 1
    return {around[at]}


def main_text(html: str | None) -> str:
    """The page's article: blocks in page order, with an empty line between them."""
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser.finish_block()
    blocks = _without_named(parser.blocks)
    ratios = _ratios(blocks)
    sizes = [len(text) for _, text, _ in blocks]
    # By text, not by block: long lists of short phrases would pull the mean down to their own level.
    level = LEVEL * sum(r * n for r, n in zip(ratios, sizes, strict=True)) / max(1, sum(sizes))
    weights = [r * n if r >= level else 0.0 for r, n in zip(ratios, sizes, strict=True)]
    holders = _holders(blocks, weights)
    return "\n\n".join(
        text for element, text, links in blocks
        if not holders.isdisjoint(_chain(element)) and (element.article or 2 * links <= len(text))
    )


def extract(html: Column) -> Column:
    """Main text of each page; an empty string for a null page or one without an article."""
    return F.pandas_udf(lambda pages: pages.map(main_text), "string")(html)


def page_texts(spark: SparkSession, source: str) -> DataFrame:
    """Main text of every page and its length in code points."""
    pages = spark.read.parquet(f"{source}/pages.parquet")
    texts = pages.select("page_id", "url", extract(pages["html"]).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))

