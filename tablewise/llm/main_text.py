"""The main text of web pages, by line-block distribution.

Markup is stripped first, which leaves lines: the texts of block elements in page order. Lines of
parts that markup declares to be something else (menus, adverts, forms, comments and the like)
have no weight. The weights, lengths of text outside links, are summed over a sliding window. The
main text begins where the sums surge and ends where they dive, and every weighted line between is
kept, however short.

Headings and paragraphs beside the main text, in the same element, belong to it even if they are short.
Marked articles refine the borders. An article that the main text reaches is taken whole. If most
of the text is outside articles, short ones at a border are teasers and are left out; if most is
inside, short texts beside it are.

A null or empty page, or one with no such text, gives an empty text.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Lines summed at each place, and the characters that they need for the main text to begin (on a
#: page without so long a place, as many as its longest one has).
WINDOW = 3
SURGE_CHARS = 80
#: Text across an article's border is left out if the longest part has more than so many times its length.
BESIDE = 4

_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>"
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>""",
    re.DOTALL,
)
#: Elements whose content is no text of the page.
_RAW = frozenset("script style title textarea noscript template iframe object svg annotation annotation-xml".split())
_EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr picture q rb rp rt ruby s "
    "samp small source span strike strong sub sup time tt u var wbr".split()
    + "math mfrac mi mn mo mover mpadded mroot mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder "
    "munderover semantics".split()
)
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE = _HEADINGS | {"p"}
#: Elements that end an open paragraph, whose own end tag may be left out.
_END_PARAGRAPH = _HEADINGS | frozenset(
    "address article aside blockquote center details dialog div dl fieldset figcaption figure footer form header hr main "
    "menu nav ol p pre search section summary table ul".split()
)
#: Other elements with such end tags: which open ones a new one ends, unless one of the last is open inside.
_ENDS = {
    **dict.fromkeys(_END_PARAGRAPH, (("p",), ("td", "th", "table", "button"))),
    "li": (("li",), ("ul", "ol", "menu")),
    **dict.fromkeys(("dt", "dd"), (("dt", "dd"), ("dl",))),
    **dict.fromkeys(("td", "th"), (("td", "th"), ("table",))),
    **dict.fromkeys(("tr", "tbody", "thead", "tfoot"), (("tr", "td", "th"), ("table",))),
    **dict.fromkeys(("option", "optgroup"), (("option",), ("select",))),
}
_ARTICLE = frozenset(("article", "main"))
_ASIDE = frozenset("nav footer aside form menu dialog button select head".split())
_ASIDE_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert menu".split())
_NAMED = re.compile(r"""\b(class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.IGNORECASE)
#: Class names and ids of what is no article, alone or with a word for a box around them.
_ASIDE_NAME = re.compile(
    r"(?:(?:site|page|main|top|bottom|left|right|post|article|entry|user|reader|global|js)[-_])*"
    r"(?:ads?|advert\w*|sponsor\w*|promo\w*|sidebar|menu|nav|navbar|navigation|breadcrumbs?|footer|masthead"
    r"|cookies?|consent|gdpr|notices?|banner|alert|comments?|respond|replies|disqus|share|sharing|social"
    r"|related|recommend\w*|newsletter|subscribe|subscription|popup|modal|overlay|login|signup|search|widget"
    r"|pagination|pager|toolbar|skip)"
    r"(?:[-_](?:box|block|wrap\w*|container|section|list|area|bar|inner|content|links?|items?|form|slot|unit"
    r"|thread|body|text|notice|banner|consent|\d+))*",
    re.IGNORECASE,
)


def _is_aside(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in _ASIDE or tag == "header" and not in_article:
        return True
    if not attributes or tag in ("html", "body", "main"):
        return False
    if _HIDDEN.search(attributes):
        return True
    for name, *values in _NAMED.findall(attributes):
        words = "".join(values).split()
        if name.lower() == "role":
            if _ASIDE_ROLES.intersection(words):
                return True
        elif any(_ASIDE_NAME.fullmatch(word) or word == "header" and not in_article for word in words):
            return True
    return False


class _Open:
    """The open elements of a page, each with a number of its own."""

    def __init__(self) -> None:
        self.tags: list[str] = []
        self.places: dict[str, list[int]] = {}
        #: Place and number of those that aren't inline.
        self.blocks: list[tuple[int, int]] = [(-1, 0)]
        self.last = 0

    def place(self, tags: Iterable[str]) -> int:
        """Where the innermost open element of these names is, or -1."""
        return max((self.places[tag][-1] for tag in tags if self.places.get(tag)), default=-1)

    def _close(self, place: int) -> None:
        while len(self.tags) > place:
            self.places[self.tags.pop()].pop()
        while self.blocks[-1][0] >= place:
            self.blocks.pop()

    def start(self, tag: str) -> None:
        """An element begins, which ends those whose end tags may be left out before it."""
        ended, inside = _ENDS.get(tag, ((), ()))
        border = self.place(inside)
        places = [place for name in ended if (place := self.place((name,))) > border]
        if places:
            self._close(min(places))

    def push(self, tag: str) -> None:
        self.places.setdefault(tag, []).append(len(self.tags))
        self.tags.append(tag)
        self.last += 1
        if tag not in _INLINE:
            self.blocks.append((len(self.tags) - 1, self.last))

    def end(self, tag: str) -> None:
        """An end tag. It ends all that is open inside, but an inline one ends no block."""
        place = self.place((tag,))
        if place >= 0 and (tag not in _INLINE or place > self.blocks[-1][0]):
            self._close(place)


@dataclass
class Line:
    """Text of a block element, its weight, the number of its marked article (0: none), the number of
    the element around it, and whether it is a heading or paragraph."""

    text: str
    weight: int
    article: int
    container: int
    prose: bool


def lines(page: str) -> list[Line]:
    """The lines of a page outside of parts that are something else."""
    found: list[Line] = []
    parts: list[str] = []
    open_ = _Open()
    plain = at = links = number = 0
    aside = article = None  # how many elements were open before one of these
    end = page.rfind(">") + 1  # no tag ends behind this

    def end_line() -> None:
        nonlocal plain
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            place, own = open_.blocks[-1]
            prose = place >= 0 and open_.tags[place] in _PROSE
            container = open_.blocks[-2][1] if prose else own
            found.append(Line(text, plain, number if article is not None else 0, container, prose))
        parts.clear()
        plain = 0

    while True:
        match = _TAG.search(page, at, end)
        text = page[at : match.start() if match else len(page)]
        if not match and "<!--" in text:
            text = text[: text.index("<!--")]
        if text and aside is None:
            parts.append(text)
            plain += 0 if links else len(text.strip())
        if not match:
            end_line()
            return found
        at = match.end()
        closing, tag, attributes = match.group(1, 2, 3) if match[2] else match.group(4, 5, 6)
        if not tag:
            if match[0].startswith("<!--") and not match[0].endswith("-->"):
                at = len(page)
            continue
        tag = tag.lower()
        if tag in _RAW:
            if not closing and not (tag == "svg" and attributes.endswith("/")):
                last = re.compile(rf"</{re.escape(tag)}\s*>", re.IGNORECASE).search(page, at)
                at = last.end() if last else len(page)
            continue
        if tag == "a":
            links = 0 if closing else 1
            continue
        if tag not in _INLINE and aside is None:
            end_line()
        if closing:
            open_.end(tag)
        else:
            open_.start(tag)
        if article is not None and len(open_.tags) <= article:
            article = None
        if aside is not None and len(open_.tags) <= aside:
            aside = None
        if closing or tag in _EMPTY:
            continue
        if aside is None and _is_aside(tag, attributes, article is not None):
            if tag not in _INLINE:
                end_line()
            aside = len(open_.tags)
        elif aside is None and article is None and tag in _ARTICLE:
            article, number = len(open_.tags), number + 1
        open_.push(tag)


def main_text(page: str | None) -> str:
    """The text between the surge and the dive of a page's line-block distribution."""
    found = lines(page or "")
    weights = [line.weight for line in found]
    if not any(weights):  # an article may be all links
        weights = [len(line.text) if line.article else 0 for line in found]
    sums = [sum(weights[i : i + WINDOW]) for i in range(len(weights))]
    surge = min(SURGE_CHARS, max(sums, default=0))
    blocks: list[list[int]] = []
    inside = False
    for i, weight in enumerate(weights):
        if not inside and sums[i] >= surge and weight > 0:
            inside = True
            blocks.append([])
        elif inside and weight == 0 and sums[i] < surge:
            inside = False
        if inside:
            blocks[-1].append(i)
    kept = _refined(blocks, weights, [line.article for line in found])
    kept |= _same_container(found, weights, kept)
    return " ".join(line.text for i, line in enumerate(found) if i in kept)


def _same_container(found: list[Line], weights: list[int], kept: set[int]) -> set[int]:
    """Lines from the first to the last heading or paragraph in the element that holds most of the text."""
    sizes: Counter[tuple[int, int]] = Counter()
    for i in kept:
        if found[i].prose:
            sizes[found[i].container, found[i].article] += weights[i]
    if not sizes:
        return set()
    most = max(sizes, key=lambda place: (sizes[place], place))
    inside = [i for i, line in enumerate(found) if (line.container, line.article) == most]
    prose = [i for i in inside if found[i].prose and weights[i]]
    return {i for i in inside if prose and prose[0] <= i <= prose[-1]}


def _refined(blocks: list[list[int]], weights: list[int], articles: list[int]) -> set[int]:
    """The lines of blocks whose borders are moved to those of marked articles."""
    parts = [[list(part) for _, part in groupby(block, articles.__getitem__)] for block in blocks]
    sized = [(sum(weights[i] for i in part), articles[part[0]] > 0) for block in parts for part in block]
    most, marked = max(sized, default=(0, False))

    def beside(part: list[int]) -> bool:
        return (articles[part[0]] > 0) != marked and BESIDE * sum(weights[i] for i in part) < most

    kept: set[int] = set()
    for block in parts:
        while block and beside(block[0]):
            block.pop(0)
        while block and beside(block[-1]):
            block.pop()
        kept.update(i for part in block for i in part)
    whole = {articles[i] for i in kept} - {0}
    return kept | {i for i, article in enumerate(articles) if article in whole}


def extract_main_text(page: Column | str) -> Column:
    """The main text of a column of web pages."""

    @F.arrow_udf("string")
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for pages in batches:
            yield pa.array([main_text(page.as_py()) for page in pages], pa.string())

    return extract(page)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page and its length."""
    pages = spark.read.parquet(f"{root}/pages.parquet")
    texts = pages.select("page_id", "url", extract_main_text("html").alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
