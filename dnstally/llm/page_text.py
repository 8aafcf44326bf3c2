"""Extract the main text of web pages.

A page is cut into blocks at its block-level tags. A first pass decides the clear ones: blocks in a
menu, header, footer, sidebar, form, notice, advert or comment section, and blocks made of links,
are boilerplate; long blocks with the density of common words that prose has are text. The rest, such
as headings and short paragraphs, inherit the label of their nearest decided neighbour, looking first
at blocks in the same element.

Some pages lie as a whole in a form, or in an element whose class names a part of the page that it
has or lacks. Such a wrapper says nothing of the text in it.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LONG = 80
STOP_DENSITY = 0.15
LINK_DENSITY = 0.5

STOP_WORDS = frozenset(
    # English
    "the of and to a in is it that for on as with was be by this are at from or an not have but they which you he she we his her"
    # French
    " le la les de des du et un une est en que qui dans pour pas sur au par plus ce il elle nous vous avec son sa ses ou"
    # German
    " der die das und ist von den dem des ein eine zu in mit sich nicht auf für als auch es an er sie wir im zum aus bei nach"
    # Spanish
    " el los las del y que por con para una su al lo como más pero sus este ya se no es son".split()
)

# A tag that the page never closes reaches to its end, so no part of a page is read twice.
COMMENT = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)", re.S)
UNSHOWN = re.compile(
    r"<(script|style|noscript|template|svg|title|textarea|select|button|iframe|object)\b[^>]*(?:>|\Z).*?(?:</\1\b[^>]*(?:>|\Z)|\Z)", re.S | re.I
)
# The end tag of a head may be left out; the body's first tag ends it then.
HEAD = re.compile(
    r"<head\b[^>]*(?:>|\Z).*?(?:</head\s*>|(?=</?(?:body|header|nav|main|article|section|aside|footer|div|p|h[1-6]|ul|ol|dl|table|form|figure|blockquote|pre|hr|img|a|span)\b)|\Z)",
    re.S | re.I,
)
TAG = re.compile(r"""<(/?)([a-zA-Z][\w:-]*)((?:"[^"]*"|'[^']*'|[^>])*+)(?:>|\Z)""")
NAMES = re.compile(r"""\b(?:class|id|role|aria-label)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
BOILERPLATE_NAME = re.compile(
    r"ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|gdpr|notice|alert|popup|modal|overlay|sidebar|aside|"
    r"menu|nav|navbar|navigation|breadcrumbs?|header|masthead|footer|comments?|disqus|replies|related|recommended|share|sharing|"
    r"social|newsletter|subscribe|signup|login|search|pagination|pager|tags|widget",
    re.I,
)
# Words that say where or how a part is shown, not what it is about.
LAYOUT_NAME = re.compile(
    r"area|bar|block|body|bottom|box|buttons?|container|content|entry|form|icons?|inner|items?|left|links?|lists?|main|outer|page|panel|"
    r"posts?|primary|right|rows?|secondary|section|site|slot|top|unit|wrap|wrapper|\d+(?:x\d+)?",
    re.I,
)
# Parts that are boilerplate even if they hold most of a page's text.
FOREIGN_NAME = re.compile(r"comments?|disqus|replies|related|recommended", re.I)
SENTENCE_END = re.compile(r"[.!?…]+(?=[\s\"'»”)]|$)|[。！？।۔؟։።]")

INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
CONTAINERS = frozenset("article main section nav aside header footer form div ul ol dl table figure dialog details blockquote menu".split())
BOILERPLATE_TAGS = frozenset("nav aside footer form dialog menu".split())


@dataclass
class Block:
    """A run of text between block-level tags.

    `shared` of the `depth` elements it lies in also hold the block before it.
    """

    text: str
    link_share: float
    depth: int
    shared: int
    in_article: bool
    marked: bool
    good: bool | None = None


@dataclass
class Element:
    name: str
    parent: int
    marked: bool = False
    # Whether the mark is void if the element holds most of the page's text or its main article.
    may_wrap: bool = False
    in_article: bool = False
    length: int = 0

    @property
    def holds_article(self) -> bool:
        return self.in_article or self.name in ("article", "main")


def _named_boilerplate(attributes: str, in_article: bool, whole: bool, pattern: re.Pattern[str] = BOILERPLATE_NAME) -> bool:
    """Whether a class, id or role names boilerplate; an article's own header is none.

    With `whole`, all parts of a name must do so or speak of layout: "share-buttons" is boilerplate
    then, and "notice-period" is not.
    """
    for found in NAMES.findall(attributes):
        for name in "".join(found).split():
            parts = [p for p in re.split("[_-]+", name) if p and not (in_article and p.lower() == "header")]
            named = [bool(pattern.fullmatch(p)) for p in parts]
            if any(named) and (not whole or all(n or LAYOUT_NAME.fullmatch(p) for n, p in zip(named, parts))):
                return True
    return False


def _mark_blocks(blocks: list[Block], owners: list[int], elements: list[Element]) -> None:
    """Mark the blocks that lie in a boilerplate element, wrappers of the page aside.

    `owners` has the innermost element of each block; an element comes after those around it.
    """
    total = sum(len(b.text) for b in blocks)
    for block, owner in zip(blocks, owners):
        elements[owner].length += len(block.text)
    for element in reversed(elements[1:]):
        elements[element.parent].length += element.length
    articles = [e for e in elements if e.name == "article" and e.length and not e.in_article and not e.marked]
    largest = max(articles, key=lambda e: e.length, default=None)
    # Whether an element's text is boilerplate: in general, and for the text of the largest article.
    condemned = [(False, False)]
    for element in elements[1:]:
        wraps = element.may_wrap and 2 * element.length > total
        around = (False, False) if element.name == "main" else condemned[element.parent]
        condemned.append(
            (element.marked and not wraps or around[element is largest], element.marked and not element.may_wrap or around[1])
        )
    for block, owner in zip(blocks, owners):
        block.marked |= condemned[owner][0]


def page_blocks(page: str) -> list[Block]:
    """The page's blocks of text in order, with the elements each lies in."""
    page = HEAD.sub(" ", UNSHOWN.sub(" ", COMMENT.sub("", page)))
    blocks: list[Block] = []
    owners: list[int] = []
    elements = [Element("", 0)]
    open_elements = [0]
    open_names: Counter[str] = Counter()
    parts: list[str] = []
    linked = at = shared = 0
    in_link = own_mark = False

    def close_block() -> None:
        nonlocal parts, linked, shared
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            depth, owner = len(open_elements) - 1, open_elements[-1]
            blocks.append(Block(text, linked / len(text), depth, shared, elements[owner].holds_article, own_mark))
            owners.append(owner)
            shared = depth
        parts, linked = [], 0

    def add(raw: str) -> None:
        nonlocal linked
        parts.append(raw)
        if in_link:
            linked += len(raw.strip())

    for tag in TAG.finditer(page):
        add(page[at : tag.start()])
        at = tag.end()
        closing, name, attributes = tag[1] == "/", tag[2].lower(), tag[3]
        if name == "a":
            in_link = not closing
        if name == "br":
            add(" ")
        if name in INLINE:
            continue
        close_block()
        own_mark = in_link = False
        within = elements[open_elements[-1]].holds_article
        if name not in CONTAINERS:
            own_mark = not closing and name not in ("body", "html") and _named_boilerplate(attributes, within, whole=True)
        elif not closing:
            top = name == "header" and not within
            plain = name in ("article", "main")
            marked = name in BOILERPLATE_TAGS or top or not plain and _named_boilerplate(attributes, within, whole=within)
            firm = name in BOILERPLATE_TAGS - {"form"} or top or _named_boilerplate(attributes, within, within, FOREIGN_NAME)
            elements.append(Element(name, open_elements[-1], marked, marked and not firm, within))
            open_elements.append(len(elements) - 1)
            open_names[name] += 1
        elif open_names[name]:
            closed = ""
            while closed != name:
                closed = elements[open_elements.pop()].name
                open_names[closed] -= 1
            shared = min(shared, len(open_elements) - 1)
    add(page[at:])
    close_block()
    _mark_blocks(blocks, owners, elements)
    return blocks


def _decide(block: Block) -> bool | None:
    """True for text, False for boilerplate, None if the block alone doesn't tell."""
    if block.marked or block.link_share > LINK_DENSITY and not block.in_article:
        return False
    if len(block.text) >= LONG:
        words = re.findall(r"[^\W\d_]+", block.text.lower())
        if words and sum(w in STOP_WORDS for w in words) >= STOP_DENSITY * len(words):
            return True
        # Prose in a language without stop words here still has sentences.
        if len(SENTENCE_END.findall(block.text)) >= 2:
            return True
    return None


def _nearest_decided(blocks: list[Block]) -> list[tuple[int, int, bool]]:
    """For each block, the last decided block before it: how many elements hold both, how far off it is
    (negative, so that the nearest is largest), and its label. Without one, the first number is -1."""
    found = []
    depth, place, good = -1, 0, False
    for i, block in enumerate(blocks):
        depth = min(depth, block.shared)
        found.append((depth, place - i, good))
        # A comment section or an advert within an article says nothing of the text around it.
        if block.good is not None and not (block.marked and block.in_article):
            depth, place, good = block.depth, i, block.good
    return found


def label_blocks(blocks: list[Block]) -> None:
    """Set `good` on every block.

    An undecided block takes the label of the nearest decided block in the innermost element that has
    one; text wins a tie. An article without any decided block is text all the same.
    """
    for block in blocks:
        block.good = _decide(block)
    # Seen from the end, a block shares with the one after it what that one shares with it.
    after = [b.shared for b in blocks[1:]] + [0]
    backwards = [replace(b, shared=s) for b, s in zip(reversed(blocks), reversed(after))]
    nearest = [max(pair) for pair in zip(_nearest_decided(blocks), reversed(_nearest_decided(backwards)))]
    for block, (depth, _, good) in zip(blocks, nearest):
        if block.good is None:
            block.good = good if depth > 0 else block.in_article or depth == 0 and good


def main_text(page: str | None) -> str:
    """The page's main text, one block per line; empty if it has none."""
    blocks = page_blocks(page or "")
    label_blocks(blocks)
    return "\n".join(b.text for b in blocks if b.good)


def extract_text(pages: DataFrame) -> DataFrame:
    """page_id, url and main text of every row of `pages`; a null page has an empty text.

    White space inside a block is one space, and character references are decoded. Other columns
    are ignored.
    """
    extract = F.arrow_udf(lambda column: pa.array([main_text(p) for p in column.to_pylist()], pa.string()), "string")
    return pages.select("page_id", "url", extract("html").alias("text"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page of a folder."""
    return extract_text(spark.read.parquet(f"{folder}/pages.parquet")).withColumn("n_chars", F.length("text").cast("long"))
