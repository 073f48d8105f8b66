"""The main text of web pages, by two passes over their blocks.

A page is cut into blocks of text.  The first pass decides on each block by
itself, from its length, its share of function words and its share of linked
text.  Short and unclear blocks then take the label of the nearest decided
neighbours (as in jusText, Pomikálek, 2011).  Where a page says what a part is
for, by its elements or by their class names, that decides first.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tunegraph.llm.tables import read_table

#: Common function words; the language that a page uses most is the one that counts.
FUNCTION_WORDS = {
    "en": "the of and to in a is that for it as was with be by on not he his but at are this have from or had an they you",
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an er hat aus sie nach wird",
    "fr": "de la le et les des en un du une que est pour qui dans a par plus pas au sur ne se ce il sont avec son elle",
    "es": "de la que el en y a los se del las un por con no una su para es al lo como más o pero sus le ha me",
}
SETS = [frozenset(words.split()) for words in FUNCTION_WORDS.values()]

#: Elements whose text is never part of an article, those whose content isn't markup, and those without content.
OTHER_PARTS = frozenset("nav footer aside form button select dialog menu template noscript svg math object head".split())
RAW = "script|style|textarea|title|iframe|xmp|noembed|noframes"
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol optgroup option p pre search section summary table "
    "tbody td tfoot th thead tr ul".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
ENDED_BY_TEXT = HEADINGS | {"p"}
REPEATED = frozenset("a li option dt dd tr td th".split())
MAIN = frozenset(("article", "main"))
#: An end tag never closes what lies outside these.
SCOPES = frozenset("html body table td th article main section aside nav header footer form div".split())
OTHER_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alertdialog alert menu menubar toolbar".split())
#: Words in class names and ids of parts that aren't the article.
OTHER_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisements?|advertising|adsense|sponsors?|sponsored|promos?|promotions?|banners?|"
    r"nav|navs|navbar|navigation|menus?|submenu|breadcrumbs?|footers?|sidebars?|widgets?|cookies?|consent|gdpr|notices?|alerts?|"
    r"newsletters?|subscribe|subscription|signup|login|popups?|modals?|overlays?|paywall|shar(?:e|ing)|social|related|recommended|"
    r"recommendations|comments?|commentlist|disqus|repl(?:y|ies)|respond|discussion|pagination|pager|toolbar|copyright|"
    r"masthead|topbar|skip|search|forms?|tags|hidden)(?=$|[\s_-])"
)
ABOUT_LAYOUT = re.compile(r"(?:^|(?<=\s))(?:has|with|no|without)[_-]\S*")
CAMEL = re.compile(r"(?<=[a-z])(?=[A-Z])")
COMMENTS = re.compile(r"(?:^|[\s_-])(?:comments?|repl(?:y|ies))(?=$|[\s_-])")

MARKUP = re.compile(
    r"<(?:!--(?:-?>|.*?(?:--!?>|\Z))"
    rf"|(?P<raw>{RAW})\b[^>]*+>.*?(?:</(?P=raw)\b[^>]*+>|\Z)"
    r"""|(?P<end>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>"""
    r"|[!?/][^>]*+>)",
    re.DOTALL | re.IGNORECASE,
)
ATTRIBUTE = re.compile(r"""([^\s=/"'>]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s>]++)))?""")

SHORT, LONG = 70, 200
FEW, MANY = 0.12, 0.25
MOST_LINKED = 0.33


@dataclass(slots=True)
class Block:
    """A run of text between two block tags; ``linked`` counts its characters in links."""

    parts: list[str] = field(default_factory=list)
    linked: int = 0
    heading: bool = False
    main: bool = False
    other: bool = False
    text: str = ""


@dataclass(slots=True)
class Open:
    """An element that isn't closed yet, with what it passes on to those inside."""

    name: str
    main: bool = False
    other: bool = False
    link: bool = False
    heading: bool = False


def closed_by(name: str) -> frozenset[str] | tuple[str, ...]:
    """Elements that end without an end tag when this one starts inside them."""
    if name == "p" or name in HEADINGS:
        return ENDED_BY_TEXT
    return ("p", name) if name in REPEATED else ("p",) if name in BLOCKS else ()


def _is_other(name: str, attributes: str, inside_main: bool) -> bool:
    """Whether an element says that it isn't part of the article."""
    if name in OTHER_PARTS or (name == "header" and not inside_main):
        return True
    if not attributes or attributes.isspace():
        return False
    found = {m[1].lower(): html.unescape(m[2] or m[3] or m[4] or "") for m in ATTRIBUTE.finditer(attributes)}
    hidden = "hidden" in found or found.get("aria-hidden", "").lower() == "true"
    if hidden or re.search(r"display\s*:\s*none|visibility\s*:\s*hidden", found.get("style", ""), re.IGNORECASE):
        return True
    names = ABOUT_LAYOUT.sub("", CAMEL.sub("-", f"{found.get('class', '')} {found.get('id', '')}").lower())
    if name in ("html", "body"):
        return False
    if name in MAIN:  # class names of whole articles often list their topics
        return bool(COMMENTS.search(names))
    return found.get("role", "").lower() in OTHER_ROLES or bool(OTHER_NAMES.search(names))


def blocks_of(page: str) -> list[Block]:
    """The non-empty blocks of a page in order, with white space made single blanks."""
    cut = page.rfind(">") + 1
    tail = re.search(r"<[a-z/!?]", page[cut:], re.IGNORECASE)  # a tag that the page's end cuts off
    page = page[: cut + tail.start()] if tail else page
    path, found, at = [Open("")], [Block()], 0

    def add(text: str) -> None:
        if text:
            text = html.unescape(text) if "&" in text else text
            found[-1].parts.append(text)
            if path[-1].link:
                found[-1].linked += len(text.strip())

    def new_block() -> None:
        top = path[-1]
        found.append(Block(heading=top.heading, main=top.main, other=top.other))

    for tag in MARKUP.finditer(page):
        add(page[at : tag.start()])
        at = tag.end()
        name = (tag["name"] or "").lower()
        if name == "br":
            found[-1].parts.append(" ")
        elif tag["end"]:
            for depth in range(len(path) - 1, 0, -1):
                if path[depth].name == name:
                    changed = path[-1].other != path[depth - 1].other
                    del path[depth:]
                    if name in BLOCKS or changed:
                        new_block()
                    break
                if path[depth].name in SCOPES and name not in SCOPES:
                    break
        elif name in VOID:
            if name == "hr":
                new_block()
        elif name:
            if path[-1].name in closed_by(name):
                path.pop()
            up = path[-1]
            other = up.other or _is_other(name, tag["attributes"], up.main)
            if name in MAIN and up.other and all(e.name == "form" or not e.other for e in path):
                other = False  # some pages are one large form
            path.append(Open(name, up.main or name in MAIN, other, up.link or name == "a", up.heading or name in HEADINGS))
            if name in BLOCKS or other != up.other:
                new_block()
    add(page[at:])
    for block in found:
        block.text = " ".join("".join(block.parts).split())
    return [b for b in found if b.text]


def first_labels(blocks: list[Block]) -> list[bool | None]:
    """Whether each block is main text by itself; None if that isn't clear."""
    words = [b.text.lower().split() for b in blocks]
    counts = Counter(chain.from_iterable(words))
    totals = [sum(counts[w] for w in common) for common in SETS]
    common, known = SETS[totals.index(max(totals))], max(totals) >= 0.05 * sum(map(len, words))
    marked = any(b.main and not b.other for b in blocks)
    labels: list[bool | None] = []
    for block, ws in zip(blocks, words, strict=True):
        share = sum(map(common.__contains__, ws)) / len(ws)
        if block.other or (marked and not block.main) or block.linked > MOST_LINKED * len(block.text):
            labels.append(False)
        elif len(block.text) < SHORT or block.heading:
            labels.append(None)
        elif not known or share >= (FEW if len(block.text) > LONG else MANY):
            labels.append(True)
        else:  # long text without function words is a list, unless it is marked as the article
            labels.append(None if block.main or share >= FEW else False)
    return labels


def settled(labels: list[bool | None], blocks: list[Block]) -> list[bool]:
    """Open labels become that of the nearest decided block; main text wins a tie, and headings go with what follows.

    What a page marks as its article stays, if the first pass doesn't object.
    """
    decided = [i for i, label in enumerate(labels) if label is not None]
    result, at = [], 0
    for i, label in enumerate(labels):
        while at < len(decided) and decided[at] < i:
            at += 1
        if label is None:
            near = [decided[j] for j in (at - 1, at) if 0 <= j < len(decided)]
            if blocks[i].main or not near:
                label = blocks[i].main
            elif blocks[i].heading:
                label = near[-1] > i and bool(labels[near[-1]])
            else:
                closest = min(abs(i - j) for j in near)
                label = any(labels[j] for j in near if abs(i - j) == closest)
        result.append(label)
    return result


def extract(page: str | None) -> str:
    """The main text of a page, a line for each block; empty if there is none."""
    blocks = blocks_of(page or "")
    keep = settled(first_labels(blocks), blocks)
    return "\n".join(b.text for b, main in zip(blocks, keep, strict=True) if main)


@F.arrow_udf(StringType())
def _main_text(pages: pa.Array) -> pa.Array:
    return pa.array([extract(p.as_py()) for p in pages], pa.string())


def main_text(page: Column) -> Column:
    """The main text of pages given as HTML; empty for null, and for pages without any."""
    return _main_text(page)


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page, and its length."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", main_text(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.char_length("text").cast("long"))
