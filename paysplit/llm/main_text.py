"""The main text of web pages.

A page is a row of words and tags.  Words score above zero and tags below, with weights learned from pages
that mark their article; the stretch with the highest sum is the core of the main text, found in one scan.
The element around it is then read as blocks of text, without menus, notices, comments and the like.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SAMPLE_PAGES = 2000
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
PARAGRAPHS = HEADINGS | set("p blockquote pre".split())
# Tags that don't end a block of text.
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q rp rt ruby s samp small "
             "span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements that are never part of the main text, by tag and by the first or last word of a class, id or role.
LEFT_OUT = set("aside button canvas dialog footer form head header iframe menu nav noscript object script select style svg "
               "template textarea title".split())
LEFT_OUT_NAMES = set(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent contentinfo "
    "cookie cookies copyright discussion disqus footer form header login masthead menu modal nav navbar navigation newsletter "
    "notice notices pager pagination popup promo promotion related replies respond search share sharing sidebar signup social "
    "sponsor sponsored subscribe toolbar widget".split())
# Tags with a score of their own; all others share one.
SCORED = PARAGRAPHS | INLINE | set("div li ol section table td tr ul".split())
# Score of each kind of token where no page marks its article.
PLAIN_WEIGHTS = {"word": 1.0, "linked word": -1.0, "tag": -3.0}

_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)
    | <(?P<raw>script|style|textarea|title|iframe|noscript|template)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)
    | <(?P<close>/?)(?P<name>[a-z][a-z0-9:-]*)(?P<rest>(?:[^>"']++|"[^"]*"|'[^']*')*+|[^>]*)>
    | <[!?/][^>]*>""", re.S | re.I | re.X)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_WORDS = re.compile(r"[a-z]+|[A-Z]+(?![a-z])|[A-Z][a-z]*")


@dataclass
class Element:
    name: str
    parent: Element | None
    first: int
    last: int = -1
    left_out: bool = False
    linked: bool = False
    words: int = 0
    holds: set[str] = field(default_factory=set)


@dataclass
class Page:
    """Tokens of a page in order: tag names (with / if closing) or texts, each with the element it lies in."""

    names: list[str]
    texts: list[str]
    inside: list[Element]
    elements: list[Element]


def _named_left_out(rest: str) -> bool:
    for found in _NAMES.finditer(rest):
        for name in (found[1] or found[2] or found[3] or "").split():
            words = [w.lower() for w in _WORDS.findall(name)]
            if words and words[0] not in ("has", "no", "with") and LEFT_OUT_NAMES & {words[0], words[-1]}:
                return True
    return False


def parse(source: str) -> Page:
    """Reads a page of any quality: unknown closing tags are passed over, open elements end with the one around them."""
    top = Element("", None, 0)
    page, here, open_names, at = Page([], [], [], [top]), top, Counter(), 0

    def add(name: str, text: str, element: Element) -> None:
        page.names.append(name)
        page.texts.append(text)
        page.inside.append(element)

    def close(name: str) -> None:
        nonlocal here
        while open_names[name]:
            here.last = len(page.names)
            open_names[here.name] -= 1
            done, here = here.name, here.parent
            if done == name:
                break

    for token in _TOKEN.finditer(source):
        if token.start() > at:
            text = html.unescape(source[at:token.start()])
            here.words += len(text.split())
            add("", text, here)
        at = token.end()
        name = (token["name"] or "").lower()
        if not name:
            continue
        if token["close"]:
            close(name)
            add("/" + name, "", here)
            continue
        if name not in INLINE:
            close("p")
        if name in ("li", "tr", "td", "th", "dt", "dd", "option") and here.name == name:
            close(name)
        if name in VOID or token["rest"].endswith("/"):
            add(name, "", here)
            continue
        here = Element(name, here, len(page.names), left_out=name in LEFT_OUT or name not in ("html", "body", "main")
                       and _named_left_out(token["rest"]),
                       linked=name == "a" or name in INLINE and here.linked)
        open_names[name] += 1
        page.elements.append(here)
        add(name, "", here)
    if at < len(source):
        text = html.unescape(source[at:])
        here.words += len(text.split())
        add("", text, here)
    while here:
        here.last, here = len(page.names), here.parent
    for element in reversed(page.elements):
        if element.parent:
            element.parent.words += element.words
            element.parent.holds |= element.holds | (set() if element.left_out else {element.name} & {"article", "main", "h1"})
    for element in page.elements:
        # A frame around the whole page isn't a part to leave out, whatever its name.
        framing = element.holds & {"article", "main"} or "h1" in element.holds and 2 * element.words > top.words
        element.left_out = bool(element.left_out and not framing or element.parent and element.parent.left_out)
    return page


def _kind(name: str, element: Element) -> str:
    if name:
        return name if name.lstrip("/") in SCORED else "tag"
    return "linked word" if element.linked else "word"


def _count(source: str) -> Counter:
    """Tokens of a page by (kind, whether they lie in its article), if it marks a single one."""
    page = parse(source)
    articles = [e for e in page.elements if e.name == "article" and not e.left_out]
    counts = Counter()
    if len(articles) == 1:
        article = articles[0]
        for i, (name, text, element) in enumerate(zip(page.names, page.texts, page.inside)):
            if name.lstrip("/") != "article":
                counts[_kind(name, element), article.first < i < article.last] += 1 if name else len(text.split())
    return counts


def learn_weights(pages: DataFrame, html_col: str = "html", id_col: str = "page_id", sample_pages: int = SAMPLE_PAGES) -> dict[str, float]:
    """Score of each kind of token: how much more often it lies in an article than outside, as a logarithm.

    Learned from at most ``sample_pages`` pages that mark one article, chosen by the hash of their ids.
    """
    rows = pages.select(F.col(id_col).alias("id"), F.col(html_col).cast("string").alias("html")).where(F.col("html").rlike("(?i)<article[ >]"))
    chosen = rows.join(rows.select("id").orderBy(F.xxhash64("id"), "id").limit(sample_pages), "id", "left_semi").select("html")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for source in batch.column(0):
                counts.update(_count(source.as_py()))
        yield pa.RecordBatch.from_pydict({"kind": pa.array([k for k, _ in counts], pa.string()),
                                          "inside": pa.array([i for _, i in counts], pa.bool_()),
                                          "n": pa.array(list(counts.values()), pa.int64())})

    counts = {(r["kind"], r["inside"]): r["n"] for r in chosen.mapInArrow(count, "kind string, inside boolean, n long")
              .groupBy("kind", "inside").agg(F.sum("n").alias("n")).collect()}
    if not counts:
        return PLAIN_WEIGHTS
    total = {inside: sum(n for (_, i), n in counts.items() if i == inside) + 1 for inside in (True, False)}
    weights = dict(PLAIN_WEIGHTS)
    for kind in {k for k, _ in counts}:
        ratio = math.log((counts.get((kind, True), 0) + 0.5) / total[True] * total[False] / (counts.get((kind, False), 0) + 0.5))
        weights[kind] = min(max(ratio, 0.1), 1.0) if kind == "word" else max(min(ratio, -0.1), -5.0)
    return weights


def _core(page: Page, weights: dict[str, float]) -> tuple[int, int] | None:
    """First and last token of the stretch with the highest score."""
    best, found, total, start = 0.0, None, 0.0, 0
    for i, (name, text, element) in enumerate(zip(page.names, page.texts, page.inside)):
        if element.left_out:
            continue
        kind = _kind(name, element)
        total += weights.get(kind, weights["tag"]) * (1 if name else len(text.split()))
        if total <= 0:
            total, start = 0.0, i + 1
        elif total > best:
            best, found = total, (start, i)
    return found


def _around(page: Page, first: int, last: int) -> tuple[int, int]:
    """The core with all that belongs to it: the article or the smallest element that holds it."""
    element = page.inside[first]
    while element.parent and (element.last <= last or element.name in PARAGRAPHS | INLINE):
        element = element.parent
    article = element
    while article and article.name != "article":
        article = article.parent
    element = article or element
    if element.name not in ("", "html", "body"):
        return element.first, element.last
    # Directly in the page's body, only neighbouring headings and paragraphs belong to the text.
    siblings = [e for e in page.elements if e.parent is element]
    before = [e for e in siblings if e.last <= first]
    while before and before[-1].name in PARAGRAPHS and not before[-1].left_out:
        first = before.pop().first
    for sibling in siblings:
        if sibling.first > last:
            if sibling.name not in PARAGRAPHS or sibling.left_out:
                break
            last = sibling.last
        elif sibling.last > last:
            last = sibling.last
    return first, last + 1


def extract(source: str, weights: dict[str, float]) -> str:
    """The main text of a page, one block in each line."""
    page = parse(source)
    core = _core(page, weights)
    if not core:
        return ""
    first, last = _around(page, *core)
    blocks, block = [], []
    for name, text, element in zip(page.names[first:last], page.texts[first:last], page.inside[first:last]):
        if element.left_out and not _is_title(element):
            continue
        if not name:
            block.append(text)
        elif name in ("br", "/br"):
            block.append(" ")
        elif name.lstrip("/") not in INLINE:
            blocks.append("".join(block))
            block = []
    return "\n".join(filter(None, (" ".join(b.split()) for b in [*blocks, "".join(block)])))


def _is_title(element: Element) -> bool:
    """Whether it lies in a heading of the article's own header."""
    heading = False
    while element and element.name != "article":
        if element.name in LEFT_OUT - {"header"}:
            return False
        heading |= element.name in HEADINGS
        if element.name == "header" and element.parent and element.parent.name == "article":
            return heading
        element = element.parent
    return False


def main_text(pages: DataFrame, weights: dict[str, float] | None = None, id_col: str = "page_id", url_col: str = "url",
              html_col: str = "html") -> DataFrame:
    """page_id, url, main text and its number of characters for each page.

    White space within a block becomes one space, blocks are separated by line breaks and character references
    decoded.  Without ``weights`` they are learned from the pages.  A null or empty page, and one without a
    stretch of words that outweighs its tags, has an empty text.  One row for each input row.
    """
    weights = weights or learn_weights(pages, html_col, id_col)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [extract(source.as_py() or "", weights) for source in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                names=["page_id", "url", "text", "n_chars"])

    columns = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), F.col(html_col).cast("string").alias("html"))
    return columns.mapInArrow(read, f"page_id {columns.schema['page_id'].dataType.simpleString()}, "
                                    f"url {columns.schema['url'].dataType.simpleString()}, text string, n_chars long")
