"""Extract the main text of web pages as their maximum-scoring run of blocks.

A page is a sequence of words and tags.  Words score positive and tags
negative, and one scan finds the contiguous run with the highest sum: prose has
many words for few tags, menus and link lists have it the other way round.
The weights come from pages whose authors marked the article up: a tag costs
the more, the rarer it is inside articles compared with the rest of the page.

Where a page marks its own article, words and tags outside it count against a run
and tags inside it cost nothing.  Menus, headers, footers, sidebars, notices,
adverts, forms and reader comments, known by their elements or by words in
their ``class``, ``id`` or ``role``, aren't text, unless such a name or form stands
around all but the whole page.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator, Set
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordgap.llm.words import slices
from wordgap.sources.tables import read_table, spread_partitions

#: Pages that the weights are learnt from, about.
SAMPLE_PAGES = 2000
#: An element with this share of a page's words holds the page, whatever its name says.
WHOLE_PAGE_SHARE = 0.9
#: Elements around a whole page that may have names of page furniture.
MAX_WRAPPERS = 10

#: Elements that never hold article text.
DROPPED_ELEMENTS = frozenset(
    "head title nav header footer aside form menu dialog button select textarea template noscript "
    "iframe object svg canvas audio video".split())
#: Words of class, id or role that mark page furniture.
FURNITURE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner "
    "sidebar complementary comment comments disqus replies respond cookie cookies consent notice "
    "notices alert newsletter subscribe signup login popup modal nav navbar navigation menu "
    "breadcrumb breadcrumbs pagination pager header masthead footer contentinfo share sharing "
    "social related recommended widget search form".split())
#: A name that starts like this says what a page has or is about, not what the element is.
_ABOUT = re.compile(r"(?:has|with|without|no|category|tag|topic|format|type)[-_]", re.I)
#: Elements that start and end a block of text.
BLOCK_ELEMENTS = frozenset(
    "address article blockquote body center dd details div dl dt fieldset figcaption figure h1 h2 "
    "h3 h4 h5 h6 hr html legend li main ol p pre section summary table tbody td tfoot th thead tr "
    "ul caption".split()) | DROPPED_ELEMENTS
#: Elements too general for their class to say what they hold.
_WHOLE_PAGE = frozenset(("html", "body", "main"))
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())

#: Elements that end a paragraph whose end tag is left out.
_PARAGRAPH_ENDS = BLOCK_ELEMENTS - frozenset(
    "audio body button canvas head html iframe legend noscript object select svg template textarea "
    "title video".split())
#: Open elements that a start tag ends, as their end tags may be left out.
_ENDED_BY = {name: ("p",) for name in _PARAGRAPH_ENDS} | {
    "li": ("li", "p"), "dt": ("dt", "dd", "p"), "dd": ("dt", "dd", "p"), "td": ("td", "th"),
    "th": ("td", "th"), "tr": ("tr", "caption"), "tbody": ("thead", "tbody", "tfoot", "caption"),
    "thead": ("tbody", "caption"), "tfoot": ("thead", "tbody", "caption")}
_TABLE_PARTS = frozenset("table caption thead tbody tfoot tr td th".split())
_CELLS = frozenset("table caption td th button object template".split())
#: Elements that an end tag doesn't reach out of: for parts of tables, items of lists, other
#: blocks, and elements within a line.
_WALLS = (frozenset(("table",)), _CELLS | frozenset("ul ol dl menu".split()), _CELLS,
          BLOCK_ELEMENTS)

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style)\b.*?(?:</\1\s*>|\Z)|<[!?][^>]*>"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>", re.I | re.S)
_OPENING = re.compile(r"<!--|<(?:script|style)\b", re.I)
_CLOSED = re.compile(r"-->\Z|</(?:script|style)\s*>\Z|\A<[!?](?!--)", re.I)
_ATTRIBUTE = re.compile(r"\b(class|id|role|itemprop)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))",
                        re.I)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Block(NamedTuple):
    """Text between two block-level tags, with the tags since the last block.

    ``dropped`` is 0 for text that may count, else the number of the tag that began
    the page furniture around it, negative if the element itself says that it is.
    """

    text: str
    tags: tuple[str, ...]
    in_article: bool
    dropped: int


class Weights(NamedTuple):
    """What a word adds to a run and what each tag takes away."""

    word: float
    tags: dict[str, float]
    other_tag: float


DEFAULT_WEIGHTS = Weights(1.0, {"p": 0.1, "br": 0.1, "b": 0.1, "i": 0.1, "em": 0.1, "h1": 0.1,
                                "h2": 0.1}, 2.0)


def _marks(name: str, attributes: str) -> tuple[int, bool]:
    """Whether an element holds page furniture, and whether it is the article.

    -1 stands for elements that always do, 1 for forms and telling names.  An
    article's name must be a furniture word as a whole, as ``comment`` is and
    ``comments-open`` isn't.
    """
    article = name in ("article", "main")
    found = _ATTRIBUTE.findall(attributes) if "=" in attributes else ()
    values = {(key.lower(), a or b or c) for key, a, b, c in found}
    article |= ("role", "main") in values or ("itemprop", "articleBody") in values
    if name in DROPPED_ELEMENTS:
        return (1 if name == "form" else -1), False
    if name in _WHOLE_PAGE:
        return 0, article
    names = [word for key, value in values if key != "itemprop"
             for word in value.split() if not _ABOUT.match(word)]
    parts = {part.lower() for word in names
             for part in ([word] if name == "article" else _NAME_PART.findall(word))}
    return int(not parts.isdisjoint(FURNITURE_WORDS)), article


def _wall(name: str) -> int:
    """Which of ``_WALLS`` holds for an element."""
    if name in _TABLE_PARTS:
        return 0
    if name in ("li", "dt", "dd"):
        return 1
    return 2 if name in BLOCK_ELEMENTS else 3


class _OpenElements:
    """The elements that are open at a place of a page, outermost first."""

    def __init__(self):
        self.names: list[str] = []
        self._places: dict[str, list[int]] = {}
        self._walls = [(0,) * len(_WALLS)]

    def start(self, name: str) -> None:
        place = len(self.names)
        self._walls.append(tuple(place if name in wall else outer
                                 for wall, outer in zip(_WALLS, self._walls[-1])))
        self._places.setdefault(name, []).append(place)
        self.names.append(name)

    def end(self, name: str) -> None:
        """End the innermost element of a name, and all that are open in it."""
        places = self._places.get(name)
        if not places or places[-1] < self._walls[-1][_wall(name)]:
            return
        for _ in range(len(self.names) - places[-1]):
            self._places[self.names.pop()].pop()
            self._walls.pop()


def _tokens(page: str) -> Iterator[re.Match]:
    """Tags, comments and scripts of a page in order; one that is never closed goes on to its end.

    No tag begins after the last ">", and looking for its end there would take long
    on pages with many cut-off tags.
    """
    end = page.rfind(">") + 1
    closed = True
    for token in _TOKEN.finditer(page, 0, end):
        closed = token[3] is not None or token.end() < end or _CLOSED.search(token[0]) is not None
        if closed:
            yield token
    rest = _OPENING.search(page, end) if closed else token
    if rest:
        yield re.compile(r"()()().*", re.S).match(page, rest.start())


def page_blocks(page: str, wrappers: Set[int] = frozenset()) -> Iterator[Block]:
    """The blocks of a page in order, empty ones left out.

    Character references are decoded, and white space becomes single spaces.
    An element that is never closed ends where its parent does, or at a tag that
    implies its end, such as the next ``p`` for a ``p``.  Page furniture ends at
    the latest where an article begins.  The tags numbered in ``wrappers`` begin none.
    """
    parts: list[str] = []
    tags: list[str] = []
    opened, article = _OpenElements(), ["", 0]
    dropped: int | None = None  # the place of the dropped element among the open ones
    dropped_by = 0
    at = 0

    def block() -> Iterator[Block]:
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            yield Block(text, tuple(tags), article[1] > 0,
                        0 if dropped is None else dropped_by)
            tags.clear()

    for number, token in enumerate(_tokens(page), 1):
        parts.append(page[at:token.start()])
        at = token.end()
        name = (token[3] or "").lower()
        if not name:
            continue
        if name in BLOCK_ELEMENTS:
            yield from block()
        elif name == "br":
            parts.append(" ")
        tags.append(name)
        closes = bool(token[2])
        for ended in (name,) if closes else _ENDED_BY.get(name, ()):
            opened.end(ended)
        if dropped is not None and len(opened.names) <= dropped:
            yield from block()
            dropped = None
        if name in _VOID or token[4].endswith("/"):
            continue
        furniture, marked = (0, False) if closes else _marks(name, token[4])
        if number in wrappers:
            furniture = 0
        if not closes:
            if name in ("article", "main") and not furniture:
                dropped = None
            if dropped is None and furniture:
                yield from block()
                dropped, dropped_by = len(opened.names), number * furniture
            opened.start(name)
        if article[0] == name:
            article[1] += -1 if closes else 1
            if not article[1]:
                article[0] = ""
        elif not article[1] and marked:
            yield from block()
            article[:] = [name, 1]
    parts.append(page[at:])
    yield from block()


def best_run(scores: list[float]) -> tuple[int, int]:
    """Start and end of the contiguous run with the highest positive sum, in one scan."""
    best, total, start, found = 0.0, 0.0, 0, (0, 0)
    for i, score in enumerate(scores):
        if total <= 0:
            total, start = 0.0, i
        total += score
        if total > best:
            best, found = total, (start, i + 1)
    return found


def _content_blocks(page: str) -> list[Block]:
    """The blocks of a page, where names of furniture don't count for elements around it all."""
    wrappers: set[int] = set()
    while True:
        blocks = list(page_blocks(page, wrappers))
        words = Counter()
        for block in blocks:
            words[max(block.dropped, -1)] += block.text.count(" ") + 1
        del words[-1]
        found, most = max(words.items(), key=lambda item: item[1], default=(0, 0))
        if not found or len(wrappers) == MAX_WRAPPERS or most < WHOLE_PAGE_SHARE * words.total():
            return blocks
        wrappers.add(found)


def main_text(page: str | None, weights: Weights = DEFAULT_WEIGHTS) -> str:
    """The blocks of the best run, joined by blank lines; empty if no block scores."""
    blocks = _content_blocks(page or "")
    marked = any(block.in_article and not block.dropped for block in blocks)
    scores = []
    for block in blocks:
        words = 0 if block.dropped else weights.word * (block.text.count(" ") + 1)
        cost = sum(weights.tags.get(tag, weights.other_tag) for tag in block.tags)
        if marked:
            scores += [0.0, words] if block.in_article else [-cost, -words]
        else:
            scores += [-cost, words]
    start, end = best_run(scores)
    return "\n\n".join(block.text for block in blocks[start // 2:(end + 1) // 2]
                       if not block.dropped)


def learn_weights(pages: DataFrame, sample: int = SAMPLE_PAGES) -> Weights:
    """Weights from about ``sample`` pages, chosen by their ids, that mark up their article.

    Words and tags are counted inside and outside the articles.  A tag costs
    the logarithm of how much rarer it is, per word, inside than outside;
    without such pages the default weights hold.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for page in batch.column("html").to_pylist():
                for block in page_blocks(page):
                    counts["", block.in_article] += block.text.count(" ") + 1
                    counts.update((tag, block.in_article) for tag in block.tags)
        yield pa.RecordBatch.from_pylist(
            [{"tag": tag, "inside": inside, "n": n} for (tag, inside), n in counts.items()],
            schema=pa.schema({"tag": pa.string(), "inside": pa.bool_(), "n": pa.int64()}))

    chosen = F.pmod(F.xxhash64("page_id"), F.lit(max(pages.count(), 1))) < sample
    marked = pages.where(chosen).select("html").where(F.col("html").rlike("(?i)<article[ >]"))
    rows = (marked.mapInArrow(count, "tag string, inside boolean, n long")
            .groupBy("tag", "inside").agg(F.sum("n").alias("n")).collect())
    counts = Counter({(row.tag, row.inside): row.n for row in rows})
    if not counts["", True]:
        return DEFAULT_WEIGHTS

    def rate(tag: str, inside: bool) -> float:
        return (counts[tag, inside] + 1) / (counts["", inside] + 100)

    costs = {tag: max(0.1, math.log(rate(tag, False) / rate(tag, True)))
             for tag, _ in counts if tag}
    return Weights(1.0, costs, DEFAULT_WEIGHTS.other_tag)


def extract_main_text(pages: DataFrame, weights: Weights | None = None) -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of each page.

    Blocks keep their order and are joined by two line feeds.  Null, empty or
    text-free html gives an empty text.  Repeated rows are each returned; an
    empty table gives no rows.  Without ``weights`` they are learnt first.
    """
    weights = weights or learn_weights(pages)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            texts = [main_text(page.as_py(), weights) for page in batch.column("html")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())],
                names=["page_id", "url", "text"])

    pages = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), "html")
    return pages.mapInArrow(extract, "page_id long, url string, text string")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page, and its length in characters."""
    pages = spread_partitions(read_table(spark, tables_dir, "pages"))
    return extract_main_text(pages).withColumn("n_chars", F.char_length("text").cast("long"))
