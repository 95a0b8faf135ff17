"""The main text of web pages: content parted from boilerplate by a minimum cut.

A page is read as blocks of text. A linear classifier weighs each block: its own
text, how much of it is links, and the names of the elements around it. The
weight is the capacity of an edge to the source (content) or the sink (boilerplate).
Blocks that follow each other or have the same parent are joined by edges that are
the stronger, the nearer they stand in the page's tree. The minimum cut then labels
all blocks at once, so that a short line within an article stays with it.

Defined results: a null or empty page, or one without content, gives an empty text;
unclosed and stray tags are repaired as browsers do in the common cases; equal pages
give equal texts; an empty table gives no rows; an input column named like an output
column is replaced.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from sitecast.llm.texts import with_computed

# Elements whose text is never shown as text.
HIDDEN = frozenset("audio button canvas datalist head iframe input math noscript object option script select style svg template textarea title video".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset(
    """address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6
    header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul""".split()
)
# Elements that end when one of the given kind starts within them, up to the nearest container.
ENDED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr", "td", "th"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
CONTAINERS = frozenset("article aside body div dl footer header html main nav ol section table ul".split())

# Evidence for content (above 0) or boilerplate (below 0), in hundredths.
BY_ELEMENT = {"article": 300, "main": 250, "nav": -600, "footer": -600, "aside": -600, "form": -700, "menu": -600, "dialog": -600, "header": -300}
BY_ROLE = {
    "navigation": -600, "banner": -600, "contentinfo": -600, "complementary": -600, "search": -600, "dialog": -600, "alert": -600, "form": -400,
    "main": 250, "article": 300,
}
BOILERPLATE_NAMES = re.compile(
    r"(?:^|[\s_-])(ads?|adverts?|advertisement|banner|breadcrumbs?|consent|cookies?|copyright|disclaimer|footer|gdpr|header|legal|login|masthead|menu|modal|nav|navbar|"
    r"navigation|newsletter|notice|notification|pager|pagination|popup|promo|promoted|recommended|related|search|share|sharing|sidebar|signup|social|sponsored?|"
    r"subscribe|subscription|tags?|toolbar|widget)(?=$|[\s_-]|\d)",
    re.I,
)
COMMENT_NAMES = re.compile(r"(?:^|[\s_-])(comments?|disqus|discussion|replies|reply|respond)(?=$|[\s_-]|\d)", re.I)
CONTENT_NAMES = re.compile(r"(?:^|[\s_-])(article|body|content|entry|main|post|story|text)(?=$|[\s_-])", re.I)
BY_NAME = [(COMMENT_NAMES, -1100), (BOILERPLATE_NAMES, -600), (CONTENT_NAMES, 250)]
PHRASES = re.compile(r"©|\bcookies?\b|all rights reserved|privacy policy|terms of (?:use|service)|\b(?:sign|log) (?:in|up)\b|\bsubscribe\b", re.I)

# Strength of the edges between blocks, shared out by their distance in the tree.
NEXT_BLOCK = 160
SAME_PARENT = 80


class Blocks(HTMLParser):
    """The ``blocks`` of a page: (text, evidence, numbers of the elements around it)."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, int, list[int]]] = []
        self.open: list[tuple[str, int, int, int]] = []  # name, number, lowest and highest evidence so far
        self.elements = self.hidden = self.links = self.linked = 0
        self.pieces: list[str] = []
        self.feed(html)
        self.close()
        self.end_block()

    def end_block(self) -> None:
        text = " ".join("".join(self.pieces).split())
        if text:
            low, high = self.open[-1][2:] if self.open else (0, 0)
            self.blocks.append((text, low + high + self.evidence(text), [element[1] for element in self.open if element[0] in BLOCKS]))
        self.pieces, self.linked = [], 0

    def evidence(self, text: str) -> int:
        """Weight of a block's own text: long sentences speak for content, links and stock phrases against it."""
        words = text.count(" ") + 1
        heading = any(element[0] in ("h1", "h2", "h3") for element in self.open[-3:])
        weight = min(8 * words, 250) - 60 + 60 * text.endswith((".", "!", "?", ":", "…", '"', "”")) + 100 * heading
        weight -= 500 * min(self.linked, len(text)) // len(text)
        return weight - 150 * bool(words < 40 and PHRASES.search(text))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.end_block()
            self.end_open("p", CONTAINERS | {"li", "td", "th"})
            for name in ENDED_BY.get(tag, ()):
                self.end_open(name, {"ul", "ol", "dl", "table"})
        elif tag == "br":
            self.pieces.append(" ")
        if tag in VOID:
            return
        given = {name: value or "" for name, value in attrs}
        own = [BY_ELEMENT.get(tag, 0), BY_ROLE.get(given.get("role", ""), 0)]
        if tag not in ("html", "body"):
            names = f"{given.get('class', '')} {given.get('id', '')}"
            own += [weight for pattern, weight in BY_NAME if names != " " and pattern.search(names)]
        low, high = self.open[-1][2:] if self.open else (0, 0)
        if tag in ("article", "main") and low == BY_ELEMENT["form"]:
            low = 0  # A form around the whole page says nothing about its article.
        if tag == "header" and high > 0 or tag in ("h1", "h2", "h3"):
            own[0] = 0  # The head of an article belongs to it.
        unseen = tag in HIDDEN or "hidden" in given or re.search(r"display\s*:\s*none", given.get("style", "")) is not None
        self.elements += 1
        self.open.append((tag, -self.elements if unseen else self.elements, min(low, *own), max(high, *own)))
        self.hidden += unseen
        self.links += tag == "a"

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_block()
        self.end_open(tag, () if tag in CONTAINERS else CONTAINERS)

    def end_open(self, tag: str, within: frozenset[str] | set[str] | tuple) -> None:
        """Close the innermost open ``tag`` and all inside it, unless an element of ``within`` holds it off."""
        for place in range(len(self.open) - 1, -1, -1):
            if self.open[place][0] == tag:
                for name, number, _, _ in self.open[place:]:
                    self.hidden -= number < 0
                    self.links -= name == "a"
                del self.open[place:]
                return
            if self.open[place][0] in within:
                return

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.pieces.append(data)
            self.linked += len(data) if self.links else 0


def proximity(blocks: list[tuple[str, int, list[int]]]) -> list[tuple[int, int, int]]:
    """(block, earlier block, strength) of blocks that follow each other or have the same parent."""
    edges, last = [], {}
    for k, (_, _, path) in enumerate(blocks):
        if k:
            before = blocks[k - 1][2]
            shared = sum(1 for a, b in zip(path, before) if a == b)
            edges.append((k, k - 1, NEXT_BLOCK // (1 + max(len(path) + len(before) - 2 * shared - 2, 0))))
        parent = path[-2] if len(path) > 1 else 0
        if last.get(parent, k - 1) != k - 1:
            edges.append((k, last[parent], SAME_PARENT))
        last[parent] = k
    return edges


def minimum_cut(evidence: list[int], edges: list[tuple[int, int, int]]) -> list[bool]:
    """Whether each node stays with the source when the cheapest set of edges is cut.

    Positive evidence is the capacity from the source, negative that to the sink.
    Flow is sent along shortest paths, all of one length at a time.
    """
    supply, room = [max(e, 0) for e in evidence], [max(-e, 0) for e in evidence]
    ends, capacity, leaving = [], [], [[] for _ in evidence]
    for a, b, strength in edges:
        leaving[a].append(len(ends))
        leaving[b].append(len(ends) + 1)
        ends += [b, a]
        capacity += [strength, strength]
    while True:
        queue = [k for k, s in enumerate(supply) if s]
        level = [-1] * len(evidence)
        for k in queue:
            level[k] = 0
        sources = list(queue)
        for k in queue:
            for edge in leaving[k]:
                if capacity[edge] and level[ends[edge]] < 0:
                    level[ends[edge]] = level[k] + 1
                    queue.append(ends[edge])
        if not any(room[k] for k in queue):
            return [found >= 0 for found in level]
        turn = [0] * len(evidence)
        for source in sources:
            path, at = [], source
            while supply[source]:
                if room[at]:
                    sent = min([supply[source], room[at], *[capacity[edge] for edge in path]])
                    supply[source] -= sent
                    room[at] -= sent
                    for edge in path:
                        capacity[edge] -= sent
                        capacity[edge ^ 1] += sent
                    path, at = [], source
                elif turn[at] < len(leaving[at]):
                    edge = leaving[at][turn[at]]
                    if capacity[edge] and level[ends[edge]] == level[at] + 1:
                        path.append(edge)
                        at = ends[edge]
                    else:
                        turn[at] += 1
                elif path:
                    at = ends[path.pop() ^ 1]
                    turn[at] += 1
                else:
                    break


def main_text(html: str) -> str:
    """The content blocks of a page in order, joined by spaces."""
    blocks = Blocks(html).blocks
    kept = minimum_cut([evidence for _, evidence, _ in blocks], proximity(blocks))
    return " ".join(text for (text, _, _), content in zip(blocks, kept) if content)


def extract_text(pages: DataFrame, column: str = "html") -> DataFrame:
    """Add ``text`` and ``n_chars``, its number of characters, to every page."""

    def extract(pages: list[str]) -> list[pa.Array]:
        texts = [main_text(html) for html in pages]
        return [pa.array(texts, pa.string()), pa.array([len(text) for text in texts], pa.int64())]

    return with_computed(pages, column, T.StructType().add("text", "string").add("n_chars", "long"), extract)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(spark.read.parquet(f"{data_dir}/pages.parquet")).select("page_id", "url", "text", "n_chars")
