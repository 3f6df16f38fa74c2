"""Main text of web pages by a tree-structured graphical model over the DOM.

Each element is content or not.  Its tag, its class and id words and the look of its own text
speak for one or the other, and a parent's state speaks for its children's.  Messages passed up
from the leaves and down from the root give each element's exact marginal (sum-product).  All
potentials are counts from labelled pages: pages whose markup names the main text itself.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwise.llm.tokens import text_rows

#: Comments, elements whose content is no markup (a self-closed svg has none), tags, and anything between.
_PARTS = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|title|textarea|noscript|template|svg|iframe|select)\b"
                    r"(?:(?<=svg)(?:\"[^\"]*\"|'[^']*'|[^>\"'])*+(?<=/)>|.*?(?:</\1\s*>|\Z))"
                    r"|<[!?][^>]*(?:>|\Z)|</?([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*)(?:>|\Z)|<|[^<]+", re.S | re.I)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_WORD = re.compile(r"[a-z]+")

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
                   "strong sub sup time tt u var wbr".split())
#: Tags that open no element here.  A head holds no text once titles, styles and scripts are left out, and
#: whatever cannot stand in it ends it, with or without an end tag.
IGNORED = VOID | {"head"}
#: A start tag ends an open element of these kinds.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
        "option": {"option"}}
#: Elements that end an open paragraph.
BREAKS_P = frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre "
                     "section table ul".split())
#: Markup that names main text, and markup that names what surrounds it.
MAIN = frozenset({"article", "main"})
AROUND = frozenset("nav footer header aside form button menu dialog".split())
AROUND_NAMES = frozenset("ad ads advert advertisement banner breadcrumb comment comments cookie consent disqus footer header login "
                         "masthead menu nav navbar navigation newsletter notice popup promo related reply replies share sidebar "
                         "social sponsor sponsored subscribe toolbar widget".split())


class Node:
    __slots__ = ("tag", "parent", "names", "length", "linked", "main", "around")

    def __init__(self, tag: str, parent: int, names: tuple[str, ...]):
        self.tag, self.parent, self.names, self.length, self.linked = tag, parent, names, 0, 0
        self.main = self.around = False


def parse(html: str) -> tuple[list[Node], list[tuple[int, str]]]:
    """Block elements, parents first, and the blocks of text in page order with their element."""
    nodes, blocks, open_, held, links = [Node("#page", -1, ())], [], [0], [], 0
    inline: list[str] = []

    def flush():
        text = " ".join(unescape("".join(held)).split())
        held.clear()
        if text:
            blocks.append((open_[-1], text))
            nodes[open_[-1]].length += len(text)

    for part in _PARTS.finditer(html):
        tag = part[2]
        if tag is None:
            if part[1] is None and not part[0].startswith(("<!", "<?")):
                held.append(part[0])
                if links:
                    nodes[open_[-1]].linked += len(part[0])
            continue
        tag = tag.lower()
        if part[0].startswith("</"):
            if tag in INLINE:
                links = max(0, links - (tag == "a"))
                continue
            for depth in range(len(open_) - 1, 0, -1):
                if nodes[open_[depth]].tag == tag:
                    flush()
                    del open_[depth:]
                    links = 0
                    break
            continue
        if tag in INLINE:
            links += tag == "a"
            if tag == "br":
                held.append(" ")
            continue
        flush()
        links = 0
        if tag in IGNORED:
            continue
        if tag in BREAKS_P and nodes[open_[-1]].tag == "p":
            open_.pop()
        while nodes[open_[-1]].tag in ENDS.get(tag, ()):
            open_.pop()
        names = tuple(_WORD.findall(" ".join("".join(x) for x in _NAMES.findall(part[3])).lower())) if "=" in part[3] else ()
        node = Node(tag, open_[-1], names)
        above = nodes[node.parent]
        node.around = above.around or tag in AROUND or not AROUND_NAMES.isdisjoint(names)
        node.main = above.main or tag in MAIN
        open_.append(len(nodes))
        nodes.append(node)
    flush()
    return nodes, blocks


def evidence(node: Node) -> list[str]:
    """What an element shows, as names of observations."""
    size = min(node.length.bit_length(), 12)
    link = 0 if not node.length else min(3, 4 * node.linked // node.length)
    return [f"tag {node.tag}", f"text {size} {link}", *(f"name {n}" for n in set(node.names)),
            *(["inside surroundings"] if node.around else [])]


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Observations and parent-child states of labelled pages."""
    count: dict[tuple[str, int], int] = {}
    for (html,) in text_rows(batches):
        nodes, _ = parse(html or "")
        if any(n.main for n in nodes):
            state = [int(n.main and not n.around) for n in nodes]
            for node, own in zip(nodes, state):
                for seen in [*evidence(node), f"under {state[node.parent] if node.parent >= 0 else 0}", "any"]:
                    count[seen, own] = count.get((seen, own), 0) + 1
    if count:
        yield pa.RecordBatch.from_arrays([pa.array([k[0] for k in count]), pa.array([k[1] for k in count], pa.int32()),
                                          pa.array(list(count.values()), pa.int64())], ["seen", "state", "n"])


def learn_potentials(pages: DataFrame, sample: int = 3_000) -> tuple[dict[str, float], np.ndarray]:
    """Log odds of each observation, and P(child's state | parent's state), from at most ``sample``
    labelled pages chosen by a hash.  What HTML means by its elements counts as a few pages more, so
    that names that no page shows, or no labelled page at all, still lead to sensible marginals."""
    chosen = pages.where("html ILIKE '%<article%' OR html ILIKE '%<main%'").select("html", F.xxhash64("html").alias("order"))
    border = chosen.select("order").orderBy("order").limit(sample).agg(F.max("order")).first()[0]
    n: dict[str, list[float]] = {}
    if border is not None:
        counted = chosen.where(F.col("order") <= border).select("html").mapInArrow(_counts, "seen string, state int, n long")
        for r in counted.groupBy("seen", "state").agg(F.sum("n").alias("n")).where("n > 1").collect():
            n.setdefault(r["seen"], [0.0, 0.0])[r["state"]] += r["n"]
    total = [x + 50.0 for x in n.get("any", [0.0, 0.0])]
    for name in ("inside surroundings", *(f"tag {t}" for t in AROUND), *(f"name {w}" for w in AROUND_NAMES)):
        n.setdefault(name, [0.0, 0.0])[0] += 50.0
    for name in (*(f"tag {t}" for t in MAIN), "tag p", "tag h1", "tag h2", "tag blockquote"):
        n.setdefault(name, [0.0, 0.0])[1] += 10.0
    odds = {k: float(np.log((v[1] + 0.5) / (total[1] + 1)) - np.log((v[0] + 0.5) / (total[0] + 1))) for k, v in n.items()}
    below = np.array([[v + w for v, w in zip(n.get(f"under {up}", [0, 0]), prior)] for up, prior in enumerate(([18, 2], [1, 19]))])
    return odds, below / below.sum(axis=1, keepdims=True)


def marginals(nodes: list[Node], odds: dict[str, float], below: np.ndarray) -> list[float]:
    """P(content) of each element by sum-product messages."""
    (stay0, to1), (to0, stay1) = below.tolist()
    own = []
    for node in nodes:
        score = max(-30.0, min(30.0, sum(odds.get(seen, 0.0) for seen in evidence(node))))
        own.append((1.0, float(np.exp(score))) if score < 0 else (float(np.exp(-score)), 1.0))
    up, sent = [list(x) for x in own], [(1.0, 1.0)] * len(nodes)
    for i in range(len(nodes) - 1, 0, -1):
        zero, one = up[i]
        a, b = stay0 * zero + to1 * one, to0 * zero + stay1 * one
        sent[i] = (a / (a + b), b / (a + b))
        above = up[nodes[i].parent]
        above[0] *= sent[i][0]
        above[1] *= sent[i][1]
        scale = above[0] + above[1]
        if scale < 1e-100:
            above[0], above[1] = above[0] / scale if scale else 0.5, above[1] / scale if scale else 0.5
    belief = [(0.0, 0.0)] * len(nodes)
    belief[0] = (up[0][0] * stay0, up[0][1] * to1)
    for i in range(1, len(nodes)):
        above = belief[nodes[i].parent]
        zero, one = above[0] / max(sent[i][0], 1e-300), above[1] / max(sent[i][1], 1e-300)
        zero, one = zero * stay0 + one * to0, zero * to1 + one * stay1
        a, b = zero * up[i][0], one * up[i][1]
        belief[i] = (a / (a + b), b / (a + b)) if a + b else (0.5, 0.5)
    return [b / (a + b) if a + b else 0.0 for a, b in belief]


def extract_text(pages: DataFrame, sample: int = 3_000) -> DataFrame:
    """Main text of every whole page.

    ``pages`` has ``page_id``, ``url`` and ``html``.  Returns these with ``text`` instead of ``html``:
    the blocks of elements that are likelier content than not, in page order, one a line, with
    character references decoded and white space inside a block turned into one space; a null,
    empty or text-free page gives the empty string.  ``sample`` bounds the pages learned from.
    """
    odds, below = learn_potentials(pages, sample)

    def text(html: str) -> str:
        nodes, blocks = parse(html)
        content = marginals(nodes, odds, below)
        return "\n".join(text for at, text in blocks if content[at] >= 0.5)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [text(html or "") for html in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found, pa.string())],
                                             ["page_id", "url", "text"])

    return pages.select("page_id", "url", "html").mapInArrow(run, "page_id long, url string, text string")


def page_texts(spark, data_dir: str) -> DataFrame:
    """Main text of every page with its length in characters."""
    found = extract_text(spark.read.parquet(f"{data_dir}/pages.parquet"))
    return found.withColumn("n_chars", F.char_length("text").cast("long"))
