"""Extract a page's main text with a linear-chain conditional random field.

A page is cut into leaf blocks: runs of text between block-level tags. Each
block has features from the tags, classes and ids around it and from its own
text. The field scores every block as main text or not, and neighbours
influence each other through transition weights; the best labelling of the
whole page is found by Viterbi decoding. The model is trained by gradient
ascent on the likelihood of labelled pages.
"""

from __future__ import annotations

import functools
import html
import math
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Comments, elements without readable text (an svg may close itself), tags, declarations.
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<svg\b(?:"[^"]*"|'[^']*'|[^>"'])*/>"""
    r"""|<(script|style|noscript|template|textarea|select|svg|iframe|title)\b.*?(?:</\1\s*>|\Z)"""
    r"""|<(/?)([a-z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^>"'])*)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)""",
    re.S | re.I,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
STOPS = re.compile(r"[.!?][\"'»”]?(?= |$)|[。！？]")
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Without an end tag, what follows these is still page text; after a script or style it is code.
CLOSED = ("noscript", "template", "textarea", "select", "svg", "iframe", "title")


class Block(NamedTuple):
    text: str
    features: list[str]


class Model(NamedTuple):
    """Weights of features for "main text", and of moving between the labels (0 other, 1 main)."""

    weights: dict[str, float]
    moves: tuple[tuple[float, float], tuple[float, float]]


def _context(tag: str, attributes: str, above: tuple[str, ...]) -> tuple[str, ...]:
    found = ["in:" + tag]
    if "=" in attributes:
        for names in NAMES.findall(attributes):
            found += ["name:" + word for word in re.findall(r"[a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", " ", "".join(names)).lower())]
    return tuple(dict.fromkeys((*above, *found)))


def _text_features(text: str, linked: int) -> list[str]:
    words = text.count(" ") + 1
    return [
        f"words:{min(words.bit_length(), 6)}",
        f"links:{min(4 * linked // len(text), 4)}",
        f"sentences:{min(len(STOPS.findall(text)), 3)}",
        "ends:stop" if text[-1] in ".!?:;\"'»”。！？" else "ends:open",
        *(["mark:rights"] if "©" in text or "copyright" in text.lower() else []),
        "any",
    ]


def _without_open_ends(page: str) -> str:
    """The page without the start tags of ``CLOSED`` elements that no end tag follows."""
    for name in CLOSED:
        ends = [found.end() for found in re.finditer(rf"</{name}\s*>", page, re.I)]
        rest = ends[-1] if ends else 0
        page = page[:rest] + re.sub(rf"""<{name}\b(?:"[^"]*"|'[^']*'|[^>"'])*>""", "", page[rest:], flags=re.I)
    return page


def leaf_blocks(page: str) -> list[Block]:
    """Blocks of a page in order, with character references decoded and white space joined.

    Broken markup is read as browsers do in spirit: unknown end tags are
    ignored, a new paragraph ends an open one, and open elements end with the page.
    The end of the head may be left out, so of a head only the title is skipped as such.
    """
    page = _without_open_ends(page)
    blocks: list[Block] = []
    stack: list[tuple[str, tuple[str, ...]]] = [("", ())]
    parts: list[str] = []
    linked, links, own = 0, 0, "tag:none"

    def close() -> None:
        nonlocal linked
        if parts:
            text = " ".join(html.unescape("".join(parts)).split())
            if text:
                blocks.append(Block(text, [*stack[-1][1], own, *_text_features(text, min(linked, len(text)))]))
            parts.clear()
        linked = 0

    at = 0
    for found in MARKUP.finditer(page):
        if found.start() > at:
            parts.append(page[at : found.start()])
            linked += (found.start() - at) * (links > 0)
        at = found.end()
        tag = found[3]
        if not tag:
            continue
        tag = tag.lower()
        if tag in INLINE:
            if tag == "a":
                links = 0 if found[2] else 1
            elif tag == "br":
                parts.append(" ")
            continue
        close()
        links = 0
        if found[2]:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth][0] == tag:
                    del stack[depth:]
                    break
        elif tag not in VOID and tag != "head":
            if stack[-1][0] == "p" or (tag in ("li", "tr", "td", "th", "dt", "dd", "option") and stack[-1][0] == tag):
                stack.pop()
            stack.append((tag, _context(tag, found[4], stack[-1][1])))
        own = "tag:" + stack[-1][0]
    parts.append(page[at:])
    close()
    return blocks


def _scores(blocks: list[Block], weights: dict[str, float]) -> list[float]:
    get = weights.get
    return [sum([get(f, 0.0) for f in block.features]) for block in blocks]


def label_blocks(blocks: list[Block], model: Model) -> list[int]:
    """The most likely labels of all blocks together (Viterbi)."""
    if not blocks:
        return []
    (stay0, enter), (leave, stay1) = model.moves
    first, *scores = _scores(blocks, model.weights)
    other, main, back = 0.0, first, []
    for score in scores:
        to_other, to_main = (other + stay0 >= main + leave), (other + enter > main + stay1)
        other, main = (other + stay0 if to_other else main + leave), (other + enter if to_main else main + stay1) + score
        back.append((0 if to_other else 1, 0 if to_main else 1))
    labels = [int(main > other)]
    for step in reversed(back):
        labels.append(step[labels[-1]])
    return labels[::-1]


def _log_add(a: float, b: float) -> float:
    return max(a, b) + math.log1p(math.exp(-abs(a - b)))


def train(pages: Iterable[tuple[list[Block], list[int]]], rounds: int = 12, rate: float = 0.3, decay: float = 1e-4) -> Model:
    """Fit the field to pages given as blocks and their labels, by stochastic gradient ascent.

    The expected labels under the model come from the forward-backward
    recursion. ``decay`` shrinks weights, so rare features stay weak.
    """
    pages = [p for p in pages if p[0]]
    weights: dict[str, float] = defaultdict(float)
    moves = [[0.0, 0.0], [0.0, 0.0]]
    for round_no in range(rounds):
        step = rate / (1 + round_no)
        for blocks, labels in pages:
            scores = _scores(blocks, weights)
            n = len(scores)
            ahead, behind = [(0.0, scores[0])], [(0.0, 0.0)]
            for s in scores[1:]:
                a, b = ahead[-1]
                ahead.append((_log_add(a + moves[0][0], b + moves[1][0]), _log_add(a + moves[0][1], b + moves[1][1]) + s))
            for s in reversed(scores[1:]):
                a, b = behind[-1]
                behind.append((_log_add(a + moves[0][0], b + s + moves[0][1]), _log_add(a + moves[1][0], b + s + moves[1][1])))
            behind.reverse()
            total = _log_add(*ahead[-1])
            for i in range(n):
                slope = labels[i] - math.exp(min(0.0, ahead[i][1] + behind[i][1] - total))
                for f in blocks[i].features:
                    weights[f] += step * (slope - decay * weights[f])
            change = [[0.0, 0.0], [0.0, 0.0]]
            for i in range(1, n):
                change[labels[i - 1]][labels[i]] += 1
                for u in (0, 1):
                    for v in (0, 1):
                        change[u][v] -= math.exp(min(0.0, ahead[i - 1][u] + moves[u][v] + scores[i] * v + behind[i][v] - total))
            for u in (0, 1):
                for v in (0, 1):
                    moves[u][v] += step / n * change[u][v]
    return Model(dict(weights), (tuple(moves[0]), tuple(moves[1])))


@functools.cache
def default_model() -> Model:
    """The field trained on the labelled sample layouts."""
    from hashtide.llm.sample_pages import labelled_pages

    return train([(blocks, labels) for blocks, labels in labelled_pages()])


def main_text(page: str | None, model: Model) -> str:
    blocks = leaf_blocks(page or "")
    return "\n".join([block.text for block, label in zip(blocks, label_blocks(blocks, model)) if label])


def extract_main_text(pages: DataFrame, model: Model | None = None) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every page.

    ``text`` holds the blocks of the article in page order, one per line, and is
    empty if there are none or the html is null. Whole pages are read, whatever
    their length; other columns are dropped.
    """
    model = model or default_model()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py(), model) for page in batch.column("html")]
            columns = [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "n_chars"])

    return pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html").mapInArrow(
        run, "page_id long, url string, text string, n_chars long"
    )
