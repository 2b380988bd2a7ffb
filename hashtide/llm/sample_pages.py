"""Labelled pages to train the main-text model on, composed from common site layouts.

Each page is put together from parts whose role is known: the article, and
menus, headers, footers, sidebars, notices, adverts, forms and comments around
or inside it. Some sites use semantic tags, others only classes. All words are
made up, so the model learns structure and shape of text, not topics.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

# How sites mark the parts of a page: tag, then class or id names.
MARKS = {
    "nav": [("nav", ""), ("div", "menu"), ("ul", "navbar nav"), ("div", "breadcrumb"), ("nav", "main-menu")],
    "header": [("header", ""), ("div", "header"), ("div", "masthead"), ("header", "site-header"), ("div", "top-bar"), ("div", "top")],
    "footer": [("footer", ""), ("div", "footer"), ("footer", "site-footer"), ("div", "copyright"), ("div", "bottom")],
    "side": [("aside", ""), ("div", "sidebar"), ("div", "widget"), ("aside", "related"), ("section", "recommended"), ("div", "tags")],
    "notice": [("div", "cookie-notice"), ("div", "notice"), ("div", "consent banner"), ("div", "alert"), ("section", "gdpr")],
    "ad": [("div", "ad"), ("div", "ads"), ("div", "advert"), ("aside", "sponsored"), ("div", "promo"), ("div", "advertisement")],
    "form": [("form", ""), ("form", "search"), ("div", "newsletter"), ("form", "subscribe"), ("div", "login")],
    "comments": [("div", "comments"), ("section", "comments"), ("ol", "comment-list"), ("div", "replies"), ("div", "disqus")],
    "article": [("article", ""), ("main", ""), ("div", "content"), ("div", "post"), ("article", "entry"), ("div", "story-body"), ("div", "article"), ("div", "text"), ("div", ""), ("td", ""), ("section", ""), ("section", "content")],
}
SYLLABLES = "ka lo mi ter san ve du ri no pel ast or em ti ga".split()


def _words(rng: random.Random, low: int, high: int, stop: str = "") -> str:
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(rng.randint(low, high))).capitalize() + stop


def _part(rng: random.Random, role: str, inner: str) -> str:
    tag, names = rng.choice(MARKS[role])
    return f'<{tag}{f""" class="{names}" """ if names else ""}>{inner}</{tag}>'


def _around(rng: random.Random, role: str) -> str:
    """A part of the page that is not its article."""
    sentence = lambda: _words(rng, 3, 25, ".")
    if role == "nav":
        inner = "".join(f'<li><a href="/x">{_words(rng, 1, 2)}</a></li>' for _ in range(rng.randint(2, 7)))
        inner = f"<ul>{inner}</ul>"
    elif role == "footer":
        inner = rng.choice(["© ", "© ", ""]) + rng.choice([sentence(), _words(rng, 1, 3), f"<p>{_words(rng, 2, 6)}</p>", f"<p>{sentence()}</p>"])
    elif role == "comments":
        inner = "".join(f'<div class="comment"><b>{_words(rng, 1, 2)}</b><p>{sentence()}</p></div>' for _ in range(rng.randint(1, 4)))
    elif role == "form":
        inner = f"<label>{_words(rng, 1, 4)}</label><input><button>{_words(rng, 1, 2)}</button>"
    elif role == "side":
        inner = f"<h3>{_words(rng, 1, 3)}</h3>" + rng.choice([f"<p>{sentence()}</p>", f'<ul><li><a href="/y">{_words(rng, 3, 8)}</a></li></ul>'])
    elif role == "header":
        inner = rng.choice([_words(rng, 1, 4), f"<h2>{_words(rng, 1, 4)}</h2>", f"<p>{sentence()}</p>"])
    else:
        inner = rng.choice([sentence(), f"<p>{sentence()}</p>", f'<a href="/z">{_words(rng, 2, 6)}</a>'])
    return _part(rng, role, inner)


def compose_page(rng: random.Random) -> list[tuple[str, int]]:
    """A page as pieces of markup, each with whether its text belongs to the article."""
    inside: list[tuple[str, int]] = [(f"<h1>{_words(rng, 2, 12)}</h1>", 1)] * (rng.random() < 0.9)
    if rng.random() < 0.25:  # paragraphs without tags of their own
        plain = "<br><br>".join(" ".join(_words(rng, 4, 25, ".") for _ in range(rng.randint(1, 4))) for _ in range(rng.randint(1, 6)))
        inside = [*inside[: rng.randint(0, 1)], (plain, 1)]
    for _ in range(rng.randint(1, 12) if not inside or inside[-1][0][0] == "<" else 0):
        kind = rng.random()
        if kind < 0.7:
            inside.append((f"<p>{_words(rng, 2, 90, rng.choice(('.', '.', '.', '')))}</p>", 1))
        elif kind < 0.78:
            inside.append((f"<h2>{_words(rng, 1, 6)}</h2>", 1))
        elif kind < 0.86:
            inside.append(("<ul>" + "".join(f"<li>{_words(rng, 1, 15)}</li>" for _ in range(rng.randint(2, 4))) + "</ul>", 1))
        elif kind < 0.9:
            inside.append((f"<blockquote>{_words(rng, 5, 30, '.')}</blockquote>", 1))
        else:
            inside.append((_around(rng, rng.choice(["ad", "side", "form", "notice", "footer"])), 0))
    if rng.random() < 0.2:
        inside.append((_around(rng, "footer"), 0))
    if rng.random() < 0.3:
        inside.append((_around(rng, "comments"), 0))
    tag, names = rng.choice(MARKS["article"])
    before = [(_around(rng, r), 0) for r in ("notice", "header", "nav", "ad", "form") if rng.random() < 0.6]
    after = [(_around(rng, r), 0) for r in ("comments", "side", "ad", "nav", "footer") if rng.random() < 0.5]
    opening = f'<{tag}{f""" class="{names}" """ if names else ""}>'
    return [("<html><body>", 0), *before, (opening, 0), *inside, (f"</{tag}>", 0), *after, ("</body></html>", 0)]


def labelled_pages(count: int = 1000, seed: int = 7) -> Iterator[tuple[list, list[int]]]:
    """Blocks and labels of ``count`` composed pages."""
    from hashtide.llm.main_text import leaf_blocks

    rng = random.Random(seed)
    for _ in range(count):
        pieces = compose_page(rng)
        # Pieces start and end with block-level tags, so their blocks are those of the page in order.
        labels = [label for piece, label in pieces for _ in leaf_blocks(piece)]
        blocks = leaf_blocks("".join(piece for piece, _ in pieces))
        if len(blocks) != len(labels):
            raise ValueError("a piece of a sample page does not stand alone")
        yield blocks, labels
