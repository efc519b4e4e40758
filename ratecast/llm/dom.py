"""A web page as a tree of blocks with their text, and the numbers that describe each block."""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html import unescape

import numpy as np

BLOCKS = (
    "body", "div", "p", "article", "section", "main", "nav", "header", "footer", "aside", "ul", "ol", "li", "dl", "dt", "dd",
    "form", "fieldset", "table", "tr", "td", "th", "h1", "h2", "h3", "h4", "h5", "h6", "blockquote", "pre", "figure",
    "figcaption", "address", "details", "dialog", "hr",
)
#: Elements whose content is never text of the page.
SILENT = ("script", "style", "noscript", "template", "title", "textarea", "select", "button", "iframe", "svg", "object", "canvas")
VOID = {"br", "hr", "img", "input", "meta", "link", "source", "wbr", "area", "base", "col", "embed", "track"}
#: Starting one of these ends an open one of the same group, as their end tags may be left out.
SELF_CLOSING = {"p": ("p",), "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th")}

#: Quotes only enclose a value right after ``=``; anywhere else they are plain text.
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*"|'[^']*'|[^\s>"'][^\s>]*+)?)*+"""
_TAG = re.compile(rf"<!--.*?(?:-->|$)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)({_ATTRIBUTES})>?", re.DOTALL)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
_PART = re.compile(r"[a-z]+")


@dataclass
class Block:
    """An element that starts a line of its own. ``pieces`` has its own text, with its place on the page."""

    tag: str
    parent: int
    depth: int
    names: frozenset[str]
    pieces: list[tuple[int, str]] = field(default_factory=list)
    link: int = 0


def _named(attributes: str) -> frozenset[str]:
    """Words of the class, id and role of an element."""
    return frozenset(_PART.findall(" ".join("".join(m) for m in _NAMES.findall(attributes)).lower())) if attributes else frozenset()


def parse(html: str | None) -> list[Block]:
    """Blocks in page order, each after its parent; the first is the page itself.

    Anything can be missing or left open; a null or empty page has one empty block. Text
    before, between and after inline elements runs on, and each block and line break
    starts a new piece.
    """
    html = html or ""
    blocks = [Block("body", -1, 0, frozenset())]
    open_blocks, links, at, order = [0], 0, 0, 0
    fresh = True

    def add(text: str) -> None:
        nonlocal fresh, order
        if not text:
            return
        block = blocks[open_blocks[-1]]
        text = unescape(text) if "&" in text else text
        if fresh or not block.pieces:
            order += 1
            block.pieces.append((order, text))
            fresh = False
        else:
            block.pieces[-1] = (block.pieces[-1][0], block.pieces[-1][1] + text)
        block.link += len(text) if links else 0

    while found := _TAG.search(html, at):
        add(html[at : found.start()])
        at = found.end()
        tag = (found[2] or "").lower()
        if not tag:
            continue
        if tag in SILENT and not found[1]:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.IGNORECASE).search(html, at)
            at = end.end() if end else len(html)
        elif tag == "a":
            links = 0 if found[1] else 1
        elif tag == "br":
            fresh = True
        elif tag == "body":
            blocks[0].names |= _named(found[3])
        elif tag in BLOCKS:
            fresh = True
            if found[1]:
                match = next((i for i in range(len(open_blocks) - 1, 0, -1) if blocks[open_blocks[i]].tag == tag), None)
                if match:
                    del open_blocks[match:]
                continue
            if tag in SELF_CLOSING:
                while len(open_blocks) > 1 and blocks[open_blocks[-1]].tag in SELF_CLOSING[tag]:
                    open_blocks.pop()
            elif blocks[open_blocks[-1]].tag == "p":
                open_blocks.pop()
            blocks.append(Block(tag, open_blocks[-1], len(open_blocks), _named(found[3])))
            if tag not in VOID:
                open_blocks.append(len(blocks) - 1)
    add(html[at:])
    return blocks


NUMBERS = 14


def describe(blocks: list[Block], names: dict[str, int]) -> np.ndarray:
    """One row of numbers per block: its subtree, its place, its siblings, tags and attribute names."""
    size = len(blocks)
    parent = np.array([b.parent for b in blocks])
    own = np.array([[sum(len(t) for _, t in b.pieces), b.link, sum(t.count(".") + t.count(",") for _, t in b.pieces), 1, b.tag == "p"] for b in blocks], float)
    whole = own.copy()
    for i in range(size - 1, 0, -1):
        whole[parent[i]] += whole[i]
    text, link, marks, inside, paragraphs = whole.T
    before = np.cumsum(own[:, 0]) - own[:, 0]
    total = max(1.0, text[0])
    children = np.bincount(parent[1:], minlength=size)
    place = np.zeros(size)
    seen: dict[int, int] = {}
    for i in range(1, size):
        place[i] = seen[parent[i]] = seen.get(parent[i], 0) + 1
    siblings = np.r_[1, children[parent[1:]]]
    rows = np.zeros((size, NUMBERS + 2 * len(BLOCKS) + 2 * len(names)), np.float32)
    rows[:, :NUMBERS] = np.stack([
        np.log1p(text), text / total, link / np.maximum(1, text), marks / np.maximum(1, text), text / inside, paragraphs,
        np.array([b.depth for b in blocks]), before / total, place, siblings, place / siblings, children, np.log1p(own[:, 0]),
        np.r_[0, (text[1:] / np.maximum(1, text[parent[1:]]))],
    ], axis=1)
    tag = np.array([BLOCKS.index(b.tag) for b in blocks])
    rows[np.arange(size), NUMBERS + tag] = 1
    first = NUMBERS + 2 * len(BLOCKS)
    for i, block in enumerate(blocks):
        rows[i, [first + names[n] for n in block.names if n in names]] = 1
        if i:  # what stands above: tags and names of all ancestors
            up = rows[parent[i]]
            half = len(BLOCKS)
            rows[i, NUMBERS + half : first] = np.maximum(up[NUMBERS : NUMBERS + half], up[NUMBERS + half : first])
            rows[i, first + len(names) :] = np.maximum(up[first : first + len(names)], up[first + len(names) :])
    return rows
