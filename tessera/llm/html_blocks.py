"""Splitting HTML into text blocks with the chain of block elements around each.

Tolerant of unclosed and stray tags: an end tag closes up to its nearest
open element, a new paragraph, list item or cell closes an open one. Scripts,
styles, comments and other content that is never shown is left out. A page
cut off anywhere yields the blocks up to that point.
"""

from __future__ import annotations

import re
from html import unescape

HIDDEN = "script|style|noscript|template|title|textarea|select|svg|iframe|object"
# Quotes of an attribute count only right after its equals sign: alt=Don't is a value without any.
ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({HIDDEN})(?=[\s/>]).*?(?:</\1\s*>|\Z)|<(/?)([a-z][a-z0-9:-]*)({ATTRIBUTES})(?:>|\Z)|<[!?][^>]*(?:>|\Z)",
    re.I | re.S)
MOST_STYLES = 60  # elements nested deeper count as content of the one at this depth
BLOCKS = frozenset(
    "html body div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody tfoot tr td th caption article section main "
    "nav header footer aside form fieldset figure figcaption blockquote pre address details summary dialog menu center".split())
SPACED = frozenset("br hr img input button option label".split())
CLOSES_ITSELF = frozenset("p li dt dd tr td th h1 h2 h3 h4 h5 h6".split())
STYLE = re.compile(r"\b(?:class|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
DIGITS = re.compile(r"[0-9]+")


def element_style(tag: str, attributes: str) -> str:
    """Tag and classes of an element, digits in class names as one sign."""
    if not attributes:
        return tag
    names = " ".join("".join(m) for m in STYLE.findall(attributes)).lower().split()
    return ".".join([tag, *sorted({DIGITS.sub("0", n) for n in names})])


def text_blocks(html: str | None) -> list[tuple[tuple[str, ...], str]]:
    """``(styles of the enclosing elements, text)`` of each non-empty block, in page order.

    Character references are decoded and white space runs are one space. At
    most the outer ``MOST_STYLES`` elements are named.
    """
    out: list[tuple[tuple[str, ...], str]] = []
    path: list[str] = []
    tags: list[str] = []
    parts: list[str] = []

    def flush():
        if parts:
            if text := " ".join(unescape("".join(parts)).split()):
                out.append((tuple(path), text))
            parts.clear()

    html, at = html or "", 0
    for m in TOKEN.finditer(html):
        if m.start() > at:
            parts.append(html[at:m.start()])
        at = m.end()
        tag = m[3] and m[3].lower()
        if tag in BLOCKS:
            flush()
            if m[2]:
                if tag in tags:
                    while tags.pop() != tag:
                        pass
            else:
                if tag in CLOSES_ITSELF and tags and (tags[-1] == tag or tags[-1] == "p"):
                    tags.pop()
                    del path[len(tags):]
                tags.append(tag)
                if len(tags) <= MOST_STYLES:
                    path.append(element_style(tag, m[4]))
            del path[len(tags):]
        elif tag in SPACED:
            parts.append(" ")
    parts.append(html[at:])
    flush()
    return out
