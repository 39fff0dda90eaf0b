"""Blocks of a page: elements with everything in them, told apart by digests.

Two elements have the same digest when they have the same tags, attributes and
text, white space aside.  Scripts, styles and the page head are not part of what a
reader sees, so they do not count, and neither do elements that show nothing.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from hashlib import blake2b

from shelfwise.functions.html import CLOSES_P, Element, parse_html

UNSEEN = frozenset({"head", "noscript", "script", "style", "template"})
#: Elements that start and end a line of text.
LINES = CLOSES_P | {"body", "br", "caption", "option", "td", "th", "tr"}


def _seen(root: Element) -> Iterator[Element]:
    stack = [root]
    while stack:
        el = stack.pop()
        yield el
        stack.extend(c for c in reversed(el.children) if isinstance(c, Element) and c.tag not in UNSEEN)


def block_digests(root: Element) -> dict[Element, int]:
    """The digest of ``root`` and of each element in it that shows text or has a ``src``,
    in document order."""
    elements, digests = list(_seen(root)), {}
    for el in reversed(elements):
        parts = (" ".join(c.split()) if isinstance(c, str) else digests.get(c) for c in el.children)
        shown = [part for part in parts if part not in (None, "")]
        if shown or "src" in el.attrs:
            content = repr((el.tag, sorted(el.attrs.items()), shown)).encode()
            digests[el] = int.from_bytes(blake2b(content, digest_size=8).digest(), "big", signed=True)
    return {el: digests[el] for el in elements if el in digests}


def page_blocks(url: str | None, html: str) -> Iterator[tuple]:
    """(block, parent, first): each distinct pair of a block and the block around it, and
    whether it is the block's first on the page.  One row without a block stands for the page."""
    yield None, None, True
    root = parse_html(html)
    digests, pairs, blocks = block_digests(root), set(), set()
    for el, block in digests.items():
        if el is root:
            continue
        pair = block, None if el.parent is root else digests[el.parent]
        if pair not in pairs:
            yield *pair, block not in blocks
            pairs.add(pair)
            blocks.add(block)


def shown_text(el: Element, left_out: Collection[Element] = ()) -> str:
    """The text a reader sees in an element, line by line, less that of some elements in it."""
    pieces: list[str] = []
    stack: list[Element | str] = [el]
    while stack:
        node = stack.pop()
        if isinstance(node, str):
            pieces.append(node)
        elif node.tag not in UNSEEN and node not in left_out:
            ends = ["\0"] if node.tag in LINES else []
            stack += [*ends, *reversed(node.children), *ends]
    lines = (" ".join(line.split()) for line in "".join(pieces).split("\0"))
    return "\n".join(line for line in lines if line)


def describe_blocks(html: str, blocks: Collection[int]) -> list[dict]:
    """Start tag and text of the first element of each given block on a page."""
    found: dict[int, Element] = {}
    for el, block in block_digests(parse_html(html)).items():
        if block in blocks:
            found.setdefault(block, el)
    return [{"block": block, "element": start_tag(el), "text": shown_text(el)} for block, el in found.items()]


def start_tag(el: Element) -> str:
    return f"<{' '.join([el.tag, *(f'{name}="{value}"' for name, value in el.attrs.items())])}>"


def text_without(html: str, blocks: Collection[int]) -> str:
    """The text of a page less the given blocks."""
    root = parse_html(html)
    return shown_text(root, {el for el, block in block_digests(root).items() if block in blocks})
