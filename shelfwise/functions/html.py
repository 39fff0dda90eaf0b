"""A forgiving HTML tree for extraction tasks.

Crawled pages are often not well-formed (unclosed ``p`` and ``b``, markup-like
text inside scripts, truncated bodies), so an XML parser is no use.  This
builds a light element tree with the standard library's tokenizer and the
few tree-construction rules the selectors need:

* void elements (``img``, ``br``, ...) never hold children;
* a block-level start tag closes an open ``p``; ``li``, ``dt``/``dd``,
  ``option`` and table cells close their open siblings;
* an end tag closes up to the nearest open element of that name and is
  ignored when none is open;
* ``script`` and ``style`` content is text, never markup.

Text nodes keep their white space, as XPath ``text()`` does.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from html.parser import HTMLParser

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
CLOSES_P = frozenset(
    "address article aside blockquote details dialog div dl fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr main menu nav ol p pre section "
    "table ul li dd dt".split())
P_SCOPE_BARRIERS = frozenset("html table td th caption button object template".split())
# Start tag -> (open tags it closes, tags that stop the search).
SIBLING_CLOSE = {
    "li": ({"li"}, {"ul", "ol", "table"}),
    "dt": ({"dt", "dd"}, {"dl", "table"}),
    "dd": ({"dt", "dd"}, {"dl", "table"}),
    "option": ({"option"}, {"select", "datalist"}),
    "tr": ({"tr", "td", "th"}, {"table", "tbody", "thead", "tfoot"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
}


class Element:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag: str, attrs: dict[str, str], parent: Element | None):
        self.tag = tag
        self.attrs = attrs
        self.children: list[Element | str] = []
        self.parent = parent

    def get(self, name: str) -> str | None:
        return self.attrs.get(name)

    @property
    def classes(self) -> list[str]:
        return (self.attrs.get("class") or "").split()

    def has_class(self, token: str) -> bool:
        return token in self.classes

    def iter(self) -> Iterator[Element]:
        """Descendant elements in document order (not including self)."""
        stack = [c for c in reversed(self.children) if isinstance(c, Element)]
        while stack:
            el = stack.pop()
            yield el
            stack.extend(c for c in reversed(el.children) if isinstance(c, Element))

    def find_all(self, tag: str | None = None,
                 pred: Callable[[Element], bool] | None = None) -> Iterator[Element]:
        for el in self.iter():
            if (tag is None or el.tag == tag) and (pred is None or pred(el)):
                yield el

    def find(self, tag: str | None = None,
             pred: Callable[[Element], bool] | None = None) -> Element | None:
        return next(self.find_all(tag, pred), None)

    def ancestors(self) -> Iterator[Element]:
        """The elements around this one, from the inside out."""
        el = self.parent
        while el is not None:
            yield el
            el = el.parent

    def child_elements(self, tag: str | None = None) -> list[Element]:
        return [c for c in self.children
                if isinstance(c, Element) and (tag is None or c.tag == tag)]

    def texts(self) -> list[str]:
        """Direct text children, like XPath ``text()``."""
        return [c for c in self.children if isinstance(c, str)]

    def text(self) -> str:
        """All descendant text, concatenated in document order."""
        out: list[str] = []
        stack: list[Element | str] = list(reversed(self.children))
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                out.append(node)
            else:
                stack.extend(reversed(node.children))
        return "".join(out)


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("#document", {}, None)
        self.stack: list[Element] = [self.root]

    def _pop_to(self, index: int) -> None:
        del self.stack[index:]

    def _close_p(self) -> None:
        for i in range(len(self.stack) - 1, 0, -1):
            tag = self.stack[i].tag
            if tag == "p":
                self._pop_to(i)
                return
            if tag in P_SCOPE_BARRIERS:
                return

    def _close_siblings(self, tag: str) -> None:
        closes, barriers = SIBLING_CLOSE[tag]
        for i in range(len(self.stack) - 1, 0, -1):
            open_tag = self.stack[i].tag
            if open_tag in closes:
                self._pop_to(i)
                return
            if open_tag in barriers:
                return

    def handle_starttag(self, tag, attrs):
        if tag in CLOSES_P:
            self._close_p()
        if tag in SIBLING_CLOSE:
            self._close_siblings(tag)
        values: dict[str, str] = {}
        for name, value in attrs:
            values.setdefault(name, "" if value is None else value)
        parent = self.stack[-1]
        el = Element(tag, values, parent)
        parent.children.append(el)
        if tag not in VOID:
            self.stack.append(el)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID and self.stack[-1].tag == tag:
            self.stack.pop()

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                self._pop_to(i)
                return

    def parse_marked_section(self, i, report=1):
        # Browsers read <![anything]> as a comment; the tokenizer fails on words it does not know.
        return self.parse_bogus_comment(i)

    def handle_data(self, data):
        children = self.stack[-1].children
        if children and isinstance(children[-1], str):
            children[-1] += data
        else:
            children.append(data)


def parse_html(html: str) -> Element:
    """Parse a page into its document element tree (never raises on bad markup)."""
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.root


def by_id(root: Element, element_id: str) -> Element | None:
    return root.find(pred=lambda e: e.get("id") == element_id)
