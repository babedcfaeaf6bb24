"""Per-page extraction of meeting elements from agenda HTML.

This is the one piece of row-level Python in the library: a lenient tree
built with the standard library's ``html.parser`` and two lookups on it.
Spark runs it per partition through Arrow batches (see
``operators.pages.html_records``); it never sees more than one page at a time.

Rules:

* an element is a meeting when its class attribute holds the container
  token; meetings are returned in document order;
* a field is the first descendant whose class holds the field token;
* a field's value is its text when the element has exactly one child node: the
  text itself, or one element (``<strong>``, say) that holds nothing but text;
  ``None`` when the element is empty, has several children (text split by
  ``<br>``, a comment beside the text) or nests more deeply;
* text inside ``<script>`` and ``<style>`` is not markup; entities are
  decoded; values are not trimmed;
* unclosed elements stay open until an ancestor closes; end tags with no
  open element are ignored, and a body that cannot be read gives no records.
"""

from __future__ import annotations

from html.parser import HTMLParser

# Elements that never have content.
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)


class _Node:
    """An element. It does not know its parent, so a tree holds no cycle and is freed as soon as its page is done."""

    __slots__ = ("tag", "classes", "children")

    def __init__(self, tag: str, classes: frozenset):
        self.tag = tag
        self.classes = classes
        self.children: list = []


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open = [_Node("#root", frozenset())]
        self.containers: list[_Node] = []
        self.container_class = ""

    def _element(self, tag, attrs) -> _Node:
        classes: frozenset = frozenset()
        for name, value in attrs:
            if name == "class" and value:
                classes = frozenset(value.split())
                break
        node = _Node(tag, classes)
        self.open[-1].children.append(node)
        if self.container_class in classes:
            self.containers.append(node)
        return node

    def handle_starttag(self, tag, attrs):
        node = self._element(tag, attrs)
        if tag not in VOID_ELEMENTS:
            self.open.append(node)

    def handle_startendtag(self, tag, attrs):
        self._element(tag, attrs)

    def handle_endtag(self, tag):
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag == tag:
                del self.open[depth:]
                break

    def _text(self, data: str):
        children = self.open[-1].children
        if children and isinstance(children[-1], str):
            children[-1] += data
        else:
            children.append(data)

    def handle_data(self, data):
        self._text(data)

    def handle_comment(self, data):
        self.open[-1].children.append(_Comment(data))


class _Comment(str):
    """A comment counts as a child node but is never merged with text."""


def _single_text(node: _Node) -> str | None:
    for _ in range(2):
        if len(node.children) != 1 or isinstance(node.children[0], _Comment):
            return None
        if isinstance(node.children[0], str):
            return node.children[0]
        node = node.children[0]
    return None


def _first_with_class(node: _Node, token: str) -> _Node | None:
    stack = list(reversed(node.children))
    while stack:
        child = stack.pop()
        if isinstance(child, str):
            continue
        if token in child.classes:
            return child
        stack.extend(reversed(child.children))
    return None


def extract_records(html: str | None, container: str, fields: tuple[str, ...]) -> list[dict]:
    """One dict per container element: field class -> text (or None).

    A field class is a key only when an element carrying it was found.
    """
    if not html:
        return []
    builder = _TreeBuilder()
    builder.container_class = container
    try:
        builder.feed(html)
        builder.close()
    except Exception:
        return []
    records = []
    for item in builder.containers:
        found = {}
        for token in fields:
            node = _first_with_class(item, token)
            if node is not None:
                found[token] = _single_text(node)
        records.append(found)
    return records
