"""Parse possibly malformed HTML into a flattened tree of block elements and text runs."""

import re
from collections import defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser

# Labels an element as "keep" or "drop" for training. Descendants inherit it unless overridden.
LABEL_ATTRIBUTE = "data-extract"
TEXT_TAG = "#text"

# HTML elements grouped by their effect on the text: void elements, inline elements, and elements
# skipped because they hold code, controls or fallback content rather than prose.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark nobr picture q "
    "ruby s samp small span strike strong sub sup time tt u var".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas datalist iframe label noembed noframes noscript object rp rt script "
    "select style svg template textarea title video".split()
)
HEADING_TAGS = frozenset(f"h{level}" for level in range(1, 7))
# Open elements that a start tag implicitly closes. Every block also closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    **dict.fromkeys(["dt", "dd"], {"dt", "dd"}),
    **dict.fromkeys(["td", "th"], {"td", "th"}),
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(HEADING_TAGS, HEADING_TAGS),
}
_NAMING_ATTRIBUTES = ("class", "id", "role", "itemprop", "aria-label")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass
class Node:
    """A block element, or a text run if ``tag`` is ``TEXT_TAG``, indexed in document order.

    Attributes:
        parent: Index of the enclosing element. Node 0 is the page root and is its own parent.
        size: Number of nodes in the subtree, stored contiguously starting with this node.
        names: Values of the class, id and similar attributes. A text run inherits those of the
            inline element that fully contains it, if any.
        label: "keep" or "drop" as set by the nearest ``LABEL_ATTRIBUTE``, if any.
    """

    tag: str
    parent: int
    size: int = 1
    names: str = ""
    label: str | None = None
    text: str = ""
    link_chars: int = 0
    n_controls: int = 0


@dataclass
class Page:
    """The title and nodes of a parsed page. Elements without text are omitted."""

    title: str
    nodes: list[Node]


def parse(html: str) -> Page:
    """Parse any text as HTML, tolerating unclosed, misnested and unmatched tags."""
    builder = _DomBuilder()
    builder.feed(html)
    builder.close()
    return Page(" ".join(builder.title.split()), builder.nodes)


@dataclass
class _OpenElement:
    """An element that has not been closed yet, and the state its children inherit."""

    tag: str
    node: int
    in_link: bool
    unread: bool
    inline_names: str = ""


class _DomBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.title = ""
        self.nodes = [Node("#page", 0)]
        self._open = [_OpenElement("#page", 0, False, False)]
        self._depths_by_tag = defaultdict(list)
        self._run = []
        self._run_names = set()
        self._link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("input", "button", "select", "textarea"):
            self.nodes[self._open[-1].node].n_controls += 1
        if tag in ("br", "hr") and not self._open[-1].unread:
            self._end_run()
        if tag in _VOID_TAGS or tag == "head":
            return
        is_block = tag not in _INLINE_TAGS and tag not in _SKIPPED_TAGS
        if is_block:
            self._end_implied(tag)
        attributes, parent = dict(attrs), self._open[-1]
        is_hidden = "hidden" in attributes or _INVISIBLE_STYLE.search(
            attributes.get("style") or ""
        )
        is_skipped = parent.unread or tag in _SKIPPED_TAGS or bool(is_hidden)
        node_index = parent.node
        names = " ".join(filter(None, map(attributes.get, _NAMING_ATTRIBUTES)))
        if is_block and not is_skipped:
            self._end_run()
            node_index = len(self.nodes)
            label = attributes.get(LABEL_ATTRIBUTE) or self.nodes[parent.node].label
            self.nodes.append(Node(tag, parent.node, names=names, label=label))
        in_link = parent.in_link or (tag == "a" and "href" in attributes)
        self._depths_by_tag[tag].append(len(self._open))
        self._depths_by_tag["#inline" if tag in _INLINE_TAGS else "#other"].append(
            len(self._open)
        )
        inline_names = "" if is_block else parent.inline_names or names
        self._open.append(
            _OpenElement(tag, node_index, in_link, is_skipped, inline_names)
        )

    def handle_endtag(self, tag: str) -> None:
        depth = self._innermost(tag)
        # An inline element cannot close the blocks that were opened inside it.
        if depth > (self._innermost("#other") if tag in _INLINE_TAGS else 0):
            self._close_from(depth)
        elif tag in ("p", "br"):
            self._end_run()

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if element.tag == "title":
            self.title += data
        if not element.unread:
            self._run.append(data)
            if stripped := data.strip():
                self._run_names.add(element.inline_names)
                self._link_chars += len(stripped) * element.in_link

    def close(self) -> None:
        super().close()
        self._close_from(1)
        self._end_run()
        self.nodes[0].size = len(self.nodes)

    def _innermost(self, tag: str) -> int:
        depths = self._depths_by_tag.get(tag)
        return depths[-1] if depths else 0

    def _end_implied(self, tag: str) -> None:
        tags_to_close = {"p", *_IMPLIED_END_TAGS.get(tag, ())}
        while self._open[depth := self._innermost("#other")].tag in tags_to_close:
            self._close_from(depth)

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            element = self._open[-1]
            if element.node != self._open[-2].node:
                self._end_run()
                node = self.nodes[element.node]
                node.size = len(self.nodes) - element.node
                if node.size == 1:
                    self.nodes[node.parent].n_controls += self.nodes.pop().n_controls
            self._open.pop()
            self._depths_by_tag[element.tag].pop()
            self._depths_by_tag[
                "#inline" if element.tag in _INLINE_TAGS else "#other"
            ].pop()

    def _end_run(self) -> None:
        if text := " ".join("".join(self._run).split()):
            parent = self._open[-1].node
            label = self.nodes[parent].label
            link_chars = min(self._link_chars, len(text))
            names = self._run_names.pop() if len(self._run_names) == 1 else ""
            self.nodes.append(Node(TEXT_TAG, parent, 1, names, label, text, link_chars))
        self._run, self._run_names, self._link_chars = [], set(), 0
