"""Build a tree of block elements from the events of Python's HTML parser.

Inline markup does not split text, so it creates no nodes. Each text run between two block
boundaries becomes a single leaf that records how many links it contains.
"""

import re
from collections import Counter
from collections.abc import Callable, Iterator
from html.parser import HTMLParser

TEXT = "#text"
HEADINGS = frozenset({"h1", "h2", "h3", "h4", "h5", "h6"})

# Standard HTML elements: inline, void (no end tag), and non-content (not rendered as body text).
# An opaque element can only be closed by its own end tag.
_INLINE = frozenset(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr picture
    q rp rt ruby s samp small span strike strong sub sup time tt u var""".split()
)
_VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_OPAQUE_TAGS = frozenset(
    "iframe noembed noframes noscript script style template textarea title".split()
)
_NON_CONTENT_TAGS = _OPAQUE_TAGS | frozenset(
    "audio button canvas datalist object select svg video".split()
)
# Maps a start tag to the open elements it implicitly closes, since their end tags are optional.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "tbody": {"td", "th", "tr", "thead", "tbody"},
    "tfoot": {"td", "th", "tr", "thead", "tbody"},
}
_HUGE_REFERENCE = re.compile("&#[0-9]{1000,}")
_MARKUP_START = re.compile("<[A-Za-z/!?]")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class Node:
    """A block element or text run. Its counts include all descendants."""

    def __init__(
        self, tag: str, parent: "Node | None", attributes: dict | None = None
    ) -> None:
        self.tag = tag
        self.parent = parent
        self.attributes = attributes or {}
        self.text = ""
        self.chars = self.link_chars = self.tags = self.links = 0
        self.runs = int(tag == TEXT)
        self.density = self.density_sum = 0.0


def parse_blocks(html: str) -> list[Node]:
    """Parse a page into nodes in document order. Accepts any text, including malformed HTML.

    The first node is the body, which stores the page title in its ``title`` attribute.
    """
    builder = _TreeBuilder()
    # The parser rejects two constructs that browsers treat as a comment and an unknown character.
    builder.feed(_HUGE_REFERENCE.sub("&#0", html.replace("<![", "<! [")))
    builder.close()
    return builder.nodes


def is_hidden(attributes: dict[str, str]) -> bool:
    """Return whether these attributes hide an element."""
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE.search(attributes.get("style", "")))
    )


def path_to_body(node: Node | None) -> Iterator[Node]:
    """Yield the node followed by its ancestors."""
    while node:
        yield node
        node = node.parent


def prune_nodes(nodes: list[Node], should_remove: Callable[[Node], bool]) -> list[Node]:
    """Remove nodes matching ``should_remove`` and their subtrees. The body is always retained."""
    retained = {nodes[0]: None}
    for node in nodes[1:]:
        if node.parent in retained and not should_remove(node):
            retained[node] = None
    return list(retained)


def add_counts(nodes: list[Node]) -> None:
    """Recompute each block's counts in place by summing over its descendants in ``nodes``."""
    for node in nodes:
        if node.tag != TEXT:
            node.chars = node.link_chars = node.tags = node.links = node.runs = 0
    parents_with_text = set()
    for node in reversed(nodes[1:]):
        parent = node.parent
        parent.chars += node.chars
        parent.link_chars += node.link_chars
        parent.links += node.links
        parent.runs += node.runs
        # Text runs are not tags, but each additional run implies a break, which counts as one.
        parent.tags += node.tags + (node.tag != TEXT or parent in parents_with_text)
        if node.tag == TEXT:
            parents_with_text.add(parent)


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.nodes = [Node("body", None)]
        self._open = self.nodes[:]
        self._open_tags = Counter()
        self._unseen: list[str] = []
        self._unseen_tags = Counter()
        self._run: list[str] = []
        self._in_link = False
        self._links = self._link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "head", "body") or (self._unseen and tag in _VOID):
            return
        attributes = {name: value or "" for name, value in attrs}
        if (
            self._unseen
            or tag in _NON_CONTENT_TAGS
            or (tag in _INLINE and is_hidden(attributes))
        ):
            self._unseen.append(tag)
            self._unseen_tags[tag] += 1
        elif tag == "a":
            self._in_link = "href" in attributes
            self._links += self._in_link
        elif tag in ("br", "hr"):
            self._end_run()
        elif self._is_block(tag):
            self._end_run()
            while self._open[-1].tag == "p" or self._open[
                -1
            ].tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._end_block()
            node = Node(tag, self._open[-1], attributes)
            self.nodes.append(node)
            self._open.append(node)
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self._unseen_tags[tag]:
            while self._end_unseen() != tag:
                pass
        elif self._unseen and any(map(self._unseen_tags.get, _OPAQUE_TAGS)):
            return
        elif tag == "a":
            self._in_link = False
        elif self._open_tags[tag]:
            # An unclosed control is implicitly closed with its enclosing block.
            while self._unseen:
                self._end_unseen()
            self._end_run()
            while self._end_block() != tag:
                pass
        elif tag in ("p", "br"):
            self._end_run()

    def handle_data(self, data: str) -> None:
        if self._unseen == ["title"]:
            self.nodes[0].attributes.setdefault("title", " ".join(data.split()))
        elif not self._unseen:
            self._run.append(data)
            if self._in_link:
                self._link_chars += len(" ".join(data.split()))

    def close(self) -> None:
        # If the page is truncated inside a tag or comment, do not emit the remainder as text.
        if _MARKUP_START.match(self.rawdata):
            self.reset()
        super().close()
        self._end_run()

    def _is_block(self, tag: str) -> bool:
        """Return whether ``tag`` is a block. Custom (hyphenated) tags are inline in a paragraph."""
        is_inline = tag in _INLINE or ("-" in tag and self._open[-1].tag == "p")
        return not is_inline and tag not in _VOID

    def _end_block(self) -> str:
        tag = self._open.pop().tag
        self._open_tags[tag] -= 1
        return tag

    def _end_unseen(self) -> str:
        tag = self._unseen.pop()
        self._unseen_tags[tag] -= 1
        return tag

    def _end_run(self) -> None:
        if text := " ".join("".join(self._run).split()):
            run = Node(TEXT, self._open[-1])
            run.text, run.chars, run.link_chars = text, len(text), self._link_chars
            run.tags = run.links = max(self._links, self._link_chars > 0)
            self.nodes.append(run)
        self._run, self._links, self._link_chars = [], 0, 0
