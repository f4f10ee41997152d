"""Extract the main text of web pages using composite text density (Sun, Song and Liao, 2011).

Each node is scored by characters per tag, penalised by its link density. The article is the node
whose children have the highest density sum. The minimum density on the path from that node to the
body is the page threshold, which determines which other blocks are included in the article and
which link lists inside it are excluded.

Density cannot distinguish user comments or cookie notices from prose, so blocks that the markup
identifies as boilerplate are removed first.
"""

import math
from collections import Counter
from collections.abc import Iterator
from itertools import takewhile

from pyspark.sql import DataFrame

from lakeferry.llm.documents import with_text_fields
from lakeferry.llm.furniture import (
    find_first_with_ancestors,
    headline,
    remove_boilerplate,
)
from lakeferry.llm.html_tree import (
    HEADINGS,
    TEXT,
    Node,
    add_counts,
    parse_blocks,
    path_to_body,
    prune_nodes,
)

# Prose elements, as opposed to layout containers.
_PROSE = HEADINGS | {TEXT, "blockquote", "dd", "dl", "li", "ol", "p", "pre", "ul"}
# Minimum fraction of the highest density sum for a distant block to be included in the article.
_RUNNER_UP_RATIO = 0.5
# Fraction of a node's density sum above which a single child is considered to dominate it.
_SINGLE_BLOCK_RATIO = 0.6


def extract_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Add the main ``text`` of each full HTML page and its length in code points, ``n_chars``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with a single space in document order. Null, empty and boilerplate-only pages produce an empty
    string. Malformed markup and arbitrarily deep nesting are supported.
    """

    def extract(page: bytes) -> tuple[str, int]:
        text = _main_text(page)
        return text, len(text)

    return with_text_fields(pages, lambda: extract, "text string, n_chars long", html)


def _main_text(html: bytes) -> str:
    nodes = remove_boilerplate(parse_blocks(html.decode("utf-8-sig", errors="replace")))
    _add_densities(nodes)
    densest = _find_densest_node(nodes)
    threshold = min(node.density for node in path_to_body(densest))
    content = _find_content_roots(nodes, densest, threshold)
    densest_path = set(path_to_body(densest)) if densest.density_sum else set()
    for node in nodes:
        should_keep = (
            node.density > threshold or node in densest_path or not _is_link_list(node)
        )
        if node.parent in content and should_keep:
            content.add(node)
    return " ".join(node.text for node in nodes if node.text and node in content)


def _find_densest_node(nodes: list[Node]) -> Node:
    """Return the node with the highest density sum, preferring the innermost on ties.

    A notice or teaser can outscore a very short article. If a single child dominates the node's
    sum, fall back to the block with the headline and some text, unless the node continues that text.
    """
    densest = max(reversed(nodes), key=lambda node: node.density_sum)
    title = headline(nodes)
    if not title or title.parent is nodes[0] or title.parent.runs == title.runs:
        return densest
    max_density = max(
        (node.density for node in nodes if node.parent is densest), default=0
    )
    between = nodes[nodes.index(title.parent) : nodes.index(densest)]
    is_adjacent = sum(node.tag == TEXT for node in between) == title.parent.runs
    is_continuation = is_adjacent and 2 * densest.links <= densest.runs
    return (
        densest
        if is_continuation or max_density <= _SINGLE_BLOCK_RATIO * densest.density_sum
        else title.parent
    )


def _add_densities(nodes: list[Node]) -> None:
    add_counts(nodes)
    # Assume at least one link character so the log base stays above 1 on pages without links.
    page_link_ratio = max(nodes[0].link_chars, 1) / max(nodes[0].chars, 1)
    for node in nodes:
        if node.chars:
            node.density = composite_density(node, page_link_ratio)
            if node.parent:
                node.parent.density_sum += node.density


def composite_density(node: Node, page_link_ratio: float) -> float:
    """Return characters per tag, scaled by a log factor that falls to 0 for link-only nodes."""
    chars, tags = node.chars, max(node.tags, 1)
    link_penalty = chars / max(chars - node.link_chars, 1) * node.link_chars
    base = math.log(link_penalty + page_link_ratio * chars + math.e)
    inverse_link_density = chars / max(node.link_chars, 1) * tags / max(node.links, 1)
    return chars / tags * math.log(inverse_link_density, base)


def _is_link_list(node: Node) -> bool:
    is_sentence = node.tag in (TEXT, "p", "li", "blockquote", *HEADINGS) or (
        node.tag in ("td", "th") and node.links == 1
    )
    return not is_sentence and 3 * node.link_chars > 2 * node.chars


def _find_content_roots(
    nodes: list[Node], densest: Node, threshold: float
) -> set[Node]:
    """Return the text container enclosing the densest node, plus related dense blocks."""
    title = headline(nodes)
    if articles := [node for node in path_to_body(densest) if node.tag == "article"]:
        h1_article = next(
            filter(find_first_with_ancestors(nodes, "h1").__contains__, articles), None
        )
        title_is_sibling = (
            title
            and title.parent is articles[0].parent
            and title.parent is not nodes[0]
        )
        return (
            {h1_article}
            if h1_article
            else {articles[0], *([title] if title_is_sibling else [])}
        )
    container = _find_text_container(densest, nodes)
    container_path = set(path_to_body(container))
    paragraph_counts = Counter(node.parent for node in nodes if node.tag == "p")

    def is_related_block(node: Node) -> bool:
        if node in container_path or not paragraph_counts[node] or _is_link_list(node):
            return False
        is_runner_up = (
            paragraph_counts[node] > 2
            and node.density_sum >= _RUNNER_UP_RATIO * densest.density_sum
        )
        return is_runner_up or (
            node.parent is container.parent and _is_same_template_part(node, container)
        )

    dense_nodes = prune_nodes(nodes, lambda node: node.density < threshold)
    roots = {
        container,
        *filter(is_related_block, dense_nodes),
        *_find_adjacent_prose(nodes, container),
    }
    return roots | {_find_lead_block(nodes, title)} if title else roots


def _find_lead_block(nodes: list[Node], title: Node) -> Node:
    """Return the headline's parent block if the text starts there, otherwise the headline."""
    following_nodes = nodes[nodes.index(title) + 1 :]
    next_tag = next(
        (
            node.tag
            for node in following_nodes
            if node.parent is title.parent and node.chars
        ),
        "",
    )
    has_lead = next_tag in ("figure", "p", "section") and title.parent is not nodes[0]
    return title.parent if has_lead else title


def _find_text_container(node: Node, nodes: list[Node]) -> Node:
    """Walk up the tree past prose elements and containers whose siblings are all prose."""
    container_counts = Counter(
        child.parent for child in nodes if child.chars and child.tag not in _PROSE
    )
    stop_nodes = (nodes[0], None)
    while node.tag in _PROSE or (
        node.parent not in stop_nodes and container_counts[node.parent] == 1
    ):
        node = node.parent
    return node


def _is_same_template_part(node: Node, other: Node) -> bool:
    """Return whether two blocks come from the same template component, based on tag and class."""
    css_class = node.attributes.get("class")
    same_tag_and_class = node.tag == other.tag and css_class == other.attributes.get(
        "class"
    )
    return same_tag_and_class and (
        node.tag == "section" or bool(css_class) and node.tags > 1
    )


def _find_adjacent_prose(nodes: list[Node], container: Node) -> Iterator[Node]:
    """Yield prose siblings adjacent to ``container``; only headings if its parent is the body."""
    allowed_tags = HEADINGS if container.parent is nodes[0] else _PROSE
    siblings = [
        node
        for node in nodes
        if node is container or node.parent is container.parent and node.chars
    ]
    index = siblings.index(container)
    for side in (reversed(siblings[:index]), siblings[index + 1 :]):
        yield from takewhile(
            lambda node: node.tag in allowed_tags and not _is_link_list(node), side
        )
