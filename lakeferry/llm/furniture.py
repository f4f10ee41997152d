"""Markup-based heuristics for removing page boilerplate that resembles article text."""

import re
from collections import Counter, defaultdict

from lakeferry.llm.html_tree import (
    HEADINGS,
    TEXT,
    Node,
    add_counts,
    is_hidden,
    path_to_body,
    prune_nodes,
)

# Tags, ARIA roles, and class or id keywords that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset({"aside", "dialog", "footer", "menu", "nav"})
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_WORD_START = r"(?<![a-z])(?<!has-)(?<!with-)(?<!no-)(?<!tag-)(?<!category-)"
_BOILERPLATE_WORDS = re.compile(
    rf"{_WORD_START}(?:ad|advert|advertisement|advertising|banner|breadcrumb|comment"
    r"|commentlist|consent|cookie|copyright|foot|footer|masthead|menu|nav|navbar|navigation"
    r"|newsletter|notice|popup|promo|related|replies|reply|share|sidebar|social|sponsor|sponsored"
    r"|subscribe)s?(?![a-z])|(?<!\S)side(?!\S)"
)
_HEADER_WORD = re.compile(rf"{_WORD_START}header(?![a-z])")
_NAMING_ATTRIBUTES = ("class", "id", "itemprop", "itemtype")
_CAMEL_CASE_BOUNDARY = re.compile(r"(?<=[a-z])(?=[A-Z])")

# Full-line labels for comment sections and ads, in four languages.
_COMMENTS_LABEL = re.compile(
    r"(?:\d+ |readers?'? )?(?:comments?|kommentare?|commentaires?|comentarios?)(?: \(\d+\))?:?"
)
_ADVERT_LABEL = re.compile(
    "advertisement|sponsored|anzeige|werbung|publicité|publicidad"
)

# Maximum length of an author or date line, and maximum number of text runs in an ad.
_MAX_BYLINE_CHARS = 40
_ADVERT_RUNS = 2


def remove_boilerplate(nodes: list[Node]) -> list[Node]:
    """Return ``nodes`` without marked boilerplate or reader comments."""
    nodes = _remove_marked_boilerplate(nodes)
    nodes = prune_nodes(
        nodes,
        (
            _find_trailing_articles(nodes) | _find_comment_and_ad_blocks(nodes)
        ).__contains__,
    )
    add_counts(nodes)
    threads = _find_comment_threads(nodes)
    return prune_nodes(nodes, threads.__contains__)


def headline(nodes: list[Node]) -> Node | None:
    """Return the first heading that matches more than half of the page title, if any."""
    title = nodes[0].attributes.get("title", "")
    heading_runs = (node for node in nodes if node.text and node.parent.tag in HEADINGS)
    matches = (
        run for run in heading_runs if 2 * run.chars > len(title) and run.text in title
    )
    return next((run.parent for run in matches), None)


def find_first_with_ancestors(nodes: list[Node], tag: str) -> set[Node]:
    """Return the first ``tag`` element and its ancestors, or an empty set if there is none."""
    return set(path_to_body(next((node for node in nodes if node.tag == tag), None)))


def _find_trailing_articles(nodes: list[Node]) -> set[Node]:
    """Find nested articles after the outer article's paragraphs, the HTML idiom for comments."""
    enclosing_articles = {nodes[0]: None}
    paragraph_counts = Counter()
    trailing_articles = set()
    for node in nodes[1:]:
        outer_article = enclosing_articles[node.parent]
        enclosing_articles[node] = node if node.tag == "article" else outer_article
        if node.tag == "p":
            paragraph_counts[outer_article] += 1
        elif (
            node.tag == "article"
            and outer_article
            and paragraph_counts[outer_article] > 1
        ):
            trailing_articles.add(node)
    return trailing_articles - find_first_with_ancestors(nodes, "h1")


def _first_text_runs(nodes: list[Node]) -> dict[Node, Node]:
    """Map each block to its first text run."""
    first_runs = {}
    for node in reversed(nodes[1:]):
        if node.text or node in first_runs:
            first_runs[node.parent] = first_runs.get(node, node)
    return first_runs


def _find_comment_and_ad_blocks(nodes: list[Node]) -> set[Node]:
    """Find blocks whose ARIA label or first line identifies them as comments or an ad."""

    def has_comment_or_ad_label(node: Node, first_run: Node) -> bool:
        label = node.attributes.get("aria-label", first_run.text)
        if node.tag not in ("div", "section", "p") or len(label) > _MAX_BYLINE_CHARS:
            return False
        is_ad = node.runs <= _ADVERT_RUNS and _ADVERT_LABEL.fullmatch(label.lower())
        return bool(is_ad or _COMMENTS_LABEL.fullmatch(label.lower()))

    blocks = {
        node
        for node, run in _first_text_runs(nodes).items()
        if has_comment_or_ad_label(node, run)
    }
    return (
        blocks
        - find_first_with_ancestors(nodes, "h1")
        - find_first_with_ancestors(nodes, "p")
    )


def _find_comment_threads(nodes: list[Node]) -> set[Node]:
    """Find blocks after the article text that consist mostly of records starting with a byline."""
    first_runs = _first_text_runs(nodes)
    title = headline(nodes)
    last_paragraph_pos = {}
    records_by_parent = defaultdict(list)
    for position, node in enumerate(nodes[nodes.index(title) if title else 0 :]):
        if node.tag == "p":
            last_paragraph_pos[node.parent] = position
        elif (
            last_paragraph_pos
            and node.runs > 1
            and _is_comment_record(node, first_runs[node])
        ):
            records_by_parent[node.parent].append((position, node.chars))

    content_ancestors = set(path_to_body(title or next(iter(last_paragraph_pos), None)))
    return {
        thread
        for thread, records in records_by_parent.items()
        if len(records) > 1
        and 2 * sum(chars for _, chars in records) > thread.chars
        and thread not in content_ancestors
        and (
            thread.parent is nodes[0]
            or last_paragraph_pos.get(thread.parent, 0) < records[0][0]
        )
    }


def _is_comment_record(node: Node, first_run: Node) -> bool:
    is_prose = (
        first_run.parent.tag in ("p", "td", "th", "dt", *HEADINGS)
        and not first_run.links
    )
    return (
        node.tag in ("article", "div", "li")
        and first_run.chars <= _MAX_BYLINE_CHARS
        and not is_prose
    )


def _remove_marked_boilerplate(nodes: list[Node]) -> list[Node]:
    add_counts(nodes)
    body = nodes[0]
    main_path, heading_path, lead_path = (
        find_first_with_ancestors(nodes, tag) for tag in ("main", "h1", "p")
    )
    first_runs, article_nodes = _first_text_runs(nodes), set()
    for node in nodes:
        if node.tag in ("article", "main") or node.parent in article_nodes:
            article_nodes.add(node)
    article_nodes = article_nodes or _find_content_headers(nodes)

    def wraps_article(node: Node, names: str) -> bool:
        """Detect page-wide wrappers: some sites use a form or a class such as ``sidebar-left``."""
        text_ratio = (node.chars - node.link_chars) / max(
            body.chars - body.link_chars, 1
        )
        if node in main_path or node in heading_path:
            return node in main_path or text_ratio > 0.5
        # Comments can make up almost the entire page, but do not contain its first paragraph.
        is_comment_section = "comment" in names and lead_path and node not in lead_path
        return (
            text_ratio > 0.95 and node.tags - node.links > 2 and not is_comment_section
        )

    def is_boilerplate(node: Node) -> bool:
        role = node.attributes.get("role")
        if (
            node.tag in _BOILERPLATE_TAGS
            or role in _BOILERPLATE_ROLES
            or is_hidden(node.attributes)
        ):
            return True
        names = (
            _get_block_names(node, first_runs.get(node, node))
            if node.attributes
            else ""
        )
        is_header = node not in article_nodes and (
            node.tag == "header" or _HEADER_WORD.search(names)
        )
        is_marked = is_header or node.tag == "form" or _BOILERPLATE_WORDS.search(names)
        return bool(is_marked) and not wraps_article(node, names)

    return prune_nodes(nodes, lambda node: node.tag != TEXT and is_boilerplate(node))


def _get_block_names(node: Node, first_run: Node) -> str:
    """Return a block's normalised naming attributes, ignoring an id that is its heading's slug."""
    names = [node.attributes.get(name, "") for name in _NAMING_ATTRIBUTES]
    if node.tag in ("section", *HEADINGS) and first_run.parent.tag in HEADINGS:
        slug = "-".join(re.findall(r"\w+", first_run.text.lower()))
        if "-" in slug and node.attributes.get("id") == slug:
            names.remove(slug)
    return _CAMEL_CASE_BOUNDARY.sub("-", " ".join(names)).lower()


def _find_content_headers(nodes: list[Node]) -> set[Node]:
    """Find the blocks around the page's only ``h1`` headline, except top-level blocks and menus."""
    title = headline(nodes)
    if [node for node in nodes if node.tag == "h1"] != [title]:
        return set()
    return {
        node
        for node in path_to_body(title)
        if node.parent is not nodes[0] and node.links < 3
    }
