"""Tests for main text extraction on synthetic pages with known article text."""

import html
import math
import random
import re

import pyarrow.parquet as pq
import pytest

from lakeferry.llm.html_tree import Node
from lakeferry.llm.main_text import composite_density, extract_main_text
from lakeferry.llm.queries import page_main_texts
from tests.llm.layouts import random_page
from tests.llm.samples import LONG_TEXT, prose, with_extra_columns
from tests.support import to_multiset, collect_multiset

A, B, C, REMARK = (prose(seed, count) for seed, count in enumerate([60, 45, 70, 25]))
LINKS = "".join(
    f'<li><a href="/{word}">{word}</a></li>' for word in prose(9, 8).split()
)
MENU = f"<div><ul>{LINKS}</ul></div>"
ARTICLE_HTML = f"<h1>Title</h1><p>{A}</p><p>Short.</p><p>{B}</p>"
ARTICLE_TEXT = f"Title {A} Short. {B}"
COMMENTS_HTML = f'<div><div><a href="/u">ann</a></div><p>{REMARK}</p></div>' * 3

PAGES = {
    "marked furniture": (
        f"<header><h1>Site</h1>{REMARK}</header><nav>{MENU}</nav><div id=cookieBar>{C}</div>"
        f"<main><article>{ARTICLE_HTML}<div class='ad-slot'>{REMARK}</div><form>{REMARK}</form>"
        f"<footer>{REMARK}</footer></article><section id=comments>"
        + f"<article><p>{C}</p><p>{C}</p></article>" * 30
        + f"</section></main><aside>{C}</aside><footer>{C}</footer>",
        ARTICLE_TEXT,
    ),
    "nothing marked": (
        f"{MENU}<div>We use biscuits, as all our neighbours do. <a href=/ok>Fine</a></div>"
        f"<div><div>{ARTICLE_HTML}</div>{MENU}</div><div>{COMMENTS_HTML}</div><div>(c) {prose(5, 12)}</div>",
        ARTICLE_TEXT,
    ),
    "unmarked remarks beside the article": (
        f"{MENU}<div>{ARTICLE_HTML}</div><div>{COMMENTS_HTML}</div><p>(c) {prose(5, 12)}</p>",
        ARTICLE_TEXT,
    ),
    "table layout": (
        f"<table><tr><td><ul>{LINKS}</ul><td>{A}<br><br>{B}<br>End.<tr><td>(c) Someone</table>",
        f"{A} {B} End.",
    ),
    "heading beside the text": (
        f"{MENU}<div><h1>Title</h1><div><p>{A}<p>Short.<p>{B}</div></div>",
        ARTICLE_TEXT,
    ),
    "byline in a block of its own": (
        f"<title>Title</title>{MENU}<div><div><h1>Title</h1><div>by Ann</div></div>"
        f"<div><p>{A}<p>Short.</div></div>",
        f"Title {A} Short.",
    ),
    "steps that look like remarks": (
        f"<title>Title</title>{MENU}<div><h1>Title</h1><p>{A}"
        f"<ol><li>First<br>{B}<li>Then<br>{C}</ol><p>End.</div>",
        f"Title {A} First {B} Then {C} End.",
    ),
    "article in two parts": (
        f"{MENU}<div><div class=part>{ARTICLE_HTML}<p>{C}</div>{MENU}"
        f"<div class=part><p>{REMARK}<p>End.</div></div>",
        f"{ARTICLE_TEXT} {C} {REMARK} End.",
    ),
    "link list inside": (
        f"{MENU}<div>{ARTICLE_HTML}<ul>{LINKS}</ul></div>",
        ARTICLE_TEXT,
    ),
    "more links than text": (f"<div><p>Short.</p><ul>{LINKS * 9}</ul></div>", "Short."),
    "dominant list": (
        f"{MENU}<div><p>Intro.</p><ul><li>{A}<li>{B}<li>{C}</ul><p>End.</p></div>",
        f"Intro. {A} {B} {C} End.",
    ),
    "wrappers with misleading names": (
        f"<form>{MENU}<div class='sidebar-left'>{ARTICLE_HTML}</div><div class=sidebar>{C}</div></form>",
        ARTICLE_TEXT,
    ),
    "inline markup and references": (
        "<title>No</title><style>p{}</style><script>x='<p>no</p>'</script><!-- <p>no</p> -->"
        "<article><p>\n un<b>bro</b>ken &amp;amp; <a href=/>linked</a>,&nbsp;&#233;&#x1F600;\t</p>"
        "<p hidden>no</p><p>1 &lt; 2<br>next<svg><text>no</text></svg></article>",
        "unbroken &amp; linked, é😀 1 < 2 next",
    ),
    "hidden words within a line": (
        "<article><p>one <span hidden>no <span>no</span> no</span>two<i aria-hidden=true>no</i>"
        " <a href=/ style='display: none'>no<br>no</a>three<span hidden>no</p>four</article>",
        "one two three four",
    ),
    "controls that are never closed": (
        f"<div><button>Menu<div>Open</div></div><div><video>No video</div><div>{ARTICLE_HTML}</div>",
        ARTICLE_TEXT,
    ),
    "end tags within a template": (
        f"<div>{ARTICLE_HTML}<template></div>no</template><noscript></div>no</noscript><p>End.</div>",
        f"{ARTICLE_TEXT} End.",
    ),
    "a long remark as an article within the article": (
        f"<article>{ARTICLE_HTML}<section><article>{f'<p>{C}</p>' * 5}</article></section></article>",
        ARTICLE_TEXT,
    ),
    "an article that only wraps the article": (
        f"<article><h1>Title</h1><article><p>{A}<p>Short.<p>{B}</article></article>",
        ARTICLE_TEXT,
    ),
    "remarks marked by microdata": (
        f"<div>{ARTICLE_HTML}</div><div itemprop=comment>{f'<p>{C}</p>' * 5}</div>",
        ARTICLE_TEXT,
    ),
    "topics as class names": (
        f"<article class='tag-cookies category-social'>{ARTICLE_HTML}</article>"
        f"<div id=comments>{f'<p>{C}</p>' * 5}</div>",
        ARTICLE_TEXT,
    ),
    "a misleading name around the main element": (
        f"<div class=content-sidebar-wrap><main>{ARTICLE_HTML}</main></div>"
        f"<div id=comments>{f'<p>{C}</p>' * 5}</div>",
        ARTICLE_TEXT,
    ),
    "marked remarks that dwarf the article": (
        f"<article>{ARTICLE_HTML}</article><div id=comments>{f'<div><p>{C}</p></div>' * 100}</div>",
        ARTICLE_TEXT,
    ),
    "headline in a header of the text": (
        f"<title>Title</title>{MENU}<div><header><h1>Title</h1></header>"
        f"<div><p>{A}<p>Short.<p>{B}</div></div>",
        ARTICLE_TEXT,
    ),
    "the site's name in a header with a menu": (
        f"<title>Site</title><div><header><h1>Site</h1><p>{REMARK}</p>{MENU}</header>"
        f"<div><h2>Title</h2><p>{A}<p>Short.<p>{B}</div></div>",
        ARTICLE_TEXT,
    ),
    "headline before the article element": (
        f"<title>Title</title><main><h1>Title</h1><article><p>{A}<p>Short.<p>{B}</article></main>",
        ARTICLE_TEXT,
    ),
    "a sparse last section": (
        f"<title>Title</title>{MENU}<div><h1>Title</h1><section><p>{A}<p>Short.<p>{B}</section>"
        "<section><ul><li>one<li>two</ul></section></div>",
        f"{ARTICLE_TEXT} one two",
    ),
    "a quotation that outweighs its text": (
        f"<title>Title</title>{MENU}<div><h1>Title</h1><figure><p>{A}<p>Short.<p>{B}</figure>"
        "<table><tr><td>1<td>2</table><p>End.</div>",
        f"{ARTICLE_TEXT} 1 2 End.",
    ),
    "anchors that spell out headings": (
        f"<article>{ARTICLE_HTML}<section id=related-work><h2>Related work</h2><p>{C}</section>"
        "<h2 id=social-history>Social history</h2></article>",
        f"{ARTICLE_TEXT} Related work {C} Social history",
    ),
    "short names": (
        f"{MENU}<div>{ARTICLE_HTML}<ol class=commentlist><li>{C}</ol><p class=copyright>Ours</div>"
        f"<div id=side>{f'<p>{C}</p>' * 3}</div><div class=foot>{REMARK}</div>",
        ARTICLE_TEXT,
    ),
    "remarks and adverts that announce themselves": (
        f"<div>{ARTICLE_HTML}<div><div>Advertisement</div>{REMARK}</div><p aria-label=Sponsored>{REMARK}"
        f"</div><div><h3>3 Comments</h3>{f'<p>{C}</p>' * 3}</div>",
        ARTICLE_TEXT,
    ),
    "a page's own elements": ("<p>un<x-term>bro</x-term>ken</br>line", "unbroken line"),
    "only furniture": (f"<nav>{MENU}</nav>{MENU}<footer>{REMARK}</footer>", ""),
    "no markup": ("just  words", "just words"),
    "broken markup": (
        "</div></p><![odd[ x ]]><p>still <i>here</span></b><div",
        "still here",
    ),
    "deep nesting": ("<div>" * 20_000 + A, A),
    "unclosed blocks": ("<div><p>x</p>" * 50, " ".join("x" * 50)),
    "huge character number": (f"a&#{'9' * 5000};", "a\N{REPLACEMENT CHARACTER}"),
    "very long": (f"{MENU}<p>{LONG_TEXT}</p>", LONG_TEXT),
    "empty": ("", ""),
    "null": (None, ""),
}


def test_extracts_article_from_each_layout(make):
    pages = make(
        "name string, html string", *((name, page) for name, (page, _) in PAGES.items())
    )
    result = {
        row.name: (row.text, row.n_chars) for row in extract_main_text(pages).collect()
    }
    mismatches = {
        name: result[name]
        for name, (_, text) in PAGES.items()
        if result[name][0] != text
    }
    assert mismatches == {}
    assert all(len(text) == n_chars for text, n_chars in result.values())


def test_extracts_articles_from_pages_with_unmarked_boilerplate(make):
    pages = make(
        "html string, article string", *map(random_page, range(10_000, 10_500))
    )
    assert extract_main_text(pages).filter("text = article").count() >= 0.97 * 500


def test_handles_random_malformed_html(make):
    # Fuzz the extractor with synthetic malformed pages.
    tags = "a article br div form h1 li main nav p script svg table td title ul".split()
    fragments = [*(f"<{tag} href=x>" for tag in tags), *(f"</{tag}>" for tag in tags)]
    fragments += [
        "<",
        ">",
        "<!",
        "<!--",
        "<?",
        "&#",
        "&#x110000;",
        "&#xD800;",
        '"',
        *["word"] * 12,
    ]
    rng = random.Random(1)
    pages = make(
        "html string", *(["".join(rng.choices(fragments, k=30))] for _ in range(5000))
    )
    assert extract_main_text(pages).filter("n_chars >= 0").count() == 5000


def test_extracts_article_element_text_from_all_dataset_pages(spark, data_dir):
    def build_expected_row(page: dict) -> tuple:
        inner_html = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())
        return page["page_id"], page["url"], text, len(text)

    folder = data_dir / "sf0.1"
    expected = to_multiset(
        *map(build_expected_row, pq.read_table(folder / "pages.parquet").to_pylist())
    )
    assert collect_multiset(page_main_texts(spark, str(folder))) == expected


def test_composite_density_matches_published_formula():
    node = Node("div", None)
    node.chars, node.link_chars, node.tags, node.links = 200, 40, 5, 2
    base = math.log(200 / 160 * 40 + 0.25 * 200 + math.e)
    assert composite_density(node, 0.25) == pytest.approx(40 * math.log(5 * 2.5, base))
    node.link_chars, node.links = 200, 5
    assert composite_density(node, 0.25) == 0


def test_handles_duplicate_rows_column_collisions_and_empty_table(make):
    pages = with_extra_columns(
        make("page_id long, html string", *[(None, "<p>a")] * 2), "text", "node"
    )
    result = extract_main_text(pages)
    assert collect_multiset(result, "page_id", "text", "node") == to_multiset(
        *[(None, "a", "node")] * 2
    )
    assert extract_main_text(pages.limit(0)).count() == 0
