"""Tests for main text extraction on synthetic sites."""

from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from paysift.llm.page_outline import parse_outline
from paysift.llm.style_tree import extract_main_text
from tests.llm import corpus

PAGE_SCHEMA = "page_id long, url string, html string"

# (HTML, expected main text) pairs. Each page is treated as a separate site.
SINGLE_PAGES = [
    (None, ""),
    ("", ""),
    ("just\n text", "just text"),
    ("<nav>Home</nav><footer>Legal</footer>", ""),
    ("<title>T</title><style>p{}</style><script>'</p>'</script><p>a<!-- b -->c", "ac"),
    ("<p>Fish &amp; chips&#33; &lt;b&gt; &eacute;</p>", "Fish & chips! <b> é"),
    (
        "<p><b>un</b>broken<br>line<p>next<ul><li>one<li>two</ul>",
        "unbroken line next one two",
    ),
    ("<div hidden>a</div><div style='display: none'>b</div><p>c</p></span></div>", "c"),
    ("<![odd[ x ]]><p>text", "text"),
    (f"&#{'9' * 5_000};&#{'0' * 5_000}65;", "\ufffdA"),
    (
        "<header><h1>Site</h1></header><article><header><h1>Title</h1></header><p>Body "
        "<a href=x>link</a>.<div class='ad-slot'>Buy</div><form>Join</form><p>End.</p><section "
        "id=comments><article><p>A long and angry reply</p></article></section></article>"
        "<div>Teaser</div><aside>More</aside>",
        "Title Body link. End.",
    ),
    (
        "<form><div class='has-sidebar'><main>The whole story</main><nav>Up</nav>",
        "The whole story",
    ),
    (
        "<main><article class='post tag-social'><h1>Title</h1>Body</article></main>",
        "Title Body",
    ),
    (
        "<main><pre><span class=comment># note</span>\nx = 1</pre></main>",
        "# note x = 1",
    ),
    ("<div>" * 3_000 + "deep", "deep"),
    ("<p>word" * 20_000, " ".join(["word"] * 20_000)),
]


def make_paragraphs(page_number: int) -> list[str]:
    return [corpus.prose(100 * page_number + i, 25) for i in range(1 + page_number % 4)]


def make_non_semantic_page(page_number: int, blocks: list[str], tagline: str) -> str:
    """Build a page with no semantic markup to distinguish boilerplate from main content."""
    paragraphs = "".join(f"<p>{block}</p>" for block in blocks)
    return (
        f"<div class=k1>{tagline}</div>"
        f"<div><div><p>{corpus.prose(-1, 400)}<p>Visit {page_number % 2}</div>"
        f"<div id=q{page_number}>{paragraphs}<div class=z>Tell a friend</div></div></div>"
        f"<div class=w>{corpus.prose(-2, 40)}<div class=v>{page_number}</div></div>"
    )


def test_single_page_and_duplicate_only_sites_use_markup_heuristics(spark):
    cases = [
        (page_id, url, html, text)
        for i, (html, text) in enumerate(SINGLE_PAGES)
        for page_id, url in [
            (i, None),
            (None, "no url"),
            *[(i, f"http://{i}.example")] * 3,
        ]
    ]

    result = extract_main_text(
        corpus.table(spark, [case[:3] for case in cases], PAGE_SCHEMA)
    ).collect()

    assert Counter(map(tuple, result)) == Counter(
        (page_id, url, text) for page_id, url, _, text in cases
    )


def test_empty_table_returns_no_rows(spark):
    assert extract_main_text(corpus.table(spark, [], PAGE_SCHEMA)).count() == 0


TAGS = "p div b a li td nav article svg script".split()
HTML_FRAGMENTS = [
    *[f"<{t}>" for t in TAGS],
    *[f"</{t}>" for t in TAGS],
    "<i class=ad>",
    "</i>",
    *"<&x ![",
]


@settings(deadline=None, max_examples=500)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=40).map("".join))
def test_malformed_html_parses_to_valid_outline(html):
    nodes, blocks = parse_outline(html.encode())

    assert all(node.parent < index for index, node in enumerate(nodes))
    assert all(
        block.node < len(nodes) and block.text == block.text.strip() for block in blocks
    )
