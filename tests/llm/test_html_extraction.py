"""Tests for HTML main-text extraction. All pages defined in this file are synthetic."""

from __future__ import annotations

import html
import re
from collections import Counter
from random import Random

import pytest

from tests.llm.made_up import random_paragraph, with_conflicting_columns
from tests.llm.page_layouts import LAYOUTS, render_page
from tests.support.tables import row_multiset, read_rows
from tillroll.llm.html_extraction import extract_main_text, main_text
from tillroll.llm.queries import page_texts

FIRST, SECOND, OTHER = (random_paragraph(Random(seed), 60) for seed in range(3))
MENU = '<div><a href="/">Home</a> <a href="/shop">Shop</a></div>'


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        (
            f"{MENU}<div><h1>Title</h1><p>{FIRST}<p>Short.<p>{SECOND}<p>The end.</div>{MENU}",
            ["Title", FIRST, "Short.", SECOND, "The end."],
        ),
        (
            f"{MENU}<p>Between menus</p>{MENU}<div><p>{FIRST}</p></div><div>Posted in misc</div>{MENU}",
            [FIRST],
        ),
        (
            f"<div>{'cheap shoes boots sandals ' * 9}</div><div>{FIRST}</div><div>&copy; {OTHER}</div>",
            [FIRST],
        ),
        (f'<p>{FIRST}</p><p><a href="/more">{OTHER}</a></p>', [FIRST]),
        (
            f'<div class="cookie-notice"><p>{OTHER}</div><p>{FIRST}</p><div id="userComments"><p>{OTHER}</div>',
            [FIRST],
        ),
        (
            f'<div class="page has-sidebar"><p>{FIRST}</p><aside>{OTHER}</aside><form><p>{OTHER}</form></div>',
            [FIRST],
        ),
        (
            f'<header>{OTHER}</header><article><header><h1>T</h1></header><div class="ad">{OTHER}</div><p>One.'
            f'<section class="comments"><article>{OTHER}</article></section></article><p>{OTHER}',
            ["T", "One."],
        ),
        (
            "<article><p> a&amp;lt; &#233;&#x41;\n\t<b>b</b>c<br>d<br> <br>e<!-- no --><script>x='</p>'</script>",
            ["a&lt; éA bc d", "e"],
        ),
        (
            '<main>kept<p hidden>no</p><p style="display: none">no</p><![odd[ x ]]></i><span class="ad">no</span> 1 < 2',
            ["kept", "1 < 2"],
        ),
        (
            f"<main><h1>T</h1><article><p>{FIRST}</article><div><p>{OTHER}<p>{OTHER}</div></main>",
            ["T", FIRST],
        ),
        (f"<main><p>{FIRST}</p><article>A teaser</article></main>", [FIRST]),
        (
            f"<article><h1>T</h1><p>{FIRST}<article><p>{OTHER}<p>{OTHER}</article></article>",
            ["T", FIRST],
        ),
        (
            f"<form><nav>{OTHER}</nav><h1>T</h1><p>{FIRST}<p>{SECOND}</form>",
            ["T", FIRST, SECOND],
        ),
        (
            f"<div><div><h1>T</h1><p>Lead.</div><div><p>{FIRST}<p>{SECOND}</div></div><div><h3>About</h3><p>{OTHER}</div>",
            ["T", "Lead.", FIRST, SECOND],
        ),
        (
            f"<section><h1>T</h1><p>{FIRST}</section><section><h2>More</h2><p>{SECOND}</section>{MENU}",
            ["T", FIRST, "More", SECOND],
        ),
        (
            f"<article><p>{FIRST}<h2>Related posts</h2><h3>One</h3><p>{OTHER}<h2>Comments on tax</h2><p>{SECOND}</article>",
            [FIRST, "Comments on tax", SECOND],
        ),
        (
            f"<div><h1>A</h1><p>{FIRST}</div><div><h1>B</h1><p>{SECOND}</div>{MENU}",
            ["A", FIRST, "B", SECOND],
        ),
        (
            f"<div>{f'<p>{FIRST}' * 4}</div>{MENU}<div><h1>About</h1>A shop</div>{MENU}",
            [FIRST] * 4,
        ),
        (MENU, []),
    ],
    ids=lambda value: "page" if isinstance(value, str) else len(value),
)
def test_main_text(page, blocks):
    assert main_text(page) == "\n".join(blocks)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_every_layout(layout):
    rng = Random(1)
    paragraphs = [
        "Short & sweet.",
        *(random_paragraph(rng, 50) for _ in range(4)),
        " ".join(map(str, range(40))),
        "The end.",
    ]
    assert main_text(render_page(layout, rng, "A title", paragraphs)) == "\n".join(
        ["A title", *paragraphs]
    )


def test_handles_edge_case_pages(frame):
    rows = [
        (1, None),
        (2, ""),
        (3, "<"),
        (None, FIRST),
        (4, FIRST),
        (4, FIRST),
        (5, f"<div><b>{FIRST}" * 20_000),
    ]
    result = extract_main_text(
        with_conflicting_columns(frame(rows, "page_id bigint, html string"), "text")
    )
    expected_texts = ["", "", "", FIRST, FIRST, FIRST, "\n".join([FIRST] * 20_000)]
    assert row_multiset(result, "page_id", "text", "size") == Counter(
        (row[0], text, "extra") for row, text in zip(rows, expected_texts)
    )


def test_empty_input_returns_no_rows(frame):
    assert extract_main_text(frame([], "page_id bigint, html string")).collect() == []


def test_page_texts_extracts_articles_from_sample_pages(spark, shared_data):
    def extract_article(page: str) -> str:
        blocks = re.split(
            "<p>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        return "\n".join(filter(None, texts))

    assert row_multiset(page_texts(spark, str(shared_data / "sf0.1"))) == Counter(
        (row["page_id"], row["url"], text := extract_article(row["html"]), len(text))
        for row in read_rows(shared_data / "sf0.1", "pages")
    )
