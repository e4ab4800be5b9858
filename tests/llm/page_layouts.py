"""Synthetic HTML page layouts that surround an article with typical boilerplate."""

from __future__ import annotations

from collections.abc import Sequence
from html import escape
from random import Random

from tests.llm.made_up import random_paragraph, random_words

LAYOUTS = {
    "semantic": "<header>{menu}</header><main><article>{headline}{body}</article><aside>{side}</aside>"
    '<section id="comments">{replies}</section></main><footer>{legal}</footer>',
    "named": '<div id="top">{menu}</div><div class="announcement">{notice}</div><div id="content">'
    '<div class="post">{headline}<div class="entry">{body}</div></div><div class="discussion">{replies}</div></div>'
    '<div class="side">{side}</div><div class="foot">{legal}</div>',
    "unnamed": "<div><div>{menu}</div><div>{notice}</div><div><div>{headline}{body}</div><div>{side}</div></div>"
    "<div><h3>3 comments</h3>{replies}</div><div>{legal}</div></div>",
    "table": "<table><tr><td>{menu}<tr><td>{side}<td>{headline}{body}<tr><td>{legal}</table>",
    "flat": "<div>{menu}</div><div>{notice}</div>{headline}{body}<h2>Comments (3)</h2>{replies}<div>{legal}</div>",
    "replies inside": "<nav>{menu}</nav><article>{headline}{body}<div><h3>Leave a reply</h3>{replies}</div></article>",
    "parted": '<div>{menu}</div><div class="c1">{headline}{first_half}</div><div class="ad">{notice}</div>'
    '<div class="c1">{second_half}</div><div class="c2">{side}</div><div class="c3">{legal}</div>',
    "minor headline": '<div>{menu}</div><div>{notice}</div><div class="story"><h2>{title}</h2>{body}</div>'
    "<div>{side}</div><div>{legal}</div>",
}


def render_page(layout: str, rng: Random, title: str, paragraphs: Sequence[str]) -> str:
    """Render an article in one of the `LAYOUTS`. The boilerplate resembles prose, so text alone cannot identify it."""
    html_paragraphs = [f"<p>{escape(paragraph)}</p>" for paragraph in paragraphs]
    midpoint = (len(html_paragraphs) + 1) // 2
    menu = (
        "<ul>"
        + "".join(f'<li><a href="/{word}">{word}</a>' for word in random_words(rng, 5))
        + "</ul>"
    )
    return LAYOUTS[layout].format(
        title=escape(title),
        headline=f"<h1>{escape(title)}</h1>",
        body="".join(html_paragraphs),
        first_half="".join(html_paragraphs[:midpoint]),
        second_half="".join(html_paragraphs[midpoint:]),
        menu=menu,
        notice=f"<p>{random_paragraph(rng, 35)}</p><button>OK</button>",
        side=f"<h3>{random_paragraph(rng, 2)}</h3><p>{random_paragraph(rng, 40)}</p>{menu}",
        replies="".join(
            f"<div><b>reader{i}</b><p>{random_paragraph(rng, 50)}</p></div>"
            for i in range(3)
        ),
        legal=f"&copy; {random_paragraph(rng, 12)}",
    )
