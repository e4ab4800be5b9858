"""Locate a page's article from its structure, before blocks are classified by their text."""

from __future__ import annotations

import re
from collections import Counter
from itertools import accumulate

from tillroll.llm.html_blocks import Block, Element, Page

_MARKUP_WEIGHT = 20

# Sentinel id for a region inferred from its heading or position rather than from explicit markup.
_INFERRED_ID = -1

# An unmarked element must contain more than this fraction of the prose after the headline to count as the article.
_MIN_ARTICLE_SHARE = 1 / 3

# A heading is rejected as the headline if the prose before it exceeds both this many characters and half the total.
_MAX_PREAMBLE = 1000

_HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")

# Common headings of comment and related-article sections in English, French, German and Spanish.
_APPENDIX_HEADINGS = frozenset(
    (
        "comment",
        "comments",
        "leave a comment",
        "leave a reply",
        "reader comments",
        "related articles",
        "related posts",
        "related stories",
        "replies",
        "you may also like",
        "articles similaires",
        "commentaire",
        "commentaires",
        "laisser un commentaire",
        "ähnliche artikel",
        "kommentar",
        "kommentare",
        "leserkommentare",
        "artículos relacionados",
        "comentario",
        "comentarios",
        "deja un comentario",
    )
)


def candidate_blocks(page: Page) -> list[Block]:
    """Return the main text candidates: the article's blocks if it can be located, otherwise all blocks."""
    blocks = _mark_appendices(_unmark_content_wrapper(page.blocks), page.elements)
    return (
        _select_marked_article(blocks)
        or _infer_article(blocks, page.elements)
        or blocks
    )


def _unmark_content_wrapper(blocks: list[Block]) -> list[Block]:
    """Clear the boilerplate marker of a wrapper, such as a form, that contains the headline and most of the text."""
    lengths = Counter()
    for block in blocks:
        lengths[block.place.furniture_id] += len(block.text)
    ids_with_h1 = {
        block.place.furniture_id for block in blocks if block.place.block_tag == "h1"
    }
    wrapper_id = next(
        (id_ for id_ in ids_with_h1 if id_ and 2 * lengths[id_] > lengths.total()), None
    )
    return [
        (
            block.placed(furniture_id=0)
            if block.place.furniture_id == wrapper_id
            else block
        )
        for block in blocks
    ]


def _mark_appendices(blocks: list[Block], elements: list[Element]) -> list[Block]:
    """Mark sections with headings such as "3 comments" as boilerplate.

    A section runs to the end of the heading's parent element, or to the next heading of the same or higher rank.
    """
    elements_by_id = {element.block_id: element for element in elements}
    marked, end, section_tag = [], 0, ""
    for index, block in enumerate(blocks):
        tag = block.place.block_tag
        if tag in _HEADINGS and (index >= end or tag <= section_tag):
            end, section_tag = 0, tag
            if (
                tag != "h1"
                and not block.place.furniture_id
                and _normalize_heading(block.text) in _APPENDIX_HEADINGS
            ):
                parent = elements_by_id.get(block.place.parent_block_id)
                end = parent.blocks.stop if parent else len(blocks)
        marked.append(block.placed(furniture_id=_INFERRED_ID) if index < end else block)
    return marked


def _normalize_heading(heading: str) -> str:
    return " ".join(re.findall(r"[^\W\d]+", heading.lower()))


def _select_marked_article(blocks: list[Block]) -> list[Block]:
    """Select the article from elements marked as content, dropping boilerplate so ads do not separate paragraphs.

    Teasers and comments are often marked as articles too, so elements are ranked by weighted text length. An article
    is weighted above the rest of a main element, and an article with a headline above one without.
    """
    marked = [
        block
        for block in blocks
        if block.place.content_id and not block.place.furniture_id
    ]
    ids_with_h1 = {
        block.place.content_id
        for block in marked
        if block.place.block_tag == "h1" and block.place.in_article
    }
    scores = Counter()
    for text, _, ctx in marked:
        scores[ctx.content_id] += len(text) * _MARKUP_WEIGHT ** (
            ctx.in_article + (ctx.content_id in ids_with_h1)
        )
    best_id = max(scores, key=scores.get, default=None)
    return [
        block
        for block in marked
        if block.place.content_id == best_id
        or (block.place.block_tag == "h1" and not block.place.in_article)
    ]


def _infer_article(blocks: list[Block], elements: list[Element]) -> list[Block]:
    """Return the non-boilerplate blocks in `_article_span`, marked as content.

    A span whose content runs to the end of the page may include the footer, so its blocks are returned unchanged.
    """
    span = _article_span(blocks, elements)
    if len(blocks) - 1 in span and not blocks[-1].place.furniture_id:
        return blocks[span.start :]
    return [
        blocks[index].placed(content_id=_INFERRED_ID)
        for index in span
        if not blocks[index].place.furniture_id
    ]


def _article_span(blocks: list[Block], elements: list[Element]) -> range:
    """Return the block range from the headline to the end of its innermost ancestor with enough prose.

    If the page has no headline, use an element whose attributes suggest content instead.
    """
    prose_before = [0, *accumulate(map(_prose_length, blocks))]
    headlines = [index for index, block in enumerate(blocks) if _is_headline(block)]
    if headlines and prose_before[headlines[0]] > max(
        _MAX_PREAMBLE, prose_before[-1] / 2
    ):
        headlines = []
    if headlines:
        candidates = [
            element
            for element in elements
            if headlines[0] in element.blocks and headlines[-1] in element.blocks
        ]
    else:
        candidates = [element for element in elements if element.is_named]
    body_start = headlines[0] + 1 if headlines else 0
    prose_threshold = _MIN_ARTICLE_SHARE * (prose_before[-1] - prose_before[body_start])
    last_siblings = _last_continuation_siblings(blocks, elements)
    for element in candidates:
        end = last_siblings[element.block_id].blocks.stop
        if (
            prose_before[end] - prose_before[max(element.blocks.start, body_start)]
            > prose_threshold
        ):
            return range(headlines[0] if headlines else element.blocks.start, end)
    return range(0)


def _prose_length(block: Block) -> float:
    return 0 if block.place.furniture_id else len(block.text) * (1 - block.link_density)


def _is_headline(block: Block) -> bool:
    return (
        block.place.block_tag == "h1"
        and not block.place.furniture_id
        and block.link_density < 1
    )


def _last_continuation_siblings(
    blocks: list[Block], elements: list[Element]
) -> dict[int, Element]:
    """Map each element id to the last sibling that continues its text, or to the element itself if none does.

    Continuation siblings have the same tag and classes, with nothing but boilerplate between them.
    """
    content_offsets = [0, *accumulate(not block.place.furniture_id for block in blocks)]
    continuations, last_siblings = {}, {}
    for element in reversed(elements):
        signature = (element.parent_block_id, element.tag, element.classes)
        first = blocks[element.blocks.start]
        last_siblings[element.block_id] = continuations.get(
            (signature, content_offsets[element.blocks.stop]), element
        )
        starts_with_paragraph = (
            first.place.block_tag == "p"
            and first.place.parent_block_id == element.block_id
        )
        if (
            element.classes
            or element.tag == "section"
            or (starts_with_paragraph and len(element.blocks) > 1)
        ):
            continuations[signature, content_offsets[element.blocks.start]] = (
                last_siblings[element.block_id]
            )
    return last_siblings
