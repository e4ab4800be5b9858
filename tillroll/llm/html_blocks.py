"""Parse an HTML page into text blocks annotated with their markup context."""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from itertools import count
from typing import NamedTuple

# HTML tags by category: block-level, void, without visible prose, and boilerplate.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p pre section summary table tbody td "
    "tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INVISIBLE_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())

# Maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "li": ("li",),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# ARIA roles and class/id tokens that commonly indicate boilerplate.
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split()
)
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement advertising adverts announcement aside banner breadcrumb breadcrumbs comment comments "
    "consent cookie cookies copyright discussion foot footer gdpr header masthead menu modal nav navbar navigation "
    "newsletter notice pagination popup promo related replies reply share sharing side sidebar signup social sponsor "
    "sponsored subscribe toolbar topbar".split()
)
# Class/id tokens that commonly indicate main content.
_CONTENT_NAMES = frozenset("article content entry main post story".split())
# A class with one of these tokens, such as `has-sidebar` or `tag-social`, describes an element's content, not its role.
_QUALIFIERS = frozenset("category has no tag with without".split())


class ElementContext(NamedTuple):
    """The markup context of an open element, including state inherited from its ancestors.

    Element ids start at 1. `content_id` is the nearest article or main content element, and `furniture_id` is the
    nearest boilerplate element (menu, sidebar, comment, etc.). Each is 0 if there is no such element.
    """

    tag: str = ""
    block_tag: str = ""
    block_id: int = 0
    parent_block_id: int = -1
    unseen: bool = False
    in_link: bool = False
    in_article: bool = False
    content_id: int = 0
    furniture_id: int = 0


class Block(NamedTuple):
    text: str
    link_density: float
    place: ElementContext

    def placed(self, **changes: int) -> Block:
        """Return a copy of the block with the given fields of its context (`place`) replaced."""
        return self._replace(place=self.place._replace(**changes))


class Element(NamedTuple):
    """A block-level element and the indices of its `blocks`. `is_named` is true if its attributes suggest content."""

    block_id: int
    parent_block_id: int
    tag: str
    classes: str
    is_named: bool
    blocks: range


class Page(NamedTuple):
    """Blocks in document order and non-empty elements in post-order. The last element is the page root."""

    blocks: list[Block]
    elements: list[Element]


def parse_page(html: str) -> Page:
    """Parse a page into visible text blocks, decoding character references and collapsing whitespace.

    Accepts any string: unclosed elements end with their parent, and unmatched end tags are ignored.
    """
    parser = _BlockParser()
    # Treat marked sections as comments, as browsers do; HTMLParser would raise on unknown ones.
    parser.feed(html.replace("<![", "<! ["))
    parser.close()
    return Page(parser.blocks, parser.elements)


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.elements: list[Element] = []
        self._open = [ElementContext()]
        self._open_elements = [Element(0, -1, "", "", False, range(0))]
        self._n_open: Counter[str] = Counter()
        self._element_ids = count(1)
        self._pieces: list[tuple[str, ElementContext]] = []
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            self._close("p")
            while self._open[-1].block_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close(self._open[-1].block_tag)
        elif tag == "a":
            self._close("a")
        elif tag == "br":
            if self._after_break:
                self._end_block()
            self.handle_data(" ")
            self._after_break = True
        if tag not in _VOID_TAGS:
            self._enter(tag, {name: value or "" for name, value in attrs})

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self._open[-1].unseen:
            self._pieces.append((data, self._open[-1]))
            self._after_break = self._after_break and data.isspace()

    def close(self) -> None:
        super().close()
        self._end_block()
        while self._open_elements:
            self._end_element()

    def _end_element(self) -> None:
        element = self._open_elements.pop()
        if block_range := range(element.blocks.start, len(self.blocks)):
            self.elements.append(element._replace(blocks=block_range))

    def _end_block(self) -> None:
        fragments, self._pieces = self._pieces, []
        if any(data.strip() and not ctx.furniture_id for data, ctx in fragments):
            fragments = [(data, ctx) for data, ctx in fragments if not ctx.furniture_id]
        if text := " ".join("".join(data for data, _ in fragments).split()):
            link_chars = sum(
                len(" ".join(data.split())) for data, ctx in fragments if ctx.in_link
            )
            self.blocks.append(
                Block(
                    text,
                    link_chars / len(text),
                    next(ctx for data, ctx in fragments if data.strip()),
                )
            )

    def _close(self, tag: str) -> None:
        while self._n_open[tag]:
            closed_tag = self._open.pop().tag
            self._n_open[closed_tag] -= 1
            if closed_tag in _BLOCK_TAGS:
                self._end_element()
            if closed_tag == tag:
                return

    def _enter(self, tag: str, attributes: dict[str, str]) -> None:
        tokens = set() if tag in ("html", "body") else _attribute_tokens(attributes)
        ctx = self._place_in(tag, attributes, tokens)
        self._open.append(ctx)
        self._n_open[tag] += 1
        if tag in _BLOCK_TAGS:
            has_content_hint = not tokens.isdisjoint(_CONTENT_NAMES)
            span = range(len(self.blocks), len(self.blocks))
            classes = attributes.get("class", "")
            self._open_elements.append(
                Element(
                    ctx.block_id,
                    ctx.parent_block_id,
                    tag,
                    classes,
                    has_content_hint,
                    span,
                )
            )

    def _place_in(
        self, tag: str, attributes: dict[str, str], tokens: set[str]
    ) -> ElementContext:
        ctx = self._open[-1]
        role = attributes.get("role", "").lower()
        element_id = next(self._element_ids)
        is_main = "main" in (tag, role)
        is_article = "article" in (tag, role)
        is_hidden = (
            "hidden" in attributes
            or "display:none" in attributes.get("style", "").replace(" ", "").lower()
        )
        if tag in _BLOCK_TAGS:
            ctx = ctx._replace(
                block_tag=tag, block_id=element_id, parent_block_id=ctx.block_id
            )
        if is_main:
            ctx = ctx._replace(furniture_id=0)
        elif _is_boilerplate(tag, role, tokens, bool(ctx.content_id)):
            ctx = ctx._replace(furniture_id=element_id)
        return ctx._replace(
            tag=tag,
            unseen=ctx.unseen or is_hidden or tag in _INVISIBLE_TAGS,
            in_link=ctx.in_link or (tag == "a" and "href" in attributes),
            in_article=ctx.in_article or is_article,
            content_id=element_id if is_main or is_article else ctx.content_id,
        )


def _attribute_tokens(attributes: dict[str, str]) -> set[str]:
    """Return the lowercase tokens of `class`, `id` and `itemprop`, skipping names that contain a qualifier."""
    tokens = set()
    for name in " ".join(
        attributes.get(key, "") for key in ("class", "id", "itemprop")
    ).split():
        words = {word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", name)}
        if words.isdisjoint(_QUALIFIERS):
            tokens |= words
    return tokens


def _is_boilerplate(tag: str, role: str, tokens: set[str], in_content: bool) -> bool:
    """Return whether the markup indicates boilerplate. A header inside content is exempt, as it holds the headline."""
    indicators = (
        {tag} & _BOILERPLATE_TAGS
        | {role} & _BOILERPLATE_ROLES
        | tokens & _BOILERPLATE_NAMES
    )
    return bool(indicators - {"header"} if in_content else indicators)
