"""Two-pass, rule-based main text extraction for web pages, based on Pomikálek's thesis on boilerplate removal (2011).

The first pass classifies each block independently by link density, length and stop-word density. The second resolves
short or ambiguous blocks using the labels of their nearest good or bad neighbours.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from enum import Enum, auto

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from tillroll.llm.html_blocks import Block, parse_page
from tillroll.llm.html_regions import candidate_blocks
from tillroll.llm.stop_words import STOP_WORDS
from tillroll.runtime.shipping import ship_library


@dataclass(frozen=True)
class BlockRules:
    """Block classification thresholds for `extract_main_text`. Lengths are in code points."""

    max_link_density: float = 0.33
    max_article_link_density: float = 0.7
    short_length: int = 70
    long_length: int = 200
    min_stop_word_density: float = 0.15
    stop_words: frozenset[str] = STOP_WORDS


class Label(Enum):
    GOOD = auto()
    NEAR_GOOD = auto()
    AMBIGUOUS = auto()
    BAD = auto()


LabelledBlock = tuple[Block, Label]


def extract_main_text(pages: DataFrame, rules: BlockRules = BlockRules()) -> DataFrame:
    """Replace the `html` column with a `text` column of main content blocks, one per line in document order.

    Null or empty HTML and pages without main content yield an empty string. Pages are parsed in full, however long or
    malformed. Rows are processed independently without a shuffle, so duplicates and rows with nulls are preserved, and
    empty input yields empty output. An existing `text` column is overwritten; other columns pass through.
    """
    ship_library(pages.sparkSession)

    @arrow_udf("string")
    def main_texts(htmls: pa.Array) -> pa.Array:
        return pa.array(
            (main_text(html.as_py() or "", rules) for html in htmls),
            pa.string(),
            size=len(htmls),
        )

    return pages.withColumn("text", main_texts(make_valid_utf8("html"))).drop("html")


def main_text(html: str, rules: BlockRules = BlockRules()) -> str:
    """Extract the main text from a single page."""
    labelled = [
        (block, _classify_block(block, rules))
        for block in candidate_blocks(parse_page(html))
    ]
    if all(label is not Label.GOOD for _, label in labelled):
        labelled = [
            (block, Label.GOOD if label is Label.NEAR_GOOD else label)
            for block, label in labelled
        ]
    before = _previous_decided_blocks(labelled)
    after = _previous_decided_blocks(reversed(labelled))[::-1]
    return "\n".join(
        block.text
        for (block, label), *neighbours in zip(labelled, before, after)
        if _is_main_content(block, label, neighbours)
    )


def _classify_block(block: Block, rules: BlockRules) -> Label:
    """Classify a block independently of its neighbours (first pass)."""
    in_article = bool(block.place.content_id)
    max_link_density = (
        rules.max_article_link_density if in_article else rules.max_link_density
    )
    if (
        block.place.furniture_id
        or block.link_density > max_link_density
        or ("©" in block.text and not in_article)
    ):
        return Label.BAD
    if len(block.text) < rules.short_length:
        return Label.AMBIGUOUS
    words = block.text.lower().split()
    if sum(
        map(rules.stop_words.__contains__, words)
    ) >= rules.min_stop_word_density * len(words):
        return Label.GOOD if len(block.text) >= rules.long_length else Label.NEAR_GOOD
    # Tables, code and other languages also lack stop words, so defer to the second pass if the markup suggests content.
    return Label.AMBIGUOUS if in_article or block.place.block_tag == "p" else Label.BAD


def _previous_decided_blocks(
    labelled: Iterable[LabelledBlock],
) -> list[LabelledBlock | None]:
    """Return the nearest preceding good or bad block for each block, or None if there is none."""
    last_decided, predecessors = None, []
    for block, label in labelled:
        predecessors.append(last_decided)
        if label in (Label.GOOD, Label.BAD):
            last_decided = block, label
    return predecessors


def _is_main_content(
    block: Block, label: Label, neighbours: Sequence[LabelledBlock | None]
) -> bool:
    """Return whether a block is main content, given its neighbours (second pass).

    An article boundary counts as a good neighbour, and a page boundary as a bad one.
    """
    if label in (Label.GOOD, Label.BAD):
        return label is Label.GOOD
    ctx = block.place
    good_before, good_after = (
        other[1] is Label.GOOD if other else bool(ctx.content_id)
        for other in neighbours
    )
    if good_before == good_after:
        return good_before
    if (
        label is Label.NEAR_GOOD
        or ctx.content_id
        or (good_after and ctx.block_tag in ("h1", "h2", "h3"))
    ):
        return True
    good_block, _ = neighbours[good_after]
    return good_block.place.parent_block_id == ctx.parent_block_id
