"""Synthetic test text generators, and edge-case rows that every operator must handle."""

from __future__ import annotations

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = "doc_id bigint, text string"

_SYLLABLES = "ba ko mi ren tal és ñu zor wi phe".split()
_FUNCTION_WORDS = "the of and to in a is that".split()

Row = tuple[int | None, str | None]


def random_words(rng: Random, n_words: int) -> list[str]:
    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(_FUNCTION_WORDS)
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))

    return [generate_word() for _ in range(n_words)]


def random_paragraph(rng: Random, n_words: int) -> str:
    """Generate a paragraph of `n_words` random words, split into sentences."""
    words = random_words(rng, n_words)
    return " ".join(
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, n_words, 9)
    )


def apply_random_edits(rng: Random, text: str, n_edits: int) -> str:
    words = text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def edge_case_rows(long_text_words: int = 30_000) -> list[Row]:
    """Return rows covering null, empty, blank and very long texts, duplicates, and conflicting, null and extreme ids."""
    rng = Random(99)
    duplicate_text = random_paragraph(rng, 40)
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c"),
        (9004, None),
        (9005, "x" * 3000),
        (
            9006,
            "\n".join(
                random_paragraph(rng, 100) for _ in range(long_text_words // 100)
            ),
        ),
        (9007, duplicate_text),
        (9007, duplicate_text),
        (9008, "an id with"),
        (9008, "two texts"),
        (None, random_paragraph(rng, 30)),
        (-(2**63), "Ünï code \U0001f600 \x00 İ"),
        (2**63 - 1, duplicate_text),
    ]


def deduplicate_by_id(rows: Iterable[Row]) -> dict[int, str]:
    """Return the bytewise maximum text for each non-null id, ordered by id."""
    sorted_rows = sorted(
        (doc_id, (text or "").encode()) for doc_id, text in rows if doc_id is not None
    )
    return {doc_id: text.decode() for doc_id, text in sorted_rows}


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    default_columns = (
        "id",
        "address",
        "words",
        "count",
        "hash",
        "row",
        "size",
        "others",
        "place",
        "group",
        "odd.name",
    )
    return df.withColumns(
        {name: lit("extra") for name in (*default_columns, *extra_columns)}
    )
