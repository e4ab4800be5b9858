"""Helpers for normalized text comparison. The rest of the library compares text exactly."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import lit, lower, nullif, regexp_replace, translate, trim

# Maps lowercase Latin letters with an accent or a stroke to their ASCII equivalents.
_UNACCENTED_LETTERS = {
    **{
        letter: plain
        for letter in map(chr, range(0xE0, 0x180))
        if letter.islower()
        and (plain := unicodedata.normalize("NFD", letter)[0]).isascii()
    },
    "đ": "d",
    "ł": "l",
    "ø": "o",
}


def is_blank(text: Column) -> Column:
    """Check whether the text is empty or only Unicode whitespace, including tabs and non-breaking spaces."""
    # The range check short-circuits the regex for text that starts with a visible ASCII character.
    return ~text.between("!", "~") & text.rlike(r"\A\p{IsWhite_Space}*+\z")


def normalize_text(text: Column | str) -> Column:
    """Lowercase the text and trim leading and trailing spaces."""
    return lower(trim(text))


def letters_only(text: Column | str) -> Column:
    """Lowercase the text, strip accents and remove non-letters. Return null if no letters remain."""
    unaccented = translate(
        lower(text), "".join(_UNACCENTED_LETTERS), "".join(_UNACCENTED_LETTERS.values())
    )
    return nullif(regexp_replace(unaccented, r"\P{L}+", ""), lit(""))
