"""Rule-based quality filtering: remove non-prose lines, then reject documents that lost too much text.

All rules are row-level built-in Spark expressions, so no shuffle is needed. Duplicates are detected by sorting, which
keeps the cost near linear for very long texts.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    get,
    greatest,
    inline_outer,
    least,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    replace,
    right,
    rtrim,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tillroll.llm.corpus import let

_SPACE = r"\x20\x09-\x0D"
_WORD_PATTERN = f"[^{_SPACE}]+"
_WHITE_SPACE = " \t\n\x0b\x0c\r"
_SYMBOLS = "#*$%&|<>"

# Sentence-ending punctuation, which may be followed by closing quotes or brackets.
_SENTENCE_ENDS = ".!?:;…。！？؟।"
_CLOSING_PUNCTUATION = "\"')]»”’」"

# Delimiters between menu or breadcrumb entries.
_SEPARATORS = (" | ", " > ", " » ", " › ", " · ", " • ", " / ")

# Common phrases in page navigation links.
NAVIGATION_PHRASES = (
    "back to top",
    "click here",
    "log in",
    "next page",
    "previous page",
    "read more",
    "share this",
    "sign in",
    "sign up",
    "skip to",
)

# Common phrases in legal notices, technical notices and placeholder text.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "licensed under",
    "lorem ipsum",
    "privacy policy",
    "terms of service",
    "terms of use",
    "use cookies",
    "use of cookies",
    "uses cookies",
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds used by `clean_lines`."""

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    max_lost_percent: int = 50
    # A line needs terminal punctuation unless it is at least this long and contains a complete sentence.
    paragraph_chars: int = 100
    # Maximum percentage of a line's characters that are symbols, exclamation marks or question marks.
    max_noise_percent: int = 15
    # A line with two or more separators is a menu if its average entry length is at most this value.
    menu_entry_chars: int = 30
    # Longer lines are treated as prose even if they contain one of the phrases.
    navigation_chars: int = 40
    navigation_phrases: tuple[str, ...] = NAVIGATION_PHRASES
    boilerplate_chars: int = 200
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES


def clean_lines(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Remove lines that fail the rules, returning `doc_id`, quality metrics, a `kept` flag and the cleaned `text`.

    - `n_words`, `word_chars` and `n_symbols` count words, their code points, and the characters `#*$%&|<>`.
    - `n_dup_lines` counts non-blank lines that duplicate an earlier line.
    - `n_repeat_words` counts the words covered by any word n-gram that occurs more than once in the text.
    - `base_failed` is true if the text is too short or too repetitive, regardless of the line-level rules.
    - `n_navigation_lines`, `n_boilerplate_lines` and `n_punctuation_lines` count removed lines by the first rule they
      fail. Duplicate lines count as boilerplate. Blank lines pass all rules.
    - `lost_chars` is the total length of the removed lines. A document exceeding `max_lost_percent` is rejected.

    Null or empty text has zero counts, fails the base rules and is returned as an empty string. Text is never
    truncated. Rows are evaluated independently, so duplicate rows and rows with a null ID are preserved. Empty input
    produces empty output. Columns other than `doc_id` and `text` are ignored.
    """
    text = col("text")
    lines = col("lines")
    words = col("words")
    tokenized = docs.select("doc_id", coalesce("text", lit("")).alias("text")).select(
        "*",
        _with_pushdown_barrier(
            words=regexp_extract_all(text, lit(_WORD_PATTERN), 0),
            lines=transform(
                _split_lines(text),
                lambda line: line.withField("failed", _first_failed_rule(line, rules)),
            ),
        ),
    )
    with_metrics = tokenized.select(
        "*",
        _with_pushdown_barrier(
            n_words=size(words).cast("bigint"),
            n_repeat_words=_count_repeated_words(words, rules.repeat_window),
            lost_chars=_sum(
                lines,
                lambda line: when(line.failed.isNull(), 0).otherwise(
                    F.length(line.text)
                ),
            ),
        ),
    )

    def count_lines(predicate: Callable[[Column], Column]) -> Column:
        return size(F.filter(lines, predicate)).cast("bigint")

    def count_failed_lines(rule: str) -> Column:
        return count_lines(lambda line: line.failed == rule).alias(f"n_{rule}_lines")

    n_words = col("n_words")
    n_chars = F.length(text).cast("bigint")
    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    return with_metrics.select(
        "doc_id",
        "n_words",
        (n_chars - _count_occurrences(text, *_WHITE_SPACE)).alias("word_chars"),
        _count_occurrences(text, *_SYMBOLS).alias("n_symbols"),
        count_lines(lambda line: line.repeated & line.text.rlike(_WORD_PATTERN)).alias(
            "n_dup_lines"
        ),
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (
            ~base_failed & (100 * col("lost_chars") <= rules.max_lost_percent * n_chars)
        ).alias("kept"),
        *map(count_failed_lines, ("navigation", "boilerplate", "punctuation")),
        "lost_chars",
        array_join(
            F.filter(lines, lambda line: line.failed.isNull())["text"], "\n"
        ).alias("text"),
    )


def _first_failed_rule(line: Column, rules: QualityRules) -> Column:
    """Return the name of the first rule that a line fails, or null if it passes all rules."""
    text = line.text
    length = F.length(line.text).cast("bigint")

    def is_short_with_phrase(phrases: tuple[str, ...], max_chars: int) -> Column:
        pattern = (
            r"\b(?:"
            + "|".join(re.escape(phrase.lower()) for phrase in phrases)
            + r")\b"
        )
        return (
            (length <= max_chars) & lower(text).rlike(pattern)
            if phrases
            else lit(False)
        )

    is_menu = let(
        _count_occurrences(text, *_SEPARATORS),
        lambda n: (n >= 2) & (length <= (n + 1) * rules.menu_entry_chars),
    )
    is_noisy = _count_occurrences(text, *_SYMBOLS, *"!?") > greatest(
        length * rules.max_noise_percent / 100, lit(1)
    )
    ends_sentence = right(
        rtrim(text, lit(_WHITE_SPACE + _CLOSING_PUNCTUATION)), lit(1)
    ).isin(*_SENTENCE_ENDS)
    is_paragraph = (length >= rules.paragraph_chars) & text.contains(". ")
    return (
        when(~text.rlike(_WORD_PATTERN), None)
        .when(
            is_menu
            | is_short_with_phrase(rules.navigation_phrases, rules.navigation_chars),
            "navigation",
        )
        .when(
            line.repeated
            | is_short_with_phrase(rules.boilerplate_phrases, rules.boilerplate_chars),
            "boilerplate",
        )
        .when(~(ends_sentence | is_paragraph) | is_noisy, "punctuation")
    )


def _split_lines(text: Column) -> Column:
    """Split text into ordered structs of `place` (line index), `text` and `repeated` (duplicates an earlier line)."""

    def flag_duplicates(sorted_lines: Column) -> Column:
        return transform(
            sorted_lines,
            lambda line, i: struct(
                line.place.alias("place"),
                line.value.alias("text"),
                _equal_at(sorted_lines, i - 1, line).alias("repeated"),
            ),
        )

    return sort_array(let(_sort_with_positions(split(text, "\n")), flag_duplicates))


def _count_repeated_words(words: Column, ngram_size: int) -> Column:
    """Count the words covered by n-grams that occur more than once. N-grams are compared by a 64-bit hash."""

    def find_duplicate_positions(sorted_hashes: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return _equal_at(sorted_hashes, i - 1, entry) | _equal_at(
                sorted_hashes, i + 1, entry
            )

        return sort_array(F.filter(sorted_hashes, is_duplicate)["place"])

    def count_covered_words(positions: Column) -> Column:
        return _sum(
            transform(
                positions,
                lambda pos, i: least(pos - get(positions, i - 1), lit(ngram_size)),
            )
        )

    def count_from_hashes(hashes: Column) -> Column:
        has_duplicates = size(array_distinct(hashes)) < size(hashes)
        return when(
            has_duplicates,
            let(
                let(_sort_with_positions(hashes), find_duplicate_positions),
                count_covered_words,
            ),
        ).otherwise(0)

    starts = sequence(lit(0), size(words) - ngram_size)
    hashes = transform(
        starts,
        lambda start: xxhash64(
            *(words[start + offset] for offset in range(ngram_size))
        ),
    )
    return when(size(words) > ngram_size, let(hashes, count_from_hashes)).otherwise(0)


def _count_occurrences(text: Column, *substrings: str) -> Column:
    """Count all occurrences of the substrings. A byte search is much cheaper than decoding the text for a regex."""
    removed_bytes = (
        octet_length(text) - octet_length(replace(text, lit(sub))) for sub in substrings
    )
    return sum(
        (n_bytes / len(sub.encode())).cast("bigint")
        for n_bytes, sub in zip(removed_bytes, substrings)
    )


def _sort_with_positions(values: Column) -> Column:
    return sort_array(
        transform(
            values, lambda value, pos: struct(value.alias("value"), pos.alias("place"))
        )
    )


def _equal_at(entries: Column, index: Column, entry: Column) -> Column:
    return get(entries, index)["value"].eqNullSafe(entry["value"])


def _sum(
    values: Column, value_fn: Callable[[Column], Column] = lambda value: value
) -> Column:
    return aggregate(
        values, lit(0).cast("bigint"), lambda acc, value: acc + value_fn(value)
    )


def _with_pushdown_barrier(**columns: Column) -> Column:
    """Wrap the columns in a single-row generator to block predicate pushdown.

    With a plain projection, a downstream filter would be pushed below it and evaluate the expressions again.
    """
    return inline_outer(
        array(struct(*(column.alias(name) for name, column in columns.items())))
    )
