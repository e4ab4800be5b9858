"""Text statistics used as features by the quality classifier. Each depends only on the document's full text."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tillroll.llm.arrays import RaggedArray, is_run_start, lookup_indices
from tillroll.llm.stop_words import STOP_WORDS
from tillroll.llm.words import is_between, is_space, shingle_sets, word_hashes

STATISTICS = (
    "log_words",
    "log_word_bytes",
    "log_line_words",
    "upper_share",
    "digit_share",
    "sentence_mark_share",
    "exclamation_share",
    "symbol_share",
    "non_ascii_share",
    "stop_word_share",
    "distinct_word_share",
    "distinct_trigram_share",
    "echo_share",
)

_SLICE_BYTES = 1 << 20
_STOP_WORD_HASHES = word_hashes(
    RaggedArray.of_bytes(pa.array(sorted(STOP_WORDS)))
).values


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row of `STATISTICS` per text. Null or empty texts get all zeros."""
    return np.vstack(
        [
            _compute_slice_statistics(batch)
            for batch in RaggedArray.of_bytes(texts).slices(_SLICE_BYTES)
        ]
    )


def _compute_slice_statistics(texts: RaggedArray) -> np.ndarray:
    data, words = texts.values, word_hashes(texts)

    def is_any_of(characters: str) -> np.ndarray:
        return np.logical_or.reduce(
            [data == ord(character) for character in characters]
        )

    def rate_per_byte(mask: np.ndarray) -> np.ndarray:
        return texts.count(mask) / np.maximum(texts.sizes, 1)

    def rate_per_word(counts: np.ndarray) -> np.ndarray:
        return counts / np.maximum(words.sizes, 1)

    is_upper = is_between(data, "A", "Z")
    is_digit = is_between(data, "0", "9")
    is_non_ascii = data >= 0x80
    is_sentence_mark = is_any_of(".,;:")
    is_exclamation = is_any_of("!?")
    is_symbol = ~(
        is_between(data, "a", "z")
        | is_space(data)
        | is_upper
        | is_digit
        | is_non_ascii
        | is_sentence_mark
        | is_exclamation
    )
    features = {
        "log_words": np.log1p(words.sizes),
        "log_word_bytes": np.log1p(rate_per_word(texts.sizes)),
        "log_line_words": np.log1p(words.sizes / (texts.count(is_any_of("\n")) + 1)),
        "upper_share": rate_per_byte(is_upper),
        "digit_share": rate_per_byte(is_digit),
        "sentence_mark_share": rate_per_byte(is_sentence_mark),
        "exclamation_share": rate_per_byte(is_exclamation),
        "symbol_share": rate_per_byte(is_symbol),
        "non_ascii_share": rate_per_byte(is_non_ascii),
        "stop_word_share": rate_per_word(
            words.count(lookup_indices(words.values, _STOP_WORD_HASHES) >= 0)
        ),
        "distinct_word_share": rate_per_word(words.distinct().sizes),
        "distinct_trigram_share": rate_per_word(shingle_sets(words, 3).sizes),
        "echo_share": rate_per_word(
            words.count(~is_run_start(words.values, words.owners))
        ),
    }
    return np.column_stack([features[name] for name in STATISTICS])
