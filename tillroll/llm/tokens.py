"""Tokenize documents and split the token ids into chunks that fit a training sequence."""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from itertools import chain
from threading import Timer

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8
from tokenizers import Tokenizer

from tillroll.llm.arrays import RaggedArray, concat_ranges, row_slices
from tillroll.llm.words import word_hashes
from tillroll.runtime.shipping import ship_library

DEFAULT_TOKENIZER = "word_bpe_49k.json"

# Maximum number of token ids in each worker's word cache.
CACHED_IDS = 6 << 20

_IDLE_TIMEOUT_SECONDS = 3
_SLICE_BYTES = 2 << 20
_WORD_BATCH_SIZE = 512

# If this text encodes the same whole as word by word, the tokenizer drops whitespace and never merges across it.
_PROBE_TEXT = " It's  a\tprobe,\n\nof 12 wörds !\r\n?\x0b(And\x0cmore) "


def tokenize_into_chunks(
    docs: DataFrame,
    max_length: int = 2048,
    tokenizer: str | None = None,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each row, append `end_id` and split into chunks of `max_length`; only the last may be shorter.

    Returns `doc_id`, `piece` (0-based chunk index), `start` (token offset), `length`, and `ids` as little-endian
    unsigned 32-bit integers. `tokenizer` is the path to a `tokenizers` file readable by every executor; it defaults to
    `DEFAULT_TOKENIZER` in the directory given by the `TOKENIZER_DIR` environment variable.

    A null or empty text yields one chunk containing only `end_id`. Rows are processed independently, so duplicates and
    rows with a null id are tokenized too. Empty input gives empty output. Other columns are ignored.
    """
    if max_length < 1:
        raise ValueError("max_length must be at least 1")
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    ship_library(docs.sparkSession)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with _borrow_encoder(path) as encoder:
            for batch in batches:
                for rows in row_slices(
                    RaggedArray.of_bytes(batch["text"]).offsets, _SLICE_BYTES
                ):
                    yield split_into_chunks(
                        batch["doc_id"][rows], encoder.encode(batch["text"][rows])
                    )

    def split_into_chunks(doc_ids: pa.Array, token_ids: RaggedArray) -> pa.RecordBatch:
        n_chunks = token_ids.sizes // max_length + 1
        row_idx = np.repeat(np.arange(len(n_chunks)), n_chunks)
        chunk_idx = concat_ranges(0, n_chunks)
        lengths = np.minimum(
            token_ids.sizes[row_idx] + 1 - chunk_idx * max_length, max_length
        )
        return pa.record_batch(
            {
                "doc_id": doc_ids.take(row_idx),
                "piece": chunk_idx.astype(np.int32),
                "start": chunk_idx * max_length,
                "length": lengths,
                "ids": RaggedArray.of_sizes(
                    np.insert(token_ids.values, token_ids.offsets[1:], end_id), lengths
                ).to_binary(),
            }
        )

    texts = docs.select(
        col("doc_id").cast("bigint"),
        coalesce(make_valid_utf8("text"), lit("")).alias("text"),
    )
    return texts.mapInArrow(
        tokenize_batches,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


class WordCachingEncoder:
    """A tokenizer wrapper that caches token ids per word, provided word-by-word encoding gives the same ids."""

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = np.array_equal(
            self._whole([_PROBE_TEXT]).values, self._whole(_PROBE_TEXT.split()).values
        )
        # Cache index: sorted word hashes, with the offset and count of each word's token ids in the pool.
        self._hashes = np.zeros(1, np.uint64)
        self._starts = np.zeros(1, np.int32)
        self._sizes = np.zeros(1, np.int32)
        self._pool = np.empty(CACHED_IDS, "<u4")
        self._n_pooled = 0

    def encode(self, texts: pa.Array) -> RaggedArray:
        if not self._by_word:
            return self._whole(texts.to_pylist())
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        words = word_lists.flatten().dictionary_encode()
        token_ids = self._distinct(words.dictionary).take(words.indices.to_numpy())
        return RaggedArray(
            token_ids.values, token_ids.offsets[word_lists.offsets.to_numpy()]
        )

    def _distinct(self, words: pa.Array) -> RaggedArray:
        hashes = word_hashes(RaggedArray.of_bytes(words), fold_case=False).reduce(
            np.add
        )
        order = np.argsort(hashes)
        positions = np.searchsorted(self._hashes, hashes[order])
        is_cached = self._hashes.take(positions, mode="clip") == hashes[order]
        sizes = self._sizes[positions[is_cached]]
        cache_misses = order[~is_cached]
        cached_ids = RaggedArray.of_sizes(
            self._pool[concat_ranges(self._starts[positions[is_cached]], sizes)], sizes
        )
        batches = np.array_split(
            cache_misses, len(cache_misses) // _WORD_BATCH_SIZE + 1
        )
        new_ids = RaggedArray.joined(
            [self._each(words.take(batch).to_pylist()) for batch in batches]
        )
        if (n_pooled := self._n_pooled + len(new_ids.values)) <= len(self._pool):
            self._hashes = np.insert(
                self._hashes, positions[~is_cached], hashes[cache_misses]
            )
            self._starts = np.insert(
                self._starts,
                positions[~is_cached],
                self._n_pooled + new_ids.offsets[:-1],
            )
            self._sizes = np.insert(self._sizes, positions[~is_cached], new_ids.sizes)
            self._pool[self._n_pooled : n_pooled], self._n_pooled = (
                new_ids.values,
                n_pooled,
            )
        return RaggedArray.joined([cached_ids, new_ids]).take(
            np.argsort(np.concatenate((order[is_cached], cache_misses)))
        )

    def _whole(self, texts: Sequence[str]) -> RaggedArray:
        token_ids = [
            self._tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        return RaggedArray.of_sizes(
            np.fromiter(chain.from_iterable(token_ids), "<u4"),
            list(map(len, token_ids)),
        )

    def _each(self, words: list[str]) -> RaggedArray:
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        sizes = np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(words))
        return RaggedArray.of_sizes(np.array(encoding.ids, "<u4"), sizes)


_idle_encoders: dict[str, tuple[WordCachingEncoder, Timer]] = {}


@contextmanager
def _borrow_encoder(path: str) -> Iterator[WordCachingEncoder]:
    """Yield the worker's encoder. Its word cache is reused across tasks and released after an idle timeout."""
    encoder, eviction_timer = _idle_encoders.pop(path, None) or (
        WordCachingEncoder(path),
        None,
    )
    if eviction_timer:
        eviction_timer.cancel()
    yield encoder
    eviction_timer = Timer(_IDLE_TIMEOUT_SECONDS, _idle_encoders.pop, (path, None))
    eviction_timer.daemon = True
    _idle_encoders[path] = encoder, eviction_timer
    eviction_timer.start()
    pa.default_memory_pool().release_unused()
