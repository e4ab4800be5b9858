from __future__ import annotations

import math
import os
import struct
from collections import Counter, defaultdict
from random import Random
from zlib import crc32

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.made_up import edge_case_rows, random_paragraph, with_conflicting_columns
from tests.support.tables import row_multiset, read_rows
from tillroll.llm import tokens
from tillroll.llm.packing import best_two_fit, pack_pieces, token_sequences
from tillroll.llm.queries import packed_pieces
from tillroll.llm.tokens import DEFAULT_TOKENIZER, tokenize_into_chunks

EDGE_CASE_TEXT = "It's  ΟΔΟΣ ́a J̌ a b\x1cc d <|endoftext|>x 's\n\n!! 123"


def tokenizer_file(name: str = DEFAULT_TOKENIZER) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def expected_pieces(
    rows, max_length: int, tokenizer_name: str = DEFAULT_TOKENIZER
) -> Counter:
    tokenizer = Tokenizer.from_file(tokenizer_file(tokenizer_name))
    pieces = Counter()
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece_index, start in enumerate(range(0, len(token_ids), max_length)):
            chunk = token_ids[start : start + max_length]
            pieces[
                doc_id,
                piece_index,
                start,
                len(chunk),
                struct.pack(f"<{len(chunk)}I", *chunk),
            ] += 1
    return pieces


def sequence_lengths(packed_rows) -> list[int]:
    lengths = Counter()
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == lengths[row.sequence_id]
        lengths[row.sequence_id] += row.length
    return list(lengths.values())


def test_best_two_fit_replaces_smallest_item_with_tighter_pair():
    lengths = [5, 4, 4, 3, 2, 2]
    assert [
        [lengths[item] for item in items] for items in best_two_fit(lengths, 10)
    ] == [[5, 3, 2], [4, 4, 2]]


@settings(max_examples=200)
@given(st.lists(st.integers(1, 20), max_size=40))
def test_every_item_is_packed_once_and_no_bin_overflows(lengths):
    bins = list(best_two_fit(lengths, 20))
    assert sorted(item for items in bins for item in items) == list(range(len(lengths)))
    loads = [sum(lengths[item] for item in items) for items in bins]
    assert all(load <= 20 for load in loads)
    assert all(load > 10 for load in loads[:-1])


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "byte_bpe_50k.json"])
def test_pieces_match_full_text_tokenization(docs, name):
    rows = [
        (1, EDGE_CASE_TEXT),
        *((count, "a " * count) for count in (62, 63, 64, 65)),
        *edge_case_rows(),
    ]
    pieces_df = tokenize_into_chunks(
        with_conflicting_columns(docs(rows), "ids", "length"), 64, tokenizer_file(name)
    )
    assert row_multiset(pieces_df) == expected_pieces(rows, 64, name)


def test_full_word_cache_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "CACHED_IDS", 700)
    encoder = tokens.WordCachingEncoder(tokenizer_file())
    tokenizer = Tokenizer.from_file(tokenizer_file())
    for text in [
        EDGE_CASE_TEXT,
        "",
        *(random_paragraph(Random(seed), 100) for seed in range(9)),
        EDGE_CASE_TEXT,
    ]:
        assert (
            encoder.encode(pa.array([text])).values.tolist()
            == tokenizer.encode(text).ids
        )


def test_packed_sequences_preserve_all_pieces(docs):
    rng = Random(10)
    rows = [
        (doc_id, random_paragraph(rng, rng.randint(0, 40))) for doc_id in range(300)
    ] + edge_case_rows(1000)
    packed_df = pack_pieces(
        with_conflicting_columns(tokenize_into_chunks(docs(rows), 64), "offset"),
        64,
        pieces_per_group=100,
    )
    packed_rows = packed_df.collect()
    assert max(sequence_lengths(packed_rows)) == 64
    assert Counter(row[:5] for row in packed_rows) == expected_pieces(rows, 64)
    expected_sequences = defaultdict(bytes)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        expected_sequences[row.sequence_id] += row.ids
    assert {
        row.sequence_id: row.ids for row in token_sequences(packed_df).collect()
    } == expected_sequences


def test_empty_input_returns_no_rows(docs):
    assert pack_pieces(tokenize_into_chunks(docs([]))).collect() == []


def test_packed_pieces_is_near_optimal_on_sample_corpus(spark, shared_data):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_rows(shared_data / "sf0.01", "documents")
    ]
    packed_rows = packed_pieces(spark, str(shared_data / "sf0.01")).collect()
    assert Counter(row[:5] for row in packed_rows) == Counter(
        (*piece[:4], crc32(piece[4])) for piece in expected_pieces(rows, 2048)
    )
    lengths = sequence_lengths(packed_rows)
    assert max(lengths) <= 2048
    assert len(lengths) <= math.ceil(sum(lengths) / 2048) + 1
