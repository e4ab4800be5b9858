from __future__ import annotations

import os
import re
from collections import Counter
from hashlib import sha256
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.made_up import (
    deduplicate_by_id,
    apply_random_edits,
    edge_case_rows,
    random_paragraph,
    with_conflicting_columns,
)
from tests.support.tables import row_multiset, read_rows
from tillroll.llm.arrays import RaggedArray
from tillroll.llm.queries import repeated_bytes
from tillroll.llm.repeated_spans import remove_repeated_spans
from tillroll.llm.run_length_index import RunLengthIndex


def expected_span_removal(
    rows, min_length: int
) -> dict[int, tuple[int, list[tuple[int, int]], bytes]]:
    seen, result = set(), {}
    for doc_id, text in deduplicate_by_id(rows).items():
        data = text.encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if (substring := data[start : start + min_length]) in seen:
                removal_mask[start : start + min_length] = b"x" * min_length
            seen.add(substring)
        retained_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        result[doc_id] = (
            len(data),
            [run.span() for run in re.finditer(b"x+", removal_mask)],
            retained_bytes,
        )
    return result


@settings(max_examples=200)
@given(
    st.lists(st.text("ab\x00", max_size=40), min_size=1, max_size=6), st.integers(1, 12)
)
def test_index_matches_sorted_suffixes(texts, min_length):
    index = RunLengthIndex(RaggedArray.of_bytes(pa.array(texts)))
    suffixes = [
        (text[start:], doc_idx, start)
        for doc_idx, text in enumerate(texts)
        for start in range(len(text) + 1)
    ]
    suffix_array = sorted(range(len(suffixes)), key=suffixes.__getitem__)
    ranks, pointers, lengths = index.matching_statistics()
    assert ranks[suffix_array].tolist() == list(range(len(suffix_array)))
    assert pointers[suffix_array[1:]].tolist() == suffix_array[:-1]
    common_prefixes = [
        os.path.commonprefix([entry[0], suffixes[ptr][0]])
        for entry, ptr in zip(suffixes, pointers)
    ]
    assert lengths.tolist() == list(map(len, common_prefixes))

    first_positions = {}
    occurrences = [
        (suffix[:min_length], (doc_idx, start))
        for suffix, doc_idx, start in suffixes
        if len(suffix) >= min_length
    ]
    duplicate_positions = [
        pos
        for substring, pos in occurrences
        if first_positions.setdefault(substring, pos) != pos
    ]
    assert list(zip(*index.later_occurrences(min_length))) == duplicate_positions


def test_duplicate_documents_add_few_index_runs():
    text = random_paragraph(Random(0), 300)
    baseline_runs, duplicated_runs = (
        RunLengthIndex(RaggedArray.of_bytes(pa.array([text] * count))).n_runs
        for count in (1, 50)
    )
    assert duplicated_runs <= baseline_runs + 50


@pytest.mark.parametrize(
    ("min_length", "max_anchor_segments"), [(100, 16_384), (100, 4), (31, 10), (6, 50)]
)
def test_removed_bytes_match_brute_force(
    docs, tiny_chunks, min_length, max_anchor_segments
):
    rng = Random(3)
    passage = random_paragraph(rng, 60)
    base_text = random_paragraph(rng, 200)
    texts = [apply_random_edits(rng, base_text, rng.randint(0, 6)) for _ in range(20)]
    texts += ["ab " * 200, "é" * 99, "é" * 50, "é" * 49]
    texts += [
        random_paragraph(rng, 9)
        + passage[rng.randint(0, 150) :][: rng.randint(90, 200)]
        for _ in range(60)
    ]
    rows = [(500 - 3 * i, text) for i, text in enumerate(texts)] + edge_case_rows()
    docs_df = with_conflicting_columns(docs(rows), "kept", "spans")
    result = remove_repeated_spans(
        docs_df, min_length, max_anchor_segments=max_anchor_segments
    ).collect()
    assert len(result) == len(deduplicate_by_id(rows))
    actual = {
        row.doc_id: (row.n_bytes, list(map(tuple, row.spans)), row.kept)
        for row in result
    }
    assert actual == expected_span_removal(rows, min_length)
    assert all(
        row["address"] == row["odd.name"] == "extra" and "�" not in row.text
        for row in result
    )


def test_matches_respect_document_boundaries_and_partial_characters_are_dropped(docs):
    rows = [(1, "abcd"), (2, "efgh"), (3, "cdef"), (4, "1234é"), (5, "x1234èy")]
    result = {
        row.doc_id: (row.text, row.kept)
        for row in remove_repeated_spans(docs(rows), 4).collect()
    }
    assert result[3] == ("cdef", b"cdef")
    assert result[5] == ("xy", b"x\xa8y")


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_corpus_and_null_text(docs, rows):
    assert row_multiset(remove_repeated_spans(docs(rows), details=False)) == Counter(
        deduplicate_by_id(rows).items()
    )


def test_repeated_bytes_matches_brute_force_on_sample_corpus(spark, shared_data):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_rows(shared_data / "sf0.01", "documents")
    ]
    assert row_multiset(repeated_bytes(spark, str(shared_data / "sf0.01"))) == Counter(
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained_bytes),
            len(spans),
            sha256(retained_bytes).hexdigest(),
        )
        for doc_id, (n_bytes, spans, retained_bytes) in expected_span_removal(
            rows, 100
        ).items()
    )


def test_columns_of_any_type_pass_through(docs):
    docs_df = docs([(1, "one"), (1, "one"), (2, "two")]).selectExpr(
        "*",
        "timestamp_seconds(doc_id) AS fetched",
        "timestamp_ntz'2025-01-02 03:04:05' AS written",
        "map('seen', array(timestamp_seconds(doc_id))) AS history",
        "1.50 AS weight",
    )
    result = remove_repeated_spans(docs_df, details=False).select(docs_df.columns)
    assert result.orderBy("doc_id").collect() == docs_df.orderBy("doc_id").collect()[1:]
