from __future__ import annotations

import re
from collections import Counter, defaultdict
from hashlib import sha256
from random import Random

from tests.llm.brute_force import ascii_lower, word_ngrams
from tests.llm.made_up import (
    deduplicate_by_id,
    edge_case_rows,
    random_paragraph,
    with_conflicting_columns,
)
from tests.support.tables import row_multiset, read_rows
from tillroll.llm import decontamination
from tillroll.llm.decontamination import (
    build_index,
    measure_contamination,
    find_matches,
)
from tillroll.llm.queries import benchmark_overlap

BENCHMARK_SCHEMA = "item_id bigint, text string"


def extract_terms(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def expected_contamination(rows, benchmark_items) -> dict[int, tuple]:
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in benchmark_items:
        for ngram in word_ngrams(extract_terms(text), 13):
            item_ids_by_ngram[ngram].add(item_id)
    result = {}
    ngram_lengths = set(map(len, item_ids_by_ngram))
    for doc_id, text in deduplicate_by_id(rows).items():
        words = extract_terms(text)
        hit_positions = set()
        matched_ids = set()
        for length in ngram_lengths:
            for start in range(len(words) - length + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + length])
                ):
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids
        result[doc_id] = (
            len(words),
            len(hit_positions),
            sorted(matched_ids - {None}),
            bool(hit_positions) and 20 * len(hit_positions) >= len(words),
        )
    return result


def test_contamination_matches_brute_force_without_broadcast(
    docs, frame, large_plans, monkeypatch
):
    monkeypatch.setattr(decontamination, "BROADCAST_BYTES", -1)
    rng = Random(8)
    long_text = random_paragraph(rng, 40)
    null_id_text = random_paragraph(rng, 15)
    benchmark_items = [
        (1, long_text),
        (1, long_text),
        (2, long_text[30:]),
        (None, null_id_text),
        (3, "Solo"),
        (4, "two, WORDS"),
        (5, "la " * 14),
        (6, None),
        (7, "?!"),
        (8, "absent from every document"),
        (9, "É"),
    ]
    texts = [
        f"{random_paragraph(rng, 10 * n)} {long_text[rng.randint(0, 99) :][: rng.randint(50, 200)]}"
        for n in range(40)
    ]
    texts += [
        long_text.upper(),
        null_id_text,
        "solo " + "x " * 19,
        "solo " + "x " * 20,
        "Two-words",
        "la " * 12,
        "la " * 500,
        "é",
    ]
    rows = [*enumerate(texts), *edge_case_rows()]
    benchmark_df = with_conflicting_columns(
        frame(benchmark_items, BENCHMARK_SCHEMA), "doc_id", "terms"
    )
    result = measure_contamination(
        with_conflicting_columns(docs(rows), "term", "position", "item_id"),
        benchmark_df,
    ).collect()
    assert len(result) == len(deduplicate_by_id(rows))
    actual = {
        row.doc_id: (row.n_words, row.n_hit, row.item_ids, row.contaminated)
        for row in result
    }
    assert actual == expected_contamination(rows, benchmark_items)


def test_persisted_index_finds_exact_and_sloppy_phrase_matches(
    spark, docs, frame, tmp_path
):
    rows = enumerate(
        [
            "x a b c d",
            "a b INSERTED c d",
            "a c b d",
            "a b c x x x x d",
            "a b c",
            "b c d d",
        ],
        1,
    )
    build_index(docs(rows), str(tmp_path / "index"))
    matches_df = find_matches(
        spark.read.parquet(str(tmp_path / "index")),
        frame([(7, "a b c d")], BENCHMARK_SCHEMA),
        slop=1,
    )
    assert row_multiset(matches_df) == Counter(
        [(1, 7, 1, 4, True), (2, 7, 0, 4, False), (3, 7, 0, 4, False)]
    )


def test_handles_empty_corpus_or_benchmark(docs, frame):
    assert (
        measure_contamination(docs([]), frame([(1, "a b")], BENCHMARK_SCHEMA)).collect()
        == []
    )
    assert tuple(
        measure_contamination(docs([(1, "a b")]), frame([], BENCHMARK_SCHEMA)).first()
    ) == (1, 2, 0, [], [], False)


def test_benchmark_overlap_matches_brute_force_on_sample_corpus(spark, shared_data):
    data_dir = shared_data / "sf0.01"
    rows, benchmark_items = (
        [tuple(row.values())[:2] for row in read_rows(data_dir, table)]
        for table in ("documents", "benchmark")
    )
    assert row_multiset(
        benchmark_overlap(spark, str(data_dir)).drop("n_near_items")
    ) == Counter(
        (
            doc_id,
            n_words,
            n_hit,
            len(ids),
            sha256(",".join(sorted(map(str, ids))).encode()).hexdigest(),
            is_contaminated,
        )
        for doc_id, (n_words, n_hit, ids, is_contaminated) in expected_contamination(
            rows, benchmark_items
        ).items()
    )
