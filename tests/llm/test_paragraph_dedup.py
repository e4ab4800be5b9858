from __future__ import annotations

from random import Random

import numpy as np
import pytest

from tests.llm.brute_force import (
    jaccard_neighbours,
    shingle_set,
    connected_components,
    split_words,
)
from tests.llm.made_up import (
    deduplicate_by_id,
    apply_random_edits,
    edge_case_rows,
    random_paragraph,
    with_conflicting_columns,
)
from tillroll.llm import similar_sets
from tillroll.llm.arrays import RaggedArray, mix
from tillroll.llm.paragraph_dedup import Banding, remove_duplicate_paragraphs


def test_paragraph_deduplication_matches_brute_force(docs, tiny_blocks):
    rng = Random(2)
    passages = [random_paragraph(rng, 70) for _ in range(4)] + [
        "Too short to count.",
        "Just five words are here.",
    ]

    def generate_paragraph() -> str:
        is_shared = rng.random() < 0.5
        return (
            apply_random_edits(rng, rng.choice(passages), rng.randint(0, 2))
            if is_shared
            else random_paragraph(rng, 20)
        )

    rows = [
        (100 - i, "\n".join(generate_paragraph() for _ in range(5))) for i in range(70)
    ] + edge_case_rows()
    lines = {
        doc_id: text.split("\n") for doc_id, text in deduplicate_by_id(rows).items()
    }
    canonical_keys = connected_components(
        jaccard_neighbours(
            {
                (doc_id, line_index): shingle_set(line)
                for doc_id in lines
                for line_index, line in enumerate(lines[doc_id])
                if len(split_words(line)) >= 5
            }
        )
    )

    # `passage_words` exceeds every document's length, so only paragraph-level deduplication applies.
    docs_df = with_conflicting_columns(docs(rows), "starts", "part")
    result = remove_duplicate_paragraphs(docs_df, passage_words=10**6).collect()
    assert sorted(row.doc_id for row in result) == list(lines)
    for doc_id, n_chars, n_paragraphs_removed, text in result:
        line_keys = [(doc_id, line_index) for line_index in range(len(lines[doc_id]))]
        expected_lines = [
            line
            for key, line in zip(line_keys, lines[doc_id])
            if canonical_keys.get(key, key) == key
        ]
        assert (text, n_paragraphs_removed) == (
            "\n".join(expected_lines),
            len(line_keys) - len(expected_lines),
        )
        assert n_chars == len("\n".join(lines[doc_id]))


def test_avoids_all_pairs_comparison_for_variants_below_threshold(
    spark, docs, tiny_blocks, monkeypatch
):
    n_tiles = spark.sparkContext.accumulator(0)
    original_tile_forest = similar_sets._tile_forest

    def counting_tile_forest(sides, min_percent):
        n_tiles.add(1)
        return original_tile_forest(sides, min_percent)

    monkeypatch.setattr(similar_sets, "_tile_forest", counting_tile_forest)
    shared_prefix = random_paragraph(Random(4), 60)
    variants = [
        " ".join([shared_prefix, *(f"own{doc_id}x{position}" for position in range(9))])
        for doc_id in range(200)
    ]
    near_duplicates = [f"{variant} again" for variant in variants[::20]]

    result = remove_duplicate_paragraphs(
        docs(enumerate(variants + near_duplicates)), passage_words=10**6
    )

    assert [row.text for row in sorted(result.collect())] == variants + [""] * len(
        near_duplicates
    )
    assert 0 < n_tiles.value < 10 * len(variants) / similar_sets.BLOCK_ROWS


def test_removes_duplicate_passages_within_paragraphs(docs, tiny_chunks):
    rng = Random(3)
    passages = [
        " ".join(f"wörd{size}x{position}" for position in range(size))
        for size in (39, 50, 51, 200)
    ]
    doc_segments = [
        (
            f"{random_paragraph(rng, 90)} {doc_id}",
            passages[doc_id % 4],
            f"{doc_id} {random_paragraph(rng, 90)}",
        )
        for doc_id in range(40)
    ]
    result = remove_duplicate_paragraphs(
        docs(enumerate(map(" ".join, doc_segments)))
    ).collect()
    for row in result:
        prefix, passage, suffix = doc_segments[row.doc_id]
        assert (
            row.text.startswith(prefix)
            and row.text.endswith(suffix)
            and row.n_paragraphs_removed == 0
        )
        if row.doc_id < 4 or passage == passages[0]:
            assert row.text == " ".join(doc_segments[row.doc_id])
        else:
            assert row.text.count("wörd") <= min(20, passage.count("wörd") - 40)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "no paragraph")]])
def test_corpus_without_paragraphs_is_unchanged(docs, rows):
    result = remove_duplicate_paragraphs(docs(rows))
    assert {row.doc_id: row.text for row in result.collect()} == deduplicate_by_id(rows)


def test_lsh_band_collision_rate_matches_tuned_rate():
    banding = Banding.tuned(0.8, 0.9999)
    assert banding == (24, 5)
    shingle_hashes = mix(np.arange(5000 * 50)).reshape(5000, 50)

    def measure_collision_rate(n_exclusive: int) -> float:
        sides = shingle_hashes[:, : 50 - n_exclusive], shingle_hashes[:, n_exclusive:]
        left_keys, right_keys = (
            banding.keys(
                RaggedArray.of_sizes(side.ravel(), [50 - n_exclusive] * 5000)
            ).values
            for side in sides
        )
        return (left_keys == right_keys).reshape(5000, -1).any(axis=1).mean()

    assert measure_collision_rate(5) >= 0.999
    assert measure_collision_rate(15) == pytest.approx(
        banding.collision_rate(0.4), abs=0.03
    )


def test_banding_rejects_unreachable_recall():
    with pytest.raises(ValueError, match="cannot reach"):
        Banding.tuned(0.01, 0.9999)
