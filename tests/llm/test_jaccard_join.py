from __future__ import annotations

from collections import Counter
from random import Random

import pytest

from tests.llm.brute_force import jaccard_neighbours, shingle_set, connected_components
from tests.llm.made_up import (
    deduplicate_by_id,
    apply_random_edits,
    edge_case_rows,
    random_paragraph,
    with_conflicting_columns,
)
from tests.support.tables import row_multiset, read_rows
from tillroll.llm import components
from tillroll.llm.jaccard_join import drop_near_duplicates, jaccard_components
from tillroll.llm.queries import near_duplicates


def expected_components(
    rows, count_links: bool = True, width: int = 5, min_percent: int = 80
) -> Counter:
    shingles = {
        doc_id: shingle_set(text, width)
        for doc_id, text in deduplicate_by_id(rows).items()
    }
    adjacency = jaccard_neighbours(shingles, min_percent)
    labels = connected_components(adjacency)
    return Counter(
        (
            doc_id,
            len(shingles[doc_id]),
            labels[doc_id],
            *[len(adjacency[doc_id])] * count_links,
        )
        for doc_id in shingles
    )


def make_near_duplicate_corpus() -> list[tuple[int, str]]:
    """Build a corpus with borderline near-duplicates, a chain of successive edits, exact duplicates and a common line."""
    rng = Random(1)
    base_text = random_paragraph(rng, 120)
    edit_chain = [random_paragraph(rng, 100)]
    shared_line = random_paragraph(rng, 12)
    for _ in range(25):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 2))
    texts = (
        [apply_random_edits(rng, base_text, rng.randint(1, 3)) for _ in range(90)]
        + edit_chain
        + [edit_chain[3].upper()] * 4
    )
    texts += [
        f"{shared_line} {random_paragraph(rng, rng.randint(0, 4))}" for _ in range(40)
    ] + ["a b", "A  B", "a b c", "b a"]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("count_links", [True, False])
def test_components_across_many_blocks_match_brute_force(
    docs, tiny_blocks, count_links
):
    rows = make_near_duplicate_corpus() + edge_case_rows()
    result = jaccard_components(
        with_conflicting_columns(docs(rows), "component_id"), count_links=count_links
    )
    assert row_multiset(result) == expected_components(rows, count_links)


def test_custom_width_and_threshold_with_large_input_plans(
    docs, tiny_chunks, large_plans
):
    rows = make_near_duplicate_corpus()
    assert row_multiset(jaccard_components(docs(rows), 2, 55)) == expected_components(
        rows, width=2, min_percent=55
    )


def test_similarity_threshold_is_inclusive(docs):
    rows = [(1, "a b c d e f g h"), (2, "a b c d e f g h i"), (3, "b c d e f g h")]
    deduped_df = drop_near_duplicates(
        with_conflicting_columns(
            docs([*rows, *rows, (4, None), (5, None)]), "component_id"
        )
    )
    assert row_multiset(deduped_df, "doc_id", "component_id") == Counter(
        (doc_id, "extra") for doc_id in (1, 3, 4, 5)
    )


def test_empty_input_returns_no_rows(docs):
    assert jaccard_components(docs([])).collect() == []


def test_labels_components_when_graph_exceeds_task_edge_limit(frame, monkeypatch):
    monkeypatch.setattr(components, "TASK_EDGES", 2)
    edges_df = frame([(5, 3), (3, 9), (9, 1), (7, 8)], "a bigint, b bigint")
    assert dict(components.smallest_reachable(edges_df).collect()) == {
        1: 1,
        3: 1,
        5: 1,
        9: 1,
        7: 7,
        8: 7,
    }


def test_near_duplicates_matches_brute_force_on_sample_corpus(spark, shared_data):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_rows(shared_data / "sf0.001", "documents")
    ]
    assert row_multiset(
        near_duplicates(spark, str(shared_data / "sf0.001"))
    ) == expected_components(rows)
