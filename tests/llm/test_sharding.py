from __future__ import annotations

from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql.functions import col

from tests.llm.made_up import edge_case_rows, with_conflicting_columns
from tests.support.tables import row_multiset, read_rows
from tillroll.llm.queries import document_shards
from tillroll.llm.sharding import assign_shards, permute_index, write_shards


def test_permute_index_is_bijective_and_uncorrelated(spark):
    for size in (1, 2, 3, 5, 16, 17, 1025, 10_001):
        permuted = [
            index
            for (index,) in spark.range(size)
            .select(permute_index(col("id"), size, seed=7))
            .collect()
        ]
        assert sorted(permuted) == list(range(size))
    assert abs(np.corrcoef(permuted, range(size))[0, 1]) < 0.05
    assert abs(np.corrcoef(permuted[1:], permuted[:-1])[0, 1]) < 0.05


def test_permute_index_supports_random_access_in_large_range(spark):
    size = 10**15 + 7
    permuted = {
        index
        for (index,) in spark.range(size - 1000, size)
        .select(permute_index(col("id"), size, 0))
        .collect()
    }
    assert (
        len(permuted) == 1000
        and 0 <= min(permuted) < size // 10
        and max(permuted) < size
    )


def test_edge_case_rows_get_unique_shard_slots(docs):
    rows = [(doc_id, "same") for doc_id in range(50)] + edge_case_rows()
    sharded_df = assign_shards(
        with_conflicting_columns(docs(rows), "shard", "range", "before"), 4
    )
    assert row_multiset(sharded_df, "doc_id", "text") == Counter(rows)
    assert row_multiset(sharded_df, "slot", "shard") == Counter(
        divmod(position, 4) for position in range(len(rows))
    )
    assert row_multiset(sharded_df, "range", "row") == {("extra", "extra"): len(rows)}


def test_shard_assignment_depends_on_seed_not_row_order_or_partitioning(docs, request):
    rows = [(doc_id, f"text {doc_id}") for doc_id in range(200)]
    baseline, reseeded = (
        row_multiset(assign_shards(docs(rows), 7, seed=seed)) for seed in (0, 1)
    )
    request.getfixturevalue("large_plans")
    assert row_multiset(assign_shards(docs(rows[::-1]).repartition(5), 7)) == baseline
    assert len(baseline & reseeded) < 10


def test_written_shards_are_in_slot_order(docs, tmp_path, large_plans):
    write_shards(
        assign_shards(docs((doc_id, "text") for doc_id in range(101)), 2),
        str(tmp_path / "shards"),
    )
    for shard, size in enumerate((51, 50)):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == list(range(size))


def test_empty_input_returns_no_shards(docs):
    assert assign_shards(docs([]), 3).collect() == []


def test_document_shards_on_sample_corpus(spark, shared_data):
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_rows(shared_data / "sf0.001", "documents")
    }
    result = document_shards(spark, str(shared_data / "sf0.001"))
    assert row_multiset(
        result, "doc_id", "size", "text_crc32", "law", "grown_shard"
    ) == Counter(
        (doc_id, len(text) + 8, crc32(text), "rows", None)
        for doc_id, text in texts.items()
    )
    assert row_multiset(result, "slot", "shard") == Counter(
        divmod(position, 24) for position in range(len(texts))
    )
