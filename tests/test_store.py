"""Tests for atomic multi-table commits."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.errors import PySparkException
from tests.support.tables import row_multiset, write_parquet
from tillroll.sources.store import Append, Link, PublishConflict, Replace, ReplaceKeys

SCHEMA = "id bigint, text string"


def test_earlier_versions_stay_readable(store, frame):
    df = frame([(1, "a")], SCHEMA)
    for change_type in (Append, Append, Replace):
        store.latest().commit({"table": change_type(df)})
    assert [store.at(version)["table"].count() for version in (1, 2, 3)] == [1, 2, 1]


def test_latest_version_is_resolved_after_each_commit(store):
    for version in range(10):
        assert store.latest().version == version
        store.latest().commit({}, step=version)
    assert store.latest().notes == {"step": 9}


def test_failed_write_aborts_entire_commit(store, frame):
    df = frame([(1, "a")], SCHEMA)
    snapshot = store.latest().commit({"one": Append(df), "other": Append(df)})
    with pytest.raises(PySparkException):
        snapshot.commit(
            {
                "one": Append(df),
                "other": Append(df.where("assert_true(id < 0) IS NULL")),
            }
        )
    assert store.latest().paths == snapshot.paths


def test_commit_from_stale_snapshot_raises_conflict(store, frame):
    snapshot = store.latest()
    snapshot.commit({"table": Append(frame([(1, "first")], SCHEMA))})
    with pytest.raises(PublishConflict):
        snapshot.commit({"table": Append(frame([(2, "second")], SCHEMA))})
    assert list(row_multiset(store.latest()["table"])) == [(1, "first")]


def test_replace_keys_preserves_partition_column_of_linked_table(
    spark, store, frame, tmp_path, either_plan
):
    source = tmp_path / "100% of #1"
    write_parquet(source / "text=low/rows.parquet", zip([1, 2, None]), "id bigint")
    write_parquet(source / "text=high/rows.parquet", [(9000,)], "id bigint")
    linked = store.latest().commit(
        {"table": Link(spark.read.parquet(str(source)), [str(source)])}
    )

    after_insert = linked.commit(
        {"table": ReplaceKeys(frame([(3, "new")], SCHEMA), ["id"])}
    )
    after_update = after_insert.commit(
        {"table": ReplaceKeys(frame([(2, "new"), (None, "new")], SCHEMA), ["id"])}
    )

    assert str(source) in after_insert.paths["table"]
    assert row_multiset(after_update["table"]) == Counter(
        [(1, "low"), (2, "new"), (3, "new"), (None, "new"), (9000, "high")]
    )
    assert linked["table"].count() == 4


def test_bucket_count_increases_when_buckets_exceed_target_size(
    store, frame, monkeypatch
):
    snapshot, bucket_counts = store.latest(), []
    for i, bucket_bytes in enumerate([10**9, 10**9, 1000]):
        monkeypatch.setattr("tillroll.sources.store.BUCKET_BYTES", bucket_bytes)
        df = frame([(key, str(i)) for key in range(2000 - 999 * i)], SCHEMA)
        snapshot = snapshot.commit({"table": ReplaceKeys(df, ["id"])})
        bucket_counts.append(len(snapshot.paths["table"]))
    assert bucket_counts[:2] == [1, 1] and bucket_counts[2] > 4
    assert row_multiset(snapshot["table"], "text") == {
        ("0",): 999,
        ("1",): 999,
        ("2",): 2,
    }
