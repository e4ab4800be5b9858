"""Tests for scratch storage, size estimation and concurrent actions."""

from __future__ import annotations

from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from tillroll.runtime.scratch import materialize, scratch_path, scratch_scope
from tillroll.runtime.session import run_concurrently
from tillroll.runtime.sizing import is_broadcastable, ensure_size_known


def first_input_file(df) -> Path:
    return Path(urlparse(df.inputFiles()[0]).path)


def test_scratch_tables_are_written_to_shared_checkpoint_dir(spark):
    scratch_file = first_input_file(materialize(spark.range(3)))
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert scratch_file.is_relative_to(urlparse(checkpoint_dir).path)


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(mock_spark)


def test_scratch_scope_deletes_only_its_own_tables(spark):
    unscoped_file = first_input_file(materialize(spark.range(3)))
    with scratch_scope(spark):
        scoped_files = [
            first_input_file(df)
            for df in run_concurrently(
                spark, materialize, [spark.range(3), spark.range(4)]
            )
        ]
        assert all(file.exists() for file in scoped_files)
    assert unscoped_file.exists()
    assert not any(file.exists() for file in scoped_files)


def test_filtered_large_input_is_broadcastable_only_once_size_is_known(spark):
    filtered_df = spark.range(5_000_000).where("id < 3")
    assert not is_broadcastable(filtered_df)
    assert is_broadcastable(ensure_size_known(filtered_df))


def test_all_concurrent_actions_finish_before_error_is_raised(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda divisor: results.append(6 // divisor), [0, 1, 2])
    assert sorted(results) == [3, 6]
