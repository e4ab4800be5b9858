"""Pruning stored rows by a batch's key bounds must match pruning by the full batch."""

from __future__ import annotations

import pytest

from tests.support.tables import row_multiset, configured
from tillroll.operators.merge import compute_key_bounds, prune_to_batch_keys


@pytest.mark.parametrize(
    "ids",
    [[], [(-5000, None), (7, None), (7, None), (8, None), (20, None), (30_000, None)]],
)
def test_key_bounds_match_batch_pruning_for_null_negative_and_duplicate_ids(
    spark, frame, ids
):
    schema = "one bigint, other bigint"
    batch_df = frame(ids, schema)
    stored_df = frame([(key, key) for key in (None, *range(-9000, 40_000))], schema)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        for key, bounds_df in compute_key_bounds(
            batch_df, dict.fromkeys(batch_df.columns, stored_df)
        ).items():
            assert bounds_df.count() <= 4
            assert row_multiset(
                prune_to_batch_keys(stored_df, bounds_df, key)
            ) == row_multiset(prune_to_batch_keys(stored_df, batch_df, key))
