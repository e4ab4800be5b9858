"""Connected components, each labelled with its minimum node id."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.components import connected_components
from tillroll.operators.joins import join_parent
from tillroll.runtime.scratch import materialize

# Graphs with up to this many edges (4 MB) are processed in one task. Larger ones are contracted by distributed joins.
TASK_EDGES = 250_000


def smallest_reachable(edges: DataFrame) -> DataFrame:
    """Return each `id` and its minimum reachable id as `component`, given materialized undirected edges (id pairs)."""
    if edges.count() <= TASK_EDGES:
        return materialize(
            edges.toDF("a", "b")
            .coalesce(1)
            .mapInArrow(_label_edges, "id bigint, component bigint")
        )
    members = materialize(connected_components(edges).toDF("id", "leader"))
    min_ids = members.groupBy("leader").agg(F.min("id").alias("component"))
    return materialize(
        join_parent(members, min_ids, "leader").select("id", "component")
    )


def local_components(a: np.ndarray, b: np.ndarray, n_nodes: int) -> np.ndarray:
    """Label each node in `range(n_nodes)` with the minimum node in its component, given edges `(a[i], b[i])`."""
    labels = np.arange(n_nodes)
    while len(a):
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(next_labels := labels[labels], labels):
            labels = next_labels
        is_unmerged = labels[a] != labels[b]
        a = labels[a[is_unmerged]]
        b = labels[b[is_unmerged]]
    return labels


def _label_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if edge_arrays := [np.column_stack(batch.columns) for batch in batches]:
        ids, endpoints = np.unique(np.concatenate(edge_arrays), return_inverse=True)
        yield pa.record_batch(
            {
                "id": ids,
                "component": ids[
                    local_components(*endpoints.reshape(-1, 2).T, len(ids))
                ],
            }
        )
