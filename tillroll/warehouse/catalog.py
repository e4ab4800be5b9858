"""Open a warehouse for reading, or initialise the target warehouse for loads."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tillroll.model import TABLES
from tillroll.sources.store import Link, Snapshot, TableStore
from tillroll.sources.tables import WarehouseDump


def open_warehouse(spark: SparkSession, location: str) -> Snapshot | WarehouseDump:
    """Return the latest snapshot published at `location`, falling back to the `wh_*` tables there."""
    return TableStore(spark, location).latest() or WarehouseDump(spark, location)


def create_warehouse(store: TableStore) -> Snapshot:
    """Publish the eleven empty tables with their schemas, unless the store already contains a warehouse."""
    snapshot = store.latest()
    return snapshot or snapshot.commit(
        {table.name: Link(snapshot.read(table.name, table.schema)) for table in TABLES}
    )


def open_working_copy(
    spark: SparkSession, data_dir: str, target: str | None, start_empty: bool = False
) -> Snapshot:
    """Return the latest snapshot of `target` for a job to update, copying the warehouse in `data_dir` on first use.

    The copy is shallow: large tables still reference the source files, which loads never modify. With
    `start_empty`, a new target is initialised with empty tables instead.
    """
    store = TableStore(spark, target)
    snapshot = create_warehouse(store) if start_empty else store.latest()
    if snapshot:
        return snapshot
    source = open_warehouse(spark, data_dir)
    return snapshot.commit({table.name: source.copy_of(table.name) for table in TABLES})
