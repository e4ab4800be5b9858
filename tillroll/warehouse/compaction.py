"""Compaction of tables fragmented into small files by repeated loads or streaming micro-batches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tillroll.runtime.session import run_concurrently
from tillroll.sources.store import Replace, Snapshot, is_external_path
from tillroll.warehouse.staging_area import STAGED_EXPORT_TABLE


def compact_tables(snapshot: Snapshot) -> Snapshot:
    """Rewrite each table into a single directory, sorted by its first column, and commit the result.

    Sorted files cover disjoint key ranges, which improves file skipping in later loads. The staged export is
    excluded because it is read and replaced by day.
    """
    spark = snapshot.store.spark
    table_names = [
        name
        for name, paths in snapshot.paths.items()
        if paths and name != STAGED_EXPORT_TABLE
    ]

    def read_sorted_by_key(name: str) -> DataFrame:
        # Streaming writes add columns outside the declared schema. Preserve them, as the stream still needs them.
        managed_paths = [
            path for path in snapshot.paths[name] if not is_external_path(path)
        ]
        declared_schema = snapshot[name].schema
        file_schema = (
            spark.read.parquet(*managed_paths, mergeSchema=True).schema
            if managed_paths
            else []
        )
        extra_fields = (
            field for field in file_schema if field.name not in declared_schema.names
        )
        rows = snapshot.read(
            name, StructType([*declared_schema, *extra_fields]).toDDL()
        )
        key = declared_schema.names[0]
        return rows.repartitionByRange(key).sortWithinPartitions(key)

    return snapshot.commit(
        dict(
            zip(
                table_names,
                map(Replace, run_concurrently(spark, read_sorted_by_key, table_names)),
            )
        )
    )
