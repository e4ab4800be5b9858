"""Read the Parquet tables in a data directory with their declared schemas.

Each table is stored as `<name>.parquet`, which may be a single file or a directory of files.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from tillroll.model import EXPORT_SCHEMA, LOOKUPS, TABLES
from tillroll.runtime.files import Folder
from tillroll.sources.store import Change, Link, Replace, read_folders

SCHEMAS = {
    "sales_export": EXPORT_SCHEMA,
    "export_csv": "line_no bigint, file_name string, csv_text string",
    "task_payloads": "payload_id bigint, json_text string",
    "ingest_requests": "request_id bigint, requested_at timestamp, entry_point string, ingestion_date string",
    "wh_labels": "label_id bigint, lookup_name string, label_text string",
    **{f"wh_{table.name}": table.schema for table in TABLES if table not in LOOKUPS},
}

_LOOKUPS = {lookup.name: lookup for lookup in LOOKUPS}


def table_path(data_dir: str, name: str) -> str:
    """Return the table's path within a data directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table defined in `SCHEMAS`, preserving the declared column order even if it is partitioned."""
    return read_folders(spark, SCHEMAS[name], [table_path(data_dir, name)])


def read_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the flat export: `line_no` and the 29 export columns. Loads prune partitions if it is partitioned by day."""
    return read_table(spark, data_dir, "sales_export")


class WarehouseDump(Mapping[str, DataFrame]):
    """The eleven warehouse tables, backed by a data directory's `wh_*` tables, with the six lookups in `wh_labels`.

    A table's files are listed lazily on first access, so only the tables a job reads need to exist.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        self._data_dir = data_dir
        self._read = cache(partial(read_table, spark, data_dir))

    def __getitem__(self, name: str) -> DataFrame:
        if name not in _LOOKUPS:
            return self._read(f"wh_{name}")
        key_column, text_column = _LOOKUPS[name].columns
        labels = self._read("wh_labels").where(f"lookup_name = '{name}'")
        return labels.selectExpr(
            f"label_id AS {key_column}", f"label_text AS {text_column}"
        )

    def __iter__(self) -> Iterator[str]:
        return (table.name for table in TABLES)

    def __len__(self) -> int:
        return len(TABLES)

    def copy_of(self, name: str) -> Change:
        """Return a change that copies this table into a store. Only lookups are rewritten, as they share files."""
        if name in _LOOKUPS:
            return Replace(self[name])
        return Link(
            self[name],
            [Folder(self._spark, table_path(self._data_dir, f"wh_{name}")).uri],
        )
