"""Helpers for writing test tables and comparing results."""

from __future__ import annotations

import csv
import io
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillroll.plans.sql import load_statement
from tillroll.sources.tables import SCHEMAS

# Plan small test tables like large ones: disable automatic broadcast joins and keep shuffles multi-partition.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
}

_SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string"}


@contextmanager
def configured(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[SparkSession]:
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield spark
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def write_parquet(path: Path, rows: Iterable[Mapping | Sequence], schema: str) -> None:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, Mapping) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, arrow_schema), path)


def write_data_dir(data_dir: Path, **tables: Iterable | None) -> str:
    """Write the tables to `data_dir` as Parquet. Omitted tables are written empty; those passed as None are skipped."""
    for name, schema in SCHEMAS.items():
        if (rows := tables.get(name, [])) is not None:
            write_parquet(data_dir / f"{name}.parquet", rows, schema)
    return str(data_dir)


def read_rows(data_dir: str | Path, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def csv_record(values: Iterable, quoting: int = csv.QUOTE_MINIMAL) -> str:
    """Serialize the values as one CSV record without a line terminator."""
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerow(values)
    return buffer.getvalue().removesuffix("\r\n")


def write_csv(
    path: Path, rows: Iterable[Mapping], columns: Sequence[str], line_end: str = "\n"
) -> str:
    records = [columns, *([row.get(column) for column in columns] for row in rows)]
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(
        "".join(csv_record(record) + line_end for record in records).encode()
    )
    return str(path)


def row_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the DataFrame as a multiset of tuples, optionally selecting only `columns`."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def query_duckdb(data_dir: str | Path, sql: str) -> duckdb.DuckDBPyRelation:
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection.sql(sql)


def assert_matches_statement(
    result: DataFrame, job_name: str, data_dir: str | Path
) -> None:
    assert_matches_sql(result, load_statement(job_name), data_dir)


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str | Path) -> None:
    """Assert that the columns, types and rows match DuckDB's. Only doubles are compared with a tolerance."""
    expected = query_duckdb(data_dir, sql)
    dtypes = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert result.dtypes == list(zip(expected.columns, dtypes))

    def sort_key(row: tuple) -> list[str]:
        return [repr(value) for value, dtype in zip(row, dtypes) if dtype != "double"]

    actual_rows, expected_rows = (
        sorted(map(tuple, rows), key=sort_key)
        for rows in (result.collect(), expected.fetchall())
    )
    assert len(actual_rows) == len(expected_rows)
    for row, expected_row in zip(actual_rows, expected_rows):
        approx_row = tuple(
            pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
            for value in expected_row
        )
        assert row == approx_row, f"{row} != {expected_row}"
