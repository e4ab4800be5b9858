"""Validate stored tables against the model's constraints, which Parquet, unlike a database, does not enforce."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.constraints import violation_conditions
from tillroll.model import TABLES, Table
from tillroll.operators.reshape import literal_rows, union_all, union_tagged
from tillroll.warehouse import Warehouse
from tillroll.warehouse.faults import find_cell_errors


def find_constraint_violations(warehouse: Warehouse) -> DataFrame:
    """Return the violating `cell_text` values per table, column and `rule`, with each entry's row count in `n_rows`."""
    return union_tagged(
        {table.name: union_all(_iter_violations(warehouse, table)) for table in TABLES},
        "table_name",
    )


def summarize_constraints(warehouse: Warehouse) -> DataFrame:
    """Return one row per constraint, including those with no violations.

    `n_rows` is the number of violating rows and `example` is the minimum violating value.
    """
    constraint_key = ["table_name", "column_name", "rule"]
    violations_df = (
        find_constraint_violations(warehouse)
        .groupBy(*constraint_key)
        .agg(F.sum("n_rows").alias("n_rows"), F.min("cell_text").alias("example"))
    )
    constraints_df = literal_rows(
        violations_df.sparkSession,
        (
            dict(zip(constraint_key, (table.name, *entry)))
            for table in TABLES
            for entry in _iter_constraints(table)
        ),
        "table_name string, column_name string, rule string",
    )
    return constraints_df.join(violations_df, constraint_key, "left").fillna(0)


def _unique_columns(table: Table) -> tuple[str, ...]:
    return (table.key, table.text_column) if table.label else (table.key,)


def _iter_constraints(table: Table) -> Iterator[tuple[str, str]]:
    """Yield a (column, rule) pair for each constraint on the table."""
    yield from (
        (field.name, rule)
        for field in table.fields
        for rule in violation_conditions(field)
    )
    yield from ((column, "not_unique") for column in _unique_columns(table))
    yield from ((parent.key, "no_parent") for parent in table.parents)


def _iter_violations(warehouse: Warehouse, table: Table) -> Iterator[DataFrame]:
    df = warehouse[table.name]

    def count_values(column: str) -> DataFrame:
        return df.where(f"{column} IS NOT NULL").groupBy(column).count()

    def format_violations(counts_df: DataFrame, column: str, rule: str) -> DataFrame:
        return counts_df.selectExpr(
            f"'{column}' AS column_name",
            f"'{rule}' AS rule",
            f"string({column}) AS cell_text",
            "count AS n_rows",
        )

    yield find_cell_errors(df, table.fields, keep=["1 AS n_rows"])
    for column in _unique_columns(table):
        yield format_violations(
            count_values(column).where("count > 1"), column, "not_unique"
        )
    for parent in table.parents:
        orphans_df = count_values(parent.key).join(
            warehouse[parent.name], parent.key, "left_anti"
        )
        yield format_violations(orphans_df, parent.key, "no_parent")
