"""Validation of export rows. An error is a cell value that violates a warehouse constraint.

A load only checks its candidate rows. Customer and product attributes come from each key's first row of the day,
so an error in those columns blocks the day's load only on that row. Any other error on a dated row is blocking.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    map_filter,
    map_from_arrays,
    posexplode,
)

from tillroll.functions.constraints import violated_rule
from tillroll.model import CUSTOMERS, LOADED_FIELDS, PRODUCTS, Field
from tillroll.operators.joins import prefilter_by_keys
from tillroll.runtime.sizing import is_broadcastable, materialize_sparse

FIRST_ROW_KEYS = (CUSTOMERS.key, PRODUCTS.key)

# Columns that are read only from a key's first row of the day, mapped to that key column.
FIRST_ROW_COLUMNS = {
    field.name: table.key
    for table in (CUSTOMERS, PRODUCTS)
    for field in table.fields[1:]
    if field in LOADED_FIELDS
}


def _build_validation_rules(rows: DataFrame, fields: Sequence[Field]) -> list[Column]:
    """Build a check per field. For rows parsed from text, cells listed in the `malformed` array are also errors."""
    malformed_column = "malformed" if "malformed" in rows.columns else None
    return [violated_rule(field, malformed_column) for field in fields]


def find_cell_errors(
    rows: DataFrame,
    fields: Sequence[Field] = LOADED_FIELDS,
    keep: Sequence[str] = ("line_no", "sale_date"),
) -> DataFrame:
    """Return one row per error in `fields`, with the `keep` columns, `column_name`, `rule` and `cell_text`."""
    names_sql = ", ".join(f"'{field.name}'" for field in fields)
    values_sql = ", ".join(f"string({field.name})" for field in fields)
    return (
        rows.select(
            "*",
            posexplode(array(*_build_validation_rules(rows, fields))).alias(
                "field_no", "rule"
            ),
        )
        .where("rule IS NOT NULL")
        .selectExpr(
            *keep,
            f"elt(field_no + 1, {names_sql}) AS column_name",
            "rule",
            f"elt(field_no + 1, {values_sql}) AS cell_text",
        )
    )


def _has_error(rows: DataFrame) -> Column:
    return coalesce(*_build_validation_rules(rows, LOADED_FIELDS)).isNotNull()


def with_error_flag(rows: DataFrame) -> DataFrame:
    """Add the `_has_fault` flag. Persisting it lets `split_valid_invalid` split the rows without revalidating them."""
    return rows.withColumn("_has_fault", _has_error(rows))


def split_valid_invalid(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into valid and invalid. Invalid rows get a `faults` map from column name to violated rule."""
    rules = _build_validation_rules(rows, LOADED_FIELDS)
    has_error = col("_has_fault") if "_has_fault" in rows.columns else _has_error(rows)
    rules_by_column = map_from_arrays(
        lit([field.name for field in LOADED_FIELDS]), array(*rules)
    )
    errors = map_filter(rules_by_column, lambda _, rule: rule.isNotNull())
    invalid_rows = materialize_sparse(
        rows.where(has_error).drop("_has_fault").withColumn("faults", errors)
    )
    if not is_broadcastable(invalid_rows):
        return rows.where(~has_error), invalid_rows
    # An anti join on line number lets downstream queries prune columns that are only needed for validation.
    return (
        rows.join(broadcast(invalid_rows.select("line_no")), "line_no", "left_anti"),
        invalid_rows,
    )


def classify_errors(rows: DataFrame, load_column: str = "sale_date") -> DataFrame:
    """Return cell errors with a `blocking` flag for those that fail their load. By default, each day is one load.

    All columns are scanned once. First rows are then found from the id columns, as the minimum line number per load
    and key. When errors are sparse, that lookup is limited to the keys that have errors.
    """
    owner_entries_sql = ", ".join(
        f"'{column}', '{key}'" for column, key in FIRST_ROW_COLUMNS.items()
    )
    errors = materialize_sparse(
        find_cell_errors(rows, keep=["line_no", load_column, *FIRST_ROW_KEYS])
    ).withColumn("owner", expr(f"map({owner_entries_sql})[column_name]"))

    def unpivot_keys(df: DataFrame, keep: str) -> DataFrame:
        return df.unpivot(
            [load_column, keep], list(FIRST_ROW_KEYS), "key_column", "key_value"
        ).dropna()

    group_keys = [load_column, "key_column", "key_value"]
    keys_with_errors = unpivot_keys(errors, "owner").where("owner = key_column")
    first_lines = (
        prefilter_by_keys(unpivot_keys(rows, "line_no"), keys_with_errors, group_keys)
        .groupBy(*group_keys)
        .agg(F.min("line_no").alias("line_no"))
        .selectExpr(load_column, "line_no", "key_column AS owner", "true AS is_first")
    )
    return errors.join(
        first_lines, [load_column, "line_no", "owner"], "left"
    ).selectExpr(
        "line_no",
        "column_name",
        load_column,
        "rule",
        "cell_text",
        f"coalesce(is_first, owner IS NULL AND {load_column} IS NOT NULL) AS blocking",
    )


def get_load_statuses(
    rows: DataFrame, errors: DataFrame, load_column: str = "sale_date"
) -> DataFrame:
    """Return each load's `status` (loaded or rejected), `n_rows` and `blocking_rows`, given `classify_errors` output."""
    row_counts = rows.where(f"{load_column} IS NOT NULL").selectExpr(
        load_column, "1 AS n_rows", "0 AS blocking_rows"
    )
    blocking_lines = errors.where("blocking").select(load_column, "line_no").distinct()
    return (
        row_counts.unionByName(
            blocking_lines.selectExpr(load_column, "0 AS n_rows", "1 AS blocking_rows")
        )
        .groupBy(load_column)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("blocking_rows").alias("blocking_rows"),
        )
        .selectExpr(
            load_column,
            "if(blocking_rows > 0, 'rejected', 'loaded') AS status",
            "n_rows",
            "blocking_rows",
        )
    )
