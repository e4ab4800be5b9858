"""Lookups and channels: assigning surrogate keys to new labels and mapping between labels and ids.

The seven label tables are combined into one long-format DataFrame of `lookup_name`, `label_id`, `label_text` and
`campaign_name`, so that they can all be processed in a single pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, coalesce, col, isnull

from tillroll.model import CHANNELS, LABEL_TABLES, LOAD_ORDER, Table
from tillroll.operators.firsts import get_first_rows
from tillroll.operators.joins import join_parents
from tillroll.operators.ranking import with_position
from tillroll.operators.reshape import union_all
from tillroll.runtime.scratch import materialize
from tillroll.warehouse import Warehouse

# A label's natural key in long format, and the long-format columns that correspond to a label table's columns.
LABEL_NATURAL_KEY = ["lookup_name", "label_text"]
LABEL_COLUMNS = ["label_id", "label_text", "campaign_name"]


def read_stored_labels(
    warehouse: Warehouse, tables: Sequence[Table] = LABEL_TABLES
) -> DataFrame:
    """Read the label tables into a single long-format DataFrame."""
    return union_all(
        warehouse[table.name].selectExpr(
            f"'{table.name}' AS lookup_name",
            f"{table.key} AS label_id",
            f"{table.text_column} AS label_text",
            (
                "campaign_name"
                if table is CHANNELS
                else "CAST(NULL AS string) AS campaign_name"
            ),
        )
        for table in tables
    )


def extract_label_table(labels: DataFrame, table: Table) -> DataFrame:
    """Select one table's rows from the long-format labels and restore its column names."""
    columns = (
        f"{long_column} AS {table_column}"
        for long_column, table_column in zip(LABEL_COLUMNS, table.columns)
    )
    return labels.where(f"lookup_name = '{table.name}'").selectExpr(*columns)


def get_label_ids(labels: DataFrame) -> DataFrame:
    """Deduplicate labels, keeping the lowest id. Parquet does not enforce uniqueness, so duplicates can exist."""
    return get_first_rows(
        labels, LABEL_NATURAL_KEY, ["label_id", "campaign_name"], ["label_id"]
    )


def combine_labels(
    stored: DataFrame, candidates: DataFrame, order_by: Sequence[str] = LOAD_ORDER
) -> DataFrame:
    """Return one row per stored or candidate label. Labels flagged `is_new` have a null id and their first-seen values.

    `highest_id` is the label's highest stored id, and `first_offered` is the first load that contains it.
    """
    combined = stored.unionByName(candidates, allowMissingColumns=True).withColumn(
        "is_new", isnull("label_id")
    )
    precedence = ["is_new", "label_id", *order_by]
    aggregates = {"highest_id": F.max("label_id"), "first_offered": F.min(order_by[0])}
    return materialize(
        get_first_rows(
            combined,
            LABEL_NATURAL_KEY,
            [*precedence, "campaign_name"],
            precedence,
            **aggregates,
        )
    )


def with_new_ids(
    labels: DataFrame, after: Column, order_by: Sequence[str] = LOAD_ORDER
) -> DataFrame:
    """Assign sequential ids from `after` + 1 to the new labels from `combine_labels`, in order of first occurrence."""
    numbered = with_position(
        labels, [asc_nulls_first("label_id"), *order_by, "lookup_name"]
    )
    return numbered.withColumn(
        "label_id", coalesce("label_id", after + col("position"))
    ).drop("position")


def with_label_ids(
    rows: DataFrame, label_ids: DataFrame, tables: Sequence[Table]
) -> DataFrame:
    """Add each label table's foreign key. Rows with a null or unknown label are kept and get a null id."""

    def get_id_mapping(table: Table) -> DataFrame:
        table_labels = label_ids.where(f"lookup_name = '{table.name}'")
        return table_labels.selectExpr(
            f"label_text AS {table.label}", f"label_id AS {table.key}"
        )

    return join_parents(
        rows, {table.label: get_id_mapping(table) for table in tables}, "left"
    )


def with_label_texts(
    rows: DataFrame, warehouse: Warehouse, tables: Sequence[Table], how: str = "inner"
) -> DataFrame:
    """Add the label text for each table's id, using the export's column names. Channels also add their campaign."""

    def get_text_mapping(table: Table) -> DataFrame:
        return warehouse[table.name].toDF(
            *[table.key, table.label, "channel_campaigns"][: len(table.columns)]
        )

    return join_parents(
        rows, {table.key: get_text_mapping(table) for table in tables}, how
    )


def read_with_labels(
    warehouse: Warehouse, table: Table, how: str = "inner"
) -> DataFrame:
    """Read an entity table joined with the text of all its labels."""
    return with_label_texts(warehouse[table.name], warehouse, table.label_parents, how)
