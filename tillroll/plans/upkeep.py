"""Maintenance jobs for the warehouse and its derived tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from tillroll.functions.dates import DEFAULT_LOAD_DATE, parse_load_date
from tillroll.runtime.scratch import save
from tillroll.sources.store import TableStore
from tillroll.sources.tables import read_export
from tillroll.warehouse.catalog import open_warehouse, open_working_copy
from tillroll.warehouse.compaction import compact_tables
from tillroll.warehouse.corrections import correct_items
from tillroll.warehouse.history import build_contact_history
from tillroll.warehouse.inventory import control_totals
from tillroll.warehouse.labels import LABEL_NATURAL_KEY, read_stored_labels
from tillroll.warehouse.maintenance import (
    LABEL_KEY,
    LabelRename,
    merge_duplicate_variants,
    count_label_references,
    rename_labels,
)
from tillroll.warehouse.offers import unpivot_labels
from tillroll.warehouse.star_table import load_and_refresh
from tillroll.warehouse.totals import refresh_totals, initialize_totals
from tillroll.warehouse.views import build_star_view


def rename_label(
    spark: SparkSession,
    data_dir: str,
    *,
    renames: Sequence[LabelRename],
    target: str | None = None,
) -> DataFrame:
    """Rename labels or channels and return each label's old text, new text and current item count."""
    warehouse = open_working_copy(spark, data_dir, target)
    updated_warehouse = rename_labels(
        warehouse, [LabelRename(*rename) for rename in renames]
    )
    item_counts_df = (
        unpivot_labels(build_star_view(updated_warehouse))
        .groupBy(*LABEL_NATURAL_KEY)
        .count()
    )
    return (
        read_stored_labels(warehouse)
        .selectExpr(*LABEL_KEY, "label_text AS old_text")
        .join(read_stored_labels(updated_warehouse), LABEL_KEY)
        .join(item_counts_df, LABEL_NATURAL_KEY, "left")
        .select(
            *LABEL_KEY,
            "old_text",
            "label_text",
            coalesce("count", lit(0)).alias("n_items"),
        )
    )


def merge_label_variants(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Merge labels that differ only in case or padding and return their reference counts before and after."""
    warehouse, survivors_df = merge_duplicate_variants(
        open_working_copy(spark, data_dir, target)
    )
    counts_df = survivors_df.join(
        count_label_references(warehouse, "refs_after"), LABEL_KEY, "left"
    ).fillna(0, ["refs_after"])
    return counts_df.select(*survivors_df.columns, "refs_after")


def compact_warehouse(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Compact each table in key order, so loads stay fast as they accumulate, and return its control totals."""
    return control_totals(compact_tables(open_working_copy(spark, data_dir, target)))


def refresh_sale_totals(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Add the export's new items to the sale totals stored at `target` and return the totals that changed."""
    totals = initialize_totals(
        TableStore(spark, target), open_warehouse(spark, data_dir).copy_of("sale_items")
    )
    return refresh_totals(totals, read_export(spark, data_dir))


def refresh_star_table(
    spark: SparkSession,
    data_dir: str,
    *,
    day: str = DEFAULT_LOAD_DATE,
    target: str | None = None,
) -> DataFrame:
    """Load one day (YYYYMMDD), refresh the materialized star view, and return its inserted or updated rows."""
    sale_date = parse_load_date(day)
    return load_and_refresh(
        open_working_copy(spark, data_dir, target),
        read_export(spark, data_dir),
        sale_date,
    )


def apply_item_corrections(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Update stored items from their last valid export row and return item and sale totals before and after."""
    return correct_items(
        open_working_copy(spark, data_dir, target), read_export(spark, data_dir)
    )


def customer_contact_history(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Write every version of each customer's names and email with its validity dates (SCD Type 2)."""
    return save(build_contact_history(read_export(spark, data_dir)), target)
