"""Data quality jobs for the export and the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.model import CATEGORICAL_COLUMNS, FOREIGN_KEYS
from tillroll.operators.reshape import union_all
from tillroll.quality import constraints, csv_cells, domains, figures, keys, reconcile
from tillroll.runtime.scratch import materialize, save
from tillroll.sources.csv_files import read_csv_records
from tillroll.sources.tables import read_export, table_path
from tillroll.warehouse.catalog import open_warehouse
from tillroll.warehouse.faults import classify_errors


def check_row_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each export cell that violates a warehouse constraint, and whether it would fail that day's load."""
    return classify_errors(read_export(spark, data_dir))


def check_cell_types(
    spark: SparkSession, data_dir: str, *, source: str | None = None
) -> DataFrame:
    """List the CSV cells that are malformed or out of range for their column's integer, decimal or date type."""
    return csv_cells.find_malformed_cells(
        read_csv_records(spark, source or table_path(data_dir, "export_csv"))
    )


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the duplicate or null primary keys that append-only daily loads would produce."""
    return keys.appended_key_conflicts(
        open_warehouse(spark, data_dir), read_export(spark, data_dir)
    )


def check_unique_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the labels and channel names that append-only daily loads would duplicate."""
    return keys.appended_label_conflicts(
        open_warehouse(spark, data_dir), read_export(spark, data_dir)
    )


def check_foreign_keys(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Count orphans, unreferenced parents and failed export lookups per foreign key; write any orphans to `target`."""
    warehouse = open_warehouse(spark, data_dir)
    summary = materialize(
        keys.foreign_key_summary(warehouse, read_export(spark, data_dir))
    )
    violated_columns = {
        row.column_name for row in summary.where("n_orphans > 0").collect()
    }
    if violated_columns:
        violated_fks = [
            (child, parent)
            for child, parent in FOREIGN_KEYS
            if parent.key in violated_columns
        ]
        save(union_all(keys.orphan_rows(warehouse, *fk) for fk in violated_fks), target)
    return summary


def check_stored_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the stored tables against every data model constraint, and count the rows that violate each."""
    return constraints.summarize_constraints(open_warehouse(spark, data_dir))


def check_closed_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the export cells whose label or channel is not an approved value in the warehouse."""
    return domains.find_unapproved_labels(
        open_warehouse(spark, data_dir), read_export(spark, data_dir)
    )


def suggest_label_fixes(
    spark: SparkSession, data_dir: str, *, max_distance: int = 2
) -> DataFrame:
    """For each unknown label, suggest a stored label within an edit distance of `max_distance`."""
    return domains.suggest_labels(
        open_warehouse(spark, data_dir), read_export(spark, data_dir), max_distance
    )


def domain_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure month-over-month drift in the distribution of each categorical column."""
    return domains.compute_monthly_drift(
        read_export(spark, data_dir), CATEGORICAL_COLUMNS
    )


def audit_derived_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the export's derived values that are missing or differ from their recomputed values."""
    return figures.find_derived_value_mismatches(read_export(spark, data_dir))


def reconcile_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """List cell-level mismatches for items present in both the export and the warehouse."""
    return reconcile.find_cell_mismatches(
        open_warehouse(spark, data_dir), read_export(spark, data_dir)
    )


def days_to_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each export day's items are fully loaded, partially loaded or missing from the warehouse."""
    return reconcile.find_load_gaps(
        open_warehouse(spark, data_dir), read_export(spark, data_dir)
    )


def stale_product_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the products whose price or cost has changed from the initial values, which the warehouse retains."""
    return reconcile.find_stale_prices(
        open_warehouse(spark, data_dir), read_export(spark, data_dir)
    )
