"""Resumable backfill that tracks processed days in a ledger committed together with the tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, struct

from tillroll.model import CONTACT_COLUMNS, ENTITIES, LOADED_COLUMNS
from tillroll.operators.merge import compute_key_bounds, prune_to_batch_keys
from tillroll.runtime.scratch import materialize, scratch_scope
from tillroll.sources.store import Append, Snapshot, TableStore
from tillroll.warehouse.faults import get_load_statuses, classify_errors
from tillroll.warehouse.history import get_daily_contacts
from tillroll.warehouse.loads import days_between, rows_of_loaded_days
from tillroll.warehouse.merge import INSERTIONS, merge_rows
from tillroll.warehouse.offers import conform, filter_dated_rows

LEDGER = "load_ledger"
_LEDGER_SCHEMA = (
    "sale_date date, status string, n_rows bigint, new_labels bigint, new_customers bigint, new_products bigint, "
    "new_sales bigint, new_items bigint, changed_customers bigint"
)
_PROGRESS_KEY = "backfilled_through"


def read_ledger(warehouse: Snapshot) -> DataFrame:
    """Read the ledger, which has one row per day processed by the backfill."""
    return warehouse.read(LEDGER, _LEDGER_SCHEMA)


def _detect_contact_changes(
    customers: DataFrame, rows: DataFrame, keys_from: DataFrame
) -> DataFrame:
    """Return one `event` per customer and day (`load`) on which the customer's contact details changed."""
    existing_customers = prune_to_batch_keys(customers, keys_from, "customer_id")
    stored_contacts = existing_customers.select(
        "customer_id", struct(*CONTACT_COLUMNS).alias("stored")
    )
    contacts = get_daily_contacts(conform(rows)).join(
        stored_contacts, "customer_id", "left"
    )
    changes = contacts.where("coalesce(previous, stored) != contact")
    return changes.selectExpr("'changed_customers' AS event", "sale_date AS load")


def _build_ledger_entries(load_statuses: DataFrame, events: DataFrame) -> DataFrame:
    event_names = ("new_labels", *INSERTIONS.values(), "changed_customers")
    counts = events.groupBy(col("load").alias("sale_date")).agg(
        *(expr(f"count_if(event = '{name}') AS {name}") for name in event_names)
    )
    return (
        load_statuses.select("sale_date", "status", "n_rows")
        .join(counts, "sale_date", "left")
        .fillna(0)
    )


def _get_pending_rows(
    warehouse: Snapshot, export: DataFrame, end_date: date | None
) -> DataFrame:
    rows = filter_dated_rows(days_between(export, None, end_date))
    high_water_mark = warehouse.notes.get(_PROGRESS_KEY)
    return (
        rows.where(f"sale_date > DATE '{high_water_mark}'") if high_water_mark else rows
    )


def prepare_next_days(
    warehouse: Snapshot, export: DataFrame, end_date: date | None = None
) -> Snapshot | None:
    """Write an unpublished snapshot that loads the days after the last ledger entry. Return None if none remain.

    The export is scanned once, and the ledger counts are derived from the same rows that the merge inserts.
    """
    with scratch_scope(warehouse.store.spark):
        rows = materialize(
            _get_pending_rows(warehouse, export, end_date).select(
                "line_no", *LOADED_COLUMNS
            )
        )
        load_statuses = materialize(get_load_statuses(rows, classify_errors(rows)))
        (high_water_mark,) = load_statuses.agg(
            F.max("sale_date").cast("string")
        ).first()
        if high_water_mark is None:
            return None
        accepted_rows = rows_of_loaded_days(rows, load_statuses)
        key_bounds = compute_key_bounds(
            accepted_rows, {table.key: warehouse[table.name] for table in ENTITIES}
        )
        merge = merge_rows(warehouse, accepted_rows, keys_from=key_bounds).computed()
        contact_changes = _detect_contact_changes(
            warehouse["customers"], accepted_rows, key_bounds["customer_id"]
        )
        events = merge.insertions().unionByName(contact_changes)
        changes = merge.changes | {
            LEDGER: Append(_build_ledger_entries(load_statuses, events))
        }
        return warehouse.prepare(changes, **{_PROGRESS_KEY: high_water_mark})


def resume_backfill(
    store: TableStore,
    export: DataFrame,
    end_date: date | None = None,
    days_per_commit: int | None = None,
) -> Snapshot:
    """Resume the backfill after the last published ledger entry, up to and including `end_date`.

    If `days_per_commit` is set, commit in batches of that many non-empty days, so a crash loses at most one batch.
    """
    warehouse, batch_end_dates = store.latest(), []
    if days_per_commit:
        pending_dates = sorted(
            _get_pending_rows(warehouse, export, end_date)
            .agg(collect_set("sale_date"))
            .first()[0]
        )
        batch_end_dates = pending_dates[days_per_commit - 1 : -1 : days_per_commit]
    for batch_end_date in (*batch_end_dates, end_date):
        if prepared := prepare_next_days(warehouse, export, batch_end_date):
            warehouse = store.publish(prepared)
    return warehouse
