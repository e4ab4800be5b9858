"""Load the warehouse from a stream of export rows that may arrive out of order.

The result matches running daily loads in date order. To achieve this, each row written by the stream has an
extra `origin` column holding its source date and line number. A late-arriving row replaces the stored row if
it comes earlier in load order. Rows that predate the stream have no origin and are retained.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from tillroll.model import (
    CHANNELS,
    CONTACT_COLUMNS,
    CUSTOMERS,
    ENTITIES,
    LOAD_ORDER,
    Table,
)
from tillroll.operators.firsts import get_first_rows
from tillroll.operators.merge import (
    compute_key_bounds,
    prune_to_batch_keys,
    join_old_and_new,
)
from tillroll.runtime.scratch import materialize
from tillroll.runtime.session import run_concurrently
from tillroll.runtime.sizing import ensure_size_known
from tillroll.sources.store import AppendIfNotEmpty, Change, ReplaceKeys, Snapshot
from tillroll.streaming.runner import StoredStream
from tillroll.warehouse.faults import split_valid_invalid, with_error_flag
from tillroll.warehouse.labels import with_label_ids
from tillroll.warehouse.merge import merge_labels
from tillroll.warehouse.offers import (
    conform,
    get_customer_candidates,
    get_insert_candidates,
    get_label_candidates,
    build_latest_contact_sort_key,
)
from tillroll.warehouse.quarantine import build_quarantine_change

# Tables whose values depend on which row comes first for each key.
_UPSERT_TABLES = (CHANNELS, *ENTITIES)


def build_ingest_stream(export: DataFrame) -> StoredStream:
    """Build a stream that atomically merges each batch into the eleven tables and invalid rows into `quarantine`."""
    return StoredStream("ingest", export, _merge_batch)


def _merge_batch(warehouse: Snapshot, batch: DataFrame) -> dict[str, Change]:
    # Spark cannot prune a micro-batch's columns, so materialize large batches for the many narrow reads that follow.
    valid_rows, invalid_rows = split_valid_invalid(
        ensure_size_known(with_error_flag(batch))
    )
    conformed_rows = conform(valid_rows)
    labels = materialize(get_label_candidates(conformed_rows))
    label_ids, changes = merge_labels(warehouse, labels)
    (min_batch_date,) = label_ids.agg(F.min("first_offered").cast("string")).first()
    key_bounds = compute_key_bounds(
        conformed_rows,
        {table.key: warehouse.read(table.name, table.schema) for table in ENTITIES},
    )

    def build_table_change(table: Table) -> Change:
        candidates = _offers(
            _get_channel_rows(labels) if table is CHANNELS else conformed_rows,
            label_ids,
            table,
        )
        return _merge_table(
            warehouse,
            table,
            candidates,
            key_bounds.get(table.key, candidates),
            min_batch_date,
        )

    table_changes = run_concurrently(
        batch.sparkSession, build_table_change, _UPSERT_TABLES
    )
    return (
        changes
        | {table.name: change for table, change in zip(_UPSERT_TABLES, table_changes)}
        | build_quarantine_change(warehouse, invalid_rows)
    )


def _merge_table(
    warehouse: Snapshot,
    table: Table,
    candidates: DataFrame,
    keys_from: DataFrame,
    min_batch_date: str | None,
) -> Change:
    existing_rows = prune_to_batch_keys(
        warehouse.read(table.name, candidates.schema.toDDL()), keys_from, table.key
    )
    overwrite_conditions = {
        column: _build_overwrite_condition(column) for column in candidates.columns[1:]
    }
    changed_rows = (
        join_old_and_new(existing_rows, candidates, table.key, "right")
        .where(" OR ".join(dict.fromkeys(overwrite_conditions.values())))
        .selectExpr(
            table.key,
            *(
                f"if({condition}, new.{column}, old.{column}) AS {column}"
                for column, condition in overwrite_conditions.items()
            ),
        )
    )
    # Except for contact details, rows predating the batch are never updated. If all do, every change is an insert.
    if (
        table is not CUSTOMERS
        and existing_rows.where(
            col("origin.sale_date") >= lit(min_batch_date).cast("date")
        ).isEmpty()
    ):
        return AppendIfNotEmpty(changed_rows)
    return ReplaceKeys(changed_rows, [table.key])


def _get_channel_rows(labels: DataFrame) -> DataFrame:
    """Select the first line per day, channel and campaign from `get_label_candidates`, using export column names."""
    return labels.where(f"lookup_name = '{CHANNELS.name}'").selectExpr(
        *LOAD_ORDER, "label_text AS channel", "campaign_name AS channel_campaigns"
    )


def _offers(df: DataFrame, label_ids: DataFrame, table: Table) -> DataFrame:
    """Deduplicate the batch to one upsert candidate per key, with the table's columns and the origin columns."""
    origin_aggs = {"origin": F.min(struct(*LOAD_ORDER))}
    if table is CHANNELS:
        candidates = get_first_rows(
            df, ["channel"], ["channel_campaigns"], LOAD_ORDER, **origin_aggs
        )
        channels = with_label_ids(candidates, label_ids, [table]).select(
            table.key, "channel", "channel_campaigns", *origin_aggs
        )
        return channels.toDF(*table.columns, *origin_aggs)
    if table is CUSTOMERS:
        origin_aggs["contact_origin"] = F.max(build_latest_contact_sort_key())
        candidates = get_customer_candidates(df, **origin_aggs)
    else:
        candidates = get_insert_candidates(df, table, **origin_aggs)
    return with_label_ids(candidates, label_ids, table.label_parents).selectExpr(
        *table.columns, *origin_aggs
    )


def _build_overwrite_condition(column: str) -> str:
    """Return the SQL condition under which the column's `new` value overwrites its `old` value."""
    if column in (*CONTACT_COLUMNS, "contact_origin"):
        return "old.contact_origin IS NULL OR new.contact_origin > old.contact_origin"
    return "old IS NULL OR new.origin < old.origin"
