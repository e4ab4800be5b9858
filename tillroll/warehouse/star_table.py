"""The star view materialized as a table and published with every load, so that readers need no joins."""

from __future__ import annotations

from collections import ChainMap
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tillroll.model import CONTACT_COLUMNS, CUSTOMERS, SALE_ITEMS
from tillroll.operators.joins import join_parent
from tillroll.operators.reshape import union_tagged
from tillroll.runtime.scratch import materialize
from tillroll.sources.store import Replace, ReplaceKeys, Snapshot
from tillroll.warehouse.loads import day_rows, judge_day
from tillroll.warehouse.merge import merge_rows
from tillroll.warehouse.views import build_star_view

STAR_TABLE = "star_table"

# Orphaned items, which have no row in the star table yet. The missing parent may arrive in a later load.
PENDING_ITEMS_TABLE = "waiting_items"

_STAR_TABLE_VERSION_KEY = "star_table_version"


def with_star_table(warehouse: Snapshot) -> Snapshot:
    """Return a snapshot with a current star table, rebuilding it if missing or if another job has published since."""
    if warehouse.notes.get(_STAR_TABLE_VERSION_KEY) == warehouse.version:
        return warehouse
    prepared = warehouse.prepare({STAR_TABLE: Replace(build_star_view(warehouse))})
    pending_items = prepared["sale_items"].join(
        prepared[STAR_TABLE], "item_id", "left_anti"
    )
    return warehouse.store.publish(
        prepared.amend(
            {PENDING_ITEMS_TABLE: Replace(pending_items)},
            **{_STAR_TABLE_VERSION_KEY: prepared.version},
        )
    )


def load_and_refresh(warehouse: Snapshot, export: DataFrame, day: date) -> DataFrame:
    """Load a day and refresh the star table in one commit. Return the upserted star rows, each with its `action`.

    Only new and pending items are joined. Contact details are the only existing values a load can update, and they
    are propagated to the affected customers' rows.
    """
    warehouse = with_star_table(warehouse)
    day_df = day_rows(export, day)
    star_df = warehouse[STAR_TABLE]
    if judge_day(warehouse, day_df, day).status != "loaded":
        return star_df.limit(0).withColumn("action", lit("inserted"))

    merge = merge_rows(warehouse, day_df).computed()
    prepared = warehouse.prepare(merge.changes)
    items_to_join = (
        merge.entities[SALE_ITEMS]
        .select(*SALE_ITEMS.columns)
        .unionByName(warehouse[PENDING_ITEMS_TABLE])
    )
    contact_updates = (
        merge.entities[CUSTOMERS]
        .where("inserted_by IS NULL")
        .select("customer_id", *CONTACT_COLUMNS)
    )
    rows_by_action = {
        "inserted": build_star_view(ChainMap({"sale_items": items_to_join}, prepared)),
        "updated": join_parent(
            star_df.drop(*CONTACT_COLUMNS), contact_updates, "customer_id"
        ),
    }
    upserts = materialize(
        union_tagged(rows_by_action, "action").select(*star_df.columns, "action")
    )
    changes = {
        STAR_TABLE: ReplaceKeys(upserts.drop("action"), ["item_id"]),
        PENDING_ITEMS_TABLE: Replace(
            items_to_join.join(upserts, "item_id", "left_anti")
        ),
    }
    warehouse.store.publish(
        prepared.amend(changes, **{_STAR_TABLE_VERSION_KEY: prepared.version})
    )
    return upserts
