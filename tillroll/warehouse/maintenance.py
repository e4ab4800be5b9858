"""Label table maintenance: renaming labels and deduplicating spelling variants."""

from __future__ import annotations

from collections.abc import Container, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, collect_set, count, expr

from tillroll.functions.text import normalize_text
from tillroll.model import CUSTOMERS, FIELDS, LABEL_TABLES, LOOKUPS, PRODUCTS, Table
from tillroll.operators.joins import join_parent
from tillroll.operators.reshape import literal_rows, melt, union_all
from tillroll.runtime.scratch import materialize
from tillroll.sources.store import Replace, Snapshot
from tillroll.warehouse import Warehouse
from tillroll.warehouse.labels import (
    LABEL_NATURAL_KEY,
    extract_label_table,
    read_stored_labels,
)
from tillroll.warehouse.reports import write_report

LABEL_KEY = ["lookup_name", "label_id"]

_MAX_LENGTHS = {table.name: FIELDS[table.label].max_length for table in LABEL_TABLES}


class LabelRename(NamedTuple):
    """A request to rename a label in a lookup table or in `channels`."""

    lookup_name: str
    old_text: str
    new_text: str


def rename_labels(warehouse: Snapshot, renames: Sequence[LabelRename]) -> Snapshot:
    """Apply the renames in order, rewriting only affected label tables. Ids are preserved, so views show the new names.

    A rename is rejected and reported in `refused_renames` if its old name is missing or its new name is taken or too long.
    """
    requested_texts = [
        text for rename in renames for text in (rename.old_text, rename.new_text)
    ]
    existing_labels = (
        read_stored_labels(warehouse)
        .where(col("label_text").isin(requested_texts))
        .select(*LABEL_NATURAL_KEY)
        .distinct()
        .collect()
    )
    stored_text_by_key = {tuple(label): label.label_text for label in existing_labels}
    rejected_renames = []
    for rename in renames:
        if reason := _get_rename_error(rename, stored_text_by_key):
            rejected_renames.append(rename._asdict() | {"reason": reason})
        else:
            stored_text_by_key[rename.lookup_name, rename.new_text] = (
                stored_text_by_key.pop((rename.lookup_name, rename.old_text))
            )
    if rejected_renames:
        schema = "lookup_name string, old_text string, new_text string, reason string"
        write_report(
            warehouse.store,
            "refused_renames",
            literal_rows(warehouse.store.spark, rejected_renames, schema),
        )

    changes = {}
    for table in LABEL_TABLES:
        replacements = {
            old: new
            for (name, new), old in stored_text_by_key.items()
            if name == table.name and old != new
        }
        if replacements:
            changes[table.name] = Replace(
                warehouse[table.name].replace(replacements, subset=[table.text_column])
            )
    return warehouse.commit(changes) if changes else warehouse


def _get_rename_error(
    rename: LabelRename, existing_labels: Container[tuple[str, str]]
) -> str | None:
    """Validate a rename against existing (lookup name, text) pairs. Return the rejection reason, or None if valid."""
    if (rename.lookup_name, rename.old_text) not in existing_labels:
        return "unknown_label"
    if (rename.lookup_name, rename.new_text) in existing_labels:
        return "name_taken"
    return (
        "too_long" if len(rename.new_text) > _MAX_LENGTHS[rename.lookup_name] else None
    )


def count_label_references(warehouse: Warehouse, count_column: str) -> DataFrame:
    """Count the customers or products that reference each `label_id` of each lookup, as `count_column`."""
    references = union_all(
        melt(
            warehouse[table.name],
            {lookup.name: [lookup.key] for lookup in table.parents},
            LABEL_KEY,
        )
        for table in (CUSTOMERS, PRODUCTS)
    )
    return references.groupBy(*LABEL_KEY).agg(count("*").alias(count_column))


def select_variant_survivors(warehouse: Warehouse) -> DataFrame:
    """Return each lookup label with its reference count (`refs_before`) and its canonical variant (`survivor_id`).

    Variants differ only in case or leading and trailing spaces. The most referenced survives; the lowest id breaks ties.
    """
    labels = (
        read_stored_labels(warehouse, LOOKUPS)
        .join(count_label_references(warehouse, "refs_before"), LABEL_KEY, "left")
        .fillna(0, ["refs_before"])
        .withColumn("spelling", normalize_text("label_text"))
    )
    survivors = labels.groupBy("lookup_name", "spelling").agg(
        expr("min_by(label_id, struct(-refs_before, label_id)) AS survivor_id")
    )
    return labels.join(survivors, ["lookup_name", "spelling"]).select(
        "label_id", *LABEL_NATURAL_KEY, "survivor_id", "refs_before"
    )


def _remap_foreign_keys(
    rows: DataFrame, table: Table, survivors: DataFrame
) -> DataFrame:
    remapped = rows
    for lookup in table.parents:
        id_mapping = survivors.where(
            f"lookup_name = '{lookup.name}' AND label_id != survivor_id"
        ).selectExpr(f"label_id AS {lookup.key}", "survivor_id")
        joined = join_parent(remapped, id_mapping, lookup.key, "left", keys_from=rows)
        remapped = joined.withColumn(
            lookup.key, coalesce("survivor_id", lookup.key)
        ).select(*table.columns)
    return remapped


def merge_duplicate_variants(warehouse: Snapshot) -> tuple[Snapshot, DataFrame]:
    """Remove duplicate variants and remap customer and product foreign keys to the survivors in a single commit.

    Return the published snapshot and the `select_variant_survivors` result. Unaffected tables are not rewritten.
    """
    survivors = materialize(select_variant_survivors(warehouse))
    (affected_lookups,) = (
        survivors.where("label_id != survivor_id")
        .agg(collect_set("lookup_name"))
        .first()
    )
    canonical_labels = survivors.where("label_id = survivor_id")
    changes = {
        lookup.name: Replace(extract_label_table(canonical_labels, lookup))
        for lookup in LOOKUPS
        if lookup.name in affected_lookups
    }
    for table in (CUSTOMERS, PRODUCTS):
        if any(lookup.name in affected_lookups for lookup in table.parents):
            changes[table.name] = Replace(
                _remap_foreign_keys(warehouse[table.name], table, survivors)
            )
    return warehouse.commit(changes) if changes else warehouse, survivors
