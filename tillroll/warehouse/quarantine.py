"""Loads that quarantine invalid rows, so that one bad row does not cause its whole day to be rejected."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillroll.functions.measures import item_total
from tillroll.model import LOAD_ORDER
from tillroll.operators.firsts import get_first_rows
from tillroll.operators.joins import join_parent
from tillroll.operators.merge import filter_new_rows, prune_to_batch_keys
from tillroll.sources.store import Append, Change, Snapshot
from tillroll.warehouse.faults import split_valid_invalid
from tillroll.warehouse.merge import merge_rows

QUARANTINE_TABLE = "quarantine"


@dataclass(frozen=True)
class QuarantineLoadResult:
    """The snapshots `before` and `after` a load, and its input `rows` split into valid (`clean`) and invalid (`faulty`)."""

    before: Snapshot
    after: Snapshot
    rows: DataFrame
    clean: DataFrame
    faulty: DataFrame

    def row_outcomes(self) -> DataFrame:
        """Return the outcome of each input row: `quarantined`, `already_stored`, `inserted` or `repeat`.

        Rows that were not quarantined also include their item's sale date, customer and total as stored after the load.
        """
        items = prune_to_batch_keys(self.after["sale_items"], self.rows, "item_id")
        stored_items = join_parent(
            items, self.after["sales"], "sale_id", "left"
        ).select(
            "item_id", "sale_date", "customer_id", item_total().alias("item_total")
        )
        preexisting_items = prune_to_batch_keys(
            self.before["sale_items"], self.rows, "item_id"
        ).selectExpr("item_id", "true AS was_stored")
        first_lines = get_first_rows(
            self.clean, ["item_id"], ["line_no"], LOAD_ORDER
        ).toDF("item_id", "first_line")
        item_details = first_lines.join(stored_items, "item_id").join(
            preexisting_items, "item_id", "left"
        )
        outcome_sql = "if(was_stored, 'already_stored', if(line_no = first_line, 'inserted', 'repeat'))"
        valid_outcomes = join_parent(
            self.clean.select("line_no", "item_id"),
            item_details,
            "item_id",
            keys_from=self.rows,
        ).selectExpr(
            "line_no",
            "item_id",
            "0 AS n_faults",
            f"{outcome_sql} AS outcome",
            "sale_date",
            "customer_id",
            "item_total",
        )
        quarantined_outcomes = self.faulty.selectExpr(
            "line_no", "item_id", "size(faults) AS n_faults", "'quarantined' AS outcome"
        )
        return valid_outcomes.unionByName(
            quarantined_outcomes, allowMissingColumns=True
        )


def build_quarantine_change(
    warehouse: Snapshot, invalid_rows: DataFrame
) -> dict[str, Change]:
    """Build the change that appends invalid rows to the `quarantine` table, at most once per `line_no`."""
    quarantined_lines = warehouse.read(QUARANTINE_TABLE, "line_no bigint")
    return {
        QUARANTINE_TABLE: Append(
            filter_new_rows(
                invalid_rows.dropDuplicates(["line_no"]), quarantined_lines, "line_no"
            )
        )
    }


def load_with_quarantine(warehouse: Snapshot, rows: DataFrame) -> QuarantineLoadResult:
    """Load the valid rows and quarantine the invalid ones with their `faults` map in a single commit."""
    valid_rows, invalid_rows = split_valid_invalid(rows)
    published = warehouse.commit(
        merge_rows(warehouse, valid_rows).changes
        | build_quarantine_change(warehouse, invalid_rows)
    )
    return QuarantineLoadResult(warehouse, published, rows, valid_rows, invalid_rows)
