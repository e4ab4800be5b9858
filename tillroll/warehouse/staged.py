"""The daily load as three restartable stages that exchange JSON records, for use under a scheduler.

Each attempt at a stage writes to its own folder. On success, the stage writes a completion marker that points to its
output. A run restarted on the same folder skips every stage that already has a marker.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import cached_property
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillroll.errors import DayRejectedError, RunFailedError
from tillroll.functions.cells import ISO_DATE_FORMAT
from tillroll.model import (
    CONTACT_COLUMNS,
    FIELDS,
    LABEL_TABLES,
    SALE_ITEMS,
    TABLES,
    Table,
)
from tillroll.operators.joins import null_safe_filter_join
from tillroll.operators.reshape import union_all
from tillroll.runtime.files import Folder
from tillroll.runtime.scratch import materialize
from tillroll.runtime.session import run_concurrently
from tillroll.sources.csv_exports import parse_typed_rows
from tillroll.sources.csv_files import read_csv_records
from tillroll.sources.json_records import read_json_records, write_json_records
from tillroll.sources.store import TableStore
from tillroll.warehouse.faults import find_cell_errors
from tillroll.warehouse.inventory import row_counts, table_headings
from tillroll.warehouse.merge import merge_offers
from tillroll.warehouse.offers import (
    conform,
    get_daily_candidates,
    unpivot_labels,
    get_source_columns,
)
from tillroll.warehouse.reports import write_report
from tillroll.warehouse.staging_area import filter_readable_rows

log = logging.getLogger(__name__)

StageMarker = dict[str, Any]


@dataclass(frozen=True)
class StagedLoad:
    """A single run that loads `day` from the CSV exports at `source` into the warehouse in `store`.

    Each stage first runs any unfinished upstream stages, so a scheduler may call all three in order,
    in separate processes, or just `load`. If `strict`, an unreadable file fails `extract` and a rejected day fails
    `load`, without a retry.
    """

    store: TableStore
    source: str
    day: date
    run_id: str
    retry_delay_seconds: float = 0
    date_format: str = ISO_DATE_FORMAT
    strict: bool = False

    def extract(self) -> StageMarker:
        """Write the typed rows of all readable files as JSON records."""
        return self._once("extract", self._extract)

    def transform(self) -> StageMarker:
        """Write the day's candidate rows for each of the eleven tables as JSON records, or mark the day as empty."""
        extract_marker = self.extract()
        return self._once(
            "transform", lambda output_dir: self._transform(extract_marker, output_dir)
        )

    def load(self) -> StageMarker:
        """Validate, merge and publish the candidate rows for all eleven tables."""
        candidates = self._offers
        load_marker = self._once("load", lambda _: self._load(candidates))
        if self.strict and load_marker["status"] == "rejected":
            raise DayRejectedError(f"faults block the load of {self.day}")
        return load_marker

    def summary(self) -> DataFrame:
        """Finish the run and return each table's before, candidate, inserted, changed and after row counts."""
        load_marker = self.load()
        before = self.store.at(load_marker["version_before"])
        after = self.store.at(load_marker["version_after"])
        changed_customers = null_safe_filter_join(
            before["customers"],
            after["customers"],
            ["customer_id", *CONTACT_COLUMNS],
            "left_anti",
        )
        candidates = {
            table.name: (
                df
                if table is SALE_ITEMS
                else df.dropna(subset=get_source_columns(table)[0])
            )
            for table, df in self._offers.items()
        }
        tables_by_state = {
            "rows_before": before,
            "rows_offered": candidates,
            "rows_changed": {"customers": changed_customers},
            "rows_after": after,
        }
        counts = (
            row_counts(tables_by_state)
            .groupBy("table_name")
            .pivot("state", list(tables_by_state))
            .sum("n_rows")
        )
        return (
            table_headings(self.store.spark)
            .join(counts, "table_name", "left")
            .fillna(0)
            .selectExpr(
                "table_name",
                f"'{load_marker['status']}' AS status",
                "rows_before",
                "rows_offered",
                "rows_after - rows_before AS rows_inserted",
                "rows_changed",
                "rows_after",
            )
        )

    @property
    def _name(self) -> str:
        return f"{self.day}/{self.run_id}"

    def _once(self, stage: str, run_stage: Callable[[str], StageMarker]) -> StageMarker:
        """Return the stage's completion marker. If it is missing, run the stage first, with one retry."""
        run_folder = Folder(self.store.spark, f"{self.store.root}/runs/{self._name}")
        marker_file = f"{stage}.json"
        if not run_folder.has(marker_file):
            try:
                marker = run_stage(f"{run_folder.uri}/{stage}-{uuid4().hex}")
            except RunFailedError:
                raise
            except Exception:
                log.exception("the %s stage failed and is tried once more", stage)
                time.sleep(self.retry_delay_seconds)
                marker = run_stage(f"{run_folder.uri}/{stage}-{uuid4().hex}")
            run_folder.create_json(marker_file, marker)
        return run_folder.read_json(marker_file)

    def _extract(self, output_dir: str) -> StageMarker:
        typed_df = parse_typed_rows(
            read_csv_records(self.store.spark, self.source), self.date_format
        )
        return _write_stage_output(
            filter_readable_rows(self.store, typed_df, strict=self.strict), output_dir
        )

    def _transform(self, extract_marker: StageMarker, output_dir: str) -> StageMarker:
        extracted_df = read_json_records(self.store.spark, **extract_marker)
        day_df = materialize(conform(extracted_df.where(col("sale_date") == self.day)))
        if day_df.isEmpty():
            return {"empty": True, "sets": {}}

        def write_candidates(table: Table) -> tuple[str, StageMarker]:
            return table.name, _write_stage_output(
                get_daily_candidates(day_df, table, carry=["malformed"]),
                f"{output_dir}/{table.name}",
            )

        return {
            "empty": False,
            "sets": dict(run_concurrently(self.store.spark, write_candidates, TABLES)),
        }

    @cached_property
    def _offers(self) -> dict[Table, DataFrame]:
        outputs = self.transform()["sets"]
        return {
            table: read_json_records(self.store.spark, **outputs[table.name])
            for table in TABLES
            if outputs
        }

    def _load(self, candidates: dict[Table, DataFrame]) -> StageMarker:
        before = after = self.store.latest()
        if after.notes.get("staged_run") == [self._name, after.version]:
            # An earlier attempt of this run published its changes but stopped before writing the marker.
            status = "loaded"
            before = self.store.at(after.version - 1)
        elif not candidates:
            status = "empty"
        elif self._has_faults(candidates):
            status = "rejected"
        else:
            labels = union_all(
                unpivot_labels(candidates[table], ["sale_date", "line_no"], [table])
                for table in LABEL_TABLES
            )
            changes = merge_offers(before, labels, candidates).changes
            status = "loaded"
            after = before.commit(changes, staged_run=[self._name, before.version + 1])
        return {
            "status": status,
            "version_before": before.version,
            "version_after": after.version,
        }

    def _has_faults(self, candidates: dict[Table, DataFrame]) -> bool:
        """Return whether any candidate row fails validation, and report the errors. Any error blocks the day's load."""
        errors = materialize(
            union_all(
                find_cell_errors(
                    df, [FIELDS[column] for column in get_source_columns(table)]
                )
                for table, df in candidates.items()
            )
        )
        if errors.isEmpty():
            return False
        write_report(self.store, "blocking_faults", errors.distinct())
        return True


def _write_stage_output(df: DataFrame, output_dir: str) -> StageMarker:
    """Write `df` as JSON records and return the `read_json_records` arguments needed to read them back."""
    write_json_records(df, output_dir)
    return {"location": output_dir, "schema": df.schema.toDDL()}
