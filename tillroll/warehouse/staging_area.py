"""Stage CSV exports once in a typed table partitioned by day, so a daily load reads one partition, not every file."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit

from tillroll.errors import UnreadableFileError
from tillroll.functions.cells import ISO_DATE_FORMAT
from tillroll.runtime.sizing import materialize_sparse
from tillroll.sources.csv_exports import (
    has_fatal_error,
    parse_typed_rows,
    find_unreadable_files,
    exclude_files,
)
from tillroll.sources.store import ReplaceDays, Snapshot, TableStore
from tillroll.warehouse.reports import write_report

log = logging.getLogger(__name__)

STAGED_EXPORT_TABLE = "staged_export"


def filter_readable_rows(
    store: TableStore,
    typed_df: DataFrame,
    day: date | None = None,
    strict: bool = False,
) -> DataFrame:
    """Filter the output of `parse_typed_rows` to rows from readable files, optionally for a single day.

    Unreadable files are listed in the `unreadable_files` report and, if `strict`, raise `UnreadableFileError`.
    For a single day the text is split once, and only that day's rows and rows with fatal errors are type-converted.
    """
    if day:
        typed_df = materialize_sparse(
            typed_df.where((col("sale_date") == day) | has_fatal_error())
        )
    unreadable_files = write_report(
        store, "unreadable_files", find_unreadable_files(typed_df)
    )
    if not unreadable_files.isEmpty():
        if strict:
            raise UnreadableFileError(
                f"{unreadable_files.count()} files are unreadable, such as {unreadable_files.first().file_name}"
            )
        log.warning("some files are left out; see the unreadable_files report")
    return exclude_files(typed_df, unreadable_files)


def stage_records(
    store: TableStore,
    records: DataFrame,
    day: date | None = None,
    date_format: str = ISO_DATE_FORMAT,
) -> Snapshot:
    """Stage the CSV records for one day or all days, overwriting the matching partitions.

    Undated rows go into a separate partition.
    """
    overwrite = ReplaceDays(
        filter_readable_rows(store, parse_typed_rows(records, date_format), day),
        cleared=[day] if day else [],
    )
    return store.latest().commit({STAGED_EXPORT_TABLE: overwrite})


def read_staged_day(store: TableStore, day: date) -> DataFrame:
    """Read one day's staged rows, ready for `load_day`."""
    return store.latest().read_day(STAGED_EXPORT_TABLE, day)


def summarize_staged_days(staging: Snapshot) -> DataFrame:
    """Return the row count, file count, line number range and total units for each staged `sale_date`."""
    return (
        staging[STAGED_EXPORT_TABLE]
        .groupBy("sale_date")
        .agg(
            count("*").alias("n_rows"),
            count_distinct("file_name").alias("n_files"),
            F.min("line_no").alias("first_line_no"),
            F.max("line_no").alias("last_line_no"),
            coalesce(F.sum("quantity"), lit(0)).alias("units"),
        )
    )
