"""Strict loads with one run per day and file, so that a failure is isolated to its file or day.

Whether a run fails depends only on its own rows. All runs are therefore validated in one pass, and the successful
ones are merged in a second, with the same result as running them sequentially.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    expr,
    lit,
    posexplode,
    struct,
    transform,
    when,
    zeroifnull,
)

from tillroll.errors import InvalidArgumentError, DayRejectedError, UnreadableFileError
from tillroll.functions.cells import ISO_DATE_FORMAT
from tillroll.functions.dates import compact_date
from tillroll.operators.joins import join_parent
from tillroll.runtime.scratch import materialize
from tillroll.runtime.sizing import materialize_sparse
from tillroll.sources.csv_exports import (
    parse_file_headers,
    has_fatal_error,
    parse_typed_rows,
    find_unreadable_files,
    exclude_files,
)
from tillroll.sources.store import Snapshot
from tillroll.warehouse.faults import get_load_statuses, classify_errors
from tillroll.warehouse.merge import INSERTIONS, merge_rows
from tillroll.warehouse.reports import write_report

_EXCEPTIONS_BY_STATUS = {
    "bad_argument": InvalidArgumentError,
    "unreadable": UnreadableFileError,
    "rejected": DayRejectedError,
}


def load_file_by_file(
    warehouse: Snapshot,
    records: DataFrame,
    date_arguments: Sequence[str],
    date_format: str = ISO_DATE_FORMAT,
) -> DataFrame:
    """Load each requested day (YYYYMMDD) from each file, in argument then file order, and return each run's outcome.

    The result is also written to the `file_runs` report; see `unreadable_files` and `blocking_faults` for failure causes.
    """
    arguments = array(*map(lit, date_arguments)).cast("array<string>")
    exploded_arguments = posexplode(arguments).alias("turn", "date_argument")
    target_date = compact_date(col("date_argument"))
    run_key = struct("turn", "header_line")

    headers = materialize(parse_file_headers(records))
    files = headers.select("file_name", "header_line")
    is_requested_date = array_contains(
        transform(arguments, compact_date), col("sale_date")
    )
    typed_rows = materialize_sparse(
        parse_typed_rows(records, date_format, headers).where(
            is_requested_date | has_fatal_error()
        )
    )
    unreadable_files = write_report(
        warehouse.store, "unreadable_files", find_unreadable_files(typed_rows)
    )
    rows = materialize(
        join_parent(
            exclude_files(typed_rows, unreadable_files),
            files,
            "file_name",
            keys_from=typed_rows,
        )
        .select("*", exploded_arguments)
        .where(target_date == col("sale_date"))
        .withColumn("run", run_key)
    )
    blocking_errors = write_report(
        warehouse.store,
        "blocking_faults",
        classify_errors(rows, "run").where("blocking"),
    )
    load_statuses = materialize(get_load_statuses(rows, blocking_errors, "run"))

    accepted_rows = join_parent(
        rows, load_statuses.where("status = 'loaded'").select("run"), "run", "left_semi"
    )
    merge = merge_rows(warehouse, accepted_rows, "run", "run").computed()
    if not accepted_rows.isEmpty():
        warehouse.commit(merge.changes)
    insert_counts = (
        merge.insertions()
        .groupBy(col("load").alias("run"))
        .agg(
            *(
                expr(f"count_if(event = '{name}') AS {name}")
                for name in INSERTIONS.values()
            )
        )
    )

    runs = (
        files.join(unreadable_files, "file_name", "left")
        .select("*", exploded_arguments)
        .withColumn("run", run_key)
    )
    input_error = when(target_date.isNull(), "bad_argument").when(
        col("n_corrupt").isNotNull(), "unreadable"
    )
    status = coalesce(input_error, "status", lit("empty"))
    exit_code = coalesce(
        *(
            when(status == name, error.exit_code)
            for name, error in _EXCEPTIONS_BY_STATUS.items()
        ),
        lit(0),
    )
    outcomes = (
        runs.join(load_statuses, "run", "left")
        .join(insert_counts, "run", "left")
        .select(
            "date_argument",
            "file_name",
            status.alias("status"),
            exit_code.alias("exit_code"),
            when(input_error.isNull(), zeroifnull("n_rows")).alias("rows_matched"),
            when(input_error.isNull(), zeroifnull("blocking_rows")).alias(
                "blocking_rows"
            ),
            *(zeroifnull(name).alias(name) for name in INSERTIONS.values()),
        )
    )
    return write_report(warehouse.store, "file_runs", outcomes)
