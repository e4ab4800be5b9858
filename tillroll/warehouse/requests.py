"""The load request log: resolving target dates, previewing outcomes and replaying requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from tillroll.functions.dates import DEFAULT_LOAD_DATE, compact_date
from tillroll.operators.joins import join_parent
from tillroll.operators.ranking import with_position
from tillroll.runtime.scratch import materialize
from tillroll.sources.store import Snapshot
from tillroll.warehouse.faults import get_load_statuses, classify_errors
from tillroll.warehouse.loads import load_days
from tillroll.warehouse.offers import build_candidate_count_aggregates
from tillroll.warehouse.reports import write_report


def with_target_date(requests: DataFrame) -> DataFrame:
    """Add each request's `target_date`, or null if its argument is invalid. Only scheduler requests have a default."""
    date_argument = expr(
        f"coalesce(ingestion_date, if(entry_point = 'scheduler', '{DEFAULT_LOAD_DATE}', NULL))"
    )
    return requests.withColumn("target_date", compact_date(date_argument))


def preview_request_outcomes(requests: DataFrame, export: DataFrame) -> DataFrame:
    """Dry-run each request, returning its `status` and its counts of rows read, rows matched and candidate keys."""
    resolved_requests = with_target_date(requests).select("request_id", "target_date")
    requested_dates = resolved_requests.selectExpr(
        "target_date AS sale_date"
    ).distinct()
    rows = join_parent(export, requested_dates, "sale_date", "left_semi")
    load_statuses = get_load_statuses(rows, classify_errors(rows)).drop("n_rows")
    daily_stats = (
        rows.groupBy("sale_date")
        .agg(*build_candidate_count_aggregates())
        .join(load_statuses, "sale_date")
    )
    count_columns = [
        column
        for column in daily_stats.columns
        if column not in ("sale_date", "status")
    ]

    outcomes = join_parent(
        resolved_requests,
        daily_stats.withColumnRenamed("sale_date", "target_date"),
        "target_date",
        "left",
    )
    return outcomes.withColumn("rows_read", export.agg(count("*")).scalar()).selectExpr(
        "request_id",
        "target_date",
        "if(target_date IS NULL, 'bad_argument', coalesce(status, 'empty')) AS status",
        *(
            f"if(target_date IS NULL, NULL, coalesce({column}, 0)) AS {column}"
            for column in ("rows_read", *count_columns)
        ),
    )


def replay_requests(
    warehouse: Snapshot, requests: DataFrame, export: DataFrame
) -> Snapshot:
    """Replay the requests in chronological order as a single load. Invalid ones go to the `bad_requests` report.

    Only a day's first and last loads affect the result: the first may insert keys, and the last sets contact details.
    """
    resolved_requests = with_target_date(requests)
    write_report(
        warehouse.store,
        "bad_requests",
        resolved_requests.where("target_date IS NULL").drop("target_date"),
    )
    load_positions = materialize(
        with_position(
            resolved_requests.where("target_date IS NOT NULL"),
            ["requested_at", "request_id"],
        )
        .groupBy(col("target_date").alias("sale_date"))
        .agg(
            F.min("position").alias("first_load"), F.max("position").alias("last_load")
        )
    )
    return load_days(
        warehouse,
        join_parent(export, load_positions, "sale_date"),
        "first_load",
        "last_load",
    )
