"""Streaming jobs that process all available data and stop. Reruns with the same `target` process only new data.

To run a job continuously, call `start` on its stream from `tillroll.streaming`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.model import EXPORT_SCHEMA
from tillroll.sources.store import TableStore
from tillroll.sources.tables import table_path
from tillroll.streaming import summaries
from tillroll.streaming.csv_drop import build_csv_staging_stream, build_file_report
from tillroll.streaming.ingest import build_ingest_stream
from tillroll.streaming.runner import StoredStream, stream_parquet
from tillroll.warehouse.catalog import open_warehouse, open_working_copy
from tillroll.warehouse.views import build_star_view

# Maximum number of files per micro-batch. Each batch is committed before the next one starts.
FILES_PER_BATCH = 1000


def _read_export_stream(
    spark: SparkSession, data_dir: str, files_per_batch: int
) -> DataFrame:
    return stream_parquet(
        spark, table_path(data_dir, "sales_export"), EXPORT_SCHEMA, files_per_batch
    )


def _run_summary_stream(stream: StoredStream, target: str | None) -> DataFrame:
    tables = stream.catch_up(TableStore(stream.rows.sparkSession, target))
    return tables.read(stream.name, summaries.RESULT_SCHEMAS[stream.name])


def stream_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    target: str | None = None,
) -> DataFrame:
    """Merge incoming export rows into the warehouse, quarantine invalid rows, and return the star view."""
    stream = build_ingest_stream(_read_export_stream(spark, data_dir, files_per_batch))
    return build_star_view(
        stream.catch_up(open_working_copy(spark, data_dir, target).store)
    )


def stream_csv_files(
    spark: SparkSession,
    data_dir: str,
    *,
    source: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    target: str | None = None,
) -> DataFrame:
    """Stage each CSV export in the landing directory `source` exactly once and return a per-file report."""
    stream = build_csv_staging_stream(
        spark, source or table_path(data_dir, "export_csv"), files_per_batch
    )
    return build_file_report(stream.catch_up(TableStore(spark, target)))


def stream_new_items(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    target: str | None = None,
) -> DataFrame:
    """Maintain a table of incoming items not in the warehouse, dropping duplicates however late they arrive."""
    stored_df = open_warehouse(spark, data_dir)["sale_items"]
    return _run_summary_stream(
        summaries.new_items(
            _read_export_stream(spark, data_dir, files_per_batch), stored_df
        ),
        target,
    )


def stream_daily_sales(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    target: str | None = None,
) -> DataFrame:
    """Maintain daily counts of rows and distinct sales. Late rows update the counts for their sale date."""
    return _run_summary_stream(
        summaries.daily_sales(_read_export_stream(spark, data_dir, files_per_batch)),
        target,
    )


def stream_customer_contacts(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    target: str | None = None,
) -> DataFrame:
    """Maintain each customer's latest names and email. Late rows with an older date never overwrite newer values."""
    return _run_summary_stream(
        summaries.customer_contacts(
            _read_export_stream(spark, data_dir, files_per_batch)
        ),
        target,
    )


def stream_fault_monitor(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    target: str | None = None,
) -> DataFrame:
    """Maintain validation error counts per day, column and rule, as an early warning before the daily load."""
    return _run_summary_stream(
        summaries.fault_counts(_read_export_stream(spark, data_dir, files_per_batch)),
        target,
    )


def stream_category_revenue(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    target: str | None = None,
) -> DataFrame:
    """Maintain revenue per stored category and seven-day window."""
    export_df = _read_export_stream(spark, data_dir, files_per_batch)
    return _run_summary_stream(
        summaries.category_revenue(export_df, open_warehouse(spark, data_dir)), target
    )
