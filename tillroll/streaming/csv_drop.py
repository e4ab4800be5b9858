"""Monitor a landing directory, staging each new CSV export once or logging it as unreadable."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from tillroll.runtime.scratch import materialize
from tillroll.sources.csv_exports import (
    count_file_errors,
    parse_typed_rows,
    exclude_files,
)
from tillroll.sources.csv_files import (
    is_record_table,
    records_from_lines,
    read_text_lines,
)
from tillroll.sources.store import Append, Change, Snapshot
from tillroll.sources.tables import SCHEMAS
from tillroll.streaming.runner import StoredStream, file_stream_options, stream_parquet

STAGED_ROWS = "staged_rows"
FILE_LOG = "file_log"
_FILE_LOG_SCHEMA = "file_name string, n_records bigint, n_corrupt bigint, n_bad_dates bigint, status string"


def build_csv_staging_stream(
    spark: SparkSession, location: str, files_per_batch: int
) -> StoredStream:
    """Build a stream that stages CSV files or record table part files at `location`. Files must arrive atomically.

    Typed rows are appended to `staged_rows`, and every file is recorded in `file_log`.
    """
    if is_record_table(location):
        # An export may span several part files, so process all available files in one batch.
        return StoredStream(
            "csv_drop",
            stream_parquet(spark, location, SCHEMAS["export_csv"]),
            _stage_records,
        )
    reader = spark.readStream.options(**file_stream_options(files_per_batch))
    return StoredStream("csv_drop", read_text_lines(reader, location), _stage_lines)


def build_file_report(tables: Snapshot) -> DataFrame:
    """Return the file log with `n_staged`, each file's actual row count in the staging table."""
    staged_counts = (
        tables.read(STAGED_ROWS, "file_name string")
        .groupBy("file_name")
        .agg(count("*").alias("n_staged"))
    )
    return (
        tables.read(FILE_LOG, _FILE_LOG_SCHEMA)
        .join(staged_counts, "file_name", "left")
        .fillna(0)
    )


def _stage_records(tables: Snapshot, batch: DataFrame) -> dict[str, Change]:
    records = exclude_files(batch, tables[FILE_LOG]) if FILE_LOG in tables else batch
    typed_rows = parse_typed_rows(records)
    log_entries = materialize(
        records.groupBy("file_name")
        .agg(F.max("line_no").alias("last_line_no"))
        .join(count_file_errors(typed_rows), "file_name", "left")
        .fillna(0)
        .withColumn(
            "status", expr("if(n_corrupt + n_bad_dates > 0, 'unreadable', 'staged')")
        )
    )
    return {
        FILE_LOG: Append(log_entries),
        STAGED_ROWS: Append(
            exclude_files(typed_rows, log_entries.where("status = 'unreadable'"))
        ),
    }


def _stage_lines(tables: Snapshot, lines: DataFrame) -> dict[str, Change]:
    """Stage a batch of files, continuing the line numbering from previous batches."""
    (last_line_no,) = (
        tables.read(FILE_LOG, "last_line_no bigint").agg(F.max("last_line_no")).first()
    )
    records = records_from_lines(lines).withColumn(
        "line_no", col("line_no") + (last_line_no or 0)
    )
    return _stage_records(tables, records)
