"""Daily candidate rows for the eleven tables, written as plain Parquet datasets that can be read by day."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, lit

from tillroll.model import LABEL_TABLES, SALE_ITEMS, TABLES, Table
from tillroll.operators.reshape import union_tagged
from tillroll.runtime.session import run_concurrently
from tillroll.runtime.sizing import write_partitioned
from tillroll.warehouse.offers import (
    get_daily_candidates,
    filter_dated_rows,
    get_source_columns,
)

_WAREHOUSE_COLUMN_NAMES = {table.label: table.text_column for table in LABEL_TABLES} | {
    "channel_campaigns": "campaign_name"
}


def write_daily_datasets(export: DataFrame, output_path: str) -> dict[str, DataFrame]:
    """Write a new dataset per table under `output_path` and read them back. Filter on `sale_date` to read one day.

    Entity tables are partitioned by day. Label tables have only a few rows per day, so they are sorted by day
    instead and rely on Parquet statistics for data skipping.
    """
    spark = export.sparkSession

    def write_dataset(table: Table) -> DataFrame:
        rows = (
            export
            if table is SALE_ITEMS
            else filter_dated_rows(export, get_source_columns(table)[0])
        )
        candidates = get_daily_candidates(rows, table).withColumnsRenamed(
            _WAREHOUSE_COLUMN_NAMES
        )
        path = f"{output_path}/{table.name}"
        if table.label:
            candidates.sort("sale_date", "line_no").write.parquet(path)
        else:
            write_partitioned(candidates, "sale_date", path)
        return spark.read.schema(candidates.schema).parquet(path)

    return {
        table.name: dataset
        for table, dataset in zip(
            TABLES, run_concurrently(spark, write_dataset, TABLES)
        )
    }


def count_daily_dataset_rows(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Return `n_rows` and `last_line_no` per day and dataset, including datasets with no rows for that day."""
    lines = union_tagged(
        {name: rows.select("sale_date", "line_no") for name, rows in datasets.items()},
        "table_name",
    )
    days = datasets[SALE_ITEMS.name].select("sale_date").distinct()
    day_table_pairs = days.withColumn("table_name", explode(lit(list(datasets))))
    return (
        lines.unionByName(day_table_pairs, allowMissingColumns=True)
        .groupBy("sale_date", "table_name")
        .agg(count("line_no").alias("n_rows"), F.max("line_no").alias("last_line_no"))
    )
