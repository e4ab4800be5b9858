"""Type validation and inference for raw CSV exports before loading."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from tillroll.functions.cells import (
    cell_problem,
    is_integer,
    is_number,
    missing_to_null,
)
from tillroll.model import EXPORT_FIELDS, Field
from tillroll.operators.reshape import melt
from tillroll.sources.csv_exports import (
    parse_file_headers,
    split_records,
    parse_text_rows,
)


def find_malformed_cells(records_df: DataFrame) -> DataFrame:
    """Return one row per cell that does not parse as or fit in its column's type, with the reason in `problem`."""
    fields = [field for field in EXPORT_FIELDS if field.type != "string"]
    dtypes = sorted({field.type for field in fields})
    cell_exprs = {field.name: (field.name, lit(field.type)) for field in fields}
    error_exprs = (
        when(col("cell_type") == dtype, cell_problem(Field("cell_text", dtype)))
        for dtype in dtypes
    )
    return (
        melt(
            parse_text_rows(records_df),
            cell_exprs,
            ["column_name", "cell_text", "cell_type"],
            keep=["line_no", "file_name"],
        )
        .select(
            "line_no",
            "column_name",
            "file_name",
            "cell_text",
            coalesce(*error_exprs).alias("problem"),
        )
        .where("problem IS NOT NULL")
    )


def infer_column_types(records_df: DataFrame) -> DataFrame:
    """Infer the type of each column in each file: `integer`, `float` or `text`.

    As in pandas, integer columns with missing values and all-null columns are inferred as `float`.
    """
    headers_df = parse_file_headers(records_df)
    # Pad short records with nulls so that every record has one cell per header column.
    cells_df = (
        split_records(records_df, headers_df)
        .where("NOT corrupt")
        .selectExpr(
            "file_name",
            "posexplode(concat(cells, array_repeat(NULL, n_columns - size(cells)))) AS (index, cell)",
        )
    )
    # Rank the types from narrowest to widest and assign each cell the narrowest type that fits.
    int_rank, float_rank, text_rank = range(3)
    type_rank = (
        when(~is_number("cell"), text_rank)
        .when(is_integer("cell"), int_rank)
        .otherwise(float_rank)
    )
    stats_df = (
        cells_df.select("file_name", "index", missing_to_null("cell"))
        .groupBy("file_name", "index")
        .agg(
            count("*").alias("n_cells"),
            count("cell").alias("n_present"),
            F.max(type_rank).alias("width"),
        )
    )
    return (
        headers_df.selectExpr("file_name", "posexplode(header) AS (index, column_name)")
        .join(stats_df, ["file_name", "index"], "left")
        .selectExpr(
            "file_name",
            "index + 1 AS position",
            "column_name",
            f"CASE width WHEN {int_rank} THEN 'integer' WHEN {text_rank} THEN 'text' ELSE 'float' END AS inferred_type",
            "coalesce(n_present, 0) AS n_present",
            "coalesce(n_cells - n_present, 0) AS n_missing",
        )
    )
