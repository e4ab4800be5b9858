"""Parse numbered CSV records into typed export rows, mapping cells to columns by each file's header.

Dialect: cells are comma-delimited; a double-quoted cell may contain commas, line breaks and doubled quotes;
backslashes are literal and whitespace is not trimmed. A record is corrupt if it has more cells than its header
or an unclosed quote. A file with a corrupt record or a malformed sale date is treated as unreadable, because
its rows cannot be reliably assigned to sale dates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_if,
    explode_outer,
    expr,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substr,
    transform,
    when,
)

from tillroll.functions.cells import (
    ISO_DATE_FORMAT,
    as_iso_date,
    is_malformed,
    malformed_cells,
    missing_to_null,
    typed_cell,
)
from tillroll.model import EXPORT_COLUMNS, EXPORT_FIELDS, FIELDS, LOADED_FIELDS
from tillroll.operators.joins import join_parent
from tillroll.runtime.sizing import ensure_size_known, repartition_if_small
from tillroll.sources.csv_files import ENDS_INSIDE_QUOTES, QUOTED_TEXT

_CELL_THEN_COMMA = rf'\G((?:{QUOTED_TEXT}")?+[^,]*+),'
_LEADING_BYTE_ORDER_MARK = r"\A\x{FEFF}"


def _unquote(cell: Column) -> Column:
    unquoted = replace(substr(cell, lit(2), length(cell) - 2), lit('""'), lit('"'))
    return when(cell.startswith('"') & cell.endswith('"'), unquoted).otherwise(cell)


def _split_cells(record: Column) -> Column:
    """Split a CSV record into an array of cells.

    Unlike `from_csv`, this needs no fixed schema and distinguishes an empty trailing cell from a missing one.
    """
    raw_cells = regexp_extract_all(concat(record, lit(",")), lit(_CELL_THEN_COMMA))
    return when(record.contains('"'), transform(raw_cells, _unquote)).otherwise(
        split(record, ",")
    )


def parse_file_headers(records_df: DataFrame) -> DataFrame:
    """Return one row per `file_name` with its `header_line`, parsed `header` and data record count (`n_records`)."""
    files_df = records_df.groupBy("file_name").agg(
        F.min("line_no").alias("line_no"), (count("*") - 1).alias("n_records")
    )
    header = _split_cells(regexp_replace("csv_text", _LEADING_BYTE_ORDER_MARK, ""))
    return ensure_size_known(
        join_parent(
            records_df, ensure_size_known(files_df.drop("file_name")), "line_no"
        ).select(
            "file_name",
            col("line_no").alias("header_line"),
            header.alias("header"),
            "n_records",
        )
    )


def split_records(records_df: DataFrame, headers_df: DataFrame) -> DataFrame:
    """Split each data record into `cells` and add a `corrupt` flag and its file's column layout.

    `headers_df` is the output of `parse_file_headers`. The layout consists of `n_columns` and, for each export
    column, `<column>_at`: its cell index, or -1 if the column is missing.
    """
    layouts_df = headers_df.selectExpr(
        "file_name",
        "header_line",
        "size(header) AS n_columns",
        *(
            f"int(array_position(header, '{column}') - 1) AS {column}_at"
            for column in EXPORT_COLUMNS
        ),
    )
    csv_text = col("csv_text")
    # Use explode to block predicate pushdown. A filter pushed below a plain projection would split the record
    # again for each cell it references.
    split_df = repartition_if_small(records_df, "line_no").select(
        "line_no",
        "file_name",
        (csv_text.contains('"') & csv_text.rlike(ENDS_INSIDE_QUOTES)).alias(
            "unfinished"
        ),
        explode_outer(array(_split_cells(csv_text))).alias("cells"),
    )
    data_rows_df = join_parent(
        split_df, layouts_df, "file_name", keys_from=records_df
    ).where("line_no != header_line")
    return data_rows_df.withColumn(
        "corrupt", expr("size(cells) > n_columns OR unfinished")
    )


def parse_text_rows(
    records_df: DataFrame, headers_df: DataFrame | None = None
) -> DataFrame:
    """Parse records into `line_no`, `file_name`, the export columns as unquoted strings, and `corrupt`.

    Missing columns, missing trailing cells and all cells of a corrupt record are null. Pass `headers_df` to
    reuse an existing result of `parse_file_headers`.
    """
    return (
        split_records(
            records_df,
            parse_file_headers(records_df) if headers_df is None else headers_df,
        )
        .withColumn("cells", expr("if(corrupt, NULL, cells)"))
        .selectExpr(
            "line_no",
            "file_name",
            *(f"get(cells, {column}_at) AS {column}" for column in EXPORT_COLUMNS),
            "corrupt",
        )
    )


def parse_typed_rows(
    records_df: DataFrame,
    date_format: str = ISO_DATE_FORMAT,
    headers_df: DataFrame | None = None,
) -> DataFrame:
    """Parse records like `parse_text_rows`, casting to the declared types and converting missing-value tokens to null.

    A cell that cannot be cast also becomes null and is listed in `malformed`; `bad_date` flags a malformed sale date.
    `date_format` applies only to sale dates.
    """
    return _with_iso_dates(parse_text_rows(records_df, headers_df), date_format).select(
        "line_no",
        "file_name",
        *(
            missing_to_null(field.name) if field.type == "string" else typed_cell(field)
            for field in EXPORT_FIELDS
        ),
        "corrupt",
        is_malformed(FIELDS["sale_date"]).alias("bad_date"),
        malformed_cells(LOADED_FIELDS).alias("malformed"),
    )


def parse_sale_dates(
    records_df: DataFrame, date_format: str = ISO_DATE_FORMAT
) -> DataFrame:
    """Parse only the sale date and fatal error flags of `parse_typed_rows`, keeping the raw date in `date_text`."""
    text_df = parse_text_rows(records_df).withColumn(
        "date_text", missing_to_null("sale_date")
    )
    field = FIELDS["sale_date"]
    return _with_iso_dates(text_df, date_format).select(
        "line_no",
        "file_name",
        "date_text",
        typed_cell(field),
        "corrupt",
        is_malformed(field).alias("bad_date"),
    )


def _with_iso_dates(text_df: DataFrame, date_format: str) -> DataFrame:
    return (
        text_df
        if date_format == ISO_DATE_FORMAT
        else text_df.withColumn("sale_date", as_iso_date("sale_date", date_format))
    )


def has_fatal_error() -> Column:
    """Return a predicate for typed rows that make their file unreadable. It only requires casting the sale date."""
    return expr("corrupt OR bad_date")


def count_file_errors(typed_df: DataFrame) -> DataFrame:
    """Return `n_records`, `n_corrupt` and `n_bad_dates` for each `file_name` in the typed rows."""
    return typed_df.groupBy("file_name").agg(
        count("*").alias("n_records"),
        count_if("corrupt").alias("n_corrupt"),
        count_if("bad_date").alias("n_bad_dates"),
    )


def find_unreadable_files(typed_df: DataFrame) -> DataFrame:
    """Return the files that contain a fatal error, with their `n_corrupt` and `n_bad_dates` counts."""
    return count_file_errors(typed_df.where(has_fatal_error())).drop("n_records")


def exclude_files(df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Filter out records or typed rows from the given files and drop the flags that only unreadable files set."""
    filtered_df = join_parent(
        df, files_df.select("file_name"), "file_name", "left_anti"
    )
    return filtered_df.selectExpr(
        *(column for column in df.columns if column not in ("corrupt", "bad_date"))
    )
