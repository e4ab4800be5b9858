"""Validate the source system's derived values by recomputing them from their formulas."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, substring_index, when

from tillroll.functions.cells import INTEGER, NUMBER_PATTERN
from tillroll.functions.measures import (
    discount_or_zero,
    discount_ratio,
    is_discounted,
    item_total,
    unit_price,
)
from tillroll.model import DERIVED_FIELDS, TOTAL_TYPE
from tillroll.operators.firsts import get_first_rows
from tillroll.operators.joins import join_parent
from tillroll.operators.reshape import melt
from tillroll.runtime.sizing import ensure_size_known


def find_derived_value_mismatches(export_df: DataFrame) -> DataFrame:
    """Return the derived fields whose `stated` and `computed` values differ, using each item's first row."""
    derived_columns = [field.name for field in DERIVED_FIELDS]
    input_columns = [
        "line_no",
        "sale_id",
        "quantity",
        "original_price",
        "discount_applied",
    ]
    df = export_df.where("item_id IS NOT NULL").withColumn(
        "discount_applied", discount_or_zero()
    )
    items_df = ensure_size_known(
        get_first_rows(df, ["item_id"], [*input_columns, *derived_columns], ["line_no"])
    )
    item_formulas = {
        "discounted": is_discounted().cast("int"),
        "discount_percent": discount_ratio() * 100,
        "unit_price": unit_price(),
        "item_total": item_total(),
    }
    # Only the sale total needs a join, so check it separately to shuffle only the columns it uses.
    totals_df = items_df.groupBy("sale_id").agg(F.sum(item_total()).alias("sale_total"))
    joined_df = join_parent(items_df, totals_df, "sale_id", "left")
    return _find_mismatches(items_df, item_formulas).unionByName(
        _find_mismatches(joined_df, {"total_amount": col("sale_total")})
    )


def _find_mismatches(items_df: DataFrame, formulas: dict[str, Column]) -> DataFrame:
    computed_df = items_df.withColumns(
        {f"computed_{column}": formula for column, formula in formulas.items()}
    )

    def build_mismatch_exprs(column: str) -> list[Column]:
        stated = col(column)
        computed = col(f"computed_{column}")
        is_match = (
            _percent_matches(stated, computed)
            if column == "discount_percent"
            else stated.eqNullSafe(computed)
        )
        return [
            when(
                ~is_match,
                struct(
                    stated.cast("string").alias("stated"),
                    computed.cast(TOTAL_TYPE).alias("computed"),
                ),
            )
        ]

    mismatch_exprs = {column: build_mismatch_exprs(column) for column in formulas}
    return (
        melt(
            computed_df,
            mismatch_exprs,
            ["column_name", "mismatch"],
            keep=["item_id", "line_no"],
        )
        .where("mismatch IS NOT NULL")
        .select("item_id", "column_name", "line_no", "mismatch.*")
    )


def _percent_matches(stated: Column, computed: Column) -> Column:
    """Check whether a percentage string such as `12.5%` exactly equals `computed`. Other text is treated as null."""
    fits_two_decimals = stated.rlike(rf"\A{INTEGER}(?:\.[0-9]{{1,2}}0*)?%\z")
    parsed_percent = when(
        fits_two_decimals, substring_index(stated, "%", 1).try_cast(TOTAL_TYPE)
    )
    is_null_or_malformed = ~coalesce(
        stated.rlike(rf"\A{NUMBER_PATTERN}%\z"), lit(False)
    )
    return when(computed.isNull(), is_null_or_malformed).otherwise(
        parsed_percent.eqNullSafe(computed)
    )
