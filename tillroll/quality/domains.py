"""Label domain checks: values missing from the lookup tables, suggested corrections, and distribution drift."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    create_map,
    expr,
    lag,
    lit,
    when,
)

from tillroll.functions.dates import month_start
from tillroll.functions.text import normalize_text
from tillroll.model import LABEL_TABLES, LOOKUPS
from tillroll.operators.firsts import get_first_rows
from tillroll.operators.fuzzy import fuzzy_join
from tillroll.operators.joins import join_parent
from tillroll.operators.profiling import value_counts
from tillroll.runtime.scratch import materialize
from tillroll.runtime.sizing import materialize_sparse, ensure_size_known
from tillroll.warehouse import Warehouse
from tillroll.warehouse.labels import LABEL_NATURAL_KEY, read_stored_labels
from tillroll.warehouse.offers import filter_dated_rows, unpivot_labels


def find_unapproved_labels(warehouse: Warehouse, export_df: DataFrame) -> DataFrame:
    """Return export cells whose label or channel is not in the warehouse, with that value's row count in `n_rows`."""
    cells_df = unpivot_labels(export_df, keep=["line_no", "item_id"]).drop(
        "campaign_name"
    )
    unmatched_df = materialize_sparse(
        join_parent(
            cells_df, read_stored_labels(warehouse), LABEL_NATURAL_KEY, "left_anti"
        )
    )
    counts_df = ensure_size_known(
        unmatched_df.groupBy(*LABEL_NATURAL_KEY).agg(count("*").alias("n_rows"))
    )
    lookup_to_column = create_map(
        *(lit(name) for table in LABEL_TABLES for name in (table.name, table.label))
    )
    return join_parent(unmatched_df, counts_df, LABEL_NATURAL_KEY).select(
        "line_no",
        lookup_to_column[col("lookup_name")].alias("column_name"),
        "item_id",
        "label_text",
        "n_rows",
    )


def suggest_labels(
    warehouse: Warehouse, export_df: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Suggest the closest stored label, by edit distance, for each label missing from its lookup table.

    Matching ignores case and surrounding spaces. Ties are broken by highest frequency in the export, then by
    lowest id. `suggestion` and `distance` are null if no label is within `max_distance`.
    """
    stored_df = read_stored_labels(warehouse, LOOKUPS)
    counts_df = materialize(
        unpivot_labels(export_df, tables=LOOKUPS)
        .groupBy(*LABEL_NATURAL_KEY)
        .agg(count("*").alias("n_rows"))
    )
    unmatched_df = join_parent(
        counts_df, stored_df, LABEL_NATURAL_KEY, "left_anti"
    ).withColumn("text", normalize_text("label_text"))
    known_df = stored_df.withColumn("known_text", normalize_text("label_text"))
    candidates_df = known_df.join(counts_df, LABEL_NATURAL_KEY, "left").selectExpr(
        "lookup_name",
        "known_text",
        "label_text AS suggestion",
        "label_id",
        "-coalesce(n_rows, 0) AS rarity",
    )
    matches_df = fuzzy_join(unmatched_df, known_df, ["lookup_name"], max_distance).join(
        candidates_df, ["lookup_name", "known_text"]
    )
    best_matches_df = get_first_rows(
        matches_df,
        ["lookup_name", "text"],
        ["suggestion", "distance"],
        ["distance", "rarity", "label_id"],
    )
    return unmatched_df.join(best_matches_df, ["lookup_name", "text"], "left").drop(
        "text"
    )


def compute_monthly_drift(export_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute row, distinct value and new value counts per column and month, plus the month-over-month `shift`.

    `shift` is the total variation distance: 0 for identical distributions, 1 for disjoint ones, and null if the
    previous month has no values.
    """
    dated_df = filter_dated_rows(export_df).withColumn(
        "month_start", month_start("sale_date")
    )
    counts_df = ensure_size_known(
        value_counts(dated_df, columns, within=["month_start"])
    )
    month_key = ["column_name", "month_start"]

    def lag_one_month(value_column: str, *partition_columns: str) -> Column:
        """Return the previous month's value: 0 if that month is missing, null in the partition's first month."""
        window = Window.partitionBy(*partition_columns).orderBy("month_start")
        is_consecutive = lag("month_start").over(window) == add_months(
            "month_start", -1
        )
        return when(is_consecutive, lag(value_column).over(window)).when(
            ~is_consecutive, 0
        )

    totals_df = counts_df.groupBy(*month_key).agg(F.sum("n_rows").alias("total"))
    totals_df = ensure_size_known(
        totals_df.withColumn("total_before", lag_one_month("total", "column_name"))
    )
    lagged_counts_df = counts_df.withColumn(
        "n_before", lag_one_month("n_rows", "column_name", "label_text")
    )
    # Shares sum to 1 in both months, so the sum of the increases is half the sum of the absolute differences.
    share_increase = (
        "greatest(n_rows / total - try_divide(coalesce(n_before, 0), total_before), 0)"
    )
    return (
        join_parent(lagged_counts_df, totals_df, month_key)
        .groupBy(*month_key)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            count("*").alias("n_values"),
            expr("count_if(n_before IS NULL) AS n_new_values"),
            expr(
                f"if(max(total_before) > 0, least(sum({share_increase}), 1), NULL) AS shift"
            ),
        )
    )
