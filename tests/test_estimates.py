"""Test sketch-based estimates against exact counts."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest

from tests.support.tables import query_duckdb, row_multiset, read_rows, write_data_dir
from tillroll.plans import profiling, reporting
from tillroll.plans.sql import load_statement


@pytest.fixture(params=["shared", "messy", "empty"])
def data_dir(request, shared_data) -> str:
    return (
        str(shared_data / "sf0.1")
        if request.param == "shared"
        else request.getfixturevalue(f"{request.param}_dir")
    )


def test_cardinalities_are_within_five_percent(spark, data_dir):
    exact = (
        query_duckdb(data_dir, load_statement("column_profile"))
        .select("column_name, n_non_null, n_distinct")
        .fetchall()
    )
    estimates = profiling.approx_column_cardinalities(spark, data_dir).collect()
    assert sorted(map(tuple, estimates)) == [
        (column, n_non_null, pytest.approx(n_distinct, rel=0.05))
        for column, n_non_null, n_distinct in sorted(exact)
    ]


def test_quantiles_are_observed_prices_within_rank_error_bound(spark, data_dir):
    prices = dict(
        query_duckdb(
            data_dir,
            """
        SELECT category, list(original_price ORDER BY original_price) FROM sales_export
        WHERE category IS NOT NULL AND original_price IS NOT NULL GROUP BY category
    """,
        ).fetchall()
    )
    estimates = profiling.approx_price_quantiles(spark, data_dir).collect()
    assert len(estimates) == 7 * len(prices)
    for category, percentile, n_rows, price in estimates:
        min_rank = bisect_left(prices[category], price) + 1
        max_rank = bisect_right(prices[category], price)
        assert n_rows == len(prices[category])
        assert min_rank <= max_rank
        assert (
            min_rank - n_rows / 1000 - 1
            <= percentile * n_rows / 100
            <= max_rank + n_rows / 1000 + 1
        )


def test_hot_keys_include_all_at_one_percent_and_none_below_half_percent(
    spark, data_dir
):
    estimates = profiling.approx_hot_keys(spark, data_dir).collect()
    for column in ("customer_id", "product_id", "sale_id"):
        count_rows = query_duckdb(
            data_dir, f"SELECT {column}, count(*) FROM sales_export GROUP BY ALL"
        ).fetchall()
        counts = {key: count for key, count in count_rows if key is not None}
        total = sum(counts.values())
        hot_keys = [row for row in estimates if row.column_name == column]
        assert {key for key, count in counts.items() if count >= total / 100} <= {
            row.key_value for row in hot_keys
        }
        for row in hot_keys:
            assert counts[row.key_value] >= total / 200
            assert (row.n_rows, row.approx_rows) == (
                total,
                pytest.approx(counts[row.key_value], abs=total / 500),
            )


def test_rolling_buyers_are_within_four_percent(spark, data_dir):
    exact = query_duckdb(
        data_dir,
        """
        SELECT channel_id, day, count(*) FILTER (sale_date = day),
               count(DISTINCT customer_id) FILTER (sale_date > day - 7), count(DISTINCT customer_id)
        FROM (SELECT DISTINCT channel_id, sale_date AS day FROM wh_sales) JOIN wh_sales USING (channel_id)
        WHERE sale_date BETWEEN day - 29 AND day
        GROUP BY ALL ORDER BY ALL
    """,
    ).fetchall()
    assert sorted(
        row_multiset(reporting.approx_rolling_buyers(spark, data_dir)).elements()
    ) == [
        (
            *daily_values,
            pytest.approx(buyers_7d, rel=0.04),
            pytest.approx(buyers_30d, rel=0.04),
        )
        for *daily_values, buyers_7d, buyers_30d in exact
    ]


def test_incremental_buyer_sketches_match_full_recompute(
    spark, messy_dir, store, tmp_path
):
    initial_sales = [
        sale for sale in read_rows(messy_dir, "wh_sales") if sale["sale_date"].month < 5
    ]
    reporting.approx_rolling_buyers(
        spark,
        write_data_dir(tmp_path / "early", wh_sales=initial_sales),
        target=store.root,
    )
    incremental_df = reporting.approx_rolling_buyers(
        spark, messy_dir, first_day="20250401", target=store.root
    )
    assert row_multiset(incremental_df) == row_multiset(
        reporting.approx_rolling_buyers(spark, messy_dir)
    )
