"""Tests for warehouse maintenance and data quality checks, using synthetic dirty data."""

from __future__ import annotations

from collections import Counter
from decimal import Decimal

from tests.support.messy_shop import generate_messy_tables
from tests.support.tables import row_multiset, write_data_dir
from tillroll.plans import checks, upkeep
from tillroll.warehouse.totals import PROCESSED_ITEMS_TABLE, SALE_TOTALS_TABLE
from tillroll.warehouse.views import aggregate_sale_totals


def test_merge_label_variants_is_idempotent(spark, messy_dir, store):
    for _ in range(2):
        upkeep.merge_label_variants(spark, messy_dir, target=store.root)
        assert store.latest().version == 2


def test_refresh_sale_totals_matches_full_recompute_and_is_idempotent(
    spark, messy_dir, store
):
    assert not upkeep.refresh_sale_totals(spark, messy_dir, target=store.root).isEmpty()
    assert upkeep.refresh_sale_totals(spark, messy_dir, target=store.root).isEmpty()
    snapshot = store.latest()
    assert row_multiset(snapshot[SALE_TOTALS_TABLE]) == row_multiset(
        aggregate_sale_totals(snapshot[PROCESSED_ITEMS_TABLE])
    )


def test_written_orphan_rows_match_summary_counts(spark, messy_dir, tmp_path):
    summary = checks.check_foreign_keys(
        spark, messy_dir, target=str(tmp_path / "orphans")
    )
    orphan_counts = Counter(
        {(row.column_name,): row.n_orphans for row in summary.collect()}
    )
    assert orphan_counts.total() > 0
    assert (
        row_multiset(spark.read.parquet(str(tmp_path / "orphans")), "column_name")
        == orphan_counts
    )


def test_check_stored_constraints_reports_each_violation_type(spark, tmp_path):
    price = Decimal(1)
    product = next(row for row in generate_messy_tables()["wh_products"] if row[0] == 1)
    data_dir = write_data_dir(
        tmp_path,
        wh_labels=[
            (1, "sizes", "M"),
            (2, "sizes", "M"),
            (3, "sizes", "far too long"),
            (4, "countries", "M"),
        ],
        wh_customers=[(1, None, None, None, "female", None, None, 4)],
        wh_products=[(*product[:2], None, None, None, 3, price, price)],
        wh_sale_items=[(1, 8, 1, 0, price, price), (1, 9, 1, 1, price, price)],
    )
    summary = checks.check_stored_constraints(spark, data_dir).collect()
    assert sorted(tuple(row) for row in summary if row.n_rows) == [
        ("customers", "age_range_id", "not_null", 1, None),
        ("customers", "gender", "not_in_domain", 1, "female"),
        ("products", "brand_id", "not_null", 1, None),
        ("products", "category_id", "not_null", 1, None),
        ("products", "color_id", "not_null", 1, None),
        ("sale_items", "item_id", "not_unique", 2, "1"),
        ("sale_items", "quantity", "not_positive", 1, "0"),
        ("sale_items", "sale_id", "no_parent", 2, "8"),
        ("sizes", "size_label", "not_unique", 2, "M"),
        ("sizes", "size_label", "too_long", 1, "far too long"),
    ]
    assert len(summary) == 77
