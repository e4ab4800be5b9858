"""Jobs against rows worked out by hand, on a made-up shop of six export rows and three stored items."""

from __future__ import annotations

from collections import Counter
from datetime import date
from decimal import Decimal

import pytest

from tests.support.export_rows import (
    MONDAY,
    TUESDAY,
    make_export_row,
    make_two_day_export,
)
from tests.support.tables import row_multiset, write_data_dir
from tillroll.plans import checks, normalizing, profiling, reporting, upkeep
from tillroll.warehouse.star_table import STAR_TABLE
from tillroll.warehouse.views import build_star_view

EXISTING_TABLES = {
    "wh_labels": [
        (1, "countries", "France"),
        (2, "categories", "Dresses"),
        (3, "brands", "Acme"),
        (4, "colors", "Red"),
        (5, "sizes", "M"),
        (6, "age_ranges", "26-35"),
        (7, "categories", "Socks"),
    ],
    "wh_channels": [(8, "Web", "Banner")],
    "wh_customers": [
        (100, "Ana", "Doe", "ana@example.com", "Female", 6, date(2025, 1, 5), 1),
        (102, None, None, None, None, 6, None, 1),
    ],
    "wh_products": [(500, "Dress", 2, 3, 4, 5, 30, 4), (600, "Sock", 7, 3, 4, 5, 8, 1)],
    "wh_sales": [
        (8, date(2025, 6, 2), 100, 8),
        (9, date(2025, 6, 1), 102, 8),
        (10, MONDAY, 100, 8),
    ],
    # These come to 50.00, 8.00 and -3.00.
    "wh_sale_items": [
        (1, 10, 500, 2, 30, 5),
        (90, 10, 600, 1, 8, 0),
        (91, 9, 600, 3, 8, 9),
    ],
}


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory) -> str:
    return write_data_dir(
        tmp_path_factory.mktemp("shop"),
        sales_export=make_two_day_export(),
        **EXISTING_TABLES,
    )


@pytest.mark.parametrize(
    ("job", "columns", "rows"),
    [
        (
            normalizing.resolve_customer_keys,
            ["line_no", "first_name", "age_range_id", "country_id", "resolved"],
            [
                (1, "Ana", 6, 1, True),
                (4, None, 6, None, False),
                (5, "Annie", 6, None, False),
                (6, "Bo", 6, None, False),
            ],
        ),
        (
            normalizing.resolve_product_keys,
            ["line_no", "product_id", "category_id", "size_id", "resolved"],
            [
                (1, 500, 2, 5, True),
                (2, 501, 2, None, False),
                (4, 502, 2, None, False),
                (5, 500, 2, 5, True),
                (6, 501, 2, None, False),
            ],
        ),
        (
            normalizing.resolve_sale_keys,
            ["line_no", "sale_id", "channel_id"],
            [(1, 10, 8), (4, 11, None), (5, 12, None), (6, 10, None)],
        ),
        (
            normalizing.split_3nf,
            [
                "item_id",
                "sale_date",
                "first_name",
                "catalog_price",
                "channel_campaigns",
                "quantity",
            ],
            [
                (1, MONDAY, "Ana", 30, "Banner", 2),
                (2, MONDAY, "Ana", 8, "Banner", 1),
                (3, MONDAY, None, 0, "Push", 1),
                (4, TUESDAY, "Ana", 30, "Push", 3),
                (5, MONDAY, "Ana", 8, "Banner", 1),
            ],
        ),
        (
            checks.check_primary_keys,
            ["table_name", "key_value", "n_stored", "n_offered", "first_line_no"],
            [
                ("customers", 100, 1, 2, 1),
                ("customers", 101, 0, 2, 4),
                ("products", 500, 1, 2, 1),
                ("products", 501, 0, 2, 2),
                ("sales", 10, 1, 2, 1),
                ("sale_items", 1, 1, 1, 1),
                ("sale_items", 2, 0, 2, 2),
            ],
        ),
        (
            checks.check_unique_labels,
            ["label_text", "n_stored", "n_offered", "max_per_day"],
            [
                ("France", 1, 1, 1),
                ("Italy", 0, 2, 1),
                ("38", 0, 2, 1),
                ("Web", 1, 2, 2),
                ("App", 0, 3, 2),
                *((text, 1, 2, 1) for text in ("Dresses", "Acme", "Red", "M", "26-35")),
            ],
        ),
        (checks.reconcile_export, [], [(1, "discount_applied", 1, "10.00", "5.00")]),
        (
            profiling.profile_export,
            [],
            [
                (
                    6,
                    29,
                    5,
                    3,
                    3,
                    2,
                    2,
                    2,
                    3,
                    2,
                    7,
                    1,
                    1,
                    4,
                    Decimal("66.7"),
                    MONDAY,
                    TUESDAY,
                    2,
                )
            ],
        ),
        (
            reporting.customer_rfm,
            [],
            [(100, 0, 2, 58, 3, 3, 3), (102, 15, 1, -3, 1, 1, 1)],
        ),
        (
            reporting.revenue_by_category_channel,
            [],
            [("Dresses", "Web", 1, 2, 1, 50, 58), ("Socks", "Web", 2, 4, 2, 5, 55)],
        ),
        (
            reporting.margin_rollup,
            [],
            [
                (2, "Dresses", "Acme", 2, 10, 50, 8, 42, 0.84),
                (1, "Dresses", None, 2, 10, 50, 8, 42, 0.84),
                (2, "Socks", "Acme", 4, 27, 5, 4, 1, 0.2),
                (1, "Socks", None, 4, 27, 5, 4, 1, 0.2),
                (0, None, None, 6, 37, 55, 12, 43, 43 / 55),
            ],
        ),
    ],
)
def test_job_on_the_small_shop(spark, shop, job, columns, rows):
    assert row_multiset(job(spark, shop), *columns) == Counter(rows)


def test_split_days(spark, shop):
    single = dict.fromkeys(["categories", "brands", "colors", "age_ranges"], (1, 1))
    counts = {
        "countries": 3,
        "sizes": 3,
        "channels": 3,
        "customers": 2,
        "products": 3,
        "sales": 2,
        "sale_items": 4,
    }
    found = {
        row[1]: row[2:]
        for row in normalizing.split_days(spark, shop).collect()
        if row.sale_date == MONDAY
    }
    assert found == single | {name: (count, 4) for name, count in counts.items()}


def test_derived_figures(spark, tmp_path):
    right = {
        "discounted": 1,
        "discount_percent": "33.33%",
        "unit_price": "20.00",
        "item_total": "40.00",
    }
    stale = {
        "discounted": 1,
        "discount_percent": "0",
        "unit_price": "30.00",
        "item_total": "30.00",
    }
    export = [
        make_export_row(
            1, quantity=2, discount_applied="10.00", total_amount="70.00", **right
        ),
        make_export_row(2, **stale),
    ]
    assert sorted(
        row_multiset(
            checks.audit_derived_columns(
                spark, write_data_dir(tmp_path, sales_export=export)
            )
        )
    ) == [
        (2, "discount_percent", 2, "0", 0),
        (2, "discounted", 2, "1", 0),
        (2, "total_amount", 2, None, 70),
    ]


def test_domain_drift(spark, tmp_path):
    sizes = [(6, "S"), (6, "M"), (7, "M"), (7, "M"), (7, "M"), (7, "L"), (9, "S")]
    export = [
        make_export_row(number, sale_date=date(2025, month, 9), size=size)
        for number, (month, size) in enumerate(sizes)
    ]
    drift = checks.domain_drift(
        spark, write_data_dir(tmp_path, sales_export=export)
    ).where("column_name = 'size'")
    assert [row[2:] for row in sorted(drift.collect())] == [
        (2, 2, 2, None),
        (4, 2, 1, 0.5),
        (1, 1, 0, None),
    ]


def test_the_preview_looks_past_items_without_a_sale(spark, tmp_path, either_plan):
    orphans = [(-number, 77, 500, 1, 1, 0) for number in range(1, 40)]
    folder = write_data_dir(
        tmp_path,
        **EXISTING_TABLES
        | {"wh_sale_items": EXISTING_TABLES["wh_sale_items"] + orphans},
    )
    assert sorted(
        row_multiset(
            reporting.preview_star_view(spark, folder, n_rows=2), "position", "item_id"
        )
    ) == [(1, 1), (2, 90)]


def test_the_star_table_follows_each_load(spark, tmp_path, store):
    waits_for_its_sale = (92, 12, 600, 1, 8, 0)
    tables = EXISTING_TABLES | {
        "wh_sale_items": [*EXISTING_TABLES["wh_sale_items"], waits_for_its_sale]
    }
    folder = write_data_dir(
        tmp_path / "shop", sales_export=make_two_day_export(), **tables
    )

    def refresh() -> dict[int, str]:
        changed = upkeep.refresh_star_table(
            spark, folder, day="20250617", target=store.root
        )
        assert row_multiset(store.latest()[STAR_TABLE]) == row_multiset(
            build_star_view(store.latest())
        )
        return dict(changed.select("item_id", "action").collect())

    assert refresh() == {
        1: "updated",
        90: "updated",
        4: "inserted",
        5: "inserted",
        92: "inserted",
    }
    assert refresh() == {}


def test_reports_from_the_shared_tally_equal_those_of_the_single_jobs(
    spark, messy_dir, store
):
    profiling.profile_export(spark, messy_dir, target=store.root)
    for name in (
        "column_profile",
        "missing_values",
        "blank_values",
        "line_breakdowns",
        "price_histogram",
    ):
        assert row_multiset(store.latest()[name]) == row_multiset(
            getattr(profiling, name)(spark, messy_dir)
        )
    assert row_multiset(store.latest()["label_frequencies"]) == row_multiset(
        profiling.domain_values(spark, messy_dir)
    )
