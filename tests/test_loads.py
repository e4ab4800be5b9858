"""Tests for warehouse load rules with hand-computed expected results. All personal data is synthetic."""

from __future__ import annotations

from collections import Counter

import pytest

from tests.support.export_rows import (
    MONDAY,
    TUESDAY,
    make_export_row,
    make_two_day_export,
)
from tests.support.tables import row_multiset, write_data_dir
from tillroll.model import TABLES
from tillroll.sources.tables import read_export
from tillroll.warehouse.faults import get_load_statuses, classify_errors
from tillroll.warehouse.quarantine import QUARANTINE_TABLE, load_with_quarantine

CUSTOMER_CONTACT_COLUMNS = ("customer_id", "first_name", "email", "country")


@pytest.fixture(scope="module")
def export(spark, tmp_path_factory):
    return read_export(
        spark,
        write_data_dir(
            tmp_path_factory.mktemp("two-days"), sales_export=make_two_day_export()
        ),
    )


def snapshot_tables(warehouse) -> dict[str, Counter]:
    return {table.name: row_multiset(warehouse[table.name]) for table in TABLES}


def test_new_warehouse_has_eleven_empty_typed_tables(empty_warehouse):
    for table in TABLES:
        assert empty_warehouse[table.name].dtypes == [
            (field.name, field.type) for field in table.fields
        ]
    assert list(snapshot_tables(empty_warehouse).values()) == [Counter()] * 11


@pytest.mark.parametrize(
    ("line_no", "cells", "status"),
    [
        (1, {"quantity": 0}, "rejected"),
        (3, {"quantity": 0}, "rejected"),
        (1, {"gender": "female"}, "rejected"),
        (2, {"gender": "female"}, "loaded"),
        (2, {"product_name": None}, "rejected"),
        (3, {"product_name": None}, "loaded"),
        (3, {"country": None}, "rejected"),
        (1, {"size": "é" * 11}, "rejected"),
        (
            1,
            {"size": "é" * 10 + "  ", "country": "", "discount_applied": None},
            "loaded",
        ),
        (1, {"sale_date": None}, "loaded"),
    ],
)
def test_only_errors_in_upsert_candidates_reject_daily_load(
    frame, line_no, cells, status
):
    export_df = frame(
        [
            row | cells if row["line_no"] == line_no else row
            for row in make_two_day_export()
        ]
    )
    statuses_df = get_load_statuses(export_df, classify_errors(export_df))
    assert set(row_multiset(statuses_df, "sale_date", "status")) == {
        (MONDAY, status),
        (TUESDAY, "loaded"),
    }


def test_quarantine_is_idempotent_and_records_violated_rules(empty_warehouse, frame):
    export_df = frame(
        [
            make_export_row(1, quantity=-1, gender="?"),
            make_export_row(2),
            make_export_row(3, sale_date=None),
        ]
    )
    reloaded = load_with_quarantine(
        load_with_quarantine(empty_warehouse, export_df).after, export_df
    ).after
    assert list(row_multiset(reloaded["sale_items"], "item_id").elements()) == [(2,)]
    assert sorted(
        (row.line_no, row.faults) for row in reloaded[QUARANTINE_TABLE].collect()
    ) == [
        (1, {"gender": "not_in_domain", "quantity": "not_positive"}),
        (3, {"sale_date": "not_null"}),
    ]
