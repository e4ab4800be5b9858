"""Row-by-row reference implementation of the daily load rules, used to verify the set-based loads."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from datetime import date
from decimal import Decimal

from tillroll.model import CONTACT_COLUMNS, FIELDS, LOADED_COLUMNS

_CUSTOMER_COLUMNS = (*CONTACT_COLUMNS, "gender", "signup_date")
_PRODUCT_COLUMNS = ("product_name", "catalog_price", "cost_price")
_ATTRIBUTES_BY_KEY = {
    "item_id": (
        "sale_id",
        "product_id",
        "quantity",
        "original_price",
        "discount_applied",
    ),
    "sale_id": ("sale_date", "customer_id", "channel"),
    "product_id": (*_PRODUCT_COLUMNS, "category", "brand", "color", "size"),
    "customer_id": (*_CUSTOMER_COLUMNS, "age_range", "country"),
    "channel": ("channel_campaigns",),
}


def _violates_constraint(column: str, value) -> bool:
    field = FIELDS[column]
    if value is None:
        return field.required
    if field.max_length:
        return len(value.rstrip(" ")) > field.max_length
    return value not in field.domain if field.domain else field.positive and value <= 0


def _truncate_to_max_length(column: str, value):
    if value is None:
        return Decimal("0.00") if column == "discount_applied" else None
    return value[: FIELDS[column].max_length] if isinstance(value, str) else value


class NaiveWarehouse:
    def __init__(self):
        self._tables = {key: {} for key in _ATTRIBUTES_BY_KEY}

    def load(self, export: Iterable[dict], day: date) -> None:
        rows = sorted(
            (row for row in export if row["sale_date"] == day),
            key=lambda row: row["line_no"],
        )
        first_row_by_customer = {row["customer_id"]: row for row in reversed(rows)}
        first_row_by_product = {row["product_id"]: row for row in reversed(rows)}
        for row in rows:
            columns_to_validate = set(LOADED_COLUMNS)
            if row is not first_row_by_customer[row["customer_id"]]:
                columns_to_validate -= set(_CUSTOMER_COLUMNS)
            if row is not first_row_by_product[row["product_id"]]:
                columns_to_validate -= set(_PRODUCT_COLUMNS)
            if any(
                _violates_constraint(column, row[column])
                for column in columns_to_validate
            ):
                return

        for row in rows:
            for key, columns in _ATTRIBUTES_BY_KEY.items():
                values = {
                    column: _truncate_to_max_length(column, row[column])
                    for column in columns
                }
                self._tables[key].setdefault(
                    _truncate_to_max_length(key, row[key]), values
                )
        for customer_id, row in first_row_by_customer.items():
            self._tables["customer_id"][customer_id] |= {
                name: _truncate_to_max_length(name, row[name])
                for name in CONTACT_COLUMNS
            }

    def star_rows(self) -> Counter:
        """Return the stored columns of the star view as a multiset of rows."""
        row_counts = Counter()
        for item_id in self._tables["item_id"]:
            row = {"item_id": item_id}
            for key, table in self._tables.items():
                row |= table[row[key]]
            row_counts[tuple(row[column] for column in LOADED_COLUMNS)] += 1
        return row_counts
