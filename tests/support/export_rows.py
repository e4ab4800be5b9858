"""Hand-written export rows for tests. All personal data is fictional."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from tillroll.model import EXPORT_COLUMNS, FIELDS, MONEY_TYPE

MONDAY = date(2025, 6, 16)
TUESDAY = date(2025, 6, 17)
WEDNESDAY = date(2025, 6, 18)

_DEFAULT_ROW = dict.fromkeys(EXPORT_COLUMNS) | {
    "sale_id": 10,
    "sale_date": MONDAY,
    "customer_id": 100,
    "first_name": "Ana",
    "last_name": "Doe",
    "email": "ana@example.com",
    "gender": "Female",
    "age_range": "26-35",
    "signup_date": date(2025, 1, 5),
    "country": "France",
    "product_id": 500,
    "product_name": "Dress",
    "category": "Dresses",
    "brand": "Acme",
    "color": "Red",
    "size": "M",
    "catalog_price": "30.00",
    "cost_price": "4.00",
    "channel": "Web",
    "channel_campaigns": "Banner",
    "quantity": 1,
    "original_price": "30.00",
    "discount_applied": "0.00",
}


def make_export_row(line_no: int, **cells) -> dict:
    """Build an export row from valid defaults, overridden by `cells`.

    `item_id` defaults to the line number. Pass monetary amounts as strings.
    """
    row = _DEFAULT_ROW | {"item_id": line_no} | cells
    amounts = {
        name: Decimal(text)
        for name, text in row.items()
        if FIELDS[name].type == MONEY_TYPE and text is not None
    }
    return {"line_no": line_no} | row | amounts


def make_two_day_export() -> list[dict]:
    """Build six rows with a duplicate item, a reused sale id, and changing contact details, prices and campaigns."""
    socks = {
        "product_id": 501,
        "size": "38",
        "catalog_price": "8.00",
        "original_price": "8.00",
    }
    customer_bo = {
        "customer_id": 101,
        "country": "Italy",
        "channel": "App",
        "channel_campaigns": "Push",
    }
    return [
        make_export_row(1, quantity=2, discount_applied="10.00"),
        make_export_row(
            2,
            **socks,
            first_name="Anna",
            email="anna@example.com",
            country="Spain",
            channel_campaigns="Email",
            discount_applied="0.57",
        ),
        make_export_row(3, **socks, item_id=2, quantity=9),
        make_export_row(
            4,
            **customer_bo,
            item_id=3,
            sale_id=11,
            first_name=None,
            email=None,
            product_id=502,
            size="S",
            catalog_price="0.00",
            original_price="0.00",
        ),
        make_export_row(
            5,
            item_id=4,
            sale_id=12,
            sale_date=TUESDAY,
            first_name="Annie",
            email=None,
            country="Germany",
            catalog_price="35.00",
            channel="App",
            channel_campaigns="Social",
            quantity=3,
            original_price="32.00",
            discount_applied="1.00",
        ),
        make_export_row(
            6,
            **socks,
            **customer_bo,
            item_id=5,
            sale_date=TUESDAY,
            first_name="Bo",
            email="bo@example.com",
            discount_applied="9.00",
        ),
    ]
