"""A small synthetic shop dataset with every kind of data quality issue that the jobs must handle.

It includes hot keys, ids beyond 32 bits, duplicate and late-arriving rows, padded and blank strings, extreme amounts,
orphaned rows, and malformed CSV records and JSON payloads.
"""

from __future__ import annotations

import csv
import json
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from random import Random

from tests.support.export_rows import MONDAY, TUESDAY, make_export_row
from tests.support.tables import csv_record
from tillroll.functions.cells import MISSING_TOKENS
from tillroll.model import EXPORT_COLUMNS, LOOKUPS

REJECTED_DAY = date(2025, 6, 19)
_CLEAN_DAYS = [
    date(2025, 6, 10),
    MONDAY,
    TUESDAY,
    date(2025, 6, 20),
    date(2025, 8, 31),
    date(2025, 9, 2),
    date(2025, 12, 31),
]
_STORED_LABELS = {
    "countries": ["France", "france ", "Côte d'Or", "Spain"],
    "categories": ["Knitwear", "Knitwaer", "Socks, Tights"],
    "brands": ["Acme", "ACME", 'The "A" Co', "Acme"],
    "colors": ["Ink", "Écru", "écru", ""],
    "sizes": ["M", "08", "38.5", "France"],
    "age_ranges": ["18-24", "<18", "65+"],
}
_NEW_LABELS = ["Frnace", "E\u0301cru", " M", "8", "🧵", "Spain" + " " * 120]
_NAMES = [
    "Ana",
    " ANA ",
    "Bo",
    "Zoë",
    "Line\nBreak",
    'O"Neil\\',
    "",
    "\t\u00a0",
    None,
    "Cy" + " " * 130,
]
_EMAILS = [
    "ana@example.com",
    " ANA@example.com",
    "bo@example.com",
    "no address",
    "",
    None,
    None,
]
_PRICES = ["0.00", "0.03", "8.00", "8.00", "19.99", "30.00", "-5.00", "99999999.99"]
_DISCOUNTS = ["0.00", "0.00", "0.57", "9.00", "-1.25"]
_FAULTS = [
    {"quantity": 0},
    {"quantity": None},
    {"gender": "female"},
    {"size": "é" * 11},
    {"country": None},
    {"item_id": None},
    {"sale_id": None},
    {"customer_id": None, "gender": ""},
    {"product_id": None},
    {"channel": None},
    {"original_price": None, "cost_price": None},
    {"email": "x" * 256},
]


def generate_messy_tables(seed: int = 1) -> dict[str, list]:
    """Generate rows for every table in a data directory."""
    rng = Random(seed)
    export = _generate_export(rng)
    return _generate_warehouse(rng) | {
        "sales_export": export,
        "export_csv": _generate_csv_records(rng, export),
        "task_payloads": list(enumerate(_generate_payloads(export))),
        "ingest_requests": _generate_requests(rng),
    }


def _skewed_id(rng: Random, n_ids: int) -> int:
    """Sample one of `n_ids` ids. The first is a hot key with a third of the rows, and every fifth needs 64 bits."""
    base_id = 1 if rng.random() < 1 / 3 else rng.randint(1, n_ids)
    return _widen_id(base_id)


def _widen_id(base_id: int) -> int:
    return base_id + 2**62 if base_id % 5 == 0 else base_id


def _generate_warehouse(rng: Random) -> dict[str, list]:
    label_entries = [
        (lookup, text) for lookup, texts in _STORED_LABELS.items() for text in texts
    ]
    labels = [(3 * i, *entry) for i, entry in enumerate(label_entries)]

    def random_label_id(lookup: str) -> int:
        # Some ids belong to another lookup, and some collide with the ids that new labels would be assigned.
        invalid_ids = [
            labels[0][0],
            labels[-1][0],
            *range(labels[-1][0] + 1, labels[-1][0] + 9),
        ]
        return rng.choice(
            invalid_ids
            if rng.random() < 0.05
            else [row[0] for row in labels if row[1] == lookup]
        )

    def random_date(start_date: date, n_days: int) -> date:
        return start_date + timedelta(rng.randrange(n_days))

    def random_price() -> Decimal:
        return Decimal(rng.choice(_PRICES))

    return {
        "wh_labels": labels,
        "wh_channels": [
            (1, "Website", "Banner"),
            (2, "App", None),
            (4, "website", ""),
            (5, "Unused", None),
        ],
        "wh_customers": [
            (
                _widen_id(i),
                rng.choice(_NAMES[:-1]),
                rng.choice(["Doe", "doe", "Roe", " ", None]),
                rng.choice([*_EMAILS, *[f"buyer{i}@example.com"] * 9]),
                rng.choice(["Female", "Other", None]),
                random_label_id("age_ranges"),
                rng.choice([random_date(date(2025, 1, 1), 150), None]),
                random_label_id("countries"),
            )
            for i in range(1, 41)
        ],
        "wh_products": [
            (
                _widen_id(i),
                f"Style {i}",
                *map(random_label_id, ["categories", "brands", "colors", "sizes"]),
                random_price(),
                random_price(),
            )
            for i in range(1, 13)
        ],
        "wh_sales": [
            (
                _widen_id(i),
                random_date(date(2025, 2, 1), 135),
                _skewed_id(rng, 42),
                rng.choice([1, 1, 1, 2, 2, 4, 6]),
            )
            for i in range(1, 71)
        ],
        "wh_sale_items": [
            (
                _widen_id(i),
                _skewed_id(rng, 72),
                _skewed_id(rng, 13),
                rng.choice([1, 1, 2, 3, 2**31 - 1]),
                random_price(),
                Decimal(rng.choice(_DISCOUNTS)),
            )
            for i in range(2, 401)
        ],
    }


def _generate_export_cells(rng: Random, day: date | None) -> dict:
    labels = {
        lookup.label: rng.choice(_STORED_LABELS[lookup.name] * 4 + _NEW_LABELS)
        for lookup in LOOKUPS
    }
    return labels | {
        "item_id": _skewed_id(rng, 900),
        "sale_id": _skewed_id(rng, 150),
        "sale_date": day,
        "customer_id": _skewed_id(rng, 60),
        "first_name": rng.choice(_NAMES),
        "email": rng.choice(_EMAILS),
        "gender": rng.choice(["Female", "Male", None]),
        "signup_date": rng.choice([date(1, 1, 1), MONDAY, None]),
        "product_id": _skewed_id(rng, 25),
        "catalog_price": rng.choice(_PRICES),
        "cost_price": rng.choice(_PRICES),
        "channel": rng.choice(["Website", "App", "Kiosk", "Pop-up" + " " * 60]),
        "channel_campaigns": rng.choice(["Banner", "Push", "", None]),
        "quantity": rng.choice([1, 1, 2, 2**31 - 1]),
        "original_price": rng.choice(_PRICES),
        "discount_applied": rng.choice([*_DISCOUNTS, None]),
        "discounted": rng.choice([0, 1, None]),
        "discount_percent": rng.choice(
            ["0%", "0.00%", "7.13%", "+7.130%", "7.131%", "7.13", "0.00%\n", None]
        ),
        "unit_price": rng.choice([*_PRICES, None]),
        "item_total": rng.choice([*_PRICES, None]),
        "total_amount": rng.choice([*_PRICES, None]),
    }


def _generate_export(rng: Random) -> list[dict]:
    overrides = [
        _generate_export_cells(rng, rng.choice([*_CLEAN_DAYS, REJECTED_DAY, None]))
        for _ in range(300)
    ]
    overrides += rng.sample(overrides, 15)
    overrides += [
        _generate_export_cells(rng, day) | violation
        for violation in _FAULTS
        for day in (REJECTED_DAY, None)
    ]
    rng.shuffle(overrides)
    # These violations come after the day's first row for their customer and product, so they do not fail the load.
    overrides += [
        row | {"gender": "?", "product_name": None} for row in rng.sample(overrides, 10)
    ]
    rows = [make_export_row(3 * i, **row) for i, row in enumerate(overrides, 1)]
    rng.shuffle(rows)
    return rows


def _generate_csv_records(rng: Random, export: list[dict]) -> list[tuple]:
    rows = sorted(export, key=lambda row: row["line_no"])
    rows = [row | {"color": row["color"] or "Ink"} for row in rows]
    shuffled_columns = rng.sample(EXPORT_COLUMNS, len(EXPORT_COLUMNS))
    edge_cases = [
        {
            "quantity": "2.7",
            "original_price": "14.995",
            "sale_date": "2025-06-16T10:00",
            "unit_price": "1e3",
        },
        {
            "item_id": "+77.0",
            "discount_applied": "-0.005",
            "sale_date": "2025-06-17 at noon",
        },
        {
            "item_id": "9223372036854775808",
            "quantity": " 1",
            "cost_price": "99999999.995",
            "signup_date": "2025-6-1",
            "discounted": "2147483648",
            "sale_date": REJECTED_DAY,
        },
    ]

    def to_csv_records(
        batch: list[dict], header: list[str], quoting: int = csv.QUOTE_MINIMAL
    ) -> list[str]:
        data_rows = (
            [
                rng.choice(MISSING_TOKENS) if row.get(name) is None else row[name]
                for name in header
            ]
            for row in batch
        )
        return [csv_record(values, quoting) for values in (header, *data_rows)]

    quoted_records = to_csv_records(
        rows[100:200], ["note", *shuffled_columns, "size"], csv.QUOTE_ALL
    )
    files = {
        "plain.csv": to_csv_records(rows[:100], list(EXPORT_COLUMNS)),
        "marked.csv": ["\ufeff" + quoted_records[0], *quoted_records[1:]],
        "narrow.csv": [
            *to_csv_records(
                [
                    *rows[200:],
                    *(make_export_row(0) | overrides for overrides in edge_cases),
                ],
                EXPORT_COLUMNS[:27],
            ),
            "5,6",
        ],
        "header only.csv": to_csv_records([], shuffled_columns),
        "corrupt.csv": [
            *to_csv_records(rows[:9], shuffled_columns),
            "," * len(shuffled_columns),
        ],
        "bad date.csv": to_csv_records(
            [*rows[:9], make_export_row(0) | {"sale_date": "2025-02-30"}],
            shuffled_columns,
        ),
    }
    file_records = [
        (file_name, record)
        for file_name, records in files.items()
        for record in records
    ]
    return [(2 * i, *entry) for i, entry in enumerate(file_records)]


def _generate_payloads(export: list[dict]) -> list[str | None]:
    full_payload = json.dumps(export[:20], default=str)
    return [
        full_payload,
        full_payload,
        full_payload[:-5],
        None,
        "",
        "[]",
        " [ {} ] ",
        "{}",
        "[1]",
        "[{}, null]",
        "[[{}]]",
        "[{}] and more",
        '[{"size": 38.50, "quantity": 2.0, "item_id": 9007199254740993.5, "cost_price": 12345678.905, "x": [1, {}]}]',
        '[{"email": "", "country": "NA", "first_name": "\\u00e9\\"1\\\\", "sale_date": "2025-06-16T00:00:00.000"}]',
        '[{"original_price": 1e2, "SIZE": "M", "quantity": "three", "sale_id": -0}]',
    ]


def _generate_requests(rng: Random) -> list[tuple]:
    days = [f"{day:%Y%m%d}" for day in (*_CLEAN_DAYS[:-1], REJECTED_DAY)]
    date_args = [
        *days,
        *days,
        "20250618",
        "20250230",
        "2025-06-16",
        " 20250616",
        "20250616\n",
        "２0250616",
        None,
        None,
    ]
    rng.shuffle(date_args)
    start = datetime(2026, 1, 1, tzinfo=UTC)
    return [
        (
            i,
            start + timedelta(hours=rng.randrange(8)),
            ("script", "scheduler")[i % 2],
            date_arg,
        )
        for i, date_arg in enumerate([*date_args, None, None])
    ]
