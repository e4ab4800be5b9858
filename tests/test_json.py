"""Tests for JSON payload parsing. All payloads, including the malformed ones, are synthetic."""

from __future__ import annotations

import json

import pytest

from tests.support.tables import row_multiset
from tillroll.sources.json_records import parse_payloads
from tillroll.sources.tables import SCHEMAS


@pytest.mark.parametrize(
    "text",
    [
        '{"item_id": 1}',
        '[{"item_id": 1}, 2]',
        '[{"item_id": 1},]',
        "[{'item_id': 1}]",
        '[{"item_id": NaN}]',
        '[{"item_id": 01}]',
        "[{1: 2}]",
        "[], []",
        "[],[]]",
        "null",
        '[{"item_id":1}], [{"item_id":"end of payload"}]',
    ],
)
def test_payload_is_corrupt_unless_single_valid_array_of_objects(frame, text):
    parsed_df = parse_payloads(frame([(7, text)], SCHEMAS["task_payloads"]))
    assert row_multiset(parsed_df, "payload_id", "position", "item_id", "corrupt") == {
        (7, 0, None, True): 1
    }


def test_parses_large_payload_without_truncation(frame):
    name = '1, "2" \\' * 20_000
    payload = json.dumps(
        [{"product_name": name}, *[{"size": "M"}] * 20_000, {"size": 38}]
    )
    parsed_df = parse_payloads(frame([(1, payload)], SCHEMAS["task_payloads"]))
    assert row_multiset(parsed_df, "product_name", "size") == {
        (name, None): 1,
        (None, "M"): 20_000,
        (None, "38"): 1,
    }
