"""Tests for the restartable daily load and per-day staging. All personal data is synthetic."""

from __future__ import annotations

from dataclasses import replace
from unittest.mock import DEFAULT, patch

import pytest

from tests.support.export_rows import (
    MONDAY,
    TUESDAY,
    WEDNESDAY,
    make_export_row,
    make_two_day_export,
)
from tests.support.naive_warehouse import NaiveWarehouse
from tests.support.tables import row_multiset, write_csv
from tillroll.model import EXPORT_COLUMNS, LOADED_COLUMNS
from tillroll.runtime.files import Folder
from tillroll.sources.csv_files import read_csv_records
from tillroll.warehouse import staged
from tillroll.warehouse.staging_area import stage_records, summarize_staged_days
from tillroll.warehouse.views import build_star_view

ROWS = [
    *make_two_day_export(),
    make_export_row(
        7, item_id=2**62 + 1, product_id=503, size="08", product_name=' "Ü"\n\\ '
    ),
]


@pytest.fixture
def run(empty_warehouse, tmp_path):
    source = write_csv(tmp_path / "export.csv", ROWS, EXPORT_COLUMNS)
    return staged.StagedLoad(empty_warehouse.store, source, MONDAY, "first")


def test_load_resumes_at_every_stage_and_preserves_values(run):
    run.extract()
    # The source is not read again after extraction, so a restart can use a nonexistent path.
    restarted = replace(run, source="no such file")
    with patch.object(
        staged,
        "conform",
        wraps=staged.conform,
        side_effect=[OSError("made-up outage"), DEFAULT],
    ):
        restarted.transform()
    with patch.object(Folder, "create_json", _fail_on_load_marker), pytest.raises(
        OSError
    ):
        replace(restarted).load()

    assert replace(restarted).load() == {
        "status": "loaded",
        "version_before": 1,
        "version_after": 2,
    }
    expected = NaiveWarehouse()
    expected.load(ROWS, MONDAY)
    assert (
        row_multiset(build_star_view(run.store.latest()), *LOADED_COLUMNS)
        == expected.star_rows()
    )


def _fail_on_load_marker(folder, name, content, create_json=Folder.create_json):
    if name == "load.json":
        raise OSError("made-up outage")
    create_json(folder, name, content)


def test_failed_stage_is_retried_only_once(run):
    with patch.object(
        staged, "read_csv_records", side_effect=OSError("made-up outage")
    ) as mock_read:
        with pytest.raises(OSError):
            run.load()
    assert mock_read.call_count == 2


def test_empty_day_produces_only_a_marker(run):
    run = replace(run, day=WEDNESDAY)
    assert run.transform() == {"empty": True, "sets": {}}
    assert run.load() == {"status": "empty", "version_before": 1, "version_after": 1}


def test_restaging_overwrites_only_the_target_day(spark, store, tmp_path):
    def stage(rows, day=None):
        source = write_csv(tmp_path / f"{day}.csv", rows, EXPORT_COLUMNS)
        summary_df = summarize_staged_days(
            stage_records(store, read_csv_records(spark, source), day)
        )
        return dict(summary_df.select("sale_date", "n_rows").collect())

    assert stage([*make_two_day_export(), make_export_row(7, sale_date=None)]) == {
        MONDAY: 4,
        TUESDAY: 2,
        None: 1,
    }
    assert stage(
        [make_export_row(1), make_export_row(2, sale_date=TUESDAY)], MONDAY
    ) == {MONDAY: 1, TUESDAY: 2, None: 1}
    assert stage([make_export_row(1)], TUESDAY) == {MONDAY: 1, None: 1}
