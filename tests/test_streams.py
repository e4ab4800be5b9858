"""Streams must end up with the batch result however their rows arrive. All rows are made up."""

from __future__ import annotations

from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from tests.support.export_rows import MONDAY, TUESDAY, make_export_row
from tests.support.messy_shop import generate_messy_tables
from tests.support.plans import count_scans, physical_plans
from tests.support.tables import (
    query_duckdb,
    assert_matches_statement,
    row_multiset,
    write_csv,
    write_data_dir,
    write_parquet,
)
from tillroll.model import EXPORT_COLUMNS, EXPORT_SCHEMA
from tillroll.plans import streams
from tillroll.plans.sql import load_statement
from tillroll.sources.store import Append, ReplaceKeys, TableStore
from tillroll.streaming.csv_drop import STAGED_ROWS
from tillroll.streaming.ingest import build_ingest_stream
from tillroll.streaming.runner import StoredStream
from tillroll.warehouse.compaction import compact_tables
from tillroll.warehouse.quarantine import QUARANTINE_TABLE


def _publish_then_stop(store, prepared, publish=TableStore.publish):
    publish(store, prepared)
    raise OSError("made-up outage")


@pytest.mark.parametrize(
    "job",
    [
        streams.stream_ingest,
        streams.stream_new_items,
        streams.stream_daily_sales,
        streams.stream_customer_contacts,
        streams.stream_fault_monitor,
        streams.stream_category_revenue,
    ],
)
def test_batches_late_rows_compaction_and_stops_do_not_change_the_result(
    spark, messy_dir, store, tmp_path, job
):
    tables = generate_messy_tables()
    data_dir = write_data_dir(tmp_path / "data", **tables | {"sales_export": None})

    def deliver(part: int) -> None:
        rows = tables["sales_export"][part::3]
        write_parquet(
            tmp_path / f"data/sales_export.parquet/part-{part}.parquet",
            rows,
            EXPORT_SCHEMA,
        )

    def run():
        return job(spark, data_dir, files_per_batch=1, target=store.root)

    deliver(0)
    run()
    compact_tables(store.latest())
    deliver(1)
    deliver(2)
    with patch.object(TableStore, "publish", side_effect=OSError("made-up outage")):
        with pytest.raises(StreamingQueryException):
            run()
    with patch.object(TableStore, "publish", _publish_then_stop), pytest.raises(
        StreamingQueryException
    ):
        run()
    assert_matches_statement(run(), job.__name__, messy_dir)


def test_rows_delivered_twice_are_loaded_and_quarantined_once(
    spark, messy_dir, store, tmp_path
):
    tables = generate_messy_tables()
    data_dir = write_data_dir(tmp_path / "data", **tables | {"sales_export": None})
    for name in ("once", "again"):
        write_parquet(
            tmp_path / f"data/sales_export.parquet/{name}.parquet",
            tables["sales_export"],
            EXPORT_SCHEMA,
        )

    star = streams.stream_ingest(spark, data_dir, files_per_batch=1, target=store.root)

    assert_matches_statement(star, "stream_ingest", messy_dir)
    faulty = query_duckdb(
        messy_dir,
        f"SELECT DISTINCT line_no FROM ({load_statement('check_row_constraints')})",
    )
    assert row_multiset(store.latest()[QUARANTINE_TABLE], "line_no") == dict.fromkeys(
        faulty.fetchall(), 1
    )


def test_a_large_batch_is_validated_once_and_its_readers_share_scans(
    spark, empty_warehouse, frame, large_plans
):
    batch = frame(
        [
            make_export_row(1),
            make_export_row(1),
            make_export_row(2, item_id=1),
            make_export_row(3, customer_id=None),
            make_export_row(4, sale_date=None),
        ]
    )
    changes = {}

    def load():
        changes.update(build_ingest_stream(batch).step(empty_warehouse, batch))
        return empty_warehouse.commit(changes)["sale_items"]

    plans = physical_plans(spark, load)

    # The second plan picks the faulty rows of the written batch. Labels, ids and the four entities read it too.
    (written,) = count_scans(plans[1:2])
    assert count_scans(plans)[written] == 7
    assert not any("Female" in plan.toString() for plan in plans[2:])
    assert count_scans(plans)[batch.inputFiles()[0]] == 1
    assert [
        name for name, change in changes.items() if isinstance(change, ReplaceKeys)
    ] == ["customers"]
    loaded = empty_warehouse.store.latest()
    assert row_multiset(loaded["sale_items"], "item_id") == {(1,): 1}
    assert row_multiset(loaded[QUARANTINE_TABLE], "line_no") == {(3,): 1, (4,): 1}
    assert loaded[QUARANTINE_TABLE].columns == [*batch.columns, "faults"]


def test_an_earlier_line_of_the_same_day_replaces_stored_rows_and_a_later_day_does_not(
    empty_warehouse, frame
):
    warehouse = empty_warehouse
    for rows in (
        [make_export_row(5, item_id=1, quantity=5)],
        [
            make_export_row(3, item_id=1, quantity=3),
            make_export_row(2, item_id=1, quantity=2, channel_campaigns=None),
        ],
        [],
        [make_export_row(1, sale_date=TUESDAY)],
    ):
        before, batch = warehouse, frame(rows)
        warehouse = before.commit(build_ingest_stream(batch).step(before, batch))

    assert row_multiset(warehouse["sale_items"], "item_id", "quantity") == {(1, 2): 1}
    assert row_multiset(warehouse["sales"], "sale_date") == {(MONDAY,): 1}
    assert row_multiset(warehouse["channels"], "channel_name", "campaign_name") == {
        ("Web", None): 1
    }
    assert warehouse.paths["sale_items"] == before.paths["sale_items"]


def test_each_dropped_file_is_staged_once_or_set_aside(spark, store, tmp_path):
    def run():
        return streams.stream_csv_files(
            spark, "", source=str(tmp_path / "drop"), target=store.root
        )

    write_csv(
        tmp_path / "drop/z.csv",
        [make_export_row(1, first_name="two\nlines"), make_export_row(2)],
        EXPORT_COLUMNS,
    )
    run()
    write_csv(tmp_path / "drop/a.csv", [make_export_row(3)], EXPORT_COLUMNS[::-1])
    write_csv(
        tmp_path / "drop/b.csv",
        [make_export_row(4), make_export_row(5, sale_date="someday")],
        EXPORT_COLUMNS,
    )
    write_csv(tmp_path / "drop/c.csv", [], EXPORT_COLUMNS)
    run()

    assert sorted((name[-5:], *counts) for name, *counts in run().collect()) == [
        ("a.csv", 1, 0, 0, "staged", 1),
        ("b.csv", 2, 0, 1, "unreadable", 0),
        ("c.csv", 0, 0, 0, "staged", 0),
        ("z.csv", 2, 0, 0, "staged", 2),
    ]
    staged = sorted(
        row_multiset(store.latest()[STAGED_ROWS], "line_no", "item_id", "first_name")
    )
    assert [row[1:] for row in staged] == [(1, "two\nlines"), (2, "Ana"), (3, "Ana")]


def test_a_stream_that_lost_its_checkpoint_stops_rather_than_skip_rows(spark, store):
    batch = spark.range(1)
    stream = StoredStream(
        "numbers", batch, lambda tables, rows: {"numbers": Append(rows)}
    )
    for batch_id in (0, 1, 1):
        stream.apply_batch(store, batch, batch_id)
    with pytest.raises(RuntimeError, match="checkpoint"):
        stream.apply_batch(store, batch, 0)
    assert store.latest()["numbers"].count() == 2
