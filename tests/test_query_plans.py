"""Tests for physical plans, which determine how jobs scale to inputs too large to test directly."""

from __future__ import annotations

import re

import pytest
from pyspark.sql.functions import spark_partition_id
from tests.support.plans import physical_plans, sum_shuffle_metric
from tests.support.tables import LARGE_SCALE_CONF, configured
from tillroll.model import ENTITIES, LABEL_TABLES
from tillroll.operators.joins import join_parent
from tillroll.plans import profiling, reporting
from tillroll.warehouse.views import build_star_view


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_star_view_broadcasts_small_parent_tables_without_shuffling_items(
    spark, messy_dir, plan_of
):
    plan = plan_of(reporting.star_view(spark, messy_dir))
    assert len(re.findall(r"\) BroadcastHashJoin", plan)) == 10
    assert "hashpartitioning" not in plan


def test_star_view_does_not_shuffle_labels_or_contact_details_per_item(spark, frame):
    n_rows = {"sale_items": 20_000, "sales": 4000, "customers": 4000, "products": 4000}

    def measure_shuffle_bytes(text: str) -> int:
        def make_entity_row(table, key: int) -> dict:
            foreign_keys = {
                parent.key: key % n_rows.get(parent.name, 1) for parent in table.parents
            }
            return {table.key: key, "email": text, **foreign_keys}

        table_rows = {
            table: [{table.key: 0, table.text_column: text}] for table in LABEL_TABLES
        }
        table_rows |= {
            table: [make_entity_row(table, key) for key in range(n_rows[table.name])]
            for table in ENTITIES
        }
        warehouse = {
            table.name: frame(rows, table.schema) for table, rows in table_rows.items()
        }
        with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "3k"}):
            assert build_star_view(warehouse).count() == n_rows["sale_items"]
            return sum_shuffle_metric(
                physical_plans(spark, lambda: build_star_view(warehouse)), "dataSize"
            )

    assert measure_shuffle_bytes("x" * 80) - measure_shuffle_bytes("") <= 80 * (
        n_rows["customers"] + n_rows["sales"]
    )


def test_skewed_join_key_is_distributed_across_partitions(spark, frame):
    child_df = frame(
        [(i, i if i % 3 else 0) for i in range(24_000)], "row_id int, key int"
    )
    with configured(spark, LARGE_SCALE_CONF | {"spark.sql.shuffle.partitions": "8"}):
        joined_df = join_parent(child_df, frame(zip(range(24_000)), "key int"), "key")
        partition_sizes = [
            size
            for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 24_000
    assert max(partition_sizes) < 1.4 * 24_000 / 8


def test_scans_use_predicate_pushdown_and_column_pruning(spark, messy_dir, plan_of):
    assert "GreaterThan(discount_applied,0.00)" in plan_of(
        profiling.discounted_lines(spark, messy_dir)
    )
    (read_schema,) = re.findall(
        "ReadSchema: .*", plan_of(reporting.sale_totals(spark, messy_dir))
    )
    assert re.findall(r"(\w+):\w", read_schema) == [
        "sale_id",
        "quantity",
        "original_price",
        "discount_applied",
    ]


def test_top_n_limit_is_applied_before_shuffle(spark, messy_dir, plan_of):
    assert "row_number(), 10, Partial" in plan_of(
        reporting.top_products(spark, messy_dir)
    )
