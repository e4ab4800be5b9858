"""Helpers for capturing a job's physical plans and inspecting their scans, shuffles and broadcasts."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from unittest.mock import patch

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tests.support.tables import configured


def physical_plans(
    spark: SparkSession, job: Callable[[], DataFrame]
) -> list[JavaObject]:
    """Run the job with AQE disabled and return the physical plans of every table it writes and of its result."""
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        with patch.object(
            DataFrameWriter,
            "parquet",
            autospec=True,
            side_effect=DataFrameWriter.parquet,
        ) as write_spy:
            result = job()
        dataframes = [*(call.args[0]._df for call in write_spy.call_args_list), result]
        return [df._jdf.queryExecution().executedPlan() for df in dataframes]


def sum_shuffle_metric(plans: list[JavaObject], metric: str) -> int:
    """Execute the plans and sum a shuffle metric: `shuffleRecordsWritten` or the uncompressed `dataSize`."""
    for plan in plans:
        plan.execute().count()
    exchanges = (
        node
        for plan in plans
        for node in _walk_plan(plan)
        if node.nodeName() == "Exchange"
    )
    return sum(exchange.metrics().apply(metric).value() for exchange in exchanges)


def count_broadcasts(plans: list[JavaObject]) -> int:
    return sum(plan.toString().count("BroadcastExchange") for plan in plans)


def count_scans(plans: list[JavaObject]) -> Counter[str]:
    """Count how many times the plans scan each Parquet file."""
    scans = (
        node
        for plan in plans
        for node in _walk_plan(plan)
        if node.nodeName().startswith("Scan parquet")
    )
    return Counter(file for scan in scans for file in scan.relation().inputFiles())


def _walk_plan(plan: JavaObject) -> Iterator[JavaObject]:
    yield plan
    children = plan.children()
    for i in range(children.size()):
        yield from _walk_plan(children.apply(i))
