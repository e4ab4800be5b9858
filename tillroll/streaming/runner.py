"""File stream sources and a sink that commits each micro-batch exactly once."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillroll.operators.joins import null_safe_filter_join
from tillroll.operators.merge import prune_to_batch_keys
from tillroll.runtime.files import Folder
from tillroll.runtime.scratch import materialize, scratch_scope
from tillroll.sources.store import Append, Change, ReplaceKeys, Snapshot, TableStore


def stream_parquet(
    spark: SparkSession, location: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream existing and newly arriving Parquet files from a location with an explicit schema."""
    reader = spark.readStream.schema(schema).options(
        **file_stream_options(files_per_batch)
    )
    if Folder(spark, location).exists():
        return reader.parquet(location)
    # The file source rejects a single file path but accepts a glob that matches only that file.
    parent_dir, separator, file_name = location.rstrip("/").rpartition("/")
    return reader.parquet(f"{parent_dir}{separator}{{{file_name}}}")


def file_stream_options(files_per_batch: int | None) -> dict[str, str | int]:
    """Return reader options that include old files. By default, Spark skips files a week older than the newest."""
    return {"maxFileAge": "36500d"} | (
        {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    )


@dataclass(frozen=True)
class StoredStream:
    """A stream of `rows` whose micro-batches are merged into a store's tables.

    `step` takes the latest snapshot and a batch, and returns the changes to apply. The batch id is committed
    in the same manifest as those changes. If the job stops after the commit but before Spark checkpoints
    the batch, the replayed batch is detected and skipped.
    """

    name: str
    rows: DataFrame
    step: Callable[[Snapshot, DataFrame], Mapping[str, Change]]
    output_mode: str = "append"

    def apply_batch(self, store: TableStore, batch: DataFrame, batch_id: int) -> None:
        """Commit the batch's changes unless they have already been committed."""
        snapshot = store.latest()
        progress_key = f"{self.name}_batch"
        last_committed_id = snapshot.notes.get(progress_key, -1)
        if batch_id > last_committed_id:
            with scratch_scope(store.spark):
                snapshot.commit(self.step(snapshot, batch), **{progress_key: batch_id})
        elif batch_id == last_committed_id:
            # A stateful query commits its own state only when the batch is fully consumed.
            batch.write.format("noop").mode("append").save()
        else:
            raise RuntimeError(
                f"the checkpoint of {self.name} is at batch {batch_id}, its tables at {last_committed_id}"
            )

    def start(self, store: TableStore, **trigger: str | bool) -> StreamingQuery:
        """Start the query from the store's checkpoint, passing `trigger` to `DataStreamWriter.trigger`."""
        writer = (
            self.rows.writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{store.root}/streams/{self.name}")
            .foreachBatch(
                lambda batch, batch_id: self.apply_batch(store, batch, batch_id)
            )
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, store: TableStore) -> Snapshot:
        """Process all data that has arrived since the last run, then stop and return the latest snapshot."""
        self.start(store, availableNow=True).awaitTermination()
        return store.latest()


def merge_partial_aggregates(
    snapshot: Snapshot,
    name: str,
    partial_aggs: DataFrame,
    keys: Sequence[str],
    combine: Callable[[DataFrame], DataFrame],
) -> dict[str, Change]:
    """Return the change that merges a batch's partial aggregates, one row per key, into the result table.

    `combine` must reduce these rows to one per key, preserve their columns and be independent of row order.
    """
    if name not in snapshot:
        return {name: Append(partial_aggs)}
    partial_aggs = materialize(partial_aggs)
    existing_aggs = null_safe_filter_join(
        prune_to_batch_keys(snapshot[name], partial_aggs, keys[0]),
        partial_aggs,
        keys,
        "left_semi",
    )
    return {name: ReplaceKeys(combine(partial_aggs.unionByName(existing_aggs)), keys)}


def get_unseen_rows(snapshot: Snapshot, name: str, df: DataFrame) -> DataFrame:
    """Return the distinct rows that are not already in the table. The first column must be an id."""
    distinct_rows = materialize(df.distinct())
    if name not in snapshot:
        return distinct_rows
    return materialize(
        null_safe_filter_join(
            distinct_rows,
            prune_to_batch_keys(
                snapshot[name], distinct_rows, distinct_rows.columns[0]
            ),
            distinct_rows.columns,
            "left_anti",
        )
    )
