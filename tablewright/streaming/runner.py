"""Write a stream to a table store, publishing one version per micro-batch."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tablewright.sources.layout import compact_small_writes
from tablewright.sources.store import Draft, TableStore
from tablewright.sources.tables import read_table_stream, table_locations, table_path

# State that is never evicted outgrows the heap, so use RocksDB with changelog checkpointing.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class RewrittenTableError(ValueError):
    """Raised when a source table no longer contains the files that a stream has already read."""


@dataclass(frozen=True)
class Pace:
    """Batch size and trigger options. Without an ``interval``, the stream processes the available files and stops."""

    files_per_batch: int | None = None
    interval: str | None = None


def read_incremental_stream(
    store: TableStore, data_dir: str, name: str, options: Pace
) -> DataFrame:
    """Open a table as the streaming source for ``store``. For a published table, each run reads only new appends.

    Spark tracks processed files rather than rows, so a replaced or compacted table would be ingested twice.
    ``RewrittenTableError`` is raised to prevent this.
    """
    spark, notes = store.spark, store.version().notes
    raw_paths = [table_path("", name)]
    paths = [
        path.removeprefix(data_dir) for path in table_locations(spark, data_dir, name)
    ]
    tracked_paths = notes.get("followed", raw_paths if "last_batch" in notes else [])
    if not set(tracked_paths) <= set(paths):
        raise RewrittenTableError(
            f"Table {name} was rewritten since this stream read it; use a new output folder"
        )
    if paths not in (raw_paths, tracked_paths):
        with store.publish() as draft:
            draft.notes["followed"] = paths
    return read_table_stream(spark, data_dir, name, options.files_per_batch)


@contextmanager
def _default_state_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs. A query copies the session config when it starts."""
    unset_keys = [key for key in STATE_SETTINGS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, STATE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run_stream(
    stream_df: DataFrame,
    store: TableStore,
    write_batch: Callable[[DataFrame, Draft], object],
    options: Pace = Pace(),
    output_mode: str = "append",
    most_writes: int = 16,
) -> None:
    """Write each micro-batch with ``write_batch`` and commit it as the store's next version, exactly once.

    The batch ID is committed with the tables, so a batch replayed after a restart is not written again.
    The checkpoint is kept in the store's folder, so the store cannot be shared with another stream.
    Compaction limits each table to ``most_writes`` folders, however long the stream runs.
    """

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= store.version().notes.get("last_batch", -1):
            # A replayed batch must still be evaluated for Spark to update its state store.
            batch.write.format("noop").mode("append").save()
            return
        with store.publish() as draft:
            write_batch(batch, draft)
            for name in draft.table_names:
                compact_small_writes(draft, name, most_writes)
            draft.notes["last_batch"] = batch_id

    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(publish_batch)
        .trigger(**trigger)
    )
    with _default_state_settings(stream_df.sparkSession):
        query = writer.option(
            "checkpointLocation", f"{store.folder}/_checkpoint"
        ).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not store.version().table_names:
        # No input files have arrived yet, so publish empty tables for downstream readers.
        with store.publish() as draft:
            write_batch(store.reader(stream_df.schema).load([]), draft)
