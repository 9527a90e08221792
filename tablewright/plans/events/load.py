"""The typed event table, partitioned by event type."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.columns import alias_columns
from tablewright.plans.events.payloads import PAYLOAD_FIELDS, with_payload_fields
from tablewright.sources.store import TableStore
from tablewright.sources.tables import read_table

EVENT_COLUMNS = ("event_id", "event_type", "event_time", *PAYLOAD_FIELDS, "item_count")


def _to_partition_value(event_type: Column) -> Column:
    """Map event types that are unsafe as directory names, such as empty or very long ones, to the null partition."""
    return F.when(event_type.rlike(r"\A[A-Za-z0-9][!-~]{0,63}\z"), event_type)


def read_events(store: TableStore, event_type: str | None = None) -> DataFrame:
    """Read the typed events, optionally filtered to one event type using partition pruning."""
    events = store.read("event")
    if event_type is not None:
        partition_filter = F.equal_null(
            "event_type", _to_partition_value(F.lit(event_type))
        )
        events = events.filter(partition_filter & (F.col("exact_type") == event_type))
    return events.withColumn("event_type", F.col("exact_type")).select(*EVENT_COLUMNS)


def event_store_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse and deduplicate the raw log, and load it into the ``event`` table partitioned by event type.

    Events whose payload is not a JSON object go to ``event_quarantine`` with their raw payload.
    """
    is_malformed = ~F.col("is_readable")
    events = with_payload_fields(read_table(spark, data_dir, "event_store")).select(
        *EVENT_COLUMNS,
        F.when(is_malformed, F.col("payload")).alias("payload"),
        F.when(is_malformed, "unreadable_payload").alias("refusal"),
    )
    event_type = F.col("event_type")
    events = events.distinct().withColumns(
        {"exact_type": event_type, "event_type": _to_partition_value(event_type)}
    )
    store = TableStore(spark, output_dir)
    with store.publish() as txn:
        txn.route("event", events, "refusal", "payload", partition_by=["event_type"])
    return read_events(store)


def page_view_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count views and unique visitors per page, scanning only the ``page_view`` partition of the ``event`` table.

    The table is read from ``data_dir`` or ``output_dir``. If it exists in neither, it is first loaded into the latter.
    """
    store = TableStore(spark, data_dir)
    if not store.has("event"):
        store = TableStore(spark, output_dir)
    if not store.has("event"):
        event_store_load(spark, data_dir, store.folder)
    aggregates = alias_columns(
        view_count=F.count("*"),
        visitors=F.count_distinct("user_id"),
        referred=F.count("referrer"),
    )
    return read_events(store, "page_view").groupBy("page").agg(*aggregates)
