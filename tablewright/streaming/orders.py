"""Streaming order ingestion with audit logging."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.columns import alias_columns
from tablewright.functions.dates import format_datetime
from tablewright.functions.text import fill_template
from tablewright.operators.transactions import INSERT
from tablewright.sources.store import Draft, TableStore
from tablewright.streaming.runner import Pace, read_incremental_stream, run_stream

# Audit log message template for a new order.
ORDER_AUDIT_TEXT = "customer={customer_id}, date={date}"


def _store_and_audit(batch: DataFrame, draft: Draft) -> None:
    flagged_df = batch.withColumn(
        "refusal", F.when(F.isnull("customer_id"), "missing_customer")
    )
    accepted_df = draft.route("orders", flagged_df, "refusal", append=True)
    text = fill_template(
        ORDER_AUDIT_TEXT, null_as="NULL", date=format_datetime("order_date")
    )
    audit_cols = alias_columns(
        record_id="order_id",
        table_name=F.lit("orders"),
        action=F.lit(INSERT),
        new_values=text,
    )
    draft.append("audit_log", accepted_df.select(*audit_cols))


def stream_order_audit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Append incoming orders to ``orders`` and an entry for each to ``audit_log``, and return the log.

    Both tables are committed atomically, so they stay in sync. Orders with a null ``customer_id`` are quarantined.
    """
    store = TableStore(spark, output_dir)
    run_stream(
        read_incremental_stream(store, data_dir, "shop_order", pace),
        store,
        _store_and_audit,
        pace,
    )
    return store.read("audit_log")
