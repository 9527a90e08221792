"""Append and delete jobs for the stored orders table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tablewright.functions import documents
from tablewright.functions.columns import first_matching_label, alias_columns
from tablewright.operators.joins import with_parent_flag
from tablewright.operators.merge import assign_keys, delete_where, with_defaults
from tablewright.session import for_each_concurrently
from tablewright.sources.history import (
    get_key_high_water_mark,
    update_key_high_water_mark,
)
from tablewright.sources.layout import TARGET_FILE_BYTES, compact
from tablewright.sources.scratch import release_staged, stage
from tablewright.sources.store import TableStore
from tablewright.sources.tables import (
    read_current,
    read_stored,
    read_table,
    table_locations,
)

_log = logging.getLogger(__name__)


def extract_unbooked_purchases(events: DataFrame) -> DataFrame:
    """Convert purchase events without an order id into order rows, each with its ``source_event_id``.

    A missing total defaults to 0, while a total that is present but not numeric becomes null.
    """
    purchases = documents.with_json_object(
        events.filter(F.col("event_type") == "purchase"), "payload", "fields"
    )
    fields = F.col("fields")
    cents = (documents.as_number(fields["total"], "decimal(20,2)") * 100).try_cast(
        "bigint"
    )
    order_columns = alias_columns(
        source_event_id="event_id",
        customer_id=documents.as_integer(fields["user_id"]),
        order_date="event_time",
        total_cents=F.when(F.map_contains_key(fields, "total"), cents).otherwise(0),
    )
    unbooked = purchases.filter(
        fields.isNotNull() & documents.is_missing(fields["order_id"])
    )
    return with_defaults(
        unbooked.select(*order_columns, "payload").distinct(), status=F.lit("pending")
    )


def book_purchases(
    store: TableStore, events: DataFrame, customers: DataFrame | None = None
) -> DataFrame:
    """Append the unbooked purchases in ``events`` to the store's orders table and return the full table.

    New keys continue from the table's high-water mark, and ``booked_purchase`` tracks processed events, so deleting
    an order never causes its key to be reused or its event to be reprocessed. Purchases whose customer id is null,
    or is not in ``customers`` when that is given, go to ``purchase_quarantine``.
    """
    validated = purchases = stage(extract_unbooked_purchases(events))
    rejection_rules = {"missing_customer": F.isnull("customer_id")}
    if customers is not None:
        validated = with_parent_flag(purchases, "customer_id", customers, "is_known")
        rejection_rules["unknown_customer"] = ~F.col("is_known")
    validated = validated.select(
        *purchases.columns, first_matching_label(rejection_rules).alias("refusal")
    )
    with store.publish() as draft:

        def exclude_existing(table: str, df: DataFrame) -> DataFrame:
            return (
                df.join(draft.read(table), "source_event_id", "left_anti")
                if table in draft.table_names
                else df
            )

        draft.add_column("shop_order", "source_event_id", LongType(), "NULL")
        existing = draft.read("shop_order")
        if (
            "booked_purchase" not in draft.table_names
            or "source_event_id" not in store.read("shop_order").columns
        ):
            # Reset the tracking table: newly loaded orders contain no previously booked purchases.
            draft.replace(
                "booked_purchase",
                existing.select("source_event_id", "order_id").dropna(),
            )
        new_rows = exclude_existing(
            "booked_purchase", validated.filter(F.isnull("refusal"))
        ).drop("payload", "refusal")
        keyed = assign_keys(
            new_rows,
            "order_id",
            "source_event_id",
            existing,
            get_key_high_water_mark(draft, "shop_order"),
        )
        draft.append(
            "booked_purchase",
            draft.append("shop_order", keyed).select("source_event_id", "order_id"),
        )
        draft.append(
            "purchase_quarantine",
            exclude_existing("purchase_quarantine", validated.dropna(subset="refusal")),
        )
        update_key_high_water_mark(
            draft, "shop_order", draft.read("shop_order"), "order_id"
        )
    release_staged(purchases)
    return draft.read("shop_order")


def order_intake_append(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append purchases that have no order yet to the stored orders, assigning previously unused keys.

    Updates the orders in ``output_dir``, initializing them from the input if absent. Reruns are idempotent.
    Purchases without a customer go to ``purchase_quarantine``.
    """
    store = TableStore(spark, output_dir)
    store.create_if_absent(
        "shop_order", lambda: read_stored(spark, data_dir, "shop_order")
    )
    orders = book_purchases(store, read_table(spark, data_dir, "event_store"))
    return orders.withColumn("is_new", F.isnotnull("source_event_id")).drop(
        "source_event_id"
    )


def cancelled_order_purge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    file_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Delete cancelled orders and their line items, compact both tables, and return the remaining line items.

    Reads each table from ``output_dir``, falling back to the input, and deletes and compacts in a single write.
    File counts and sizes before and after are logged and saved in the version's 'compaction' note.
    """
    with TableStore(spark, output_dir).publish() as draft:
        paths = {
            name: (
                draft.locations(name)
                if name in draft.table_names
                else table_locations(spark, data_dir, name)
            )
            for name in ("shop_order", "order_item")
        }
        orders, lines = (read_current(draft, data_dir, name) for name in paths)
        update_key_high_water_mark(draft, "shop_order", orders, "order_id")
        is_cancelled = F.col("status") == "cancelled"
        remaining = {
            "shop_order": delete_where(orders, is_cancelled),
            "order_item": lines.join(
                orders.filter(is_cancelled), "order_id", "left_anti"
            ).select(lines.columns),
        }
        compaction_stats = for_each_concurrently(
            spark,
            remaining,
            lambda name: compact(draft, name, remaining[name], paths[name], file_bytes),
        )
        draft.notes["compaction"] = compaction_stats
    _log.info("Compacted %s", compaction_stats)
    return draft.read("order_item")
