"""Sessionization of user events into visits by inactivity gap. Neither a user nor a visit has to fit in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.columns import first_matching_label, is_true, alias_columns
from tablewright.operators.windows import SlicedWindow, running_max, running_sum
from tablewright.plans.events.payloads import with_payload_fields
from tablewright.sources.scratch import stage_and_count
from tablewright.sources.tables import read_table


def visit_purchase_funnel(
    spark: SparkSession, data_dir: str, pause_minutes: int = 30
) -> DataFrame:
    """Sessionize user events into visits and report each visit's furthest funnel stage: view, cart or purchase.

    The latest preceding page view's timestamp is propagated to each add-to-cart event, and from the latest add-to-cart
    to each purchase. A visit reaches a stage only if that page view occurred within the same visit.
    """
    events = with_payload_fields(read_table(spark, data_dir, "event_store")).filter(
        F.isnotnull("user_id")
    )
    events, row_count = stage_and_count(
        events.select("event_id", "user_id", "event_type", "event_time")
    )
    user_window = SlicedWindow.fit(
        events, ["event_time", "event_id"], ["user_id"], rows=row_count
    )
    event_type = F.col("event_type")
    event_time = F.col("event_time")
    timeline = user_window.without_ties(user_window.sliced(events))
    timeline = user_window.running(
        timeline,
        before=True,
        previous=running_max(event_time),
        last_view=running_max(F.when(event_type == "page_view", event_time)),
    )
    is_same_visit = is_true(
        F.timestamp_diff("MICROSECOND", "previous", event_time)
        <= pause_minutes * 60_000_000
    )
    timeline = user_window.running(
        timeline,
        visit_num=running_sum((~is_same_visit).cast("int")),
        carted_view=running_max(
            F.when(event_type == "add_to_cart", F.col("last_view"))
        ),
    )
    funnel_stages = {
        "purchased": F.max(F.when(event_type == "purchase", F.col("carted_view")))
        >= F.min(event_time),
        "carted": F.max("carted_view") >= F.min(event_time),
        "viewed": F.bool_or(event_type == "page_view"),
    }
    aggregates = alias_columns(
        started_at=F.min(event_time),
        ended_at=F.max(event_time),
        event_count=F.count("*"),
    )
    return timeline.groupBy("user_id", "visit_num").agg(
        *aggregates,
        first_matching_label(funnel_stages, otherwise="none").alias("stage"),
    )
