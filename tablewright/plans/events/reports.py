"""Per-user and weekly event reports. Redelivered events are deduplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.columns import alias_columns
from tablewright.functions.dates import week_start
from tablewright.operators.reshape import (
    build_conditional_counts,
    select_report_columns,
)
from tablewright.operators.series import fill_calendar
from tablewright.operators.windows import SlicedWindow, running_count
from tablewright.plans.events.payloads import with_payload_fields
from tablewright.sources.scratch import stage
from tablewright.sources.tables import read_table


def user_event_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each user's events chronologically, including the page, product and total from each payload."""
    detail_columns = ("event_type", "event_time", "page", "product_id", "total")
    events = with_payload_fields(read_table(spark, data_dir, "event_store")).filter(
        F.isnotnull("user_id")
    )
    events = stage(events.select("event_id", "user_id", *detail_columns))
    user_window = SlicedWindow.fit(events, ["event_time", "event_id"], ["user_id"])
    timeline = user_window.running(
        user_window.without_ties(user_window.sliced(events)), step=running_count()
    )
    return timeline.select("event_id", "user_id", "step", *detail_columns)


def weekly_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events, page views and purchases per week (Monday to Sunday), including weeks with no events."""
    event_type = F.col("event_type")
    conditions = {
        "page_views": event_type == "page_view",
        "purchases": event_type == "purchase",
    }
    counts = {"event_count": F.count("*"), **build_conditional_counts(conditions)}
    events = read_table(spark, data_dir, "event_store").withColumn(
        "week_start", week_start("event_time")
    )
    weekly_counts = (
        events.select("event_id", "event_type", "week_start")
        .distinct()
        .groupBy("week_start")
        .agg(*alias_columns(**counts))
    )
    calendar = fill_calendar(weekly_counts, "week_start", "7 days")
    return select_report_columns(
        calendar,
        "week_start",
        *alias_columns(week_end=F.date_add("week_start", 6), week_num="period"),
        *counts,
    )
