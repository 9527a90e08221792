"""Streaming aggregation of events by day and type."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.columns import alias_columns
from tablewright.functions.dates import day_of
from tablewright.functions.documents import as_number, with_json_object
from tablewright.operators.reshape import select_report_columns
from tablewright.sources.store import Draft, TableStore
from tablewright.streaming.runner import Pace, read_incremental_stream, run_stream

GROUP_COLUMNS = ("event_date", "event_type")


def _to_count_rows(events_df: DataFrame) -> DataFrame:
    """Project each event onto the ``event_counts`` columns, keeping its ID for deduplication.

    Totals are summed as decimals so that rounding does not depend on batch boundaries. The rare values
    that do not fit the decimal type are summed separately as doubles.
    """
    total = F.col("fields")["total"]
    parsed_df = with_json_object(events_df, "payload", "fields")
    parsed_df = parsed_df.withColumns(
        {"exact": as_number(total, "decimal(24,9)"), "double": as_number(total)}
    )
    fits_decimal = F.equal_null(F.col("exact").cast("double"), "double")
    output_cols = alias_columns(
        event_date=day_of("event_time"),
        event_count=F.lit(1),
        exact_total=F.when(fits_decimal, F.col("exact")),
        other_total=F.when(~fits_decimal, F.col("double")),
        last_event_time="event_time",
    )
    return parsed_df.select("event_id", "event_type", *output_cols)


def _update_event_counts(batch: DataFrame, draft: Draft) -> None:
    counts_df = batch.drop("event_id")
    if "event_counts" in draft.table_names:
        counts_df = counts_df.unionByName(draft.read("event_counts"))
    aggregates = alias_columns(
        event_count=F.sum("event_count"),
        exact_total=F.sum("exact_total").cast("decimal(38,9)"),
        other_total=F.sum("other_total"),
        last_event_time=F.max("last_event_time"),
    )
    draft.replace("event_counts", counts_df.groupBy(*GROUP_COLUMNS).agg(*aggregates))


def stream_event_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Incrementally update ``event_counts`` with the daily count and purchase total per event type.

    Events and their duplicates can arrive arbitrarily late, so deduplication by event ID uses no watermark.
    """
    store = TableStore(spark, output_dir)
    events_df = read_incremental_stream(store, data_dir, "event_store", pace)
    run_stream(
        _to_count_rows(events_df).dropDuplicates(["event_id"]),
        store,
        _update_event_counts,
        pace,
    )
    total_sum = F.zeroifnull("exact_total").cast("double") + F.zeroifnull("other_total")
    return select_report_columns(
        store.read("event_counts"),
        *GROUP_COLUMNS,
        "event_count",
        total_sum.alias("total_sum"),
        "last_event_time",
    )
