"""Order time series: calendar fields, running totals and lag/lead comparisons."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tablewright.functions import dates
from tablewright.functions.columns import (
    first_matching_label,
    alias_columns,
    map_column_values,
)
from tablewright.functions.numeric import rounded_ratio
from tablewright.operators.reshape import select_report_columns
from tablewright.operators.series import fill_calendar
from tablewright.operators.windows import (
    SlicedWindow,
    running_sum,
    with_bounded_window,
    with_row_number,
)
from tablewright.plans.clock import DEFAULT_RUN_TIME, moment
from tablewright.plans.shop import ORDER_STATUSES
from tablewright.session import run_concurrently
from tablewright.sources.tables import read_table

TIME_ORDER = ("order_date", "order_id")
MOVING_ORDERS = 3
LOOK_BACK_ORDERS = 365


def order_calendar_fields(
    spark: SparkSession, data_dir: str, run_time: str = DEFAULT_RUN_TIME
) -> DataFrame:
    """Derive each order's calendar fields, shifted dates, age at ``run_time`` and display status."""
    order_date = F.col("order_date")
    return select_report_columns(
        read_table(spark, data_dir, "shop_order"),
        "order_id",
        order_day=dates.day_of(order_date),
        order_time=dates.format_time(order_date),
        order_month=dates.format_month(order_date),
        weekday=dates.weekday_number(order_date),
        month_start=dates.month_start(order_date),
        next_week=F.date_add(dates.day_of(order_date), 7),
        last_month=dates.add_months_with_overflow(order_date, -1),
        days_ago=dates.whole_days_between(order_date, moment(run_time)),
        display_status=map_column_values(
            "status", {status: status.capitalize() for status in ORDER_STATUSES}
        ),
    )


def _orders_per_period(
    spark: SparkSession, data_dir: str, period_start: Column, interval: str
) -> DataFrame:
    orders = read_table(spark, data_dir, "shop_order").filter(F.isnotnull("order_date"))
    aggregates = alias_columns(
        order_count=F.count("*"), revenue_cents=F.sum("total_cents")
    )
    return fill_calendar(
        orders.groupBy(period_start.alias("start")).agg(*aggregates), "start", interval
    )


def daily_order_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily order counts and revenue from the first order to the last, including days with no orders."""
    daily = _orders_per_period(spark, data_dir, dates.day_of("order_date"), "1 day")
    return daily.select(
        *alias_columns(order_day="start", day_name=F.dayname("start")),
        "order_count",
        "revenue_cents",
    )


def monthly_order_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly order counts and revenue, with a running total and month-over-month and year-over-year changes.

    The gap-filled calendar has one row per month, so a lag of 12 is one year and the window size is bounded.
    """
    revenue = F.col("revenue_cents")
    window = Window.orderBy("start")
    return select_report_columns(
        _orders_per_period(spark, data_dir, dates.month_start("order_date"), "1 month"),
        dates.format_month("start").alias("order_month"),
        "order_count",
        "revenue_cents",
        running_cents=F.sum(revenue).over(window),
        change_on_month=revenue - F.lag(revenue).over(window),
        change_on_year=revenue - F.lag(revenue, 12).over(window),
    )


def order_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute overall and per-customer running totals of order amounts, with a three-order moving average."""
    orders = read_table(spark, data_dir, "shop_order")
    row_count = orders.count()
    running_total = running_sum("total_cents")
    customer_window, global_window = run_concurrently(
        spark,
        lambda: SlicedWindow.fit(orders, TIME_ORDER, ["customer_id"], row_count),
        lambda: SlicedWindow.fit(orders, TIME_ORDER, rows=row_count),
    )
    lag_columns = [f"cents_{offset}_back" for offset in range(1, MOVING_ORDERS)]
    df = global_window.sliced(
        customer_window.running(orders, customer_running_total=running_total)
    )
    df = global_window.preceding(
        global_window.running(df, running_total=running_total),
        "total_cents",
        lag_columns,
    )
    amounts = ["total_cents", *lag_columns]
    moving_avg = rounded_ratio(
        sum(map(F.zeroifnull, amounts)),
        sum(F.isnotnull(col).cast("int") for col in amounts),
        2,
    )
    columns = [
        "order_id",
        "customer_id",
        "total_cents",
        "running_total",
        "customer_running_total",
    ]
    return select_report_columns(df, *columns, moving_avg_3=moving_avg)


def order_sequence_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each order with the previous order, the next order and the one 365 orders earlier."""

    def build_lag_lead_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "prev_amount": F.lag("total_cents").over(window),
            "prev_date": F.lag("order_date").over(window),
            "next_amount": F.lead("total_cents").over(window),
            "far_date": F.lag("order_date", LOOK_BACK_ORDERS).over(window),
            "far_amount": F.lag("total_cents", LOOK_BACK_ORDERS).over(window),
        }

    orders = with_row_number(
        read_table(spark, data_dir, "shop_order"), "position", TIME_ORDER
    )
    amount = F.col("total_cents")
    change = amount - F.col("prev_amount")
    return select_report_columns(
        with_bounded_window(
            orders, "position", build_lag_lead_columns, back=LOOK_BACK_ORDERS, ahead=1
        ),
        "order_id",
        "total_cents",
        "prev_amount",
        change_from_prev=change,
        trend=first_matching_label(
            {"Up": change > 0, "Down": change < 0}, otherwise="Same"
        ),
        days_between=dates.days_between("prev_date", "order_date"),
        next_amount="next_amount",
        change_to_next=F.col("next_amount") - amount,
        date_365_back="far_date",
        amount_365_back="far_amount",
    )
