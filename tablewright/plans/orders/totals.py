"""Reports on order and customer totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.columns import first_matching_label, alias_columns
from tablewright.functions.numeric import percent_of
from tablewright.functions.ordering import desc
from tablewright.functions.text import full_name
from tablewright.operators.joins import with_child_summary
from tablewright.operators.reshape import select_report_columns
from tablewright.operators.windows import with_row_number
from tablewright.plans.shop import DISCOUNT_PERCENT, order_lines
from tablewright.sources.catalog import publish_view
from tablewright.sources.scratch import stage
from tablewright.sources.tables import read_table

# The quantile sketch's relative rank error is at most 1 / DECILE_ACCURACY.
DECILE_ACCURACY = 2000


def order_discount_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the ``order_summary`` view with each order's line subtotal, tiered discount and final amount."""
    subtotals = (
        order_lines(spark, data_dir)
        .groupBy("order_id")
        .agg(F.sum("amount_cents").alias("subtotal_cents"))
    )
    customers = read_table(spark, data_dir, "shop_customer").select(
        "customer_id", full_name().alias("customer")
    )
    orders = (
        read_table(spark, data_dir, "shop_order")
        .join(subtotals, "order_id")
        .join(customers, "customer_id")
    )
    discount_percent = F.col("percent")
    summary = select_report_columns(
        orders.withColumn("percent", DISCOUNT_PERCENT("subtotal_cents")),
        "order_id",
        "customer",
        "subtotal_cents",
        discount_rate=discount_percent / 100,
        discount_cents=percent_of("subtotal_cents", discount_percent),
        final_cents=percent_of("subtotal_cents", 100 - discount_percent),
    )
    return publish_view("order_summary", summary)


def order_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the orders that have no lines, no total, or a total that differs from the sum of their lines."""
    aggs = {"line_count": F.count("*"), "lines_cents": F.sum("amount_cents")}
    orders = with_child_summary(
        read_table(spark, data_dir, "shop_order"),
        order_lines(spark, data_dir),
        "order_id",
        zero=list(aggs),
        **aggs,
    )
    abs_diff = F.abs(F.col("total_cents") - F.col("lines_cents"))
    checks = {
        "no_lines": F.col("line_count") == 0,
        "no_total": F.isnull("total_cents"),
        "mismatch": abs_diff > 0,
    }
    checked = select_report_columns(
        orders,
        "order_id",
        first_matching_label(checks).alias("problem"),
        "total_cents",
        *aggs,
        gap_cents=abs_diff,
    )
    return checked.filter(F.isnotnull("problem"))


def customer_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's order count and total spend, and rank all customers by spend."""
    customers = with_child_summary(
        read_table(spark, data_dir, "shop_customer").select(
            "customer_id", full_name().alias("customer")
        ),
        read_table(spark, data_dir, "shop_order"),
        "customer_id",
        zero=["num_orders"],
        num_orders=F.count("*"),
        spent_cents=F.sum("total_cents"),
    )
    return with_row_number(
        stage(customers), "place", [desc("spent_cents"), "customer_id"]
    )


def approx_order_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the nine decile cut points of each year's order amounts, using a quantile sketch to avoid a sort."""
    orders = read_table(spark, data_dir, "shop_order").filter(
        "order_date IS NOT NULL AND total_cents IS NOT NULL"
    )
    deciles = F.percentile_approx(
        "total_cents", [decile / 10 for decile in range(1, 10)], DECILE_ACCURACY
    )
    yearly = orders.groupBy(F.year("order_date").alias("order_year")).agg(
        *alias_columns(order_count=F.count("*"), cuts=deciles)
    )
    exploded = yearly.select("*", F.posexplode("cuts").alias("index", "cut_cents"))
    return select_report_columns(
        exploded,
        "order_year",
        (F.col("index") + 1).alias("decile"),
        "order_count",
        "cut_cents",
    )
