"""Revenue by product, month, region and quarter."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.functions.columns import alias_columns
from tablewright.functions.dates import month_start, format_month
from tablewright.functions.numeric import rounded_mean
from tablewright.operators.reshape import build_pivot_aggregates, unpivot
from tablewright.plans.shop import order_lines
from tablewright.sources.scratch import stage
from tablewright.sources.tables import read_table, read_tables

PIVOT_MONTHS = {"jan_cents": 1, "feb_cents": 2, "mar_cents": 3}
QUARTERS = {"Q1": 1, "Q2": 2, "Q3": 3, "Q4": 4}


def _read_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order lines that have a non-null amount and order date, with the order's ``month``."""
    orders = read_table(spark, data_dir, "shop_order").filter(F.isnotnull("order_date"))
    order_months = orders.select("order_id", month_start("order_date").alias("month"))
    return (
        order_lines(spark, data_dir)
        .filter(F.isnotnull("amount_cents"))
        .join(order_months, "order_id")
    )


def product_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue per product, with running totals for the product and for the whole shop.

    Both windows have one row per month, so their size is bounded regardless of sales volume.
    """
    monthly = (
        _read_sales(spark, data_dir)
        .groupBy("product_id", "month")
        .agg(F.sum("amount_cents").alias("revenue_cents"))
    )
    monthly = stage(monthly)
    totals = monthly.groupBy("month").agg(
        F.sum("revenue_cents").alias("month_total_cents")
    )
    totals = totals.withColumn(
        "running_total_cents", F.sum("month_total_cents").over(Window.orderBy("month"))
    )
    product_running_total = F.sum("revenue_cents").over(
        Window.partitionBy("product_id").orderBy("month")
    )
    joined = monthly.withColumn("cumulative_cents", product_running_total).join(
        F.broadcast(totals), "month"
    )
    metric_columns = [
        "revenue_cents",
        "cumulative_cents",
        "month_total_cents",
        "running_total_cents",
    ]
    return joined.select(
        "product_id", format_month("month").alias("order_month"), *metric_columns
    )


def product_month_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each product's revenue into January to March columns, with its overall total and average line amount."""
    month_conditions = {
        name: F.month("month") == number for name, number in PIVOT_MONTHS.items()
    }
    month_sums = build_pivot_aggregates(
        month_conditions, "amount_cents", lambda amount: F.zeroifnull(F.sum(amount))
    )
    aggregates = alias_columns(
        **month_sums,
        total_cents=F.sum("amount_cents"),
        avg_cents=rounded_mean("amount_cents", 1),
    )
    return _read_sales(spark, data_dir).groupBy("product_id").agg(*aggregates)


def region_revenue_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot wholesale revenue by quarter, with one row per region and year. Quarters without orders are null."""
    tables = read_tables(spark, data_dir, ["orders", "customer", "nation", "region"])
    is_valid = F.isnotnull("o_orderdate") & (F.abs("o_totalprice") < float("inf"))
    regions = tables["nation"].join(
        tables["region"], F.expr("n_regionkey = r_regionkey")
    )
    customers = tables["customer"].join(regions, F.expr("c_nationkey = n_nationkey"))
    orders = (
        tables["orders"]
        .filter(is_valid)
        .join(customers, F.expr("o_custkey = c_custkey"))
    )
    quarter_conditions = {
        name: F.quarter("o_orderdate") == number for name, number in QUARTERS.items()
    }
    by_region_year = orders.groupBy(
        *alias_columns(region="r_name", order_year=F.year("o_orderdate").cast("bigint"))
    )
    return by_region_year.agg(
        *alias_columns(
            **build_pivot_aggregates(quarter_conditions, "o_totalprice", F.sum)
        )
    )


def region_quarter_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot regional revenue into one row per quarter, each with the region's annual metrics."""
    total = sum(F.zeroifnull(quarter) for quarter in QUARTERS)
    metrics = {
        "annual_total": total,
        "quarterly_avg": total
        / sum(F.isnotnull(quarter).cast("int") for quarter in QUARTERS),
        "max_quarter": F.greatest(*QUARTERS),
        "min_quarter": F.least(*QUARTERS),
    }
    wide = region_revenue_by_quarter(spark, data_dir).withColumns(metrics)
    long = unpivot(
        wide,
        ["region", "order_year", *metrics],
        {name: name for name in QUARTERS},
        "quarter",
        "revenue",
    )
    return long.select("region", "order_year", "quarter", "revenue", *metrics)
