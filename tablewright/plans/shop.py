"""Shop business rules: order statuses, price tiers, discounts and table constraints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.ladders import ThresholdBinner
from tablewright.operators.constraints import Constraints, ForeignKey
from tablewright.sources.tables import read_table

# Valid values of an order's status column.
ORDER_STATUSES = ("pending", "processing", "shipped", "delivered", "cancelled")

# Tier by product price, and discount percentage by order subtotal. All thresholds are in cents.
PRICE_TIER = ThresholdBinner({8000: "Premium", 3000: "Standard"}, "Budget")
DISCOUNT_PERCENT = ThresholdBinner({50_000: 20, 20_000: 10, 10_000: 5}, 0)

CONSTRAINTS = {
    "shop_customer": Constraints(
        "customer_id",
        required=("first_name", "last_name", "email"),
        unique=(("email",),),
    ),
    "shop_product": Constraints(
        "product_id",
        required=("product_name", "price_cents"),
        checks=("price_cents > 0", "stock_qty >= 0"),
    ),
    "shop_order": Constraints(
        "order_id",
        required=("customer_id",),
        checks=(f"status IN {ORDER_STATUSES}",),
        foreign_keys=(ForeignKey("customer_id", "shop_customer", "customer_id"),),
    ),
    "order_item": Constraints(
        "item_id",
        required=("quantity", "unit_price"),
        checks=("quantity > 0",),
        foreign_keys=(
            ForeignKey("product_id", "shop_product", "product_id"),
            ForeignKey("order_id", "shop_order", "order_id"),
        ),
    ),
}


def order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read order lines deduplicated by ``item_id``, with ``amount_cents`` (null if quantity or price is null)."""
    amount = (F.col("quantity") * F.col("unit_price")).alias("amount_cents")
    lines = read_table(spark, data_dir, "order_item").select(
        "item_id", "order_id", "product_id", amount
    )
    return lines.dropDuplicates(["item_id"])
