"""Bulk catalog updates. Jobs read products from their output directory, falling back to the input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions import documents
from tablewright.functions.columns import is_true
from tablewright.functions.numeric import truncated_quotient
from tablewright.operators.compare import derive_audit_trail
from tablewright.operators.merge import update_where, with_defaults
from tablewright.operators.reshape import select_report_columns
from tablewright.sources.history import apply_once
from tablewright.sources.rewrites import write_change
from tablewright.sources.store import Draft, TableStore
from tablewright.sources.tables import read_current, read_table

LAPTOP_PRICE_INCREASE_PERCENT = 10
MICE_WITHDRAWN = 5


def update_prices_and_stock(products: DataFrame) -> DataFrame:
    """Update prices, active flags and stock in that order, setting ``stock_refused`` where stock is insufficient."""
    category = F.col("category")
    price = F.col("price_cents")
    stock = F.col("stock_qty")
    price_increase = truncated_quotient(price * LAPTOP_PRICE_INCREASE_PERCENT, 100)
    products = update_where(
        products, category == "Laptop", price_cents=price + price_increase
    )
    products = products.withColumn("is_active", ~stock.eqNullSafe(0))
    is_mouse = category == "Mouse"
    has_insufficient_stock = stock < MICE_WITHDRAWN
    products = products.withColumn(
        "stock_refused", is_true(is_mouse & has_insufficient_stock)
    )
    return update_where(
        products, is_mouse & ~has_insufficient_stock, stock_qty=stock - MICE_WITHDRAWN
    )


def _filter_affected_products(products: DataFrame) -> DataFrame:
    """Return only the products that the updates change."""
    tracked_values = F.struct(
        "price_cents", "stock_qty", "is_active", is_true(F.col("stock_refused"))
    )
    before = with_defaults(products, stock_refused=F.lit(False)).withColumn(
        "_before", tracked_values
    )
    return update_prices_and_stock(before).filter(F.col("_before") != tracked_values)


def product_price_stock_update(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    occasion: str = "first",
) -> DataFrame:
    """Raise laptop prices, deactivate sold-out products, then decrement mouse stock where it is sufficient.

    ``occasion`` is an idempotency key: an output directory is updated once per value, so a rerun does not raise prices
    again. Only the stored files that contain a changed product are rewritten.
    """

    def apply_update(draft: Draft) -> None:
        products = read_current(draft, data_dir, "shop_product")
        write_change(
            draft,
            "shop_product",
            products,
            _filter_affected_products,
            update_prices_and_stock,
        )

    request = spark.range(1).select(F.lit(occasion).alias("occasion"))
    updated = apply_once(
        TableStore(spark, output_dir), "shop_product", "update", request, apply_update
    ).read("shop_product")
    stock_refused = is_true(F.col("stock_refused")).alias("stock_refused")
    return updated.select(
        "product_id", "category", "price_cents", "stock_qty", "is_active", stock_refused
    )


def product_update_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the price and stock update, returning the old and new value of each field that would change."""
    products = read_table(spark, data_dir, "shop_product")
    products = products.select(
        "product_id", "category", "price_cents", "stock_qty", "is_active"
    )
    return derive_audit_trail(products, update_prices_and_stock(products), "product_id")


def edit_specs(products: DataFrame) -> DataFrame:
    """Upgrade laptop RAM, add a default warranty, replace any existing color, and drop the cellular flag.

    Specifications that are not JSON objects are left unchanged.
    """
    edited = documents.with_json_members(products, "specs", "spec")
    edited = update_where(
        edited, F.col("category") == "Laptop", spec=documents.set_key("spec", "ram", 64)
    )
    edited = edited.withColumn(
        "spec", documents.insert_key("spec", "warranty", "3 years")
    )
    edited = edited.withColumn(
        "spec", documents.replace_key("spec", "color", "Graphite")
    )
    edited = edited.withColumn("spec", documents.remove_key("spec", "cellular"))
    return edited.withColumn(
        "specs", F.coalesce(documents.members_to_json("spec"), "specs")
    ).drop("spec")


def catalog_spec_edits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Bulk-update all JSON specifications, and return the stored documents with the edited fields."""
    with TableStore(spark, output_dir).publish() as draft:
        updated = draft.replace(
            "shop_product", edit_specs(read_current(draft, data_dir, "shop_product"))
        )
    spec = F.col("spec")
    return select_report_columns(
        documents.with_json_object(updated, "specs", "spec"),
        "product_id",
        "specs",
        ram=documents.as_integer(spec["ram"]),
        warranty=documents.as_string(spec["warranty"]),
        color=documents.as_string(spec["color"]),
        spec_keys=F.array_join(F.sort_array(F.map_keys(spec)), ","),
    )
