"""Reports on the products' JSON specifications and tags. Malformed JSON is treated as missing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.columns import is_true, alias_columns
from tablewright.functions.documents import (
    as_boolean,
    as_number,
    as_string,
    with_json_array,
    with_json_object,
)
from tablewright.functions.numeric import rounded_mean, rounded_quotient
from tablewright.functions.ordering import desc
from tablewright.functions.text import ascii_ilike
from tablewright.operators.aggregates import concat_sorted_distinct
from tablewright.operators.ranking import top_rows
from tablewright.operators.reshape import explode_matches, select_report_columns
from tablewright.sources.tables import read_table

HIGH_RAM_GB = 16
FLAGGED_TAGS = ("gaming", "rgb")


def _products_with_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_json_object(
        read_table(spark, data_dir, "shop_product"), "specs", "spec"
    )


def _spec(key: str) -> Column:
    return F.col("spec")[key]


def _price_per_gb() -> Column:
    """Compute price per GB with exact decimal division, falling back to doubles for sizes that do not fit a decimal."""
    decimal_gb = F.col("exact_gb")
    double_gb = F.col("storage_gb")
    fits_decimal = (decimal_gb.cast("double") == double_gb) & (
        F.abs(F.try_divide("price_cents", double_gb)) < 1e18
    )
    cents_per_gb = F.when(fits_decimal, rounded_quotient("price_cents", decimal_gb))
    return (
        F.coalesce(cents_per_gb, F.round(F.try_divide("price_cents", double_gb))) / 100
    )


def catalog_spec_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract typed fields from the specifications, flag high-RAM laptops and compute price per GB."""
    fields = {
        "brand": as_string(_spec("brand")),
        "chip": as_string(_spec("chip")),
        "ram_gb": as_number(_spec("ram")),
        "storage_gb": as_number(_spec("storage")),
        "screen": as_number(_spec("screen")),
        "is_5g": as_boolean(_spec("5g")),
    }
    exact_gb = as_number(_spec("storage"), "decimal(30,12)")
    products = _products_with_specs(spark, data_dir).withColumns(
        {**fields, "exact_gb": exact_gb}
    )
    is_high_ram_laptop = is_true(
        (F.col("category") == "Laptop") & (F.col("ram_gb") >= HIGH_RAM_GB)
    )
    return select_report_columns(
        products,
        "product_id",
        *fields,
        high_ram_laptop=is_high_ram_laptop,
        price_per_gb=_price_per_gb(),
    )


def catalog_spec_search(
    spark: SparkSession, data_dir: str, brand_pattern: str = "_r%"
) -> DataFrame:
    """Run the saved searches on specification fields in one scan, returning a row per search and product.

    ``brand_pattern`` is a LIKE pattern that ignores ASCII case. Products without a brand match neither brand search.
    """
    brand_matches = ascii_ilike(as_string(_spec("brand")), brand_pattern)
    searches = {
        "brand_matches": brand_matches,
        "other_brands": ~brand_matches,
        "has_5g": as_boolean(_spec("5g")),
        "high_ram": as_number(_spec("ram")) >= HIGH_RAM_GB,
    }
    matches = explode_matches(
        _products_with_specs(spark, data_dir), searches, "search_name"
    )
    return matches.select(
        "search_name", "product_id", "product_name", "category", "price_cents"
    )


def category_price_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each category's prices and stock, and list its brands."""
    aggregations = alias_columns(
        product_count=F.count("*"),
        avg_price=rounded_mean("price_cents", 2, unit=100),
        min_price=F.min("price_cents") / 100,
        max_price=F.max("price_cents") / 100,
        total_stock=F.sum("stock_qty"),
        brands=concat_sorted_distinct("brand", ","),
    )
    products = _products_with_specs(spark, data_dir).withColumn(
        "brand", as_string(_spec("brand"))
    )
    return products.groupBy("category").agg(*aggregations)


def top_brands(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return the top ``count`` brands by number of products, with their mean price and categories."""
    aggregations = {
        "products": F.count("*"),
        "avg_price": rounded_mean("price_cents", 2, unit=100),
        "categories": concat_sorted_distinct("category", ","),
    }
    products = _products_with_specs(spark, data_dir).withColumn(
        "brand", as_string(_spec("brand"))
    )
    brands = (
        products.filter(F.isnotnull("brand"))
        .groupBy("brand")
        .agg(*alias_columns(**aggregations))
    )
    return top_rows(brands, [desc("products"), "brand"], count, "place").select(
        "brand", "place", *aggregations
    )


def _tag_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's ``tags`` as an array, with non-string elements replaced by null."""
    products = with_json_array(
        read_table(spark, data_dir, "shop_product"), "tags", "elements"
    )
    return products.select(
        "product_id", F.transform("elements", as_string).alias("tags")
    )


def product_tag_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the tag arrays into one row per tag, with the product's tag count and membership flags."""
    tag_summary_columns = {
        "tag_count": F.size("tags"),
        **{
            f"has_{tag}": is_true(F.array_contains("tags", tag)) for tag in FLAGGED_TAGS
        },
    }
    products = _tag_lists(spark, data_dir).withColumns(tag_summary_columns)
    return select_report_columns(
        products,
        "product_id",
        F.posexplode("tags").alias("tag_index", "tag"),
        *tag_summary_columns,
    )


def tag_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences and distinct products for each tag.

    Sorting each array lets duplicate tags be detected within the row, which avoids shuffling product ids.
    """
    products = _tag_lists(spark, data_dir).select(F.sort_array("tags").alias("tags"))
    exploded = products.select(
        "tags", F.posexplode("tags").alias("index", "tag")
    ).filter(F.isnotnull("tag"))
    is_duplicate = F.equal_null("tag", F.get("tags", F.col("index") - 1))
    return exploded.groupBy("tag").agg(
        *alias_columns(
            occurrences=F.count("*"), product_count=F.count_if(~is_duplicate)
        )
    )
