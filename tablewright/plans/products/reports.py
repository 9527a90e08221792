"""Searches, summaries and price lists over the catalog's non-JSON columns."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.columns import alias_columns
from tablewright.functions.numeric import (
    from_hundredths,
    to_hundredths,
    rounded_mean,
    truncated_quotient,
)
from tablewright.functions.text import (
    ascii_ilike,
    ascii_lower,
    ascii_upper,
    fill_template,
    pad_left,
    pad_right,
)
from tablewright.operators.reshape import explode_matches, select_report_columns
from tablewright.plans.shop import PRICE_TIER
from tablewright.sources.tables import read_table

LOW_STOCK_THRESHOLD = 50
# Price list line template, and the minimum widths of its name and price fields.
PRICE_LINE = "{name} ${price}  Qty: {stock}"
NAME_WIDTH, PRICE_WIDTH = 20, 8


def _saved_searches() -> dict[str, Column]:
    year = F.year("created_at")
    rating = F.col("rating")
    return {
        "starts_the": ascii_ilike("product_name", "the%"),
        "ends_ed": ascii_ilike("product_name", "%ed"),
        "contains_night": ascii_ilike("product_name", "%night%"),
        "years_between": year.between(2019, 2021),
        "years_listed": year.isin(2019, 2021, 2023),
        "best_of_2022": (year == 2022) & (rating > Decimal("4.5")),
        "novel_or_2018": (F.col("category") == "Novel") | (year == 2018),
        "unrated": rating.isNull(),
    }


def product_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all saved catalog searches in one scan, returning a row per search and matching product."""
    matches = explode_matches(
        read_table(spark, data_dir, "shop_product"), _saved_searches(), "search_name"
    )
    return select_report_columns(
        matches,
        "search_name",
        "product_id",
        "product_name",
        popularity_index=truncated_quotient("votes", 100),
    )


def product_yearly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate products by listing year: counts, distinct names and categories, votes and ratings."""
    aggregations = alias_columns(
        products=F.count("*"),
        rated=F.count("rating"),
        distinct_names=F.count_distinct("product_name"),
        distinct_categories=F.count_distinct("category"),
        total_votes=F.sum("votes"),
        avg_rating=rounded_mean(to_hundredths("rating"), 2, unit=100),
        min_rating=F.min("rating"),
        max_rating=F.max("rating"),
        rating_spread=F.max("rating") - F.min("rating"),
    )
    products = read_table(spark, data_dir, "shop_product")
    return select_report_columns(
        products.groupBy(F.year("created_at").alias("listed_year")).agg(*aggregations)
    )


def product_price_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format a price list line for each product, with its price tier and a warning when stock is low."""
    price_line = fill_template(
        PRICE_LINE,
        name=pad_right(F.coalesce("product_name", F.lit("")), NAME_WIDTH),
        price=pad_left(
            from_hundredths(F.zeroifnull("price_cents")).cast("string"), PRICE_WIDTH
        ),
        stock=F.zeroifnull("stock_qty"),
    )
    return select_report_columns(
        read_table(spark, data_dir, "shop_product"),
        "product_id",
        upper_name=ascii_upper("product_name"),
        lower_name=ascii_lower("product_name"),
        name_length=F.length("product_name"),
        tier=PRICE_TIER("price_cents"),
        stock_status=F.when(
            F.col("stock_qty") < LOW_STOCK_THRESHOLD, "Low Stock!"
        ).otherwise("OK"),
        odd_cents=F.col("price_cents") % 100,
        price_line=price_line,
    )
