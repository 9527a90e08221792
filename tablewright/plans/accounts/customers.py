"""Customer directory and balance projection jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.numeric import percent_of
from tablewright.functions.ordering import desc
from tablewright.functions.text import substring_after, full_name
from tablewright.operators.reshape import select_report_columns
from tablewright.operators.series import expand_recurrence
from tablewright.operators.windows import with_row_number
from tablewright.sources.tables import read_table


def customer_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number customers in order of city, then newest first, with cleaned name, email domain and phone number."""
    customers = read_table(spark, data_dir, "shop_customer")
    phone_digits = F.replace(F.trim("phone"), F.lit("-"), F.lit(""))
    return select_report_columns(
        with_row_number(
            customers, "place", ["city", desc("created_at"), "customer_id"]
        ),
        "customer_id",
        "place",
        full_name=full_name(F.trim("first_name"), F.trim("last_name")),
        email_domain=substring_after("email", "@"),
        phone=F.coalesce(F.nullif(phone_digits, F.lit("")), F.lit("No phone")),
    )


def balance_compound_schedule(
    spark: SparkSession, data_dir: str, years: int = 20, percent: int = 10
) -> DataFrame:
    """Project each account balance with annual compound interest, carrying forward whole cents."""

    def add_interest(balance: Column) -> Column:
        return balance + percent_of(balance, percent)

    accounts = read_table(spark, data_dir, "shop_customer").filter(
        F.isnotnull("balance_cents")
    )
    accounts = accounts.select(
        "customer_id", F.col("balance_cents").alias("opening_cents")
    )
    schedule = expand_recurrence(
        accounts, "opening_cents", add_interest, years, "year_num", "balance_cents"
    )
    interest = F.col("balance_cents") - F.col("opening_cents")
    return select_report_columns(
        schedule, "customer_id", "year_num", "balance_cents", interest_cents=interest
    )
