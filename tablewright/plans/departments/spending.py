"""Cross-database query joining the university and shop databases."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession

from tablewright.sources.catalog import attach

# Pre-aggregate both sides to one row per email (and department) to avoid join fan-out when an address
# is shared by multiple students and customers.
_SPEND_PER_DEPARTMENT = """
WITH bought AS (
    SELECT customer_id, count(*) AS orders, sum(total_cents) AS cents
    FROM shop.shop_order
    GROUP BY customer_id
), shop_emails AS (
    SELECT translate(email, :upper, :lower) AS address, count(*) AS customers, sum(orders) AS orders,
           sum(cents) AS cents
    FROM shop.shop_customer LEFT JOIN bought USING (customer_id)
    GROUP BY address
), campus_emails AS (
    SELECT dept_id, translate(email, :upper, :lower) AS address, count(*) AS students
    FROM university.student
    GROUP BY dept_id, address
), spend AS (
    SELECT dept_id, sum(students) AS students, sum(customers) AS customers, sum(orders) AS orders,
           sum(cents) AS cents
    FROM campus_emails JOIN shop_emails USING (address)
    GROUP BY dept_id
)
SELECT dept_id, dept_name, zeroifnull(students) AS shopping_students, zeroifnull(customers) AS customer_count,
       zeroifnull(orders) AS order_count, zeroifnull(cents) AS spend_cents
FROM university.department LEFT JOIN spend USING (dept_id)
"""


def cross_database_spend(
    spark: SparkSession, data_dir: str, shop_dir: str | None = None
) -> DataFrame:
    """Sum student shop spending per department, joining students to customers on email.

    The tables are attached as databases ``university`` and ``shop``; ``shop_dir`` defaults to ``data_dir``.
    """
    attach(spark, "university", data_dir, ["department", "student"])
    attach(spark, "shop", shop_dir or data_dir, ["shop_customer", "shop_order"])
    return spark.sql(
        _SPEND_PER_DEPARTMENT, {"upper": ascii_uppercase, "lower": ascii_lowercase}
    )
