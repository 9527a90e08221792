"""Copies of the student table optimized for point lookups by email or last name, ignoring ASCII case.

Each copy is partitioned by initial and sorted within partitions. A lookup is pruned to one partition, where Parquet
min/max statistics let it skip pages that cannot contain a match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.text import ascii_lower
from tablewright.operators.joins import union_with_label
from tablewright.operators.reshape import select_report_columns
from tablewright.session import for_each_concurrently
from tablewright.sources.layout import replace_ordered
from tablewright.sources.store import Layout, TableStore
from tablewright.sources.tables import read_table

BY_INITIAL = Layout(partition_by=("initial",), order_by=("folded", "student_id"))


def _initial(lowercase_key: Column) -> Column:
    first_char = F.substring(lowercase_key, 1, 1)
    return F.when(first_char.between("a", "z"), first_char).otherwise("other")


def store_directory(store: TableStore, students: DataFrame) -> None:
    """Publish ``student_by_email`` and ``student_by_last_name`` in a single commit."""
    with store.publish() as draft:

        def write_lookup_table(column: str) -> DataFrame:
            keyed = students.withColumn("folded", ascii_lower(column)).withColumn(
                "initial", _initial(F.col("folded"))
            )
            return replace_ordered(draft, f"student_by_{column}", keyed, BY_INITIAL)

        for_each_concurrently(store.spark, ["email", "last_name"], write_lookup_table)


def find_students(
    store: TableStore, column: str, value: str, as_prefix: bool = False
) -> DataFrame:
    """Find students whose ``column`` ('email' or 'last_name') equals ``value``, or starts with it if ``as_prefix``."""
    students = store.read(f"student_by_{column}")
    lookup_key = ascii_lower(F.lit(value))
    if value or not as_prefix:
        students = students.filter(F.col("initial") == _initial(lookup_key))
    is_match = (
        F.col("folded").startswith(lookup_key)
        if as_prefix
        else F.col("folded") == lookup_key
    )
    return students.filter(is_match).drop("folded", "initial")


def student_stored_lookups(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    email: str = "Probo.Zendrakul@Campus.Example",
    last_name: str = "ZENDRAKUL",
    name_prefix: str = "Kr",
) -> DataFrame:
    """Look up students by email, last name and name prefix, building the lookup tables if the input lacks them."""
    store = TableStore(spark, data_dir)
    if not store.has("student_by_last_name"):
        store = TableStore(spark, output_dir)
        store_directory(store, read_table(spark, data_dir, "student"))
    results = {
        "by_email": find_students(store, "email", email),
        "by_last_name": find_students(store, "last_name", last_name),
        "by_name_prefix": find_students(
            store, "last_name", name_prefix, as_prefix=True
        ),
    }
    return select_report_columns(
        union_with_label("lookup_name", results).drop("birth_date")
    )
