"""Read-only data quality checks and statistics for the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.columns import alias_columns
from tablewright.functions.dates import day_of
from tablewright.functions.numeric import rounded_mean
from tablewright.operators.aggregates import with_global_aggregates
from tablewright.operators.constraints import (
    ForeignKey,
    count_violations,
    find_duplicates,
    find_invalid_values,
    find_orphans,
)
from tablewright.operators.joins import union_with_label, union_all
from tablewright.operators.profiling import (
    estimated_key_counts,
    exact_key_counts,
    type_profile,
)
from tablewright.plans import shop, university
from tablewright.plans.clock import DEFAULT_RUN_TIME, moment
from tablewright.sources.store import TableStore
from tablewright.sources.tables import AT_LEAST_ONCE_TABLES, read_table, read_tables

CONSTRAINTS = {**university.CONSTRAINTS, **shop.CONSTRAINTS}
MAIN_TABLES = ("student", "enrollment", "shop_order", "order_item")

# Lookup keys and their prefixes get exact distinct counts; high-cardinality keys get estimates.
LOOKUP_KEYS = {
    "student": [("last_name",), ("dept_id",), ("dept_id", "gpa")],
    "enrollment": [
        ("course_id",),
        ("student_id",),
        ("student_id", "course_id"),
        ("student_id", "course_id", "semester"),
    ],
    "course": [("dept_id",)],
}
LARGE_KEYS = {
    "enrollment": ["student_id", "course_id"],
    "order_item": ["order_id", "product_id"],
    "shop_order": ["customer_id"],
    "student": ["email"],
}
# String columns that should have another data type, mapped to their tables.
RAW_TEXT_COLUMNS = {"birth_date": "student", "phone": "shop_customer"}


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored rows of every table in both databases without reading any columns."""
    tables = read_tables(spark, data_dir, CONSTRAINTS)
    return union_with_label(
        "table_name",
        {name: df.agg(F.count("*").alias("row_count")) for name, df in tables.items()},
    )


def database_summary(
    spark: SparkSession, data_dir: str, run_time: str = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return a single row with the run date and the counts and averages for students, enrollments and orders."""
    students, enrollments, orders = read_tables(
        spark, data_dir, ["student", "enrollment", "shop_order"]
    ).values()
    run_date = day_of(moment(run_time))
    summary = students.agg(
        *alias_columns(
            run_date=run_date, students=F.count("*"), avg_gpa=university.mean_gpa()
        )
    )
    summary = with_global_aggregates(
        summary,
        enrollments,
        enrollments=F.count("*"),
        avg_final_exam=rounded_mean("final_exam", 1),
    )
    return with_global_aggregates(
        summary,
        orders,
        order_count=F.count("*"),
        avg_order_cents=rounded_mean("total_cents", 0),
    )


def integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each main table's rows and those that violate not-null, check, unique or foreign key constraints."""
    tables = read_tables(spark, data_dir, CONSTRAINTS)
    counts = {
        name: count_violations(tables[name], CONSTRAINTS[name], tables)
        for name in MAIN_TABLES
    }
    is_ok = F.greatest("null_rows", "check_rows", "duplicate_rows", "orphan_rows") == 0
    return union_with_label("table_name", counts).withColumn("is_ok", is_ok)


def _deduplicate_findings(table_name: str, findings: DataFrame) -> DataFrame:
    """Deduplicate findings for tables with at-least-once delivery, which is cheaper than deduplicating the input."""
    return findings.distinct() if table_name in AT_LEAST_ONCE_TABLES else findings


def invalid_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the rows in both databases that fail a not-null or check constraint, once per violation."""
    findings = {
        name: _deduplicate_findings(
            name, find_invalid_values(read_table(spark, data_dir, name), rules)
        )
        for name, rules in CONSTRAINTS.items()
        if rules.required or rules.checks
    }
    return union_with_label("table_name", findings)


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the groups of rows that violate a unique constraint, with each group's minimum and maximum id."""
    return union_all(
        find_duplicates(
            read_table(spark, data_dir, name), rules.primary_key, key
        ).select(
            *alias_columns(table_name=F.lit(name), key_columns=F.lit(",".join(key))),
            "first_id",
            "last_id",
            "row_count",
        )
        for name, rules in CONSTRAINTS.items()
        for key in rules.unique
    )


def foreign_key_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the rows in both databases that reference a missing parent, once per violated foreign key."""
    tables = read_tables(spark, data_dir, CONSTRAINTS)

    def find_table_orphans(name: str, fk: ForeignKey) -> DataFrame:
        orphans = find_orphans(
            tables[name], CONSTRAINTS[name].primary_key, fk, tables[fk.parent]
        )
        return _deduplicate_findings(name, orphans).select(
            F.lit(name).alias("table_name"), "*"
        )

    foreign_keys = [
        (name, fk) for name, rules in CONSTRAINTS.items() for fk in rules.foreign_keys
    ]
    return union_all(
        find_table_orphans(name, fk)
        for name, fk in [*foreign_keys, ("employee", university.MANAGER_FK)]
    )


def key_statistics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the ``key_statistics`` table with the exact selectivity of each lookup key and its prefixes."""
    counts = {
        name: exact_key_counts(read_table(spark, data_dir, name), keys)
        for name, keys in LOOKUP_KEYS.items()
    }
    return TableStore(spark, output_dir).replace(
        "key_statistics", union_with_label("table_name", counts)
    )


def approx_key_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts for the high-cardinality join and lookup keys, cheaply enough for routine runs."""
    counts = {
        name: estimated_key_counts(read_table(spark, data_dir, name), keys)
        for name, keys in LARGE_KEYS.items()
    }
    return union_with_label("table_name", counts)


def raw_text_type_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw birth dates and phone numbers by inferred type: integer, real, date or other text."""
    profiles = {
        column: type_profile(read_table(spark, data_dir, table), column)
        for column, table in RAW_TEXT_COLUMNS.items()
    }
    return union_with_label("column_name", profiles)
