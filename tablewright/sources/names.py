"""Helpers for session catalog entries that own no data and are therefore safe to create and drop."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tablewright.sources.scratch import new_output_path

_DATABASE_MARKER = "Attached by tablewright"


def ensure_database(spark: SparkSession, database: str) -> None:
    """Create a database for external tables, or check that an existing one was created for that purpose."""
    if not spark.catalog.databaseExists(database):
        location = quote_sql_literal(new_output_path(spark, database))
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {database} COMMENT '{_DATABASE_MARKER}' LOCATION {location}"
        )
    elif spark.catalog.getDatabase(database).description != _DATABASE_MARKER:
        raise ValueError(
            f"Database {database} belongs to someone else; attach under another name"
        )


def drop_external_table(spark: SparkSession, table: str) -> None:
    """Drop an external table if it exists, so that its name can be reused. Its data files are not deleted."""
    if spark.catalog.tableExists(table):
        if spark.catalog.getTable(table).tableType != "EXTERNAL":
            raise ValueError(
                f"{table} is not an external table, and dropping it would delete data"
            )
        spark.sql(f"DROP TABLE {table}")


def quote_sql_literal(text: str) -> str:
    """Escape and quote a string as a SQL literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
