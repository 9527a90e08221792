"""Input table schemas, with batch and streaming readers.

A data folder holds one ``<table>.parquet`` per table, either a single file or a folder of files. A job's output
folder can also serve as a data folder, in which case published tables are read from the current version.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tablewright.sources import files
from tablewright.sources.store import TableStore, Version

SCHEMAS = {
    "department": "dept_id bigint, dept_name string, building string, budget decimal(14,2)",
    "course": "course_id bigint, course_name string, credits bigint, dept_id bigint",
    "student": (
        "student_id bigint, first_name string, last_name string, email string, birth_date string, "
        "gpa decimal(3,2), dept_id bigint"
    ),
    "enrollment": (
        "enrollment_id bigint, student_id bigint, course_id bigint, semester string, enroll_date date, "
        "grade string, midterm bigint, final_exam bigint, project bigint"
    ),
    "employee": (
        "emp_id bigint, first_name string, last_name string, job_title string, manager_id bigint, "
        "salary decimal(14,2), dept_id bigint"
    ),
    "student_change": (
        "seq bigint, txn_id bigint, op string, savepoint_name string, student_id bigint, first_name string, "
        "last_name string, email string, gpa decimal(3,2), dept_id bigint, changed_at timestamp_ntz"
    ),
    "shop_customer": (
        "customer_id bigint, first_name string, last_name string, email string, phone string, city string, "
        "created_at timestamp_ntz, balance_cents bigint"
    ),
    "shop_product": (
        "product_id bigint, product_name string, category string, price_cents bigint, stock_qty bigint, "
        "is_active boolean, created_at timestamp_ntz, rating decimal(3,2), votes bigint, specs string, "
        "tags string"
    ),
    "shop_order": (
        "order_id bigint, customer_id bigint, order_date timestamp_ntz, status string, total_cents bigint"
    ),
    "order_item": "item_id bigint, order_id bigint, product_id bigint, quantity bigint, unit_price bigint",
    "event_store": "event_id bigint, event_type string, event_time timestamp_ntz, payload string",
    "account_transfer": (
        "transfer_id bigint, from_account bigint, to_account bigint, amount_cents bigint, "
        "requested_at timestamp_ntz"
    ),
    "region": "r_regionkey int, r_name string",
    "nation": "n_nationkey int, n_name string, n_regionkey int",
    "customer": "c_custkey bigint, c_name string, c_nationkey int, c_acctbal double, c_mktsegment string",
    "orders": (
        "o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double, "
        "o_orderdate timestamp_ntz, o_orderpriority string"
    ),
}

# Tables fed by at-least-once delivery, which may contain exact duplicate rows.
AT_LEAST_ONCE_TABLES = frozenset(
    {"student_change", "order_item", "event_store", "account_transfer"}
)


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a raw table in a data folder."""
    return f"{data_dir}/{name}.parquet"


def table_names(spark: SparkSession, data_dir: str) -> list[str]:
    """List the names of the raw and published tables in a data folder."""
    raw_names = {
        name for name in SCHEMAS if files.exists(spark, table_path(data_dir, name))
    }
    return sorted(raw_names.union(TableStore(spark, data_dir).version().table_names))


def table_locations(spark: SparkSession, data_dir: str, name: str) -> list[str]:
    """List the files or folders that hold a table's current rows."""
    version = TableStore(spark, data_dir).version()
    return (
        version.locations(name)
        if name in version.table_names
        else [table_path(data_dir, name)]
    )


def read_stored(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with all its columns, including any that jobs have added to a published table."""
    version = TableStore(spark, data_dir).version()
    if name in version.table_names or name not in SCHEMAS:
        return version.read(name)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_current(output: Version, data_dir: str, name: str) -> DataFrame:
    """Read a table from a job's output version, falling back to the job's input if it is not there yet."""
    return (
        output.read(name)
        if name in output.table_names
        else read_stored(output.spark, data_dir, name)
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read every row of a table, selecting only its declared columns."""
    df = read_stored(spark, data_dir, name)
    declared_cols = StructType.fromDDL(SCHEMAS[name]).names
    return df if df.columns == declared_cols else df.select(declared_cols)


def read_tables(
    spark: SparkSession, data_dir: str, names: Iterable[str]
) -> dict[str, DataFrame]:
    """Read several tables, keyed by name."""
    return {name: read_table(spark, data_dir, name) for name in names}


def read_table_stream(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a raw table's files as they arrive, or a published table's current files, using the declared schema."""
    path = table_path(data_dir, name)
    locations = table_locations(spark, data_dir, name)
    if locations != [path] or files.is_file(spark, path):
        # The file stream source accepts only a single folder or a glob, so express anything else as a glob.
        relative_paths = [
            location.removeprefix(f"{data_dir}/") for location in locations
        ] or ["_no_files"]
        path = f"{data_dir}/{{{','.join(relative_paths)}}}"
    reader = spark.readStream.schema(SCHEMAS[name])
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(path)
