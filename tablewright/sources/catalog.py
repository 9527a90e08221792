"""Register tables and views in the Spark catalog for SQL access."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tablewright.sources import files
from tablewright.sources.names import (
    ensure_database,
    quote_sql_literal,
    drop_external_table,
)
from tablewright.sources.scratch import staging_folder
from tablewright.sources.store import TableStore, Version
from tablewright.sources.tables import (
    read_current,
    read_stored,
    table_names,
    table_path,
)

# Version metadata key under which views and table functions are stored.
ROUTINES = "routines"
# Spark omits table statistics from query plans unless this or the cost-based optimizer is enabled.
_USE_STATISTICS = "spark.sql.cbo.planStats.enabled"


def publish_view(name: str, df: DataFrame) -> DataFrame:
    """Create or replace a temporary view and return it. The view is not materialized."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def publish_tables(spark: SparkSession, folder: str) -> None:
    """Register each table in a data folder, or in an output folder's current version, as a view of the same name."""
    for name in table_names(spark, folder):
        publish_view(name, read_stored(spark, folder, name))


def attach(
    spark: SparkSession,
    database: str,
    data_dir: str,
    names: Iterable[str],
    version: Version | None = None,
) -> None:
    """Register tables in a data folder as external tables named ``<database>.<name>``, without copying data.

    Published tables all come from the same ``version``, by default the current one. Partitioning and bucketing are
    preserved across any number of updates and appends.
    """
    ensure_database(spark, database)
    version = version or TableStore(spark, data_dir).version()
    for name in names:
        table = f"{database}.{name}"
        df = read_current(version, data_dir, name)
        paths = (
            version.locations(name)
            if name in version.table_names
            else [table_path(data_dir, name)]
        )
        options, bucket_clause = {"path": _to_table_location(df, data_dir, paths)}, ""
        if version.layout(name).partition_by and paths:
            options |= _partition_options(version, data_dir, name)
        if layout := version.buckets(name):
            key = _format_column_list([layout.key])
            bucket_clause = f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {int(layout.buckets)} BUCKETS"
        options_sql = ", ".join(
            f"{option} {quote_sql_literal(value)}" for option, value in options.items()
        )
        drop_external_table(spark, table)
        spark.sql(
            f"CREATE TABLE {table} ({df.schema.toDDL()}) USING parquet {bucket_clause} OPTIONS ({options_sql})"
        )


def analyze(spark: SparkSession, table: str, columns: Sequence[str]) -> None:
    """Compute optimizer statistics for an attached table: its row count and approximate distinct counts of ``columns``.

    Also enables plan statistics for the session, unless explicitly configured. With ``spark.sql.cbo.enabled``,
    Spark also uses them to estimate filter and join cardinality.
    """
    if spark.conf.get(_USE_STATISTICS, None) is None:
        spark.conf.set(_USE_STATISTICS, "true")
    spark.sql(
        f"ANALYZE TABLE {table} COMPUTE STATISTICS FOR COLUMNS {_format_column_list(columns)}"
    )


def _format_column_list(columns: Sequence[str]) -> str:
    return ", ".join("`" + name.replace("`", "``") + "`" for name in columns)


def _partition_options(version: Version, data_dir: str, name: str) -> dict[str, str]:
    """Return options for path-based partition discovery, since the catalog allows only one location per partition."""
    options = {"ignoreInvalidPartitionPaths": "true"}
    if not version.retired_files(name):
        return options
    if any("/routed_to=" in folder for folder in version.folders(name)):
        raise ValueError(
            f"The partitions of {name} lie beside its quarantine; compact it before attaching it"
        )
    return options | {"basePath": files.qualify_path(version.spark, data_dir)}


def _to_table_location(df: DataFrame, data_dir: str, paths: Sequence[str]) -> str:
    """Return the single location a catalog table requires, using a glob for several paths or an empty folder for none."""
    spark = df.sparkSession
    if not paths:
        df.write.parquet(empty_dir := staging_folder(spark).new_entry())
        return files.qualify_path(spark, empty_dir)
    base_dir = files.qualify_path(spark, data_dir)
    rel_paths = [path.removeprefix(f"{data_dir}/") for path in paths]
    if len(rel_paths) == 1:
        return f"{base_dir}/{rel_paths[0]}"
    return (
        base_dir + "/{" + ",".join(path.replace(",", "\\,") for path in rel_paths) + "}"
    )
