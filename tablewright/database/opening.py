"""Register a directory as a database in a new session, including its layouts, statistics and routines."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import SparkSession

from tablewright.session import for_each_concurrently
from tablewright.sources.catalog import ROUTINES, analyze, attach
from tablewright.sources.store import Draft, TableStore, UnknownTableError, Version

_COUNTED_COLUMNS_KEY = "counted_columns"


class Routine(NamedTuple):
    """A SQL table function, or a view if ``parameters`` is None. Prefix each table name in ``query`` with ``{db}``.

    Spark inlines the query into the caller's plan, so a routine adds no overhead.
    """

    name: str
    query: str
    parameters: str | None = None

    def create(self, spark: SparkSession, database: str | None = None) -> None:
        """Create the routine over the tables in ``database``, or over the session's views if none is given.

        Spark SQL cannot qualify table function names, so functions are unqualified and the latest definition applies.
        """
        prefix, scope = (f"{database}.", "") if database else ("", "TEMPORARY")
        if self.parameters is None:
            ddl_header = f"{scope} VIEW {prefix}{self.name} AS"
        else:
            ddl_header = f"TEMPORARY FUNCTION {self.name}({self.parameters}) RETURNS TABLE RETURN"
        spark.sql(
            f"CREATE OR REPLACE {ddl_header} {self.query.replace('{db}', prefix)}"
        )


def declare_routines(draft: Draft, routines: Iterable[Routine]) -> None:
    """Save routines in the store's metadata. A routine may reference those declared before it."""
    draft.notes.setdefault(ROUTINES, {}).update(
        {routine.name: routine for routine in routines}
    )


def declare_statistics(draft: Draft, table: str, columns: Sequence[str]) -> None:
    """Declare which columns of a table need distinct-count statistics for the optimizer."""
    draft.declare(table, **{_COUNTED_COLUMNS_KEY: columns})


def reopen(
    spark: SparkSession, folder: str, database: str, statistics: bool = True
) -> Version:
    """Register every table and routine in ``folder`` under ``database``, and return the opened version.

    No data is copied or rewritten. Bucketed tables are registered with their bucket spec, which enables bucket pruning
    and shuffle-free joins on the bucket key. With ``statistics``, each table's declared columns are scanned once to
    compute row and distinct counts; edited tables fall back to size-based estimates until compacted. Routines run as
    SQL in this session, so only open directories you trust.
    """
    version = TableStore(spark, folder).version()
    if not version.table_names:
        raise UnknownTableError(f"No table has been published in {folder}")
    attach(spark, database, folder, version.table_names, version)
    for routine in version.notes.get(ROUTINES, {}).values():
        Routine(*routine).create(spark, database)
    stats_cols = {
        name: version.properties(name).get(_COUNTED_COLUMNS_KEY)
        for name in version.table_names
    }
    # Skip tables with multiple locations: Spark would record 0 bytes and might broadcast them regardless of size.
    to_analyze = [
        name
        for name, cols in stats_cols.items()
        if statistics and cols and len(version.locations(name)) < 2
    ]
    for_each_concurrently(
        spark,
        to_analyze,
        lambda name: analyze(spark, f"{database}.{name}", stats_cols[name]),
    )
    return version
