"""Back up tables to JSON snapshots and restore them with checksum verification.

A snapshot is a store of gzipped JSON Lines files, which preserve nulls, empty strings and special characters.
Its manifest is written last and holds each table's schema, row count and checksum. Defaults, constraints and
applied-change history are included, so a restored table resumes the change log where it left off. Snapshot rows
are unordered; partitioning, sort order and bucketing are saved as metadata and reapplied on restore.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, Observation, SparkSession

from tablewright.operators.compare import fingerprint
from tablewright.session import for_each_concurrently
from tablewright.sources.buckets import BucketLayout
from tablewright.sources.catalog import ROUTINES
from tablewright.sources.copies import declare_copy, get_declared_copy
from tablewright.sources.history import (
    list_tracking_tables,
    copy_history,
    reset_applied_history,
)
from tablewright.sources.store import Draft, Layout, TableStore, Version
from tablewright.sources.tables import read_current


class SnapshotError(RuntimeError):
    """Raised when a snapshot is incomplete or corrupted."""


def _write_plain(draft: Draft, name: str, df: DataFrame) -> dict:
    observation = Observation()
    draft.replace(name, df.observe(observation, *fingerprint(df)))
    return observation.get


def _write_with_layout(
    draft: Draft, name: str, df: DataFrame, layout: list, buckets: dict | None
) -> dict:
    """Write a table with its layout. Fingerprint the written files, because sorting scans the input twice."""
    if buckets:
        written_df = draft.replace_bucketed(name, df, BucketLayout.of_dict(buckets))
    else:
        written_df = draft.replace(name, Layout(*layout).ordered(df), Layout(*layout))
    return written_df.agg(*fingerprint(df)).first().asDict()


def _layouts(source: Version, names: Iterable[str]) -> dict[str, list]:
    specs = {name: (source.layout(name), source.buckets(name)) for name in names}
    return {
        name: [layout, buckets and buckets.as_dict()]
        for name, (layout, buckets) in specs.items()
        if any(layout)
    }


def _write_all(
    draft: Draft,
    tables: Mapping[str, DataFrame],
    source: Version | None,
    layouts: Mapping[str, list],
) -> dict[str, dict]:
    """Write the tables with their properties and history, and return their fingerprints."""

    def write_table(name: str) -> dict:
        if name in layouts:
            return _write_with_layout(draft, name, tables[name], *layouts[name])
        return _write_plain(draft, name, tables[name])

    for name in tables:
        reset_applied_history(draft, name)
        draft.drop(name)
    fingerprints = for_each_concurrently(draft.spark, tables, write_table)
    if source:
        _copy_declarations(source, draft, set(tables))
    return fingerprints


def _copy_declarations(source: Version, draft: Draft, names: set[str]) -> None:
    """Copy table metadata. Routines may reference any table, so they are copied only if all tables are included."""
    for name in names:
        draft.declare(name, **source.properties(name))
        copy_history(source, draft, name)
        if copy_spec := get_declared_copy(source, name):
            declare_copy(draft, name, copy_spec, is_current=copy_spec.source in names)
    if ROUTINES in source.notes and names.issuperset(source.table_names):
        draft.notes.setdefault(ROUTINES, {}).update(source.notes[ROUTINES])


def back_up(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    snapshot_dir: str,
    source: Version | None = None,
) -> None:
    """Write the tables to a JSON snapshot, including their metadata from the ``source`` version if given."""
    with TableStore(spark, snapshot_dir, "json").publish() as draft:
        draft.notes["fingerprints"] = _write_all(draft, tables, source, {})
        draft.notes["layouts"] = _layouts(source, tables) if source else {}


def back_up_folder(
    spark: SparkSession, data_dir: str, names: Iterable[str], snapshot_dir: str
) -> dict[str, DataFrame]:
    """Back up the named tables from a single version of a data folder, and return them."""
    source = TableStore(spark, data_dir).version()
    tables = {name: read_current(source, data_dir, name) for name in names}
    tracking_tables = {
        table: source.read(table)
        for name in tables
        for table in list_tracking_tables(source, name)
    }
    back_up(spark, tables | tracking_tables, snapshot_dir, source)
    return tables


def restore(
    spark: SparkSession, snapshot_dir: str, target_dir: str | None = None
) -> Version:
    """Restore a snapshot into a Parquet store. Nothing is published unless all row counts and checksums match."""
    snapshot = TableStore(spark, snapshot_dir, "json").version()
    expected = snapshot.notes.get("fingerprints")
    if expected is None:
        raise SnapshotError(f"{snapshot_dir} holds no finished snapshot")
    target = TableStore(spark, target_dir)
    with target.publish() as draft:
        tables = {name: snapshot.read(name) for name in expected}
        actual = _write_all(draft, tables, snapshot, snapshot.notes.get("layouts", {}))
        corrupted_tables = sorted(
            name for name in expected if actual[name] != expected[name]
        )
        if corrupted_tables:
            raise SnapshotError(
                f"Row count or checksum differs in {', '.join(corrupted_tables)}"
            )
    return target.version()
