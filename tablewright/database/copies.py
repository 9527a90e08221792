"""Create and drop the materialized copies that serve as a stored table's secondary indexes."""

from __future__ import annotations

from collections.abc import Sequence

from tablewright.database.schema import SchemaError, require_not_copy
from tablewright.session import shuffle_partitions
from tablewright.sources.buckets import BucketLayout
from tablewright.sources.copies import Copy, declare_copy, get_declared_copy
from tablewright.sources.layout import replace_in_ranges
from tablewright.sources.store import Layout, TableStore


def add_copy(
    store: TableStore,
    name: str,
    copy: Copy,
    bucket_by: str | None = None,
    order_by: Sequence[str] = (),
    buckets: int | None = None,
) -> None:
    """Create or replace a materialized copy that is kept in sync with its source table.

    The copy is either bucketed, for joins and lookups on one key, or sorted, for range scans. A ``*`` in its column
    list expands to the source's columns at creation time.
    """
    if bool(bucket_by) == bool(order_by):
        raise SchemaError("A copy is either bucketed or ordered")
    with store.publish() as draft:
        require_not_copy(draft, copy.source)
        if name in draft.table_names and not get_declared_copy(draft, name):
            raise SchemaError(f"Table {name} exists already, and is not a copy")
        source_df = draft.read(copy.source)
        copy_df = (copy := copy.spelled_out(source_df)).of(source_df)
        if bucket_by:
            layout = BucketLayout.fit(
                copy_df, bucket_by, buckets or shuffle_partitions(store.spark)
            )
            draft.replace_bucketed(name, copy_df, layout)
        else:
            replace_in_ranges(
                draft,
                name,
                copy_df,
                Layout(order_by=order_by),
                draft.folders(copy.source),
            )
        declare_copy(draft, name, copy)


def drop_copy(store: TableStore, name: str) -> None:
    """Drop a materialized copy from future versions. Its files are retained for earlier versions."""
    with store.publish() as draft:
        if not get_declared_copy(draft, name):
            raise SchemaError(f"There is no copy named {name}")
        draft.drop(name)
