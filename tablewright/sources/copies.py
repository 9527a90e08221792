"""Incrementally maintained table copies, laid out for a different access pattern than their source.

A copy acts as a secondary index. It may contain computed columns and a subset of the source's columns and rows. It is
refreshed in the same version that changes its source, regardless of which job writes it, so the two stay consistent.

The diff is computed from the files removed from and added to the source. Unchanged rows cancel out,
and only the copy's files that contain a deleted row are rewritten.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import TYPE_CHECKING, NamedTuple

from pyspark.sql import DataFrame

from tablewright.operators.joins import join_null_safe
from tablewright.session import run_concurrently
from tablewright.sources.rewrites import rewrite_files
from tablewright.sources.scratch import release_staged, stage_and_count

if TYPE_CHECKING:
    from tablewright.sources.store import Draft, Version

Contents = dict[str, list[str]]


class Copy(NamedTuple):
    """A copy defined as ``SELECT columns FROM source WHERE where``. Expressions must depend only on the current row.

    Refreshes are cheapest if the first column is a unique key, but nulls and duplicate rows are supported too.
    """

    source: str
    columns: Sequence[str]
    where: str = "true"

    def spelled_out(self, source_df: DataFrame) -> Copy:
        """Expand ``*`` to the source's current columns, so that columns added later do not affect the copy."""
        all_columns = [f"`{name}`" for name in source_df.drop("is_hot").columns]
        return self._replace(
            columns=[
                col
                for expr in self.columns
                for col in (all_columns if expr == "*" else [expr])
            ]
        )

    def of(self, source_df: DataFrame) -> DataFrame:
        """Apply the copy's filter and projection to source rows."""
        return source_df.drop("is_hot").filter(self.where).selectExpr(*self.columns)


def get_declared_copy(version: Version, name: str) -> Copy | None:
    """Return a table's copy definition, or None if it is not a copy."""
    definition = version.properties(name).get("copy")
    return definition and Copy(*definition)


def declare_copy(draft: Draft, name: str, copy: Copy, is_current: bool = True) -> None:
    """Register a stored table as a copy to keep in sync. If ``is_current`` is false, the first refresh rebuilds it."""
    draft.declare(
        name,
        copy=copy,
        copied_contents=draft.contents(copy.source) if is_current else None,
    )


def refresh_copies(draft: Draft) -> None:
    """Refresh each copy whose source has changed, rebuilding it if all source files were replaced."""
    for name in draft.table_names:
        copy = get_declared_copy(draft, name)
        if copy is None or copy.source not in draft.table_names:
            continue
        last_synced = draft.properties(name)["copied_contents"]
        current = draft.contents(copy.source)
        if last_synced == current:
            continue
        if last_synced and last_synced.keys() & current.keys():
            _apply_row_diff(
                draft,
                name,
                *map(
                    copy.of,
                    _read_changed_files(draft, copy.source, last_synced, current),
                ),
            )
        else:
            _rebuild(draft, name, copy.of(draft.read(copy.source)))
        declare_copy(draft, name, copy)


def _read_changed_files(
    version: Version, name: str, old: Contents, new: Contents
) -> tuple[DataFrame, DataFrame]:
    """Read a table's removed files and added files. Unchanged folders are skipped without being listed."""
    old_version, new_version = (
        version.with_contents(
            name,
            {
                path: retired
                for path, retired in contents.items()
                if other.get(path) != retired
            },
        )
        for contents, other in ((old, new), (new, old))
    )
    before, after = (
        set(snapshot.read(name).inputFiles()) for snapshot in (old_version, new_version)
    )
    return old_version.read_files(name, list(before - after)), new_version.read_files(
        name, list(after - before)
    )


def _apply_row_diff(draft: Draft, name: str, old: DataFrame, new: DataFrame) -> None:
    """Update a copy with the multiset difference: delete rows only in ``old`` and insert rows only in ``new``."""
    (deletes_df, delete_count), (inserts_df, insert_count) = run_concurrently(
        draft.spark,
        lambda: stage_and_count(old.exceptAll(new)),
        lambda: stage_and_count(new.exceptAll(old)),
    )
    if delete_count or insert_count:
        layout = draft.layout(name)
        buckets = draft.buckets(name)
        join_keys = list(
            dict.fromkeys(
                [old.columns[0], *([buckets.key] if buckets else layout.order_by)]
            )
        )

        def find_affected_rows(df: DataFrame) -> DataFrame:
            matched_df = join_null_safe(
                df, deletes_df.select(join_keys).distinct(), join_keys, "left_semi"
            )
            return matched_df if delete_count else df.limit(0)

        def apply_diff(df: DataFrame) -> DataFrame:
            updated_df = df.select(old.columns).exceptAll(deletes_df).union(inserts_df)
            return updated_df if buckets else layout.ordered(updated_df)

        rewrite_files(
            draft,
            name,
            find_affected_rows,
            apply_diff,
            adds_rows=insert_count > delete_count,
        )
    release_staged(deletes_df, inserts_df)


def _rebuild(draft: Draft, name: str, df: DataFrame) -> None:
    if buckets := draft.buckets(name):
        draft.replace_bucketed(name, df, buckets)
    else:
        draft.replace(name, draft.layout(name).ordered(df), draft.layout(name))
