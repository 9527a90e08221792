"""Copy-on-write updates that rewrite only the files containing affected rows.

A single scan of the filter columns identifies those files. Only they are read in full, transformed and rewritten.
The new version shares all other files with the previous version, which stays readable.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import TYPE_CHECKING, NamedTuple

from pyspark.sql import DataFrame

from tablewright.session import shuffle_partitions

if TYPE_CHECKING:
    from tablewright.sources.store import Draft

Transform = Callable[[DataFrame], DataFrame]
_FILE_COLUMN = "_stored_in"


class RewriteStats(NamedTuple):
    """Row and file counts for a rewrite."""

    rows_matched: int
    files_kept: int
    files_rewritten: int


def rewrite_files(
    draft: Draft,
    name: str,
    row_filter: Transform,
    transform: Transform,
    adds_rows: bool = False,
) -> RewriteStats:
    """Rewrite the files that contain a row matching ``row_filter``, applying ``transform`` to all of their rows.

    ``row_filter`` may filter and semi-join, but must keep every column. With ``adds_rows``, ``transform`` runs even if
    no file matches. Otherwise it writes no more files than it replaces. One path per affected file is collected to the
    driver, which is no more than Spark itself lists for a scan.
    """
    file_matches = dict(
        row_filter(draft.read(name, file_column=_FILE_COLUMN))
        .groupBy(_FILE_COLUMN)
        .count()
        .collect()
    )
    file_count = len(draft.read(name).inputFiles())
    if file_matches or adds_rows:
        max_files = len(file_matches) + (
            shuffle_partitions(draft.spark) if adds_rows else 0
        )
        updated_df = transform(draft.read_files(name, list(file_matches))).coalesce(
            max_files
        )
        draft.replace_files(
            name, list(file_matches), draft.layout(name).sorted_within_files(updated_df)
        )
    return RewriteStats(
        sum(file_matches.values()), file_count - len(file_matches), len(file_matches)
    )


def write_change(
    draft: Draft,
    name: str,
    initial_df: DataFrame,
    row_filter: Transform,
    transform: Transform,
) -> None:
    """Update, delete and insert rows with ``rewrite_files``. A missing table is created by transforming ``initial_df``."""
    if name in draft.table_names:
        rewrite_files(draft, name, row_filter, transform, adds_rows=True)
    else:
        draft.replace(name, transform(initial_df))


def make_semi_join_filter(join_key: str, keys_df: DataFrame) -> Transform:
    """Build a row filter that keeps the rows whose ``join_key`` value appears in ``keys_df``."""
    return lambda df: df.join(
        keys_df.select(join_key).distinct(), join_key, "left_semi"
    )
