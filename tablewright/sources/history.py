"""Per-table state persisted in an output folder between runs: applied changes and key high-water marks."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.operators.compare import row_hash
from tablewright.session import run_concurrently
from tablewright.sources.store import Draft, TableStore, Version

Note = TypeVar("Note")
_APPLIED = _BATCHES, _STEPS, _COMPANIONS = (
    "applied_batches",
    "applied_steps",
    "companions",
)
_RUNS, _KEYS = "last_runs", "highest_keys"


def apply_once(
    store: TableStore,
    table: str,
    job: str,
    batch: DataFrame,
    apply_fn: Callable[[Draft], object],
) -> Version:
    """Run ``apply_fn`` and publish its writes, unless ``job`` has already applied this batch to ``table``.

    A batch is identified by a fingerprint of its distinct rows, regardless of source. This is recorded in the same
    version as the change, so a rerun after any failure applies the batch exactly once. Returns the latest version.
    """

    @cache
    def get_batch_id() -> str:
        return f"{job} {batch.agg(F.sum_distinct(row_hash(batch))).first()[0]}"

    applied_ids = store.version().notes.get(_BATCHES, {}).get(table, [])
    if not applied_ids or get_batch_id() not in applied_ids:
        with store.publish() as draft:
            run_concurrently(store.spark, get_batch_id, lambda: apply_fn(draft))
            draft.notes.setdefault(_BATCHES, {})[table] = [*applied_ids, get_batch_id()]
    return store.version()


def run_once(
    store: TableStore, table: str, step: str, apply_fn: Callable[[Draft], Note]
) -> Note:
    """Run ``apply_fn`` and publish its writes, unless a step with this name has already run on ``table``.

    Its return value is stored as JSON in the version metadata and returned on every rerun.
    """
    if step not in store.version().notes.get(_STEPS, {}).get(table, {}):
        with store.publish() as draft:
            result = apply_fn(draft)
            draft.notes.setdefault(_STEPS, {}).setdefault(table, {})[step] = result
    return store.version().notes[_STEPS][table][step]


def register_tracking_table(draft: Draft, table: str, name: str) -> None:
    """Register a table that only tracks changes applied to ``table``. Rebuilding ``table`` invalidates it."""
    draft.notes.setdefault(_COMPANIONS, {}).setdefault(table, {})[name] = True


def list_tracking_tables(version: Version, table: str) -> list[str]:
    """List the tables that track changes applied to ``table``."""
    return list(version.notes.get(_COMPANIONS, {}).get(table, ()))


def reset_applied_history(draft: Draft, table: str) -> None:
    """Clear a rebuilt table's history so that its batches, steps and log rows can be reapplied."""
    for name in list_tracking_tables(draft, table):
        draft.drop(name)
    for metadata_key in _APPLIED:
        draft.notes.get(metadata_key, {}).pop(table, None)


def copy_history(source: Version, draft: Draft, table: str) -> None:
    """Copy a table's history so processing resumes where the source left off. Keeps the higher key high-water mark."""
    max_keys = [
        key
        for version in (source, draft)
        if (key := get_key_high_water_mark(version, table)) is not None
    ]
    for metadata_key in (*_APPLIED, _RUNS):
        if table in source.notes.get(metadata_key, {}):
            draft.notes.setdefault(metadata_key, {})[table] = source.notes[
                metadata_key
            ][table]
    draft.notes.setdefault(_KEYS, {})[table] = max(max_keys, default=None)


def last_run(version: Version, table: str, job: str) -> int:
    """Return a job's latest run number for a table, or 0 if it has never run."""
    return version.notes.get(_RUNS, {}).get(table, {}).get(job, 0)


def record_run(draft: Draft, table: str, job: str, run_number: int) -> None:
    """Record the number of the run that writes this version."""
    draft.notes.setdefault(_RUNS, {}).setdefault(table, {})[job] = run_number


def get_key_high_water_mark(version: Version, table: str) -> int | None:
    """Return the highest key recorded for a table, even if its row has since been deleted."""
    return version.notes.get(_KEYS, {}).get(table)


def update_key_high_water_mark(
    draft: Draft, table: str, df: DataFrame, key: str
) -> None:
    """Advance the high-water mark so that the keys in ``df`` are never reused in ``table``."""
    high_water_mark = F.greatest(
        F.max(key), F.lit(get_key_high_water_mark(draft, table))
    )
    draft.notes.setdefault(_KEYS, {})[table] = df.agg(high_water_mark).first()[0]
