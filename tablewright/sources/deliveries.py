"""Incremental log ingestion that handles late data, redelivery and transactions that span batches.

Each log consumer maintains tracking tables alongside its target table, named ``<table>_<job>_<suffix>``. They are
published in the same version as its changes, so a failure at any point neither loses nor duplicates a row.

``received``  the ``seq`` ranges ingested so far
``open``      statements in transactions that are still open
``undone``    statements rolled back to a savepoint, which a late-arriving savepoint could still reinstate
``marks``     commits, rollbacks and savepoints, used to resolve the outcome of late-arriving statements
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.operators.joins import union_all
from tablewright.operators.ranges import (
    RANGE_SCHEMA,
    get_block_id,
    find_numbers_in_ranges,
    merge_into_ranges,
)
from tablewright.operators.transactions import (
    CONTROL_OPERATIONS,
    with_transaction_outcome,
)
from tablewright.session import run_concurrently
from tablewright.sources.history import register_tracking_table
from tablewright.sources.layout import compact_small_writes
from tablewright.sources.rewrites import make_semi_join_filter, write_change
from tablewright.sources.scratch import (
    release_staged,
    stage,
    stage_and_count,
    stage_and_measure,
)
from tablewright.sources.store import Draft, TableStore, Version

# Maximum number of folders per tracking table, regardless of how many batches arrive.
MAX_WRITE_FOLDERS = 16
_PENDING_OUTCOMES = ("open", "undone")


class Delivery:
    """A log batch, deduplicated against everything that ``job`` has already ingested into ``table``.

    ``rows`` holds the rows with an unseen ``seq``, however late they arrive. Duplicates within the batch are kept.
    """

    def __init__(self, version: Version, table: str, job: str, log: DataFrame):
        self._stored = version
        self._table = table
        self._job = job
        self._staged: list[DataFrame] = []
        self.is_first = self._name("received") not in version.table_names
        self.rows = log
        if not self.is_first:
            seen_df, count = stage_and_count(
                find_numbers_in_ranges(
                    version.read(self._name("received")), log.select("seq")
                )
            )
            self._staged.append(seen_df)
            self.rows = (
                log.join(seen_df, "seq", "left_anti").select(log.columns)
                if count
                else log
            )

    @cached_property
    def has_news(self) -> bool:
        """Whether there is anything to publish. Always true for the first batch, even if it is empty."""
        return self.is_first or not self.rows.isEmpty()

    def record(self, draft: Draft) -> None:
        """Record the batch's sequence numbers as received. Only files containing nearby ranges are rewritten."""
        seq_df = self.rows.select("seq")
        name = self._name("received")
        block_filter = make_semi_join_filter(
            "block", seq_df.select(get_block_id("seq").alias("block"))
        )
        write_change(
            draft,
            name,
            draft.empty(RANGE_SCHEMA),
            lambda ranges_df: block_filter(
                ranges_df.withColumn("block", get_block_id("first"))
            ),
            lambda ranges_df: merge_into_ranges(ranges_df, seq_df),
        )
        self._keep(draft, name)

    def __enter__(self):
        return self

    def __exit__(self, *_) -> None:
        release_staged(*self._staged)

    def _name(self, suffix: str) -> str:
        return _tracking_table_name(self._table, self._job, suffix)

    def _keep(self, draft: Draft, name: str) -> None:
        register_tracking_table(draft, self._table, name)
        compact_small_writes(draft, name, MAX_WRITE_FOLDERS)


class TransactionalDelivery(Delivery):
    """A statement log batch whose transactions may begin in earlier batches and end in later ones."""

    @property
    def due(self) -> DataFrame:
        """Statements newly ready to apply: committed and not rolled back, based on all rows received so far."""
        return self._outcomes.filter(F.col("outcome") == "kept").drop(
            "outcome", "_earlier"
        )

    @property
    def waiting_before(self) -> DataFrame:
        """Statements left pending by earlier batches."""
        return (
            self.rows.limit(0)
            if self.is_first
            else read_pending_statements(self._stored, self._table, self._job)
        )

    def record(self, draft: Draft) -> None:
        """Record the rows as received and save state for later batches. Rolled-back transactions' statements are dropped."""
        changed_df = self._outcomes.filter(~F.equal_null("_earlier", "outcome"))
        state_updates = [
            partial(self._carry_over, draft, changed_df, outcome)
            for outcome in _PENDING_OUTCOMES
        ]
        run_concurrently(
            draft.spark,
            partial(super().record, draft),
            partial(self._add_marks, draft),
            *state_updates,
        )

    def _add_marks(self, draft: Draft) -> None:
        control_df = self.rows.filter(F.col("op").isin(*CONTROL_OPERATIONS)).select(
            "seq", "txn_id", "op", "savepoint_name"
        )
        draft.append(self._name("marks"), control_df)
        self._keep(draft, self._name("marks"))

    def _carry_over(self, draft: Draft, changed_df: DataFrame, outcome: str) -> None:
        """Insert statements that now have ``outcome`` and delete those that no longer do, rewriting only their files."""
        inserts_df = changed_df.filter(F.col("outcome") == outcome).drop("_earlier")
        deletes_df = changed_df.filter(F.col("_earlier") == outcome)

        def apply_diff(df: DataFrame) -> DataFrame:
            return union_all([inserts_df, df.join(deletes_df, "seq", "left_anti")])

        write_change(
            draft,
            self._name(outcome),
            inserts_df.limit(0),
            make_semi_join_filter("seq", deletes_df),
            apply_diff,
        )
        self._keep(draft, self._name(outcome))

    @cached_property
    def _outcomes(self) -> DataFrame:
        """Resolve outcomes for the new rows and stored rows of the same transactions. No others can have changed."""
        log = self.rows.withColumn("_earlier", F.lit(None).cast("string"))
        if not self.is_first:
            ids, bounds = stage_and_measure(
                log.select("txn_id").distinct(),
                low=F.min("txn_id"),
                high=F.max("txn_id"),
            )
            pending_df = self.waiting_before.withColumnRenamed("outcome", "_earlier")
            state_df = union_all([pending_df, self._stored.read(self._name("marks"))])
            # The range predicate lets the scan skip files that contain only old transactions.
            in_range_df = state_df.filter(
                F.col("txn_id").between(bounds["low"], bounds["high"])
            )
            log = stage(union_all([log, in_range_df.join(ids, "txn_id", "left_semi")]))
            self._staged += [ids, log]
        self._staged.append(outcomes_df := stage(with_transaction_outcome(log)))
        return outcomes_df


def apply_unseen_to_draft(
    draft: Draft,
    table: str,
    job: str,
    log: DataFrame,
    apply_fn: Callable[[DataFrame], object],
) -> None:
    """Call ``apply_fn`` with the log rows that ``job`` has not yet ingested into ``table``, and record them."""
    with Delivery(draft, table, job, log) as delivery:
        run_concurrently(
            draft.spark, lambda: apply_fn(delivery.rows), lambda: delivery.record(draft)
        )


def apply_unseen(
    store: TableStore,
    table: str,
    job: str,
    log: DataFrame,
    apply_fn: Callable[[Draft, DataFrame], object],
) -> Version:
    """Run ``apply_fn`` on any rows that ``job`` has not yet ingested, publish, and return the latest version."""
    with Delivery(store.version(), table, job, log) as delivery:
        if delivery.has_news:
            with store.publish() as draft:
                run_concurrently(
                    store.spark,
                    lambda: apply_fn(draft, delivery.rows),
                    lambda: delivery.record(draft),
                )
    return store.version()


def read_received_ranges(version: Version, table: str, job: str) -> DataFrame:
    """Read the ``seq`` ranges that a job has ingested into a table. Gaps are rows that have not arrived yet."""
    return version.read(_tracking_table_name(table, job, "received"))


def read_pending_statements(version: Version, table: str, job: str) -> DataFrame:
    """Read a job's pending statements, whose ``outcome`` is 'open' or 'undone'."""
    return union_all(
        version.read(_tracking_table_name(table, job, outcome))
        for outcome in _PENDING_OUTCOMES
    )


def _tracking_table_name(table: str, job: str, suffix: str) -> str:
    return f"{table}_{job}_{suffix}"
