"""Apply transfers between accounts, either by netting or by replaying them strictly in order.

``accounts`` has a unique ``account_id`` and ``opening_cents``. ``transfers`` has a unique ``transfer_id``
(the processing order), ``from_account``, ``to_account`` and ``amount_cents``.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import first_matching_label, is_true, alias_columns
from tablewright.operators.aggregates import aggregate_by_key
from tablewright.operators.components import find_component_roots
from tablewright.operators.joins import union_all, with_child_summary, with_parent_flag
from tablewright.operators.windows import SlicedWindow, running_sum, with_row_number
from tablewright.session import shuffle_partitions
from tablewright.sources.scratch import stage, stage_and_measure

TRANSFER_COLUMNS = ("transfer_id", "from_account", "to_account", "amount_cents")
# Maximum accounts tracked in a task's state. Resetting the state only defers some decisions to the next pass.
REMEMBERED_ACCOUNTS = 2**20
# An account with more counterparties than this in undecided transfers is a hub, and is excluded when linking chains.
HUB_PARTNERS = 8
# Maximum transfers in a connected component that one task processes. Larger ones are split into at most PERIODS periods.
GROUP_TRANSFERS = 2**21
PERIODS = 16

Partitioner = Callable[[DataFrame], DataFrame]


def validate_transfers(transfers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add the sender's ``opening_cents`` and a ``refusal`` reason, which is null for valid transfers."""
    joined = transfers.join(
        accounts.withColumnRenamed("account_id", "from_account"), "from_account", "left"
    )
    joined = with_parent_flag(
        joined, "to_account", accounts.select("account_id"), "_has_receiver"
    )
    rejection_rules = {
        "amount_not_positive": ~is_true(F.col("amount_cents") > 0),
        "unknown_sender": F.isnull("opening_cents"),
        "unknown_receiver": ~F.col("_has_receiver"),
        "same_account": F.col("from_account") == F.col("to_account"),
    }
    return joined.select(
        *transfers.columns,
        "opening_cents",
        first_matching_label(rejection_rules).alias("refusal"),
    )


def _to_ledger_entries(transfers: DataFrame) -> DataFrame:
    """Explode each transfer into a debit and a credit entry, with ``account_id`` and signed ``cents``."""
    debit = F.struct(
        *alias_columns(account_id="from_account", cents=-F.col("amount_cents"))
    )
    credit = F.struct(*alias_columns(account_id="to_account", cents="amount_cents"))
    return transfers.select("*", F.inline(F.array(debit, credit)))


def with_proposed_balances(accounts: DataFrame, transfers: DataFrame) -> DataFrame:
    """Add each account's ``debit_cents``, ``credit_cents`` and resulting balance, ``proposed_cents``."""
    cents, zero = F.col("cents"), F.lit(0)
    totals = with_child_summary(
        accounts,
        _to_ledger_entries(transfers),
        "account_id",
        zero=["debit_cents", "credit_cents"],
        debit_cents=F.sum(F.greatest(-cents, zero)),
        credit_cents=F.sum(F.greatest(cents, zero)),
    )
    return totals.withColumn(
        "proposed_cents",
        F.col("opening_cents") - F.col("debit_cents") + F.col("credit_cents"),
    )


def _bound_balances(pending: DataFrame, account_window: SlicedWindow) -> DataFrame:
    """Return undecided transfers with lower (``least``) and upper (``most``) bounds on the sender's prior balance.

    ``funds`` is the sender's balance from decided transfers only. The committed rows of ``pending``
    are applied to it here and are not needed afterwards.
    """
    cents = F.col("cents")
    is_undecided = F.isnull("committed")
    running_totals = account_window.running(
        account_window.sliced(_to_ledger_entries(pending)),
        before=True,
        settled=running_sum(F.when(F.col("committed"), cents)),
        may_lose=running_sum(F.when(is_undecided & (cents < 0), cents)),
        may_gain=running_sum(F.when(is_undecided & (cents > 0), cents)),
    )
    funds = F.col("funds") + F.zeroifnull("settled")
    return running_totals.filter(is_undecided & (cents < 0)).withColumns(
        {
            "funds": funds,
            "least": funds + F.zeroifnull("may_lose"),
            "most": funds + F.zeroifnull("may_gain"),
        }
    )


def _make_transfer_resolver(
    max_tracked_accounts: int,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build the ``mapInArrow`` function. It is nested so it pickles by value and executors need not import this package."""

    def resolve_partition(batches):
        min_increase = defaultdict(int)
        max_decrease = defaultdict(int)
        for batch in batches:
            input_columns = (
                "from_account",
                "to_account",
                "amount_cents",
                "least",
                "most",
            )
            decisions = []
            for sender, receiver, amount, min_balance, max_balance in zip(
                *(batch[name].to_numpy().tolist() for name in input_columns)
            ):
                if len(min_increase) + len(max_decrease) > 2 * max_tracked_accounts:
                    min_increase = defaultdict(int)
                    max_decrease = defaultdict(int)
                if min_balance + min_increase[sender] >= amount:
                    decisions.append(True)
                    max_decrease[sender] += amount
                    min_increase[receiver] += amount
                elif max_balance - max_decrease[sender] < amount:
                    decisions.append(False)
                    min_increase[sender] += amount
                    max_decrease[receiver] += amount
                else:
                    decisions.append(None)
            yield batch.append_column("committed", pa.array(decisions, pa.bool_()))

    return resolve_partition


def _decide(bounded: DataFrame) -> DataFrame:
    """Decide transfers whose balance bounds are conclusive. Each decision tightens later bounds in its partition."""
    input_df = bounded.select(
        *TRANSFER_COLUMNS, "opening_cents", "funds", "least", "most"
    )
    schema = input_df.withColumn("committed", F.lit(None).cast("boolean")).schema
    evaluated = input_df.sortWithinPartitions("transfer_id").mapInArrow(
        _make_transfer_resolver(REMEMBERED_ACCOUNTS), schema
    )
    return evaluated.drop("least", "most")


class _ReplayState:
    """Replay progress: ``decided`` holds the transfers decided so far and ``left`` counts the remainder."""

    def __init__(self, undecided: DataFrame, account_window: SlicedWindow):
        self._pending = undecided
        self._by_account = account_window
        self.decided: list[DataFrame] = []
        self.left = math.inf

    def undecided(self) -> DataFrame:
        """Return the transfers that have not yet been committed or rejected."""
        return self._pending.filter(F.isnull("committed"))

    def bounded(self) -> DataFrame:
        """Return undecided transfers with ``funds`` and balance bounds reflecting all decisions so far."""
        return _bound_balances(self._pending, self._by_account)

    def repeat(self, partitioner: Partitioner, share: float, passes: int = 1) -> None:
        """Run decision passes using ``partitioner`` until no transfers remain or progress stalls.

        Progress stalls when the last ``passes`` passes together decide less than ``share`` of the remaining transfers.
        """
        remaining_counts = [self.left]
        while self.left and (
            len(remaining_counts) <= passes
            or self.left <= (1 - share) * remaining_counts[-1 - passes]
        ):
            is_undecided = F.isnull("committed")
            evaluated, counts = stage_and_measure(
                _decide(partitioner(self.bounded())), left=F.count_if(is_undecided)
            )
            self.decided.append(evaluated.filter(~is_undecided))
            self._pending, self.left = (
                evaluated.filter(is_undecided | F.col("committed")),
                counts["left"],
            )
            remaining_counts.append(self.left)


def _build_dependency_edges(undecided: DataFrame) -> DataFrame:
    """Build an edge between sender and receiver wherever the receiver has a later outgoing transfer."""
    last_outgoing = aggregate_by_key(
        undecided, "from_account", last=F.max("transfer_id")
    ).toDF("to_account", "last")
    dependencies = undecided.join(last_outgoing, "to_account").filter(
        "transfer_id < last"
    )
    endpoints = alias_columns(
        node=F.greatest("from_account", "to_account"),
        other=F.least("from_account", "to_account"),
    )
    return stage(dependencies.select(*endpoints).distinct())


def _drop_hub_edges(edges: DataFrame) -> DataFrame:
    degrees = (
        edges.select(F.explode(F.array("node", "other")).alias("account"))
        .groupBy("account")
        .count()
    )
    hubs = stage(degrees.filter(F.col("count") > HUB_PARTNERS).select("account"))
    return stage(
        edges.join(hubs.toDF("node"), "node", "left_anti").join(
            hubs.toDF("other"), "other", "left_anti"
        )
    )


def _make_component_partitioner(
    undecided: DataFrame, edges: DataFrame, account_window: SlicedWindow
) -> Partitioner:
    """Build a partitioner that co-locates the senders of each connected component that fits in one task.

    All other senders are partitioned by their window slices.
    """
    roots = find_component_roots(edges)
    members = roots.union(roots.select("root", "root").distinct()).toDF(
        "from_account", "group"
    )
    component_sizes = aggregate_by_key(
        undecided.join(members, "from_account"), "group", transfers=F.count("*")
    )
    small_components = stage(
        members.join(
            component_sizes.filter(F.col("transfers") <= GROUP_TRANSFERS),
            "group",
            "left_semi",
        )
    )
    partition_key = F.coalesce("group", F.xxhash64(account_window.slice_column))
    num_partitions = shuffle_partitions(edges.sparkSession)
    return lambda df: df.join(small_components, "from_account", "left").repartition(
        num_partitions, partition_key
    )


def _resolve_transfers(undecided: DataFrame, account_window: SlicedWindow) -> DataFrame:
    """Decide every transfer, falling back to the next partitioning strategy whenever progress stalls."""
    state = _ReplayState(undecided, account_window)
    state.repeat(lambda df: df, share=1 / 2)
    if state.left:
        chain_edges = _drop_hub_edges(_build_dependency_edges(state.undecided()))
        state.repeat(
            _make_component_partitioner(state.undecided(), chain_edges, account_window),
            share=1 / 8,
            passes=2,
        )
    if state.left:
        state.repeat(
            _make_component_partitioner(
                state.undecided(),
                _build_dependency_edges(state.undecided()),
                account_window,
            ),
            share=1 / 2,
        )
    if state.left:
        state.decided += _decide_by_period(
            stage(state.bounded().select(undecided.columns)), state.left, account_window
        )
    return union_all(state.decided)


def _decide_by_period(
    undecided: DataFrame, count: int, account_window: SlicedWindow
) -> Iterator[DataFrame]:
    """Yield decided transfers one period at a time. Shorter periods have smaller connected components."""
    numbered = stage(with_row_number(undecided, "turn", ["transfer_id"]))
    period_size = math.ceil(count / min(math.ceil(count / GROUP_TRANSFERS), PERIODS))
    balance_deltas = (
        _to_ledger_entries(undecided).select("account_id", "cents").limit(0)
    )
    for start in range(0, count, period_size):
        period = numbered.filter(F.col("turn").between(start + 1, start + period_size))
        joined = period.join(
            balance_deltas.withColumnRenamed("account_id", "from_account"),
            "from_account",
            "left",
        )
        period = stage(
            joined.withColumn("funds", F.col("funds") + F.zeroifnull("cents")).select(
                undecided.columns
            )
        )
        if period_size > GROUP_TRANSFERS:
            decided = stage(_resolve_transfers(period, account_window))
        else:
            state = _ReplayState(period, account_window)
            state.repeat(lambda df: df.repartition(1), share=0)
            decided = union_all(state.decided)
        entries = balance_deltas.union(
            _to_ledger_entries(decided.filter("committed")).select(
                balance_deltas.columns
            )
        )
        balance_deltas = stage(
            entries.groupBy("account_id").agg(F.sum("cents").alias("cents"))
        )
        yield decided


def replay_transfers(transfers: DataFrame) -> DataFrame:
    """Replay valid transfers in order, rejecting those that exceed the sender's balance at that point.

    Takes the staged, valid rows of ``validate_transfers`` and returns them with ``committed`` and
    ``sender_cents``, the sender's balance after the transfer.

    A transfer must commit if the lower bound on its sender's balance covers it, and must fail if the upper
    bound does not. Each pass decides these transfers for all senders in parallel, slicing high-volume senders,
    and defers the rest to the next pass. If a pass fails to halve the remainder, what is left consists of
    dependency chains, and each is processed to its end by one task. Chains connected only through a hub run in
    parallel, one level at a time, alternating with the hub. A component that stays connected and is too large
    for one task is split into periods, each starting from the previous period's closing balances.
    """
    account_window = SlicedWindow.fit(
        _to_ledger_entries(transfers), ["transfer_id"], ["account_id"]
    )
    initial_columns = alias_columns(
        funds="opening_cents", committed=F.lit(None).cast("boolean")
    )
    decided = _resolve_transfers(
        transfers.select(*TRANSFER_COLUMNS, "opening_cents", *initial_columns),
        account_window,
    )

    net_change = running_sum(F.when(F.col("committed"), F.col("cents")).otherwise(0))
    debits = account_window.running(
        _to_ledger_entries(decided), moved=net_change
    ).filter(F.col("cents") < 0)
    balance = F.col("opening_cents") + F.col("moved")
    return debits.select(*TRANSFER_COLUMNS, "committed", balance.alias("sender_cents"))
