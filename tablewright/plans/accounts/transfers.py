"""Idempotent transfer settlement jobs. A rerun never applies a transfer twice."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.columns import first_matching_label, alias_columns
from tablewright.operators.joins import join_null_safe, union_with_label, union_all
from tablewright.operators.ledger import (
    TRANSFER_COLUMNS,
    with_proposed_balances,
    replay_transfers,
    validate_transfers,
)
from tablewright.session import for_each_concurrently
from tablewright.sources.history import apply_once
from tablewright.sources.scratch import stage, stage_and_measure
from tablewright.sources.store import Draft, TableStore, Version
from tablewright.sources.tables import read_current, read_table


def _accounts(customers: DataFrame) -> DataFrame:
    return customers.select(
        *alias_columns(account_id="customer_id", opening_cents="balance_cents")
    ).dropna()


def _carry_forward_balances(
    accounts: DataFrame, version: Version, table: str
) -> DataFrame:
    """Use the previous batch's closing balances in ``table`` as opening balances, where available."""
    if table not in version.table_names:
        return accounts
    prior_balances = version.read(table).select(
        "account_id", F.col("closing_cents").alias("opening_cents")
    )
    return prior_balances.unionByName(
        accounts.join(prior_balances, "account_id", "left_anti")
    )


def _read_transfer_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "account_transfer").select(*TRANSFER_COLUMNS)


def settle_batch(
    draft: Draft, name: str, accounts: DataFrame, transfers: DataFrame
) -> DataFrame:
    """Overwrite ``balance_<name>`` and append the transfers to ``settled_<name>``, unless they overdraw an account.

    Returns every account with the batch's proposed effect and its actual closing balance.
    """
    is_overdrawn = (F.col("proposed_cents") < 0) & (F.col("debit_cents") > 0)
    proposed, counts = stage_and_measure(
        with_proposed_balances(accounts, transfers).withColumn(
            "overdrawn", is_overdrawn
        ),
        overdrawn=F.count_if("overdrawn"),
    )
    if counts["overdrawn"]:
        return proposed.withColumn("closing_cents", F.col("opening_cents"))
    settled = proposed.withColumn("closing_cents", F.col("proposed_cents"))
    draft.replace(f"balance_{name}", settled.select("account_id", "closing_cents"))
    draft.append(f"settled_{name}", transfers.select(*TRANSFER_COLUMNS))
    return settled


def _filter_funded_transfers(accounts: DataFrame, transfers: DataFrame) -> DataFrame:
    """Keep transfers from senders whose opening balance covers their total outgoing amount."""
    debits = transfers.groupBy(F.col("from_account").alias("account_id")).agg(
        F.sum("amount_cents").alias("sent_cents")
    )
    underfunded = debits.join(accounts, "account_id").filter(
        "sent_cents > opening_cents"
    )
    return transfers.join(
        stage(underfunded.select(F.col("account_id").alias("from_account"))),
        "from_account",
        "left_anti",
    )


def transfer_net_settlement(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Net-settle two batches, each atomically, and return their effect on every account.

    Batch 'all' contains every valid transfer; 'covered' only those whose sender can fund all outgoing transfers
    without incoming funds. Invalid transfers are appended to ``netted_transfer_quarantine`` without duplicates.

    On later runs with the same ``output_dir``, each batch continues from its own balances, skips transfers it
    has already settled, and retries rejected transfers that are resubmitted. Input identical to an earlier
    run is a no-op that returns the latest settlement.
    """
    requests = _read_transfer_requests(spark, data_dir)

    def write_settlement(draft: Draft) -> None:
        accounts = _accounts(read_current(draft, data_dir, "shop_customer"))
        balances = {
            name: _carry_forward_balances(accounts, draft, f"balance_{name}")
            for name in ("all", "covered")
        }
        unrecorded = validated = stage(
            validate_transfers(requests.distinct(), accounts)
        )
        if "netted_transfer" in draft.table_names:
            recorded = draft.read_with_quarantine("netted_transfer")
            unrecorded = join_null_safe(
                validated, recorded, ["transfer_id", "refusal"], "left_anti"
            )
        draft.route("netted_transfer", unrecorded, "refusal", append=True)

        def settle(name: str) -> DataFrame:
            pending = validated.filter(F.isnull("refusal"))
            if f"settled_{name}" in draft.table_names:
                pending = pending.join(
                    draft.read(f"settled_{name}"), "transfer_id", "left_anti"
                )
            return settle_batch(
                draft,
                name,
                balances[name],
                (
                    _filter_funded_transfers(balances[name], pending)
                    if name == "covered"
                    else pending
                ),
            )

        draft.replace(
            "settlement",
            union_with_label("batch", for_each_concurrently(spark, balances, settle)),
        )

    return apply_once(
        TableStore(spark, output_dir),
        "settlement",
        "netting",
        requests,
        write_settlement,
    ).read("settlement")


def _publish_ledger(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> Version:
    """Atomically publish the committed ``transfer`` rows, the quarantined rows and each account's ``balance``."""
    batch = _read_transfer_requests(spark, data_dir)

    def write_ledger(draft: Draft) -> None:
        accounts = _carry_forward_balances(
            _accounts(read_current(draft, data_dir, "shop_customer")), draft, "balance"
        )
        new_transfers = batch.distinct()
        if is_incremental := "balance" in draft.table_names:
            new_transfers = new_transfers.join(
                draft.read_with_quarantine("transfer"), "transfer_id", "left_anti"
            )
        requests = stage(validate_transfers(new_transfers, accounts))
        replayed = replay_transfers(requests.filter(F.isnull("refusal")))
        replayed = replayed.withColumn(
            "refusal", F.when(~F.col("committed"), "overdraft")
        ).drop("committed")
        invalid = requests.filter(F.isnotnull("refusal")).drop("opening_cents")
        committed = draft.route(
            "transfer", union_all([replayed, invalid]), "refusal", append=is_incremental
        )
        draft.replace(
            "balance",
            with_proposed_balances(accounts, committed).withColumnRenamed(
                "proposed_cents", "closing_cents"
            ),
        )

    return apply_once(
        TableStore(spark, output_dir), "balance", "ledger", batch, write_ledger
    )


def transfer_ledger_replay(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay transfers in order, rejecting any whose sender has insufficient funds at that point.

    Publishes committed transfers, quarantined transfers and closing balances, and returns each transfer's outcome.
    Later batches with the same ``output_dir`` start from those balances and append to those transfers.
    """
    transfers = _publish_ledger(spark, data_dir, output_dir).read_with_quarantine(
        "transfer"
    )
    outcomes = {
        "committed": F.isnull("refusal"),
        "overdraft": F.col("refusal") == "overdraft",
    }
    return transfers.select(
        "transfer_id",
        first_matching_label(outcomes, otherwise="invalid").alias("outcome"),
        "sender_cents",
    )


def account_closing_balances(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay transfers in order and return each account's opening balance, debits, credits and closing balance.

    If ``data_dir`` is the output directory of an earlier run, the stored balances are returned without a replay.
    """
    if (store := TableStore(spark, data_dir)).has("balance"):
        return store.read("balance")
    return _publish_ledger(spark, data_dir, output_dir).read("balance")
