"""Jobs for customers, account balances and transfers."""

from tablewright.plans.accounts.customers import (
    balance_compound_schedule,
    customer_directory,
)
from tablewright.plans.accounts.transfers import (
    account_closing_balances,
    transfer_ledger_replay,
    transfer_net_settlement,
)

__all__ = [
    "account_closing_balances",
    "balance_compound_schedule",
    "customer_directory",
    "transfer_ledger_replay",
    "transfer_net_settlement",
]
