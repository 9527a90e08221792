"""Load a database from raw tables, enforcing its constraints."""

from __future__ import annotations

from collections.abc import Mapping
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.database import declare_constraints
from tablewright.functions.columns import alias_columns
from tablewright.operators.constraints import (
    Constraints,
    find_duplicate_keys,
    with_constraint_violation,
)
from tablewright.operators.joins import union_with_label
from tablewright.plans import shop, university
from tablewright.session import for_each_concurrently, started_for_each
from tablewright.sources.history import reset_applied_history
from tablewright.sources.scratch import stage
from tablewright.sources.store import TableStore
from tablewright.sources.tables import AT_LEAST_ONCE_TABLES, read_tables


def load_database(
    store: TableStore,
    raw: Mapping[str, DataFrame],
    constraints: Mapping[str, Constraints],
) -> DataFrame:
    """Publish every table's valid and quarantined rows as a single version that replaces the previous one.

    Parent tables load before their children, so a row whose parent was rejected is rejected too. The constraints are
    stored with the tables and enforced on later loads and edits. Returns the count and id range of the written rows
    per table and outcome.
    """
    loaded: dict[str, DataFrame] = {}
    sorter = TopologicalSorter(
        {
            name: [fk.parent for fk in rules.foreign_keys]
            for name, rules in constraints.items()
        }
    )
    sorter.prepare()
    key_checks = started_for_each(
        store.spark,
        constraints,
        lambda name: find_duplicate_keys(raw[name], constraints[name]),
    )
    with key_checks as duplicates, store.publish() as draft:

        def load_table(name: str) -> DataFrame:
            reset_applied_history(draft, name)
            checked = with_constraint_violation(
                raw[name], constraints[name], loaded, repeats=duplicates[name].result()
            )
            valid_rows = draft.route(
                name, checked, "broken_rule", row_count=raw[name].count()
            )
            declare_constraints(draft, name, constraints[name])
            return valid_rows

        while ready := sorter.get_ready():
            loaded.update(for_each_concurrently(store.spark, ready, load_table))
            sorter.done(*ready)

    outcome = F.coalesce("broken_rule", F.lit("loaded"))
    row_outcomes = {
        name: draft.read_with_quarantine(name).select(
            *alias_columns(outcome=outcome, row_id=rules.primary_key)
        )
        for name, rules in constraints.items()
    }
    aggregates = alias_columns(
        row_count=F.count("*"), min_id=F.min("row_id"), max_id=F.max("row_id")
    )
    return (
        union_with_label("table_name", row_outcomes)
        .groupBy("table_name", "outcome")
        .agg(*aggregates)
    )


def university_database_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the university database from raw tables, quarantining rows that violate a constraint."""
    raw = read_tables(spark, data_dir, university.CONSTRAINTS)
    return load_database(TableStore(spark, output_dir), raw, university.CONSTRAINTS)


def shop_database_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the shop database from raw tables, quarantining rows that violate a constraint."""
    raw = read_tables(spark, data_dir, shop.CONSTRAINTS)
    deduplicated = {
        name: stage(df.distinct()) if name in AT_LEAST_ONCE_TABLES else df
        for name, df in raw.items()
    }
    return load_database(TableStore(spark, output_dir), deduplicated, shop.CONSTRAINTS)
