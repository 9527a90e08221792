"""Integration tests that run multiple jobs and batches on one database directory. All data is synthetic."""

import re
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tablewright.cli import main
from tablewright.operators.constraints import ConstraintError
from tablewright.operators.merge import update_where
from tablewright.plans import (
    accounts,
    changes,
    departments,
    enrollments,
    events,
    maintenance,
    orders,
    products,
    students,
)
from tablewright.plans.changes.sync import AUDIT_ARCHIVE, AUDIT_LOG, sync_batch
from tablewright.plans.events.load import read_events
from tablewright.plans.students.directory import find_students
from tablewright.sources.layout import compact
from tablewright.sources.store import TableStore
from tablewright.sources.tables import read_table
from tests.support.compare import (
    assert_same_rows,
    read_in_file_order,
    get_query_plan,
    rows_of,
)
from tests.support.tables import write_table, write_tables

NOW = datetime(2025, 9, 1)
ARTS_DEPARTMENT = {"dept_id": 1, "dept_name": "Arts"}


def person(email, **overrides):
    return {
        "first_name": "Ada",
        "last_name": "Bo",
        "email": email,
        "dept_id": 1,
        "gpa": Decimal(3),
    } | overrides


def write_change_batch(data_dir, *statements, first_seq=0):
    """Write a change log containing a single committed transaction to ``data_dir``."""
    numbered_statements = enumerate([*statements, {"op": "COMMIT"}], first_seq)
    rows = [
        {"seq": seq, "txn_id": first_seq, "changed_at": NOW} | statement
        for seq, statement in numbered_statements
    ]
    write_table(data_dir, "student_change", rows)
    return str(data_dir)


def purchase(event_id, user_id):
    return {
        "event_id": event_id,
        "event_type": "purchase",
        "event_time": NOW,
        "payload": f'{{"user_id":{user_id}}}',
    }


def test_reports_and_backups_read_loaded_tables_after_schema_evolution(
    spark, tmp_path, output_dir
):
    rows = [
        person("a", student_id=1),
        person("b", student_id=2, gpa=Decimal(4)),
        person("a", student_id=3),
    ]
    raw_dir = write_tables(tmp_path / "raw", department=[ARTS_DEPARTMENT], student=rows)
    maintenance.university_database_load(spark, raw_dir, output_dir)
    changes.student_status_backfill(spark, raw_dir, output_dir)
    assert_same_rows(
        departments.department_overview(spark, output_dir),
        [(1, "Arts", 2, 3.5, 3.5, "Ada Bo", 4.0)],
    )
    main(
        [
            "backup",
            "--input",
            output_dir,
            "--snapshot",
            str(tmp_path / "snapshot"),
            "student",
        ]
    )
    main(
        [
            "restore",
            "--snapshot",
            str(tmp_path / "snapshot"),
            "--output",
            str(tmp_path / "restored"),
        ]
    )
    restored_df = TableStore(spark, str(tmp_path / "restored")).read("student")
    assert_same_rows(
        restored_df.select("student_id", "status"), [(1, "honor"), (2, "honor")]
    )


def test_tables_published_with_multiple_appends_can_be_attached(
    spark, awkward_dir, output_dir
):
    with TableStore(spark, output_dir).publish() as draft:
        for name in ("department", "student", "shop_customer", "shop_order"):
            df = read_table(spark, awkward_dir, name)
            for is_even in (True, False):
                draft.append(name, df.filter((df[0] % 2 == 0) == is_even))
    expected = rows_of(departments.cross_database_spend(spark, awkward_dir))
    assert_same_rows(departments.cross_database_spend(spark, output_dir), expected)


@pytest.mark.parametrize(
    "job", [changes.student_upsert_by_email, changes.student_insert_ignore]
)
def test_batches_accumulate_and_replay_is_idempotent(spark, tmp_path, output_dir, job):
    first_dir = write_change_batch(tmp_path / "first", person("b", op="INSERT"))
    second_dir = write_change_batch(
        tmp_path / "second", person("c", op="INSERT"), first_seq=2
    )
    write_table(
        first_dir, "student", [person("a", student_id=1, birth_date="2004-02-29")]
    )
    for batch_dir in (first_dir, second_dir, first_dir):
        merged_df = job(spark, batch_dir, output_dir)
    store = TableStore(spark, output_dir)
    assert_same_rows(
        merged_df.select("student_id", "email"), [(1, "a"), (2, "b"), (3, "c")]
    )
    assert (
        store.latest_number() == 2
        and store.read("student").filter("birth_date = '2004-02-29'").count() == 1
    )


def test_successive_change_logs_append_to_audit_log_without_reusing_deleted_keys(
    spark, tmp_path, output_dir
):
    first_dir = write_change_batch(
        tmp_path / "first", {"op": "DELETE", "student_id": 7}
    )
    write_tables(
        first_dir,
        department=[ARTS_DEPARTMENT],
        student=[person("a", student_id=1), person("b", student_id=7)],
    )
    maintenance.university_database_load(spark, first_dir, output_dir)
    changes.student_change_apply(spark, first_dir, output_dir)
    second_dir = write_change_batch(
        tmp_path / "second", person("b", op="INSERT"), first_seq=2
    )
    for _ in range(2):
        students_df = changes.student_change_apply_strict(spark, second_dir, output_dir)
    assert_same_rows(students_df.select("student_id", "email"), [(1, "a"), (8, "b")])
    changes.student_audit_log(spark, first_dir, output_dir)
    recent_entries_df = changes.recent_audit_entries(spark, output_dir).select(
        "log_id", "action", "record_id"
    )
    assert rows_of(recent_entries_df) == [(2, "INSERT", 8), (1, "DELETE", 7)]


def test_order_intake_after_purge_preserves_columns_and_creates_no_duplicates(
    spark, tmp_path, output_dir
):
    raw_dir = write_tables(
        tmp_path / "raw",
        shop_customer=[person("a", customer_id=5)],
        shop_order=[
            {"order_id": 1, "customer_id": 5},
            {"order_id": 2, "customer_id": 5, "status": "cancelled"},
        ],
        event_store=[purchase(10, 5), purchase(11, 5), purchase(12, "null")],
    )
    store = TableStore(spark, output_dir)
    maintenance.shop_database_load(spark, raw_dir, output_dir)
    orders.order_intake_append(spark, raw_dir, output_dir)
    is_max_order_id = F.col("order_id") == 4
    store.replace(
        "shop_order",
        update_where(
            store.read("shop_order"), is_max_order_id, status=F.lit("cancelled")
        ),
    )
    orders.cancelled_order_purge(spark, raw_dir, output_dir)
    write_table(raw_dir, "event_store", [purchase(13, 5)])
    orders.order_intake_append(spark, raw_dir, output_dir)
    assert_same_rows(
        store.read("shop_order").select("order_id", "source_event_id"),
        [(1, None), (3, 10), (5, 13)],
    )
    assert_same_rows(
        store.read("purchase_quarantine").select("source_event_id", "refusal"),
        [(12, "missing_customer")],
    )


def test_product_updates_apply_cumulatively_to_loaded_table(
    spark, tmp_path, output_dir
):
    laptop = {"product_name": "Slate", "category": "Laptop", "specs": "{}"}
    rows = [
        laptop | {"product_id": 1, "price_cents": 1000},
        laptop | {"product_id": 2, "price_cents": 0},
    ]
    raw_dir = write_tables(tmp_path / "raw", shop_product=rows)
    maintenance.shop_database_load(spark, raw_dir, output_dir)
    for update_id in ("spring", "spring", "autumn"):
        products.product_price_stock_update(spark, raw_dir, output_dir, update_id)
    products.catalog_spec_edits(spark, raw_dir, output_dir)
    stored_df = read_table(spark, output_dir, "shop_product").select(
        "price_cents", "specs"
    )
    assert_same_rows(stored_df, [(1210, '{"ram":64,"warranty":"3 years"}')])


def test_price_update_rewrites_only_affected_file(spark, tmp_path, output_dir):
    rows = [
        {"product_id": key, "price_cents": 100, "is_active": True} for key in range(40)
    ]
    raw_dir = write_tables(
        tmp_path / "raw", shop_product=[rows[0] | {"category": "Laptop"}, *rows[1:]]
    )
    store = TableStore(spark, output_dir)
    files = store.replace(
        "shop_product", read_table(spark, raw_dir, "shop_product").repartition(4)
    ).inputFiles()
    result_df = products.product_price_stock_update(spark, raw_dir, output_dir)
    assert_same_rows(
        result_df.select("price_cents", "stock_refused"),
        [(110, False)] + [(100, False)] * 39,
    )
    assert len(set(files) - set(store.read("shop_product").inputFiles())) == 1


def test_transfer_batches_carry_balances_forward(spark, tmp_path, output_dir):
    customers = [
        {"customer_id": 1, "balance_cents": 10},
        {"customer_id": 2, "balance_cents": 0},
    ]
    for batch_id, (key, amount) in enumerate([(1, 7), (2, 7), (3, 3), (1, 7)]):
        transfer = {
            "transfer_id": key,
            "from_account": 1,
            "to_account": 2,
            "amount_cents": amount,
        }
        batch_dir = write_tables(
            tmp_path / str(batch_id),
            shop_customer=customers,
            account_transfer=[transfer],
        )
        outcomes_df = accounts.transfer_ledger_replay(spark, batch_dir, output_dir)
    assert_same_rows(
        outcomes_df, [(1, "committed", 3), (2, "overdraft", 3), (3, "committed", 0)]
    )
    assert_same_rows(
        accounts.account_closing_balances(spark, output_dir),
        [(1, 3, 3, 0, 0), (2, 7, 0, 3, 10)],
    )


def test_sync_continues_id_sequence_when_audit_log_is_empty(
    spark, tmp_path, output_dir
):
    raw_dir = write_tables(
        write_change_batch(
            tmp_path / "raw",
            person("a", op="INSERT"),
            person("a", op="INSERT", gpa=None),
        )
    )
    store = TableStore(spark, output_dir)
    log_df = read_table(spark, raw_dir, "student_change")
    store.replace("student", read_table(spark, raw_dir, "student"))
    for batch_id, condition in (
        (1, "seq = 0"),
        (2, "false"),
        (3, "seq = 1"),
        (1, "seq = 0"),
    ):
        current = sync_batch(store, log_df.filter(condition), batch_id)
    assert_same_rows(
        current.read(AUDIT_ARCHIVE), [(1, 1, 0, 1, "INSERT", None, Decimal(3))]
    )
    assert_same_rows(
        current.read(AUDIT_LOG), [(2, 3, 1, 1, "UPDATE", Decimal(3), None)]
    )


def test_event_compaction_preserves_partition_pruning_and_requires_no_reload(
    spark, awkward_dir, output_dir
):
    expected = rows_of(events.page_view_report(spark, awkward_dir, output_dir))
    store = TableStore(spark, output_dir)
    loaded_events = rows_of(read_events(store))
    main(["compact", "--store", output_dir, "event"])
    assert_same_rows(read_events(store), loaded_events)
    for report_df in events.page_view_report(
        spark, output_dir
    ), events.page_view_report(spark, awkward_dir, output_dir):
        assert re.search(r"PartitionFilters: .*page_view", get_query_plan(report_df))
        assert_same_rows(report_df, expected)
    assert store.latest_number() == 2


def test_compaction_preserves_sort_order_and_lookup_partition_pruning(
    spark, sample_dir, output_dir
):
    students.student_ranking_table(spark, sample_dir, output_dir)
    expected = rows_of(students.student_stored_lookups(spark, sample_dir, output_dir))
    store = TableStore(spark, output_dir)
    with store.publish() as draft:
        for name in ("student_ranking", "student_by_last_name"):
            compact(
                draft, name, draft.read(name), draft.folders(name), target_bytes=40_000
            )
    ranking_df = store.read("student_ranking")
    assert len(ranking_df.inputFiles()) > 1
    assert read_in_file_order(ranking_df, "rank_num") == [
        (i + 1,) for i in range(ranking_df.count())
    ]
    assert_same_rows(students.student_stored_lookups(spark, output_dir), expected)
    plan = get_query_plan(find_students(store, "last_name", "Kr", as_prefix=True))
    assert (
        re.search(r"PartitionFilters: .* = k\)", plan)
        and "StringStartsWith(folded,kr)" in plan
    )


@pytest.mark.parametrize(
    "job",
    [
        changes.student_change_apply,
        enrollments.enrollment_duplicate_guard,
        enrollments.enrollment_atomic_registration,
    ],
)
def test_atomic_batch_writes_nothing_on_constraint_violation(
    spark, awkward_dir, empty_dir, output_dir, job
):
    with pytest.raises(ConstraintError):
        job(spark, awkward_dir, output_dir, all_or_nothing=True)
    assert not Path(output_dir).exists()
    assert job(spark, empty_dir, output_dir, all_or_nothing=True).isEmpty()


def test_net_settlement_carries_balances_forward_and_is_idempotent(
    spark, tmp_path, output_dir
):
    customers = [
        {"customer_id": 1, "balance_cents": 100},
        {"customer_id": 2, "balance_cents": 0},
    ]
    fields = ["transfer_id", "from_account", "to_account", "amount_cents"]

    def settle_and_get_balances(run_name, *transfers):
        transfer_rows = [dict(zip(fields, transfer)) for transfer in transfers]
        (tmp_path / run_name).mkdir()
        data_dir = write_tables(
            tmp_path / run_name, shop_customer=customers, account_transfer=transfer_rows
        )
        settlement_df = accounts.transfer_net_settlement(spark, data_dir, output_dir)
        return [
            row.closing_cents
            for row in settlement_df.orderBy("batch", "account_id").collect()
        ]

    outbound = (1, 1, 2, 60)
    inbound = (2, 2, 1, 50)
    next_outbound = (3, 1, 2, 30)
    assert settle_and_get_balances("monday", outbound, inbound) == [90, 10, 40, 60]
    assert settle_and_get_balances("rerun", inbound, outbound, outbound) == [
        90,
        10,
        40,
        60,
    ]
    assert settle_and_get_balances("tuesday", outbound, inbound, next_outbound) == [
        60,
        40,
        60,
        40,
    ]
    assert settle_and_get_balances("overdrawing", (4, 1, 2, 90), (5, 2, 1, 5)) == [
        60,
        40,
        65,
        35,
    ]
    assert settle_and_get_balances("corrected", (5, 2, 1, 5)) == [65, 35, 65, 35]


def test_net_settlement_quarantine_accumulates_without_duplicates(
    spark, tmp_path, output_dir
):
    for day, keys in enumerate([[1], [2], [1, 2, 3]]):
        data_dir = write_tables(
            tmp_path / str(day), account_transfer=[{"transfer_id": key} for key in keys]
        )
        accounts.transfer_net_settlement(spark, data_dir, output_dir)
    quarantine_df = TableStore(spark, output_dir).read("netted_transfer_quarantine")
    assert_same_rows(quarantine_df.select("transfer_id"), [(1,), (2,), (3,)])
