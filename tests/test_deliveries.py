"""Tests for change logs delivered in arbitrary batches with late and duplicate rows. Personal data is synthetic."""

import random
from datetime import datetime
from decimal import Decimal

import pytest

from tablewright import streaming
from tablewright.operators.ranges import (
    BLOCK_BITS,
    RANGE_SCHEMA,
    find_numbers_in_ranges,
    merge_into_ranges,
)
from tablewright.plans import changes, maintenance
from tablewright.plans.changes.catch_up import AUDIT_LOG, apply_delivery
from tablewright.sources.deliveries import read_received_ranges, read_pending_statements
from tablewright.sources.snapshots import back_up_folder, restore
from tablewright.sources.store import TableStore
from tablewright.sources.tables import read_table
from tablewright.streaming.runner import Pace
from tests.support import models
from tests.support.compare import assert_same_rows, rows_of
from tests.support.tables import read_rows, write_table, write_tables

SAMPLE_STUDENT = {
    "student_id": 1,
    "first_name": "Ada",
    "last_name": "Bo",
    "email": "a",
    "gpa": Decimal(3),
    "dept_id": 1,
}
ARTS_DEPARTMENT = {"dept_id": 1, "dept_name": "Arts"}


def row(seq, op, txn_id=1, **overrides):
    return (
        SAMPLE_STUDENT
        | {"seq": seq, "op": op, "txn_id": txn_id, "changed_at": datetime(2025, 9, 1)}
        | overrides
    )


@pytest.fixture
def delivery(tmp_path_factory):
    """Return a function that writes an input directory with one student, one department and the given log rows."""

    def write_delivery(*rows):
        return write_tables(
            tmp_path_factory.mktemp("delivery"),
            student=[SAMPLE_STUDENT],
            department=[ARTS_DEPARTMENT],
            student_change=rows,
        )

    return write_delivery


def test_ranges_contain_exactly_the_added_numbers_and_merge_when_adjacent(spark):
    rng, block_size = random.Random(1), 2**BLOCK_BITS
    candidates = [
        *range(-40, 40),
        *range(block_size - 20, block_size + 20),
        -(2**63),
        2**63 - 2,
        2**63 - 1,
        None,
    ]
    ranges, seen = spark.createDataFrame([], RANGE_SCHEMA), set()
    for _ in range(3):
        sample = rng.choices(candidates, k=90)
        numbers = spark.createDataFrame(
            [(number,) for number in sample], "seq bigint"
        ).coalesce(2)
        assert_same_rows(
            find_numbers_in_ranges(ranges, numbers),
            [(number,) for number in seen.intersection(sample)],
        )
        seen |= set(sample) - {None}
        starts = sorted(
            number
            for number in seen
            if number - 1 not in seen or number % block_size == 0
        )
        ends = sorted(
            number
            for number in seen
            if number + 1 not in seen or (number + 1) % block_size == 0
        )
        merged = rows_of(merge_into_ranges(ranges, numbers))
        assert sorted(merged) == list(zip(starts, ends))
        ranges = spark.createDataFrame(merged, RANGE_SCHEMA).coalesce(2)


def test_random_batches_with_late_and_duplicate_rows_apply_each_statement_once(
    spark, awkward_dir, tmp_path, output_dir
):
    rng = random.Random(2)
    log = models.deduplicate_and_sort(read_rows(awkward_dir, "student_change"))
    boundaries = sorted(rng.sample(range(len(log)), 2))
    batches = [[], [], [], []]
    for offset, entry in enumerate(log):
        arrival_batch = min(
            sum(offset >= boundary for boundary in boundaries)
            + rng.choice([0] * 8 + [1, 2]),
            3,
        )
        for batch_id in {arrival_batch, rng.randint(arrival_batch, 3)}:
            batches[batch_id].append(entry)
    store = TableStore(spark, output_dir)
    store.replace("student", read_table(spark, awkward_dir, "student").repartition(5))
    for batch_id, batch in enumerate(batches):
        write_table(tmp_path / str(batch_id), "student_change", batch)
        apply_delivery(
            store, read_table(spark, str(tmp_path / str(batch_id)), "student_change")
        )
    students = models.read_students(awkward_dir)
    expected = models.replay_deliveries(students, batches)
    assert (
        sum(
            received_run < applied_run
            for *_, received_run, applied_run, _, _ in expected
        )
        > 10
    )
    assert_same_rows(
        [models.decimals_to_floats(*entry) for entry in rows_of(store.read(AUDIT_LOG))],
        expected,
    )
    stored_df = store.read("student")
    assert_same_rows(
        stored_df,
        [tuple(map(student.get, stored_df.columns)) for student in students.values()],
    )


def test_transactions_and_savepoints_span_deliveries(spark, delivery, output_dir):
    def update(seq, gpa, txn_id=1):
        return row(seq, "UPDATE", txn_id, gpa=Decimal(gpa))

    store = TableStore(spark, output_dir)
    savepoint = {"savepoint_name": "s"}
    first = [
        update(1, "3.1"),
        row(2, "SAVEPOINT", **savepoint),
        update(3, "3.3"),
        update(5, "3.5"),
        update(9, "3.9", 2),
    ]
    second = [
        *first[:2],
        row(6, "ROLLBACK_TO", **savepoint),
        row(8, "COMMIT"),
        row(10, "ROLLBACK", 2),
    ]
    # The rollback targets the late-arriving savepoint, so only the update after that savepoint stays rolled back.
    late = [*second, row(4, "SAVEPOINT", **savepoint), row(7, "INSERT", student_id=2)]
    steps = [
        (first, [], [1, 3, 5, 9]),
        (second, [1], [3, 5]),
        (late, [1, 3, 7], [5]),
        (first, [1, 3, 7], [5]),
    ]
    for rows, audited_seqs, pending_seqs in steps:
        students = changes.student_change_apply(spark, delivery(*rows), output_dir)
        assert_same_rows(
            store.read("audit_log").select("log_id", "seq"), enumerate(audited_seqs, 1)
        )
        assert_same_rows(
            read_pending_statements(store.version(), "student", "replay").select("seq"),
            zip(pending_seqs),
        )
    assert_same_rows(students.select("student_id", "gpa"), [(1, 3.3), (2, 3.0)])
    assert (
        rows_of(read_received_ranges(store.version(), "student", "replay")) == [(1, 10)]
        and store.latest_number() == 3
    )


@pytest.mark.parametrize(
    "job, op",
    [
        (changes.student_upsert_by_email, "INSERT"),
        (changes.student_insert_replace, "INSERT"),
        (changes.student_view_write_through, "UPDATE"),
        (changes.student_join_view_update, "UPDATE"),
    ],
)
def test_late_duplicate_is_ignored_and_only_affected_file_is_rewritten(
    spark, delivery, output_dir, job, op
):
    store, (old, new) = TableStore(spark, output_dir), (
        row(seq, op, first_name=f"Name {seq}") for seq in (1, 2)
    )
    input_dir = delivery(old, new)
    write_table(
        input_dir,
        "student",
        [
            SAMPLE_STUDENT | {"student_id": key, "email": str(key)}
            for key in range(2, 41)
        ],
    )
    original_files = store.replace(
        "student", read_table(spark, input_dir, "student").repartition(4)
    ).inputFiles()
    job(spark, input_dir, output_dir)
    result = job(spark, delivery(old, row(3, "COMMIT")), output_dir)
    assert_same_rows(
        result.select("student_id", "first_name"),
        [(1, "Name 2"), *((key, "Ada") for key in range(2, 41))],
    )
    assert len(set(original_files) - set(store.read("student").inputFiles())) == 1
    for column, noop_value in {"action": "untouched", "update_count": 0}.items():
        assert column not in result.columns or rows_of(
            result.select(column).distinct()
        ) == [(noop_value,)]


def test_reloaded_table_reapplies_change_log(spark, delivery, output_dir):
    input_dir = delivery(row(1, "INSERT", email="b"))
    for _ in range(2):
        maintenance.university_database_load(spark, input_dir, output_dir)
        assert_same_rows(
            changes.student_insert_ignore(spark, input_dir, output_dir).select("email"),
            zip("ab"),
        )


def test_restored_backup_resumes_log_from_snapshot_position(
    spark, delivery, tmp_path, output_dir
):
    log = [
        row(1, "DELETE"),
        row(2, "COMMIT"),
        row(3, "INSERT", 2, first_name="Back"),
        row(4, "COMMIT", 2),
    ]
    assert_same_rows(
        changes.student_log_delivery(spark, delivery(*log[:3]), output_dir).select(
            "txn_id"
        ),
        [(2,)],
    )
    back_up_folder(
        spark,
        output_dir,
        ["student", AUDIT_LOG],
        snapshot_dir := str(tmp_path / "snapshot"),
    )
    changes.student_log_delivery(spark, delivery(log[3]), output_dir)
    assert restore(spark, snapshot_dir, output_dir).read("student").isEmpty()
    assert changes.student_log_delivery(
        spark, delivery(*log[:2], log[3]), output_dir
    ).isEmpty()
    store = TableStore(spark, output_dir)
    assert_same_rows(store.read("student").select("first_name"), [("Back",)])
    assert_same_rows(
        store.read(AUDIT_LOG).select("seq", "received_run", "applied_run"),
        [(1, 1, 1), (3, 1, 2)],
    )


def test_ingest_stream_state_scales_with_sequence_gaps_and_detects_late_duplicates(
    spark, tmp_path, output_dir
):
    log = [row(seq, "UPDATE" if seq % 3 else "INSERT") for seq in range(3000)]
    store = TableStore(spark, output_dir)
    write_table(tmp_path, "department", [ARTS_DEPARTMENT])
    steps = [
        (log[:999] + log[1000:2000], [(0, 998), (1000, 1999)]),
        ([log[0], log[999], *log[2000:]], [(0, 2999)]),
    ]
    for rows, expected_ranges in steps:
        write_table(tmp_path, "student_change", rows)
        result = streaming.stream_guarded_ingest(
            spark, str(tmp_path), output_dir, Pace(files_per_batch=1)
        )
        assert_same_rows(
            read_received_ranges(store.version(), "new_student", "ingest"),
            expected_ranges,
        )
    assert_same_rows(result.select("seq"), zip(range(0, 3000, 3)))
    assert not (tmp_path / "output" / "_checkpoint" / "state").exists()
