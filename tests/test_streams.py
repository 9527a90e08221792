"""Tests that streaming results match batch results regardless of micro-batch boundaries, arrival order and restarts."""

import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException

from tablewright import streaming
from tablewright.jobs import read_equivalent_sql
from tablewright.sources import files
from tablewright.sources.store import TableStore
from tablewright.sources.tables import SCHEMAS, read_table, read_table_stream
from tablewright.streaming.runner import (
    STATE_SETTINGS,
    Pace,
    RewrittenTableError,
    run_stream,
)
from tests.support import models
from tests.support.compare import assert_matches_sql, assert_same_rows, rows_of
from tests.support.tables import read_rows, write_table

SOURCES = {
    streaming.stream_guarded_ingest: "student_change",
    streaming.stream_student_upsert: "student_change",
    streaming.stream_order_audit: "shop_order",
    streaming.stream_event_counts: "event_store",
}


@pytest.fixture
def run_with_stops(spark, awkward_dir, tmp_path, output_dir, monkeypatch, configure):
    """Return a runner that streams a table as five files, failing once just before a commit and once just after."""
    configure({"spark.sql.shuffle.partitions": "2"})
    input_dir = str(tmp_path / "inbox")
    create_text = files.create_text

    def fail_before(*_):
        raise InterruptedError

    def fail_after(*args):
        create_text(*args)
        raise InterruptedError

    def run(job, source_table, **options):
        for name in ("department", "student"):
            write_table(input_dir, name, read_rows(awkward_dir, name))
        batches = [read_rows(awkward_dir, source_table)[start::5] for start in range(5)]
        for rows, commit_fn in zip(
            batches, [create_text, fail_before, fail_after, create_text, create_text]
        ):
            write_table(input_dir, source_table, rows)
            monkeypatch.setattr(files, "create_text", commit_fn)
            if commit_fn is create_text:
                result_df = job(
                    spark, input_dir, output_dir, Pace(files_per_batch=1), **options
                )
            else:
                with pytest.raises(StreamingQueryException, match="InterruptedError"):
                    job(
                        spark, input_dir, output_dir, Pace(files_per_batch=1), **options
                    )
        assert TableStore(spark, output_dir).latest_number() == 5
        return result_df, batches

    return run


@pytest.mark.parametrize("job", SOURCES, ids=lambda job: job.__name__)
def test_stream_recovers_from_failures(run_with_stops, awkward_dir, job):
    result_df, _ = run_with_stops(job, SOURCES[job])
    assert_matches_sql(result_df, read_equivalent_sql(job), awkward_dir)


def test_open_transactions_persist_across_batches_and_restarts(
    run_with_stops, awkward_dir
):
    result_df, batches = run_with_stops(streaming.stream_log_catch_up, "student_change")
    assert_same_rows(
        result_df, models.replay_deliveries(models.read_students(awkward_dir), batches)
    )


def test_student_state_compaction_preserves_deletes(
    spark, run_with_stops, awkward_dir, output_dir
):
    job = streaming.stream_student_upsert
    result_df, _ = run_with_stops(job, "student_change", merge_every=2)
    assert_matches_sql(result_df, read_equivalent_sql(job), awkward_dir)
    assert len(TableStore(spark, output_dir).version().folders("student_state")) <= 2


def test_enrollment_deduplication_state_persists_across_restarts(run_with_stops):
    result_df, batches = run_with_stops(streaming.stream_enrollment_guard, "enrollment")
    attempt_counts = Counter()
    first_batch_by_pair = {}
    batch_by_id = {}
    for batch_index, rows in enumerate(batches):
        for row in rows:
            pair = row["student_id"], row["course_id"]
            attempt_counts[pair] += 1
            first_batch_by_pair.setdefault(pair, batch_index)
            batch_by_id[row["enrollment_id"]] = batch_index
    assert_same_rows(
        [
            (student, course, batch_by_id[key], rejected)
            for student, course, key, _, rejected in rows_of(result_df)
        ],
        [
            (*pair, first_batch_by_pair[pair], count - 1)
            for pair, count in attempt_counts.items()
        ],
    )


def test_running_stream_processes_new_files(spark, tmp_path, output_dir):
    store = TableStore(spark, output_dir)
    write_table(tmp_path, "shop_order", [{"order_id": 1, "customer_id": 1}])

    def wait_for_version(version):
        deadline = time.monotonic() + 120
        while (
            store.latest_number() < version
            and not future.done()
            and time.monotonic() < deadline
        ):
            time.sleep(0.1)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            streaming.stream_order_audit,
            spark,
            str(tmp_path),
            output_dir,
            Pace(interval="1 second"),
        )
        try:
            wait_for_version(1)
            write_table(tmp_path, "shop_order", [{"order_id": 2, "customer_id": 1}])
            wait_for_version(2)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert_same_rows(future.result().select("record_id"), [(1,), (2,)])


@pytest.mark.parametrize("name", streaming.__all__)
def test_stream_without_input_returns_empty_table(spark, tmp_path, name):
    for table_name in SCHEMAS:
        (tmp_path / f"{table_name}.parquet").mkdir()
    assert getattr(streaming, name)(spark, str(tmp_path)).isEmpty()
    assert all(
        spark.conf.get(config_key, None) is None for config_key in STATE_SETTINGS
    )


def test_compaction_limits_directory_count_and_preserves_rows(
    spark, tmp_path, output_dir
):
    for key in range(12):
        write_table(tmp_path, "course", [{"course_id": key}])
    store = TableStore(spark, output_dir)
    courses_df = read_table_stream(spark, str(tmp_path), "course", files_per_batch=1)
    run_stream(
        courses_df,
        store,
        lambda batch_df, transaction: transaction.append("course", batch_df),
        most_writes=3,
    )
    assert (
        max(len(store.version(version).folders("course")) for version in range(1, 13))
        == 3
    )
    assert_same_rows(
        store.read("course").select("course_id"), [(key,) for key in range(12)]
    )


def test_stream_reads_appends_to_published_table_and_fails_on_overwrite(
    spark, awkward_dir, tmp_path, output_dir
):
    job = streaming.stream_order_audit
    source_store = TableStore(spark, str(tmp_path / "shop"))
    orders_df = read_table(spark, awkward_dir, "shop_order")
    for accept_condition in ("false", "pmod(order_id, 2) = 0", "pmod(order_id, 2) = 1"):
        with source_store.publish() as transaction:
            flagged_df = orders_df.selectExpr(
                "*", f"if({accept_condition}, null, 'later') AS refusal"
            )
            transaction.route("shop_order", flagged_df, "refusal", append=True)
        result_df = job(spark, source_store.folder, output_dir)
        assert (
            result_df.count()
            == source_store.read("shop_order").dropna(subset="customer_id").count()
        )
    assert_matches_sql(result_df, read_equivalent_sql(job), awkward_dir)
    source_store.replace("shop_order", orders_df)
    with pytest.raises(RewrittenTableError, match="shop_order"):
        job(spark, source_store.folder, output_dir)
