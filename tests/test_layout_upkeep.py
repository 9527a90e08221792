"""Tests that buckets, partitions and copies are maintained across edits, loads and backups. All data is synthetic."""

import random
from datetime import datetime
from decimal import Decimal

import pytest

from tablewright.cli import main
from tablewright.database import (
    Copy,
    NewColumn,
    add_copy,
    delete_rows,
    load_batch,
    migrate,
    reopen,
    update_rows,
)
from tablewright.database.opening import declare_statistics
from tablewright.database.schema import SchemaError
from tablewright.operators.constraints import Constraints
from tablewright.plans import changes
from tablewright.plans.maintenance.layouts import BY_EMAIL, students_with_email
from tablewright.plans.maintenance.reporting import publish_reporting_database
from tablewright.sources.buckets import BucketLayout
from tablewright.sources.snapshots import back_up_folder, restore
from tablewright.sources.store import Layout, TableStore
from tests.support.compare import (
    assert_same_rows,
    read_in_file_order,
    get_query_plan,
    rows_of,
)
from tests.support.tables import write_tables

DOUBLED_KIND_COPY = Copy("item", ["id", "kind * 2 AS doubled"])
HIGH_PRICE_COPY = Copy("item", ["kind", "price"], "price >= 200")


@pytest.fixture
def store(spark, tmp_path):
    """Return a store with 40 items in four files, in a directory whose name requires URI escaping."""
    store = TableStore(spark, str(tmp_path / "my shop é%20"))
    store.replace(
        "item",
        spark.range(0, 40, 1, 4).selectExpr(
            "id", "nullif(id % 3, 0) AS kind", "id * 10 AS price"
        ),
    )
    return store


@pytest.fixture
def campus(spark, tmp_path, output_dir):
    """Publish a one-student reporting database; return the input path, whose log has an email update and an insert."""
    student = {
        "student_id": 1,
        "first_name": "Ada",
        "last_name": "Bo",
        "email": "A",
        "gpa": Decimal(3),
        "dept_id": 1,
    }
    statements = [
        student | {"op": "UPDATE", "email": "C"},
        student | {"op": "INSERT", "student_id": 2, "email": "B"},
    ]
    txn_metadata = {"txn_id": 1, "changed_at": datetime(2025, 9, 1)}
    log = [
        row | txn_metadata | {"seq": seq}
        for seq, row in enumerate([*statements, {"op": "COMMIT"}])
    ]
    raw_dir = write_tables(
        tmp_path / "raw",
        student=[student],
        department=[{"dept_id": 1}],
        student_change=log,
    )
    publish_reporting_database(TableStore(spark, output_dir), raw_dir, buckets=3)
    return raw_dir


def get_table_files(store, name):
    return set(store.read(name).inputFiles())


def test_updates_and_loads_preserve_bucketing_and_shuffle_free_joins(
    spark, store, configure
):
    with store.publish() as draft:
        draft.replace_bucketed(
            "item", draft.read("item"), layout := BucketLayout("id", 4, {7: 2})
        )
        draft.replace_bucketed("label", spark.range(100), layout)
    update_rows(
        store,
        "item",
        "move",
        "id IN (1, 2, 7)",
        {"id": "CASE id WHEN 1 THEN 7 WHEN 7 THEN 70 END"},
    )
    migrate(
        store, "item", "v2", [NewColumn("state", "string", "'new'")], Constraints("id")
    )
    load_batch(
        store, "item", spark.sql("VALUES (1, 5, 1), (2, 50, 2) AS rows(seq, id, price)")
    )
    assert_same_rows(
        store.read("item_quarantine").select("id", "broken_rule"), [(5, "primary_key")]
    )

    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    reopen(spark, store.folder, "moved_rows")
    updated_ids = {1: 7, 2: None, 7: 70}
    expected = [
        (updated_ids.get(key, key), key * 10, "new") for key in range(40) if key != 2
    ] + [(50, 2, "new")]
    joined_df = spark.sql(
        "SELECT id, price, state FROM moved_rows.item JOIN moved_rows.label USING (id)"
    )
    assert_same_rows(joined_df, expected)
    assert "Exchange" not in get_query_plan(joined_df)
    assert_same_rows(
        spark.sql("SELECT id, price FROM moved_rows.item WHERE is_hot"),
        [(7, 10), (None, 20)],
    )
    matched_df = spark.sql(
        "SELECT DISTINCT id, price FROM moved_rows.item WHERE id = 70"
    )
    assert rows_of(matched_df) == [
        (70, 70)
    ] and "SelectedBucketsCount: 1 out of 4" in get_query_plan(matched_df)


def test_updated_table_is_registered_with_its_partitions(spark, store):
    with store.publish() as draft:
        items_df = store.read("item").selectExpr(
            "id", "CASE kind WHEN 1 THEN 'a/b' WHEN 2 THEN 'c, d' END AS shelf"
        )
        draft.replace("item", items_df.coalesce(1), Layout(partition_by=["shelf"]))
    update_rows(store, "item", "move", "id = 1", {"shelf": "'007'"})
    reopen(spark, store.folder, "shelved")
    expected_counts = [("a/b", 12), ("c, d", 13), ("007", 1), (None, 14)]
    assert_same_rows(
        spark.table("shelved.item").groupBy("shelf").count(), expected_counts
    )
    assert "PartitionFilters: [isnotnull(shelf" in get_query_plan(
        spark.table("shelved.item").filter("shelf = '007'")
    )


def test_modified_table_is_not_estimated_as_empty_and_broadcast(
    spark, store, configure
):
    with store.publish() as draft:
        declare_statistics(draft, "item", ["id"])
        draft.append("item", draft.read("item"))
    configure(
        {
            "spark.sql.cbo.planStats.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "10",
        }
    )
    reopen(spark, store.folder, "grown")
    assert "Broadcast" not in get_query_plan(
        spark.sql("SELECT * FROM grown.item a JOIN grown.item b USING (id)")
    )


def test_copies_match_their_definitions_after_each_change(spark, store):
    add_copy(store, "by_kind", DOUBLED_KIND_COPY, bucket_by="doubled", buckets=2)
    add_copy(store, "dear", HIGH_PRICE_COPY, order_by=["price"])
    rng = random.Random(3)

    def append_duplicates(step, where):
        with store.publish() as draft:
            draft.append("item", draft.read("item").filter(where))

    operations = [
        append_duplicates,
        lambda step, where: update_rows(
            store, "item", step, where, {"kind": "nullif(id % 2, 0)", "price": "250"}
        ),
        lambda step, where: delete_rows(store, "item", step, where),
        lambda step, where: update_rows(
            store, "item", step, where, {"price": "400 - price"}
        ),
        lambda *_: main(["compact", "--store", store.folder, "item", "dear"]),
        lambda step, _: delete_rows(store, "item", step, "true"),
    ]
    for index, operation in enumerate(operations):
        operation(str(index), f"id IN {tuple(rng.sample(range(14, 26), 5))}")
        items = rows_of(store.read("item"))
        assert_same_rows(
            store.read("by_kind").drop("is_hot"),
            [(key, kind and kind * 2) for key, kind, _ in items],
        )
        assert_same_rows(
            store.read("dear"),
            [(kind, price) for _, kind, price in items if price >= 200],
        )


def test_copy_refresh_rewrites_only_affected_files(store):
    main(
        [
            "add-copy",
            "--store",
            store.folder,
            "item",
            "--name",
            "prices",
            "--column",
            "price",
            "--order-by",
            "price",
        ]
    )
    old_files = get_table_files(store, "prices")
    update_rows(store, "item", "kind", "id = 12", {"kind": "9"})
    assert get_table_files(store, "prices") == old_files and len(old_files) == 8
    update_rows(store, "item", "price", "id = 12", {"price": "121"})
    assert (
        len(old_files - get_table_files(store, "prices"))
        == len(get_table_files(store, "prices") - old_files)
        == 1
    )


def test_update_is_not_published_when_copy_refresh_fails(store):
    add_copy(
        store,
        "ratios",
        Copy("item", ["id", "100 div (price + 1) AS ratio"]),
        order_by=["ratio"],
    )
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        update_rows(store, "item", "try", "id = 5", {"price": "-1"})
    assert store.latest_number() == 2
    main(["drop-copy", "--store", store.folder, "ratios"])
    assert (
        update_rows(store, "item", "try", "id = 5", {"price": "-1"}).rows_matched == 1
    )


def test_copy_is_read_only_and_cannot_replace_a_base_table(store):
    add_copy(store, "dear", HIGH_PRICE_COPY, order_by=["price"])
    with pytest.raises(SchemaError, match="is a copy"):
        delete_rows(store, "dear", "try", "true")
    with pytest.raises(SchemaError, match="is a copy"):
        add_copy(store, "dearer", Copy("dear", ["*"]), order_by=["price"])
    with pytest.raises(SchemaError, match="exists already"):
        add_copy(store, "item", HIGH_PRICE_COPY, order_by=["price"])
    with pytest.raises(SystemExit):
        main(["drop-copy", "--store", store.folder, "item"])
    assert store.latest_number() == 2


@pytest.mark.parametrize(
    "job", [changes.student_change_apply, changes.student_upsert_by_email]
)
def test_email_lookup_refreshes_automatically_when_jobs_modify_students(
    spark, campus, output_dir, job
):
    job(spark, campus, output_dir)
    store = TableStore(spark, output_dir)
    expected = store.read("student").selectExpr("student_id", "lower(email)")
    assert_same_rows(store.read(BY_EMAIL).select("student_id", "email_key"), expected)
    matched_df = students_with_email(spark, output_dir, "b")
    assert [row["student_id"] for row in matched_df.collect()] == [2]
    assert (
        "SelectedBucketsCount: 1 out of 3" in get_query_plan(matched_df)
        and store.version().buckets("student").buckets == 3
    )


def test_restore_preserves_buckets_routines_and_copies(
    spark, campus, output_dir, tmp_path
):
    main(
        [
            "backup",
            "--input",
            output_dir,
            "--snapshot",
            snapshot_dir := f"{tmp_path}/snapshot",
        ]
    )
    restore(spark, snapshot_dir, restored_dir := f"{tmp_path}/restored")
    update_rows(
        TableStore(spark, restored_dir), "student", "rename", "true", {"email": "'Z'"}
    )
    assert reopen(spark, restored_dir, "brought_back").buckets(
        "enrollment"
    ) == BucketLayout("student_id", 3)
    assert rows_of(spark.sql("SELECT student_count FROM department_statistics(1)")) == [
        (1,)
    ]
    assert students_with_email(spark, restored_dir, "z").count() == 1


@pytest.mark.parametrize("name", ["item", "dear"])
def test_partial_restore_keeps_base_table_and_copy_in_sync(
    spark, store, tmp_path, name
):
    add_copy(store, "dear", HIGH_PRICE_COPY, order_by=["price"])
    back_up_folder(spark, store.folder, [name], snapshot_dir := f"{tmp_path}/snapshot")
    delete_rows(store, "item", "cheapest stay", "id >= 30")
    restored = restore(spark, snapshot_dir, store.folder)
    assert restored.layout("dear").order_by == ("price",)
    expected_prices = range(200, 400 if name == "item" else 300, 10)
    assert read_in_file_order(restored.read("dear"), "price") == [
        (price,) for price in expected_prices
    ]
