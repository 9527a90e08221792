"""Tests for the table store, snapshots, the shared staging directory and attached databases."""

import json
import subprocess
import sys
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from tablewright.sources.catalog import attach
from tablewright.sources.names import ensure_database
from tablewright.sources.scratch import (
    release_staged,
    shared_folder,
    stage,
    stage_and_measure,
)
from tablewright.sources.snapshots import SnapshotError, back_up, restore
from tablewright.sources.store import TableStore, UnknownTableError
from tablewright.sources.tables import read_table, read_tables
from tests.support.compare import assert_same_rows


def test_multi_table_publish_is_atomic(spark, output_dir):
    store = TableStore(spark, output_dir)
    store.replace("a", spark.range(1))
    with pytest.raises(InterruptedError), store.publish() as transaction:
        transaction.replace("a", spark.range(2))
        transaction.replace("b", spark.range(3))
        assert store.read("a").count() == 1
        raise InterruptedError
    reopened_store = TableStore(spark, output_dir)
    assert (reopened_store.version().table_names, reopened_store.read("a").count()) == (
        ["a"],
        1,
    )
    with pytest.raises(UnknownTableError):
        reopened_store.read("b")


def test_append_preserves_existing_files_and_versions(spark, output_dir):
    store = TableStore(spark, output_dir)
    old_files = store.replace("a", spark.range(2)).inputFiles()
    with store.publish() as transaction:
        assert_same_rows(transaction.append("a", spark.range(2, 3)), [(2,)])
        with pytest.raises(ValueError, match="columns and types"):
            transaction.append("a", spark.range(1).selectExpr("string(id) AS id"))
    assert set(old_files) < set(store.read("a").inputFiles())
    assert (store.version(1).read("a").count(), store.read("a").count()) == (2, 3)


def test_concurrent_write_conflict_aborts_publish(spark, output_dir):
    with pytest.raises(FileExistsError), TableStore(
        spark, output_dir
    ).publish() as transaction:
        transaction.replace("a", spark.range(5))
        TableStore(spark, output_dir).replace("a", spark.range(1))
    assert TableStore(spark, output_dir).read("a").count() == 1


@pytest.mark.parametrize("refused", [0, 2, 4])
def test_route_creates_target_and_quarantine_tables_even_if_one_is_empty(
    spark, output_dir, refused
):
    with TableStore(spark, output_dir).publish() as transaction:
        transaction.route(
            "a",
            spark.range(4).selectExpr("id", f"if(id < {refused}, 'low', NULL) AS why"),
            "why",
        )
    assert_same_rows(transaction.read("a"), [(key,) for key in range(refused, 4)])
    assert_same_rows(
        transaction.read("a_quarantine"), [(key, "low") for key in range(refused)]
    )


def test_directory_is_unused_only_when_no_table_references_it(spark, output_dir):
    store = TableStore(spark, output_dir)
    with store.publish() as transaction:
        transaction.route(
            "a",
            spark.range(2).selectExpr("id", "nullif(string(id), '0') AS why"),
            "why",
        )
    store.replace("a", spark.range(1))
    assert store.unused_folders() == []
    store.replace("a_quarantine", spark.range(1))
    assert store.unused_folders() == [str(Path(transaction.folders("a")[0]).parent)]


def test_snapshot_round_trip_preserves_types_and_edge_case_values(
    spark, awkward_dir, tmp_path
):
    tables = read_tables(
        spark, awkward_dir, ["student_change", "shop_product", "enrollment"]
    )
    back_up(spark, tables, str(tmp_path / "snapshot"))
    restored = restore(spark, str(tmp_path / "snapshot"))
    for name, source_df in tables.items():
        assert restored.read(name).dtypes == source_df.dtypes
        assert_same_rows(restored.read(name), source_df)


def test_restore_rejects_incomplete_snapshot(spark, tmp_path):
    failing_df = spark.range(1).selectExpr("string(raise_error('stopped')) AS text")
    with pytest.raises(Exception, match="stopped"):
        back_up(spark, {"a": spark.range(3), "b": failing_df}, str(tmp_path))
    with pytest.raises(SnapshotError, match="no finished snapshot"):
        restore(spark, str(tmp_path))


def test_restore_does_not_publish_corrupt_snapshot(spark, tmp_path, output_dir):
    snapshot_dir = str(tmp_path / "snapshot")
    back_up(spark, {"a": spark.range(3)}, snapshot_dir)
    # Corrupt the snapshot by adding an unexpected data file.
    Path(
        TableStore(spark, snapshot_dir).version().folders("a")[0], "stray.json"
    ).write_text(json.dumps({"id": 1}))
    with pytest.raises(SnapshotError, match="differs in a"):
        restore(spark, snapshot_dir, output_dir)
    assert TableStore(spark, output_dir).latest_number() == 0


def test_staged_tables_are_written_to_configured_checkpoint_dir(spark):
    staged_df, metrics = stage_and_measure(spark.range(4), total=F.sum("id"))
    assert metrics == {"total": 6}
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in staged_df.inputFiles()
    )


def test_release_staged_deletes_only_staged_tables(spark, output_dir):
    staged_df = stage(spark.range(3))
    published_df = TableStore(spark, output_dir).replace("a", spark.range(3))
    paths = [
        Path(urlparse(df.inputFiles()[0]).path) for df in (staged_df, published_df)
    ]
    release_staged(staged_df, published_df, staged_df)
    assert [path.exists() for path in paths] == [False, True]


def test_intermediate_tables_are_deleted_on_application_exit(tmp_path):
    script = (
        "import sys; from tablewright import get_session; from tablewright.sources import scratch;"
        "spark = get_session('local[1]', {'spark.checkpoint.dir': sys.argv[1]});"
        "scratch.stage(scratch.checkpoint(spark.range(3)))"
    )
    command = [sys.executable, "-c", script, tmp_path]
    subprocess.run(
        command, cwd=Path(__file__).parents[1], check=True, capture_output=True
    )
    assert [path for path in tmp_path.rglob("*") if path.is_file()] == []


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_attach_rejects_externally_owned_database(spark, sample_dir, tmp_path):
    spark.sql(f"CREATE DATABASE someone_elses LOCATION '{tmp_path}'")
    with pytest.raises(ValueError, match="someone else"):
        attach(spark, "someone_elses", sample_dir, ["department"])


def test_attach_replaces_table_with_missing_location(spark, sample_dir, tmp_path):
    ensure_database(spark, "moved")
    spark.sql(
        f"CREATE TABLE moved.department (id bigint) USING parquet LOCATION '{tmp_path}/gone'"
    )
    attach(spark, "moved", sample_dir, ["department"])
    assert_same_rows(
        spark.table("moved.department"), read_table(spark, sample_dir, "department")
    )
