"""Intermediate results persisted to the cluster's shared storage, so they survive executor loss."""

from __future__ import annotations

import tempfile
import threading
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tablewright.sources.files import TemporaryFolder, temporary_checkpoint

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_setup_lock = threading.RLock()
_staging_folders: dict[tuple[str, str], TemporaryFolder] = {}
_staged: WeakKeyDictionary[DataFrame, tuple[TemporaryFolder, str]] = WeakKeyDictionary()


def shared_folder(spark: SparkSession) -> str:
    """Return the folder named by ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
    with _setup_lock:
        if sc.getCheckpointDir() is None:
            if not configured_dir and not sc.master.startswith("local"):
                raise RuntimeError(
                    f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
                )
            sc.setCheckpointDir(
                configured_dir or tempfile.mkdtemp(prefix="tablewright-")
            )
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def new_output_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path under the shared folder for output with no explicit location."""
    return f"{shared_folder(spark)}/{prefix}-{uuid4().hex}"


def staging_folder(spark: SparkSession) -> TemporaryFolder:
    """Return this application's staging folder under the shared folder."""
    parent = shared_folder(spark)
    cache_key = (spark.sparkContext.applicationId, parent)
    with _setup_lock:
        if cache_key not in _staging_folders:
            _staging_folders[cache_key] = TemporaryFolder(spark, parent)
        return _staging_folders[cache_key]


def stage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet and read it back. The files are kept until released or the application ends.

    Besides truncating the lineage, this gives Spark accurate size statistics. It can then broadcast a small
    result without shuffling the other side of a join, or split skewed partitions when joining a large one.
    """
    folder = staging_folder(df.sparkSession)
    path = folder.new_entry()
    df.write.parquet(path)
    staged_df = df.sparkSession.read.schema(df.schema).parquet(path)
    _staged[staged_df] = folder, path
    return staged_df


def stage_and_measure(df: DataFrame, **metrics: Column) -> tuple[DataFrame, dict]:
    """Stage ``df`` and collect aggregate metrics during the same write."""
    observation = Observation()
    staged_df = stage(
        df.observe(observation, *[expr.alias(name) for name, expr in metrics.items()])
    )
    return staged_df, observation.get


def stage_and_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Stage ``df`` and count its rows during the same write."""
    staged_df, metrics = stage_and_measure(df, rows=F.count("*"))
    return staged_df, metrics["rows"]


def release_staged(*dfs: DataFrame) -> None:
    """Delete the files behind DataFrames returned by ``stage``, which must not be read again. Others are ignored."""
    for df in dfs:
        if df in _staged:
            folder, path = _staged.pop(df)
            folder.remove_entry(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint a small result to the shared folder until the application ends. Faster than ``stage``."""
    shared_folder(df.sparkSession)
    return temporary_checkpoint(df)
