"""Lightweight metadata operations on any Hadoop-compatible file system (local, HDFS, object stores)."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def _resolve(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its file system scheme."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists and is a file."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.isFile(hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a folder's entries, or an empty list if the folder does not exist."""
    file_system, hadoop_path = _resolve(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return [
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    ]


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of the files at or under ``path``."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    file_system, hadoop_path = _resolve(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small UTF-8 file. Raises ``FileExistsError`` if it already exists."""
    create_file(spark, path, text.encode("utf-8"))


def create_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Atomically create a small file. Raises ``FileExistsError`` if it already exists."""
    file_system, hadoop_path = _resolve(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid4().hex}.unfinished")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if file_system.exists(hadoop_path) or not file_system.rename(
        temp_path, hadoop_path
    ):
        raise FileExistsError(path)


def temporary_checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df``. The folder created by this call is deleted when the application exits."""
    checkpointed_df = df.checkpoint()
    checkpoint_path = (
        checkpointed_df._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
    )
    file_system, hadoop_path = _resolve(df.sparkSession, checkpoint_path)
    file_system.deleteOnExit(hadoop_path)
    return checkpointed_df


class TemporaryFolder:
    """A new, uniquely named folder in ``parent`` that is deleted when the application exits.

    Only paths returned by ``new_entry`` can be removed through it.
    """

    def __init__(self, spark: SparkSession, parent: str):
        self._spark = spark
        self._path = f"{parent}/staging-{uuid4().hex}"
        self._entries: set[str] = set()
        file_system, hadoop_path = _resolve(spark, self._path)
        file_system.mkdirs(hadoop_path)
        file_system.deleteOnExit(hadoop_path)

    def new_entry(self, suffix: str = "") -> str:
        """Return a unique path for a new file or subfolder."""
        entry = f"{self._path}/{uuid4().hex}{suffix}"
        self._entries.add(entry)
        return entry

    def remove_entry(self, entry: str) -> None:
        """Delete an entry immediately. Raises ``KeyError`` for a path that did not come from ``new_entry``."""
        self._entries.remove(entry)
        file_system, hadoop_path = _resolve(self._spark, entry)
        file_system.delete(hadoop_path, True)
