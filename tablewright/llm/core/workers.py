"""Utilities for running this package's Python code on executors."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

import tablewright
from tablewright.sources import files
from tablewright.sources.scratch import staging_folder

# Intermediate arrays use tens of times as much memory as the text slice itself.
SLICE_BYTES = 2**20

_shipping_lock = threading.Lock()
_shipped_app_ids: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Distribute the library to current and future executors, where it may not be installed."""
    sc = spark.sparkContext
    with _shipping_lock:
        if sc.applicationId in _shipped_app_ids:
            return
        package_dir = Path(tablewright.__file__).parent
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for module_path in package_dir.rglob("*.py"):
                archive.writestr(
                    module_path.relative_to(package_dir.parent).as_posix(),
                    module_path.read_bytes(),
                )
        sc.addPyFile(_write_shared_file(spark, ".zip", zip_buffer.getvalue()))
        _shipped_app_ids.add(sc.applicationId)


def ship_file(spark: SparkSession, content: bytes) -> str:
    """Distribute a file once to each current and future executor. Return its name for ``memory_map_file``."""
    path = _write_shared_file(spark, ".bin", content)
    spark.sparkContext.addFile(path)
    return path.rpartition("/")[2]


def memory_map_file(name: str) -> pa.Buffer:
    """Memory-map a shipped file. Pages are loaded on demand and shared by the workers on an executor."""
    with pa.memory_map(SparkFiles.get(name)) as file:
        return file.read_buffer()


def _write_shared_file(spark: SparkSession, suffix: str, content: bytes) -> str:
    path = staging_folder(spark).new_entry(suffix)
    files.create_file(spark, path, content)
    return files.qualify_path(spark, path)


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Split a batch into slices of about ``slice_bytes`` each, without splitting individual texts."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    slice_ids = (np.cumsum(sizes) - sizes) // slice_bytes
    boundaries = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(texts)]
    return map(slice, boundaries, boundaries[1:])


def text_udf(
    spark: SparkSession,
    function: Callable[..., pa.Array],
    return_type: pa.DataType,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[..., Column]:
    """Wrap an Arrow array function as a UDF that processes batches in slices. Its first argument must be the texts."""
    ship_package(spark)

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        slices = iter_text_slices(columns[0], slice_bytes)
        return pa.concat_arrays(
            [
                function(*(column[row_slice] for column in columns))
                for row_slice in slices
            ]
        )

    # The UDF is deterministic, but marking it nondeterministic stops Spark re-evaluating it for a filter on its result.
    return F.arrow_udf(
        apply_in_slices, from_arrow_type(return_type)
    ).asNondeterministic()


def to_struct_array(
    struct_type: pa.StructType, *field_values: object
) -> pa.StructArray:
    """Build a struct array from one sequence of values per field."""
    arrays = [
        pa.array(values, field.type) for values, field in zip(field_values, struct_type)
    ]
    return pa.StructArray.from_arrays(arrays, fields=list(struct_type))


def temp_column_name() -> str:
    """Generate a unique temporary column name to avoid collisions with the caller's columns."""
    return f"_{uuid4().hex[:12]}"


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each struct field as a top-level column, overwriting any existing column with the same name."""
    temp_col = temp_column_name()
    with_struct_df = df.withColumn(temp_col, struct)
    fields = {
        field: F.col(temp_col)[field]
        for field in with_struct_df.schema[temp_col].dataType.names
    }
    return with_struct_df.withColumns(fields).drop(temp_col)
