"""Helpers for comparing results as multisets of rows, ignoring row order."""

from __future__ import annotations

import math
import re
from collections.abc import Iterable
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path
from urllib.parse import unquote, urlparse

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

SPARK_TYPES = {"VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}


def rows_of(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def read_in_file_order(df: DataFrame, *columns: str) -> list[tuple]:
    paths = sorted(unquote(urlparse(path).path) for path in df.inputFiles())
    return [
        tuple(row.values())
        for path in paths
        for row in pq.read_table(path, columns=list(columns)).to_pylist()
    ]


def _sort_key(row: tuple) -> str:
    return repr(
        [f"{value + 0.0:.6g}" if isinstance(value, float) else value for value in row]
    )


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-11, abs_tol=1e-11)
    return actual == expected


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    actual, expected = (
        sorted(rows_of(data) if isinstance(data, DataFrame) else data, key=_sort_key)
        for data in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"
    assert len(actual) == len(expected)


def open_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> int:
    """Check column names, types and rows against DuckDB, and return the number of rows."""
    with open_duckdb(data_dir) as connection:
        relation = connection.sql(sql)
        expected_types = [
            SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in relation.types
        ]
        assert df.dtypes == list(zip(relation.columns, expected_types))
        expected = relation.fetchall()
    assert_same_rows(df, expected)
    return len(expected)


def get_query_plan(df: DataFrame, mode: str = "formatted") -> str:
    """Return the ``explain`` output. After an action on ``df``, this is the executed plan."""
    with redirect_stdout(StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def get_shuffle_partition_counts(df: DataFrame) -> list[int]:
    """Return the partition count of each hash repartition that sets an explicit number of partitions."""
    return [
        int(count)
        for count in re.findall(
            r"hashpartitioning\(.*, (\d+)\), REPARTITION_BY_NUM", get_query_plan(df)
        )
    ]
