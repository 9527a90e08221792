"""Helpers for building small test corpora. Generated text consists of random syllables."""

from __future__ import annotations

import random
import string
from collections.abc import Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = "doc_id bigint, text string"
SYLLABLES = "ka lo mi ne su ta vi ro zé bü".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "...",
    "x",
    "Ünï çödé 😀 字",
    "a\x00b\x1fc d e",
    "it's  two\n\n lines \r\n",
]
ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def make_df(
    spark: SparkSession,
    rows: Sequence[tuple],
    schema: str = DOCUMENT_SCHEMA,
    partitions: int = 3,
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(table, schema).coalesce(partitions)


def words(rng: random.Random, num_words: int) -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 5))) for _ in range(num_words)
    ]


def random_text(rng: random.Random, num_words: int) -> str:
    return " ".join(words(rng, num_words))


def read_sample_rows(sample_dir: str, table_name: str, *columns: str) -> list[tuple]:
    rows = pq.read_table(
        f"{sample_dir}/{table_name}.parquet", columns=[*columns]
    ).to_pylist()
    return [tuple(row.values()) for row in rows]
