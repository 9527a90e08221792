"""Corpus table schemas and loading, and the content hash used to join results back to texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "pages": "page_id bigint, url string, html string",
    "captures": "url string, fetched_at timestamp_ntz",
    "list_entries": (
        "list_name string, pattern string, action string, effective_at timestamp_ntz, expires_at timestamp_ntz"
    ),
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its stored schema. It must have the columns in ``SCHEMAS``; extra columns are allowed."""
    return spark.read.parquet(table_path(data_dir, name))


def text_digest(text_col: str) -> Column:
    """Return the 16-byte MD5 digest identifying a text and its exact duplicates, or null for null input."""
    return F.unhex(F.md5(text_col))
