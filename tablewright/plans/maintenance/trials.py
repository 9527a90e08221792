"""Synthetic tables for load and layout benchmarks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.columns import alias_columns
from tablewright.functions.numeric import seeded_randint
from tablewright.functions.text import fill_template
from tablewright.sources.store import TableStore
from tablewright.sources.tables import read_table

# The ranges of the generated values.
INTEGER_VALUES = 1000
LARGEST_REAL = 9_223_372_037
CATEGORIES = ["A", "B", "C", "D", "E"]
FIRST_DAY, DAYS = "2020-01-01", 1825


def generate_rows(spark: SparkSession, row_count: int, seed: int) -> DataFrame:
    """Generate rows with ids from 1 to ``row_count`` and random values that depend only on the id and the seed."""

    def random_int(column: str, upper_bound: int) -> Column:
        return seeded_randint(upper_bound, "id", seed, column)

    max_hundredths = LARGEST_REAL * 100
    columns = alias_columns(
        value1=fill_template("name_{id}"),
        value2=random_int("value2", INTEGER_VALUES),
        value3=(random_int("value3", 2 * max_hundredths + 1) - max_hundredths) / 100,
        category=F.get(
            F.lit(CATEGORIES), random_int("category", len(CATEGORIES)).cast("int")
        ),
        created_at=F.date_add(
            F.lit(FIRST_DAY).cast("date"), random_int("created_at", DAYS).cast("int")
        ),
    )
    return spark.range(1, row_count + 1).select("id", *columns)


def bulk_table_generate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = 1
) -> DataFrame:
    """Write the ``trial_rows`` table of deterministic synthetic data, with the same row count as ``enrollment``."""
    row_count = read_table(spark, data_dir, "enrollment").count()
    return TableStore(spark, output_dir).replace(
        "trial_rows", generate_rows(spark, row_count, seed)
    )
