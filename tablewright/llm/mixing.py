"""Mixing sources to target weights by repeating documents, with SQL functions alone.

Sizes are summed per source, the sums become a table of repetition rates, and each document looks its rate up.
That table is never collected, so a source may as well be each of a billion hosts.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import ColumnOrName, as_column, alias_columns
from tablewright.llm.core.sampling import seeded_uniform
from tablewright.llm.core.workers import temp_column_name, with_struct_fields
from tablewright.operators.aggregates import with_global_aggregates
from tablewright.operators.windows import SlicedWindow, running_sum, with_row_number
from tablewright.sources.scratch import release_staged, stage, stage_and_measure

# A word lies between ASCII white space.
WORD_PATTERN = r"[^\x20\x09-\x0D]++"


def word_count(text: str) -> Column:
    """Count the words of a whole text, however long. A null or empty one has none."""
    return F.zeroifnull(F.regexp_count(text, F.lit(WORD_PATTERN))).cast("long")


def compute_source_sizes(
    docs: DataFrame, size: ColumnOrName, source: str = "source"
) -> DataFrame:
    """Return, staged, each ``source`` with its ``source_size``. Null is a source, and a null size counts as 0."""
    total = F.zeroifnull(F.sum(as_column(size).cast("long")))
    return stage(
        docs.groupBy(F.col(source).alias("source")).agg(total.alias("source_size"))
    )


def with_named_weights(
    sources: DataFrame, weights: Mapping[str, float], otherwise: float = 0.0
) -> DataFrame:
    """Add each source's ``weight`` by its name."""
    by_name = F.create_map(
        *[F.lit(it) for name, weight in weights.items() for it in (name, float(weight))]
    )
    weight = by_name.cast("map<string, double>")[F.col("source")]
    return sources.withColumn("weight", F.coalesce(weight, F.lit(otherwise)))


def with_round_robin_weights(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Add a ``weight`` by dealing the given ones out in turn, to the sources in code point order and null last."""
    numbered = with_row_number(
        sources.withColumn("is_null", F.isnull("source")),
        "number",
        ["is_null", "source"],
    )
    weight = F.get(
        F.lit(list(map(float, weights))),
        ((F.col("number") - 1) % len(weights)).cast("int"),
    )
    return numbered.select("source", "source_size", weight.alias("weight"))


def plan_mix(
    sources: DataFrame, share: float = 1.0, max_repeats: float = 4.0
) -> DataFrame:
    """Add, staged, each weighted source's ``target`` size and the ``rate`` at which its documents are repeated.

    The sources divide ``share`` times their total size by weight. A target stops at ``max_repeats`` times its source,
    and the excess is shared again by weight until none is above. If all stop, the mix stays smaller than asked. A
    source without size, or whose weight is null or not positive, has the rate 0.
    """
    if share < 0 or max_repeats < 0:
        raise ValueError("Neither the share nor the repeats can be negative")
    size = F.col("source_size")
    weight = F.col("weight")
    cleaned = sources.select(
        "source",
        "source_size",
        F.greatest(weight.cast("double"), F.lit(0.0)).alias("weight"),
    )
    weighed, total = stage_and_measure(
        cleaned, size=F.zeroifnull(F.sum(size)), weight=F.zeroifnull(F.sum(weight))
    )
    # Sources stop in the order of their size per weight. Suppose that all before one of them have stopped: the size
    # per weight that this leaves for the rest is never too high, and it is right where the supposition is.
    taking_part = weighed.filter(weight > 0).withColumn("lasts", size / weight)
    stopping = SlicedWindow.fit(taking_part, ["lasts", "source"])
    earlier = stopping.running(
        taking_part, before=True, full=running_sum(size), spent=running_sum(weight)
    )
    left = share * total["size"] - max_repeats * F.zeroifnull("full")
    level = F.zeroifnull(
        F.max(left / F.greatest(total["weight"] - F.zeroifnull("spent"), weight))
    )
    target = F.least(float(max_repeats) * size, F.col("level") * weight)
    figures = alias_columns(
        target=target, rate=F.zeroifnull(F.try_divide(target, size))
    )
    plan = stage(
        with_global_aggregates(weighed, earlier, level=level).select(
            *weighed.columns, *figures
        )
    )
    release_staged(weighed)
    return plan


def with_copy_counts(
    docs: DataFrame,
    plan: DataFrame,
    source: str = "source",
    keys: Sequence[str] = ("doc_id",),
    seed: int = 0,
) -> DataFrame:
    """Add the ``source_size``, ``target`` and ``rate`` of each row's source, and the ``copies`` that the mix takes.

    These are the whole part of the rate, and one more with a chance equal to its fraction. The draw is a hash of
    ``seed`` and the ``keys``, so reruns agree, and a higher rate keeps every copy that a lower one took. Rows with
    equal keys, null ones and repeated rows among them, draw alike. A source that the plan lacks gets no copies.
    Columns of the added names are replaced, and an empty table gives an empty one.
    """
    known = temp_column_name()
    figures = temp_column_name()
    rates = plan.select(
        F.col("source").alias(known),
        F.struct("source_size", "target", "rate").alias(figures),
    )
    joined = docs.join(rates, F.equal_null(source, known), "left")
    rate = F.zeroifnull(F.col(figures)["rate"])
    copies = F.floor(rate) + (seeded_uniform(seed, *keys) < rate % 1).cast("int")
    planned = {name: F.col(figures)[name] for name in ("source_size", "target")}
    return with_struct_fields(
        joined, F.struct(*alias_columns(**planned, rate=rate, copies=copies))
    ).drop(known, figures)


def mix_sources(
    docs: DataFrame,
    plan: DataFrame,
    source: str = "source",
    keys: Sequence[str] = ("doc_id",),
    seed: int = 0,
) -> DataFrame:
    """Emit each row as often as ``with_copies`` says, unchanged but for ``copy``, which numbers them from 0."""
    wrapped = docs.select(*alias_columns(row=F.struct("*"), source=source))
    counted = with_copy_counts(
        wrapped, plan, keys=[f"row.`{key}`" for key in keys], seed=seed
    ).filter("copies > 0")
    emitted = counted.select(
        "row.*",
        F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias(
            copy := temp_column_name()
        ),
    )
    return emitted.withColumn("copy", F.col(copy)).drop(copy)
