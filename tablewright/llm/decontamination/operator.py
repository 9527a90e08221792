"""Single-scan benchmark decontamination, using suffix automata distributed to the executors."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.core.workers import (
    memory_map_file,
    ship_file,
    ship_package,
    temp_column_name,
    text_udf,
    with_struct_fields,
)
from tablewright.llm.decontamination.matcher import (
    MATCHES_TYPE,
    ItemMatcher,
    compile_matcher,
    replace_spans,
    match_texts,
)
from tablewright.sources.scratch import release_staged, stage, stage_and_measure

WINDOW_WORDS = 10
# Building an automaton takes about 100 times the size of the item text in task memory.
AUTOMATON_TEXT_BYTES = 2**21
# The marker counts as a word, so the words on either side of a redaction cannot form a new window.
REDACTION_MARKER = "[removed]"


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW_WORDS,
    automaton_text_bytes: int = AUTOMATON_TEXT_BYTES,
) -> DataFrame:
    """Find the word spans in each document that match a window of a benchmark item.

    Words are runs of letters and digits, ignoring ASCII case. A window is ``window`` consecutive words of an item,
    or the entire item if it is shorter. Adds ``n_words``; ``spans``, the matched word ranges (zero-based,
    end-exclusive); ``n_hit``, the number of words they cover; ``item_ids``, sorted as strings; and ``longest_match``,
    the length of the longest word sequence shared with a single item, even if it is shorter than a window.

    Tasks build roughly one automaton per ``automaton_text_bytes`` of items, and executors memory-map all of them.
    The documents are therefore read once and never shuffled, regardless of benchmark size.

    Null or empty texts have no words, long texts are not truncated, and empty input produces empty output. Items
    with no words and empty benchmarks match nothing. Items with a null id match but are omitted from ``item_ids``.
    Duplicate documents are preserved, and item ids are deduplicated. Existing output columns are overwritten.
    """
    automaton_files = _ship_automata(
        items, item_id, item_text, window, automaton_text_bytes
    )
    return with_struct_fields(
        docs, _match_column(docs.sparkSession, text, automaton_files, window)
    )


def decontaminate(
    docs: DataFrame,
    items: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW_WORDS,
    max_coverage: float = 0.5,
    replacement: str = REDACTION_MARKER,
    automaton_text_bytes: int = AUTOMATON_TEXT_BYTES,
) -> DataFrame:
    """Redact the spans reported by ``find_contamination``, substituting ``replacement`` for each.

    A document is dropped if the fraction of its words in spans exceeds ``max_coverage``, so 0 drops every contaminated
    document. Uncontaminated rows, including those with null or empty text, are unchanged, and no columns are added.
    Long texts are not truncated, duplicate rows are redacted identically, and empty input produces empty output.
    """
    temp_col = temp_column_name()
    automaton_files = _ship_automata(
        items, item_id, item_text, window, automaton_text_bytes
    )
    scanned_df = docs.withColumn(
        temp_col,
        _match_column(docs.sparkSession, text, automaton_files, window, replacement),
    )
    matches = F.col(temp_col)
    filtered_df = scanned_df.filter(
        matches["n_hit"] <= max_coverage * matches["n_words"]
    )
    return filtered_df.withColumn(
        text, F.coalesce(matches["cut_text"], F.col(text))
    ).drop(temp_col)


def _ship_automata(
    items: DataFrame, item_id: str, text: str, window: int, partition_bytes: int
) -> list[str]:
    """Build the automata in parallel, distribute them to executors one at a time, and return their file names."""
    if window < 1:
        raise ValueError("A window needs at least one word")
    spark = items.sparkSession
    ship_package(spark)

    def compile_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if partition := list(batches):
            ids, texts = (
                pa.concat_arrays([batch[name] for batch in partition])
                for name in ("id", "text")
            )
            yield pa.record_batch({"content": [compile_matcher(ids, texts, window)]})

    non_empty_df = items.select(
        F.col(item_id).cast("string").alias("id"), F.col(text).alias("text")
    ).filter("text != ''")
    distinct_df, metrics = stage_and_measure(
        non_empty_df.distinct(),
        size=F.sum(F.octet_length(F.concat_ws(" ", "id", "text"))),
    )
    partitioned_df = distinct_df.repartition(
        (metrics["size"] or 0) // partition_bytes + 1
    )
    automata_df = stage(partitioned_df.mapInArrow(compile_partition, "content binary"))
    content_columns = (
        spark.read.schema(automata_df.schema).parquet(path).toArrow()["content"]
        for path in automata_df.inputFiles()
    )
    file_names = [
        ship_file(spark, content.as_py())
        for column in content_columns
        for content in column
    ]
    release_staged(distinct_df, automata_df)
    return file_names


def _match_column(
    spark: SparkSession,
    text: str,
    automaton_files: list[str],
    window: int,
    replacement: str | None = None,
) -> Column:
    """Return a ``MATCHES_TYPE`` struct column, with an extra ``cut_text`` field if ``replacement`` is given."""
    fields = (
        [*MATCHES_TYPE]
        if replacement is None
        else [*MATCHES_TYPE, pa.field("cut_text", pa.string())]
    )

    def match_batch(texts: pa.Array) -> pa.Array:
        matches = match_texts(
            texts,
            [ItemMatcher(memory_map_file(name), window) for name in automaton_files],
        )
        redacted = (
            []
            if replacement is None
            else [replace_spans(texts, matches.field("spans"), replacement)]
        )
        return pa.StructArray.from_arrays(
            [*matches.flatten(), *redacted], fields=fields
        )

    return text_udf(spark, match_batch, pa.struct(fields))(text)
