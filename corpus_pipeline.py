"""From raw documents to packed training sequences, in five stages.

Each stage takes the session, the previous stage's output, and the data directory, which also contains ``labels`` and
``benchmark``. Every stage except the last preserves its input columns.

Extra columns pass through unchanged, regardless of name, until packing drops them. Rows are never dropped because of
a null id, language, source or ``n_chars``, and empty input produces empty output.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright import get_session
from tablewright.llm.core.tables import read_corpus_table
from tablewright.llm.core.workers import temp_column_name
from tablewright.llm.decontamination import decontaminate
from tablewright.llm.jobs import learn_corpus_lexicon
from tablewright.llm.packing import SequenceFormat, pack_online
from tablewright.llm.secrets import SecretModel, redact_secrets, starter_findings
from tablewright.llm.similarity import drop_near_duplicates
from tablewright.llm.tokens import tokenizer_file
from tablewright.llm.toxicity import drop_toxic
from tablewright.sources import files
from tablewright.sources.scratch import release_staged, stage
from tablewright.sources.store import TableStore


def remove_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with a grammar-based toxicity score of 0.7 or more, using a lexicon learned from the labels.

    Null and empty texts score 0 and are kept. Each text is scored in full, so duplicates are all kept or all dropped.
    Falls back to the built-in English insult lexicon unless the labels contain both classes.
    """
    return drop_toxic(docs, learn_corpus_lexicon(spark, docs, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each cluster of exact and near duplicates.

    Texts are compared in full. Null ids sort last, and duplicate rows are reduced to one. Texts without words,
    including null and empty texts, are never treated as duplicates and are all kept.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that match benchmark items, and drop documents that are more than half contaminated.

    Documents that are exactly half contaminated are kept, as are null and empty texts. An empty benchmark keeps every
    document. Each text is searched in full, and duplicate rows get the same edits.
    """
    return _apply_text_transform(
        docs,
        lambda df: decontaminate(df, read_corpus_table(spark, sf_dir, "benchmark")),
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials anywhere in a text, regardless of its length.

    All rows are kept, including duplicates, and null and empty texts are unchanged. A null source is treated as an
    empty path. The forest model is loaded from ``secret_model.json`` in the data directory if that file exists, and
    is otherwise fitted on the starter findings.
    """
    path = f"{sf_dir}/secret_model.json"
    model = (
        SecretModel.load(spark, path)
        if files.exists(spark, path)
        else SecretModel.fit(starter_findings(spark))
    )
    return _apply_text_transform(
        docs, lambda df: redact_secrets(df, model, path="source")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and return each piece's token ids, checksum and position in a 2048-token sequence.

    A null or empty text yields only the EOS token, and long texts are split without truncation. Duplicate rows are
    each packed.
    """
    pieces = pack_online(docs, SequenceFormat(tokenizer_file())).withColumn(
        "ids_crc32", F.crc32("ids")
    )
    return pieces.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("toxicity", remove_toxic_documents),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_passages),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared scratch directory.

    If ``work_dir`` is set, results are checkpointed there instead, as tables named after the stages. An interrupted
    run resumes after its last completed stage, so a ``work_dir`` must not be reused for a different input.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage_fn in STAGES:
        previous_df = docs
        run_stage = partial(stage_fn, spark, docs, sf_dir)
        docs = (
            TableStore(spark, work_dir).create_if_absent(name, run_stage)
            if work_dir
            else stage(run_stage())
        )
        release_staged(previous_df)
    return docs


def _apply_text_transform(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a text transform and recompute ``n_chars`` for rows whose text changed."""
    original_col = temp_column_name()
    transformed_df = transform(docs.withColumn(original_col, F.col("text")))
    n_chars = F.when(F.col("text") != F.col(original_col), F.length("text")).otherwise(
        F.col("n_chars")
    )
    return transformed_df.withColumn("n_chars", n_chars).drop(original_col)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--input", required=True, help="folder with the documents, labels and benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the packed pieces, as Parquet"
    )
    parser.add_argument(
        "--work",
        help="folder that keeps the result of every stage, so that a stopped run can go on",
    )
    args = parser.parse_args()
    run(get_session(), args.input, args.work).write.parquet(args.output)
