"""Tokenise documents into chunks that fit in a sequence and stream them through a packer within each partition."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.core.words import (
    to_binary_array,
    counts_to_offsets,
    positions_within_runs,
)
from tablewright.llm.core.workers import ship_package, iter_text_slices
from tablewright.llm.tokens.encoding import TextEncoder, encoder_for

# The encoder looks up its word cache once per slice, so slices are larger here than elsewhere.
ENCODING_SLICE_BYTES = 2**22
SEQUENCES_PER_PARTITION = 2**32

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class SequenceFormat:
    """Packing settings: the ``tokenizers`` file, the sequence length and the end-of-document token id.

    Set ``escape_special`` to prevent special token injection from text that contains a special token's name.
    """

    tokenizer_path: str
    length: int = 2048
    end_id: int = 0
    escape_special: bool = False

    def __post_init__(self):
        if self.length < 1:
            raise ValueError("A sequence needs room for a token")


def encode_and_chunk(
    doc_ids: pa.Array, texts: pa.Array, encoder: TextEncoder, seq_format: SequenceFormat
) -> pa.RecordBatch:
    """Encode documents and split any longer than a sequence. The first chunk holds the remainder; the rest are full."""
    ids, offsets = encoder.encode(texts)
    ids = np.insert(ids, offsets[1:], seq_format.end_id)
    doc_lengths = np.diff(offsets) + 1
    chunk_counts = -(-doc_lengths // seq_format.length)
    doc_idx = np.repeat(np.arange(len(texts)), chunk_counts)
    chunk_idx = positions_within_runs(chunk_counts)
    end = (
        doc_lengths[doc_idx]
        - (chunk_counts[doc_idx] - 1 - chunk_idx) * seq_format.length
    )
    length = np.minimum(end, seq_format.length)
    columns = {
        "doc_id": doc_ids.take(doc_idx),
        "piece": chunk_idx.astype(np.int32),
        "start": end - length,
        "length": length,
    }
    return pa.record_batch(
        {
            **columns,
            "ids": to_binary_array(
                ids.astype("<u4", copy=False), counts_to_offsets(length)
            ),
        }
    )


def pack_partitions(
    docs: DataFrame,
    doc_id: str,
    text: str,
    seq_format: SequenceFormat,
    pack: Callable[[Batches, int], Batches],
    schema: str,
) -> DataFrame:
    """Call ``pack`` with each partition's stream of chunks and the first sequence id reserved for that partition.

    Sequences never span partitions, so there is no shuffle and a task retry does not affect other tasks.
    """
    spark = docs.sparkSession
    ship_package(spark)
    tokenizer_json = spark.sparkContext.broadcast(
        Path(seq_format.tokenizer_path).read_text(encoding="utf-8")
    )

    def iter_chunks(batches: Batches) -> Batches:
        encoder = encoder_for(tokenizer_json.value, seq_format.escape_special)
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"], ENCODING_SLICE_BYTES):
                yield encode_and_chunk(
                    batch["doc_id"][row_slice],
                    batch["text"][row_slice],
                    encoder,
                    seq_format,
                )

    def pack_partition(batches: Batches) -> Batches:
        if (first_batch := next(batches, None)) is not None:
            yield from pack(
                iter_chunks(chain([first_batch], batches)),
                first_batch["partition"][0].as_py() * SEQUENCES_PER_PARTITION,
            )

    input_df = docs.select(
        F.col(doc_id).alias("doc_id"), F.make_valid_utf8(text).alias("text")
    )
    return input_df.withColumn("partition", F.spark_partition_id()).mapInArrow(
        pack_partition, schema
    )
