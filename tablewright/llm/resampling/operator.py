"""Importance resampling in two scans: count features, then compute document weights. Text is never shuffled."""

from __future__ import annotations

import json
import math
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.columns import alias_columns
from tablewright.functions.ordering import desc
from tablewright.llm.core.sampling import seeded_uniform
from tablewright.llm.core.tables import text_digest
from tablewright.llm.core.workers import (
    ship_package,
    temp_column_name,
    to_struct_array,
    iter_text_slices,
    text_udf,
    with_struct_fields,
)
from tablewright.llm.resampling.features import NgramFeatures
from tablewright.operators.joins import union_all
from tablewright.operators.windows import SlicedWindow, running_count
from tablewright.session import run_concurrently
from tablewright.sources import files
from tablewright.sources.scratch import stage, stage_and_measure


@dataclass(frozen=True)
class ImportanceModel:
    """Importance model whose ``gains`` hold each feature bucket's target-to-raw log-likelihood ratio, in millinats."""

    features: NgramFeatures
    gains: Sequence[int]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        target: DataFrame,
        text: str = "text",
        target_text: str = "text",
        features: NgramFeatures = NgramFeatures(),
    ) -> ImportanceModel:
        """Fit log-likelihood ratios from feature counts over the full text of both corpora, including duplicates.

        Counts use add-one smoothing, so an empty table yields the uniform distribution.
        """
        raw_counts, target_counts = run_concurrently(
            docs.sparkSession,
            lambda: _count_features(docs, text, features),
            lambda: _count_features(target, target_text, features),
        )
        raw_total, target_total = (
            float(counts.total() + features.buckets)
            for counts in (raw_counts, target_counts)
        )
        ratios = (
            (target_counts[bucket] + 1)
            * raw_total
            / ((raw_counts[bucket] + 1) * target_total)
            for bucket in range(features.buckets)
        )
        return cls(features, [math.floor(1000 * math.log(ratio)) for ratio in ratios])

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ImportanceModel:
        """Load a model written by ``save``."""
        model_data = json.loads(files.read_text(spark, path))
        return cls(NgramFeatures(**model_data["features"]), model_data["gains"])

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new JSON file."""
        files.create_text(spark, path, json.dumps(asdict(self)))

    def weigh(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add ``n_words``, ``n_features`` and ``weight`` (the sum of feature gains). All are 0 for text with no words."""
        result_type = pa.struct(
            dict.fromkeys(["n_words", "n_features", "weight"], pa.int64())
        )

        def compute_weights(texts: pa.Array) -> pa.Array:
            sums = list(map(self._sums, _texts_to_bytes(texts)))
            return to_struct_array(
                result_type,
                *([row[field_idx] for row in sums] for field_idx in range(3)),
            )

        return with_struct_fields(
            docs, text_udf(docs.sparkSession, compute_weights, result_type)(text)
        )

    def _sums(self, content: bytes) -> tuple[int, int, int]:
        num_words = num_features = weight = 0
        for n, buckets in self.features.of(content):
            num_words += len(buckets) * (n == 1)
            num_features += len(buckets)
            weight += sum(map(self.gains.__getitem__, buckets))
        return num_words, num_features, weight


def rank_by_importance(
    docs: DataFrame,
    model: ImportanceModel,
    percent: int,
    doc_id: str = "doc_id",
    text: str = "text",
    min_words: int = 20,
    seed: int = 0,
) -> DataFrame:
    """Sample ``percent`` of the documents with at least ``min_words`` (rounded down) by weight, without replacement.

    Returns one row per input row, with only ``doc_id``, the text's ``digest``, the columns added by ``weigh``,
    ``score`` and ``rank``. Uses Gumbel top-k sampling: the score is the weight plus Gumbel noise derived from a hash
    of ``seed`` and the id, and the highest scores form the sample. ``rank`` is 1-based, and null for unsampled rows.

    Ties are broken by ascending id. A null id hashes like an empty one and sorts last. Duplicate rows get consecutive
    ranks, null or empty text has no words, long text is not truncated, and empty input produces empty output.
    """
    weighted_df = model.weigh(
        docs.select(*alias_columns(doc_id=doc_id, digest=text_digest(text), text=text))
    ).drop("text")
    noise = F.floor(-1000 * F.ln(-F.ln(seeded_uniform(seed, "doc_id"))))
    sort_cols = alias_columns(
        score=F.col("weight") + noise,
        lacks_id=F.isnull("doc_id"),
        row=F.monotonically_increasing_id(),
    )
    is_eligible = F.col("n_words") >= min_words
    scored_df, metrics = stage_and_measure(
        weighted_df.select("*", *sort_cols), eligible=F.count_if(is_eligible)
    )
    eligible_df = scored_df.filter(is_eligible)
    order_by = [desc("score"), "lacks_id", "doc_id", "digest", "row"]
    ranked_df = SlicedWindow.fit(
        eligible_df, order_by, rows=metrics["eligible"]
    ).running(eligible_df, place=running_count())
    rank = F.when(
        F.col("place") <= percent * metrics["eligible"] // 100, F.col("place")
    )
    return union_all([ranked_df, scored_df.filter(~is_eligible)]).select(
        *weighted_df.columns, "score", rank.alias("rank")
    )


def resample(
    docs: DataFrame, ranked_df: DataFrame, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Filter ``docs`` to the rows sampled by ``rank_by_importance``, leaving them unchanged.

    Rows with the same id and text are kept or dropped together.
    """
    sampled_keys = (
        ranked_df.filter(F.isnotnull("rank")).select("doc_id", "digest").distinct()
    )
    id_col = temp_column_name()
    digest_col = temp_column_name()
    join_condition = F.equal_null(doc_id, id_col) & F.equal_null(
        text_digest(text), digest_col
    )
    return docs.join(
        stage(sampled_keys).toDF(id_col, digest_col), join_condition, "left_semi"
    )


def _texts_to_bytes(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def _count_features(docs: DataFrame, text: str, features: NgramFeatures) -> Counter:
    """Count features by bucket. At most one row per bucket is emitted by each task or collected to the driver."""
    ship_package(docs.sparkSession)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        slices = (
            batch[0][row_slice]
            for batch in batches
            for row_slice in iter_text_slices(batch[0])
        )
        for content in (
            content for texts in slices for content in _texts_to_bytes(texts)
        ):
            for _, buckets in features.of(content):
                counts.update(buckets)
        if counts:
            yield pa.record_batch(
                {"bucket": list(counts), "count": list(counts.values())}
            )

    partial_counts = docs.select(text).mapInArrow(
        count_partition, "bucket long, count long"
    )
    return Counter(dict(partial_counts.groupBy("bucket").sum("count").collect()))
