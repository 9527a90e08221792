"""Jobs that run the corpus operators on full tables in a data directory, using production settings.

Jobs that fit a model may accept a model path. The first run saves the model there, and later runs load it.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.columns import alias_columns
from tablewright.llm.clustering import VaFile, k_means
from tablewright.llm.core.tables import read_corpus_table
from tablewright.llm.decontamination import find_contamination
from tablewright.llm.mixing import (
    mix_sources,
    plan_mix,
    compute_source_sizes,
    with_copy_counts,
    with_named_weights,
    with_round_robin_weights,
    word_count,
)
from tablewright.llm.neighbours import VectorIndex
from tablewright.llm.packing import (
    SequenceFormat,
    pack_matrices,
    pack_online,
    write_matrices,
)
from tablewright.llm.resampling import ImportanceModel, rank_by_importance, resample
from tablewright.llm.secrets import SecretModel, scan_secrets, starter_findings
from tablewright.llm.sharding import assign_shards, compute_shard_id
from tablewright.llm.similarity import near_duplicate_groups
from tablewright.llm.tokens import PieceVocabulary, count_tokens, tokenizer_file
from tablewright.llm.toxicity import THRESHOLD, Lexicon, learn_lexicon, score_toxicity
from tablewright.llm.url_lists import classify_captures, build_validity_intervals
from tablewright.operators.aggregates import with_global_aggregates
from tablewright.sources import files
from tablewright.sources.scratch import new_output_path, release_staged, stage

__all__ = [
    "benchmark_contamination",
    "capture_verdicts",
    "document_shards",
    "embedding_clusters",
    "importance_sample",
    "mixed_corpus",
    "near_duplicates",
    "nearest_neighbours",
    "packed_token_matrices",
    "resampled_corpus",
    "secret_scan",
    "sequence_packing",
    "source_mix",
    "token_counts",
    "toxicity_scores",
]

Model = TypeVar("Model", ImportanceModel, Lexicon, SecretModel, VectorIndex)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by a ten-word benchmark window, and summarise the matched items.

    ``items_sha256`` is the digest of the item ids, sorted as strings and joined with commas.
    """
    docs, items = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    summary_cols = alias_columns(
        n_items=F.size("item_ids").cast("long"),
        items_sha256=F.sha2(F.array_join("item_ids", ","), 256),
        contaminated=F.col("n_hit") > 0,
    )
    return find_contamination(docs, items).select(
        "doc_id", "n_words", "n_hit", *summary_cols
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components, linking pairs with Jaccard similarity >= 0.8 on 5-word shingles."""
    return near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))


def token_counts(
    spark: SparkSession, data_dir: str, vocabulary_path: str | None = None
) -> DataFrame:
    """Count each document's words and subword tokens, using greedy longest-match tokenisation."""
    vocabulary = PieceVocabulary.load(vocabulary_path or tokenizer_file())
    counts_df = count_tokens(
        read_corpus_table(spark, data_dir, "documents"), vocabulary
    )
    return counts_df.select("doc_id", "n_words", "n_tokens", "n_unknown")


def is_held_out() -> Column:
    """Flag a third of the documents as held out, by ``doc_id`` hash. Their labels must not be used for training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def learn_corpus_lexicon(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> Lexicon:
    """Learn a toxicity lexicon from ``docs`` and the labels in ``data_dir``, excluding held-out labels."""
    return learn_lexicon(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    )


def toxicity_scores(
    spark: SparkSession, data_dir: str, lexicon_path: str | None = None
) -> DataFrame:
    """Return each document's toxicity score, prediction (score >= 0.7) and held-out flag."""
    docs = read_corpus_table(spark, data_dir, "documents")
    lexicon = _load_or_fit(
        spark,
        Lexicon,
        lexicon_path,
        lambda: learn_corpus_lexicon(spark, docs, data_dir),
    )
    scored_df = score_toxicity(docs, lexicon)
    predicted = (F.col("score") >= THRESHOLD).cast("int")
    return scored_df.select(
        "doc_id",
        *alias_columns(held_out=is_held_out(), score="score", predicted=predicted),
        "n_clauses",
    )


def packed_token_matrices(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Write all documents as matrices with 2048 token ids per row, and return each row's metadata and checksums."""
    sequence_format = SequenceFormat(tokenizer_path or tokenizer_file())
    sequences = pack_matrices(
        read_corpus_table(spark, data_dir, "documents"), sequence_format
    )
    written_df = write_matrices(
        sequences, output_dir or new_output_path(spark, "token-matrices")
    )
    checksums = alias_columns(
        ids_crc32=F.crc32("input_ids"), positions_crc32=F.crc32("position_ids")
    )
    return written_df.select(
        "sequence_id", "n_tokens", "cu_seqlens", "doc_ids", "doc_starts", *checksums
    )


def sequence_packing(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Pack all documents into 2048-token sequences, and return each piece's position and checksum."""
    sequence_format = SequenceFormat(tokenizer_path or tokenizer_file())
    pieces = pack_online(
        read_corpus_table(spark, data_dir, "documents"), sequence_format
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset"
    )


def secret_scan(
    spark: SparkSession,
    data_dir: str,
    findings_path: str | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Locate credentials in each document with a forest trained on reviewed findings (default: the starter set)."""

    def fit() -> SecretModel:
        return SecretModel.fit(
            spark.read.parquet(findings_path)
            if findings_path
            else starter_findings(spark)
        )

    model = _load_or_fit(spark, SecretModel, model_path, fit)
    scanned_df = scan_secrets(
        read_corpus_table(spark, data_dir, "documents"), model, path="source"
    )
    return scanned_df.select(
        "doc_id", "n_candidates", F.size("secrets").alias("n_secrets"), "secrets"
    )


def document_shards(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """Assign each document a shard and slot, and compute the shard it would get if one more shard were added.

    ``size`` is the text's UTF-8 byte length plus one for a newline. Null text is treated as empty, with checksum 0.
    """
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    metadata_cols = alias_columns(
        size=F.length(text_bytes).cast("long") + 1,
        text_crc32=F.crc32(text_bytes),
        law=F.lit("key"),
    )
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", *metadata_cols
    )
    sharded_df = assign_shards(
        docs.withColumn("grown_shard", compute_shard_id(spark, "doc_id", shards + 1)),
        "doc_id",
        shards,
    )
    return sharded_df.select(*docs.columns, "shard", "slot", "grown_shard")


def nearest_neighbours(
    spark: SparkSession,
    data_dir: str,
    k: int = 10,
    target_recall: float = 0.98,
    index_dir: str | None = None,
) -> DataFrame:
    """Find the ``k`` nearest neighbours of each embedding whose id is divisible by 100.

    The search depth is first calibrated against brute-force search to reach ``target_recall``.
    """
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    index = _load_or_fit(
        spark, VectorIndex, index_dir, lambda: VectorIndex.build(vectors)
    )
    return index.search(vectors.filter("vec_id % 100 = 0"), k, target_recall)


def capture_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each crawl capture using the URL list entries that were valid at fetch time."""
    captures, entries = (
        read_corpus_table(spark, data_dir, name)
        for name in ("captures", "list_entries")
    )
    return classify_captures(captures, build_validity_intervals(entries))


def embedding_clusters(
    spark: SparkSession,
    data_dir: str,
    clusters: int = 40,
    rounds: int = 5,
    dimension: int = 64,
    seed: int = 2,
) -> DataFrame:
    """Run exact k-means in integer arithmetic, and return each embedding's cluster and squared distance.

    ``cluster_inertia`` and ``inertia`` sum the squared distances per cluster and overall. ``centroid_sha256`` is the
    digest of the centroid's components, joined with commas.
    """
    va_file = VaFile.build(read_corpus_table(spark, data_dir, "embeddings"), dimension)
    clustering = k_means(va_file, clusters, rounds, seed)
    release_staged(va_file.entries)
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    summary_df = with_global_aggregates(
        clustering.clusters, clustering.clusters, total=F.sum("inertia")
    )
    summary_df = summary_df.select(
        "cluster",
        *alias_columns(
            cluster_inertia="inertia", inertia="total", centroid_sha256=digest
        ),
    )
    return clustering.members.join(summary_df, "cluster").select(
        "vec_id", "cluster", "distance", *summary_df.columns[1:]
    )


def source_mix(
    spark: SparkSession,
    data_dir: str,
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    max_repeats: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Count the words each document contributes to a weighted mix (default: 150% of all words, at most 2x a source)."""
    raw_docs = read_corpus_table(spark, data_dir, "documents")
    docs = stage(raw_docs.select("doc_id", "source", word_count("text").alias("size")))
    plan = plan_mix(
        with_round_robin_weights(compute_source_sizes(docs, "size"), weights),
        share,
        max_repeats,
    )
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return with_copy_counts(docs, plan, seed=seed).select(
        "doc_id", "size", "source_size", "target", sampled_words
    )


def mixed_corpus(
    spark: SparkSession,
    data_dir: str,
    weights: Mapping[str, float] | None = None,
    other_weight: float = 1.0,
    share: float = 1.0,
    max_repeats: float = 4.0,
    seed: int = 0,
) -> DataFrame:
    """Resample the documents to match the named source weights, numbering each document's repeats in ``copy``.

    Sources missing from ``weights``, including the null source, use ``other_weight``.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    sources = with_named_weights(
        compute_source_sizes(docs, word_count("text")), weights or {}, other_weight
    )
    return mix_sources(docs, plan_mix(sources, share, max_repeats), seed=seed)


def importance_sample(
    spark: SparkSession,
    data_dir: str,
    percent: int = 5,
    seed: int = 42,
    model_path: str | None = None,
) -> DataFrame:
    """Weight documents by n-gram similarity to the benchmark, and rank a weighted sample (5% by default)."""
    docs = read_corpus_table(spark, data_dir, "documents")

    def fit() -> ImportanceModel:
        return ImportanceModel.fit(
            docs, read_corpus_table(spark, data_dir, "benchmark")
        )

    ranked_df = rank_by_importance(
        docs, _load_or_fit(spark, ImportanceModel, model_path, fit), percent, seed=seed
    )
    return ranked_df.select("doc_id", "n_features", "weight", "score", "rank")


def resampled_corpus(
    spark: SparkSession,
    data_dir: str,
    target: str = "benchmark",
    percent: int = 5,
    seed: int = 42,
) -> DataFrame:
    """Sample documents, favouring those similar to the texts in the ``target`` table, and return them unchanged."""
    docs, target_docs = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", target)
    )
    return resample(
        docs,
        rank_by_importance(
            docs, ImportanceModel.fit(docs, target_docs), percent, seed=seed
        ),
    )


def _load_or_fit(
    spark: SparkSession, kind: type[Model], path: str | None, fit: Callable[[], Model]
) -> Model:
    if path is None:
        return fit()
    if not files.exists(spark, path):
        fit().save(spark, path)
    return kind.load(spark, path)
