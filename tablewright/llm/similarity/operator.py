"""End-to-end Jaccard join: signature-based candidate generation, exact verification and connected components.

Shingles are compared by their 64-bit hashes and texts by a 128-bit digest; everything else is exact.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import alias_columns
from tablewright.llm.core.filters import split_by_bloom_filter
from tablewright.llm.core.tables import text_digest
from tablewright.llm.core.workers import temp_column_name, text_udf, with_struct_fields
from tablewright.llm.similarity.candidates import (
    build_candidate_groups,
    profile_text,
    text_key,
)
from tablewright.llm.similarity.shingles import ShingleSets, Similarity
from tablewright.llm.similarity.verification import BLOCK_SHINGLES, verify_candidates
from tablewright.operators.aggregates import aggregate_by_key
from tablewright.operators.components import find_component_roots
from tablewright.sources.scratch import release_staged, stage, stage_and_measure


def jaccard_join(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    similarity: Similarity = Similarity(),
    block_shingles: int = BLOCK_SHINGLES,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct texts, and a mapping from each document to its representative.

    A text's representative is the lowest id among its exact duplicates. Pairs have ``left_id``, ``right_id`` and
    ``jaccard``, with ``left_id <= right_id``. The mapping has ``doc_id`` and ``representative_id``. A document with
    no words is its own representative.
    """
    profiles, links = _find_links(docs, doc_id, text, similarity, True, block_shingles)
    members = _with_canonical_node(profiles).select(
        "doc_id", F.col("first.doc_id").alias("representative_id")
    )
    return (
        links.select(
            *alias_columns(left_id="other.doc_id", right_id="node.doc_id"), "jaccard"
        ),
        members,
    )


def near_duplicate_groups(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    similarity: Similarity = Similarity(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return only ``doc_id``, ``n_shingles`` and ``component_id`` for each input row.

    ``component_id`` is the lowest id in the row's connected component, including its own. Text that is null or has
    no words has no shingles and matches nothing. Rows are linked by text, never by a duplicate id alone. A row with
    a null id joins its component but does not determine its id. Texts are never truncated, other columns are
    ignored, and empty input produces empty output.
    """
    profiles, links = _find_links(docs, doc_id, text, similarity, False, block_shingles)
    return _with_canonical_node(profiles, links).select(
        "doc_id", "n_shingles", F.col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    similarity: Similarity = Similarity(),
) -> DataFrame:
    """Keep the row with the lowest id in each of the ``near_duplicate_groups``, preserving all columns.

    Null ids sort last. Ties on id are broken by text digest, and ties on both id and text are broken arbitrarily.
    Rows with no words belong to no group and are always kept.
    """
    grouped_df = _with_canonical_node(
        *_find_links(docs, doc_id, text, similarity, False, BLOCK_SHINGLES)
    )
    node_counts = (
        grouped_df.filter("has_company")
        .groupBy(*alias_columns(node=_node_id(), stays=_node_id() == F.col("first")))
        .count()
    )
    duplicates = node_counts.filter("NOT stays OR count > 1").select(
        "node.doc_id", "node.digest", "stays"
    )
    decisions, metrics = stage_and_measure(duplicates, repeated=F.count_if("stays"))
    match_id_col, digest_col, keep_col = temp_cols = [
        temp_column_name() for _ in decisions.columns
    ]
    join_condition = F.col(doc_id).eqNullSafe(F.col(match_id_col)) & (
        text_digest(text) == F.col(digest_col)
    )
    possible_matches, unaffected_df = split_by_bloom_filter(
        docs, doc_id, decisions.select("doc_id")
    )
    joined_df = possible_matches.join(
        decisions.toDF(*temp_cols), join_condition, "left"
    )
    retained_df = joined_df.filter(F.isnull(keep_col))
    if metrics["repeated"]:
        deduplicated_df = (
            joined_df.filter(keep_col)
            .groupBy(digest_col)
            .agg(F.first(F.struct("*")).alias("row"))
        )
        retained_df = retained_df.union(deduplicated_df.select("row.*"))
    return unaffected_df.union(retained_df.drop(*temp_cols))


def _node_id() -> Column:
    """Build a node id that sorts by ``doc_id``, nulls last. A text is identified by the lowest node id of its rows."""
    return F.struct(F.isnull("doc_id").alias("lacks_id"), "doc_id", "digest")


def _find_links(
    docs: DataFrame,
    doc_id: str,
    text: str,
    similarity: Similarity,
    all_links: bool,
    block_shingles: int,
) -> tuple[DataFrame, DataFrame]:
    """Return a narrow profile row per document, and the links between similar texts.

    The documents are scanned three times: to profile their shingle sets, to compute signatures, and to fetch one copy
    of each candidate. The last join also matches on id, so a heavily duplicated text does not become a hot key.
    """
    spark = docs.sparkSession
    texts = docs.select(*alias_columns(doc_id=doc_id, text=text))
    keyed_df = texts.withColumns(
        {"key": text_key("text"), "digest": text_digest("text")}
    )
    profiled_texts = with_struct_fields(
        keyed_df, profile_text(spark, "text", similarity)
    )
    profiles, metrics = stage_and_measure(
        profiled_texts.drop("text"), shingles=F.sum("n_shingles")
    )
    candidates = build_candidate_groups(
        texts, profiles, metrics["shingles"] or 0, similarity
    )

    def compute_shingles(batch: pa.Array) -> pa.Array:
        return ShingleSets.of(batch, similarity.words).to_arrow()

    leaders = aggregate_by_key(
        candidates, "key", leaders=F.sort_array(F.collect_list("leader"))
    )
    representatives = aggregate_by_key(
        profiles, "digest", wanted_key=F.min("key"), wanted_id=F.min("doc_id")
    ).drop("digest")
    lookup_df = stage(
        representatives.join(
            leaders.withColumnRenamed("key", "wanted_key"), "wanted_key"
        )
    )
    possible_matches, _ = split_by_bloom_filter(
        texts, "doc_id", lookup_df.select("wanted_id")
    )
    candidate_texts = possible_matches.join(
        lookup_df,
        (text_key("text") == F.col("wanted_key")) & F.equal_null("doc_id", "wanted_id"),
    )
    distinct_texts = candidate_texts.groupBy("text", "leaders").agg(
        F.min("doc_id").alias("doc_id")
    )
    shingles = text_udf(spark, compute_shingles, pa.list_(pa.int64()))("text")
    shingled_df = distinct_texts.withColumns(
        {"digest": text_digest("text"), "shingles": shingles}
    )
    shingle_sets = stage(
        shingled_df.select(
            "leaders",
            "shingles",
            *alias_columns(node=_node_id(), size=F.size("shingles").cast("long")),
        )
    )
    members = shingle_sets.select(
        F.explode("leaders").alias("leader"), "node", "size", "shingles"
    )
    links = verify_candidates(members, similarity, all_links, block_shingles)
    release_staged(candidates, lookup_df, shingle_sets)
    return profiles, links


def _with_canonical_node(
    profiles: DataFrame, links: DataFrame | None = None
) -> DataFrame:
    """Add ``first``, the lowest node id among each row's exact duplicates and any rows connected to it by ``links``."""
    candidate_nodes = profiles.filter("n_shingles > 0").select(
        "digest", _node_id().alias("first")
    )
    if links is not None:
        candidate_nodes = candidate_nodes.union(
            find_component_roots(links).select("node.digest", "root")
        )
    canonical_nodes = aggregate_by_key(
        candidate_nodes, "digest", first=F.min("first"), has_company=F.count("*") > 1
    )
    return profiles.join(
        canonical_nodes.filter("has_company"), "digest", "left"
    ).withColumn("first", F.coalesce("first", _node_id()))
