"""Exact-distance reranking in tiles. A tile pairs a block of index entries with a batch of queries that probe it."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tablewright.llm.core.words import positions_within_runs
from tablewright.session import shuffle_partitions
from tablewright.sources.scratch import stage, stage_and_measure

TILE_KEYS = ["block", "batch"]
# Queries are chunked so that each query-by-block matrix product has about this many elements.
PRODUCT_ELEMENTS = 2**19
NEIGHBOURS_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "query_hash": pa.int64(),
        "vec_id": pa.int64(),
        "score": pa.float64(),
    }
)


def rerank(
    probes: DataFrame, entries: DataFrame, k: int, dimension: int, batch_queries: int
) -> DataFrame:
    """Return each query's ``k`` nearest probed entries. ``probes`` has one row per query and ``block``."""

    def rerank_tile(batch: pa.Table, block: pa.Table) -> pa.Table:
        return _top_k_in_block(batch, block, k, dimension)

    batches, blocks = (
        df.groupBy(TILE_KEYS) for df in assign_tiles(probes, entries, batch_queries)
    )
    neighbours_df = batches.cogroup(blocks).applyInArrow(
        rerank_tile, from_arrow_schema(NEIGHBOURS_SCHEMA)
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id", "query_hash").orderBy("score", "vec_id")
    )
    return neighbours_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).where(F.col("rank") <= k)


def assign_tiles(
    probes: DataFrame, entries: DataFrame, batch_queries: int
) -> list[DataFrame]:
    """Hash each block's probes into batches of about ``batch_queries`` and replicate the block to every ``batch``.

    Probes are counted per block to handle skew: a hot block is spread over as many tasks as it needs, and a block
    that no query probes is dropped.
    """
    probes = stage(probes)
    batch_counts = probes.groupBy("block").agg(
        F.ceil(F.count("*") / batch_queries).alias("batches")
    )
    staged_counts, metrics = stage_and_measure(batch_counts, tiles=F.sum("batches"))
    probe_batch = F.pmod("query_hash", "batches")
    all_batches = F.explode(F.sequence(F.lit(0), F.col("batches") - 1))
    # Tiles are compute-heavy for their size, so set the partition count explicitly instead of relying on data size.
    num_partitions = min(
        metrics["tiles"] or 1, 4 * shuffle_partitions(probes.sparkSession)
    )
    return [
        df.join(staged_counts, "block")
        .withColumn("batch", batch)
        .drop("batches")
        .repartition(num_partitions, *TILE_KEYS)
        for df, batch in ((probes, probe_batch), (entries, all_batches))
    ]


def to_matrix(vectors: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a float64 matrix."""
    list_array = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    return (
        list_array.flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(len(list_array), dimension)
    )


def _top_k_in_block(
    probes: pa.Table, entries: pa.Table, k: int, dimension: int
) -> pa.Table:
    """Return each probe's ``k`` nearest entries within its ``cells``, or within the whole block if ``cells`` is null."""
    cells, cell_idx = np.unique(entries["cell"].to_numpy(), return_inverse=True)
    ids = entries["id"].to_numpy()
    vectors = to_matrix(entries["vector"], dimension)
    results = []
    for batch in (
        probes.combine_chunks().to_batches(PRODUCT_ELEMENTS // len(ids) + 1)
        if len(ids)
        else ()
    ):
        queries = to_matrix(batch["query"], dimension)
        is_candidate = _probed_cell_mask(batch["cells"], cells)[:, cell_idx] & (
            batch["query_id"].to_numpy()[:, None] != ids
        )
        query_idx, entry_idx = _shortlist_candidates(queries, vectors, is_candidate, k)
        scores = _exact_distances(queries, vectors, query_idx, entry_idx)
        top_k = np.lexsort((ids[entry_idx], scores, query_idx))[
            positions_within_runs(np.bincount(query_idx)) < k
        ]
        query_keys = batch.select(["query_id", "query_hash"]).take(query_idx[top_k])
        results.append(
            pa.record_batch(
                [*query_keys.columns, ids[entry_idx[top_k]], scores[top_k]],
                schema=NEIGHBOURS_SCHEMA,
            )
        )
    return pa.Table.from_batches(results, NEIGHBOURS_SCHEMA)


def _probed_cell_mask(cell_lists: pa.ListArray, cells: np.ndarray) -> np.ndarray:
    """Return a boolean mask of which of a block's ``cells`` each probe selects. A null list selects all cells."""
    cell_idx = (
        pc.index_in(cell_lists.flatten(), pa.array(cells))
        .fill_null(len(cells))
        .to_numpy()
    )
    is_probed = np.zeros((len(cell_lists), len(cells) + 1), bool)
    is_probed[pc.list_parent_indices(cell_lists).to_numpy(), cell_idx] = True
    is_probed[np.flatnonzero(cell_lists.is_null())] = True
    return is_probed


def _shortlist_candidates(
    queries: np.ndarray, vectors: np.ndarray, is_candidate: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Score all pairs with one matrix product and return the candidates within rounding error of the top ``k``."""
    norms = np.einsum("ij,ij->i", queries, queries)[:, None] + np.einsum(
        "ij,ij->i", vectors, vectors
    )
    squared_distances = norms - 2 * queries @ vectors.T
    error_bound = (
        norms * (4 * (vectors.shape[1] + 4) * np.finfo(float).eps)
        + np.finfo(float).tiny
    )
    kth = min(k, len(vectors)) - 1
    threshold = np.partition(
        np.where(is_candidate, squared_distances + error_bound, np.inf), kth, axis=1
    )[:, [kth]]
    return np.nonzero(is_candidate & ~(squared_distances - error_bound > threshold))


def _exact_distances(
    queries: np.ndarray,
    vectors: np.ndarray,
    query_idx: np.ndarray,
    entry_idx: np.ndarray,
) -> np.ndarray:
    """Compute exact Euclidean distances in chunks to bound memory, since ties can shortlist an entire block."""
    scores = np.zeros(len(query_idx))
    step = PRODUCT_ELEMENTS // vectors.shape[1] + 1
    for start in range(0, len(query_idx), step):
        differences = (
            vectors[entry_idx[start : start + step]]
            - queries[query_idx[start : start + step]]
        )
        scores[start : start + step] = np.sqrt(
            np.einsum("ij,ij->i", differences, differences)
        )
    return scores
