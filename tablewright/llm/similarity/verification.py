"""Exact Jaccard verification within candidate groups, computed in tiles of bounded size."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import alias_columns
from tablewright.llm.similarity.shingles import Similarity
from tablewright.operators.components import find_component_roots
from tablewright.operators.joins import union_all
from tablewright.sources.scratch import release_staged, stage, stage_and_count

# A tile compares two blocks of about this many shingles. A fixed per-set overhead also bounds the sets per block.
BLOCK_SHINGLES = 2**18
SET_OVERHEAD_SHINGLES = 256
BATCH_COLUMNS = 2048
# Children per block in the tree used for the first pass over a large candidate group.
TREE_FANOUT = 32


def verify_candidates(
    members: DataFrame, similarity: Similarity, every_link: bool, block_shingles: int
) -> DataFrame:
    """Return a staged DataFrame of similarity links (``node``, ``other``, ``jaccard``) within each candidate group.

    ``members`` has columns ``leader``, ``node``, ``size`` and ``shingles``. If ``every_link`` is false, the pairs only
    preserve the connected components and ``jaccard`` is null. Large groups then get a linear-cost first pass. The
    links it finds are contracted, and only pairs with a set outside the group's largest component are compared further.
    """

    def compare_and_stage(tiles: DataFrame, *known_links: DataFrame) -> DataFrame:
        return stage(
            union_all(
                [_compare(tiles, similarity, every_link), *known_links]
            ).distinct()
        )

    group_aggs = alias_columns(
        blocks=F.least(F.ceil(F.sum(_set_weight()) / block_shingles), F.count("*")),
        smallest=F.min("size"),
    )
    large_groups, row_count = stage_and_count(
        members.groupBy("leader").agg(*group_aggs).filter("blocks > 1")
    )
    single_tile_cols = dict.fromkeys(["low", "high", "block"], F.lit(0).cast("long"))
    tiles = [
        members.join(large_groups, "leader", "left_anti").withColumns(single_tile_cols)
    ]
    known_links = []
    staged = [large_groups]
    large_group_members = members.join(large_groups, "leader").withColumn(
        "open", F.lit(True)
    )
    if row_count and not every_link:
        roots = find_component_roots(
            compare_and_stage(_build_tree_tiles(large_group_members))
        )
        known_links.append(roots.withColumnRenamed("root", "other"))
        large_group_members, row_count = stage_and_count(
            _filter_disconnected_groups(large_group_members, roots)
        )
        staged.append(large_group_members)
    if row_count:
        staged.append(
            candidates := stage(
                _prune_low_overlap_sets(large_group_members, similarity)
            )
        )
        tiles.append(_build_exhaustive_tiles(candidates, block_shingles))
    links = compare_and_stage(union_all(tiles), *known_links)
    release_staged(*staged)
    return links


def _set_weight() -> Column:
    return F.col("size") + SET_OVERHEAD_SHINGLES


def _compare(tiles: DataFrame, similarity: Similarity, every_link: bool) -> DataFrame:
    """Compare the sets in each tile's ``low`` block against its ``high`` block, which may be the same block."""

    def find_links(tile: pa.Table) -> pa.Table:
        return _find_links_in_tile(tile, similarity, every_link)

    output_schema = tiles.select(
        "node", *alias_columns(other="node", jaccard=F.lit(None).cast("double"))
    ).schema
    grouped = tiles.select(
        "leader", "low", "high", "block", "node", "shingles"
    ).groupBy("leader", "low", "high")
    ordered_pair_cols = alias_columns(
        node=F.greatest("node", "other"), other=F.least("node", "other")
    )
    return grouped.applyInArrow(find_links, output_schema).select(
        *ordered_pair_cols, "jaccard"
    )


def _pair_blocks(members: DataFrame, partner_blocks: Column) -> DataFrame:
    paired = members.select(
        "leader",
        "node",
        "shingles",
        "block",
        F.explode(partner_blocks).alias("partner"),
    )
    return paired.withColumns(
        {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
    )


def _build_tree_tiles(members: DataFrame) -> DataFrame:
    """Hash-partition each group into a tree of blocks, pairing each with its parent to connect near-duplicates."""
    block = F.col("block")
    num_blocks = F.col("blocks")
    parent = F.floor((block - 1) / TREE_FANOUT)
    children = F.sequence(TREE_FANOUT * block + 1, TREE_FANOUT * (block + 1))
    partner_blocks = F.filter(
        F.array_append(children, parent), lambda x: x.between(0, num_blocks - 1)
    )
    return _pair_blocks(
        members.withColumn("block", F.pmod(F.xxhash64("node"), num_blocks)),
        partner_blocks,
    )


def _filter_disconnected_groups(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Keep groups with multiple connected components, and flag members outside the largest component as ``open``."""
    with_roots = members.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    group_aggs = alias_columns(
        largest=F.max(F.struct("count", "root"))["root"], components=F.count("*")
    )
    disconnected = stage(
        with_roots.groupBy("leader", "root")
        .count()
        .groupBy("leader")
        .agg(*group_aggs)
        .filter("components > 1")
    )
    return (
        with_roots.join(disconnected, "leader")
        .withColumn("open", F.col("root") != F.col("largest"))
        .select(members.columns)
    )


def _prune_low_overlap_sets(members: DataFrame, similarity: Similarity) -> DataFrame:
    """Drop sets that have too many unshared shingles to match any other set in their group.

    This avoids pairwise comparison of pages that share a template but little else.
    """
    tagged = members.withColumn("tag", F.xxhash64("node"))
    exploded = tagged.select("leader", "tag", F.explode("shingles").alias("shingle"))
    shingle_counts = exploded.groupBy("leader", "shingle").agg(
        *alias_columns(holders=F.count("*"), tag=F.min("tag"))
    )
    unshared_counts = (
        shingle_counts.filter("holders = 1")
        .groupBy("leader", "tag")
        .agg(F.count("*").alias("own"))
    )
    max_overlap = F.col("size") - F.zeroifnull("own")
    can_match = similarity.links(
        max_overlap, F.col("size"), F.greatest(max_overlap, "smallest")
    )
    return tagged.join(unshared_counts, ["leader", "tag"], "left").filter(can_match)


def _build_exhaustive_tiles(members: DataFrame, block_shingles: int) -> DataFrame:
    """Hash-partition each group into blocks, ``open`` sets first, and pair every open block with all blocks."""
    is_open = F.col("open")
    block_aggs = alias_columns(
        open_blocks=F.ceil(
            F.sum(F.when(is_open, _set_weight()).otherwise(0)) / block_shingles
        ),
        settled_blocks=F.ceil(
            F.sum(F.when(is_open, 0).otherwise(_set_weight())) / block_shingles
        ),
    )
    block_counts = stage(
        members.groupBy("leader").agg(*block_aggs).filter("open_blocks > 0")
    )
    block = F.expr(
        "if(open, pmod(xxhash64(node), open_blocks), open_blocks + pmod(xxhash64(node), settled_blocks))"
    )
    partner_blocks = F.expr(
        "sequence(0, open_blocks + if(open, settled_blocks, 0) - 1)"
    )
    return _pair_blocks(
        members.join(block_counts, "leader").withColumn("block", block), partner_blocks
    )


def _find_links_in_tile(
    tile: pa.Table, similarity: Similarity, every_link: bool
) -> pa.Table:
    tile = tile.sort_by("block")
    nodes = tile["node"]
    blocks = tile["block"].to_numpy()
    sets = tile["shingles"].combine_chunks()
    sizes = pc.list_value_length(sets).to_numpy().astype(np.int64)
    left = np.flatnonzero(blocks == blocks[0])
    right = np.flatnonzero(blocks == blocks[-1])
    overlap = _intersection_sizes(sets, sizes, left, right)
    rows, columns = np.nonzero(
        similarity.links(overlap, sizes[left, None], sizes[right])
        & (left[:, None] < right)
    )
    src = left[rows]
    dst = right[columns]
    overlap = overlap[rows, columns]
    if every_link:
        jaccard = overlap / (sizes[src] + sizes[dst] - overlap)
    else:
        roots = _find_component_roots(src, dst, len(nodes))
        src = np.flatnonzero(roots != np.arange(len(nodes)))
        dst = roots[src]
        jaccard = pa.nulls(len(src), pa.float64())
    return pa.table(
        {"node": nodes.take(src), "other": nodes.take(dst), "jaccard": jaccard}
    )


def _intersection_sizes(
    sets: pa.ListArray, sizes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying incidence matrices, skipping shingles that occur only once."""
    shingle_ids = pc.dictionary_encode(sets.flatten()).indices.to_numpy()
    is_shared = np.bincount(shingle_ids) > 1
    set_idx = np.repeat(np.arange(len(sizes)), sizes)
    col_idx = (np.cumsum(is_shared) - 1)[shingle_ids]
    set_idx = set_idx[is_shared[shingle_ids]]
    col_idx = col_idx[is_shared[shingle_ids]]
    overlap = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, is_shared.sum(), BATCH_COLUMNS):
        in_batch = (col_idx >= start) & (col_idx < start + BATCH_COLUMNS)
        incidence = np.zeros(
            (len(sizes), min(BATCH_COLUMNS, is_shared.sum() - start)), np.float32
        )
        incidence[set_idx[in_batch], col_idx[in_batch] - start] = 1
        overlap += (incidence[left] @ incidence[right].T).astype(np.int64)
    return overlap


def _find_component_roots(
    node: np.ndarray, other: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Label each node with the lowest index in its connected component, using vectorized union-find."""
    roots = np.arange(num_nodes)
    while (is_cross_edge := roots[node] != roots[other]).any():
        node = roots[node[is_cross_edge]]
        other = roots[other[is_cross_edge]]
        np.minimum.at(roots, np.maximum(node, other), np.minimum(node, other))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
