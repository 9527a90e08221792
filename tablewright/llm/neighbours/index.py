"""Inverted multi-index stored as a table of entries and searched by joining query probes to entry blocks."""

from __future__ import annotations

import json
import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field, replace
from functools import cached_property
from itertools import takewhile

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.functions.columns import alias_columns
from tablewright.llm.core.sampling import bounded_sample
from tablewright.llm.core.words import counts_to_offsets, positions_within_runs
from tablewright.llm.core.workers import ship_package
from tablewright.llm.neighbours.quantiser import Quantiser
from tablewright.llm.neighbours.reranking import to_matrix, rerank
from tablewright.operators.joins import union_all
from tablewright.session import shuffle_partitions
from tablewright.sources import files
from tablewright.sources.scratch import release_staged, stage

TRAINING_VECTORS = 50_000
# Cap the centroids per codebook so that the collected and broadcast cell size array stays within 8 MB.
MAX_CENTROIDS = 1024
ENTRIES_PER_CELL = 8
# Each task reranks one block of entries, sized within these bounds, against about BATCH_QUERIES queries.
SMALLEST_BLOCK, LARGEST_BLOCK = 256, 8192
BATCH_QUERIES = 8192
CALIBRATION_QUERIES = 200


@dataclass(frozen=True)
class MultiIndex:
    """Index for vectors of one dimension: materialised ``entries`` (``id``, ``vector``, ``cell``) and per-cell counts.

    A vector is invalid if it or its id is null, if it is all zeros, or if it has a null or non-finite component.
    Invalid rows are dropped from both the index and the queries; all other rows are kept. Duplicate rows become
    separate entries, other columns are ignored, and empty input produces an index that returns no results.
    """

    entries: DataFrame
    quantiser: Quantiser
    cell_sizes: np.ndarray
    block_entries: int
    batch_queries: int = BATCH_QUERIES
    _reduced: dict[int, MultiIndex] = field(
        default_factory=dict, init=False, repr=False
    )

    @classmethod
    def build(
        cls,
        df: DataFrame,
        key: str = "vec_id",
        vector: str = "embedding",
        training_vectors: int = TRAINING_VECTORS,
    ) -> MultiIndex:
        """Fit both codebooks on a hash-based sample of at most ``training_vectors`` rows, then index all valid rows.

        Raises ``ValueError`` if the valid vectors have mixed dimensions; use ``VectorIndex`` in that case.
        """
        valid_df = _filter_valid_vectors(df, key, vector)
        (dimension, count), *other_dimensions = _count_by_dimension(
            valid_df
        ).items() or [(1, 0)]
        if other_dimensions:
            raise ValueError(
                "The vectors have different lengths; index them with VectorIndex"
            )
        return cls._of_vectors(valid_df, dimension, count, training_vectors)

    @classmethod
    def _of_vectors(
        cls, valid_df: DataFrame, dimension: int, count: int, training_vectors: int
    ) -> MultiIndex:
        sample = to_matrix(
            bounded_sample(valid_df, training_vectors, "id", "vector").toArrow()[
                "vector"
            ],
            dimension,
        )
        num_centroids = min(math.isqrt(count // ENTRIES_PER_CELL) + 1, MAX_CENTROIDS)
        quantiser = Quantiser.fit(
            sample if count else np.zeros((1, dimension)), num_centroids
        )
        return cls._of_entries(_stage_index_entries(valid_df, quantiser), quantiser)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> MultiIndex:
        """Load an index written by ``save``. Only the entries' ``cell`` column is read until a search runs."""
        ship_package(spark)
        codebooks = json.loads(files.read_text(spark, f"{path}/codebooks.json"))
        return cls._of_entries(
            spark.read.parquet(f"{path}/entries"), Quantiser(*map(np.array, codebooks))
        )

    @classmethod
    def _of_entries(cls, entries: DataFrame, quantiser: Quantiser) -> MultiIndex:
        cell_sizes = _cell_sizes(entries, quantiser)
        entries_per_partition = (
            int(cell_sizes.sum()) // shuffle_partitions(entries.sparkSession) + 1
        )
        return cls(
            entries,
            quantiser,
            cell_sizes,
            min(max(entries_per_partition, SMALLEST_BLOCK), LARGEST_BLOCK),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the index to a new directory. Codebooks are written last so that a partial write cannot be loaded."""
        self.entries.write.parquet(f"{path}/entries")
        codebooks = json.dumps(
            [self.quantiser.first.tolist(), self.quantiser.second.tolist()]
        )
        files.create_text(spark, f"{path}/codebooks.json", codebooks)

    def with_rows(
        self, df: DataFrame, key: str = "vec_id", vector: str = "embedding"
    ) -> MultiIndex:
        """Append rows using the existing codebooks, without rewriting entries. An empty index is rebuilt from ``df``."""
        if not self.cell_sizes.any():
            return self.build(df, key, vector)
        valid_df = _filter_valid_vectors(df, key, vector)
        if set(_count_by_dimension(valid_df)) - {self.quantiser.dimension}:
            raise ValueError(
                f"This index takes only vectors of length {self.quantiser.dimension}"
            )
        return self._of_entries(
            self.entries.unionByName(_stage_index_entries(valid_df, self.quantiser)),
            self.quantiser,
        )

    def search(
        self,
        queries: DataFrame,
        k: int,
        num_candidates: int | None,
        key: str = "vec_id",
        vector: str = "embedding",
    ) -> DataFrame:
        """Return each query's top ``k`` as ``query_id``, 1-based ``rank``, ``vec_id`` and exact Euclidean ``score``.

        Each query reranks whole cells, nearest first, until it has scanned ``num_candidates`` entries; None runs a
        brute-force search. Entries with the query's own id are excluded, ties are broken by ascending id, and queries
        are deduplicated. A query scans at most one block's worth of duplicates of any vector.
        """
        valid_queries = (
            _filter_valid_vectors(queries, key, vector)
            .filter(F.size("vector") == self.quantiser.dimension)
            .distinct()
        )
        return self._without_surplus_copies(k)._search(
            valid_queries,
            k,
            None if num_candidates is None else max(num_candidates, k + 1),
        )

    def candidates_for(
        self, k: int, target_recall: float, max_queries: int = CALIBRATION_QUERIES
    ) -> int:
        """Estimate how many candidates a search must scan to reach ``target_recall`` at ``k``.

        Ground truth comes from a brute-force search of the whole index for at most ``max_queries`` sampled entries.
        """
        index = self._without_surplus_copies(k)
        sample = stage(
            bounded_sample(
                index.entries.select("id", "vector"), max_queries, "id"
            ).dropDuplicates(["id"])
        )
        ground_truth = F.broadcast(
            index._search(sample, k, None).select(
                "query_id", F.col("vec_id").alias("id")
            )
        )
        neighbour_cells = (
            index.entries.join(ground_truth, "id")
            .groupBy("query_id", "id")
            .agg(F.min("cell").alias("cell"))
        )
        cells_by_query = neighbour_cells.groupBy(F.col("query_id").alias("id")).agg(
            F.collect_list("cell").alias("cells")
        )
        layout = index._layout
        dimension = self.quantiser.dimension

        @F.arrow_udf("array<long>")
        def get_scan_depths(vectors: pa.Array, cells: pa.Array) -> pa.Array:
            pairs = zip(to_matrix(vectors, dimension), cells.to_pylist())
            return pa.array(
                [_count_entries_before(*pair, *layout.value) for pair in pairs],
                pa.list_(pa.int64()),
            )

        depths = (
            sample.join(cells_by_query, "id")
            .select(F.explode(get_scan_depths("vector", "cells")))
            .toArrow()[0]
            .to_numpy()
        )
        release_staged(sample)
        return (
            int(np.quantile(depths, target_recall, method="higher")) + 1
            if len(depths)
            else k + 1
        )

    def _without_surplus_copies(self, k: int) -> MultiIndex:
        """Prune duplicate vectors from cells larger than a block, without changing any query's top ``k``.

        Ties are broken by ascending id and a query excludes its own id, so among identical vectors only those with
        the ``k + 1`` lowest ids can be returned. Each task drops the rest map-side.
        """
        oversized_cells = np.flatnonzero(self.cell_sizes > self.block_entries).astype(
            np.int32
        )
        if len(oversized_cells) and k not in self._reduced:
            oversized_df = F.broadcast(
                self.entries.sparkSession.createDataFrame(
                    pa.table({"cell": oversized_cells})
                )
            )
            id_rank = F.dense_rank().over(
                Window.partitionBy("cell", "vector").orderBy("id")
            )
            ranked_df = self.entries.join(oversized_df, "cell", "left_semi").withColumn(
                "place", id_rank
            )
            pruned_df = stage(ranked_df.filter(F.col("place") <= k + 1).drop("place"))
            entries = self.entries.join(oversized_df, "cell", "left_anti").unionByName(
                pruned_df
            )
            self._reduced[k] = replace(
                self, entries=entries, cell_sizes=_cell_sizes(entries, self.quantiser)
            )
        return self._reduced.get(k, self)

    def _search(
        self, queries: DataFrame, k: int, num_candidates: int | None
    ) -> DataFrame:
        hashed_queries = queries.select(
            *alias_columns(
                query_id="id", query="vector", query_hash=F.xxhash64("id", "vector")
            )
        )
        probes = self._probes(hashed_queries, num_candidates)
        return rerank(
            probes,
            self._entries_by_block(),
            k,
            self.quantiser.dimension,
            self.batch_queries,
        )

    @cached_property
    def _layout(self) -> Broadcast:
        return self.entries.sparkSession.sparkContext.broadcast(
            (self.quantiser, self.cell_sizes)
        )

    def _entries_by_block(self) -> DataFrame:
        """Assign entries to blocks in cell order. A cell that spans several blocks is distributed across them by salt."""
        layout = self._layout
        block_entries = self.block_entries

        @F.arrow_udf("long")
        def assign_blocks(cells: pa.Array, salt_hashes: pa.Array) -> pa.Array:
            cell_sizes = layout.value[1]
            cell_ids = cells.to_numpy()
            return pa.array(
                (
                    counts_to_offsets(cell_sizes)[cell_ids]
                    + salt_hashes.to_numpy() % cell_sizes[cell_ids]
                )
                // block_entries
            )

        # Make the join key non-nullable so that Spark does not evaluate the UDF again for the join's null check.
        block = F.coalesce(assign_blocks("cell", F.xxhash64("salt")), F.lit(0))
        return self.entries.select("id", "vector", "cell", block.alias("block"))

    def _probes(self, queries: DataFrame, num_candidates: int | None) -> DataFrame:
        """Return one row per query and probed block, with the ``cells`` to rerank in that block (null means all)."""
        if num_candidates is None:
            last_block = F.lit(int(self.cell_sizes.sum()) // self.block_entries).cast(
                "long"
            )
            full_scan_cols = alias_columns(
                block=F.explode(F.sequence(F.lit(0), last_block)),
                cells=F.lit(None).cast("array<int>"),
            )
            return queries.select("*", *full_scan_cols)
        layout = self._layout
        block_entries = self.block_entries
        dimension = self.quantiser.dimension

        def generate_probes(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            quantiser, cell_sizes = layout.value
            cell_offsets = counts_to_offsets(cell_sizes)
            for batch in batches:
                for row_idx, query in enumerate(to_matrix(batch["query"], dimension)):
                    nearest_cells = takewhile(
                        lambda probe: probe[1] < num_candidates,
                        quantiser.probe(query, cell_sizes),
                    )
                    cells = np.array(
                        sorted(cell for cell, _ in nearest_cells), np.int32
                    )
                    blocks, cell_lists = _group_cells_by_block(
                        cells, cell_offsets, block_entries
                    )
                    query_rows = batch.take(np.full(len(blocks), row_idx))
                    yield query_rows.append_column(
                        "block", pa.array(blocks)
                    ).append_column("cells", cell_lists)

        query_schema = ", ".join(f"{name} {dtype}" for name, dtype in queries.dtypes)
        repartitioned_df = queries.repartition(
            shuffle_partitions(queries.sparkSession), "query_hash"
        )
        return repartitioned_df.mapInArrow(
            generate_probes, f"{query_schema}, block long, cells array<int>"
        )


@dataclass(frozen=True)
class VectorIndex:
    """One ``MultiIndex`` per vector dimension. Distance is undefined across dimensions, so each is searched separately."""

    by_length: Mapping[int, MultiIndex]

    @classmethod
    def build(
        cls,
        df: DataFrame,
        key: str = "vec_id",
        vector: str = "embedding",
        training_vectors: int = TRAINING_VECTORS,
    ) -> VectorIndex:
        """Index all valid rows, as ``MultiIndex.build`` does for a single dimension."""
        valid_df = _filter_valid_vectors(df, key, vector)
        counts = _count_by_dimension(valid_df) or {1: 0}

        def build_index(dimension: int) -> MultiIndex:
            vectors_df = valid_df.filter(F.size("vector") == dimension)
            return MultiIndex._of_vectors(
                vectors_df, dimension, counts[dimension], training_vectors
            )

        return cls({dimension: build_index(dimension) for dimension in counts})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> VectorIndex:
        """Load an index written by ``save``."""
        dimensions = json.loads(files.read_text(spark, f"{path}/lengths.json"))
        return cls(
            {
                dimension: MultiIndex.load(spark, f"{path}/{dimension}")
                for dimension in dimensions
            }
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the index to a new directory. ``lengths.json`` is written last so that a partial write cannot be loaded."""
        for dimension, index in self.by_length.items():
            index.save(spark, f"{path}/{dimension}")
        files.create_text(
            spark, f"{path}/lengths.json", json.dumps(list(self.by_length))
        )

    def search(
        self,
        queries: DataFrame,
        k: int,
        target_recall: float,
        key: str = "vec_id",
        vector: str = "embedding",
    ) -> DataFrame:
        """Run ``MultiIndex.search`` on each index, with its candidate count calibrated to ``target_recall``."""
        return union_all(
            index.search(
                queries, k, index.candidates_for(k, target_recall), key, vector
            )
            for index in self.by_length.values()
        )


def recall(results: DataFrame, ground_truth: DataFrame) -> float:
    """Return the fraction of ``ground_truth`` neighbours present in ``results``, or 1 if ``ground_truth`` is empty."""
    join_keys = ["query_id", "vec_id"]
    joined_df = ground_truth.join(
        results.select(*join_keys, F.lit(1).alias("hit")).distinct(), join_keys, "left"
    )
    return joined_df.agg(
        F.coalesce(F.avg(F.coalesce("hit", F.lit(0))), F.lit(1.0))
    ).first()[0]


def _filter_valid_vectors(df: DataFrame, key: str, vector: str) -> DataFrame:
    is_finite = F.forall("vector", lambda value: F.abs(value) < math.inf)
    is_nonzero = F.exists("vector", lambda value: value != 0)
    vectors_df = df.select(*alias_columns(id=F.col(key).cast("long"), vector=vector))
    return vectors_df.filter(F.isnotnull("id") & is_finite & is_nonzero)


def _count_by_dimension(valid_df: DataFrame) -> dict[int, int]:
    """Count the vectors of each dimension."""
    return dict(sorted(valid_df.groupBy(F.size("vector")).count().collect()))


def _stage_index_entries(valid_df: DataFrame, quantiser: Quantiser) -> DataFrame:
    """Stage the vectors with their ``cell`` and a ``salt`` used to distribute oversized cells across blocks."""
    ship_package(valid_df.sparkSession)

    @F.arrow_udf("int")
    def assign_cells(vectors: pa.Array) -> pa.Array:
        return pa.array(quantiser.cells_of(to_matrix(vectors, quantiser.dimension)))

    return stage(
        valid_df.withColumns(
            {"cell": assign_cells("vector"), "salt": F.monotonically_increasing_id()}
        )
    )


def _cell_sizes(entries: DataFrame, quantiser: Quantiser) -> np.ndarray:
    cell_counts = entries.groupBy("cell").count().toArrow()
    sizes = np.zeros(quantiser.cells, np.int64)
    sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
    return sizes


def _group_cells_by_block(
    cells: np.ndarray, cell_offsets: np.ndarray, block_entries: int
) -> tuple[np.ndarray, pa.Array]:
    """Return the blocks spanned by ``cells``, which must be sorted, and the list of cells in each block."""
    first_block = cell_offsets[cells] // block_entries
    last_block = (cell_offsets[cells + 1] - 1) // block_entries
    block_counts = last_block - first_block + 1
    blocks, offsets = np.unique(
        np.repeat(first_block, block_counts) + positions_within_runs(block_counts),
        return_index=True,
    )
    flat_cells = np.repeat(cells, block_counts)
    return blocks, pa.ListArray.from_arrays(
        np.append(offsets, len(flat_cells)).astype(np.int32), flat_cells
    )


def _count_entries_before(
    query: np.ndarray, cells: list[int], quantiser: Quantiser, cell_sizes: np.ndarray
) -> list[int]:
    """Count the entries a query scans before reaching each of ``cells``."""
    remaining_cells, depth_by_cell = set(cells), {}
    for cell, depth in takewhile(
        lambda _: remaining_cells, quantiser.probe(query, cell_sizes)
    ):
        if cell in remaining_cells:
            remaining_cells.remove(cell)
            depth_by_cell[cell] = depth
    return [depth_by_cell[cell] for cell in cells]
