"""Connected components (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import alias_columns
from tablewright.operators.aggregates import aggregate_by_key
from tablewright.sources.scratch import release_staged, stage


def find_component_roots(input_edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    ``input_edges`` is a staged DataFrame of distinct edges with ``node > other``. The iteration count is logarithmic
    in the node count. Only min aggregations and joins are used, so no task has to collect all of a node's neighbours.
    """
    edges = input_edges.select("node", "other")
    while not _is_star_forest(edges):
        previous = edges
        edges = stage(_small_star(_large_star(edges)))
        release_staged(previous)
    return edges.withColumnRenamed("other", "root")


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return aggregate_by_key(edges, "node", lowest=F.min("other"))


def _large_star(edges: DataFrame) -> DataFrame:
    minima = _find_min_neighbours(edges).withColumnRenamed("node", "other")
    return (
        edges.join(minima, "other", "left")
        .select("node", F.coalesce("lowest", "other").alias("other"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    source = F.when(F.col("other") == F.col("lowest"), F.col("node")).otherwise(
        F.col("other")
    )
    return (
        edges.join(_find_min_neighbours(edges), "node")
        .select(*alias_columns(node=source, other="lowest"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("other", "node")).alias("is_higher", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        *alias_columns(is_higher=F.max("is_higher"), degree=F.count("*"))
    )
    return degrees.filter("is_higher = 1 AND degree > 1").isEmpty()
