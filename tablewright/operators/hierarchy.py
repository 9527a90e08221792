"""Traversal of parent-child hierarchies of any depth, including those with cycles and missing parents.

Traversal uses pointer jumping: each iteration links every node to its ancestor's ancestor, so a hierarchy
of depth d takes about log2(d) self-joins rather than d, with at most one row per node in each iteration.
All functions expect ``edges`` to have a unique ``node`` column and a ``parent`` column that is null for roots.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import alias_columns
from tablewright.operators.joins import union_all, with_parent_flag
from tablewright.sources.scratch import release_staged, stage_and_measure

ROOTED = "rooted"
ORPHANED = "orphaned"
IN_CYCLE = "in_cycle"
UNDER_CYCLE = "under_cycle"


def _double_paths(paths: DataFrame) -> DataFrame:
    """Run one pointer-jumping step, extending each unresolved path with the path of its ``top`` node.

    A path covers ``steps`` nodes upward from ``node`` and ends at ``top``; ``lowest`` is its minimum node ID.
    If both halves share the same minimum, that node was visited twice and is the minimum node of a cycle.
    """
    ancestor_paths = paths.select(
        F.col("node").alias("top"), F.struct(*paths.columns).alias("upper")
    )
    extended = (
        paths.filter(F.isnull("status"))
        .join(ancestor_paths, "top", "left")
        .selectExpr(
            "node",
            "coalesce(upper.top, top) AS top",
            "steps + coalesce(upper.steps, 0) AS steps",
            "least(lowest, upper.lowest) AS lowest",
            "coalesce(cycle, upper.cycle, if(lowest = upper.lowest, lowest, NULL)) AS cycle",
            f"if(upper IS NULL, '{ORPHANED}', upper.status) AS status",
        )
    )
    return extended.unionByName(paths.filter(F.isnotnull("status")))


def _traverse_ancestors(edges: DataFrame, keep_all: bool = False) -> list[DataFrame]:
    """Extend paths until each reaches a root, a missing parent or a detected cycle.

    Returns the paths from every iteration if ``keep_all`` is set, otherwise only those from the last.
    """
    is_root = F.isnull("parent")
    paths = edges.select(
        "node",
        *alias_columns(
            top=F.coalesce("parent", "node"),
            steps=(~is_root).cast("bigint"),
            lowest="node",
            cycle=F.lit(None).cast(edges.schema["node"].dataType),
            status=F.when(is_root, ROOTED),
        ),
    )
    iterations = [paths]
    while True:
        paths, counts = stage_and_measure(
            _double_paths(paths),
            unknown=F.count_if(F.isnull("status") & F.isnull("cycle")),
        )
        if not keep_all:
            release_staged(iterations.pop())
        iterations.append(paths)
        if not counts["unknown"]:
            return iterations


def trace_to_roots(edges: DataFrame) -> DataFrame:
    """Return ``node``, ``root`` and ``level`` (0 for a root) for each node reachable from a root."""
    paths = _traverse_ancestors(edges)[-1]
    return paths.filter(F.col("status") == ROOTED).select(
        "node", *alias_columns(root="top", level="steps")
    )


def find_detached(edges: DataFrame) -> DataFrame:
    """Return ``node``, ``problem`` and ``cause`` for each node that is not reachable from any root.

    The cause is the missing parent for ``ORPHANED``, and the cycle's minimum node ID for ``IN_CYCLE`` and
    ``UNDER_CYCLE``.
    """
    paths = _traverse_ancestors(edges)[-1]
    orphans = paths.filter(F.col("status") == ORPHANED).select(
        "node", *alias_columns(problem="status", cause="top")
    )
    # Cyclic paths all have the same length and end on their cycle, so their endpoints cover every node in it.
    cyclic_paths = paths.filter(F.isnull("status"))
    flagged = with_parent_flag(
        cyclic_paths, "node", cyclic_paths.select("top").distinct(), "on_cycle"
    )
    problem = F.when(F.col("on_cycle"), IN_CYCLE).otherwise(UNDER_CYCLE)
    return union_all(
        [
            orphans,
            flagged.select("node", *alias_columns(problem=problem, cause="cycle")),
        ]
    )


def roll_up(edges: DataFrame, amount_columns: Sequence[str]) -> DataFrame:
    """Sum ``amount_columns`` over the subtree of each node reachable from a root.

    Also returns ``height``, the distance to the deepest descendant. After k iterations a node's totals cover
    2**k levels, starting with its own; propagating them 2**k levels up doubles that coverage.
    """
    *iterations, final_paths = _traverse_ancestors(edges, keep_all=True)
    rooted = final_paths.filter(F.col("status") == ROOTED)
    max_depth = rooted.agg(F.max("steps")).first()[0] or 0
    totals = edges.join(rooted.select("node"), "node").select(
        "node", *amount_columns, F.lit(0).cast("bigint").alias("height")
    )
    for exponent, paths in enumerate(
        [*iterations, final_paths][: max_depth.bit_length()]
    ):
        distance = 2**exponent
        ancestors = paths.filter(F.col("steps") == distance).select("node", "top")
        node_entry = F.struct("node", "height")
        ancestor_entry = F.struct(
            *alias_columns(node="top", height=F.col("height") + distance)
        )
        partial_totals = totals.join(ancestors, "node", "left").select(
            F.inline(F.array(node_entry, ancestor_entry)), *amount_columns
        )
        agg_exprs = alias_columns(
            height=F.max("height"), **{name: F.sum(name) for name in amount_columns}
        )
        totals = (
            partial_totals.filter(F.isnotnull("node")).groupBy("node").agg(*agg_exprs)
        )
    return totals
