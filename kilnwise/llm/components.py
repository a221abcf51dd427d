"""Connected components of a graph given as an edge table.

Alternates two steps until the edges no longer change: every node links its larger
neighbours, then its smaller ones, to the smallest node it sees. Each step is an
aggregate and a join, so a node with very many neighbours never meets in one task,
and nothing but two counters reaches the driver. Each round is checkpointed, which
keeps the lineage short and survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilnwise.sources.workspace import shared_dir


LEAST_TASKS = 8


def _hook(edges: DataFrame, larger_only: bool, tasks: int | None) -> DataFrame:
    """Move edges onto each node's smallest neighbour (itself included)."""
    edges = edges.coalesce(tasks) if tasks else edges
    near = edges.select(F.col("a").alias("node"), F.col("b").alias("near"))
    if larger_only:
        near = near.unionByName(edges.select(F.col("b").alias("node"), F.col("a").alias("near")))
    least = near.groupBy("node").agg(F.min("near").alias("least")).select("node", F.least("node", "least").alias("least"))
    moved = near.join(least, "node")
    if larger_only:
        out = moved.where(F.col("near") > F.col("node")).select(F.col("near").alias("a"), F.col("least").alias("b"))
    else:
        out = moved.select(F.col("near").alias("a"), F.col("least").alias("b")).unionByName(
            least.select(F.col("node").alias("a"), F.col("least").alias("b"))
        )
    moved_edges = out.where(F.col("a") != F.col("b"))
    return (moved_edges.coalesce(tasks) if tasks else moved_edges).distinct()


def component_roots(edges: DataFrame, edges_per_task: int | None = None) -> DataFrame:
    """Columns ``node`` and ``root``: the smallest node each linked node can reach.

    ``edges`` has two columns of one orderable type. Loops and nulls are ignored, and
    roots themselves and nodes without edges have no row. With ``edges_per_task`` a short table is
    held in few partitions (LEAST_TASKS at least), so that its many small steps don't leave
    thousands of tiny shuffle files.
    """
    shared_dir(edges.sparkSession)
    a, b = (F.col(f"`{c}`") for c in edges.columns)
    now = edges.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct().checkpoint()
    seen = None
    while True:
        digest = tuple(now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b") % F.lit(1 << 31))).first())
        if digest == seen:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = digest
        tasks = max(LEAST_TASKS, -(-digest[0] // edges_per_task)) if edges_per_task else None
        now = _hook(_hook(now, True, tasks), False, tasks).checkpoint()
