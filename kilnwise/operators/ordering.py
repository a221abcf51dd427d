"""Exact positions and medians within groups that may be very large.

A window ``row_number() OVER (PARTITION BY key ORDER BY ...)`` puts every
row of a key into one task. The holding run logs all year and one lot may
own a third of all runs, so these operators never do that. Instead they
sort globally (range partitioning samples the keys and splits a hot key
over many tasks) and number the rows through all partitions: Spark numbers
them inside each partition, and the row counts of earlier partitions are
added, one number per partition. A row's position in its group is then its
distance from the group's first row.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Below this many groups their first rows are broadcast, a few dozen bytes each.
BROADCAST_GROUPS = 500_000

_IN_PARTITION = 33


def _numbered(df: DataFrame, sort: Sequence[str]) -> DataFrame:
    """``df`` with each row's 0-based number ``_at`` in the order of ``sort``.

    The sorted rows are checkpointed to the session's shared folder, so counts
    and numbers come from the same partitions, also after an executor is lost.
    """
    ranged = df.repartitionByRange(*sort).sortWithinPartitions(*sort)
    held = ranged.withColumn("_id", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("_id", _IN_PARTITION)
    sizes = held.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("_part", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    at = F.col("_before") + F.col("_id").bitwiseAND(F.lit((1 << _IN_PARTITION) - 1))
    # One row per partition.
    return held.join(F.broadcast(before), part == F.col("_part")).select(*df.columns, at.alias("_at"))


def _with_group(numbered: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the number of each row's first group member (``_first``) and the group's size (``_size``)."""
    named = [F.col(k).alias(f"_key_{i}") for i, k in enumerate(keys)]
    groups = numbered.groupBy(*named).agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_size")).checkpoint()
    if groups.count() <= BROADCAST_GROUPS:
        groups = F.broadcast(groups)
    same: Column = reduce(Column.__and__, (F.col(k).eqNullSafe(F.col(f"_key_{i}")) for i, k in enumerate(keys)))
    return numbered.join(groups, same)


def number_within_groups(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    out: str = "pos",
) -> DataFrame:
    """Add ``out``: the exact 1-based position of each row within its key group.

    Rows are ordered by ``order``; the remaining columns break ties so that
    only fully identical rows can swap places, which leaves the row set
    unchanged. Everything runs on Spark's own operators, so columns of any
    type and range pass through as they are.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    placed = _with_group(_numbered(df, [*keys, *order, *rest]), keys)
    return placed.select(*df.columns, (F.col("_at") - F.col("_first") + 1).cast("int").alias(out))


def exact_group_median(df: DataFrame, keys: Sequence[str], value: str, out: str = "median") -> DataFrame:
    """Exact median of ``value`` per key group, NULLs skipped, skew-safe.

    The middle value, or the mean of the two middle values for an even
    count. Only these rows are aggregated.
    """
    vals = df.where(F.col(value).isNotNull()).select(*keys, value)
    placed = _with_group(_numbered(vals, [*keys, value]), keys)
    twice = 2 * (F.col("_at") - F.col("_first")) + 1 - F.col("_size")
    return placed.where(F.abs(twice) <= 1).groupBy(*keys).agg(F.avg(value).alias(out))
