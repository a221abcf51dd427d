"""Exact positions of all rows in a global order, without one task that sees them all."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kilnwise.sources.workspace import shared_dir


def with_positions(df: DataFrame, order: Sequence[str | Column], out: str = "position", folder: str | None = None) -> DataFrame:
    """``df`` with each row's 0-based position in ``order``.

    Rows are range-partitioned and sorted; ``monotonically_increasing_id`` numbers them
    inside each partition, and the sizes of earlier partitions are added. The sorted rows
    are checkpointed, so sizes and numbers come from the same partitions. Where a new ``folder``
    is named they are stored there as Parquet instead, which takes less room for long rows.
    """
    shared_dir(df.sparkSession)
    held = df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id())
    if folder:
        held.write.option("compression", "zstd").parquet(folder)
        held = df.sparkSession.read.schema(held.schema).parquet(folder)
    else:
        held = held.checkpoint()
    part = F.shiftright("_at", 33)
    sizes = held.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("_part", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    # One row per partition: its size is bounded by the number of partitions.
    return held.join(F.broadcast(before), part == F.col("_part")).select(
        *df.columns, (F.col("_before") + F.col("_at").bitwiseAND(F.lit((1 << 33) - 1))).alias(out)
    )
