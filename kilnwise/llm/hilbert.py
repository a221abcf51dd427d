"""Shards along a Hilbert curve through several metadata dimensions.

Each dimension is cut into bins that hold about equally many documents. The bins are
the coordinates of a cell, and a Hilbert curve visits the cells so that neighbours on
the curve are neighbours in every dimension. Documents are sorted by their place on
the curve and cut into runs of equal length. Each run then spans a narrow range of each
dimension, so a filter on any of them skips most shards by their minima and maxima.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kilnwise.llm.positions import with_positions
from kilnwise.sources.workspace import new_run_dir, shared_dir

DIMENSIONS = ("source", "lang", "n_chars")
SHARDS = 8
BITS = 5


def curve_table(n: int) -> tuple[list[int], list[int]]:
    """The curve's steps in ``n`` dimensions: next state and visiting rank by state * 2**n + cell half.

    A state is where the curve enters a cube and along which axis it leaves. Ranks follow the
    Gray code, turned and mirrored by the state.
    """
    size, full = 1 << n, (1 << n) - 1

    def turn(x: int, by: int) -> int:
        by %= n
        return ((x << by) | (x >> (n - by))) & full

    def gray(i: int) -> int:
        return i ^ (i >> 1)

    def trailing_ones(i: int) -> int:
        return (~i & (i + 1)).bit_length() - 1

    rank_of = {gray(i): i for i in range(size)}
    states, ranks = [], []
    for entry in range(size):
        for axis in range(n):
            for cell in range(size):
                rank = rank_of[turn(cell ^ entry, -(axis + 1))]
                enter = gray(2 * ((rank - 1) // 2)) if rank else 0
                leave = 0 if rank == 0 else trailing_ones(rank if rank % 2 else rank - 1) % n
                states.append((entry ^ turn(enter, axis + 1)) * n + (axis + leave + 1) % n)
                ranks.append(rank)
    return states, ranks


def curve_index(bins: Sequence[Column], bits: int = BITS) -> Column:
    """Place on the Hilbert curve of the cell with these coordinates (0 to 2**bits - 1 each)."""
    n = len(bins)
    next_state, rank = (F.array(*map(F.lit, table)) for table in curve_table(n))
    halves = [sum((F.shiftright(b, i).bitwiseAND(F.lit(1)) * (1 << k) for k, b in enumerate(bins)), F.lit(0)) for i in reversed(range(bits))]
    start = F.struct(F.lit(0).alias("state"), F.lit(0).cast("long").alias("index"))

    def step(at: Column, half: Column) -> Column:
        entry = (at["state"] * (1 << n) + half).cast("int")
        return F.struct(F.get(next_state, entry).alias("state"), (at["index"] * (1 << n) + F.get(rank, entry)).cast("long").alias("index"))

    return F.aggregate(F.array(*[h.cast("int") for h in halves]), start, step, lambda at: at["index"])


def _number_cuts(docs: DataFrame, names: Sequence[str], bins: int) -> dict[str, list]:
    """Values that cut each numeric column into ``bins`` parts of about equally many rows."""
    if not names:
        return {}
    edges = [i / bins for i in range(1, bins)]
    cuts = docs.agg(*[F.percentile_approx(F.col(n).cast("double"), edges, 10_000) for n in names]).first()
    return {n: sorted(set(c or [])) for n, c in zip(names, cuts, strict=True)}


def _text_cuts(docs: DataFrame, name: str, bins: int) -> list[str]:
    """The same for a text column, by whole values.

    Rows are first reduced to distinct values with their counts. These are sorted by range, and
    running counts within a range are added to the totals of the ranges before it.
    """
    shared_dir(docs.sparkSession)
    counts = docs.where(F.col(name).isNotNull()).groupBy(F.col(name).cast("string").alias("value")).agg(F.count(F.lit(1)).alias("n"))
    held = counts.repartitionByRange("value").withColumn("range", F.spark_partition_id()).checkpoint()
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    # One row per range.
    sums = held.groupBy("range").agg(F.sum("n").alias("sum"))
    before = sums.select("range", F.coalesce(F.sum("sum").over(earlier), F.lit(0)).alias("before"))
    total = sums.agg(F.sum("sum")).first()[0] or 1
    upto = F.col("before") + F.sum("n").over(Window.partitionBy("range").orderBy("value"))
    placed = held.join(F.broadcast(before), "range").select("value", "n", upto.alias("upto"))
    # A value is a cut where the count passes a multiple of total / bins: at most bins - 1 values.
    passed = placed.where(F.expr(f"least(upto * {bins} div {total}, {bins - 1}) > (upto - n) * {bins} div {total}"))
    return sorted((r["value"] for r in passed.select("value").collect()), key=str.encode)


def metadata_bins(docs: DataFrame, dimensions: Sequence[str], bits: int = BITS) -> list[Column]:
    """Bin of each dimension, 0 to 2**bits - 1: how many cuts lie below the value; 0 for null."""
    numeric = [d for d in dimensions if isinstance(docs.schema[d].dataType, T.NumericType)]
    cuts = _number_cuts(docs, numeric, 1 << bits)
    cuts |= {d: _text_cuts(docs, d, 1 << bits) for d in dimensions if d not in numeric}

    def place(name: str) -> Column:
        kind = "double" if name in numeric else "string"
        value = F.col(name).cast(kind)
        below = F.filter(F.array(*map(F.lit, cuts[name])).cast(f"array<{kind}>"), lambda cut: cut < value)
        return F.when(value.isNull(), 0).otherwise(F.size(below))

    return [place(d) for d in dimensions]


def _text_digest() -> list[Column]:
    """Size and checksum of the text: UTF-8 bytes plus 1, and CRC-32."""
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    return [(F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")]


def write_shards(docs: DataFrame, dimensions: Sequence[str] = DIMENSIONS, shards: int = SHARDS, bits: int = BITS) -> DataFrame:
    """Store the documents as Parquet, a folder per shard, sorted along the curve; returns the stored table.

    It has all columns of ``docs``, then curve_index, slot (place in the shard) and shard. Shards
    hold equally many rows, at most one more or less. Null metadata sorts first. Rows at one place
    on the curve are ordered by a hash, and repeated rows keep their number. Filters on a dimension
    skip the files whose minima and maxima rule it out. Columns of ``docs`` that are named like the
    added ones are stored as ``doc_<name>``.
    """
    own = {c: f"doc_{c}" for c in ("curve_index", "slot", "shard") if c in docs.columns}
    docs, dimensions = docs.withColumnsRenamed(own), [own.get(d, d) for d in dimensions]
    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "shards")
    size, crc = _text_digest()
    placed = docs.select("*", curve_index(metadata_bins(docs, dimensions, bits), bits).alias("curve_index"), F.xxhash64("doc_id", crc, size).alias("_tie"))
    ordered = with_positions(placed, ["curve_index", "_tie", "doc_id"], "_position", f"{folder}/sorted")
    total = max(1, ordered.count())
    shard = F.expr(f"cast(_position * {shards} div {total} as int)")
    start = F.expr(f"(shard * {total}L + {shards - 1}) div {shards}")
    out = ordered.withColumn("shard", shard).select(*docs.columns, "curve_index", (F.col("_position") - start).alias("slot"), "shard")
    out.sortWithinPartitions("shard", "slot").write.partitionBy("shard").option("compression", "zstd").parquet(f"{folder}/shards")
    return spark.read.schema(out.schema).parquet(f"{folder}/shards")


def shard_along_curve(docs: DataFrame, dimensions: Sequence[str] = DIMENSIONS, shards: int = SHARDS, bits: int = BITS) -> DataFrame:
    """Write the shards and list what they hold: one row per document.

    Columns doc_id, size (UTF-8 bytes of the text plus 1), text_crc32, law, shard, slot,
    grown_shard, curve_index. Shards are even by rows (law ``rows``), so grown_shard is null.
    Null texts count as empty.
    """
    return write_shards(docs, dimensions, shards, bits).select(
        "doc_id", *_text_digest(), F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "curve_index",
    )
