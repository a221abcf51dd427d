"""Near-duplicate documents by SimHash fingerprints and a Gray-order index.

Fingerprints of 64 bits are cut into six parts. Two fingerprints that differ in at
most four bits agree on two parts at least, so every pair meets in one of the 15
nodes that keep two parts. These are the top nodes of the index; Spark deals them out.
Inside a node, fingerprints stand in Gray order, where neighbours differ in few bits,
and are cut into runs. Each run keeps the masked bit pattern its members share, runs
of runs keep theirs, and a search adds up the differences to these patterns from the
top down: groups that already differ too much are left out whole.

A node returns a spanning forest of its links, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kilnwise.llm.components import component_roots
from kilnwise.sources.workspace import new_run_dir, ship_package

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
RUN = 32
ROWS_AT_ONCE = 1 << 17


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text, as a signed number; 0 without words.

    A-Z are lower-cased and words are split at ASCII white space. A text with fewer
    words than a shingle is one shingle. Each shingle's XXH64 counts as often as it occurs.
    """
    found = (text or "").encode("utf-8", "replace").lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum([len(w) + 1 for w in found]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    k = min(shingle_words, len(found))
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(joined[a:b], SEED) for a, b in zip(starts[: len(found) - k + 1].tolist(), ends[k - 1 :].tolist(), strict=True)])
    rows = np.frombuffer(hashes, dtype=np.uint8).reshape(-1, 8)
    ones = np.unpackbits(rows, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(rows)).tobytes(), "big", signed=True)


def fingerprint_column(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    @F.pandas_udf("long")
    def simhash(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return simhash(text)


def _part_masks(max_bits: int) -> list[int]:
    """Masks that keep two of ``max_bits + 2`` parts; close pairs agree on one mask at least."""
    cuts = [round(64 * i / (max_bits + 2)) for i in range(max_bits + 3)]
    parts = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(cuts, cuts[1:], strict=False)]
    return [x | y for x, y in combinations(parts, 2)]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def _gray_rank(x: Column) -> Column:
    """Position of a bit pattern in Gray order."""
    for step in (1, 2, 4, 8, 16, 32):
        x = x.bitwiseXOR(F.shiftrightunsigned(x, step))
    return x


def _least_difference(low: np.ndarray, high: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Bits in which all members of groups a differ from all members of groups b."""
    return np.bitwise_count((low[a] & ~high[b]) | (low[b] & ~high[a]))


def _pairs(starts: np.ndarray, ends: np.ndarray, least_gap: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs i + least_gap <= j that lie in one of the ranges, by their gap."""
    sizes = ends - starts
    for gap in range(least_gap, int(sizes.max(initial=0))):
        n = np.maximum(sizes - gap, 0)
        i = np.repeat(starts - (np.cumsum(n) - n), n) + np.arange(n.sum())
        yield i, i + gap


def unite(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the trees of linked members; ``label`` points to a smaller member of the same tree."""
    while len(a):
        for x in (a, b):
            while (label[label[x]] != label[x]).any():
                label[x] = label[label[x]]
        x, y = label[a], label[b]
        apart = x != y
        np.minimum.at(label, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
        a, b = a[apart], b[apart]


def _cut(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut ranges into runs of RUN: their starts and ends, and the first run of each range."""
    n = -(-(ends - starts) // RUN)
    first = np.cumsum(n) - n
    at = np.repeat(starts, n) + (np.arange(n.sum()) - np.repeat(first, n)) * RUN
    return at, np.minimum(at + RUN, np.repeat(ends, n)), np.append(first, n.sum())


def links_in_nodes(node: np.ndarray, bits: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """For Gray-ordered fingerprints grouped by ``node``: for each the index of one it is linked to.

    Following these indices joins exactly the fingerprints of a node that a chain of
    differences of ``max_bits`` or less connects.
    """
    label = np.arange(len(bits))
    if len(bits) < 2:
        return label
    heads = np.flatnonzero(np.concatenate([[True], node[1:] != node[:-1]]))
    runs, run_ends, first_run = _cut(heads, np.append(heads[1:], len(bits)))
    for i, j in _pairs(runs, run_ends, 1):
        near = np.bitwise_count(bits[i] ^ bits[j]) <= max_bits
        unite(label, i[near], j[near])
    uppers, upper_ends, first_upper = _cut(first_run[:-1], first_run[1:])
    low, high = np.bitwise_and.reduceat(bits, runs), np.bitwise_or.reduceat(bits, runs)
    upper_low, upper_high = np.bitwise_and.reduceat(low, uppers), np.bitwise_or.reduceat(high, uppers)
    several = np.diff(first_run) > 1
    for p, q in _pairs(first_upper[:-1][several], first_upper[1:][several], 0):
        near = _least_difference(upper_low, upper_high, p, q) <= max_bits
        for x, y in zip(p[near].tolist(), q[near].tolist(), strict=True):
            a, b = (m.ravel() for m in np.meshgrid(np.arange(uppers[x], upper_ends[x]), np.arange(uppers[y], upper_ends[y])))
            near = (a < b) & (_least_difference(low, high, a, b) <= max_bits)
            _compare_runs(label, bits, (runs, run_ends), a[near], b[near], max_bits)
    return label


def _compare_runs(label, bits, runs, a, b, max_bits) -> None:
    """Compare all members of runs a with all members of runs b."""
    for at in range(0, len(a), 256):
        i, j = (np.minimum(runs[0][r[at : at + 256], None] + np.arange(RUN), runs[1][r[at : at + 256], None] - 1) for r in (a, b))
        k, x, y = np.nonzero(np.bitwise_count(bits[i][:, :, None] ^ bits[j][:, None, :]) <= max_bits)
        unite(label, i[k, x], j[k, y])


def _search(max_bits: int):
    """Link the fingerprints of each node; rows arrive sorted by mask, pattern and Gray rank."""

    def links(rows: pd.DataFrame) -> pd.DataFrame:
        key = rows[["mask", "pattern"]].to_numpy()
        node = np.cumsum(np.concatenate([[0], (key[1:] != key[:-1]).any(axis=1)]))
        bits = rows["fp"].to_numpy()
        label = links_in_nodes(node, bits.view(np.uint64), max_bits)
        linked = label != np.arange(len(label))
        return pd.DataFrame({"a": bits[linked], "b": bits[label[linked]]})

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= ROWS_AT_ONCE:
                rows = pd.concat(held, ignore_index=True)
                last = rows.iloc[-1]
                open_ = (rows["mask"] == last["mask"]) & (rows["pattern"] == last["pattern"])
                held = [rows[open_]]
                yield links(rows[~open_])
        if held:
            yield links(pd.concat(held, ignore_index=True))

    return search


def linked_fingerprints(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Columns ``node`` and ``root`` for distinct fingerprints (column ``fp``) that link to a smaller one."""
    ship_package(fingerprints.sparkSession)
    masks = F.array(*[F.lit(_signed(m)) for m in _part_masks(max_bits)])
    nodes = (
        fingerprints.select("fp", _gray_rank(F.col("fp")).alias("gray"), F.posexplode(masks).alias("mask", "kept"))
        .select("fp", "gray", "mask", F.col("fp").bitwiseAND(F.col("kept")).alias("pattern"))
        .repartition("mask", "pattern")
        .sortWithinPartitions("mask", "pattern", "gray")
    )
    return component_roots(nodes.select("mask", "pattern", "fp").mapInPandas(_search(max_bits), "a long, b long"))


def _groups(fps: DataFrame, max_bits: int) -> DataFrame:
    """Each distinct ``fp`` with its group's smallest ``doc_id`` and that document's fingerprint."""
    distinct = fps.groupBy("fp").agg(F.min("doc_id").alias("least"))
    roots = linked_fingerprints(distinct.select("fp"), max_bits)
    rooted = distinct.join(roots, F.col("fp") == F.col("node"), "left").select("fp", "least", F.coalesce("root", "fp").alias("root"))
    # A null id only stands for a group without any other.
    head = rooted.groupBy("root").agg(F.min(F.struct(F.col("least").isNull().alias("none"), F.col("least"), F.col("fp"))).alias("head"))
    return rooted.select("fp", "root").join(head, "root").select("fp", F.col("head.least").alias("component_id"), F.col("head.fp").alias("head_fp"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits), component_id.

    component_id is the smallest doc_id that a chain of near-duplicates reaches. Null
    and empty texts have fingerprint 0. Rows without an id take part; where a whole
    group lacks ids its component_id is null. Repeated rows come back as often.
    """
    shared = new_run_dir(docs.sparkSession, "simhash")
    docs.select("doc_id", fingerprint_column(F.col("text"), shingle_words).alias("fp")).write.parquet(shared)
    fps = docs.sparkSession.read.parquet(shared)
    groups = _groups(fps, max_bits).select(F.col("fp").alias("_fp"), "component_id")
    return fps.join(groups, F.col("fp") == F.col("_fp")).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, that with the smallest doc_id."""
    spark, shared = docs.sparkSession, new_run_dir(docs.sparkSession, "simhash")
    docs.withColumn("_fp", fingerprint_column(F.col("text"), shingle_words)).write.parquet(shared)
    held = spark.read.parquet(shared)
    heads = (
        _groups(held.select("doc_id", F.col("_fp").alias("fp")), max_bits)
        .where(F.col("fp") == F.col("head_fp"))
        .select(F.col("fp").alias("_head"), F.col("component_id").alias("_least"))
    )
    kept = held.join(heads, (F.col("_fp") == F.col("_head")) & F.col("doc_id").eqNullSafe(F.col("_least")), "left_semi")
    return kept.dropDuplicates(["_fp"]).select(*docs.columns)
