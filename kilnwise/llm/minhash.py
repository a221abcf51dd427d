"""Document fingerprints by MinHash.

A text's fingerprint keeps, for each of 64 random hash functions, the smallest value over
the text's five-word shingles. Two fingerprints agree in about the share of places that
the texts share shingles (their Jaccard similarity). All functions run over all shingles
of a block of texts as NumPy arrays.

The fingerprints also find near copies. Cut into 16 bands of four places, those of two texts
that share 0.8 of their shingles almost surely agree on a band. Texts that share a band and
enough places form clusters, and inside these the shingles themselves are compared. Large
bands and clusters are cut into blocks, and each pair of blocks is compared on its own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilnwise.llm import lexer
from kilnwise.llm.components import component_roots
from kilnwise.llm.simhash import unite
from kilnwise.sources.workspace import new_run_dir, ship_package

SHINGLE_WORDS = 5
FUNCTIONS = 64
BAND = 4
# Of texts that share 0.8 of their shingles, about three in a million agree on fewer places.
LEAST_PLACES = 36
BLOCK = 512
TEXTS_AT_ONCE = 500
EDGES_PER_TASK = 200_000
SLOTS = 1 << 20

_random = np.random.default_rng(5)
_FACTORS = _random.integers(0, 1 << 63, FUNCTIONS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _random.integers(0, 1 << 63, FUNCTIONS, dtype=np.uint64)
_PLACES = _random.integers(0, 1 << 63, SHINGLE_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all five-word shingles in text order, and how many each text has.

    A text with one to four words is one shingle; a text without words has none.
    """
    w = lexer.words(texts)
    first = np.cumsum(w.counts) - w.counts
    n = np.where(w.counts > 0, np.maximum(w.counts - SHINGLE_WORDS + 1, 1), 0)
    at = np.repeat(first - (np.cumsum(n) - n), n) + np.arange(n.sum())
    ends = np.repeat(first + w.counts, n)
    padded = np.append(w.hashes, np.zeros(SHINGLE_WORDS, dtype=np.uint64))
    total = np.zeros(len(at), dtype=np.uint64)
    for k in range(SHINGLE_WORDS):
        total += np.where(at + k < ends, padded[at + k], np.uint64(0)) * _PLACES[k]
    return lexer.mix(total), n


def signatures(texts: list[str | None]) -> np.ndarray:
    """A row of 64 numbers per text; all are the largest possible for a text without words."""
    out = np.full((len(texts), FUNCTIONS), 0xFFFF, dtype=np.uint16)
    done = 0
    for part in lexer.blocks(texts):
        hashes, n = shingles(texts[part])
        rows = done + np.flatnonzero(n)
        starts = (np.cumsum(n) - n)[n > 0]
        for k in range(FUNCTIONS if len(hashes) else 0):
            least = np.minimum.reduceat((hashes * _FACTORS[k] + _SHIFTS[k]) >> np.uint64(32), starts)
            # The high bits of a minimum are nearly all 0; its low bits tell minima apart.
            out[rows, k] = least & np.uint64(0xFFFF)
        done += len(n)
    return out


def shingle_sets(texts: Sequence[str | None]) -> Iterator[np.ndarray]:
    """The distinct shingle hashes of every text, one text after the other."""
    for block in lexer.blocks(texts):
        hashes, n = shingles(texts[block])
        yield from map(np.unique, np.split(hashes, np.cumsum(n)[:-1]))


def set_keys(texts: Sequence[str | None]) -> np.ndarray:
    """A number per text that names its set of shingles; 0 without words."""
    return lexer.mix(np.array([s.sum(dtype=np.uint64) for s in shingle_sets(texts)], dtype=np.uint64)).view(np.int64)


def share_places(prints: Sequence[bytes]) -> np.ndarray:
    """Which pairs of fingerprints agree on LEAST_PLACES places."""
    s = np.frombuffer(b"".join(prints), dtype=np.uint16).reshape(-1, FUNCTIONS)
    return np.concatenate([(s[at : at + 64, None] == s).sum(axis=2) >= LEAST_PLACES for at in range(0, len(s), 64)])


def share_shingles(texts: Sequence[str]) -> np.ndarray:
    """Which pairs of texts have a Jaccard similarity of 0.8 or more."""
    sets = list(shingle_sets(texts))
    sizes = np.array([len(s) for s in sets])
    _, column, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    several = uses > 1
    kept = several[column]
    row, column = np.repeat(np.arange(len(sets)), sizes)[kept], (np.cumsum(several) - 1)[column[kept]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(sets), len(sets)), dtype=np.int64)
    width = 4096
    for at in range(0, int(several.sum()), width):
        here = slice(*np.searchsorted(column, [at, at + width]))
        holds = np.zeros((len(sets), min(width, int(several.sum()) - at)), dtype=np.float32)
        holds[row[here], column[here] - at] = 1
        common += (holds @ holds.T).astype(np.int64)
    return 5 * common >= 4 * (sizes[:, None] + sizes - common)


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of equal places, an estimate of the Jaccard similarity."""
    return (a == b).mean(axis=1)


def _text_of(signature: np.ndarray) -> str:
    return signature.astype(">u2").tobytes().hex()


def _with_next(docs: DataFrame, parts: int) -> DataFrame:
    """Deal documents out in descending doc_id order so that each partition also gets the row that follows it.

    Cut points split the ids into ranges. The first row of every range is sent to the range
    before it too (the very first to the last), marked ``extra``. Texts are shuffled once.
    """
    cuts = sorted(set(docs.approxQuantile("doc_id", [i / parts for i in range(1, parts)], 0.0005 if parts > 1 else 0)), reverse=True)
    part = F.when(F.col("doc_id").isNull(), len(cuts)).otherwise(F.size(F.filter(F.array(*map(F.lit, cuts)).cast("array<double>"), lambda c: c > F.col("doc_id"))))
    # One row per range.
    heads = sorted(docs.groupBy(part.alias("part")).agg(F.max("doc_id").alias("head")).collect())
    before = {h["part"]: heads[i - 1]["part"] for i, h in enumerate(heads)}
    first, back = [None] * (len(cuts) + 1), [None] * (len(cuts) + 1)
    for h in heads:
        first[h["part"]], back[h["part"]] = h["head"], before[h["part"]]
    is_first = F.col("doc_id").eqNullSafe(F.get(F.array(*map(F.lit, first)).cast("array<long>"), part))
    extra = F.when(is_first, F.struct(F.get(F.array(*map(F.lit, back)).cast("array<int>"), part).alias("part"), F.lit(True).alias("extra")))
    own = F.struct(part.cast("int").alias("part"), F.lit(False).alias("extra"))
    placed = docs.select("doc_id", "text", F.explode(F.filter(F.array(own, extra), lambda p: p.isNotNull())).alias("to"))
    return (
        placed.select("doc_id", "text", "to.part", "to.extra").repartitionById(len(cuts) + 1, F.col("part"))
        .sortWithinPartitions("extra", F.col("doc_id").desc_nulls_last(), F.xxhash64("text"))
    )


def _packed(texts: pd.Series) -> pd.Series:
    """Compressed texts take a third less room in a shuffle than Spark's own compression leaves them."""
    compress = zstandard.ZstdCompressor().compress
    return pd.Series([compress((t or "").encode("utf-8", "replace")) for t in texts])


def edited(text: str, following: str) -> str:
    """``text`` with its last half (rounded down) replaced by as much of the start of ``following``."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def _compared(docs: DataFrame) -> DataFrame:
    """What fingerprint_edits returns, with the text's set key in place of class_id."""
    spark = docs.sparkSession
    ship_package(spark)

    def rows(ids: list, texts: list[str]) -> pd.DataFrame:
        """One row per text but the last, which only follows."""
        edits = [edited(a, b) for a, b in zip(texts, texts[1:], strict=False)]
        own, changed = signatures(texts), signatures(edits)
        return pd.DataFrame({
            "doc_id": pd.array(ids, dtype="Int64"), "n_chars": [len(t) for t in texts[:-1]],
            "edited_sha256": [hashlib.sha256(t.encode("utf-8", "replace")).hexdigest() for t in edits],
            "fingerprint": [_text_of(s) for s in own[:-1]], "edited_fingerprint": [_text_of(s) for s in changed],
            "near_edited": likeness(own[:-1], changed), "near_next": likeness(own[:-1], own[1:]),
            "shingle_set": set_keys(texts[:-1]),
        })

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids: list = []
        texts: list[str] = []
        unpack = zstandard.ZstdDecompressor().decompress
        for part in (batch.iloc[at : at + TEXTS_AT_ONCE] for batch in batches for at in range(0, len(batch), TEXTS_AT_ONCE)):
            extra = part["extra"].to_numpy(dtype=bool)
            mine = part[~extra]
            ids += [None if m else int(i) for i, m in zip(mine["doc_id"], mine["missing"], strict=True)]
            texts += [unpack(t).decode() for t in mine["text"]]
            if extra.any():
                texts.append(unpack(part["text"].iloc[int(extra.argmax())]).decode())
            if len(texts) > 1:
                yield rows(ids[: len(texts) - 1], texts)
                ids, texts = ids[len(texts) - 1 :], texts[-1:]
            if extra.any():
                return

    dealt = _with_next(docs.select("doc_id", F.pandas_udf(_packed, "binary")("text").alias("text")), int(spark.conf.get("spark.sql.shuffle.partitions")))
    dealt = dealt.select(F.coalesce("doc_id", F.lit(0)).alias("doc_id"), F.col("doc_id").isNull().alias("missing"), "text", "extra")
    return dealt.mapInPandas(
        compare,
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double, shingle_set long",
    )


def _links(members: DataFrame, payload: DataFrame, near: Callable[[list], np.ndarray]) -> DataFrame:
    """Link the nodes of each group (columns ``group`` and ``node``) that ``near`` finds alike by their ``payload``.

    Large groups are cut into blocks by a hash, and every two blocks meet in a place of their own.
    Each place returns a spanning forest of its links, never all pairs.
    """

    def links(rows: pd.DataFrame, heads: np.ndarray) -> pd.DataFrame:
        label = np.arange(len(rows))
        held = rows["payload"].tolist()
        for a, b in zip(heads, heads[1:], strict=False):
            if b - a > 1:
                i, j = np.nonzero(np.triu(near(held[a:b]), 1))
                unite(label, i + a, j + a)
        node, linked = rows["node"].to_numpy(), label != np.arange(len(rows))
        return pd.DataFrame({"a": node[linked], "b": node[label[linked]]})

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = None
        for batch in batches:
            rows = batch if rows is None else pd.concat([rows, batch], ignore_index=True)
            place = rows[["group", "low", "high"]].to_numpy()
            heads = np.flatnonzero(np.concatenate([[True], (place[1:] != place[:-1]).any(axis=1)]))
            yield links(rows[: heads[-1]], heads)
            rows = rows[heads[-1] :]
        if rows is not None:
            yield links(rows, np.array([0, len(rows)]))

    blocks = members.groupBy("group").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"), F.count(F.lit(1)).alias("rows")).where("rows > 1").drop("rows")
    own = F.pmod(F.xxhash64("node", F.lit(3)), F.col("blocks"))
    # Two blocks that meet are also compared within themselves, so a block only meets itself where it is the only one.
    others = F.filter(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda k: (k != F.col("own")) | (F.col("blocks") == 1))
    dealt = members.join(blocks, "group").withColumn("own", own).select("group", "node", "own", F.explode(others).alias("other"))
    places = dealt.select("group", "node", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    return (
        places.join(payload, "node").repartition("group", "low", "high").sortWithinPartitions("group", "low", "high")
        .select("group", "low", "high", "node", "payload").mapInPandas(search, "a long, b long")
    )


def near_copy_roots(docs: DataFrame, prints: DataFrame) -> DataFrame:
    """Columns ``node`` and ``root``: shingle sets that chains of near copies link to a smaller one.

    ``prints`` has the ``fingerprint`` and ``shingle_set`` of every text of ``docs``.
    """
    distinct = prints.groupBy(F.col("shingle_set").alias("node")).agg(F.first("fingerprint").alias("fingerprint"))
    width = 4 * BAND
    bands = [F.xxhash64(F.lit(k), F.substring("fingerprint", k * width + 1, width)) for k in range(FUNCTIONS // BAND)]
    alike = _links(
        distinct.select("node", F.explode(F.array(*bands)).alias("group")), distinct.select("node", F.unhex("fingerprint").alias("payload")), share_places
    )
    linked = component_roots(alike, EDGES_PER_TASK)
    clusters = linked.select(F.col("root").alias("group"), "node").unionByName(linked.select(F.col("root").alias("group"), F.col("root").alias("node")).distinct())

    @F.pandas_udf("long")
    def set_key(texts: pd.Series) -> pd.Series:
        return pd.Series(set_keys(texts.tolist()))

    # At most SLOTS numbers are broadcast. They keep most texts without near copies out of the shuffle; the join is exact.
    slots = clusters.select(F.pmod("node", F.lit(SLOTS)).alias("slot")).distinct()
    texts = docs.select(set_key(F.coalesce("text", F.lit(""))).alias("node"), "text").withColumn("slot", F.pmod("node", F.lit(SLOTS)))
    texts = texts.join(F.broadcast(slots), "slot", "left_semi").groupBy("node").agg(F.first("text").alias("payload"))
    return component_roots(_links(clusters, texts, share_shingles), EDGES_PER_TASK)


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and the same text with its last half replaced from the next document.

    The next document is that with the next smaller doc_id, missing ids last, and after the last
    comes the first. Columns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited and near_next (likeness to the edited and the next text, 0 to 1), and class_id: the
    smallest doc_id that a chain of texts reaches of which each shares 0.8 of its shingles with the
    next (Jaccard similarity), null where the whole class lacks ids. Null texts are empty; rows with equal ids follow one another in an order of their own. Texts without words
    are alike.
    """
    spark, shared = docs.sparkSession, new_run_dir(docs.sparkSession, "minhash")
    _compared(docs).write.parquet(shared)
    rows = spark.read.parquet(shared)
    roots = near_copy_roots(docs, rows)
    sets = rows.groupBy("shingle_set").agg(F.min("doc_id").alias("least")).join(roots, F.col("shingle_set") == F.col("node"), "left")
    sets = sets.select(F.col("shingle_set"), "least", F.coalesce("root", "shingle_set").alias("root"))
    heads = sets.groupBy("root").agg(F.min("least").alias("class_id"))
    return rows.join(sets.join(heads, "root").select("shingle_set", "class_id"), "shingle_set").drop("shingle_set")
