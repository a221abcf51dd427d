"""Benchmark items inside documents, by size-partitioned MinHash containment search.

An item is short and a document may be very long, so their plain similarity says
little; what counts is the share of the item's five-word shingles that the document
holds. Items are partitioned by how many shingles they have. From the size follows how
many an item may miss and still count as contained, and the item's MinHash sketch
keeps its smallest shingle hashes, one more than that. A document that contains the
item therefore holds at least one sketch hash, whatever its own length, and no
contained item is overlooked. Documents are only held against items small enough for
them. Each candidate is then verified on the exact shingles.

Everything runs as DataFrame expressions. Sketches and candidates are written to the
shared folder, so Spark knows their sizes and broadcasts them only while they are small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kilnwise.sources.workspace import new_run_dir

SHINGLE_WORDS = 5
CONTAINED = 0.8


def _words(text: Column) -> Column:
    """Runs of letters and digits, lower-cased."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def _shingles(words: str, join) -> Column:
    """One value per run of five words; a text with fewer words is one shingle."""
    at = F.sequence(F.lit(0), F.greatest(F.size(words) - SHINGLE_WORDS, F.lit(0)))
    parts = F.transform(at, lambda i: join(*[F.get(F.col(words), i + k) for k in range(SHINGLE_WORDS)]))
    return F.when(F.size(words) > 0, parts)


def _with_texts(df: DataFrame, prefix: str, *keep: Column) -> DataFrame:
    return df.select(*keep, F.xxhash64("text").alias(f"{prefix}_key"), _words(F.col("text")).alias(f"{prefix}_words"))


def _stored(df: DataFrame, folder: str, name: str) -> DataFrame:
    df.write.parquet(f"{folder}/{name}")
    return df.sparkSession.read.parquet(f"{folder}/{name}")


def contained_items(docs: DataFrame, items: DataFrame, contained: float = CONTAINED) -> DataFrame:
    """Every document and item (item_id, text) where the document holds the share ``contained`` of the item's shingles.

    Columns doc_id, item_id, item_shingles, shared_shingles, containment, and text_key, which is
    equal for equal texts. Case and punctuation do not count. Texts without words match nothing.
    Repeated documents each have their rows; repeated items count once.
    """
    folder = new_run_dir(docs.sparkSession, "contained-items")
    item_words = _with_texts(items, "item", F.col("item_id"))
    known = _stored(
        item_words.withColumn("item_shingles", F.array_distinct(_shingles("item_words", lambda *w: F.concat_ws(" ", *w))))
        .where(F.size("item_shingles") > 0)
        .select("item_id", "item_key", "item_shingles", F.ceil(F.size("item_shingles") * F.lit(contained)).cast("int").alias("needed"))
        .distinct(),
        folder, "items",
    )
    hashes = F.array_sort(F.array_distinct(_shingles("item_words", F.xxhash64)))
    size = F.size("hashes")
    sketches = _stored(
        item_words.withColumn("hashes", hashes).where(size > 0)
        .withColumn("needed", F.ceil(size * F.lit(contained)).cast("int"))
        .select("item_key", "needed", F.explode(F.slice("hashes", 1, size - F.col("needed") + 1)).alias("hash"))
        .distinct(),
        folder, "sketches",
    )
    doc_hashes = (
        _with_texts(docs, "doc")
        .select("doc_key", F.size("doc_words").alias("n_words"), F.explode(_shingles("doc_words", F.xxhash64)).alias("doc_hash"))
    )
    fits = F.greatest(F.col("n_words") - (SHINGLE_WORDS - 1), F.lit(1)) >= F.col("needed")
    candidates = _stored(
        doc_hashes.join(sketches, (F.col("doc_hash") == F.col("hash")) & fits)
        .select("doc_key", F.col("item_key").alias("found_key")).distinct(),
        folder, "candidates",
    )
    found = F.size(F.array_intersect("doc_shingles", "item_shingles"))
    return (
        docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
        .join(candidates, F.col("text_key") == F.col("doc_key"))
        .select("doc_id", "text_key", "found_key", _words(F.col("text")).alias("doc_words"))
        .withColumn("doc_shingles", _shingles("doc_words", lambda *w: F.concat_ws(" ", *w)))
        .join(known, F.col("found_key") == F.col("item_key"))
        .select("doc_id", "item_id", F.size("item_shingles").alias("item_shingles"), found.alias("shared_shingles"), "text_key", "needed")
        .where(F.col("shared_shingles") >= F.col("needed"))
        .select("doc_id", "item_id", "item_shingles", "shared_shingles",
                (F.col("shared_shingles") / F.col("item_shingles")).alias("containment"), "text_key")
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, contained: float = CONTAINED) -> DataFrame:
    """``docs`` without those that contain an item; all other rows stay as they are."""
    folder = new_run_dir(docs.sparkSession, "contaminated")
    bad = _stored(contained_items(docs, items, contained).select("text_key").distinct(), folder, "texts")
    return docs.join(bad, F.xxhash64(docs["text"]) == bad["text_key"], "left_anti")
