"""Mix sources to target weights by Sainte-Lague apportionment.

The mix is counted in blocks of equally many words. Every source has a quotient for each
block it might get, its target over 1, 3, 5 and so on, and the blocks go to the highest
quotients. As this order never takes a block back, cutting it into equal stretches gives
each output shard integer quotas per source that follow the targets, and the quotas add
up over the shards. Sources too small for the common block are apportioned in further
rounds, each with blocks of half the size, until a target is many blocks long: so every
source comes near its target, however large the others are. A seed then puts the documents of a source in random order, lays
them out as one stream of words and chooses the block where the source's run begins. The
run goes round the stream as often as the quota asks, so most documents stay whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kilnwise.sources.workspace import shared_dir

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST = 2
SHARDS = 8
BLOCKS = 1 << 16
LEAST_BLOCKS = 32
STRETCHES = 4096
WORD = r"[^\x20\x09-\x0D]+"


def _source_plan(sizes: DataFrame, weights: Sequence[float], share: float, most: float, shards: int, seed: int) -> DataFrame:
    """Per source (column _source): size, target, words to take, first word of its run, words by shard.

    These windows run over one row per source, or over the blocks of one round: at most BLOCKS,
    or twice LEAST_BLOCKS for each of its sources.
    """
    every = Window.partitionBy()
    by_name = Window.orderBy(F.col("_name").asc_nulls_last())
    by_cap = Window.orderBy("_fill", "_source")
    table = (
        sizes.groupBy("_source").agg(F.sum("_words").alias("source_size"))
        .withColumn("_name", F.get("_source", F.lit(0)))
        .withColumn("_weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), ((F.row_number().over(by_name) - 1) % len(weights)).cast("int")))
        .withColumn("_total", F.sum("source_size").over(every) * share)
        .withColumn("_cap", F.col("source_size") * float(most))
        .withColumn("_fill", F.col("_cap") / F.col("_weight"))
        # Sources that reach their cap come first. What they leave, shared by the weights of the rest, is highest where the caps end.
        .withColumn("_left", F.col("_total") - F.sum("_cap").over(by_cap.rowsBetween(Window.unboundedPreceding, 0)) + F.col("_cap"))
        .withColumn("_level", F.max(F.col("_left") / F.sum("_weight").over(by_cap.rowsBetween(0, Window.unboundedFollowing))).over(every))
        .withColumn("target", F.least("_cap", F.col("_level") * F.col("_weight")))
        .withColumn("_round", F.greatest(F.ceil(F.log2(F.greatest("_total", F.lit(1)) * LEAST_BLOCKS / BLOCKS / F.greatest("target", F.lit(1)))), F.lit(0)))
        .withColumn("_block", F.greatest(F.ceil(F.col("_total") / BLOCKS / F.pow(F.lit(2.0), "_round")), F.lit(1)))
        .withColumn("_blocks", F.round(F.sum("target").over(Window.partitionBy("_round")) / F.col("_block")))
    ).checkpoint()
    quotients = table.select("_source", "_round", "_blocks", "target", F.explode(F.sequence(F.lit(0), F.ceil(F.col("target") / F.col("_block")) + 1)).alias("_nth"))
    order = Window.partitionBy("_round").orderBy((F.col("target") / (F.col("_nth") * 2 + 1)).desc(), "_source", "_nth")
    given = quotients.withColumn("_rank", F.row_number().over(order) - 1).where((F.col("_rank") < F.col("_blocks")) & (F.col("target") > 0))
    shard = F.floor(F.col("_rank") * shards / F.col("_blocks"))
    quotas = given.groupBy("_source").agg(F.array(*[F.sum((shard <= k).cast("long")) for k in range(shards)]).alias("_quotas"))
    offset = F.pmod(F.xxhash64(F.lit(seed), "_source"), F.greatest(F.ceil(F.col("source_size") / F.col("_block")), F.lit(1)))
    ends = F.coalesce("_quotas", F.array(*[F.lit(0).cast("long")] * shards))
    words = F.least(F.element_at(ends, -1) * F.col("_block"), (F.col("source_size") * most).cast("long"))
    return table.join(quotas, "_source", "left").select(
        "_source", "source_size", "target", words.alias("_take"), (offset * F.col("_block")).alias("_first"),
        F.transform(ends, lambda n: n * F.col("_block")).alias("_shard_ends"),
    )


def with_takes(
    docs: DataFrame, *payload: str, weights: Sequence[float] = WEIGHTS, share: float = SHARE, most: int = MOST, shards: int = SHARDS, seed: int = 11
) -> DataFrame:
    """Plan the mix: per document how many of its words it takes, and which.

    ``weights`` go round the sources in the order of their names, a missing name last. The mix
    has ``share`` times all words; no source exceeds ``most`` times its own, and what that leaves
    goes to the others by weight. Columns doc_id, size (words of the text), source_size, target,
    taken, ranges (one for each time that text is taken: from and to which word, and for which
    shard of the mix), and the ``payload`` columns of ``docs``. Null texts have
    size 0. Equal input gives an equal mix.
    """
    shared_dir(docs.sparkSession)
    tie = F.xxhash64(F.lit(seed), "doc_id", "text", "source")
    source = F.when(F.col("source").isNotNull(), F.array("source")).otherwise(F.array().cast("array<string>"))
    rows = docs.select(
        F.col("doc_id").alias("_id"), source.alias("_source"), F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("_words"),
        tie.alias("_tie"), F.pmod(tie, F.lit(STRETCHES)).cast("int").alias("_stretch"), F.struct(F.lit(0), *payload).alias("_payload"),
    )
    # Word positions in a source: a running sum inside each stretch, after the sizes of earlier stretches.
    stretches = rows.groupBy("_source", "_stretch").agg(F.sum("_words").alias("_words")).checkpoint()
    plan = _source_plan(stretches, weights, share, most, shards, seed)
    earlier = Window.partitionBy("_source").orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stretches.select("_source", "_stretch", F.coalesce(F.sum("_words").over(earlier), F.lit(0)).alias("_before")).join(plan, "_source")
    inside = Window.partitionBy("_source", "_stretch").orderBy("_tie", "_id").rowsBetween(Window.unboundedPreceding, 0)
    placed = rows.withColumn("_end", F.sum("_words").over(inside)).join(offsets, ["_source", "_stretch"])
    size, whole = F.col("_words"), F.col("source_size")
    start = F.col("_before") + F.col("_end") - size
    rounds = F.when(whole > 0, F.floor(F.col("_take") / whole)).otherwise(0).cast("int")
    rest = F.col("_take") - rounds * whole

    def span(low: Column, high: Column, slot: Column) -> Column:
        """Words from low to high of the document, and the shard of the mix they go to."""
        shard = F.size(F.filter("_shard_ends", lambda end: end <= slot))
        return F.struct(low.cast("long").alias("from"), high.cast("long").alias("to"), shard.alias("shard"))

    def part(first: Column) -> Column:
        """The words of the document that the run's last, partial round takes when it begins at ``first``."""
        low, high = F.greatest(first - start, F.lit(0)), F.least(first + rest - start, size)
        return span(low, F.greatest(low, high), rounds * whole + start + low - first)

    lap = F.pmod(start - F.col("_first"), F.greatest(whole, F.lit(1)))
    full = F.transform(F.array_repeat(F.lit(0), rounds), lambda _, i: span(F.lit(0), size, i * whole + lap))
    ranges = F.concat(full, F.array(part(F.col("_first")), part(F.col("_first") - whole)))
    taken = F.aggregate("ranges", F.lit(0).cast("long"), lambda n, r: n + r["to"] - r["from"])
    return (
        placed.withColumn("ranges", F.filter(ranges, lambda r: r["to"] > r["from"]))
        .select(
            F.col("_id").alias("doc_id"), size.alias("size"), "source_size", "target", taken.alias("taken"),
            "ranges",
            *[F.col("_payload")[c].alias(c) for c in payload],
        )
    )


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself, with the columns of ``docs``: every taken text as often as it is taken.

    A document at the edge of a source's run is cut between words. Documents without words
    are not part of a mix.
    """
    # The document travels whole, so its columns can't clash with those of the plan.
    whole = docs.select("doc_id", "text", "source", F.struct(*docs.columns).alias("_document"))
    taken = with_takes(whole, "_document", **options).select("_document", "size", F.explode("ranges").alias("_range"))
    document, length = F.col("_document"), F.col("_range")["to"] - F.col("_range")["from"]
    pieces = F.regexp_extract_all(document["text"], F.lit(rf"[\x20\x09-\x0D]*{WORD}"), F.lit(0))
    cut = F.array_join(F.slice(pieces, (F.col("_range")["from"] + 1).cast("int"), length.cast("int")), "")
    out = taken.select("_document", F.when(length == F.col("size"), document["text"]).otherwise(cut).alias("_text"))
    changed = {"text": F.col("_text")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.length("_text").cast(docs.schema["n_chars"].dataType)
    return out.select(*(changed.get(c, document[c]).alias(c) for c in docs.columns))
