"""Judge page addresses by rules, and the rest by the words in them.

Site names often join words (``freepillsonline``). A unigram model takes them apart: of all
ways to cut a name, Viterbi search finds the one with the most probable words, by their
counts in the texts of the pages. Multinomial naive Bayes then scores the words of host and
path. It learns from the pages' own addresses: those whose host holds one of a few seed
words are the examples to block, all others those to allow, so words that keep company
with the seeds count against a site as well.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kilnwise.sources.workspace import new_run_dir, ship_package

#: Words that name sites of no use as training text: gambling, drugs, pornography, junk mail, advertising and trackers.
SEED_WORDS = ("casino", "poker", "gambling", "pills", "viagra", "porn", "xxx", "spam", "warez", "escort", "payday", "lottery", "ads", "adserver", "tracker", "track")
LONGEST_WORD = 20


class Rule(NamedTuple):
    verdict: str
    host: str
    path: str


def parse_rule(line: str) -> Rule:
    """A rule such as ``block example.com/de/``: a verdict, a host and the start of a path."""
    verdict, where = line.split()
    host, slash, path = where.partition("/")
    return Rule(verdict, host, slash + path)


def address_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(url, parts, 1), string.ascii_uppercase, string.ascii_lowercase)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(url, parts, 2), F.lit(""))


def _matching_rule(rules: Sequence[Rule]) -> tuple[Column, Column]:
    """The longest rule that fits the host or a parent domain and the start of the path, and its verdict."""
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = F.concat(F.lit("."), "host").endswith(f".{rule.host}") & F.col("path").startswith(rule.path)
        name, verdict = F.when(fits, rule.host + rule.path).otherwise(name), F.when(fits, rule.verdict).otherwise(verdict)
    return name, verdict


def split_name(name: str, found: Sequence[tuple[int, int, int]], total: int) -> list[str]:
    """The most probable words of a name, given known words in it as (start, length, count).

    A stretch that is no known word costs ten times more with every letter.
    """
    known = {(start, start + size): math.log(count / total) for start, size, count in found}
    best, back = [0.0] + [-math.inf] * len(name), [0] * (len(name) + 1)
    for end in range(1, len(name) + 1):
        for start in range(max(0, end - LONGEST_WORD), end):
            score = best[start] + known.get((start, end), -math.log(total) - (end - start) * math.log(10))
            if score > best[end]:
                best[end], back[end] = score, start
    words, end = [], len(name)
    while end:
        words.append(name[back[end] : end])
        end = back[end]
    return words[::-1]


def name_words(names: DataFrame, texts: DataFrame) -> DataFrame:
    """Each distinct ``name`` with its ``words``; word counts come from all of ``texts`` (column html).

    Parts of tags, addresses and host names in the texts do not count as words.
    """
    ship_package(names.sparkSession)
    start = F.explode(F.sequence(F.lit(1), F.length("name")))
    starts = names.distinct().withColumn("start", start)
    size = F.explode(F.sequence(F.lit(1), F.least(F.length("name") - F.col("start") + 1, F.lit(LONGEST_WORD))))
    parts = starts.withColumn("size", size).withColumn("part", F.expr("substring(name, start, size)"))
    words = texts.select(F.explode(F.regexp_extract_all(F.lower("html"), F.lit(r"(?<![\w./<&-])[a-z]+(?![\w=-]|\.\w)"), F.lit(0))).alias("word"))
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").alias("total")
    folder = new_run_dir(names.sparkSession, "word-counts")
    counts.write.parquet(folder)
    counts = names.sparkSession.read.parquet(folder)
    n_words = max(2, counts.agg(total).first()["total"] or 0)
    found = parts.join(counts, F.col("part") == F.col("word"), "left").groupBy("name").agg(
        F.collect_list(F.when(F.col("n").isNotNull(), F.struct(F.col("start") - 1, "size", "n"))).alias("found")
    )

    @F.pandas_udf("array<string>")
    def split(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for names, found in batches:
            yield pd.Series([split_name(n, [tuple(x.values()) for x in f], n_words) for n, f in zip(names, found, strict=True)])

    return found.select("name", split("name", "found").alias("words"))


def judge_pages(pages: DataFrame, rules: Sequence[Rule], seed_words: Sequence[str] = SEED_WORDS) -> DataFrame:
    """One row per page: page_id, host, path, rule, verdict, score.

    The longest fitting rule decides; without one, the words do. ``score`` is the log odds of
    ``block`` by the words alone. A null url has an empty host and path. Repeated rows come back
    as often.
    """
    spark, folder = pages.sparkSession, new_run_dir(pages.sparkSession, "url-filter")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    host, path = address_parts(F.col("url"))
    names = F.regexp_extract_all("host", F.lit("[a-z]+"), F.lit(0))
    addresses = stored(pages.select("page_id", host.alias("host"), path.alias("path"), F.monotonically_increasing_id().alias("row")), "addresses")
    hosts = addresses.select("host").distinct()
    host_names = hosts.select("host", F.explode(names).alias("name"))
    split = name_words(host_names.select("name"), pages.select("html"))
    host_words = host_names.join(split, "name").groupBy("host").agg(F.flatten(F.collect_list("words")).alias("words"))
    seeds = F.array(*map(F.lit, seed_words)).cast("array<string>")
    known = stored(host_words.select(F.col("host").alias("of_host"), "words", F.arrays_overlap("words", seeds).alias("seeded")), "hosts")
    path_words = F.regexp_extract_all(F.lower("path"), F.lit("[a-z]+"), F.lit(0))
    tokens = addresses.join(known, F.col("host") == F.col("of_host"), "left").select(
        "row", F.coalesce("seeded", F.lit(False)).cast("long").alias("bad"),
        F.explode(F.concat(F.coalesce("words", F.array().cast("array<string>")), path_words)).alias("token"),
    )
    tokens = stored(tokens, "tokens")
    # A count of each kind of page, and of each word in them: add-one smoothing over the words seen.
    n_pages, n_bad = tokens.groupBy("row").agg(F.max("bad").alias("bad")).agg(F.count(F.lit(1)), F.coalesce(F.sum("bad"), F.lit(0))).first()
    counts = stored(tokens.groupBy("token").agg(F.sum("bad").alias("bad"), F.sum(1 - F.col("bad")).alias("good")), "counts")
    size, bad, good = counts.agg(F.count(F.lit(1)), F.coalesce(F.sum("bad"), F.lit(0)), F.coalesce(F.sum("good"), F.lit(0))).first()
    odds = F.log((F.col("bad") + 1) * (good + size) / ((F.col("good") + 1) * (bad + size)))
    weights = counts.select(F.col("token").alias("word"), odds.alias("odds"))
    prior = math.log((n_bad + 1) / (n_pages - n_bad + 1))
    scores = tokens.join(weights, F.col("token") == F.col("word")).groupBy("row").agg(F.sum("odds").alias("odds"))
    rule, verdict = _matching_rule(rules)
    return (
        addresses.join(scores, "row", "left").withColumn("score", F.coalesce("odds", F.lit(0.0)) + prior)
        .select("page_id", "host", "path", rule.alias("rule"),
                F.coalesce(verdict, F.when(F.col("score") > 0, "block").otherwise("allow")).alias("verdict"), "score")
    )
