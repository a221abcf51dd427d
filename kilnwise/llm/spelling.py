"""Spelling variants: words one edit apart, linked to their most frequent form.

The words are a minimal acceptor: an automaton whose states are shared by all words with
the same endings. Composed with a transducer that makes one edit, and with the acceptor
again, it accepts exactly the pairs of words that differ by one inserted, deleted or
replaced character.

The composition is enumerated piece by piece. Two such words agree before and after the
edit, so words that share one half and the length meet in a part of their own, whose
acceptor starts where the shared half ends. Parts that grow too large are cut again by half
of what their words don't share, until only one character is free. Parts are thus bounded
by the alphabet, however many words begin alike, and no pair is lost.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import combinations, groupby

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kilnwise.sources.workspace import shared_dir, ship_package

LETTERS = "[A-Za-zÀ-ÿ]+"
LEAST_LENGTH, LEAST_COUNT = 6, 5
TIMES_AS_FREQUENT = 5
MOST_WORDS, MOST_CHARS = 20_000, 200

_PART = ["short", "first", "last", "head", "tail"]


def words_of(docs: DataFrame, *keep: str) -> DataFrame:
    """One row per run of letters in the texts, with A-Z in lower case: the columns ``keep`` and word.

    Null and empty texts have no words.
    """
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    runs = F.regexp_extract_all(F.translate("text", upper, upper.lower()), F.lit(LETTERS), F.lit(0))
    return docs.select(*keep, F.explode(runs).alias("word"))


def vocabulary(words: DataFrame, length: int = LEAST_LENGTH, times: int = LEAST_COUNT) -> DataFrame:
    """Distinct words of at least ``length`` characters and how often (n, at least ``times``) they occur."""
    long_enough = words.where(F.length("word") >= length)
    return long_enough.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= times)


class Acceptor:
    """Minimal acceptors of sorted lists of words; equal endings share a state.

    A state is the tuple of its transitions (character, next state, words before it) and whether a
    word ends there. The numbers of words before each transition add up to a word's place in its list.
    """

    def __init__(self) -> None:
        self.states: dict[tuple, int] = {}
        self.moves: list[tuple[tuple[str, int, int], ...]] = []
        self.ends: list[bool] = []
        self.common: dict[tuple[int, int], list[tuple[int, int]]] = {}

    def start(self, words: Sequence[str], at: int = 0) -> int:
        """The state that accepts what follows position ``at`` in sorted words that agree before it."""
        ends = bool(words) and len(words[0]) == at
        moves, before = [], int(ends)
        for char, same in groupby(words[before:], key=lambda w: w[at]):
            group = list(same)
            moves.append((char, self.start(group, at + 1), before))
            before += len(group)
        key = (ends, *moves)
        if key not in self.states:
            self.states[key] = len(self.moves)
            self.moves.append(tuple(moves))
            self.ends.append(ends)
        return self.states[key]

    def shared(self, p: int, q: int) -> list[tuple[int, int]]:
        """Places of the endings that both states accept; found once per pair of states."""
        if (p, q) not in self.common:
            found = [(0, 0)] if self.ends[p] and self.ends[q] else []
            other = {char: (state, before) for char, state, before in self.moves[q]}
            for char, state, before in self.moves[p]:
                if char in other:
                    theirs, theirs_before = other[char]
                    found += [(before + i, theirs_before + j) for i, j in self.shared(state, theirs)]
            self.common[p, q] = found
        return self.common[p, q]

    def replaced(self, p: int) -> Iterator[tuple[int, int]]:
        """Places of the pairs of words of ``p`` that differ in one character."""
        todo = [(p, 0)]
        while todo:
            state, i = todo.pop()
            for (_, a, a_before), (_, b, b_before) in combinations(self.moves[state], 2):
                yield from ((i + a_before + x, i + b_before + y) for x, y in self.shared(a, b))
            todo += [(a, i + before) for _, a, before in self.moves[state]]

    def inserted(self, p: int, q: int, most: int) -> Iterator[tuple[int, int]]:
        """Places of words of ``p`` and of words of ``q`` that have one character more.

        That character comes after at most ``most`` equal ones. Where it repeats the next one, the
        last place that it can have counts, so each pair comes once.
        """
        todo = [(p, 0, q, 0, 0)]
        while todo:
            short, i, long, j, depth = todo.pop()
            other = {char: (state, before) for char, state, before in self.moves[short]}
            for char, state, before in self.moves[long]:
                repeated = other.get(char)
                for x, y in self.shared(short, state):
                    if repeated is None or not repeated[1] <= x < repeated[1] + self._size(repeated[0]):
                        yield i + x, j + before + y
                if repeated and depth < most:
                    todo.append((repeated[0], i + repeated[1], state, j + before, depth + 1))

    def _size(self, p: int) -> int:
        size = 0
        while self.moves[p]:
            _, p, before = self.moves[p][-1]
            size += before
        return size + 1


def near_places(short: Sequence[str], long: Sequence[str], last: bool, width: int) -> Iterator[tuple[bool, int, int]]:
    """Pairs of one part: whether the second word is a long one, and both places in the sorted lists.

    ``width`` is the length of the short words. A character may be added at their end only in the
    part that holds the ``last`` characters; else that pair belongs to the next part.
    """
    acceptor = Acceptor()
    p = acceptor.start(short)
    yield from ((False, i, j) for i, j in acceptor.replaced(p))
    if long:
        yield from ((True, i, j) for i, j in acceptor.inserted(p, acceptor.start(long), width if last else width - 1))


def _part(first: Column, last: Column) -> list[Column]:
    """The columns of a part whose words may differ from position ``first`` up to ``last`` of the shorter word."""
    word, short = F.col("word"), F.col("short")
    kept = (short - last).cast("int")
    return [
        "word", "n", "short", first.cast("int").alias("first"), last.cast("int").alias("last"),
        F.substring(word, F.lit(1), first).alias("head"), F.right(word, kept).alias("tail"),
    ]


def _parts(words: DataFrame) -> list[DataFrame]:
    """Words with the parts they belong to; every two near words meet in exactly one of them."""
    # Each word is the shorter or equal one of a pair, or one character longer than the other.
    sided = words.select("word", "n", F.explode(F.array(F.length("word"), F.length("word") - 1)).alias("short")).where(F.col("short") > 0)
    spans = sided.select("*", F.lit(0).alias("first"), F.col("short").alias("last"))
    done = []
    while True:
        middle = F.floor((F.col("first") + F.col("last")) / 2)
        halves = spans.where(F.col("last") - F.col("first") > 1).select(
            "word", "n", "short", F.explode(F.array(F.struct("first", middle.alias("last")), F.struct(middle.alias("first"), "last"))).alias("_half")
        ).select("word", "n", "short", "_half.first", "_half.last").unionByName(spans.where(F.col("last") - F.col("first") <= 1))
        parts = halves.select(*_part(F.col("first"), F.col("last"))).checkpoint()
        size = parts.groupBy(*_PART).agg(F.count(F.lit(1)).alias("_words"))
        crowded = ((F.col("_words") > MOST_WORDS) | (F.col("last") - F.col("first") > MOST_CHARS) & (F.col("_words") > 1)) & (F.col("last") - F.col("first") > 1)
        crowded = size.where(crowded).select(*_PART).checkpoint()
        if crowded.isEmpty():
            return [*done, parts]
        done.append(parts.join(crowded, _PART, "left_anti"))
        spans = parts.join(crowded, _PART, "left_semi").select("word", "n", "short", "first", "last")


def _near_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per word and part with near words: their number, and the count and text of the most frequent one."""
    part, rows = None, []
    for batch in batches:
        found = []
        for row in batch.itertuples(index=False, name=None):
            if row[2:] != part:
                found += _near_in_part(part, rows)
                part, rows = row[2:], []
            rows.append(row[:2])
        yield pd.DataFrame(found, columns=["word", "n_near", "form_n", "form"])
    yield pd.DataFrame(_near_in_part(part, rows), columns=["word", "n_near", "form_n", "form"])


def _near_in_part(part: tuple | None, rows: list[tuple[str, int]]) -> list[tuple[str, int, int, str]]:
    if len(rows) < 2:
        return []
    length, first, last, _, tail = part
    rows = sorted(rows)
    short, long = [r for r in rows if len(r[0]) == length], [r for r in rows if len(r[0]) > length]
    if not short:
        return []
    cut = slice(first, -len(tail) or None)
    best: dict[str, tuple[int, int, str]] = {}
    for longer, i, j in near_places([w[cut] for w, _ in short], [w[cut] for w, _ in long], last == length, last - first):
        a, b = short[i], (long if longer else short)[j]
        for (word, _), (other, n) in ((a, b), (b, a)):
            times, most, form = best.get(word, (0, 0, ""))
            best[word] = (times + 1, *min((most, form), (n, other), key=lambda x: (-x[0], x[1])))
    return [(word, *found) for word, found in best.items()]


def spelling_variants(words: DataFrame, times: int = TIMES_AS_FREQUENT) -> DataFrame:
    """Link each word to the form it is probably a variant of.

    ``words`` has words and their counts n; counts of repeated rows add up. Returns word, n, n_near (number of words one
    edit away), form (the most frequent of them, the first by characters among equals, if it is at
    least ``times`` as frequent as the word; else null), form_n (its count) and root (the form's
    form and so on to the last; the word itself without a form). Null words are left out.
    """
    spark = words.sparkSession
    ship_package(spark)
    shared_dir(spark)
    words = words.where(F.col("word").isNotNull()).groupBy("word").agg(F.sum("n").cast("long").alias("n")).checkpoint()
    parts = reduce(DataFrame.unionByName, _parts(words))
    grouped = parts.repartition(*_PART).sortWithinPartitions(*_PART)
    near = grouped.select("word", "n", *_PART).mapInPandas(_near_words, "word string, n_near long, form_n long, form string")
    best = F.min(F.struct(-F.col("form_n"), "form"))
    near = near.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("_best")).select("word", "n_near", -F.col("_best.col1"), "_best.form")
    near = near.toDF("word", "n_near", "form_n", "form")
    linked = words.join(near, "word", "left")
    is_form = F.col("form_n") >= times * F.col("n")
    linked = linked.select(
        "word", F.when(is_form, F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("form_n")).alias("form_n")
    ).checkpoint()
    roots = _last_forms(linked.where(F.col("form").isNotNull()).select("word", F.col("form").alias("root")))
    return linked.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _last_forms(links: DataFrame) -> DataFrame:
    """Follow links to their ends; each round doubles how far they reach.

    Counts grow from form to form, so links make no circle and the number of rounds is small.
    """
    while True:
        links = links.checkpoint()
        further = links.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        if links.join(further, "root", "left_semi").isEmpty():
            return links
        links = links.join(further, "root", "left").select("word", F.coalesce("_next", "root").alias("root"))
