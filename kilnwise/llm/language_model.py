"""Document scores from a masked language model: how well each word fits between its neighbours.

A small network sees the three words on either side of a place and predicts the word that
is masked there: first one of 64 classes, then the word within its class. The sum of the
log-probabilities of all words, each given both sides, is the document's pseudo
log-likelihood.

Every distinct word of the corpus is counted, and the counts stay a Spark table that grows
with the corpus. Only the network is bounded: the most frequent words have a place of their
own in it, all others share some places. The network gives the probability of a shared
place; a word's own share of it follows from the exact counts, which are joined to the rare
words of every document. None of these words is frequent, so the join has no hot keys.

Training passes over all documents: every task trains its own copy on its part of the
corpus, and Spark averages the copies, weighted by the words they saw.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilnwise.llm import lexer
from kilnwise.sources.workspace import new_run_dir, ship_package

CLASSES = 64
MEMBERS = 64
PLACES = CLASSES * MEMBERS
SHARED = 512
OWN = PLACES - SHARED - 1
WIDTH = 16
OFFSETS = (-3, -2, -1, 1, 2, 3)
BATCH = 8192
RATE = 0.05


class Vocabulary(NamedTuple):
    """Words with a place of their own (sorted), their places, the shared places, and the log count of each place.

    Places are numbered by falling count, so a class holds words of like frequency. Place 0 is the
    gap before and after a text.
    """

    words: np.ndarray
    own: np.ndarray
    shared: np.ndarray
    log_counts: np.ndarray

    def places(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place of every word, and whether it shares that place."""
        shared = self.shared[words & (SHARED - 1)]
        if not len(self.words):
            return shared, np.ones(len(words), dtype=bool)
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        known = self.words[at] == words
        return np.where(known, self.own[at], shared), ~known


class Net(NamedTuple):
    """Word vectors, a weight per neighbour offset, and output vectors and biases of classes and of words."""

    words: np.ndarray
    offsets: np.ndarray
    classes: np.ndarray
    class_bias: np.ndarray
    members: np.ndarray
    member_bias: np.ndarray

    def flat(self) -> np.ndarray:
        return np.concatenate([part.ravel() for part in self])

    @staticmethod
    def of_flat(values: np.ndarray) -> Net:
        shapes = (PLACES, WIDTH), (len(OFFSETS), WIDTH), (CLASSES, WIDTH), (CLASSES,), (CLASSES, MEMBERS, WIDTH), (CLASSES, MEMBERS)
        parts = np.split(values, np.cumsum([int(np.prod(s)) for s in shapes])[:-1])
        return Net(*[part.reshape(s).astype(np.float32) for part, s in zip(parts, shapes, strict=True)])


def vocabulary(words: np.ndarray, counts: np.ndarray, shared_counts: np.ndarray) -> Vocabulary:
    """Number the places of these words and the shared ones by falling count."""
    both = np.concatenate([counts, shared_counts]).astype(float)
    # Small integers, which NumPy sorts by radix.
    places = np.empty(len(both), dtype=np.uint16)
    places[np.argsort(-both, kind="stable")] = np.arange(1, len(both) + 1)
    by_place = np.zeros(PLACES)
    by_place[places] = both
    order = np.argsort(words)
    # Places that no word uses keep a negligible share.
    return Vocabulary(words[order], places[: len(words)][order], places[len(words) :], np.log(np.maximum(by_place, 1e-9)))


def start_net(vocab: Vocabulary, seed: int = 3) -> Net:
    """A net that gives every word its share of the corpus, whatever its neighbours are."""
    rng = np.random.default_rng(seed)
    logs = vocab.log_counts.reshape(CLASSES, MEMBERS)
    class_logs = np.log(np.exp(logs).sum(axis=1))
    words, classes, members = (rng.normal(0, 0.1, n * WIDTH) for n in (PLACES, CLASSES, PLACES))
    offsets = rng.normal(0, 1, len(OFFSETS) * WIDTH)
    return Net.of_flat(np.concatenate([words, offsets, classes, class_logs - class_logs.max(), members, (logs - class_logs[:, None]).ravel()]))


def _spaced(vocab: Vocabulary, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Places with a gap of zeros around each text; which words share a place; word hashes; words per text."""
    w = lexer.words(texts)
    words = w.hashes.view(np.int64)
    places, shares = vocab.places(words)
    gap = max(OFFSETS)
    out = np.zeros(len(words) + gap * (len(texts) + 1), dtype=np.uint16)
    out[np.arange(len(words)) + gap * (1 + np.repeat(np.arange(len(texts)), w.counts))] = places
    return out, shares, words, w.counts


def _hidden(net: Net, around: np.ndarray) -> np.ndarray:
    """The net's view of each place, from the words around it."""
    total = np.take(net.words * net.offsets[0], around[:, 0], axis=0)
    for k in range(1, len(OFFSETS)):
        total += np.take(net.words * net.offsets[k], around[:, k], axis=0)
    return np.tanh(total, out=total)


def _is_narrow(net: Net) -> bool:
    """Whether no output can leave the range of exp(); the hidden values lie between -1 and 1."""
    sides = (net.classes, net.class_bias), (net.members, net.member_bias)
    return all(float((np.abs(weights) @ np.ones(WIDTH, dtype=np.float32) + np.abs(bias)).max()) < 80 for weights, bias in sides)


def _masses(hidden: np.ndarray, weights: np.ndarray, bias: np.ndarray, narrow: bool) -> tuple[np.ndarray, np.ndarray]:
    """What softmax gives each row's outputs before it divides them by their sum, and that sum."""
    x = hidden @ weights.T
    x += bias
    if not narrow:
        x -= x.max(axis=1, keepdims=True)
    np.exp(x, out=x)
    # The product with ones sums rows faster than sum() does.
    return x, x @ np.ones(x.shape[1], dtype=x.dtype)


def _by_class(places: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Each class that occurs with its run of the sorted places."""
    ends = np.searchsorted(places, np.arange(0, PLACES + 1, MEMBERS))
    for c in np.flatnonzero(np.diff(ends)):
        yield c, slice(ends[c], ends[c + 1])


def log_chances(net: Net, around: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Log-probability of each place given the places around it."""
    order = np.argsort(places, kind="stable")
    places = places[order]
    hidden = _hidden(net, around[order])
    rows, inner, narrow = np.arange(len(places)), np.empty(len(places)), _is_narrow(net)
    mass, total = _masses(hidden, net.classes, net.class_bias, narrow)
    outer = mass[rows, places // MEMBERS] / total
    for c, run in _by_class(places):
        mass, total = _masses(hidden[run], net.members[c], net.member_bias[c], narrow)
        inner[run] = mass[rows[: len(mass)], places[run] % MEMBERS] / total
    out = np.empty(len(places))
    # No chance counts as less than the smallest number that the net can tell from 0.
    out[order] = np.log(np.maximum(outer, 1e-37)) + np.log(np.maximum(inner, 1e-37))
    return out


def gradients(net: Net, around: np.ndarray, places: np.ndarray) -> Net:
    """Summed gradients of the negative log-probability by every weight."""
    order = np.argsort(places, kind="stable")
    around, places = around[order], places[order]
    hidden, rows, narrow = _hidden(net, around), np.arange(len(places)), _is_narrow(net)
    error, total = _masses(hidden, net.classes, net.class_bias, narrow)
    error *= (1 / total)[:, None]
    error[rows, places // MEMBERS] -= 1
    back, ones = error @ net.classes, np.ones(len(places), dtype=np.float32)
    members, member_bias = np.zeros_like(net.members), np.zeros_like(net.member_bias)
    for c, run in _by_class(places):
        seen = hidden[run]
        inner, total = _masses(seen, net.members[c], net.member_bias[c], narrow)
        inner *= (1 / total)[:, None]
        inner[rows[: len(seen)], places[run] % MEMBERS] -= 1
        members[c], member_bias[c] = inner.T @ seen, ones[run] @ inner
        back[run] += inner @ net.members[c]
    back *= 1 - hidden * hidden
    # Per offset, what reaches each neighbouring word.
    columns, vectors = np.ascontiguousarray(back.T, dtype=float), np.ascontiguousarray(net.words.T)
    words, offsets = np.zeros((WIDTH, PLACES), dtype=np.float32), np.empty_like(net.offsets)
    for k in range(len(OFFSETS)):
        near = around[:, k].astype(np.intp)
        reached = np.array([np.bincount(near, column, PLACES) for column in columns], dtype=np.float32)
        offsets[k] = np.einsum("dp,dp->d", reached, vectors)
        words += reached * net.offsets[k][:, None]
    return Net(words.T, offsets, error.T @ hidden, ones @ error, members, member_bias)


def train_on(net: Net, vocab: Vocabulary, texts: list[str | None], squares: list[np.ndarray], rng: np.random.Generator) -> int:
    """One pass over the texts in random word order; changes ``net`` and returns the number of words."""
    places = _spaced(vocab, texts)[0]
    targets = np.flatnonzero(places)
    rng.shuffle(targets)
    for at in range(0, len(targets), BATCH):
        here = targets[at : at + BATCH]
        around = places[here[:, None] + np.array(OFFSETS)]
        found = gradients(net, around, places[here])
        # Word vectors take a plain step, all other weights one by their past slopes.
        net.words[:] -= RATE * np.clip(found.words, -1, 1)
        for weights, slope, square in zip(net[1:], found[1:], squares, strict=True):
            step = slope / len(here)
            square += step * step
            weights -= RATE * step / np.sqrt(square + 1e-8)
    return len(targets)


def score(net: Net, vocab: Vocabulary, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words per text, summed log-probability, rare words per text and all these words.

    The sum still lacks the log count of each rare word.
    """
    places, shares, words, counts = _spaced(vocab, texts)
    targets = np.flatnonzero(places)
    # By place, so a batch meets few classes.
    order = np.argsort(places[targets], kind="stable")
    logs = np.empty(len(targets))
    for at in range(0, len(targets), BATCH):
        here = targets[order[at : at + BATCH]]
        logs[order[at : at + BATCH]] = log_chances(net, places[here[:, None] + np.array(OFFSETS)], places[here])
    logs -= np.where(shares, vocab.log_counts[places[targets]], 0)
    ends = np.cumsum(counts)
    total, rare = np.concatenate([[0.0], np.cumsum(logs)]), np.concatenate([[0], np.cumsum(shares)])
    return counts, total[ends] - total[ends - counts], rare[ends] - rare[ends - counts], words[shares]


def count_words(docs: DataFrame) -> DataFrame:
    """How often each distinct word (by its hash) occurs in all texts: word, n; stored as a table."""
    ship_package(docs.sparkSession)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            for part in lexer.blocks(texts):
                words, n = np.unique(lexer.words(texts[part]).hashes.view(np.int64), return_counts=True)
                yield pd.DataFrame({"word": words, "n": n})

    folder = new_run_dir(docs.sparkSession, "word_counts")
    found = docs.select("text").mapInPandas(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    found.write.parquet(folder)
    return docs.sparkSession.read.schema(found.schema).parquet(folder)


def fit(docs: DataFrame, counts: DataFrame, epochs: int = 1, own: int = OWN) -> tuple[Net, Vocabulary]:
    """Train on all documents ``epochs`` times; the ``own`` most frequent words get places of their own."""
    context = docs.sparkSession.sparkContext
    # Both have at most as many rows as the network has places.
    top = counts.orderBy(F.desc("n"), "word").limit(min(own, OWN)).toPandas()
    sums = counts.groupBy(F.col("word").bitwiseAND(F.lit(SHARED - 1)).alias("place")).agg(F.sum("n").alias("n")).toPandas()
    words, n = top["word"].to_numpy(dtype=np.int64), top["n"].to_numpy(dtype=np.int64)
    rest = np.zeros(SHARED, dtype=np.int64)
    rest[sums["place"].to_numpy(dtype=np.int64)] = sums["n"].to_numpy(dtype=np.int64)
    np.subtract.at(rest, words & (SHARED - 1), n)
    vocab = vocabulary(words, n, rest)
    net = start_net(vocab)
    columns = [f"w{i}" for i in range(WIDTH)]

    for epoch in range(epochs):
        held = context.broadcast((net, vocab))

        def train(batches: Iterator[pd.DataFrame], held=held, epoch=epoch) -> Iterator[pd.DataFrame]:
            start, vocab = held.value
            net, rng, n = Net.of_flat(start.flat()), np.random.default_rng(epoch), 0
            squares = [np.zeros_like(part) for part in net[1:]]
            for batch in batches:
                texts = batch["text"].tolist()
                for part in lexer.blocks(texts):
                    n += train_on(net, vocab, texts[part], squares, rng)
            if n:
                flat = net.flat().astype(float) * n
                out = pd.DataFrame(np.pad(flat, (0, -len(flat) % WIDTH)).reshape(-1, WIDTH), columns=columns)
                yield out.assign(row=np.arange(len(out)), n=n)

        trained = docs.select("text").mapInPandas(train, ", ".join(f"{c} double" for c in columns) + ", row int, n long")
        # As many rows as the model has.
        mean = trained.groupBy("row").agg(*[(F.sum(c) / F.sum("n")).alias(c) for c in columns]).toPandas().sort_values("row")
        if len(mean):
            net = Net.of_flat(mean[columns].to_numpy().ravel()[: len(net.flat())])
    return net, vocab


def score_with(docs: DataFrame, counts: DataFrame, net: Net, vocab: Vocabulary) -> DataFrame:
    """Score documents by a trained net and the word counts of the corpus; columns as in ``score_documents``."""
    spark = docs.sparkSession
    held = spark.sparkContext.broadcast((net, vocab))

    def fitness(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].to_pylist()
            for part in lexer.blocks(texts):
                n, sums, rare, words = score(*held.value, texts[part])
                lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(rare)]), pa.int32()), pa.array(words))
                ids = batch["doc_id"][part.start : part.stop]
                yield pa.RecordBatch.from_arrays([ids, pa.array(n, pa.int64()), pa.array(sums), lists], ["doc_id", "n_words", "known", "rare"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    folder = new_run_dir(spark, "word_scores")
    scored = docs.select("doc_id", "text").mapInArrow(fitness, f"doc_id {kind}, n_words long, known double, rare array<long>")
    scored = scored.withColumn("at", F.monotonically_increasing_id())
    # Stored, so a row keeps its number.
    scored.write.parquet(folder)
    stored = spark.read.schema(scored.schema).parquet(folder)
    rare = stored.select("at", F.explode("rare").alias("word")).join(counts, "word").groupBy("at").agg(F.sum(F.log("n")).alias("logs"))
    total = F.col("known") + F.coalesce("logs", F.lit(0.0))
    return stored.drop("rare").join(rare, "at", "left").select(
        "doc_id", "n_words", total.alias("log_likelihood"), F.when(F.col("n_words") > 0, total / F.col("n_words")).alias("mean_log_probability")
    )


def score_documents(docs: DataFrame, epochs: int = 1) -> DataFrame:
    """One row per document: doc_id, n_words, log_likelihood and its mean per word.

    Texts without words, nulls too, have a sum of 0 and no mean. Repeated rows come back as often.
    """
    counts = count_words(docs)
    return score_with(docs, counts, *fit(docs, counts, epochs))
