"""Toxicity scores from a bidirectional gated recurrent network.

Every text is read in overlapping windows of words. A word enters as the sum of
three learned vectors: one for the word itself and two for the characters that it
begins with, so inflected forms of an insult count even where the form is new. A
gated recurrent network reads the window in both directions, attention pools its
states, and the pooled state gives the window's probability. A document scores as
its worst window. Network and training are NumPy code; Spark spreads the scoring.

Labels mark documents, not places. Training therefore starts from windows that hold
the words most typical of toxic documents, and afterwards picks each document's
highest-scoring windows again before every epoch.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilnwise.llm import lexer
from kilnwise.sources.workspace import ship_package

WINDOW, STRIDE = 48, 32
LEADING_BYTES = (5, 4)
WIDTH, HIDDEN = 4, 6
SAMPLE_PER_CLASS = 2_000
LEAST_DOCS = 3
PRIOR_DOCS = 4
BATCH, LEAST_STEPS = 256, 20


class Model(NamedTuple):
    """Per input kind the known keys (sorted) and their vectors; then the network."""

    keys: list[np.ndarray]
    vectors: list[np.ndarray]
    net: dict[str, np.ndarray]


def _inputs(w: lexer.Words) -> list[np.ndarray]:
    return [w.hashes, *(w.leading(n) for n in LEADING_BYTES)]


def _ids(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Row of each value among the sorted keys, from 1; 0 where it is unknown."""
    if not len(keys):
        return np.zeros(len(values), dtype=np.int64)
    at = np.minimum(np.searchsorted(keys, values), len(keys) - 1)
    return np.where(keys[at] == values, at + 1, 0)


def _windows(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, first word and length of every window; a text has at least one."""
    n = 1 + np.maximum(0, -(-(counts - WINDOW) // STRIDE))
    owner = np.repeat(np.arange(len(counts)), n)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n)
    first = (np.cumsum(counts) - counts)[owner] + nth * STRIDE
    return owner, first, np.minimum(WINDOW, counts[owner] - nth * STRIDE)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-x))


def _read(net: dict[str, np.ndarray], x: np.ndarray, length: np.ndarray, keep: list | None = None):
    """Run the network over windows x (width, time, window); return logits and what training needs.

    Axis 0 of the weights and states is the direction: 0 reads forwards, 1 backwards. Both
    advance in one loop.
    """
    width, span, n = x.shape
    ahead = (net["wx"].reshape(-1, width) @ x.reshape(width, -1)).reshape(2, 3 * HIDDEN, span, n) + net["b"][..., None]
    h = np.zeros((2, HIDDEN, n), dtype=np.float32)
    states = np.empty((2, HIDDEN, span, n), dtype=np.float32)
    into = np.empty((2, 3 * HIDDEN, n), dtype=np.float32)
    for t in range(span):
        into[0], into[1] = ahead[0, :, t], ahead[1, :, span - 1 - t]
        rec = net["wh"] @ h
        gates = _sigmoid(into[:, : 2 * HIDDEN] + rec[:, : 2 * HIDDEN])
        z, r = gates[:, :HIDDEN], gates[:, HIDDEN:]
        new = 2 * _sigmoid(2 * (into[:, 2 * HIDDEN :] + r * rec[:, 2 * HIDDEN :])) - 1
        if keep is not None:
            keep.append((h, z, r, new, rec[:, 2 * HIDDEN :]))
        h = new + z * (h - new)
        states[0, :, t], states[1, :, span - 1 - t] = h[0], h[1]
    there = np.arange(span)[:, None] < length
    weight = there * np.exp((net["att"].reshape(1, -1) @ states.reshape(2 * HIDDEN, -1)).reshape(span, n))
    weight /= np.maximum(weight.sum(axis=0), 1e-9)
    pooled = np.einsum("tn,dhtn->dhn", weight, states)
    return np.einsum("dhn,dh->n", pooled, net["out"]) + net["bias"][0], states, weight, pooled


def _gradients(net: dict[str, np.ndarray], x: np.ndarray, length: np.ndarray, label: np.ndarray):
    """Gradients of the mean log loss for the weights and for x."""
    keep: list = []
    logit, states, weight, pooled = _read(net, x, length, keep)
    width, span, n = x.shape
    d_logit = ((_sigmoid(logit) - label) / n).astype(np.float32)
    g = {"out": pooled @ d_logit, "bias": d_logit.sum(keepdims=True)}
    d_pooled = net["out"][:, :, None] * d_logit
    d_weight = np.einsum("dhn,dhtn->tn", d_pooled, states)
    d_att = weight * (d_weight - (weight * d_weight).sum(axis=0))
    g["att"] = np.einsum("tn,dhtn->dh", d_att, states)
    d_states = weight * d_pooled[:, :, None] + net["att"][:, :, None, None] * d_att
    d_in = np.empty((2, 3 * HIDDEN, span, n), dtype=np.float32)
    g["wh"] = np.zeros_like(net["wh"])
    d_h = np.zeros((2, HIDDEN, n), dtype=np.float32)
    for t in reversed(range(span)):
        h, z, r, new, rec = keep[t]
        d_h[0] += d_states[0, :, t]
        d_h[1] += d_states[1, :, span - 1 - t]
        d_new = d_h * (1 - z) * (1 - new * new)
        d_gates = [d_h * (h - new) * z * (1 - z), d_new * rec * r * (1 - r)]
        d_rec = np.concatenate([*d_gates, d_new * r], axis=1)
        d_into = np.concatenate([*d_gates, d_new], axis=1)
        g["wh"] += d_rec @ h.transpose(0, 2, 1)
        d_in[0, :, t], d_in[1, :, span - 1 - t] = d_into[0], d_into[1]
        d_h = d_h * z + net["wh"].transpose(0, 2, 1) @ d_rec
    flat = d_in.reshape(6 * HIDDEN, -1)
    g["wx"] = (flat @ x.reshape(width, -1).T).reshape(net["wx"].shape)
    g["b"] = d_in.sum(axis=(2, 3))[..., None]
    return g, (net["wx"].reshape(-1, width).T @ flat).reshape(x.shape)


def _gather(vectors: list[np.ndarray], ids: list[np.ndarray], first: np.ndarray, length: np.ndarray):
    """The windows' word vectors (width, time, window), zero past a window's end, and word positions."""
    there = np.arange(WINDOW)[:, None] < length
    at = np.where(there, first + np.arange(WINDOW)[:, None], 0)
    if not len(ids[0]):
        return np.zeros((WIDTH, *at.shape), dtype=np.float32), at, there
    x = sum(v[i[at]] for v, i in zip(vectors, ids, strict=True))
    return np.ascontiguousarray(x.transpose(2, 0, 1)) * there, at, there


def _typical(keys_of_words: np.ndarray, owner: np.ndarray, label: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys that several texts hold and how much more toxic than clean texts hold them (log ratio)."""
    once = np.unique(lexer.mix(keys_of_words + lexer.mix(owner.astype(np.uint64))), return_index=True)[1]
    keys, at = np.unique(keys_of_words[once], return_inverse=True)
    toxic = label[owner[once]] == 1
    hits = np.bincount(at, weights=toxic, minlength=len(keys))
    misses = np.bincount(at, weights=~toxic, minlength=len(keys))
    clean_per_toxic = max(1, (label == 0).sum()) / max(1, (label == 1).sum())
    keep = hits + misses >= LEAST_DOCS
    # A few imagined toxic texts and their share of clean ones draw rare keys towards 0.
    return keys[keep], np.log((hits + PRIOR_DOCS) * clean_per_toxic / (misses + PRIOR_DOCS * clean_per_toxic))[keep]


def train(texts: list[str | None], labels: np.ndarray, epochs: int = 8, seed: int = 7) -> Model:
    """Fit the network to labelled texts (1 toxic, 0 clean); repeatable for equal input."""
    rng = np.random.default_rng(seed)
    parts = [lexer.words(texts[s]) for s in lexer.blocks(texts)]
    counts = np.concatenate([p.counts for p in parts]) if parts else np.zeros(0, dtype=np.int64)
    kinds = [np.concatenate(k) for k in zip(*map(_inputs, parts), strict=True)] if parts else [np.zeros(0, np.uint64)] * 3
    del parts
    word_owner = np.repeat(np.arange(len(counts)), counts)
    keys, vectors, ids = [], [], []
    for kind in kinds:
        known, ratio = _typical(kind, word_owner, labels) if len(kind) else (kind, np.zeros(0))
        v = rng.normal(0, 0.05, (len(known) + 1, WIDTH)).astype(np.float32)
        v[0] = 0
        v[1:, 0] = np.clip(ratio, -1, 4) / 2
        keys.append(known)
        vectors.append(v)
        ids.append(_ids(known, kind))
    net = {
        "wx": rng.normal(0, 0.5, (2, 3 * HIDDEN, WIDTH)), "wh": rng.normal(0, 0.3, (2, 3 * HIDDEN, HIDDEN)),
        "b": np.zeros((2, 3 * HIDDEN, 1)), "att": np.zeros((2, HIDDEN)), "out": rng.normal(0, 0.3, (2, HIDDEN)), "bias": np.full(1, -1.0),
    }
    net = {k: v.astype(np.float32) for k, v in net.items()}
    owner, first, length = _windows(counts)
    steps = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in net.items()}
    done = 0
    for epoch in range(epochs if len(owner) else 0):
        if epoch:
            score = _score_windows(Model(keys, vectors, net), ids, first, length)
        else:
            total = np.concatenate([[0], np.cumsum(np.maximum(0, sum(v[i, 0] for v, i in zip(vectors, ids, strict=True))))])
            score = total[first + np.maximum(length, 0)] - total[first]
        order = np.lexsort((-score, owner))
        rank = np.arange(len(order)) - np.searchsorted(owner[order], owner[order])
        # A toxic text teaches by its worst window; a clean one by its two worst and a random one.
        chosen = order[(rank < np.where(labels[owner[order]] == 1, 1, 2)) | (rng.random(len(order)) < 0.02) & (labels[owner[order]] == 0)]
        worst = chosen[labels[owner[chosen]] == 1]
        chosen = np.concatenate([chosen, np.repeat(worst, max(0, len(chosen) // (3 * len(worst)) - 1) if len(worst) else 0)])
        rng.shuffle(chosen)
        for batch in np.array_split(chosen, max(-(-len(chosen) // BATCH), min(LEAST_STEPS, len(chosen)))):
            x, at, there = _gather(vectors, ids, first[batch], length[batch])
            g, d_x = _gradients(net, x, length[batch], labels[owner[batch]])
            done += 1
            for k, (m, s) in steps.items():
                m += 0.1 * (g[k] - m)
                s += 0.01 * (g[k] ** 2 - s)
                net[k] = net[k] - 0.02 * (m / (1 - 0.9**done)) / (np.sqrt(s / (1 - 0.99**done)) + 1e-7)
            for v, i in zip(vectors, ids, strict=True):
                np.add.at(v, i[at[there]], -0.1 * d_x[:, there].T)
                v[0] = 0
    return Model(keys, vectors, net)


def _score_windows(model: Model, ids: list[np.ndarray], first: np.ndarray, length: np.ndarray) -> np.ndarray:
    out = [np.zeros(0, dtype=np.float32)]
    for at in range(0, len(first), 1024):
        x, _, _ = _gather(model.vectors, ids, first[at : at + 1024], length[at : at + 1024])
        out.append(_sigmoid(_read(model.net, x, length[at : at + 1024])[0]))
    return np.concatenate(out)


def score(model: Model, texts: list[str | None]) -> np.ndarray:
    """The probability of each text's worst window."""
    out = [np.zeros(0)]
    for part in lexer.blocks(texts):
        w = lexer.words(texts[part])
        ids = [_ids(k, v) for k, v in zip(model.keys, _inputs(w), strict=True)]
        owner, first, length = _windows(w.counts)
        worst = np.zeros(len(w.counts))
        np.maximum.at(worst, owner, _score_windows(model, ids, first, length))
        out.append(worst)
    return np.concatenate(out)


def fit(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> Model:
    """Train on the documents of up to ``per_class`` labels of each class, chosen by a hash of the id.

    Labels other than 0 and 1 and rows without an id are left out; without any label every
    text scores alike.
    """
    order = [F.xxhash64("_id"), "_id", "_toxic"]
    marks = labels.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").alias("_id"), F.col("toxic").alias("_toxic")).distinct()
    zero, one = (marks.where(F.col("_toxic") == c).orderBy(*order).limit(per_class) for c in (0, 1))
    # At most twice ``per_class`` ids are broadcast; texts stay where they are.
    known = docs.select("doc_id", "text").join(F.broadcast(zero.unionByName(one)), F.col("doc_id") == F.col("_id"))
    rows = known.orderBy(*order, F.xxhash64("text")).limit(2 * per_class).select("text", "_toxic").collect()
    return train([r[0] for r in rows], np.array([r[1] for r in rows], dtype=np.int64))


def with_scores(docs: DataFrame, model: Model, out: str = "score") -> DataFrame:
    """``docs`` with each whole text's toxicity in column ``out`` (0 to 1; null and empty texts too)."""
    ship_package(docs.sparkSession)
    held = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def toxicity(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(score(held.value, texts.tolist()))

    return docs.withColumn(out, toxicity(F.col("text")))
