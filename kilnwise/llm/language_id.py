"""Language identification by prediction by partial matching.

Every language has a tree of byte contexts of up to ORDER bytes, with counts of what
followed each. A byte is coded in the longest context that the language has seen. If it
never followed there, an escape is coded and the next shorter context tries, without the
bytes that the longer one has ruled out. The counts are frozen after training, so a
text's code length in a language is exact and does not depend on other texts. The language
with the shortest code wins.

Texts are lower-cased, and everything that is no letter counts as white space, so numbers,
markup and punctuation tell nothing.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilnwise.sources.workspace import ship_package

ORDER = 4
CHARS_PER_LANGUAGE = 1_500_000
UNKNOWN = "und"
CHUNK = 1 << 21

_GAP = b" " * ORDER
_LETTERS_ONLY = bytes(b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
_LETTER = re.compile(r"[^\W\d_]")


class Level(NamedTuple):
    """The contexts of one length: sorted codes and, per context, code lengths in nats.

    ``total`` is the log of all counts with the escape's, ``escape`` the cost to leave the
    context. The ``left_`` values are those of the next shorter context once the bytes seen
    in this one are ruled out. ``seen`` is the log of how often the context itself occurred.
    """

    codes: np.ndarray
    seen: np.ndarray
    total: np.ndarray
    escape: np.ndarray
    left_total: np.ndarray
    left_escape: np.ndarray


class Model(NamedTuple):
    languages: list[str]
    trees: list[list[Level]]


def _bytes(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The texts' letters with ORDER spaces around each text, and where each text's part ends."""
    parts = [b" ".join((t or "").lower().encode("utf-8", "replace").translate(_LETTERS_ONLY).split()) for t in texts]
    ends = np.cumsum([len(p) + ORDER for p in parts], dtype=np.int64)
    return np.frombuffer(_GAP + b"".join(p + _GAP for p in parts), dtype=np.uint8), ends


def _chunks(data: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Every byte with the ORDER bytes before it as one number, a bounded piece at a time."""
    n = len(data) - ORDER
    for at in range(0, n, CHUNK):
        size = min(CHUNK, n - at)
        codes = np.zeros(size, dtype=np.uint64)
        for k in range(ORDER + 1):
            codes = (codes << np.uint64(8)) | data[at + k : at + k + size]
        yield at, codes


def count_grams(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct runs of ORDER + 1 bytes in the texts and how often each occurs."""
    data, _ = _bytes(texts)
    parts = [np.unique(codes, return_counts=True) for _, codes in _chunks(data)]
    if not parts:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    return _summed(np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts]))


def _summed(codes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    known, at = np.unique(codes, return_inverse=True)
    return known, np.bincount(at, weights=counts, minlength=len(known)).astype(np.int64)


def _low(codes: np.ndarray, n: int) -> np.ndarray:
    return codes & np.uint64((1 << (8 * n)) - 1)


def _log(x: np.ndarray) -> np.ndarray:
    return np.log(np.maximum(x, 1)).astype(np.float32)


def context_tree(grams: np.ndarray, counts: np.ndarray) -> list[Level]:
    """The contexts of 0 to ORDER + 1 bytes; the longest only tell how often they occurred.

    Texts stand between equal gaps, so each context occurs as often as something follows it.
    """
    tables = [_summed(_low(grams, n), counts) for n in range(ORDER + 2)]
    levels = []
    for n, (codes, seen) in enumerate(tables):
        none = np.zeros(0, np.float32)
        total = escape = left_total = left_escape = none
        if n <= ORDER:
            longer, times = tables[n + 1]
            owner = np.searchsorted(codes, longer >> np.uint64(8))
            kinds = np.bincount(owner, minlength=len(codes))
            total, escape = _log(seen + kinds), _log(seen + kinds) - _log(kinds)
            if n:
                shorter, often = tables[n - 1]
                up = np.searchsorted(shorter, _low(codes, n - 1))
                up_kinds = np.bincount(np.searchsorted(shorter, tables[n][0] >> np.uint64(8)), minlength=len(shorter))
                same = tables[n][1][np.searchsorted(tables[n][0], _low(longer, n))]
                left = often[up] - np.bincount(owner, weights=same, minlength=len(codes)).astype(np.int64)
                left_kinds = up_kinds[up] - kinds
                left_total = _log(left + left_kinds)
                left_escape = left_total - _log(left_kinds)
        levels.append(Level(codes, _log(seen), total, escape, left_total, left_escape))
    return levels


def _find(codes: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(codes, wanted), max(0, len(codes) - 1))
    return at, codes[at] == wanted if len(codes) else np.zeros(len(wanted), dtype=bool)


def code_lengths(tree: list[Level], grams: np.ndarray) -> np.ndarray:
    """Nats to code the last byte of each gram after the bytes before it."""
    cost = np.zeros(len(grams), dtype=np.float32)
    open_ = np.arange(len(grams))
    longer = np.full(len(grams), -1)
    for n in range(ORDER, -1, -1):
        level, code = tree[n], grams[open_]
        context, known = _find(level.codes, _low(code >> np.uint64(8), n))
        at, coded = _find(tree[n + 1].codes, _low(code, n + 1))
        first = longer < 0
        total, escape = np.zeros(len(code), np.float32), np.zeros(len(code), np.float32)
        total[first & known], escape[first & known] = level.total[context[first & known]], level.escape[context[first & known]]
        if n < ORDER:
            total[~first], escape[~first] = tree[n + 1].left_total[longer[~first]], tree[n + 1].left_escape[longer[~first]]
        cost[open_] += np.where(coded, total - tree[n + 1].seen[at] if len(tree[n + 1].seen) else 0, escape)
        open_, longer = open_[~coded], np.where(known, context, -1)[~coded]
    # What the language never saw: one of the remaining byte values.
    cost[open_] += np.log(256 - min(255, len(tree[1].codes)))
    return cost


def text_lengths(model: Model, texts: Sequence[str | None]) -> np.ndarray:
    """Code length of each whole text (rows) in each language (columns)."""
    data, ends = _bytes(texts)
    sums = np.zeros((len(texts), len(model.languages)))
    for at, codes in _chunks(data):
        grams, place = np.unique(codes, return_inverse=True)
        first, last = np.searchsorted(ends, [at, at + len(codes) - 1], side="right")
        starts = np.maximum(0, np.concatenate([[at], ends[first:last]]) - at)
        for k, tree in enumerate(model.trees):
            sums[first : last + 1, k] += np.add.reduceat(code_lengths(tree, grams)[place], starts, dtype=np.float64)
    return sums


def identify(model: Model, texts: Sequence[str | None]) -> tuple[list[str], np.ndarray]:
    """The likeliest language of each text and its probability (ties: first by name)."""
    known = np.array([bool(model.languages) and bool(_LETTER.search(t or "")) for t in texts], dtype=bool)
    if not known.any():
        return [UNKNOWN] * len(texts), np.zeros(len(texts))
    lengths = text_lengths(model, texts)
    best = lengths.argmin(axis=1)
    share = 1 / np.exp(lengths.min(axis=1, keepdims=True) - lengths).sum(axis=1)
    return [model.languages[b] if k else UNKNOWN for b, k in zip(best, known, strict=True)], np.where(known, share, 0.0)


def fit(labelled: DataFrame, chars: int = CHARS_PER_LANGUAGE) -> Model:
    """Count contexts in texts of known language: about ``chars`` characters of each language.

    ``labelled`` has doc_id, text and lang. A language with more text is thinned by a hash of
    the rows, so the counts that reach the driver are bounded by ``chars`` per language.
    Rows without a text or language teach nothing.
    """
    spark = labelled.sparkSession
    ship_package(spark)
    rows = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", "text", "lang")
    sizes = {r["lang"]: r["chars"] for r in rows.groupBy("lang").agg(F.sum(F.length("text")).alias("chars")).collect()}
    languages = sorted(sizes)
    if not languages:
        return Model([], [])
    parts = [(lang, i, min(1.0, chars / max(1, sizes[lang]))) for i, lang in enumerate(languages)]
    shares = spark.createDataFrame(parts, "lang string, _language int, _share double")
    draw = F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(1 << 30)) / float(1 << 30)
    chosen = rows.join(F.broadcast(shares), "lang").where(draw < F.col("_share")).select("_language", "text")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for language, texts in batch.groupby("_language")["text"]:
                grams, n = count_grams(texts.tolist())
                yield pd.DataFrame({"language": language, "gram": grams.astype(np.int64), "n": n})

    counted = chosen.mapInPandas(count, "language int, gram long, n long").groupBy("language", "gram").agg(F.sum("n").alias("n")).toPandas()
    trees = []
    for i in range(len(languages)):
        own = counted[counted["language"] == i]
        trees.append(context_tree(own["gram"].to_numpy(np.uint64), own["n"].to_numpy(np.int64)))
    return Model(languages, trees)


def with_language(docs: DataFrame, model: Model, out: str = "lang_pred", score: str = "score") -> DataFrame:
    """``docs`` with the language of each whole text in ``out`` and its probability in ``score``.

    A text that is null or has no letter is ``und`` with probability 0. Other columns stay,
    but for those that ``out`` and ``score`` replace.
    """
    ship_package(docs.sparkSession)
    held = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("language string, probability double")
    def language(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            names, share = identify(held.value, texts.tolist())
            yield pd.DataFrame({"language": names, "probability": share})

    found = docs.select(F.struct(*docs.columns).alias("_row"), language("text").alias("_found"))
    kept = [F.col("_row")[c].alias(c) for c in docs.columns if c not in (out, score)]
    return found.select(*kept, F.col("_found.language").alias(out), F.col("_found.probability").alias(score))
