"""Defect-rate strata, the reproducible 60/20/20 split and the bounded sample.

Randomness is a hash of (seed, lot_no), never ``rand()``: the same input and
seed give the same split however the data are partitioned, and a retried
task draws the same values.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kilnwise.operators.ordering import number_within_groups

LOT = "lot_no"
RATE = "defect_rate"
QUARTILES = [0.0, 0.25, 0.5, 0.75, 1.0]
SPLITS = ["test", "validation", "train"]


def seeded_hash(seed: int, *cols: str) -> Column:
    """A 64-bit hash of the seed and the given columns, stable across runs."""
    return F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])


def _interpolated(sorted_values: dict[int, float], n: int, p: float) -> float:
    pos = p * (n - 1)
    lo = math.floor(pos)
    hi = math.ceil(pos)
    a, b = sorted_values[lo], sorted_values[hi]
    return a + (b - a) * (pos - lo)


def exact_quantiles(df: DataFrame, value: str, probs: Sequence[float]) -> list[float]:
    """Linearly interpolated quantiles at positions p*(n-1) of the ascending values.

    Distributed: a global skew-safe numbering finds the few rows at the
    needed positions; only those (two per quantile) reach the driver.
    """
    vals = df.where(F.col(value).isNotNull()).select(F.lit(0).alias("_g"), F.col(value))
    n = vals.count()
    if n == 0:
        return []
    wanted = sorted({int(math.floor(p * (n - 1))) for p in probs} | {int(math.ceil(p * (n - 1))) for p in probs})
    ranked = number_within_groups(vals, ["_g"], [value], out="_pos")
    rows = ranked.where(F.col("_pos").isin([w + 1 for w in wanted])).select("_pos", value).collect()
    at = {r["_pos"] - 1: r[value] for r in rows}
    return [_interpolated(at, n, p) for p in probs]


def _stratum_expr(inner_edges: Sequence[float]) -> Column:
    expr = F.lit(0)
    for e in inner_edges:
        expr = expr + (F.col(RATE) > F.lit(float(e))).cast("int")
    return expr.cast("int")


def _merged_inner(edges: Sequence[float]) -> list[float]:
    merged = sorted(set(edges))
    return merged[1:-1]


def defect_rate_strata(lots: DataFrame, approximate: bool = False, accuracy: int = 1000) -> DataFrame:
    """lot_no, defect_rate and its quartile bin.

    With at least four distinct rates the bins are (e_k, e_k+1] between the
    merged quartile edges, the first also holding the minimum; otherwise
    every lot is in bin 0. ``approximate`` takes the edges from
    ``percentile_approx`` (rank error 1/accuracy of n) for very many lots.
    """
    base = lots.select(LOT, RATE)
    distinct = base.agg(F.count_distinct(RATE).alias("d")).first()["d"]
    if distinct < 4:
        return base.withColumn("stratum", F.lit(0))
    if approximate:
        edges = base.agg(F.percentile_approx(RATE, QUARTILES, accuracy).alias("q")).first()["q"]
    else:
        edges = exact_quantiles(base, RATE, QUARTILES)
    return base.withColumn("stratum", _stratum_expr(_merged_inner(edges)))


def split_sizes(n: int, test_frac: float = 0.2, val_frac: float = 0.25) -> dict[str, int]:
    """Held-out sizes round up: test = ceil(0.2 n), validation = ceil(0.25 (n - test))."""
    test = math.ceil(test_frac * n)
    val = math.ceil(val_frac * (n - test))
    return {"test": test, "validation": val, "train": n - test - val}


def apportion(stratum_sizes: dict[int, int], totals: dict[str, int]) -> dict[int, dict[str, int]]:
    """Per-stratum split counts whose rows and columns add up exactly and whose
    every cell is within less than 1 of its proportional share.

    A controlled rounding of a table of at most four strata by three splits:
    each cell is the floor or the ceiling of its share, found by a small
    exhaustive search on the driver.
    """
    n = sum(stratum_sizes.values())
    strata = sorted(stratum_sizes)
    cells = [(s, j) for s in strata for j in SPLITS]
    share = {(s, j): stratum_sizes[s] * totals[j] / n for s, j in cells}
    options = []
    for c in cells:
        lo = math.floor(share[c])
        options.append([lo] if lo == share[c] else [lo, lo + 1])
    # Fix rows one stratum at a time so the search stays tiny.
    per_stratum = []
    for s in strata:
        idx = [cells.index((s, j)) for j in SPLITS]
        combos = [
            combo for combo in itertools.product(*[options[i] for i in idx])
            if sum(combo) == stratum_sizes[s]
        ]
        per_stratum.append(combos)
    for choice in itertools.product(*per_stratum):
        col_sums = [sum(row[k] for row in choice) for k in range(len(SPLITS))]
        if col_sums == [totals[j] for j in SPLITS]:
            return {s: dict(zip(SPLITS, row)) for s, row in zip(strata, choice)}
    raise RuntimeError("no controlled rounding found for the split sizes")


def stratified_split(
    lots: DataFrame, seed: int = 42, keep_columns: bool = False, approximate: bool = False
) -> DataFrame:
    """Assign every lot to train, validation or test, stratified by rate quartile.

    Sizes follow :func:`split_sizes`, shared among strata by :func:`apportion`.
    Within a stratum lots are ranked by a seeded hash with a skew-safe global
    numbering (a stratum holds about a quarter of all lots).
    """
    strata = defect_rate_strata(lots, approximate=approximate)
    counts = {r["stratum"]: r["n"] for r in strata.groupBy("stratum").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not counts:
        empty = strata.withColumn("split", F.lit(None).cast("string"))
        return lots.join(empty.select(LOT, "stratum", "split"), LOT) if keep_columns else empty.select(LOT, "stratum", "split")
    quota = apportion(counts, split_sizes(sum(counts.values())))
    keyed = strata.select(LOT, "stratum", seeded_hash(seed, LOT).alias("_h"))
    ranked = number_within_groups(keyed, ["stratum"], ["_h", LOT], out="_r")
    split_col = F.lit("train")
    for s, q in quota.items():
        in_s = F.col("stratum") == F.lit(s)
        split_col = (
            F.when(in_s & (F.col("_r") <= q["test"]), F.lit("test"))
            .when(in_s & (F.col("_r") <= q["test"] + q["validation"]), F.lit("validation"))
            .otherwise(split_col)
        )
    assigned = ranked.select(LOT, "stratum", split_col.alias("split"))
    if keep_columns:
        return lots.join(assigned, LOT)
    return assigned


def bounded_sample(lots: DataFrame, n: int = 2000, seed: int = 42) -> DataFrame:
    """Exactly min(count, n) distinct lots, chosen by a seeded hash.

    ``orderBy(...).limit(n)`` runs as a per-partition top-n merged once, so
    only n rows per task ever move.
    """
    return (
        lots.select(LOT, RATE, seeded_hash(seed, LOT).alias("_h"))
        .orderBy("_h", LOT)
        .limit(n)
        .select(LOT, RATE)
    )
