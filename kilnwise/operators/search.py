"""Setting search: candidate scoring, the per-lot search, grids and requests.

A search per lot in turn would not scale. Here the lots are the
data-parallel axis: each task runs the whole search of its own lots on
arrays, so nothing is shuffled between rounds. Trial values follow from the
seed and the lot alone, so a retried task or a different partitioning draws
exactly the same candidates.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kilnwise.operators import model as M
from kilnwise.operators.features import feature_ranges, median_profile
from kilnwise.operators.ordering import number_within_groups
from kilnwise.operators.ranges import leaf_boxes
from kilnwise.sources.workspace import ship_package

LOT = "lot_no"
PRED = "predicted_defect_rate"
GRID = 40
LOTS_AT_ONCE = 256
GRID_LOTS = 64
_U53 = float(2**53)


def uniform(seed: int, *parts: Column) -> Column:
    """A uniform value in [0, 1) from a 64-bit hash of the seed and parts."""
    h = F.xxhash64(F.lit(seed), *parts)
    return (h.bitwiseAND(F.lit((1 << 53) - 1))).cast("double") / F.lit(_U53)


def train_bounds(train_lots: DataFrame, tunable: Sequence[str]) -> dict[str, tuple[float, float]]:
    """(lo, hi) of each tunable feature over the train lots; one small aggregate.

    Raises when no tunable feature has bounds.
    """
    rows = feature_ranges(train_lots, tunable).collect()
    bounds = {r["feature"]: (r["lo"], r["hi"]) for r in rows if r["lo"] is not None and r["hi"] is not None}
    if not bounds:
        raise ValueError("no tunable feature has bounds on the train lots")
    return bounds


def _trial_values(seed: int, bounds: dict[str, tuple[float, float]]) -> list[Column]:
    cols = []
    for f, (lo, hi) in bounds.items():
        u = uniform(seed, F.col(LOT), F.col("trial"), F.lit(f))
        draw = F.lit(float(lo)) + u * F.lit(float(hi) - float(lo))
        cols.append(F.when(F.col("trial") == 0, F.col(f)).otherwise(draw).alias(f))
    return cols


def score_candidates(
    lots: DataFrame, model: M.TreeModel, bounds: dict[str, tuple[float, float]], n_trials: int = 60, seed: int = 2024
) -> DataFrame:
    """Every lot x trial 0..n-1: trial 0 keeps the lot's values, others draw each
    tunable feature uniformly in its bounds; all other features stay.

    One row per lot and trial with the prediction and the tunable values.
    """
    tunable = list(bounds)
    others = [c for c in lots.columns if c not in tunable]
    trials = M.spread(lots).withColumn("trial", F.explode(F.sequence(F.lit(0), F.lit(n_trials - 1))))
    cand = trials.select(*others, "trial", *_trial_values(seed, bounds))
    scored = M.with_prediction(cand, model, PRED)
    return scored.select(LOT, F.col("trial").cast("int").alias("trial"), PRED, *tunable)


def _log_density(x: np.ndarray, centres: np.ndarray, width: float) -> np.ndarray:
    """Log density at ``x`` (lots, settings, points) of normal kernels around ``centres`` (lots, trials, settings).

    One even kernel over [0, 1] joins them, so no point is ruled out. Missing centres count as even kernels too.
    """
    total, gaps = np.ones_like(x), np.isnan(centres).any()
    for trial in range(centres.shape[1]):
        away = (x - centres[:, trial, :, None]) / np.float32(width)
        kernel = -0.5 * away
        kernel *= away
        np.exp(kernel, out=kernel)
        kernel /= np.float32(width * np.sqrt(2 * np.pi))
        total += np.nan_to_num(kernel, nan=1.0) if gaps else kernel
    return np.log(total / (centres.shape[1] + 1))


def _propose(units: np.ndarray, scores: np.ndarray, even: np.ndarray, normal: np.ndarray, good_share: float, width: float) -> np.ndarray:
    """New settings per lot, in units of the bounds, from the trials so far.

    The best trials and the others each give a density per setting. Points are drawn from the density
    of the good ones; the point where it exceeds the other density most is kept. ``even`` and
    ``normal`` hold the random numbers: lots x new trials x settings x points.
    """
    n, new, m, points = even.shape
    order = np.argsort(scores, axis=1, kind="stable")
    n_good = max(2, int(np.ceil(good_share * scores.shape[1])))
    good, rest = (np.take_along_axis(units, part[..., None], axis=1) for part in (order[:, :n_good], order[:, n_good:]))
    even, normal = (a.transpose(0, 2, 1, 3).reshape(n, m, new * points) for a in (even, normal))
    # One draw in n_good + 1 comes from the even kernel; its place follows from the rest of the number.
    pick = even * (n_good + 1)
    centre = np.take_along_axis(good.transpose(0, 2, 1), np.minimum(pick.astype(int), n_good - 1), axis=2)
    near = np.abs(centre + normal * np.float32(width))
    near = np.where(near > 1, np.abs(2 - near), near)
    x = np.where((pick >= n_good) | np.isnan(near), pick % 1, np.clip(near, 0, 1)).astype(np.float32)
    gain = (_log_density(x, good, width) - _log_density(x, rest, width)).reshape(n, m, new, points)
    best = gain.argmax(axis=3)[..., None]
    return np.take_along_axis(x.reshape(n, m, new, points), best, axis=3)[..., 0].transpose(0, 2, 1)


def _search_batches(held, bounds: dict[str, tuple[float, float]], n_trials: int, seed: int, start: int, step: int, points: int, good_share: float, width: float):
    """Search the settings of whole lots in each task, a block of lots at a time."""
    tunable = list(bounds)
    lo, hi = (np.array(side) for side in zip(*bounds.values(), strict=True))
    span, m = np.where(hi > lo, hi - lo, 1.0), len(tunable)

    def search(lots: pd.DataFrame) -> pd.DataFrame:
        model, n = held.value, len(lots)
        # A lot draws the same numbers in whichever task it lands.
        draws = [np.random.default_rng([seed, zlib.crc32(str(x).encode())]) for x in lots[LOT]]
        inputs, own = M.feature_matrix(lots, model.inputs), M.feature_matrix(lots, tunable)
        places = [(model.inputs.index(f), j) for j, f in enumerate(tunable) if f in model.inputs]
        settings, scores, done = np.empty((n, n_trials, m)), np.empty((n, n_trials)), 0
        while done < n_trials:
            count = min(step if done else start, n_trials - done)
            if done:
                shape = (count, m, points)
                even = np.stack([r.random(shape, dtype=np.float32) for r in draws])
                normal = np.stack([r.standard_normal(shape, dtype=np.float32) for r in draws])
                units = np.clip((settings[:, :done] - lo) / span, 0, 1).astype(np.float32)
                new = np.clip(lo + _propose(units, scores[:, :done], even, normal, good_share, width) * (hi - lo), lo, hi)
            else:
                new = lo + np.stack([r.random((count, m)) for r in draws]) * (hi - lo)
                new[:, 0] = own
            rows = np.repeat(inputs, count, axis=0)
            for at, j in places:
                rows[:, at] = new[..., j].ravel()
            settings[:, done : done + count] = new
            scores[:, done : done + count] = M.predict_rate(model, rows).reshape(n, count)
            done += count
        ranks = np.argsort(np.argsort(scores, axis=1, kind="stable"), axis=1) + 1
        out = {
            LOT: np.repeat(lots[LOT].to_numpy(), n_trials), "trial": np.tile(np.arange(n_trials, dtype=np.int32), n), "rank": ranks.ravel().astype(np.int32),
            PRED: scores.ravel(), "baseline_prediction": np.repeat(scores[:, 0], n_trials),
        }
        return pd.DataFrame(out | {f: settings[..., j].ravel() for j, f in enumerate(tunable)})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), LOTS_AT_ONCE):
                yield search(batch.iloc[at : at + LOTS_AT_ONCE])

    return run


def search_trials(
    lots: DataFrame,
    model: M.TreeModel,
    bounds: dict[str, tuple[float, float]],
    n_trials: int = 60,
    seed: int = 2024,
    start: int = 10,
    step: int = 5,
    points: int = 12,
    good_share: float = 0.1,
    width: float = 0.1,
) -> DataFrame:
    """All scored trials of a per-lot search that learns from its earlier trials (tree-structured Parzen estimators).

    The first ``start`` trials are trial 0 (the current settings) and uniform draws within the
    bounds. After that, ``step`` trials at a time, a lot's trials so far are split into the best
    ``good_share`` and the others, and both give a density per setting (kernels of ``width`` times
    the bounds). Of ``points`` draws from the good density, the new trial takes the one that is
    likeliest there against the other density.

    Lots don't depend on each other, so each task runs all rounds of its own
    lots and nothing is shuffled. ``rank`` orders a lot's trials by
    prediction, ties by trial; ``baseline_prediction`` is that of trial 0.
    """
    ship_package(lots.sparkSession)
    held = lots.sparkSession.sparkContext.broadcast(model)
    settings = "".join(f", `{f}` double" for f in bounds)
    schema = f"{LOT} string, trial int, rank int, {PRED} double, baseline_prediction double{settings}"
    cols = list(dict.fromkeys([LOT, *model.inputs, *bounds]))
    return lots.select(*cols).mapInPandas(_search_batches(held, bounds, n_trials, seed, start, step, points, good_share, width), schema)


def best_settings(trials: DataFrame, tunable: Sequence[str]) -> DataFrame:
    """Per lot: lowest prediction (ties by trial), trial-0 baseline, improvement, settings."""
    improvement = (F.col("baseline_prediction") - F.col(PRED)).alias("improvement")
    return trials.where(F.col("rank") == 1).select(LOT, PRED, "baseline_prediction", improvement, *tunable)


def optimal_ranges(trials: DataFrame, tunable: Sequence[str], top: int = 6) -> DataFrame:
    """Per lot and setting, the range among the lot's ``top`` best trials (ties by trial)."""
    long = trials.where(F.col("rank") <= top).unpivot([LOT, "rank", PRED], list(tunable), "feature", "value")
    return long.groupBy(LOT, "feature").agg(
        F.min("value").alias("range_lo"),
        F.max("value").alias("range_hi"),
        F.min_by("value", F.col("rank")).alias("best_value"),
        F.count(F.lit(1)).alias("n_trials"),
        F.max(PRED).alias("worst_prediction_in_range"),
    )


# ---------------------------------------------------------------- grids


def surface_grid(lots: DataFrame, importance: DataFrame) -> dict:
    """The two top-ranked features and their 40 evenly spaced values over all lots."""
    top = importance.where(F.col("rank") <= 2).orderBy("rank").collect()
    if len(top) < 2:
        raise ValueError("the response surface needs at least two features")
    a, b = top[0]["feature"], top[1]["feature"]
    rng = {r["feature"]: (r["lo"], r["hi"]) for r in feature_ranges(lots, [a, b]).collect()}

    def values(f: str) -> list[float]:
        lo, hi = rng[f]
        return [lo + i * (hi - lo) / (GRID - 1) for i in range(GRID)]

    return {"a": a, "b": b, "a_values": values(a), "b_values": values(b)}


def response_surface(lots: DataFrame, model: M.TreeModel, importance: DataFrame) -> DataFrame:
    """Predictions over the 40 x 40 grid with every other feature at its median.

    The medians (one number per feature) become literals; the 1,600 grid
    rows come from ``range`` and are scored in one narrow pass.
    """
    spark = lots.sparkSession
    grid = surface_grid(lots, importance)
    medians = {r["feature"]: r["median"] for r in median_profile(lots, [f for f in model.inputs if f in lots.columns]).collect()}
    a_vals = F.array(*[F.lit(float(v)) for v in grid["a_values"]])
    b_vals = F.array(*[F.lit(float(v)) for v in grid["b_values"]])
    cells = spark.range(GRID * GRID).select(
        (F.col("id") / GRID).cast("int").alias("i"), (F.col("id") % GRID).cast("int").alias("j")
    )
    cells = cells.select(
        "i", "j",
        F.lit(grid["a"]).alias("a_feature"), F.lit(grid["b"]).alias("b_feature"),
        F.element_at(a_vals, F.col("i") + 1).alias("a_value"),
        F.element_at(b_vals, F.col("j") + 1).alias("b_value"),
    )
    feats = []
    for f in model.inputs:
        if f == grid["a"]:
            feats.append(F.col("a_value").alias(f))
        elif f == grid["b"]:
            feats.append(F.col("b_value").alias(f))
        else:
            feats.append(F.lit(medians.get(f)).cast("double").alias(f))
    scored = M.with_prediction(cells.select("*", *feats), model, PRED)
    return scored.select("i", "j", "a_feature", "b_feature", "a_value", "b_value", PRED)


def _grid_leaves(model: M.TreeModel, grid: dict) -> dict[str, np.ndarray]:
    """The leaves that a grid point can change: where on the grid each is reached, and what it asks of the other features.

    Values are whole numbers of a small unit, so that sums of them are exact in any order.
    """
    leaves = leaf_boxes(model.subset(model.trees_using([grid["a"], grid["b"]])))
    corners, on_grid = [], np.zeros(leaves.feature.shape, dtype=bool)
    for f in ("a", "b"):
        own = leaves.feature == model.inputs.index(grid[f])
        low, high = np.where(own, leaves.low, -np.inf).max(axis=1), np.where(own, leaves.high, np.inf).min(axis=1)
        corners += [np.searchsorted(grid[f"{f}_values"], low), np.searchsorted(grid[f"{f}_values"], high)]
        on_grid |= own
    i0, i1, j0, j1 = corners
    unit = 2.0 ** np.ceil(np.log2(max(np.abs(leaves.value).sum(), 1e-300)) - 51)
    found = {
        "value": np.rint(leaves.value / unit), "i0": i0, "i1": i1, "j0": j0, "j1": j1, "feature": leaves.feature,
        "low": np.where(on_grid, -np.inf, leaves.low), "high": np.where(on_grid, np.inf, leaves.high), "missing": leaves.missing | on_grid,
    }
    return {name: part[(i0 < i1) & (j0 < j1)] for name, part in found.items()}


def _best_cells(leaves: dict[str, np.ndarray], X: np.ndarray) -> np.ndarray:
    """Per row, the grid point (i * GRID + j) with the lowest sum of leaves; the first of equal ones.

    A leaf adds its value to a rectangle of the grid. Only the corners are noted; running sums along
    both sides fill the rectangles in.
    """
    met = np.ones((len(X), len(leaves["value"])), dtype=bool)
    for feature, low, high, missing in zip(*(leaves[name].T for name in ("feature", "low", "high", "missing")), strict=True):
        x = X[:, feature]
        met &= np.where(np.isnan(x), missing, (x >= low) & (x < high))
    row, leaf = np.nonzero(met)
    side = GRID + 1
    value, surface = leaves["value"][leaf], np.zeros(len(X) * side * side)
    for i, j, sign in (("i0", "j0", 1), ("i0", "j1", -1), ("i1", "j0", -1), ("i1", "j1", 1)):
        surface += np.bincount((row * side + leaves[i][leaf]) * side + leaves[j][leaf], weights=sign * value, minlength=len(surface))
    sums = surface.reshape(-1, side, side).cumsum(axis=1).cumsum(axis=2)
    return sums[:, :GRID, :GRID].reshape(len(X), -1).argmin(axis=1)


def _grid_batches(held, grid: dict):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model, leaves = held.value
        places = [model.inputs.index(grid["a"]), model.inputs.index(grid["b"])]
        points = np.stack([np.repeat(grid["a_values"], GRID), np.tile(grid["b_values"], GRID)], axis=1)
        for pdf in batches:
            if pdf.empty:
                continue
            X = M.feature_matrix(pdf, model.inputs)
            best = np.concatenate([points[_best_cells(leaves, X[rows])] for rows in M.row_blocks(len(X), GRID_LOTS)])
            base = M.predict_rate(model, X)
            X[:, places] = best
            best_p = M.predict_rate(model, X)
            yield pd.DataFrame(
                {
                    LOT: pdf[LOT].to_numpy(),
                    "a_feature": grid["a"],
                    "b_feature": grid["b"],
                    "a_value": best[:, 0],
                    "b_value": best[:, 1],
                    PRED: best_p,
                    "baseline_prediction": base,
                    "improvement": base - best_p,
                }
            )

    return run


def grid_search(lots: DataFrame, model: M.TreeModel, grid: dict) -> DataFrame:
    """Per lot, the best of the 1,600 grid points (ties: lowest i, then j).

    No grid point is scored on its own: with the other features fixed, every leaf
    a lot can reach covers a rectangle of its grid, and the values of these are added up.
    """
    spark = lots.sparkSession
    ship_package(spark)
    held = spark.sparkContext.broadcast((model, _grid_leaves(model, grid)))
    schema = T.StructType(
        [
            T.StructField(LOT, T.StringType()),
            T.StructField("a_feature", T.StringType()),
            T.StructField("b_feature", T.StringType()),
            T.StructField("a_value", T.DoubleType()),
            T.StructField("b_value", T.DoubleType()),
            T.StructField(PRED, T.DoubleType()),
            T.StructField("baseline_prediction", T.DoubleType()),
            T.StructField("improvement", T.DoubleType()),
        ]
    )
    cols = list(dict.fromkeys([LOT, *model.inputs]))
    # A grid per lot is compute-heavy for few rows: spread the
    # lots over at least every core (a round-robin shuffle of the lot table).
    tasks = max(lots.rdd.getNumPartitions(), spark.sparkContext.defaultParallelism)
    return lots.select(*cols).repartition(tasks).mapInPandas(_grid_batches(held, grid), schema)


# ---------------------------------------------------------------- requests


def select_requested_lots(requests: DataFrame, lots: DataFrame) -> DataFrame:
    """Each request's known lots in seq order, repeats kept, capped by max_lots.

    lot_no must match a lot exactly. Positions come from the skew-safe
    numbering, so one very long request does not crowd one task.
    """
    known = lots.select(LOT).distinct()
    kept = requests.join(known, LOT, "left_semi").select("request_id", "seq", LOT, "max_lots")
    ranked = number_within_groups(kept, ["request_id"], ["seq"], out="position")
    capped = ranked.where(F.col("max_lots").isNull() | (F.col("position") <= F.col("max_lots")))
    return capped.select("request_id", "position", "seq", LOT)


def unanswerable_requests(requests: DataFrame, lots: DataFrame) -> DataFrame:
    """Requests that name no known lot, reported as errors, whatever their limit of lots."""
    ids = requests.select("request_id").distinct()
    known = requests.join(lots.select(LOT).distinct(), LOT, "left_semi")
    return ids.join(known.select("request_id").distinct(), "request_id", "left_anti").withColumn(
        "error", F.lit("request names no known lot")
    )


def lot_base_rows(selected: DataFrame, lots: DataFrame, features: Sequence[str]) -> DataFrame:
    pairs = selected.select("request_id", LOT).distinct()
    return pairs.join(lots.select(LOT, "defect_rate", *features), LOT).select(
        "request_id", LOT, "defect_rate", *features
    )
