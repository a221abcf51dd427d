"""Ranges of settings within which a model's prediction stays below a limit.

A range for every setting makes a box. The highest prediction in a box is at most the
base score plus each tree's highest leaf that the box can reach. Starting from a lot's best
settings, the box grows end by end, to the furthest threshold at which this bound still
keeps the limit. Growing never lowers the bound, so an end that had to stop can't go
further later, and one full pass over all ends leaves none that could move alone.

Between two thresholds of a setting the prediction doesn't change. Ends are therefore counted
in thresholds, and the furthest one is found by halving.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from kilnwise.operators.model import TreeModel, feature_matrix
from kilnwise.sources.workspace import ship_package

# Early passes may use up only a part of the margin below the limit, so every setting gets a share.
SHARES = (0.25, 0.5, 1.0)
LOTS_AT_ONCE = 64
_ROUNDING = 1e-9


class Leaves(NamedTuple):
    """All leaves with the values that lead to them, tree by tree.

    ``feature`` lists up to D inputs per leaf. A leaf is reached where each of them is at least
    ``low`` and below ``high``, or missing where ``missing`` says so. Unused places always hold.
    """

    value: np.ndarray
    tree: np.ndarray
    feature: np.ndarray
    low: np.ndarray
    high: np.ndarray
    missing: np.ndarray


def leaf_boxes(model: TreeModel) -> Leaves:
    rows = []
    for t in range(model.n_trees):
        todo = [(0, {})]
        while todo:
            node, box = todo.pop()
            if model.is_leaf[t, node]:
                rows.append((t, float(model.leaf[t, node]), box))
                continue
            f, cut, missing_left = int(model.feat[t, node]), float(model.thr[t, node]), bool(model.missing_left[t, node])
            low, high, missing = box.get(f, (-np.inf, np.inf, True))
            todo.append((int(model.right[t, node]), box | {f: (max(low, cut), high, missing and not missing_left)}))
            todo.append((int(model.left[t, node]), box | {f: (low, min(high, cut), missing and missing_left)}))
    depth = max([1, *(len(box) for _, _, box in rows)])
    shape = (len(rows), depth)
    feature, low, high, missing = np.zeros(shape, dtype=np.int64), np.full(shape, -np.inf), np.full(shape, np.inf), np.ones(shape, dtype=bool)
    for i, (_, _, box) in enumerate(rows):
        for k, (f, (a, b, m)) in enumerate(box.items()):
            feature[i, k], low[i, k], high[i, k], missing[i, k] = f, a, b, m
    return Leaves(np.array([r[1] for r in rows]), np.array([r[0] for r in rows]), feature, low, high, missing)


def _within(x: tuple[np.ndarray, np.ndarray], low: np.ndarray, high: np.ndarray, missing: np.ndarray) -> np.ndarray:
    """Whether ranges of values, given by both ends, hold one that is at least ``low`` and below ``high``."""
    inside, gaps = (x[0] < high) & (x[1] >= low), np.isnan(x[0])
    return np.where(gaps, missing, inside) if gaps.any() else inside


def _tops(leaves: Leaves, reached: np.ndarray, values: np.ndarray | None = None) -> np.ndarray:
    """(rows x trees) the highest leaf that is reached, by the leaves' values or those given per row."""
    if not len(leaves.value):
        return np.zeros((len(reached), 0))
    found = np.where(reached, leaves.value if values is None else values, -np.inf)
    return np.maximum.reduceat(found, np.flatnonzero(np.diff(leaves.tree, prepend=-1)), axis=1)


def _reached(leaves: Leaves, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """(rows x leaves) whether each row's box [low, high] of inputs can reach the leaf."""
    return _within((low[:, leaves.feature], high[:, leaves.feature]), leaves.low, leaves.high, leaves.missing).all(axis=2)


class Setting(NamedTuple):
    """The trees that split on one setting: their leaves without its conditions, and these conditions per leaf."""

    trees: np.ndarray
    others: Leaves
    low: np.ndarray
    high: np.ndarray
    missing: np.ndarray


def _setting(leaves: Leaves, f: int) -> Setting:
    split_here = (leaves.feature == f) & (np.isfinite(leaves.low) | np.isfinite(leaves.high))
    trees = np.unique(leaves.tree[split_here.any(axis=1)])
    mine = Leaves(*(part[np.isin(leaves.tree, trees)] for part in leaves))
    own = mine.feature == f
    others = mine._replace(low=np.where(own, -np.inf, mine.low), high=np.where(own, np.inf, mine.high), missing=mine.missing | own)
    return Setting(trees, others, np.where(own, mine.low, -np.inf).max(axis=1), np.where(own, mine.high, np.inf).min(axis=1), (mine.missing | ~own).all(axis=1))


def widest_ranges(
    model: TreeModel, leaves: Leaves, inputs: np.ndarray, settings: Sequence[int], start: np.ndarray, bounds: np.ndarray, limit: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Lower and upper ends per row and setting; ``settings`` are places among the model's inputs.

    ``inputs`` has the rows' inputs, ``start`` their best settings, ``bounds`` the ends (2 x settings) that
    no range may pass unless its start lies outside, ``limit`` the highest prediction allowed per row.
    """
    low, high = inputs.copy(), inputs.copy()
    low[:, settings] = high[:, settings] = start
    # A leaf whose own conditions contradict each other is reached by no value.
    leaves = Leaves(*(part[(leaves.low < leaves.high).all(axis=1)] for part in leaves))
    parts = [_setting(leaves, f) for f in settings]
    tops = _tops(leaves, _reached(leaves, low, high))
    base = tops.sum(axis=1)
    allowed = np.maximum(limit * model.scale_factor - model.base_score, base)
    rows = np.arange(len(inputs))
    for share in SHARES:
        target = base + share * (allowed - base) + _ROUNDING * np.maximum(1, np.abs(allowed))
        for k, f in enumerate(settings):
            # Only trees that split on this setting can change, and in them only its own conditions.
            mine = parts[k]
            values = np.where(_reached(mine.others, low, high), mine.others.value, -np.inf)
            cuts = np.unique(np.concatenate([mine.low, mine.high]))
            cuts = cuts[np.isfinite(cuts)]
            rest = tops.sum(axis=1) - tops[:, mine.trees].sum(axis=1)

            def highest(f=f, mine=mine, values=values) -> np.ndarray:
                own = _within((low[:, f, None], high[:, f, None]), mine.low, mine.high, mine.missing)
                return _tops(mine.others, own, values)

            for ends, side in ((high, 1), (low, -1)):
                far = np.fmax(bounds[1, k], start[:, k]) if side == 1 else np.fmin(bounds[0, k], start[:, k])
                # Places to stop at: just below a threshold going up, on a threshold going down, and the bound.
                stops = np.nextafter(cuts, -np.inf) if side == 1 else cuts[::-1]
                steps = np.sort(side * np.concatenate([np.broadcast_to(stops, (len(rows), len(stops))), far[:, None]], axis=1), axis=1) * side
                here = ends[:, f].copy()
                steps = np.where(side * steps > side * far[:, None], far[:, None], np.where(side * steps < side * here[:, None], here[:, None], steps))
                fits, fails = np.full(len(rows), -1), np.full(len(rows), steps.shape[1])
                while (fails - fits > 1).any():
                    middle = np.where(fails - fits > 1, (fits + fails) // 2, np.maximum(fits, 0))
                    ends[:, f] = steps[rows, middle]
                    ok = rest + highest().sum(axis=1) <= target
                    open_ = fails - fits > 1
                    fits, fails = np.where(open_ & ok, middle, fits), np.where(open_ & ~ok, middle, fails)
                ends[:, f] = np.where(fits >= 0, steps[rows, np.maximum(fits, 0)], here)
            tops[:, mine.trees] = highest()
    return low[:, settings], high[:, settings]


def safe_ranges(best: DataFrame, model: TreeModel, bounds: dict[str, tuple[float, float]], max_defect_rate: float | None = None) -> DataFrame:
    """Per lot and setting a range; no combination inside a lot's ranges is predicted above the limit.

    ``best`` has the lots' features, their best settings as ``best_<setting>``, and the predictions
    ``predicted_defect_rate`` (with these settings) and ``baseline_prediction`` (with the lot's own).
    The limit is ``max_defect_rate``, or the lot's baseline. Lots whose best prediction exceeds it
    have no rows. Every task works on its own lots; nothing is shuffled.
    """
    spark = best.sparkSession
    ship_package(spark)
    names = list(bounds)
    held = spark.sparkContext.broadcast((model, leaf_boxes(model)))
    edges = np.array(list(bounds.values()), dtype=float).T

    def block(lots: pd.DataFrame) -> pd.DataFrame:
        model, leaves = held.value
        inputs, start = feature_matrix(lots, model.inputs), feature_matrix(lots, [f"best_{f}" for f in names])
        limit = lots["baseline_prediction"].to_numpy(dtype=float) if max_defect_rate is None else np.full(len(lots), float(max_defect_rate))
        low = np.fmin(edges[0], start) + np.zeros_like(start)
        high = np.fmax(edges[1], start) + np.zeros_like(start)
        used = [i for i, f in enumerate(names) if f in model.inputs]
        places = [model.inputs.index(names[i]) for i in used]
        low[:, used], high[:, used] = widest_ranges(model, leaves, inputs, places, start[:, used], edges[:, used], limit)
        return pd.DataFrame({
            "lot_no": np.repeat(lots["lot_no"].to_numpy(), len(names)), "feature": np.tile(np.array(names, dtype=object), len(lots)),
            "low": low.ravel(), "high": high.ravel(), "current_value": feature_matrix(lots, names).ravel(), "max_defect_rate": np.repeat(limit, len(names)),
        })

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if max_defect_rate is not None:
                batch = batch[batch["predicted_defect_rate"] <= max_defect_rate]
            for at in range(0, len(batch), LOTS_AT_ONCE):
                yield block(batch.iloc[at : at + LOTS_AT_ONCE])

    columns = dict.fromkeys(["lot_no", *model.inputs, *names, *(f"best_{f}" for f in names), "predicted_defect_rate", "baseline_prediction"])
    schema = "lot_no string, feature string, low double, high double, current_value double, max_defect_rate double"
    # Asking ``best`` for its partitions would run the search that made it once more.
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    return best.select(*columns).repartition(tasks, "lot_no").mapInPandas(run, schema)
