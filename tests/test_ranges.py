"""Safe ranges of settings against a search over every combination of a small model."""

from __future__ import annotations

from itertools import product

import numpy as np
import pytest

from kilnwise.operators import model as M
from kilnwise.operators import ranges


def small_model(seed: int, n_trees: int = 5) -> M.TreeModel:
    """Made-up trees of depth 2 over three features, with thresholds in tenths."""
    rng = np.random.default_rng(seed)
    rows = []
    for t in range(n_trees):
        for node in range(7):
            split = node < 3
            rows.append({
                "tree_id": t, "node_id": node, "feature": f"x{rng.integers(3)}" if split else None, "threshold": float(rng.integers(1, 10)) / 10 if split else None,
                "left_child": 2 * node + 1 if split else None, "right_child": 2 * node + 2 if split else None, "missing_left": bool(rng.integers(2)) if split else None,
                "leaf_value": None if split else float(rng.normal()), "cover": 1.0, "gain": 1.0,
            })
    return M.build_model({"model_id": "m", "base_score": 3.0, "scale_factor": 10.0, "feature_names": ["x0", "x1", "x2"]}, rows)


@pytest.mark.parametrize("seed", range(12))
def test_ranges_are_safe_and_cannot_grow(seed):
    model = small_model(seed)
    leaves = ranges.leaf_boxes(model)
    rng = np.random.default_rng(seed + 100)
    inputs = rng.random((6, 3))
    inputs[0, 2] = np.nan
    start = rng.random((6, 2))
    start[1, 0] = 1.7
    bounds = np.array([[0.0, 0.1], [1.0, 0.9]])
    at_start = inputs.copy()
    at_start[:, :2] = start
    limit = M.predict_rate(model, at_start) + np.array([0.0, 0.02, 0.05, 0.1, 0.2, 9.0])
    low, high = ranges.widest_ranges(model, leaves, inputs, [0, 1], start, bounds, limit)
    grid = np.array([-0.001, 0.001]) + np.arange(0, 20)[:, None] / 10
    for i in range(len(inputs)):
        edges = [(low[i, k], high[i, k], start[i, k]) for k in range(2)]
        for k, (a, b, s) in enumerate(edges):
            assert min(bounds[0, k], s) <= a <= s <= b <= max(bounds[1, k], s)

        def highest(box, i=i):
            rows = np.array([(x, y, inputs[i, 2]) for x, y in product(*([*grid[(grid >= a) & (grid <= b)], a, b] for a, b in box))])
            return M.predict_rate(model, rows).max(), sum(M.leaf_values(model, rows).max(axis=0))

        box = [(a, b) for a, b, _ in edges]
        worst, bound = highest(box)
        assert worst <= limit[i] + 1e-9 and (model.base_score + bound) / model.scale_factor <= limit[i] + 1e-9
        for k, (a, b, s) in enumerate(edges):
            for moved, far in (((a, b + 2e-6), max(bounds[1, k], s)), ((a - 2e-6, b), min(bounds[0, k], s))):
                if far not in (a, b):
                    wider = [*box]
                    wider[k] = moved
                    assert (model.base_score + highest(wider)[1]) / model.scale_factor > limit[i]


def test_ranges_of_lots(spark):
    model = small_model(3)
    columns = "lot_no string, x0 double, x1 double, x2 double, best_x0 double, best_x1 double, best_idle double, idle double, predicted_defect_rate double, baseline_prediction double"
    rows = []
    for i in range(9):
        x = np.random.default_rng(i).random(5)
        p = M.predict_rate(model, np.array([[x[3], x[4], x[2]], x[:3]]))
        rows.append((f"L{i}", *map(float, x), 0.5, None, float(p[0]), float(max(p))))
    lots = spark.createDataFrame(rows, columns)
    bounds = {"x0": (0.0, 1.0), "x1": (0.0, 1.0), "idle": (0.2, 0.8)}
    got = ranges.safe_ranges(lots, model, bounds).collect()
    assert len(got) == 27 and all(r.low <= r.high for r in got)
    assert {(r.low, r.high) for r in got if r.feature == "idle"} == {(0.2, 0.8)}
    middle = sorted(r[-2] for r in rows)[4]
    assert {r.lot_no for r in ranges.safe_ranges(lots, model, bounds, middle).collect()} == {r[0] for r in rows if r[-2] <= middle}


def test_preparing_ranges_runs_nothing(spark):
    """The lots may come from a long search, so it must not run before the ranges are asked for."""
    model, seen = small_model(3), spark.sparkContext.accumulator(0)

    def searched(batches):
        for batch in batches:
            seen.add(len(batch))
            yield batch

    columns = "lot_no string, x0 double, x1 double, x2 double, best_x0 double, predicted_defect_rate double, baseline_prediction double"
    lots = spark.createDataFrame([("L1", 0.1, 0.2, 0.3, 0.4, 0.5, 0.9)], columns).mapInPandas(searched, columns).repartition("lot_no")
    found = ranges.safe_ranges(lots, model, {"x0": (0.0, 1.0)})
    assert seen.value == 0
    assert found.count() == 1 and seen.value == 1
