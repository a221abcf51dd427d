"""Shapley values of models with long paths, integrated per row."""

from __future__ import annotations

import time
import tracemalloc
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest

from kilnwise.operators import attribution as A
from kilnwise.operators import model as M
from tests.test_ranges import small_model


def deep_model(depth: int, n_trees: int, seed: int = 1) -> M.TreeModel:
    """Made-up trees in which every path has ``depth`` splits on different features."""
    rng = np.random.default_rng(seed)
    rows = []
    for t in range(n_trees):
        features = rng.permutation(depth + 3)
        cover = {0: float(2 ** (depth + 2))}
        for node in range(2 ** (depth + 1) - 1):
            level, left = (node + 1).bit_length() - 1, 2 * node + 1
            split = level < depth
            if split:
                cover[left] = cover[node] * rng.uniform(0.2, 0.8)
                cover[left + 1] = cover[node] - cover[left]
            rows.append({
                "tree_id": t, "node_id": node, "feature": f"x{features[level]}" if split else None, "threshold": float(rng.random()) if split else None, "left_child": left if split else None,
                "right_child": left + 1 if split else None, "missing_left": True if split else None, "leaf_value": None if split else float(rng.normal()), "cover": cover[node], "gain": 1.0,
            })
    meta = {"model_id": "deep", "base_score": 1.0, "scale_factor": 1.0, "feature_names": [f"x{i}" for i in range(depth + 3)]}
    return M.build_model(meta, rows)


def test_integrated_values_equal_tabulated_ones(monkeypatch):
    for model in (small_model(2), deep_model(5, 3)):
        X = np.random.default_rng(0).random((20, len(model.inputs)))
        X[3, 1] = np.nan
        table = A.build_tables(model)
        monkeypatch.setattr(A, "TABULATED", 0)
        direct = A.build_tables(model)
        monkeypatch.undo()
        assert table.tabulated and not direct.tabulated
        shap = A.shap_matrix(table, X)
        assert A.shap_matrix(direct, X) == pytest.approx(shap, abs=1e-12)
        assert A.interaction_tensor(direct, X, shap) == pytest.approx(A.interaction_tensor(table, X, shap), abs=1e-12)


def test_a_model_of_depth_twelve_is_explained_quickly():
    model = deep_model(12, 2)
    X = np.random.default_rng(0).random((30, len(model.inputs)))
    start = time.perf_counter()
    tab = A.build_tables(model)
    shap = A.shap_matrix(tab, X)
    inter = A.interaction_tensor(tab, X[:4], shap[:4])
    assert time.perf_counter() - start < 60
    assert tab.base + shap.sum(axis=1) == pytest.approx(M.predict_rate(model, X))
    assert inter == pytest.approx(inter.transpose(0, 2, 1))
    assert inter.sum(axis=2) == pytest.approx(shap[:4, tab.used])


def test_many_lots_need_no_more_memory_than_few():
    """A large made-up model: the arrays of a block are full with a few lots, whatever the batch holds."""
    model = deep_model(5, 100)
    held = SimpleNamespace(value=A.build_tables(model))

    def peak(n_lots: int) -> int:
        lots = pd.DataFrame(np.random.default_rng(0).random((n_lots, len(model.inputs))), columns=model.inputs)
        tracemalloc.start()
        (strength,) = A._strength_batches(held)(iter([lots]))
        most = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert (strength["n"] == n_lots).all()
        return most

    peak(1)
    assert peak(400) < 1.2 * peak(40)


def test_a_model_without_pairs_or_splits_is_explained():
    """Made-up models: one split in a tree, and none."""
    for depth in (1, 0):
        model = deep_model(depth, 2)
        X = np.random.default_rng(0).random((5, len(model.inputs)))
        tab = A.build_tables(model)
        shap = A.shap_matrix(tab, X)
        assert tab.base + shap.sum(axis=1) == pytest.approx(M.predict_rate(model, X))
        assert A.interaction_tensor(tab, X, shap).sum(axis=2) == pytest.approx(shap[:, tab.used])
