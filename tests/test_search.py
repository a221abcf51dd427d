"""The setting search by two densities: densities against scalar code, and results against even draws."""

from __future__ import annotations

import math
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest

from kilnwise.operators import model as M
from kilnwise.operators import search as S
from tests.test_ranges import small_model


def test_density_of_kernels():
    rng = np.random.default_rng(4)
    x, centres = rng.random((2, 3, 5)), rng.random((2, 4, 3))
    centres[1, 2, 0] = np.nan
    got = S._log_density(x, centres, 0.2)
    for lot, setting, point in np.ndindex(x.shape):
        total = 1.0
        for c in centres[lot, :, setting]:
            away = (x[lot, setting, point] - c) / 0.2
            total += 1.0 if math.isnan(c) else math.exp(-away * away / 2) / (0.2 * math.sqrt(2 * math.pi))
        assert got[lot, setting, point] == pytest.approx(math.log(total / 5), abs=1e-5)


def test_search_beats_even_draws(spark):
    """A made-up model whose rate falls towards 0.7 in each of eight settings."""
    names, rows = [f"x{i}" for i in range(8)], []
    for t in range(72):
        cut = (t // 8 + 1) / 10
        low, high = (1.0, 0.0) if cut <= 0.7 else (0.0, 1.0)
        rows.append({"tree_id": t, "node_id": 0, "feature": names[t % 8], "threshold": cut, "left_child": 1, "right_child": 2, "missing_left": True, "leaf_value": None, "cover": 2.0, "gain": 1.0})
        rows += [{"tree_id": t, "node_id": n, "feature": None, "threshold": None, "left_child": None, "right_child": None, "missing_left": None, "leaf_value": v, "cover": 1.0, "gain": 0.0} for n, v in ((1, low), (2, high))]
    model = M.build_model({"model_id": "m", "base_score": 0.0, "scale_factor": 1.0, "feature_names": names}, rows)
    lots = spark.createDataFrame([(f"lot{i}", *([None] * 8 if i == 0 else [i / 40] * 8)) for i in range(40)], "lot_no string, " + ", ".join(f"{n} double" for n in names))
    bounds = {n: (0.0, 1.0) for n in names}
    found = S.best_settings(S.search_trials(lots, model, bounds), names).toPandas()
    even = S.score_candidates(lots, model, bounds).groupBy("lot_no").min(S.PRED).toPandas()
    assert len(found) == 40 and (found["improvement"] >= 0).all()
    assert found[S.PRED].mean() < 0.7 * even[f"min({S.PRED})"].mean()


@pytest.mark.parametrize("seed", range(6))
def test_grid_search_scores_no_point_on_its_own(seed, monkeypatch):
    """Made-up lots: the first lowest of all 1,600 points is found while each lot passes the model only twice."""
    model, rng = small_model(seed, n_trees=9), np.random.default_rng(seed)
    lots = pd.DataFrame(rng.random((70, 3)), columns=model.inputs).assign(lot_no=[f"L{i}" for i in range(70)])
    lots.loc[::5, "x2"] = None
    values = [i / 39 for i in range(40)]
    grid = {"a": "x1", "b": "x0", "a_values": values, "b_values": values}
    rows, score = [], M.predict_rate
    monkeypatch.setattr(M, "predict_rate", lambda model, X: rows.append(len(X)) or score(model, X))
    (got,) = S._grid_batches(SimpleNamespace(value=(model, S._grid_leaves(model, grid))), grid)(iter([lots]))
    assert sum(rows) == 2 * len(lots)
    for lot, found in zip(lots.itertuples(), got.itertuples(), strict=True):
        every = np.array([(b, a, lot.x2) for a in values for b in values], dtype=float)
        rates = np.round(score(model, every), 12)
        assert (found.a_value, found.b_value) == (every[rates.argmin(), 1], every[rates.argmin(), 0])
        assert found.predicted_defect_rate == pytest.approx(rates.min(), abs=1e-11)
