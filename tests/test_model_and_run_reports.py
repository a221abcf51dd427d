"""Model checks, run reconciliation, run predictions and combined effects, on tables made up for the tests."""

from __future__ import annotations

from collections import defaultdict
from itertools import combinations
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from kilnwise.operators import attribution as A
from kilnwise.operators import lots as L
from kilnwise.operators import model as M
from kilnwise.operators import readings as R
from kilnwise.operators import search as S
from kilnwise.operators.model_checks import check_models
from kilnwise.plans import modeling, prepare, recommend
from kilnwise.schemas import TREE_NODES
from kilnwise.sources import tables
from tests.helpers import label, labels_df, reading, readings_df
from tests.test_ranges import small_model


def test_damaged_models_are_found(spark):
    models = spark.createDataFrame([("good", 1, ["a"]), ("holes", 3, ["a"]), ("none", 2, ["a"]), ("covers", 1, ["a", "b"])], "model_id string, n_trees int, feature_names array<string>")

    def leaf(model, tree, node, value=1.0, cover=5.0):
        return (model, tree, node, None, None, None, None, None, value, cover, None)

    def split(model, tree, node, left, right, feature="a", threshold=0.5, missing=True, cover=10.0):
        return (model, tree, node, feature, threshold, left, right, missing, None, cover, 1.0)

    nodes = [
        split("good", 0, 0, 1, 2), leaf("good", 0, 1), leaf("good", 0, 2),
        leaf("holes", 0, 0, float("nan")), split("holes", 0, 1, 0, None), split("holes", 0, 2, 0, 9), split("holes", 0, 3, 0, 1, feature="b"),
        split("holes", 0, 4, 0, 1, threshold=float("nan")), split("holes", 0, 5, 0, 1, missing=None), leaf("holes", 1, 7, None), leaf("holes", 5, 0),
        split("covers", 0, 0, 1, 2, cover=10.5), split("covers", 0, 1, 2, 3, cover=10.0005), leaf("covers", 0, 2), leaf("covers", 0, 3), leaf("stranger", 0, 0, None),
    ]
    got = {tuple(r) for r in check_models(models, spark.createDataFrame(nodes, TREE_NODES)).collect()}
    assert got == {("good", 3, 0, 0, 0, True), ("holes", 8, 7, 2, 0, False), ("none", 0, 0, 2, 0, False), ("covers", 4, 0, 0, 1, True)}


def test_every_run_gets_an_outcome(spark):
    now = "2022-03-09 12:00:00"
    reads = [reading(1, now), reading(1, "junk"), reading(2, "junk"), reading(3, now), reading(4, now), reading(None, now)]
    labs = [label(1, "A", 1.0), label(1, "A", 1.0), label(1, "A ", 2.0), label(1, None, 2.0), label(2, "B", 1.0), label(4, None, 1.0), label(5, "C", 1.0), label(None, "C", 1.0)]
    got = L.reconcile_runs(readings_df(spark, reads), labels_df(spark, labs), R.reject_reason().isNull())
    assert sorted(map(tuple, got.collect())) == [
        (1, 2, 1, 4, 2, "used"), (2, 1, 0, 1, 1, "no valid readings"), (3, 1, 1, 0, 0, "no label"), (4, 1, 1, 1, 0, "no lot"), (5, 0, 0, 1, 1, "no readings"),
    ]


def test_reconciled_runs_agree_with_the_lots(spark, small_dir):
    got = prepare.reconcile_runs_and_labels(spark, small_dir).cache()
    assert got.agg(F.sum("valid_readings")).first()[0] == prepare.clean_readings(spark, small_dir).count()
    used = {r.run_no for r in got.where("outcome = 'used'").collect()}
    assert used == {r.run_no for r in prepare.lot_weights(spark, small_dir).collect()}


def test_runs_without_a_label_are_predicted(spark, small_dir):
    got = {r.run_no: r for r in modeling.predict_uninspected_runs(spark, small_dir).collect()}
    stats = prepare.run_statistics(spark, small_dir)
    labelled = {r.run_no for r in tables.labels(spark, small_dir).collect()}
    assert got and set(got) == {r.run_no for r in stats.select("run_no").collect()} - labelled
    model = modeling.load_latest(spark, small_dir)
    shap = defaultdict(dict)
    for r in A.shap_values(stats.where(F.col("run_no").isin(*got)), model, key="run_no").collect():
        shap[r.run_no][r.feature] = r.shap_value
        base = r.base_value
    for run, r in got.items():
        assert r.predicted_defect_rate == pytest.approx(base + sum(shap[run].values()), rel=1e-6)
        driver = min(shap[run], key=lambda f: (-abs(shap[run][f]), f))
        assert (r.main_driver, r.main_shap_value) == (driver, pytest.approx(shap[run][driver]))


def test_combined_effects_match_the_interaction_values(spark, monkeypatch):
    monkeypatch.setattr(A, "ROW_BLOCK", 7)
    model = small_model(4)
    rng = np.random.default_rng(1)
    rows = [(f"L{i}", float(rng.random()), *map(float, rng.random(3))) for i in range(40)]
    lots = spark.createDataFrame(rows, "lot_no string, defect_rate double, x0 double, x1 double, x2 double").repartition(3)
    medians = {f"x{k}": float(np.median([r[2 + k] for r in rows])) for k in range(3)}
    inter = {(r.lot_no, r.feature_a, r.feature_b): r.interaction for r in A.interaction_values(lots, model).collect()}
    want = defaultdict(list)
    for lot, rate, *x in rows:
        for a, b in combinations(range(3), 2):
            sides = ["high" if x[k] > medians[f"x{k}"] else "low" for k in (a, b)]
            effect = inter[lot, f"x{a}", f"x{a}"] + inter[lot, f"x{b}", f"x{b}"] + 2 * inter[lot, f"x{a}", f"x{b}"]
            want[f"x{a}", sides[0], f"x{b}", sides[1]].append((effect, rate))
    got = {tuple(r)[:4]: tuple(r)[4:] for r in A.combination_directions(lots, model, medians).collect()}
    assert set(got) == set(want)
    for key, values in want.items():
        assert got[key] == (len(values), pytest.approx(np.mean([v[0] for v in values])), pytest.approx(np.mean([v[1] for v in values])))


def test_interactions_are_laid_out_a_few_lots_at_a_time():
    """Made-up lots in one batch: neither pairs x lots rows nor a tensor of all lots are ever held."""
    model = small_model(2)
    lots = pd.DataFrame(np.random.default_rng(1).random((600, 3)), columns=model.inputs).assign(lot_no=[f"L{i}" for i in range(600)])
    held = SimpleNamespace(value=A.build_tables(model))
    parts = list(A._interaction_batches(held, "lot_no")(iter([lots])))
    pairs = len(model.split_features) ** 2
    assert max(map(len, parts)) <= A.PAIR_ROW_BLOCK * pairs and sum(map(len, parts)) == 600 * pairs
    mean = pd.concat(parts).assign(size=lambda d: d["interaction"].abs()).groupby(["feature_a", "feature_b"])["size"].mean()
    (strength,) = A._strength_batches(held)(iter([lots]))
    assert (strength["n"] == 600).all()
    assert (strength.set_index(["feature_a", "feature_b"])["abs_sum"] / 600).sort_index().to_numpy() == pytest.approx(mean.sort_index().to_numpy())


def test_strength_holds_a_block_of_lots(monkeypatch):
    model, sizes, tensor = small_model(2), [], A.interaction_tensor
    monkeypatch.setattr(A, "interaction_tensor", lambda tab, X, shap: sizes.append(len(X)) or tensor(tab, X, shap))
    lots = pd.DataFrame(np.random.default_rng(1).random((600, 3)), columns=model.inputs)
    list(A._strength_batches(SimpleNamespace(value=A.build_tables(model)))(iter([lots])))
    assert max(sizes) <= A.ROW_BLOCK and sum(sizes) == 600


def test_scoring_holds_a_block_of_rows(monkeypatch):
    model, sizes, values = small_model(2), [], M.leaf_values
    monkeypatch.setattr(M, "leaf_values", lambda model, X: sizes.append(len(X)) or values(model, X))
    X = np.random.default_rng(1).random((1300, 3))
    assert M.predict_rate(model, X) == pytest.approx((model.base_score + values(model, X).sum(axis=1)) / model.scale_factor)
    assert max(sizes) <= M.ROWS_AT_ONCE and sum(sizes) == 1300


def test_attributions_are_laid_out_a_block_of_lots_at_a_time():
    model = small_model(2)
    lots = pd.DataFrame(np.random.default_rng(1).random((600, 3)), columns=model.inputs).assign(lot_no=[f"L{i}" for i in range(600)])
    tab = A.build_tables(model)
    parts = list(A._shap_batches(SimpleNamespace(value=tab), "lot_no")(iter([lots])))
    assert max(map(len, parts)) <= A.ROW_BLOCK * len(tab.names)
    whole = A.shap_matrix(tab, M.feature_matrix(lots, model.inputs))[:, [tab.inputs.index(f) for f in tab.names]] / tab.scale
    assert pd.concat(parts)["shap_value"].to_numpy() == pytest.approx(whole.ravel())


def test_pairs_of_features_fill_small_arrays(monkeypatch):
    monkeypatch.setattr(A, "PAIR_CELLS", 60)
    model, sizes, contributions = small_model(2), [], A._contributions
    monkeypatch.setattr(A, "_contributions", lambda tab, X, pairs: sizes.append((len(X), pairs)) or contributions(tab, X, pairs))
    tab, X = A.build_tables(model), np.random.default_rng(1).random((100, 3))
    A.interaction_tensor(tab, X, A.shap_matrix(tab, X))
    assert max(n for n, pairs in sizes if pairs) <= max(1, 60 // len(tab.pair_leaf))


@pytest.mark.parametrize("work", ["candidates", "attributions", "interactions"])
def test_lots_in_one_partition_are_worked_on_by_all_cores(spark, work):
    model = small_model(2)
    rows = [(f"L{i}", *map(float, x)) for i, x in enumerate(np.random.default_rng(1).random((200, 3)))]
    lots, bounds = spark.createDataFrame(rows, "lot_no string, x0 double, x1 double, x2 double").coalesce(1), {"x0": (0.0, 1.0)}
    done = {
        "candidates": lambda: S.score_candidates(lots, model, bounds, 3),
        "attributions": lambda: A.shap_values(lots, model), "interactions": lambda: A.interaction_values(lots, model),
    }[work]()
    assert done.select(F.spark_partition_id()).distinct().count() >= spark.sparkContext.defaultParallelism


def test_lots_to_search_are_stored_for_all_cores(spark, small_dir):
    lots, _, _ = recommend._setup(spark, small_dir)
    assert lots.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism
