"""Rankings, chart tables and the setting search, on small tables worked out by hand."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from kilnwise.operators import attribution as A
from kilnwise.operators import model as M
from kilnwise.operators import reports as RP
from kilnwise.operators import search as S
from kilnwise.plans import recommend

# Attributions of three lots; b and c tie in every ranking, so their names decide.
SHAP = {
    "L1": {"a": (4.0, 1.0), "b": (-1.0, 2.0), "c": (1.0, 3.0), "d": (0.0, 4.0)},
    "L2": {"a": (-2.0, 5.0), "b": (3.0, 6.0), "c": (-3.0, 7.0), "d": (0.0, None)},
    "L3": {"a": (0.0, 8.0), "b": (2.0, 9.0), "c": (2.0, 10.0), "d": (1.0, 11.0)},
}


@pytest.fixture(scope="module")
def shap(spark):
    rows = [(lot, f, s, 0.5, v) for lot, features in SHAP.items() for f, (s, v) in features.items()]
    return spark.createDataFrame(rows, "lot_no string, feature string, shap_value double, base_value double, feature_value double").repartition(3).cache()


@pytest.fixture(scope="module")
def strength(spark):
    pairs = {("a", "b"): 2.0, ("a", "c"): 2.0, ("a", "d"): 1.0, ("b", "c"): 0.5, ("b", "d"): 3.0, ("c", "d"): 0.0}
    rows = [(x, y, s) for (a, b), s in pairs.items() for x, y in ((a, b), (b, a))] + [(f, f, 0.0) for f in "abcd"]
    return spark.createDataFrame(rows, "feature_a string, feature_b string, strength double").cache()


def _rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_importance_counts_zeros_and_breaks_ties_by_name(shap):
    got = RP.shap_importance(shap)
    assert _rows(got.select("rank", "feature", "mean_abs_shap"), "rank") == [(1, "a", 2.0), (2, "b", 2.0), (3, "c", 2.0), (4, "d", pytest.approx(1 / 3))]
    assert _rows(RP.top_features(got, 2).select("feature"), "rank") == [("a",), ("b",)]


def test_lot_profile_and_its_strongest_features(shap):
    repeated = shap.unionByName(shap.where("lot_no = 'L1'").withColumn("shap_value", F.lit(0.0)))
    profile = RP.lot_shap_profile(repeated)
    assert _rows(profile.where("lot_no = 'L1'").select("feature", "mean_abs_shap"), "feature") == [("a", 2.0), ("b", 0.5), ("c", 0.5), ("d", 0.0)]
    got = _rows(RP.lot_top_features(RP.lot_shap_profile(shap), 2), "lot_no", "rank")
    assert got == [("L1", 1, "a", 4.0), ("L1", 2, "b", 1.0), ("L2", 1, "b", 3.0), ("L2", 2, "c", 3.0), ("L3", 1, "b", 2.0), ("L3", 2, "c", 2.0)]


def test_top_lots_by_total_attribution(shap, spark):
    profile = RP.lot_shap_profile(shap)
    tied = profile.unionByName(profile.where("lot_no = 'L2'").withColumn("lot_no", F.lit("L0")))
    got = _rows(RP.top_attributed_lots(tied, n_lots=3, k=1), "lot_rank", "rank")
    assert got == [("L0", 1, "b", 1, 3.0), ("L2", 2, "b", 1, 3.0), ("L1", 3, "a", 1, 4.0)]


def test_summary_points_of_the_top_features(shap):
    got = _rows(RP.summary_points(shap, RP.top_features(RP.shap_importance(shap), 2)), "lot_no", "feature")
    assert got == [(lot, f, SHAP[lot][f][1], SHAP[lot][f][0]) for lot in SHAP for f in "ab"]


def test_dependence_points_carry_the_strongest_partners_value(shap, strength):
    got = _rows(RP.dependence_points(shap, RP.shap_importance(shap), strength, 2), "lot_no", "feature")
    partner = {"a": "b", "b": "d"}
    assert got == [(lot, f, SHAP[lot][f][1], SHAP[lot][f][0], partner[f], SHAP[lot][partner[f]][1]) for lot in SHAP for f in "ab"]


def test_interaction_matrix_keeps_the_strongest_features(strength):
    # Totals: b 5.5, a 5, d 4, c 2.5.
    got = _rows(RP.top_interaction_matrix(strength, 2), "feature_a", "feature_b")
    assert got == [("a", "a", 0.0), ("a", "b", 2.0), ("b", "a", 2.0), ("b", "b", 0.0)]


def _two_step_model() -> M.TreeModel:
    """10 where x >= 5 and y >= 5, otherwise 0; a quarter of the training rows lie in each corner."""
    nodes = [("x", 5.0, 1, 2, None, 4.0), (None, None, None, None, 0.0, 2.0), ("y", 5.0, 3, 4, None, 2.0), (None, None, None, None, 0.0, 1.0), (None, None, None, None, 10.0, 1.0)]
    names = ("feature", "threshold", "left_child", "right_child", "leaf_value", "cover")
    rows = [dict(zip(names, n, strict=True)) | {"tree_id": 0, "node_id": i, "missing_left": True, "gain": 1.0} for i, n in enumerate(nodes)]
    return M.build_model({"model_id": "m", "base_score": 0.0, "scale_factor": 1.0, "learning_rate": 1.0, "max_depth": 2, "feature_names": ["x", "y"]}, rows)


def test_interaction_strength_of_a_product(spark):
    # f = 10 [x >= 5] [y >= 5]: in every corner the pair interacts by 2.5, and half of it stands in each ordered pair.
    lots = spark.createDataFrame([("A", 9.0, 9.0), ("B", 9.0, 1.0), ("C", 1.0, 9.0), ("D", 1.0, 1.0)], "lot_no string, x double, y double")
    got = {(r.feature_a, r.feature_b): r.strength for r in A.interaction_strength(lots, _two_step_model()).collect()}
    assert got == {("x", "x"): 0.0, ("y", "y"): 0.0, ("x", "y"): pytest.approx(1.25), ("y", "x"): pytest.approx(1.25)}


def test_candidates_keep_trial_0_and_stay_in_bounds(spark):
    lots = spark.createDataFrame([("A", 20.0, 9.0), ("B", 6.0, 1.0)], "lot_no string, x double, y double")
    rows = S.score_candidates(lots, _two_step_model(), {"x": (2.0, 8.0)}, n_trials=20).collect()
    assert {(r.lot_no, r.trial) for r in rows} == {(lot, t) for lot in "AB" for t in range(20)}
    assert {r.lot_no: r.x for r in rows if r.trial == 0} == {"A": 20.0, "B": 6.0}
    assert all(2.0 <= r.x <= 8.0 for r in rows if r.trial)
    assert all(r.predicted_defect_rate == (10.0 if r.lot_no == "A" and r.x >= 5 else 0.0) for r in rows)


def test_ranges_cover_the_best_trials(spark):
    trials = spark.createDataFrame(
        [("A", t, r, p, 0.5, x) for t, r, p, x in ((0, 3, 0.5, 9.0), (1, 1, 0.1, 4.0), (2, 2, 0.1, 2.0), (3, 4, 0.7, 1.0))],
        "lot_no string, trial int, rank int, predicted_defect_rate double, baseline_prediction double, x double",
    )
    assert _rows(S.optimal_ranges(trials, ["x"], top=2), "lot_no") == [("A", "x", 2.0, 4.0, 4.0, 2, 0.1)]
    assert _rows(S.best_settings(trials, ["x"]), "lot_no") == [("A", 0.1, 0.5, 0.4, 4.0)]


def test_search_over_real_lots_keeps_its_promises(spark, small_dir):
    lots, model, bounds = recommend._setup(spark, small_dir)
    trials = S.search_trials(lots, model, bounds)
    plan = trials._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    rows = trials.toPandas().sort_values(["lot_no", "trial"], ignore_index=True)
    again = S.search_trials(lots.repartition(5), model, bounds).toPandas().sort_values(["lot_no", "trial"], ignore_index=True)
    assert rows.equals(again)
    assert (rows.groupby("lot_no").size() == 60).all() and rows["lot_no"].nunique() == lots.count()
    later = rows[rows["trial"] > 0]
    assert all(later[f].between(lo, hi).all() for f, (lo, hi) in bounds.items())
    best = S.best_settings(trials, list(bounds)).toPandas().set_index("lot_no")
    own = lots.toPandas().set_index("lot_no").loc[best.index]
    assert (best["improvement"] >= 0).all() and (best["improvement"] > 0).any()
    np.testing.assert_array_equal(best["baseline_prediction"], M.predict_rate(model, M.feature_matrix(own, model.inputs)))
    tuned = own.assign(**{f: best[f] for f in bounds})
    np.testing.assert_array_equal(best["predicted_defect_rate"], M.predict_rate(model, M.feature_matrix(tuned, model.inputs)))
