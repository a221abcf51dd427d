"""Strata, splits, scoring, Shapley values, search and training."""

from __future__ import annotations

import itertools
import math
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from kilnwise.functions import metrics
from kilnwise.operators import attribution as A
from kilnwise.operators import model as M
from kilnwise.operators import reports as RP
from kilnwise.operators import search as S
from kilnwise.operators import split as SP
from kilnwise.operators import training as TR
from kilnwise.plans import model_sql
from kilnwise.plans import modeling, prepare
from tests.compare import assert_same
from tests.conftest import duck


def _rates(spark, values):
    return spark.createDataFrame([(f"L{i:03d}", float(v)) for i, v in enumerate(values)], "lot_no string, defect_rate double")


def test_quartile_edges_and_small_inputs(spark):
    got = {r["defect_rate"]: r["stratum"] for r in SP.defect_rate_strata(_rates(spark, [1, 2, 4, 10])).collect()}
    # Edges 1, 1.75, 3, 5.5, 10: bins are right-closed and the first holds the minimum.
    assert got == {1.0: 0, 2.0: 1, 4.0: 2, 10.0: 3}
    assert {r["stratum"] for r in SP.defect_rate_strata(_rates(spark, [1, 2, 2, 3])).collect()} == {0}


def test_split_sizes_and_partition_independence(spark):
    lots = _rates(spark, [(i * 37) % 101 for i in range(33)])
    a = {r["lot_no"]: r["split"] for r in SP.stratified_split(lots).collect()}
    b = {r["lot_no"]: r["split"] for r in SP.stratified_split(lots.repartition(5)).collect()}
    assert a == b
    counts = {s: sum(1 for v in a.values() if v == s) for s in ("train", "validation", "test")}
    assert counts == {"train": 19, "validation": 7, "test": 7}
    strata = {r["lot_no"]: r["stratum"] for r in SP.defect_rate_strata(lots).collect()}
    for s in set(strata.values()):
        members = [k for k in a if strata[k] == s]
        for split, total in counts.items():
            share = len(members) * total / 33
            assert abs(sum(1 for k in members if a[k] == split) - share) < 1


def test_bounded_sample_is_exact_and_repeatable(spark):
    lots = _rates(spark, range(50))
    one = sorted(r["lot_no"] for r in SP.bounded_sample(lots, 20).collect())
    two = sorted(r["lot_no"] for r in SP.bounded_sample(lots.repartition(3), 20).collect())
    assert one == two and len(set(one)) == 20
    assert SP.bounded_sample(lots, 2000).count() == 50


def test_r2_conventions(spark):
    df = spark.createDataFrame([(1.0, 1.0, "a"), (1.0, 2.0, "a"), (1.0, 1.0, "b")], "defect_rate double, predicted_defect_rate double, split string")
    assert RP.error_metrics(df).first()["r2"] is None
    per = {r["split"]: r["r2"] for r in RP.error_metrics(df, group="split", constant_target="one_or_zero").collect()}
    assert per == {"a": 0.0, "b": 1.0}
    assert metrics.error_aggs()


def _stump(right_leaf=10.0):
    meta = {"model_id": "m", "base_score": 0.0, "scale_factor": 1.0, "learning_rate": 1.0, "max_depth": 1,
            "feature_names": ["x", "y"]}
    rows = [
        {"tree_id": 0, "node_id": 0, "feature": "x", "threshold": 5.0, "left_child": 1, "right_child": 2,
         "missing_left": True, "leaf_value": None, "cover": 4.0, "gain": 1.0},
        {"tree_id": 0, "node_id": 1, "feature": None, "threshold": None, "left_child": None, "right_child": None,
         "missing_left": None, "leaf_value": 0.0, "cover": 3.0, "gain": None},
        {"tree_id": 0, "node_id": 2, "feature": None, "threshold": None, "left_child": None, "right_child": None,
         "missing_left": None, "leaf_value": right_leaf, "cover": 1.0, "gain": None},
    ]
    return M.build_model(meta, rows)


def test_stump_attribution():
    model = _stump()
    tab = A.build_tables(model)
    phi = A.shap_matrix(tab, np.array([[7.0, 0.0], [5.0, 0.0], [np.nan, 1.0]]))
    assert tab.base == pytest.approx(2.5)
    assert phi[0, 0] == pytest.approx(7.5) and phi[0, 1] == 0.0
    assert phi[1, 0] == pytest.approx(7.5)  # a value equal to the threshold goes right
    assert phi[2, 0] == pytest.approx(-2.5)  # missing goes left here


def _expected(model, x, S, t, i=0):
    if model.is_leaf[t, i]:
        return model.leaf[t, i]
    f, left, right = model.feat[t, i], model.left[t, i], model.right[t, i]
    if f in S:
        v = x[f]
        go = model.missing_left[t, i] if np.isnan(v) else v < model.thr[t, i]
        return _expected(model, x, S, t, left if go else right)
    c = model.cover[t, i]
    return (model.cover[t, left] * _expected(model, x, S, t, left) + model.cover[t, right] * _expected(model, x, S, t, right)) / c


def test_shapley_values_equal_brute_force(spark, small_dir):
    models = prepare.tables.trained_models(spark, small_dir)
    nodes = prepare.tables.tree_nodes(spark, small_dir)
    model = M.load_model(models, nodes, "20261120-083000")
    lots = prepare.build_lot_dataset(spark, small_dir).toPandas()
    X = M.feature_matrix(lots, model.inputs)[:4]
    tab = A.build_tables(model)
    phi = A.shap_matrix(tab, X)
    inter = A.interaction_tensor(tab, X, phi)
    U = tab.used
    u = len(U)
    for r in range(len(X)):
        def v(S):
            return model.base_score + sum(_expected(model, X[r], set(S), t) for t in range(model.n_trees))
        for a, i in enumerate(U):
            others = [k for k in U if k != i]
            want = sum(
                math.factorial(s) * math.factorial(u - s - 1) / math.factorial(u) * (v(S + (i,)) - v(S))
                for s in range(u) for S in itertools.combinations(others, s)
            )
            assert phi[r, i] == pytest.approx(want, abs=1e-9)
            for b, j in enumerate(U):
                if i == j:
                    continue
                rest = [k for k in U if k not in (i, j)]
                want_ij = sum(
                    math.factorial(s) * math.factorial(u - s - 2) / (2 * math.factorial(u - 1))
                    * (v(S + (i, j)) - v(S + (i,)) - v(S + (j,)) + v(S))
                    for s in range(u - 1) for S in itertools.combinations(rest, s)
                )
                assert inter[r, a, b] == pytest.approx(want_ij, abs=1e-9)
        assert tab.base == pytest.approx(v(()))


def test_large_model_additivity_and_paths(spark, small_dir):
    lots = prepare.build_lot_dataset(spark, small_dir).cache()
    model = modeling.load_latest(spark, small_dir)
    assert model.n_trees == 400
    shap = A.shap_values(lots, model)
    pred = M.with_prediction(lots, model).select("lot_no", "predicted_defect_rate")
    total = shap.groupBy("lot_no").agg((F.first("base_value") + F.sum("shap_value")).alias("t"))
    worst = total.join(pred, "lot_no").select(F.max(F.abs(F.col("t") - F.col("predicted_defect_rate")))).first()[0]
    assert worst < 1e-12
    inter = A.interaction_values(lots.limit(3), model).groupBy("lot_no", "feature_a").agg(F.sum("interaction").alias("s"))
    check = inter.join(shap.withColumnRenamed("feature", "feature_a"), ["lot_no", "feature_a"])
    assert check.select(F.max(F.abs(F.col("s") - F.col("shap_value")))).first()[0] < 1e-12


@pytest.mark.parametrize(
    "job,sql",
    [
        (modeling.predict_lots, model_sql.PREDICT_LOTS),
        (modeling.lot_errors, model_sql.LOT_ERRORS),
        (modeling.model_metrics, model_sql.MODEL_METRICS),
        (modeling.actual_vs_predicted, model_sql.ACTUAL_VS_PREDICTED),
        (modeling.gain_importance, model_sql.GAIN_IMPORTANCE),
        (modeling.boosting_round_curve, model_sql.BOOSTING_ROUND_CURVE),
        (modeling.latest_model_nodes, model_sql.LATEST_MODEL_NODES),
    ],
)
def test_model_jobs_match_expected_sql(spark, small_dir, job, sql):
    assert_same(job(spark, small_dir), duck(small_dir).execute(sql).fetchall())


def test_surface_grid_has_both_endpoints(spark, small_dir):
    lots = prepare.build_lot_dataset(spark, small_dir).cache()
    model = modeling.load_latest(spark, small_dir)
    importance = RP.shap_importance(A.shap_values(lots, model))
    surface = S.response_surface(lots, model, importance).collect()
    assert len(surface) == 1600
    a = surface[0]["a_feature"]
    lo, hi = lots.agg(F.min(a), F.max(a)).first()
    vals = sorted({r["a_value"] for r in surface})
    assert vals[0] == pytest.approx(lo) and vals[-1] == pytest.approx(hi) and len(vals) == 40


def test_search_improves_every_lot_on_the_high_side(spark):
    model = _stump(right_leaf=10.0)
    lots = spark.createDataFrame([("A", 0.1, 8.0, 1.0), ("B", 0.2, 9.0, 2.0), ("C", 0.3, 7.0, 3.0)],
                                 "lot_no string, defect_rate double, x double, y double")
    best = S.best_settings(S.search_trials(lots, model, {"x": (0.0, 10.0)}), ["x"]).collect()
    assert len(best) == 3
    for r in best:
        assert r["improvement"] > 0 and 0.0 <= r["x"] < 5.0


def test_request_resolution_keeps_order_and_repeats(spark):
    lots = spark.createDataFrame([("A",), ("B",)], "lot_no string")
    reqs = spark.createDataFrame(
        [(1, 1, "B", None), (1, 2, "X", None), (1, 3, "A", None), (1, 4, "B", None), (2, 1, "b", None), (3, 1, "A", 1), (3, 2, "B", 1)],
        "request_id long, seq int, lot_no string, max_lots int",
    ).withColumn("requested_at", F.current_timestamp().cast("timestamp_ntz"))
    got = [(r["request_id"], r["position"], r["lot_no"]) for r in S.select_requested_lots(reqs, lots).orderBy("request_id", "position").collect()]
    assert got == [(1, 1, "B"), (1, 2, "A"), (1, 3, "B"), (3, 1, "A")]
    assert [r["request_id"] for r in S.unanswerable_requests(reqs, lots).collect()] == [2]


def test_regularised_leaf_and_score():
    p = TR.BoostParams()
    score, t = TR._tscore(np.array(-20.5), np.array(7.0), p)
    assert float(score) == pytest.approx(40.0)
    assert float(-p.learning_rate * t / (7.0 + p.reg_lambda)) == pytest.approx(0.2)


def test_boosting_beats_the_mean_on_a_planted_signal(spark):
    # Made-up lots: the rate steps up with x1 and has an x2 * x3 interaction.
    rng = np.random.default_rng(7)
    rows = []
    for i in range(300):
        x1, x2, x3 = rng.uniform(0, 1, 3)
        rate = 1e-4 + 3e-4 * (x1 > 0.5) + 2e-4 * (x2 > 0.5) * (x3 > 0.5) + rng.normal(0, 2e-5)
        split = "test" if i % 5 == 0 else ("validation" if i % 5 == 1 else "train")
        rows.append((f"L{i}", float(rate), float(x1), float(x2), float(x3), float(rng.uniform()), split))
    lots = spark.createDataFrame(rows, "lot_no string, defect_rate double, x1 double, x2 double, x3 double, noise double, split string")
    prepared = lots.where(F.col("split") != "test").select(
        "lot_no", "x1", "x2", "x3", "noise", (F.col("defect_rate") * 1e5).alias("_y"),
        (F.col("split") == "validation").alias("_valid"), F.xxhash64("lot_no").alias("_h")).coalesce(1).cache()
    p = TR.BoostParams(n_trees=60, patience=10)
    (fitted,) = TR.fit_boosted_models(prepared, ["x1", "x2", "x3", "noise"], [p])
    assert fitted.trees and fitted.curve
    meta = {"model_id": "t", "base_score": fitted.base, "scale_factor": 1e5, "learning_rate": 0.1, "max_depth": 4,
            "feature_names": ["x1", "x2", "x3", "noise"]}
    names = ["model_id", "tree_id", "node_id", "feature", "threshold", "left_child", "right_child", "missing_left", "leaf_value", "cover", "gain"]
    model = M.build_model(meta, [dict(zip(names, r)) for r in TR.node_rows(fitted, ["x1", "x2", "x3", "noise"], "t")])
    test = lots.where(F.col("split") == "test").toPandas()
    pred = M.predict_rate(model, M.feature_matrix(test, model.inputs))
    y = test["defect_rate"].to_numpy()
    train_mean = lots.where(F.col("split") == "train").agg(F.avg("defect_rate")).first()[0]
    assert np.sqrt(np.mean((y - pred) ** 2)) < 0.6 * np.sqrt(np.mean((y - train_mean) ** 2))


def _plain_boosting(X, y, valid, h, p, cuts):
    """Boosting on whole arrays without stored margins or Spark: predictions after every tree."""
    base = y[~valid].mean()
    margin, after = np.full(len(y), base), []
    rng = np.random.default_rng(p.seed)
    for tree in range(p.n_trees):
        allowed = rng.choice(X.shape[1], size=max(1, round(p.colsample * X.shape[1])), replace=False)
        rows = np.flatnonzero(~valid & TR._row_sample(h, tree, p.seed, p.subsample))
        g, step = margin - y, np.zeros(len(y))

        def score(r):
            t = np.sign(g[r].sum()) * max(abs(g[r].sum()) - p.reg_alpha, 0)
            return t * t / (len(r) + p.reg_lambda), -p.learning_rate * t / (len(r) + p.reg_lambda)

        def grow(r, everyone, depth):
            best = (0.0, None)
            for j in sorted(allowed) if depth < p.max_depth else ():
                for c in cuts[j]:
                    left, right = r[X[r, j] < c], r[X[r, j] >= c]
                    if min(len(left), len(right)) >= p.min_child_weight:
                        gain = score(left)[0] + score(right)[0] - score(r)[0]
                        if gain > best[0] + 1e-9:
                            best = (gain, (j, c))
            if best[1] is None:
                step[everyone] = score(r)[1]
                return
            j, c = best[1]
            grow(r[X[r, j] < c], everyone[X[everyone, j] < c], depth + 1)
            grow(r[X[r, j] >= c], everyone[X[everyone, j] >= c], depth + 1)

        grow(rows, np.arange(len(y)), 0)
        margin = margin + step
        after.append(np.sqrt(np.mean((y[valid] - margin[valid]) ** 2)))
    return after


def test_models_that_grow_together_match_plain_boosting(spark, monkeypatch):
    # Made-up rows; margins are stored anew after every second tree.
    monkeypatch.setattr(TR, "REFRESH", 2)
    rng = np.random.default_rng(3)
    X = rng.integers(0, 12, (160, 3)).astype(float)
    y = 10 * (X[:, 0] > 5) * (X[:, 1] > 3) + X[:, 2] + rng.normal(0, 0.5, 160)
    table = [(*map(float, x), float(t), i % 4 == 0, i * 7919) for i, (x, t) in enumerate(zip(X, y, strict=True))]
    prepared = spark.createDataFrame(table, "a double, b double, c double, _y double, _valid boolean, _h long").repartition(3).cache()
    settings = [TR.BoostParams(n_trees=7, max_depth=2, learning_rate=0.3, patience=99), TR.BoostParams(n_trees=4, max_depth=3, seed=5), TR.BoostParams(n_trees=1)]
    fitted = TR.fit_boosted_models(prepared, ["a", "b", "c"], settings)
    cuts = [np.unique(c) for c in prepared.where("not _valid").approxQuantile(["a", "b", "c"], [i / 256 for i in range(1, 256)], 1 / 1024)]
    valid, h = np.arange(160) % 4 == 0, np.arange(160) * 7919
    for model, p in zip(fitted, settings, strict=True):
        assert model.curve == pytest.approx(_plain_boosting(X, y, valid, h, p, cuts), rel=1e-9)
        assert len(model.trees) == p.n_trees and 1 <= model.rounds <= p.n_trees


def test_training_blocks_are_kept_only_while_models_grow(spark, monkeypatch):
    # Made-up rows; margins are stored anew after every second tree.
    monkeypatch.setattr(TR, "REFRESH", 2)
    kept, held = [], TR._held
    monkeypatch.setattr(TR, "_held", lambda rows: kept.append(held(rows)) or kept[-1])
    rows = [(float(i % 9), float(i % 5), i % 4 == 0, i) for i in range(80)]
    prepared = spark.createDataFrame(rows, "a double, _y double, _valid boolean, _h long")
    TR.fit_boosted_models(prepared, ["a"], [TR.BoostParams(n_trees=3, max_depth=2)])
    assert len(kept) == 2 and not any(rdd.getStorageLevel().useMemory for rdd in kept)
    assert all(isinstance(part, bytes) for block in kept[0].collect() for part in block)


def test_exact_tree_matches_a_search_over_all_splits(spark):
    # Made-up lots with repeated values, in so many partitions that features straddle their edges.
    rng = np.random.default_rng(8)
    X = np.round(rng.normal(0, 1, (120, 3)), 1)
    y = np.round(3 * (X[:, 0] > 0.2) + 2 * X[:, 1] * (X[:, 2] > 0) + rng.normal(0, 0.3, 120), 3)
    lots = spark.createDataFrame([(*map(float, x), float(t)) for x, t in zip(X, y, strict=True)], "a double, b double, c double, defect_rate double").repartition(6)
    got = {r.node_id: r for r in TR.fit_regularized_tree(lots, ["a", "b", "c"], depth=3, scale=1.0).collect()}
    g = y.mean() - y

    def score(rows):
        t = np.sign(g[rows].sum()) * max(abs(g[rows].sum()) - 0.5, 0)
        return t * t / (len(rows) + 3), -0.1 * t / (len(rows) + 3)

    def check(node, rows, depth):
        best = (0.0,)
        for j in range(3 if depth < 3 else 0):
            values = np.unique(X[rows, j])
            for cut in (values[1:] + values[:-1]) / 2:
                left, right = rows[X[rows, j] < cut], rows[X[rows, j] >= cut]
                gain = score(left)[0] + score(right)[0] - score(rows)[0]
                if min(len(left), len(right)) >= 5 and gain > best[0] + 1e-9:
                    best = (gain, "abc"[j], cut, left, right)
        r = got[node]
        assert r.cover == len(rows)
        if len(best) == 1:
            assert r.feature is None and r.leaf_value == pytest.approx(score(rows)[1])
            return 1
        assert (r.gain, r.feature, r.threshold) == (pytest.approx(best[0]), best[1], pytest.approx(best[2]))
        return 1 + check(r.left_child, best[3], depth + 1) + check(r.right_child, best[4], depth + 1)

    assert check(0, np.arange(120), 0) == len(got) > 5


def test_a_useless_model_keeps_one_tree(spark):
    # Made-up rows without any signal: every tree makes validation worse.
    rows = [(float(i % 10), float((i % 10 > 4) * 100 if i < 50 else (i % 10 <= 4) * 100), i >= 50, i) for i in range(100)]
    prepared = spark.createDataFrame(rows, "a double, _y double, _valid boolean, _h long")
    (fitted,) = TR.fit_boosted_models(prepared, ["a"], [TR.BoostParams(n_trees=30, patience=3)])
    assert (fitted.rounds, len(fitted.trees)) == (1, 4)
    assert {r[1] for r in TR.node_rows(fitted, ["a"], "m")} == {0}


def test_grid_search_equals_brute_force(spark, small_dir):
    lots = prepare.lot_table(spark, small_dir)
    model = modeling.load_latest(spark, small_dir)
    grid = S.surface_grid(lots, RP.shap_importance(A.shap_values(lots, model)))
    fast = {r["lot_no"]: r for r in S.grid_search(lots, model, grid).collect()}
    pdf = lots.orderBy("lot_no").limit(4).toPandas()
    X = M.feature_matrix(pdf, model.inputs)
    ia, ib = model.inputs.index(grid["a"]), model.inputs.index(grid["b"])
    for r in range(len(pdf)):
        g = np.repeat(X[r : r + 1], 1600, axis=0)
        g[:, ia] = np.repeat(grid["a_values"], 40)
        g[:, ib] = np.tile(grid["b_values"], 40)
        p = M.predict_rate(model, g)
        k = int(np.argmin(p))
        got = fast[pdf["lot_no"][r]]
        assert got["predicted_defect_rate"] == pytest.approx(p[k], abs=1e-15)
        assert (got["a_value"], got["b_value"]) == (g[k, ia], g[k, ib])
        assert got["improvement"] == pytest.approx(M.predict_rate(model, X[r : r + 1])[0] - p[k], abs=1e-15)


def test_incomplete_splits_count_as_leaves(spark):
    nodes = [(0, 0, "x", 1.0, 1, 2, None), (0, 1, "x", 0.5, None, 2, None), (0, 2, None, None, None, None, None), (1, 0, None, None, None, None, 3.0)]
    rows = [dict(zip(("tree_id", "node_id", "feature", "threshold", "left_child", "right_child", "leaf_value"), n, strict=True))
            | {"missing_left": None, "cover": None, "gain": None} for n in nodes]
    meta = {"model_id": "m", "base_score": 1.0, "scale_factor": 2.0, "feature_names": ["x"]}
    model = M.build_model(meta, rows)
    lots = spark.createDataFrame([(0.1,), (2.0,), (None,)], "x double")
    assert [r.p for r in M.with_prediction(lots, model, "p").collect()] == [2.0, 2.0, 2.0]


def test_a_task_adds_up_all_its_lots_before_it_sends_sums():
    """Made-up bins of two blocks: one set of sums per task, of one size however many blocks it reads."""
    rng = np.random.default_rng(6)
    blocks, rows = [], []
    for n in (5, 9):
        bins, y = rng.integers(0, 4, (n, 2)).astype(np.uint16), rng.random(n)
        rows += list(zip(bins.tolist(), y, strict=True))
        blocks.append(SimpleNamespace(h=np.arange(n).tobytes(), y=y.tobytes(), valid=np.zeros(n, dtype=bool).tobytes(), bins=bins.tobytes(), margins=np.zeros(n).tobytes()))
    root = TR._to_arrays({0: {"depth": 0}}, TR.BoostParams(), final=False)
    task = {"tree": 0, "seed": 1, "subsample": 1.0, "report": False, "partial": root, "open": [0]}
    (sums,) = TR._histograms({"features": 2, "width": 5, "recent": [[]], "tasks": {0: task}})(iter(blocks))
    _, G, H = sums[0]
    for f, b in np.ndindex(2, 5):
        there = [-y for bins, y in rows if bins[f] == b]
        assert H[f * 5 + b] == len(there) and G[f * 5 + b] == pytest.approx(sum(there))
