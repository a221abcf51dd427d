"""The whole modelling cycle over one persisted lot table, and the report writer."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kilnwise.operators import attribution as A
from kilnwise.operators import features as FT
from kilnwise.operators import model as M
from kilnwise.operators import reports as RP
from kilnwise.operators import search as S
from kilnwise.plans.modeling import load_latest
from kilnwise.plans.prepare import prepare_lot_dataset, split_lot_dataset
from kilnwise.plans.train import train_model
from kilnwise.sources import store, tables
from kilnwise.sources.workspace import new_run_dir


def _explain(lots: DataFrame, model: M.TreeModel) -> dict[str, DataFrame]:
    """Attributions of every lot, and the tables drawn from them."""
    shap = A.shap_values(lots, model).cache()
    importance = RP.shap_importance(shap).cache()
    strength = A.interaction_strength(lots, model).cache()
    profile = RP.lot_shap_profile(shap)
    out = {
        "shap_summary": importance,
        "shap_summary_points": RP.summary_points(shap, RP.top_features(importance, 15)),
        "shap_dependence_points": RP.dependence_points(shap, importance, strength, 5),
        "interaction_strength": strength,
        "top_interaction_matrix": RP.top_interaction_matrix(strength, 10),
        "top_attributed_lots": RP.top_attributed_lots(profile),
        "lot_shap_top10": RP.lot_top_features(profile, 10),
    }
    if len(model.split_features) >= 2:
        out["response_surface"] = S.response_surface(lots.where(F.col("split") == "train"), model, importance)
    return out


def model_reports(spark: SparkSession, lots: DataFrame, model: M.TreeModel, tags: DataFrame,
                  evaluate_split: str | None = None, optimize_split: str | None = None,
                  lot_ids: Sequence[str] | None = None, max_lots: int | None = None) -> dict[str, DataFrame]:
    """Every report of one model over a split lot table: metrics, importances,
    attributions, per-lot errors and drivers, and recommendations.

    Reports cover all lots. ``evaluate_split`` and ``optimize_split`` limit the
    per-lot errors and the setting search to one split, ``lot_ids`` the search to
    some lots, and ``max_lots`` to the first of them by name.
    """
    scored = M.with_prediction(lots, model)
    ev, op = (store.canonical_split(s) if s else "all" for s in (evaluate_split, optimize_split))

    def of(df: DataFrame, split: str) -> DataFrame:
        return df if split == "all" else df.where(F.col("split") == split)

    ev_lots, ev_scored = of(lots, ev), of(scored, ev)
    nodes = spark.createDataFrame(
        [(model.model_id, t, int(model.node_ids[t][i]), model.inputs[int(model.feat[t, i])], float(model.gain[t, i]))
         for t in range(model.n_trees) for i in range(len(model.node_ids[t])) if not model.is_leaf[t, i]],
        "model_id string, tree_id int, node_id int, feature string, gain double",
    )
    tunable = [f for f, _ in FT.tunable_features(tags, lots.columns)]
    bounds = S.train_bounds(lots.where(F.col("split") == "train"), tunable)
    search_lots = of(lots, op).drop("split")
    if lot_ids is not None:
        search_lots = search_lots.where(F.col(S.LOT).isin(*lot_ids))
    if max_lots is not None:
        search_lots = search_lots.orderBy(S.LOT).limit(max_lots)
    # Stored, because a sort reads its input twice and the search would run each time.
    best = S.best_settings(S.search_trials(search_lots, model, bounds), list(bounds)).checkpoint()
    reports = {
        "metrics": RP.error_metrics(scored, group="split", constant_target="one_or_zero"),
        "feature_importance": RP.gain_importance(nodes),
        f"{ev}_lot_metrics": RP.error_metrics(ev_scored),
        f"{ev}_lot_evaluation": RP.lot_errors(ev_scored),
        f"{ev}_lot_ranked_drivers": RP.lot_top_features(RP.lot_shap_profile(A.shap_values(ev_lots, model)), 5),
        f"{op}_optimization": best.orderBy(S.PRED, S.LOT),
    }
    reports.update(_explain(lots, model))
    return reports


def _write_all(spark: SparkSession, reports: dict[str, DataFrame], out_dir: str, model_id: str) -> DataFrame:
    written = []
    for name, df in reports.items():
        path = store.write_report(df, out_dir, model_id, name)
        written.append((model_id, name, path, spark.read.parquet(path).count()))
    schema = T.StructType([
        T.StructField("model_id", T.StringType()), T.StructField("report", T.StringType()),
        T.StructField("path", T.StringType()), T.StructField("rows", T.LongType()),
    ])
    return spark.createDataFrame(written, schema)


def run_full_cycle(spark: SparkSession, data_dir: str, out_dir: str | None = None, **options) -> DataFrame:
    """Prepare and persist the lot table, then train, explain, search and evaluate.

    ``options`` are those of :func:`model_reports`.
    Returns one row per table the cycle wrote (report, path, rows).
    """
    out_dir = out_dir or new_run_dir(spark, "cycle")
    lots = M.spread(prepare_lot_dataset(spark, data_dir, os.path.join(out_dir, "prepare"))).checkpoint(eager=True)
    model, _metrics = train_model(spark, lots, os.path.join(out_dir, "models"))
    reports = model_reports(spark, lots, model, tables.sensor_tags(spark, data_dir), **options)
    return _write_all(spark, reports, os.path.join(out_dir, "reports"), model.model_id)


def write_model_reports(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every report of the latest saved model, written under its model_id."""
    out_dir = out_dir or new_run_dir(spark, "reports")
    lots = M.spread(split_lot_dataset(spark, data_dir).drop("stratum")).checkpoint(eager=True)
    model = load_latest(spark, data_dir)
    reports = model_reports(spark, lots, model, tables.sensor_tags(spark, data_dir))
    return _write_all(spark, reports, out_dir, model.model_id)
