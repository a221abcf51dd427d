"""Model-stage jobs: reload, score, evaluate and rank saved boosted-tree models."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kilnwise.operators import attribution as A
from kilnwise.operators import model as M
from kilnwise.operators import reports as RP
from kilnwise.operators.model_checks import check_models
from kilnwise.operators.ordering import number_within_groups
from kilnwise.plans.prepare import build_lot_dataset, lot_table, run_statistics, split_lot_dataset
from kilnwise.sources import store, tables
from kilnwise.sources.workspace import new_run_dir


def load_latest(spark: SparkSession, data_dir: str, model_id: str | None = None) -> M.TreeModel:
    return M.load_model(tables.trained_models(spark, data_dir), tables.tree_nodes(spark, data_dir), model_id)


def latest_model_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The node rows of the latest saved model (largest model_id as text)."""
    models = tables.trained_models(spark, data_dir)
    latest = models.agg(F.max("model_id").alias("model_id"))
    return tables.tree_nodes(spark, data_dir).join(F.broadcast(latest), "model_id", "left_semi")


def predicted_lots(
    spark: SparkSession, data_dir: str, model_id: str | None = None, lots: DataFrame | None = None, model_dir: str | None = None
) -> DataFrame:
    model = load_latest(spark, model_dir or data_dir, model_id)
    lots = lots if lots is not None else build_lot_dataset(spark, data_dir)
    return M.with_prediction(lots, model).withColumn("model_id", F.lit(model.model_id))


def predict_lots(spark: SparkSession, data_dir: str, model_id: str | None = None, model_dir: str | None = None) -> DataFrame:
    """Each lot's predicted defect rate under a saved model (the latest by default).

    Models are those of ``data_dir``, or of the folder a training wrote to (``model_dir``).
    """
    return predicted_lots(spark, data_dir, model_id, model_dir=model_dir).select("lot_no", "model_id", "predicted_defect_rate")


def check_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per saved model, whether its stored trees are complete, and what is damaged."""
    return check_models(tables.trained_models(spark, data_dir), tables.tree_nodes(spark, data_dir))


def predict_uninspected_runs(spark: SparkSession, data_dir: str, model_id: str | None = None, model_dir: str | None = None) -> DataFrame:
    """Predicted defect rate and main driver of every furnace run that the inspection sheet doesn't name yet.

    A run's own statistics stand in for the lot features of the same names.
    """
    model = load_latest(spark, model_dir or data_dir, model_id)
    named = tables.labels(spark, data_dir).select("run_no")
    runs = run_statistics(spark, data_dir).join(named, "run_no", "left_anti")
    scored = A.with_main_driver(M.with_prediction(runs, model), model)
    return scored.select("run_no", "last_ts", F.lit(model.model_id).alias("model_id"), "predicted_defect_rate", "main_driver", "main_shap_value")


def lot_errors(spark: SparkSession, data_dir: str, model_id: str | None = None) -> DataFrame:
    return RP.lot_errors(predicted_lots(spark, data_dir, model_id))


def model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """mae, rmse and r2 over all lots for every saved model.

    The model catalog is small and fixed; each model is scored in its own
    narrow pass over the cached lot table and the per-model aggregates are
    unioned.
    """
    lots = lot_table(spark, data_dir)
    models = tables.trained_models(spark, data_dir)
    nodes = tables.tree_nodes(spark, data_dir)
    ids = [r["model_id"] for r in models.select("model_id").collect()]
    parts = []
    for mid in ids:
        model = M.load_model(models, nodes, mid)
        scored = M.with_prediction(lots, model)
        parts.append(RP.error_metrics(scored).select(F.lit(mid).alias("model_id"), "*"))
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], "model_id string, n_lots long, mae double, rmse double, r2 double")


def metrics_by_split(spark: SparkSession, data_dir: str, model_id: str | None = None) -> DataFrame:
    """Error of the latest model per split; on a constant split target r2 is 1 or 0."""
    lots = split_lot_dataset(spark, data_dir)
    scored = M.with_prediction(lots, load_latest(spark, data_dir, model_id))
    return RP.error_metrics(scored, group="split", constant_target="one_or_zero")


def actual_vs_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lots ranked by actual rate (ties by lot_no) beside the prediction.

    The global rank uses the skew-safe numbering instead of a window over
    one partition.
    """
    errs = lot_errors(spark, data_dir).select("lot_no", "actual_defect_rate", "predicted_defect_rate")
    keyed = errs.withColumn("_all", F.lit(0))
    ranked = number_within_groups(keyed, ["_all"], ["actual_defect_rate", "lot_no"], out="position")
    return ranked.select("lot_no", "actual_defect_rate", "predicted_defect_rate", "position")


def gain_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    return RP.gain_importance(tables.tree_nodes(spark, data_dir))


def boosting_round_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """rmse over all lots after each number of trees, per saved model."""
    lots = lot_table(spark, data_dir)
    models = tables.trained_models(spark, data_dir)
    nodes = tables.tree_nodes(spark, data_dir)
    ids = [r["model_id"] for r in models.select("model_id").collect()]
    parts = []
    for mid in ids:
        model = M.load_model(models, nodes, mid)
        parts.append(RP.round_curve(M.staged_errors(lots, model), mid))
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], "model_id string, rounds int, rmse double, best_round int, stop boolean")


def evaluate_split(spark: SparkSession, data_dir: str, split: str = "validation", out_dir: str | None = None) -> DataFrame:
    """Per-lot errors of the latest model on one split; writes its metrics and drivers.

    Reports go under ``<out_dir>/model_id=<id>/``.
    """
    wanted = store.canonical_split(split)
    out_dir = out_dir or new_run_dir(spark, "evaluate")
    model = load_latest(spark, data_dir)
    lots = split_lot_dataset(spark, data_dir).where(F.col("split") == F.lit(wanted)).cache()
    scored = M.with_prediction(lots, model)
    errors = RP.lot_errors(scored)
    store.write_report(RP.error_metrics(scored), out_dir, model.model_id, f"{wanted}_lot_metrics", "json")
    drivers = RP.lot_top_features(RP.lot_shap_profile(A.shap_values(lots, model)), 5)
    store.write_report(drivers, out_dir, model.model_id, f"{wanted}_lot_ranked_drivers", "csv")
    path = store.write_report(errors, out_dir, model.model_id, f"{wanted}_lot_evaluation")
    return spark.read.parquet(path)


def write_lot_table_for(spark: SparkSession, data_dir: str) -> str:
    """Write the split lot table once and return its path."""
    out = new_run_dir(spark, "lots")
    path = os.path.join(out, "lots")
    store.write_lot_table(split_lot_dataset(spark, data_dir).drop("stratum"), path)
    return path
