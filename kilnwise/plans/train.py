"""Training-stage jobs: regularised splits, one exact tree, and the boosted model."""

from __future__ import annotations

import datetime as dt
import math
import uuid
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kilnwise.operators import features as FT
from kilnwise.operators import model as M
from kilnwise.operators import reports as RP
from kilnwise.operators import training as TR
from kilnwise.plans.modeling import load_latest
from kilnwise.plans.prepare import lot_table, split_lot_dataset
from kilnwise.schemas import TRAINED_MODELS, TREE_NODES
from kilnwise.sources import store, tables
from kilnwise.sources.workspace import new_run_dir

ROWS_PER_TASK = 200_000


def best_regularized_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    lots = lot_table(spark, data_dir)
    return TR.best_regularized_splits(lots, FT.feature_list(lots.columns))


def fit_regularized_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    lots = lot_table(spark, data_dir)
    return TR.fit_regularized_tree(lots, FT.feature_list(lots.columns))


def training_rows(lots: DataFrame, features: list[str], scale: float) -> DataFrame:
    """Train and validation lots as the booster reads them, spread over all cores and checkpointed."""
    rows = lots.where(F.col("split").isin("train", "validation")).select(
        "lot_no",
        *features,
        (F.col("defect_rate") * F.lit(scale)).alias("_y"),
        (F.col("split") == "validation").alias("_valid"),
        F.xxhash64("lot_no").alias("_h"),
    )
    # Every level of a tree is one pass over this table, in tasks of ROWS_PER_TASK lots at most.
    n_tasks = max(lots.sparkSession.sparkContext.defaultParallelism, math.ceil(rows.count() / ROWS_PER_TASK))
    return rows.repartition(n_tasks, "lot_no").checkpoint(eager=True)


def new_model_ids(n: int, after: str | None = None) -> list[str]:
    """Distinct ids that sort by time, and after the saved model ``after`` whatever the clock says."""
    now = f"{dt.datetime.now(dt.UTC):%Y%m%d-%H%M%S-%f}"
    start = f"{after}-{now}" if after and after >= now else now
    # The last part keeps trainings that start together apart.
    return [f"{start}-{i:03}-{uuid.uuid4().hex[:4]}" for i in range(n)]


def save_model(spark: SparkSession, fitted: TR.Boosted, features: list[str], out_dir: str, model_id: str) -> None:
    """Append the model to ``trained_models`` and ``tree_nodes`` in ``out_dir``, where other jobs find it."""
    p = fitted.params
    meta = {
        "model_id": model_id, "trained_at": dt.datetime.now(dt.UTC).replace(tzinfo=None, microsecond=0),
        "base_score": float(fitted.base), "scale_factor": p.scale_factor, "n_trees": fitted.rounds,
        "max_depth": p.max_depth, "learning_rate": p.learning_rate, "feature_names": features,
        "note": f"boosted on train lots, early stopping after {p.patience} rounds",
    }
    nodes = spark.createDataFrame(TR.node_rows(fitted, features, model_id), TREE_NODES)
    row = spark.createDataFrame([tuple(meta[f.name] for f in TRAINED_MODELS.fields)], TRAINED_MODELS)
    nodes.write.mode("append").parquet(tables.table_path(out_dir, "tree_nodes"))
    row.write.mode("append").parquet(tables.table_path(out_dir, "trained_models"))


def train_model(
    spark: SparkSession, lots: DataFrame, out_dir: str, params: TR.BoostParams | None = None, model_id: str | None = None
) -> tuple[M.TreeModel, DataFrame]:
    """Fit on the train split with early stopping on validation; save and report.

    ``lots`` carries a ``split`` column. The new model is saved in ``out_dir``; its gain
    importance and per-split metrics are written under its model_id.
    Returns the model and its per-split metrics in rate units.
    """
    p = params or TR.BoostParams()
    features = FT.feature_list(lots.columns)
    (fitted,) = TR.fit_boosted_models(training_rows(lots, features, p.scale_factor), features, [p])
    model_id = model_id or new_model_ids(1)[0]
    save_model(spark, fitted, features, out_dir, model_id)
    model = load_latest(spark, out_dir, model_id)
    metrics = RP.error_metrics(M.with_prediction(lots, model), group="split", constant_target="one_or_zero")
    nodes = M.model_nodes(tables.tree_nodes(spark, out_dir), model_id)
    store.write_report(RP.gain_importance(nodes), out_dir, model_id, "feature_importance", "csv")
    path = store.write_report(metrics, out_dir, model_id, "metrics", "json")
    return model, spark.read.schema(metrics.schema).json(path)


def train_defect_model(spark: SparkSession, data_dir: str, out_dir: str | None = None, params: TR.BoostParams | None = None) -> DataFrame:
    """Train the defect-rate model on the train lots and report its error per split."""
    out_dir = out_dir or new_run_dir(spark, "train")
    lots = split_lot_dataset(spark, data_dir).checkpoint(eager=True)
    _, metrics = train_model(spark, lots, out_dir, params)
    return metrics.select("split", "n_lots", "mae", "rmse", "r2")


def _test_rmse(lots: DataFrame, model: M.TreeModel) -> float | None:
    row = RP.error_metrics(M.with_prediction(lots.where(F.col("split") == "test"), model)).first()
    return row["rmse"] if row else None


def retrain_saved_models(spark: SparkSession, data_dir: str, out_dir: str | None = None, params: TR.BoostParams | None = None) -> DataFrame:
    """Train every saved model's settings anew on the current lots and compare old with new on the test lots.

    A saved model gives the largest number of trees, their depth and the learning rate; ``params``
    gives the rest. All models grow in the same passes over the lots. The new ones are saved in
    ``out_dir`` and read back before they are scored.
    """
    out_dir = out_dir or new_run_dir(spark, "retrain")
    p = params or TR.BoostParams()
    lots = split_lot_dataset(spark, data_dir).checkpoint(eager=True)
    features = FT.feature_list(lots.columns)
    saved = tables.trained_models(spark, data_dir).orderBy("model_id").select("model_id", "n_trees", "max_depth", "learning_rate").collect()
    rows = []
    if saved:
        settings = [replace(p, n_trees=max(1, r["n_trees"]), max_depth=r["max_depth"], learning_rate=r["learning_rate"]) for r in saved]
        fitted = TR.fit_boosted_models(training_rows(lots, features, p.scale_factor), features, settings)
        for old, new, new_id in zip(saved, fitted, new_model_ids(len(saved), after=saved[-1]["model_id"]), strict=True):
            save_model(spark, new, features, out_dir, new_id)
            error = None if new.validation_rmse is None else new.validation_rmse / p.scale_factor
            before, after = (_test_rmse(lots, load_latest(spark, folder, i)) for folder, i in ((data_dir, old["model_id"]), (out_dir, new_id)))
            rows.append((*old, new_id, new.rounds, error, before, after))
    schema = "model_id string, n_trees int, max_depth int, learning_rate double, new_model_id string, rounds int, validation_rmse double, old_test_rmse double, new_test_rmse double"
    return spark.createDataFrame(rows, schema)
