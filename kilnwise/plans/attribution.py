"""Analysis-stage jobs: tree Shapley attributions and the tables behind each chart."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kilnwise.operators import attribution as A
from kilnwise.operators import features as FT
from kilnwise.operators import model as M
from kilnwise.operators import reports as RP
from kilnwise.operators import search as S
from kilnwise.operators.split import bounded_sample
from kilnwise.plans.modeling import load_latest
from kilnwise.plans.prepare import build_lot_dataset, lot_table, split_lot_dataset
from kilnwise.sources import store
from kilnwise.sources.workspace import new_run_dir


def _shap(
    spark: SparkSession, data_dir: str, model_id: str | None = None, model_dir: str | None = None
) -> tuple[DataFrame, DataFrame, M.TreeModel]:
    lots = lot_table(spark, data_dir)
    model = load_latest(spark, model_dir or data_dir, model_id)
    return lots, A.shap_values(lots, model), model


def shap_values(spark: SparkSession, data_dir: str, model_id: str | None = None, model_dir: str | None = None) -> DataFrame:
    _, shap, _ = _shap(spark, data_dir, model_id, model_dir)
    return shap.select("lot_no", "feature", "shap_value", "base_value")


def shap_interaction_values(spark: SparkSession, data_dir: str) -> DataFrame:
    lots = build_lot_dataset(spark, data_dir)
    return A.interaction_values(lots, load_latest(spark, data_dir))


def combination_directions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pair of model features, which combination of high and low values raises or lowers the predicted rate."""
    lots, model = lot_table(spark, data_dir), load_latest(spark, data_dir)
    split_on = [f for f in model.split_features if f in lots.columns]
    # One number per feature.
    medians = {r["feature"]: r["median"] for r in FT.median_profile(lots, split_on).collect()} if split_on else {}
    return A.combination_directions(lots, model, medians)


def shap_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    _, shap, _ = _shap(spark, data_dir)
    return RP.shap_importance(shap)


def interaction_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    lots = build_lot_dataset(spark, data_dir)
    return A.interaction_strength(lots, load_latest(spark, data_dir))


def lot_shap_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    _, shap, _ = _shap(spark, data_dir)
    return RP.lot_shap_profile(shap)


def top_shap_features(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    return RP.top_features(shap_importance(spark, data_dir), k)


def shap_summary_points(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    _, shap, _ = _shap(spark, data_dir)
    shap = shap.cache()
    return RP.summary_points(shap, RP.top_features(RP.shap_importance(shap), k))


def shap_dependence_points(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    lots, shap, model = _shap(spark, data_dir)
    shap = shap.cache()
    strength = A.interaction_strength(lots, model)
    return RP.dependence_points(shap, RP.shap_importance(shap), strength, k)


def top_interaction_matrix(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return RP.top_interaction_matrix(interaction_strength(spark, data_dir).cache(), k)


def top_attributed_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    return RP.top_attributed_lots(lot_shap_profile(spark, data_dir).cache())


def lot_top_features(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return RP.lot_top_features(lot_shap_profile(spark, data_dir), k)


def lot_ranked_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    return RP.lot_top_features(lot_shap_profile(spark, data_dir), 5)


def response_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted rate over a 40 x 40 grid of the two most important features."""
    lots, shap, model = _shap(spark, data_dir)
    return S.response_surface(lots, model, RP.shap_importance(shap))


def grid_search_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per lot, the best point of the response-surface grid, other features at the lot's values."""
    lots, shap, model = _shap(spark, data_dir)
    grid = S.surface_grid(lots, RP.shap_importance(shap))
    return S.grid_search(lots, model, grid)


def explain_defect_model(spark: SparkSession, data_dir: str, out_dir: str | None = None, split: str = "train", sample_size: int = 2000) -> DataFrame:
    """The analysis stage on a bounded sample of one split (train by default).

    Attributions, interactions, per-lot rankings and chart tables are
    written under ``<out_dir>/model_id=<id>/``; the returned table is the
    global attribution ranking of the sample. Surface ranges and medians
    come from the whole split, the feature ranking from the sample.
    """
    out_dir = out_dir or new_run_dir(spark, "explain")
    model = load_latest(spark, data_dir)
    wanted = store.canonical_split(split)
    lots = split_lot_dataset(spark, data_dir).where(F.col("split") == F.lit(wanted)).cache()
    sample = lots.join(bounded_sample(lots, sample_size, seed=42).select("lot_no"), "lot_no", "left_semi").cache()
    shap = A.shap_values(sample, model).cache()
    importance = RP.shap_importance(shap).cache()
    strength = A.interaction_strength(sample, model).cache()
    profile = RP.lot_shap_profile(shap).cache()
    mid = model.model_id

    def put(df: DataFrame, name: str, fmt: str = "parquet") -> None:
        store.write_report(df, out_dir, mid, name, fmt)

    put(importance, "shap_summary", "csv")
    put(RP.summary_points(shap, RP.top_features(importance, 15)), "shap_summary_points")
    put(RP.dependence_points(shap, importance, strength, 5), "shap_dependence_points")
    put(strength, "interaction_strength")
    put(RP.top_interaction_matrix(strength, 10), "top_interaction_matrix")
    put(RP.top_attributed_lots(profile), "top_attributed_lots")
    put(RP.lot_top_features(profile, 10), "lot_shap_top10", "csv")
    if importance.count() >= 2:
        put(S.response_surface(lots, model, importance), "response_surface")
    return spark.read.option("header", True).schema(importance.schema).csv(
        os.path.join(out_dir, f"model_id={mid}", "shap_summary")
    )


def feature_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    return FT.feature_ranges(build_lot_dataset(spark, data_dir))
