"""Rankings and chart tables built from attribution and prediction tables.

Per-lot rankings use windows partitioned by lot: a lot has one row per
model feature, so every window group is bounded by the feature count.
Global rankings run on tables already reduced to one row per feature or
per feature pair, also bounded by the model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kilnwise.functions import metrics

LOT = "lot_no"


def shap_importance(shap: DataFrame) -> DataFrame:
    """Mean |shap| per feature over all rows, zeros included; rank by value desc, feature asc."""
    agg = shap.groupBy("feature").agg(F.avg(F.abs("shap_value")).alias("mean_abs_shap"))
    w = Window.orderBy(F.desc("mean_abs_shap"), F.asc("feature"))
    return agg.withColumn("rank", F.row_number().over(w).cast("int"))


def top_features(importance: DataFrame, k: int = 15) -> DataFrame:
    return importance.where(F.col("rank") <= k)


def lot_shap_profile(shap: DataFrame) -> DataFrame:
    """Mean |shap| per lot and feature over the lot's rows."""
    return shap.groupBy(LOT, "feature").agg(F.avg(F.abs("shap_value")).alias("mean_abs_shap"))


def lot_top_features(profile: DataFrame, k: int = 10) -> DataFrame:
    """Each lot's k features of largest mean |shap| (ties by feature), ranked 1..k."""
    w = Window.partitionBy(LOT).orderBy(F.desc("mean_abs_shap"), F.asc("feature"))
    ranked = profile.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select(LOT, "rank", "feature", "mean_abs_shap")


def top_attributed_lots(profile: DataFrame, n_lots: int = 5, k: int = 10) -> DataFrame:
    """The n lots with the largest total attribution, each with its k strongest features.

    The top lots are a per-partition top-n merged once; the n-row result is
    broadcast to pick their profile rows.
    """
    totals = profile.groupBy(LOT).agg(F.sum("mean_abs_shap").alias("_total"))
    top = totals.orderBy(F.desc("_total"), F.asc(LOT)).limit(n_lots)
    ranked_lots = top.withColumn("lot_rank", F.row_number().over(Window.orderBy(F.desc("_total"), F.asc(LOT))).cast("int"))
    rows = profile.join(F.broadcast(ranked_lots.select(LOT, "lot_rank")), LOT)
    w = Window.partitionBy(LOT).orderBy(F.desc("mean_abs_shap"), F.asc("feature"))
    ranked = rows.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return ranked.select(LOT, "lot_rank", "feature", "rank", "mean_abs_shap")


def summary_points(shap: DataFrame, top: DataFrame) -> DataFrame:
    """(lot, feature, feature_value, shap_value) for the top features."""
    keep = F.broadcast(top.select("feature"))
    return shap.join(keep, "feature", "left_semi").select(LOT, "feature", "feature_value", "shap_value")


def strongest_partners(strength: DataFrame) -> DataFrame:
    """Per feature, the other feature with the largest strength (ties by name)."""
    others = strength.where(F.col("feature_a") != F.col("feature_b"))
    return others.groupBy("feature_a").agg(
        F.min_by("feature_b", F.struct(-F.col("strength"), F.col("feature_b"))).alias("partner")
    ).withColumnRenamed("feature_a", "feature")


def dependence_points(shap: DataFrame, importance: DataFrame, strength: DataFrame, k: int = 5) -> DataFrame:
    """Summary points of the top k features with their strongest partner's value."""
    top = importance.where(F.col("rank") <= k).select("feature")
    partners = F.broadcast(top.join(strongest_partners(strength), "feature", "left"))
    points = shap.join(partners, "feature").select(LOT, "feature", "feature_value", "shap_value", "partner")
    partner_vals = shap.join(F.broadcast(partners.select(F.col("partner").alias("feature")).distinct()), "feature", "left_semi").select(
        LOT, F.col("feature").alias("partner"), F.col("feature_value").alias("partner_value")
    )
    return points.join(partner_vals, [LOT, "partner"], "left").select(
        LOT, "feature", "feature_value", "shap_value", "partner", "partner_value"
    )


def top_interaction_matrix(strength: DataFrame, k: int = 10) -> DataFrame:
    """The strength sub-matrix of the k features with the largest total strength."""
    totals = strength.groupBy("feature_a").agg(F.sum("strength").alias("_t"))
    top = totals.orderBy(F.desc("_t"), F.asc("feature_a")).limit(k).select(F.col("feature_a").alias("f"))
    top = F.broadcast(top)
    return (
        strength.join(top, strength.feature_a == top.f, "left_semi")
        .join(top, strength.feature_b == top.f, "left_semi")
        .select("feature_a", "feature_b", "strength")
    )


def lot_errors(predicted: DataFrame) -> DataFrame:
    """Actual and predicted rate with absolute and squared error per lot."""
    e = F.col("defect_rate") - F.col("predicted_defect_rate")
    return predicted.select(
        LOT,
        F.col("defect_rate").alias("actual_defect_rate"),
        "predicted_defect_rate",
        F.abs(e).alias("absolute_error"),
        (e * e).alias("squared_error"),
    )


def error_metrics(predicted: DataFrame, group: str | None = None, constant_target: str = "null") -> DataFrame:
    """n_lots, mae, rmse, r2 over all rows or per ``group``; one partial-aggregated pass."""
    aggs = metrics.error_aggs("defect_rate", "predicted_defect_rate")
    agg = predicted.groupBy(group).agg(*aggs) if group else predicted.agg(*aggs)
    keys = [group] if group else []
    return agg.select(*keys, "n_lots", *metrics.finish(constant_target))


def gain_importance(nodes: DataFrame) -> DataFrame:
    """Per model and split feature, the mean split gain, ranked within the model."""
    agg = (
        nodes.where(F.col("feature").isNotNull())
        .groupBy("model_id", "feature")
        .agg(F.avg("gain").alias("importance"))
    )
    w = Window.partitionBy("model_id").orderBy(F.desc("importance"), F.asc("feature"))
    return agg.withColumn("rank", F.row_number().over(w).cast("int"))


def round_curve(staged: DataFrame, model_id: str, patience: int = 50) -> DataFrame:
    """rmse per number of trees, the best round so far and the early-stopping point."""
    rmse = staged.select(
        F.lit(model_id).alias("model_id"), "rounds", F.sqrt(F.col("sse") / F.col("n")).alias("rmse")
    )
    upto = Window.partitionBy("model_id").orderBy("rounds").rowsBetween(Window.unboundedPreceding, 0)
    best = rmse.withColumn("best_round", F.min(F.struct("rmse", "rounds")).over(upto)["rounds"])
    hit = F.col("rounds") - F.col("best_round") == patience
    first_hit = F.min(F.when(hit, F.col("rounds"))).over(Window.partitionBy("model_id"))
    return best.withColumn("stop", F.coalesce(F.col("rounds") == first_hit, F.lit(False))).select(
        "model_id", "rounds", "rmse", "best_round", "stop"
    )
