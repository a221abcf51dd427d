"""Whether saved models are complete enough to score with."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_NODE = ["model_id", "tree_id", "node_id"]
# Covers are sums of row counts, so only rounding may separate a split from its children.
COVER_TOLERANCE = 0.001


def _filled(c: str, number: bool = False) -> Column:
    return F.col(c).isNotNull() & ~F.isnan(c) if number else F.col(c).isNotNull()


def check_models(models: DataFrame, nodes: DataFrame, tolerance: float = COVER_TOLERANCE) -> DataFrame:
    """Per saved model: nodes, broken_nodes, missing_trees, cover_errors, usable.

    A node without children is a leaf and needs a value. Any other node is a split; it needs a known
    feature, a threshold, a way for missing values, and two children in its own tree. Parents meet
    their children in one join on the node, however many models are stored. A cover error is a
    complete split whose cover is not the sum of its children's. Usable models have no broken node
    and a root for each of their trees.
    """
    features = models.select("model_id", "n_trees", "feature_names")
    known = nodes.join(features, "model_id")
    leaf = F.col("left_child").isNull() & F.col("right_child").isNull()
    complete = (
        _filled("feature") & _filled("threshold", number=True) & _filled("missing_left") & _filled("left_child") & _filled("right_child")
        & F.coalesce(F.array_contains("feature_names", F.col("feature")), F.lit(False))
    )
    ends = F.explode_outer(F.when(~leaf, F.array("left_child", "right_child"))).alias("_child")
    cover = nodes.groupBy("model_id", "tree_id", F.col("node_id").alias("_child")).agg(F.first("cover").alias("_child_cover"), F.lit(True).alias("_found"))
    sides = known.select(*_NODE, "n_trees", "cover", leaf.alias("_leaf"), complete.alias("_complete"), _filled("leaf_value", number=True).alias("_value"), ends)
    whole = sides.join(cover, ["model_id", "tree_id", "_child"], "left").groupBy(*_NODE, "n_trees", "cover", "_leaf", "_complete", "_value").agg(
        F.count_if("_found").alias("_children"), F.sum("_child_cover").alias("_sum")
    )
    sound = F.when(F.col("_leaf"), F.col("_value")).otherwise(F.col("_complete") & (F.col("_children") == 2))
    off = ~F.col("_leaf") & sound & (F.abs(F.col("cover") - F.col("_sum")) > tolerance)
    root = (F.col("node_id") == 0) & (F.col("tree_id") >= 0) & (F.col("tree_id") < F.col("n_trees"))
    counts = whole.groupBy("model_id").agg(
        F.count(F.lit(1)).alias("nodes"), F.count_if(~sound).alias("broken_nodes"), F.count_if(root).alias("_roots"), F.count_if(off).alias("cover_errors")
    )
    zero = F.lit(0).cast("long")
    filled = models.select("model_id", "n_trees").join(counts, "model_id", "left")
    report = filled.select(
        "model_id", F.coalesce("nodes", zero).alias("nodes"), F.coalesce("broken_nodes", zero).alias("broken_nodes"),
        (F.col("n_trees") - F.coalesce("_roots", zero)).alias("missing_trees"), F.coalesce("cover_errors", zero).alias("cover_errors"),
    )
    return report.withColumn("usable", (F.col("broken_nodes") == 0) & (F.col("missing_trees") == 0))
