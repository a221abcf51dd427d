"""Feature lists, target scaling and per-feature profiles of the lot table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kilnwise.functions.names import clean_name
from kilnwise.operators.ordering import exact_group_median
from kilnwise.schemas import NON_FEATURE_COLUMNS, TARGET

LOT = "lot_no"


def feature_list(columns: Sequence[str], exclude: Sequence[str] = NON_FEATURE_COLUMNS) -> list[str]:
    """Every column not on the exclusion list, in table order; absent exclusions are ignored."""
    skip = set(exclude) | {TARGET}
    return [c for c in columns if c not in skip]


def feature_columns(spark: SparkSession, lot_columns: Sequence[str]) -> DataFrame:
    """(feature, position) for the lot table's features, 1-based in table order."""
    feats = feature_list(lot_columns)
    schema = T.StructType([T.StructField("feature", T.StringType()), T.StructField("position", T.IntegerType())])
    return spark.createDataFrame([(f, i + 1) for i, f in enumerate(feats)], schema)


def scale_target(lots: DataFrame, factor: float = 1e5, enabled: bool = True) -> DataFrame:
    """defect_rate times the training factor and back; the factor must be > 0."""
    if enabled and not factor > 0:
        raise ValueError("scale factor must be greater than 0")
    k = float(factor) if enabled else 1.0
    scaled = F.col(TARGET) * F.lit(k)
    return lots.select(LOT, TARGET, scaled.alias("scaled_target"), (scaled / F.lit(k)).alias("restored"))


def _stack(df: DataFrame, names: Sequence[str], value_cols: Sequence[str]) -> DataFrame:
    """Turn one wide row of per-feature aggregates into (feature, value...) rows."""
    width = len(value_cols)
    pairs = ", ".join(
        f"'{n}', " + ", ".join(f"`{n}__{v}`" for v in value_cols) for n in names
    )
    return df.selectExpr(f"stack({len(names)}, {pairs}) as (feature, {', '.join(value_cols)})") if width else df


def feature_ranges(lots: DataFrame, features: Sequence[str] | None = None) -> DataFrame:
    """(feature, lo, hi) over all lots in one partial-aggregated pass; unknown names skipped."""
    feats = [f for f in (features or feature_list(lots.columns)) if f in lots.columns]
    aggs = []
    for f in feats:
        aggs += [F.min(f).alias(f"{f}__lo"), F.max(f).alias(f"{f}__hi")]
    return _stack(lots.agg(*aggs), feats, ["lo", "hi"])


def unpivot_features(lots: DataFrame, features: Sequence[str], keys: Sequence[str] = (LOT,)) -> DataFrame:
    """Long (keys..., feature, value) rows of the given feature columns."""
    return lots.unpivot(list(keys), list(features), "feature", "value")


def median_profile(lots: DataFrame, features: Sequence[str] | None = None) -> DataFrame:
    """Exact per-feature median over all lots (mean of the two middle values when even).

    One global group per feature could hold every lot, so the median uses
    the skew-safe numbering rather than a single-task percentile buffer.
    """
    feats = list(features or feature_list(lots.columns))
    long = unpivot_features(lots, feats)
    return exact_group_median(long, ["feature"], "value", out="median")


def approx_median_profile(lots: DataFrame, features: Sequence[str] | None = None, accuracy: int = 1000) -> DataFrame:
    """Per-feature median from ``percentile_approx``: rank error at most n / accuracy.

    Bounded memory per task whatever the number of lots.
    """
    feats = list(features or feature_list(lots.columns))
    aggs = [F.percentile_approx(f, 0.5, accuracy).alias(f"{f}__median") for f in feats]
    return _stack(lots.agg(*aggs), feats, ["median"])


def tunable_features(tags: DataFrame, lot_columns: Sequence[str]) -> list[tuple[str, str]]:
    """(feature, tag_label) for every tunable channel's mean and std present in the lot table.

    The channel catalog is a fixed 18-row table, read to the driver in its
    stored order. An empty result is an error.
    """
    rows = tags.select("tag_label", "tunable").collect()
    present = set(lot_columns)
    out = []
    for r in rows:
        if not r["tunable"]:
            continue
        c = clean_name(r["tag_label"])
        for stat in ("mean", "std"):
            f = f"{c}_{stat}"
            if f in present:
                out.append((f, r["tag_label"]))
    if not out:
        raise ValueError("no tunable feature is present in the lot table")
    return out


def tunable_features_table(spark: SparkSession, tags: DataFrame, lot_columns: Sequence[str]) -> DataFrame:
    feats = tunable_features(tags, lot_columns)
    schema = T.StructType(
        [
            T.StructField("feature", T.StringType()),
            T.StructField("tag_label", T.StringType()),
            T.StructField("position", T.IntegerType()),
        ]
    )
    return spark.createDataFrame([(f, t, i + 1) for i, (f, t) in enumerate(feats)], schema)
