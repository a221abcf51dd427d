"""Jobs over the lot table's features: lists, scaling, ranges, medians, strata, splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kilnwise.operators import features as FT
from kilnwise.operators import lots as L
from kilnwise.operators import split as SP
from kilnwise.plans.prepare import build_lot_dataset, lot_table
from kilnwise.sources import tables


def feature_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model's feature list, from the names of the channels that the readings have."""
    return FT.feature_columns(spark, L.lot_columns(tables.readings(spark, data_dir).columns))


def scale_target(spark: SparkSession, data_dir: str, factor: float = 1e5) -> DataFrame:
    return FT.scale_target(build_lot_dataset(spark, data_dir), factor)


def feature_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    return FT.feature_ranges(build_lot_dataset(spark, data_dir))


def median_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return FT.median_profile(build_lot_dataset(spark, data_dir))


def approx_median_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return FT.approx_median_profile(build_lot_dataset(spark, data_dir))


def defect_rate_strata(spark: SparkSession, data_dir: str) -> DataFrame:
    return SP.defect_rate_strata(lot_table(spark, data_dir))


def approx_defect_rate_strata(spark: SparkSession, data_dir: str) -> DataFrame:
    return SP.defect_rate_strata(lot_table(spark, data_dir), approximate=True)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return SP.stratified_split(lot_table(spark, data_dir), seed=42)


def bounded_lot_sample(spark: SparkSession, data_dir: str, n: int = 2000) -> DataFrame:
    return SP.bounded_sample(build_lot_dataset(spark, data_dir), n, seed=42)
