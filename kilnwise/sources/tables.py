"""Declared-schema scans of the line's tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from kilnwise.schemas import TABLE_SCHEMAS
from kilnwise.sources.workspace import shared_dir


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one table of ``data_dir`` with its declared schema.

    Parquet keeps column pruning and filter pushdown; the declared schema
    makes a type drift in the export an error rather than a silent cast.
    Only declared columns that the files really have are scanned (their
    names come from the Parquet footer), so an absent column stays absent
    instead of turning into NULLs, and a missing required channel can be
    reported as an error. Jobs checkpoint what they derive, so the shared
    folder is set up here if the session has none yet.
    """
    shared_dir(spark)
    path = table_path(data_dir, name)
    present = set(spark.read.parquet(path).columns)
    fields = [f for f in TABLE_SCHEMAS[name].fields if f.name in present]
    return spark.read.schema(T.StructType(fields)).parquet(path)


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "furnace_readings")


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "run_labels")


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "lot_requests")


def sensor_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "sensor_tags")


def trained_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "trained_models")


def tree_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "tree_nodes")
