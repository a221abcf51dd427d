"""Tables the jobs publish: clean readings, quarantine, the split lot table, reports.

Writes are Parquet under a path the caller names. The lot table is
partitioned by ``split`` so reading one split prunes the other folders; the
clean readings by reading date so day-range jobs prune by day.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SPLIT_ALIASES = {
    "train": "train",
    "training": "train",
    "val": "validation",
    "validation": "validation",
    "test": "test",
}


def canonical_split(name: str) -> str:
    """'train'/'training', 'val'/'validation', 'test', trimmed, any case; else an error."""
    key = name.strip().lower()
    if key not in SPLIT_ALIASES:
        raise ValueError(f"unknown split name: {name!r}")
    return SPLIT_ALIASES[key]


def write_rejected(rejected: DataFrame, path: str) -> None:
    rejected.write.mode("overwrite").parquet(path)


def write_clean_readings(clean: DataFrame, path: str) -> None:
    """Rows are dealt out by reading time first: few files per day, and busy days span several tasks."""
    (
        clean.withColumn("reading_date", F.to_date("ts"))
        .repartitionByRange("reading_date", "ts")
        .write.mode("overwrite")
        .partitionBy("reading_date")
        .parquet(path)
    )


def read_clean_readings(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).drop("reading_date")


def write_lot_table(lots: DataFrame, path: str) -> None:
    """One table partitioned by split; a later write of the same path replaces it."""
    lots.write.mode("overwrite").partitionBy("split").parquet(path)


def read_lot_table(spark: SparkSession, path: str) -> DataFrame:
    df = spark.read.parquet(path)
    cols = [c for c in df.columns if c != "split"] + ["split"]
    return df.select(*cols)


def read_lot_split(spark: SparkSession, path: str, split: str) -> DataFrame:
    """The rows of one split, by name or alias; the folder filter prunes the others.

    Errors on an unknown name, a missing table, or a table without
    ``defect_rate`` or ``lot_no``.
    """
    wanted = canonical_split(split)
    try:
        df = read_lot_table(spark, path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        raise FileNotFoundError(f"no lot table at {path}") from error
    for needed in ("lot_no", "defect_rate"):
        if needed not in df.columns:
            raise ValueError(f"lot table lacks column {needed}")
    return df.where(F.col("split") == F.lit(wanted))


def write_report(df: DataFrame, root: str, model_id: str, name: str, fmt: str = "parquet") -> str:
    """Write one report table under ``root/model_id=<id>/<name>`` and return the path."""
    path = os.path.join(root, f"model_id={model_id}", name)
    writer = df.write.mode("overwrite")
    if fmt == "json":
        writer.json(path)
    elif fmt == "csv":
        writer.option("header", True).csv(path)
    else:
        writer.parquet(path)
    return path
