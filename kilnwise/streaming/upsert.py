"""Incremental maintenance of the lot table.

A batch of new readings is reduced to what it adds to each run's statistics, and
only that is stored, with the batch's label rows, under the batch id. Every lot that
owns a touched run (or got a new label row) is then rebuilt from these run-level rows;
no batch reads earlier readings again. Readers take each lot's latest row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kilnwise.operators import lots as L
from kilnwise.operators import readings as R
from kilnwise.operators import runs as RS
from kilnwise.schemas import FURNACE_READINGS, RUN_LABELS
from kilnwise.sources.workspace import shared_dir
from kilnwise.streaming.batches import latest_rows, read_batches, write_batch


def _no_readings(spark: SparkSession) -> DataFrame:
    return R.ingest(spark.createDataFrame([], FURNACE_READINGS))


def apply_batch(spark: SparkSession, state_dir: str, batch_id: int, readings: DataFrame, labels: DataFrame) -> None:
    """Store one batch and upsert every lot it touches; replaying a batch id changes nothing."""
    shared_dir(spark)
    write_batch(RS.run_partials(R.ingest(readings)), f"{state_dir}/runs", batch_id)
    write_batch(labels.select(*RUN_LABELS.fieldNames()), f"{state_dir}/labels", batch_id)
    partials = read_batches(spark, f"{state_dir}/runs", RS.run_partials(_no_readings(spark)).schema).where(F.col("batch") <= batch_id)
    known = read_batches(spark, f"{state_dir}/labels", RUN_LABELS).where(F.col("batch") <= batch_id)

    is_new = F.col("batch") == batch_id
    touched_runs = partials.where(is_new).select("run_no").distinct()
    touched_lots = (
        known.join(touched_runs, "run_no", "left_semi").select("lot_no").union(known.where(is_new).select("lot_no"))
        .where(F.col("lot_no").isNotNull()).distinct().checkpoint()
    )
    lot_labels = known.join(touched_lots, "lot_no", "left_semi")
    lot_runs = partials.join(lot_labels.select("run_no").distinct(), "run_no", "left_semi")
    write_batch(L.build_lot_dataset(RS.merge_partials(lot_runs), lot_labels), f"{state_dir}/lots", batch_id)


def read_lot_table(spark: SparkSession, state_dir: str) -> DataFrame:
    none = RS.run_statistics(_no_readings(spark))
    schema = L.build_lot_dataset(none, spark.createDataFrame([], RUN_LABELS)).schema
    return latest_rows(read_batches(spark, f"{state_dir}/lots", schema), L.LOT)
