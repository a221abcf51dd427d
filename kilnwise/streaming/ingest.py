"""Continuous ingestion of historian files with quarantine, exactly once.

The file source records which files each micro-batch read in its
checkpoint. ``foreachBatch`` writes the batch's clean and refused rows to
folders named by the batch id with overwrite, so a batch replayed after a
crash rewrites the same folders instead of appending twice. Late rows are
just rows: nothing is dropped for lateness.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from kilnwise.operators import readings as R
from kilnwise.schemas import FURNACE_READINGS
from kilnwise.streaming.batches import read_batches, write_batch


def write_ingest_batch(batch: DataFrame, batch_id: int, out_dir: str) -> None:
    """Validate one micro-batch and write both outputs under its batch id."""
    raw = batch.select(*[f.name for f in FURNACE_READINGS.fields]).persist()
    write_batch(R.ingest(raw), f"{out_dir}/clean", batch_id)
    write_batch(R.rejected(raw), f"{out_dir}/rejected", batch_id)
    raw.unpersist()


def start_ingest(
    spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str, max_files_per_trigger: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the ingestion stream over Parquet files arriving in ``landing_dir``."""
    stream = (
        spark.readStream.schema(FURNACE_READINGS)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(landing_dir)
    )
    writer = stream.writeStream.foreachBatch(lambda df, bid: write_ingest_batch(df, bid, out_dir)).option(
        "checkpointLocation", checkpoint_dir
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_clean(spark: SparkSession, out_dir: str) -> DataFrame:
    clean_schema = R.ingest(spark.createDataFrame([], FURNACE_READINGS)).schema
    return read_batches(spark, f"{out_dir}/clean", clean_schema).drop("batch")


def read_rejected(spark: SparkSession, out_dir: str) -> DataFrame:
    rej_schema = R.rejected(spark.createDataFrame([], FURNACE_READINGS)).schema
    return read_batches(spark, f"{out_dir}/rejected", rej_schema).drop("batch")
