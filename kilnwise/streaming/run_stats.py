"""Per-run statistics kept current while readings stream in.

A streaming aggregation keeps, per run, the mergeable partial state of
every statistic (count, mean, second moment, extremes) in the state store,
which is checkpointed and restored on restart. There is no watermark: a
late reading updates its run whenever it arrives, so no run is ever closed.
Each micro-batch writes the runs it changed (update mode) under its batch id;
the output table holds each run as its latest batch left it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from kilnwise.operators import readings as R
from kilnwise.operators import runs as RS
from kilnwise.schemas import FURNACE_READINGS, OPTIONAL_CHANNELS, REQUIRED_CHANNELS
from kilnwise.streaming.batches import latest_rows, read_batches, write_batch


def start_run_statistics(
    spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str, max_files_per_trigger: int = 1
) -> StreamingQuery:
    stream = (
        spark.readStream.schema(FURNACE_READINGS)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(landing_dir)
    )
    clean = R.ingest(stream)
    agg = clean.groupBy(RS.RUN).agg(*RS.run_stat_aggs(REQUIRED_CHANNELS, OPTIONAL_CHANNELS))

    def merge(batch: DataFrame, batch_id: int) -> None:
        updates = batch.select(*RS.run_stat_columns(REQUIRED_CHANNELS, OPTIONAL_CHANNELS))
        write_batch(updates, out_dir, batch_id)

    return (
        agg.writeStream.outputMode("update")
        .foreachBatch(merge)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def read_run_statistics(spark: SparkSession, out_dir: str) -> DataFrame:
    schema = RS.run_statistics(R.ingest(spark.createDataFrame([], FURNACE_READINGS))).schema
    return latest_rows(read_batches(spark, out_dir, schema), RS.RUN)
