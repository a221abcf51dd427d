"""Serving recommendation requests as they arrive.

Rows stream in submission order; all rows of a request share its
submission time, so a request is complete once a later submission has been
seen (or when the stream is finished). Every micro-batch stores its rows
under its batch id, answers the requests that became complete and were not
answered before, and records them in the answered ledger under the same
batch id. Requests that name no known lot are reported as errors there. A
replayed batch rewrites the same folders, so no request is answered twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from kilnwise.schemas import LOT_REQUESTS
from kilnwise.sources.workspace import shared_dir
from kilnwise.streaming.batches import read_batches, write_batch

_LEDGER = T.StructType([T.StructField("request_id", T.LongType())])


class RequestServer:
    """Answers complete requests; ``answer`` turns their rows into the answers and the unanswerable requests."""

    def __init__(self, spark: SparkSession, state_dir: str, answer: Callable[[DataFrame], tuple[DataFrame, DataFrame]]):
        shared_dir(spark)
        self.spark = spark
        self.state_dir = state_dir
        self.answer = answer

    def _stored(self, name: str, schema: T.StructType) -> DataFrame:
        return read_batches(self.spark, f"{self.state_dir}/{name}", schema)

    def handle(self, batch: DataFrame, batch_id: int, final: bool = False) -> None:
        write_batch(batch.select(*LOT_REQUESTS.fieldNames()), f"{self.state_dir}/arrived", batch_id)
        answered = self._stored("answered", _LEDGER).where(F.col("batch") < batch_id).select("request_id")
        arrived = self._stored("arrived", LOT_REQUESTS).where(F.col("batch") <= batch_id).drop("batch")
        pending = arrived.join(answered, "request_id", "left_anti")
        if not final:
            latest = arrived.agg(F.max("requested_at").alias("latest"))
            # The latest submission is a single row.
            pending = pending.join(F.broadcast(latest), F.col("requested_at") < F.col("latest")).drop("latest")
        complete = pending.checkpoint()
        answers, errors = self.answer(complete)
        write_batch(answers, f"{self.state_dir}/answers", batch_id)
        write_batch(errors, f"{self.state_dir}/errors", batch_id)
        write_batch(complete.select("request_id").distinct(), f"{self.state_dir}/answered", batch_id)

    def finish(self) -> None:
        """Answer every request still pending once the input has ended."""
        stored = self._stored("arrived", LOT_REQUESTS).select("batch").union(self._stored("answered", _LEDGER).select("batch"))
        last = stored.agg(F.max("batch").alias("last")).first()["last"]
        self.handle(self.spark.createDataFrame([], LOT_REQUESTS), 0 if last is None else last + 1, final=True)

    def answers(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.state_dir}/answers").drop("batch")

    def errors(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.state_dir}/errors").drop("batch")

    def start(self, landing_dir: str, checkpoint_dir: str, max_files_per_trigger: int = 1) -> StreamingQuery:
        stream = (
            self.spark.readStream.schema(LOT_REQUESTS)
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(landing_dir)
        )
        return (
            stream.writeStream.foreachBatch(lambda df, bid: self.handle(df, bid))
            .option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True)
            .start()
        )
