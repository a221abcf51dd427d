"""Tables that grow by one folder of rows per micro-batch.

A batch overwrites its own folder, so replaying it changes nothing and no other
batch is rewritten. Where a later batch brings new values for a key, readers take
the key's latest row.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_batch(rows: DataFrame, root: str, batch_id: int) -> None:
    rows.write.mode("overwrite").parquet(f"{root}/batch={batch_id}")


def read_batches(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """All rows with the number of their ``batch``; no rows before the first batch."""
    schema = T.StructType([*schema.fields, T.StructField("batch", T.LongType())])
    try:
        return spark.read.schema(schema).parquet(root)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def latest_rows(batches: DataFrame, key: str) -> DataFrame:
    """Each key's row from the last batch that wrote one."""
    values = F.struct(*[c for c in batches.columns if c not in (key, "batch")])
    return batches.groupBy(key).agg(F.max_by(values, "batch").alias("_row")).select(key, "_row.*")
