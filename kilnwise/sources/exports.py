"""Headed CSV files: the plant's exports as input, and the lot table as output.

Columns are found by their header, cleaned by the same rule as channel names, so their order
doesn't matter. Types are the declared ones, never inferred. Fields may hold commas, doubled
quotes and line breaks when quoted. An empty field is missing; a quoted empty field is an
empty text.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kilnwise.functions.names import clean_name

BYTE_ORDER_MARK = "\ufeff"
CSV = {"header": True, "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}

# Spark reads a quoted empty field as missing unless it has a name of its own.
_EMPTY_TEXT = "\x01empty\x01"


def read_export(spark: SparkSession, path: str, declared: T.StructType, optional: Collection[str] = (), line_breaks: bool = False) -> DataFrame:
    """The declared columns of one delivery of CSV files (a file or a folder).

    Columns that are not declared are left out, absent ``optional`` ones stay absent, and any other
    absent column is an error, as is a file whose header differs from the first one's. Deliveries with
    other headers are read on their own. A number or date that can't be read is missing. Only files
    with ``line_breaks`` inside fields need to be read as a whole by one task; others are split.
    """
    reader = spark.read.options(**CSV, multiLine=line_breaks)
    headers = reader.csv(path).columns
    names = [clean_name(h.removeprefix(BYTE_ORDER_MARK)) for h in headers]
    repeated = sorted({n for n in names if names.count(n) > 1})
    missing = [f.name for f in declared.fields if f.name not in names and f.name not in optional]
    if repeated or missing:
        raise ValueError(f"{path}: missing columns {missing}, repeated columns {repeated}")
    known = {f.name: f.dataType for f in declared.fields}
    schema = T.StructType([T.StructField(h, known.get(n, T.StringType())) for h, n in zip(headers, names, strict=True)])
    rows = reader.options(enforceSchema=False, emptyValue=_EMPTY_TEXT).schema(schema).csv(path).toDF(*names)

    def value(field: T.StructField):
        text = isinstance(field.dataType, T.StringType)
        return F.when(F.col(field.name) != _EMPTY_TEXT, F.col(field.name)).when(F.col(field.name).isNotNull(), "").alias(field.name) if text else F.col(field.name)

    return rows.select(*(value(f) for f in declared.fields if f.name in names))


def write_csv(df: DataFrame, path: str, by: str | None = None) -> None:
    """Headed UTF-8 files that begin with a byte-order mark, in a folder per value of ``by`` if given."""
    first = next(c for c in df.columns if c != by)
    marked = df.withColumnRenamed(first, BYTE_ORDER_MARK + first)
    writer = marked.write.mode("overwrite").options(**CSV, timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS")
    (writer.partitionBy(by) if by else writer).csv(path)
