"""Prepare stage: raw readings and labels to the written, split lot table.

Each public function is a job taking ``(spark, data_dir)``: it scans the
line's tables under ``data_dir`` with declared schemas, runs the operators
and returns the resulting DataFrame. Jobs that publish a table write it
under the session's shared folder and return the table as read back.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kilnwise.functions.names import clean_name, clean_name_col
from kilnwise.operators import lots as L
from kilnwise.operators import readings as R
from kilnwise.operators import runs as RS
from kilnwise.operators.split import stratified_split
from kilnwise.schemas import CONTROLLER_CHANNELS, FURNACE_READINGS, OPTIONAL_CHANNELS, REQUIRED_CHANNELS, RUN_LABELS
from kilnwise.sources import store, tables
from kilnwise.sources.exports import read_export, write_csv
from kilnwise.sources.workspace import new_run_dir


def _required(spark: SparkSession, data_dir: str) -> list[str]:
    return R.required_channels_from_tags(tables.sensor_tags(spark, data_dir))


def sanitize_tag_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channel display names and the column names the cleaning rule makes of them."""
    tags = tables.sensor_tags(spark, data_dir)
    return tags.select("tag_label", clean_name_col(F.col("tag_label")).alias("column_name"))


def select_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = tables.readings(spark, data_dir)
    return R.select_channels(raw, _required(spark, data_dir), OPTIONAL_CHANNELS)


def drop_incomplete_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    required = _required(spark, data_dir)
    selected = R.select_channels(tables.readings(spark, data_dir), required, OPTIONAL_CHANNELS)
    return R.drop_incomplete(selected, required, OPTIONAL_CHANNELS)


def parse_reading_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.parse_reading_times(tables.readings(spark, data_dir))


def clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean readings as a lazy DataFrame (no table written)."""
    return R.ingest(tables.readings(spark, data_dir))


def rejected_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.rejected(tables.readings(spark, data_dir))


def ingest_readings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate the raw export, quarantine refused rows, write the clean table.

    The quarantine keeps every refused row with its reason and is a narrow scan. The clean
    table is dealt out by reading time and partitioned by date, so later jobs prune by day.
    """
    out_dir = out_dir or new_run_dir(spark, "readings")
    raw = tables.readings(spark, data_dir)
    store.write_rejected(R.rejected(raw), os.path.join(out_dir, "rejected"))
    clean_path = os.path.join(out_dir, "clean")
    store.write_clean_readings(R.ingest(raw), clean_path)
    return store.read_clean_readings(spark, clean_path)


def ingest_labels(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The typed label table with the per-row rate, written and read back."""
    out_dir = out_dir or new_run_dir(spark, "labels")
    labels = tables.labels(spark, data_dir)
    renamed = labels.toDF(*[clean_name(c) for c in labels.columns])
    path = os.path.join(out_dir, "labels")
    L.label_table(renamed).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def ordered_run_readings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean readings numbered within each run by time, written sorted by run and time."""
    out_dir = out_dir or new_run_dir(spark, "ordered-readings")
    numbered = R.ordered_run_readings(clean_readings(spark, data_dir))
    path = os.path.join(out_dir, "ordered")
    numbered.sortWithinPartitions("run_no", "seq").write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def run_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    return RS.run_statistics(clean_readings(spark, data_dir))


def run_last_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    return RS.run_last_reading(clean_readings(spark, data_dir))


def run_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    return RS.run_cadence(clean_readings(spark, data_dir))


def run_channel_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    return RS.run_channel_cv(run_statistics(spark, data_dir))


def run_exceedance(spark: SparkSession, data_dir: str) -> DataFrame:
    return RS.run_exceedance(clean_readings(spark, data_dir))


def join_run_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.join_run_labels(run_statistics(spark, data_dir), tables.labels(spark, data_dir))


def reconcile_runs_and_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per furnace run, whether it reaches a lot and, if not, why."""
    return L.reconcile_runs(tables.readings(spark, data_dir), tables.labels(spark, data_dir), R.reject_reason().isNull())


def lot_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.lot_weights(join_run_labels(spark, data_dir).checkpoint()).select(
        "lot_no", "run_no", "total_qty", "weight"
    )


def lot_weighted_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.lot_weighted_features(L.lot_weights(join_run_labels(spark, data_dir).checkpoint()))


def lot_defect_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    last = RS.run_last_reading(clean_readings(spark, data_dir))
    return L.lot_defect_rates(L.join_run_labels(last, tables.labels(spark, data_dir)))


def build_lot_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each lot's weighted process conditions and defect rate."""
    stats = RS.run_statistics(clean_readings(spark, data_dir), REQUIRED_CHANNELS, OPTIONAL_CHANNELS)
    return L.build_lot_dataset(stats, tables.labels(spark, data_dir))


def lot_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lot dataset checkpointed once, for jobs that read it several times."""
    return build_lot_dataset(spark, data_dir).checkpoint(eager=True)


def zone_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.zone_differences(build_lot_dataset(spark, data_dir))


def format_lot_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.format_lot_table(build_lot_dataset(spark, data_dir))


def split_lot_dataset(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """The lot dataset with its stratum and split columns (not written)."""
    return stratified_split(lot_table(spark, data_dir), seed=seed, keep_columns=True)


def prepare_lot_dataset(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole prepare stage: ingest with quarantine, roll up, split, write by split.

    Fails when a required channel column is missing from the readings.
    """
    out_dir = out_dir or new_run_dir(spark, "prepare")
    required = _required(spark, data_dir)
    raw = tables.readings(spark, data_dir)
    R.select_channels(raw, required, OPTIONAL_CHANNELS)
    store.write_rejected(R.rejected(raw, required), os.path.join(out_dir, "rejected"))
    clean = R.ingest(raw, required, OPTIONAL_CHANNELS)
    stats = RS.run_statistics(clean, required, OPTIONAL_CHANNELS)
    lots = L.build_lot_dataset(stats, tables.labels(spark, data_dir), required, OPTIONAL_CHANNELS)
    lots = lots.checkpoint(eager=True)
    split = stratified_split(lots, seed=42, keep_columns=True).drop("stratum")
    path = os.path.join(out_dir, "lots")
    store.write_lot_table(split, path)
    return store.read_lot_table(spark, path)


def prepare_from_exports(spark: SparkSession, readings_path: str, labels_path: str, out_dir: str | None = None) -> DataFrame:
    """The whole prepare stage from headed CSV files; returns the lot dataset.

    Below ``out_dir`` it writes the refused readings with their reason (``rejected``) and the lots as
    CSV files, separately per split (``lots``). A missing required column is an error.
    """
    out_dir = out_dir or new_run_dir(spark, "exports")
    raw = read_export(spark, readings_path, FURNACE_READINGS, optional=[*OPTIONAL_CHANNELS, *CONTROLLER_CHANNELS])
    labels = read_export(spark, labels_path, RUN_LABELS, optional=["remark"], line_breaks=True)
    store.write_rejected(R.rejected(raw), os.path.join(out_dir, "rejected"))
    optional = [c for c in OPTIONAL_CHANNELS if c in raw.columns]
    stats = RS.run_statistics(R.ingest(raw, optional=optional), REQUIRED_CHANNELS, optional)
    lots = L.build_lot_dataset(stats, labels, REQUIRED_CHANNELS, optional).checkpoint(eager=True)
    write_csv(stratified_split(lots, seed=42, keep_columns=True).drop("stratum"), os.path.join(out_dir, "lots"), by="split")
    return lots


def write_lot_splits(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The split lot table as written (partitioned by split) and read back."""
    return prepare_lot_dataset(spark, data_dir, out_dir)


def read_lot_split(spark: SparkSession, data_dir: str, split: str = "validation") -> DataFrame:
    """One split of the stored lot table by name or alias (written first if needed)."""
    store.canonical_split(split)
    out_dir = new_run_dir(spark, "prepare")
    prepare_lot_dataset(spark, data_dir, out_dir)
    return store.read_lot_split(spark, os.path.join(out_dir, "lots"), split)
