"""From per-run statistics and inspection labels to the per-lot dataset.

The readings are reduced to one row per run *before* the join with labels,
so the join moves run-level rows, not readings. The lot roll-up is a single
``groupBy(lot_no)`` that computes quantities, rate, dates and all weighted
features in one pass with partial aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kilnwise.operators.ordering import exact_group_median
from kilnwise.schemas import OPTIONAL_CHANNELS, REQUIRED_CHANNELS, feature_names

LOT = "lot_no"
LABEL_COLUMNS = ["lot_no", "work_date", "good_qty", "defect_qty", "total_qty"]
QUANTITIES = ["good_qty", "defect_qty", "total_qty"]


def lot_columns(reading_columns: Sequence[str]) -> list[str]:
    """The lot dataset's columns for readings with these columns; no reading is needed to name them."""
    present = [[c for c in channels if c in reading_columns] for channels in (REQUIRED_CHANNELS, OPTIONAL_CHANNELS)]
    return [LOT, "work_date", "last_ts", *QUANTITIES, "defect_rate", *feature_names(*present)]


def label_table(labels: DataFrame) -> DataFrame:
    """The inspection sheet as read, plus the informational per-row defect rate.

    The row rate is NULL when a quantity is NULL or the total is 0; lot rates
    never use it.
    """
    return labels.withColumn(
        "row_defect_rate", F.try_divide(F.col("defect_qty"), F.nullif(F.col("total_qty"), F.lit(0.0)))
    )


def join_run_labels(run_stats: DataFrame, labels: DataFrame) -> DataFrame:
    """Inner equi-join on run_no; repeated labels and runs of two lots fan out.

    Both sides are run-level, far smaller than the readings; AQE picks a
    broadcast when the label side is measured small, a shuffle join otherwise.
    """
    stats_cols = [c for c in run_stats.columns if c != "run_no"]
    lab = labels.where(F.col("run_no").isNotNull()).select("run_no", *LABEL_COLUMNS)
    joined = run_stats.join(lab, "run_no", "inner")
    return joined.select("run_no", *LABEL_COLUMNS, *stats_cols)


def reconcile_runs(readings: DataFrame, labels: DataFrame, valid: Column) -> DataFrame:
    """What became of every furnace run that the raw readings or the inspection sheet name.

    Both inputs are first reduced to one row per run, so the full outer join never sees a reading.
    Counts are 0 where one side lacks the run; ``outcome`` is the first reason that keeps a run from
    a lot, or 'used'. ``valid`` tells which readings ingestion accepts.
    """
    read = readings.where(F.col("run_no").isNotNull()).groupBy("run_no").agg(F.count(F.lit(1)).alias("readings"), F.count_if(valid).alias("valid_readings"))
    # Copies of a label row collapse before the runs' lots are counted.
    sheet = labels.where(F.col("run_no").isNotNull()).groupBy("run_no", LOT).agg(F.count(F.lit(1)).alias("_rows"))
    sheet = sheet.groupBy("run_no").agg(F.sum("_rows").alias("label_rows"), F.count(LOT).alias("lots"))
    counts = ["readings", "valid_readings", "label_rows", "lots"]
    both = read.join(sheet, "run_no", "full_outer").select("run_no", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts))
    missing = dict(zip(counts, ["no readings", "no valid readings", "no label", "no lot"], strict=True))
    outcome = F.coalesce(*(F.when(F.col(c) == 0, reason) for c, reason in missing.items()), F.lit("used"))
    return both.withColumn("outcome", outcome)


def lot_weights(joined: DataFrame) -> DataFrame:
    """Each labelled run's weight within its lot.

    weight = total_qty when neither NULL nor 0; otherwise the exact median of
    the lot's usable totals; 1 when the lot has none. lot_no is compared as
    stored (case and trailing spaces matter).
    """
    rows = joined.where(F.col(LOT).isNotNull()).withColumn(
        "_usable", F.nullif(F.col("total_qty"), F.lit(0.0))
    )
    medians = exact_group_median(rows, [LOT], "_usable", out="_lot_median")
    return rows.join(medians, LOT, "left").withColumn(
        "weight", F.coalesce(F.col("_usable"), F.col("_lot_median"), F.lit(1.0))
    ).drop("_usable", "_lot_median")


def weighted_feature_aggs(features: Sequence[str]) -> list[Column]:
    """Sum of weight * f over rows where f is set, over the sum of all weights; 0 if all unset."""
    w = F.col("weight")
    total_w = F.sum(w)
    return [
        F.coalesce(F.try_divide(F.sum(w * F.col(f)), total_w), F.lit(0.0)).alias(f)
        for f in features
    ]


def rate_aggs() -> list[Column]:
    sums = [F.coalesce(F.sum(q), F.lit(0.0)).alias(q) for q in QUANTITIES]
    return sums + [F.min("work_date").alias("work_date"), F.max("last_ts").alias("last_ts")]


def _with_rate(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "defect_rate",
        F.coalesce(F.try_divide(F.col("defect_qty"), F.nullif(F.col("total_qty"), F.lit(0.0))), F.lit(0.0)),
    )


def lot_weighted_features(weights: DataFrame, features: Sequence[str] | None = None) -> DataFrame:
    """One row per lot: the weight-averaged run statistics (the model features)."""
    features = list(features or feature_names())
    return weights.groupBy(LOT).agg(*weighted_feature_aggs(features))


def lot_defect_rates(joined: DataFrame) -> DataFrame:
    """Summed quantities, ratio-of-sums rate, first work date, last reading per lot."""
    agg = joined.where(F.col(LOT).isNotNull()).groupBy(LOT).agg(*rate_aggs())
    return _with_rate(agg).select(
        LOT, *QUANTITIES, "defect_rate", "work_date", "last_ts"
    )


def build_lot_dataset(
    run_stats: DataFrame,
    labels: DataFrame,
    required: Sequence[str] = REQUIRED_CHANNELS,
    optional: Sequence[str] = OPTIONAL_CHANNELS,
) -> DataFrame:
    """The lot dataset: one row per labelled lot with weighted features and rate.

    The run-level join is checkpointed once: the readings are scanned and
    reduced a single time, and both the weight medians and the roll-up read
    the small run-level table.
    """
    features = feature_names(required, optional)
    joined = join_run_labels(run_stats, labels).checkpoint(eager=True)
    weights = lot_weights(joined)
    agg = weights.groupBy(LOT).agg(*rate_aggs(), *weighted_feature_aggs(features))
    return _with_rate(agg).select(
        LOT, "work_date", "last_ts", *QUANTITIES, "defect_rate", *features
    )


def zone_differences(lots: DataFrame) -> DataFrame:
    """Zone-to-zone differences of the weighted means and the furnace gradient."""
    def m(channel: str) -> Column:
        return F.col(f"{channel}_mean")

    return lots.select(
        LOT,
        (m("dryer_temp_1_zone") - m("dryer_temp_2_zone")).alias("dryer_temp_mean_diff"),
        (m("quench_temp_1_zone") - m("quench_temp_4_zone")).alias("quench_temp_1_4_mean_diff"),
        (m("quench_temp_2_zone") - m("quench_temp_3_zone")).alias("quench_temp_inner_diff"),
        ((m("quench_temp_4_zone") - m("quench_temp_1_zone")) / 3.0).alias("quench_temp_gradient_mean"),
        (m("salt_temp_1_zone") - m("salt_temp_2_zone")).alias("salt_temp_mean_diff"),
    )


def format_lot_table(lots: DataFrame, features: Sequence[str] | None = None) -> DataFrame:
    """Text dates ('YYYY-MM-DD', 'YYYY-MM-DD HH:MM:SS') in the published column order."""
    features = list(features or feature_names())
    return lots.select(
        LOT,
        F.date_format("work_date", "yyyy-MM-dd").alias("work_date"),
        F.col("last_ts").cast("string").alias("last_ts"),
        *QUANTITIES,
        "defect_rate",
        *features,
    )
