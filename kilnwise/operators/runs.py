"""Per-run statistics of the clean readings.

Every operator here is one ``groupBy(run_no)`` with partial aggregation, so
each task first reduces its readings to one row per run; the holding run's
many readings collapse map-side and never crowd one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kilnwise.schemas import FURNACE_ZONES, OPTIONAL_CHANNELS, REQUIRED_CHANNELS

RUN = "run_no"


def _std0(c: str) -> Column:
    # Sample standard deviation; one value (or none) gives 0.
    return F.coalesce(F.stddev_samp(c), F.lit(0.0))


def _to_second(ts: Column) -> Column:
    """A time without its fraction of a second; it never passes through a time zone."""
    return ts - F.make_dt_interval(secs=F.extract(F.lit("SECOND"), ts) % 1)


def run_stat_aggs(
    required: Sequence[str] = REQUIRED_CHANNELS, optional: Sequence[str] = OPTIONAL_CHANNELS
) -> list[Column]:
    aggs: list[Column] = []
    for c in required:
        aggs += [
            F.avg(c).alias(f"{c}_mean"),
            _std0(c).alias(f"{c}_std"),
            F.max(c).alias(f"{c}_max"),
            F.min(c).alias(f"{c}_min"),
        ]
    for c in optional:
        aggs += [F.avg(c).alias(f"{c}_mean"), _std0(c).alias(f"{c}_std")]
    aggs.append(_to_second(F.max("ts")).alias("last_ts"))
    return aggs


def run_stat_columns(
    required: Sequence[str] = REQUIRED_CHANNELS, optional: Sequence[str] = OPTIONAL_CHANNELS
) -> list[Column]:
    cols: list[Column] = [F.col(RUN)]
    for c in required:
        cols += [
            F.col(f"{c}_mean"),
            F.col(f"{c}_std"),
            F.col(f"{c}_max"),
            F.col(f"{c}_min"),
            (F.col(f"{c}_max") - F.col(f"{c}_min")).alias(f"{c}_range"),
        ]
    for c in optional:
        cols += [F.col(f"{c}_mean"), F.col(f"{c}_std")]
    cols.append(F.col("last_ts"))
    return cols


def run_statistics(
    clean: DataFrame,
    required: Sequence[str] = REQUIRED_CHANNELS,
    optional: Sequence[str] = OPTIONAL_CHANNELS,
) -> DataFrame:
    """One row per run: mean, std, max, min, range of each required channel,
    mean and std of each optional one (over its non-NULL values), last_ts."""
    optional = [c for c in optional if c in clean.columns]
    return clean.groupBy(RUN).agg(*run_stat_aggs(required, optional)).select(
        *run_stat_columns(required, optional)
    )


def run_partials(clean: DataFrame, channels: Sequence[str] = (*REQUIRED_CHANNELS, *OPTIONAL_CHANNELS)) -> DataFrame:
    """What a part of the readings adds to each run's statistics; ``merge_partials`` joins the parts."""
    aggs = [F.max("ts").alias("last_ts")]
    for c in channels:
        spread = F.var_pop(c) * F.count(c)
        aggs += [F.count(c).alias(f"{c}_n"), F.avg(c).alias(f"{c}_mean"), spread.alias(f"{c}_spread"), F.max(c).alias(f"{c}_max"), F.min(c).alias(f"{c}_min")]
    return clean.groupBy(RUN).agg(*aggs)


def merge_partials(
    partials: DataFrame, required: Sequence[str] = REQUIRED_CHANNELS, optional: Sequence[str] = OPTIONAL_CHANNELS
) -> DataFrame:
    """``run_statistics`` of all readings whose ``run_partials`` are given.

    Squared deviations are moved to the run's overall mean first, which loses no precision.
    """
    run, aggs, means = Window.partitionBy(RUN), [_to_second(F.max("last_ts")).alias("last_ts")], []
    for c in (*required, *optional):
        n, mean, overall = F.col(f"{c}_n"), F.col(f"{c}_mean"), F.col(f"{c}_overall")
        means.append(F.try_divide(F.sum(n * mean).over(run), F.sum(n).over(run)).alias(f"{c}_overall"))
        variance = F.try_divide(F.sum(F.col(f"{c}_spread") + n * (mean - overall) * (mean - overall)), F.sum(n) - 1)
        aggs += [F.max(overall).alias(f"{c}_mean"), F.coalesce(F.sqrt(variance), F.lit(0.0)).alias(f"{c}_std")]
        aggs += [F.max(f"{c}_max").alias(f"{c}_max"), F.min(f"{c}_min").alias(f"{c}_min")]
    return partials.select("*", *means).groupBy(RUN).agg(*aggs).select(*run_stat_columns(required, optional))


def run_last_reading(clean: DataFrame) -> DataFrame:
    """Latest reading time per run, cut (not rounded) to the second."""
    return clean.groupBy(RUN).agg(
        _to_second(F.max("ts")).alias("last_ts")
    )


def run_cadence(clean: DataFrame) -> DataFrame:
    """First and last time, reading count, duration and mean interval per run."""
    agg = clean.groupBy(RUN).agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count(F.lit(1)).alias("record_count"),
    )
    gap = F.col("last_ts") - F.col("first_ts")
    secs = sum((F.extract(F.lit(unit), gap) * n for unit, n in (("DAY", 86_400), ("HOUR", 3_600), ("MINUTE", 60), ("SECOND", 1))), F.lit(0)).cast("double")
    return agg.select(
        RUN,
        "first_ts",
        "last_ts",
        "record_count",
        (secs / 60.0).alias("duration_minutes"),
        F.when(F.col("record_count") > 1, secs / (F.col("record_count") - 1)).alias(
            "avg_interval_seconds"
        ),
    )


def run_channel_cv(
    stats: DataFrame,
    channels: Sequence[str] = (*REQUIRED_CHANNELS, *OPTIONAL_CHANNELS),
) -> DataFrame:
    """Long table (run_no, channel, cv = std / mean); NULL for a NULL or zero mean."""
    pairs = ", ".join(
        f"'{c}', try_divide({c}_std, nullif({c}_mean, 0D))" for c in channels
    )
    return stats.selectExpr(RUN, f"stack({len(channels)}, {pairs}) as (channel, cv)")


def run_exceedance(
    clean: DataFrame, threshold: float = 850.0, zones: Sequence[str] = FURNACE_ZONES
) -> DataFrame:
    """Per run and furnace zone, the share of readings strictly above ``threshold``."""
    aggs = [
        F.avg((F.col(z) > F.lit(threshold)).cast("double")).alias(z) for z in zones
    ]
    wide = clean.groupBy(RUN).agg(*aggs)
    pairs = ", ".join(f"'{z}', {z}" for z in zones)
    return wide.selectExpr(RUN, f"stack({len(zones)}, {pairs}) as (channel, gt850_ratio)")
