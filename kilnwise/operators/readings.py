"""Cleaning of the raw historian export: projection, validation and parsing.

All of it is narrow (no shuffle): each task validates its own rows, so the
cleaning scales with the number of tasks and never moves data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kilnwise.functions.names import clean_name_col
from kilnwise.functions.timeparse import parse_tag_min
from kilnwise.operators.ordering import number_within_groups
from kilnwise.schemas import OPTIONAL_CHANNELS, REQUIRED_CHANNELS, TABLE_SCHEMAS

RUN = "run_no"
TIME_TEXT = "tag_min"

REASON_MISSING_RUN = "missing run"
REASON_BAD_TIME = "bad time"
REASON_MISSING_CHANNEL = "missing channel"


def required_channels_from_tags(tags: DataFrame) -> list[str]:
    """Column names of the channels flagged required in the channel catalog.

    The catalog is a fixed, tiny table (one row per channel), so its names
    are read to the driver to build the projection. Their order is that of the
    declared schema, whatever the order of the catalog.
    """
    rows = (
        tags.where(F.col("required"))
        .select(clean_name_col(F.col("tag_label")).alias("c"))
        .collect()
    )
    named = {r["c"] for r in rows}
    known = [f.name for f in TABLE_SCHEMAS["furnace_readings"].fields if f.name in named]
    return known + sorted(named - set(known))


def select_channels(
    readings: DataFrame,
    required: Sequence[str] = REQUIRED_CHANNELS,
    optional: Sequence[str] = OPTIONAL_CHANNELS,
) -> DataFrame:
    """Keep run, time text, required channels and the optional channels present.

    Raises ``ValueError`` when the run, the time text or a required channel
    column is absent.
    """
    cols = set(readings.columns)
    missing = [c for c in [RUN, TIME_TEXT, *required] if c not in cols]
    if missing:
        raise ValueError(f"readings lack required columns: {missing}")
    present_optional = [c for c in optional if c in cols]
    return readings.select(RUN, TIME_TEXT, *required, *present_optional)


def _nan_to_null(c: str) -> Column:
    return F.nanvl(F.col(c), F.lit(None).cast("double")).alias(c)


def _channel_missing(channels: Sequence[str]) -> Column:
    cond = F.lit(False)
    for c in channels:
        cond = cond | F.col(c).isNull() | F.isnan(F.col(c))
    return cond


def drop_incomplete(
    selected: DataFrame,
    required: Sequence[str] = REQUIRED_CHANNELS,
    optional: Sequence[str] = OPTIONAL_CHANNELS,
) -> DataFrame:
    """Rows with a run, a time text and every required channel; NaN optional -> NULL."""
    present_optional = [c for c in optional if c in selected.columns]
    keep = F.col(RUN).isNotNull() & F.col(TIME_TEXT).isNotNull() & ~_channel_missing(required)
    return selected.where(keep).select(
        RUN, TIME_TEXT, *required, *[_nan_to_null(c) for c in present_optional]
    )


def parse_reading_times(readings: DataFrame) -> DataFrame:
    """run_no, tag_min and parsed ts of every row whose time text is a real time."""
    return (
        readings.select(RUN, TIME_TEXT, parse_tag_min(F.col(TIME_TEXT)).alias("ts"))
        .where(F.col("ts").isNotNull())
    )


def reject_reason(required: Sequence[str] = REQUIRED_CHANNELS) -> Column:
    """The first validation rule a raw reading breaks, NULL for a valid one."""
    return (
        F.when(F.col(RUN).isNull(), F.lit(REASON_MISSING_RUN))
        .when(parse_tag_min(F.col(TIME_TEXT)).isNull(), F.lit(REASON_BAD_TIME))
        .when(_channel_missing(required), F.lit(REASON_MISSING_CHANNEL))
    )


def ingest(
    readings: DataFrame,
    required: Sequence[str] = REQUIRED_CHANNELS,
    optional: Sequence[str] = OPTIONAL_CHANNELS,
) -> DataFrame:
    """The clean, typed readings: valid rows only, NaN channels as NULL.

    A row is valid with a run, a parseable time and every required channel.
    Repeated rows stay repeated; controller outputs are not carried.
    """
    present_optional = [c for c in optional if c in readings.columns]
    ts = parse_tag_min(F.col(TIME_TEXT))
    valid = F.col(RUN).isNotNull() & ts.isNotNull() & ~_channel_missing(required)
    return readings.where(valid).select(
        RUN,
        ts.alias("ts"),
        *[_nan_to_null(c) for c in [*required, *present_optional]],
        "logged_at",
    )


def rejected(readings: DataFrame, required: Sequence[str] = REQUIRED_CHANNELS) -> DataFrame:
    """The quarantine: every refused row, unchanged, with the first reason it fails."""
    return readings.withColumn("reason", reject_reason(required)).where(F.col("reason").isNotNull())


def ordered_run_readings(clean: DataFrame) -> DataFrame:
    """Clean readings numbered 1.. within each run by ts, then logged_at.

    Uses the skew-safe global numbering, since the holding run alone holds
    about a tenth of all readings.
    """
    numbered = number_within_groups(clean, [RUN], ["ts", "logged_at"], out="seq")
    rest = [c for c in clean.columns if c != RUN]
    return numbered.select(RUN, "seq", *rest)
