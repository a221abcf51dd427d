"""Builders of small hand-made inputs with the declared schemas.

All readings and labels built here are made up for the tests; the channel
values only sit near the line's usual magnitudes.
"""

from __future__ import annotations

import datetime as dt

from kilnwise.schemas import FURNACE_READINGS, RUN_LABELS

BASE_READING = {
    "dryer_temp_1_zone": 100.0, "dryer_temp_2_zone": 101.0,
    "quench_temp_1_zone": 860.0, "quench_temp_2_zone": 861.0, "quench_temp_3_zone": 862.0, "quench_temp_4_zone": 863.0,
    "quench_cp": 0.45, "salt_temp_1_zone": 332.0, "salt_temp_2_zone": 333.0,
    "salt_conveyor_temp_1_zone": 280.0, "salt_conveyor_temp_2_zone": 281.0, "washer_temp": 66.0,
}


def reading(run_no, tag_min, **over):
    row = {f.name: None for f in FURNACE_READINGS.fields}
    row.update(BASE_READING)
    row.update(run_no=run_no, tag_min=tag_min, logged_at=dt.datetime(2022, 3, 9, 12, 0))
    row.update(over)
    return tuple(row[f.name] for f in FURNACE_READINGS.fields)


def readings_df(spark, rows):
    return spark.createDataFrame(rows, FURNACE_READINGS)


def label(run_no, lot_no, total, defect=0.0, good=None, work_date=dt.date(2022, 3, 9)):
    return (run_no, lot_no, work_date, good if good is not None else (total or 0.0) - defect, defect, total, None)


def labels_df(spark, rows):
    return spark.createDataFrame(rows, RUN_LABELS)
