"""Declared schemas and channel lists of the heat-treatment line.

Every table is read with one of these schemas, never an inferred one, so a
file with a changed column type fails loudly instead of silently re-typing
a channel.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Required channels: a reading without any of them is incomplete.
REQUIRED_CHANNELS = [
    "dryer_temp_1_zone",
    "dryer_temp_2_zone",
    "quench_temp_1_zone",
    "quench_temp_2_zone",
    "quench_temp_3_zone",
    "quench_temp_4_zone",
    "quench_cp",
    "salt_temp_1_zone",
    "salt_temp_2_zone",
]

# Optional channels: kept when present, may be missing for whole runs.
OPTIONAL_CHANNELS = [
    "salt_conveyor_temp_1_zone",
    "salt_conveyor_temp_2_zone",
    "washer_temp",
]

# Controller outputs: exported by the historian, not used by lot features.
CONTROLLER_CHANNELS = [
    "dryer_1_zone_op",
    "dryer_2_zone_op",
    "quench_1_zone_op",
    "quench_2_zone_op",
    "quench_3_zone_op",
    "quench_4_zone_op",
]

# Hardening-furnace zones checked against the exceedance threshold.
FURNACE_ZONES = [
    "quench_temp_1_zone",
    "quench_temp_2_zone",
    "quench_temp_3_zone",
    "quench_temp_4_zone",
]

REQUIRED_STATS = ["mean", "std", "max", "min", "range"]
OPTIONAL_STATS = ["mean", "std"]

# Lot-table columns that are keys, dates, quantities or the target, never features.
NON_FEATURE_COLUMNS = [
    "lot_no",
    "work_date",
    "last_ts",
    "good_qty",
    "defect_qty",
    "total_qty",
    "defect_rate",
    "split",
    "stratum",
]

TARGET = "defect_rate"


def feature_names(required=REQUIRED_CHANNELS, optional=OPTIONAL_CHANNELS) -> list[str]:
    """The per-run (and per-lot) feature names in published order."""
    names = [f"{c}_{s}" for c in required for s in REQUIRED_STATS]
    names += [f"{c}_{s}" for c in optional for s in OPTIONAL_STATS]
    return names


def _doubles(names):
    return [T.StructField(n, T.DoubleType()) for n in names]


FURNACE_READINGS = T.StructType(
    [T.StructField("run_no", T.LongType()), T.StructField("tag_min", T.StringType())]
    + _doubles(REQUIRED_CHANNELS + OPTIONAL_CHANNELS + CONTROLLER_CHANNELS)
    + [T.StructField("logged_at", T.TimestampNTZType())]
)

RUN_LABELS = T.StructType(
    [
        T.StructField("run_no", T.LongType()),
        T.StructField("lot_no", T.StringType()),
        T.StructField("work_date", T.DateType()),
        T.StructField("good_qty", T.DoubleType()),
        T.StructField("defect_qty", T.DoubleType()),
        T.StructField("total_qty", T.DoubleType()),
        T.StructField("remark", T.StringType()),
    ]
)

LOT_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("seq", T.IntegerType()),
        T.StructField("lot_no", T.StringType()),
        T.StructField("max_lots", T.IntegerType()),
        T.StructField("requested_at", T.TimestampNTZType()),
    ]
)

SENSOR_TAGS = T.StructType(
    [
        T.StructField("tag_label", T.StringType()),
        T.StructField("channel_group", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("unit", T.StringType()),
        T.StructField("required", T.BooleanType()),
        T.StructField("tunable", T.BooleanType()),
    ]
)

TRAINED_MODELS = T.StructType(
    [
        T.StructField("model_id", T.StringType()),
        T.StructField("trained_at", T.TimestampNTZType()),
        T.StructField("base_score", T.DoubleType()),
        T.StructField("scale_factor", T.DoubleType()),
        T.StructField("n_trees", T.IntegerType()),
        T.StructField("max_depth", T.IntegerType()),
        T.StructField("learning_rate", T.DoubleType()),
        T.StructField("feature_names", T.ArrayType(T.StringType())),
        T.StructField("note", T.StringType()),
    ]
)

TREE_NODES = T.StructType(
    [
        T.StructField("model_id", T.StringType()),
        T.StructField("tree_id", T.IntegerType()),
        T.StructField("node_id", T.IntegerType()),
        T.StructField("feature", T.StringType()),
        T.StructField("threshold", T.DoubleType()),
        T.StructField("left_child", T.IntegerType()),
        T.StructField("right_child", T.IntegerType()),
        T.StructField("missing_left", T.BooleanType()),
        T.StructField("leaf_value", T.DoubleType()),
        T.StructField("cover", T.DoubleType()),
        T.StructField("gain", T.DoubleType()),
    ]
)

TABLE_SCHEMAS = {
    "furnace_readings": FURNACE_READINGS,
    "run_labels": RUN_LABELS,
    "lot_requests": LOT_REQUESTS,
    "sensor_tags": SENSOR_TAGS,
    "trained_models": TRAINED_MODELS,
    "tree_nodes": TREE_NODES,
}
