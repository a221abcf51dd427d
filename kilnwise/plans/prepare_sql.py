"""Expected-result SQL of the prepare stage, as plain DuckDB-dialect statements.

Each constant states what a prepare job returns over views named like the
line's tables (``furnace_readings``, ``run_labels``, ``sensor_tags``). The
tests run them in DuckDB and compare with the Spark jobs.
"""

from __future__ import annotations

from kilnwise.schemas import (
    CONTROLLER_CHANNELS,
    FURNACE_ZONES,
    OPTIONAL_CHANNELS,
    REQUIRED_CHANNELS,
    feature_names,
)

_TEXT = r"regexp_replace(tag_min, '^\s+|\s+$', '', 'g')"
_SHAPE = r"\d{1,2} \d{1,2}:\d{2}(:\d{2}(\.\d{1,6})?)?$"
_TS = (
    f"CASE WHEN regexp_matches({_TEXT}, '^\\d{{4}}-\\d{{1,2}}-{_SHAPE}') "
    f"OR regexp_matches({_TEXT}, '^\\d{{4}}\\.\\d{{1,2}}\\.{_SHAPE}') "
    f"THEN try_strptime(replace(split_part({_TEXT}, ' ', 1), '.', '-') || ' ' || split_part({_TEXT}, ' ', 2), "
    "['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M']) END"
)
_MISSING = " OR ".join(f"{c} IS NULL OR isnan({c})" for c in REQUIRED_CHANNELS)
_ALL = REQUIRED_CHANNELS + OPTIONAL_CHANNELS


def _nn(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}"


PARSE_READING_TIMES = f"""
SELECT run_no, tag_min, ts FROM (SELECT run_no, tag_min, {_TS} AS ts FROM furnace_readings)
WHERE ts IS NOT NULL
"""

INGEST_READINGS = f"""
SELECT run_no, ts, {", ".join(_nn(c) for c in _ALL)}, logged_at
FROM (SELECT *, {_TS} AS ts FROM furnace_readings)
WHERE run_no IS NOT NULL AND ts IS NOT NULL AND NOT ({_MISSING})
"""

REJECTED_READINGS = f"""
SELECT run_no, tag_min, {", ".join(_ALL + CONTROLLER_CHANNELS)}, logged_at, reason FROM (
  SELECT *, CASE WHEN run_no IS NULL THEN 'missing run'
                 WHEN ({_TS}) IS NULL THEN 'bad time'
                 WHEN {_MISSING} THEN 'missing channel' END AS reason
  FROM furnace_readings)
WHERE reason IS NOT NULL
"""

SELECT_CHANNELS = f"SELECT run_no, tag_min, {', '.join(_ALL)} FROM furnace_readings"

DROP_INCOMPLETE_READINGS = f"""
SELECT run_no, tag_min, {", ".join(REQUIRED_CHANNELS)}, {", ".join(_nn(c) for c in OPTIONAL_CHANNELS)}
FROM furnace_readings
WHERE run_no IS NOT NULL AND tag_min IS NOT NULL AND NOT ({_MISSING})
"""

SANITIZE_TAG_NAMES = """
SELECT tag_label, replace(replace(replace(replace(replace(tag_label, ' ', '_'), '/', '_'), '.', ''), '(', ''), ')', '') AS column_name
FROM sensor_tags
"""


def _run_stat_select() -> str:
    parts = []
    for c in REQUIRED_CHANNELS:
        parts += [
            f"avg({c}) AS {c}_mean",
            f"coalesce(stddev_samp({c}), 0) AS {c}_std",
            f"max({c}) AS {c}_max",
            f"min({c}) AS {c}_min",
            f"max({c}) - min({c}) AS {c}_range",
        ]
    for c in OPTIONAL_CHANNELS:
        parts += [f"avg({c}) AS {c}_mean", f"coalesce(stddev_samp({c}), 0) AS {c}_std"]
    return ", ".join(parts)


RUN_STATISTICS = f"""
WITH clean AS ({INGEST_READINGS})
SELECT run_no, {_run_stat_select()}, date_trunc('second', max(ts)) AS last_ts
FROM clean GROUP BY run_no
"""

RUN_LAST_READING = f"""
WITH clean AS ({INGEST_READINGS})
SELECT run_no, date_trunc('second', max(ts)) AS last_ts FROM clean GROUP BY run_no
"""

RUN_CADENCE = f"""
WITH clean AS ({INGEST_READINGS})
SELECT run_no, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS record_count,
       (epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6 / 60 AS duration_minutes,
       CASE WHEN count(*) > 1 THEN (epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6 / (count(*) - 1) END
         AS avg_interval_seconds
FROM clean GROUP BY run_no
"""

RUN_CHANNEL_CV = f"""
WITH stats AS ({RUN_STATISTICS})
{" UNION ALL ".join(
    f"SELECT run_no, '{c}' AS channel, CASE WHEN {c}_mean IS NULL OR {c}_mean = 0 THEN NULL ELSE {c}_std / {c}_mean END AS cv FROM stats"
    for c in _ALL)}
"""

RUN_EXCEEDANCE = f"""
WITH clean AS ({INGEST_READINGS})
{" UNION ALL ".join(
    f"SELECT run_no, '{z}' AS channel, avg(CASE WHEN {z} > 850 THEN 1.0 ELSE 0.0 END) AS gt850_ratio FROM clean GROUP BY run_no"
    for z in FURNACE_ZONES)}
"""

_STAT_COLS = ", ".join(f"s.{f}" for f in feature_names())

JOIN_RUN_LABELS = f"""
WITH stats AS ({RUN_STATISTICS})
SELECT s.run_no, l.lot_no, l.work_date, l.good_qty, l.defect_qty, l.total_qty, {_STAT_COLS}, s.last_ts
FROM stats s JOIN run_labels l ON s.run_no = l.run_no
"""

LOT_WEIGHTS = f"""
WITH j AS ({JOIN_RUN_LABELS}),
     r AS (SELECT *, CASE WHEN total_qty = 0 THEN NULL ELSE total_qty END AS usable FROM j WHERE lot_no IS NOT NULL),
     m AS (SELECT lot_no, median(usable) AS med FROM r GROUP BY lot_no)
SELECT r.*, coalesce(r.usable, m.med, 1.0) AS weight FROM r JOIN m USING (lot_no)
"""

_WEIGHTED = ", ".join(
    f"coalesce(sum(weight * {f}) / sum(weight), 0) AS {f}" for f in feature_names()
)

LOT_WEIGHTS_REPORT = f"WITH w AS ({LOT_WEIGHTS}) SELECT lot_no, run_no, total_qty, weight FROM w"

LOT_WEIGHTED_FEATURES = f"WITH w AS ({LOT_WEIGHTS}) SELECT lot_no, {_WEIGHTED} FROM w GROUP BY lot_no"

_RATE = """coalesce(sum(good_qty), 0) AS good_qty, coalesce(sum(defect_qty), 0) AS defect_qty,
  coalesce(sum(total_qty), 0) AS total_qty,
  CASE WHEN coalesce(sum(total_qty), 0) = 0 THEN 0 ELSE coalesce(sum(defect_qty), 0) / sum(total_qty) END AS defect_rate,
  min(work_date) AS work_date, max(last_ts) AS last_ts"""

LOT_DEFECT_RATES = f"WITH w AS ({LOT_WEIGHTS}) SELECT lot_no, {_RATE} FROM w GROUP BY lot_no"

BUILD_LOT_DATASET = f"""
WITH w AS ({LOT_WEIGHTS}),
     a AS (SELECT lot_no, {_RATE}, {_WEIGHTED} FROM w GROUP BY lot_no)
SELECT lot_no, work_date, last_ts, good_qty, defect_qty, total_qty, defect_rate,
       {", ".join(feature_names())}
FROM a
"""

ZONE_DIFFERENCES = f"""
WITH lots AS ({BUILD_LOT_DATASET})
SELECT lot_no,
  dryer_temp_1_zone_mean - dryer_temp_2_zone_mean AS dryer_temp_mean_diff,
  quench_temp_1_zone_mean - quench_temp_4_zone_mean AS quench_temp_1_4_mean_diff,
  quench_temp_2_zone_mean - quench_temp_3_zone_mean AS quench_temp_inner_diff,
  (quench_temp_4_zone_mean - quench_temp_1_zone_mean) / 3 AS quench_temp_gradient_mean,
  salt_temp_1_zone_mean - salt_temp_2_zone_mean AS salt_temp_mean_diff
FROM lots
"""

FORMAT_LOT_TABLE = f"""
WITH lots AS ({BUILD_LOT_DATASET})
SELECT lot_no, strftime(work_date, '%Y-%m-%d') AS work_date, strftime(last_ts, '%Y-%m-%d %H:%M:%S') AS last_ts,
       good_qty, defect_qty, total_qty, defect_rate, {", ".join(feature_names())}
FROM lots
"""

INGEST_LABELS = """
SELECT run_no, lot_no, work_date, good_qty, defect_qty, total_qty, remark,
       CASE WHEN total_qty = 0 THEN NULL ELSE defect_qty / total_qty END AS row_defect_rate
FROM run_labels
"""

DEFECT_RATE_STRATA = f"""
WITH lots AS ({BUILD_LOT_DATASET}),
     q AS (SELECT count(DISTINCT defect_rate) AS d,
                  quantile_cont(defect_rate, [0.0, 0.25, 0.5, 0.75, 1.0]) AS e FROM lots),
     edges AS (SELECT d, list_sort(list_distinct(e)) AS m FROM q)
SELECT lot_no, defect_rate,
       CASE WHEN d < 4 THEN 0
            ELSE CAST(list_count(list_filter(m[2:len(m) - 1], lambda x: x < defect_rate)) AS INTEGER) END AS stratum
FROM lots, edges
"""

_FEATS = feature_names()

ORDERED_RUN_READINGS = f"""
WITH clean AS ({INGEST_READINGS})
SELECT run_no, CAST(row_number() OVER (PARTITION BY run_no ORDER BY ts, logged_at,
         {", ".join(f"{c} NULLS FIRST" for c in _ALL)}) AS INTEGER) AS seq,
       ts, {", ".join(_ALL)}, logged_at
FROM clean
"""

FEATURE_COLUMNS = "SELECT * FROM (VALUES " + ", ".join(
    f"('{f}', {i + 1})" for i, f in enumerate(_FEATS)
) + ") AS t(feature, position)"

SCALE_TARGET = f"""
WITH lots AS ({BUILD_LOT_DATASET})
SELECT lot_no, defect_rate, defect_rate * 100000 AS scaled_target, defect_rate * 100000 / 100000 AS restored FROM lots
"""

FEATURE_RANGES = f"""
WITH lots AS ({BUILD_LOT_DATASET})
{" UNION ALL ".join(f"SELECT '{f}' AS feature, min({f}) AS lo, max({f}) AS hi FROM lots" for f in _FEATS)}
"""

MEDIAN_PROFILE = f"""
WITH lots AS ({BUILD_LOT_DATASET})
{" UNION ALL ".join(f"SELECT '{f}' AS feature, median({f}) AS median FROM lots" for f in _FEATS)}
"""
