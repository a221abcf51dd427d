"""Cleaning, run statistics and the lot roll-up on hand-made cases and against expected-result SQL."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from kilnwise.functions.names import clean_name
from kilnwise.operators import lots as L
from kilnwise.operators import readings as R
from kilnwise.operators import runs as RS
from kilnwise.operators.ordering import exact_group_median, number_within_groups
from kilnwise.plans import prepare as P
from kilnwise.plans import prepare_sql as SQL
from tests.compare import assert_same
from tests.conftest import data_root, duck
from tests.helpers import label, labels_df, reading, readings_df


def test_name_cleaning():
    assert clean_name("a b/c.(d)") == "a_b_cd"
    assert clean_name("washer (temp)") == "washer_temp"
    assert clean_name("quench c.p.") == "quench_cp"
    assert clean_name("dryer 1 zone/op") == "dryer_1_zone_op"


def test_time_parsing(spark):
    texts = ["2022.3.9 12:43", "2022-03-09 12:43:05.250", " 2022-03-09 01:02:03 ", "2022-02-30 08:15:00",
             "24:00:00", "TAG_MIN", "#N/A", "", "nan", "2022.13.01 10:00:00", "2022-03.09 10:00", None]
    df = readings_df(spark, [reading(1, t) for t in texts])
    got = {r["tag_min"]: r["ts"] for r in R.parse_reading_times(df).collect()}
    assert got == {
        "2022.3.9 12:43": dt.datetime(2022, 3, 9, 12, 43),
        "2022-03-09 12:43:05.250": dt.datetime(2022, 3, 9, 12, 43, 5, 250000),
        " 2022-03-09 01:02:03 ": dt.datetime(2022, 3, 9, 1, 2, 3),
    }


def test_reject_reasons_and_counts(spark):
    rows = [
        reading(None, "2022-03-09 12:00:00"),
        reading(1, "junk"),
        reading(1, "2022-03-09 12:00:00", quench_cp=float("nan")),
        reading(1, "2022-03-09 12:00:00", washer_temp=float("nan")),
        reading(1, "2022-03-09 12:00:00"),
        reading(1, "2022-03-09 12:00:00"),
    ]
    df = readings_df(spark, rows)
    reasons = sorted(r["reason"] for r in R.rejected(df).collect())
    assert reasons == ["bad time", "missing channel", "missing run"]
    clean = R.ingest(df).collect()
    assert len(clean) == 3
    assert sum(1 for r in clean if r["washer_temp"] is None) == 1


def test_single_reading_run_and_missing_optional(spark):
    rows = [reading(7, "2022-03-09 12:00:00.900", salt_conveyor_temp_1_zone=None)]
    stats = RS.run_statistics(R.ingest(readings_df(spark, rows))).first()
    assert stats["quench_cp_std"] == 0.0 and stats["quench_cp_range"] == 0.0
    assert stats["salt_conveyor_temp_1_zone_mean"] is None and stats["salt_conveyor_temp_1_zone_std"] == 0.0
    assert stats["last_ts"] == dt.datetime(2022, 3, 9, 12, 0, 0)


def _lots_from(spark, read_rows, label_rows):
    stats = RS.run_statistics(R.ingest(readings_df(spark, read_rows)))
    return L.build_lot_dataset(stats, labels_df(spark, label_rows))


def test_join_fans_out_and_drops_unlabelled(spark):
    reads = [reading(1, "2022-03-09 12:00:00"), reading(2, "2022-03-09 12:00:00")]
    labs = [label(1, "A", 10.0), label(1, "B", 20.0), label(3, "C", 5.0)]
    stats = RS.run_statistics(R.ingest(readings_df(spark, reads)))
    joined = L.join_run_labels(stats, labels_df(spark, labs)).collect()
    assert sorted((r["run_no"], r["lot_no"]) for r in joined) == [(1, "A"), (1, "B")]


def test_weights_fill_gaps_with_lot_median(spark):
    reads = [reading(r, "2022-03-09 12:00:00") for r in (1, 2, 3, 4, 5)]
    labs = [label(1, "A", 10.0), label(2, "A", 0.0), label(3, "A", 30.0), label(4, "Z", 0.0), label(5, "Z", None)]
    stats = RS.run_statistics(R.ingest(readings_df(spark, reads)))
    w = {(r["lot_no"], r["run_no"]): r["weight"] for r in L.lot_weights(L.join_run_labels(stats, labels_df(spark, labs))).collect()}
    assert w == {("A", 1): 10.0, ("A", 2): 20.0, ("A", 3): 30.0, ("Z", 4): 1.0, ("Z", 5): 1.0}
    lots = {r["lot_no"]: r for r in _lots_from(spark, reads, labs).collect()}
    assert lots["Z"]["defect_rate"] == 0.0 and lots["Z"]["total_qty"] == 0.0


def test_weighted_means_and_ratio_of_sums(spark):
    reads = [reading(1, "2022-03-09 12:00:00", quench_cp=100.0, washer_temp=10.0),
             reading(2, "2022-03-09 12:00:00", quench_cp=200.0, washer_temp=None)]
    labs = [label(1, "A", 3.0, defect=0.0), label(2, "A", 1.0, defect=0.0)]
    lot = _lots_from(spark, reads, labs).first()
    assert lot["quench_cp_max"] == pytest.approx(125.0)
    assert lot["washer_temp_mean"] == pytest.approx(7.5)
    labs = [label(1, "B", 10.0, defect=1.0), label(2, "B", 90.0, defect=0.0)]
    assert _lots_from(spark, reads, labs).first()["defect_rate"] == pytest.approx(0.01)


def test_numbering_is_exact_with_a_hot_key(spark):
    rows = [(1, i) for i in range(3000)] + [(k, i) for k in range(2, 40) for i in range(k)]
    df = spark.createDataFrame(rows, "k long, v long").repartition(7)
    got = number_within_groups(df, ["k"], ["v"], out="pos").collect()
    assert all(r["pos"] == r["v"] + 1 for r in got)
    assert len(got) == len(rows)


def test_readings_of_any_four_digit_year_are_numbered_without_python(spark):
    times = ["9999-12-31 23:59:59", "0001-01-01 00:00:00", "2999-01-01 00:00:00", "1600-05-06 07:08:09"]
    numbered = R.ordered_run_readings(R.ingest(readings_df(spark, [reading(1, t) for t in times])))
    assert [r.t for r in numbered.orderBy("seq").select(F.col("ts").cast("string").alias("t")).collect()] == sorted(times)
    assert "Python" not in numbered._jdf.queryExecution().toString() and "InPandas" not in numbered._jdf.queryExecution().toString()


def test_exact_median_per_group(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 5.0), ("a", 3.0), ("b", 4.0), ("b", 2.0), ("c", None)], "k string, v double")
    got = {r["k"]: r["median"] for r in exact_group_median(df, ["k"], "v").collect()}
    assert got == {"a": 3.0, "b": 3.0}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize(
    "job,sql",
    [
        (P.rejected_readings, SQL.REJECTED_READINGS),
        (P.clean_readings, SQL.INGEST_READINGS),
        (P.run_statistics, SQL.RUN_STATISTICS),
        (P.run_cadence, SQL.RUN_CADENCE),
        (P.run_channel_cv, SQL.RUN_CHANNEL_CV),
        (P.run_exceedance, SQL.RUN_EXCEEDANCE),
        (P.lot_weights, SQL.LOT_WEIGHTS_REPORT),
        (P.build_lot_dataset, SQL.BUILD_LOT_DATASET),
        (P.format_lot_table, SQL.FORMAT_LOT_TABLE),
        (P.ordered_run_readings, SQL.ORDERED_RUN_READINGS),
    ],
)
def test_prepare_jobs_match_expected_sql(spark, folder, job, sql):
    d = os.path.join(data_root(), folder)
    assert_same(job(spark, d), duck(d).execute(sql).fetchall())


def test_missing_required_channel_is_an_error(spark, small_dir):
    raw = P.tables.readings(spark, small_dir).drop("quench_cp")
    with pytest.raises(ValueError):
        R.select_channels(raw)


def test_written_lot_table_reads_back_by_split(spark, small_dir, tmp_path):
    lots = P.prepare_lot_dataset(spark, small_dir, str(tmp_path / "prep"))
    from kilnwise.sources import store

    parts = [store.read_lot_split(spark, str(tmp_path / "prep" / "lots"), name) for name in ("Training", " val ", "TEST")]
    ids = [sorted(r["lot_no"] for r in p.select("lot_no").collect()) for p in parts]
    assert sum(len(i) for i in ids) == lots.count()
    assert len(set(ids[0]) | set(ids[1]) | set(ids[2])) == lots.count()
    with pytest.raises(ValueError):
        store.read_lot_split(spark, str(tmp_path / "prep" / "lots"), "holdout")
    assert lots.where(F.col("split").isNull()).count() == 0


def test_run_statistics_plan_prunes_columns_and_stays_in_the_jvm(spark, small_dir):
    plan = P.run_statistics(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan and "MapInPandas" not in plan
    scan = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert scan, plan
    read_schema = scan[0].split("ReadSchema:")[1]
    assert "dryer_1_zone_op" not in read_schema and "run_no" in read_schema
    assert "IsNotNull(run_no)" in scan[0]


def test_scan_keeps_absent_columns_absent(spark, small_dir, tmp_path):
    raw = P.tables.readings(spark, small_dir).drop("quench_cp", "washer_temp")
    raw.write.parquet(str(tmp_path / "furnace_readings.parquet"))
    scanned = P.tables.readings(spark, str(tmp_path))
    assert "quench_cp" not in scanned.columns and "washer_temp" not in scanned.columns
    with pytest.raises(ValueError):
        R.select_channels(scanned)


def test_reading_times_ignore_clock_changes(spark):
    from datetime import datetime

    from kilnwise.operators import lots, runs

    times = [(1, datetime(2022, 3, 13, 1, 30)), (1, datetime(2022, 3, 13, 2, 30, 0, 250_000))]
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for name in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", name)
            clean = spark.createDataFrame(times, "run_no long, ts timestamp_ntz")
            last = runs.run_last_reading(clean)
            assert last.select(F.col("last_ts").cast("string")).first()[0] == "2022-03-13 02:30:00"
            assert abs(runs.run_cadence(clean).first()["duration_minutes"] - 60 - 0.25 / 60) < 1e-9
            columns = {c: F.lit(None).cast("double") for c in [*lots.QUANTITIES, "defect_rate"]}
            table = last.withColumns({"lot_no": F.lit("a"), "work_date": F.lit(None).cast("date")} | columns)
            assert lots.format_lot_table(table.withColumn("f", F.lit(1.0)), ["f"]).first()["last_ts"] == "2022-03-13 02:30:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
