"""CSV exports: odd fields, byte-order marks, headers in any order. All rows are made up for the tests."""

from __future__ import annotations

import glob
import os

import pytest

from kilnwise.operators import lots as L
from kilnwise.operators import readings as R
from kilnwise.operators import runs as RS
from kilnwise.plans import prepare
from kilnwise.schemas import FURNACE_READINGS, RUN_LABELS
from kilnwise.sources import exports
from tests.compare import assert_same
from tests.helpers import label, labels_df, reading, readings_df

REMARKS = ['a, "quoted" word', "two\nlines, and\n\nmore", "", None, "  kept  ", "불량 확인", 'ends with "', "\\", "NULL"]


def test_label_sheets_come_back_as_written(spark, tmp_path):
    rows = [(*label(i, lot, 0.1 + i)[:-1], remark) for i, (lot, remark) in enumerate(zip(["A", "a ", " b", None, "", "A", "A", "x,y", "z"], REMARKS, strict=True))]
    sheet = labels_df(spark, [*rows, rows[0], (None,) * 7])
    exports.write_csv(sheet.select(*reversed(sheet.columns)), str(tmp_path / "labels"))
    (first, *_) = sorted(glob.glob(str(tmp_path / "labels" / "*.csv")))
    with open(first, "rb") as f:
        assert f.read(9) == b"\xef\xbb\xbfremark"
    back = exports.read_export(spark, str(tmp_path / "labels"), RUN_LABELS, line_breaks=True)
    assert back.schema == sheet.schema
    assert_same(back, [tuple(r) for r in sheet.collect()], digits=17)


def test_headers_decide_and_missing_columns_are_errors(spark, tmp_path):
    path = tmp_path / "sheet.csv"
    path.write_text("note,total qty,run_no,lot_no,good_qty,defect_qty,work_date\nx,7.5,3,A,7,0.5,2022-03-09\ny,many,4,B,,,\n")
    got = exports.read_export(spark, str(path), RUN_LABELS, optional=["remark"])
    assert got.columns == ["run_no", "lot_no", "work_date", "good_qty", "defect_qty", "total_qty"]
    assert sorted((r.run_no, r.total_qty, r.good_qty) for r in got.collect()) == [(3, 7.5, 7.0), (4, None, None)]
    with pytest.raises(ValueError, match="remark"):
        exports.read_export(spark, str(path), RUN_LABELS)
    path.write_text("run_no,run no,lot_no\n1,2,A\n")
    with pytest.raises(ValueError, match="repeated"):
        exports.read_export(spark, str(path), RUN_LABELS)


def test_lots_from_exports_equal_those_from_tables(spark, tmp_path):
    times = [f"2022-03-09 12:0{i}:00" for i in range(4)] + ["#N/A", "", None]
    reads = readings_df(spark, [reading(r, t, quench_cp=0.1 * r + 0.01 * i, washer_temp=None if r % 2 else float("nan")) for r in range(1, 11) for i, t in enumerate(times)])
    sheet = labels_df(spark, [(*label(r, f"L{r // 2} ", 10.0 + r, defect=r / 3)[:-1], REMARKS[r % 9]) for r in range(1, 11)])
    titled = reads.select(*reversed(reads.columns)).withColumnRenamed("quench_cp", "quench c.p.").withColumnRenamed("washer_temp", "washer (temp)")
    exports.write_csv(titled, str(tmp_path / "readings"))
    exports.write_csv(sheet, str(tmp_path / "labels"))
    got = prepare.prepare_from_exports(spark, str(tmp_path / "readings"), str(tmp_path / "labels"), str(tmp_path / "out"))
    want = L.build_lot_dataset(RS.run_statistics(R.ingest(reads)), sheet)
    assert got.columns == want.columns
    assert_same(got, [tuple(r) for r in want.collect()], digits=15)
    reasons = spark.read.parquet(str(tmp_path / "out" / "rejected"))
    assert {(r.reason, r["count"]) for r in reasons.groupBy("reason").count().collect()} == {("bad time", 30)}
    assert sorted(os.path.basename(f) for f in glob.glob(str(tmp_path / "out" / "lots" / "split=*"))) == ["split=test", "split=train", "split=validation"]
    assert {f.name for f in FURNACE_READINGS.fields} == set(reads.columns)
