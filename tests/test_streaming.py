"""Continuous jobs: late readings, replayed batches and restarts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from kilnwise.operators import lots as L
from kilnwise.operators import readings as R
from kilnwise.operators import runs as RS
from kilnwise.schemas import LOT_REQUESTS
from kilnwise.sources.workspace import new_run_dir
from kilnwise.streaming import run_stats, upsert
from kilnwise.streaming.requests import RequestServer
from tests.helpers import label, labels_df, reading, readings_df


def _parts():
    """Readings of two runs in two parts; the second one holds a late reading of run 1."""
    first = [reading(1, "2022-03-09 12:00:00", quench_cp=0.4), reading(1, "2022-03-09 12:01:00", quench_cp=0.6), reading(2, "2022-03-09 13:00:00")]
    return first, [reading(1, "2022-03-09 11:00:00", quench_cp=0.8), reading(3, "2022-03-09 15:00:00")]


def _near(got, want, key):
    got, want = (df.toPandas().set_index(key).sort_index() for df in (got, want))
    assert list(got.columns) == list(want.columns) and list(got.index) == list(want.index)
    for c in want:
        same = got[c] == want[c] if want[c].dtype != float else (got[c] - want[c]).abs() < 1e-9
        assert (same | (got[c].isna() & want[c].isna())).all(), c


def test_merged_parts_equal_one_pass(spark):
    first, second = (R.ingest(readings_df(spark, p)) for p in _parts())
    merged = RS.merge_partials(RS.run_partials(first).union(RS.run_partials(second)))
    _near(merged, RS.run_statistics(first.union(second)), "run_no")
    cp = merged.where("run_no = 1").first()
    assert abs(cp.quench_cp_mean - 0.6) < 1e-12 and abs(cp.quench_cp_std - 0.2) < 1e-12


def test_upserts_end_where_one_build_does(spark):
    state = new_run_dir(spark, "test-upsert")
    first, second = (readings_df(spark, p) for p in _parts())
    labels = [labels_df(spark, [label(1, "A", 10.0, 1.0), label(2, "B", 5.0)]), labels_df(spark, [label(3, "B", 20.0, 2.0), label(9, "C", 1.0)])]
    for batch_id, r, x in ((0, first, labels[0]), (1, second, labels[1]), (1, second, labels[1]), (0, first, labels[0])):
        upsert.apply_batch(spark, state, batch_id, r, x)
    want = L.build_lot_dataset(RS.run_statistics(R.ingest(first.union(second))), labels[0].union(labels[1]))
    _near(upsert.read_lot_table(spark, state), want, "lot_no")


def test_run_statistics_survive_a_restart(spark):
    base = new_run_dir(spark, "test-run-stats")
    parts = [readings_df(spark, p) for p in _parts()]
    for i, part in enumerate(parts):
        part.write.parquet(f"{base}/landing/part-{i}")
        run_stats.start_run_statistics(spark, f"{base}/landing/part-*", f"{base}/out", f"{base}/checkpoint").awaitTermination()
    _near(run_stats.read_run_statistics(spark, f"{base}/out"), RS.run_statistics(R.ingest(parts[0].union(parts[1]))), "run_no")


def test_each_request_is_answered_once(spark):
    def answer(rows):
        known = F.col("lot_no") != "unknown"
        return rows.where(known).select("request_id", "lot_no"), rows.where(~known).select("request_id")

    server = RequestServer(spark, new_run_dir(spark, "test-requests"), answer)
    batches = [[(1, "A", 0), (2, "B", 1)], [(2, "C", 1), (3, "unknown", 2)]]
    for batch_id in (0, 1, 1):
        rows = [{"request_id": r, "seq": 1, "lot_no": lot, "max_lots": None, "requested_at": dt.datetime(2022, 3, 9, hour)} for r, lot, hour in batches[batch_id]]
        rows = [tuple(row[c] for c in LOT_REQUESTS.fieldNames()) for row in rows]
        server.handle(spark.createDataFrame(rows, LOT_REQUESTS), batch_id)
    assert sorted(map(tuple, server.answers().collect())) == [(1, "A"), (2, "B"), (2, "C")]
    server.finish()
    assert server.answers().count() == 3 and [r.request_id for r in server.errors().collect()] == [3]
