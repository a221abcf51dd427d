"""Order-insensitive comparison of a Spark result with expected rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def rows_equal(got, want, digits: int = 9) -> tuple[bool, str]:
    """Multisets of rows equal after rounding floats to ``digits`` significant digits."""
    g = Counter(tuple(_norm(v, digits) for v in r) for r in got)
    w = Counter(tuple(_norm(v, digits) for v in r) for r in want)
    if g == w:
        return True, ""
    only_g = list((g - w).elements())[:5]
    only_w = list((w - g).elements())[:5]
    return False, f"{len(list(g.elements()))} vs {len(list(w.elements()))} rows; only got {only_g}; only want {only_w}"


def assert_same(spark_df, duck_rows, digits: int = 9):
    got = [tuple(r) for r in spark_df.collect()]
    ok, msg = rows_equal(got, [tuple(r) for r in duck_rows], digits)
    assert ok, msg
