"""Regularised gradient-boosted regression trees, fitted on Spark.

Squared-error boosting with L1 (alpha), L2 (lambda) and a minimum child
weight. For a set of rows with gradient sum G and hessian sum H (one per
row), T(G) = sign(G) max(|G| - alpha, 0), score = T(G)^2 / (H + lambda),
a split's gain = score(left) + score(right) - score(parent), and a leaf's
output is -rate * T(G) / (H + lambda).

Two fitters share these rules:

* :func:`best_regularized_splits` and :func:`fit_regularized_tree` are exact:
  candidate thresholds lie midway between consecutive distinct values, and
  everything runs as DataFrame aggregates and running sums, level by level.
* :func:`fit_boosted_models` grows whole ensembles on quantile bins, the
  usual distributed histogram method: every task sums the gradients of its
  own lots per (node, feature, bin) in one array, Spark adds those arrays
  (nodes x features x bins numbers, whatever the lot count), and the driver
  picks the splits from the sum. Several models grow in the
  same jobs over one stored table of bins and margins.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kilnwise.sources.workspace import ship_package

LOT = "lot_no"

# Trees that tasks add to the stored margins themselves before these are stored anew.
REFRESH = 16
# Up to so many tasks send their sums straight to the driver; those of more tasks are added on the executors first.
SUMS_AT_DRIVER = 32
# A row holds a whole batch of lots, one array per column.
_BLOCKS = "h binary, y binary, valid binary, bins binary, margins binary"


@dataclass
class BoostParams:
    n_trees: int = 400
    max_depth: int = 4
    learning_rate: float = 0.1
    subsample: float = 0.8
    colsample: float = 0.8
    reg_lambda: float = 3.0
    reg_alpha: float = 0.5
    min_child_weight: float = 5.0
    seed: int = 42
    patience: int = 50
    scale_factor: float = 1e5
    max_bins: int = 256


def _t(g: Column, alpha: float) -> Column:
    return F.signum(g) * F.greatest(F.abs(g) - F.lit(alpha), F.lit(0.0))


def _score(g: Column, h: Column, alpha: float, lam: float) -> Column:
    t = _t(g, alpha)
    return t * t / (h + F.lit(lam))


def _gradients(lots: DataFrame, scale: float) -> DataFrame:
    y = F.col("defect_rate") * F.lit(scale)
    mean_y = lots.agg(F.avg(y).alias("m")).first()["m"]
    return lots.withColumn("_g", F.lit(mean_y) - y)


def _candidate_splits(
    long: DataFrame, keys: Sequence[str], alpha: float, lam: float, min_child: float
) -> DataFrame:
    """Every valid midpoint split per (keys..., feature) with its statistics and gain.

    ``long`` holds (keys..., feature, position, value, _g) rows. Equal values are
    added up first. The rest is sorted over many partitions, so a feature's values may
    fill any number of them: running sums are taken inside each partition, and what the
    feature's earlier partitions add up to, one row each, is added.
    """
    per_value = long.groupBy(*keys, "feature", "position", "value").agg(
        F.sum("_g").alias("g"), F.count(F.lit(1)).cast("double").alias("h")
    )
    group = [*keys, "feature"]
    held = per_value.repartitionByRange(*group, "value").withColumn("_part", F.spark_partition_id()).checkpoint()
    parts = held.groupBy(*group, "_part").agg(F.sum("g").alias("_g"), F.sum("h").alias("_h"), F.min("value").alias("_first"))
    in_order = Window.partitionBy(*group).orderBy("_part")
    earlier, whole = in_order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy(*group)
    parts = parts.select(
        *group, "_part", F.lead("_first").over(in_order).alias("_next_first"),
        *(F.coalesce(F.sum(c).over(earlier), F.lit(0.0)).alias(f"{c}_before") for c in ("_g", "_h")),
        F.sum("_g").over(whole).alias("gt"), F.sum("_h").over(whole).alias("ht"),
    )
    within = Window.partitionBy(*group, "_part").orderBy("value")
    running = within.rowsBetween(Window.unboundedPreceding, 0)
    summed = held.select("*", F.sum("g").over(running).alias("_gl"), F.sum("h").over(running).alias("_hl"), F.lead("value").over(within).alias("_next"))
    # One row per group and partition that it reaches into: at most groups + partitions.
    s = (
        summed.join(F.broadcast(parts), [*group, "_part"])
        .withColumn("gl", F.col("_gl") + F.col("_g_before"))
        .withColumn("hl", F.col("_hl") + F.col("_h_before"))
        .withColumn("next_value", F.coalesce("_next", "_next_first"))
        .where(F.col("next_value").isNotNull())
    )
    s = s.withColumn("gr", F.col("gt") - F.col("gl")).withColumn("hr", F.col("ht") - F.col("hl"))
    s = s.where((F.col("hl") >= min_child) & (F.col("hr") >= min_child))
    gain = (
        _score(F.col("gl"), F.col("hl"), alpha, lam)
        + _score(F.col("gr"), F.col("hr"), alpha, lam)
        - _score(F.col("gt"), F.col("ht"), alpha, lam)
    )
    return s.select(
        *keys, "feature", "position",
        ((F.col("value") + F.col("next_value")) / 2).alias("threshold"),
        gain.alias("gain"), "gl", "hl", "gr", "hr",
    )


def _long(lots: DataFrame, features: Sequence[str], keys: Sequence[str]) -> DataFrame:
    pos = F.create_map(*[x for i, f in enumerate(features) for x in (F.lit(f), F.lit(i))])
    long = lots.select(*keys, "_g", *features).unpivot([*keys, "_g"], list(features), "feature", "value")
    return long.withColumn("position", pos[F.col("feature")]).where(F.col("value").isNotNull())


def best_regularized_splits(
    lots: DataFrame, features: Sequence[str], alpha: float = 0.5, lam: float = 3.0,
    min_child: float = 5.0, rate: float = 0.1, scale: float = 1e5,
) -> DataFrame:
    """Per feature, the best first split of the scaled target (ties: lower threshold)."""
    g = _gradients(lots, scale)
    cand = _candidate_splits(_long(g, features, []), [], alpha, lam, min_child)
    best = cand.groupBy("feature").agg(
        F.max_by(F.struct("threshold", "gain", "gl", "hl", "gr", "hr"), F.struct("gain", -F.col("threshold"))).alias("b")
    )

    def weight(gc: str, hc: str) -> Column:
        return -F.lit(rate) * _t(F.col(f"b.{gc}"), alpha) / (F.col(f"b.{hc}") + F.lit(lam))

    return best.select(
        "feature",
        F.col("b.threshold").alias("threshold"),
        F.col("b.gain").alias("gain"),
        F.col("b.hl").cast("long").alias("left_count"),
        F.col("b.hr").cast("long").alias("right_count"),
        weight("gl", "hl").alias("left_weight"),
        weight("gr", "hr").alias("right_weight"),
    )


def _node_expr(splits: dict[int, tuple]) -> Column:
    """Current node id of each row from the splits chosen so far."""

    def walk(node: int) -> Column:
        if node not in splits:
            return F.lit(node)
        feature, thr, left, right = splits[node]
        return F.when(F.col(feature) < F.lit(thr), walk(left)).otherwise(walk(right))

    return walk(0)


def fit_regularized_tree(
    lots: DataFrame, features: Sequence[str], depth: int = 4, alpha: float = 0.5, lam: float = 3.0,
    min_child: float = 5.0, rate: float = 0.1, scale: float = 1e5,
) -> DataFrame:
    """One exact regularised tree, grown level by level with DataFrame aggregates.

    Each level is one aggregate over (node, feature, value) and running sums over
    its sorted rows; only the chosen splits (at most 2^level rows) reach the driver.
    """
    spark = lots.sparkSession
    g = _gradients(lots, scale).checkpoint(eager=True)
    splits: dict[int, tuple] = {}
    stats: dict[int, tuple[float, float]] = {}
    rows = []
    frontier = [0]
    next_id = 1
    for level in range(depth + 1):
        if not frontier:
            break
        assigned = g.withColumn("_node", _node_expr(splits))
        node_stats = assigned.groupBy("_node").agg(F.sum("_g").alias("G"), F.count(F.lit(1)).alias("H")).collect()
        for r in node_stats:
            stats[int(r["_node"])] = (float(r["G"]), float(r["H"]))
        chosen = {}
        if level < depth:
            cand = _candidate_splits(_long(assigned.where(F.col("_node").isin(frontier)), features, ["_node"]),
                                     ["_node"], alpha, lam, min_child).where(F.col("gain") > 0)
            best = cand.groupBy("_node").agg(
                F.max_by(F.struct("feature", "threshold", "gain"),
                         F.struct("gain", -F.col("position"), -F.col("threshold"))).alias("b")
            ).collect()
            chosen = {int(r["_node"]): (r["b"]["feature"], float(r["b"]["threshold"]), float(r["b"]["gain"])) for r in best}
        new_frontier = []
        for node in sorted(frontier):
            G, H = stats.get(node, (0.0, 0.0))
            if node in chosen:
                feature, thr, gain = chosen[node]
                left, right = next_id, next_id + 1
                next_id += 2
                splits[node] = (feature, thr, left, right)
                rows.append((node, feature, thr, left, right, None, H, gain))
                new_frontier += [left, right]
            else:
                t = np.sign(G) * max(abs(G) - alpha, 0.0)
                rows.append((node, None, None, None, None, float(-rate * t / (H + lam)), H, None))
        frontier = new_frontier
    schema = T.StructType(
        [
            T.StructField("node_id", T.IntegerType()),
            T.StructField("feature", T.StringType()),
            T.StructField("threshold", T.DoubleType()),
            T.StructField("left_child", T.IntegerType()),
            T.StructField("right_child", T.IntegerType()),
            T.StructField("leaf_value", T.DoubleType()),
            T.StructField("cover", T.DoubleType()),
            T.StructField("gain", T.DoubleType()),
        ]
    )
    return spark.createDataFrame(rows, schema)


# ---------------------------------------------------------------- boosting


@dataclass
class Boosted:
    """One model: its start value, its trees (node records by id) and its validation error per number of trees."""

    params: BoostParams
    base: float
    trees: list[dict] = field(default_factory=list)
    curve: list[float] = field(default_factory=list)
    finished: bool = False

    @property
    def rounds(self) -> int:
        """Trees with the lowest validation error, one at least; all without validation rows."""
        return 1 + int(np.argmin(self.curve)) if self.curve else len(self.trees)

    @property
    def validation_rmse(self) -> float | None:
        return min(self.curve) if self.curve else None


def _splitmix(x: np.ndarray) -> np.ndarray:
    z = x.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return z ^ (z >> np.uint64(31))


def _row_sample(lot_hash: np.ndarray, tree: int, seed: int, frac: float) -> np.ndarray:
    with np.errstate(over="ignore"):
        h = _splitmix(lot_hash.astype(np.int64).view(np.uint64) ^ np.uint64((seed * 1_000_003 + tree) & 0xFFFFFFFFFFFF))
    return (h >> np.uint64(11)).astype(np.float64) / float(1 << 53) < frac


def _bins_of(X: np.ndarray, cuts: list[np.ndarray]) -> np.ndarray:
    """The number of cut points at or below each value; a missing value counts as the lowest."""
    out = np.empty(X.shape, dtype=np.uint16)
    for j, c in enumerate(cuts):
        out[:, j] = np.where(np.isnan(X[:, j]), 0, np.searchsorted(c, X[:, j], side="right"))
    return out


def _reached(tree: dict, bins: np.ndarray) -> np.ndarray:
    """Node id that each binned row ends in."""
    node, flat = np.zeros(len(bins), dtype=np.int64), bins.ravel()
    first, feat = np.arange(len(bins)) * bins.shape[1], np.maximum(tree["feat"], 0)
    # A leaf is its own child, so a row that has reached one stays there.
    for _ in range(tree["depth"]):
        left = flat.take(first + feat.take(node)) <= tree["bin"].take(node)
        node = np.where(left, tree["left"].take(node), tree["right"].take(node))
    return node


def _with_trees(block, n_features: int, recent: list[list[dict]]) -> tuple[np.ndarray, np.ndarray]:
    """Binned features of a stored block, and its margins per model with the recent trees added."""
    bins = np.frombuffer(block.bins, dtype=np.uint16).reshape(-1, n_features)
    margins = np.frombuffer(block.margins, dtype=np.float64).reshape(len(bins), -1).copy()
    for i, trees in enumerate(recent):
        for tree in trees:
            margins[:, i] += tree["value"][_reached(tree, bins)]
    return bins, margins


def _histograms(state: dict):
    """Per model, what one task's lots add up to: squared validation error and rows, and (open node, feature, bin) gradients and rows."""
    n_f, width = state["features"], state["width"]

    def run(blocks: Iterator) -> Iterator[dict[int, list[np.ndarray]]]:
        sums = {}
        for i, task in state["tasks"].items():
            size = len(task["open"]) * n_f * width
            sums[i] = [np.zeros(2), np.zeros(size), np.zeros(size, dtype=np.int64)]
        for block in blocks:
            bins, margins = _with_trees(block, n_f, state["recent"])
            lot, y, valid = np.frombuffer(block.h, dtype=np.int64), np.frombuffer(block.y), np.frombuffer(block.valid, dtype=bool)
            for i, task in state["tasks"].items():
                errors, G, H = sums[i]
                if task["report"]:
                    error = y[valid] - margins[valid, i]
                    errors += error @ error, len(error)
                if not task["open"]:
                    continue
                chosen = np.flatnonzero(~valid & _row_sample(lot, task["tree"], task["seed"], task["subsample"]))
                node = _reached(task["partial"], bins[chosen])
                inside = np.isin(node, task["open"])
                chosen, node = chosen[inside], node[inside]
                slot = np.searchsorted(task["open"], node)
                place = ((slot[:, None] * n_f + np.arange(n_f)) * width + bins[chosen]).ravel()
                G += np.bincount(place, weights=np.repeat(margins[chosen, i] - y[chosen], n_f), minlength=len(G))
                H += np.bincount(place, minlength=len(H))
        yield sums

    return run


def _added(a: dict[int, list[np.ndarray]], b: dict[int, list[np.ndarray]]) -> dict[int, list[np.ndarray]]:
    return {i: [x + y for x, y in zip(a[i], b[i], strict=True)] for i in a}


def _refreshed(held):
    """The stored blocks with the recent trees added to their margins."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        state = held.value
        for batch in batches:
            yield batch.assign(margins=[_with_trees(b, state["features"], state["recent"])[1].tobytes() for b in batch.itertuples()])

    return run


def _tscore(G, H, p: BoostParams):
    t = np.sign(G) * np.maximum(np.abs(G) - p.reg_alpha, 0.0)
    return t * t / (H + p.reg_lambda), t


def _best_split(hist: np.ndarray, cuts: list[np.ndarray], allowed: np.ndarray, p: BoostParams):
    """Best (gain, feature, bin) of one node from its (features x bins x 2) histogram."""
    G = hist[..., 0]
    H = hist[..., 1]
    Gt, Ht = G[0].sum(), H[0].sum()
    parent, _ = _tscore(Gt, Ht, p)
    gl = np.cumsum(G, axis=1)[:, :-1]
    hl = np.cumsum(H, axis=1)[:, :-1]
    gr, hr = Gt - gl, Ht - hl
    sl, _ = _tscore(gl, hl, p)
    sr, _ = _tscore(gr, hr, p)
    gain = sl + sr - parent
    ok = (hl >= p.min_child_weight) & (hr >= p.min_child_weight) & allowed[:, None]
    for j, c in enumerate(cuts):
        ok[j, len(c):] = False
    gain = np.where(ok, gain, -np.inf)
    j, k = np.unravel_index(np.argmax(gain), gain.shape)
    return float(gain[j, k]), int(j), int(k), (float(gl[j, k]), float(hl[j, k]), float(gr[j, k]), float(hr[j, k])), (Gt, Ht)


def _binned(prepared: DataFrame, features: Sequence[str], cuts: list[np.ndarray], bases: list[float]) -> DataFrame:
    """The training rows with their features as bins and one margin per model, stored once for all trees."""
    spark = prepared.sparkSession
    held = spark.sparkContext.broadcast(cuts)
    start = np.array(bases, dtype=np.float64)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if batch.empty:
                continue
            X = np.column_stack([batch[f].to_numpy(dtype="float64") for f in features])
            yield pd.DataFrame({
                "h": [batch["_h"].to_numpy(dtype=np.int64).tobytes()], "y": [batch["_y"].to_numpy(dtype=np.float64).tobytes()],
                "valid": [batch["_valid"].to_numpy(dtype=bool).tobytes()],
                "bins": [_bins_of(X, held.value).tobytes()], "margins": [np.tile(start, (len(batch), 1)).tobytes()],
            })

    rows = prepared.select("_h", F.col("_y").cast("double").alias("_y"), "_valid", *features)
    return rows.mapInPandas(run, _BLOCKS).checkpoint()


def _held(rows: DataFrame) -> RDD:
    """The stored blocks kept as Python wrote them, so that no job turns them from Spark's rows into Python's again."""
    return rows.rdd.map(_plain).persist(StorageLevel.MEMORY_AND_DISK)


def _plain(block: Row) -> Row:
    return Row(**{name: bytes(part) for name, part in block.asDict().items()})


def fit_boosted_models(prepared: DataFrame, features: Sequence[str], settings: Sequence[BoostParams]) -> list[Boosted]:
    """Grow one model per entry of ``settings`` over the same rows, all in the same Spark jobs.

    ``prepared`` has the features, ``_y`` (scaled target), ``_valid`` (true for
    validation rows) and ``_h`` (a stable hash of the lot). Values are binned once
    and stored with each row's margins, to which new trees are added every
    REFRESH trees. A tree therefore costs the same whether it is the first or the
    last, and one job per level serves all models. A model stops when its validation error
    has not fallen for ``patience`` trees.
    """
    spark = prepared.sparkSession
    ship_package(spark)
    features, n_f = list(features), len(features)
    train = prepared.where(~F.col("_valid"))
    base = train.agg(F.avg("_y").alias("m")).first()["m"]
    max_bins = max(p.max_bins for p in settings)
    qs = [i / max_bins for i in range(1, max_bins)]
    cuts = [np.unique(np.asarray(c, dtype=float)) for c in train.approxQuantile(features, qs, 1.0 / (4 * max_bins))]
    width = max_bins + 1
    models = [Boosted(p, base) for p in settings]
    rngs = [np.random.default_rng(p.seed) for p in settings]
    has_valid = not prepared.where("_valid").isEmpty()
    rows = _binned(prepared, features, cuts, [base] * len(models))
    stored = _held(rows)
    recent: list[list[dict]] = [[] for _ in models]

    def summed(tasks: dict[int, dict]) -> dict[int, list[np.ndarray]]:
        state = {"features": n_f, "width": width, "recent": recent, "tasks": tasks}
        # One array per model of at most open nodes x features x bins numbers, whatever the number of lots.
        return stored.mapPartitions(_histograms(state)).treeReduce(_added, depth=1 if stored.getNumPartitions() <= SUMS_AT_DRIVER else 2)

    while not all(m.finished for m in models):
        growing = {}
        for i, m in enumerate(models):
            if not m.finished:
                allowed = np.zeros(n_f, dtype=bool)
                allowed[rngs[i].choice(n_f, size=max(1, round(m.params.colsample * n_f)), replace=False)] = True
                growing[i] = {"allowed": allowed, "nodes": {0: {"depth": 0}}, "open": [0]}
        for level in range(max(p.max_depth for p in settings)):
            tasks = {}
            for i, g in growing.items():
                p, grown = models[i].params, len(models[i].trees)
                report = level == 0 and has_valid and grown > 0
                if report or g["open"]:
                    tasks[i] = {
                        "tree": grown, "seed": p.seed, "subsample": p.subsample, "report": report, "partial": _to_arrays(g["nodes"], p, final=False),
                        "open": g["open"] if grown < p.n_trees else [],
                    }
            if not tasks:
                break
            for i, sums in summed(tasks).items():
                _grow_level(models[i], growing[i], sums, cuts, width, level)
            for i in [i for i in growing if models[i].finished]:
                del growing[i]
        for i, g in growing.items():
            tree = _to_arrays(g["nodes"], models[i].params, final=True)
            models[i].trees.append(g["nodes"])
            recent[i].append(tree)
            models[i].finished = len(models[i].trees) >= models[i].params.n_trees and not has_valid
        if max(map(len, recent)) >= REFRESH:
            held = spark.sparkContext.broadcast({"features": n_f, "recent": recent})
            rows = rows.mapInPandas(_refreshed(held), _BLOCKS).checkpoint()
            stored.unpersist()
            stored = _held(rows)
            recent = [[] for _ in models]
    stored.unpersist()
    return models


def _grow_level(model: Boosted, growing: dict, sums: list[np.ndarray], cuts: list[np.ndarray], width: int, level: int) -> None:
    """Note the validation error, stop the model if it is time, else split its open nodes."""
    p, nodes = model.params, growing["nodes"]
    (error, n_valid), G, H = sums
    if n_valid:
        model.curve.append(float(np.sqrt(error / n_valid)))
        model.finished = len(model.trees) >= p.n_trees or len(model.trees) - model.rounds >= p.patience
    if model.finished:
        return
    opened = []
    histograms = np.stack([G, H], axis=1).reshape(-1, len(cuts), width, 2)
    for n, hist in zip(growing["open"], histograms, strict=True):
        gain, j, k, sides, nodes[n]["totals"] = _best_split(hist, cuts, growing["allowed"], p)
        if gain > 0 and np.isfinite(gain):
            left, right = len(nodes), len(nodes) + 1
            nodes[n].update(feat=j, bin=k, thr=float(cuts[j][k]), left=left, right=right, gain=gain)
            nodes[left] = {"depth": level + 1, "totals": (sides[0], sides[1])}
            nodes[right] = {"depth": level + 1, "totals": (sides[2], sides[3])}
            opened += [left, right]
    growing["open"] = opened if level + 1 < p.max_depth else []


def _to_arrays(nodes: dict, p: BoostParams, final: bool) -> dict:
    n = len(nodes)
    feat, cut = np.full(n, -1, dtype=np.int64), np.zeros(n, dtype=np.int64)
    left, right, value = np.arange(n), np.arange(n), np.zeros(n)
    for i, nd in nodes.items():
        if "feat" in nd:
            feat[i], cut[i], left[i], right[i] = nd["feat"], nd["bin"], nd["left"], nd["right"]
        elif final:
            value[i] = _leaf_value(nd, p)
    return {"feat": feat, "bin": cut, "left": left, "right": right, "value": value, "depth": max(nd["depth"] for nd in nodes.values())}


def _leaf_value(node: dict, p: BoostParams) -> float:
    G, H = node.get("totals", (0.0, 0.0))
    return float(-p.learning_rate * np.sign(G) * max(abs(G) - p.reg_alpha, 0.0) / (H + p.reg_lambda))


def node_rows(model: Boosted, features: Sequence[str], model_id: str) -> list[tuple]:
    """tree_nodes rows of the kept trees (split: feature < threshold goes left; NULL goes left)."""
    rows = []
    for t, nodes in enumerate(model.trees[: model.rounds]):
        for i, nd in sorted(nodes.items()):
            cover = float(nd.get("totals", (0.0, 0.0))[1])
            if "feat" in nd:
                rows.append((model_id, t, i, features[nd["feat"]], nd["thr"], nd["left"], nd["right"], True, None, cover, float(nd["gain"])))
            else:
                rows.append((model_id, t, i, None, None, None, None, None, _leaf_value(nd, model.params), cover, None))
    return rows
