"""Saved boosted-tree models: loading, scoring and staged (per-round) scoring.

A model is one ``trained_models`` row plus its ``tree_nodes`` rows. Its size
is fixed by ``n_trees`` and ``max_depth`` (at most n_trees * (2^(depth+1)-1)
nodes), so the node table is checked against that bound and then read to
the driver and broadcast; the lots never leave the executors.

Lots are scored by a vectorised descent of all trees at once, in Arrow
batches that carry only the model's inputs.

A split node that lacks its threshold or a child can't route a lot, so it
counts as a leaf. A leaf without a value adds nothing.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kilnwise.sources.workspace import ship_package

# Rows that descend the trees at a time: bounds the (rows x trees) work arrays.
ROWS_AT_ONCE = 512


@dataclass
class TreeModel:
    """Dense per-tree node arrays of a saved model (trees x max nodes)."""

    model_id: str
    base_score: float
    scale_factor: float
    learning_rate: float
    max_depth: int
    feature_names: list[str]
    inputs: list[str]
    feat: np.ndarray
    thr: np.ndarray
    left: np.ndarray
    right: np.ndarray
    missing_left: np.ndarray
    leaf: np.ndarray
    cover: np.ndarray
    gain: np.ndarray
    is_leaf: np.ndarray
    depth: int
    node_ids: list[list[int]] = field(default_factory=list)

    @property
    def n_trees(self) -> int:
        return int(self.feat.shape[0])

    @property
    def n_nodes(self) -> int:
        return int(sum(len(t) for t in self.node_ids))

    @property
    def split_features(self) -> list[str]:
        used = {int(f) for f in self.feat[~self.is_leaf].ravel() if f >= 0}
        return [self.inputs[i] for i in sorted(used)]

    def subset(self, trees: np.ndarray) -> TreeModel:
        """The model restricted to the given tree positions (base score kept)."""
        k = np.asarray(trees, dtype=np.int64)
        return TreeModel(
            self.model_id, self.base_score, self.scale_factor, self.learning_rate, self.max_depth,
            self.feature_names, self.inputs, self.feat[k], self.thr[k], self.left[k], self.right[k],
            self.missing_left[k], self.leaf[k], self.cover[k], self.gain[k], self.is_leaf[k],
            self.depth, [self.node_ids[i] for i in k],
        )

    def trees_using(self, features: Sequence[str]) -> np.ndarray:
        """Positions of the trees with a split on any of ``features``."""
        idx = [self.inputs.index(f) for f in features if f in self.inputs]
        uses = np.isin(self.feat, idx) & ~self.is_leaf
        return np.flatnonzero(uses.any(axis=1))


def latest_model_id(models: DataFrame) -> str:
    """The largest model_id compared as text (ids are YYYYMMDD-HHMMSS)."""
    row = models.agg(F.max("model_id").alias("m")).first()
    if row is None or row["m"] is None:
        raise ValueError("no saved model")
    return row["m"]


def model_nodes(nodes: DataFrame, model_id: str) -> DataFrame:
    return nodes.where(F.col("model_id") == F.lit(model_id))


def build_model(meta: dict, rows: Sequence[dict]) -> TreeModel:
    """Dense arrays from a model's metadata and node rows."""
    names = list(meta["feature_names"])
    inputs = list(names)
    by_tree: dict[int, list[dict]] = {}
    for r in rows:
        by_tree.setdefault(int(r["tree_id"]), []).append(r)
        f = r["feature"]
        if f is not None and f not in inputs:
            inputs.append(f)
    fidx = {f: i for i, f in enumerate(inputs)}
    tree_ids = sorted(by_tree)
    if tree_ids != list(range(len(tree_ids))):
        raise ValueError("tree ids must be 0..n-1")
    width = max((len(v) for v in by_tree.values()), default=1)
    n_t = len(tree_ids)
    feat = np.full((n_t, width), -1, dtype=np.int32)
    thr = np.zeros((n_t, width))
    left = np.zeros((n_t, width), dtype=np.int32)
    right = np.zeros((n_t, width), dtype=np.int32)
    ml = np.zeros((n_t, width), dtype=bool)
    leaf = np.zeros((n_t, width))
    cover = np.zeros((n_t, width))
    gain = np.zeros((n_t, width))
    is_leaf = np.ones((n_t, width), dtype=bool)
    node_ids: list[list[int]] = []
    for t in tree_ids:
        nodes = sorted(by_tree[t], key=lambda r: int(r["node_id"]))
        ids = [int(r["node_id"]) for r in nodes]
        if 0 not in ids:
            raise ValueError(f"tree {t} has no root node 0")
        pos = {nid: i for i, nid in enumerate(sorted(ids, key=lambda x: (x != 0, x)))}
        node_ids.append(sorted(ids, key=lambda x: (x != 0, x)))
        for r in nodes:
            i = pos[int(r["node_id"])]
            cover[t, i] = r["cover"] or 0.0
            if any(r[c] is None for c in ("feature", "threshold", "left_child", "right_child")):
                leaf[t, i] = r["leaf_value"] or 0.0
                left[t, i] = right[t, i] = i
            else:
                is_leaf[t, i] = False
                feat[t, i] = fidx[r["feature"]]
                thr[t, i] = r["threshold"]
                left[t, i] = pos[int(r["left_child"])]
                right[t, i] = pos[int(r["right_child"])]
                ml[t, i] = bool(r["missing_left"])
                gain[t, i] = r["gain"] if r["gain"] is not None else 0.0
    depth = _max_depth(left, right, is_leaf)
    return TreeModel(
        model_id=meta["model_id"], base_score=float(meta["base_score"]),
        scale_factor=float(meta["scale_factor"]), learning_rate=float(meta.get("learning_rate") or 0.0),
        max_depth=int(meta.get("max_depth") or depth), feature_names=names, inputs=inputs,
        feat=feat, thr=thr, left=left, right=right, missing_left=ml, leaf=leaf, cover=cover,
        gain=gain, is_leaf=is_leaf, depth=depth, node_ids=node_ids,
    )


def _max_depth(left, right, is_leaf) -> int:
    n_t = left.shape[0]
    frontier = [np.array([0]) for _ in range(n_t)]
    depth = 0
    while any(len(f) for f in frontier):
        nxt = []
        for t, f in enumerate(frontier):
            f = f[~is_leaf[t, f]]
            nxt.append(np.concatenate([left[t, f], right[t, f]]) if len(f) else np.array([], dtype=np.int32))
        if any(len(f) for f in nxt):
            depth += 1
        frontier = nxt
        if depth > 64:
            raise ValueError("tree deeper than 64 levels or cyclic")
    return depth


def load_model(models: DataFrame, nodes: DataFrame, model_id: str | None = None) -> TreeModel:
    """Read one saved model (the latest when no id is given) to the driver.

    The node count is checked against the bound implied by ``n_trees`` and
    ``max_depth`` before anything is collected.
    """
    model_id = model_id or latest_model_id(models)
    meta_row = models.where(F.col("model_id") == F.lit(model_id)).first()
    if meta_row is None:
        raise ValueError(f"unknown model_id {model_id}")
    meta = meta_row.asDict()
    mine = model_nodes(nodes, model_id)
    bound = int(meta["n_trees"]) * (2 ** (int(meta["max_depth"]) + 1) - 1)
    count = mine.count()
    if count > bound:
        raise ValueError(f"model {model_id} has {count} nodes, more than its bound {bound}")
    rows = [r.asDict() for r in mine.collect()]
    return build_model(meta, rows)


# ---------------------------------------------------------------- numpy scoring


def row_blocks(n: int, most: int) -> Iterator[slice]:
    """Slices of at most ``most`` of n rows."""
    for at in range(0, n, most):
        yield slice(at, min(n, at + most))


def leaf_positions(model: TreeModel, X: np.ndarray) -> np.ndarray:
    """(rows x trees) positions of the reached leaves; NaN goes the missing way."""
    # A leaf is its own child, so a row that has reached one stays there.
    feat, thr, missing_left = np.maximum(model.feat, 0).ravel(), model.thr.ravel(), model.missing_left.ravel()
    tree = np.arange(model.n_trees) * model.feat.shape[1]
    left, right = ((side + tree[:, None]).ravel() for side in (model.left, model.right))
    out = np.zeros((len(X), model.n_trees), dtype=np.int32)
    for rows in row_blocks(len(X) if X.shape[1] else 0, ROWS_AT_ONCE):
        block = np.ascontiguousarray(X[rows])
        first, gaps = np.arange(len(block))[:, None] * X.shape[1], np.isnan(block).any()
        node = np.tile(tree, (len(block), 1))
        for _ in range(model.depth):
            x = block.take(first + feat.take(node))
            go_left = x < thr.take(node)
            if gaps:
                go_left |= np.isnan(x) & missing_left.take(node)
            node = np.where(go_left, left.take(node), right.take(node))
        out[rows] = node - tree
    return out


def leaf_values(model: TreeModel, X: np.ndarray) -> np.ndarray:
    """(rows x trees) leaf outputs in scaled units."""
    idx = leaf_positions(model, X)
    return model.leaf[np.arange(model.n_trees)[None, :], idx]


def predict_rate(model: TreeModel, X: np.ndarray) -> np.ndarray:
    total = np.zeros(len(X))
    for rows in row_blocks(len(X), ROWS_AT_ONCE):
        total[rows] = leaf_values(model, X[rows]).sum(axis=1)
    return (model.base_score + total) / model.scale_factor


def feature_matrix(pdf: pd.DataFrame, names: Sequence[str]) -> np.ndarray:
    """Float matrix of the named columns; NULL becomes NaN."""
    return np.column_stack([pd.to_numeric(pdf[c], errors="coerce").astype("float64").to_numpy() for c in names]) \
        if len(names) else np.zeros((len(pdf), 0))


# ---------------------------------------------------------------- Spark scoring


def with_prediction(df: DataFrame, model: TreeModel, out: str = "predicted_defect_rate") -> DataFrame:
    """Append the model's predicted defect rate to every row of ``df``.

    Narrow: no shuffle, each task scores its own rows.
    """
    ship_package(df.sparkSession)
    held = df.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.Series]:
        for inputs in batches:
            yield pd.Series(predict_rate(held.value, feature_matrix(inputs, held.value.inputs)))

    # The constant keeps the struct non-empty for a model without splits.
    inputs = F.struct(F.lit(0).alias("_"), *[F.col(c) for c in model.inputs])
    return df.withColumn(out, predict(inputs))


def spread(lots: DataFrame) -> DataFrame:
    """The lots dealt out evenly over all cores.

    A lot table is small, so Spark keeps it in few partitions, however long the work on each lot takes.
    """
    return lots.repartition(2 * lots.sparkSession.sparkContext.defaultParallelism)


def _staged_batches(bmodel, target: str):
    def staged(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = bmodel.value
        for pdf in batches:
            if pdf.empty:
                continue
            X = feature_matrix(pdf, model.inputs)
            cum = model.base_score + np.cumsum(leaf_values(model, X), axis=1)
            err = pdf[target].to_numpy(dtype="float64")[:, None] - cum / model.scale_factor
            yield pd.DataFrame(
                {
                    "rounds": np.arange(1, model.n_trees + 1, dtype="int32"),
                    "sse": (err * err).sum(axis=0),
                    "n": np.full(model.n_trees, len(pdf), dtype="int64"),
                }
            )

    return staged


def staged_errors(df: DataFrame, model: TreeModel, target: str = "defect_rate") -> DataFrame:
    """Per round k, the sum of squared errors and row count using the first k trees.

    Each batch reduces its rows to one row per round before anything is
    shuffled, so the shuffle is rounds x batches rows whatever the row count.
    """
    spark = df.sparkSession
    ship_package(spark)
    bmodel = spark.sparkContext.broadcast(model)
    cols = list(dict.fromkeys([target, *model.inputs]))
    schema = T.StructType(
        [
            T.StructField("rounds", T.IntegerType()),
            T.StructField("sse", T.DoubleType()),
            T.StructField("n", T.LongType()),
        ]
    )
    partial = df.select(*cols).mapInPandas(_staged_batches(bmodel, target), schema)
    return partial.groupBy("rounds").agg(F.sum("sse").alias("sse"), F.sum("n").alias("n"))
