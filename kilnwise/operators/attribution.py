"""Path-dependent tree Shapley values and interaction values of a saved model.

For one leaf with output v and the set D of d distinct features on its
path, let z_j be the product of child/parent cover ratios at the splits on
feature j and o_j whether the row satisfies all of them. The leaf's share of
the expected output for a feature set S is v * prod_j (o_j if j in S else
z_j), a multilinear game, so its Shapley values have a closed form:

    phi_i  = v (o_i - z_i) sum_{S in D-i} s!(d-s-1)!/d! * P(S)
    phi_ij = v (o_i - z_i)(o_j - z_j) sum_{S in D-i-j} s!(d-s-2)!/(2(d-1)!) * P(S)

with P(S) = prod_{k in S} o_k * prod_{k not in S} z_k over the remaining
features, and phi_ii = phi_i - sum_{j != i} phi_ij.

The weights are integrals of t^s (1-t)^(d-s-1) over [0, 1], so the sum over all
subsets is the integral of one product, prod_k (o_k t + z_k (1-t)). That is a
polynomial in t of degree d-1, which Gauss-Legendre quadrature with d/2 points
integrates exactly: the work grows with d, not with the number of subsets.

The o_j are bits, so a leaf with d features has only 2^d patterns. Up to TABULATED
features every (leaf, pattern) value is tabulated once on the driver, and each
batch of lots only looks up its patterns. Models with longer paths are
integrated per lot. Values add up over leaves, and absolute values are taken only
after that sum.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kilnwise.operators.model import TreeModel, feature_matrix, row_blocks, spread
from kilnwise.sources.workspace import ship_package

# Rows per block inside a batch, and cells of a block's (rows x leaf-features) and (rows x pairs) work arrays.
# With a large model a few rows fill the cells, so a task with many lots needs hardly more memory than one with few.
ROW_BLOCK = 256
PAIR_ROW_BLOCK = 32
CELLS = 1 << 19
PAIR_CELLS = 1 << 19
# Path features per leaf up to which contributions are tabulated.
TABULATED = 6
# Stands in for a factor of 0, so that a product can be divided by it.
_LEAST = 1e-60


@dataclass
class ShapTables:
    """Path features of all leaves (``group_*``), and unordered pairs of them within a leaf (``pair_*``).

    ``by_feat`` orders the path features by feature, and ``phi`` has its rows in that order; the
    pairs lie ordered by their two features. Sums over leaves then run over neighbours.
    """

    inputs: list[str]
    names: list[str]
    used: list[int]
    base: float
    scale: float
    split_feat: np.ndarray
    split_thr: np.ndarray
    split_ml: np.ndarray
    cond_split: np.ndarray
    cond_dir: np.ndarray
    group_start: np.ndarray
    group_leaf: np.ndarray
    group_feat: np.ndarray
    group_bit: np.ndarray
    leaf_start: np.ndarray
    group_z: np.ndarray
    by_feat: np.ndarray
    feat_start: np.ndarray
    leaf_value: np.ndarray
    tabulated: bool
    phi: np.ndarray
    pair_leaf: np.ndarray
    pair_groups: np.ndarray
    pair_fa: np.ndarray
    pair_fb: np.ndarray
    pair_start: np.ndarray
    inter: np.ndarray


def _leaf_paths(model: TreeModel):
    """Yield (tree, leaf position, [(tree, node, went_left), ...]) for every leaf."""
    for t in range(model.n_trees):
        stack = [(0, [])]
        while stack:
            i, path = stack.pop()
            if model.is_leaf[t, i]:
                yield t, i, path
                continue
            stack.append((int(model.right[t, i]), path + [(i, False)]))
            stack.append((int(model.left[t, i]), path + [(i, True)]))


def _quadrature(d: int) -> list[tuple[float, float]]:
    """Points and weights on [0, 1] that integrate polynomials of degree d - 1 exactly."""
    t, w = np.polynomial.legendre.leggauss(max(1, -(-d // 2)))
    return list(zip((t + 1) / 2, w / 2, strict=True))


def _run_starts(*keys: np.ndarray) -> np.ndarray:
    """Where each run of equal keys begins."""
    return np.flatnonzero(np.r_[True, np.any([k[1:] != k[:-1] for k in keys], axis=0)][: len(keys[0])])


def _pattern_tables(Z: np.ndarray, V: np.ndarray, d: int):
    """Main and pairwise contributions of leaves with d path features, per pattern."""
    o = (np.arange(1 << d)[:, None] >> np.arange(d)) & 1
    phi, inter = np.zeros((len(V), 1 << d, d)), np.zeros((len(V), 1 << d, d, d))
    for t, w in _quadrature(d):
        factor = np.maximum(o * t + Z[:, None, :] * (1 - t), _LEAST)
        others = w * factor.prod(axis=2, keepdims=True) / factor
        phi += others
        inter += others[..., None] / factor[:, :, None, :] / 2
    gap = o - Z[:, None, :]
    phi *= V[:, None, None] * gap
    inter *= V[:, None, None, None] * gap[..., None] * gap[:, :, None, :]
    return phi.transpose(0, 2, 1), inter.transpose(0, 2, 3, 1)


def build_tables(model: TreeModel) -> ShapTables:
    """Tabulate every (leaf, pattern) contribution of the model on the driver."""
    split_index: dict[tuple[int, int], int] = {}
    split_feat, split_thr, split_ml = [], [], []
    base = model.base_score
    leaves = []
    for t, li, path in _leaf_paths(model):
        v = float(model.leaf[t, li])
        feats: list[int] = []
        conds: dict[int, list[tuple[int, bool]]] = {}
        z: dict[int, float] = {}
        for node, went_left in path:
            f = int(model.feat[t, node])
            key = (t, node)
            if key not in split_index:
                split_index[key] = len(split_feat)
                split_feat.append(f)
                split_thr.append(float(model.thr[t, node]))
                split_ml.append(bool(model.missing_left[t, node]))
            child = int(model.left[t, node] if went_left else model.right[t, node])
            parent_cover = float(model.cover[t, node])
            ratio = float(model.cover[t, child]) / parent_cover if parent_cover > 0 else 0.0
            if f not in conds:
                feats.append(f)
                conds[f] = []
                z[f] = 1.0
            conds[f].append((split_index[key], went_left))
            z[f] *= ratio
        base += v * float(np.prod([z[f] for f in feats])) if feats else v
        if feats:
            leaves.append((v, feats, conds, z))

    deepest = max([len(f) for _, f, _, _ in leaves], default=0)
    tabulated = deepest <= TABULATED
    by_d: dict[int, list[int]] = {}
    for n, (_, feats, _, _) in enumerate(leaves if tabulated else []):
        by_d.setdefault(len(feats), []).append(n)
    leaf_phi: dict[int, np.ndarray] = {}
    leaf_inter: dict[int, np.ndarray] = {}
    for d, members in by_d.items():
        Z = np.array([[leaves[m][3][f] for f in leaves[m][1]] for m in members])
        V = np.array([leaves[m][0] for m in members])
        phi, inter = _pattern_tables(Z, V, d)
        for row, m in enumerate(members):
            leaf_phi[m] = phi[row]
            leaf_inter[m] = inter[row]

    max_pat = 1 << deepest if tabulated else 0
    cond_split, cond_dir, group_start, group_leaf, group_feat, group_bit, leaf_start, group_z = [], [], [], [], [], [], [], []
    phi_rows, pair_leaf, pair_groups, pair_fa, pair_fb, inter_rows = [], [], [], [], [], []
    for n, (_, feats, conds, z) in enumerate(leaves):
        leaf_start.append(len(group_leaf))
        d = len(feats)
        for k, f in enumerate(feats):
            group_start.append(len(cond_split))
            for s_idx, went_left in conds[f]:
                cond_split.append(s_idx)
                cond_dir.append(went_left)
            group_leaf.append(n)
            group_feat.append(f)
            group_bit.append(1 << k)
            group_z.append(z[f])
            if tabulated:
                row = np.zeros(max_pat)
                row[: 1 << d] = leaf_phi[n][k]
                phi_rows.append(row)
        for a in range(d):
            for b in range(d):
                if feats[a] >= feats[b]:
                    continue
                pair_leaf.append(n)
                pair_groups.append((leaf_start[n] + a, leaf_start[n] + b))
                pair_fa.append(feats[a])
                pair_fb.append(feats[b])
                if tabulated:
                    row = np.zeros(max_pat)
                    row[: 1 << d] = leaf_inter[n][a, b]
                    inter_rows.append(row)

    used = sorted({f for _, feats, _, _ in leaves for f in feats})
    by_feat = np.argsort(np.array(group_feat, dtype=np.int64), kind="stable")
    fa, fb = np.array(pair_fa, dtype=np.int64), np.array(pair_fb, dtype=np.int64)
    by_pair = np.lexsort((fb, fa))
    fa, fb = fa[by_pair], fb[by_pair]
    return ShapTables(
        inputs=list(model.inputs),
        names=list(model.feature_names),
        used=used,
        base=base,
        scale=model.scale_factor,
        split_feat=np.array(split_feat, dtype=np.int64),
        split_thr=np.array(split_thr),
        split_ml=np.array(split_ml, dtype=bool),
        cond_split=np.array(cond_split, dtype=np.int64),
        cond_dir=np.array(cond_dir, dtype=bool),
        group_start=np.array(group_start, dtype=np.int64),
        group_leaf=np.array(group_leaf, dtype=np.int64),
        group_feat=np.array(group_feat, dtype=np.int64),
        group_bit=np.array(group_bit, dtype=np.int64),
        leaf_start=np.array(leaf_start, dtype=np.int64),
        group_z=np.array(group_z),
        by_feat=by_feat,
        feat_start=_run_starts(np.array(group_feat, dtype=np.int64)[by_feat]),
        leaf_value=np.array([leaf[0] for leaf in leaves]),
        tabulated=tabulated,
        phi=np.array(phi_rows).reshape(len(phi_rows), max_pat)[by_feat if tabulated else []],
        pair_leaf=np.array(pair_leaf, dtype=np.int64)[by_pair],
        pair_groups=np.array(pair_groups, dtype=np.int64).reshape(-1, 2)[by_pair],
        pair_fa=fa,
        pair_fb=fb,
        pair_start=_run_starts(fa, fb),
        inter=np.array(inter_rows).reshape(len(inter_rows), max_pat)[by_pair if tabulated else []],
    )


def _satisfied(tab: ShapTables, X: np.ndarray) -> np.ndarray:
    """(rows x path features of all leaves) whether the row meets the feature's splits."""
    Xs = X[:, tab.split_feat]
    go_left = np.where(np.isnan(Xs), tab.split_ml[None, :], Xs < tab.split_thr[None, :])
    sat = go_left[:, tab.cond_split] == tab.cond_dir[None, :]
    return np.logical_and.reduceat(sat, tab.group_start, axis=1)


def _contributions(tab: ShapTables, X: np.ndarray, pairs: bool) -> np.ndarray:
    """(rows x path features by feature, or x pairs of them) contributions, looked up or integrated."""
    o = _satisfied(tab, X)
    if tab.tabulated:
        pattern = np.add.reduceat(o * tab.group_bit[None, :], tab.leaf_start, axis=1)
        leaf, table = (tab.pair_leaf, tab.inter) if pairs else (tab.group_leaf[tab.by_feat], tab.phi)
        cell = pattern.take(leaf, axis=1)
        cell += np.arange(len(leaf)) * table.shape[1]
        return table.take(cell)
    a, b = tab.pair_groups.T if pairs else (tab.by_feat, None)
    leaf = tab.group_leaf[a]
    out = np.zeros((len(X), len(a)))
    for t, w in _quadrature(int(np.bincount(tab.group_leaf).max())):
        factor = np.maximum(o * t + tab.group_z * (1 - t), _LEAST)
        rest = np.multiply.reduceat(factor, tab.leaf_start, axis=1)[:, leaf] / factor[:, a]
        out += w * (rest / factor[:, b] / 2 if pairs else rest)
    gap = o - tab.group_z
    return out * tab.leaf_value[leaf] * gap[:, a] * (gap[:, b] if pairs else 1)


def _row_blocks(n: int, most: int, width: int, cells: int) -> Iterator[slice]:
    """Slices of at most ``most`` rows and about ``cells`` cells."""
    step = max(1, min(most, cells // max(1, width)))
    for at in range(0, n, step):
        yield slice(at, at + step)


def shap_matrix(tab: ShapTables, X: np.ndarray) -> np.ndarray:
    """(rows x inputs) Shapley values in scaled units."""
    n = X.shape[0]
    out = np.zeros((n, len(tab.inputs)))
    if len(tab.group_leaf) == 0 or n == 0:
        return out
    feats = tab.group_feat[tab.by_feat[tab.feat_start]]
    for rows in _row_blocks(n, ROW_BLOCK, len(tab.by_feat), CELLS):
        out[rows, feats] = np.add.reduceat(_contributions(tab, X[rows], pairs=False), tab.feat_start, axis=1)
    return out


def interaction_tensor(tab: ShapTables, X: np.ndarray, shap: np.ndarray) -> np.ndarray:
    """(rows x used x used) interaction values in scaled units, diagonal completed."""
    n = X.shape[0]
    u = len(tab.used)
    out = np.zeros((n, u, u))
    if len(tab.pair_leaf):
        a, b = (np.searchsorted(tab.used, f[tab.pair_start]) for f in (tab.pair_fa, tab.pair_fb))
        for rows in _row_blocks(n, PAIR_ROW_BLOCK, len(tab.pair_leaf), PAIR_CELLS):
            out[rows, a, b] = out[rows, b, a] = np.add.reduceat(_contributions(tab, X[rows], pairs=True), tab.pair_start, axis=1)
    diag = shap[:, tab.used] - out.sum(axis=2)
    idx = np.arange(u)
    out[:, idx, idx] = diag
    return out


# ---------------------------------------------------------------- Spark jobs


def _shap_batches(btab, key: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tab = btab.value
        name_idx = [tab.inputs.index(f) for f in tab.names]
        base = tab.base / tab.scale
        for pdf in batches:
            if pdf.empty:
                continue
            # Every lot becomes a row per feature, so only a block of lots is laid out at a time.
            for rows in row_blocks(len(pdf), ROW_BLOCK):
                lots = pdf.iloc[rows]
                X = feature_matrix(lots, tab.inputs)
                phi = shap_matrix(tab, X)[:, name_idx] / tab.scale
                n, m = phi.shape
                yield pd.DataFrame(
                    {
                        key: np.repeat(lots[key].to_numpy(), m),
                        "feature": np.tile(np.array(tab.names, dtype=object), n),
                        "shap_value": phi.ravel(),
                        "base_value": np.full(n * m, base),
                        "feature_value": X[:, name_idx].ravel(),
                    }
                )

    return run


def shap_values(lots: DataFrame, model: TreeModel, key: str = "lot_no", tables: ShapTables | None = None) -> DataFrame:
    """Long (key, feature, shap_value, base_value, feature_value) per row and model feature.

    The row's own feature value rides along so chart tables need no join
    back to the wide lot table.
    """
    spark = lots.sparkSession
    ship_package(spark)
    tab = tables or build_tables(model)
    btab = spark.sparkContext.broadcast(tab)
    schema = T.StructType(
        [
            T.StructField(key, lots.schema[key].dataType),
            T.StructField("feature", T.StringType()),
            T.StructField("shap_value", T.DoubleType()),
            T.StructField("base_value", T.DoubleType()),
            T.StructField("feature_value", T.DoubleType()),
        ]
    )
    cols = list(dict.fromkeys([key, *model.inputs]))
    return spread(lots.select(*cols)).mapInPandas(_shap_batches(btab, key), schema)


def _interaction_batches(btab, key: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tab = btab.value
        names = np.array([tab.inputs[f] for f in tab.used], dtype=object)
        u = len(names)
        for pdf in batches:
            if pdf.empty or u == 0:
                continue
            # Every lot becomes a row per pair, so only a few lots are laid out at a time.
            for rows in row_blocks(len(pdf), PAIR_ROW_BLOCK):
                lots = pdf.iloc[rows]
                X = feature_matrix(lots, tab.inputs)
                inter = interaction_tensor(tab, X, shap_matrix(tab, X)) / tab.scale
                n = len(lots)
                yield pd.DataFrame(
                    {
                        key: np.repeat(lots[key].to_numpy(), u * u),
                        "feature_a": np.tile(np.repeat(names, u), n),
                        "feature_b": np.tile(np.tile(names, u), n),
                        "interaction": inter.ravel(),
                    }
                )

    return run


def interaction_values(lots: DataFrame, model: TreeModel, key: str = "lot_no", tables: ShapTables | None = None) -> DataFrame:
    """Long (key, feature_a, feature_b, interaction) over ordered pairs of split features."""
    spark = lots.sparkSession
    ship_package(spark)
    tab = tables or build_tables(model)
    btab = spark.sparkContext.broadcast(tab)
    schema = T.StructType(
        [
            T.StructField(key, lots.schema[key].dataType),
            T.StructField("feature_a", T.StringType()),
            T.StructField("feature_b", T.StringType()),
            T.StructField("interaction", T.DoubleType()),
        ]
    )
    cols = list(dict.fromkeys([key, *model.inputs]))
    return spread(lots.select(*cols)).mapInPandas(_interaction_batches(btab, key), schema)


def _strength_batches(btab):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tab = btab.value
        names = np.array([tab.inputs[f] for f in tab.used], dtype=object)
        u = len(names)
        for pdf in batches:
            if pdf.empty or u == 0:
                continue
            total = np.zeros((u, u))
            for rows in row_blocks(len(pdf), PAIR_ROW_BLOCK):
                X = feature_matrix(pdf.iloc[rows], tab.inputs)
                total += np.abs(interaction_tensor(tab, X, shap_matrix(tab, X))).sum(axis=0) / tab.scale
            yield pd.DataFrame(
                {
                    "feature_a": np.repeat(names, u),
                    "feature_b": np.tile(names, u),
                    "abs_sum": total.ravel(),
                    "n": np.full(u * u, len(pdf), dtype="int64"),
                }
            )

    return run


def interaction_strength(lots: DataFrame, model: TreeModel, tables: ShapTables | None = None) -> DataFrame:
    """Mean |interaction| per ordered pair over all rows; 0 on the diagonal.

    Each batch sums its own rows' absolute values first, so only
    pairs x batches rows are shuffled, never pairs x lots.
    """
    spark = lots.sparkSession
    ship_package(spark)
    tab = tables or build_tables(model)
    btab = spark.sparkContext.broadcast(tab)
    schema = T.StructType(
        [
            T.StructField("feature_a", T.StringType()),
            T.StructField("feature_b", T.StringType()),
            T.StructField("abs_sum", T.DoubleType()),
            T.StructField("n", T.LongType()),
        ]
    )
    partial = spread(lots.select(*model.inputs)).mapInPandas(_strength_batches(btab), schema)
    agg = partial.groupBy("feature_a", "feature_b").agg(F.sum("abs_sum").alias("s"), F.sum("n").alias("n"))
    return agg.select(
        "feature_a",
        "feature_b",
        F.when(F.col("feature_a") == F.col("feature_b"), F.lit(0.0)).otherwise(F.col("s") / F.col("n")).alias("strength"),
    )


def with_main_driver(df: DataFrame, model: TreeModel, feature: str = "main_driver", value: str = "main_shap_value") -> DataFrame:
    """Add the model feature with the largest |Shapley value| of each row (ties by name) and that value.

    The values of a row are ranked where they are computed, so no row per feature is ever made.
    """
    ship_package(df.sparkSession)
    held = df.sparkSession.sparkContext.broadcast(build_tables(model))

    @F.pandas_udf("feature string, value double")
    def driver(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tab = held.value
        names = sorted(tab.names)
        for inputs in batches:
            if not names:
                yield pd.DataFrame({"feature": [None] * len(inputs), "value": [None] * len(inputs)})
                continue
            phi = shap_matrix(tab, feature_matrix(inputs, tab.inputs))[:, [tab.inputs.index(f) for f in names]] / tab.scale
            top = np.abs(phi).argmax(axis=1)
            yield pd.DataFrame({"feature": [names[i] for i in top], "value": phi[np.arange(len(phi)), top]})

    # The constant keeps the struct non-empty for a model without splits.
    found = df.withColumn("_driver", driver(F.struct(F.lit(0).alias("_"), *(F.col(c) for c in model.inputs))))
    return found.select(*df.columns, F.col("_driver.feature").alias(feature), F.col("_driver.value").alias(value))


def combination_directions(lots: DataFrame, model: TreeModel, medians: dict[str, float | None], rate: str = "defect_rate") -> DataFrame:
    """How each pair of split features moves the prediction where their values are high or low.

    A value is high above the feature's median. A pair's contribution to a lot's prediction is both
    features' own interaction values plus theirs with each other. One row per pair (by name) and
    combination that occurs: n_lots, the mean contribution and the mean rate. Each batch adds up
    its lots per pair first, so pairs x lots are never shuffled.
    """
    spark = lots.sparkSession
    ship_package(spark)
    held = spark.sparkContext.broadcast(build_tables(model))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tab = held.value
        order = sorted(range(len(tab.used)), key=lambda i: tab.inputs[tab.used[i]])
        names = np.array([tab.inputs[tab.used[i]] for i in order], dtype=object)
        a, b = np.triu_indices(len(order), 1)
        middle = np.array([np.nan if medians.get(f) is None else medians[f] for f in names], dtype=float)
        for batch in batches:
            sums = np.zeros((3, 2, 2, len(a)))
            for at in range(0, len(batch) if len(a) else 0, ROW_BLOCK):
                rows = batch.iloc[at : at + ROW_BLOCK]
                X = feature_matrix(rows, tab.inputs)
                inter = interaction_tensor(tab, X, shap_matrix(tab, X))[:, order][:, :, order] / tab.scale
                own = np.diagonal(inter, axis1=1, axis2=2)
                pair = own[:, a] + own[:, b] + 2 * inter[:, a, b]
                high = X[:, [tab.used[i] for i in order]] > middle
                rates = rows[rate].to_numpy(dtype=float)
                for i, j in np.ndindex(2, 2):
                    there = (high[:, a] == i) & (high[:, b] == j)
                    sums[:, i, j] += there.sum(axis=0), (there * pair).sum(axis=0), rates @ there
            i, j, k = np.nonzero(sums[0])
            sides = np.array(["low", "high"], dtype=object)
            n, pair, rates = sums[:, i, j, k]
            yield pd.DataFrame({
                "feature_a": names[a[k]], "side_a": sides[i], "feature_b": names[b[k]], "side_b": sides[j], "n": n.astype(np.int64), "pair": pair, "rate": rates,
            })

    keys = ["feature_a", "side_a", "feature_b", "side_b"]
    partial = lots.select(*dict.fromkeys([rate, *model.inputs])).mapInPandas(run, ", ".join(f"{k} string" for k in keys) + ", n long, pair double, rate double")
    n = F.sum("n")
    return partial.groupBy(*keys).agg(n.alias("n_lots"), (F.sum("pair") / n).alias("mean_contribution"), (F.sum("rate") / n).alias("mean_defect_rate"))
