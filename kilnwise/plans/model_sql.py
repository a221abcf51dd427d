"""Expected-result SQL of the model and request jobs, in DuckDB dialect.

Tree scoring is a recursive descent: every (model, lot, tree) starts at
node 0 and follows the split rule until a leaf. The saved models fix the
trees, so these statements state exactly what scoring, errors, per-round
curves and importances must return.
"""

from __future__ import annotations

from kilnwise.plans.prepare_sql import BUILD_LOT_DATASET
from kilnwise.schemas import feature_names

_FEATS = ", ".join(feature_names())

_WALK = f"""
lots AS ({BUILD_LOT_DATASET}),
lv AS (UNPIVOT lots ON {_FEATS} INTO NAME feature VALUE value),
n AS (SELECT * FROM tree_nodes WHERE model_id IN (SELECT model_id FROM chosen)),
walk(model_id, lot_no, tree_id, node_id) AS (
  SELECT r.model_id, l.lot_no, r.tree_id, 0
  FROM lots l CROSS JOIN (SELECT DISTINCT model_id, tree_id FROM n) r
  UNION ALL
  SELECT w.model_id, w.lot_no, w.tree_id,
         CASE WHEN v.value IS NULL OR isnan(v.value) THEN
                   CASE WHEN nd.missing_left THEN nd.left_child ELSE nd.right_child END
              WHEN v.value < nd.threshold THEN nd.left_child ELSE nd.right_child END
  FROM walk w
  JOIN n nd ON nd.model_id = w.model_id AND nd.tree_id = w.tree_id AND nd.node_id = w.node_id
  LEFT JOIN lv v ON v.lot_no = w.lot_no AND v.feature = nd.feature
  WHERE nd.feature IS NOT NULL),
leaves AS (
  SELECT w.model_id, w.lot_no, w.tree_id, nd.leaf_value
  FROM walk w JOIN n nd ON nd.model_id = w.model_id AND nd.tree_id = w.tree_id AND nd.node_id = w.node_id
  WHERE nd.feature IS NULL),
pred AS (
  SELECT l.model_id, l.lot_no, (m.base_score + sum(l.leaf_value)) / m.scale_factor AS predicted_defect_rate
  FROM leaves l JOIN trained_models m USING (model_id)
  GROUP BY l.model_id, l.lot_no, m.base_score, m.scale_factor)
"""

_LATEST = "chosen AS (SELECT max(model_id) AS model_id FROM trained_models),"
_ALL_MODELS = "chosen AS (SELECT model_id FROM trained_models),"

LATEST_MODEL_NODES = """
SELECT * FROM tree_nodes WHERE model_id = (SELECT max(model_id) FROM trained_models)
"""

PREDICT_LOTS = f"WITH RECURSIVE {_LATEST} {_WALK} SELECT lot_no, model_id, predicted_defect_rate FROM pred"

LOT_ERRORS = f"""
WITH RECURSIVE {_LATEST} {_WALK}
SELECT p.lot_no, l.defect_rate AS actual_defect_rate, p.predicted_defect_rate,
       abs(l.defect_rate - p.predicted_defect_rate) AS absolute_error,
       (l.defect_rate - p.predicted_defect_rate) ^ 2 AS squared_error
FROM pred p JOIN lots l USING (lot_no)
"""

MODEL_METRICS = f"""
WITH RECURSIVE {_ALL_MODELS} {_WALK}
SELECT p.model_id, count(*) AS n_lots,
       avg(abs(l.defect_rate - p.predicted_defect_rate)) AS mae,
       sqrt(avg((l.defect_rate - p.predicted_defect_rate) ^ 2)) AS rmse,
       CASE WHEN min(l.defect_rate) = max(l.defect_rate) THEN NULL
            ELSE 1 - sum((l.defect_rate - p.predicted_defect_rate) ^ 2) / (var_pop(l.defect_rate) * count(*)) END AS r2
FROM pred p JOIN lots l USING (lot_no) GROUP BY p.model_id
"""

ACTUAL_VS_PREDICTED = f"""
WITH RECURSIVE {_LATEST} {_WALK}
SELECT p.lot_no, l.defect_rate AS actual_defect_rate, p.predicted_defect_rate,
       CAST(row_number() OVER (ORDER BY l.defect_rate, p.lot_no) AS INTEGER) AS position
FROM pred p JOIN lots l USING (lot_no)
"""

GAIN_IMPORTANCE = """
WITH g AS (SELECT model_id, feature, avg(gain) AS importance FROM tree_nodes
           WHERE feature IS NOT NULL GROUP BY model_id, feature)
SELECT model_id, feature, importance,
       CAST(row_number() OVER (PARTITION BY model_id ORDER BY importance DESC, feature) AS INTEGER) AS rank
FROM g
"""

BOOSTING_ROUND_CURVE = f"""
WITH RECURSIVE {_ALL_MODELS} {_WALK},
cum AS (
  SELECT l.model_id, l.lot_no, l.tree_id + 1 AS rounds,
         (m.base_score + sum(l.leaf_value) OVER (PARTITION BY l.model_id, l.lot_no ORDER BY l.tree_id)) / m.scale_factor AS p
  FROM leaves l JOIN trained_models m USING (model_id)),
curve AS (
  SELECT c.model_id, CAST(c.rounds AS INTEGER) AS rounds, sqrt(avg((x.defect_rate - c.p) ^ 2)) AS rmse
  FROM cum c JOIN lots x USING (lot_no) GROUP BY c.model_id, c.rounds),
flagged AS (
  SELECT *, rmse < coalesce(min(rmse) OVER (PARTITION BY model_id ORDER BY rounds
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 'infinity'::DOUBLE) AS new_best FROM curve),
best AS (
  SELECT model_id, rounds, rmse,
         CAST(max(CASE WHEN new_best THEN rounds END) OVER (PARTITION BY model_id ORDER BY rounds
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS best_round FROM flagged)
SELECT model_id, rounds, rmse, best_round,
       coalesce(rounds = min(CASE WHEN rounds - best_round = 50 THEN rounds END) OVER (PARTITION BY model_id), false) AS stop
FROM best
"""

SELECT_REQUESTED_LOTS = f"""
WITH lots AS ({BUILD_LOT_DATASET}),
kept AS (SELECT * FROM lot_requests WHERE lot_no IN (SELECT lot_no FROM lots)),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY request_id ORDER BY seq) AS INTEGER) AS position FROM kept)
SELECT request_id, position, seq, lot_no FROM ranked WHERE max_lots IS NULL OR position <= max_lots
"""

LOT_BASE_ROWS = f"""
WITH sel AS ({SELECT_REQUESTED_LOTS}), lots AS ({BUILD_LOT_DATASET})
SELECT DISTINCT s.request_id, s.lot_no, l.defect_rate, {", ".join("l." + f for f in feature_names())}
FROM sel s JOIN lots l USING (lot_no)
"""

TUNABLE_FEATURES = """
WITH t AS (SELECT tag_label, tunable, row_number() OVER () AS k FROM sensor_tags),
c AS (SELECT tag_label, k, replace(replace(replace(replace(replace(tag_label, ' ', '_'), '/', '_'), '.', ''), '(', ''), ')', '') AS col
      FROM t WHERE tunable),
f AS (SELECT col || '_mean' AS feature, tag_label, k, 0 AS s FROM c
      UNION ALL SELECT col || '_std', tag_label, k, 1 FROM c)
SELECT feature, tag_label, CAST(row_number() OVER (ORDER BY k, s) AS INTEGER) AS position FROM f
"""


def _t(x: str) -> str:
    return f"(sign({x}) * greatest(abs({x}) - 0.5, 0))"


BEST_REGULARIZED_SPLITS = f"""
WITH lots AS ({BUILD_LOT_DATASET}),
m AS (SELECT avg(defect_rate * 100000) AS p FROM lots),
g AS (SELECT l.lot_no, m.p - l.defect_rate * 100000 AS g, {", ".join("l." + f for f in feature_names())} FROM lots l, m),
long AS (UNPIVOT g ON {_FEATS} INTO NAME feature VALUE value),
pv AS (SELECT feature, value, sum(g) AS gs, CAST(count(*) AS DOUBLE) AS h FROM long GROUP BY feature, value),
run AS (
  SELECT feature, value,
         sum(gs) OVER (PARTITION BY feature ORDER BY value ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS gl,
         sum(h) OVER (PARTITION BY feature ORDER BY value ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS hl,
         sum(gs) OVER (PARTITION BY feature) AS gt, sum(h) OVER (PARTITION BY feature) AS ht,
         lead(value) OVER (PARTITION BY feature ORDER BY value) AS nv
  FROM pv),
c AS (SELECT feature, (value + nv) / 2 AS threshold, gl, hl, gt - gl AS gr, ht - hl AS hr, gt, ht
      FROM run WHERE nv IS NOT NULL AND hl >= 5 AND ht - hl >= 5),
s AS (SELECT *, {_t("gl")} ^ 2 / (hl + 3) + {_t("gr")} ^ 2 / (hr + 3) - {_t("gt")} ^ 2 / (ht + 3) AS gain FROM c),
b AS (SELECT *, row_number() OVER (PARTITION BY feature ORDER BY gain DESC, threshold) AS rn FROM s)
SELECT feature, threshold, gain, CAST(hl AS BIGINT) AS left_count, CAST(hr AS BIGINT) AS right_count,
       -0.1 * {_t("gl")} / (hl + 3) AS left_weight, -0.1 * {_t("gr")} / (hr + 3) AS right_weight
FROM b WHERE rn = 1
"""
