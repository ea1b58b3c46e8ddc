"""Scoring restated in DuckDB SQL, as a recursive descent. Tests compare the jobs with these."""

from claimwright.plans.preparation_sql import CLAIM_FEATURES
from claimwright.plans.reporting_sql import round_sql
from claimwright.schemas import FEATURES

TREE_NODES = "SELECT run_id, tree_id, unnest(nodes, recursive := true) FROM model_trees"
FEATURE_VALUES = f"[{', '.join(FEATURES)}]::DOUBLE[]"


def margins(claims: str, runs: str = "run_id = 'production'") -> str:
    """SQL for the margin of each of the claims under each of the chosen runs."""
    return f"""(
    WITH RECURSIVE tree_nodes AS (
      SELECT *, list_position({list(FEATURES)}, feature) AS slot FROM ({TREE_NODES}) WHERE {runs}
    ),
    descent AS (
      SELECT claim_id, {FEATURE_VALUES} AS inputs, tree_id, node
      FROM {claims} JOIN tree_nodes ON node = 0
      UNION ALL
      SELECT claim_id, inputs, tree_id,
             CASE WHEN inputs[slot] < threshold THEN left_node ELSE right_node END
      FROM descent JOIN tree_nodes USING (tree_id, node) WHERE feature IS NOT NULL
    )
    SELECT run_id, claim_id, sum(leaf_value) AS margin
    FROM descent JOIN tree_nodes USING (tree_id, node) GROUP BY ALL)"""


DECISION_COLUMNS = """
claim_id, 1 / (1 + exp(margin)) AS denial_probability,
CASE WHEN margin <= 0 THEN 'DENIED' ELSE 'APPROVED' END AS predicted_status,
CASE WHEN denial_probability > 0.6 THEN 'HIGH' WHEN denial_probability > 0.35 THEN 'MEDIUM'
     ELSE 'LOW' END AS risk_level"""

PRECHECK_DECISIONS = f"SELECT {DECISION_COLUMNS} FROM {margins('precheck_claims')}"

RAW_CLAIM_DECISIONS = f"SELECT {DECISION_COLUMNS} FROM {margins(f'({CLAIM_FEATURES})')}"

PREDICTION_CTES = f"""
WITH predictions AS (
  SELECT run_id, margin, denial_flag AS actual, (margin > 0)::INT AS predicted
  FROM {margins("precheck_claims", "true")} JOIN precheck_claims USING (claim_id)
  WHERE denial_flag IN (0, 1)
),
classes AS (
  SELECT run_id, flag, count(*) FILTER (actual = flag) AS support,
         count(*) FILTER (actual = flag AND predicted = flag) AS hits,
         coalesce(hits / nullif(count(*) FILTER (predicted = flag), 0), 0) AS precision_score,
         coalesce(hits / nullif(support, 0), 0) AS recall_score,
         coalesce(2 * precision_score * recall_score / nullif(precision_score + recall_score, 0), 0)
           AS f1_score
  FROM (SELECT *, unnest([0, 1]) AS flag FROM predictions) GROUP BY run_id, flag
)"""

STORED_MODEL_COMPARISON = f"""{PREDICTION_CTES},
runs AS (
  SELECT run_id, count(*) AS labelled_claims, avg((actual = predicted)::INT) AS accuracy,
         (sum(mean_rank * actual) - sum(actual) * (sum(actual) + 1) / 2)
           / nullif(sum(actual) * sum(1 - actual), 0) AS area
  FROM (SELECT *, rank() OVER (PARTITION BY run_id ORDER BY margin)
                    + (count(*) OVER (PARTITION BY run_id, margin) - 1) / 2 AS mean_rank
        FROM predictions)
  GROUP BY run_id
)
SELECT run_id, labelled_claims, {round_sql("accuracy", 4)} AS accuracy,
       {round_sql("precision_score", 4)} AS denied_precision,
       {round_sql("recall_score", 4)} AS denied_recall, {round_sql("f1_score", 4)} AS denied_f1,
       {round_sql("area", 4)} AS roc_auc,
       row_number() OVER (ORDER BY area DESC NULLS LAST, run_id) = 1 AS selected
FROM runs JOIN classes USING (run_id) WHERE flag = 0"""

CONFUSION_MATRICES = f"""{PREDICTION_CTES}
SELECT run_id, flag AS actual_flag, unnest([flag, 1 - flag]) AS predicted_flag,
       unnest([hits, support - hits]) AS claim_count
FROM classes"""

CLASS_REPORTS = f"""{PREDICTION_CTES}
SELECT run_id, ['denied', 'approved'][flag + 1] AS report_line, precision_score, recall_score,
       f1_score, support
FROM classes
UNION ALL
SELECT run_id, 'macro', avg(precision_score), avg(recall_score), avg(f1_score), sum(support)::BIGINT
FROM classes GROUP BY run_id
UNION ALL
SELECT run_id, 'weighted', sum(precision_score * support) / sum(support),
       sum(recall_score * support) / sum(support), sum(f1_score * support) / sum(support),
       sum(support)::BIGINT
FROM classes GROUP BY run_id
UNION ALL
SELECT run_id, 'accuracy', NULL, NULL, sum(hits) / sum(support), sum(support)::BIGINT
FROM classes GROUP BY run_id"""

FEATURE_IMPORTANCES = f"""
SELECT *, mean_gain / sum(mean_gain) OVER (PARTITION BY run_id) AS importance,
       (row_number() OVER (PARTITION BY run_id ORDER BY mean_gain DESC, feature))::INT
         AS importance_rank
FROM (SELECT run_id, feature, count(*) AS split_count, avg(gain) AS mean_gain
      FROM ({TREE_NODES}) WHERE feature IS NOT NULL GROUP BY ALL)"""
