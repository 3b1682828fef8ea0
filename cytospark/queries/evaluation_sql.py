"""DuckDB reference SQL for the exact evaluation queries."""

from cytospark.queries.common_sql import (
    AUC_EXPR,
    CONFUSION_COUNTS,
    AVERAGE_PRECISION_EXPR,
    SCORED_CTE,
    thresholds_cte,
)

_THRESHOLDS_CTES = f"{SCORED_CTE}, {thresholds_cte('scored', 'run_id')}"
_FOLD_ACCURACY_CTES = f"""{SCORED_CTE}, folds AS (
    SELECT run_id, fold, avg((label = prediction)::INT) AS accuracy
    FROM scored WHERE fold IS NOT NULL GROUP BY ALL)"""

SCORE_THRESHOLDING = """
SELECT run_id, id, label,
    CASE WHEN probabilities[-1] BETWEEN 0 AND 1 THEN probabilities[-1] END AS score,
    (score > 0.5)::INT AS prediction
FROM model_outputs"""

RUN_SCORECARD = f"""
WITH {SCORED_CTE}
SELECT run_id, n, accuracy, (fp + fn) / n AS error_rate, f1, log_loss FROM (
    SELECT run_id, count(*) AS n, {CONFUSION_COUNTS},
        -avg(label * ln(p) + (1 - label) * ln(1 - p)) AS log_loss
    FROM (SELECT *, least(greatest(score, 1e-7), 1 - 1e-7) AS p FROM scored) GROUP BY run_id)"""

CONFUSION_MATRIX = f"""
WITH {SCORED_CTE}
SELECT *, 100 * n / nullif(sum(n) OVER (PARTITION BY run_id, label), 0) AS percent FROM (
    SELECT run_id, label, prediction, count(score) AS n
    FROM (SELECT DISTINCT run_id FROM scored)
    CROSS JOIN (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) cells(label, prediction)
    LEFT JOIN scored USING (run_id, label, prediction) GROUP BY ALL)"""

CLASSIFICATION_REPORT = f"""
WITH {SCORED_CTE},
classes AS (
    SELECT run_id, class::VARCHAR AS entry,
        coalesce(avg((label = class)::INT) FILTER (prediction = class), 0) AS "precision",
        coalesce(avg((prediction = class)::INT) FILTER (label = class), 0) AS recall,
        coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1,
        count(*) FILTER (label = class) AS support
    FROM scored, (VALUES (0), (1)) classes(class) GROUP BY run_id, class)
SELECT * FROM classes
UNION ALL
SELECT run_id, 'macro avg', avg("precision"), avg(recall), avg(f1), sum(support)::BIGINT
FROM classes GROUP BY run_id
UNION ALL
SELECT run_id, 'weighted avg', weighted_avg("precision", support), weighted_avg(recall, support),
    weighted_avg(f1, support), sum(support)::BIGINT
FROM classes GROUP BY run_id
UNION ALL
SELECT run_id, 'accuracy', NULL, NULL, avg((label = prediction)::INT), count(*)
FROM scored GROUP BY run_id"""

ROC_CURVE = f"""
WITH {_THRESHOLDS_CTES}
SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY score DESC) AS point,
    score AS threshold, fp, tp, fp / all_neg AS fpr, tp / all_pos AS tpr
FROM thresholds WHERE thresholds.point = 1 OR NOT same_step
UNION ALL
SELECT run_id, 0, NULL, 0, 0, 0 / all_neg, 0 / all_pos FROM thresholds WHERE point = 1"""

PR_CURVE = f"""
WITH {_THRESHOLDS_CTES}
SELECT run_id, point, score AS threshold, tp / (tp + fp) AS "precision", tp / all_pos AS recall
FROM thresholds
UNION ALL
SELECT DISTINCT run_id, 0, NULL::DOUBLE, 1, 0 FROM scored"""

ROC_AUC = f"""
WITH {_THRESHOLDS_CTES}
SELECT run_id, max(tp) AS positives, max(fp) AS negatives, {AUC_EXPR} AS auc
FROM thresholds GROUP BY run_id"""

AVERAGE_PRECISION = f"""
WITH {_THRESHOLDS_CTES}
SELECT run_id, max(tp + fp) AS n, max(tp) AS positives, {AVERAGE_PRECISION_EXPR} AS average_precision
FROM thresholds GROUP BY run_id"""

CV_SUMMARY = f"""
WITH {_FOLD_ACCURACY_CTES}
SELECT run_id, count(*)::INT AS folds, avg(accuracy) AS cv_mean, var_pop(accuracy) AS cv_variance,
    stddev_pop(accuracy) AS cv_std
FROM folds GROUP BY run_id"""

BEST_CANDIDATE = f"""
WITH {_FOLD_ACCURACY_CTES},
competing AS (
    SELECT *, count(*) OVER family AS candidates, max(mean_accuracy) OVER family AS highest
    FROM model_runs JOIN (
        SELECT run_id, avg(accuracy) AS mean_accuracy FROM folds WHERE fold BETWEEN 0 AND 4
        GROUP BY run_id HAVING count(*) = 5) USING (run_id)
    WINDOW family AS (PARTITION BY family))
SELECT family, candidates, run_id, grid_position, params.*, mean_accuracy
FROM competing WHERE mean_accuracy >= highest - 1e-12
QUALIFY row_number() OVER (PARTITION BY family ORDER BY grid_position, run_id) = 1"""

METRICS_BY_SITE = f"""
WITH {SCORED_CTE},
located AS (SELECT scored.*, site FROM scored LEFT JOIN biopsies USING (id)),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY run_id, site ORDER BY score)
        + (count(*) OVER (PARTITION BY run_id, site, score) - 1) / 2 AS mid_rank FROM located)
SELECT run_id, site, count(*) AS n, count(*) FILTER (label > prediction) AS false_negatives,
    avg((label = prediction)::INT) AS accuracy,
    (sum(mid_rank * label) - sum(label) * (sum(label) + 1) / 2)
        / nullif(sum(label) * sum(1 - label), 0) AS auc
FROM ranked GROUP BY run_id, site"""
