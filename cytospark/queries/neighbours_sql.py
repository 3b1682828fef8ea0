"""DuckDB reference SQL for the exact nearest-neighbour queries."""

from cytospark.queries.common_sql import (
    AUC_EXPR,
    CONFUSION_COUNTS,
    IS_TRAINABLE,
    HAS_FINITE_MEASUREMENTS,
    AVERAGE_PRECISION_EXPR,
    SAMPLES_CTE,
    VOTE_AGGREGATES,
    stratified_folds_cte,
    neighbours,
    select_knn_input,
    stratified_split_cte,
    thresholds_cte,
)

_BIOPSIES = select_knn_input("biopsies", IS_TRAINABLE)
_SCREENINGS = select_knn_input("screenings", HAS_FINITE_MEASUREMENTS)
_SITE_NEIGHBOURS_CTE = neighbours(
    "found",
    select_knn_input("biopsies", IS_TRAINABLE, "site"),
    select_knn_input("screenings", HAS_FINITE_MEASUREMENTS, "site"),
    5,
)
_FOLD_NEIGHBOURS_CTE = neighbours(
    "in_folds",
    select_knn_input("folded, range(5) held(out)", "fold <> out", "out::INT"),
    select_knn_input("folded", "true", "fold"),
    19,
)


def _votes_per_k(table: str) -> str:
    return f"""SELECT part, id, label, k::INT AS k, {VOTE_AGGREGATES}
        FROM {table} JOIN range(1, 20) ks(k) ON rank <= k GROUP BY ALL"""


KNN_NEIGHBOURS = f"""
WITH {neighbours("found", _BIOPSIES, _SCREENINGS, 19)}
SELECT id, rank, neighbour_id, neighbour_label, distance FROM found"""

KNN_CLASSIFY = f"""
WITH {neighbours("found", _BIOPSIES, _SCREENINGS, 5)}
SELECT id, label, {VOTE_AGGREGATES} FROM found GROUP BY ALL"""

KNN_ERROR_SWEEP = f"""
WITH {neighbours("found", _BIOPSIES, select_knn_input("screenings", IS_TRAINABLE), 19)}
SELECT *, errors / n AS error_rate, row_number() OVER (ORDER BY errors, k) = 1 AS is_best
FROM (SELECT k, count(*) AS n, count(*) FILTER (label <> prediction) AS errors
      FROM ({_votes_per_k("found")}) GROUP BY k)"""

KNN_CROSS_VALIDATION = f"""
WITH {SAMPLES_CTE}, {stratified_folds_cte("samples")}, {_FOLD_NEIGHBOURS_CTE}
SELECT *, correct / n AS accuracy, avg(correct / n) OVER (PARTITION BY k) AS mean_accuracy
FROM (SELECT k, part AS fold, count(*) AS n, count(*) FILTER (label = prediction) AS correct
      FROM ({_votes_per_k("in_folds")}) GROUP BY ALL)"""

KNN_BY_SITE = f"""
WITH {_SITE_NEIGHBOURS_CTE}
SELECT id, site, count(rank)::INT AS neighbours, {VOTE_AGGREGATES}
FROM screenings LEFT JOIN found USING (id) WHERE {HAS_FINITE_MEASUREMENTS} GROUP BY ALL"""

KNN_JOB = f"""
WITH {SAMPLES_CTE}, {stratified_split_cte(80)},
training AS (SELECT * FROM samples JOIN side_80 USING (id) WHERE side = 'train'),
testing AS (SELECT * FROM samples JOIN side_80 USING (id) WHERE side = 'test'),
{neighbours("found", select_knn_input("training", "true"), select_knn_input("testing", "true"), 19)},
votes AS MATERIALIZED ({_votes_per_k("found")}),
best AS (SELECT k FROM votes GROUP BY k ORDER BY count(*) FILTER (label <> prediction), k LIMIT 1),
scored AS (SELECT * FROM votes JOIN best USING (k)),
{thresholds_cte("scored", "k")}, {stratified_folds_cte("training")}, {_FOLD_NEIGHBOURS_CTE},
accuracies AS (
    SELECT avg((label = prediction)::INT) AS share
    FROM ({_votes_per_k("in_folds")}) JOIN best USING (k) GROUP BY part)
SELECT * FROM
    (SELECT k AS best_k FROM best),
    (SELECT count(*) AS train_rows FROM training),
    (SELECT count(*) AS test_rows FROM testing),
    (SELECT avg(share) AS cv_mean, var_pop(share) AS cv_variance, stddev_pop(share) AS cv_std
     FROM accuracies),
    (SELECT {CONFUSION_COUNTS} FROM scored),
    (SELECT {AUC_EXPR} AS auc, {AVERAGE_PRECISION_EXPR} AS average_precision FROM thresholds)"""
