"""DuckDB reference SQL for the final results of the exact streaming queries over the full input."""

from cytospark.queries.common_sql import (
    MEASUREMENT_COLUMNS,
    CONFUSION_COUNTS,
    IS_TRAINABLE,
    LATEST_REPORTS_CTE,
    HAS_FINITE_MEASUREMENTS,
    SCALER_CTE,
    SCORED_CTE,
    STD_EXPR,
    VOTE_AGGREGATES,
    unpivot_finite_values,
    nearest_centres_ctes,
    neighbours,
    select_knn_input,
    pearson_query,
    variable_cells_cte,
)
from cytospark.queries.graph_sql import COHORT_MEMBERS
from cytospark.queries.preparation_sql import CSV_INGEST

_MESSAGES_CTE = """messages AS MATERIALIZED (
    SELECT DISTINCT ON (message_id) *,
        make_timestamp(epoch_us(coalesce(reported_at, received_at)))::DATE AS day
    FROM biopsy_feed)"""

STREAM_CSV_INGEST = f"""
SELECT file_id, count(*) FILTER (status = 'ok') AS accepted,
    count(*) FILTER (status <> 'ok') AS rejected,
    count(*) FILTER (diagnosis = 'M') AS malignant, count(*) FILTER (diagnosis = 'B') AS benign
FROM biopsy_files LEFT JOIN ({CSV_INGEST}) USING (file_id) GROUP BY file_id"""

STREAM_LATEST_REPORTS = f"""
WITH {LATEST_REPORTS_CTE}
SELECT id, message_id, reported_at, diagnosis, {MEASUREMENT_COLUMNS}, site FROM latest"""

STREAM_COHORTS = COHORT_MEMBERS

STREAM_SCALER_STATISTICS = f"""
WITH {_MESSAGES_CTE}, {SCALER_CTE}
SELECT daily.*, (daily.mean - scaler.mean) / scale AS shift
FROM (SELECT day, feature, count(*) AS n, avg(value) AS mean, {STD_EXPR} AS std
      FROM ({unpivot_finite_values("messages", "day")}) GROUP BY day, feature) daily
JOIN scaler USING (feature)"""

STREAM_CORRELATION = f"""
WITH {_MESSAGES_CTE}, {variable_cells_cte("messages", "message_id")} {pearson_query("cells")}"""

STREAM_CLUSTER_COUNTS = f"""
WITH {_MESSAGES_CTE}, {nearest_centres_ctes("messages", "message_id")}
SELECT day, centre_id, count(*) AS n, sum(squared_distance) AS wcss
FROM assigned JOIN messages USING (message_id) GROUP BY ALL"""

STREAM_DAILY_CONFUSION = f"""
WITH {SCORED_CTE}
SELECT run_id, make_timestamp(epoch_us(scored_at))::DATE AS day, {CONFUSION_COUNTS}
FROM scored GROUP BY run_id, day"""

_NEIGHBOURS_CTE = neighbours(
    "found",
    select_knn_input("biopsies", IS_TRAINABLE),
    select_knn_input("messages", HAS_FINITE_MEASUREMENTS, key="message_id"),
    5,
)

STREAM_KNN_SCORING = f"""
WITH {_MESSAGES_CTE}, {_NEIGHBOURS_CTE}
SELECT message_id, messages.id, {VOTE_AGGREGATES}
FROM messages JOIN found ON message_id = found.id GROUP BY ALL"""
