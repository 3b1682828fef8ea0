"""DuckDB reference SQL for the clustering queries that use predefined centres."""

from cytospark.queries.common_sql import SQUARED_DISTANCE, nearest_centres_ctes

_ASSIGNED_CTES = nearest_centres_ctes("biopsies", "id")

ASSIGN_CLUSTERS = f"""
WITH {_ASSIGNED_CTES}
SELECT id, centre_id, squared_distance FROM biopsies LEFT JOIN assigned USING (id)"""

CLUSTER_SUMMARY = f"""
WITH {_ASSIGNED_CTES}
SELECT centre_id, count(id) AS n, coalesce(sum(squared_distance), 0) AS wcss,
    (SELECT sum(squared_distance) FROM assigned) AS total_wcss,
    count(*) FILTER (diagnosis = 'M') AS malignant, count(*) FILTER (diagnosis = 'B') AS benign,
    n - malignant - benign AS undiagnosed,
    malignant / nullif(malignant + benign, 0) AS malignant_share
FROM scaled_centres LEFT JOIN assigned USING (centre_id) LEFT JOIN biopsies USING (id)
GROUP BY centre_id"""

SILHOUETTE_EXACT = f"""
WITH {_ASSIGNED_CTES},
members AS MATERIALIZED (SELECT * FROM points JOIN assigned USING (id)),
means AS (
    SELECT a.id, a.centre_id, b.centre_id AS other,
        avg(sqrt({SQUARED_DISTANCE})) FILTER (a.id <> b.id) AS mean
    FROM members a, members b GROUP BY ALL),
per_row AS (
    SELECT id, centre_id, min(mean) FILTER (other = centre_id) AS a,
        min(mean) FILTER (other <> centre_id) AS b,
        CASE WHEN b IS NULL THEN NULL WHEN a IS NULL OR a = b THEN 0
            ELSE (b - a) / greatest(a, b) END AS s
    FROM means GROUP BY id, centre_id)
SELECT centre_id, count(*) AS n, avg(s) AS silhouette, (SELECT avg(s) FROM per_row) AS overall
FROM per_row GROUP BY centre_id"""
