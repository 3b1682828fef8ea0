"""DuckDB reference SQL for the expected results of the data preparation queries."""

from cytospark.queries.common_sql import (
    MEASUREMENT_COLUMNS,
    CSV_LINES_CTES,
    LABEL_EXPR,
    LATEST_REPORTS_CTE,
    MEASUREMENT_NAMES,
    SAMPLES_CTE,
    SCALER_CTE,
    try_cast_integer,
    try_cast_finite,
    for_each_measurement,
    unpivot_finite_values,
    stratified_folds_cte,
    pearson_query,
    stratified_split_cte,
    variable_cells_cte,
)

CSV_INGEST = f"""
WITH {CSV_LINES_CTES},
typed AS (
    SELECT file_id, line_no,
        max({try_cast_integer("field")}) FILTER (name = 'id') AS id,
        max(field) FILTER (name = 'diagnosis') AS diagnosis,
        {for_each_measurement("max(number) FILTER (name = '{0}') AS {0}")},
        bool_or(name IN {MEASUREMENT_NAMES} AND field IS NOT NULL AND number IS NULL) AS bad_number
    FROM (SELECT *, {try_cast_finite("field")} AS number FROM fields WHERE is_first)
    GROUP BY file_id, line_no),
judged AS (
    SELECT *, CASE WHEN malformed THEN 'malformed' WHEN id IS NULL THEN 'bad_id'
        WHEN bad_number THEN 'bad_number' ELSE 'ok' END AS status
    FROM records LEFT JOIN typed USING (file_id, line_no))
SELECT file_id, line_no, status, if(status = 'ok', id, NULL) AS id,
    if(status = 'ok', diagnosis, NULL) AS diagnosis, {for_each_measurement("if(status = 'ok', {0}, NULL) AS {0}")}
FROM judged"""

CSV_SCHEMA_INFERENCE = f"""
WITH {CSV_LINES_CTES}
SELECT file_id, (place - 1)::INT AS position,
    if(name = '', 'Unnamed: ' || (place - 1), name) AS column_name,
    CASE WHEN n = 0 THEN 'string' WHEN integers = n THEN 'bigint'
        WHEN numbers = non_missing THEN 'double' ELSE 'string' END AS data_type,
    CASE WHEN column_name = 'id' OR column_name ILIKE '%unnamed%' THEN 'dropped'
        WHEN name = 'diagnosis' THEN 'label' WHEN data_type = 'string' THEN 'categorical'
        ELSE 'feature' END AS role,
    n AS records, non_missing
FROM (
    SELECT file_id, place, name, count(line_no) AS n, count(field) AS non_missing,
        count({try_cast_integer("field")}) AS integers, count({try_cast_finite("field")}) AS numbers
    FROM header_columns LEFT JOIN fields USING (file_id, place, name) GROUP BY ALL)"""

CSV_EXPORT = f"""
SELECT id, {MEASUREMENT_COLUMNS}, nullif(site, '') AS site, nullif(remark, '') AS remark,
    nullif(diagnosis, '') AS diagnosis
FROM biopsies"""

TABLE_PROFILE = """
WITH described AS (
    SELECT column_name, (row_number() OVER () - 1)::INT AS position,
        replace(lower(column_type), 'varchar', 'string') AS data_type FROM (DESCRIBE biopsies)),
counted AS (
    UNPIVOT (SELECT count(if(typeof(COLUMNS(*)) = 'DOUBLE' AND COLUMNS(*)::VARCHAR LIKE '%nan',
        NULL, COLUMNS(*))) FROM biopsies)
    ON COLUMNS(*) INTO NAME column_name VALUE non_null)
SELECT column_name, position, data_type, if(data_type = 'string', 'categorical', 'numeric') AS kind,
    (SELECT count(*) FROM biopsies) AS total_rows, non_null
FROM described JOIN counted USING (column_name)"""

LABEL_ENCODING = f"""
SELECT id, diagnosis, {LABEL_EXPR} AS mapped,
    CASE diagnosis WHEN 'M' THEN '1' WHEN 'B' THEN '0' ELSE diagnosis END AS replaced
FROM biopsies"""

FEATURE_ASSEMBLY = f"SELECT id, {LABEL_EXPR} AS label, [{MEASUREMENT_COLUMNS}] AS features FROM biopsies"

MODEL_INPUT_CHECK = f"""
SELECT id, column_name,
    CASE WHEN value IS NULL THEN 'missing' WHEN isnan(value) THEN 'nan'
        ELSE 'infinite' END AS problem,
    site
FROM (SELECT id, site, unnest({MEASUREMENT_NAMES}) AS column_name, unnest([{MEASUREMENT_COLUMNS}]) AS value FROM biopsies)
WHERE value IS NULL OR NOT isfinite(value)
UNION ALL
SELECT id, 'diagnosis', if(diagnosis IS NULL, 'missing', 'unknown_label'), site
FROM biopsies WHERE {LABEL_EXPR} IS NULL"""

FEED_UPSERT = f"""
WITH {LATEST_REPORTS_CTE}
SELECT id, diagnosis, {MEASUREMENT_COLUMNS}, site, remark, message_id
FROM latest LEFT JOIN (SELECT id, remark FROM biopsies) USING (id)
UNION ALL
SELECT id, diagnosis, {MEASUREMENT_COLUMNS}, site, remark, NULL FROM biopsies ANTI JOIN latest USING (id)"""

CORRELATION_JOB = f"""
WITH {CSV_LINES_CTES},
cells AS MATERIALIZED (
    SELECT * FROM (
        SELECT (file_id, line_no) AS record, name,
            if(name = 'diagnosis', CASE field WHEN 'M' THEN 1 WHEN 'B' THEN 0 END,
                {try_cast_finite("field")}) AS value
        FROM fields WHERE is_first AND name NOT IN ('id', '') AND name NOT ILIKE '%unnamed%')
    WHERE value IS NOT NULL)
SELECT column_a, column_b, coalesce(n, 0) AS n, r
FROM (SELECT DISTINCT name AS column_a FROM cells)
CROSS JOIN (SELECT DISTINCT name AS column_b FROM cells)
LEFT JOIN ({pearson_query("cells")}) USING (column_a, column_b)"""

CORRELATION_MATRIX = (
    f"WITH {variable_cells_cte('biopsies', 'id')} {pearson_query('cells')}"
)

CORRELATION_BY_SITE = f"""
WITH {variable_cells_cte("biopsies", "id")}
SELECT * FROM ({pearson_query("cells", "a.site,")}) WHERE column_a < column_b"""

SCALER_STATISTICS = f"WITH {SCALER_CTE} SELECT * FROM scaler"

SCALE_SCREENINGS = f"""
WITH {SCALER_CTE}
SELECT id, {for_each_measurement("max((value - mean) / scale) FILTER (feature = '{0}') AS {0}")}
FROM (SELECT id FROM screenings)
LEFT JOIN ({unpivot_finite_values("screenings", "id")}) USING (id) LEFT JOIN scaler USING (feature)
GROUP BY id"""

STRATIFIED_SPLIT = f"""
WITH {SAMPLES_CTE}, {stratified_split_cte(80)}, {stratified_split_cte(85)}
SELECT id, label, side_80.side AS split_20, side_85.side AS split_15
FROM samples JOIN side_80 USING (id) JOIN side_85 USING (id)"""

STRATIFIED_FOLDS = f"WITH {SAMPLES_CTE}, {stratified_folds_cte('samples')} SELECT id, label, fold FROM folded"

SHUFFLED_FOLDS = f"""
WITH {SAMPLES_CTE}
SELECT id, label, (ntile(5) OVER (ORDER BY md5('42:' || id)) - 1)::INT AS fold FROM samples"""
