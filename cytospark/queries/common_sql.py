"""DuckDB SQL fragments shared by the reference queries."""

from cytospark.schema import MEASUREMENTS

MEASUREMENT_COLUMNS = ", ".join(MEASUREMENTS)
MEASUREMENT_NAMES = str(list(MEASUREMENTS))
LABEL_EXPR = "CASE diagnosis WHEN 'M' THEN 1 WHEN 'B' THEN 0 END"
HAS_FINITE_MEASUREMENTS = " AND ".join(f"isfinite({name})" for name in MEASUREMENTS)
IS_TRAINABLE = f"diagnosis IN ('M', 'B') AND {HAS_FINITE_MEASUREMENTS}"

SCORED_CTE = """scored AS (
    SELECT *, probabilities[-1] AS score, (probabilities[-1] > 0.5)::INT AS prediction
    FROM model_outputs WHERE label IN (0, 1) AND probabilities[-1] BETWEEN 0 AND 1)"""

CONFUSION_COUNTS = """
    count(*) FILTER (label = 0 AND prediction = 0) AS tn,
    count(*) FILTER (label = 0 AND prediction = 1) AS fp,
    count(*) FILTER (label = 1 AND prediction = 0) AS fn,
    count(*) FILTER (label = 1 AND prediction = 1) AS tp,
    (tp + tn) / count(*) AS accuracy,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1"""


def for_each_measurement(template: str, separator: str = ", ") -> str:
    """Substitute each measurement name for ``{0}`` in the template and join the results."""
    return separator.join(template.format(name) for name in MEASUREMENTS)


def try_cast_integer(expr: str) -> str:
    """Build an expression that casts a string to an integer, or null if it is invalid."""
    is_integer = f"regexp_full_match({expr}, ' *[+-]?[0-9]+ *')"
    return f"CASE WHEN {is_integer} THEN TRY_CAST({expr} AS BIGINT) END"


def try_cast_finite(expr: str) -> str:
    """Build an expression that casts a string to a finite double, or null if it is invalid."""
    pattern = " *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *"
    value = f"TRY_CAST({expr} AS DOUBLE)"
    is_number = f"regexp_full_match({expr}, '{pattern}') AND isfinite({value})"
    return f"CASE WHEN {is_number} THEN {value} END"


def unpivot_finite_values(table: str, keys: str) -> str:
    """Build a query that unpivots finite measurements into ``(keys, feature, value)`` rows."""
    return f"""SELECT * FROM (
        SELECT {keys}, unnest({MEASUREMENT_NAMES}) AS feature, unnest([{MEASUREMENT_COLUMNS}]) AS value FROM {table})
        WHERE isfinite(value)"""


STD_EXPR = "if(min(value) = max(value), 0, stddev_pop(value))"

SCALER_CTE = f"""scaler AS (
    SELECT feature, count(value) AS n, avg(value) AS mean, {STD_EXPR} AS std,
        if(std = 0, 1, std) AS scale
    FROM (SELECT unnest({MEASUREMENT_NAMES}) AS feature)
    LEFT JOIN ({unpivot_finite_values("biopsies", "id")}) USING (feature) GROUP BY feature)"""

SCALER_AGGREGATES = for_each_measurement(
    "avg({0}) AS m_{0}, if(min({0}) = max({0}), 1, stddev_pop({0})) AS s_{0}"
)
STANDARDISED_COLUMNS = for_each_measurement("({0} - m_{0}) / s_{0} AS {0}")
SQUARED_DISTANCE = for_each_measurement("(a.{0} - b.{0}) * (a.{0} - b.{0})", " + ")


def pearson_query(cells_table: str, group_by: str = "") -> str:
    """Build a query for pairwise Pearson correlations over ``(record, name, value)`` rows."""
    non_null_filter = "FILTER (a.value + b.value IS NOT NULL)"
    return f"""
    SELECT {group_by} a.name AS column_a, b.name AS column_b, count(a.value + b.value) AS n,
        CASE WHEN min(a.value) {non_null_filter} < max(a.value) {non_null_filter}
              AND min(b.value) {non_null_filter} < max(b.value) {non_null_filter} THEN corr(a.value, b.value) END AS r
    FROM {cells_table} a JOIN {cells_table} b USING (record) GROUP BY {group_by} a.name, b.name"""


def variable_cells_cte(table: str, record_key: str) -> str:
    """Build the ``cells(record, site, name, value)`` CTE of measurements and encoded diagnosis."""
    return f"""cells AS (
    SELECT {record_key} AS record, site, unnest(['diagnosis'] || {MEASUREMENT_NAMES}) AS name,
        unnest([{LABEL_EXPR}, {for_each_measurement("CASE WHEN isfinite({0}) THEN {0} END")}]) AS value FROM {table})"""


def _split_csv_fields(line_expr: str) -> str:
    field_pattern = '("(?:[^"]|"")*"|[^",]*)'
    return f"""CASE WHEN regexp_full_match({line_expr} || ',', '({field_pattern},)+') THEN
        [if(f LIKE '"%', replace(f[2:-2], '""', '"'), f)
         FOR f IN regexp_extract_all({line_expr} || ',', '{field_pattern},', 1)] END"""


CSV_LINES_CTES = rf"""split AS (
    SELECT file_id,
        regexp_split_to_array(regexp_replace(content, '^\x{{FEFF}}', ''), '\r?\n') AS parts
    FROM biopsy_files),
lines AS MATERIALIZED (
    SELECT file_id, line_no::INT AS line_no, {_split_csv_fields("text")} AS fields
    FROM (SELECT file_id, unnest(parts) AS text, generate_subscripts(parts, 1) AS line_no
          FROM split)
    WHERE text <> ''),
headers AS MATERIALIZED (
    SELECT file_id, line_no AS header_no,
        [regexp_replace(f, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') FOR f IN fields] AS names
    FROM lines QUALIFY line_no = min(line_no) OVER (PARTITION BY file_id)),
header_columns AS (
    SELECT file_id, unnest(names) AS name, generate_subscripts(names, 1) AS place FROM headers),
records AS (
    SELECT file_id, line_no, fields, coalesce(len(fields) > len(names), true) AS malformed
    FROM lines JOIN headers USING (file_id) WHERE line_no > header_no),
fields AS MATERIALIZED (
    SELECT file_id, line_no, name, place,
        CASE WHEN fields[place] NOT IN ('', 'NA', 'NaN') THEN fields[place] END AS field,
        place = min(place) OVER (PARTITION BY file_id, name) AS is_first
    FROM records JOIN header_columns USING (file_id) WHERE NOT malformed)"""


def stratified_split_cte(train_percent: int) -> str:
    """Build ``side_<train_percent>(id, side)``, a stratified train/test split of ``samples``."""
    return f"""quota_{train_percent} AS (
    SELECT label, count(*) AS size, sum(count(*)) OVER () AS n, {train_percent} * n // 100 AS places,
        places * size // n AS whole, places * size % n AS remainder FROM samples GROUP BY label),
side_{train_percent} AS (
    SELECT id, if(row_number() OVER (PARTITION BY label ORDER BY md5('42:' || id)) <= quota,
        'train', 'test') AS side
    FROM samples JOIN (
        SELECT label, whole + (row_number() OVER (ORDER BY remainder DESC, label)
            <= places - sum(whole) OVER ())::INT AS quota FROM quota_{train_percent}) USING (label))"""


def stratified_folds_cte(table: str) -> str:
    """Build the ``folded`` CTE, which assigns each sample in ``table`` a stratified ``fold``."""
    return f"""dealt AS (
    SELECT label, ((row_number() OVER (ORDER BY first_id, id) - 1) % 5)::INT AS fold
    FROM (SELECT id, label, min(id) OVER (PARTITION BY label) AS first_id FROM {table})),
folded AS MATERIALIZED (
    SELECT * EXCLUDE (place)
    FROM (SELECT *, row_number() OVER (PARTITION BY label ORDER BY id) AS place FROM {table})
    JOIN (SELECT *, row_number() OVER (PARTITION BY label ORDER BY fold) AS place FROM dealt)
    USING (label, place))"""


SAMPLES_CTE = f"samples AS MATERIALIZED (SELECT *, {LABEL_EXPR} AS label FROM biopsies WHERE {IS_TRAINABLE})"


def thresholds_cte(scored_table: str, group_by: str) -> str:
    """Build the ``thresholds`` CTE of per-score and cumulative class counts, by descending score."""
    return f"""thresholds AS (
    SELECT *, row_number() OVER down AS point,
        (sum(pos) OVER down)::BIGINT AS tp, (sum(neg) OVER down)::BIGINT AS fp,
        nullif(sum(pos) OVER (PARTITION BY {group_by}), 0) AS all_pos,
        nullif(sum(neg) OVER (PARTITION BY {group_by}), 0) AS all_neg,
        coalesce(pos = lead(pos) OVER down AND neg = lead(neg) OVER down, false) AS same_step
    FROM (SELECT {group_by}, score, count(*) FILTER (label = 1) AS pos, count(*) FILTER (label = 0) AS neg
          FROM {scored_table} GROUP BY ALL)
    WINDOW down AS (PARTITION BY {group_by} ORDER BY score DESC))"""


AUC_EXPR = "sum(pos * (all_neg - fp + neg / 2) / all_pos / all_neg)"
AVERAGE_PRECISION_EXPR = "sum(pos / all_pos * tp / (tp + fp))"

LATEST_REPORTS_CTE = """latest AS (
    SELECT * FROM biopsy_feed WHERE id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY reported_at DESC NULLS LAST, message_id DESC) = 1)"""


def nearest_centres_ctes(table: str, key: str) -> str:
    """Build the CTEs that standardise rows and assign each to its nearest centre.

    Defines ``points``, ``scaled_centres`` and ``assigned(key, centre_id, squared_distance)``.
    """
    return f"""fitted AS (SELECT {SCALER_AGGREGATES} FROM biopsies WHERE {HAS_FINITE_MEASUREMENTS} HAVING count(*) > 0),
points AS MATERIALIZED (SELECT {key}, {STANDARDISED_COLUMNS} FROM {table}, fitted WHERE {HAS_FINITE_MEASUREMENTS}),
scaled_centres AS (SELECT centre_id, {STANDARDISED_COLUMNS} FROM centres, fitted WHERE {HAS_FINITE_MEASUREMENTS}),
assigned AS MATERIALIZED (
    SELECT {key}, centre_id, {SQUARED_DISTANCE} AS squared_distance FROM points a, scaled_centres b
    QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY squared_distance, centre_id) = 1)"""


def neighbours(cte_name: str, train_sql: str, query_sql: str, k: int) -> str:
    """Build brute-force k-NN CTEs that match query rows to training rows in the same ``part``."""
    return f"""{cte_name}_fitted AS (SELECT part, {SCALER_AGGREGATES} FROM ({train_sql}) GROUP BY part),
{cte_name} AS MATERIALIZED (
    SELECT part, id, label, rank::INT AS rank, near.id AS neighbour_id,
        near.label AS neighbour_label, near.distance AS distance
    FROM (SELECT part, id, label, unnest(nearest) AS near,
        generate_subscripts(nearest, 1) AS rank FROM (
        SELECT part, a.id, a.label,
            min({{'distance': sqrt({SQUARED_DISTANCE}), 'id': b.id, 'label': b.label}}, {k})
                AS nearest
        FROM (SELECT part, id, label, {STANDARDISED_COLUMNS}
              FROM ({query_sql}) JOIN {cte_name}_fitted USING (part)) a
        JOIN (SELECT part, id, label, {STANDARDISED_COLUMNS}
              FROM ({train_sql}) JOIN {cte_name}_fitted USING (part)) b USING (part)
        GROUP BY ALL)))"""


def select_knn_input(
    table: str, condition: str, partition_expr: str = "0", key: str = "id"
) -> str:
    """Build a query that selects rows in the input schema expected by ``neighbours``."""
    columns = f"{partition_expr} AS part, {key} AS id, {LABEL_EXPR} AS label, {MEASUREMENT_COLUMNS}"
    return f"SELECT {columns} FROM {table} WHERE {condition}"


VOTE_AGGREGATES = (
    "(avg(neighbour_label) > 0.5)::INT AS prediction, avg(neighbour_label) AS score"
)
