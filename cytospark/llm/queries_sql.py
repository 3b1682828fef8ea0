"""Reference queries for the corpus reports that can be expressed in DuckDB SQL."""

from string import ascii_lowercase, ascii_uppercase


def _ascii_lower_sql(expr: str) -> str:
    return f"translate(coalesce({expr}, ''), '{ascii_uppercase}', '{ascii_lowercase}')"


_WORDS_SQL = rf"regexp_extract_all({_ascii_lower_sql('text')}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words"
_TRIMMED_LINE_SQL = (
    r"regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g')"
)

BENCHMARK_OVERLAP = f"""
WITH docs AS MATERIALIZED (SELECT doc_id, {_WORDS_SQL} FROM documents),
windows AS MATERIALIZED (
    SELECT item_id, least(len(words), 13) AS size, unnest(
        [array_to_string(words[i : i + 12], ' ') FOR i IN range(1, greatest(2, len(words) - 11))]
    ) AS passage
    FROM (SELECT item_id, {_WORDS_SQL} FROM benchmark) WHERE len(words) > 0),
passages AS (
    SELECT doc_id, unnest(starts) AS start,
        unnest([array_to_string(words[i : i + size - 1], ' ') FOR i IN starts]) AS passage
    FROM (SELECT *, range(1, len(words) - size + 2) AS starts
          FROM (SELECT *, unnest((SELECT list(DISTINCT size) FROM windows)) AS size FROM docs))),
hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM (SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + size)) AS place
          FROM passages JOIN windows USING (passage))
    GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit,
    coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
    coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)"""

EXACT_DUPLICATES = f"""
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    doc_id = keep_id AS kept, sha256(normalised) AS text_sha256
FROM (SELECT doc_id, {_ascii_lower_sql("text")} AS normalised FROM documents)
WINDOW copies AS (PARTITION BY normalised)"""

DUPLICATE_LINES = f"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)),
judged AS (
    SELECT *, length(key) < 10 OR doc_id = min(doc_id) OVER (PARTITION BY key) AS stays
    FROM (SELECT *, {_ascii_lower_sql(_TRIMMED_LINE_SQL)} AS key FROM lines))
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (NOT stays) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (stays), '')) AS kept_sha256
FROM judged GROUP BY doc_id"""
