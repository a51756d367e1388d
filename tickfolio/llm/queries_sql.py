"""DuckDB versions of the corpus queries that can be expressed in plain SQL. They assume ``doc_id`` is unique."""

_LOWERCASE_SQL_TEMPLATE = "translate(coalesce({}, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORDS_SQL = rf"regexp_extract_all({_LOWERCASE_SQL_TEMPLATE.format('text')}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

EXACT_DUPLICATES = f"""
WITH normalized AS (SELECT doc_id, {_LOWERCASE_SQL_TEMPLATE.format("text")} AS content FROM documents)
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, sha256(content) AS text_sha256
FROM normalized
WINDOW copies AS (PARTITION BY content)
"""

COMMON_LINES = rf"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents),
lines AS (SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no FROM split),
keyed AS (
    SELECT *, regexp_replace({_LOWERCASE_SQL_TEMPLATE.format("line")}, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS key
    FROM lines
),
common AS (SELECT key, true AS dropped FROM keyed WHERE key <> '' GROUP BY key HAVING count(DISTINCT doc_id) >= 10)
SELECT doc_id, count(*) AS n_lines, count(dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (dropped IS NULL), '')) AS kept_sha256
FROM keyed LEFT JOIN common USING (key)
GROUP BY doc_id
"""

BENCHMARK_CONTAMINATION = f"""
WITH items AS (SELECT item_id::VARCHAR AS item_id, {_WORDS_SQL} AS words FROM benchmark),
texts AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
windows AS (
    SELECT item_id, least(len(words), 13) AS size,
           unnest([words[first:first + 12] FOR first IN generate_series(1, greatest(len(words) - 12, 1))]) AS phrase
    FROM items WHERE len(words) > 0
),
runs AS (
    SELECT doc_id, unnest(generate_series(1, len(words) - size + 1)) AS first,
           unnest([words[start:start + size - 1] FOR start IN generate_series(1, len(words) - size + 1)]) AS phrase
    FROM texts JOIN (SELECT DISTINCT size FROM windows) ON size <= len(words)
),
hit_words AS (
    SELECT doc_id, item_id, unnest(range(first, first + size)) AS place FROM runs JOIN windows USING (phrase)
),
hits AS (
    SELECT doc_id, len(any_value(words)) AS n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
           sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256
    FROM texts LEFT JOIN hit_words USING (doc_id)
    GROUP BY doc_id
)
SELECT *, n_hit > 0 AND 20 * n_hit >= n_words AS contaminated FROM hits
"""
