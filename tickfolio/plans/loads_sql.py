"""DuckDB reference queries for the plans in ``loads``."""

from tickfolio.plans.common_sql import (
    CALENDAR,
    FEED_BARS,
    PAYLOAD_BARS,
    forward_fill_sql,
    latest_closes_sql,
    upsert_ctes,
    parse_date_sql,
    outlier_ctes,
    screening_ctes,
    strip_sql,
)
from tickfolio.schemas import BAR_FIELDS, PRICE_FIELDS

_QUOTED = '"(?:[^"]|"")*"'

_FILE_BARS = rf"""
split_files AS (SELECT file_id, string_split(ltrim(csv_text, chr(65279)), chr(10)) AS parts FROM price_files),
all_lines AS (
    SELECT file_id, generate_subscripts(parts, 1) AS line_no, rtrim(unnest(parts), chr(13)) AS line
    FROM split_files
),
tokens AS (
    SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY line_no) - 1 AS record_no,
        regexp_extract_all(line || ',', '({_QUOTED}|[^,]*),', 1) AS written
    FROM all_lines WHERE NOT regexp_full_match(line, '[ \t]*')
),
records AS (
    SELECT file_id, record_no,
        list_transform(written, lambda f: nullif(if(f[1] = '"', replace(f[2:-2], '""', '"'), f), '')) AS fields,
        len(list_filter(written, lambda f: f[1] = '"' AND NOT regexp_full_match(f, '{_QUOTED}'))) > 0 AS is_open
    FROM tokens
),
files AS (
    SELECT file_id, file_path, arg_min(fields, record_no) AS header, max(record_no) AS records, CASE
        WHEN bool_or(csv_text IS NULL) THEN 'missing'
        WHEN count(record_no) = 0 THEN 'empty'
        WHEN bool_or(is_open) OR max(len(fields)) > len(arg_min(fields, record_no)) THEN 'malformed'
        ELSE 'ok' END AS status
    FROM price_files LEFT JOIN records USING (file_id) GROUP BY file_id, file_path
),
file_bars AS (
    SELECT file_id, record_no,
        {", ".join(f"fields[list_position(header, '{name}')] AS {name}" for name in BAR_FIELDS)}
    FROM records JOIN files USING (file_id) WHERE status = 'ok' AND record_no > 0
)"""

_FEED_LOAD = f"{FEED_BARS}, {upsert_ctes('line_id')}"

READ_PRICE_SOURCES = f"WITH {_FILE_BARS} SELECT * FROM file_bars"

# Omits the error message text.
PRICE_SOURCE_STATUS = f"""
WITH {_FILE_BARS}
SELECT file_id, file_path, status, if(status = 'ok', records, 0) AS record_count,
    CASE WHEN status = 'ok' THEN coalesce(array_to_string(
        list_filter({list(BAR_FIELDS)}, lambda name: NOT list_contains(header, name)), ','), '') END
        AS absent_columns
FROM files
"""

READ_PRICE_PAYLOADS = f"WITH {PAYLOAD_BARS} SELECT * FROM payload_bars"

INGEST_PRICES = f"WITH {_FILE_BARS}, {screening_ctes('file_bars')}, {upsert_ctes('[file_id, record_no]')} SELECT * FROM merged"

INGEST_RUN_SUMMARY = f"""
WITH {_FILE_BARS}, {screening_ctes("file_bars")}, {outlier_ctes("valid", "ticker", "date, file_id, record_no")}
SELECT
    (SELECT count(*) FROM file_bars) AS extracted,
    (SELECT count(*) FROM screened WHERE reason IS NULL OR reason NOT IN ('missing_close', 'unreadable'))
        AS after_cleaning,
    (SELECT count(*) FROM scored WHERE is_outlier) AS outliers_flagged,
    (SELECT count(*) FROM valid SEMI JOIN assets USING (ticker)) AS upserted,
    (SELECT count(*) FROM files WHERE status <> 'ok') AS source_failures
"""

_FILE_LOAD = f"{_FILE_BARS}, {screening_ctes('file_bars')}, {upsert_ctes('[file_id, record_no]')}"

PRICES_AFTER_FILE_LOADS = f"""
WITH {_FILE_LOAD}
SELECT merged.*, file_id, record_no FROM merged LEFT JOIN batch USING (asset_id, price_date)
"""

DATABASE_LOAD_TOTALS = f"""
SELECT * FROM ({INGEST_RUN_SUMMARY}) POSITIONAL JOIN (
    WITH {_FILE_LOAD}
    SELECT count(*) AS stored_rows,
        count(*) - (SELECT count(*) FROM market_prices SEMI JOIN assets USING (asset_id)) AS new_rows,
        ({" + ".join(f"coalesce(sum({name}), 0)" for name in PRICE_FIELDS)})::DECIMAL(38, 6) AS price_total,
        coalesce(sum(volume), 0)::DECIMAL(38, 0) AS volume_total
    FROM merged SEMI JOIN assets USING (asset_id))
"""

RELOAD_REJECTED_BARS = rf"""
WITH redated AS (
    SELECT line_id, ticker, open, high, low, close, volume, {parse_date_sql("day")} IS NULL AS is_retried, CASE
        WHEN regexp_full_match(day, '\d\d/\d\d/\d{{4}}') THEN day[7:] || '-' || day[:2] || '-' || day[4:5]
        WHEN regexp_full_match(day, '\d{{8}}') THEN day[:4] || '-' || day[5:6] || '-' || day[7:]
        ELSE day END AS date
    FROM (SELECT *, {strip_sql("date")} AS day FROM raw_prices)
), {screening_ctes("redated")}, {upsert_ctes("line_id")}
SELECT s.line_id, s.date,
    CASE WHEN s.date IS NULL THEN 'unreadable_date' WHEN s.reason IS NOT NULL THEN 'invalid'
        WHEN b.line_id IS NULL THEN 'unmapped' WHEN b.line_id > s.line_id THEN 'superseded'
        ELSE 'loaded' END AS outcome,
    CASE WHEN s.reason IS NULL THEN b.close END AS stored_close
FROM screened s LEFT JOIN batch b USING (ticker, date) WHERE s.is_retried
"""

INGEST_PRICES_STRICT = f"""
WITH {FEED_BARS},
deliveries AS (
    SELECT source_file, count(*) AS extracted, count(*) FILTER (reason = 'unreadable') AS bad_rows,
        min(line_id) FILTER (reason = 'unreadable') AS first_bad_line,
        count(*) FILTER (reason IS NULL AND ticker IN (SELECT ticker FROM assets)) AS loadable
    FROM screened GROUP BY source_file
)
SELECT source_file, if(bad_rows > 0, 'failed', 'loaded') AS status, extracted, bad_rows, first_bad_line,
    if(bad_rows > 0, 0, loadable) AS upserted
FROM deliveries
"""

PRICES_AFTER_FEED_LOAD = f"WITH {_FEED_LOAD} SELECT * FROM merged"

INGEST_PRICE_PAYLOADS = f"""
WITH {PAYLOAD_BARS}, {screening_ctes("payload_bars")}, {upsert_ctes("[response_id, bar_no]")}
SELECT asset_id, price_date, b.open, b.high, b.low, b.close, b.volume, response_id, m.asset_id IS NULL AS is_new
FROM batch b LEFT JOIN market_prices m USING (asset_id, price_date)
"""

UPSERT_PRICES = f"""
WITH {_FEED_LOAD}
SELECT merged.*,
    CASE WHEN b.asset_id IS NULL THEN 'kept' WHEN m.asset_id IS NULL THEN 'inserted' ELSE 'updated' END AS outcome
FROM merged
LEFT JOIN batch b USING (asset_id, price_date) LEFT JOIN market_prices m USING (asset_id, price_date)
"""

LOAD_AND_REFRESH_REPORTS = f"""
WITH {_FEED_LOAD}
SELECT portfolio_id,
    coalesce(sum(quantity * earlier.price), 0)::DOUBLE AS value_before,
    coalesce(sum(quantity * later.price), 0)::DOUBLE AS value_after,
    coalesce(sum((later.price - cost_basis) * quantity), 0)::DOUBLE AS gain_after,
    count(*) FILTER (later.price IS NULL) AS unpriced_after
FROM portfolio_holdings
LEFT JOIN ({latest_closes_sql("market_prices")}) earlier USING (asset_id)
LEFT JOIN ({latest_closes_sql("merged")}) later USING (asset_id)
GROUP BY portfolio_id
"""


def _daily_values_sql(price_table: str) -> str:
    return f"""
    SELECT portfolio_id, date, sum(quantity * close) AS worth
    FROM portfolio_holdings JOIN ({forward_fill_sql(price_table)}) USING (asset_id) WHERE quantity IS NOT NULL GROUP BY ALL"""


RESTATE_VALUATIONS = f"""
WITH {_FEED_LOAD}, {CALENDAR}
SELECT portfolio_id, date, earlier.worth::DOUBLE AS old_value, later.worth::DOUBLE AS new_value
FROM ({_daily_values_sql("merged")}) later
LEFT JOIN ({_daily_values_sql("market_prices")}) earlier USING (portfolio_id, date)
WHERE earlier.worth IS DISTINCT FROM later.worth
"""
