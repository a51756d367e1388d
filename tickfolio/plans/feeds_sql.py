"""DuckDB reference queries for the plans in ``feeds``."""

from tickfolio.plans.common_sql import (
    FEED_BARS,
    PAYLOAD_BARS,
    parse_number_sql,
    outlier_ctes,
    screening_ctes,
    strip_sql,
)

_SCORED = f"{FEED_BARS}, {outlier_ctes('valid', 'ticker', 'date, line_id')}"

CLEAN_PRICES = f"""
WITH {FEED_BARS}
SELECT line_id, ticker, date, open, high, low, close, volume FROM screened
WHERE reason IS NULL OR reason NOT IN ('missing_close', 'unreadable')
"""

VALIDATE_BARS = f"WITH {FEED_BARS} SELECT line_id, ticker, date, open, high, low, close, volume FROM valid"

REJECTED_BARS = f"""
WITH {FEED_BARS}
SELECT line_id, r.source_file, r.ticker, r.date, r.open, r.high, r.low, r.close, r.volume, reason
FROM raw_prices r JOIN screened USING (line_id) WHERE reason IS NOT NULL
"""

DAILY_RETURNS = (
    f"WITH {_SCORED} SELECT line_id, ticker, date, close, daily_return FROM moves"
)

PRICE_OUTLIERS = f"WITH {_SCORED} SELECT line_id, ticker, date, close, daily_return, is_outlier FROM scored"

UNMAPPED_TICKERS = f"""
WITH {FEED_BARS}
SELECT ticker, count(*) AS skipped_bars, min(date) AS first_date, max(date) AS last_date
FROM valid ANTI JOIN assets USING (ticker) GROUP BY ticker
"""

QUALITY_COUNTS = f"""
WITH {_SCORED}
SELECT 'extracted' AS metric, count(*) AS value FROM raw_prices
UNION ALL SELECT 'missing_close', count(*) FROM screened WHERE reason = 'missing_close'
UNION ALL SELECT 'unreadable', count(*) FROM screened WHERE reason = 'unreadable'
UNION ALL SELECT 'invalid_bars', count(*) FROM screened WHERE reason NOT IN ('missing_close', 'unreadable')
UNION ALL SELECT 'outliers', count(*) FROM scored WHERE is_outlier
UNION ALL SELECT 'unmapped_bars', count(*) FROM valid ANTI JOIN assets USING (ticker)
UNION ALL SELECT 'unpriced_holdings', count(*)
FROM portfolio_holdings ANTI JOIN (SELECT * FROM market_prices WHERE close IS NOT NULL) USING (asset_id)
"""

CONVERT_MARKET_TIME = """
WITH arrivals AS (SELECT line_id, make_timestamp(epoch_us(received_at)) + INTERVAL 2 HOUR AS clock FROM raw_prices),
runs AS (SELECT *, clock::DATE + unnest(range(4))::INT + INTERVAL 18 HOUR AS run FROM arrivals)
SELECT line_id, strftime(clock, '%Y-%m-%d %H:%M:%S') AS local_time, clock::DATE AS local_date,
    strftime(min(run) - INTERVAL 2 HOUR, '%Y-%m-%d %H:%M:%S') AS next_run_utc
FROM runs WHERE run >= clock AND isodow(run) <= 5 GROUP BY line_id, clock
"""

SPLIT_ADJUSTED_PRICES = f"""
WITH {FEED_BARS},
last_bars AS (
    SELECT ticker, date, close, volume, {strip_sql("split_ratio")} AS split_text,
        {parse_number_sql("split_text")} AS given, if(given > 0, given, 1) AS shares
    FROM valid WHERE ticker <> '' QUALIFY line_id = max(line_id) OVER (PARTITION BY ticker, date)
),
factors AS (
    SELECT *, coalesce(product(shares)
        OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 1) AS factor
    FROM last_bars
)
SELECT ticker, date, close, shares AS split_ratio, close / factor AS adjusted_close,
    volume * factor AS adjusted_volume
FROM factors
"""

SORT_SERIES = f"""
WITH {FEED_BARS}
SELECT row_number() OVER (ORDER BY ticker NULLS LAST, date, line_id) AS position, line_id, ticker, date, close
FROM valid
"""

PRICE_CORRECTIONS = f"""
WITH {FEED_BARS},
versions AS (
    SELECT line_id, asset_id, date AS price_date, feed, close FROM storable JOIN assets USING (ticker)
    UNION ALL
    SELECT NULL, asset_id, price_date, NULL, close FROM market_prices
)
SELECT line_id, asset_id, price_date, feed, lag(close) OVER history AS old_close, close AS new_close
FROM versions WINDOW history AS (PARTITION BY asset_id, price_date ORDER BY line_id NULLS FIRST)
QUALIFY row_number() OVER history > 1 AND old_close IS DISTINCT FROM new_close
"""

RECONCILE_PRICE_SOURCES = f"""
WITH feed AS (
    WITH {FEED_BARS}
    SELECT ticker, date, arg_max(close, line_id) AS ours FROM storable WHERE ticker <> '' GROUP BY ALL
),
provider AS (
    WITH {PAYLOAD_BARS}, {screening_ctes("payload_bars")}
    SELECT ticker, date, last(close ORDER BY response_id, bar_no) AS theirs
    FROM storable WHERE ticker <> '' GROUP BY ALL
)
SELECT ticker, count(*) FILTER (theirs IS NULL) AS feed_only, count(*) FILTER (ours IS NULL) AS provider_only,
    count(*) FILTER (ours = theirs) AS agreeing, count(*) FILTER (ours <> theirs) AS differing,
    max(abs(ours - theirs))::DECIMAL(18, 6) AS max_difference
FROM feed FULL JOIN provider USING (ticker, date) GROUP BY ticker
"""

# Exact counts to compare with the sketch-based estimates.
EXACT_FEED_COVERAGE = f"""
WITH {FEED_BARS},
bars AS (
    SELECT feed, ticker, date, date_trunc('month', date)::DATE AS month_start,
        date = min(date) OVER (PARTITION BY feed, ticker) AS is_first
    FROM valid WHERE ticker <> ''
)
SELECT feed, month_start, count(*) AS bar_rows, count(DISTINCT ticker) AS distinct_tickers,
    count(DISTINCT (ticker, date)) AS distinct_bars,
    sum(count(DISTINCT ticker) FILTER (is_first)) OVER (PARTITION BY feed ORDER BY month_start)::BIGINT
        AS tickers_to_date
FROM bars GROUP BY feed, month_start
"""
