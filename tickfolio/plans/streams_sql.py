"""DuckDB reference queries for the results of the plans in ``streams`` once all input has been processed."""

from tickfolio.plans.common_sql import (
    FEED_BARS,
    PERIODS,
    latest_closes_sql,
    upsert_ctes,
    normalize_ticker_sql,
    outlier_ctes,
)

LATEST_FEED_PRICES = f"""
WITH {FEED_BARS}
SELECT asset_id, date AS price_date, close, line_id FROM storable JOIN assets USING (ticker)
QUALIFY row_number() OVER (PARTITION BY asset_id ORDER BY date DESC, line_id DESC) = 1
"""

PORTFOLIO_MARKS = f"""
WITH {FEED_BARS}, {upsert_ctes("line_id")}
SELECT portfolio_id, coalesce(sum(quantity * price), 0)::DOUBLE AS market_value,
    coalesce(sum((price - cost_basis) * quantity), 0)::DOUBLE AS unrealized_gain_loss,
    min(price_date) AS oldest_price_date
FROM portfolio_holdings LEFT JOIN ({latest_closes_sql("merged")}) USING (asset_id) GROUP BY portfolio_id
"""

PRICE_ALERTS = f"""
WITH {FEED_BARS},
accepted AS (
    SELECT * FROM valid WHERE ticker <> ''
    QUALIFY date > coalesce(max(date) OVER (
        PARTITION BY ticker ORDER BY line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), DATE '-infinity')
),
{outlier_ctes("accepted", "ticker", "line_id")}
SELECT line_id, ticker, date, daily_return, z_score FROM scored WHERE is_outlier
"""

FEED_QUALITY = f"""
WITH {FEED_BARS},
arrivals AS (
    SELECT *, (make_timestamp(epoch_us(received_at)) + INTERVAL 2 HOUR)::DATE AS arrival_date,
        coalesce(ticker IN (SELECT ticker FROM assets), false) AS is_mapped
    FROM screened
)
SELECT feed, arrival_date, count(*) AS delivered, count(reason) AS rejected,
    count(*) FILTER (reason IS NULL AND NOT is_mapped) AS unmapped,
    count(*) FILTER (reason IS NULL AND date < arrival_date) AS late
FROM arrivals GROUP BY feed, arrival_date
"""

POSITION_HISTORY = f"""
WITH {PERIODS}
SELECT portfolio_id, asset_id, effective_date AS valid_from, nullif(until, DATE 'infinity') AS valid_to,
    quantity, change_id
FROM periods
"""

FETCH_INCIDENTS = f"""
WITH failed AS (
    SELECT DISTINCT response_id, {normalize_ticker_sql("ticker")} AS ticker, http_status, fetched_at
    FROM price_payloads WHERE http_status IS DISTINCT FROM 200
),
pauses AS (
    SELECT *, epoch_us(fetched_at) - lag(epoch_us(fetched_at)) OVER (PARTITION BY ticker ORDER BY fetched_at)
        AS pause
    FROM failed WHERE ticker <> ''
),
incidents AS (
    SELECT *, count(*) FILTER (pause > 600000000) OVER (PARTITION BY ticker ORDER BY fetched_at) AS incident
    FROM pauses
)
SELECT ticker, min(fetched_at) AS first_failed_at, max(fetched_at) AS last_failed_at, count(*) AS failures,
    count(*) FILTER (http_status = 429) AS rate_limited
FROM incidents GROUP BY ticker, incident
"""
