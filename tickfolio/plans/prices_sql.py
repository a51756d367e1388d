"""DuckDB reference queries for the plans in ``prices``."""

from tickfolio.plans.common_sql import (
    ASSET_RETURNS,
    CALENDAR,
    FILLED_PRICES,
    outlier_ctes,
)

ROLLING_RETURN_STATS = f"""
WITH {CALENDAR}, {outlier_ctes("closes", "asset_id", "date")}
SELECT asset_id, date, daily_return, rolling_mean, rolling_std, is_outlier FROM scored
"""

LATEST_PRICES = """
SELECT asset_id, price_date, close, (DATE '2024-06-30' - price_date)::INT AS days_stale
FROM market_prices WHERE close IS NOT NULL AND price_date <= DATE '2024-06-30'
QUALIFY price_date = max(price_date) OVER (PARTITION BY asset_id)
"""

FORWARD_FILL_PRICES = f"""
WITH {FILLED_PRICES}
SELECT asset_id, date, close::DECIMAL(18, 6) AS close, price_date, price_date < date AS is_filled FROM filled
"""

PRICE_GAPS = f"""
WITH {FILLED_PRICES},
gaps AS (
    SELECT asset_id, min(date) AS gap_start, max(date) AS gap_end, count(*) AS missing_days,
        close::DECIMAL(18, 6) AS close_before
    FROM filled WHERE price_date < date GROUP BY asset_id, price_date, close
)
SELECT gaps.*, close AS close_after
FROM gaps ASOF LEFT JOIN closes ON gaps.asset_id = closes.asset_id AND gap_end < date
"""

MONTHLY_BARS = """
WITH bars AS (
    SELECT asset_id, date_trunc('month', price_date)::DATE AS month_start,
        first(open ORDER BY price_date) FILTER (open IS NOT NULL) AS open, max(high) AS high, min(low) AS low,
        arg_max(close, price_date) AS close, sum(coalesce(volume, 0))::BIGINT AS volume, count(*) AS trading_days
    FROM market_prices WHERE close IS NOT NULL GROUP BY ALL
)
SELECT *, close::DOUBLE / nullif(lag(close::DOUBLE) OVER (PARTITION BY asset_id ORDER BY month_start), 0) - 1
    AS monthly_return
FROM bars
"""

ASSET_MARKET_BETAS = f"""
WITH {ASSET_RETURNS},
market AS (
    SELECT date, avg(r) AS m FROM asset_returns JOIN assets USING (asset_id)
    WHERE asset_class = 'Equities' GROUP BY date
)
SELECT asset_id, count(*) AS return_days, avg(r) - covar_pop(r, m) / var_pop(m) * avg(m) AS alpha,
    covar_pop(r, m) / var_pop(m) AS beta, CASE WHEN min(r) < max(r) THEN corr(r, m) ** 2 END AS r_squared
FROM asset_returns JOIN market USING (date) WHERE r IS NOT NULL AND m IS NOT NULL
GROUP BY asset_id HAVING count(*) >= 30 AND min(m) < max(m)
"""

# Sorted returns, used as the exact reference for the approximate quantile sketches.
RETURNS_BY_CLASS_AND_QUARTER = f"""
WITH {ASSET_RETURNS}
SELECT asset_class, year(date)::INT AS year, quarter(date)::INT AS quarter, list(r ORDER BY r) AS returns
FROM asset_returns JOIN assets USING (asset_id) WHERE r IS NOT NULL GROUP BY ALL
"""
