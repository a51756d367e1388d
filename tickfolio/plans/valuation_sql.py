"""DuckDB reference queries for the plans in ``valuation``."""

from tickfolio.plans.common_sql import (
    ASSET_RETURNS,
    CALENDAR,
    FILLED_PRICES,
    PERIODS,
    POSITIONS,
    outlier_ctes,
)

_DAILY_VALUES = f"""{FILLED_PRICES},
daily_values AS (
    SELECT portfolio_id, date, sum(quantity * close) AS worth,
        max(sum(quantity * close)) OVER (PARTITION BY portfolio_id ORDER BY date) AS peak
    FROM portfolio_holdings JOIN filled USING (asset_id) WHERE quantity IS NOT NULL GROUP BY portfolio_id, date
)"""

PORTFOLIO_VALUATION = f"""
WITH {_DAILY_VALUES}
SELECT portfolio_id, date, worth::DOUBLE AS portfolio_value FROM daily_values ORDER BY portfolio_id, date
"""

DAILY_DRAWDOWN = f"""
WITH {_DAILY_VALUES}
SELECT portfolio_id, date, worth::DOUBLE AS portfolio_value, peak::DOUBLE AS running_peak,
    CASE WHEN peak > 0 THEN (worth - peak)::DOUBLE / peak::DOUBLE END AS drawdown_pct
FROM daily_values
"""

DRAWDOWN_EPISODES = f"""
WITH {_DAILY_VALUES},
runs AS (
    SELECT *, count(*) FILTER (worth = peak) OVER timeline AS run, lag(date) OVER timeline AS day_before,
        lead(date) OVER timeline AS day_after
    FROM daily_values WINDOW timeline AS (PARTITION BY portfolio_id ORDER BY date)
)
SELECT portfolio_id, min(day_before) AS peak_date, peak::DOUBLE AS peak_value,
    first(date ORDER BY worth, date) AS trough_date,
    CASE WHEN peak > 0 THEN (min(worth) - peak)::DOUBLE / peak::DOUBLE END AS depth_pct,
    last(day_after ORDER BY date) AS recovery_date
FROM runs WHERE worth < peak GROUP BY portfolio_id, run, peak
"""

VALUATION_WITHOUT_FILL = f"""
WITH {FILLED_PRICES},
counted AS (
    SELECT *, count(*) OVER (PARTITION BY portfolio_id) AS holdings
    FROM portfolio_holdings WHERE quantity IS NOT NULL
)
SELECT portfolio_id, date,
    coalesce(sum(quantity * close) FILTER (price_date = date), 0)::DOUBLE AS portfolio_value,
    coalesce(sum(quantity * close) FILTER (price_date < date), 0)::DOUBLE AS stale_value,
    count(*) FILTER (price_date < date) AS stale_holdings, holdings - count(*) AS unpriced_holdings
FROM counted JOIN filled USING (asset_id) GROUP BY portfolio_id, date, holdings
"""

VALUATION_WITH_CHANGING_HOLDINGS = f"""
WITH {FILLED_PRICES}, {PERIODS}
SELECT portfolio_id, date, sum(quantity * close)::DOUBLE AS portfolio_value, count(*) AS positions
FROM periods JOIN filled USING (asset_id)
WHERE effective_date <= date AND date < until AND quantity <> 0 GROUP BY ALL
"""

VALUE_AT_RISK = f"""
WITH {ASSET_RETURNS}, {POSITIONS},
return_days AS (SELECT list(DISTINCT date) AS dates FROM asset_returns WHERE r IS NOT NULL),
results AS (
    SELECT portfolio_id, date, sum(coalesce(market_value::DOUBLE * r, 0)) AS result
    FROM (SELECT *, unnest((SELECT dates FROM return_days)) AS date FROM positions WHERE market_value IS NOT NULL)
    LEFT JOIN asset_returns USING (asset_id, date) GROUP BY ALL
),
worst AS (
    SELECT * FROM results QUALIFY row_number() OVER (PARTITION BY portfolio_id ORDER BY result)
        <= ceil(count(*) OVER (PARTITION BY portfolio_id) / 20)
)
SELECT portfolio_id, -max(result) AS var_95, -avg(result) AS expected_shortfall FROM worst GROUP BY portfolio_id
"""

OUTLIER_IMPACT = f"""
WITH {CALENDAR}, {outlier_ctes("closes", "asset_id", "date")}
SELECT asset_id, date, daily_return, count(DISTINCT portfolio_id) AS portfolio_count,
    count(DISTINCT manager_id) AS manager_count,
    sum((close - previous_close)::DECIMAL(20, 6) * quantity)::DOUBLE AS value_change
FROM scored JOIN portfolio_holdings USING (asset_id) JOIN portfolios USING (portfolio_id)
WHERE is_outlier AND quantity <> 0 GROUP BY ALL
"""

DIVIDEND_INCOME_BY_PORTFOLIO = f"""
WITH {PERIODS},
shares AS (
    SELECT portfolio_id, payment_date,
        dividend_amount::DOUBLE * quantity / sum(quantity) OVER (PARTITION BY dividend_id) AS share
    FROM dividends JOIN periods USING (asset_id)
    WHERE effective_date <= payment_date AND payment_date < until AND quantity > 0
)
SELECT portfolio_id, year(payment_date)::INT AS year, count(*) AS payments, sum(share) AS income
FROM shares GROUP BY ALL
"""

_TRADES = f"""{CALENDAR}, {PERIODS},
steps AS (
    SELECT *, (SELECT max(date) FROM trading_days) AS last_day, quantity::DECIMAL(20, 6)
        - lag(quantity, 1, 0) OVER (PARTITION BY portfolio_id, asset_id ORDER BY effective_date) AS traded
    FROM periods JOIN (
        SELECT asset_id, arg_min(close, date) AS first_close, arg_max(close, date) AS last_close
        FROM closes GROUP BY asset_id) USING (asset_id)
),
trades AS (
    SELECT steps.*, (traded * coalesce(close, first_close))::DOUBLE AS amount
    FROM steps ASOF LEFT JOIN closes ON steps.asset_id = closes.asset_id AND effective_date >= date
    WHERE effective_date <= last_day
)"""

# Cash flows that must sum to 0 when compounded at the portfolio's money-weighted rate.
TRADE_FLOWS = f"""
WITH {_TRADES}
SELECT portfolio_id, asset_id, unnest([last_day - effective_date, 0]) AS days_to_end,
    unnest([-amount, if(until > last_day, quantity::DECIMAL(20, 6) * last_close, 0)::DOUBLE]) AS flow
FROM trades
"""

PORTFOLIO_TURNOVER = f"""
WITH {_TRADES},
dealt AS (
    SELECT portfolio_id, year(effective_date)::INT AS year, quarter(effective_date)::INT AS quarter,
        sum(greatest(amount, 0)) AS purchases, sum(greatest(-amount, 0)) AS sales
    FROM trades GROUP BY ALL
),
valued AS (
    SELECT portfolio_id, year(date)::INT AS year, quarter(date)::INT AS quarter,
        avg(portfolio_value) AS average_value
    FROM ({VALUATION_WITH_CHANGING_HOLDINGS}) GROUP BY ALL
)
SELECT portfolio_id, year, quarter, coalesce(purchases, 0) AS bought, coalesce(sales, 0) AS sold, average_value,
    CASE WHEN average_value > 0 THEN least(bought, sold) / average_value END AS turnover
FROM dealt FULL JOIN valued USING (portfolio_id, year, quarter)
"""

PORTFOLIO_STATEMENTS = f"""
WITH {CALENDAR}, {PERIODS},
first_closes AS (SELECT asset_id, arg_min(close, date) AS first_close FROM closes GROUP BY asset_id),
held_days AS (
    SELECT portfolio_id, asset_id, quantity, first_close, unnest(range(
        effective_date, least(until, (SELECT last_day(max(price_date)) + 1 FROM market_prices)), INTERVAL 1 DAY
    ))::DATE AS day
    FROM periods JOIN first_closes USING (asset_id)
),
priced AS (
    SELECT portfolio_id, day, quantity::DECIMAL(19, 6) AS today, coalesce(close, first_close) AS price,
        coalesce(lag(quantity) OVER position, 0) AS yesterday, lag(coalesce(close, first_close)) OVER position AS before
    FROM held_days h ASOF LEFT JOIN closes c ON h.asset_id = c.asset_id AND h.day >= c.date
    WINDOW position AS (PARTITION BY portfolio_id, h.asset_id ORDER BY day)
),
days AS (
    SELECT portfolio_id, day, sum(today * price) AS worth, sum((today - yesterday) * price) AS purchases,
        coalesce(sum(yesterday * (price - before)::DOUBLE) / nullif(sum(abs(yesterday * before::DOUBLE)), 0), 0) AS r
    FROM priced GROUP BY ALL
),
months AS (
    SELECT portfolio_id, date_trunc('month', day)::DATE AS month_start, sum(purchases)::DOUBLE AS net_purchases,
        arg_max(worth, day)::DOUBLE AS closing_value, product(1 + r) - 1 AS time_weighted_return
    FROM days GROUP BY ALL
)
SELECT portfolio_id, month_start,
    lag(closing_value, 1, 0) OVER (PARTITION BY portfolio_id ORDER BY month_start) AS opening_value, net_purchases,
    closing_value - opening_value - net_purchases AS market_gain, closing_value, time_weighted_return
FROM months
"""
