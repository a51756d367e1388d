"""DuckDB reference queries for the plans in ``holdings``."""

from tickfolio.plans.common_sql import CALENDAR, FILLED_PRICES, PERIODS, POSITIONS


def _value_share_sql(partition_by: str) -> str:
    """Return SQL for a group's market value as a percentage of its window partition's total."""
    value_sum = "sum(coalesce(market_value, 0))"
    return f"coalesce(100 * {value_sum}::DOUBLE / nullif(sum({value_sum}) OVER (PARTITION BY {partition_by}), 0)::DOUBLE, 0)"


_SECTOR_METRICS = """
    coalesce(income, 0)::DOUBLE AS annual_dividends, coalesce(gain, 0)::DOUBLE AS total_unrealized_gain_loss,
    annual_dividends / nullif(total_unrealized_gain_loss, 0) AS dividend_to_gain_ratio"""

UNREALIZED_GAIN_LOSS = f"""
WITH {POSITIONS}
SELECT portfolio_id, asset_id, quantity::DOUBLE AS quantity, cost_basis::DOUBLE AS cost_basis,
    price::DOUBLE AS current_price, ((price - cost_basis) * quantity)::DOUBLE AS unrealized_gain_loss,
    (price - cost_basis)::DOUBLE / nullif(cost_basis, 0)::DOUBLE AS unrealized_gain_loss_pct
FROM positions
"""

SECTOR_DIVIDENDS_VS_GAINS = f"""
WITH {POSITIONS},
paid AS (
    SELECT sector, sum(dividend_amount) AS income FROM dividends JOIN assets USING (asset_id)
    WHERE payment_date > (SELECT max(payment_date) - 365 FROM dividends) GROUP BY sector
),
held AS (SELECT sector, sum((price - cost_basis) * quantity) AS gain FROM positions GROUP BY sector)
SELECT sector, {_SECTOR_METRICS}
FROM paid FULL JOIN held USING (sector) WHERE sector IS NOT NULL ORDER BY sector
"""

SECTOR_EXPOSURE = f"""
WITH {POSITIONS}
SELECT portfolio_id, sector, {_value_share_sql("portfolio_id")} AS sector_pct
FROM (SELECT * REPLACE (coalesce(sector, 'Unclassified') AS sector) FROM positions) GROUP BY portfolio_id, sector
"""

ALLOCATION_DRIFT = f"""
WITH {POSITIONS},
actual AS (
    SELECT portfolio_id, asset_class, {_value_share_sql("portfolio_id")} AS share
    FROM positions WHERE asset_class IS NOT NULL GROUP BY portfolio_id, asset_class
)
SELECT portfolio_id, asset_class, coalesce(share, 0) AS actual_pct, coalesce(target_pct, 0)::DOUBLE AS target_pct,
    coalesce(share, 0) - coalesce(target_pct, 0) AS drift_pct
FROM actual FULL JOIN portfolio_targets USING (portfolio_id, asset_class)
"""

ASSET_ALLOCATION = f"""
WITH {POSITIONS},
owned AS (
    SELECT unnest(['portfolio', 'manager', 'fund']) AS level, unnest([portfolio_id, manager_id, 0]) AS owner_id,
        asset_class, market_value
    FROM positions JOIN portfolios USING (portfolio_id) WHERE asset_class IS NOT NULL
)
SELECT level, owner_id, asset_class, sum(coalesce(market_value, 0))::DOUBLE AS market_value,
    {_value_share_sql("level, owner_id")} AS actual_pct
FROM owned GROUP BY level, owner_id, asset_class
"""

HOLDING_WEIGHTS = f"""
WITH {POSITIONS},
weights AS (
    SELECT *, sum(market_value) OVER (PARTITION BY portfolio_id) AS whole, CASE
        WHEN market_value IS NULL THEN NULL WHEN whole = 0 THEN 0
        ELSE 100 * market_value::DOUBLE / whole::DOUBLE END AS derived
    FROM positions
)
SELECT portfolio_id, asset_id, asset_class, sector, market_value::DOUBLE AS market_value, derived AS weight_pct,
    weight_pct::DOUBLE AS stored_weight_pct, derived - weight_pct AS weight_gap
FROM weights
"""

REBALANCE_TRADES = f"""
WITH {POSITIONS},
used AS (
    SELECT *, sum(market_value) OVER (PARTITION BY portfolio_id) AS whole,
        sum(market_value) OVER (PARTITION BY portfolio_id, asset_class) AS class_value
    FROM positions WHERE asset_class IS NOT NULL AND market_value IS NOT NULL
)
SELECT portfolio_id, asset_id, asset_class,
    quantity * (coalesce(target_pct, 0)::DOUBLE / 100 * whole / class_value - 1) AS trade_quantity,
    trade_quantity * price AS trade_value
FROM used LEFT JOIN portfolio_targets USING (portfolio_id, asset_class)
WHERE whole > 0 AND class_value > 0 AND portfolio_id IN (SELECT portfolio_id FROM portfolio_targets)
"""

LOOK_THROUGH_EXPOSURE = """
WITH exposures AS (
    SELECT manager_id, asset_id, sum(allocation_pct * weight_pct) AS exposure, count(*) AS portfolio_count
    FROM portfolio_holdings JOIN portfolios USING (portfolio_id) GROUP BY ALL
)
SELECT manager_id, asset_id, ticker, exposure::DOUBLE / 100 AS exposure_pct, portfolio_count,
    rank() OVER (PARTITION BY manager_id ORDER BY exposure DESC)::INT AS rank
FROM exposures LEFT JOIN assets USING (asset_id) QUALIFY rank <= 10 AND exposure > 0
"""

HOLDINGS_AS_OF = f"""
WITH {CALENDAR}, {PERIODS}
SELECT portfolio_id, asset_id, date, quantity, effective_date
FROM periods JOIN month_ends ON effective_date <= date AND date < until WHERE quantity <> 0
"""

DRIFT_HISTORY = f"""
WITH {FILLED_PRICES},
valued AS (
    SELECT portfolio_id, date, asset_class, quantity * close AS market_value
    FROM ({HOLDINGS_AS_OF}) JOIN assets USING (asset_id) LEFT JOIN filled USING (asset_id, date)
),
actual AS (
    SELECT portfolio_id, date, asset_class, {_value_share_sql("portfolio_id, date")} AS share
    FROM valued GROUP BY portfolio_id, date, asset_class
),
wanted AS (
    SELECT * FROM (SELECT DISTINCT portfolio_id, date FROM actual) JOIN portfolio_targets USING (portfolio_id)
)
SELECT portfolio_id, date, asset_class, coalesce(share, 0) AS actual_pct,
    actual_pct - coalesce(target_pct, 0) AS drift_pct
FROM actual FULL JOIN wanted USING (portfolio_id, date, asset_class)
"""

SECTOR_REPORT_HISTORY = f"""
WITH {FILLED_PRICES},
paid AS (
    SELECT date, sector, sum(dividend_amount) AS income
    FROM dividends JOIN assets USING (asset_id)
    JOIN month_ends ON date - 365 < payment_date AND payment_date <= date GROUP BY ALL
),
held AS (
    SELECT date, sector, sum((close - cost_basis) * quantity) AS gain
    FROM (SELECT *, unnest((SELECT list(date) FROM month_ends)) AS date FROM portfolio_holdings)
    JOIN assets USING (asset_id) LEFT JOIN filled USING (asset_id, date) GROUP BY ALL
)
SELECT date AS as_of, sector, {_SECTOR_METRICS}
FROM paid FULL JOIN held USING (date, sector) WHERE sector IS NOT NULL
"""
