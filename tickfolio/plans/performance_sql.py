"""DuckDB reference queries for the plans in ``performance``."""

from tickfolio.plans.common_sql import ASSET_RETURNS, normalize_ticker_sql

_RETURNS = f"""{ASSET_RETURNS},
portfolio_returns AS (
    SELECT portfolio_id, date, coalesce(sum(weight_pct) FILTER (r IS NOT NULL), 0)::DOUBLE AS covered,
        sum(weight_pct * r) / nullif(covered, 0) AS weighted, avg(r) AS plain
    FROM portfolio_holdings JOIN asset_returns USING (asset_id) GROUP BY portfolio_id, date
),
manager_returns AS (
    SELECT manager_id, date,
        sum(allocation_pct * weighted) / nullif(sum(allocation_pct) FILTER (weighted IS NOT NULL), 0)
            AS daily_return,
        avg(plain) AS equal_weight_return
    FROM portfolio_returns JOIN portfolios USING (portfolio_id) GROUP BY manager_id, date
),
quarterly AS (
    SELECT manager_id, year(date)::INT AS year, quarter(date)::INT AS quarter,
        product(1 + coalesce(daily_return, 0)) - 1 AS quarterly_return
    FROM manager_returns GROUP BY ALL
),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY year, quarter ORDER BY round(quarterly_return, 10) DESC)::INT AS rank
    FROM quarterly
)"""

PORTFOLIO_DAILY_RETURNS = f"""
WITH {_RETURNS}
SELECT portfolio_id, date, weighted AS daily_return, covered AS covered_weight_pct FROM portfolio_returns
"""

MANAGER_DAILY_RETURNS = f"WITH {_RETURNS} SELECT * FROM manager_returns"

QUARTERLY_RETURNS = f"WITH {_RETURNS} SELECT * FROM quarterly"

RANK_MANAGERS = f"WITH {_RETURNS} SELECT * FROM ranked"

TOP_MANAGERS = f"""
WITH {_RETURNS}
SELECT year, quarter, rank, manager_id, firm_name, strategy_type, quarterly_return
FROM ranked LEFT JOIN managers USING (manager_id) WHERE rank <= 10
"""

MANAGER_RANK_PERSISTENCE = f"""
WITH {_RETURNS},
quartiles AS (
    SELECT *, year * 4 + quarter AS serial,
        (1 + 4 * (rank - 1) // count(*) OVER (PARTITION BY year, quarter))::INT AS quartile
    FROM ranked
)
SELECT later.year, later.quarter, earlier.quartile AS previous_quartile, later.quartile, count(*) AS manager_count
FROM quartiles earlier JOIN quartiles later
    ON earlier.manager_id = later.manager_id AND earlier.serial + 1 = later.serial
GROUP BY ALL
"""

MANAGER_SCORECARD = f"""
WITH {_RETURNS},
indexed AS (
    SELECT *, product(1 + daily_return) OVER (PARTITION BY manager_id ORDER BY date) AS level
    FROM manager_returns WHERE daily_return IS NOT NULL
),
peaks AS (SELECT *, greatest(max(level) OVER (PARTITION BY manager_id ORDER BY date), 1) AS peak FROM indexed)
SELECT manager_id, count(*) AS return_days, product(1 + daily_return) - 1 AS total_return,
    stddev_samp(daily_return) * sqrt(252) AS volatility, min(level / peak - 1) AS max_drawdown
FROM peaks GROUP BY manager_id
"""

BENCHMARK_COMPARISON = f"""
WITH {_RETURNS},
benchmarks AS (SELECT portfolio_id, asset_id FROM portfolios JOIN assets ON ticker = {normalize_ticker_sql("benchmark")})
SELECT portfolio_id, year(date)::INT AS year, quarter(date)::INT AS quarter, count(*) AS shared_days,
    product(1 + weighted) - 1 AS portfolio_return, product(1 + r) - 1 AS benchmark_return,
    product(1 + weighted) - product(1 + r) AS excess_return, stddev_samp(weighted - r) AS tracking_error
FROM portfolio_returns JOIN benchmarks USING (portfolio_id) JOIN asset_returns USING (asset_id, date)
WHERE weighted IS NOT NULL AND r IS NOT NULL GROUP BY ALL
"""

SECTOR_RETURN_CONTRIBUTION = f"""
WITH {_RETURNS},
linked AS (
    SELECT portfolio_id, date, covered, coalesce(product(1 + weighted) OVER (
        PARTITION BY portfolio_id, date_trunc('quarter', date) ORDER BY date
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 1) AS growth
    FROM portfolio_returns WHERE covered <> 0
)
SELECT portfolio_id, year(date)::INT AS year, quarter(date)::INT AS quarter,
    coalesce(sector, 'Unclassified') AS sector, sum(weight_pct * r / covered * growth) AS contribution
FROM portfolio_holdings JOIN asset_returns USING (asset_id) JOIN linked USING (portfolio_id, date)
LEFT JOIN assets USING (asset_id) WHERE r IS NOT NULL GROUP BY ALL
"""
