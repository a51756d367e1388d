"""DuckDB reference queries for the plans in ``maintenance``."""

from tickfolio.plans.common_sql import FEED_BARS, PERIODS
from tickfolio.schemas import ASSET_CLASSES, SECTORS, STORED_TABLES

CREATE_TABLES = "\nUNION ALL\n".join(
    f"""SELECT '{spec.name}' AS table_name, '{",".join(spec.columns)}' AS column_names, count(*) AS row_count,
    {" + ".join(f"count(*) FILTER ({column} IS NULL)" for column in spec.columns)} AS null_values FROM {spec.name}"""
    for spec in STORED_TABLES
)

_RULE_VIOLATIONS = [
    ("managers", "firm_name", "not_null", "firm_name IS NULL"),
    ("managers", "firm_name", "length", "length(firm_name) > 255"),
    ("managers", "strategy_type", "not_null", "strategy_type IS NULL"),
    ("managers", "strategy_type", "length", "length(strategy_type) > 100"),
    ("portfolios", "manager_id", "not_null", "manager_id IS NULL"),
    ("portfolios", "benchmark", "length", "length(benchmark) > 100"),
    ("portfolios", "allocation_pct", "not_null", "allocation_pct IS NULL"),
    ("portfolios", "allocation_pct", "range", "allocation_pct NOT BETWEEN 0 AND 100"),
    ("assets", "ticker", "not_null", "ticker IS NULL"),
    ("assets", "ticker", "length", "length(ticker) > 20"),
    ("assets", "asset_class", "not_null", "asset_class IS NULL"),
    ("assets", "asset_class", "length", "length(asset_class) > 50"),
    ("assets", "asset_class", "allowed", f"asset_class NOT IN {ASSET_CLASSES}"),
    ("assets", "sector", "length", "length(sector) > 50"),
    ("assets", "sector", "allowed", f"sector NOT IN {SECTORS}"),
    ("portfolio_holdings", "portfolio_id", "not_null", "portfolio_id IS NULL"),
    ("portfolio_holdings", "asset_id", "not_null", "asset_id IS NULL"),
    ("portfolio_holdings", "weight_pct", "not_null", "weight_pct IS NULL"),
    ("portfolio_holdings", "weight_pct", "range", "weight_pct NOT BETWEEN 0 AND 100"),
    ("portfolio_holdings", "quantity", "range", "abs(quantity) >= 1000000000000"),
    ("portfolio_holdings", "cost_basis", "range", "abs(cost_basis) >= 1000000000000"),
]

CHECK_ROW_RULES = "\nUNION ALL\n".join(
    f"""SELECT request_id, target_table, '{column}' AS column_name, '{rule}' AS rule FROM staged_rows
    WHERE request_kind = 'insert' AND target_table = '{table}' AND {condition}"""
    for table, column, rule, condition in _RULE_VIOLATIONS
)

_INSERTS = """
inserts AS (
    SELECT *, CASE target_table
        WHEN 'assets' THEN ticker WHEN 'portfolio_holdings' THEN portfolio_id || '/' || asset_id END AS unique_key,
        CASE target_table
            WHEN 'assets' THEN ticker IN (SELECT ticker FROM assets)
            WHEN 'portfolio_holdings' THEN portfolio_id || '/' || asset_id
                IN (SELECT portfolio_id || '/' || asset_id FROM portfolio_holdings) END AS is_stored
    FROM staged_rows
    WHERE request_kind = 'insert' AND target_table IN ('managers', 'portfolios', 'assets', 'portfolio_holdings')
)"""

CHECK_UNIQUE_KEYS = f"""
WITH {_INSERTS}
SELECT request_id, target_table, if(is_stored, 'stored', 'staged') AS clash,
    min(request_id) OVER (PARTITION BY target_table, unique_key) AS first_request_id
FROM inserts WHERE unique_key IS NOT NULL QUALIFY is_stored OR request_id > first_request_id
"""

_FOREIGN_KEYS = [
    ("portfolios", "manager", "true"),
    ("portfolio_holdings", "portfolio", "true"),
    ("portfolio_holdings", "asset", "true"),
    ("holding_changes", "portfolio", "true"),
    ("holding_changes", "asset", "true"),
    ("portfolio_targets", "portfolio", "true"),
    ("market_prices", "asset", "true"),
    ("dividends", "asset", "true"),
    (
        "staged_rows",
        "manager",
        "request_kind = 'insert' AND target_table = 'portfolios'",
    ),
    (
        "staged_rows",
        "portfolio",
        "request_kind = 'insert' AND target_table = 'portfolio_holdings'",
    ),
    (
        "staged_rows",
        "asset",
        "request_kind = 'insert' AND target_table = 'portfolio_holdings'",
    ),
]

CHECK_FOREIGN_KEYS = "\nUNION ALL\n".join(
    f"""SELECT '{table}' AS table_name, '{parent}_id' AS column_name, {parent}_id AS missing_id,
        count(*) AS row_count
    FROM {table} ANTI JOIN {parent}s USING ({parent}_id) WHERE {parent}_id IS NOT NULL AND {row_filter} GROUP BY ALL"""
    for table, parent, row_filter in _FOREIGN_KEYS
)


def _delete_requested_sql(parent: str) -> str:
    return f"""{parent}_id IN (
        SELECT {parent}_id FROM staged_rows WHERE request_kind = 'delete' AND target_table = '{parent}s')"""


def _delete_counts_sql(table: str, *parents: str) -> str:
    delete_condition = " OR ".join(
        f"{parent}_id IN (SELECT * FROM lost_{parent}s)" for parent in parents
    )
    return f"""SELECT '{table}' AS table_name, {parents[0]}_id AS owner_id,
        count(*) FILTER (is_lost) AS rows_deleted, count(*) FILTER (NOT is_lost) AS rows_left
    FROM (SELECT *, {delete_condition} AS is_lost FROM {table}) GROUP BY owner_id HAVING rows_deleted > 0"""


CASCADE_DELETE = f"""
WITH lost_managers AS (SELECT manager_id FROM managers WHERE {_delete_requested_sql("manager")}),
lost_assets AS (SELECT asset_id FROM assets WHERE {_delete_requested_sql("asset")}),
lost_portfolios AS (
    SELECT portfolio_id FROM portfolios
    WHERE {_delete_requested_sql("portfolio")} OR manager_id IN (SELECT * FROM lost_managers)
)
{_delete_counts_sql("managers", "manager")}
UNION ALL {_delete_counts_sql("portfolios", "portfolio")}
UNION ALL {_delete_counts_sql("portfolio_holdings", "portfolio", "asset")}
UNION ALL {_delete_counts_sql("portfolio_targets", "portfolio")}
UNION ALL {_delete_counts_sql("assets", "asset")}
UNION ALL {_delete_counts_sql("market_prices", "asset")}
UNION ALL {_delete_counts_sql("dividends", "asset")}
"""

_OUTCOMES = f"""{_INSERTS},
refusals AS (
    SELECT *, CASE
        WHEN request_id IN (SELECT request_id FROM ({CHECK_ROW_RULES})) THEN 'bad_value'
        WHEN target_table = 'portfolios' AND manager_id NOT IN (SELECT manager_id FROM managers)
            OR target_table = 'portfolio_holdings' AND (
                portfolio_id NOT IN (SELECT portfolio_id FROM portfolios)
                OR asset_id NOT IN (SELECT asset_id FROM assets)) THEN 'missing_parent' END AS refusal
    FROM inserts
),
outcomes AS (
    SELECT *, CASE
        WHEN refusal IS NOT NULL THEN refusal
        WHEN is_stored OR unique_key IS NOT NULL
            AND request_id > min(request_id) OVER (PARTITION BY target_table, unique_key, refusal)
            THEN 'duplicate_key'
        ELSE 'inserted' END AS outcome
    FROM refusals
),
numbered AS (
    SELECT *, CASE WHEN outcome = 'inserted' THEN
        row_number() OVER (PARTITION BY target_table, outcome ORDER BY request_id) + CASE target_table
            WHEN 'managers' THEN (SELECT greatest(max(manager_id), 0) FROM managers)
            WHEN 'portfolios' THEN (SELECT greatest(max(portfolio_id), 0) FROM portfolios)
            WHEN 'assets' THEN (SELECT greatest(max(asset_id), 0) FROM assets) END END AS new_id
    FROM outcomes
)"""

INSERT_AND_ASSIGN_IDS = f"""
WITH {_OUTCOMES}
SELECT request_id, target_table, outcome, new_id,
    CASE WHEN new_id IS NOT NULL THEN coalesce(created_at, TIMESTAMPTZ '2026-01-01 00:00:00+00') END AS created_at
FROM numbered
"""

ONBOARD_ASSETS_AND_RELOAD = f"""
WITH {_OUTCOMES}, {FEED_BARS}
SELECT ticker, new_id AS asset_id, date AS price_date, open, high, low, close, volume
FROM storable JOIN numbered USING (ticker) WHERE target_table = 'assets' AND outcome = 'inserted'
QUALIFY line_id = max(line_id) OVER (PARTITION BY ticker, date)
"""

MERGE_HOLDING_CHANGES = f"""
WITH {PERIODS},
latest AS (
    SELECT portfolio_id, asset_id, quantity AS wanted
    FROM periods SEMI JOIN portfolios USING (portfolio_id) SEMI JOIN assets USING (asset_id)
    WHERE until = DATE 'infinity'
)
SELECT portfolio_id, asset_id, coalesce(weight_pct, 0)::DECIMAL(5, 2) AS weight_pct,
    coalesce(wanted, quantity) AS quantity, cost_basis, CASE
        WHEN h.portfolio_id IS NULL THEN 'inserted'
        WHEN wanted IS NOT NULL AND wanted IS DISTINCT FROM quantity THEN 'updated' ELSE 'kept' END AS outcome
FROM portfolio_holdings h FULL JOIN latest USING (portfolio_id, asset_id) WHERE wanted IS DISTINCT FROM 0
"""


def _legacy_table_cte(
    table: str, valid_condition: str, primary_key: str, **foreign_keys: str
) -> str:
    """Build the ``legacy_<table>`` CTE of rows and import outcomes. ``foreign_keys`` maps columns to parent tables."""
    foreign_key_condition = " AND ".join(
        f"{column} IN (SELECT {column} FROM {parent} WHERE outcome = 'imported')"
        for column, parent in foreign_keys.items()
    )
    return f"""
legacy_{table} AS (
    SELECT *, coalesce(refusal,
        if(row_id > min(row_id) OVER (PARTITION BY refusal, {primary_key}), 'duplicate_key', 'imported')) AS outcome
    FROM (
        SELECT *, CASE WHEN ({valid_condition}) IS NOT TRUE THEN 'bad_value'
            WHEN NOT ({foreign_key_condition or "true"}) THEN 'missing_parent' END AS refusal
        FROM legacy_rows WHERE table_name = '{table}')
)"""


def _all_not_null_sql(*columns: str) -> str:
    return " AND ".join(f"{column} IS NOT NULL" for column in columns)


_LEGACY_TABLES = [
    _legacy_table_cte(
        "managers",
        f"{_all_not_null_sql('manager_id', 'created_at')} AND length(firm_name) <= 255 AND length(strategy_type) <= 100",
        "manager_id",
    ),
    _legacy_table_cte(
        "portfolios",
        f"""{_all_not_null_sql("portfolio_id", "manager_id", "created_at")} AND allocation_pct BETWEEN 0 AND 100
            AND coalesce(length(benchmark), 0) <= 100""",
        "portfolio_id",
        manager_id="legacy_managers",
    ),
    _legacy_table_cte(
        "assets",
        f"""{_all_not_null_sql("asset_id", "created_at")} AND length(ticker) <= 20 AND asset_class IN {ASSET_CLASSES}
            AND (sector IS NULL OR sector IN {SECTORS})""",
        "asset_id",
    ),
    """
unique_assets AS (
    SELECT * REPLACE (if(outcome = 'imported' AND row_id > min(row_id) OVER (PARTITION BY outcome, ticker),
        'duplicate_ticker', outcome) AS outcome)
    FROM legacy_assets
)""",
    _legacy_table_cte(
        "market_prices",
        _all_not_null_sql("asset_id", "price_date"),
        "asset_id, price_date",
        asset_id="unique_assets",
    ),
    _legacy_table_cte(
        "portfolio_holdings",
        f"{_all_not_null_sql('portfolio_id', 'asset_id')} AND weight_pct BETWEEN 0 AND 100",
        "portfolio_id, asset_id",
        portfolio_id="legacy_portfolios",
        asset_id="unique_assets",
    ),
    _legacy_table_cte(
        "portfolio_targets",
        f"{_all_not_null_sql('portfolio_id')} AND length(asset_class) <= 50 AND target_pct BETWEEN 0 AND 100",
        "portfolio_id, asset_class",
        portfolio_id="legacy_portfolios",
    ),
    _legacy_table_cte(
        "dividends",
        f"{_all_not_null_sql('dividend_id', 'asset_id', 'payment_date')} AND dividend_amount >= 0",
        "dividend_id",
        asset_id="unique_assets",
    ),
]
_LEGACY_OUTCOMES = [
    "unique_assets",
    *(f"legacy_{spec.name}" for spec in STORED_TABLES if spec.name != "assets"),
]

IMPORT_LEGACY_STORE = f"""
WITH {",".join(_LEGACY_TABLES)}
SELECT table_name, row_id, coalesce(outcome, 'bad_value') AS outcome
FROM legacy_rows
LEFT JOIN ({" UNION ALL ".join(f"SELECT row_id, outcome FROM {cte_name}" for cte_name in _LEGACY_OUTCOMES)}) USING (row_id)
"""
