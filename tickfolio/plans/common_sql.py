"""Common table expressions (CTEs) shared by the plans' DuckDB reference queries."""


def strip_sql(expr: str) -> str:
    """Return SQL that trims leading and trailing Unicode whitespace."""
    return rf"regexp_replace({expr}, '^[\t-\r\x{{85}}\p{{Z}}]+|[\t-\r\x{{85}}\p{{Z}}]+$', '', 'g')"


def normalize_ticker_sql(ticker: str) -> str:
    """Return SQL that normalizes a ticker. DuckDB maps case per character, but Unicode uppercases ß to SS."""
    return f"upper(replace({strip_sql(ticker)}, 'ß', 'SS'))"


def parse_number_sql(expr: str) -> str:
    """Return SQL that parses a trimmed string as a double, yielding null if it is invalid or out of range."""
    return rf"""CASE WHEN regexp_full_match({expr}, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
        AND abs(TRY_CAST({expr} AS DOUBLE)) < 1e12 THEN TRY_CAST({expr} AS DOUBLE) END"""


def parse_date_sql(expr: str) -> str:
    """Return SQL that parses a trimmed string as an ISO date, yielding null if it is invalid."""
    return f"""CASE WHEN regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {expr} >= '0001'
        THEN TRY_CAST({expr} AS DATE) END"""


def _is_missing_sql(expr: str) -> str:
    return f"lower(coalesce({expr}, '')) IN ('', 'na', 'n/a', 'nan', 'null')"


def screening_ctes(source: str) -> str:
    """Build the CTEs that parse and validate ``source``.

    ``screened`` has typed fields and a rejection ``reason``, and ``valid`` has the rows that pass.
    """
    numeric_cols = ("open", "high", "low", "close", "volume")
    return f"""
texts AS (
    SELECT * EXCLUDE (ticker, date, open, high, low, close, volume), {normalize_ticker_sql("ticker")} AS ticker,
        {", ".join(f"{strip_sql(name)} AS {name}_text" for name in ("date", *numeric_cols))}
    FROM {source}
),
typed AS (
    SELECT *, {parse_date_sql("date_text")} AS date,
        {", ".join(f"{parse_number_sql(name + '_text')} AS {name}" for name in numeric_cols)}
    FROM texts
),
screened AS (
    SELECT * REPLACE (coalesce(volume, 0) AS volume), CASE
        WHEN {_is_missing_sql("close_text")} THEN 'missing_close'
        WHEN date IS NULL OR {" OR ".join(f"{name} IS NULL AND NOT {_is_missing_sql(name + '_text')}" for name in numeric_cols)}
            THEN 'unreadable'
        WHEN open IS NULL OR high IS NULL OR low IS NULL THEN 'missing_price'
        WHEN open <= 0 OR high <= 0 OR low <= 0 OR close <= 0 THEN 'non_positive_price'
        WHEN high < low THEN 'high_below_low'
        WHEN open NOT BETWEEN low AND high OR close NOT BETWEEN low AND high THEN 'outside_range'
        WHEN volume < 0 THEN 'negative_volume' END AS reason
    FROM typed
),
valid AS (SELECT * FROM screened WHERE reason IS NULL),
storable AS (
    SELECT * REPLACE (
        {", ".join(f"TRY_CAST({name}_text AS DECIMAL(18, 6)) AS {name}" for name in numeric_cols[:4])},
        coalesce(TRY_CAST(volume_text AS DECIMAL(18, 0)), 0)::BIGINT AS volume)
    FROM valid
)"""


def upsert_ctes(order_by: str) -> str:
    """Build the CTEs that upsert storable bars into the price table.

    ``batch`` keeps the latest bar per key by ``order_by``, and ``merged`` is the table after the upsert.
    """
    return f"""
batch AS (
    SELECT storable.*, asset_id, date AS price_date FROM storable JOIN assets USING (ticker)
    QUALIFY row_number() OVER (PARTITION BY asset_id, date ORDER BY {order_by} DESC) = 1
),
merged AS (
    SELECT asset_id, price_date, open, high, low, close, volume FROM batch
    UNION ALL
    SELECT * FROM market_prices ANTI JOIN batch USING (asset_id, price_date)
)"""


def outlier_ctes(source: str, partition_by: str, order_by: str) -> str:
    """Build the CTEs that add daily returns, rolling statistics and an outlier flag to ``source``, as ``scored``."""
    return f"""
moves AS (
    SELECT *, lag(close) OVER (PARTITION BY {partition_by} ORDER BY {order_by}) AS previous_close,
        close::DOUBLE / nullif(previous_close::DOUBLE, 0) - 1 AS daily_return
    FROM {source}
),
rolling AS (
    SELECT *,
        CASE WHEN count(daily_return) OVER recent >= 5 THEN avg(daily_return) OVER recent END AS rolling_mean,
        CASE WHEN count(daily_return) OVER recent >= 5 THEN stddev_samp(daily_return) OVER recent END
            AS rolling_std
    FROM moves WINDOW recent AS (PARTITION BY {partition_by} ORDER BY {order_by} ROWS 19 PRECEDING)
),
scored AS (
    SELECT *, (daily_return - rolling_mean) / nullif(rolling_std, 0) AS z_score,
        coalesce(abs(z_score) > 3, false) AS is_outlier
    FROM rolling
)"""


def latest_closes_sql(source: str) -> str:
    """Return SQL that selects each asset's latest non-null close from a price table."""
    return f"""
    SELECT asset_id, max(price_date) AS price_date, arg_max(close, price_date)::DECIMAL(20, 6) AS price
    FROM {source} WHERE close IS NOT NULL GROUP BY asset_id"""


FEED_BARS = screening_ctes("raw_prices")

PAYLOAD_BARS = f"""
entries AS (
    SELECT *, unnest(bars) AS bar, generate_subscripts(bars, 1)::INT AS bar_no
    FROM (
        SELECT DISTINCT response_id, ticker, start_date, end_date,
            json_extract(CASE WHEN json_valid(body) THEN body END, '$.bars[*]') AS bars
        FROM price_payloads WHERE http_status = 200)
),
payload_bars AS (
    SELECT response_id, bar_no, ticker, bar->>'d' AS date, bar->>'o' AS open, bar->>'h' AS high,
        bar->>'l' AS low, bar->>'c' AS close, bar->>'v' AS volume
    FROM (SELECT *, {strip_sql("(bar->>'d')")} AS day_text, {parse_date_sql("day_text")} AS bar_day FROM entries)
    WHERE (bar_day < start_date OR bar_day > end_date) IS NOT TRUE
)"""

POSITIONS = f"""
positions AS (
    SELECT h.*, price, quantity * price AS market_value, asset_class, sector
    FROM portfolio_holdings h
    LEFT JOIN ({latest_closes_sql("market_prices")}) USING (asset_id) LEFT JOIN assets USING (asset_id)
)"""

CALENDAR = """
closes AS (SELECT asset_id, price_date AS date, close FROM market_prices WHERE close IS NOT NULL),
trading_days AS (SELECT DISTINCT price_date AS date FROM market_prices),
month_ends AS (SELECT max(date) AS date FROM trading_days GROUP BY date_trunc('month', date))"""


def forward_fill_sql(source: str) -> str:
    """Return SQL that forward-fills a price table's closes over ``trading_days``."""
    return f"""
    SELECT asset_id, date, close::DECIMAL(20, 6) AS close, price_date
    FROM (
        SELECT *, lead(price_date, 1, DATE 'infinity') OVER (PARTITION BY asset_id ORDER BY price_date) AS until
        FROM {source} WHERE close IS NOT NULL)
    JOIN trading_days ON price_date <= date AND date < until"""


FILLED_PRICES = f"{CALENDAR},\nfilled AS ({forward_fill_sql('market_prices')})"

ASSET_RETURNS = f"""{CALENDAR},
asset_returns AS (
    SELECT asset_id, date,
        close::DOUBLE / nullif(lag(close::DOUBLE) OVER (PARTITION BY asset_id ORDER BY date), 0) - 1 AS r
    FROM closes
)"""

PERIODS = """
changes AS (
    SELECT portfolio_id, asset_id, effective_date, quantity, change_id FROM holding_changes
    WHERE portfolio_id IS NOT NULL AND asset_id IS NOT NULL AND effective_date IS NOT NULL
        AND quantity IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY portfolio_id, asset_id, effective_date ORDER BY change_id DESC) = 1
),
periods AS (
    SELECT *, lead(effective_date, 1, DATE 'infinity')
        OVER (PARTITION BY portfolio_id, asset_id ORDER BY effective_date) AS until
    FROM changes
)"""
