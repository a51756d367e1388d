"""Streaming jobs that update latest prices and portfolio valuations from the price feed."""

from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType

from tickfolio.operators.cleaning import storable_bars
from tickfolio.operators.holdings import portfolio_marks
from tickfolio.operators.prices import latest_prices
from tickfolio.operators.skew import latest_per_key, union_all
from tickfolio.operators.tickers import resolve_asset_ids
from tickfolio.schemas import AMOUNT_TYPE, DATE_TYPE, ID_TYPE, columns
from tickfolio.sources.store import Store
from tickfolio.sources.table import ParquetTable
from tickfolio.streaming.landing import LandingFolder

CURRENT_PRICES_SCHEMA = columns(
    asset_id=ID_TYPE, price_date=DATE_TYPE, close=AMOUNT_TYPE, line_id=ID_TYPE
)
PORTFOLIO_MARKS_SCHEMA = columns(
    portfolio_id=ID_TYPE,
    market_value=DoubleType(),
    unrealized_gain_loss=DoubleType(),
    oldest_price_date=DATE_TYPE,
)

# Rank by latest date, breaking ties by highest line_id. Prices from the store have a null line_id, which sorts lowest.
_RECENCY_COLUMNS = ["price_date", "line_id"]


def _get_current_prices_table(landing: LandingFolder, output: str) -> ParquetTable:
    return ParquetTable(
        landing.spark, f"{output}/current_prices", CURRENT_PRICES_SCHEMA
    )


def _upsert_latest_prices(
    table: ParquetTable, batch_df: DataFrame, assets: DataFrame
) -> None:
    """Upsert the latest price for each asset. Idempotent and independent of batch order."""
    bars = (
        storable_bars(batch_df)
        .withColumnRenamed("date", "price_date")
        .select("ticker", "close", *_RECENCY_COLUMNS)
    )
    updates = resolve_asset_ids(
        latest_per_key(bars, ["ticker"], _RECENCY_COLUMNS), assets
    ).drop("ticker")
    table.replace(
        latest_per_key(
            updates.unionByName(table.read()), ["asset_id"], _RECENCY_COLUMNS
        )
    )


def maintain_latest_prices(
    landing: LandingFolder, store: Store, output: str
) -> DataFrame:
    """Update and return the table of each asset's latest streamed closing price."""
    table = _get_current_prices_table(landing, output)
    landing.process_available(
        output,
        lambda batch_df, _tag: _upsert_latest_prices(table, batch_df, store["assets"]),
    )
    return table.read()


def maintain_portfolio_marks(
    landing: LandingFolder, store: Store, output: str
) -> DataFrame:
    """Update and return the table of each portfolio's market value and unrealized gain or loss.

    Prices are seeded from the latest stored closes. A typical micro-batch affects nearly every
    portfolio, so all valuations are recomputed in full, which also prevents errors from accumulating.
    """
    prices_table = _get_current_prices_table(landing, output)
    marks_table = ParquetTable(
        landing.spark, f"{output}/portfolio_marks", PORTFOLIO_MARKS_SCHEMA
    )

    def revalue_portfolios() -> None:
        marks_table.replace(
            portfolio_marks(store["portfolio_holdings"], prices_table.read())
        )

    def process_batch(batch_df: DataFrame, _tag: str) -> None:
        _upsert_latest_prices(prices_table, batch_df, store["assets"])
        revalue_portfolios()

    if not prices_table.exists():
        prices_table.replace(
            union_all([prices_table.read(), latest_prices(store["market_prices"])])
        )
    landing.process_available(output, process_batch)
    if not marks_table.exists():
        revalue_portfolios()
    return marks_table.read()
