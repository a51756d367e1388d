"""Standard reports and the jobs that keep their published tables in sync with prices."""

from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from tickfolio.functions.money import EXACT_VALUE_TYPE
from tickfolio.jobs.ingest import build_price_batch
from tickfolio.operators import allocation, holdings, sectors, statements, valuation
from tickfolio.operators.calendar import TradingCalendar
from tickfolio.operators.prices import latest_prices
from tickfolio.schemas import DATE_TYPE, ID_TYPE, MARKET_PRICES, columns
from tickfolio.sources.partitioning import MonthPartitioner
from tickfolio.sources.store import Store
from tickfolio.sources.table import ParquetTable
from tickfolio.workspace import materialize, run_concurrently

PORTFOLIO_VALUES_SCHEMA = columns(
    portfolio_id=ID_TYPE, date=DATE_TYPE, portfolio_value=EXACT_VALUE_TYPE
)
STATEMENTS_SCHEMA = columns(
    portfolio_id=ID_TYPE,
    month_start=DATE_TYPE,
    **dict.fromkeys(statements.STATEMENT_METRICS, DoubleType()),
)


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast all decimal columns to double for reporting."""
    decimal_cols = [name for name, dtype in df.dtypes if dtype.startswith("decimal")]
    return df.withColumns({name: F.col(name).cast("double") for name in decimal_cols})


@dataclass(frozen=True)
class CurrentReports:
    """Reports on a store's holdings at the given ``prices``, one close per asset."""

    store: Store
    prices: DataFrame

    @classmethod
    def at_latest_prices(cls, store: Store) -> "CurrentReports":
        """Create reports using each asset's latest stored close."""
        return cls(store, latest_prices(store[MARKET_PRICES.name]))

    def positions(self, known_assets_only: bool = False) -> DataFrame:
        """Return holdings enriched with price, value, asset class and sector."""
        asset_prices = holdings.attach_asset_attributes(
            self.prices, self.store["assets"], "full"
        )
        positions_df = holdings.position_values(
            self.store["portfolio_holdings"], asset_prices.drop("price_date")
        )
        return (
            positions_df.filter(F.col("asset_class").isNotNull())
            if known_assets_only
            else positions_df
        )

    def unrealized_gain_loss(self) -> DataFrame:
        """Return the unrealized gain or loss for each holding."""
        gains = holdings.unrealized_gain_loss(
            self.store["portfolio_holdings"], self.prices
        )
        return cast_decimals_to_double(gains.drop("weight_pct"))

    def sector_dividends_vs_gains(self, as_of: date | str | None = None) -> DataFrame:
        """Compare each sector's dividends for the year up to ``as_of`` with its gains."""
        with_sector = partial(
            holdings.attach_asset_attributes, assets=self.store["assets"]
        )
        dividends = self.store["dividends"]
        gains = holdings.asset_gains(self.store["portfolio_holdings"], self.prices)
        return sectors.sector_dividends_vs_gains(
            with_sector(dividends),
            with_sector(gains),
            sectors.dividend_as_of(dividends, as_of),
        )

    def sector_exposure(self) -> DataFrame:
        """Return the sector weights of each portfolio."""
        return sectors.sector_exposure(self.positions())

    def allocation_drift(self) -> DataFrame:
        """Compare each portfolio's asset class allocation with its targets."""
        return allocation.allocation_drift(
            self.positions(known_assets_only=True), self.store["portfolio_targets"]
        )

    def all(self) -> dict[str, DataFrame]:
        """Return all four reports, keyed by name."""
        return {
            "unrealized_gain_loss": self.unrealized_gain_loss(),
            "sector_dividends_vs_gains": self.sector_dividends_vs_gains(),
            "sector_exposure": self.sector_exposure(),
            "allocation_drift": self.allocation_drift(),
        }

    def publish(self) -> None:
        """Write all reports to their tables, overwriting previous versions."""

        def write(name: str, df: DataFrame) -> None:
            report_table(self.store, name, df.schema).replace(df)

        run_concurrently(
            self.store.spark,
            *(partial(write, name, df) for name, df in self.all().items()),
        )


def report_table(store: Store, name: str, schema: StructType) -> ParquetTable:
    """Return the table that stores a published report."""
    return ParquetTable(store.spark, f"{store.folder}/reports/{name}", schema)


def load_and_refresh_reports(store: Store, raw: DataFrame) -> DataFrame:
    """Run the end-of-day job: upsert feed rows, then publish reports from the updated prices.

    Returns each portfolio's value before and after the load, its gain and its unpriced holdings.
    """
    price_table = store.table(MARKET_PRICES.name)
    holdings_df = store["portfolio_holdings"]
    before_df = holdings.portfolio_marks(holdings_df, latest_prices(price_table.read()))
    price_table.upsert(build_price_batch(raw, store["assets"]))
    prices = materialize(latest_prices(price_table.read()))
    CurrentReports(store, prices).publish()

    after_df = holdings.portfolio_marks(holdings_df, prices).select(
        "portfolio_id",
        F.col("market_value").alias("value_after"),
        F.col("unrealized_gain_loss").alias("gain_after"),
        F.col("unpriced_holdings").alias("unpriced_after"),
    )
    return before_df.select(
        "portfolio_id", F.col("market_value").alias("value_before")
    ).join(after_df, "portfolio_id")


def valuation_table(store: Store) -> ParquetTable:
    """Return the table of published daily portfolio values, stored as exact decimals."""
    folder = f"{store.folder}/reports/portfolio_values"
    return ParquetTable(
        store.spark,
        folder,
        PORTFOLIO_VALUES_SCHEMA,
        ["portfolio_id", "date"],
        MonthPartitioner("date"),
    )


def load_and_restate_valuations(store: Store, raw: DataFrame) -> DataFrame:
    """Upsert feed rows and restate the published daily valuations from the price table.

    Initializes the valuation table first if it does not exist. Recomputed values are compared with the published
    ones, which also picks up corrections from other loads or interrupted runs. Dates added by this load are
    published too, but only changes on previously known trading days are returned.
    """
    price_table = store.table(MARKET_PRICES.name)
    published_table = valuation_table(store)
    holdings_df = store["portfolio_holdings"]

    def compute_valuations(calendar: TradingCalendar) -> DataFrame:
        return valuation.portfolio_valuation(
            holdings_df, price_table.read(), calendar, exact=True
        )

    known_days = TradingCalendar.of(price_table.read())
    if not published_table.exists():
        published_table.replace(compute_valuations(known_days), is_spread=True)
    price_table.upsert(build_price_batch(raw, store["assets"]))

    # Dates after the last known or published date have no existing rows to compare or merge, so append them.
    last_published_date = (
        published_table.read().agg(F.max("date")).first()[0] or date.min
    )
    earlier_days, later_days = TradingCalendar.of(price_table.read()).split_after(
        max([last_published_date, *known_days.days])
    )
    changed_df = materialize(
        valuation.changed_values(
            published_table.read(), compute_valuations(earlier_days)
        )
    )
    published_table.upsert(changed_df.withColumnRenamed("new_value", "portfolio_value"))
    if later_days.days:
        published_table.append(compute_valuations(later_days), is_spread=True)
    return cast_decimals_to_double(
        changed_df.filter(F.array_contains(known_days.as_array(), F.col("date")))
    )


def statement_table(store: Store) -> ParquetTable:
    """Return the table of published monthly portfolio statements."""
    folder = f"{store.folder}/reports/statements"
    return ParquetTable(
        store.spark,
        folder,
        STATEMENTS_SCHEMA,
        ["portfolio_id", "month_start"],
        MonthPartitioner("month_start"),
    )


def publish_statements(
    store: Store, changes: DataFrame, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Publish month-end statements for the months from ``start`` through ``end`` (all months by default).

    Overwrites only those months' partitions and returns their published rows.
    """
    table = statement_table(store)
    prices = store[MARKET_PRICES.name]
    months = statements.statement_months(changes, prices, start, end)
    partition_ids = [table.partitioning.number_of(month) for month in months]
    table.replace_partitions(
        materialize(statements.portfolio_statements(changes, prices, months)),
        emptied=partition_ids,
    )
    return table.read(partition_ids)
