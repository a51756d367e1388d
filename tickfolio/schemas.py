"""Schemas for all tables, and integrity constraints for the stored tables."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

ID_TYPE = LongType()
COUNT_TYPE = LongType()
STRING_TYPE = StringType()
DATE_TYPE = DateType()
TIMESTAMP_TYPE = TimestampType()
AMOUNT_TYPE = DecimalType(18, 6)
PERCENT_TYPE = DecimalType(5, 2)

# Amounts must stay below this magnitude to fit AMOUNT_TYPE.
AMOUNT_LIMIT = 10**12

# Allowed values for an asset's class and sector.
ASSET_CLASSES = ("Equities", "Fixed Income", "Cash")
SECTORS = (
    "Consumer Electronics",
    "Energy",
    "Entertainment",
    "Financials",
    "Healthcare",
    "Technology",
)

PRICE_FIELDS = ("open", "high", "low", "close")
NUMBER_FIELDS = (*PRICE_FIELDS, "volume")
BAR_FIELDS = ("ticker", "date", *NUMBER_FIELDS)


def columns(**types: DataType) -> StructType:
    """Build a schema from the given column names and types, in order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and integrity constraints."""

    name: str
    schema: StructType
    generated_id: str | None = None
    unique: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    max_length: Mapping[str, int] = field(default_factory=dict)
    percentages: tuple[str, ...] = ()
    non_negative: tuple[str, ...] = ()
    allowed: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    parents: tuple["TableSpec", ...] = ()

    @property
    def columns(self) -> list[str]:
        """The column names, in order."""
        return self.schema.fieldNames()

    @property
    def defaulted(self) -> list[str]:
        """The columns that get a default value when a request leaves them null."""
        return [
            name for name in (self.generated_id, "created_at") if name in self.columns
        ]

    @property
    def keys(self) -> list[tuple[str, ...]]:
        """The candidate keys: each set of columns that uniquely identifies a row."""
        surrogate_key = (self.generated_id,) if self.generated_id else ()
        return [key for key in (surrogate_key, self.unique) if key]


MANAGERS = TableSpec(
    "managers",
    columns(
        manager_id=ID_TYPE,
        firm_name=STRING_TYPE,
        strategy_type=STRING_TYPE,
        created_at=TIMESTAMP_TYPE,
    ),
    generated_id="manager_id",
    required=("firm_name", "strategy_type"),
    max_length={"firm_name": 255, "strategy_type": 100},
)

PORTFOLIOS = TableSpec(
    "portfolios",
    columns(
        portfolio_id=ID_TYPE,
        manager_id=ID_TYPE,
        benchmark=STRING_TYPE,
        allocation_pct=PERCENT_TYPE,
        created_at=TIMESTAMP_TYPE,
    ),
    generated_id="portfolio_id",
    required=("manager_id", "allocation_pct"),
    max_length={"benchmark": 100},
    percentages=("allocation_pct",),
    parents=(MANAGERS,),
)

ASSETS = TableSpec(
    "assets",
    columns(
        asset_id=ID_TYPE,
        ticker=STRING_TYPE,
        asset_class=STRING_TYPE,
        sector=STRING_TYPE,
        created_at=TIMESTAMP_TYPE,
    ),
    generated_id="asset_id",
    unique=("ticker",),
    required=("ticker", "asset_class"),
    max_length={"ticker": 20, "asset_class": 50, "sector": 50},
    allowed={"asset_class": ASSET_CLASSES, "sector": SECTORS},
)

MARKET_PRICES = TableSpec(
    "market_prices",
    columns(
        asset_id=ID_TYPE,
        price_date=DATE_TYPE,
        **dict.fromkeys(PRICE_FIELDS, AMOUNT_TYPE),
        volume=COUNT_TYPE,
    ),
    unique=("asset_id", "price_date"),
    required=("asset_id", "price_date"),
    parents=(ASSETS,),
)

PORTFOLIO_HOLDINGS = TableSpec(
    "portfolio_holdings",
    columns(
        portfolio_id=ID_TYPE,
        asset_id=ID_TYPE,
        weight_pct=PERCENT_TYPE,
        quantity=AMOUNT_TYPE,
        cost_basis=AMOUNT_TYPE,
    ),
    unique=("portfolio_id", "asset_id"),
    required=("portfolio_id", "asset_id", "weight_pct"),
    percentages=("weight_pct",),
    parents=(PORTFOLIOS, ASSETS),
)

PORTFOLIO_TARGETS = TableSpec(
    "portfolio_targets",
    columns(portfolio_id=ID_TYPE, asset_class=STRING_TYPE, target_pct=PERCENT_TYPE),
    unique=("portfolio_id", "asset_class"),
    required=("portfolio_id", "asset_class", "target_pct"),
    max_length={"asset_class": 50},
    percentages=("target_pct",),
    parents=(PORTFOLIOS,),
)

DIVIDENDS = TableSpec(
    "dividends",
    columns(
        dividend_id=ID_TYPE,
        asset_id=ID_TYPE,
        dividend_amount=AMOUNT_TYPE,
        payment_date=DATE_TYPE,
    ),
    generated_id="dividend_id",
    required=("asset_id", "dividend_amount", "payment_date"),
    non_negative=("dividend_amount",),
    parents=(ASSETS,),
)

RAW_BARS_SCHEMA = columns(**dict.fromkeys(BAR_FIELDS, STRING_TYPE))

RAW_PRICES = TableSpec(
    "raw_prices",
    columns(
        line_id=ID_TYPE,
        feed=STRING_TYPE,
        source_file=STRING_TYPE,
        received_at=TIMESTAMP_TYPE,
        **dict.fromkeys(BAR_FIELDS, STRING_TYPE),
        split_ratio=STRING_TYPE,
    ),
)

PRICE_FILES = TableSpec(
    "price_files",
    columns(
        file_id=ID_TYPE,
        file_path=STRING_TYPE,
        received_at=TIMESTAMP_TYPE,
        csv_text=STRING_TYPE,
    ),
)

PRICE_PAYLOADS = TableSpec(
    "price_payloads",
    columns(
        response_id=ID_TYPE,
        ticker=STRING_TYPE,
        start_date=DATE_TYPE,
        end_date=DATE_TYPE,
        http_status=IntegerType(),
        fetched_at=TIMESTAMP_TYPE,
        body=STRING_TYPE,
    ),
)

HOLDING_CHANGES = TableSpec(
    "holding_changes",
    columns(
        change_id=ID_TYPE,
        portfolio_id=ID_TYPE,
        asset_id=ID_TYPE,
        effective_date=DATE_TYPE,
        quantity=AMOUNT_TYPE,
        booked_at=TIMESTAMP_TYPE,
    ),
    parents=(PORTFOLIOS, ASSETS),
)

# Requests are not yet validated, so their numeric types are wider than the target columns.
STAGED_ROWS = TableSpec(
    "staged_rows",
    columns(
        request_id=ID_TYPE,
        request_kind=STRING_TYPE,
        target_table=STRING_TYPE,
        manager_id=ID_TYPE,
        portfolio_id=ID_TYPE,
        asset_id=ID_TYPE,
        firm_name=STRING_TYPE,
        strategy_type=STRING_TYPE,
        benchmark=STRING_TYPE,
        ticker=STRING_TYPE,
        asset_class=STRING_TYPE,
        sector=STRING_TYPE,
        allocation_pct=DecimalType(9, 2),
        weight_pct=DecimalType(9, 2),
        quantity=DecimalType(24, 6),
        cost_basis=DecimalType(24, 6),
        created_at=TIMESTAMP_TYPE,
    ),
)

# In dependency order: parent tables come before the tables that reference them.
STORED_TABLES = (
    MANAGERS,
    PORTFOLIOS,
    ASSETS,
    MARKET_PRICES,
    PORTFOLIO_HOLDINGS,
    PORTFOLIO_TARGETS,
    DIVIDENDS,
)

# Union of another administrator's unvalidated tables. Columns that are not in a row's source table are null.
LEGACY_ROWS = TableSpec(
    "legacy_rows",
    columns(
        row_id=ID_TYPE,
        table_name=STRING_TYPE,
        **{
            column.name: column.dataType
            for spec in STORED_TABLES
            for column in spec.schema
        },
    ),
)

LANDING_TABLES = (
    RAW_PRICES,
    PRICE_FILES,
    PRICE_PAYLOADS,
    HOLDING_CHANGES,
    STAGED_ROWS,
    LEGACY_ROWS,
)
TABLES = {spec.name: spec for spec in (*STORED_TABLES, *LANDING_TABLES)}
