"""Cleaning and validation of raw price bars.

Every function takes the seven bar fields, passes other columns through and needs no shuffle. The
expressions are large and static, so they are cached instead of rebuilt for every micro-batch.
"""

from collections.abc import Mapping, Sequence
from functools import cache, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, TimestampNTZType, TimestampType

from tickfolio.functions.text import (
    is_missing,
    normalize_ticker,
    sanitize_numeric_text,
    parse_date,
    null_if_out_of_range,
)
from tickfolio.schemas import AMOUNT_TYPE, BAR_FIELDS, NUMBER_FIELDS, PRICE_FIELDS

MISSING_CLOSE = "missing_close"
UNREADABLE = "unreadable"
CLEANING_REASONS = (MISSING_CLOSE, UNREADABLE)


class PriceParseError(ValueError):
    """Raised in strict mode when a date or number cannot be parsed."""


@cache
def _parsing_projections(
    date_formats: tuple[str, ...],
) -> tuple[dict[str, Column], ...]:
    """Build the parsing projections. Each uses the previous one's output, so Spark computes it only once."""
    string_cols = {name: F.col(name).cast("string") for name in BAR_FIELDS}
    return (
        {
            "delivered": F.struct(
                *(value.alias(name) for name, value in string_cols.items())
            ),
            "ticker": normalize_ticker(F.col("ticker")),
            "date": parse_date(string_cols["date"], date_formats),
            **{
                name: sanitize_numeric_text(string_cols[name]) for name in NUMBER_FIELDS
            },
        },
        {
            "digits": F.struct(*NUMBER_FIELDS),
            **{name: F.col(name).try_cast("double") for name in NUMBER_FIELDS},
        },
        {name: null_if_out_of_range(F.col(name)) for name in NUMBER_FIELDS},
    )


def coerce_price_types(raw: DataFrame, date_formats: Sequence[str] = ()) -> DataFrame:
    """Normalise the ticker and cast the other fields; missing and unparseable values become null.

    Fields may be strings or already typed. Adds two structs: ``delivered`` holds the raw fields,
    and ``digits`` the string that each number was parsed from. ``date_formats``, such as
    MM/dd/yyyy, are tried in order on dates that do not match yyyy-MM-dd.
    """
    if isinstance(raw.schema["date"].dataType, TimestampType | TimestampNTZType):
        raw = raw.withColumn("date", F.col("date").cast("date"))
    for projection in _parsing_projections(tuple(date_formats)):
        raw = raw.withColumns(projection)
    return raw


def fill_missing_volume(bars: DataFrame) -> DataFrame:
    """Replace null volumes with 0."""
    return bars.withColumn("volume", F.coalesce("volume", F.lit(0.0)))


@cache
def _cleaning_reason() -> Column:
    """Return the reason a row from ``coerce_price_types`` fails cleaning, or null if it passes."""
    parse_failures = (
        F.col(name).isNull() & ~is_missing(F.col("delivered")[name])
        for name in NUMBER_FIELDS
    )
    return F.when(
        F.col("close").isNull() & is_missing(F.col("delivered.close")), MISSING_CLOSE
    ).when(reduce(or_, parse_failures, F.col("date").isNull()), UNREADABLE)


@cache
def _validation_reason() -> Column:
    """Return the reason a cleaned bar fails validation, or null if it is valid."""
    open_, high, low, close, volume = map(F.col, NUMBER_FIELDS)
    # Spark sorts NaN above infinity, so one comparison catches both.
    missing_checks = (
        F.col(name).isNull() | (F.col(name) >= float("inf")) for name in PRICE_FIELDS
    )
    return (
        F.when(reduce(or_, missing_checks), "missing_price")
        .when(F.least(open_, high, low, close) <= 0, "non_positive_price")
        .when(high < low, "high_below_low")
        .when(
            (F.greatest(open_, close) > high) | (F.least(open_, close) < low),
            "outside_range",
        )
        .when(volume < 0, "negative_volume")
    )


def screen_bars(raw: DataFrame, date_formats: Sequence[str] = ()) -> DataFrame:
    """Clean and validate in one pass, keeping every row.

    ``reason`` holds the rejection reason and is null for a valid bar. The structs added by
    ``coerce_price_types`` are retained for ``select_raw_fields`` and ``stored_values``.
    """
    reason = F.coalesce(_cleaning_reason(), _validation_reason())
    # The explode blocks predicate pushdown. Without it, a filter on the reason would be
    # rewritten in terms of the raw strings and re-parse each field at every reference.
    return fill_missing_volume(
        coerce_price_types(raw, date_formats).withColumn(
            "reason", F.explode(F.array(reason))
        )
    )


def is_valid() -> Column:
    """Return whether a screened row is a valid bar."""
    return F.col("reason").isNull()


def is_cleaned() -> Column:
    """Return whether a screened row passes cleaning, regardless of validation."""
    return is_valid() | ~F.col("reason").isin(*CLEANING_REASONS)


def is_unreadable() -> Column:
    """Return whether a screened row has a close but contains an unparseable date or number."""
    return F.col("reason").eqNullSafe(UNREADABLE)


def select_typed_fields(screened: DataFrame) -> DataFrame:
    """Drop the columns added by screening, keeping the typed fields."""
    return screened.drop("delivered", "digits", "reason")


def select_raw_fields(screened: DataFrame) -> DataFrame:
    """Restore the raw field values of screened rows, keeping their ``reason``."""
    raw_fields = {name: F.col("delivered")[name] for name in BAR_FIELDS}
    return screened.withColumns(raw_fields).drop("delivered", "digits")


@cache
def stored_values() -> Mapping[str, Column]:
    """Return casts of a screened bar's numbers to their storage types: six-decimal prices and an integer volume.

    Values are rounded half up directly from the source digits to avoid floating-point error.
    """

    def to_decimal(name: str, decimal_type: DecimalType) -> Column:
        return (
            F.when(F.col(name) != 0, F.col("digits")[name])
            .when(F.col(name) == 0, "0")
            .try_cast(decimal_type)
        )

    prices = {name: to_decimal(name, AMOUNT_TYPE) for name in PRICE_FIELDS}
    return {**prices, "volume": to_decimal("volume", DecimalType(18, 0)).cast("bigint")}


def require_readable(screened: DataFrame) -> None:
    """Raise ``PriceParseError`` if any screened row is unparseable."""
    count, example = (
        screened.filter(is_unreadable()).agg(F.count("*"), F.min("delivered")).first()
    )
    if count:
        raise PriceParseError(
            f"{count} row(s) hold unreadable text, such as {example.asDict()}"
        )


def drop_missing_close(raw: DataFrame) -> DataFrame:
    """Drop rows without a close price, as they cannot be analysed."""
    return raw.filter(~is_missing(F.col("close").cast("string")))


def clean_prices(
    raw: DataFrame, strict: bool = False, date_formats: Sequence[str] = ()
) -> DataFrame:
    """Normalise tickers, drop rows without a close, fill missing volume and cast the fields.

    Unparseable rows are dropped; ``unreadable_rows`` returns them. With ``strict``
    they raise ``PriceParseError`` instead. Rows are not deduplicated.
    """
    screened = screen_bars(raw, date_formats)
    if strict:
        require_readable(screened)
    return select_typed_fields(screened.filter(is_cleaned()))


def unreadable_rows(raw: DataFrame, date_formats: Sequence[str] = ()) -> DataFrame:
    """Return the unparseable rows that ``clean_prices`` drops, with their raw values."""
    return select_raw_fields(screen_bars(raw, date_formats).filter(is_unreadable()))


def validate_bars(bars: DataFrame) -> DataFrame:
    """Keep the cleaned bars with positive prices, open and close within low..high and a non-negative volume."""
    has_volume = F.col("volume").isNotNull() & ~F.isnan("volume")
    return bars.filter(_validation_reason().isNull() & has_volume)


def valid_bars(raw: DataFrame, date_formats: Sequence[str] = ()) -> DataFrame:
    """Apply the equivalent of ``clean_prices`` followed by ``validate_bars``, parsing each field once."""
    return select_typed_fields(screen_bars(raw, date_formats).filter(is_valid()))


def storable_bars(raw: DataFrame) -> DataFrame:
    """Return the valid bars with numeric fields cast to their storage types."""
    return select_typed_fields(
        screen_bars(raw).filter(is_valid()).withColumns(stored_values())
    )


def rejected_bars(raw: DataFrame) -> DataFrame:
    """Return every rejected row with its raw values and the first ``reason`` that applies."""
    return select_raw_fields(screen_bars(raw).filter(~is_valid()))
