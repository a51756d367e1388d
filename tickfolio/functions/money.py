"""Exact sums of quantity times price.

The product of two scale-6 amounts needs 36 digits of precision, and Spark represents decimals
that wide as heap objects. That is fine per holding, but too slow per holding and day. At that
grain, each product is split into three base-10^9 digits, which are summed as plain integers and
recombined once per output row.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tickfolio.schemas import AMOUNT_TYPE

# One digit below Spark's maximum precision, so adding two values preserves the scale of 12.
EXACT_VALUE_TYPE = DecimalType(37, 12)

_BASE = 10**9
_MAX_MILLIONS = 9 * 10**12


def to_micros(amount: Column) -> Column:
    """Convert an amount to integer micros (millionths)."""
    return (amount.cast(AMOUNT_TYPE) * 1_000_000).cast("bigint")


def _split_carry(number: Column) -> tuple[Column, Column]:
    return F.call_function("div", number, F.lit(_BASE)), number % _BASE


def product_digits(prefix: str, quantity: Column, price: Column) -> dict[str, Column]:
    """Multiply two ``to_micros`` values and return the product as three base-10^9 digit columns.

    Sum each column, then recombine the sums with ``digits_as_double`` or ``digits_as_decimal``.
    """
    quantity_high, quantity_low = _split_carry(quantity)
    price_high, price_low = _split_carry(price)
    carry_to_middle, low = _split_carry(quantity_low * price_low)
    carry_to_high, middle = _split_carry(
        quantity_high * price_low + quantity_low * price_high + carry_to_middle
    )
    return dict(
        zip(
            _digit_column_names(prefix),
            (quantity_high * price_high + carry_to_high, middle, low),
        )
    )


def _digit_column_names(prefix: str) -> list[str]:
    return [f"{prefix}_{unit}" for unit in ("millions", "thousandths", "trillionths")]


def digits_as_double(prefix: str) -> Column:
    """Combine summed digit columns into a double. Equal totals stay equal, and zero stays exactly 0."""
    high, middle, low = map(F.col, _digit_column_names(prefix))
    remainder = F.pmod(low, F.lit(_BASE))
    thousandths = high * float(_BASE) + (middle + _split_carry(low - remainder)[0])
    return (thousandths + remainder / _BASE) / 1000


def digits_as_decimal(prefix: str) -> Column:
    """Combine summed digit columns into an exact decimal with scale 12."""
    high, middle, low = _digit_column_names(prefix)
    trillionth = F.expr("0.000000000001BD")
    fallback_total = (
        F.expr(f"`{high}` * 1000000BD + `{middle}` * 0.001BD").cast(EXACT_VALUE_TYPE)
        + F.col(low) * trillionth
    )
    # Fast path: when the integer part fits in a bigint, only two wide-decimal operations are needed.
    integer_part = F.expr(f"`{high}` * 1000000 + `{middle}` div 1000").cast(
        DecimalType(24, 0)
    )
    fast_total = (
        integer_part + F.expr(f"`{middle}` % 1000 * {_BASE} + `{low}`") * trillionth
    )
    fits_bigint = F.col(high).between(-_MAX_MILLIONS, _MAX_MILLIONS)
    return F.when(fits_bigint, fast_total).otherwise(
        fallback_total.cast(EXACT_VALUE_TYPE)
    )


def summed_quantity_value(quantity: Column, price: Column) -> Column:
    """Multiply a summed quantity by a price exactly. The quantity is split because a direct product loses scale."""
    integer_part = F.floor(quantity)
    fractional_part = (quantity - integer_part).cast(DecimalType(6, 6))
    return (
        (integer_part * price).cast(EXACT_VALUE_TYPE) + fractional_part * price
    ).cast(EXACT_VALUE_TYPE)
