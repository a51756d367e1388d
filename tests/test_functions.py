from datetime import UTC, date, datetime
from decimal import Decimal
from fractions import Fraction

import hypothesis
import pytest
from hypothesis import strategies
from pyspark.sql import functions as F

from tests.support import day, collect_ordered_values, values
from tickfolio.functions import money
from tickfolio.operators.calendar import TradingCalendar
from tickfolio.operators.feeds import convert_market_time
from tickfolio.workspace import session_settings

MAX_AMOUNT = Decimal("999999999999.999999")
amounts = strategies.decimals(-MAX_AMOUNT, MAX_AMOUNT, places=6)


@hypothesis.settings(max_examples=12, deadline=None, database=None)
@hypothesis.given(
    strategies.lists(strategies.tuples(amounts, amounts), min_size=1, max_size=8)
)
@hypothesis.example(
    [
        (MAX_AMOUNT, MAX_AMOUNT),
        (-MAX_AMOUNT, MAX_AMOUNT),
        (Decimal("0.000001"), Decimal("-0.000001")),
    ]
)
@hypothesis.example(
    [
        (Decimal("0.1"), Decimal(3)),
        (Decimal("0.2"), Decimal(3)),
        (Decimal("-0.9"), Decimal(1)),
    ]
)
@hypothesis.example(
    [(Decimal(9 * 10**11), Decimal(10**7)), (Decimal("-0.999999"), Decimal("0.999999"))]
)
@hypothesis.example(
    [(-MAX_AMOUNT, Decimal(10**7)), (Decimal("0.999999"), Decimal("0.999999"))]
)
def test_products_are_summed_exactly(frame, pairs):
    digits = money.product_digits(
        "sum", money.to_micros(F.col("quantity")), money.to_micros(F.col("price"))
    )
    digit_sums = frame("quantity decimal(18,6), price decimal(18,6)", *pairs).agg(
        *(F.sum(digit).alias(name) for name, digit in digits.items())
    )
    decimal_sum, double_sum = digit_sums.select(
        money.digits_as_decimal("sum"), money.digits_as_double("sum")
    ).first()
    expected = sum(Fraction(quantity) * Fraction(price) for quantity, price in pairs)
    assert Fraction(decimal_sum) == expected
    assert double_sum == pytest.approx(float(expected), rel=1e-14, abs=1e-18)
    assert (double_sum == 0) == (expected == 0)


def test_summed_quantity_value_preserves_full_precision(frame):
    quantity = Decimal("-123456789012345.000001")
    price = Decimal("1.000001")
    df = frame("quantity decimal(28,6), price decimal(18,6)", (quantity, price))
    value = df.select(
        money.summed_quantity_value(F.col("quantity"), F.col("price"))
    ).first()[0]
    assert Fraction(value) == Fraction(quantity) * Fraction(price)


@pytest.mark.parametrize("numbers", [(), (3,), (2, 3, 6, 8)])
def test_between_returns_trading_days_in_half_open_range(frame, numbers):
    calendar = TradingCalendar(tuple(map(day, numbers)))
    periods = [
        (day(start), end and day(end))
        for start in range(1, 10)
        for end in (None, *range(1, 11))
    ]
    df = frame("start date, end date", *periods).withColumn(
        "days", calendar.between(F.col("start"), F.col("end"))
    )
    for start, end, days in df.collect():
        assert days == [
            trading_day
            for trading_day in calendar.days
            if start <= trading_day < (end or date.max)
        ]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kathmandu"])
def test_market_time_is_independent_of_session_time_zone(spark, frame, zone):
    timestamps = [
        datetime(2026, 3, 5, 22, 0, tzinfo=UTC),
        datetime(2026, 3, 6, 16, 0, tzinfo=UTC),
        datetime(2026, 3, 6, 16, 0, 0, 1, tzinfo=UTC),
        datetime(2026, 3, 8, 0, 30, 59, 999_999, tzinfo=UTC),
    ]
    df = frame("id int, received_at timestamp", *enumerate(timestamps))
    with session_settings(spark, {"spark.sql.session.timeZone": zone}):
        converted = convert_market_time(df)
        assert values(converted, "id", "local_time", "next_run_utc") == [
            (0, "2026-03-06 00:00:00", "2026-03-06 16:00:00"),
            (1, "2026-03-06 18:00:00", "2026-03-06 16:00:00"),
            (2, "2026-03-06 18:00:00", "2026-03-09 16:00:00"),
            (3, "2026-03-08 02:30:59", "2026-03-09 16:00:00"),
        ]
        assert collect_ordered_values(converted, "local_date", "id")[0] == date(
            2026, 3, 6
        )
