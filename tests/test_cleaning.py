"""Tests for price cleaning and validation. All malformed price strings are synthetic."""

import math
from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.support import assert_same_rows, collect_ordered_values, values
from tickfolio.operators import cleaning
from tickfolio.sources.store import Store

RAW_SCHEMA = "id int, ticker string, date string, open string, high string, low string, close string, volume string"
TYPED_SCHEMA = "id int, ticker string, date date, open double, high double, low double, close double, volume double"
VALID_BAR = {
    "ticker": "ACME",
    "date": "2026-01-02",
    "open": "10",
    "high": "12",
    "low": "9",
    "close": "11",
    "volume": "500",
}


@pytest.fixture
def delivered(frame):
    """Return a factory that builds one raw bar per dict of ``VALID_BAR`` overrides, with a sequential ``id``."""
    return lambda *overrides: frame(
        RAW_SCHEMA,
        *((i, *(VALID_BAR | override).values()) for i, override in enumerate(overrides))
    )


def test_tickers_are_trimmed_and_uppercased(delivered):
    raw_tickers = ["acme", " ACME ", "\tacme\xa0", "\u3000åb\n", "NA", "  ", None]
    cleaned = cleaning.clean_prices(
        delivered(*({"ticker": ticker} for ticker in raw_tickers))
    )
    assert collect_ordered_values(cleaned, "ticker", "id") == [
        "ACME",
        "ACME",
        "ACME",
        "ÅB",
        "NA",
        "",
        None,
    ]


def test_parses_valid_numeric_strings(delivered):
    cases = {
        "1200.0": 1200,
        "12000e-1": 1200,
        "+.5": 0.5,
        "5.": 5,
        "\xa07\t": 7,
        "-3": -3,
        "9.9E11": 9.9e11,
    }
    cleaned = cleaning.clean_prices(delivered(*({"volume": text} for text in cases)))
    assert collect_ordered_values(cleaned, "volume", "id") == list(cases.values())


def test_unparseable_rows_are_quarantined_unchanged(delivered):
    invalid_numbers = [
        "12,30",
        "inf",
        "-Infinity",
        "+NaN",
        "1e12",
        "1d",
        "2f",
        "0x1p3",
        "0X1P3",
        "１２",
        ".",
        "1 2",
        "\x011",
        "1\x00",
    ]
    invalid_dates = [
        None,
        "",
        "2026-02-30",
        "2026-1-2",
        "20260102",
        "2026-01-02 10:00",
        "0000-01-01",
    ]
    raw = delivered(
        *({"open": text} for text in invalid_numbers),
        *({"date": text} for text in invalid_dates)
    )
    assert cleaning.clean_prices(raw).count() == 0
    assert_same_rows(cleaning.unreadable_rows(raw).drop("reason"), raw)


def test_drops_rows_with_missing_close_regardless_of_other_columns(delivered):
    raw = delivered(
        *(
            {"close": text, "open": "halted"}
            for text in [None, "", " ", "NA", "n/a", "nan", " NULL "]
        )
    )
    assert cleaning.clean_prices(raw, strict=True).count() == 0
    assert cleaning.drop_missing_close(raw).count() == 0


def test_fills_only_missing_volume(delivered):
    cleaned = cleaning.clean_prices(delivered({"volume": "N/A", "open": None}))
    assert values(cleaned, "open", "volume") == [(None, 0.0)]


def test_strict_mode_raises_on_unparseable_values(delivered):
    with pytest.raises(cleaning.PriceParseError, match="halted"):
        cleaning.clean_prices(delivered({}, {"low": "halted"}), strict=True)


def test_cleans_typed_input(frame):
    noon = datetime(2026, 1, 2, 12)
    raw = frame(
        TYPED_SCHEMA.replace("date date", "date timestamp_ntz"),
        (1, "acme", noon, 1e7, 2e7, math.nan, 1.5e7, None),
        (2, "acme", noon, 1.0, 1.0, 1.0, math.nan, 5.0),
    )
    assert values(cleaning.clean_prices(raw)) == [
        (1, "ACME", date(2026, 1, 2), 1e7, 2e7, None, 1.5e7, 0.0)
    ]


def test_rejected_rows_get_first_matching_reason(delivered):
    cases = [
        ({"close": "", "date": "soon"}, "missing_close"),
        ({"volume": "many", "open": ""}, "unreadable"),
        ({"high": "NA", "low": "-1"}, "missing_price"),
        ({"close": "0"}, "non_positive_price"),
        ({"open": "-5"}, "non_positive_price"),
        ({"high": "8"}, "high_below_low"),
        ({"high": "10.5", "volume": "-1"}, "outside_range"),
        ({"open": "8.99"}, "outside_range"),
        ({"volume": "-100"}, "negative_volume"),
    ]
    rejected = cleaning.rejected_bars(
        delivered(*(override for override, _ in cases), {})
    )
    assert collect_ordered_values(rejected, "reason", "id") == [
        reason for _, reason in cases
    ]


def test_validation_keeps_flat_bars_and_drops_null_or_non_finite_values(frame):
    bars = frame(
        TYPED_SCHEMA,
        (1, None, date(2026, 1, 2), 5.0, 5.0, 5.0, 5.0, 0.0),
        (2, "A", date(2026, 1, 2), 5.0, math.nan, 5.0, 5.0, 1.0),
        (3, "A", date(2026, 1, 2), 5.0, math.inf, 5.0, 5.0, 1.0),
        (4, "A", date(2026, 1, 2), None, 5.0, 5.0, 5.0, 1.0),
        (5, "A", date(2026, 1, 2), 5.0, 5.0, 5.0, 5.0, math.nan),
        (6, "A", date(2026, 1, 2), 5.0, 5.0, 5.0, 5.0, None),
    )
    assert values(cleaning.validate_bars(bars), "id") == [1]


def test_stored_values_round_half_up_from_raw_strings(delivered):
    raw = delivered(
        {"high": "123456789012.1234565", "close": "10.0000005", "volume": "2.5"},
        {"volume": "1e-999999999"},
    )
    assert values(cleaning.storable_bars(raw), "id", "high", "close", "volume") == [
        (0, Decimal("123456789012.123457"), Decimal("10.000001"), 3),
        (1, Decimal(12), Decimal(11), 0),
    ]


def test_empty_input_returns_empty_result_with_full_schema(delivered, frame):
    assert_same_rows(cleaning.valid_bars(delivered()), frame(TYPED_SCHEMA))


def test_valid_and_rejected_rows_reconcile_with_input_and_cleaning_is_idempotent(
    spark, awkward_dir
):
    raw = Store(spark, awkward_dir)["raw_prices"]
    valid = cleaning.valid_bars(raw)
    cleaned = cleaning.clean_prices(raw)
    assert sorted(
        values(valid, "line_id") + values(cleaning.rejected_bars(raw), "line_id")
    ) == values(raw, "line_id")
    assert_same_rows(cleaning.validate_bars(cleaned), valid)
    assert_same_rows(cleaning.clean_prices(cleaned), cleaned)
