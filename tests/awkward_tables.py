"""Small synthetic tables covering the edge cases their schemas allow.

They include nulls in every nullable column, orphaned foreign keys, IDs wider than 32 bits, long and short
positions that net to zero, deliberately malformed price strings, and one hot key in every table.
"""

import json
import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

from tickfolio.schemas import (
    ASSET_CLASSES,
    BAR_FIELDS,
    LEGACY_ROWS,
    SECTORS,
    STORED_TABLES,
)

LARGE_ID = 2**40
MANAGER_IDS = [-3, 1, 2, 5, 8, LARGE_ID, LARGE_ID + 1]
PORTFOLIO_IDS = [*range(1, 20), LARGE_ID + 2]
ASSET_IDS = [*range(1, 12), LARGE_ID + 3]
TICKERS = ["HOT", "NA", "ÅLAND", "lower", "STRASSE", *(f"T{i}" for i in range(7))]
UNKNOWN_ID = 999
DAYS = [date(2023, 12, 1) + timedelta(days=4 * step) for step in range(70)]
START = datetime(2024, 3, 8, 15, tzinfo=UTC)

CORRUPT_NUMBERS = [
    None,
    "",
    " n/a ",
    "NaN",
    "inf",
    "1d",
    "0x1p3",
    "1e12",
    "12,30",
    "１２",
    "-1",
    "0",
    "\x011",
    "1\n2",
]
CORRUPT_DATES = [
    None,
    "",
    "2024-02-30",
    "2024-1-5",
    "05/01/2024",
    "2024-01-05T00:00",
    "0000-01-01",
]
RAW_TICKERS = [
    *TICKERS,
    *["HOT"] * 9,
    " hot\xa0",
    "\tåland",
    "straße",
    "NEW1",
    "NEW2",
    "NOBODY",
    "",
    " ",
    None,
    'A"\nB',
]


def build(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate the rows for every table, keyed by table name."""
    rng = random.Random(seed)
    return {
        "managers": [
            (manager_id, 'Same "Name", Ltd', " Growth", START)
            for manager_id in MANAGER_IDS[:-1]
        ],
        "portfolios": _generate_portfolios(rng),
        "assets": [
            (
                asset_id,
                ticker,
                rng.choice([*ASSET_CLASSES, "Equities"]),
                rng.choice([*SECTORS[:3], None]),
                START,
            )
            for asset_id, ticker in zip(ASSET_IDS, TICKERS)
        ],
        "market_prices": _generate_market_prices(rng),
        "portfolio_holdings": _generate_holdings(rng),
        "portfolio_targets": [
            (portfolio_id, asset_class, _random_percent(rng))
            for portfolio_id in [*PORTFOLIO_IDS[3:], UNKNOWN_ID + 1]
            for asset_class in rng.sample(
                [*ASSET_CLASSES, "equities", "Cash "], rng.randrange(4)
            )
        ],
        "dividends": [
            (
                dividend_id,
                _random_asset_id(rng),
                rng.choice([Decimal(0), _random_amount(rng, 900)]),
                _random_date(rng, -500),
            )
            for dividend_id in range(60)
        ],
        "raw_prices": _generate_raw_prices(rng),
        "price_files": _generate_price_files(rng),
        "price_payloads": _generate_price_payloads(rng),
        "holding_changes": _generate_holding_changes(rng),
        "staged_rows": _generate_staged_rows(rng),
        "legacy_rows": _generate_legacy_rows(rng),
    }


def _maybe_null(rng, value, null_probability=0.1):
    return None if rng.random() < null_probability else value


def _random_amount(rng, limit):
    return Decimal(rng.randrange(1, limit * 10**6)).scaleb(-6)


def _random_percent(rng):
    return Decimal(rng.choice([0, 2500, 2500, 10000, rng.randrange(10000)])).scaleb(-2)


def _random_quantity(rng):
    return _maybe_null(rng, _random_amount(rng, 5000) * rng.choice([1, 1, 1, -1, 0]))


def _random_asset_id(rng):
    return rng.choice([*ASSET_IDS, *[ASSET_IDS[0]] * 6, UNKNOWN_ID])


def _random_date(rng, min_offset_days=-20):
    return DAYS[0] + timedelta(days=rng.randrange(min_offset_days, 300, 2))


def _generate_portfolios(rng):
    benchmarks = [" hot ", "T1", "lower", "An index", None]
    return [
        (
            portfolio_id,
            rng.choice([*MANAGER_IDS, 1, 1, 1]),
            rng.choice(benchmarks),
            _random_percent(rng),
            START,
        )
        for portfolio_id in PORTFOLIO_IDS
    ]


def _generate_market_prices(rng):
    rows = []
    for asset_id in [*ASSET_IDS[:-4], LARGE_ID + 3, UNKNOWN_ID]:
        for day in DAYS[rng.choice([0, 0, 15]) : rng.choice([70, 70, 50])]:
            close = _random_amount(rng, 2) + rng.choice([50] * 25 + [90])
            if rng.random() > 0.1:
                values = [
                    close,
                    close + 1,
                    close - 1,
                    close if rng.random() > 0.01 else Decimal(0),
                    100,
                ]
                rows.append(
                    (asset_id, day, *(_maybe_null(rng, value) for value in values))
                )
    rows += [
        (asset_id, day, None, None, None, Decimal("1.1"), 0)
        for asset_id in (9, 10)
        for day in DAYS
    ]
    return [*rows, (11, DAYS[-1] + timedelta(days=1), None, None, None, None, None)]


def _generate_holdings(rng):
    offsetting_rows = [
        (1, 9, Decimal(50), Decimal("0.3"), Decimal(1)),
        (1, 10, Decimal(50), Decimal("-0.3"), Decimal(1)),
    ]
    unpriced_rows = [(2, 11, Decimal(0), Decimal(4), None)]
    random_rows = [
        (
            portfolio_id,
            asset_id,
            _random_percent(rng),
            _random_quantity(rng),
            _maybe_null(rng, rng.choice([Decimal(0), _random_amount(rng, 80)])),
        )
        for portfolio_id in [*PORTFOLIO_IDS[3:], UNKNOWN_ID]
        for asset_id in sorted(
            {_random_asset_id(rng) for _ in range(60 if portfolio_id == 5 else 5)}
        )
    ]
    return offsetting_rows + unpriced_rows + random_rows


def _generate_bar(rng):
    close = Decimal(rng.randrange(50 * 10**7, 52 * 10**7, 5)).scaleb(
        -7
    ) * rng.choice([1] * 30 + [2])
    valid_numbers = [
        f"{close}",
        f" {close + 1} ",
        f"{(close - 1) * 10}e-1",
        f"+{close}",
        rng.choice(["7.5", "12.", ".4"]),
    ]
    if rng.random() < 0.05:
        rng.shuffle(valid_numbers)
    numbers = [
        text if rng.random() > 0.03 else rng.choice(CORRUPT_NUMBERS)
        for text in valid_numbers
    ]
    day = rng.choice(
        [f"{_random_date(rng)}"] * 12
        + [f" {DAYS[30]}\t"] * 4
        + [rng.choice(CORRUPT_DATES)]
    )
    return [rng.choice(RAW_TICKERS), day, *numbers]


def _generate_raw_prices(rng):
    bars = [_generate_bar(rng) for _ in range(700)]
    # Sort mostly by date, with some late-arriving bars.
    bars.sort(key=lambda bar: (bar[1] or "").strip() if rng.random() > 0.1 else "9")
    return [
        (
            i * 7 + LARGE_ID * (i // 300),
            rng.choice(["north", "north", "North", ""]),
            rng.choice(["large.csv", f"{i // 10}.csv", f"{i // 10}.csv"]),
            START + timedelta(hours=i // 4, microseconds=rng.choice([0, 0, 1, -1])),
            *bar,
            rng.choice([None] * 20 + ["2", " 0.5", "0", "-2", "2:1"]),
        )
        for i, bar in enumerate(bars)
    ]


def _generate_csv_text(rng, header, num_rows):
    def format_field(text):
        text = (text or "").replace("\n", " ")
        return (
            '"' + text.replace('"', '""') + '"'
            if '"' in text or "," in text or rng.random() < 0.2
            else text
        )

    bars = [
        dict(zip(BAR_FIELDS, _generate_bar(rng)), remark='a, "b"')
        for _ in range(num_rows)
    ]
    lines = [
        ",".join(header),
        *(",".join(format_field(bar.get(name)) for name in header) for bar in bars),
    ]
    return rng.choice(["\n", "\r\n", "\n\n"]).join(lines)


def _generate_price_files(rng):
    texts = [
        _generate_csv_text(rng, BAR_FIELDS, 300),
        "\ufeff" + _generate_csv_text(rng, BAR_FIELDS[::-1], 20) + "\n",
        "\n \n"
        + _generate_csv_text(rng, ["remark", *BAR_FIELDS], 20)
        + "\n#short,T1\n,,\n",
        _generate_csv_text(rng, BAR_FIELDS[:-1], 20),
        _generate_csv_text(rng, ["Ticker", " date", "close"], 3),
        _generate_csv_text(rng, BAR_FIELDS, 5) + "\nT1,2024-01-05,1,1,1,1,1,",
        _generate_csv_text(rng, BAR_FIELDS, 5) + '\nT1,"2024-01-05"",1',
        "ticker;date;close\nT1;2024-01-05;1",
        ",".join(BAR_FIELDS),
        "",
        "\ufeff\r\n",
        None,
    ]
    return [
        (i * LARGE_ID - 5, "../same name.csv", None, text)
        for i, text in enumerate([*texts, texts[1]])
    ]


def _generate_price_payloads(rng):
    def make_body():
        bars = [
            dict(
                zip("dohlcv", _generate_bar(rng)[1 : rng.choice([7, 7, 6])]), extra=[1]
            )
            for _ in range(12)
        ]
        return json.dumps(
            {"symbol": "ignored", "bars": bars}, indent=rng.choice([None, 1])
        )

    malformed_bodies = [
        make_body()[:-9],
        make_body() + "x",
        make_body() + "]",
        f"[{make_body()}]",
        make_body().replace('"', "'"),
        '{"bars":7}',
        "",
        None,
    ]
    rows = []
    for i, text in enumerate(
        [*malformed_bodies, "{}", *(make_body() for _ in range(70))]
    ):
        status = 200 if i < 30 else rng.choice([429, 429, 503, None, 200])
        date_range = _maybe_null(rng, DAYS[10], 0.3), _maybe_null(rng, DAYS[60], 0.3)
        fetched_at = START + timedelta(
            minutes=5 * rng.randrange(40), microseconds=rng.choice([0, 0, 1])
        )
        rows += [
            (i * 3, rng.choice(RAW_TICKERS), *date_range, status, fetched_at, text)
        ] * rng.choice([1, 1, 2])
    return rows


def _generate_holding_changes(rng):
    rows = []
    for i in range(300):
        portfolio_id = rng.choice([*PORTFOLIO_IDS, *[5] * 10, UNKNOWN_ID])
        day = rng.choice([_random_date(rng), _random_date(rng), DAYS[7]])
        fields = (
            _maybe_null(rng, value, 0.03)
            for value in (portfolio_id, _random_asset_id(rng), day)
        )
        rows += [
            (i * 11, *fields, _random_quantity(rng), _maybe_null(rng, START))
        ] * rng.choice([1, 1, 1, 3])
    rng.shuffle(rows)
    return rows


def _generate_staged_rows(rng):
    tables = [
        "managers",
        "portfolios",
        "assets",
        "assets",
        "portfolio_holdings",
        "portfolio_holdings",
        "Assets",
        None,
    ]

    def sample_value(valid_values, *invalid_values):
        return (
            rng.choice([*invalid_values, None])
            if rng.random() < 0.15
            else rng.choice(valid_values)
        )

    return [
        (
            i * 13 - 40,
            rng.choice(["insert"] * 30 + ["delete", "delete", "INSERT", None]),
            rng.choice(tables),
            sample_value(MANAGER_IDS, UNKNOWN_ID),
            sample_value(PORTFOLIO_IDS[3:8], UNKNOWN_ID),
            sample_value(ASSET_IDS[:5], UNKNOWN_ID),
            sample_value(["", "𝔸" * 255], "x" * 256),
            sample_value(["Value"], "x" * 101),
            sample_value(["T1"], "x" * 101),
            sample_value(["NEW1", "NEW2", "HOT", "new1", "", f"FRESH{i}"], "X" * 21),
            sample_value(ASSET_CLASSES, "equities", "x" * 51),
            sample_value(SECTORS, "Mining"),
            *(
                sample_value(
                    [Decimal(0), Decimal(100)], Decimal("100.01"), Decimal("-0.01")
                )
                for _ in range(2)
            ),
            *(
                sample_value(
                    [Decimal("-999999999999.999999"), Decimal(3)], Decimal(10**12)
                )
                for _ in range(2)
            ),
            _maybe_null(rng, START, 0.5),
        )
        for i in range(250)
    ]


def _generate_legacy_rows(rng):
    valid_values = {
        **dict.fromkeys(
            ["manager_id", "portfolio_id", "asset_id", "dividend_id"],
            [*range(25), LARGE_ID],
        ),
        **dict.fromkeys(["firm_name", "strategy_type", "benchmark"], ["", "𝔸" * 100]),
        **dict.fromkeys(
            ["allocation_pct", "weight_pct", "target_pct", "dividend_amount"], [0, 100]
        ),
        **dict.fromkeys(["price_date", "payment_date"], DAYS[:2]),
        "ticker": [*TICKERS, "hot", "HOT ", "X" * 20],
        "asset_class": ASSET_CLASSES,
        "sector": [*SECTORS, None],
        "created_at": [START],
        "low": [-1],
    }
    invalid_values = {
        "firm_name": "x" * 256,
        "benchmark": "x" * 101,
        "ticker": "X" * 21,
        "asset_class": "x" * 51,
    }
    invalid_values |= {
        "sector": "Mining",
        "weight_pct": 100.01,
        "target_pct": -1,
        "dividend_amount": -1,
    }

    def make_row(row_id):
        values = {name: rng.choice(choices) for name, choices in valid_values.items()}
        values |= {
            name: _maybe_null(rng, invalid_values.get(name), 0.3)
            for name in valid_values
            if rng.random() < 0.04
        }
        values |= {
            "row_id": row_id,
            "table_name": rng.choice(
                [*(spec.name for spec in STORED_TABLES), "Assets"]
            ),
        }
        return tuple(map(values.get, LEGACY_ROWS.columns))

    return [make_row(row_id) for row_id in rng.sample(range(-50, 950), 500)]
