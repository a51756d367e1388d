"""Reading CSV files and JSON responses. The broken files and bodies are made up for the tests."""

import csv
import gzip
import json
from datetime import date

import pytest

from tests.support import assert_same_rows, run_sql, collect_ordered_values, values
from tickfolio.plans.loads import price_source_status
from tickfolio.plans.loads_sql import PRICE_SOURCE_STATUS
from tickfolio.schemas import BAR_FIELDS, PRICE_PAYLOADS
from tickfolio.sources.payloads import get_failed_responses, read_price_payloads

HEADER = ",".join(BAR_FIELDS)


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "empty_dir"])
def test_source_status_matches_reference_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    status_df = price_source_status(spark, data_dir)
    assert_same_rows(status_df.drop("error"), run_sql(data_dir, PRICE_SOURCE_STATUS))
    assert status_df.filter("(status = 'ok') <> (error is null)").count() == 0


def test_only_valid_responses_yield_bars_and_failures_are_reported(frame):
    body = json.dumps(
        {
            "bars": [
                {"d": "2026-01-01"},
                {"d": "2026-01-02", "c": ""},
                {"d": "later", "c": "2"},
            ]
        }
    )
    responses = [
        (200, body),
        (200, '{"notice": "no trades"}'),
        (200, body[:-2]),
        (200, body + "]"),
        (503, body),
        (None, None),
    ]
    rows = [
        (n, "acme", date(2026, 1, 2), None, status, None, text)
        for n, (status, text) in enumerate(responses)
    ]
    payloads_df = frame(PRICE_PAYLOADS.schema, *rows, *rows)

    bars_df = read_price_payloads(payloads_df)
    assert values(bars_df, "response_id", "bar_no", "ticker", "close") == [
        (0, 2, "acme", ""),
        (0, 3, "acme", "2"),
    ]
    assert values(get_failed_responses(payloads_df), "response_id", "http_status") == [
        (2, 200),
        (3, 200),
        (4, 503),
        (5, None),
    ]


def test_malformed_entries_keep_position_and_forged_end_marker_is_rejected(frame):
    mixed_types_body = (
        '{"bars": [{"c": "1"}, 7, "text", null, [1], {"c": "2", "extra": [{}]}]}'
    )
    forged_body = '{"bars": [{"c": "3"}]},{"_end_of_body":""}] junk'
    rows = [
        (n, "A", None, None, 200, None, body)
        for n, body in enumerate([mixed_types_body, forged_body])
    ]
    payloads_df = frame(PRICE_PAYLOADS.schema, *rows)
    assert collect_ordered_values(
        read_price_payloads(payloads_df), "close", "bar_no"
    ) == ["1", None, None, None, None, "2"]
    assert values(get_failed_responses(payloads_df), "response_id") == [1]
