"""Parse a price provider's landed JSON responses into the same raw bar format as CSV files."""

import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tickfolio.functions.text import parse_date
from tickfolio.schemas import STRING_TYPE, columns

HTTP_OK = 200
HTTP_TOO_MANY_REQUESTS = 429

# Maps each bar field to the provider's JSON key.
PROVIDER_FIELDS = {
    "date": "d",
    "open": "o",
    "high": "h",
    "low": "l",
    "close": "c",
    "volume": "v",
}

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_SENTINEL = "_end_of_body"


def is_failed() -> Column:
    """Return a predicate for responses that timed out or have an error status."""
    return ~F.col("http_status").eqNullSafe(HTTP_OK)


def _with_parsed_body(responses_df: DataFrame) -> DataFrame:
    """Add ``document``: the parsed body, or null unless the body is exactly one well-formed JSON object.

    Spark's parser stops after the first value and returns partial results for malformed JSON. The body is
    therefore wrapped in an array with a trailing sentinel, which is parsed only if the body is valid. The
    sentinel is random per call, so no body can contain it. Bars remain strings here, so that a malformed
    bar does not affect the others.
    """
    schema = ArrayType(
        columns(bars=ArrayType(STRING_TYPE), **{_END_SENTINEL: STRING_TYPE})
    )
    sentinel = uuid.uuid4().hex
    wrapped_body = F.concat(
        F.lit("["), "body", F.lit(f',{{"{_END_SENTINEL}":"{sentinel}"}}]')
    )
    values = F.col("values")
    is_well_formed = (F.size(values) == 2) & (
        F.get(values, 1)[_END_SENTINEL] == sentinel
    )
    return (
        responses_df.withColumn(
            "values", F.from_json(wrapped_body, schema, _STRICT_JSON)
        )
        .withColumn("document", F.when(is_well_formed, F.get(values, 0)))
        .drop("values")
    )


def read_price_payloads(
    payloads_df: DataFrame, field_mapping: Mapping[str, str] = PROVIDER_FIELDS
) -> DataFrame:
    """Explode successful responses into one raw bar per entry, with its ``response_id`` and ``bar_no``.

    Responses are deduplicated, and bars outside the requested date range are dropped. Bars with an
    unparseable date are kept for the cleaning step to report, as are non-object entries, with null fields.
    """
    responses_df = payloads_df.filter(~is_failed()).select(
        "response_id", "ticker", "start_date", "end_date", "body"
    )
    bar = F.col("bar")
    bar_schema = columns(**dict.fromkeys(field_mapping.values(), STRING_TYPE))
    bars = F.transform(
        "document.bars", lambda entry: F.from_json(entry, bar_schema, _STRICT_JSON)
    )
    bar_date = parse_date(bar[field_mapping["date"]])
    is_out_of_range = (bar_date < F.col("start_date")) | (bar_date > F.col("end_date"))
    return (
        _with_parsed_body(responses_df.distinct())
        .select("*", F.posexplode(bars).alias("place", "bar"))
        .filter(~is_out_of_range.eqNullSafe(True))
        .select(
            "response_id",
            (F.col("place") + 1).alias("bar_no"),
            "ticker",
            *(bar[json_key].alias(name) for name, json_key in field_mapping.items()),
        )
    )


def get_failed_responses(payloads_df: DataFrame) -> DataFrame:
    """Return failed responses with their ticker, status and ``error``. Having no bars is not a failure."""
    error = (
        F.when(F.col("http_status").isNull(), "the request timed out")
        .when(
            is_failed(),
            F.format_string("the provider answered with status %d", "http_status"),
        )
        .when(F.col("document").isNull(), "the body is not a well-formed JSON object")
    )
    failed_df = _with_parsed_body(payloads_df).withColumn(
        "error", F.explode(F.array_compact(F.array(error)))
    )
    return failed_df.select(
        "response_id", "ticker", "http_status", "fetched_at", "error"
    ).distinct()
