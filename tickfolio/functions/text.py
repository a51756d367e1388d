"""Parse tickers, numbers and dates from raw price source text."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickfolio.schemas import AMOUNT_LIMIT

# The characters with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006"
    "\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

# Sources mark a missing number with an empty string, NA, N/A, NaN or null (case-insensitive).
MISSING_PATTERN = r"(?i:NA|N/A|NaN|null)?"
DECIMAL_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
DATE_PARTS = ("yyyy", "MM", "dd")
ISO_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"


def strip(text: Column) -> Column:
    """Remove surrounding Unicode whitespace; Spark's ``trim`` removes only spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def normalize_ticker(ticker: Column) -> Column:
    """Strip and uppercase a ticker. Nulls are preserved, and ``NA`` is not treated as missing."""
    return F.upper(strip(ticker.cast("string")))


def _matches_pattern(text: Column, pattern: str) -> Column:
    """Check whether the text fully matches the regex, ignoring surrounding whitespace."""
    return text.rlike(rf"\A\p{{IsWhite_Space}}*+{pattern}\p{{IsWhite_Space}}*+\z")


def is_missing(text: Column) -> Column:
    """Check whether a field is null, blank or a missing-value marker."""
    return text.isNull() | _matches_pattern(text, MISSING_PATTERN)


def sanitize_numeric_text(text: Column) -> Column:
    """Sanitize text so that it casts to double if and only if it is an ASCII decimal.

    A plain cast is too permissive: it also accepts ``inf``, ``1d`` and hexadecimal. Text that starts
    and ends with a digit and contains no x cannot be any of those, so nearly all fields skip the regex.
    """
    starts_with_digit = (text >= "0") & (text < ":")
    ends_with_digit = F.substring(text, -1, 1).between("0", "9")
    can_skip_regex = (
        starts_with_digit & ends_with_digit & ~text.contains("x") & ~text.contains("X")
    )
    return F.when(can_skip_regex, text).when(
        _matches_pattern(text, DECIMAL_PATTERN), strip(text)
    )


def null_if_out_of_range(number: Column) -> Column:
    """Return the number, or null if it would overflow the amount type."""
    return F.when(F.abs(number) < AMOUNT_LIMIT, number)


def parse_number(text: Column) -> Column:
    """Parse text as a double, returning null if it is missing, malformed or out of range."""
    return null_if_out_of_range(sanitize_numeric_text(text).try_cast("double"))


def parse_date(text: Column, fallback_formats: Sequence[str] = ()) -> Column:
    """Parse a date in yyyy-MM-dd or one of ``fallback_formats``, returning null if it is invalid.

    Each format must contain the fixed-width fields yyyy, MM and dd exactly once. Formats are tried in order.
    """
    stripped = F.when(F.octet_length(text) == len("yyyy-MM-dd"), text).otherwise(
        strip(text)
    )
    iso_date = F.when(_matches_pattern(text, ISO_DATE_PATTERN), stripped).try_cast(
        "date"
    )
    return F.coalesce(
        iso_date,
        *(
            parse_date(_to_iso_date_text(text, date_format))
            for date_format in fallback_formats
        ),
    )


def _to_iso_date_text(text: Column, date_format: str) -> Column:
    """Reformat text that matches ``date_format`` as yyyy-MM-dd."""
    tokens = re.split(f"({'|'.join(DATE_PARTS)})", date_format)
    if sorted(tokens[1::2]) != sorted(DATE_PARTS) or re.search(
        "[A-Za-z]", "".join(tokens[::2])
    ):
        raise ValueError(
            f"{date_format!r} must have {', '.join(DATE_PARTS)} once each, and no other letters"
        )
    capture_groups = {part: rf"(?<{part}>\d{{{len(part)}}})" for part in DATE_PARTS}
    pattern = "".join(capture_groups.get(token, re.escape(token)) for token in tokens)
    return F.regexp_replace(strip(text), rf"\A{pattern}\z", "${yyyy}-${MM}-${dd}")
