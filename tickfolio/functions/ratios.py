"""Column expressions for returns, percentages and compounding. Ratios use double precision."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def null_to_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def total(value: Column | str) -> Column:
    """Sum the values, returning 0 instead of null for empty or all-null input."""
    return null_to_zero(F.sum(value))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null if the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def simple_return(close: Column, previous_close: Column) -> Column:
    """Return the fractional change from the previous close, or null if the previous close is 0."""
    return safe_divide(close, previous_close) - 1


def percent_of(part: Column, whole: Column) -> Column:
    """Return ``part`` as a percentage of ``whole``, or 0 if ``whole`` is exactly 0."""
    return F.when(part.isNotNull(), null_to_zero(safe_divide(part, whole) * 100))


def drawdown_from_peak(value: Column, peak: Column) -> Column:
    """Return the drawdown as a fraction of the peak, or null if the peak is not positive."""
    return F.when(peak > 0, safe_divide(value - peak, peak))


def compound_returns(daily_return: Column | str) -> Column:
    """Aggregate daily returns into a compounded period return, treating null returns as 0."""
    return F.product(1 + null_to_zero(daily_return)) - 1


def to_basis_points(percentage: Column) -> Column:
    """Convert a percentage to basis points. These are whole numbers, so summing them as doubles is exact."""
    return (percentage * 100).cast("double")


def has_multiple_values(value: Column | str) -> Column:
    """Check whether a group has more than one distinct value, without the rounding error of a variance check."""
    return F.min(value) < F.max(value)
