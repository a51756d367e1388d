"""Table partitioning by integer values, so that a write only rewrites the affected partitions."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class MonthPartitioner:
    """Partitions by the month of a date column, using YYYYMM values such as 202410."""

    column: str

    def number(self) -> Column:
        """Return an expression for each row's partition value."""
        return F.year(self.column) * 100 + F.month(self.column)

    def number_of(self, day: date) -> int:
        """Return the partition value for a date."""
        return day.year * 100 + day.month

    def is_in(self, partitions: Collection[int]) -> Column:
        """Build a filter for the given partitions, using date ranges to allow Parquet predicate pushdown."""
        months = sorted(
            partition // 100 * 12 + partition % 100 - 1 for partition in partitions
        )
        condition = F.lit(False)
        for _, group in groupby(
            enumerate(months), lambda indexed_month: indexed_month[1] - indexed_month[0]
        ):
            month_range = [month for _, month in group]
            condition |= F.col(self.column).between(
                _month_start(month_range[0]), F.last_day(_month_start(month_range[-1]))
            )
        return condition


def _month_start(months_since_year_zero: int) -> Column:
    year, month = divmod(months_since_year_zero, 12)
    return F.make_date(F.lit(year), F.lit(month + 1), F.lit(1))
