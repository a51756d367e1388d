"""The trading calendar: all dates with at least one stored price."""

import json
from bisect import bisect_left, bisect_right
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Days per page of the date lookup table. A page with no trading days needs only an index entry.
_PAGE_DAYS = 512


@dataclass(frozen=True)
class TradingCalendar:
    """Trading days in ascending order, for use in column expressions.

    A calendar grows by about 250 days a year, regardless of the number of assets or rows.
    Embedding it as an array literal lets a date range be expanded into trading days with a
    projection instead of a range join.
    """

    days: tuple[date, ...]

    @classmethod
    def of(cls, df: DataFrame, column: str = "price_date") -> "TradingCalendar":
        """Build a calendar from the distinct dates in a column."""
        return cls(
            tuple(
                sorted(
                    day for (day,) in df.select(column).dropna().distinct().collect()
                )
            )
        )

    def within(
        self, start: date | None = None, end: date | None = None
    ) -> "TradingCalendar":
        """Return the days from ``start`` to ``end`` inclusive; None means unbounded."""
        return TradingCalendar(
            tuple(
                day
                for day in self.days
                if (start or date.min) <= day <= (end or date.max)
            )
        )

    def split_after(self, day: date) -> tuple["TradingCalendar", "TradingCalendar"]:
        """Split the calendar into the days on or before ``day`` and the days after it."""
        split_index = bisect_right(self.days, day)
        return TradingCalendar(self.days[:split_index]), TradingCalendar(
            self.days[split_index:]
        )

    def month_ends(self) -> "TradingCalendar":
        """Return a calendar of each month's last trading day."""
        return TradingCalendar(
            tuple({(day.year, day.month): day for day in self.days}.values())
        )

    def as_array(self) -> Column:
        """Return all trading days as an array literal."""
        return _array_literal([day.isoformat() for day in self.days], "date")

    def last_day(self) -> Column:
        """Return the last trading day, or null for an empty calendar."""
        return F.lit(self.days[-1].isoformat() if self.days else None).cast("date")

    def count_from(self, day: Column) -> Column:
        """Count the trading days on or after ``day``. The count is 0 if ``day`` is null."""
        if not self.days:
            return F.lit(0)
        offsets = [(trading_day - self.days[0]).days for trading_day in self.days]
        page_starts = range(0, offsets[-1] + 1, _PAGE_DAYS)
        base_counts = [bisect_left(offsets, start) for start in page_starts]
        # All empty pages point to the zero-filled page at the start of this lookup table.
        page_counts = [0] * _PAGE_DAYS
        page_pointers = [0] * len(page_starts)
        for page in sorted({offset // _PAGE_DAYS for offset in offsets}):
            page_pointers[page] = len(page_counts)
            page_offsets = range(page * _PAGE_DAYS, (page + 1) * _PAGE_DAYS)
            page_counts += [
                bisect_left(offsets, offset) - base_counts[page]
                for offset in page_offsets
            ]

        offset = F.datediff(day, F.lit(self.days[0].isoformat()).cast("date"))
        page = F.call_function("div", offset, F.lit(_PAGE_DAYS)).cast("int")
        index = F.get(_array_literal(page_pointers, "int"), page) + offset % _PAGE_DAYS
        days_before = F.get(_array_literal(base_counts, "int"), page) + F.get(
            _array_literal(page_counts, "int"), index
        )
        return F.when(offset < 0, len(offsets)).otherwise(
            F.coalesce(len(offsets) - days_before, F.lit(0))
        )

    def between(self, start: Column, end: Column) -> Column:
        """Return the array of trading days in ``[start, end)``; a null ``end`` means unbounded."""
        return self.part_of(self.as_array(), start, end)

    def part_of(self, series: Column, start: Column, end: Column) -> Column:
        """Slice an array to ``[start, end)``. It must have one element per trading day, through the calendar's last."""
        length = F.size(series)
        from_start, from_end = (
            F.least(self.count_from(day), length) for day in (start, end)
        )
        return F.slice(
            series, length - from_start + 1, F.greatest(from_start - from_end, F.lit(0))
        )


def _array_literal(values: list, element_type: str) -> Column:
    return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")
