"""Month arithmetic and monthly file name parsing. A month is represented by its first day."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    lit,
    make_date,
    substring,
    substring_index,
    when,
)

# Monthly exports are named MMYY.xlsx, where the year is 20YY.
MONTHLY_FILE_PATTERN = r"\A(?:0[1-9]|1[0-2])[0-9]{2}\.xlsx\z"
CENTURY = 2000


def extract_file_name(path: Column) -> Column:
    """Return the part of ``path`` after the last slash."""
    return substring_index(path, "/", -1)


def file_month(name: Column) -> Column:
    """Parse the month from a file name; null if the name does not match ``MMYY.xlsx``."""
    year = substring(name, 3, 2).try_cast("int") + CENTURY
    month = substring(name, 1, 2).try_cast("int")
    return when(name.rlike(MONTHLY_FILE_PATTERN), make_date(year, month, lit(1)))


def month_diff(start: Column, end: Column) -> Column:
    """Return the number of calendar months from ``start`` to ``end``, ignoring the day of month."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def shift_month(month: date, offset: int) -> date:
    """Return the first day of the month ``offset`` months after ``month``."""
    year, month_index = divmod(month.year * 12 + month.month - 1 + offset, 12)
    return date(year, month_index + 1, 1)


@dataclass(frozen=True)
class MonthAxis:
    """A zero-indexed range of consecutive months."""

    first: date
    length: int

    @classmethod
    def between(cls, first: date | None, last: date | None) -> MonthAxis:
        """Build an axis from ``first`` to ``last`` inclusive; empty if either bound is None."""
        if first is None or last is None:
            return cls(date(CENTURY, 1, 1), 0)
        return cls(first, cls(first, 0).index_of(last) + 1)

    @property
    def last(self) -> date:
        return self.month(self.length - 1)

    def month(self, index: int) -> date:
        """Return the month at ``index``, which may be outside the axis."""
        return shift_month(self.first, index)

    def tail(self, n_months: int) -> MonthAxis:
        """Return the last ``n_months`` months, or the whole axis if it is shorter."""
        length = min(n_months, self.length)
        return MonthAxis(self.month(self.length - length), length)

    def index_of(self, month: date) -> int:
        """Return the index of ``month``, which may be outside the axis."""
        return (month.year - self.first.year) * 12 + month.month - self.first.month

    def count_before(self, month: date) -> int:
        """Count the months on the axis that precede ``month``."""
        return min(max(self.index_of(month), 0), self.length)

    def year_span(self, year: int) -> range:
        """Return the index range of the months in calendar year ``year``."""
        return range(
            self.count_before(date(year, 1, 1)), self.count_before(date(year + 1, 1, 1))
        )

    def date_at(self, index: Column) -> Column:
        """Column expression equivalent of :meth:`month`."""
        return add_months(lit(self.first), index)

    def index_at(self, month: Column) -> Column:
        """Column expression equivalent of :meth:`index_of`."""
        return month_diff(lit(self.first), month)
