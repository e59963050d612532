"""Calendar types used as job parameters: delivery months and half-open time windows."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, time, timedelta


@dataclass(frozen=True, order=True)
class Month:
    """A calendar month, the unit in which trip data is delivered. Formatted as ``yyyy-MM``."""

    year: int
    month: int

    def __post_init__(self) -> None:
        if not 1 <= self.month <= 12:
            raise ValueError(f"month must be from 1 to 12, got {self.month}")

    def __str__(self) -> str:
        return f"{self.year:04d}-{self.month:02d}"

    @classmethod
    def parse(cls, value: str) -> Month:
        year, month = value.split("-")
        return cls(int(year), int(month))

    @classmethod
    def of(cls, day: date) -> Month:
        return cls(day.year, day.month)

    @property
    def first_day(self) -> date:
        return date(self.year, self.month, 1)

    def plus(self, months: int) -> Month:
        year_offset, month_index = divmod(self.month - 1 + months, 12)
        return Month(self.year + year_offset, month_index + 1)


def month_range(first: Month, last: Month) -> list[Month]:
    """Return every month from ``first`` to ``last``, inclusive."""
    count = (last.year - first.year) * 12 + last.month - first.month + 1
    return [first.plus(offset) for offset in range(count)]


def months_of(*years: int) -> list[Month]:
    """Return all twelve months of each given year."""
    return [Month(year, month) for year in years for month in range(1, 13)]


@dataclass(frozen=True)
class TimeWindow:
    """A half-open interval ``[start, end)`` in wall-clock time."""

    start: datetime
    end: datetime

    def __post_init__(self) -> None:
        if self.start >= self.end:
            raise ValueError(f"window must start before it ends, got {self}")

    def __str__(self) -> str:
        return f"{self.start.isoformat()}/{self.end.isoformat()}"

    @classmethod
    def parse(cls, start: str, end: str) -> TimeWindow:
        """Parse a window from two ISO dates or timestamps."""
        return cls(datetime.fromisoformat(start), datetime.fromisoformat(end))

    @classmethod
    def days(cls, first: str, last: str) -> TimeWindow:
        """Create a window of whole days from ISO date ``first`` to ``last``, inclusive."""
        end_exclusive = date.fromisoformat(last) + timedelta(days=1)
        return cls(_midnight(date.fromisoformat(first)), _midnight(end_exclusive))

    @classmethod
    def whole_months(cls, first: Month, last: Month) -> TimeWindow:
        return cls(_midnight(first.first_day), _midnight(last.plus(1).first_day))

    @classmethod
    def years(cls, first: int, last: int) -> TimeWindow:
        return cls.whole_months(Month(first, 1), Month(last, 12))

    @property
    def first_day(self) -> date:
        return self.start.date()

    @property
    def last_day(self) -> date:
        return (self.end - timedelta(microseconds=1)).date()

    @property
    def is_whole_days(self) -> bool:
        return self.start.time() == self.end.time() == time.min

    def months(self) -> list[Month]:
        """Return the months that overlap this window."""
        return month_range(Month.of(self.first_day), Month.of(self.last_day))

    def split(self, months: int) -> list[TimeWindow]:
        """Split this window into consecutive windows, with a boundary every ``months`` calendar months."""
        if months < 1:
            raise ValueError(f"windows must last at least one month, got {months}")
        boundaries = [
            _midnight(month.first_day) for month in self.months()[months::months]
        ]
        return [
            TimeWindow(start, end)
            for start, end in zip([self.start, *boundaries], [*boundaries, self.end])
        ]


def _midnight(day: date) -> datetime:
    return datetime.combine(day, time.min)


# Pickups outside these years come from incorrect meter clocks and are excluded from the models by default.
REPORTING_YEARS = TimeWindow.years(2019, 2020)
