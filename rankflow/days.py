"""Job run dates and date ranges, validated before any data is read or written."""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FIRST_DAY = 10000101
LAST_DAY = 99991231


def parse_day(day: int | str) -> int:
    """Parse a yyyyMMdd day into an integer; raise ValueError if it is not a valid date."""
    if not re.fullmatch(r"[1-9][0-9]{7}", str(day)):
        raise ValueError(f"a day is written yyyyMMdd, got {day!r}")
    try:
        date.fromisoformat(str(day))
    except ValueError:
        raise ValueError(f"the calendar has no day {day}") from None
    return int(day)


def shift_day(day: int, days: int) -> int:
    """Add ``days`` calendar days to a yyyyMMdd day."""
    return int((date.fromisoformat(str(day)) + timedelta(days)).strftime("%Y%m%d"))


def shift_hour(hour: int, hours: int) -> int:
    """Add ``hours`` wall-clock hours to a yyyyMMddHH hour."""
    shifted = datetime.strptime(str(hour), "%Y%m%d%H") + timedelta(hours=hours)
    return int(shifted.strftime("%Y%m%d%H"))


def build_time_filter(column: str, values: Iterable[int]) -> Column:
    """Build an IN filter for the given days or hours that supports predicate pushdown."""
    return F.expr(f"`{column}` IN ({', '.join(map(str, sorted(values))) or 'NULL'})")


@dataclass(frozen=True)
class Days:
    """A set of yyyyMMdd days, stored as sorted inclusive ranges to allow predicate pushdown."""

    spans: tuple[tuple[int, int], ...]

    @classmethod
    def between(cls, first: int | str, last: int | str) -> Days:
        first, last = parse_day(first), parse_day(last)
        if first > last:
            raise ValueError(f"the first day {first} lies after the last day {last}")
        return cls(((first, last),))

    @classmethod
    def of(cls, days: Iterable[int | str]) -> Days:
        """Create a set from the given days, which need not be consecutive."""
        return cls._joining((day, day) for day in map(parse_day, days))

    @classmethod
    def of_hours(cls, hours: Iterable[int]) -> Days:
        """Create a set of the days that contain the given yyyyMMddHH hours."""
        return cls.of({hour // 100 for hour in hours})

    @classmethod
    def found_in(cls, df: DataFrame, day: Column | str = "imp_date") -> Days:
        """Collect a column's distinct non-null days. Only one row per day reaches the driver."""
        return cls.of(
            value for (value,) in df.select(day).distinct().dropna().collect()
        )

    @classmethod
    def _joining(cls, spans: Iterable[tuple[int, int]]) -> Days:
        merged: list[tuple[int, int]] = []
        for first, last in sorted(set(spans)):
            if merged and shift_day(first, -1) <= merged[-1][1]:
                merged[-1] = (merged[-1][0], max(merged[-1][1], last))
            else:
                merged.append((first, last))
        return cls(tuple(merged))

    @classmethod
    def parse(cls, days: DaysLike) -> Days:
        """Parse a single day, a ``(first, last)`` tuple or a ``first..last`` string."""
        if isinstance(days, Days):
            return days
        bounds = days if isinstance(days, tuple) else str(days).split("..")
        if len(bounds) not in (1, 2):
            raise ValueError(f"expected a day or a first and a last day, got {days!r}")
        return cls.between(bounds[0], bounds[-1])

    @property
    def first(self) -> int:
        return self.spans[0][0]

    @property
    def last(self) -> int:
        return self.spans[-1][1]

    def split(self, max_batches: int) -> list[Days]:
        """Split the days, in order, into at most ``max_batches`` batches of roughly equal size."""
        days = list(self)
        return [
            Days.of(batch)
            for batch in batched(days, math.ceil(len(days) / max_batches) or 1)
        ]

    def covers(self, day_column: str) -> Column:
        """Build a filter matching these days on a yyyyMMdd column."""
        return _build_range_filter(day_column, self.spans)

    def covers_hour(self, hour_column: str) -> Column:
        """Build a filter matching every hour of these days on a yyyyMMddHH column."""
        return _build_range_filter(
            hour_column, [(first * 100, last * 100 + 23) for first, last in self.spans]
        )

    def __or__(self, other: Days) -> Days:
        return Days._joining(self.spans + other.spans)

    def __contains__(self, day: int) -> bool:
        return any(first <= day <= last for first, last in self.spans)

    def __iter__(self) -> Iterator[int]:
        for day, last in self.spans:
            while day < last:
                yield day
                day = shift_day(day, 1)
            yield last

    def __bool__(self) -> bool:
        return bool(self.spans)

    def __str__(self) -> str:
        spans = (
            str(first) if first == last else f"{first}..{last}"
            for first, last in self.spans
        )
        return ", ".join(spans) or "no days"


def _build_range_filter(column: str, spans: Iterable[tuple[int, int]]) -> Column:
    predicate = " OR ".join(
        f"`{column}` >= {low} AND `{column}` <= {high}" for low, high in spans
    )
    return F.expr(predicate or "false")


DaysLike = Days | int | str | tuple[int | str, int | str]

ALL_DAYS = Days.between(FIRST_DAY, LAST_DAY)
