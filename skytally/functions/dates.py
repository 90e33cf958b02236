"""Date and duration helpers that use UTC regardless of the session time zone."""

from __future__ import annotations

import zoneinfo
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta, timezone
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from skytally.errors import InvalidArgumentError

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Sentinel date for tickets and boarding passes with no matching flight.
EPOCH_DAY = date(1970, 1, 1)
EPOCH_MONTH = 197001


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds, the unit of `unix_micros`."""
    return duration // timedelta(microseconds=1)


def utc_midnight(day: date) -> Column:
    """Return a timestamp literal for midnight UTC at the start of `day`."""
    return F.lit(datetime.combine(day, time(), timezone.utc))


def time_slot(timestamp: Column | str, interval: timedelta) -> Column:
    """Return the time bucket index: the number of whole intervals since the Unix epoch."""
    return F.floor(F.unix_seconds(timestamp) / interval.total_seconds())


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_slot(timestamp, DAY).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return F.pmod(time_slot(timestamp, HOUR), F.lit(24)).cast("int")


def iso_weekday(day: Column | str) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(day) + 1


def month_key(day: Column | str) -> Column:
    """Return the month as a YYYYMM integer, such as 201609."""
    return F.year(day) * 100 + F.month(day)


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Count the minute boundaries crossed between two timestamps.

    For example, 10:00:50 to 10:16:10 is 16. The result is negative if `end` precedes `start`.
    """
    return time_slot(end, MINUTE) - time_slot(start, MINUTE)


def zone_or_utc(zone: Column) -> Column:
    """Return `zone` if it exactly matches an IANA time zone Spark supports, otherwise 'UTC'."""
    is_iana = F.array_contains(F.split(F.lit(_iana_zone_names()), ","), zone)
    dummy_timestamp_parts = (F.lit(part) for part in (2000, 1, 1, 0, 0, 0))
    is_supported = F.try_make_timestamp(*dummy_timestamp_parts, zone).isNotNull()
    return F.when(is_iana & is_supported, zone).otherwise("UTC")


@cache
def _iana_zone_names() -> str:
    return ",".join(sorted(zoneinfo.available_timezones()))


@dataclass(frozen=True)
class DateWindow:
    """A UTC date range from `start` (inclusive) to `end` (exclusive)."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.end <= self.start:
            raise InvalidArgumentError(
                f"the window from {self.start} to {self.end} holds no day"
            )

    @classmethod
    def of_month(cls, month: int) -> DateWindow:
        """Create the window for a YYYYMM month key, such as 201609."""
        year, month_num = divmod(month, 100)
        return cls(
            date(year, month_num, 1),
            date(year + month_num // 12, month_num % 12 + 1, 1),
        )

    @property
    def months(self) -> list[int]:
        """The YYYYMM keys of all months that overlap the window."""
        first, last = (
            day.year * 12 + day.month - 1 for day in (self.start, self.end - DAY)
        )
        return [index // 12 * 100 + index % 12 + 1 for index in range(first, last + 1)]

    def __contains__(self, day: date) -> bool:
        return self.start <= day < self.end

    def holds_day(self, column: str) -> Column:
        """Return a range predicate for this window on a date column."""
        return (F.col(column) >= self.start) & (F.col(column) < self.end)

    def holds_instant(self, column: str) -> Column:
        """Return a range predicate on a timestamp column that supports Parquet pushdown."""
        return (F.col(column) >= utc_midnight(self.start)) & (
            F.col(column) < utc_midnight(self.end)
        )
