"""UTC date and timestamp helpers that are independent of the session time zone."""

from bisect import bisect_left
from collections.abc import Sequence
from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?"
_ZONE_PATTERN = "(Z|[+-][0-9]{2}:[0-9]{2})"


def utc_day(timestamp: str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.expr(f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / 86400)))")


def utc_month(timestamp: str) -> Column:
    """Truncate a timestamp to the first day of its UTC month."""
    return F.trunc(utc_day(timestamp), "month")


def month_number(day: Column | str) -> Column:
    """Return the month of a date as a ``yyyyMM`` integer, such as 202506."""
    return F.year(day) * 100 + F.month(day)


def is_in_date_range(timestamp: str, first: date, last: date) -> Column:
    """Check whether a timestamp's UTC date is in ``[first, last]``. Supports predicate pushdown."""
    start = utc_midnight(first)
    end = utc_midnight(last + timedelta(days=1))
    return F.expr(
        f"{timestamp} >= TIMESTAMP '{start}' AND {timestamp} < TIMESTAMP '{end}'"
    )


def is_in_dates(date_expr: str, days: Sequence[date]) -> Column:
    """Check whether a date is in ``days``."""
    date_literals = ", ".join(f"DATE '{day}'" for day in days)
    return F.expr(f"{date_expr} IN ({date_literals})") if days else F.lit(False)


def days_between(days: Sequence[date], start: Column, end: Column) -> Column:
    """Return an array of the ``days`` in ``[start, end]``, sliced by precomputed index to avoid a search."""
    first = min(days)
    offsets = sorted({(day - first).days for day in days})
    prefix_counts = [bisect_left(offsets, offset) for offset in range(offsets[-1] + 2)]

    def count_days_before(day: Column) -> Column:
        offset = F.least(
            F.greatest(F.datediff(day, F.lit(first)), F.lit(0)),
            F.lit(len(prefix_counts) - 1),
        )
        return F.from_json(F.lit(str(prefix_counts)), "array<int>")[offset]

    date_array = F.split(F.lit(" ".join(map(str, sorted(set(days))))), " ").cast(
        "array<date>"
    )
    return F.slice(
        date_array,
        count_days_before(start) + 1,
        F.greatest(count_days_before(end + 1) - count_days_before(start), F.lit(0)),
    )


def parse_zoned_time(text: str) -> Column:
    """Parse an ISO 8601 timestamp ending in ``Z`` or a UTC offset. Return null for any other input."""
    normalized = F.regexp_replace(text, "(?<=T[0-9]{2}:[0-9]{2})(?=[Z+-])", ":00")
    return F.when(
        normalized.rlike(rf"\A{_DATE_PATTERN}T{_TIME_PATTERN}{_ZONE_PATTERN}\z"),
        normalized.try_cast("timestamp"),
    )


def parse_database_time(text: str) -> Column:
    """Parse a timestamp with a ``T`` or space separator, defaulting to UTC. Return null for any other input."""
    value = F.expr(text)
    with_zone = F.when(value.rlike(rf"{_ZONE_PATTERN}\z"), value).otherwise(
        F.concat(value, F.lit("Z"))
    )
    return F.when(
        value.rlike(rf"\A{_DATE_PATTERN}[T ]{_TIME_PATTERN}{_ZONE_PATTERN}?\z"),
        with_zone.try_cast("timestamp"),
    )


def utc_midnight(day: date) -> datetime:
    """Return midnight UTC at the start of ``day``."""
    return datetime.combine(day, time.min, timezone.utc)


def monday_on_or_after(day: date) -> date:
    """Return the first Monday on or after ``day``."""
    return day + timedelta(days=-day.weekday() % 7)


def mondays_between(first: date, last: date) -> tuple[date, ...]:
    """Return all Mondays from ``first`` to ``last``, inclusive."""
    start = monday_on_or_after(first)
    return tuple(
        start + timedelta(days=offset)
        for offset in range(0, (last - start).days + 1, 7)
    )


def month_start(day: date, month_offset: int = 0) -> date:
    """Return the first day of the month ``month_offset`` months after ``day``."""
    year, month = divmod(day.year * 12 + day.month - 1 + month_offset, 12)
    return date(year, month + 1, 1)
