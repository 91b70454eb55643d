"""Date and time helpers, all independent of the session time zone."""

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    date_sub,
    dayofmonth,
    floor,
    lit,
    lpad,
    monthname,
    regexp_extract,
    regexp_replace,
    timestamp_seconds,
    try_element_at,
    unix_seconds,
    weekday,
    when,
)

from civicroles.functions.expressions import ColumnOrName, constant

MONTHS = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)

_DATE_PATTERN = r"\A\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"T\d\d:\d\d:\d\d(\.\d+)?"
_RFC_822_PATTERN = (
    r"\A[A-Za-z]{3}, (\d\d?) ([A-Z][a-z]{2}) (\d{4}) (\d\d:\d\d:\d\d) (GMT|[+-]\d{4})\z"
)


def parse_feed_date(text: Column) -> Column:
    """Parse an ISO 8601 or RFC 822 timestamp, assuming UTC if it has no zone. Return null if invalid."""
    month_numbers = constant(
        {name[:3]: str(number) for number, name in enumerate(MONTHS, 1)},
        "map<string,string>",
    )
    month = try_element_at(month_numbers, regexp_extract(text, _RFC_822_PATTERN, 2))
    text_with_zone = (
        when(text.rlike(rf"{_DATE_PATTERN}{_TIME_PATTERN}(Z|[+-]\d\d:\d\d)\z"), text)
        .when(text.rlike(rf"{_DATE_PATTERN}{_TIME_PATTERN}\z"), concat(text, lit("Z")))
        .when(text.rlike(rf"{_DATE_PATTERN}\z"), concat(text, lit("T00:00:00Z")))
        .otherwise(
            regexp_replace(
                text, _RFC_822_PATTERN, concat(lit("$3-"), month, lit("-$1T$4$5"))
            )
        )
    )
    return text_with_zone.try_cast("timestamp_ltz")


def utc_date(instant: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(instant) / 86400).cast("int"))


def utc_week_start(instant: ColumnOrName) -> Column:
    """Return the Monday that starts the timestamp's UTC week."""
    day = utc_date(instant)
    return date_sub(day, weekday(day))


def utc_hour(instant: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour in UTC."""
    return timestamp_seconds(floor(unix_seconds(instant) / 3600) * 3600)


def short_date(instant: ColumnOrName) -> Column:
    """Format a timestamp's UTC date, e.g. 'Mar 05'."""
    day = utc_date(instant)
    return concat(
        monthname(day), lit(" "), lpad(dayofmonth(day).cast("string"), 2, "0")
    )


def to_utc_date(now: datetime) -> date:
    """Return the UTC date of ``now``."""
    return now.astimezone(timezone.utc).date()


def to_utc_week_start(now: datetime) -> date:
    """Return the Monday that starts the UTC week of ``now``."""
    day = to_utc_date(now)
    return day - timedelta(days=day.weekday())


def format_long_date(day: date) -> str:
    """Format a date independently of the locale, e.g. 'March 05, 2026'."""
    return f"{MONTHS[day.month - 1]} {day.day:02d}, {day.year}"
