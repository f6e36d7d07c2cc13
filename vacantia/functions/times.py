"""UTC date and time helpers. They use epoch time to be independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
MICROS_PER_DAY = SECONDS_PER_DAY * 1_000_000

# Templates for format_utc: year, month, day, hour, minute, second.
ISO_FORMAT = "%04d-%02d-%02dT%02d:%02d:%02dZ"
FILE_STAMP_FORMAT = "%04d%02d%02d_%02d%02d%02d"

_ISO_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\z"


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of the timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_period(timestamp: Column | str, unit: str) -> Column:
    """Truncate to the first day of the UTC ``week`` (Monday), ``month`` or ``quarter``."""
    return F.trunc(utc_date(timestamp), unit)


def days_before(timestamp: Column | str, days: int) -> Column:
    """Subtract exactly ``days`` * 24 hours, regardless of daylight saving transitions."""
    return F.timestamp_micros(F.unix_micros(timestamp) - days * MICROS_PER_DAY)


def parse_utc(text: Column) -> Column:
    """Parse a strict ``YYYY-MM-DDTHH:MM:SSZ`` timestamp; null if malformed or invalid."""
    return F.when(text.rlike(_ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def format_utc(timestamp: Column | str, template: str = ISO_FORMAT) -> Column:
    """Format the timestamp in UTC using ``template``, preserving nulls."""
    day = utc_date(timestamp)
    second_of_day = F.pmod(F.unix_seconds(timestamp), F.lit(SECONDS_PER_DAY))
    time_parts = (
        F.floor(second_of_day / 3600),
        F.floor(second_of_day / 60) % 60,
        second_of_day % 60,
    )
    text = F.format_string(
        template, F.year(day), F.month(day), F.dayofmonth(day), *time_parts
    )
    return F.when(day.isNotNull(), text)
