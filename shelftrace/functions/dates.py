"""Date and timestamp arithmetic that is independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DOTTED_DATE_PATTERN = r"^[0-9]{2}\.[0-9]{2}\.(?!0000)[0-9]{4}\z"


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before `day`."""
    return F.date_sub(day, F.weekday(day))


def timestamp_at_utc_hour(day: Column | str, hours: int) -> Column:
    """Return the timestamp `hours` after midnight UTC on `day`."""
    return F.timestamp_seconds((F.unix_date(day).cast("long") * 24 + hours) * 3600)


def utc_date(instant: Column | str) -> Column:
    """Return the UTC date of `instant`."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(instant) / 86400).cast("int"))


def add_hours(instant: Column | str, hours: int) -> Column:
    """Add `hours` of elapsed time to `instant`."""
    return F.timestamp_micros(F.unix_micros(instant) + hours * 3_600_000_000)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed seconds from `start` to `end`, including fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / 1_000_000


def parse_dotted_date(text: Column) -> Column:
    """Parse `text` strictly as `dd.mm.yyyy`, returning null if it is malformed or not a valid date."""
    iso_date = F.concat_ws("-", text.substr(7, 4), text.substr(4, 2), text.substr(1, 2))
    return F.when(text.rlike(_DOTTED_DATE_PATTERN), iso_date.try_cast("date"))
