"""Expressions for parsing payment timestamps and deriving UTC date parts and windows."""

from pyspark.sql import Column
from pyspark.sql.functions import window

SECOND = 1_000_000
HOUR = 3600 * SECOND
DAY = 24 * HOUR

# Time buckets are aligned to 2000-01-01 00:00 UTC, expressed here in minutes since the Unix epoch.
BUCKET_ORIGIN_MINUTES = 15_778_080

_ISO_MINUTE = r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d"
_ISO_TIME = rf"{_ISO_MINUTE}:\d\d(?:\.\d+)?"
_ISO_ZONE = r"(?:Z|[+-]\d\d(?::?\d\d)?)"


def event_time(text: str = "`timestamp`") -> str:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset. Return null if invalid."""
    # Spark resolves an explicit time zone for every row, so append Z only if the session is not in UTC.
    utc_text = f"if(current_timezone() IN ('UTC', 'Etc/UTC'), {text}, concat(trim({text}), 'Z'))"
    return rf"""try_cast(CASE
        WHEN {text} RLIKE r'\A *{_ISO_TIME} *\z' THEN {utc_text}
        WHEN {text} RLIKE r'\A *{_ISO_TIME}{_ISO_ZONE} *\z' THEN {text}
        WHEN {text} RLIKE r'\A *{_ISO_MINUTE}{_ISO_ZONE}? *\z'
            THEN regexp_replace({text}, r'({_ISO_MINUTE})Z?', '$1:00UTC')
    END AS timestamp)"""


def period(time: str, period_micros: int) -> str:
    """Return the number of periods of ``period_micros`` from the epoch to ``time``, rounded down."""
    return f"((unix_micros({time}) - pmod(unix_micros({time}), {period_micros}L)) DIV {period_micros}L)"


def utc_date(time: str) -> str:
    """Return the UTC date of a timestamp."""
    return f"date_from_unix_date(int({period(time, DAY)}))"


def utc_hour(time: str) -> str:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return f"int(pmod(unix_micros({time}), {DAY}L) DIV {HOUR}L)"


def utc_weekday(time: str) -> str:
    """Return the UTC day of the week of a timestamp, from 1 (Sunday) to 7 (Saturday)."""
    return f"dayofweek({utc_date(time)})"


def seconds_between(start: str, end: str) -> str:
    """Return the seconds elapsed from ``start`` to ``end``, with microsecond precision."""
    return f"((unix_micros({end}) - unix_micros({start})) / {SECOND}D)"


def add_seconds(time: str, seconds: int) -> str:
    """Add elapsed seconds to a timestamp, regardless of daylight saving transitions."""
    return f"timestamp_micros(unix_micros({time}) + {seconds * SECOND}L)"


def time_bucket(time: str, minutes: int) -> Column:
    """Return a tumbling ``window`` grouping column for the named timestamp column."""
    if minutes < 1:
        raise ValueError(f"a bucket lasts at least one minute, not {minutes}")
    return window(
        time,
        f"{minutes} minutes",
        startTime=f"{BUCKET_ORIGIN_MINUTES % minutes} minutes",
    )
