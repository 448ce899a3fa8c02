"""UTC timestamp expressions that use epoch arithmetic to stay independent of the session time zone."""

from datetime import datetime, timedelta

from stormlake.functions.text import matches

SYNOPTIC_STEP = timedelta(hours=6)

_DAY_SECONDS = 86400
_SYNOPTIC_SECONDS = SYNOPTIC_STEP.seconds

_DATE_PATTERN = r"^(?!0000)[0-9]{8}\z"
_TIME_PATTERN = r"^([01][0-9]|2[0-3])[0-5][0-9]\z"
_ORDINAL_TIMESTAMP_PATTERN = (
    r"^(?!0000)[0-9]{7}([01][0-9]|2[0-3])[0-5][0-9][0-5][0-9]\z"
)


def parse_timestamp(date: str, time: str) -> str:
    """Parse ``YYYYMMDD`` and ``HHMM`` strings to a timestamp; null if either is invalid."""
    date_parts = f"substr({date}, 1, 4), substr({date}, 5, 2), substr({date}, 7, 2)"
    epoch_days = f"unix_date(try_cast(concat_ws('-', {date_parts}) AS DATE))"
    epoch_seconds = f"{epoch_days} * {_DAY_SECONDS}L + {_substring_as_int(time, 1, 2)} * 3600 + {_substring_as_int(time, 3, 2)} * 60"
    is_well_formed = (
        f"{matches(date, _DATE_PATTERN)} AND {matches(time, _TIME_PATTERN)}"
    )
    return f"if({is_well_formed}, timestamp_seconds({epoch_seconds}), NULL)"


def parse_ordinal_timestamp(text: str) -> str:
    """Parse ``YYYYDDDHHMMSS`` to a timestamp, where DDD is the day of the year; null if invalid."""
    date = f"date_add(try_cast(substr({text}, 1, 4) AS DATE), {_substring_as_int(text, 5, 3)} - 1)"
    seconds_of_day = f"{_substring_as_int(text, 8, 2)} * 3600 + {_substring_as_int(text, 10, 2)} * 60 + {_substring_as_int(text, 12, 2)}"
    is_valid = f"{matches(text, _ORDINAL_TIMESTAMP_PATTERN)} AND year({date}) = {_substring_as_int(text, 1, 4)}"
    return f"if({is_valid}, timestamp_seconds(unix_date({date}) * {_DAY_SECONDS}L + {seconds_of_day}), NULL)"


def is_synoptic(ts: str) -> str:
    """Check whether a minute-precision timestamp is 00:00, 06:00, 12:00 or 18:00 UTC."""
    return f"(unix_seconds({ts}) % {_SYNOPTIC_SECONDS} = 0)"


def floor_to_synoptic_time(ts: str) -> str:
    """Return the latest synoptic time at or before a timestamp."""
    return f"timestamp_seconds({epoch_period_index(ts, SYNOPTIC_STEP)} * {_SYNOPTIC_SECONDS})"


def epoch_period_index(ts: str, period: timedelta) -> str:
    """Return the number of whole periods between the Unix epoch and a timestamp."""
    return f"floor(unix_seconds({ts}) / {int(period.total_seconds())})"


def utc_date(ts: str) -> str:
    """Return the UTC calendar date of a timestamp."""
    return f"date_from_unix_date(int({epoch_period_index(ts, timedelta(days=1))}))"


def hours_between(start: str, end: str) -> str:
    """Return the time from ``start`` to ``end`` in fractional hours."""
    return f"((unix_micros({end}) - unix_micros({start})) / 3.6e9)"


def add_duration(ts: str, duration: timedelta) -> str:
    """Add a fixed duration to a timestamp. Adding a SQL interval would be affected by daylight saving time."""
    return f"timestamp_micros(unix_micros({ts}) + {duration // timedelta(microseconds=1)}L)"


def timestamp(dt: datetime) -> str:
    """Return a SQL timestamp literal for a timezone-aware datetime."""
    if dt.tzinfo is None:
        raise ValueError(f"{dt} needs a time zone")
    return f"TIMESTAMP '{dt.isoformat()}'"


def _substring_as_int(text: str, start: int, length: int) -> str:
    return f"try_cast(substr({text}, {start}, {length}) AS INT)"
