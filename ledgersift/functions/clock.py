"""Time arithmetic on ``TIMESTAMP_NTZ`` values interpreted as UTC, independent of the session time zone."""

HOUR = 3_600
DAY = 24 * HOUR
# The Gregorian calendar repeats every 400 years (146,097 days).
_EVENT_TIME_SHIFT = 5 * 146_097 * DAY

DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)


def epoch_seconds(ts: str = "txn_ts") -> str:
    """Return seconds since the Unix epoch, rounded down."""
    return f"(unix_date(DATE({ts})) * {DAY}L + BIGINT({ts} - CAST(DATE({ts}) AS TIMESTAMP_NTZ)))"


def to_event_time(ts: str = "txn_ts") -> str:
    """Convert to ``TIMESTAMP``, as watermarks require, and shift forward by 2,000 years.

    A new query's watermark starts at the Unix epoch, so unshifted rows at or before it would be silently dropped.
    """
    midnight = f"(unix_date(DATE({ts})) * {DAY}L + {_EVENT_TIME_SHIFT}L)"
    time_of_day = f"({ts} - CAST(DATE({ts}) AS TIMESTAMP_NTZ))"
    return f"timestamp_micros({midnight} * 1000000 + {time_of_day} DIV INTERVAL '0.000001' SECOND)"


def from_event_time(event_time: str) -> str:
    """Invert ``to_event_time`` to recover the original timestamp."""
    micros = f"(unix_micros({event_time}) - {_EVENT_TIME_SHIFT * 1_000_000}L)"
    return (
        f"(TIMESTAMP_NTZ '1970-01-01 00:00:00' + {micros} * INTERVAL '0.000001' SECOND)"
    )


def month_start(ts: str = "txn_ts") -> str:
    return f"trunc(DATE({ts}), 'MONTH')"


def is_night(ts: str = "txn_ts") -> str:
    """Check whether the time is between 23:00 (inclusive) and 06:00 (exclusive)."""
    return f"(hour({ts}) NOT BETWEEN 6 AND 22)"


def day_name(day_of_week: str) -> str:
    """Map a weekday number (Monday = 0) to its English name."""
    return f"array{DAY_NAMES}[{day_of_week}]"
