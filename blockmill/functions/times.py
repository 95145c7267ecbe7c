"""UTC calendar expressions that don't depend on the session's time zone."""

EPOCH = "timestamp_seconds(0)"
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400


def period_number(timestamp: str, period_seconds: int) -> str:
    """Return the number of whole periods between the epoch and the timestamp."""
    return f"floor(unix_seconds({timestamp}) / {period_seconds})"


def utc_hour(timestamp: str) -> str:
    return f"timestamp_seconds({period_number(timestamp, SECONDS_PER_HOUR)} * {SECONDS_PER_HOUR})"


def utc_day(timestamp: str) -> str:
    return (
        f"date_from_unix_date(CAST({period_number(timestamp, SECONDS_PER_DAY)} AS int))"
    )


def utc_week(timestamp: str) -> str:
    """Return the Monday that starts the timestamp's UTC week."""
    return f"date_sub({utc_day(timestamp)}, weekday({utc_day(timestamp)}))"


def seconds_between(start: str, end: str) -> str:
    return f"(unix_seconds({end}) - unix_seconds({start}))"
