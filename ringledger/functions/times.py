"""Arithmetic on site-local timestamps, independent of the session time zone.

Spark's ``unix_timestamp`` and ``date_trunc`` interpret a ``TIMESTAMP_NTZ`` in the session time
zone, which shifts results around DST transitions. These functions use offsets from a fixed
``TIMESTAMP_NTZ`` origin instead. Their arguments are column names or SQL expressions.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ringledger.days import RUN_AFTER_HOURS

# Precedes every timestamp, so offsets are non-negative and integer division always rounds down.
_ORIGIN = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"

# The dialer counts seconds in 16 bits and writes 65535 when a counter overflows.
MAX_DURATION_SEC = 65534


def time_slot(timestamp: str, slot_sec: int) -> Column:
    """Bucket a timestamp into slots of ``slot_sec`` seconds and return the slot index."""
    return F.expr(f"(({timestamp}) - {_ORIGIN}) DIV INTERVAL {slot_sec:d} SECONDS")


def slot_start(slot_index: str, slot_sec: int) -> Column:
    """Return the start timestamp for a slot index from `time_slot`."""
    return plus_seconds(_ORIGIN, f"({slot_index}) * {slot_sec:d}")


def plus_seconds(timestamp: str, seconds: str) -> Column:
    """Add a whole number of seconds to a timestamp."""
    return F.expr(f"({timestamp}) + CAST({seconds} AS INTERVAL SECOND)")


def seconds_between(start: str, end: str) -> Column:
    """Return the seconds from ``start`` to ``end``, rounded toward negative infinity."""
    return F.expr(f"CAST(floor(CAST(({end}) - ({start}) AS DECIMAL(18, 6))) AS BIGINT)")


def to_utc_instant(timestamp: str) -> Column:
    """Interpret a site-local timestamp as UTC, since time windows require a zoned timestamp."""
    return F.expr(f"timestamp_micros((({timestamp}) - {_EPOCH}) DIV {_MICROSECOND})")


def to_local_time(instant: str) -> Column:
    """Convert an instant back to a site-local timestamp. The inverse of `to_utc_instant`."""
    return F.expr(f"{_EPOCH} + unix_micros({instant}) * {_MICROSECOND}")


def week_start(timestamp: str) -> Column:
    """Return the Monday on or before a timestamp or date."""
    return F.expr(f"trunc(to_date({timestamp}), 'week')")


def run_time(timestamp: str) -> Column:
    """Return the scheduled time of the nightly run that covers a timestamp or date."""
    return F.expr(
        f"CAST(to_date({timestamp}) AS TIMESTAMP_NTZ) + INTERVAL {RUN_AFTER_HOURS} HOURS"
    )


def is_late_arrival(timestamp: str) -> Column:
    """Return whether a log row was written after its nightly run. False for null timestamps."""
    return F.coalesce(run_time(timestamp) < F.expr("written_at"), F.lit(False))


def is_sound_duration(seconds: str) -> str:
    """Return a SQL predicate that is false for negative or overflowed durations; null for null."""
    return f"{seconds} BETWEEN 0 AND {MAX_DURATION_SEC}"


def sound_duration(seconds: str) -> Column:
    """Replace null, negative and overflowed durations with 0."""
    return F.expr(f"IF({is_sound_duration(seconds)}, {seconds}, 0)")
