"""Report date ranges and the nightly run schedule."""

from dataclasses import dataclass
from datetime import date, datetime, time, timedelta

# Offset from the start of a report date to its nightly run, at 01:00 the next morning.
RUN_AFTER_HOURS = 25


def yesterday() -> date:
    """Return the report date for a run started now."""
    return date.today() - timedelta(days=1)


def scheduled_run_time(day: date) -> datetime:
    """Return the time of the nightly run that reports on ``day``."""
    return datetime.combine(day, time()) + timedelta(hours=RUN_AFTER_HOURS)


@dataclass(frozen=True)
class DayRange:
    """An inclusive date range from ``first`` to ``last``. ``None`` leaves that end unbounded."""

    first: date | None = None
    last: date | None = None

    def __post_init__(self) -> None:
        if self.first and self.last and self.first > self.last:
            raise ValueError(
                f"the first day {self.first} is after the last day {self.last}"
            )

    @classmethod
    def of(cls, day: date) -> "DayRange":
        """Create a single-day range."""
        return cls(day, day)

    def __contains__(self, day: date) -> bool:
        return (self.first or date.min) <= day <= (self.last or date.max)

    def dates(self) -> list[date]:
        """Return every date in the range. Both bounds must be set."""
        if not (self.first and self.last):
            raise ValueError("both a first and a last day are needed")
        return [
            self.first + timedelta(days=n)
            for n in range((self.last - self.first).days + 1)
        ]

    def condition(self, time_column: str) -> str:
        """Return a Spark SQL predicate for rows in the range. Null timestamps never match.

        The interval is half-open, so fractional seconds at the end of the last day are included.
        """
        predicates = [f"{time_column} IS NOT NULL"]
        if self.first:
            predicates.append(f"{time_column} >= TIMESTAMP_NTZ '{self.first}'")
        if self.last:
            predicates.append(
                f"{time_column} < TIMESTAMP_NTZ '{self.last + timedelta(days=1)}'"
            )
        return " AND ".join(predicates)
