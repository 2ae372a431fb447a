"""The reporting period for a run."""

from dataclasses import dataclass
from datetime import date, timedelta


@dataclass(frozen=True)
class ReportingPeriod:
    """The as-of date (`today`) and the inclusive date range to report on.

    Jobs never read the system clock, so results stay consistent when a run crosses midnight or is
    resumed on a later day.
    """

    today: date
    start: date
    end: date

    def __post_init__(self) -> None:
        if self.start > self.end:
            raise ValueError(
                f"The period starts on {self.start}, after its end on {self.end}"
            )

    @property
    def yesterday(self) -> date:
        """The last complete day."""
        return self.today - timedelta(days=1)

    @classmethod
    def year_of(cls, today: date) -> "ReportingPeriod":
        """Return the period covering the calendar year that contains `today`."""
        return cls(today, date(today.year, 1, 1), date(today.year, 12, 31))


DEFAULT_PERIOD = ReportingPeriod.year_of(date(2025, 10, 12))
