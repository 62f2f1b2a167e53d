"""Parameters for a screening run."""

from dataclasses import dataclass
from datetime import UTC, date, datetime


@dataclass(frozen=True)
class Screen:
    """The as-of time of a run and its thresholds for unusual volume observations.

    `as_of` is used instead of the system clock so that runs are reproducible; a naive datetime is treated as UTC.
    An observation passes if its stock price is at least `min_price` and its volume is above `volume_above`.
    With `any_date_spelling`, reports from tables and CSV files may use any common date format for expiries.
    """

    as_of: datetime
    min_price: float = 15
    volume_above: int = 1000
    any_date_spelling: bool = False

    def __post_init__(self) -> None:
        if self.as_of.tzinfo is not None:
            object.__setattr__(
                self, "as_of", self.as_of.astimezone(UTC).replace(tzinfo=None)
            )

    @property
    def day(self) -> date:
        return self.as_of.date()


# Default run parameters for the named queries.
DEFAULT_SCREEN = Screen(as_of=datetime(2025, 3, 28, 22))
