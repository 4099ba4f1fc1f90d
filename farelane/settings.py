"""Job parameters and their defaults: thresholds, timestamp formats and reporting periods."""

from dataclasses import dataclass
from datetime import date

# Timestamp formats used by meter vendors.
SPACE_FORMAT = "yyyy-MM-dd HH:mm:ss"
ISO_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"
US_FORMAT = "MM/dd/yyyy HH:mm:ss"

# Longer durations mean the meter was left running and do not reflect the actual trip.
MAX_TRIP_SECONDS = 6 * 3600


@dataclass(frozen=True)
class CleaningRules:
    """Trip validation rules. ``distance_above`` is exclusive; other bounds are inclusive."""

    distance_above: float = 0.0
    max_distance: float = 500.0
    min_passengers: int = 1
    max_passengers: int = 8
    min_total: float = 0.0
    pickup_formats: tuple[str, ...] = (SPACE_FORMAT, ISO_FORMAT, US_FORMAT)
    dropoff_formats: tuple[str, ...] = (SPACE_FORMAT, US_FORMAT)


@dataclass(frozen=True)
class Period:
    """An inclusive (first, last) month range applied to each of the given years."""

    years: tuple[int, ...] = (2019, 2020)
    months: tuple[int, int] = (2, 6)

    def __post_init__(self) -> None:
        first, last = self.months
        if not 1 <= first <= last <= 12:
            raise ValueError(
                f"months must be a first and a last month, got {self.months}"
            )
        if not self.years or len(set(self.years)) < len(self.years):
            raise ValueError(
                f"years must be one or more different years, got {self.years}"
            )


@dataclass(frozen=True)
class DateSpan:
    """An inclusive date range."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(
                f"the span ends on {self.last}, before it starts on {self.first}"
            )

    @property
    def days(self) -> int:
        return (self.last - self.first).days + 1


DEFAULT_RULES = CleaningRules()

# February to June of 2019 (the baseline) and 2020 (the year demand collapsed).
DEFAULT_PERIOD = Period()

# The 18 months that the monthly files cover.
LOADED_SPAN = DateSpan(date(2019, 1, 1), date(2020, 6, 30))
