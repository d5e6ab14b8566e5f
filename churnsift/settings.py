"""Business rules that can be configured per run."""

from dataclasses import dataclass
from datetime import date


@dataclass(frozen=True)
class Settings:
    """Thresholds for data quality checks, cleaning and analyses.

    Attributes:
        as_of: Reference date for tenure and recency.
        iqr_multiplier: Outlier threshold, in interquartile ranges below Q1 or above Q3.
        kept_ages: Customers whose age is outside this inclusive range are dropped. The age
            groups cover 18 to 90; other retained ages have no group.
        plausible_ages: Ages outside this inclusive range are reported as invalid. It is wider
            than ``kept_ages``: a 17-year-old customer is out of scope, but not a data error.
        trend_months: Number of months in the monthly trend, starting from the earliest.
    """

    as_of: date = date(2024, 1, 1)
    iqr_multiplier: float = 3.0
    kept_ages: tuple[int, int] = (18, 90)
    plausible_ages: tuple[int, int] = (0, 120)
    trend_months: int = 12

    def __post_init__(self) -> None:
        if self.iqr_multiplier < 0:
            raise ValueError(
                f"iqr_multiplier must not be negative: {self.iqr_multiplier}"
            )
        if self.trend_months < 1:
            raise ValueError(f"trend_months must be at least 1: {self.trend_months}")
        for low, high in (self.kept_ages, self.plausible_ages):
            if low > high:
                raise ValueError(f"the age range {low} to {high} is empty")


DEFAULTS = Settings()
