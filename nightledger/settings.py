"""Business constants shared by the jobs. Dates and thresholds are defaults that job arguments can override."""

from dataclasses import dataclass
from datetime import date

# Date of the last data load and first day of the forecast; earlier days are history.
FORECAST_START = date(2018, 2, 1)
HORIZON_DAYS = 365

# The last full calendar year, used as the base year for peak comparisons and as the test year for models.
LAST_FULL_YEAR = 2017

# The years that the booking system exported as Latin-1; all others are UTF-8.
LATIN_1_YEARS = (2017, 2018)

# Default values for attributes missing from a booking.
ATTRIBUTE_DEFAULTS = {"series": "Moderate", "property_zip": "55615"}

# History required for a property to appear in the dashboard menu: two years, plus two days to allow for leap years.
MENU_MIN_HISTORY_DAYS = 732

# Menu label for the whole portfolio, and the number of years of history shown in its chart legend.
PORTFOLIO_LABEL = "All Properties"
PORTFOLIO_NUM_YEARS = 2

# Charts show one year of baseline, regardless of the forecast horizon.
PROPERTY_BASELINE_DAYS = 366
PORTFOLIO_BASELINE_DAYS = 365

# Names of the model families in score tables, and the one whose forecast is published.
MODEL_NAMES = ("gbt", "rf", "lr")
PRODUCTION_MODEL = "gbt"

# Booking probabilities above which a night's rate is flagged for review.
REVIEW_THRESHOLDS = (0.5, 0.6)


@dataclass(frozen=True)
class PeakSeason:
    """Configuration for the peak-season charts.

    Attributes:
        months: first and last calendar month of the season.
        base_year: the calendar year whose actual occupancy is shown.
        divisor: scales down the actuals so that they plot below the forecast line.
    """

    months: tuple[int, int] = (6, 10)
    base_year: int = LAST_FULL_YEAR
    divisor: float = 2.5


PEAK_SEASON = PeakSeason()
