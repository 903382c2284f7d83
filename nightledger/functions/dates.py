"""Date expressions for the Gregorian calendar."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, sequence, weekday, year

_FRIDAY = 4


def weekend_flag(day: Column | str) -> Column:
    """Return 1.0 for Friday, Saturday and Sunday, otherwise 0.0."""
    return (weekday(day) >= _FRIDAY).cast("double")


def date_parts(day: Column | str) -> dict[str, Column]:
    """Return the ``year`` and ``month`` columns of a date, for use with ``withColumns``."""
    return {"year": year(day), "month": F.month(day)}


def in_month_range(day: Column | str, months: tuple[int, int]) -> Column:
    """Return whether a date is in an inclusive month range. A range such as (11, 2) wraps around the year end."""
    start_month, end_month = months
    month = F.month(day)
    return (
        month.between(start_month, end_month)
        if start_month <= end_month
        else (month >= start_month) | (month <= end_month)
    )


def explode_date_range(start_date: Column | str, end_date: Column | str) -> Column:
    """Generate one row per day from ``start_date`` to ``end_date`` inclusive, or no rows if either is null."""
    return explode(sequence(start_date, end_date))
