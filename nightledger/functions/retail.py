"""The 4-5-4 retail calendar, computed with date arithmetic to avoid joining a calendar table.

A retail year starts on the Sunday between 29 January and 4 February inclusive. A date's *slot* is its offset in days
from that Sunday; the same slot identifies the same weekday of the same retail week across years.
"""

from pyspark.sql import Column
from pyspark.sql.functions import date_sub, dayofweek, dayofyear, least, lit, when, year

SLOTS_PER_YEAR = 53 * 7


def _week_anchor(day: Column | str) -> Column:
    """Return the Sunday four weeks before the start of the date's week. For retail week 1 it falls on 1-7 January."""
    return date_sub(day, dayofweek(day) + 27)


def retail_year(day: Column | str) -> Column:
    """Return the calendar year in which the date's retail year starts."""
    return year(_week_anchor(day))


def retail_week(day: Column | str) -> Column:
    """Return the week of the retail year, from 1 to 53."""
    return ((dayofyear(_week_anchor(day)) + 6) / 7).cast("int")


def retail_slot(day: Column | str) -> Column:
    """Return the number of days since the start of the retail year, from 0 to 370."""
    return retail_week(day) * 7 + dayofweek(day) - 8


def slot_parts(slot: Column) -> dict[str, Column]:
    """Split a slot into ``month_no``, ``week_no`` and ``day_no`` (1 is Sunday).

    Each 13-week quarter has months of 4, 5 and 4 weeks. Week 53 is assigned to month 12.
    """
    week_index = (slot / 7).cast("int")
    week_in_quarter = week_index % 13
    month_in_quarter = (
        when(week_in_quarter < 4, 1).when(week_in_quarter < 9, 2).otherwise(3)
    )
    return {
        "month_no": least(
            (week_index / 13).cast("int") * 3 + month_in_quarter, lit(12)
        ),
        "week_no": week_index + 1,
        "day_no": slot % 7 + 1,
    }
