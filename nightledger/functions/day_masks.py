"""Bitmasks that represent sets of days within one month. Bit 0 is the first day of the month.

Overlapping date ranges can then be merged with ``bit_or`` in a map-side aggregate, without exploding to a row per day.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    bit_count,
    bit_get,
    call_function,
    datediff,
    dayofmonth,
    lit,
    shiftleft,
    when,
)

_MAX_DAYS_IN_MONTH = 31


def _bit_mask(position: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("long"), position)


def range_mask(start_date: Column | str, end_date: Column | str) -> Column:
    """Return the bitmask of the days from ``start_date`` to ``end_date`` inclusive. Both must be in the same month."""
    return _bit_mask(dayofmonth(end_date)) - _bit_mask(dayofmonth(start_date) - 1)


def mask_has_day(
    mask: Column | str, month_start: Column | str, day: Column | str
) -> Column:
    """Return whether the bit for ``day`` is set in a month's mask. Days in other months give false."""
    offset = datediff(day, month_start)
    return when(
        offset.between(0, _MAX_DAYS_IN_MONTH - 1), bit_get(mask, offset) == 1
    ).otherwise(False)


def run_length(mask: Column, offset: Column) -> Column:
    """Return the length of the run of consecutive days starting at ``offset``, or 0 if no run starts there."""
    shifted_mask = call_function("shiftright", mask, offset)
    is_previous_day_set = bit_get(shiftleft(mask, 1), offset) == 1
    return when(is_previous_day_set, 0).otherwise(
        bit_count(shifted_mask.bitwiseXOR(shifted_mask + 1)) - 1
    )
