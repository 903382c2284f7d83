"""Strict parsers for string columns. Malformed values become null instead of failing the job."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, lower, regexp_replace, replace, translate, when

_INTEGER = r"\A-?[0-9]+\z"
_DECIMAL = r"\A-?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
_MONTH_DAY_YEAR = r"\A([0-9]{1,2})/([0-9]{1,2})/((?!0000)[0-9]{4})\z"

# Character replacements used to normalize the column names of an export.
NAME_REPLACEMENTS = {" ": "_", "(": "", ")": "", "#": "num", "/": "_", "-": "_"}


def is_integer(text: Column) -> Column:
    """Return whether the text contains only digits, with an optional leading minus sign."""
    return text.rlike(_INTEGER)


def parse_integer(text: Column, data_type: str = "int") -> Column:
    """Parse an integer. Surrounding whitespace, fractions and values that overflow ``data_type`` give null."""
    return when(is_integer(text), text.try_cast(data_type))


def parse_decimal(text: Column) -> Column:
    """Parse a plain decimal number. Currency symbols, exponents and literals such as ``NaN`` give null."""
    return when(text.rlike(_DECIMAL), text.try_cast("double"))


def parse_price(text: Column) -> Column:
    """Parse a formatted price such as ``$1,250.00``."""
    return parse_decimal(translate(text, "$,", ""))


def parse_date(text: Column) -> Column:
    """Parse a valid month/day/year date with a four-digit year; leading zeros are optional."""
    iso_date = regexp_replace(text, _MONTH_DAY_YEAR, "$3-$1-$2")
    return when(text.rlike(_MONTH_DAY_YEAR), iso_date.try_cast("date"))


def yes_no_flag(text: Column) -> Column:
    """Return 1 for exactly ``Yes``, 0 for exactly ``No``, otherwise null."""
    return when(text == "Yes", 1).when(text == "No", 0)


def normalize_name(name: Column) -> Column:
    """Normalize a header such as ``# Nights`` to ``num_nights``. Whitespace is not trimmed or collapsed."""
    name = lower(name)
    for old, new in NAME_REPLACEMENTS.items():
        name = replace(name, lit(old), lit(new))
    return name
