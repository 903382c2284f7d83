"""Select the properties to analyse and build their attributes. Property codes are always matched exactly."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    coalesce,
    col,
    count_distinct,
    desc,
    lit,
    lower,
    transform,
    trim,
)

from nightledger.functions.parsing import yes_no_flag
from nightledger.operators.rows import first_per_key, union_all
from nightledger.scaling import join_lookup

DETAIL_COLUMNS = (
    "num_guests",
    "num_bedrooms",
    "num_bathrooms",
    "allows_pets",
    "property_size",
    "manager_rating",
    "property_rating",
)


def distinct_properties(df: DataFrame) -> DataFrame:
    """Return the distinct non-null property codes."""
    return df.select("property_code").dropna().distinct()


def exclude_properties(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Drop rows for properties that the rules exclude. Rows with a null property code are kept."""
    return df.join(rules.filter("is_excluded"), "property_code", "left_anti")


def get_valid_property_codes(listings: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the property codes that are listed and not excluded."""
    return exclude_properties(distinct_properties(listings), rules)


def filter_managed_stays(stays: DataFrame, property_codes: DataFrame) -> DataFrame:
    """Filter stays to the properties in ``property_codes`` using a skew-tolerant semi join."""
    managed_stays = join_lookup(
        stays,
        property_codes.select("property_code"),
        ["property_code"],
        "left_semi",
        ["reservation_id"],
    )
    return managed_stays.select(*stays.columns)


def get_latest_details(details: DataFrame) -> DataFrame:
    """Return the latest details row for each property."""
    return first_per_key(
        details.dropna(subset="property_code"), ["property_code"], [desc("row_no")]
    )


def normalize_amenities(amenities: Column | str) -> Column:
    """Trim, lowercase and deduplicate an array of amenity names, dropping null and blank entries."""
    names = transform(amenities, lambda name: lower(trim(name)))
    return array_distinct(F.filter(names, lambda name: name != ""))


def build_property_attributes(details: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each property's static attributes and ``city_override``. Expects one details row per property."""
    return (
        details.select("property_code", *DETAIL_COLUMNS)
        .withColumn("allows_pets", yes_no_flag(col("allows_pets")))
        .join(rules.select("property_code", "city_override"), "property_code", "left")
    )


def get_managed_codes(
    listings: DataFrame, details: DataFrame, rules: DataFrame
) -> DataFrame:
    """Return the codes of properties that are listed, have details and are not excluded."""
    return get_valid_property_codes(listings, rules).join(
        distinct_properties(details), "property_code", "left_semi"
    )


def get_managed_properties(
    listings: DataFrame, details: DataFrame, rules: DataFrame
) -> DataFrame:
    """Return the attributes of properties that are listed, have details and are not excluded."""
    managed_details = get_latest_details(details).join(
        get_valid_property_codes(listings, rules), "property_code", "left_semi"
    )
    return build_property_attributes(managed_details, rules)


def compute_source_coverage(
    reservations: DataFrame,
    listings: DataFrame,
    details: DataFrame,
    rules: DataFrame,
    rates: DataFrame,
) -> DataFrame:
    """Return the reservation count and per-source presence flags for every property code in any source."""
    present = lit(True)
    source_dfs = [
        reservations.groupBy("property_code").agg(
            count_distinct("reservation_id").alias("n_reservations")
        ),
        listings.select("property_code", present.alias("is_listed")),
        details.select("property_code", present.alias("has_details")),
        rates.select("property_code", present.alias("has_rates")),
        rules.select("property_code", "is_excluded"),
    ]
    flags = ("is_listed", "has_details", "has_rates", "is_excluded")
    return (
        union_all(source_dfs)
        .dropna(subset="property_code")
        .groupBy("property_code")
        .agg(
            coalesce(F.sum("n_reservations"), lit(0)).alias("n_reservations"),
            *(coalesce(bool_or(flag), lit(False)).alias(flag) for flag in flags),
        )
        .withColumn("is_valid", col("is_listed") & ~col("is_excluded"))
    )
