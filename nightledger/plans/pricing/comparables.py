"""Rate benchmarking against comparable properties."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from nightledger.operators.history import attach_attributes
from nightledger.operators.homes import get_latest_details, get_managed_properties
from nightledger.operators.peers import find_nearest_peers
from nightledger.operators.rate_cards import mean_posted_rates
from nightledger.operators.rows import first_per_key
from nightledger.operators.stays import build_booked_periods
from nightledger.scaling import join_lookup, materialize
from nightledger.settings import FORECAST_START, PEAK_SEASON, PeakSeason
from nightledger.sources.schemas import PROPERTY_TABLES
from nightledger.sources.tables import read_inputs


def comparable_homes(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 5,
    year: int = FORECAST_START.year,
    peak: PeakSeason = PEAK_SEASON
) -> DataFrame:
    """Compare each property's mean posted peak rate with those of its ``k`` nearest peers of the same town and size.

    Covers the properties in the daily history, each assigned to its town as of its last day. Similarity is based on
    amenities; see :func:`nightledger.operators.peers.find_nearest_peers`. A rate is null if the property's rate card
    has none for the season.
    """
    reservations, rates = read_inputs(spark, data_dir, "reservations", "season_rates")
    listings, details, rules = read_inputs(spark, data_dir, *PROPERTY_TABLES)
    latest_stays = first_per_key(
        build_booked_periods(reservations), ["property_code"], [desc("last_day")]
    )
    properties = attach_attributes(
        latest_stays, get_managed_properties(listings, details, rules)
    )
    peers = find_nearest_peers(
        properties.join(
            get_latest_details(details).select("property_code", "amenities"),
            "property_code",
        ),
        k,
    )
    posted_rates = materialize(mean_posted_rates(rates, year, peak.months))
    return (
        join_lookup(
            peers,
            posted_rates.toDF("peer_code", "peer_rate"),
            ["peer_code"],
            "left",
            salt_by=["property_code"],
        )
        .join(posted_rates, "property_code", "left")
        .select(*peers.columns, "posted_rate", "peer_rate")
    )
