"""Jobs that extract listings, details, amenities and rates from stored pages of the rental site.

Every job uses the latest successful fetch of a URL as its current page.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from nightledger.concurrency import map_concurrently
from nightledger.folders import resolve_output_dir
from nightledger.operators import pages as site
from nightledger.operators.rate_cards import diff_rate_cards
from nightledger.scaling import materialize
from nightledger.sources.staged_csv import write_csv
from nightledger.sources.tables import read_input

_LISTING_KEYS = ("property_code", "url")


def _load_listed_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    pages = read_input(spark, data_dir, "site_pages")
    return site.parse_listed_property_blocks(pages, site.extract_listings(pages))


def scrape_listings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract the managed properties and their page URLs, one row per search-result card.

    Writes the CSV directory ``listings``.
    """
    listings = materialize(
        site.extract_listings(read_input(spark, data_dir, "site_pages"))
    )
    write_csv(
        listings, f"{resolve_output_dir(spark, out_dir, 'scrape_listings')}/listings"
    )
    return listings


def scrape_property_details(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract each listed property's attributes and ratings from its detail page.

    Parses each page once and writes the CSV directories ``details``, ``amenities`` and ``rates``.
    """
    output_dir = resolve_output_dir(spark, out_dir, "scrape_property_details")
    blocks = materialize(_load_listed_blocks(spark, data_dir))
    outputs = {
        "details": site.extract_details(blocks, *_LISTING_KEYS),
        "amenities": blocks.filter(size("amenities") > 0).select(
            *_LISTING_KEYS, "amenities"
        ),
        "rates": site.extract_season_rates(blocks, *_LISTING_KEYS),
    }
    map_concurrently(
        spark, lambda name: write_csv(outputs[name], f"{output_dir}/{name}"), outputs
    )
    return outputs["details"]


def extract_amenities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each listed property's amenities in page order."""
    return site.extract_amenities(_load_listed_blocks(spark, data_dir), *_LISTING_KEYS)


def extract_season_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each listed property's rate card: seasons, date ranges, rates by day of week and minimum stay."""
    return site.extract_season_rates(
        _load_listed_blocks(spark, data_dir), *_LISTING_KEYS
    )


def page_block_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fetch and parse results per URL so that no property is silently dropped."""
    pages = read_input(spark, data_dir, "site_pages")
    blocks = materialize(
        site.parse_detail_blocks(site.get_latest_fetches(pages, "detail"))
    )
    return site.audit_blocks(pages, site.extract_listings(pages), blocks)


def rate_card_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the rate lines that were added, removed or changed between a page's last two fetches."""
    pages = read_input(spark, data_dir, "site_pages")
    blocks = site.parse_detail_blocks(site.get_latest_fetches(pages, "detail", depth=2))
    return diff_rate_cards(
        site.extract_season_rates(
            blocks.withColumn("is_new", col("age") == 1), "url", "is_new"
        )
    )
