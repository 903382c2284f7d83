"""Extract listings, property details, amenities and season rates from stored web pages.

Python is used only to extract the raw text blocks, once per page, in Arrow batches. Page selection, tokenising,
type conversion and matching to properties all use Spark expressions.
"""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    count,
    count_if,
    desc,
    element_at,
    get,
    isnotnull,
    isnull,
    lit,
    posexplode,
    row_number,
    size,
    split,
    substr,
    transform,
    trim,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from nightledger.functions import page_blocks
from nightledger.functions.parsing import (
    is_integer,
    parse_date,
    parse_decimal,
    parse_integer,
    parse_price,
)
from nightledger.operators.rate_cards import WEEKDAYS
from nightledger.scaling import broadcast_if_small, materialize, repartition_if_needed
from nightledger.shipping import ship_library

_RESULTS_BLOCKS_SCHEMA = "cards array<struct<property_code: string, url: string>>"
_DETAIL_BLOCKS_SCHEMA = """
    fact_lines array<string>, is_rated boolean, manager_score string, property_score string,
    amenities array<string>, rate_lines array<string>"""

# Limits the raw and parsed pages a task holds at once, because the Python worker never releases that memory.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2 << 20

# Line prefixes in the facts table. Values are extracted by position, not by matching these labels.
_FACT_LABELS = ("Guests ", "Bedrooms ", "Bathrooms ", "Allows Pets ", "Property Size ")
_REQUIRED_FACTS = 4

# A rate line ends in two dates and seven rates, optionally followed by the minimum stay.
_RATE_FIELDS = 2 + len(WEEKDAYS)


def get_latest_fetches(pages: DataFrame, page_kind: str, depth: int = 1) -> DataFrame:
    """Return the latest ``depth`` successful fetches per URL, ranked by ``age`` (1 is the most recent).

    URLs with fewer successful fetches are dropped. The pages are scanned once, and each task emits only its own
    latest fetches per URL, so a frequently fetched URL does not become a hot key.
    """
    url_window = Window.partitionBy("url")
    fetched = repartition_if_needed(
        pages.where((col("page_kind") == page_kind) & isnotnull("html")), "url"
    )
    recency_rank = row_number().over(
        url_window.orderBy(desc("fetched_at"), desc("page_id"))
    )
    latest = fetched.select("page_id", "url", "html", recency_rank.alias("age")).where(
        col("age") <= depth
    )
    if depth == 1:
        return latest
    return (
        latest.withColumn("n_found", F.max("age").over(url_window))
        .where(col("n_found") == depth)
        .drop("n_found")
    )


def _parse_html_blocks(
    pages: DataFrame, parse_page: Callable[[str], dict], blocks_ddl: str
) -> DataFrame:
    """Replace ``html`` with the blocks that ``parse_page`` extracts from it.

    As a side effect, this sets the session's Arrow batch size limit unless one is already configured.
    """
    passthrough_schema = pages.drop("html").schema
    blocks_schema = StructType.fromDDL(blocks_ddl)
    passthrough_columns = passthrough_schema.names
    arrow_schema = to_arrow_schema(blocks_schema)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parsed = pa.RecordBatch.from_pylist(
                [parse_page(html.as_py()) for html in batch["html"]], arrow_schema
            )
            columns = batch.select(passthrough_columns).columns + parsed.columns
            yield pa.RecordBatch.from_arrays(
                columns, passthrough_columns + arrow_schema.names
            )

    ship_library(spark := pages.sparkSession)
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    return pages.mapInArrow(
        parse_batches, StructType(passthrough_schema.fields + blocks_schema.fields)
    )


def parse_detail_blocks(pages: DataFrame) -> DataFrame:
    """Replace the ``html`` of property detail pages with the raw blocks used by the ``extract_`` functions."""
    return _parse_html_blocks(
        pages, page_blocks.read_detail_page, _DETAIL_BLOCKS_SCHEMA
    )


def extract_listings(pages: DataFrame) -> DataFrame:
    """Return ``page_id``, ``card_no``, property code and URL for each card on the latest search result pages."""
    results = get_latest_fetches(pages, "results").select("page_id", "html")
    return (
        _parse_html_blocks(
            results, page_blocks.read_results_page, _RESULTS_BLOCKS_SCHEMA
        )
        .select("page_id", posexplode("cards"))
        .select("page_id", (col("pos") + 1).alias("card_no"), "col.*")
    )


def get_listed_pages(pages: DataFrame, listings: DataFrame) -> DataFrame:
    """Return the latest detail page for each listed URL."""
    urls = broadcast_if_small(listings.select("url"), listings.count())
    return get_latest_fetches(pages.join(urls, "url", "left_semi"), "detail")


def parse_listed_property_blocks(pages: DataFrame, listings: DataFrame) -> DataFrame:
    """Return the latest page's blocks per distinct listed ``property_code`` and ``url``. No other page is parsed."""
    listings = materialize(listings.select("property_code", "url").distinct())
    return listings.join(
        parse_detail_blocks(get_listed_pages(pages, listings).select("url", "html")),
        "url",
    )


def has_facts() -> Column:
    """Return whether a page's facts table has enough lines to be parsed."""
    return size("fact_lines") >= _REQUIRED_FACTS


def _extract_fact(index: int) -> Column:
    value = substr(get("fact_lines", index), lit(len(_FACT_LABELS[index]) + 1))
    return coalesce(value, lit(""))


def _parse_rating(score_column: str) -> Column:
    return when(col("is_rated"), parse_decimal(trim(score_column))).otherwise(0.0)


def extract_details(blocks: DataFrame, *keys: str) -> DataFrame:
    """Extract facts and ratings from each page with a facts table. Both ratings are 0 without a manager panel."""
    return blocks.where(has_facts()).select(
        *keys,
        parse_integer(_extract_fact(0)).alias("num_guests"),
        parse_integer(_extract_fact(1)).alias("num_bedrooms"),
        parse_decimal(_extract_fact(2)).alias("num_bathrooms"),
        _extract_fact(3).alias("allows_pets"),
        _extract_fact(4).alias("property_size"),
        _parse_rating("manager_score").alias("manager_rating"),
        _parse_rating("property_score").alias("property_rating"),
    )


def extract_amenities(blocks: DataFrame, *keys: str) -> DataFrame:
    """Return one row per ``amenity`` with its ``position`` on the page. Duplicates are kept."""
    exploded = blocks.select(*keys, posexplode("amenities"))
    return exploded.select(
        *keys, (col("pos") + 1).alias("position"), col("col").alias("amenity")
    )


def extract_season_rates(blocks: DataFrame, *keys: str) -> DataFrame:
    """Return one row per rate table line, parsed from the right because season names vary in length.

    A trailing integer token is treated as the minimum stay. A line that ends in a bare integer Saturday rate is
    therefore misaligned by one token; its dates parse as null, so it never applies to any day.
    """
    tokens = col("tokens")
    last_token = element_at("tokens", -1)
    n_name_tokens = size(tokens) - is_integer(last_token).cast("int") - _RATE_FIELDS
    lines = (
        blocks.select(
            *keys, posexplode(transform("rate_lines", lambda line: split(line, " ")))
        )
        .withColumnRenamed("col", "tokens")
        .withColumn("n_name_tokens", n_name_tokens)
        .where("n_name_tokens >= 0")
    )
    start, end, *rates = (
        get(tokens, col("n_name_tokens") + offset) for offset in range(_RATE_FIELDS)
    )
    return lines.select(
        *keys,
        (col("pos") + 1).alias("line_no"),
        array_join(F.slice(tokens, 1, "n_name_tokens"), " ").alias("season"),
        parse_date(start).alias("start_date"),
        parse_date(end).alias("end_date"),
        *(parse_price(rate).alias(weekday) for weekday, rate in zip(WEEKDAYS, rates)),
        when(is_integer(last_token), parse_integer(last_token))
        .otherwise(1)
        .alias("min_nights"),
    )


def audit_blocks(pages: DataFrame, listings: DataFrame, blocks: DataFrame) -> DataFrame:
    """Report fetch counts and the blocks found on the latest page for each listed or fetched property URL.

    Args:
        pages: all page fetches.
        listings: the listed URLs.
        blocks: the blocks of each URL's latest page, with ``url`` and ``page_id``. This input is scanned twice.
    """
    listed_urls = listings.select("url", lit(True).alias("is_listed")).distinct()
    fetch_counts = (
        pages.where(col("page_kind") == "detail")
        .groupBy("url")
        .agg(count("*").alias("n_fetches"), count_if(isnull("html")).alias("n_failed"))
    )
    page_stats = blocks.select(
        "url",
        "page_id",
        has_facts().alias("has_details"),
        size("amenities").alias("n_amenities"),
    )
    rate_line_counts = (
        extract_season_rates(blocks, "url")
        .groupBy("url")
        .agg(
            count("*").cast("int").alias("n_rate_lines"),
            count_if(isnull("start_date") | isnull("end_date"))
            .cast("int")
            .alias("n_undated_lines"),
        )
    )
    audit = listed_urls.join(
        fetch_counts.join(page_stats, "url", "left").join(
            rate_line_counts, "url", "left"
        ),
        "url",
        "full",
    )
    return audit.fillna(False).fillna(
        0, [name for name in audit.columns if name.startswith("n_")]
    )
