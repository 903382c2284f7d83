"""Read a single office's yearly CSV exports, keeping all non-private columns.

Files are read in chunks and can be any size, but each header layout requires a separate scan. For many offices
with different layouts, use :mod:`nightledger.operators.exports`.
"""

from collections.abc import Collection, Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    decode,
    explode,
    from_csv,
    inline,
    lit,
    posexplode,
    raise_error,
    regexp_extract_all,
    size,
    when,
)

from nightledger.functions.parsing import NAME_REPLACEMENTS
from nightledger.settings import LATIN_1_YEARS
from nightledger.sources.csv_pieces import (
    CHUNK_BYTES,
    RECORD_PATTERN,
    split_into_chunks,
)
from nightledger.sources.tables import SchemaMismatchError

# Export columns that must be excluded from the analysis: addresses, guest identity, statuses, taxes and payments.
PRIVATE_COLUMNS = frozenset("""
    transaction_id property_address property_state property_country location_id agent company_name first_name
    last_name phone cell_phone email address city state zip process_status transaction_status date_booked
    num_of_days_til_arrival departure_date additional_guest_fee_rent gross_total_rental_rate specials
    specials_total rental_rate_adjusted gross_total_adjusted taxable_totals_subtotals tax_rate sales_tax
    custom_tax_total integration_tax non_taxable_total total_balance deposit charges_processed
    charges_without_processing charged_total check_total other_charge_types_total internal_credit_total
    payments_total refund_total balance_due balance_due_date cancellation_date referral_source_comments
    transaction_notes
    """.split())


def _encoding_for_year(year: int) -> str:
    return "ISO-8859-1" if year in LATIN_1_YEARS else "UTF-8"


def read_records(
    spark: SparkSession, path: str, year: int, piece_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read a file or folder as raw ``record`` strings, using the year's encoding and skipping blank lines.

    ``record_no`` is the position within the file at ``path``, and ``is_footer`` flags the file's last record. The
    header is record 0 and appears once per chunk.
    """
    chunks = split_into_chunks(spark.read.load(path, "binaryFile"), piece_bytes)
    text = decode("content", _encoding_for_year(year))
    chunks = chunks.withColumn(
        "records", explode(array(regexp_extract_all(text, lit(RECORD_PATTERN))))
    )
    footer_index = when(F.col("is_last"), size("records") - 1).alias("last_place")
    chunks = chunks.select("path", "records_before", footer_index, "records")
    return chunks.select(
        "*", posexplode("records").alias("place", "record")
    ).selectExpr(
        "path",
        "if(place = 0, 0, records_before + place) AS record_no",
        "place > 0 AND place <=> last_place AS is_footer",
        "record",
    )


def drop_footers(records: DataFrame) -> DataFrame:
    """Drop each file's footer record, which contains the totals. Only the last chunk of a file is affected."""
    return records.filter("NOT is_footer")


def split_fields(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse records into string columns, with null for empty fields. Every header must match ``columns`` exactly."""
    fields = from_csv(
        "record",
        ", ".join(f"_{i} string" for i in range(len(columns))),
        {"escape": '"'},
    )
    parsed = records.select("path", "record_no", inline(array(fields)))
    field_cols = parsed.columns[2:]
    is_data = F.col("record_no") > 0
    header_matches = array(*(coalesce(col, lit("")) for col in field_cols)) == lit(
        list(columns)
    )
    error = raise_error(
        concat(
            lit("The header differs from that of the year's other files in "), "path"
        )
    )
    return (
        parsed.filter(when(is_data | header_matches, is_data).otherwise(error))
        .select(field_cols)
        .toDF(*columns)
    )


def read_yearly_csv(
    spark: SparkSession, path: str, year: int, piece_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read one year's file, or a folder of files sharing a header, as string columns without footer records."""
    header = spark.read.csv(
        path, encoding=_encoding_for_year(year), multiLine=True, escape='"'
    ).first()
    if header is None:
        raise SchemaMismatchError(f"No file at {path} has a header")
    return split_fields(
        drop_footers(read_records(spark, path, year, piece_bytes)),
        [name or "" for name in header],
    )


def normalize_columns(df: DataFrame) -> DataFrame:
    """Lowercase column names and replace their punctuation. Raises if this produces duplicate names."""
    names = [
        name.lower().translate(str.maketrans(NAME_REPLACEMENTS)) for name in df.columns
    ]
    if duplicates := sorted({name for name in names if names.count(name) > 1}):
        raise SchemaMismatchError(f"Columns named twice: {', '.join(duplicates)}")
    return df.toDF(*names)


def conform_schema(
    df: DataFrame,
    base_columns: Sequence[str],
    private_columns: Collection[str] = PRIVATE_COLUMNS,
) -> DataFrame:
    """Select the base year's non-private columns, in base-year order. Raises if any are missing."""
    required_columns = [name for name in base_columns if name not in private_columns]
    if missing := [name for name in required_columns if name not in df.columns]:
        raise SchemaMismatchError(f"Columns missing: {', '.join(missing)}")
    return df.select(*(f"`{name}`" for name in required_columns))


def union_years(yearly_dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the yearly DataFrames by column name, without deduplicating or shuffling."""
    return reduce(DataFrame.unionByName, yearly_dfs)
