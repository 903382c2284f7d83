"""Parse stays from yearly CSV exports stored as binary, with one file or one chunk of a large file per row.

Spark's CSV reader matches columns by position and supports one encoding per scan, but column order varies by
export and encoding varies by year. Files are therefore decoded and split with Spark expressions, which handles any
number of header layouts in a single plan without Python UDFs.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    count_distinct,
    count_if,
    decode,
    explode,
    get,
    greatest,
    isnotnull,
    isnull,
    length,
    lit,
    map_contains_key,
    map_from_entries,
    nullif,
    posexplode,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    split,
    struct,
    transform,
    try_element_at,
    when,
)

from nightledger.functions.parsing import (
    normalize_name,
    parse_date,
    parse_decimal,
    parse_integer,
)
from nightledger.scaling import materialize, repartition_if_needed
from nightledger.settings import LATIN_1_YEARS
from nightledger.sources.csv_pieces import (
    CHUNK_BYTES,
    RECORD_PATTERN,
    as_chunks,
    assemble_chunks,
    split_large_content,
)

# Allowlist of columns read from an export. Guest identity and payment data are never selected.
STAY_COLUMNS = (
    "reservation_id",
    "property_code",
    "property_city",
    "property_zip",
    "series",
    "reservation_type",
    "arrival_date",
    "num_nights",
    "rental_rate",
)
_PARSERS = {
    "reservation_id": lambda text: parse_integer(text, "bigint"),
    "arrival_date": parse_date,
    "num_nights": parse_integer,
    "rental_rate": parse_decimal,
}

LARGE_FILE_BYTES = CHUNK_BYTES

# Matches a field up to the first unquoted comma.
_CSV_FIELD_PATTERN = r'((?:[^",]+|"[^"]*")*+),'


def _decode_content() -> Column:
    is_latin_1 = col("export_year").isin(*LATIN_1_YEARS)
    return when(is_latin_1, decode("content", "ISO-8859-1")).otherwise(
        col("content").cast("string")
    )


def _split_csv_fields(record: Column) -> Column:
    quote_aware = regexp_extract_all(concat(record, lit(",")), lit(_CSV_FIELD_PATTERN))
    return when(record.contains('"'), quote_aware).otherwise(split(record, ","))


def _unquote(field: Column) -> Column:
    inner = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), inner).otherwise(field)


def _with_optimizer_barrier(expr: Column) -> Column:
    """Wrap an expensive expression in a generator so that predicate pushdown does not recompute it."""
    return explode(array(expr))


def type_stay_columns(records: DataFrame) -> DataFrame:
    """Parse the reservation ID, arrival date, night count and rental rate. Unparseable values become null."""
    return records.withColumns(
        {name: parse(col(name)) for name, parse in _PARSERS.items()}
    )


def read_headers(files: DataFrame) -> DataFrame:
    """Parse and validate each file's header, adding its ``raw_names`` and normalised ``names``.

    ``missing_columns`` and ``repeated_columns`` list the stay columns that are absent from or duplicated in the
    header. A file is ``accepted`` if both are empty.
    """
    header = regexp_extract(_decode_content(), RECORD_PATTERN, 1)
    raw_names = when(
        col("header") != "", transform(_split_csv_fields(col("header")), _unquote)
    )
    required_columns = lit(list(STAY_COLUMNS))
    repeated_columns = F.filter(
        required_columns,
        lambda name: size("names") - size(array_remove("names", name)) > 1,
    )
    return (
        repartition_if_needed(files)
        .withColumn("header", _with_optimizer_barrier(header))
        .withColumn("raw_names", coalesce(raw_names, array()))
        .withColumn(
            "names", _with_optimizer_barrier(transform("raw_names", normalize_name))
        )
        .withColumns(
            {
                "missing_columns": array_except(required_columns, "names"),
                "repeated_columns": repeated_columns,
            }
        )
        .withColumn("accepted", size("missing_columns") + size("repeated_columns") == 0)
        .drop("header")
    )


class ParsedExports(NamedTuple):
    """The result of parsing the export files.

    Attributes:
        stays: the typed stays of all accepted files, keyed by ``file_id`` and ``record_no``. Blank lines are skipped
            and each file's last record is dropped. Empty, missing and unparseable fields are null.
        verdicts: per-file metadata, with the validation result from :func:`read_headers` and ``n_rows_read``.
    """

    stays: DataFrame
    verdicts: DataFrame

    @property
    def rejected_files(self) -> DataFrame:
        """The files that failed header validation, with their missing and repeated columns."""
        return self.verdicts.filter("NOT accepted").drop("accepted")

    def audit(self) -> DataFrame:
        """Return each file's header validation result and its row counts before and after cleaning."""
        counts = {
            "n_rows_kept": F.count("*"),
            "n_bad_dates": count_if(isnull("arrival_date")),
        }
        file_counts = self.stays.groupBy("file_id").agg(
            *(count.alias(name) for name, count in counts.items())
        )
        n_columns = (
            len(STAY_COLUMNS) - size("missing_columns") - size("repeated_columns")
        )
        return (
            self.verdicts.join(file_counts, "file_id", "left")
            .fillna(0, list(counts))
            .withColumn("n_columns", n_columns)
        )


def _parse_stay_columns(records: DataFrame, record: Column) -> DataFrame:
    """Parse a record into typed stay columns, using its file's field indices in ``positions``."""
    fields = {
        name: get("fields", col("positions")[index])
        for index, name in enumerate(STAY_COLUMNS)
    }
    return (
        records.withColumn("fields", _with_optimizer_barrier(_split_csv_fields(record)))
        .withColumns(fields)
        .withColumns(
            {name: nullif(_unquote(col(name)), lit("")) for name in STAY_COLUMNS}
        )
        .transform(type_stay_columns)
    )


def scan_exports(files: DataFrame, *file_columns: str) -> DataFrame:
    """Parse the files in a single pass, returning one row per stay and one metadata row per file.

    The metadata row has ``record_no`` 0 and holds the validation result in ``verdict``. For a chunked file, only
    the last chunk drops its final record and emits the metadata row.
    """
    with_headers = read_headers(as_chunks(files))
    n_records = size("records")
    validation_result = struct(
        *with_headers.drop(
            "content", "raw_names", "names", "records_before", "is_last"
        ).columns,
        (col("records_before") + greatest(n_records - 1, lit(0))).alias("n_rows_read"),
    )
    records = with_headers.withColumn(
        "records",
        _with_optimizer_barrier(
            regexp_extract_all(_decode_content(), lit(RECORD_PATTERN))
        ),
    )
    records = records.select(
        *file_columns,
        "file_id",
        "records_before",
        when(col("is_last"), validation_result).alias("verdict"),
        array(
            *(array_position("names", name).cast("int") - 1 for name in STAY_COLUMNS)
        ).alias("positions"),
        when(
            col("accepted"),
            F.slice("records", 1, n_records - col("is_last").cast("int")),
        ).alias("records"),
    )
    records = records.select(
        "*", posexplode_outer("records").alias("record_no", "record")
    ).drop("records")
    is_stay = col("record_no") > 0
    records = records.fillna({"record_no": 0}).filter(is_stay | isnotnull("verdict"))
    return _parse_stay_columns(records, when(is_stay, col("record"))).select(
        *file_columns,
        "file_id",
        when(is_stay, col("records_before") + col("record_no"))
        .otherwise(0)
        .alias("record_no"),
        *STAY_COLUMNS,
        when(~is_stay, col("verdict")).alias("verdict"),
    )


def read_exports(files: DataFrame, *file_columns: str) -> ParsedExports:
    """Read each file once and checkpoint the result. ``file_columns`` are copied from each file to its stays.

    Large files pass through the first scan as unparsed byte ranges. Separate tasks then find the record boundaries
    and decode and parse the records.
    """
    scanned = materialize(
        scan_exports(split_large_content(files, LARGE_FILE_BYTES), *file_columns)
    )
    byte_ranges = scanned.filter("verdict.range IS NOT NULL").select("verdict.*")
    scanned = scanned.filter("verdict.range IS NULL").withColumn(
        "verdict", col("verdict").dropFields("range")
    )
    if n_ranges := byte_ranges.count():
        byte_ranges = byte_ranges.select(
            *files.drop("content", "records_before", "is_last").columns, "range"
        )
        chunks = assemble_chunks(byte_ranges, "file_id", LARGE_FILE_BYTES, n_ranges)
        scanned = scanned.unionByName(materialize(scan_exports(chunks, *file_columns)))
    return ParsedExports(
        scanned.filter("record_no > 0").drop("verdict"),
        scanned.filter("record_no = 0").select("verdict.*"),
    )


def summarize_header_drift(files: DataFrame, base_year: int) -> DataFrame:
    """Count files and distinct spellings per year for every column name that appears in any year.

    Files are pre-aggregated by header, so only the few distinct headers need to be exploded.
    """
    layouts = (
        read_headers(as_chunks(files).filter("is_last"))
        .filter(size("names") > 0)
        .groupBy("export_year", "raw_names", "names")
        .agg(F.count("*").alias("n_alike"))
    )
    files_per_year = layouts.groupBy("export_year").agg(
        F.sum("n_alike").alias("n_files")
    )
    all_years = files_per_year.agg(
        collect_list(struct("export_year", "n_files"))
    ).scalar()
    is_first_occurrence = (
        array_position("names", col("column_name")) == col("index") + 1
    )
    column_counts = (
        layouts.select("*", posexplode("names").alias("index", "column_name"))
        .groupBy("column_name", "export_year")
        .agg(
            F.sum(when(is_first_occurrence, col("n_alike"))).alias("n_files"),
            count_distinct(get("raw_names", "index")).alias("n_spellings"),
        )
    )
    by_year = map_from_entries(
        collect_list(struct("export_year", struct("n_files", "n_spellings")))
    )
    column_stats = (
        column_counts.groupBy("column_name")
        .agg(by_year.alias("by_year"))
        .withColumn("years", all_years)
    )
    year_stats = try_element_at("by_year", "year.export_year")
    n_files = coalesce(year_stats["n_files"], lit(0))
    return column_stats.withColumn("year", explode("years")).select(
        "year.export_year",
        "column_name",
        n_files.alias("n_files"),
        (col("year.n_files") - n_files).alias("n_files_without"),
        coalesce(year_stats["n_spellings"], lit(0)).alias("n_spellings"),
        map_contains_key("by_year", base_year).alias("in_base_year"),
    )
