"""Train/test splits and cross-validation folds for daily rows. No split depends on row order or partitioning."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    flatten,
    lit,
    pmod,
    posexplode,
    size,
    when,
    xxhash64,
    year,
    zeroifnull,
)

from nightledger.functions.draws import uniform_draw
from nightledger.models.day_lists import as_day_lists, deal_hands
from nightledger.models.features import LABEL, ROW_KEY
from nightledger.operators.history import get_date_spans, slice_days
from nightledger.scaling import broadcast_if_small, materialize

SPLIT_SEED = 127
TEST_FRACTION = 0.2
N_FOLDS = 5

# Folds are assigned within this many property hash buckets per label, which bounds the size of the offsets table.
_NUM_HASH_BUCKETS = 2**16


def random_split(
    days: DataFrame, test_share: float = TEST_FRACTION, seed: int = SPLIT_SEED
) -> DataFrame:
    """Add a ``split`` column: ``test`` for a seeded random fraction of the rows and ``train`` for the rest."""
    return days.withColumn(
        "split",
        when(uniform_draw(seed, *ROW_KEY) < test_share, "test").otherwise("train"),
    )


def flag_cold_start_properties(days: DataFrame, test_year: int) -> DataFrame:
    """Return each property seen through the test year, with ``is_cold`` set if it first appears in that year."""
    spans_df = get_date_spans(slice_days(days, before=date(test_year + 1, 1, 1)))
    return spans_df.select(
        "property_code", (year("first_day") == test_year).alias("is_cold")
    )


def year_split(
    days: DataFrame, test_year: int, cold_flags_df: DataFrame | None = None
) -> DataFrame:
    """Add a ``split`` column: ``train`` before the test year; within it, ``cold`` for new properties, else ``test``.

    Later years are dropped. Pass ``cold_flags_df`` to reuse the output of :func:`flag_cold_start_properties`.
    """
    cold_flags_df = (
        flag_cold_start_properties(days, test_year)
        if cold_flags_df is None
        else cold_flags_df
    )
    train_df = slice_days(days, before=date(test_year, 1, 1)).withColumn(
        "split", lit("train")
    )
    held_out_df = slice_days(days, year=test_year).join(cold_flags_df, "property_code")
    split = when(col("is_cold"), "cold").otherwise("test")
    return train_df.unionByName(held_out_df.select(*days.columns, split.alias("split")))


def get_year_split_side(days: DataFrame, test_year: int, split_name: str) -> DataFrame:
    """Return one split from :func:`year_split`, suitable for repeated reads.

    The cold-start flags are materialised, so earlier years are scanned for properties only once.
    """
    cold_flags_df = materialize(flag_cold_start_properties(days, test_year))
    return year_split(
        days, test_year, broadcast_if_small(cold_flags_df, cold_flags_df.count())
    ).filter(col("split") == split_name)


def assign_grouped_stratified_folds(
    days: DataFrame, n_folds: int = N_FOLDS, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Assign folds as in :func:`stratified_folds`, collapsing rows that differ only in ``day`` into a ``days`` array.

    Each property's days are ordered by hash and assigned to folds round-robin. Assignment runs in parallel over
    property buckets, and each bucket starts at the fold where the previous one stopped. Each group in ``group_cols``
    is assigned independently.
    """
    if n_folds < 2:
        raise ValueError(f"Cross-validation needs at least two folds, not {n_folds}")
    partition_cols = ["_bucket", LABEL, *group_cols]
    bucket = pmod(xxhash64("property_code"), lit(_NUM_HASH_BUCKETS))
    assigned_df = materialize(
        deal_hands(
            as_day_lists(days).withColumn("_bucket", bucket), n_folds, *partition_cols
        )
    )
    preceding_window = (
        Window.partitionBy(LABEL, *group_cols)
        .orderBy("_bucket")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bucket_sizes_df = assigned_df.groupBy(partition_cols).agg(
        F.sum(size(flatten("hands"))).alias("_n_days")
    )
    offsets_df = materialize(
        bucket_sizes_df.select(
            *partition_cols,
            zeroifnull(F.sum("_n_days").over(preceding_window)).alias("_offset"),
        )
    )
    exploded_df = assigned_df.join(broadcast(offsets_df), partition_cols).select(
        "*", posexplode("hands").alias("_hand", "days")
    )
    fold = ((col("_offset") + col("_hand")) % n_folds).cast("int").alias("fold")
    return exploded_df.filter(size("days") > 0).select(
        *days.drop("day").columns, fold, "days"
    )


def stratified_folds(days: DataFrame, n_folds: int = N_FOLDS) -> DataFrame:
    """Add a ``fold`` column. For each label, fold sizes differ by at most one row, both overall and per property."""
    return (
        assign_grouped_stratified_folds(days, n_folds)
        .withColumn("day", explode("days"))
        .select(*days.columns, "fold")
    )
