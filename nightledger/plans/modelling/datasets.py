"""Jobs that encode and split the daily table for training."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, zeroifnull

from nightledger.folders import new_version, resolve_output_dir
from nightledger.models import splits
from nightledger.models.encoding import Encoder
from nightledger.models.features import (
    LABEL,
    ROW_KEY,
    Features,
    count_patterns,
    join_null_safe,
)
from nightledger.scaling import materialize, repartition_if_needed
from nightledger.settings import LAST_FULL_YEAR
from nightledger.sources.tables import read_input, store


def one_hot_encode(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    numeric: tuple[str, ...] = (),
    categorical: tuple[str, ...] = (),
    train_before: date = date(LAST_FULL_YEAR, 1, 1),
) -> DataFrame:
    """One-hot encode every daily row with an encoder fitted on the days before ``train_before``.

    Writes each row's key, label and feature vector to ``vectors``, and saves the ``encoder`` for reuse on new data.
    Returns the vectors in readable form: the numeric values, the active index of each categorical feature, and the
    vector ``width``. An empty feature list falls back to the default.
    """
    output_dir = resolve_output_dir(spark, out_dir, "one_hot_encode")
    features = Features.of(numeric, categorical)
    days = read_input(spark, data_dir, "property_days")
    patterns = count_patterns(
        days.withColumn("is_train", col("day") < train_before), features, "is_train"
    )
    encoder = Encoder.fit(patterns.filter("is_train"), features)
    with new_version(spark, f"{output_dir}/encoder") as encoder_dir:
        encoder.save(encoder_dir)
    position_cols = {
        f"{name}_pos": encoder.position(name) for name in features.categorical
    }
    indexed_patterns = encoder.look_up(
        patterns.select(*features.names).distinct()
    ).withColumns(position_cols)
    encodings = indexed_patterns.select(
        *features.names, *position_cols, encoder.vector()
    )
    encoded = join_null_safe(
        repartition_if_needed(days, "property_code"), encodings, features.names
    )
    store(encoded.select(*ROW_KEY, LABEL, "features"), f"{output_dir}/vectors")
    numeric_cols = (
        zeroifnull(name).cast("double").alias(name) for name in features.numeric
    )
    return encoded.select(
        *ROW_KEY, *numeric_cols, *position_cols, lit(encoder.width).alias("width")
    )


def random_split(
    spark: SparkSession,
    data_dir: str,
    *,
    test_share: float = splits.TEST_FRACTION,
    seed: int = splits.SPLIT_SEED,
) -> DataFrame:
    """Assign each daily row to ``train`` or ``test`` with a reproducible random split."""
    days = read_input(spark, data_dir, "property_days").select(*ROW_KEY, LABEL)
    return splits.random_split(days, test_share, seed)


def year_split(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    test_year: int = LAST_FULL_YEAR,
) -> DataFrame:
    """Hold out one year for testing and assign cold-start properties (new in that year) to the ``cold`` split.

    Writes ``training_codes`` and ``cold_start_codes``.
    """
    output_dir = resolve_output_dir(spark, out_dir, "year_split")
    days = read_input(spark, data_dir, "property_days").select(*ROW_KEY, LABEL)
    cold_start_flags = materialize(splits.flag_cold_start_properties(days, test_year))
    store(
        cold_start_flags.filter("NOT is_cold").select("property_code"),
        f"{output_dir}/training_codes",
    )
    store(
        cold_start_flags.filter("is_cold").select("property_code"),
        f"{output_dir}/cold_start_codes",
    )
    return splits.year_split(days, test_year, cold_start_flags)


def stratified_folds(
    spark: SparkSession, data_dir: str, *, n_folds: int = splits.N_FOLDS
) -> DataFrame:
    """Assign each daily row to a cross-validation fold, stratified by the occupancy label."""
    return splits.stratified_folds(
        read_input(spark, data_dir, "property_days").select(*ROW_KEY, LABEL), n_folds
    )
