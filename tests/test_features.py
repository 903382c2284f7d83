"""Test feature lists, feature encoding and dataset splits."""

import math

import pandas as pd
import pytest
from pyspark.sql.functions import desc, month

from nightledger.models import splits
from nightledger.models.encoding import Encoder
from nightledger.models.features import DEFAULT_FEATURES, Features
from nightledger.plans.modelling import datasets
from nightledger.sources.tables import read_input
from tests.support import assert_same_rows, read_input_pandas, to_pandas


@pytest.fixture(scope="module")
def encoder(spark):
    patterns_df = spark.sql(
        "VALUES (1, 'b', 10, 1, 3), (0, 'a', 2, 0, 4), (1, 'b', 2, 0, 1), (NULL, NULL, NULL, 1, 9)"
    )
    patterns_df = patterns_df.toDF("pets", "town", "beds", "occupied", "weight")
    return Encoder.fit(patterns_df, Features(("pets",), ("town", "beds")))


def vectors(spark, encoder):
    df = spark.sql("VALUES (1, 1, 'a', 10), (2, 0, 'b', 2), (3, NULL, NULL, 7)").toDF(
        "id", "pets", "town", "beds"
    )
    return [
        list(row.features)
        for row in encoder.look_up(df)
        .select("id", encoder.vector())
        .sort("id")
        .collect()
    ]


def test_categories_are_sorted_by_value_and_unseen_values_encode_as_zeros(
    spark, encoder
):
    assert vectors(spark, encoder) == [
        [1, 1, 0, 0, 1],
        [0, 0, 1, 1, 0],
        [0, 0, 0, 0, 0],
    ]


def test_dropped_feature_is_excluded_from_vectors_after_reload(
    spark, encoder, tmp_path
):
    encoder.without("town").save(str(tmp_path))
    assert vectors(spark, Encoder.load(spark, str(tmp_path))) == [
        [1, 0, 1],
        [0, 1, 0],
        [0, 0, 0],
    ]


def test_non_categorical_features_are_treated_as_numeric():
    assert Features.among() == DEFAULT_FEATURES
    assert Features.among(["season", "num_guests"], ["season"]) == Features(
        ("num_guests",), ("season",)
    )


def test_empty_lists_fall_back_to_default_features():
    assert Features.of([], []) == DEFAULT_FEATURES
    assert len(DEFAULT_FEATURES.names) == 13


def test_rejects_features_that_leak_the_label():
    with pytest.raises(ValueError, match="daily_rental_rate"):
        Features.of(["daily_rental_rate"])


def test_stored_vectors_match_reported_indices(spark, sample, tmp_path):
    reported_pdf = to_pandas(
        datasets.one_hot_encode(
            spark, sample, tmp_path, numeric=("weekend",), categorical=("season",)
        )
    )
    stored_pdf = pd.read_parquet(tmp_path / "vectors").astype({"day": "datetime64[ms]"})
    joined_pdf = reported_pdf.merge(
        stored_pdf, on=["property_code", "day"], validate="one_to_one"
    )
    assert len(joined_pdf) == len(read_input_pandas(sample, "property_days"))
    for row in joined_pdf.itertuples():
        expected = {0: row.weekend} | (
            {} if math.isnan(row.season_pos) else {row.season_pos: 1.0}
        )
        assert dict(zip(row.features["indices"], row.features["values"])) == expected
        assert row.features["size"] == row.width


def test_random_split_is_proportional_per_label_year_and_property(spark, messy):
    days_pdf = to_pandas(datasets.random_split(spark, messy))
    assert len(days_pdf) == len(read_input_pandas(messy, "property_days"))
    for group_key in (
        days_pdf.occupied * 0,
        days_pdf.occupied,
        days_pdf.day.dt.year,
        days_pdf.property_code,
    ):
        sizes = (days_pdf.split == "test").groupby(group_key).agg(["sum", "count"])
        assert (
            (sizes["sum"] - 0.2 * sizes["count"]).abs()
            <= 2.5 * sizes["count"] ** 0.5 + 1
        ).all()


def test_fold_sizes_differ_by_at_most_one_per_label_and_property(spark, messy):
    days_pdf = to_pandas(datasets.stratified_folds(spark, messy))
    assert len(days_pdf) == len(read_input_pandas(messy, "property_days"))
    for group_keys in (
        [days_pdf.occupied],
        [days_pdf.occupied, days_pdf.property_code],
    ):
        sizes = pd.crosstab(group_keys, days_pdf.fold)
        assert list(sizes.columns) == [0, 1, 2, 3, 4]
        assert (sizes.max(axis=1) - sizes.min(axis=1) <= 1).all()


@pytest.mark.parametrize("split", [splits.random_split, splits.stratified_folds])
def test_splits_are_independent_of_input_partitioning(spark, sample, split):
    days_df = read_input(spark, sample, "property_days").select(
        "property_code", "day", "occupied"
    )
    assert_same_rows(
        split(days_df.repartition(5, month("day")).sortWithinPartitions(desc("day"))),
        split(days_df),
    )


def test_year_split_writes_training_and_cold_start_codes(spark, messy, tmp_path):
    days_pdf = to_pandas(datasets.year_split(spark, messy, tmp_path, test_year=2016))
    assert days_pdf.day.dt.year.max() == 2016
    for split_name, table in (
        ("train", "training_codes"),
        ("cold", "cold_start_codes"),
    ):
        codes = sorted(pd.read_parquet(tmp_path / table).property_code)
        assert codes and codes == sorted(
            days_pdf[days_pdf.split == split_name].property_code.unique()
        )
