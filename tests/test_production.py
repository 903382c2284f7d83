"""Tests for production modelling: partial dependence and out-of-bag learning curves."""

from functools import partial

import numpy as np
import pytest
from pyspark.sql.functions import lit
from nightledger.models.dependence import partial_dependence
from nightledger.models.features import Features
from nightledger.models.learners import BoostedTrees, Logistic, RandomForest
from nightledger.models.occupancy import TrainingSet
from nightledger.models.splits import random_split, year_split
from nightledger.operators.rows import union_all
from nightledger.plans.history.build import build_training_table
from nightledger.plans.modelling import training
from nightledger.sources.catalog import read_table, write_table
from nightledger.sources.tables import read_input
from tests.support import (
    auc,
    read_input_pandas,
    rows_of,
    baseline_auc,
    to_pandas,
)

REDUCED_FEATURES = Features(("weekend", "allows_pets"), ("season", "num_bedrooms"))


def test_partial_dependence_matches_brute_force_scoring(spark, messy):
    days_df = read_input(spark, messy, "property_days")
    training_set = TrainingSet.of_days(days_df, REDUCED_FEATURES)
    models = {
        learner.name: training_set.fit(learner)
        for learner in (BoostedTrees(3, 4, learning_rate=1), Logistic())
    }
    dependence_rows = partial_dependence(
        training_set.examples(), models, REDUCED_FEATURES.names
    ).collect()

    def override_feature(row):
        value = lit(row.number_value if row.text_value is None else row.text_value)
        group_cols = {"feature": lit(row.feature), "position": lit(row.position)}
        return days_df.withColumns(
            {
                row.feature: value.cast(days_df.schema[row.feature].dataType),
                **group_cols,
            }
        )

    for name, model in models.items():
        model_rows = [row for row in dependence_rows if row.model == name]
        means_df = (
            model.score(union_all(map(override_feature, model_rows)))
            .groupBy("feature", "position")
            .avg("prob")
        )
        assert [row.mean_prob for row in sorted(model_rows)] == pytest.approx(
            [mean for *_, mean in rows_of(means_df)]
        )


def test_out_of_bag_coverage_grows_and_auc_is_within_tolerance_of_baseline(
    spark, sample
):
    curve_pdf = to_pandas(
        training.forest_out_of_bag(spark, sample, learner=RandomForest(32))
    ).sort_values("n_trees")
    days_pdf = read_input_pandas(sample, "property_days")
    train_pdf = days_pdf[days_pdf.day.dt.year < 2017]
    assert list(curve_pdf.n_trees) == [5, 10, 15, 20, 25, 30, 32]
    assert curve_pdf.n_rows.is_monotonic_increasing and curve_pdf.n_rows.iloc[
        0
    ] < curve_pdf.n_rows.iloc[-1] == len(train_pdf)
    assert curve_pdf.auc.iloc[-1] >= baseline_auc(train_pdf, train_pdf) - 0.05
