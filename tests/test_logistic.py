"""Test logistic regression fitted in blocks of properties against a dense Newton solver."""

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit

from nightledger import scaling
from nightledger.functions.draws import uniform_draw
from nightledger.models import logistic
from nightledger.models.features import Features
from nightledger.models.learners import Logistic, WideLogistic
from nightledger.models.occupancy import OccupancyModel, TrainingSet
from tests import brute_force
from tests.support import to_pandas

FEATURES = Features(("rating", "weekend"), ("property_code", "town"))


@pytest.fixture(scope="module")
def days(spark):
    """Return synthetic daily rows for 120 properties, including one with a null code and one always occupied."""
    df = spark.range(6000).selectExpr(
        "id",
        "nullif(id % 120, 0) AS property_code",
        "nullif(id % 6, 1) AS town",
        "id % 120 * 50 AS rating",
        "nullif(id div 120 % 3, 2) AS weekend",
    )
    occupancy_prob = (
        expr("if(property_code = 1, 1, 0.1 + zeroifnull(weekend) * 0.3)")
        + uniform_draw(1, "property_code") / 2
    )
    return df.withColumn(
        "occupied", (uniform_draw(2, "id") < occupancy_prob).cast("int")
    )


def exact_probabilities(scored_pdf, features):
    indicators = [
        scored_pdf[name] == level
        for name in features.categorical
        for level in scored_pdf[name].dropna().unique()
    ]
    design_matrix = np.column_stack(
        [
            np.ones(len(scored_pdf)),
            scored_pdf[list(features.numeric)].fillna(0),
            *indicators,
        ]
    )
    return 1 / (
        1
        + np.exp(
            -design_matrix
            @ brute_force.penalised_logistic_weights(
                design_matrix, scored_pdf.occupied.to_numpy()
            )
        )
    )


@pytest.mark.parametrize(
    "features",
    [FEATURES, FEATURES.without("property_code"), Features((), ("property_code",))],
    ids=["all", "no homes", "only homes"],
)
def test_block_solver_converges_to_exact_optimum(days, features, monkeypatch):
    monkeypatch.setattr(logistic, "_PATTERNS_PER_BLOCK", 50)
    scored_pdf = to_pandas(
        TrainingSet.of_days(days, features).fit(Logistic()).score(days)
    )
    np.testing.assert_allclose(
        scored_pdf.prob, exact_probabilities(scored_pdf, features), atol=1e-4
    )


def test_property_weights_stay_distributed_through_save_load_and_scoring(
    spark, days, tmp_path, monkeypatch
):
    model = TrainingSet.of_days(days, FEATURES).fit(Logistic())
    model.save(str(tmp_path))
    expected = to_pandas(model.score(days)).sort_values("id").prob
    monkeypatch.setattr(scaling, "BROADCAST_ROW_LIMIT", 0)
    loaded_model = OccupancyModel.load(spark, str(tmp_path))
    assert (
        len(loaded_model.classifier.weights),
        loaded_model.classifier.home_weights.count(),
    ) == (1 + 2 + 5, 119)
    np.testing.assert_array_equal(
        to_pandas(loaded_model.score(days)).sort_values("id").prob, expected
    )


def test_fits_single_class_data_and_warns_when_not_converged(days, caplog):
    training_set = TrainingSet.of_days(
        days.withColumn("occupied", lit(0)), Features(("weekend",), ())
    )
    assert (
        to_pandas(training_set.fit(Logistic(tolerance=1e-4)).score(days)).prob.max()
        < 0.001
    )
    assert not caplog.text
    training_set.fit(Logistic(max_iterations=2))
    assert "not converged" in caplog.text


def test_features_too_wide_for_newton_solver_require_wide_logistic(
    spark, days, tmp_path, monkeypatch
):
    monkeypatch.setattr(logistic, "MOST_SHARED_WEIGHTS", 3)
    features = Features(("weekend",), ("town",))
    training_set = TrainingSet.of_days(days, features)
    with pytest.raises(ValueError, match="WideLogistic"):
        training_set.fit(Logistic())
    training_set.fit(WideLogistic()).save(str(tmp_path))
    scored_pdf = to_pandas(OccupancyModel.load(spark, str(tmp_path)).score(days))
    np.testing.assert_allclose(
        scored_pdf.prob, exact_probabilities(scored_pdf, features), atol=0.005
    )
