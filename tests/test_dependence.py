"""Test the partial dependence fast paths against brute-force scoring of every row at every grid value."""

from unittest.mock import patch

import pytest

from nightledger.models import dependence
from nightledger.models.features import Features
from nightledger.models.learners import BoostedTrees, Logistic, RandomForest
from nightledger.models.occupancy import OccupancyModel, TrainingSet
from tests.support import assert_same_rows


def test_fast_path_means_match_brute_force_scoring(spark):
    df = spark.range(900).selectExpr(
        "id % 7 / 2 rating", "nullif(id % 31, 0) town", "string(id % 5) property_code"
    )
    df = df.selectExpr(
        "*", "int(pmod(hash(*), 8) < rating + if(town < 9, 3, 0)) AS occupied"
    )
    training_set = TrainingSet.of_days(
        df, Features(("rating",), ("property_code", "town"))
    )
    models = {
        learner.name: training_set.fit(learner)
        for learner in (BoostedTrees(5, 3), RandomForest(4, 3), Logistic())
    }
    args = training_set.examples(), models, ["rating", "town"]
    with patch.object(
        OccupancyModel,
        "score_looked_up",
        lambda *_: pytest.fail("every variant is scored"),
    ):
        means_df = dependence.partial_dependence(*args)
    with patch.dict(dependence._MEAN_PROBS_BY_MODEL_TYPE, clear=True):
        assert_same_rows(means_df, dependence.partial_dependence(*args))
