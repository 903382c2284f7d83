"""Jobs that train a model on earlier years and apply it to a held-out test year.

Training data is read from ``property_days``, or from the catalog table ``training_table`` if one is given.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from nightledger.concurrency import map_concurrently, run_concurrently
from nightledger.folders import resolve_output_dir
from nightledger.models import dependence
from nightledger.models.features import DEFAULT_FEATURES, LABEL, ROW_KEY, Features
from nightledger.models.learners import BoostedTrees, Learner, Logistic, RandomForest
from nightledger.models.occupancy import TrainingSet
from nightledger.models.splits import get_year_split_side
from nightledger.models.validation import curve_sizes, out_of_bag_curve
from nightledger.operators.history import slice_days
from nightledger.settings import LAST_FULL_YEAR
from nightledger.sources.catalog import read_property_days
from nightledger.sources.tables import create_summary_df


def _training_set_before_year(
    days: DataFrame, year: int, features: Features
) -> TrainingSet:
    return TrainingSet.of_days(slice_days(days, before=date(year, 1, 1)), features)


def _fit_and_score(
    days: DataFrame,
    out_dir: str | None,
    learner: Learner,
    features: Features,
    test_year: int,
) -> DataFrame:
    spark = days.sparkSession
    folder = resolve_output_dir(spark, out_dir, f"fit_{learner.name}")
    model = _training_set_before_year(days, test_year, features).fit(
        learner, progress_dir=f"{folder}/_progress"
    )
    test_df = get_year_split_side(days, test_year, "test")
    scored, _ = run_concurrently(
        spark, lambda: model.score(test_df), lambda: model.save(f"{folder}/model")
    )
    return scored.select(*ROW_KEY, LABEL, "prob", "prediction")


def fit_gbt(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    learner: BoostedTrees = BoostedTrees(),
    features: Features = DEFAULT_FEATURES,
    test_year: int = LAST_FULL_YEAR,
    training_table: str | None = None,
) -> DataFrame:
    """Fit boosted trees on earlier years, save them as ``model`` and score known properties in the test year.

    Rerunning with the ``out_dir`` of an interrupted run resumes training from the trees already fitted.
    """
    return _fit_and_score(
        read_property_days(spark, data_dir, training_table),
        out_dir,
        learner,
        features,
        test_year,
    )


def fit_logistic(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    learner: Logistic = Logistic(),
    features: Features = DEFAULT_FEATURES,
    test_year: int = LAST_FULL_YEAR,
    training_table: str | None = None,
) -> DataFrame:
    """Fit a logistic regression on earlier years, save it as ``model`` and score known properties in the test year."""
    return _fit_and_score(
        read_property_days(spark, data_dir, training_table),
        out_dir,
        learner,
        features,
        test_year,
    )


def fit_random_forest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    learner: RandomForest = RandomForest(),
    features: Features = DEFAULT_FEATURES,
    test_year: int = LAST_FULL_YEAR,
    training_table: str | None = None,
) -> DataFrame:
    """Fit a random forest on earlier years, save it as ``model`` and score known properties in the test year."""
    return _fit_and_score(
        read_property_days(spark, data_dir, training_table),
        out_dir,
        learner,
        features,
        test_year,
    )


def cold_start_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    learner: Learner = RandomForest(),
    test_year: int = LAST_FULL_YEAR,
    training_table: str | None = None,
) -> DataFrame:
    """Score properties that are new in the test year, using a model trained without the ``property_code`` feature."""
    days = read_property_days(spark, data_dir, training_table)
    model = _training_set_before_year(
        days, test_year, DEFAULT_FEATURES.without("property_code")
    ).fit(learner)
    return model.score(get_year_split_side(days, test_year, "cold")).select(
        *ROW_KEY, LABEL, "prob"
    )


def feature_importance(
    spark: SparkSession,
    data_dir: str,
    *,
    learner: BoostedTrees = BoostedTrees(),
    features: Features = DEFAULT_FEATURES,
    test_year: int = LAST_FULL_YEAR,
    training_table: str | None = None,
) -> DataFrame:
    """Rank features by their share of the split gain in boosted trees fitted on data before the test year."""
    model = _training_set_before_year(
        read_property_days(spark, data_dir, training_table), test_year, features
    ).fit(learner)
    ranking = sorted(model.importances().items(), key=lambda item: (-item[1], item[0]))
    rows = (
        {
            "feature": name,
            "n_positions": model.encoder.n_positions(name),
            "importance": importance,
            "position": rank,
        }
        for rank, (name, importance) in enumerate(ranking, start=1)
    )
    return create_summary_df(
        spark,
        rows,
        "feature string, n_positions bigint, importance double, position int",
    )


def forest_out_of_bag(
    spark: SparkSession,
    data_dir: str,
    *,
    learner: RandomForest = RandomForest(),
    features: Features = DEFAULT_FEATURES,
    test_year: int = LAST_FULL_YEAR,
    curve_step: int = 5,
    training_table: str | None = None,
) -> DataFrame:
    """Compute out-of-bag metrics by forest size, to show how many trees are needed.

    Rows with identical feature values are left out of a tree's sample together, so the metrics reflect feature
    combinations that the tree never saw.
    """
    training_set = _training_set_before_year(
        read_property_days(spark, data_dir, training_table), test_year, features
    )
    return out_of_bag_curve(
        training_set,
        training_set.fit(learner),
        curve_sizes(learner.n_trees, curve_step),
    )


def partial_dependence(
    spark: SparkSession,
    data_dir: str,
    *,
    learners: tuple[Learner, ...] = (BoostedTrees(), Logistic()),
    features: Features = DEFAULT_FEATURES,
    test_year: int = LAST_FULL_YEAR,
    training_table: str | None = None,
) -> DataFrame:
    """Compute the partial dependence on each feature except ``property_code``, alongside actual occupancy.

    The models are fitted on the days before the test year. ``mean_prob`` is a model's mean prediction over all those
    days with the feature fixed at the given value.
    """
    training_set = _training_set_before_year(
        read_property_days(spark, data_dir, training_table), test_year, features
    )
    models = dict(
        zip(
            (learner.name for learner in learners),
            map_concurrently(spark, training_set.fit, learners),
        )
    )
    target_features = [name for name in features.names if name != "property_code"]
    return dependence.partial_dependence(
        training_set.examples(), models, target_features
    )
