"""Compare model families across feature sets."""

from collections.abc import Mapping
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, zeroifnull

from nightledger.concurrency import map_concurrently
from nightledger.folders import resolve_output_dir
from nightledger.models.features import (
    DEFAULT_FEATURES,
    WEIGHT,
    Features,
    count_patterns,
)
from nightledger.models.learners import MODEL_FAMILIES, Learner
from nightledger.models.occupancy import TrainingSet, fit_models
from nightledger.models.splits import year_split
from nightledger.operators.metrics import score_metrics
from nightledger.operators.rows import union_all
from nightledger.scaling import materialize
from nightledger.settings import LAST_FULL_YEAR
from nightledger.sources import catalog, tables

FEATURE_SETS = MappingProxyType(
    {
        "default": DEFAULT_FEATURES,
        "counts_as_numbers": Features.among(
            categorical=(
                "property_code",
                "property_city",
                "property_zip",
                "series",
                "season",
            )
        ),
        "calendar": Features.among(("season", "weekend")),
    }
)

_RESULT_KEYS = ["feature_set", "model"]


def compare_feature_sets(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    feature_sets: Mapping[str, Features] = FEATURE_SETS,
    learners: tuple[Learner, ...] = MODEL_FAMILIES,
    training_table: str | None = None,
    results_table: str | None = None,
    test_year: int = LAST_FULL_YEAR,
) -> DataFrame:
    """Fit every model family on every feature set and evaluate on the test year, excluding cold-start properties.

    Reads the catalog table ``training_table``, which defaults to ``property_days`` registered under a unique name.
    Each model is saved to ``models/<feature set>/<family>``. Its metrics are appended to ``results_table`` unless
    a row for the same feature set and family already exists.
    """
    output_dir = resolve_output_dir(spark, out_dir, "compare_feature_sets")
    training_table = training_table or catalog.register_input(
        spark, data_dir, "property_days"
    )
    days = year_split(catalog.read_table(spark, training_table), test_year)
    feature_names = dict.fromkeys(
        name for features in feature_sets.values() for name in features.names
    )
    patterns = count_patterns(days, Features((), tuple(feature_names)), "split")

    def build_training_set(features: Features) -> TrainingSet:
        return TrainingSet(
            patterns.filter("split = 'train'"),
            features,
            patterns.filter("split = 'test'"),
            len(learners),
        )

    training_sets = dict(
        zip(
            feature_sets,
            map_concurrently(spark, build_training_set, feature_sets.values()),
        )
    )

    def fit_and_score(learner: Learner) -> DataFrame:
        scores = []
        for name, model in zip(
            training_sets,
            fit_models(
                learner,
                [training_set.examples() for training_set in training_sets.values()],
            ),
        ):
            model.save(f"{output_dir}/models/{name}/{learner.name}")
            key_cols = {"feature_set": lit(name), "model": lit(learner.name)}
            scores.append(
                training_sets[name].score_held_out(model).withColumns(key_cols)
            )
        return materialize(union_all(scores))

    metrics = score_metrics(
        union_all(map_concurrently(spark, fit_and_score, learners)),
        *_RESULT_KEYS,
        weight=WEIGHT,
    )
    fit_stats = (
        {
            "feature_set": name,
            "model": learner.name,
            "n_train": training_set.n_rows,
            "width": training_set.encoder.width,
        }
        for name, training_set in training_sets.items()
        for learner in learners
    )
    fit_stats = tables.create_summary_df(
        spark, fit_stats, "feature_set string, model string, n_train bigint, width int"
    )
    n_test = zeroifnull("n_rows").alias("n_test")
    results = fit_stats.join(metrics, _RESULT_KEYS, "left").select(
        *_RESULT_KEYS, "n_train", n_test, "width", "log_loss", "accuracy", "auc"
    )
    results = materialize(results)
    table_name = results_table or catalog.unique_table_name("feature_set_results")
    catalog.append_new_rows(
        results,
        table_name,
        _RESULT_KEYS,
        path=None if results_table else f"{output_dir}/{table_name}",
    )
    return results
