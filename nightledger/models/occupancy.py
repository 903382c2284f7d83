"""Fit, save and apply the occupancy model."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import get_args

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, col, lit, xxhash64

from nightledger import folders
from nightledger.functions.scores import predicted_class
from nightledger.models.encoding import Encoder, Examples
from nightledger.models.features import (
    DEFAULT_FEATURES,
    LABEL,
    WEIGHT,
    Features,
    count_patterns,
    join_null_safe,
)
from nightledger.models.learners import Classifier, Learner
from nightledger.operators.rows import union_all
from nightledger.scaling import materialize, repartition_if_needed

_CLASSIFIERS = {kind.__name__: kind for kind in get_args(Classifier)}


def _score_days(
    days_df: DataFrame, encoder: Encoder, score_fn: Callable[..., DataFrame]
) -> DataFrame:
    feature_cols = encoder.features.names
    patterns_df = encoder.look_up(
        repartition_if_needed(days_df.select(*feature_cols).distinct())
    )
    scored_df = join_null_safe(
        days_df, score_fn(patterns_df, *feature_cols), feature_cols
    )
    return scored_df.withColumn("prediction", predicted_class(col("prob")))


@dataclass(frozen=True)
class OccupancyModel:
    """A fitted classifier and the encoder it was trained with."""

    encoder: Encoder
    classifier: Classifier

    def score(self, days_df: DataFrame) -> DataFrame:
        """Add the booking probability ``prob`` and the ``prediction``. No label column is required.

        The classifier runs once per distinct feature combination, of which there are about 20 per property per year.
        """
        return _score_days(days_df, self.encoder, self.score_looked_up)

    def score_looked_up(self, encoded_df: DataFrame, *keep_cols: str) -> DataFrame:
        """Return ``keep_cols`` and ``prob`` for rows that are already encoded."""
        return self.classifier.score(encoded_df, self.encoder, *keep_cols)

    def importances(self) -> dict[str, float]:
        """Return each feature's share of a tree model's total split gain, summed over its vector positions."""
        feature_names = self.encoder.features.names
        gains = self.classifier.gains(len(feature_names))
        return dict(zip(feature_names, (gains / (gains.sum() or 1)).tolist()))

    def save(self, path: str) -> None:
        """Save the classifier and encoder as a new version. The previous one stays current until the write completes."""
        spark = self.encoder.levels.sparkSession
        with folders.new_version(spark, path) as version_path:
            self.classifier.save(spark, f"{version_path}/classifier")
            self.encoder.save(f"{version_path}/encoder")
            folders.write_text(
                spark, f"{version_path}/kind", type(self.classifier).__name__
            )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "OccupancyModel":
        """Load the latest version written by :meth:`save`."""
        version_path = folders.get_latest_version_path(spark, path)
        classifier_cls = _CLASSIFIERS[folders.read_text(spark, f"{version_path}/kind")]
        return cls(
            Encoder.load(spark, f"{version_path}/encoder"),
            classifier_cls.load(spark, f"{version_path}/classifier"),
        )


def fit_models(
    learner: Learner, examples: Sequence[Examples], progress_dir: str | None = None
) -> list[OccupancyModel]:
    """Fit one learner on multiple datasets at once. Set ``progress_dir`` to make boosting resumable."""
    classifiers = learner.fit(examples, progress_dir)
    return [
        OccupancyModel(dataset.encoder, classifier)
        for dataset, classifier in zip(examples, classifiers)
    ]


def approx_count_patterns(features: Features) -> Column:
    """Return an aggregate expression for the approximate number of distinct feature and label combinations."""
    return approx_count_distinct(xxhash64(*features.names, LABEL))


def estimate_training_size(
    patterns_df: DataFrame, features: Features
) -> tuple[int, int]:
    """Return the total weight (number of days) and the approximate distinct count of the training patterns."""
    n_rows, n_patterns = patterns_df.agg(
        F.sum(WEIGHT), approx_count_patterns(features)
    ).first()
    if not n_patterns:
        raise ValueError("There are no rows to train on")
    return n_rows, n_patterns


class TrainingSet:
    """Training patterns that are encoded once and reused across fits.

    Args:
        patterns_df: weighted training rows from :func:`count_patterns`. Categorical levels are learned from these only.
        features: the input features of the models.
        held_out_df: weighted rows for :meth:`score_held_out`. They are never used for fitting.
        n_concurrent_fits: the number of fits sharing the cluster; the cores are divided among them.
    """

    def __init__(
        self,
        patterns_df: DataFrame,
        features: Features,
        held_out_df: DataFrame | None = None,
        n_concurrent_fits: int = 1,
    ):
        self.n_rows, self._n_patterns = estimate_training_size(patterns_df, features)
        self.encoder = Encoder.fit(patterns_df, features)
        combined_df = patterns_df.withColumn("is_held_out", lit(False))
        if held_out_df is not None:
            combined_df = combined_df.unionByName(
                held_out_df.withColumn("is_held_out", lit(True))
            )
        n_tasks = Examples.n_tasks(
            patterns_df.sparkSession, self._n_patterns, n_concurrent_fits
        )
        # Sort to fix the summation order, which makes fits reproducible.
        key_cols = ["is_held_out", *features.names, LABEL]
        aggregated_df = (
            combined_df.repartition(n_tasks, *features.names)
            .groupBy(*key_cols)
            .agg(F.sum(WEIGHT).alias(WEIGHT))
        )
        self._rows = materialize(
            self.encoder.look_up(aggregated_df).sortWithinPartitions(*key_cols)
        )

    @classmethod
    def of_days(
        cls, days_df: DataFrame, features: Features = DEFAULT_FEATURES
    ) -> "TrainingSet":
        """Build a training set from all the given daily rows."""
        return cls(count_patterns(days_df, features), features)

    def examples(self, excluded_feature: str | None = None) -> Examples:
        """Return the training examples for a learner, optionally excluding one feature."""
        encoder = (
            self.encoder.without(excluded_feature) if excluded_feature else self.encoder
        )
        return Examples(self._rows, encoder, self.n_rows, self._n_patterns)

    def fit(self, learner: Learner, progress_dir: str | None = None) -> OccupancyModel:
        """Fit one model; see :func:`fit_models`."""
        return fit_models(learner, [self.examples()], progress_dir)[0]

    def score_with_each(
        self, models: Mapping[str, OccupancyModel], days_df: DataFrame
    ) -> DataFrame:
        """Score like :meth:`OccupancyModel.score` with each model, adding its name in a ``model`` column.

        The models must have been fitted on this training set. The daily rows are deduplicated into patterns, encoded
        and joined only once for all models.
        """

        def score_all_models(patterns_df: DataFrame, *keep_cols: str) -> DataFrame:
            encoded_df = materialize(patterns_df)
            return union_all(
                model.score_looked_up(encoded_df, *keep_cols).withColumn(
                    "model", lit(name)
                )
                for name, model in models.items()
            )

        return _score_days(days_df, self.encoder, score_all_models)

    def score_held_out(
        self, model: OccupancyModel, ensemble_sizes: Sequence[int] = ()
    ) -> DataFrame:
        """Return the held-out patterns with ``prob`` from a model fitted on this training set.

        With ``ensemble_sizes``, each pattern appears once per size, scored by the model's first ``n_trees`` trees.
        """
        held_out_df = self._rows.filter("is_held_out")
        keep_cols = (*self.encoder.features.names, LABEL, WEIGHT)
        if ensemble_sizes:
            return model.classifier.score_stages(
                held_out_df, model.encoder, ensemble_sizes, *keep_cols
            )
        return model.score_looked_up(held_out_df, *keep_cols)
