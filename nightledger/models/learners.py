"""Model families and their hyperparameters."""

import logging
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import ClassVar, Protocol, Self

from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from nightledger.concurrency import map_concurrently
from nightledger.models.boosting import Boosting, BoostingSettings
from nightledger.models.encoding import Encoder, Examples
from nightledger.models.features import LABEL, WEIGHT
from nightledger.models.logistic import LogisticModel, fit_logistic_model
from nightledger.models.nursery import TreeSettings, fit_forests
from nightledger.models.trees import TreeEnsemble

log = logging.getLogger(__name__)

_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


@dataclass(frozen=True)
class MllibClassifier:
    """A fitted MLlib probabilistic classifier."""

    model: Transformer

    def score(
        self, df: DataFrame, encoder: Encoder, *passthrough_cols: str
    ) -> DataFrame:
        """Score the output of :meth:`Encoder.look_up`, returning ``passthrough_cols`` and ``prob``."""
        scored_df = self.model.transform(df.select(*passthrough_cols, encoder.vector()))
        return scored_df.select(
            *passthrough_cols, vector_to_array("probability")[1].alias("prob")
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model in MLlib's format."""
        PipelineModel([self.model]).write().session(spark).save(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by :meth:`save`."""
        return cls(PipelineModel.read().session(spark).load(path).stages[0])


Classifier = TreeEnsemble | LogisticModel | MllibClassifier


class Learner(Protocol):
    """A model family with its hyperparameters."""

    name: str

    def fit(
        self, training_sets: Sequence[Examples], progress_dir: str | None = None
    ) -> Sequence[Classifier]:
        """Fit one classifier per training set. A long-running fit may checkpoint to ``progress_dir``."""


class MllibLearner(ABC):
    """Base class for using any MLlib probabilistic classifier that supports row weights."""

    @abstractmethod
    def estimator(self, n_rows: int) -> Estimator:
        """Create an unfitted classifier for ``n_rows`` training rows."""

    def fit(
        self, training_sets: Sequence[Examples], progress_dir: str | None = None
    ) -> list[MllibClassifier]:
        """Fit one classifier per training set, concurrently."""

        def fit_one(examples: Examples) -> MllibClassifier:
            label = (
                col(LABEL)
                .cast("double")
                .alias("label", metadata=_BINARY_LABEL_METADATA)
            )
            estimator = (
                self.estimator(examples.n_rows)
                .setWeightCol(WEIGHT)
                .setRawPredictionCol("")
                .setPredictionCol("")
            )
            return MllibClassifier(
                estimator.fit(
                    examples.rows.select(examples.encoder.vector(), label, WEIGHT)
                )
            )

        return map_concurrently(
            training_sets[0].rows.sparkSession, fit_one, training_sets
        )


@dataclass(frozen=True)
class BoostedTrees(BoostingSettings):
    """The production model: gradient-boosted trees on all rows, sampling vector positions at each split."""

    name: ClassVar[str] = "gbt"
    n_trees: int = 1000
    max_depth: int = 10

    def fit(
        self, training_sets: Sequence[Examples], progress_dir: str | None = None
    ) -> list[TreeEnsemble]:
        """Fit one ensemble per training set in shared Spark jobs. An interrupted fit resumes from ``progress_dir``."""
        return [
            result.ensemble
            for result in Boosting(
                training_sets, [self] * len(training_sets), progress_dir=progress_dir
            ).run()
        ]


@dataclass(frozen=True)
class RandomForest(TreeSettings):
    """A random forest that resamples the patterns for each tree and samples vector positions at each node."""

    name: ClassVar[str] = "rf"
    n_trees: int = 60
    max_depth: int = 10

    def fit(
        self, training_sets: Sequence[Examples], progress_dir: str | None = None
    ) -> list[TreeEnsemble]:
        """Fit one forest per training set in shared Spark jobs."""
        return fit_forests(training_sets, self)


@dataclass(frozen=True)
class Logistic:
    """L2-regularized logistic regression on unscaled features.

    It minimizes the summed log loss plus ``penalty`` times half the squared weights. The per-property weights stay
    in a DataFrame, so it scales to any number of properties.
    """

    name: ClassVar[str] = "lr"
    penalty: float = 1.0
    max_iterations: int = 100
    tolerance: float = 1e-9

    def __post_init__(self):
        if self.penalty <= 0:
            raise ValueError(
                "Indicators that add up to 1 have no unique weights without a positive penalty"
            )

    def fit(
        self, training_sets: Sequence[Examples], progress_dir: str | None = None
    ) -> list[LogisticModel]:
        """Fit one model per training set, concurrently."""
        fit_one = partial(fit_logistic_model, **vars(self))
        return map_concurrently(
            training_sets[0].rows.sparkSession, fit_one, training_sets
        )


@dataclass(frozen=True)
class WideLogistic(MllibLearner):
    """The same regression fitted with MLlib's L-BFGS, for when features besides the property have thousands of levels.

    It takes many more Spark jobs, and holds all weights in one process.
    """

    name: ClassVar[str] = "lr"
    penalty: float = 1.0
    max_iterations: int = 1000
    tolerance: float = 1e-5

    def estimator(self, n_rows: int) -> Estimator:
        """Create an unfitted classifier. MLlib averages the loss over rows, so the penalty is divided by ``n_rows``."""
        params = {
            "regParam": self.penalty / n_rows,
            "maxIter": self.max_iterations,
            "tol": self.tolerance,
        }
        return LogisticRegression(family="binomial", standardization=False, **params)

    def fit(
        self, training_sets: Sequence[Examples], progress_dir: str | None = None
    ) -> list[MllibClassifier]:
        """Fit until the loss converges within ``tolerance``, and warn if any fit reaches ``max_iterations``."""
        classifiers = super().fit(training_sets)
        if any(
            classifier.model.summary.totalIterations >= self.max_iterations
            for classifier in classifiers
        ):
            log.warning(
                "Logistic regression has not converged after %d iterations",
                self.max_iterations,
            )
        return classifiers


MODEL_FAMILIES = (BoostedTrees(), RandomForest(), Logistic())
