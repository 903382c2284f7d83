"""One-hot encoding that keeps its vocabulary in a DataFrame.

``property_code`` has one level per property. MLlib's ``StringIndexer`` would collect the levels into one
process and ship them with every task, so they are indexed and looked up by Spark jobs instead.
"""

import json
from collections.abc import Mapping
from dataclasses import dataclass, replace
from itertools import accumulate
from math import ceil

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr, from_json, lit
from pyspark.sql.types import NumericType, StructType

from nightledger import folders
from nightledger.models.features import Features
from nightledger.operators.rows import running_totals
from nightledger.scaling import broadcast_if_small, materialize
from nightledger.sources.tables import create_summary_df

_LEVELS_SCHEMA = "feature string, level string, rank int"
_SMALL_VOCABULARY_SIZE = 20_000

# Below the minimum, a task is not worth its overhead; above the maximum, it runs too long.
_MIN_PATTERNS_PER_TASK = 6_000
_MAX_PATTERNS_PER_TASK = 500_000


def _numeric_value_sql(df: DataFrame, feature: str) -> str:
    """Return SQL for a categorical feature's numeric value, with -0.0 normalized to 0.0; null if it is not numeric."""
    is_numeric = isinstance(df.schema[feature].dataType, NumericType)
    return f"double(`{feature}`) + 0" if is_numeric else "double(NULL)"


def _level_key_sql(df: DataFrame, feature: str) -> str:
    """Return SQL for the join key of a row's level, such as ``season=Winter``; null for a null value."""
    return f"concat('{feature}=', coalesce(string({_numeric_value_sql(df, feature)}), string(`{feature}`)))"


@dataclass(frozen=True)
class Encoder:
    """Encodes features as a sparse vector: numeric features first, then one indicator per categorical level.

    Attributes:
        features: the features to encode.
        levels: lookup table from ``feature`` and ``level`` to a zero-based ``rank``.
        n_levels: the cardinality of each categorical feature.
    """

    features: Features
    levels: DataFrame
    n_levels: Mapping[str, int]

    @classmethod
    def fit(cls, patterns_df: DataFrame, features: Features) -> "Encoder":
        """Learn the levels from training rows: distinct non-null values, in ascending order."""
        if not features.categorical:
            return cls(
                features,
                create_summary_df(patterns_df.sparkSession, [], _LEVELS_SCHEMA),
                {},
            )
        level_structs = (
            f"struct('{name}' AS feature, {_numeric_value_sql(patterns_df, name)} AS number, {_level_key_sql(patterns_df, name)} AS level)"
            for name in features.categorical
        )
        distinct_df = (
            patterns_df.selectExpr(f"inline(array({', '.join(level_structs)}))")
            .dropna(subset="level")
            .distinct()
        )
        ranked_df = materialize(
            running_totals(
                distinct_df, ["feature"], ["number", "level"], {"place": lit(1)}
            )
        )
        n_levels = dict.fromkeys(features.categorical, 0) | dict(
            ranked_df.groupBy("feature").count().collect()
        )
        return cls(
            features,
            ranked_df.selectExpr("feature", "level", "int(place - 1) AS rank"),
            n_levels,
        )

    def n_positions(self, feature: str) -> int:
        """Return the number of vector positions that a feature occupies."""
        return self.n_levels[feature] if feature in self.features.categorical else 1

    @property
    def offsets(self) -> dict[str, int]:
        """The start index of each feature in the vector."""
        return dict(
            zip(
                self.features.names,
                accumulate(map(self.n_positions, self.features.names), initial=0),
            )
        )

    @property
    def width(self) -> int:
        """The length of the vector."""
        return sum(map(self.n_positions, self.features.names))

    @property
    def inputs(self) -> list[str]:
        """The columns of the :meth:`look_up` output that the vector is built from."""
        return [
            *self.features.numeric,
            *(f"{name}_rank" for name in self.features.categorical),
        ]

    def without(self, feature: str) -> "Encoder":
        """Return an encoder that excludes ``feature`` and its vector positions."""
        return replace(self, features=self.features.without(feature))

    def look_up(self, df: DataFrame) -> DataFrame:
        """Add a ``<feature>_rank`` column per categorical feature, which is null for null and unseen values.

        Low-cardinality features share one broadcast. Any other, in practice ``property_code``, is joined separately.
        """
        low_cardinality = [
            name
            for name in self.features.categorical
            if self.n_levels[name] <= _SMALL_VOCABULARY_SIZE
        ]
        shared_levels_df = broadcast(
            self.levels.filter(col("feature").isin(low_cardinality))
        )
        joined_df, rank_exprs = df, []
        for name in self.features.categorical:
            feature_levels_df = self.levels.filter(col("feature") == name)
            levels_df = (
                shared_levels_df
                if name in low_cardinality
                else broadcast_if_small(feature_levels_df, self.n_levels[name])
            )
            alias = f"{name}_levels"
            joined_df = joined_df.join(
                levels_df.alias(alias),
                expr(f"{_level_key_sql(df, name)} = `{alias}`.level"),
                "left",
            )
            rank_exprs.append(f"`{alias}`.rank AS `{name}_rank`")
        return joined_df.selectExpr(*(f"`{name}`" for name in df.columns), *rank_exprs)

    def position(self, feature: str) -> Column:
        """Return the index of a categorical feature's active indicator, or null. Requires :meth:`look_up` output."""
        return col(f"{feature}_rank") + self.offsets[feature]

    def vector(self) -> Column:
        """Build the ``features`` vector from :meth:`look_up` output. Null numeric values count as 0.

        Spark has no function that builds a sparse vector from indices, but it can parse one from JSON. That keeps
        the work in the JVM and, unlike ``VectorAssembler``, needs no metadata entry per position.
        """
        entries_sql = ", ".join(
            f"named_struct('at', {index}, 'is', {value})"
            for index, value in self._entries()
        )
        non_null_sql = f"filter(array({entries_sql}), entry -> entry.at IS NOT NULL)"
        vector_sql = f"struct(0 AS type, {self.width} AS size, {non_null_sql}.at AS indices, {non_null_sql}.is AS values)"
        parsed = from_json(
            expr(f"to_json(struct({vector_sql} AS v))"),
            StructType().add("v", VectorUDT()),
        )
        return parsed["v"].alias(
            "features", metadata={"ml_attr": {"num_attrs": self.width}}
        )

    def values(self) -> Column:
        """Build an array from :meth:`look_up` output with each feature's numeric value or one-based level index.

        Null numeric values and null or unseen levels are encoded as 0.
        """
        value_exprs = [f"double(`{name}`) + 0" for name in self.features.numeric]
        value_exprs += [f"`{name}_rank` + 1D" for name in self.features.categorical]
        elements_sql = ", ".join(f"coalesce({value}, 0D)" for value in value_exprs)
        return expr(f"cast(array({elements_sql}) AS array<double>)").alias("values")

    def save(self, path: str) -> None:
        """Write the levels and the vector layout to a new directory."""
        self.levels.write.parquet(f"{path}/levels")
        layout = {name: value for name, value in vars(self).items() if name != "levels"}
        folders.write_text(
            self.levels.sparkSession,
            f"{path}/layout.json",
            json.dumps(layout, default=vars, indent=2),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Encoder":
        """Load an encoder written by :meth:`save`."""
        layout = json.loads(folders.read_text(spark, f"{path}/layout.json"))
        return cls(
            Features(
                **{kind: tuple(names) for kind, names in layout["features"].items()}
            ),
            spark.read.schema(_LEVELS_SCHEMA).parquet(f"{path}/levels"),
            layout["n_levels"],
        )

    def _entries(self) -> list[tuple[str, str]]:
        """Return SQL for the index and value of each feature's vector entry."""
        offsets = self.offsets
        numeric_entries = [
            (str(offsets[name]), f"double(coalesce(`{name}`, 0))")
            for name in self.features.numeric
        ]
        return numeric_entries + [
            (f"{offsets[name]} + `{name}_rank`", "1D")
            for name in self.features.categorical
        ]


@dataclass(frozen=True)
class Examples:
    """The training data for one model fit.

    Attributes:
        all_rows: patterns with level ranks, label and weight. Rows marked ``is_held_out`` are for evaluation only.
        n_rows, n_patterns: the number of daily rows and of patterns, excluding the holdout set.
    """

    all_rows: DataFrame
    encoder: Encoder
    n_rows: int
    n_patterns: int

    @property
    def rows(self) -> DataFrame:
        """The training patterns, excluding the holdout set."""
        return self.all_rows.filter("NOT is_held_out")

    @staticmethod
    def n_tasks(spark: SparkSession, n_patterns: int, fits_at_once: int = 1) -> int:
        """Return the number of tasks for one of ``fits_at_once`` concurrent fits that share the cluster.

        A count above the available cores is rounded up to full waves, as every job of a fit waits for its last task.
        """
        cores = max(spark.sparkContext.defaultParallelism // fits_at_once, 1)
        if (min_tasks := ceil(n_patterns / _MAX_PATTERNS_PER_TASK)) > cores:
            return ceil(min_tasks / cores) * cores
        return max(min(cores, ceil(n_patterns / _MIN_PATTERNS_PER_TASK)), min_tasks)
