"""Feature definitions and helpers for preparing model input."""

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count, least, lit, xxhash64

from nightledger import scaling
from nightledger.scaling import materialize

ROW_KEY = ("property_code", "day")
LABEL = "occupied"
WEIGHT = "weight"

# The 13 default features, in vector order.
NUMERIC_FEATURES = ("allows_pets", "manager_rating", "property_rating", "weekend")
CATEGORICAL_FEATURES = (
    "property_code",
    "property_city",
    "property_zip",
    "series",
    "num_guests",
    "num_bedrooms",
    "num_bathrooms",
    "season",
    "min_nights",
)

# The label itself, and columns that would leak it because they are blank on vacant days.
_LEAKAGE_COLUMNS = {LABEL, "daily_rental_rate", "reservation_type"}

# Rows in each task's join hash table: about 100 MB.
_RESULTS_PER_TASK = 300_000


@dataclass(frozen=True)
class Features:
    """The numeric and categorical input columns of a model."""

    numeric: tuple[str, ...] = NUMERIC_FEATURES
    categorical: tuple[str, ...] = CATEGORICAL_FEATURES

    def __post_init__(self):
        if leakage_cols := _LEAKAGE_COLUMNS.intersection(self.names):
            raise ValueError(
                f"{', '.join(sorted(leakage_cols))} would give the label away"
            )
        if len(set(self.names)) < len(self.names):
            raise ValueError(f"A feature is named twice in {self.names}")

    @classmethod
    def of(
        cls, numeric: Sequence[str] = (), categorical: Sequence[str] = ()
    ) -> "Features":
        """Build from numeric and categorical column names. An empty list falls back to its default."""
        return cls(
            tuple(numeric) or NUMERIC_FEATURES,
            tuple(categorical) or CATEGORICAL_FEATURES,
        )

    @classmethod
    def among(
        cls, names: Sequence[str] = (), categorical: Sequence[str] = ()
    ) -> "Features":
        """Build from all feature names and those that are categorical. An empty list falls back to its default."""
        names, categorical = (
            names or NUMERIC_FEATURES + CATEGORICAL_FEATURES,
            categorical or CATEGORICAL_FEATURES,
        )
        return cls(
            tuple(n for n in names if n not in categorical),
            tuple(n for n in names if n in categorical),
        )

    @property
    def names(self) -> tuple[str, ...]:
        """All features in vector order."""
        return self.numeric + self.categorical

    def without(self, feature: str) -> "Features":
        """Return a copy that excludes ``feature``."""
        if feature not in self.names:
            raise ValueError(f"{feature} is not one of {self.names}")
        return Features(
            *(
                tuple(n for n in names if n != feature)
                for names in (self.numeric, self.categorical)
            )
        )


DEFAULT_FEATURES = Features()


def select_model_columns(days: DataFrame, features: Features) -> DataFrame:
    """Select the key, label and feature columns from daily rows."""
    return days.select(*dict.fromkeys([*ROW_KEY, LABEL, *features.names]))


def count_patterns(days: DataFrame, features: Features, *group_cols: str) -> DataFrame:
    """Group daily rows by features, label and ``group_cols`` into patterns, with the row count as ``weight``.

    A property's days differ only in season and weekend, so this shrinks the table about 50x. Losses, split
    gains and metrics are sums over rows, so weighted patterns give the same results as the daily rows.
    """
    return materialize(
        days.groupBy(*group_cols, *features.names, LABEL).agg(count("*").alias(WEIGHT))
    )


def join_null_safe(
    days: DataFrame, results_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Inner join ``results_df`` to the daily rows on ``join_keys``, using null-safe equality.

    The keys must have the same types on both sides. ``days`` is never sorted: if the results are too large to
    broadcast, a shuffle hash join is used, with a bounded hash table per task.
    """
    key_aliases = {name: f"_{name}" for name in join_keys}
    key_conditions = [
        col(name).eqNullSafe(col(alias)) for name, alias in key_aliases.items()
    ]
    results_df = materialize(results_df.withColumnsRenamed(key_aliases))
    if (n_results := results_df.count()) <= scaling.BROADCAST_ROW_LIMIT:
        return days.join(broadcast(results_df), key_conditions).drop(
            *key_aliases.values()
        )
    days = days.withColumn("_day_hash", xxhash64(*join_keys))
    results_df = results_df.withColumn("_result_hash", xxhash64(*key_aliases.values()))
    n_partitions = ceil(n_results / _RESULTS_PER_TASK)
    if n_partitions > int(days.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        days = days.repartition(n_partitions, "_day_hash")
        results_df = results_df.repartition(n_partitions, "_result_hash")
    # As a single expression, the comparison filters rows with equal hashes instead of adding two join keys per column.
    join_condition = (col("_day_hash") == col("_result_hash")) & least(
        lit(True), *key_conditions
    )
    return days.join(results_df.hint("shuffle_hash"), join_condition).drop(
        "_day_hash", "_result_hash", *key_aliases.values()
    )
