"""Partial dependence: how a model's mean prediction changes when one feature is set to each of its values."""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    exp,
    explode,
    lit,
    when,
    zeroifnull,
)
from pyspark.sql.types import NumericType

from nightledger.functions.arrays import as_matrix, sigmoid
from nightledger.models.code_table import CodeTable
from nightledger.models.encoding import Examples
from nightledger.models.features import LABEL, WEIGHT
from nightledger.models.logistic import LogisticModel
from nightledger.models.occupancy import OccupancyModel
from nightledger.models.tree_nodes import Trees
from nightledger.models.trees import TreeEnsemble
from nightledger.operators.rows import running_totals, union_all
from nightledger.scaling import join_lookup, materialize
from nightledger.shipping import ship_library

_GRID_KEYS = ["feature", "position"]

Batches = Iterator[pa.RecordBatch]


def _explode_by_feature(
    examples: Examples, target_features: Sequence[str]
) -> DataFrame:
    """Repeat each training pattern once per target ``feature``, filling null numeric values with 0."""
    numeric_cols = {
        name: zeroifnull(col(name).cast("double")) + 0
        for name in examples.encoder.features.numeric
    }
    return examples.rows.withColumns(numeric_cols).withColumn(
        "feature", explode(lit(list(target_features)))
    )


def _feature_value(
    df: DataFrame, target_features: Sequence[str], is_numeric: bool
) -> Column:
    """Return the value of the row's ``feature`` if its type matches ``is_numeric``, and null otherwise."""
    data_type = "double" if is_numeric else "string"
    names = [
        name
        for name in target_features
        if isinstance(df.schema[name].dataType, NumericType) == is_numeric
    ]
    values = (when(col("feature") == name, col(name).cast(data_type)) for name in names)
    return coalesce(*values, lit(None).cast(data_type))


def _weighted_means(scores_df: DataFrame) -> DataFrame:
    return scores_df.groupBy(_GRID_KEYS).agg(
        (F.sum(col("prob") * col(WEIGHT)) / F.sum(WEIGHT)).alias("mean_prob")
    )


def _mean_probs_generic(
    model: OccupancyModel, backgrounds: DataFrame, choices: DataFrame
) -> DataFrame:
    """Compute mean probabilities by scoring each background row with each grid value of its feature."""
    input_cols = choices.drop(*_GRID_KEYS).columns
    choices = choices.withColumnsRenamed({name: f"_set_{name}" for name in input_cols})
    variants_df = join_lookup(
        backgrounds, choices, ["feature"], "inner", salt_by=input_cols
    )
    variants_df = variants_df.withColumns(
        {name: coalesce(f"_set_{name}", name) for name in input_cols}
    )
    return _weighted_means(model.score_looked_up(variants_df, *_GRID_KEYS, WEIGHT))


def _mean_probs_logistic(
    model: OccupancyModel, backgrounds: DataFrame, choices: DataFrame
) -> DataFrame:
    """Compute mean probabilities for a logistic regression.

    A grid value adds the same term to the log-odds of every background row, so each side is scored only once.
    """
    regression = model.classifier
    terms_df = regression.log_odds(choices, model.encoder, *_GRID_KEYS)
    terms_df = terms_df.select(
        *_GRID_KEYS, (col("log_odds") - regression.weights[0]).alias("term")
    )
    log_odds_df = regression.log_odds(backgrounds, model.encoder, "feature", WEIGHT)
    variants_df = join_lookup(
        log_odds_df, terms_df, ["feature"], "inner", salt_by=["log_odds"]
    )
    return _weighted_means(
        variants_df.withColumn("prob", 1 / (1 + exp(-col("log_odds") - col("term"))))
    )


def _split_boundary_codes(ensemble: TreeEnsemble, slot: int) -> np.ndarray:
    """Return 0 and the lower-bound code of every split on a feature.

    Any other level is routed like code 0, and any other bin like the nearest boundary below it.
    """
    return np.union1d([0], ensemble.nodes["low"][ensemble.nodes["slot"] == slot])


def _sum_probs_by_code(ensemble: TreeEnsemble, batches: Batches) -> Batches:
    trees = Trees(ensemble.nodes)
    for batch in filter(len, batches):
        slots = batch["slot"].to_numpy()
        codes = ensemble.bins.codes(as_matrix(batch["values"]))
        for slot in np.unique(slots).tolist():
            table = CodeTable(codes[slots == slot])
            weights = batch[WEIGHT].to_numpy()[slots == slot]
            baseline_trees, records = trees.given(slot, 0), []
            baseline = baseline_trees.total(table)
            for code in _split_boundary_codes(ensemble, slot).tolist():
                roots = trees.telling_apart(slot, code)
                total = (
                    baseline
                    - baseline_trees.total(table, roots)
                    + trees.given(slot, code).total(table, roots)
                )
                probs = (
                    sigmoid(ensemble.log_odds + total)
                    if ensemble.is_boosted
                    else total / ensemble.n_trees
                )
                n_expected = float((probs.clip(0, 1) * weights).sum())
                records.append(
                    {
                        "slot": slot,
                        "code": code,
                        "n_days": int(weights.sum()),
                        "n_expected": n_expected,
                    }
                )
            yield pa.RecordBatch.from_pylist(records)


def _encode_grid_values(ensemble: TreeEnsemble, batches: Batches) -> Batches:
    for batch in filter(len, batches):
        slots = batch["slot"].to_numpy()
        codes = ensemble.bins.codes(as_matrix(batch["values"]))[
            np.arange(len(batch)), slots
        ].astype(np.int64)
        for slot in np.unique(slots):
            boundaries = _split_boundary_codes(ensemble, slot)
            slot_codes = codes[slots == slot]
            floors = boundaries[boundaries.searchsorted(slot_codes, "right") - 1]
            codes[slots == slot] = (
                floors
                if slot < len(ensemble.bins.cuts)
                else np.where(floors == slot_codes, slot_codes, 0)
            )
        yield batch.select([*_GRID_KEYS, "slot"]).append_column("code", pa.array(codes))


def _mean_probs_trees(
    model: OccupancyModel, backgrounds: DataFrame, choices: DataFrame
) -> DataFrame:
    """Compute mean probabilities for a tree ensemble.

    Each background row is scored by all trees once. Each grid value then re-evaluates only the trees that split on it.
    """
    ship_library(backgrounds.sparkSession)
    ensemble_bc = backgrounds.sparkSession.sparkContext.broadcast(model.classifier)
    slot = (
        array_position(lit(list(model.encoder.features.names)), col("feature")) - 1
    ).alias("slot")
    sums_df = backgrounds.select(slot, WEIGHT, model.encoder.values()).mapInArrow(
        lambda batches: _sum_probs_by_code(ensemble_bc.value, batches),
        "slot long, code long, n_days long, n_expected double",
    )
    codes_df = choices.select(*_GRID_KEYS, slot, model.encoder.values()).mapInArrow(
        lambda batches: _encode_grid_values(ensemble_bc.value, batches),
        "feature string, position long, slot long, code long",
    )
    means_df = sums_df.groupBy("slot", "code").agg(
        (F.sum("n_expected") / F.sum("n_days")).alias("mean_prob")
    )
    return codes_df.join(means_df, ["slot", "code"]).select(*_GRID_KEYS, "mean_prob")


_MEAN_PROBS_BY_MODEL_TYPE = {
    TreeEnsemble: _mean_probs_trees,
    LogisticModel: _mean_probs_logistic,
}


def partial_dependence(
    examples: Examples,
    models: Mapping[str, OccupancyModel],
    target_features: Sequence[str],
) -> DataFrame:
    """Compute partial dependence for each ``model``, target ``feature`` and non-null training value of that feature.

    ``mean_prob`` is the mean prediction over all training rows with the feature set to the value. ``n_rows`` and
    ``occupancy`` describe the rows that actually have the value.

    The mean is exact. Patterns that differ only in the target feature are merged before being expanded over its
    values, and the variants are scored and summed within each partition, so they are never stored or shuffled.
    """
    features = examples.encoder.features
    exploded_df = _explode_by_feature(examples, target_features)
    input_cols = {
        name: f"{name}_rank" if name in features.categorical else name
        for name in features.names
    }
    is_target = {name: col("feature") == name for name in features.names}

    override_cols = (
        when(is_target[name], col(input_cols[name])).alias(f"_set_{name}")
        for name in target_features
    )
    value_cols = _feature_value(exploded_df, target_features, False).alias(
        "text_value"
    ), _feature_value(exploded_df, target_features, True).alias("number_value")
    grid_df = exploded_df.groupBy("feature", *value_cols, *override_cols).agg(
        F.sum(WEIGHT).alias("n_rows"),
        (F.sum(col(WEIGHT) * col(LABEL)) / F.sum(WEIGHT)).alias("occupancy"),
    )
    grid_df = grid_df.dropna("all", subset=["text_value", "number_value"])
    grid_df = materialize(
        running_totals(
            grid_df, ["feature"], ["number_value", "text_value"], {"position": lit(1)}
        )
    )

    background_cols = (
        when(~is_target[name], col(column)).alias(column)
        for name, column in input_cols.items()
    )
    n_tasks = Examples.n_tasks(
        exploded_df.sparkSession, examples.n_patterns * len(target_features)
    )
    backgrounds = exploded_df.groupBy("feature", *background_cols).agg(
        F.sum(WEIGHT).alias(WEIGHT)
    )
    backgrounds = materialize(
        backgrounds.repartition(n_tasks).sortWithinPartitions("feature")
    )
    choice_cols = {
        name: col(f"_set_{name}") if name in target_features else lit(None).cast("int")
        for name in input_cols
    }
    choices = grid_df.select(
        *_GRID_KEYS,
        *(choice_cols[name].alias(column) for name, column in input_cols.items()),
    )

    means_df = union_all(
        _MEAN_PROBS_BY_MODEL_TYPE.get(type(model.classifier), _mean_probs_generic)(
            model, backgrounds, choices
        ).withColumn("model", lit(name))
        for name, model in models.items()
    ).join(grid_df, _GRID_KEYS)
    output_cols = "text_value", "number_value", "n_rows", "occupancy", "mean_prob"
    return means_df.select(
        "model", "feature", col("position").cast("int"), *output_cols
    )
